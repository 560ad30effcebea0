"""Prompt registry and release jobs.

The input registry is ``prompt_versions`` plus ``alias_events``. Jobs that move aliases
append their events to an alias-event table of their own under the shared folder, tagged
with the run id (``changed_by = release:<run_id>``): a rerun with the same id finds its
events and appends nothing. Give several jobs one ``events_path`` to let each build on the
moves of the others; a run never counts its own moves when it decides.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docgov.config import DEFAULT_AS_OF, SHARED_NAMESPACE, SHARED_PROMPT
from docgov.operators import extraction as ext
from docgov.operators import registry as reg
from docgov.operators import releases as rel
from docgov.operators.evaluation import PandasJudge
from docgov.plans.documents import gold_latest_by_file
from docgov.plans.evaluation import GateFailed, grade_versions, score_live, score_versions, tenant_gates
from docgov.session import job_dir, prepare, shared_root
from docgov.sources import catalog
from docgov.sources.schemas import (ALIAS_EVENTS, GATE_HISTORY, PROMPT_CHAMPIONS, PROMPT_VERSIONS, RELEASE_AUDIT,
                                    REQUEST_OUTCOMES, extend)
from docgov.sources.tables import read_table


class ReleaseBlocked(RuntimeError):
    """Raised by the release job after recording a BLOCK decision."""


def _versions(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "prompt_versions")


def _events(spark: SparkSession, root: str, appended: str | None = None, except_run: str | None = None) -> DataFrame:
    """Alias events of the input and of the table ``appended``, but for those of one run."""
    base = read_table(spark, root, "alias_events").select(*ALIAS_EVENTS.fieldNames())
    if appended is None:
        return base
    more = catalog.committed_rows(spark, appended, ALIAS_EVENTS).where(
        ~F.col("changed_by").eqNullSafe(except_run) & ~F.col("run_id").eqNullSafe(except_run))
    return base.unionByName(more.drop("run_id"))


def _registry(spark: SparkSession, root: str, appended: str, except_run: str) -> DataFrame:
    """Prompt versions of the input and of the table ``appended``, but for those of one run."""
    more = catalog.committed_rows(spark, appended, PROMPT_VERSIONS).where(~F.col("run_id").eqNullSafe(except_run))
    return _versions(spark, root).select(*PROMPT_VERSIONS.fieldNames()).unionByName(more.drop("run_id"))


def _default_run_id(root: str, job: str) -> str:
    return f"{job}-{hashlib.sha1(root.rstrip('/').encode()).hexdigest()[:12]}"


def current_aliases(spark: SparkSession, root: str) -> DataFrame:
    """Current target of every prompt alias and whether that version exists."""
    prepare(spark)
    return rel.current_aliases(_events(spark, root), _versions(spark, root))


def resolve_prompts(spark: SparkSession, root: str) -> DataFrame:
    """Every prompt's production and staging alias resolved to a version and template."""
    prepare(spark)
    return rel.resolve_prompts(_versions(spark, root), _events(spark, root))


def list_prompts(spark: SparkSession, root: str, namespace: str = SHARED_NAMESPACE) -> DataFrame:
    """All versions of a namespace's prompts with messages and an 80-character preview."""
    prepare(spark)
    return rel.list_prompts(_versions(spark, root), namespace)


def register_prompts(spark: SparkSession, root: str) -> DataFrame:
    """Validate versions; new accepted ones are appended to the registry, rejected ones to its quarantine."""
    prepare(spark)
    versions = _versions(spark, root).dropDuplicates(["name", "version"])
    checked = rel.validate_versions(versions)
    out = job_dir(spark, "prompt_registry", root)
    flagged = versions.join(checked, ["name", "version"])
    keys = ["name", "version"]
    for table, rows in (("registry", flagged.where("accepted").drop("accepted", "reason")),
                        ("quarantine", flagged.where("NOT accepted"))):
        held = catalog.read_or_empty(spark, f"{out}/{table}", rows.schema).select(*keys)
        catalog.append_table(rows.join(held, keys, "left_anti").select(*rows.columns), f"{out}/{table}")
    stored = spark.read.parquet(f"{out}/registry").select(*keys).unionByName(
        spark.read.parquet(f"{out}/quarantine").select(*keys))
    return checked.join(stored, keys, "left_semi")


def prompt_registry_changes(spark: SparkSession, root: str, run_id: str | None = None, registry_path: str | None = None,
                            events_path: str | None = None) -> DataFrame:
    """Register the requested prompt versions, then make the requested alias moves; returns every request's outcome.

    Accepted versions join the registry and rejected ones its quarantine, with the reason; accepted
    moves are numbered after every earlier one. A rerun with the same ``run_id`` appends nothing and
    returns the same outcomes. Give other jobs the same paths to let them build on the changes.
    """
    prepare(spark)
    run_id = run_id or _default_run_id(root, "changes")
    out = job_dir(spark, "registry_changes", root)
    registry, events_path = registry_path or f"{out}/registry", events_path or f"{out}/alias_events"
    if catalog.run_rows(spark, f"{out}/outcomes", REQUEST_OUTCOMES, run_id).isEmpty():
        asked, moves = read_table(spark, root, "version_requests"), read_table(spark, root, "alias_requests")
        before, events = _registry(spark, root, registry, run_id), _events(spark, root, events_path, except_run=run_id)
        shared_root(spark)
        versions = reg.settle_versions(asked, before).checkpoint()  # numbers, texts and outcomes must agree
        texts = asked.drop("name", "version").join(versions, "request_id").withColumn("created_at", F.current_timestamp())
        new = catalog.append_run(texts.where("error IS NULL"), registry, PROMPT_VERSIONS, run_id)
        catalog.append_run(texts.where("error IS NOT NULL"), f"{out}/quarantine",
                           extend(PROMPT_VERSIONS, ("request_id", "bigint"), ("error", "string")), run_id)

        known = before.select("name", "version").unionByName(new.select("name", "version"))
        settled = reg.settle_aliases(moves, known, rel.current_aliases(events, before)).checkpoint()
        numbers = events.agg(F.coalesce(F.max("seq"), F.lit(0)).alias("top")).crossJoin(
            moves.agg(F.min("request_id").alias("first")))
        made = (moves.join(settled.where("error IS NULL").select("request_id"), "request_id").crossJoin(F.broadcast(numbers))
                .withColumns({"seq": F.expr("top + 1 + request_id - first"), "changed_at": F.current_timestamp(),
                              "changed_by": F.col("requested_by")}))
        catalog.append_run(made, events_path, ALIAS_EVENTS, run_id)
        outcomes = versions.withColumn("request", F.lit("version")).unionByName(
            settled.withColumn("request", F.lit("alias")), allowMissingColumns=True)
        catalog.append_run(outcomes, f"{out}/outcomes", REQUEST_OUTCOMES, run_id)
    return catalog.run_rows(spark, f"{out}/outcomes", REQUEST_OUTCOMES, run_id).drop("run_id")


def _decisions(spark: SparkSession, root: str, min_correctness: float = 0.7, events: DataFrame | None = None,
               **judges: PandasJudge | None) -> DataFrame:
    """Decisions per staged prompt; only staging and production versions are scored."""
    versions, events = _versions(spark, root), events or _events(spark, root)
    resolved = rel.resolve_prompts(versions, events)
    scores = score_versions(spark, root, resolved.where(F.col("error").isNull()), **judges)
    return rel.promotion_decisions(rel.release_candidates(resolved, scores), min_correctness)


def promotion_decisions(spark: SparkSession, root: str, min_correctness: float = 0.7) -> DataFrame:
    """PROMOTE or BLOCK per staged prompt from staging and production correctness."""
    prepare(spark)
    return _decisions(spark, root, min_correctness).select("prompt_name", "staging_version", "production_version",
                                                           "decision", "reason")


def _append_once(spark: SparkSession, planned: DataFrame, events: DataFrame, path: str, run_tag: str) -> DataFrame:
    """Append planned alias moves with fresh seq numbers, unless this run already appended;
    returns the events this run appended, read back from the table."""
    done = catalog.read_or_empty(spark, path, ALIAS_EVENTS).where(F.col("changed_by") == run_tag)
    if done.isEmpty():
        planned = planned.checkpoint()  # numbering reads the moves twice; scoring must not run twice
        catalog.append_table(rel.with_sequence(planned, events, run_tag), path, ALIAS_EVENTS)
    return spark.read.schema(ALIAS_EVENTS).parquet(path).where(F.col("changed_by") == run_tag)


def _with_order(appended: DataFrame) -> DataFrame:
    """name, alias, version and the move's order within its name (by seq)."""
    w = Window.partitionBy("name").orderBy("seq")
    return appended.select("name", "alias", "version", F.row_number().over(w).cast("int").alias("order"))


def promote_aliases(spark: SparkSession, root: str, run_id: str | None = None, events_path: str | None = None) -> DataFrame:
    """Apply PROMOTE decisions as alias moves, appended in one write; returns the moves appended."""
    prepare(spark)
    tag = f"release:{run_id or _default_run_id(root, 'promote')}"
    path = events_path or f"{job_dir(spark, 'promote_aliases', root)}/alias_events"
    events = _events(spark, root, path, except_run=tag)
    planned = rel.promote_events(_decisions(spark, root, events=events))
    return _with_order(_append_once(spark, planned, events, path, tag))


def rollback_aliases(spark: SparkSession, root: str, run_id: str | None = None, events_path: str | None = None) -> DataFrame:
    """Move production back to ``production_previous`` where that differs; one event per name.

    It undoes the promotions of ``promote_aliases`` only if both are given the same ``events_path``.
    """
    prepare(spark)
    tag = f"rollback:{run_id or _default_run_id(root, 'rollback')}"
    path = events_path or f"{job_dir(spark, 'rollback_aliases', root)}/alias_events"
    events = _events(spark, root, path, except_run=tag)
    current = rel.current_aliases(events, _versions(spark, root))
    planned = rel.rollback_events(current).select(
        "name", F.lit("production").alias("alias"), F.col("to_version").alias("version"), F.lit(1).alias("order"))
    appended = _append_once(spark, planned, events, path, tag)
    before = current.where(F.col("alias") == "production").select("name", F.col("version").alias("from_version"))
    return (appended.join(before, "name", "left")
            .select("name", F.col("from_version").cast("int"), F.col("version").cast("int").alias("to_version")))


def alias_history_asof(spark: SparkSession, root: str) -> DataFrame:
    """Each release audit row checked against the production alias as it stood then."""
    prepare(spark)
    return rel.alias_history_asof(read_table(spark, root, "release_audit"), _events(spark, root))


def release_sequence_replay(spark: SparkSession, root: str, min_correctness: float = 0.7) -> DataFrame:
    """Every version of each prompt replayed in order through the release rules."""
    prepare(spark)
    return rel.release_sequence_replay(_versions(spark, root), score_versions(spark, root), min_correctness)


def _audit(decisions: DataFrame, path: str, run_id: str) -> DataFrame:
    return catalog.append_run(decisions.withColumn("timestamp", F.current_timestamp()), path, RELEASE_AUDIT, run_id)


def prompt_release_run(spark: SparkSession, root: str, run_id: str | None = None, min_correctness: float = 0.7,
                       raise_on_block: bool = False, events_path: str | None = None,
                       correctness_judge: PandasJudge | None = None,
                       guideline_judge: PandasJudge | None = None) -> DataFrame:
    """Release job: decide per prompt, append alias moves for PROMOTEs and every decision to the audit.

    A rerun with the same ``run_id`` appends nothing and returns that run's audit rows.
    With ``raise_on_block`` a BLOCK raises after everything is written. Judges replace the
    offline verdicts.
    """
    prepare(spark)
    run_id = run_id or _default_run_id(root, "release")
    out = job_dir(spark, "prompt_release", root)
    audit_path, events_path = f"{out}/release_audit", events_path or f"{out}/alias_events"
    if catalog.run_rows(spark, audit_path, RELEASE_AUDIT, run_id).isEmpty():
        # a stop after the moves and before the audit must not change what the audit says
        events = _events(spark, root, events_path, except_run=f"release:{run_id}")
        decisions = _decisions(spark, root, min_correctness, events, correctness_judge=correctness_judge,
                               guideline_judge=guideline_judge).checkpoint()  # moves and audit must agree
        _append_once(spark, rel.promote_events(decisions), events, events_path, f"release:{run_id}")
        _audit(decisions, audit_path, run_id)
    result = catalog.run_rows(spark, audit_path, RELEASE_AUDIT, run_id).select(*RELEASE_AUDIT.fieldNames())
    if raise_on_block and not result.where(F.col("decision") == "BLOCK").isEmpty():
        raise ReleaseBlocked(f"release run {run_id} blocked at least one prompt")
    return result


def prompt_champion_run(spark: SparkSession, root: str, run_id: str | None = None, events_path: str | None = None,
                        judge: PandasJudge | None = None) -> DataFrame:
    """Find the best version of each prompt by partial credit, and stage it where production is another.

    A judge's grades replace the share of expected facts. A rerun with the same ``run_id`` appends nothing
    and returns the same champions.
    """
    prepare(spark)
    run_id = run_id or _default_run_id(root, "champions")
    out, tag = job_dir(spark, "prompt_champions", root), f"champion:{run_id}"
    found, events_path = f"{out}/champions", events_path or f"{out}/alias_events"
    if catalog.run_rows(spark, found, PROMPT_CHAMPIONS, run_id).isEmpty():
        shared_root(spark)
        events = _events(spark, root, events_path, except_run=tag)
        live = rel.resolve_prompts(_versions(spark, root), events, ["production"]).where("error IS NULL")
        best = rel.champions(grade_versions(spark, root, judge), live).checkpoint()  # moves and table must agree
        moves = best.where("stage").select(F.col("prompt_name").alias("name"), F.lit("staging").alias("alias"),
                                           F.col("champion_version").alias("version"), F.lit(1).alias("order"))
        _append_once(spark, moves, events, events_path, tag)
        catalog.append_run(best, found, PROMPT_CHAMPIONS, run_id)
    return catalog.run_rows(spark, found, PROMPT_CHAMPIONS, run_id).drop("run_id")


def prompt_edit_rollout(spark: SparkSession, root: str, find: str = "- doc_date",
                        replacement: str = "- doc_date\n- compliance_status", run_id: str | None = None,
                        min_correctness: float = 0.7, registry_path: str | None = None, events_path: str | None = None,
                        model=None, correctness_judge: PandasJudge | None = None,
                        guideline_judge: PandasJudge | None = None) -> DataFrame:
    """Edit all prompts that hold a text, test the new versions live against production, and release the good ones.

    New versions join the registry (those over its size limit go to a quarantine), every
    document of a prompt's suite is put to the new and the production version, and the release
    rules decide. A rerun with the same ``run_id`` appends nothing and returns its decisions.
    """
    prepare(spark)
    run_id = run_id or _default_run_id(f"{root}|{find}|{replacement}", "edit")
    out, tag = job_dir(spark, "prompt_edit", root), f"edit:{run_id}"
    registry, events_path = registry_path or f"{out}/registry", events_path or f"{out}/alias_events"
    audit_path = f"{out}/release_audit"
    if catalog.run_rows(spark, audit_path, RELEASE_AUDIT, run_id).isEmpty():
        before = _registry(spark, root, registry, run_id)
        edited = rel.edited_versions(before, find, replacement)
        checked = edited.join(rel.validate_versions(edited), ["name", "version"])
        new = catalog.append_run(checked.where("accepted"), registry, PROMPT_VERSIONS, run_id)
        catalog.append_run(checked.where("NOT accepted"), f"{out}/quarantine", PROMPT_VERSIONS, run_id)

        events = _events(spark, root, events_path, except_run=tag)
        staged = new.select("name", F.lit("staging").alias("alias"), "version", "template",
                            F.lit(None).cast("string").alias("error"))
        live = rel.resolve_prompts(before, events, ["production"], new.select("name"))
        tested = staged.unionByName(live.where("error IS NULL"))
        scores = score_live(spark, root, tested, model, correctness_judge, guideline_judge)
        decisions = rel.promotion_decisions(rel.release_candidates(tested, scores), min_correctness).checkpoint()
        moves = staged.select("name", "alias", "version", F.lit(0).alias("order")).unionByName(rel.promote_events(decisions))
        _append_once(spark, moves.withColumn("order", F.col("order") + 1), events, events_path, tag)
        _audit(decisions, audit_path, run_id)
    return catalog.run_rows(spark, audit_path, RELEASE_AUDIT, run_id).select(
        "prompt_name", "staging_version", "production_version", "staging_correctness", "staging_guidelines",
        "production_correctness", "decision", "reason")


def tenant_release_workflow(spark: SparkSession, root: str, run_id: str | None = None, as_of: str = DEFAULT_AS_OF,
                            min_correctness: float = 0.7, min_guidelines: float = 0.8, raise_on_fail: bool = False,
                            events_path: str | None = None, correctness_judge: PandasJudge | None = None,
                            guideline_judge: PandasJudge | None = None) -> DataFrame:
    """Gate each tenant's latest extractions, and release its staged prompts only if the gate passed.

    A tenant is a landing schema. Gate outcomes, alias moves and decisions are appended once for
    each ``run_id``; with ``raise_on_fail`` a failed gate raises after that. Judges replace the
    offline verdicts of the gate.
    """
    prepare(spark)
    run_id = run_id or _default_run_id(root, "tenants")
    out, tag = job_dir(spark, "tenant_release", root), f"release:{run_id}"
    audit_path, events_path = f"{out}/release_audit", events_path or f"{out}/alias_events"
    gates = catalog.append_run(
        tenant_gates(spark, root, as_of, min_correctness, min_guidelines, correctness_judge, guideline_judge),
        f"{out}/gate_history", extend(GATE_HISTORY, ("reason", "string")), run_id)
    if catalog.run_rows(spark, audit_path, RELEASE_AUDIT, run_id).isEmpty():
        events = _events(spark, root, events_path, except_run=tag)
        decisions = rel.hold_back(_decisions(spark, root, min_correctness, events), gates).checkpoint()
        _append_once(spark, rel.promote_events(decisions), events, events_path, tag)
        _audit(decisions, audit_path, run_id)
    if raise_on_fail and not gates.where("NOT gate_passed").isEmpty():
        raise GateFailed(f"run {run_id}: the gate failed for at least one tenant")
    decided = catalog.run_rows(spark, audit_path, RELEASE_AUDIT, run_id).select(
        rel.prompt_tenant(F.col("prompt_name")).alias("tenant"), "prompt_name", "decision", "reason")
    seen = gates.select(F.col("pipeline").alias("tenant"), "num_records", "gate_passed")
    return decided.join(seen, "tenant", "left").select(
        "tenant", "prompt_name", F.coalesce("num_records", F.lit(0)).alias("num_records"),
        F.coalesce("gate_passed", F.lit(True)).alias("gate_passed"), "decision", "reason")


def reextract_after_promotion(spark: SparkSession, root: str, run_id: str | None = None, model=None) -> DataFrame:
    """Bring every document's current extraction to the staged version of the shared prompt.

    Only extractions by another version, or failed ones, are put to the model. Its answers are
    stored before they are merged into the table keyed by file, so no later run asks again.
    ``reextracted`` marks the rows that this run renewed.
    """
    run_id = run_id or _default_run_id(root, "reextract")
    out = job_dir(spark, "reextraction", root)
    current = gold_latest_by_file(spark, root)
    schema = extend(current.schema, ("run_id", "string"))
    current = ext.merge_latest(current, catalog.read_or_empty(spark, f"{out}/answers", schema))
    wanted = spark.createDataFrame([(SHARED_PROMPT,)], "name string")
    prompt = rel.resolve_prompts(_versions(spark, root), _events(spark, root), ["staging"], wanted).first()
    if prompt.error is None:
        stale = current.where(~F.col("prompt_version").eqNullSafe(prompt.version) | F.col("extraction_error").isNotNull())
        stale = stale.hint("rebalance")  # grouping leaves tasks of few bytes but many prompts when there are many files
        answers = ext.flatten_gold(ext.ask_model(stale, model or ext.LabelLineModel(), prompt.template, prompt.version))
        catalog.append_table(answers.withColumn("run_id", F.lit(run_id)), f"{out}/answers", schema)
        current = ext.merge_latest(current, spark.read.schema(schema).parquet(f"{out}/answers"))
    merged = catalog.replace_table(current, f"{out}/gold_latest")
    mine = catalog.run_rows(spark, f"{out}/answers", current.schema, run_id).select(
        "file_path", "extracted_at", F.lit(True).alias("reextracted"))
    return merged.join(mine, ["file_path", "extracted_at"], "left").select(
        *merged.columns, F.coalesce("reextracted", F.lit(False)).alias("reextracted"))


# DuckDB statements of what the registry reports return.
CURRENT_ALIASES_SQL = """
SELECT e.name, e.alias, e.version, e.changed_at, e.changed_by,
       EXISTS (SELECT 1 FROM prompt_versions v WHERE v.name = e.name AND v.version = e.version) AS known
FROM (SELECT *, row_number() OVER (PARTITION BY name, alias ORDER BY seq DESC) AS rn FROM alias_events) e
WHERE rn = 1
"""
RESOLVE_PROMPTS_SQL = f"""
WITH cur AS ({CURRENT_ALIASES_SQL}),
names AS (SELECT name FROM prompt_versions UNION SELECT name FROM alias_events),
req AS (SELECT name, a.alias FROM names, (VALUES ('production'), ('staging')) AS a(alias)),
tpl AS (SELECT name, version, any_value(template) AS template FROM prompt_versions GROUP BY ALL)
SELECT r.name, r.alias, c.version, t.template,
       CASE WHEN c.version IS NULL THEN 'alias_not_found' WHEN t.version IS NULL THEN 'version_not_found' END AS error
FROM req r LEFT JOIN cur c ON c.name = r.name AND c.alias = r.alias
LEFT JOIN tpl t ON t.name = r.name AND t.version = c.version
"""
LIST_PROMPTS_SQL = f"""
SELECT name, version, any_value(commit_message) AS commit_message, any_value(substr(template, 1, 80)) AS preview,
       any_value(tags) AS tags
FROM prompt_versions WHERE starts_with(name, '{SHARED_NAMESPACE}.') GROUP BY ALL
"""
REGISTER_PROMPTS_SQL = """
SELECT DISTINCT name, version, length(template) <= 100000 AS accepted,
       CASE WHEN length(template) > 100000 THEN 'template_too_long' END AS reason
FROM prompt_versions
"""
ALIAS_HISTORY_ASOF_SQL = """
SELECT *, alias_version IS NOT DISTINCT FROM production_version AS agrees FROM (
  SELECT a.timestamp, a.prompt_name, a.production_version,
         (SELECT e.version FROM alias_events e WHERE e.name = a.prompt_name AND e.alias = 'production'
            AND e.changed_at <= a.timestamp ORDER BY e.seq DESC LIMIT 1) AS alias_version
  FROM release_audit a)
"""
