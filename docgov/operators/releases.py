"""Prompt release operators over two append-only tables: versions and alias events.

Every operator handles all prompt names at once. An alias's current target is the event
with the largest ``seq``; moves are appended, never updated.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docgov.config import MAX_TEMPLATE_CHARS
from docgov.functions.numbers import fmt3


def registered_keys(versions: DataFrame) -> DataFrame:
    """Distinct (name, version) pairs of the registry."""
    return versions.select("name", "version").distinct()


def current_aliases(events: DataFrame, versions: DataFrame) -> DataFrame:
    """Current target of every (name, alias): the event with the largest ``seq``; ``known`` when registered."""
    latest = (events.groupBy("name", "alias")
              .agg(F.max(F.struct("seq", "version", "changed_at", "changed_by")).alias("e"))
              .select("name", "alias", "e.version", "e.changed_at", "e.changed_by"))
    keys = registered_keys(versions).withColumn("known", F.lit(True))
    return (latest.join(keys, ["name", "version"], "left")
            .select("name", "alias", F.col("version").cast("int"), "changed_at", "changed_by",
                    F.coalesce("known", F.lit(False)).alias("known")))


def resolve_prompts(versions: DataFrame, events: DataFrame, aliases: Iterable[str] = ("production", "staging"),
                    names: DataFrame | None = None) -> DataFrame:
    """Resolve ``name@alias`` requests to a version and template; misses come back as error values.

    ``names`` defaults to every name in either table; each is requested under every alias.
    """
    if names is None:
        names = versions.select("name").unionByName(events.select("name")).distinct()
    requests = names.select("name", F.explode(F.array(*[F.lit(a) for a in aliases])).alias("alias"))
    current = current_aliases(events, versions).select("name", "alias", "version")
    templates = versions.dropDuplicates(["name", "version"]).select("name", "version", "template",
                                                                    F.lit(True).alias("_found"))
    out = requests.join(current, ["name", "alias"], "left").join(templates, ["name", "version"], "left")
    error = (F.when(F.col("version").isNull(), F.lit("alias_not_found"))
             .when(F.col("_found").isNull(), F.lit("version_not_found")))
    return out.select("name", "alias", F.col("version").cast("int"), "template", error.alias("error"))


def resolve_references(refs: DataFrame, versions: DataFrame, events: DataFrame, column: str = "ref") -> DataFrame:
    """Resolve ``name@alias`` and ``name/version`` references; misses come back as error values.

    Errors: ``alias_not_found``, ``version_not_found`` or ``bad_reference``.
    """
    r = F.col(column)
    by_alias = r.rlike(r"^[^@/]+@[^@/]+$")
    by_version = r.rlike(r"^[^@/]+/[0-9]+$")
    parsed = refs.select("*",
                         F.when(by_alias, F.substring_index(r, "@", 1)).when(by_version, F.substring_index(r, "/", 1))
                         .alias("_name"),
                         F.when(by_alias, F.substring_index(r, "@", -1)).alias("_alias"),
                         F.when(by_version, F.substring_index(r, "/", -1).cast("int")).alias("_version"))
    current = current_aliases(events, versions).select(F.col("name").alias("_name"), F.col("alias").alias("_alias"),
                                                       F.col("version").alias("_aliased"))
    templates = versions.dropDuplicates(["name", "version"]).select(
        F.col("name").alias("_name"), F.col("version").alias("_v"), "template", F.lit(True).alias("_found"))
    step = parsed.join(current, ["_name", "_alias"], "left").withColumn("_v", F.coalesce("_version", "_aliased"))
    out = step.join(templates, ["_name", "_v"], "left")
    error = (F.when(F.col("_name").isNull(), F.lit("bad_reference"))
             .when(F.col("_v").isNull(), F.lit("alias_not_found"))
             .when(F.col("_found").isNull(), F.lit("version_not_found")))
    return out.select(*refs.columns, F.col("_name").alias("name"), F.col("_v").cast("int").alias("version"),
                      F.when(error.isNull(), F.col("template")).alias("template"), error.alias("error"))


def set_aliases(changes: DataFrame, versions: DataFrame, events: DataFrame, changed_by: str) -> DataFrame:
    """Alias events for requested moves (name, alias, version), numbered after existing ones.

    Each move keeps a ``known`` flag: a left-anti join against the registry finds moves to
    versions that were never registered, which callers reject or report.
    """
    unknown = changes.join(registered_keys(versions), ["name", "version"], "left_anti").select(
        "name", "alias", "version", F.lit(False).alias("known"))
    known = changes.join(registered_keys(versions), ["name", "version"], "left_semi").select(
        "name", "alias", "version", F.lit(True).alias("known"))
    within = Window.partitionBy("name").orderBy("alias", "version")
    moves = known.unionByName(unknown).distinct().withColumn("order", F.row_number().over(within))
    numbered = with_sequence(moves.drop("known"), events, changed_by)
    return numbered.join(moves.select("name", "alias", "version", "known"), ["name", "alias", "version"])


def list_prompts(versions: DataFrame, namespace: str, preview_chars: int = 80) -> DataFrame:
    """Every version of the namespace's prompts (literal, case-sensitive name prefix) with a preview."""
    return (versions.where(F.col("name").startswith(namespace + ".")).dropDuplicates(["name", "version"])
            .select("name", "version", "commit_message", F.substring("template", 1, preview_chars).alias("preview"),
                    "tags"))


def validate_versions(versions: DataFrame, max_chars: int = MAX_TEMPLATE_CHARS) -> DataFrame:
    """Registry limits per version: templates over ``max_chars`` characters are rejected."""
    too_long = F.length("template") > max_chars
    return versions.dropDuplicates(["name", "version"]).select(
        "name", "version", (~too_long).alias("accepted"),
        F.when(too_long, F.lit("template_too_long")).alias("reason"))


def number_new_versions(registry: DataFrame, new: DataFrame) -> DataFrame:
    """Assign version numbers to new registrations: after the name's highest, in creation order."""
    top = registry.groupBy("name").agg(F.max("version").alias("_top"))
    w = Window.partitionBy("name").orderBy("created_at", "template")
    return (new.join(top, "name", "left")
            .withColumn("version", (F.coalesce("_top", F.lit(0)) + F.row_number().over(w)).cast("int"))
            .drop("_top"))


def edited_versions(versions: DataFrame, find: str, replacement: str) -> DataFrame:
    """The next version of every prompt whose highest one holds ``find``, with each occurrence replaced."""
    top = versions.groupBy("name").agg(F.max("version").alias("version"),
                                       F.max_by(F.struct("template", "tags"), "version").alias("top"))
    return top.where(F.contains("top.template", F.lit(find))).select(
        "name", (F.col("version") + 1).cast("int").alias("version"),
        F.replace("top.template", F.lit(find), F.lit(replacement)).alias("template"),
        F.lit(f"Replace '{find}'").alias("commit_message"), "top.tags", F.current_timestamp().alias("created_at"))


def prompt_tenant(name: Column) -> Column:
    """The schema in a three-part prompt name; null without one."""
    return F.get(F.split(name, r"\."), F.lit(1))


def hold_back(decisions: DataFrame, gates: DataFrame) -> DataFrame:
    """Decisions, with a BLOCK for every prompt of a tenant whose gate failed.

    ``gates`` has ``pipeline`` (the tenant), ``gate_passed`` and ``reason``.
    """
    failed = gates.where(~F.col("gate_passed")).select(F.col("pipeline").alias("_tenant"), F.col("reason").alias("_why"))
    joined = decisions.join(failed, prompt_tenant(F.col("prompt_name")) == F.col("_tenant"), "left")
    held = F.col("_tenant").isNotNull()
    return joined.withColumns({"decision": F.when(held, "BLOCK").otherwise(F.col("decision")),
                               "reason": F.when(held, F.col("_why")).otherwise(F.col("reason"))}).drop("_tenant", "_why")


def decide(s: Column, sv: Column, p: Column, pv: Column, has_production: Column,
           min_correctness: float = 0.7) -> tuple[Column, Column]:
    """(decision, reason) by the release rules; the first matching rule wins.

    Scores compare unrounded and print with three decimals (``nan`` for a null score).
    """
    m = str(min_correctness)
    s_txt, p_txt = fmt3(s, "nan"), fmt3(p, "nan")
    sv_txt, pv_txt = sv.cast("string"), pv.cast("string")
    below = s.isNull() | (s < min_correctness)
    wins = p.isNotNull() & (s >= p)
    decision = (F.when(below, F.lit("BLOCK")).when(~has_production, F.lit("PROMOTE"))
                .when(wins, F.lit("PROMOTE")).otherwise(F.lit("BLOCK")))
    reason = (F.when(below, F.concat(F.lit("Staging v"), sv_txt, F.lit(" correctness ("), s_txt,
                                     F.lit(f") below threshold ({m})")))
              .when(~has_production, F.concat(F.lit("No existing production prompt. Staging v"), sv_txt,
                                               F.lit(" meets threshold ("), s_txt, F.lit(f" >= {m})")))
              .when(wins, F.concat(F.lit("Staging v"), sv_txt, F.lit(" ("), s_txt, F.lit(") >= Production v"),
                                   pv_txt, F.lit(" ("), p_txt, F.lit(")")))
              .otherwise(F.concat(F.lit("Staging v"), sv_txt, F.lit(" ("), s_txt, F.lit(") < Production v"),
                                  pv_txt, F.lit(" ("), p_txt, F.lit("). Regression detected."))))
    return decision, reason


def release_candidates(resolved: DataFrame, scores: DataFrame) -> DataFrame:
    """Per name with a resolving staging alias: staging and (resolving) production versions and scores."""
    ok = resolved.where(F.col("error").isNull())
    staging = ok.where(F.col("alias") == "staging").select(F.col("name").alias("prompt_name"),
                                                            F.col("version").alias("sv"))
    production = ok.where(F.col("alias") == "production").select(F.col("name").alias("prompt_name"),
                                                                  F.col("version").alias("pv"))
    sc = scores.select("prompt_name", F.col("prompt_version").alias("_v"), "avg_correctness", "avg_guidelines")
    s = sc.select("prompt_name", F.col("_v").alias("sv"), F.col("avg_correctness").alias("s"),
                  F.col("avg_guidelines").alias("sg"))
    p = sc.select("prompt_name", F.col("_v").alias("pv"), F.col("avg_correctness").alias("p"))
    return (staging.join(production, "prompt_name", "left").join(s, ["prompt_name", "sv"], "left")
            .join(p, ["prompt_name", "pv"], "left"))


def promotion_decisions(candidates: DataFrame, min_correctness: float = 0.7) -> DataFrame:
    """PROMOTE or BLOCK per staged prompt, with scores for the audit trail."""
    decision, reason = decide(F.col("s"), F.col("sv"), F.col("p"), F.col("pv"), F.col("pv").isNotNull(),
                              min_correctness)
    return candidates.select(
        "prompt_name", F.col("sv").cast("bigint").alias("staging_version"),
        F.col("pv").cast("bigint").alias("production_version"), decision.alias("decision"), reason.alias("reason"),
        F.col("s").alias("staging_correctness"), F.col("sg").alias("staging_guidelines"),
        F.when(F.col("pv").isNotNull(), F.col("p")).alias("production_correctness"))


def promote_events(decisions: DataFrame) -> DataFrame:
    """Alias moves for each PROMOTE: save production as ``production_previous``, then move production.

    A re-promotion of the live version moves nothing. Output: name, alias, version, order.
    """
    promote = decisions.where((F.col("decision") == "PROMOTE")
                              & ~F.coalesce(F.col("staging_version") == F.col("production_version"), F.lit(False)))
    prev = F.struct(F.lit("production_previous").alias("alias"), F.col("production_version").cast("int").alias("v"))
    move = F.struct(F.lit("production").alias("alias"), F.col("staging_version").cast("int").alias("v"))
    moves = F.when(F.col("production_version").isNotNull(), F.array(prev, move)).otherwise(F.array(move))
    return (promote.select(F.col("prompt_name").alias("name"), F.posexplode(moves).alias("pos", "m"))
            .select("name", F.col("m.alias").alias("alias"), F.col("m.v").alias("version"),
                    (F.col("pos") + 1).cast("int").alias("order")))


def champions(grades: DataFrame, production: DataFrame) -> DataFrame:
    """The best graded version of each prompt beside the one in production (``name, version``).

    Among equals the version in production wins, else the highest. ``stage`` tells that it is another one.
    """
    live = production.select(F.col("name").alias("prompt_name"), F.col("version").alias("production_version"))
    row = F.struct("score", F.coalesce(F.col("prompt_version") == F.col("production_version"), F.lit(False)).alias("live"),
                   "prompt_version", "documents")
    best = grades.join(live, "prompt_name", "left").withColumn("row", row).groupBy("prompt_name").agg(
        F.max("row").alias("top"), F.max("production_version").alias("production_version"),
        F.max(F.when(F.col("row.live"), F.col("score"))).alias("production_score"))
    return best.select("prompt_name", F.col("top.prompt_version").alias("champion_version"),
                       F.col("top.score").alias("champion_score"), F.col("top.documents").alias("documents"),
                       "production_version", "production_score", (~F.col("top.live")).alias("stage"))


def rollback_events(current: DataFrame) -> DataFrame:
    """Move production back to a registered ``production_previous`` that differs from it."""
    prev = current.where((F.col("alias") == "production_previous") & F.col("known")).select(
        "name", F.col("version").alias("to_version"))
    prod = current.where(F.col("alias") == "production").select("name", F.col("version").alias("from_version"))
    both = prev.join(prod, "name", "left")
    return (both.where(~F.coalesce(F.col("from_version") == F.col("to_version"), F.lit(False)))
            .select("name", F.col("from_version").cast("int"), F.col("to_version").cast("int")))


def with_sequence(moves: DataFrame, events: DataFrame, changed_by: str) -> DataFrame:
    """Alias events for planned moves, numbered above every existing ``seq``.

    Numbers come from the top existing seq (a one-row aggregate) plus a unique increasing
    id per name, so no single task orders all moves; within a name the moves keep their
    order. The result is nondeterministic in its seq values, so write it once.
    """
    top = events.agg(F.coalesce(F.max("seq"), F.lit(0)).alias("_top")).crossJoin(
        moves.agg(F.max("order").alias("_most")))
    names = moves.select("name").distinct().withColumn("_id", F.monotonically_increasing_id())
    return (moves.join(names, "name").crossJoin(F.broadcast(top))
            .select("name", "alias", F.col("version").cast("int"),
                    (F.col("_top") + 1 + F.col("_id") * F.col("_most") + F.col("order") - 1).cast("bigint").alias("seq"),
                    F.current_timestamp().alias("changed_at"), F.lit(changed_by).alias("changed_by")))


def alias_history_asof(audit: DataFrame, events: DataFrame, alias: str = "production") -> DataFrame:
    """Each audit row beside the alias's version as it stood at the row's time (an as-of join).

    Alias history becomes validity intervals (one per distinct change time, carrying the
    version of the largest seq so far). Intervals are cut into UTC days so the join is an
    equi-join on (name, day) plus a range test: each audit row meets at most one interval,
    and a hot prompt's rows spread over its days instead of pairing with all its history.
    """
    moves = events.where(F.col("alias") == alias).select("name", "changed_at", "seq", "version")
    upto = Window.partitionBy("name").orderBy("changed_at").rangeBetween(Window.unboundedPreceding, 0)
    marks = (moves.select("name", "changed_at", F.max(F.struct("seq", "version")).over(upto).alias("best"))
             .dropDuplicates(["name", "changed_at"]))
    nxt = Window.partitionBy("name").orderBy("changed_at")
    intervals = marks.select("name", F.col("changed_at").alias("valid_from"),
                             F.lead("changed_at").over(nxt).alias("valid_to"),
                             F.col("best.version").alias("alias_version"))
    last = audit.agg(F.max("timestamp").alias("_last"))
    days = (intervals.crossJoin(F.broadcast(last))
            .withColumn("day", F.explode(F.sequence(F.to_date("valid_from"),
                                                    F.to_date(F.coalesce("valid_to", F.greatest("_last", "valid_from")))
                                                    ))).drop("_last"))
    rows = audit.select("timestamp", "prompt_name", "production_version", F.to_date("timestamp").alias("_day"))
    cond = ((rows["prompt_name"] == days["name"]) & (rows["_day"] == days["day"])
            & (days["valid_from"] <= rows["timestamp"])
            & (days["valid_to"].isNull() | (rows["timestamp"] < days["valid_to"])))
    joined = rows.join(days, cond, "left")
    return joined.select("timestamp", "prompt_name", "production_version",
                         F.col("alias_version").cast("int").alias("alias_version"),
                         F.col("alias_version").eqNullSafe(F.col("production_version")).alias("agrees"))


def release_sequence_replay(versions: DataFrame, scores: DataFrame, min_correctness: float = 0.7) -> DataFrame:
    """Replay every registered version of each prompt, in version order, through the release rules.

    Production starts empty. Production before a candidate is the best-scoring earlier
    candidate at or above the threshold (ties to the later one): a promotion needs a score at
    or above the live one, so that running maximum is exactly the live version. One window
    per prompt name over its versions replaces a sequential loop.
    """
    cand = (registered_keys(versions).join(
        scores.select(F.col("prompt_name").alias("name"), F.col("prompt_version").alias("version"),
                      F.col("avg_correctness").alias("s")), ["name", "version"], "left"))
    before = Window.partitionBy("name").orderBy("version").rowsBetween(Window.unboundedPreceding, -1)
    live = F.max(F.when(F.col("s") >= min_correctness, F.struct("s", "version"))).over(before)
    staged = cand.withColumn("_live", live)
    decision, reason = decide(F.col("s"), F.col("version"), F.col("_live.s"), F.col("_live.version"),
                              F.col("_live").isNotNull(), min_correctness)
    out = staged.select(F.col("name").alias("prompt_name"), F.col("version").cast("int").alias("candidate_version"),
                        F.col("s").alias("candidate_correctness"),
                        F.col("_live.version").cast("int").alias("production_before"),
                        F.col("_live.s").alias("production_correctness_before"),
                        decision.alias("decision"), reason.alias("reason"))
    return out.withColumn("production_after", F.when(F.col("decision") == "PROMOTE", F.col("candidate_version"))
                          .otherwise(F.col("production_before")))
