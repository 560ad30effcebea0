import os
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from docgov.operators import releases as rel
from docgov.operators.evaluation import PandasJudge
from docgov.plans import releases as jobs
from tests.conftest import data_dir
from tests.oracle import assert_same

SCALES = ["sf0.001", "odd", "sf0.01"]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("job,sql", [
    (jobs.current_aliases, jobs.CURRENT_ALIASES_SQL),
    (jobs.resolve_prompts, jobs.RESOLVE_PROMPTS_SQL),
    (jobs.list_prompts, jobs.LIST_PROMPTS_SQL),
    (jobs.register_prompts, jobs.REGISTER_PROMPTS_SQL),
    (jobs.alias_history_asof, jobs.ALIAS_HISTORY_ASOF_SQL),
], ids=["current", "resolve", "list", "register", "asof"])
def test_registry_reports_match_sql(spark, scale, job, sql):
    root = data_dir(scale)
    assert_same(job(spark, root), root, sql)


def _decide(s, sv, p, pv, has_prod, m=0.7):
    def f(x):
        return "nan" if x is None else f"{x:.3f}"
    if s is None or s < m:
        return "BLOCK", f"Staging v{sv} correctness ({f(s)}) below threshold ({m})"
    if not has_prod:
        return "PROMOTE", f"No existing production prompt. Staging v{sv} meets threshold ({f(s)} >= {m})"
    if p is not None and s >= p:
        return "PROMOTE", f"Staging v{sv} ({f(s)}) >= Production v{pv} ({f(p)})"
    return "BLOCK", f"Staging v{sv} ({f(s)}) < Production v{pv} ({f(p)}). Regression detected."


def test_decision_rules(spark):
    rows = [("a", 1, 0.6, None, None), ("b", 2, 0.7, None, None), ("c", 3, 0.8, 0.8, 1), ("d", 4, 0.8, 0.9, 1),
            ("e", 5, None, None, None), ("f", 6, 0.9, None, 2), ("g", 7, 0.0625 + 0.7, 0.0, 3)]
    cand = spark.createDataFrame(rows, "prompt_name string, sv int, s double, p double, pv int") \
        .withColumn("sg", F.lit(1.0))
    got = {r.prompt_name: (r.decision, r.reason) for r in rel.promotion_decisions(cand).collect()}
    want = {n: _decide(s, sv, p, pv, pv is not None) for n, sv, s, p, pv in rows}
    assert got["g"] == ("PROMOTE", "Staging v7 (0.763) >= Production v3 (0.000)")
    del want["g"]
    got.pop("g")
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_release_decisions_follow_rules(spark, scale):
    root = data_dir(scale)
    resolved = {(r.name, r.alias): r for r in jobs.resolve_prompts(spark, root).collect()}
    from docgov.plans.evaluation import score_versions
    scores = {(r.prompt_name, r.prompt_version): r.avg_correctness for r in score_versions(spark, root).collect()}
    want = {}
    for (name, alias), r in resolved.items():
        if alias != "staging" or r.error is not None:
            continue
        prod = resolved[(name, "production")]
        pv = prod.version if prod.error is None else None
        s, p = scores.get((name, r.version)), scores.get((name, pv)) if pv is not None else None
        want[name] = _decide(s, r.version, p, pv, pv is not None)
    got = {r.prompt_name: (r.decision, r.reason) for r in jobs.promotion_decisions(spark, root).collect()}
    assert got == want


def test_promote_then_rollback_restores_production(spark):
    versions = spark.createDataFrame([("p", v, "t") for v in (1, 2, 3)], "name string, version int, template string")
    events = spark.createDataFrame(
        [("p", "production", 1, 1, None, "x"), ("p", "staging", 2, 2, None, "x")],
        "name string, alias string, version int, seq long, changed_at timestamp, changed_by string")
    decisions = spark.createDataFrame([("p", 2, 1, "PROMOTE")],
                                      "prompt_name string, staging_version long, production_version long, "
                                      "decision string")
    moves = rel.promote_events(decisions)
    assert [(r.alias, r.version, r.order) for r in moves.orderBy("order").collect()] == [
        ("production_previous", 1, 1), ("production", 2, 2)]
    after = events.unionByName(rel.with_sequence(moves, events, "test"))
    cur = rel.current_aliases(after, versions)
    assert {r.alias: r.version for r in cur.collect()}["production"] == 2
    back = rel.rollback_events(cur).collect()
    assert [(r.name, r.from_version, r.to_version) for r in back] == [("p", 2, 1)]
    restored = after.unionByName(rel.with_sequence(
        spark.createDataFrame([("p", "production", 1, 1)], "name string, alias string, version int, order int"),
        after, "test"))
    assert {r.alias: r.version for r in rel.current_aliases(restored, versions).collect()}["production"] == 1


def test_repromotion_moves_nothing(spark):
    decisions = spark.createDataFrame([("p", 2, 2, "PROMOTE"), ("q", 3, None, "PROMOTE"), ("r", 4, 1, "BLOCK")],
                                      "prompt_name string, staging_version long, production_version long, "
                                      "decision string")
    got = [(r.name, r.alias, r.version, r.order) for r in rel.promote_events(decisions).collect()]
    assert got == [("q", "production", 3, 1)]


def test_release_rerun_appends_nothing(spark, small):
    first = jobs.prompt_release_run(spark, small, run_id="rerun-check").collect()
    second = jobs.prompt_release_run(spark, small, run_id="rerun-check").collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, second))


def test_replay_matches_sequential_loop(spark, small):
    from docgov.plans.evaluation import score_versions
    scores = {(r.prompt_name, r.prompt_version): r.avg_correctness for r in score_versions(spark, small).collect()}
    versions = {(r.name, r.version) for r in spark.read.parquet(f"{small}/prompt_versions.parquet").collect()}
    want = {}
    for name in {n for n, _ in versions}:
        live = None
        for v in sorted(x for n, x in versions if n == name):
            s = scores.get((name, v))
            pv, p = live if live else (None, None)
            d, reason = _decide(s, v, p, pv, live is not None)
            want[(name, v)] = (d, reason, pv)
            if d == "PROMOTE":
                live = (v, s)
    got = {(r.prompt_name, r.candidate_version): (r.decision, r.reason, r.production_before)
           for r in jobs.release_sequence_replay(spark, small).collect()}
    assert got == want


def test_references_by_alias_and_version(spark, small):
    versions = spark.read.parquet(f"{small}/prompt_versions.parquet")
    events = spark.read.parquet(f"{small}/alias_events.parquet")
    name = versions.first().name
    refs = spark.createDataFrame([(f"{name}@production",), (f"{name}/1",), (f"{name}/999",), ("nope",),
                                  (f"{name}@nosuch",)], "ref string")
    got = {r.ref: (r.version, r.error) for r in rel.resolve_references(refs, versions, events).collect()}
    cur = {(r.name, r.alias): r for r in jobs.resolve_prompts(spark, small).collect()}
    assert got[f"{name}@production"] == (cur[(name, "production")].version, cur[(name, "production")].error)
    assert got[f"{name}/1"] == (1, None)
    assert got[f"{name}/999"] == (999, "version_not_found")
    assert got["nope"] == (None, "bad_reference")
    assert got[f"{name}@nosuch"] == (None, "alias_not_found")


def test_set_aliases_flags_unknown_versions(spark):
    versions = spark.createDataFrame([("p", 1, "t")], "name string, version int, template string")
    events = spark.createDataFrame([("p", "dev", 1, 5, None, "x")],
                                   "name string, alias string, version int, seq long, changed_at timestamp, "
                                   "changed_by string")
    changes = spark.createDataFrame([("p", "staging", 1), ("p", "production", 7)],
                                    "name string, alias string, version int")
    moves = rel.set_aliases(changes, versions, events, "t").collect()
    out = {(r.alias, r.version): (r.known, r.seq > 5) for r in moves}
    assert out == {("staging", 1): (True, True), ("production", 7): (False, True)}


def test_new_versions_numbered_after_existing(spark):
    import datetime as dt
    registry = spark.createDataFrame([("p", 1), ("p", 2), ("q", 1)], "name string, version int")
    new = spark.createDataFrame([("p", "a", dt.datetime(2024, 1, 2)), ("p", "b", dt.datetime(2024, 1, 1)),
                                 ("r", "c", dt.datetime(2024, 1, 3))],
                                "name string, template string, created_at timestamp")
    got = {(r.name, r.template): r.version for r in rel.number_new_versions(registry, new).collect()}
    assert got == {("p", "b"): 3, ("p", "a"): 4, ("r", "c"): 1}


def test_promotion_and_rollback_share_a_table(spark, small):
    path = os.path.join(tempfile.mkdtemp(prefix="aliases-"), "alias_events")
    before = {r.name: r.version for r in jobs.current_aliases(spark, small).where("alias = 'production'").collect()}
    first = jobs.promote_aliases(spark, small, run_id="one", events_path=path).collect()
    assert first
    assert sorted(jobs.promote_aliases(spark, small, run_id="one", events_path=path).collect()) == sorted(first)
    assert jobs.promote_aliases(spark, small, run_id="two", events_path=path).count() == 0
    moved = {r.name for r in first if r.alias == "production" and r.name in before}
    back = {r.name: r.to_version for r in jobs.rollback_aliases(spark, small, run_id="undo", events_path=path).collect()}
    assert moved and {name: back[name] for name in moved if name in back} == {n: before[n] for n in moved if n in back}
    seqs = [r.seq for r in spark.read.parquet(path).collect()]
    assert len(seqs) == len(set(seqs))


def test_release_audit_survives_a_stop_after_the_moves(spark, small):
    path = os.path.join(tempfile.mkdtemp(prefix="aliases-"), "alias_events")
    want = jobs.promotion_decisions(spark, small).collect()
    jobs.promote_aliases(spark, small, run_id="stopped", events_path=path)  # the release tags its moves alike
    audit = jobs.prompt_release_run(spark, small, run_id="stopped", events_path=path).collect()
    assert {r.prompt_name: r.production_version for r in audit} == {r.prompt_name: r.production_version for r in want}


def test_moves_of_one_name_get_their_own_numbers(spark):
    versions = spark.createDataFrame([("p", 1, "t"), ("p", 2, "t")], "name string, version int, template string")
    events = spark.createDataFrame([], "name string, alias string, version int, seq long, changed_at timestamp, "
                                       "changed_by string")
    changes = spark.createDataFrame([("p", "staging", 2), ("p", "production", 1), ("p", "dev", 2)],
                                    "name string, alias string, version int")
    assert len({r.seq for r in rel.set_aliases(changes, versions, events, "t").collect()}) == 3


def test_release_takes_the_verdicts_of_a_judge(spark, small):
    judge = PandasJudge(lambda rows: pd.DataFrame({"verdict": ["yes"] * len(rows), "rationale": [""] * len(rows)}), "kind")
    path = os.path.join(tempfile.mkdtemp(prefix="judged-"), "alias_events")
    audit = jobs.prompt_release_run(spark, small, run_id="judged", events_path=path, correctness_judge=judge).collect()
    scored = [r for r in audit if r.staging_correctness is not None]
    assert scored and all(r.staging_correctness == 1 and r.decision == "PROMOTE" for r in scored
                          if r.production_version is None or r.production_correctness is not None)
