"""Jobs that change the registry, the current extractions or a landing folder over several steps."""

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from docgov.config import SHARED_PROMPT
from docgov.operators import monitoring as mon
from docgov.operators import releases as rel
from docgov.operators.extraction import LabelLineModel
from docgov.plans import documents, evaluation, releases
from tests.conftest import data_dir


class CountingModel(LabelLineModel):
    """The offline model, with a count of the prompts put to it."""

    def __init__(self, spark):
        self.asked = spark.sparkContext.accumulator(0)

    def complete(self, prompts, template="template"):
        asked = self.asked

        def count(batches):
            for batch in batches:
                asked.add(batch.num_rows)
                yield batch

        return super().complete(prompts.mapInArrow(count, prompts.schema), template)


def test_disclosures_match_brute_force(spark):
    start = dt.datetime(2024, 1, 1, 23, 0)
    at = [start + dt.timedelta(minutes=20 * i) for i in range(12)]  # several hours, ties and both sides of midnight
    reads = [(i, at[(i * 5) % 12], "t" if i % 4 else "u", f"r{i % 3}") for i in range(30)] + [(1, at[5], "t", "r1")]
    records = [(table, when, n) for n, (table, when) in enumerate([(t, w) for t in ("t", "u", "v", None) for w in at])]
    got = mon.record_disclosures(spark.createDataFrame(records, "table_accessed string, extracted_at timestamp, n int"),
                                 spark.createDataFrame(reads, "event_id long, event_time timestamp, table_accessed string, "
                                                              "reader string")).collect()
    seen = {n: [(when, who) for _, when, tbl, who in reads if tbl == table and when >= extracted]
            for table, extracted, n in records}
    assert len(got) == len(records)
    for row in got:
        times = [when for when, _ in seen[row.n]]
        assert (row.readers, row.first_read, row.last_read) == (
            len({who for _, who in seen[row.n]}), min(times, default=None), max(times, default=None))


def test_edits_follow_the_highest_version(spark):
    versions = spark.createDataFrame([("a", 1, "x y x", None), ("a", 2, "x.x", {"k": "v"}), ("b", 1, "x", None),
                                      ("b", 2, "y", None), ("c", 1, None, None)],
                                     "name string, version int, template string, tags map<string,string>")
    got = [(r.name, r.version, r.template, r.tags) for r in rel.edited_versions(versions, "x", "xz").collect()]
    assert got == [("a", 3, "xz.xz", {"k": "v"})]


def test_edit_rollout_registers_stages_and_releases_once(spark, small):
    folder = tempfile.mkdtemp(prefix="edits-")
    registry, events = os.path.join(folder, "registry"), os.path.join(folder, "events")
    model = CountingModel(spark)
    args = {"run_id": "edit", "registry_path": registry, "events_path": events}
    first = releases.prompt_edit_rollout(spark, small, model=model, **args).collect()
    versions = {(r.name, r.version) for r in spark.read.parquet(registry).collect()}
    assert first and {(r.prompt_name, r.staging_version) for r in first} == versions
    moves = {(r.name, r.alias): (r.version, r.seq) for r in spark.read.parquet(events).collect()}
    for r in first:
        assert moves[r.prompt_name, "staging"][0] == r.staging_version
        assert ((r.prompt_name, "production") in moves) == (r.decision == "PROMOTE")
    suites = {r.suite: r.n for r in spark.read.parquet(f"{small}/eval_corpus.parquet").groupBy("suite")
              .agg(F.count_distinct("doc_id").alias("n")).collect()}
    assert model.asked.value == sum(suites.get(r.prompt_name, 0) * (1 + (r.production_version is not None)) for r in first)

    again = releases.prompt_edit_rollout(spark, small, model=model, **args).collect()
    assert sorted(again) == sorted(first) and spark.read.parquet(events).count() == len(moves)
    later = releases.prompt_edit_rollout(spark, small, **{**args, "run_id": "next"}).collect()
    assert {(r.prompt_name, r.staging_version - 1) for r in later} == versions  # builds on what the first run registered


def test_failed_gate_holds_back_its_tenant_alone(spark):
    decisions = spark.createDataFrame([("c.x.p", "PROMOTE", "good"), ("c.y.p", "PROMOTE", "good"), ("p", "BLOCK", "bad")],
                                      "prompt_name string, decision string, reason string")
    gates = spark.createDataFrame([("x", False, "low"), ("y", True, None), ("X", False, "low")],
                                  "pipeline string, gate_passed boolean, reason string")
    got = {r.prompt_name: (r.decision, r.reason) for r in rel.hold_back(decisions, gates).collect()}
    assert got == {"c.x.p": ("BLOCK", "low"), "c.y.p": ("PROMOTE", "good"), "p": ("BLOCK", "bad")}


def test_tenants_are_gated_before_release(spark):
    root = data_dir("odd")
    path = os.path.join(tempfile.mkdtemp(prefix="tenants-"), "events")
    rows = releases.tenant_release_workflow(spark, root, run_id="gated", events_path=path).collect()
    plain = {r.prompt_name: r for r in releases.promotion_decisions(spark, root).collect()}
    assert {r.prompt_name for r in rows} == set(plain)
    for r in rows:
        assert r.tenant == r.prompt_name.split(".")[1]
        assert (r.decision, r.reason) == ((plain[r.prompt_name].decision, plain[r.prompt_name].reason) if r.gate_passed
                                          else ("BLOCK", r.reason))
    assert sorted(releases.tenant_release_workflow(spark, root, run_id="gated", events_path=path).collect()) == sorted(rows)
    with pytest.raises(evaluation.GateFailed):
        releases.tenant_release_workflow(spark, root, run_id="gated", events_path=path, raise_on_fail=True)


def test_only_stale_extractions_are_renewed_and_only_once(spark):
    root = data_dir("odd")
    before = {r.file_path: r for r in documents.gold_latest_by_file(spark, root).collect()}
    staged = {(r.name, r.alias): r for r in releases.resolve_prompts(spark, root).collect()}[SHARED_PROMPT, "staging"]
    model = CountingModel(spark)
    after = {r.file_path: r for r in releases.reextract_after_promotion(spark, root, "renew", model).collect()}
    stale = {f for f, r in before.items() if r.prompt_version != staged.version or r.extraction_error is not None}
    assert after.keys() == before.keys() and {f for f, r in after.items() if r.reextracted} == stale
    assert model.asked.value == len(stale) > 0
    for f, r in after.items():
        assert r.prompt_version == staged.version and r.extraction_error is None and r.full_text == before[f].full_text
        assert f in stale or r[:-1] == tuple(before[f])
    second = releases.reextract_after_promotion(spark, root, "renew again", model)
    assert second.where("reextracted").count() == 0 and model.asked.value == len(stale)


def test_offline_model_reads_each_text_once(spark):
    # made-up prompts for the test
    rows = [("a", "Required fields:\n- isin\n- none\n- isin\n", "Document:\nKIID - x\nISIN: GB1\nFund Name: A\n"),
            ("b", "no list", "Fund Name: B\nRisk Rating: 5 of 7\n")]
    answers = LabelLineModel().complete(spark.createDataFrame(rows, "file_path string, template string, prompt string"))
    plan = answers._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("(?s)Document:") == 1 and "lambda" in plan
    got = {r.file_path: json.loads(r.response) for r in answers.collect()}
    assert got["a"] == {"isin": "GB1", "none": None}
    assert {k: v for k, v in got["b"].items() if v} == {"fund_name": "B", "risk_rating": "5"} and len(got["b"]) == 9
