import datetime as dt
import json
import re

import pandas as pd
import pytest

from docgov.operators import evaluation as ev
from docgov.plans import documents as doc_jobs
from docgov.plans import evaluation as jobs
from tests.conftest import data_dir

SCALES = ["sf0.001", "odd", "sf0.01"]
FIELDS = ["doc_type", "fund_name", "isin", "risk_rating", "ongoing_charges", "doc_date", "client_name",
          "jurisdiction", "compliance_status"]
AS_OF = dt.datetime(2024, 1, 31)


def _sample(spark, root):
    rows = [r.asDict() for r in doc_jobs.gold_extract(spark, root).collect()]
    recent = [r for r in rows if r["extracted_at"] > AS_OF - dt.timedelta(hours=24)]
    recent.sort(key=lambda r: (r["file_path"], -r["parsed_at"].timestamp()))
    recent.sort(key=lambda r: r["extracted_at"], reverse=True)
    return recent[:100]


@pytest.mark.parametrize("scale", SCALES)
def test_gate_sample_is_top_100_with_ties_broken(spark, scale):
    root = data_dir(scale)
    want = [(r["file_path"], r["parsed_at"]) for r in _sample(spark, root)]
    got = [(r.file_path, r.parsed_at) for r in jobs.gate_sample(spark, root).collect()]
    assert sorted(got) == sorted(want)


def _iso(v):
    if v is None:
        return True
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", v):
        return False
    try:
        dt.date.fromisoformat(v)
        return True
    except ValueError:
        return False


@pytest.mark.parametrize("scale", SCALES)
def test_gate_scores_match_brute_force(spark, scale):
    root = data_dir(scale)
    regions = pd.read_parquet(f"{root}/country_regions.parquet")
    places = {x.strip().lower() for x in list(regions.country) + list(regions.region)}
    want = {}
    for r in _sample(spark, root):
        text = r["full_text"]
        ok = r["extraction_error"] is None
        facts = (r["doc_type"] in ("KIID", "Fund Factsheet", "Trade Confirmation", "Compliance Report", "Other")
                 and (r["isin"] is not None or not re.search(r"\b[A-Z]{2}[A-Z0-9]{10}\b", text))
                 and _iso(r["doc_date"])
                 and r["jurisdiction"] is not None and r["jurisdiction"].strip().lower() in places)
        rules = (all(r[f] != "" for f in FIELDS if f != "risk_rating")
                 and (r["isin"] is None or re.fullmatch(r"[A-Za-z]{2}[A-Za-z0-9]{10}", r["isin"]) is not None)
                 and (r["risk_rating"] is None or 1 <= r["risk_rating"] <= 7)
                 and _iso(r["doc_date"])
                 and all(r[f] is None or r[f].lower() in text.lower()
                         for f in ("fund_name", "isin", "client_name", "ongoing_charges")))
        want[(r["file_path"], r["parsed_at"])] = ("yes" if ok and facts else "no", "yes" if ok and rules else "no")
    got = {(r.file_path, r.parsed_at): (r.correctness, r.guidelines)
           for r in jobs.gate_scores_offline(spark, root).collect()}
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_gate_records_shape(spark, scale):
    root = data_dir(scale)
    sample = {(r["file_path"], r["parsed_at"]): r for r in _sample(spark, root)}
    for rec in jobs.gate_records(spark, root).collect():
        src = sample[(rec.file_path, rec.parsed_at)]
        assert rec.query == "Extract structured data from this document: " + src["full_text"][:500] + "..."
        body = json.loads(rec.response)
        assert list(body) == FIELDS
        assert body["risk_rating"] == (None if src["risk_rating"] is None else str(src["risk_rating"]))
        assert body["fund_name"] == src["fund_name"]
        assert rec.expected_facts == list(ev.GATE_FACTS) and rec.source_text == src["full_text"]


@pytest.mark.parametrize("scale", SCALES)
def test_quality_gate_run(spark, scale):
    root = data_dir(scale)
    scores = jobs.gate_scores_offline(spark, root).collect()
    (row,) = jobs.quality_gate_run(spark, root).collect()
    n = len(scores)
    assert row.num_records == n
    if n == 0:
        assert (row.gate_passed, row.reason) == (True, "no_data")
        return
    c = sum(s.correctness == "yes" for s in scores) / n
    g = sum(s.guidelines == "yes" for s in scores) / n
    assert row.avg_correctness == pytest.approx(c) and row.avg_guidelines == pytest.approx(g)
    assert row.gate_passed == (c >= 0.7 and g >= 0.8)
    parts = []
    if c < 0.7:
        parts.append(f"Correctness {c:.3f} < 0.7")
    if g < 0.8:
        parts.append(f"Guidelines {g:.3f} < 0.8")
    assert row.reason == ("; ".join(parts) or None)


def test_gate_takes_the_verdicts_of_a_judge(spark):
    root = data_dir("sf0.01")
    judge = ev.PandasJudge(lambda rows: pd.DataFrame({"verdict": ["yes"] * len(rows), "rationale": [""] * len(rows)}), "kind")
    (offline,), (judged,) = (jobs.quality_gate_run(spark, root, correctness_judge=j).collect() for j in (None, judge))
    assert judged.num_records == offline.num_records > 0
    assert judged.avg_correctness == 1 and judged.avg_guidelines == offline.avg_guidelines


def test_gate_outcome_edges(spark):
    def outcome(rows):
        df = spark.createDataFrame(rows, "correctness string, guidelines string")
        return ev.gate_outcome(df).collect()[0]

    empty = outcome([])
    assert (empty.num_records, empty.gate_passed, empty.reason, empty.avg_correctness) == (0, True, "no_data", None)
    exact = outcome([("yes", "yes")] * 7 + [("no", "yes")] * 1 + [("no", "no")] * 2)
    assert exact.gate_passed and exact.reason is None
    miss = outcome([("yes", "no"), (None, "yes")])
    assert not miss.gate_passed and miss.reason == "Correctness 0.500 < 0.7; Guidelines 0.500 < 0.8"


def test_gate_job_raises_after_recording(spark, small, tmp_path):
    from docgov.session import job_dir
    try:
        jobs.quality_gate_run(spark, small, raise_on_fail=True, min_correctness=1.01)
    except jobs.GateFailed:
        pass
    else:
        pytest.skip("sample empty at this scale")
    history = spark.read.parquet(f"{job_dir(spark, 'quality_gate', small)}/gate_history")
    assert history.where("NOT gate_passed AND correctness_threshold = 1.01").count() >= 1


def test_empty_sample_can_fail(spark):
    df = spark.createDataFrame([], "correctness string, guidelines string")
    row = ev.gate_outcome(df, on_empty="fail").collect()[0]
    assert (row.gate_passed, row.reason) == (False, "no_data")


def test_aggregate_scores_formats(spark):
    verdicts = spark.createDataFrame([("yes",), ("no",), (None,)], "`c/value` string")
    assert ev.aggregate_scores(verdicts, "c").first()[0] == pytest.approx(1 / 3)
    scores = spark.createDataFrame([(1.0,), (0.0,), (None,), (float("nan"),)], "`c/score` double")
    assert ev.aggregate_scores(scores, "c").first()[0] == pytest.approx(0.5)
    assert ev.aggregate_scores(verdicts, "other").first()[0] == 0.0
    nulls = spark.createDataFrame([(None,)], "`c/score` double")
    assert ev.aggregate_scores(nulls, "c").first()[0] is None
