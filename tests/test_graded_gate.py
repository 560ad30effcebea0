"""The gate replayed with grades, beside plain Python over the same extractions."""

import re
from collections import defaultdict
from fractions import Fraction

import pandas as pd
import pytest

from docgov.operators import evaluation as ev
from docgov.plans import documents as doc_jobs
from docgov.plans import evaluation as jobs
from tests.conftest import data_dir
from tests.test_gate import FIELDS, _iso


def checks(r, places):
    """The four facts and five rules of one extraction."""
    text = r["full_text"]
    facts = [r["doc_type"] in ev.DOC_TYPES, r["isin"] is not None or not re.search(r"\b[A-Z]{2}[A-Z0-9]{10}\b", text),
             _iso(r["doc_date"]), r["jurisdiction"] is not None and r["jurisdiction"].strip().lower() in places]
    rules = [all(r[f] != "" for f in FIELDS if f != "risk_rating"),
             r["isin"] is None or bool(re.fullmatch("[A-Za-z]{2}[A-Za-z0-9]{10}", r["isin"])),
             r["risk_rating"] is None or 1 <= r["risk_rating"] <= 7, _iso(r["doc_date"]),
             all(r[f] is None or r[f].lower() in text.lower() for f in ("fund_name", "isin", "client_name", "ongoing_charges"))]
    failed = r["extraction_error"] is not None
    return [c and not failed for c in facts], [c and not failed for c in rules]


@pytest.mark.parametrize("scale", ["sf0.001", "odd", "sf0.01"])
def test_backtest_equals_plain_grades(spark, scale):
    root = data_dir(scale)
    regions = pd.read_parquet(f"{root}/country_regions.parquet")
    places = {x.strip().lower() for x in [*regions.country, *regions.region]}
    groups = defaultdict(list)
    for r in doc_jobs.gold_extract(spark, root).collect():
        tenant = re.match("/mnt/landing/([^/]+)/", r.file_path)
        groups[tenant and tenant[1], r.extracted_at.date()].append(checks(r.asDict(), places))
    want = {}
    for key, rows in groups.items():
        grades = [Fraction(sum(sum(r[k]) for r in rows), sum(len(r[k]) for r in rows)) for k in (0, 1)]
        strict = [Fraction(sum(all(r[k]) for r in rows), len(rows)) for k in (0, 1)]
        need = (Fraction(7, 10), Fraction(8, 10))
        want[key] = (len(rows), *map(float, grades), all(g >= n for g, n in zip(grades, need)),
                     all(g >= n for g, n in zip(strict, need)))
    found = jobs.graded_gate_backtest(spark, root).collect()
    assert {(r.tenant, r.day): tuple(r)[2:] for r in found} == want
    assert not any(r.strict_passed and not r.gate_passed for r in found)


def grading(grade):
    """A made-up judge that gives every record the same grade."""
    return ev.PandasJudge(lambda records: pd.DataFrame({"verdict": [grade] * len(records), "rationale": "made up"}), "fixed",
                          numeric=True)


@pytest.mark.parametrize("grade, passed", [(0.9, True), (0.5, False), (None, False)])
def test_gates_average_the_numbers_of_a_judge(spark, small, grade, passed):
    yes = ev.PandasJudge(lambda records: pd.DataFrame({"verdict": ["yes"] * len(records), "rationale": ""}), "agrees")
    row = jobs.quality_gate_run(spark, small, correctness_judge=grading(grade), guideline_judge=yes).first()
    assert row.gate_passed is passed and row.avg_guidelines == 1.0
    assert row.avg_correctness == (None if grade is None else pytest.approx(grade))
    days = jobs.graded_gate_backtest(spark, small, correctness_judge=grading(grade), guideline_judge=yes).collect()
    assert days and {r.gate_passed for r in days} == {passed} and not any(r.strict_passed for r in days)


def test_missing_grades_are_skipped(spark):
    scores = spark.createDataFrame([(0.9, "yes"), (None, "yes"), (float("nan"), "yes"), (0.6, "no")], "correctness double, guidelines string")
    row = ev.gate_outcome(scores).first()
    assert (row.num_records, row.avg_correctness, row.avg_guidelines) == (4, 0.75, 0.75)
