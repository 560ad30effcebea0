"""The best version of each prompt by partial credit, and its staging."""

from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from docgov.operators import evaluation as ev
from docgov.operators import releases as rel
from docgov.plans import evaluation, releases
from tests.conftest import data_dir


def plain_champions(pairs, live):
    grades = defaultdict(list)
    for p in pairs:
        if p.facts:
            grades[p.prompt_name, p.prompt_version].append(Fraction(p.facts_met, p.facts))
    scores = defaultdict(dict)
    for (name, version), got in grades.items():
        mean = sum(got) / len(got)
        exact = Decimal(mean.numerator) / Decimal(mean.denominator)
        scores[name][version] = float(exact.quantize(Decimal("0.000001"), ROUND_HALF_UP))
    for name, by_version in scores.items():
        now = live.get(name)
        best = max(by_version, key=lambda v: (by_version[v], v == now, v))
        yield name, best, by_version[best], len(grades[name, best]), now, by_version.get(now), best != now


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_champions_match_plain_reading_and_are_staged_once(spark, scale, tmp_path):
    root, events = data_dir(scale), str(tmp_path / "events")
    rows = sorted(map(tuple, releases.prompt_champion_run(spark, root, run_id=f"test-{scale}", events_path=events).collect()))
    live = {r.name: r.version for r in releases.resolve_prompts(spark, root).where(
        "alias = 'production' AND error IS NULL").collect()}
    assert rows and rows == sorted(plain_champions(evaluation.fact_correctness_offline(spark, root).collect(), live))
    moves = {(r.name, r.alias, r.version) for r in spark.read.parquet(events).collect()}
    assert moves == {(r[0], "staging", r[1]) for r in rows if r[6]}
    again = releases.prompt_champion_run(spark, root, run_id=f"test-{scale}", events_path=events)
    assert sorted(map(tuple, again.collect())) == rows and spark.read.parquet(events).count() == len(moves)


def test_ties_and_missing_grades(spark):
    graded = spark.createDataFrame(
        [("a", 1, 0.5), ("a", 2, 0.5), ("a", 3, None), ("b", 1, 1.0), ("b", 2, 1.0), ("c", 1, float("nan")), ("d", 4, 0.25)],
        "prompt_name string, prompt_version int, correctness double")
    live = spark.createDataFrame([("a", 1), ("d", 9)], "name string, version int")
    got = {r.prompt_name: tuple(r)[1:] for r in rel.champions(ev.version_grades(graded), live).collect()}
    assert got == {"a": (1, 0.5, 1, 1, 0.5, False), "b": (2, 1.0, 1, None, None, True), "d": (4, 0.25, 1, 9, None, True)}


def test_a_judge_replaces_the_facts(spark, small):
    judge = ev.PandasJudge(lambda records: records.assign(verdict=0.25, rationale="fixed"), "fixed", numeric=True)
    got = evaluation.grade_versions(spark, small, judge)
    assert got.select(F.min("score"), F.max("score")).first() == (0.25, 0.25)
