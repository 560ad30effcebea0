import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from docgov.operators import monitoring as mon
from docgov.plans import monitoring as jobs
from tests.conftest import data_dir
from tests.oracle import assert_same, duck

ORACLES = [
    (jobs.quality_drift, jobs.QUALITY_DRIFT_SQL),
    (jobs.blocked_promotions, jobs.BLOCKED_PROMOTIONS_SQL),
    (jobs.access_summary, jobs.ACCESS_SUMMARY_SQL),
    (jobs.recent_access, jobs.RECENT_ACCESS_SQL),
    (jobs.prompt_change_report, jobs.PROMPT_CHANGE_REPORT_SQL),
    (jobs.new_accessors, jobs.NEW_ACCESSORS_SQL),
    (jobs.unusual_access, jobs.UNUSUAL_ACCESS_SQL),
    (jobs.access_denied_summary, jobs.ACCESS_DENIED_SUMMARY_SQL),
    (jobs.approx_busiest_tables, jobs.APPROX_BUSIEST_TABLES_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLES, ids=[j.__name__ for j, _ in ORACLES])
@pytest.mark.parametrize("scale", ["sf0.001", "odd", "sf0.01"])
def test_reports_match_sql(spark, job, sql, scale):
    root = data_dir(scale)
    assert_same(job(spark, root), root, sql)


def test_drift_status_uses_unrounded_mean(spark):
    t = dt.datetime(2024, 1, 30, 12, 0)
    rows = [(t, "p", 1, 0.6996, 0.9, 0.7, 0.8, True), (t.replace(hour=13), "p", 1, 0.7, float("nan"), 0.7, 0.8, True),
            (t.replace(hour=14), "p", 1, 0.8, None, 0.7, 0.8, True),
            (t.replace(hour=15), "p", 1, float("nan"), 0.5, 0.7, 0.8, True),
            (dt.datetime(2024, 1, 30, 0, 0), "p", 1, 0.1, 0.1, 0.7, 0.8, True)]
    hist = spark.createDataFrame(rows, "eval_timestamp timestamp, pipeline string, num_records long, "
                                       "avg_correctness double, avg_guidelines double, correctness_threshold double, "
                                       "guidelines_threshold double, gate_passed boolean")
    got = {r.eval_hour.hour: (r.avg_correctness, r.avg_guidelines, r.status)
           for r in mon.quality_drift(hist, "2024-01-31 00:00:00").collect()}
    assert got == {12: (0.7, 0.9, "ALERT: Quality below threshold"), 13: (0.7, None, "WARNING: Quality degrading"),
                   14: (0.8, None, "OK"), 15: (None, 0.5, "OK")}


def test_blocked_promotions_always_one_row(spark):
    audit = spark.createDataFrame([], "timestamp timestamp, staging_version long, decision string, reason string")
    (row,) = mon.blocked_promotions(audit, "2024-01-31 00:00:00").collect()
    assert (row.blocked_count, row.block_reasons, row.latest_block) == (0, [], None)


def test_alert_thresholds_test_rounded_values(spark):
    drift = spark.createDataFrame([("p", dt.datetime(2024, 1, 30, 1), 0.7), ("p", dt.datetime(2024, 1, 30, 2), 0.699)],
                                  "pipeline string, eval_hour timestamp, avg_correctness double")
    fails = spark.createDataFrame([(0.1,)], "failure_rate double")
    blocks = spark.createDataFrame([(0,)], "blocked_count long")
    got = {(r.alert, r.value): r.fired for r in mon.evaluate_alerts(drift, fails, blocks).collect()}
    assert got == {("quality_drift", 0.7): False, ("quality_drift", 0.699): True, ("parse_failures", 0.1): False,
                   ("blocked_promotions", 0.0): False}


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_approx_distinct_readers_within_error(spark, scale):
    root = data_dir(scale)
    got = {(r.table_accessed, r.day): r.readers for r in jobs.approx_distinct_readers(spark, root).collect()}
    rows = duck(root).sql("""
        SELECT request_params['full_name_arg'] AS t, CAST(event_time AS DATE)::VARCHAR AS d,
               count(DISTINCT user_identity.email) AS n FROM access_log
        WHERE action_name IN ('commandSubmit', 'getTable', 'selectFromTable')
          AND request_params['full_name_arg'] IS NOT NULL GROUP BY ALL""").fetchall()
    assert len(rows) == len(got)
    for t, d, n in rows:
        est = got[(t, dt.date.fromisoformat(d))]
        assert abs(est - n) <= max(0.05 * n, 1 if n < 20 else 0)


@pytest.mark.parametrize("scale", ["sf0.001", "odd", "sf0.01"])
def test_alerts_match_sql(spark, scale):
    from docgov.plans import alerts
    root = data_dir(scale)
    assert_same(alerts.evaluate_alerts(spark, root), root, alerts.EVALUATE_ALERTS_SQL)
    assert_same(alerts.fired_alerts(spark, root), root, alerts.FIRED_ALERTS_SQL)


def test_namespace_is_a_literal_prefix(spark):
    rows = [(1, dt.datetime(2024, 1, 30, 12), {"email": "u@x"}, "getTable",
             {"full_name_arg": "finance_main.fund_docs.t"}, {"status_code": 200}),
            (2, dt.datetime(2024, 1, 30, 12), {"email": "u@x"}, "getTable",
             {"full_name_arg": "finance_mainXfund_docs.t"}, {"status_code": 200}),
            (3, dt.datetime(2024, 1, 30, 12), {"email": "u@x"}, "getTable",
             {"full_name_arg": "FINANCE_MAIN.FUND_DOCS.T"}, {"status_code": 200}),
            (4, dt.datetime(2024, 1, 30, 12), {"email": "u@x"}, "getTable",
             {"full_name_arg": "finance_main.fund_docs_archive.t"}, {"status_code": 200})]
    log = spark.createDataFrame(rows, "event_id long, event_time timestamp, user_identity struct<email string>, "
                                      "action_name string, request_params map<string,string>, "
                                      "response struct<status_code int>")
    got = [r.table_accessed for r in mon.access_summary(log, "finance_main.fund_docs", "2024-01-31 00:00:00").collect()]
    assert got == ["finance_main.fund_docs.t"]


def test_day_partitioned_log_prunes_and_agrees(spark, small, tmp_path):
    copy = jobs.store_log_by_day(spark, small, str(tmp_path / "log_by_day"))
    base = spark.read.parquet(f"{small}/access_log.parquet")
    for fn in (mon.access_summary, mon.new_accessors, mon.unusual_access, mon.recent_access):
        a = fn(copy, "finance_main.fund_docs", "2024-01-31 00:00:00")
        b = fn(base, "finance_main.fund_docs", "2024-01-31 00:00:00")
        assert sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, b.collect()), key=str)
    plan = mon.access_summary(copy, "finance_main.fund_docs", "2024-01-31 00:00:00")._jdf.queryExecution() \
        .executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*event_date#\d+ >= 2024-01-30", plan)


def test_stored_first_reads_spare_the_old_log(spark, small, tmp_path):
    log, seen = spark.read.parquet(f"{small}/access_log.parquet"), str(tmp_path / "seen")
    days = ["2024-01-20", "2024-01-25", "2024-01-26", "2024-01-31"]
    for before, day in zip([None, *days], days):
        whole, part = tmp_path / f"{day}-whole", tmp_path / f"{day}-part"
        stored = log.where(F.col("event_time") <= F.lit(day).cast("timestamp"))
        stored.write.parquet(f"{whole}/access_log.parquet")
        if before:  # the days before the last run are gone, but for late events
            stored = stored.where(F.col("event_time") > F.lit(before).cast("timestamp") - F.expr("INTERVAL 3 DAYS"))
        stored.write.parquet(f"{part}/access_log.parquet")
        want = sorted(map(tuple, jobs.new_accessors(spark, str(whole), day).collect()))
        for _ in range(2):  # a repeated run changes nothing
            assert sorted(map(tuple, jobs.new_accessors(spark, str(part), day, seen_path=seen).collect())) == want
    assert want
