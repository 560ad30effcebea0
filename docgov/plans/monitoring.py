"""Monitoring jobs over gate history, release audit and the platform audit log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docgov.config import DEFAULT_AS_OF, SHARED_NAMESPACE
from docgov.operators import monitoring as mon
from docgov.session import prepare
from docgov.sources import catalog
from docgov.sources.schemas import FIRST_READS
from docgov.sources.tables import read_table


def _log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "access_log")


def store_log_by_day(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Copy the audit log to ``out`` partitioned by event day, for lookbacks that prune days.

    Reports accept the copy in place of ``access_log``: with an ``event_date`` column present
    their time filters also filter the partition column.
    """
    prepare(spark)
    return catalog.write_by_day(_log(spark, root), "event_time", out)


def quality_drift(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Hourly quality trend of gate runs over the last 24 hours with an alert status."""
    prepare(spark)
    return mon.quality_drift(read_table(spark, root, "gate_history"), as_of)


def gate_pass_rate_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily gate runs, passes and pass rate per pipeline over the whole history."""
    prepare(spark)
    return mon.gate_pass_rate_daily(read_table(spark, root, "gate_history"))


def blocked_promotions(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Blocked prompt promotions of the last 24 hours, always one row."""
    prepare(spark)
    return mon.blocked_promotions(read_table(spark, root, "release_audit"), as_of)


def access_summary(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF,
                   namespace: str = SHARED_NAMESPACE) -> DataFrame:
    """Who read the namespace's tables in the last 24 hours."""
    prepare(spark)
    return mon.access_summary(_log(spark, root), namespace, as_of)


def recent_access(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF,
                  namespace: str = SHARED_NAMESPACE) -> DataFrame:
    """The latest twenty events on the namespace's tables within the last hour."""
    prepare(spark)
    return mon.recent_access(_log(spark, root), namespace, as_of)


def prompt_change_report(spark: SparkSession, root: str) -> DataFrame:
    """The latest 50 release decisions with rounded scores and authors."""
    prepare(spark)
    return mon.prompt_change_report(read_table(spark, root, "release_audit"),
                                    read_table(spark, root, "prompt_versions"))


def new_accessors(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF,
                  namespace: str = SHARED_NAMESPACE, seen_path: str | None = None) -> DataFrame:
    """User and table pairs first seen in the last 24 hours.

    With ``seen_path``, a table for this namespace, first reads are kept there, and each run reads only the
    log's days since the run before it.
    """
    prepare(spark)
    seen = _first_reads(spark, root, as_of, namespace, seen_path) if seen_path else None
    return mon.new_accessors(_log(spark, root), namespace, as_of, seen=seen)


def _first_reads(spark: SparkSession, root: str, as_of: str, namespace: str, path: str, late: str = "3 DAYS") -> DataFrame:
    """Bring the table of first reads up to ``as_of`` and return it.

    Each run writes a folder of its own, replaced as a whole when it is repeated, with the pairs that are new
    or were read earlier than known. Events may be stored up to ``late`` after their time.
    """
    run_at = dt.datetime.fromisoformat(as_of).strftime("%Y%m%dT%H%M%S")
    known = catalog.read_or_empty(spark, path, FIRST_READS).where(F.col("run_at") < run_at)
    last = known.agg(F.max("run_at")).first()[0]
    since = F.lit(dt.datetime.strptime(last, "%Y%m%dT%H%M%S").isoformat(" ")).cast("timestamp") - F.expr(
        f"INTERVAL {late}") if last else None
    pair = ["user_email", "table_accessed"]
    before = known.groupBy(*pair).agg(F.min("first_read").alias("known"))
    found = mon.first_reads(_log(spark, root).where(F.col("event_time") <= F.lit(as_of).cast("timestamp")), namespace, since)
    new = found.join(before, pair, "left").where("known IS NULL OR first_read < known").drop("known")
    catalog.overwrite_table(new, f"{path}/run_at={run_at}")
    return catalog.read_or_empty(spark, path, FIRST_READS).where(F.col("run_at") <= run_at)


def unusual_access(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF,
                   namespace: str = SHARED_NAMESPACE, factor: int = 3) -> DataFrame:
    """Pairs whose last-day reads far exceed their daily mean of the week before."""
    prepare(spark)
    return mon.unusual_access(_log(spark, root), namespace, as_of, factor)


def access_denied_summary(spark: SparkSession, root: str) -> DataFrame:
    """Denied access attempts per user and object over the whole log."""
    prepare(spark)
    return mon.access_denied_summary(_log(spark, root))


def approx_distinct_readers(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct readers per table and day."""
    prepare(spark)
    return mon.approx_distinct_readers(_log(spark, root))


def approx_busiest_tables(spark: SparkSession, root: str) -> DataFrame:
    """Tables receiving at least 1% of all read events."""
    prepare(spark)
    return mon.busiest_tables(_log(spark, root))


_AS_OF = f"TIMESTAMPTZ '{DEFAULT_AS_OF}+00'"
_NS = SHARED_NAMESPACE
_READS = "('commandSubmit', 'getTable', 'selectFromTable')"
_EVENTS = (
    "(SELECT DISTINCT ON (event_id) event_id, event_time, action_name, user_identity.email AS user_email, "
    "request_params['full_name_arg'] AS table_accessed, request_params['schema_name_arg'] AS schema_accessed, "
    "response.status_code AS status_code FROM access_log)")
_NS_READS = (f"(SELECT * FROM {_EVENTS} WHERE starts_with(table_accessed, '{_NS}.') "
             f"AND action_name IN {_READS})")


def _r3(x: str) -> str:
    return f"round(CAST({x} AS DECIMAL(38, 10)), 3)::DOUBLE"


# DuckDB statements of what each monitoring report returns.
QUALITY_DRIFT_SQL = f"""
SELECT pipeline, eval_hour, num_evaluations, {_r3('c')} AS avg_correctness, {_r3('g')} AS avg_guidelines,
       CASE WHEN c < 0.7 THEN 'ALERT: Quality below threshold' WHEN c < 0.8 THEN 'WARNING: Quality degrading'
            ELSE 'OK' END AS status
FROM (SELECT pipeline, date_trunc('hour', eval_timestamp) AS eval_hour, count(*) AS num_evaluations,
             avg(avg_correctness) FILTER (WHERE NOT isnan(avg_correctness)) AS c,
             avg(avg_guidelines) FILTER (WHERE NOT isnan(avg_guidelines)) AS g
      FROM gate_history WHERE eval_timestamp > {_AS_OF} - INTERVAL 24 HOURS GROUP BY ALL)
"""
BLOCKED_PROMOTIONS_SQL = f"""
SELECT count(*) AS blocked_count,
       coalesce(list_sort(list('v' || staging_version || ': ' || reason)), []) AS block_reasons,
       max(timestamp) AS latest_block
FROM release_audit WHERE decision = 'BLOCK' AND timestamp > {_AS_OF} - INTERVAL 24 HOURS
"""
ACCESS_SUMMARY_SQL = f"""
SELECT user_email, action_name, table_accessed, count(*) AS access_count, min(event_time) AS first_access,
       max(event_time) AS last_access
FROM {_NS_READS} WHERE event_time > {_AS_OF} - INTERVAL 24 HOURS GROUP BY ALL
"""
RECENT_ACCESS_SQL = f"""
SELECT event_time, user_email AS user, action_name, table_accessed, status_code, event_id
FROM {_EVENTS} WHERE starts_with(table_accessed, '{_NS}.') AND event_time > {_AS_OF} - INTERVAL 1 HOUR
ORDER BY event_time DESC, event_id DESC LIMIT 20
"""
PROMPT_CHANGE_REPORT_SQL = f"""
SELECT a.timestamp, a.prompt_name, a.staging_version, a.production_version,
       {_r3('a.staging_correctness')} AS staging_score, {_r3('a.production_correctness')} AS prod_score,
       a.decision, a.reason, v.author
FROM (SELECT * FROM release_audit ORDER BY timestamp DESC, prompt_name ASC, staging_version DESC LIMIT 50) a
LEFT JOIN (SELECT name, version, any_value(tags['author']) AS author FROM prompt_versions GROUP BY ALL) v
  ON a.prompt_name = v.name AND a.staging_version = v.version
"""
NEW_ACCESSORS_SQL = f"""
SELECT user_email, table_accessed, min(event_time) FILTER (WHERE event_time > {_AS_OF} - INTERVAL 24 HOURS)
       AS first_access, count(*) FILTER (WHERE event_time > {_AS_OF} - INTERVAL 24 HOURS) AS access_count
FROM {_NS_READS} WHERE user_email IS NOT NULL GROUP BY ALL
HAVING count(*) FILTER (WHERE event_time <= {_AS_OF} - INTERVAL 24 HOURS) = 0 AND access_count > 0
"""
UNUSUAL_ACCESS_SQL = f"""
SELECT * FROM (
  SELECT user_email, table_accessed,
         count(*) FILTER (WHERE event_time > {_AS_OF} - INTERVAL 24 HOURS) AS recent_count,
         count(*) FILTER (WHERE event_time <= {_AS_OF} - INTERVAL 24 HOURS) AS prior_count
  FROM {_NS_READS} WHERE user_email IS NOT NULL AND event_time > {_AS_OF} - INTERVAL 8 DAYS GROUP BY ALL)
WHERE prior_count > 0 AND 7 * recent_count > 3 * prior_count
"""
ACCESS_DENIED_SUMMARY_SQL = f"""
SELECT user_email, coalesce(table_accessed, schema_accessed) AS object, count(*) AS denied,
       min(event_time) AS first_denied, max(event_time) AS last_denied,
       list_sort(list(DISTINCT action_name)) AS actions
FROM {_EVENTS} WHERE status_code = 403 GROUP BY ALL
"""
APPROX_BUSIEST_TABLES_SQL = f"""
WITH c AS (SELECT table_accessed, count(*) AS events FROM {_EVENTS}
           WHERE action_name IN {_READS} AND table_accessed IS NOT NULL GROUP BY ALL)
SELECT table_accessed, events FROM c WHERE events >= (SELECT sum(events) FROM c) * 0.01
"""
GATE_PASS_RATE_DAILY_SQL = f"""
SELECT pipeline, CAST(eval_timestamp AS DATE) AS day, count(*) AS runs, count_if(gate_passed) AS passed,
       {_r3('count_if(gate_passed) / count(*)')} AS pass_rate,
       min(avg_correctness) FILTER (WHERE NOT isnan(avg_correctness)) AS min_correctness
FROM gate_history GROUP BY ALL
"""
