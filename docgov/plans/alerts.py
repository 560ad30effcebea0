"""Scheduled alert evaluation over the monitoring reports.

Drift is checked hourly, parse failures every 30 minutes, blocked promotions hourly and
access daily; a scheduler runs this job at those cadences and hands the fired rows to
notification. The job itself only returns rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docgov.config import DEFAULT_AS_OF
from docgov.operators import monitoring as mon
from docgov.plans import documents, monitoring


def evaluate_alerts(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Quality-drift, parse-failure and blocked-promotion alert rows, each with whether it fires."""
    return mon.evaluate_alerts(monitoring.quality_drift(spark, root, as_of),
                               documents.parse_failure_rate(spark, root, as_of),
                               monitoring.blocked_promotions(spark, root, as_of))


def fired_alerts(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Only the alerts that fire, for the notification step."""
    return evaluate_alerts(spark, root, as_of).where("fired")


def _alerts_sql() -> str:
    from docgov.plans.documents import PARSE_FAILURE_RATE_SQL
    from docgov.plans.monitoring import BLOCKED_PROMOTIONS_SQL, QUALITY_DRIFT_SQL
    return f"""
SELECT 'quality_drift' AS alert, pipeline, eval_hour, avg_correctness AS value, 0.7 AS threshold,
       coalesce(avg_correctness < 0.7, false) AS fired FROM ({QUALITY_DRIFT_SQL})
UNION ALL
SELECT 'parse_failures', NULL, NULL, failure_rate, 0.1, coalesce(failure_rate > 0.1, false)
FROM ({PARSE_FAILURE_RATE_SQL})
UNION ALL
SELECT 'blocked_promotions', NULL, NULL, blocked_count, 0.0, blocked_count > 0 FROM ({BLOCKED_PROMOTIONS_SQL})
"""


# DuckDB statements of the alert rows, built from the statements of the three reports.
EVALUATE_ALERTS_SQL = _alerts_sql()
FIRED_ALERTS_SQL = f"SELECT * FROM ({EVALUATE_ALERTS_SQL}) WHERE fired"
