"""Small helpers shared by operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast ``df`` only after checking that it holds at most ``max_rows`` rows.

    Beyond the bound the frame is returned as is and the planner (with AQE's runtime
    statistics) picks the join strategy.
    """
    if df.isStreaming:
        return df
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def cutoff(as_of: str, interval: str):
    """The strict lower bound ``as_of - interval`` of a lookback, as a timestamp Column."""
    return F.to_timestamp(F.lit(as_of)) - F.expr(f"INTERVAL {interval}")
