"""Folds and bounded training samples that do not depend on how a table is stored."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def fold(id_col: Column | str, folds: int) -> Column:
    """``crc32`` of the id as text, modulo ``folds``; null for a null id."""
    return F.crc32(F.col(id_col).cast("string") if isinstance(id_col, str) else id_col.cast("string")) % folds


def bounded_sample(rows: DataFrame, by: str, size: int) -> DataFrame:
    """At most ``size`` distinct rows of every value of ``by``, chosen by a hash of the row.

    Meant for narrow rows (an id and a label). Each task keeps its own first ``size`` rows per
    value before any shuffle, so a frequent value does not gather in one task.
    """
    order = Window.partitionBy(by).orderBy(F.xxhash64(*rows.columns), *rows.columns)
    return rows.distinct().withColumn("sample_rank", F.row_number().over(order)).where(
        F.col("sample_rank") <= size).drop("sample_rank")
