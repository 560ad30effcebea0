"""Rounding and number formatting shared by reports and decisions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round3(c: Column) -> Column:
    """Round half up to three decimals (Spark rounds the decimal form of a double)."""
    return F.round(c, 3)


def fmt3(c: Column, null_text: str | None = None) -> Column:
    """Three-decimal text of a number, rounded half up; ``null_text`` stands for null."""
    text = F.format_string("%.3f", F.round(c, 3))
    if null_text is None:
        return text
    return F.when(c.isNull(), F.lit(null_text)).otherwise(text)


def nan_to_null(c: Column) -> Column:
    """NaN becomes null, so means skip it and comparisons fail on it."""
    return F.when(F.isnan(c), F.lit(None)).otherwise(c)


def share(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double, null when the denominator is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
