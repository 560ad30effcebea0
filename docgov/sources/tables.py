"""Reading the service's tables from a root folder.

Each table is Parquet at ``<root>/<name>.parquet`` (a file or a folder of files). Reads
are lazy; callers select columns and filter so Spark prunes and pushes down at the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table; a missing table raises an AnalysisException."""
    return spark.read.parquet(table_path(root, name))
