"""Table writers: create, copy, overwrite, append, and storage facts of a table.

Tables live as Parquet folders under a namespace folder ``<warehouse>/<catalog>/<schema>``;
a Spark database, named by :func:`database_name`, is registered over the same location so SQL
users can query them by name.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docgov.session import shared_root
from docgov.sources.schemas import extend


def namespace_path(warehouse: str, namespace: str) -> str:
    return f"{warehouse.rstrip('/')}/" + "/".join(namespace.split("."))


def database_name(namespace: str) -> str:
    """``catalog__schema`` for ``catalog.schema``: schemas of one name in two catalogs stay apart."""
    return namespace.replace(".", "__")


def ensure_namespace(spark: SparkSession, warehouse: str, namespace: str) -> str:
    """Create the namespace's database if missing; returns its folder."""
    path = namespace_path(warehouse, namespace)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database_name(namespace)}` LOCATION '{path}'")
    return path


def cast_to(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns in its order, cast to its types."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name, metadata=f.metadata) for f in schema.fields])


def create_table(spark: SparkSession, df: DataFrame, warehouse: str, namespace: str, name: str,
                 schema: T.StructType | None = None) -> DataFrame:
    """Drop and recreate a typed table in a namespace and load its rows; loading twice keeps one copy."""
    ns_path = ensure_namespace(spark, warehouse, namespace)
    db = database_name(namespace)
    path = f"{ns_path}/{name}"
    rows = cast_to(df, schema) if schema is not None else df
    spark.sql(f"DROP TABLE IF EXISTS `{db}`.`{name}`")
    rows.write.mode("overwrite").parquet(path)
    spark.sql(f"CREATE TABLE `{db}`.`{name}` USING parquet LOCATION '{path}'")
    return spark.read.parquet(path)


def overwrite_table(df: DataFrame, path: str) -> DataFrame:
    """Replace a table's data and schema."""
    df.write.mode("overwrite").option("mergeSchema", "false").parquet(path)
    return df.sparkSession.read.parquet(path)


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Replace a table by rows that may come from it; the rows returned stay readable when it changes again."""
    shared_root(df.sparkSession)
    rows = df.checkpoint()
    overwrite_table(rows, path)
    return rows


def append_table(df: DataFrame, path: str, schema: T.StructType | None = None) -> None:
    """Append rows, creating the table on first use; rows are cast to ``schema`` when given."""
    rows = cast_to(df, schema) if schema is not None else df
    rows.write.mode("append").parquet(path)


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType, nested: bool = False) -> DataFrame:
    """A table that may not exist yet: its rows, or an empty frame of its schema.

    A ``nested`` table keeps its files in folders below ``path``.
    """
    try:
        return spark.read.schema(schema).option("recursiveFileLookup", str(nested).lower()).parquet(path)
    except Exception as exc:  # a missing path is an empty table
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise


#: Which attempts of which runs were completed.
COMMITS = T.StructType([T.StructField("run_id", T.StringType()), T.StructField("attempt", T.StringType()),
                        T.StructField("committed_at", T.TimestampType())])


def committed_rows(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Rows that runs appended to a table, with their ``run_id``: those of each run's first completed attempt.

    A run that stopped while writing leaves rows that nobody sees; of two runs with one id at the
    same time, one set of rows counts. Rows appended without an attempt count as they are.
    """
    columns = extend(schema, ("run_id", "string"))
    rows = read_or_empty(spark, path, extend(columns, ("attempt", "string")))
    first = read_or_empty(spark, f"{path}_commits", COMMITS).groupBy("run_id").agg(
        F.min(F.struct("committed_at", "attempt"))["attempt"].alias("_first"))
    return (rows.join(first, "run_id", "left").where("attempt IS NULL OR attempt = _first")
            .select(*columns.fieldNames()))


def run_rows(spark: SparkSession, path: str, schema: T.StructType, run_id: str) -> DataFrame:
    """The rows of a table that one run appended, with their ``run_id``."""
    return committed_rows(spark, path, schema).where(F.col("run_id") == run_id)


def append_run(rows: DataFrame, path: str, schema: T.StructType, run_id: str) -> DataFrame:
    """Append one run's rows unless it has completed that before; returns those in the table."""
    spark = rows.sparkSession
    done = read_or_empty(spark, f"{path}_commits", COMMITS).where(F.col("run_id") == run_id)
    if done.isEmpty() and run_rows(spark, path, schema, run_id).isEmpty():
        attempt = uuid.uuid4().hex
        append_table(rows.withColumns({"run_id": F.lit(run_id), "attempt": F.lit(attempt)}), path,
                     extend(schema, ("run_id", "string"), ("attempt", "string")))
        append_table(spark.range(1).select(F.lit(run_id).alias("run_id"), F.lit(attempt).alias("attempt"),
                                           F.current_timestamp().alias("committed_at")), f"{path}_commits", COMMITS)
    return run_rows(spark, path, schema, run_id)


def copy_table(df: DataFrame, path: str, keep_tags: bool = False, tag_key: str = "governance_pii") -> DataFrame:
    """Write a copy of a table to a new location; column tags follow only when asked."""
    cols = []
    for f in df.schema.fields:
        meta = dict(f.metadata or {})
        if not keep_tags:
            meta.pop(tag_key, None)
        cols.append(F.col(f.name).alias(f.name, metadata=meta))
    df.select(cols).write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def table_detail(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Storage facts of a table from its scan metadata: data files, their bytes, and rows."""
    per_file = (spark.read.parquet(path)
                .select(F.col("_metadata.file_path").alias("f"), F.col("_metadata.file_size").alias("size"))
                .groupBy("f").agg(F.count(F.lit(1)).alias("rows"), F.max("size").alias("size")))
    return per_file.agg(
        F.lit(table_name).alias("table_name"),
        F.count(F.lit(1)).alias("num_files"),
        F.coalesce(F.sum("size"), F.lit(0)).cast("bigint").alias("size_bytes"),
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("num_rows"),
    )


def write_by_day(df: DataFrame, time_col: str, path: str, day_col: str = "event_date") -> DataFrame:
    """Store a log partitioned by the UTC day of ``time_col``; lookback filters then prune days.

    Spark deals rows out by day and splits days that are larger than a task should write.
    """
    dated = df.withColumn(day_col, F.to_date(F.col(time_col)))
    dated.hint("rebalance", day_col).write.mode("overwrite").partitionBy(day_col).parquet(path)
    return df.sparkSession.read.parquet(path)
