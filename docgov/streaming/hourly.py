"""Continuously maintained hourly reports.

Results are Parquet tables partitioned by UTC day; each micro-batch rewrites only the days
it touched (dynamic partition overwrite), so a replayed batch rewrites the same values.
Rows are shuffled by day before each partitioned write, so every day gets one file per
batch instead of one per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docgov.sources import catalog

DAY_KEY = "day_key"

#: Most partitions of the state of hourly counters.
STATE_PARTITIONS = 16


def _day_key(c):
    return F.date_format(c, "yyyyMMdd")


def _overwrite_days(df: DataFrame, path: str) -> None:
    (df.repartition(DAY_KEY).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(DAY_KEY).parquet(path))


def parse_failures_hourly(silver_stream: DataFrame, result_path: str, checkpoint: str) -> None:
    """Hourly totals and failures of silver rows, kept up to date as rows arrive.

    A stateful streaming aggregation (state: two counters per hour) in update mode. Each
    batch merges its updated hours into their days' stored rows and overwrites those day
    partitions. Late rows update their own hour.
    """
    counts = (silver_stream.groupBy(F.date_trunc("hour", "parsed_at").alias("hour"))
              .agg(F.count(F.lit(1)).alias("total_docs"), F.count("parse_error").alias("failed_docs")))

    spark = silver_stream.sparkSession
    schema = T.StructType([T.StructField("hour", T.TimestampType()), T.StructField("total_docs", T.LongType()),
                           T.StructField("failed_docs", T.LongType()), T.StructField(DAY_KEY, T.StringType())])

    def write(batch: DataFrame, batch_id: int) -> None:
        updated = batch.withColumn(DAY_KEY, _day_key(F.col("hour"))).persist()
        days = [r[0] for r in updated.select(DAY_KEY).distinct().collect()]
        if days:
            kept = (catalog.read_or_empty(spark, result_path, schema).where(F.col(DAY_KEY).isin(days))
                    .join(updated.select("hour"), "hour", "left_anti"))
            # the merge reads the partitions it replaces, so it is checkpointed to shared storage first
            merged = kept.unionByName(updated.select(*schema.fieldNames())).checkpoint(eager=True)
            _overwrite_days(merged, result_path)
        updated.unpersist()

    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    # two counters an hour need few state files; a stream keeps the settings it starts with
    spark.conf.set("spark.sql.shuffle.partitions", str(min(int(partitions), STATE_PARTITIONS)))
    try:
        q = (counts.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
    q.awaitTermination()


ACCESS_EVENT = T.StructType([
    T.StructField("event_id", T.LongType()), T.StructField("event_time", T.TimestampType()),
    T.StructField("action_name", T.StringType()), T.StructField("user_email", T.StringType()),
    T.StructField("status_code", T.IntegerType()), T.StructField("hour", T.TimestampType()),
    T.StructField(DAY_KEY, T.StringType()),
])


def access_hourly(log_stream: DataFrame, events_path: str, result_path: str, checkpoint: str) -> None:
    """Hourly events, distinct users and denials per action, maintained from the audit stream.

    Distinct counts need the events themselves, so each batch appends its not-yet-stored
    events (de-duplicated by ``event_id`` against the days it touches) to an events table
    partitioned by day, then recomputes and overwrites only those days' hourly counts.
    Events arriving days late land in their own hour; a replayed batch stores nothing twice.
    """
    spark = log_stream.sparkSession

    def write(batch: DataFrame, batch_id: int) -> None:
        ev = (batch.select("event_id", "event_time", "action_name",
                           F.col("user_identity.email").alias("user_email"),
                           F.col("response.status_code").alias("status_code"))
              .distinct()
              .withColumn("hour", F.date_trunc("hour", "event_time"))
              .withColumn(DAY_KEY, _day_key(F.col("hour")))).persist()
        touched = [r[0] for r in ev.select(DAY_KEY).distinct().collect()]
        if not touched:
            ev.unpersist()
            return
        stored = catalog.read_or_empty(spark, events_path, ACCESS_EVENT).where(F.col(DAY_KEY).isin(touched))
        new = ev.join(stored.select("event_id", DAY_KEY), ["event_id", DAY_KEY], "left_anti")
        # rows go by day, and Spark splits days that are larger than a task should write
        (new.select(*ACCESS_EVENT.fieldNames()).hint("rebalance", DAY_KEY)
         .write.mode("append").partitionBy(DAY_KEY).parquet(events_path))
        hours = spark.read.schema(ACCESS_EVENT).parquet(events_path).where(F.col(DAY_KEY).isin(touched))
        counts = (hours.groupBy(DAY_KEY, "hour", "action_name")
                  .agg(F.count(F.lit(1)).alias("events"), F.count_distinct("user_email").alias("users"),
                       F.count_if(F.col("status_code") == 403).alias("denied")))
        _overwrite_days(counts, result_path)
        ev.unpersist()

    q = (log_stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def read_hourly(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return catalog.read_or_empty(spark, path, T.StructType(schema.fields + [T.StructField(DAY_KEY, T.StringType())])) \
        .drop(DAY_KEY)
