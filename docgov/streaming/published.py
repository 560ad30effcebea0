"""Tables published from a stage whose rows may be taken back later."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docgov.session import shared_root
from docgov.sources import catalog


def publish_changes(changes: DataFrame, path: str, checkpoint: str, view: Callable[[DataFrame], DataFrame]) -> None:
    """Keep a table of ``view`` of the rows that stand, from a stream of new and taken-back gold rows.

    The table has one folder per gold batch. New rows replace their own folder, so a repeated
    micro-batch adds nothing twice; a folder that held rows taken back is rewritten without them.
    """
    def apply(batch: DataFrame, _: int) -> None:
        spark = batch.sparkSession
        shared_root(spark)
        gone = batch.where("taken_back IS NOT NULL").select("file_path", "parsed_at", F.col("taken_back").alias("batch"))
        rows = view(batch.where("taken_back IS NULL")).join(gone, ["file_path", "parsed_at", "batch"], "left_anti")
        hidden = ("taken_back", "response_id", "valid_extraction", "no_extract_error")
        (rows.drop(*hidden).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch")
         .parquet(path))
        for (name,) in gone.select("batch").distinct().collect():  # no more than gold has batches
            folder = f"{path}/batch={name}"
            held = catalog.read_or_empty(spark, folder, rows.drop(*hidden, "batch").schema)
            left = held.join(gone.where(F.col("batch") == name), ["file_path", "parsed_at"], "left_anti")
            catalog.replace_table(left, folder)

    query = (changes.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
