"""Changes asked of the prompt registry: new versions to number and aliases to move."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docgov.config import MAX_TEMPLATE_CHARS
from docgov.operators.releases import registered_keys

OUTCOME = "name string, request_id bigint, version int, previous_version int, error string"


def settle_versions(requests: DataFrame, versions: DataFrame, max_chars: int = MAX_TEMPLATE_CHARS) -> DataFrame:
    """The outcome of each request for a new prompt version, taken one by one in order of ``request_id``.

    A request gets its name's highest version plus 1. It is rejected, using up no number, as
    ``template_too_long``, or as ``version_conflict`` if it counts on another number. Each outcome
    depends on the one before, so the requests of a name pass through one task in order; only
    keys and numbers do, and no more than one batch of them is held at a time.
    """
    top = versions.groupBy("name").agg(F.max("version").alias("top"))
    queue = (requests.select("name", "request_id", "version", (F.length("template") > max_chars).alias("too_long"))
             .join(top, "name", "left").repartition("name").sortWithinPartitions("name", "request_id"))

    def settle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        name, highest = None, 0
        for batch in batches:
            settled = []
            for row in batch.itertuples(index=False):
                if row.name != name:
                    name, highest = row.name, 0 if pd.isna(row.top) else int(row.top)
                asked = None if pd.isna(row.version) else int(row.version)
                error = "template_too_long" if row.too_long else \
                    "version_conflict" if asked not in (None, highest + 1) else None
                settled.append((name, row.request_id, asked if error else highest + 1, highest or None, error))
                highest += error is None
            out = pd.DataFrame(settled, columns=["name", "request_id", "version", "previous_version", "error"])
            yield out.astype({"version": "Int32", "previous_version": "Int32"})

    return queue.mapInPandas(settle, OUTCOME)


def settle_aliases(requests: DataFrame, versions: DataFrame, current: DataFrame) -> DataFrame:
    """The outcome of each requested alias move, taken one by one in order of ``request_id``.

    ``versions`` is the registry and ``current`` has each alias's version before all requests. A
    move to a version that the name doesn't have is rejected as ``version_not_found``.
    """
    known = registered_keys(versions).withColumn("known", F.lit(True))
    earlier = Window.partitionBy("name", "alias").orderBy("request_id").rowsBetween(Window.unboundedPreceding, -1)
    moved = F.last(F.when(F.col("known"), F.col("version")), ignorenulls=True).over(earlier)
    before = current.select("name", "alias", F.col("version").alias("stored"))
    return (requests.select("name", "alias", "request_id", "version").join(known, ["name", "version"], "left")
            .withColumn("moved", moved).join(before, ["name", "alias"], "left")
            .select("name", "alias", "request_id", F.col("version").cast("int"),
                    F.coalesce("moved", "stored").cast("int").alias("previous_version"),
                    F.when(F.col("known").isNull(), F.lit("version_not_found")).alias("error")))
