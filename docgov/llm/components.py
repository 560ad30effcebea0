"""Connected components of an edge table, by alternating large and small stars.

Each step is a grouped minimum (combined before its shuffle) and a join back, so a node with
very many neighbours never gathers in one task, and long chains shrink by a power each round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Link neighbours (larger ones, or the node and its smaller ones) to the least node around."""
    if large:
        near = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    else:
        near = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    least = near.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    if large:
        out = near.where(F.col("v") > F.col("u")).join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    else:
        out = near.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(
            least.select("u", F.col("m").alias("v")))
    return out.where(F.col("u") != F.col("v")).distinct()


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """``node, component`` for every node on an edge; the component is its smallest node.

    Edges with a null end or equal ends are ignored; direction and repeats do not matter. An
    empty table gives an empty result. Rounds are cut from their lineage with reliable
    checkpoints, so a lost executor repeats one round at most.
    """
    current = (edges.select(F.col(left).alias("u"), F.col(right).alias("v"))
               .where(F.col("u") != F.col("v")).distinct().checkpoint())
    state = None
    while True:
        # wrapping sums of hashes tell whether the edge set still changes
        now = current.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v")),
                          F.sum(F.xxhash64("v", "u") % 1_000_003)).first()
        if now == state or not now[0]:
            return current.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
                current.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
        state = now
        current = _star(_star(current, large=True), large=False).checkpoint()
