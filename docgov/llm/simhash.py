"""SimHash near-duplicates through multi-index hashing.

A fingerprint has one bit per majority vote over its shingles' hashes. Two fingerprints that
differ in at most ``max_bits`` bits differ in at most ``max_bits // segments`` bits within one
of their segments. So every fingerprint looks up the small Hamming ball around each of its
segments in a table of segments, and the pairs found are verified on all 64 bits. All of this
runs on distinct fingerprints: copies, however many, are one row there.

Defined results: null texts and texts without words have fingerprint zero and are linked like
any other; repeated rows and ids stay rows of their own; a null id is never a group's smallest
id (a group of null ids alone has a null id). Only the named columns are read.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docgov.llm.components import connected_components
from docgov.session import shared_root

LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
SEED = 42
#: Shingle hashes held at once while votes are summed.
VOTES = 1 << 16


def fingerprint_of(text: bytes | None, shingle: int = 3) -> int:
    """The 64-bit fingerprint of one UTF-8 text (A-Z lower-cased, words cut at ASCII white space)."""
    words = text.translate(LOWER).split() if text else []
    if not words:
        return 0
    count = max(1, len(words) - shingle + 1)
    ones = np.zeros(64, "i8")
    digest = xxhash.xxh64_intdigest
    for start in range(0, count, VOTES):
        parts = words[start:min(start + VOTES, count) + shingle - 1]
        shifted = [parts[i:] for i in range(shingle)] if len(words) >= shingle else [[b" ".join(words)]]
        hashes = np.fromiter((digest(b" ".join(s), SEED) for s in zip(*shifted)), "<u8")
        ones += np.unpackbits(hashes.view("u1").reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype="i8")
    return int(np.packbits(2 * ones > count, bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """``bigint`` holding the text's 64 fingerprint bits."""

    @F.arrow_udf("bigint")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint_of(t, shingle) for t in texts.cast(pa.binary()).to_pylist()], pa.int64())

    return fingerprints(text)


def as_hex(fingerprints: Column) -> Column:
    """16 lower-case hex digits of a fingerprint."""
    return F.lower(F.lpad(F.hex(fingerprints), 16, "0"))


def links(prints: DataFrame, column: str, max_bits: int = 3, segments: int = 2) -> DataFrame:
    """Pairs ``a, b`` of distinct fingerprints that differ in at most ``max_bits`` bits.

    ``prints`` holds distinct fingerprints. Of two different segments only the larger looks
    up the smaller, so a pair is not found from both ends.
    """
    width = 64 // segments
    if width * segments != 64 or segments < 2:
        raise ValueError("segments must divide 64")
    radius = max_bits // segments
    ball = [sum(1 << b for b in bits) for r in range(radius + 1) for bits in combinations(range(width), r)]
    part = [F.shiftrightunsigned(F.col(column), width * s).bitwiseAND(F.lit((1 << width) - 1)) for s in range(segments)]
    table = prints.select(F.col(column).alias("a"), F.posexplode(F.array(*part)).alias("segment", "key"))
    near = (table.select(F.col("a").alias("b"), "segment", F.col("key").alias("own"),
                         F.explode(F.array(*[F.lit(m).cast("long") for m in ball])).alias("flip"))
            .select("b", "segment", "own", F.col("own").bitwiseXOR(F.col("flip")).alias("key"))
            .where(F.col("key") <= F.col("own")))
    found = near.join(table, ["segment", "key"]).where(
        ((F.col("key") < F.col("own")) | (F.col("a") < F.col("b")))
        & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits))
    return found.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _groups(prints: DataFrame, key: str, max_bits: int, segments: int) -> DataFrame:
    """``print, first`` for every distinct fingerprint: the least ``key`` of its whole group."""
    own = prints.groupBy("print").agg(F.min(key).alias("own")).checkpoint()
    joined = connected_components(links(own, "print", max_bits, segments), "a", "b").checkpoint()
    linked = own.join(joined, own["print"] == joined["node"]).select("print", "component", "own")
    least = linked.groupBy("component").agg(F.min("own").alias("least"))
    moved = linked.join(least, "component").select("print", "least")
    return own.join(moved, "print", "left").select("print", F.coalesce("least", "own").alias("first"))


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
                          max_bits: int = 3, segments: int = 2) -> DataFrame:
    """``doc_id, fingerprint, component_id`` per row; the component is its smallest reachable id."""
    shared_root(docs.sparkSession)  # names the checkpoint folder
    prints = docs.select(F.col(id_col).alias("doc_id"), fingerprint(F.col(text_col), shingle).alias("print")).checkpoint()
    groups = _groups(prints, "doc_id", max_bits, segments)
    return prints.join(groups, "print").select("doc_id", as_hex(F.col("print")).alias("fingerprint"),
                                               F.col("first").alias("component_id"))


def keep_one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
                       max_bits: int = 3, segments: int = 2) -> DataFrame:
    """The rows of ``docs`` with one row left of every near-duplicate group, columns unchanged.

    The row with the smallest id stays (null ids come last, ties fall to a hash of the text).
    """
    shared_root(docs.sparkSession)
    key = F.struct(F.col(id_col).alias("id"), F.xxhash64(F.col(text_col)).alias("text_hash"))
    row = F.struct(F.col(id_col).isNull().alias("no_id"), key.alias("key"))
    prints = docs.select(row.alias("row"), fingerprint(F.col(text_col), shingle).alias("print")).checkpoint()
    kept = _groups(prints, "row", max_bits, segments).select(F.col("first.key").alias("key")).distinct()
    packed = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"), key.alias("key"))
    return packed.join(kept, "key", "left_semi").dropDuplicates(["key"]).select("doc.*")
