"""Training corpus from raw documents: five stages, each over all that the one before it kept.

Low-quality documents go, one document of each near-duplicate group stays, documents that
hold benchmark items go, personal data is masked, and what remains becomes token ids.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docgov.llm import decontamination, personal_data, piece_codec, quality_ranker, simhash
from docgov.llm.jobs import piece_model, table
from docgov.session import shared_root


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the ranking learned from ``labels`` puts below its threshold."""
    ranker = quality_ranker.fit(docs, table(spark, sf_dir, "labels"))
    return docs.where(ranker.score(F.col("text")) >= ranker.threshold)


def keep_one_near_duplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    return simhash.keep_one_per_group(docs, shingle=3, max_bits=3)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of ``benchmark``, edited a little or not at all."""
    items = table(spark, sf_dir, "benchmark")
    return docs.where(F.size(decontamination.benchmark_matches(F.col("text"), items)) == 0)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the text by its kind; ``n_chars`` follows the new text."""
    masked = personal_data.mask_personal_data(docs)
    return masked.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else masked


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids in place of the text, their number, and whether decoding them gives the text back."""
    encoded = docs.withColumn("ids", piece_codec.encode(F.col("text"), piece_model()))
    back = piece_codec.decode(F.col("ids"), piece_model())
    return encoded.withColumns({"n_tokens": F.size("ids").cast("long"),
                                "round_trips": back == F.coalesce("text", F.lit(""))}).drop("text")


STAGES = [
    ("quality classifier", keep_good_quality),
    ("SimHash near-dedup", keep_one_near_duplicate),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("PII", mask_personal_data),
    ("SentencePiece encoding and decoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written to the shared folder and read again."""
    docs = table(spark, sf_dir, "documents")
    folder = f"{shared_root(spark)}/corpus_pipeline/{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
