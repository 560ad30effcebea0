"""Jobs over the training-data tables: ``documents``, ``pages``, ``benchmark`` and ``labels``.

Each takes ``(spark, root)``, reads whole tables under ``root`` and returns one row per
document or page (or per match). The tokenizer file lies on every machine in the folder that
the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docgov.llm import (byte_codec, decontamination, language_id, main_text, personal_data, piece_codec, quality_ranker,
                        quality_rules, simhash, token_counts, web_archive)
from docgov.llm.sampling import fold
from docgov.session import prepare, shared_root
from docgov.sources.tables import read_table

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 4096
BATCH_ROWS = 1000
#: Archives are kept small enough that a few hundred megabytes of pages keep several tasks busy.
ARCHIVE_FILE_BYTES, ARCHIVE_SHARD_BYTES = 64 << 20, 24 << 20


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A table; batches of long texts are kept small in Python workers, unless the session has them smaller."""
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(prepare(spark).conf.get(size)) <= BATCH_ROWS:
        spark.conf.set(size, str(BATCH_ROWS))
    return read_table(spark, root, name)


def piece_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)


def encode_and_decode(spark: SparkSession, root: str) -> DataFrame:
    """Encode every document to SentencePiece ids with an end id, decode them, and digest both."""
    docs = table(spark, root, "documents").select("doc_id", piece_codec.encode(F.col("text"), piece_model()).alias("ids"))
    return docs.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
                       F.sha2(piece_codec.decode(F.col("ids"), piece_model()), 256).alias("decoded_sha256"))


def byte_level_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Encode every document to byte-level BPE ids, decode them, and digest both."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], BYTE_TOKENIZER)
    docs = table(spark, root, "documents").select("doc_id", byte_codec.encode(F.col("text"), path).alias("ids"))
    return docs.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       F.sha2(byte_codec.packed(F.col("ids")), 256).alias("ids_sha256"),
                       F.sha2(byte_codec.decode(F.col("ids"), path), 256).alias("decoded_sha256"))


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context length."""
    docs = table(spark, root, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return (docs.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"),
                        token_counts.token_count(F.col("text"), piece_model()).alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicate_groups(table(spark, root, "documents"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, learned from the labels of four folds in five."""
    docs, labels = table(spark, root, "documents"), table(spark, root, "labels")
    held_out = F.coalesce(fold("doc_id", 5) == 0, F.lit(False))
    ranker = quality_ranker.fit(docs.where(~held_out), labels.where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), ranker.score(F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= ranker.threshold).cast("int")))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from two folds in three."""
    docs = table(spark, root, "documents")
    held_out = F.coalesce(fold("doc_id", 3) == 1, F.lit(False))
    model = language_id.fit(docs.where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), model.predicted(F.col("text")).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"))


def line_first_quality(spark: SparkSession, root: str) -> DataFrame:
    """Counts of every document and whether it stays after line-first cleaning."""
    found = quality_rules.clean_lines(table(spark, root, "documents"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                        failed.alias("base_failed"), (~failed & ~F.col("rejected")).alias("kept"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every place where a document holds a benchmark item, with the edits between them."""
    docs, items = table(spark, root, "documents"), table(spark, root, "benchmark")
    found = docs.select("doc_id", F.explode(decontamination.benchmark_matches(F.col("text"), items)).alias("m"))
    return found.select("doc_id", F.col("m.item").alias("item_id"), "m.edits", "m.start", "m.end")


def personal_data_spans(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    kinds = F.array(*[F.lit(k) for k in personal_data.KINDS])
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])))


def personal_data_findings(spark: SparkSession, root: str) -> DataFrame:
    """Personal data of every document: counts by kind and positions."""
    found = personal_data.find_personal_data(table(spark, root, "documents"))
    counts = [(F.size("fixed") - F.size(F.array_remove("fixed.kind", k))).cast("long").alias(f"n_{kind}")
              for k, kind in enumerate(personal_data.KINDS)]
    return found.select("doc_id", *counts, F.sha2(personal_data_spans(F.col("fixed")), 256).alias("base_sha256"),
                        personal_data_spans(F.col("spans")).alias("spans"))


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to WARC files in a new shared folder and list the records read back from them."""
    pages = table(spark, root, "pages")
    folder = f"{shared_root(spark)}/page_archives/{uuid.uuid4().hex}"
    web_archive.write_archives(pages, folder, file_bytes=ARCHIVE_FILE_BYTES, shard_bytes=ARCHIVE_SHARD_BYTES)
    return web_archive.read_archives(spark, folder, with_payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def page_main_text(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page."""
    text = main_text.main_text(F.col("html"), main_text.default_model())
    return table(spark, root, "pages").select("page_id", "url", text.alias("text")).withColumn(
        "n_chars", F.length("text").cast("long"))
