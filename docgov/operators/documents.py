"""Document pipeline operators: bronze files, parsing, silver text and expectations.

Every function takes and returns DataFrames and works the same on a batch frame and on a
streaming one, so a triggered stream and a batch backfill share one definition.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from datetime import datetime

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docgov.config import MIN_TEXT_CHARS
from docgov.sources.schemas import PARSED

# ---------------------------------------------------------------------------------------------------------------
# Bronze


def from_binary_files(df: DataFrame, strip_prefix: str | None = None) -> DataFrame:
    """Map Spark's ``binaryFile`` rows to landed-file columns.

    ``strip_prefix`` removes a storage prefix (such as ``file:/mnt/store``) so paths read
    as the landing area names them.
    """
    path = F.col("path")
    if strip_prefix:
        path = F.when(path.startswith(strip_prefix), F.substring(path, len(strip_prefix) + 1, 1 << 30)).otherwise(path)
    return df.select(path.alias("file_path"), F.col("content"), F.col("modificationTime").alias("file_modified_at"),
                     F.col("length").alias("file_size_bytes"))


def bronze(files: DataFrame, ingested_at: datetime | None = None) -> DataFrame:
    """One row per file with at least one byte, with bytes, file facts and the ingest time.

    The ingest time is that of the batch, or ``ingested_at`` for every batch of a run. With one time
    Spark compiles a stream's code once; a new time in each trigger makes it compile anew.
    """
    time = F.current_timestamp() if ingested_at is None else F.lit(ingested_at)
    return (files.where(F.col("file_size_bytes") > 0)
            .select("file_path", "content", "file_modified_at", "file_size_bytes", time.alias("ingested_at")))


# ---------------------------------------------------------------------------------------------------------------
# Parsers: DataFrame(file_path, content, ...) -> same rows plus parsed, parser_version, parsed_at


class StoredParser:
    """Parses recorded by an external document parser, looked up by file path.

    A file parsed twice yields two rows; a file never parsed yields none. Results may be
    recorded after the file has landed.
    """

    recorded = True

    def __init__(self, parses: DataFrame):
        self.parses = parses.select("file_path", "parsed", "parser_version", "parsed_at")

    def parse(self, files: DataFrame) -> DataFrame:
        return files.drop("content").join(self.parses, "file_path", "inner")


_HTML_ENTITIES = {"&nbsp;": " ", "&lt;": "<", "&gt;": ">", "&quot;": '"', "&#39;": "'", "&amp;": "&"}


def html_to_text(html: Column) -> Column:
    """Visible text of an HTML page: scripts, styles and tags removed, common entities decoded."""
    t = F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1\s*>", "")
    t = F.regexp_replace(t, r"(?is)<br\s*/?>|</(p|div|h[1-6]|li|tr|title)\s*>", "\n\n")
    t = F.regexp_replace(t, r"(?s)<[^>]*>", "")
    for entity, char in _HTML_ENTITIES.items():
        t = F.replace(t, F.lit(entity), F.lit(char))
    return t


class NativeTextParser:
    """Built-in parser for text and HTML files, written in Spark expressions.

    Text is decoded as UTF-8; HTML (``.html``/``.htm``) is reduced to visible text. Blocks
    separated by blank lines become elements (the first a ``title``), and form feeds mark
    pages. Bytes that are not valid UTF-8 (for instance a binary PDF) give an error row
    instead of failing the job.
    """

    version = "native-text-1"

    def parse(self, files: DataFrame) -> DataFrame:
        raw = F.call_function("try_validate_utf8", F.col("content").cast("string"))
        is_html = F.lower(F.col("file_path")).rlike(r"\.html?$")
        text = F.when(is_html, html_to_text(raw)).otherwise(raw)
        blocks = F.filter(F.split(text, r"\r?\n(?:[ \t]*\r?\n)+"), lambda b: F.length(F.trim(b)) > 0)
        elements = F.transform(blocks, lambda b, i: F.struct(
            b.alias("content"), F.when(i == 0, F.lit("title")).otherwise(F.lit("text")).alias("type")))
        pages = (F.length(text) - F.length(F.replace(text, F.lit("\f"), F.lit("")))) + 1
        parsed = F.when(raw.isNull(), F.struct(
            F.lit(None).cast(PARSED["document"].dataType).alias("document"),
            F.struct(F.lit("unsupported or corrupt content").alias("message")).alias("error"),
        )).otherwise(F.struct(
            F.struct(elements.alias("elements"), pages.cast("int").alias("page_count")).alias("document"),
            F.lit(None).cast(PARSED["error"].dataType).alias("error"),
        ))
        return files.select(*[c for c in files.columns if c != "content"], parsed.cast(PARSED).alias("parsed"),
                            F.lit(self.version).alias("parser_version"), F.current_timestamp().alias("parsed_at"))


ParseFn = Callable[[bytes, str], dict]


class PandasParser:
    """Adapter for a per-file Python parser (for formats Spark cannot decode, such as PDF).

    ``fn(content, file_path)`` returns ``{"elements": [{"content", "type"}], "page_count"}``;
    an exception becomes that row's error. Files are hash-partitioned by path into
    ``partitions`` tasks first (when given) so large files spread out; Arrow batch size
    (``spark.sql.execution.arrow.maxRecordsPerBatch``) bounds the rows held per batch.
    """

    def __init__(self, fn: ParseFn, version: str, partitions: int | None = None):
        self.fn, self.version, self.partitions = fn, version, partitions

    def parse(self, files: DataFrame) -> DataFrame:
        if self.partitions:
            files = files.repartition(self.partitions, "file_path")
        fn, version = self.fn, self.version
        keep = [c for c in files.columns if c != "content"]
        out_schema = T.StructType(files.select(*keep).schema.fields + [
            T.StructField("parsed", PARSED), T.StructField("parser_version", T.StringType()),
            T.StructField("parsed_at", T.TimestampType())])

        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for pdf in batches:
                results = []
                for content, path in zip(pdf["content"], pdf["file_path"]):
                    try:
                        doc = fn(bytes(content), path)
                        results.append({"document": {"elements": doc.get("elements", []),
                                                     "page_count": doc.get("page_count")}, "error": None})
                    except Exception as exc:  # a bad file is an error row, never a failed task
                        results.append({"document": None, "error": {"message": str(exc) or type(exc).__name__}})
                out = pdf[keep].copy()
                out["parsed"] = results
                out["parser_version"] = version
                out["parsed_at"] = pd.Timestamp.now(tz="UTC")
                yield out

        return files.mapInPandas(run, out_schema)


# ---------------------------------------------------------------------------------------------------------------
# Silver


def assemble_text(parsed: Column) -> Column:
    """Element contents in order, nulls skipped, joined by a blank line; '' without content."""
    return F.coalesce(F.concat_ws("\n\n", parsed["document"]["elements"]["content"]), F.lit(""))


def silver_with_parse(parsed_files: DataFrame) -> DataFrame:
    """Silver columns plus the raw ``parsed`` value that the silver rules inspect."""
    return parsed_files.select(
        "file_path",
        assemble_text(F.col("parsed")).alias("full_text"),
        F.col("parsed.document.page_count").cast("int").alias("page_count"),
        F.col("parsed.error.message").alias("parse_error"),
        "file_modified_at", "ingested_at", "parsed_at", "parsed")


SILVER_COLUMNS = ["file_path", "full_text", "page_count", "parse_error", "file_modified_at", "ingested_at",
                  "parsed_at"]


def silver(parsed_files: DataFrame) -> DataFrame:
    """Text, page count and parse error of each parse attempt; failures stay as rows."""
    return silver_with_parse(parsed_files).select(*SILVER_COLUMNS)


def silver_rules() -> dict[str, Column]:
    """Silver quality rules, evaluated before ``parsed`` is dropped."""
    return {
        "valid_parse": F.col("parsed").isNotNull(),
        "has_text": F.length("full_text") > MIN_TEXT_CHARS,
        "no_parse_error": F.col("parse_error").isNull(),
    }


def expectation_aggs(rules: Mapping[str, Column]) -> list[Column]:
    """Aggregates counting checked rows and violations per rule (null counts as failed)."""
    aggs = [F.count(F.lit(1)).alias("rows_checked")]
    aggs += [F.count_if(~F.coalesce(pred, F.lit(False))).alias(name) for name, pred in rules.items()]
    return aggs


def expectation_counts(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """One row per rule: rows checked and violations. The rules only count; no row is dropped."""
    agg = df.agg(*expectation_aggs(rules))
    return agg.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("rule"), F.col("rows_checked").cast("bigint").alias("rows_checked"),
                 F.col(name).cast("bigint").alias("violations")) for name in rules])).alias("r")).select("r.*")


def extractable(silver_df: DataFrame) -> DataFrame:
    """Rows worth a model call: parsed without error, with more than 50 characters of text."""
    return silver_df.where(F.col("parse_error").isNull() & (F.length("full_text") > MIN_TEXT_CHARS))


def refresh_worklist(files: DataFrame, store: DataFrame) -> DataFrame:
    """Landed files (with bytes) that the parse store holds no successful parse of."""
    stored = store.select("file_path", "file_modified_at")
    return (files.where(F.col("file_size_bytes") > 0)
            .select("file_path", "file_modified_at", "file_size_bytes")
            .join(stored, ["file_path", "file_modified_at"], "left_anti"))
