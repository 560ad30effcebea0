"""Extraction operators: model responses to typed entity fields, and reports on them.

Responses are decoded once into a VARIANT; fields are read from it with typed accessors.
Model backends map rows with a ``prompt`` column to ``response`` and ``error_message``;
stored responses stand in for a live model and are looked up by document reference.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docgov.config import ENTITY_FIELDS
from docgov.functions import json as J
from docgov.functions.text import (EMAIL_PATTERN, PHONE_PATTERN, label_value, leading_int, render_prompt,
                                   required_fields, strip_code_fence, title_doc_type)
from docgov.operators.documents import MIN_TEXT_CHARS, extractable
from docgov.sources.schemas import GOLD_COLUMNS, extend

MALFORMED = "malformed response"


RESPONSE_COLUMNS = ("response", "error_message", "prompt_name", "prompt_version", "endpoint")


def latest_responses(responses: DataFrame, keys: list[str], purpose: str | None = None,
                     carry: tuple[str, ...] = RESPONSE_COLUMNS) -> DataFrame:
    """The latest response per key (latest ``requested_at``, ties to the largest ``response_id``).

    One grouped ``max`` over a struct ordered by (requested_at, response_id): partial
    aggregation keeps only one candidate per key and task before the shuffle. Only the
    ``carry`` columns travel with it, so the scan reads nothing else.
    """
    df = responses if purpose is None else responses.where(F.col("purpose") == purpose)
    carried = [c for c in carry if c not in keys]
    best = F.max(F.struct("requested_at", "response_id", *carried))
    return df.groupBy(*keys).agg(best.alias("r")).select(*keys, "r.*")


def normalize_responses(responses: DataFrame) -> DataFrame:
    """Fence removal and JSON validity of each non-null response; valid JSON is re-serialised."""
    rows = responses.where(F.col("response").isNotNull()).select(
        "response_id", strip_code_fence(F.col("response")).alias("cleaned"))
    parsed = rows.select("response_id", "cleaned", J.parse_variant(J.trim_ws(F.col("cleaned"))).alias("_v"))
    return parsed.select("response_id", "cleaned", F.col("_v").isNotNull().alias("is_json"),
                         F.when(F.col("_v").isNotNull(), J.normalized_json(F.col("_v")))
                         .otherwise(F.col("cleaned")).alias("normalized"))


def decode_response(df: DataFrame, response: str = "response", error: str = "error_message") -> DataFrame:
    """Add ``_cleaned`` (fence-free text), ``_v`` (the single JSON value, or null),
    ``_valid`` (a JSON object from a call without error) and ``extraction_error``.

    Each step is its own column referring to the previous one once, so the parse runs
    once per row.
    """
    staged = (df.withColumn("_cleaned", strip_code_fence(F.col(response)))
              .withColumn("_t", J.trim_ws(F.col("_cleaned")))
              .withColumn("_v", J.parse_variant(F.col("_t")))
              .withColumn("_is_obj", J.is_object(F.col("_v"))))
    err = F.when(F.col(error).isNotNull(), F.col(error)).when(~F.col("_is_obj"), F.lit(MALFORMED))
    return (staged.withColumn("extraction_error", err)
            .withColumn("_valid", F.col("_is_obj") & F.col(error).isNull())
            .drop("_t", "_is_obj"))


def entity_columns(v: Column, error: Column) -> list[Column]:
    """The nine entity fields of a decoded object; all null when the row has an error."""
    cols = []
    for name in ENTITY_FIELDS:
        if name == "risk_rating":
            value = J.as_int_rating(J.field(v, name))
        else:
            value = J.field_text(v, name)
        cols.append(F.when(error.isNull(), value).cast("int" if name == "risk_rating" else "string").alias(name))
    return cols


def decoded_responses(responses: DataFrame, purpose: str | None = "pipeline") -> DataFrame:
    """The latest response per document, decoded into entity fields and an error.

    Every response row is decoded before the latest one per ``doc_ref`` is picked, so a
    later filter on a decoded column stops at the aggregation instead of re-running the
    decode inside the filter.
    """
    df = responses if purpose is None else responses.where(F.col("purpose") == purpose)
    decoded = decode_response(df.select("doc_ref", "requested_at", "response_id", "prompt_version", "response",
                                        "error_message"))
    fields = entity_columns(F.col("_v"), F.col("extraction_error"))
    row = F.struct("requested_at", "response_id", F.col("prompt_version").cast("int").alias("prompt_version"),
                   "extraction_error", "_valid", *fields)
    return decoded.groupBy("doc_ref").agg(F.max(row).alias("r")).select("doc_ref", "r.*")


def gold_rules() -> dict[str, Column]:
    """Gold quality rules, evaluated before the decoded object is flattened away."""
    return {
        "valid_extraction": F.col("_valid"),
        "no_extract_error": F.col("extraction_error").isNull(),
    }


def gold_with_decoded(silver_df: DataFrame, responses: DataFrame) -> DataFrame:
    """Extractable silver rows joined to their decoded latest response (rules still evaluable)."""
    ready = extractable(silver_df).select("file_path", "full_text", "page_count", "parsed_at")
    return ready.join(responses, ready["file_path"] == responses["doc_ref"], "inner").drop("doc_ref")


def extraction_times(silver_df: DataFrame, responses: DataFrame) -> DataFrame:
    """``file_path, parsed_at, extracted_at`` of every gold row, without decoding any response."""
    latest = (responses.where(F.col("purpose") == "pipeline").groupBy(F.col("doc_ref").alias("file_path"))
              .agg(F.max("requested_at").alias("extracted_at")))
    return extractable(silver_df).select("file_path", "parsed_at").join(latest, "file_path")


def gold_with_model(silver_df: DataFrame, model, template: str, prompt_version: int | None = None) -> DataFrame:
    """Extractable silver rows with a model's decoded answer to the rendered prompt; one request per row."""
    return ask_model(extractable(silver_df), model, template, prompt_version)


def ask_model(documents: DataFrame, model, template: str, prompt_version: int | None = None) -> DataFrame:
    """Documents with a model's decoded answer to the template filled with their text."""
    prompts = documents.select("file_path", "full_text", "page_count", "parsed_at", F.lit(template).alias("template")) \
        .withColumn("prompt", render_prompt(F.col("template"), F.col("full_text")))
    answers = decode_response(model.complete(prompts))
    return answers.select("file_path", "full_text", "page_count", "parsed_at", F.current_timestamp().alias("requested_at"),
                          F.lit(prompt_version).cast("int").alias("prompt_version"), "extraction_error", "_valid",
                          *entity_columns(F.col("_v"), F.col("extraction_error")))


#: Gold columns taken from a decoded row.
FLATTENED = ("file_path", "full_text", *ENTITY_FIELDS, "extraction_error", "prompt_version", "page_count", "parsed_at",
             "requested_at AS extracted_at")


def flatten_gold(decoded: DataFrame) -> DataFrame:
    return decoded.selectExpr(*FLATTENED)


def gold(silver_df: DataFrame, responses: DataFrame) -> DataFrame:
    """Typed entity fields per extractable document from its latest model response.

    ``responses`` is :func:`decoded_responses` output (one row per ``doc_ref``); the
    extractable filter runs before any model request.
    """
    return flatten_gold(gold_with_decoded(silver_df, responses))


# Labels of the ``Label: value`` lines laid out in fund documents, and the field each fills.
LABELS = {
    "fund_name": "Fund Name",
    "isin": "ISIN",
    "risk_rating": "Risk Rating",
    "ongoing_charges": "Ongoing Charges",
    "doc_date": "Date",
    "client_name": "Client Name",
    "jurisdiction": "Jurisdiction",
    "compliance_status": "Compliance Status",
}


def label_fields(text: Column) -> list[Column]:
    """The nine entity fields read from ``Label: value`` lines of a text."""
    cols = [title_doc_type(text).alias("doc_type")]
    for name in ENTITY_FIELDS[1:]:
        v = label_value(text, LABELS[name])
        cols.append((leading_int(v) if name == "risk_rating" else v).alias(name))
    return cols


def label_line_extraction(silver_df: DataFrame) -> DataFrame:
    """Offline stand-in for the model over extractable silver rows."""
    return extractable(silver_df).select("file_path", "parsed_at", *label_fields(F.col("full_text")))


class LabelLineModel:
    """Offline model backend: answers a rendered prompt with JSON of the fields its
    template requests (every entity field without a list), read from label lines.

    Runs entirely in Spark expressions; its answers say nothing about any real model.
    """

    endpoint = "offline-label-lines"

    def complete(self, prompts: DataFrame, template: str = "template") -> DataFrame:
        read = (prompts.withColumn("_document", F.regexp_extract(F.col("prompt"), r"(?s)Document:[ \t]*\n?(.*)$", 1))
                .withColumn("_text", F.when(F.col("_document") != "", F.col("_document")).otherwise(F.col("prompt"))))
        as_map = F.from_json(F.to_json(F.struct(*label_fields(F.col("_text"))), {"ignoreNullFields": "false"}),
                             "map<string,string>")
        wanted = F.array_distinct(required_fields(F.col(template)))
        keys = F.when(F.size(wanted) > 0, wanted).otherwise(F.array(*[F.lit(f) for f in ENTITY_FIELDS]))
        # the map is an argument, not part of the function, which would read the text again for every key
        both = F.map_zip_with(F.map_from_arrays(keys, keys), as_map,
                              lambda _, key, value: F.struct(key.alias("key"), value.alias("value")))
        picked = F.transform_values(F.map_filter(both, lambda _, pair: pair["key"].isNotNull()), lambda _, pair: pair["value"])
        return read.select(*prompts.columns, F.to_json(picked).alias("response"),
                           F.lit(None).cast("string").alias("error_message"), F.lit(self.endpoint).alias("endpoint"))


class NoModel:
    """Gives every prompt the same error in place of an answer."""

    endpoint = "none"

    def __init__(self, error: str):
        self.error = error

    def complete(self, prompts: DataFrame, template: str = "template") -> DataFrame:
        return prompts.select("*", F.lit(None).cast("string").alias("response"),
                              F.lit(self.error).alias("error_message"), F.lit(self.endpoint).alias("endpoint"))


CompleteFn = Callable[[list[str]], list[str]]


class PandasModel:
    """Adapter for a live model client: ``fn(prompts) -> completions`` per Arrow batch.

    Runs once per batch of rows (one client per task), captures a failed batch's error
    per row, and never fails the job. ``partitions`` spreads prompts over that many tasks
    (the model's concurrency); Arrow batch size bounds rows per call. Materialise its
    output before scoring: every action over an unmaterialised frame calls the model again.
    """

    def __init__(self, fn: CompleteFn, endpoint: str, partitions: int | None = None):
        self.fn, self.endpoint, self.partitions = fn, endpoint, partitions

    def complete(self, prompts: DataFrame, template: str = "template") -> DataFrame:
        fn, endpoint = self.fn, self.endpoint
        if self.partitions:
            prompts = prompts.repartition(self.partitions)
        schema = extend(prompts.schema, ("response", "string"), ("error_message", "string"), ("endpoint", "string"))

        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for pdf in batches:
                out = pdf.copy()
                try:
                    out["response"] = list(fn(list(pdf["prompt"])))
                    out["error_message"] = None
                except Exception as exc:  # the error is recorded per row
                    out["response"] = None
                    out["error_message"] = str(exc) or type(exc).__name__
                out["endpoint"] = endpoint
                yield out

        return prompts.mapInPandas(run, schema)


def failed_documents(silver_df: DataFrame, responses: DataFrame) -> DataFrame:
    """Review queue: parse failures, texts too short to extract, and failed extractions.

    ``responses`` is :func:`decoded_responses` output; one join on the file tells all three.
    """
    stage = (F.when(F.col("parse_error").isNotNull(), "parse").when(F.length("full_text") <= MIN_TEXT_CHARS, "too_short")
             .when(F.col("extraction_error").isNotNull(), "extract"))
    rows = silver_df.select("file_path", "full_text", "parse_error", "parsed_at").join(
        responses.select(F.col("doc_ref").alias("file_path"), "extraction_error", "requested_at"), "file_path", "left")
    extract = F.col("stage") == "extract"
    return rows.withColumn("stage", stage).where(F.col("stage").isNotNull()).select(
        "file_path", "stage", F.when(extract, F.col("extraction_error")).otherwise(F.col("parse_error")).alias("error"),
        "parsed_at", F.when(extract, F.col("requested_at")).otherwise(F.col("parsed_at")).alias("at"))


def latest_by_file(gold_df: DataFrame) -> DataFrame:
    """One current extraction per file: latest ``extracted_at``, then latest ``parsed_at``.

    A grouped max over a struct: associative and idempotent, so merging batches in any
    order or twice gives the same table.
    """
    rest = [c for c in GOLD_COLUMNS if c not in ("file_path", "extracted_at", "parsed_at")]
    best = F.max(F.struct("extracted_at", "parsed_at", *rest))
    return gold_df.groupBy("file_path").agg(best.alias("g")).select("file_path", "g.*").select(*GOLD_COLUMNS)


def merge_latest(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge a batch of gold rows over the current keyed table."""
    return latest_by_file(current.select(*GOLD_COLUMNS).unionByName(batch.select(*GOLD_COLUMNS)))


def pii_findings(gold_df: DataFrame, text: str = "full_text") -> DataFrame:
    """Rows whose text still holds e-mail addresses or phone numbers, with counts of each."""
    t = F.col(text)
    # a match needs an '@' (e-mail) or a '+' (phone); texts without one skip the regex scan
    emails = F.when(F.instr(t, "@") > 0, F.regexp_count(t, F.lit(EMAIL_PATTERN))).otherwise(F.lit(0))
    phones = F.when(F.instr(t, "+") > 0, F.regexp_count(t, F.lit(PHONE_PATTERN))).otherwise(F.lit(0))
    counted = gold_df.select("file_path", "parsed_at", emails.cast("bigint").alias("emails"),
                             phones.cast("bigint").alias("phones"))
    return counted.where((F.col("emails") > 0) | (F.col("phones") > 0))


def trace_provenance(gold_df: DataFrame, silver_df: DataFrame, files: DataFrame) -> DataFrame:
    """Row-level lineage: each gold row's file facts, stage times, prompt version and parse attempts.

    All three inputs are keyed by ``file_path``, so both joins share one partitioning.
    """
    attempts = silver_df.groupBy("file_path").agg(F.count(F.lit(1)).alias("parse_attempts"))
    facts = files.select("file_path", "file_modified_at", "file_size_bytes")
    return (gold_df.select("file_path", "parsed_at", "extracted_at", "prompt_version")
            .join(facts, "file_path", "left").join(attempts, "file_path", "left")
            .select("file_path", "file_modified_at", "file_size_bytes", "parsed_at", "extracted_at",
                    "prompt_version", F.coalesce("parse_attempts", F.lit(0)).cast("bigint").alias("parse_attempts")))


def prompt_version_usage(responses: DataFrame, purpose: str = "pipeline") -> DataFrame:
    """Requests, failures and distinct files per prompt version and UTC day."""
    df = responses.where(F.col("purpose") == purpose)
    return (df.groupBy("prompt_name", "prompt_version", F.to_date("requested_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("requests"), F.count("error_message").alias("failed"),
                 F.count_distinct("doc_ref").alias("files")))


def document_funnel(files: DataFrame, silver_df: DataFrame, gold_df: DataFrame) -> DataFrame:
    """Per landing schema (tenant): files landed, parsed, failed to parse, extractable,
    extracted and failed extraction, counted as distinct files.

    Each input is reduced to one row per (schema, file) with flags before the joins, so
    the joins are on a unique key; counting is a partial aggregation per schema.
    """
    def schema_of(c):
        return F.split(c, "/").getItem(3)

    landed = files.select(schema_of(F.col("file_path")).alias("schema"), "file_path", "file_size_bytes")
    parsed = (silver_df.groupBy("file_path")
              .agg(F.max(F.col("parse_error").isNull()).alias("parsed_ok"),
                   F.max(F.col("parse_error").isNotNull()).alias("parse_failed"),
                   F.max(F.col("parse_error").isNull() & (F.length("full_text") > MIN_TEXT_CHARS))
                   .alias("extractable")))
    extracted = (gold_df.groupBy("file_path")
                 .agg(F.max(F.col("extraction_error").isNull()).alias("extracted_ok"),
                      F.max(F.col("extraction_error").isNotNull()).alias("extract_failed")))
    joined = landed.join(parsed, "file_path", "left").join(extracted, "file_path", "left")

    def flag(c):
        return F.count_if(F.coalesce(F.col(c), F.lit(False)))

    return joined.groupBy("schema").agg(
        F.count(F.lit(1)).alias("files"), F.count_if(F.col("file_size_bytes") == 0).alias("empty_files"),
        flag("parsed_ok").alias("parsed"), flag("parse_failed").alias("parse_failed"),
        flag("extractable").alias("extractable"), flag("extracted_ok").alias("extracted"),
        flag("extract_failed").alias("extract_failed"))
