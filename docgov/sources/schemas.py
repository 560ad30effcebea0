"""Declared schemas of the tables the jobs read and write."""

from pyspark.sql import types as T

ELEMENT = T.StructType([T.StructField("content", T.StringType()), T.StructField("type", T.StringType())])

PARSED = T.StructType([
    T.StructField("document", T.StructType([
        T.StructField("elements", T.ArrayType(ELEMENT)),
        T.StructField("page_count", T.IntegerType()),
    ])),
    T.StructField("error", T.StructType([T.StructField("message", T.StringType())])),
])

# One row per landed file, as a binary-file listing gives it.
LANDED_FILE = T.StructType([
    T.StructField("file_path", T.StringType(), False),
    T.StructField("content", T.BinaryType()),
    T.StructField("file_modified_at", T.TimestampType()),
    T.StructField("file_size_bytes", T.LongType()),
])

# Schema Spark's binaryFile source produces.
BINARY_FILE = T.StructType([
    T.StructField("path", T.StringType(), False),
    T.StructField("modificationTime", T.TimestampType(), False),
    T.StructField("length", T.LongType(), False),
    T.StructField("content", T.BinaryType(), True),
])

BRONZE = T.StructType(LANDED_FILE.fields + [T.StructField("ingested_at", T.TimestampType())])

SILVER = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("full_text", T.StringType()),
    T.StructField("page_count", T.IntegerType()),
    T.StructField("parse_error", T.StringType()),
    T.StructField("file_modified_at", T.TimestampType()),
    T.StructField("ingested_at", T.TimestampType()),
    T.StructField("parsed_at", T.TimestampType()),
])

ENTITY = T.StructType([
    T.StructField("doc_type", T.StringType()),
    T.StructField("fund_name", T.StringType()),
    T.StructField("isin", T.StringType()),
    T.StructField("risk_rating", T.IntegerType()),
    T.StructField("ongoing_charges", T.StringType()),
    T.StructField("doc_date", T.StringType()),
    T.StructField("client_name", T.StringType()),
    T.StructField("jurisdiction", T.StringType()),
    T.StructField("compliance_status", T.StringType()),
])

GOLD_COLUMNS = ["file_path", "full_text", *ENTITY.fieldNames(), "extraction_error", "prompt_version",
                "page_count", "parsed_at", "extracted_at"]

CLIENT_DOCUMENTS = T.StructType(
    [T.StructField(n, T.StringType()) for n in (
        "doc_id", "doc_type", "client_name", "client_email", "client_phone", "jurisdiction",
        "instrument_type", "reference_number", "sensitivity", "compliance_status")]
    + [T.StructField("extracted_value", T.DecimalType(15, 2)),
       T.StructField("extraction_date", T.DateType()),
       T.StructField("confidence_score", T.DecimalType(5, 2))])

PROMPT_VERSIONS = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("version", T.IntegerType()),
    T.StructField("template", T.StringType()),
    T.StructField("commit_message", T.StringType()),
    T.StructField("tags", T.MapType(T.StringType(), T.StringType())),
    T.StructField("created_at", T.TimestampType()),
])

GATE_HISTORY = T.StructType([
    T.StructField("eval_timestamp", T.TimestampType()),
    T.StructField("pipeline", T.StringType()),
    T.StructField("num_records", T.LongType()),
    T.StructField("avg_correctness", T.DoubleType()),
    T.StructField("avg_guidelines", T.DoubleType()),
    T.StructField("correctness_threshold", T.DoubleType()),
    T.StructField("guidelines_threshold", T.DoubleType()),
    T.StructField("gate_passed", T.BooleanType()),
])

RELEASE_AUDIT = T.StructType([
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("prompt_name", T.StringType()),
    T.StructField("staging_version", T.LongType()),
    T.StructField("production_version", T.LongType()),
    T.StructField("staging_correctness", T.DoubleType()),
    T.StructField("staging_guidelines", T.DoubleType()),
    T.StructField("production_correctness", T.DoubleType()),
    T.StructField("decision", T.StringType()),
    T.StructField("reason", T.StringType()),
])

#: When each user first read each table, as the run for ``run_at`` found it.
FIRST_READS = T.StructType([
    T.StructField("user_email", T.StringType()),
    T.StructField("table_accessed", T.StringType()),
    T.StructField("first_read", T.TimestampType()),
    T.StructField("run_at", T.StringType()),
])

#: The best version of each prompt, as a run found it.
PROMPT_CHAMPIONS = T.StructType([
    T.StructField("prompt_name", T.StringType()),
    T.StructField("champion_version", T.IntegerType()),
    T.StructField("champion_score", T.DoubleType()),
    T.StructField("documents", T.LongType()),
    T.StructField("production_version", T.IntegerType()),
    T.StructField("production_score", T.DoubleType()),
    T.StructField("stage", T.BooleanType()),
])

#: What became of a request for a prompt version or an alias move.
REQUEST_OUTCOMES = T.StructType([
    T.StructField("request", T.StringType()),
    T.StructField("request_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("alias", T.StringType()),
    T.StructField("version", T.IntegerType()),
    T.StructField("previous_version", T.IntegerType()),
    T.StructField("error", T.StringType()),
])

ALIAS_EVENTS = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("alias", T.StringType()),
    T.StructField("version", T.IntegerType()),
    T.StructField("seq", T.LongType()),
    T.StructField("changed_at", T.TimestampType()),
    T.StructField("changed_by", T.StringType()),
])


def extend(schema: T.StructType, *fields: tuple[str, str]) -> T.StructType:
    """A new schema with extra (name, type) fields; the input schema is left unchanged."""
    return T.StructType(list(schema.fields) + [T.StructField(n, T._parse_datatype_string(t)) for n, t in fields])
