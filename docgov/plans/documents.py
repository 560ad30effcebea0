"""Batch jobs of the document flow: the same stage operators the streams run, over whole tables.

Inputs: ``landed_files`` (one row per landed file), ``parser_output`` (the external
parser's results, one row per parse attempt) and ``model_responses`` (stored completions;
purpose ``pipeline`` rows stand in for the extraction model).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docgov.config import DEFAULT_AS_OF, READ_ACTIONS
from docgov.functions.text import landing_schema
from docgov.operators import documents as docs
from docgov.operators import extraction as ext
from docgov.operators import governance as gov
from docgov.operators import monitoring as mon
from docgov.session import job_dir, prepare
from docgov.sources import catalog
from docgov.sources.tables import read_table


def landed_files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "landed_files")


def parser(spark: SparkSession, root: str) -> docs.StoredParser:
    return docs.StoredParser(read_table(spark, root, "parser_output"))


def pipeline_responses(spark: SparkSession, root: str) -> DataFrame:
    """Latest stored pipeline response per file, decoded."""
    return ext.decoded_responses(read_table(spark, root, "model_responses"), purpose="pipeline")


def silver_with_parse(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return docs.silver_with_parse(parser(spark, root).parse(docs.bronze(landed_files(spark, root))))


def silver_parse(spark: SparkSession, root: str) -> DataFrame:
    """Silver text of every parse attempt of a landed file, failures kept."""
    return silver_with_parse(spark, root).select(*docs.SILVER_COLUMNS)


def silver_expectations(spark: SparkSession, root: str) -> DataFrame:
    """Violations of the silver rules over all silver rows."""
    return docs.expectation_counts(silver_with_parse(spark, root), docs.silver_rules())


def gold_extract(spark: SparkSession, root: str) -> DataFrame:
    """Typed entity fields per extractable document, errors kept per row."""
    return ext.gold(silver_parse(spark, root), pipeline_responses(spark, root))


def gold_expectations(spark: SparkSession, root: str) -> DataFrame:
    """Violations of the gold rules over all gold rows."""
    decoded = ext.gold_with_decoded(silver_parse(spark, root), pipeline_responses(spark, root))
    return docs.expectation_counts(decoded, ext.gold_rules())


def refresh_parse_worklist(spark: SparkSession, root: str) -> DataFrame:
    """Files a full refresh must parse again: no successful parse is stored for them."""
    store = silver_parse(spark, root).where("parse_error IS NULL")
    return docs.refresh_worklist(landed_files(spark, root), store)


def failed_documents_queue(spark: SparkSession, root: str) -> DataFrame:
    """Every document that failed to parse, was too short, or failed extraction."""
    return ext.failed_documents(silver_parse(spark, root), pipeline_responses(spark, root))


def label_line_extraction(spark: SparkSession, root: str) -> DataFrame:
    """Entity fields read from label lines of each extractable document, without a model."""
    return ext.label_line_extraction(silver_parse(spark, root))


def normalize_model_responses(spark: SparkSession, root: str) -> DataFrame:
    """Fence-free responses, whether each is one JSON value, and its normalised form."""
    prepare(spark)
    return ext.normalize_responses(read_table(spark, root, "model_responses"))


def gold_latest_by_file(spark: SparkSession, root: str) -> DataFrame:
    """One current extraction per file, merged into a stored table keyed by file."""
    path = f"{job_dir(spark, 'gold_latest', root)}/gold_latest"
    gold = gold_extract(spark, root)
    return catalog.replace_table(ext.merge_latest(catalog.read_or_empty(spark, path, gold.schema), gold), path)


def extraction_failure_rate(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Extraction health over the last 24 hours."""
    return mon.failure_summary(gold_extract(spark, root), "extracted_at", "extraction_error", as_of)


def parse_failure_rate(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Parse health over the last 24 hours, read from silver (failures included)."""
    return mon.failure_summary(silver_parse(spark, root), "parsed_at", "parse_error", as_of)


def prompt_version_usage(spark: SparkSession, root: str) -> DataFrame:
    """Requests, failures and files per prompt version and day of production extraction."""
    prepare(spark)
    return ext.prompt_version_usage(read_table(spark, root, "model_responses"))


def trace_provenance(spark: SparkSession, root: str) -> DataFrame:
    """Source file and stage times of every extracted record."""
    return ext.trace_provenance(gold_extract(spark, root), silver_parse(spark, root), landed_files(spark, root))


def record_disclosure_report(spark: SparkSession, root: str) -> DataFrame:
    """For every extracted record, how many people have read its table since, and when first and last."""
    records = ext.extraction_times(silver_parse(spark, root), read_table(spark, root, "model_responses")).withColumn(
        "table_accessed", F.concat(F.lit("finance_main."), landing_schema(F.col("file_path")),
                                   F.lit(".gold_extracted_entities")))
    reads = mon.table_reads(read_table(spark, root, "access_log")).where(
        F.startswith("table_accessed", F.lit("finance_main.")) & F.endswith("table_accessed", F.lit(".gold_extracted_entities")))
    return mon.record_disclosures(records, reads).drop("table_accessed")


def full_text_pii_findings(spark: SparkSession, root: str) -> DataFrame:
    """Extracted texts that still hold e-mail addresses or phone numbers."""
    return ext.pii_findings(gold_extract(spark, root))


def govern_extractions(spark: SparkSession, root: str) -> DataFrame:
    """Extraction output under the UK/EU analyst policy, published as view ``governed_extractions``."""
    out = gov.govern_extractions(gold_extract(spark, root), read_table(spark, root, "country_regions"))
    out.createOrReplaceTempView("governed_extractions")
    return out


def approx_text_length_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate text-length percentiles per landing schema."""
    return mon.text_length_quantiles(silver_parse(spark, root))


def document_funnel_by_tenant(spark: SparkSession, root: str) -> DataFrame:
    """Per landing schema: how many files landed, parsed, were extractable and extracted."""
    return ext.document_funnel(landed_files(spark, root), silver_parse(spark, root), gold_extract(spark, root))


def parse_documents(spark: SparkSession, root: str) -> DataFrame:
    """Parse landed bytes with the built-in text/HTML parser: elements, pages or an error per file."""
    prepare(spark)
    files = docs.bronze(landed_files(spark, root))
    return docs.NativeTextParser().parse(files).select("file_path", "parsed", "parser_version", "parsed_at")


# DuckDB statements of the silver table and of reports over it.
SILVER_SQL = """
SELECT p.file_path,
       coalesce(array_to_string(list_transform(list_filter(p.parsed.document.elements,
                                 lambda e: e.content IS NOT NULL), lambda e: e.content), chr(10) || chr(10)), '')
         AS full_text,
       p.parsed.document.page_count AS page_count, p.parsed.error.message AS parse_error,
       f.file_modified_at, p.parsed_at, p.parsed IS NOT NULL AS valid_parse
FROM parser_output p JOIN landed_files f ON f.file_path = p.file_path WHERE f.file_size_bytes > 0
"""
SILVER_PARSE_SQL = f"SELECT * EXCLUDE (valid_parse) FROM ({SILVER_SQL})"
SILVER_EXPECTATIONS_SQL = f"""
SELECT * FROM (
  SELECT 'valid_parse' AS rule, count(*) AS rows_checked, count_if(NOT coalesce(valid_parse, false)) AS violations
  FROM ({SILVER_SQL})
  UNION ALL SELECT 'has_text', count(*), count_if(NOT coalesce(length(full_text) > 50, false)) FROM ({SILVER_SQL})
  UNION ALL SELECT 'no_parse_error', count(*), count_if(parse_error IS NOT NULL) FROM ({SILVER_SQL}))
"""
REFRESH_PARSE_WORKLIST_SQL = f"""
SELECT file_path, file_modified_at, file_size_bytes FROM landed_files f
WHERE file_size_bytes > 0 AND NOT EXISTS (
  SELECT 1 FROM ({SILVER_SQL}) s WHERE s.parse_error IS NULL AND s.file_path = f.file_path
    AND s.file_modified_at = f.file_modified_at)
"""
PARSE_FAILURE_RATE_SQL = f"""
SELECT count(*) AS total_docs, count(parse_error) AS failed_docs,
       round(CAST(count(parse_error) AS DECIMAL(38, 10)) / nullif(count(*), 0), 3)::DOUBLE AS failure_rate,
       coalesce(list_sort(list(DISTINCT parse_error) FILTER (WHERE parse_error IS NOT NULL)), []) AS error_types
FROM ({SILVER_SQL}) WHERE parsed_at > TIMESTAMPTZ '{DEFAULT_AS_OF}+00' - INTERVAL 24 HOURS
"""
RECORD_DISCLOSURE_REPORT_SQL = f"""
WITH answered AS (SELECT doc_ref AS file_path, max(requested_at) AS extracted_at FROM model_responses
                  WHERE purpose = 'pipeline' GROUP BY 1),
gold AS (SELECT file_path, parsed_at, extracted_at,
                'finance_main.' || regexp_extract(file_path, '^/mnt/landing/([^/]+)/', 1) || '.gold_extracted_entities' AS tbl
         FROM ({SILVER_SQL}) JOIN answered USING (file_path) WHERE parse_error IS NULL AND length(full_text) > 50),
reads AS (SELECT request_params['full_name_arg'] AS tbl, lower(user_identity.email) AS reader, event_time FROM access_log
          WHERE action_name IN {READ_ACTIONS} AND response.status_code = 200 AND user_identity.email IS NOT NULL)
SELECT file_path, parsed_at, extracted_at, count(DISTINCT reader) AS readers, min(event_time) AS first_read,
       max(event_time) AS last_read
FROM gold LEFT JOIN reads ON reads.tbl = gold.tbl AND event_time >= extracted_at GROUP BY ALL
"""
PROMPT_VERSION_USAGE_SQL = """
SELECT prompt_name, prompt_version, CAST(requested_at AS DATE) AS day, count(*) AS requests,
       count(error_message) AS failed, count(DISTINCT doc_ref) AS files
FROM model_responses WHERE purpose = 'pipeline' GROUP BY ALL
"""
