"""Evaluation and quality-gate jobs.

Inputs: ``eval_corpus`` (labelled documents per prompt suite), ``prompt_versions`` (the
registry) and ``model_responses`` (purpose ``evaluation`` rows stand in for the model).
The gate samples gold rows of the document flow.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docgov.config import DEFAULT_AS_OF, SHARED_NAMESPACE
from docgov.functions.numbers import share
from docgov.functions.text import landing_schema
from docgov.operators import evaluation as ev
from docgov.operators.extraction import LabelLineModel
from docgov.plans.documents import gold_extract
from docgov.session import job_dir, prepare, shared_root
from docgov.sources import catalog
from docgov.sources.schemas import GATE_HISTORY
from docgov.sources.tables import read_table


class GateFailed(RuntimeError):
    """Raised by the gate job after it has recorded a failing outcome."""


def _pairs(spark: SparkSession, root: str, versions: DataFrame | None = None) -> DataFrame:
    """Evaluation pairs, of the given prompt versions (``name, version``) or of all."""
    prepare(spark)
    responses = read_table(spark, root, "model_responses")
    if versions is not None:  # before any response is decoded
        wanted = versions.select(F.col("name").alias("prompt_name"), F.col("version").alias("prompt_version"))
        responses = responses.join(wanted, ["prompt_name", "prompt_version"], "left_semi")
    return ev.evaluation_pairs(read_table(spark, root, "eval_corpus"), read_table(spark, root, "prompt_versions"), responses)


def decode_eval_corpus(spark: SparkSession, root: str, fallback: DataFrame | None = None) -> DataFrame:
    """The corpus with expected facts decoded; a missing table raises, an empty one uses ``fallback``."""
    prepare(spark)
    return ev.load_corpus(read_table(spark, root, "eval_corpus"), fallback)


def render_extraction_prompts(spark: SparkSession, root: str) -> DataFrame:
    """Each registered version's template filled with every document of its suite."""
    prepare(spark)
    rendered = ev.render_prompts(read_table(spark, root, "eval_corpus"), read_table(spark, root, "prompt_versions"))
    return rendered.drop("template")


def model_extraction(spark: SparkSession, root: str, model=None) -> DataFrame:
    """Send every rendered prompt to a model backend (offline label-line model by default)."""
    prepare(spark)
    rendered = ev.render_prompts(read_table(spark, root, "eval_corpus"), read_table(spark, root, "prompt_versions"))
    out = (model or LabelLineModel()).complete(rendered)
    return out.select("doc_id", "prompt_name", "prompt_version", "response", "error_message", "endpoint")


def fact_correctness_offline(spark: SparkSession, root: str) -> DataFrame:
    """Does each response state every expected fact of its document?"""
    return ev.fact_correctness(_pairs(spark, root))


def guideline_checks_offline(spark: SparkSession, root: str) -> DataFrame:
    """The five offline guideline rules and the verdict per pair."""
    return ev.guideline_checks(_pairs(spark, root))


def prompt_eval_field_summary(spark: SparkSession, root: str) -> DataFrame:
    """Four key fields per document and prompt version, side by side; replaces the stored summary."""
    return catalog.replace_table(ev.field_summary(_pairs(spark, root)), f"{job_dir(spark, 'field_summary', root)}/summary")


def prompt_version_field_diff(spark: SparkSession, root: str) -> DataFrame:
    """Consecutive prompt versions compared field by field on the same documents."""
    return ev.field_diff(_pairs(spark, root))


def guideline_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Pass count and rate of each guideline rule per prompt version."""
    return ev.guideline_breakdown(ev.guideline_checks(_pairs(spark, root)))


def fact_presence_in_source(spark: SparkSession, root: str) -> DataFrame:
    """Whether each expected fact can be found in its document's text at all."""
    return ev.fact_presence(decode_eval_corpus(spark, root))


def evaluation_records(spark: SparkSession, root: str) -> DataFrame:
    """Evaluation records with keys and whole source text."""
    return ev.evaluation_records(_pairs(spark, root))


def judge_correctness(spark: SparkSession, root: str, judge=None) -> DataFrame:
    """Correctness verdict and rationale per pair from a judge (offline fact judge by default)."""
    return (judge or ev.OfflineFactJudge()).judge(_pairs(spark, root))


def judge_guidelines(spark: SparkSession, root: str, judge=None) -> DataFrame:
    """Guideline verdict and rationale per pair from a judge (offline rule judge by default)."""
    return (judge or ev.OfflineGuidelineJudge()).judge(_pairs(spark, root))


def score_versions(spark: SparkSession, root: str, versions: DataFrame | None = None,
                   correctness_judge: ev.PandasJudge | None = None,
                   guideline_judge: ev.PandasJudge | None = None) -> DataFrame:
    """Record counts and mean verdicts of the given prompt versions, or of all."""
    return _judged_means(_pairs(spark, root, versions), correctness_judge, guideline_judge)


def _judged_means(pairs: DataFrame, *judges: ev.PandasJudge | None) -> DataFrame:
    return ev.version_scores(ev.with_judges(ev.scored_pairs(pairs), ev.evaluation_records(pairs), ev.KEYS, *judges))


def grade_versions(spark: SparkSession, root: str, judge: ev.PandasJudge | None = None) -> DataFrame:
    """Mean grade of every prompt version: the share of expected facts that its responses state, or a judge's grades."""
    pairs = _pairs(spark, root)
    facts = ev.fact_correctness(pairs).withColumn("correctness", share(F.col("facts_met"), F.col("facts")))
    return ev.version_grades(ev.with_judges(facts, ev.evaluation_records(pairs), ev.KEYS, judge))


def score_live(spark: SparkSession, root: str, versions: DataFrame, model=None,
               correctness_judge: ev.PandasJudge | None = None,
               guideline_judge: ev.PandasJudge | None = None) -> DataFrame:
    """Record counts and mean verdicts of prompt versions on answers that the model gives now.

    ``versions`` holds registry rows; each is asked about every document of its suite.
    """
    shared_root(spark)
    corpus = read_table(spark, root, "eval_corpus")
    answers = (model or LabelLineModel()).complete(ev.render_prompts(corpus, versions)).select(
        F.col("doc_id").alias("doc_ref"), "prompt_name", "prompt_version", "response", "error_message",
        F.lit("evaluation").alias("purpose"), F.current_timestamp().alias("requested_at"),
        F.lit(0).alias("response_id")).checkpoint()  # scoring reads the answers more than once
    return _judged_means(ev.evaluation_pairs(corpus, versions, answers), correctness_judge, guideline_judge)


def prompt_evaluation_run(spark: SparkSession, root: str, run_name: str | None = None) -> DataFrame:
    """Score every prompt version on its suite's corpus.

    Writes the per-record verdicts under the run's name and overwrites the field summary
    table, then returns the per-version means.
    """
    run_name = run_name or "prompt-eval"
    out = job_dir(spark, "prompt_evaluation", root)
    pairs = _pairs(spark, root)
    scored = ev.scored_pairs(pairs).withColumn("run_name", F.lit(run_name))
    results_path = f"{out}/evaluation_results/run_name={run_name}"
    scored.drop("run_name").write.mode("overwrite").parquet(results_path)
    catalog.overwrite_table(ev.field_summary(pairs), f"{out}/prompt_eval_results")
    return ev.version_scores(spark.read.parquet(results_path))


def gate_sample(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The newest 100 extractions of the last 24 hours."""
    return ev.gate_sample(gold_extract(spark, root), as_of)


def tenant_gates(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, min_correctness: float = 0.7,
                 min_guidelines: float = 0.8, correctness_judge: ev.PandasJudge | None = None,
                 guideline_judge: ev.PandasJudge | None = None) -> DataFrame:
    """Gate history rows, with the reason of a miss, for each landing schema's newest 100 extractions of the last day."""
    sample = ev.gate_sample(gold_extract(spark, root), as_of, per_tenant=True)
    scores = ev.with_judges(ev.gate_scores(sample, read_table(spark, root, "country_regions")), ev.gate_records(sample),
                            ("file_path", "parsed_at"), correctness_judge, guideline_judge)
    outcome = ev.gate_outcome(scores.withColumn("pipeline", landing_schema(F.col("file_path"))), min_correctness,
                              min_guidelines, by=["pipeline"])
    return outcome.withColumns({"eval_timestamp": F.current_timestamp(), "correctness_threshold": F.lit(min_correctness),
                                "guidelines_threshold": F.lit(min_guidelines)})


def graded_gate_backtest(spark: SparkSession, root: str, min_correctness: float = 0.7, min_guidelines: float = 0.8,
                         correctness_judge: ev.PandasJudge | None = None,
                         guideline_judge: ev.PandasJudge | None = None) -> DataFrame:
    """The quality gate replayed over all extractions, graded from 0 to 1, for each tenant and UTC day.

    ``strict_passed`` tells what a gate that only counts full marks would have said. Judges, who
    answer in grades or in yes and no, replace the offline checks.
    """
    rows = gold_extract(spark, root).withColumns({"tenant": landing_schema(F.col("file_path")), "day": F.to_date("extracted_at")})
    grades = ev.gate_grades(rows, read_table(spark, root, "country_regions"), ("tenant", "day"))
    if correctness_judge or guideline_judge:
        grades = ev.with_judges(grades, ev.gate_records(rows), ("file_path", "parsed_at"), correctness_judge, guideline_judge)
    return ev.graded_outcome(grades, ("tenant", "day"), min_correctness, min_guidelines)


def gate_records(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Gate sample shaped as evaluation records."""
    return ev.gate_records(gate_sample(spark, root, as_of))


def gate_scores_offline(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Offline gate verdicts per sampled extraction."""
    return ev.gate_scores(gate_sample(spark, root, as_of), read_table(spark, root, "country_regions"))


def quality_gate_run(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, min_correctness: float = 0.7,
                     min_guidelines: float = 0.8, pipeline: str = SHARED_NAMESPACE.split(".")[-1],
                     raise_on_fail: bool = False, on_empty: str = "pass",
                     correctness_judge: ev.PandasJudge | None = None,
                     guideline_judge: ev.PandasJudge | None = None) -> DataFrame:
    """Gate the last day's extractions and record the outcome.

    The outcome is one row; a gate history row is appended (unless the sample was empty)
    before a failure is raised, when ``raise_on_fail`` is set. Judges replace the offline
    verdicts.
    """
    sample = gate_sample(spark, root, as_of)
    scores = ev.with_judges(ev.gate_scores(sample, read_table(spark, root, "country_regions")), ev.gate_records(sample),
                            ("file_path", "parsed_at"), correctness_judge, guideline_judge)
    outcome = ev.gate_outcome(scores, min_correctness, min_guidelines, on_empty)
    (row,) = outcome.collect()
    if row.num_records > 0:
        history = spark.createDataFrame([(dt.datetime.now(dt.timezone.utc), pipeline, row.num_records,
                                          row.avg_correctness, row.avg_guidelines, min_correctness, min_guidelines,
                                          row.gate_passed)], GATE_HISTORY)
        catalog.append_table(history, f"{job_dir(spark, 'quality_gate', root)}/gate_history", GATE_HISTORY)
    if raise_on_fail and not row.gate_passed:
        raise GateFailed(row.reason)
    return spark.createDataFrame([row], outcome.schema)
