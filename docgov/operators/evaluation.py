"""Evaluation operators: corpus decoding, evaluation pairs, offline scorers, summaries and the gate.

Scoring is expressed with higher-order functions over each record's fact array and the
response's key map, so a record is scored inside one task without exploding it.
Scorers return ``yes``/``no`` verdicts; means treat a null verdict as ``no``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docgov.config import ENTITY_FIELDS
from docgov.functions import json as J
from docgov.functions.numbers import fmt3, share
from docgov.functions.text import (ISIN_WORD_PATTERN, contains_ci, fact_alternatives, fact_field, landing_schema, render_prompt,
                                   required_fields, strip_code_fence)
from docgov.operators.common import broadcast_if_small, cutoff
from docgov.operators.extraction import latest_responses
from docgov.sources.schemas import extend

# Fields whose values a model may normalise, so they need not occur verbatim in the source.
SOURCE_EXEMPT = ("doc_type", "jurisdiction", "compliance_status", "doc_date")

# Guideline rules checked offline on every evaluation pair.
GUIDELINE_RULES = ("valid_json", "from_source", "iso_dates", "nulls_not_omitted", "bare_rating")

# The gate's four format rules, stated as expected facts of every gate record.
GATE_FACTS = (
    "doc_type should be one of: KIID, Fund Factsheet, Trade Confirmation, Compliance Report, Other",
    "If ISIN is present in the text, it should be extracted",
    "Dates should be in YYYY-MM-DD format",
    "jurisdiction should be a valid country or region",
)

# Document types the gate accepts.
DOC_TYPES = ("KIID", "Fund Factsheet", "Trade Confirmation", "Compliance Report", "Other")


def yes_no(c: Column) -> Column:
    return F.when(c, F.lit("yes")).when(c.isNotNull(), F.lit("no"))


def yes_share(verdict: Column) -> Column:
    """Share of ``yes`` verdicts; a null verdict counts as ``no``."""
    return F.avg(F.when(verdict == "yes", 1.0).otherwise(0.0))


def is_numeric(scores: DataFrame, verdict: str) -> bool:
    return isinstance(scores.schema[verdict].dataType, T.NumericType)


def mean_verdict(scores: DataFrame, verdict: str) -> Column:
    """Mean of a judge's numbers, nulls and NaN skipped, or the share of ``yes`` verdicts."""
    c = F.col(verdict)
    return F.avg(F.when(~F.isnan(c), c)) if is_numeric(scores, verdict) else yes_share(c)


# ---------------------------------------------------------------------------------------------------------------
# Corpus and pairs


def decode_facts(text: Column) -> tuple[Column, Column]:
    """(facts, valid): the stored text as a JSON array of strings, order kept."""
    v = J.parse_variant(J.trim_ws(text))
    t = J.variant_type(v)
    arr = F.call_function("try_variant_get", v, F.lit("$"), F.lit("array<string>"))
    valid = F.coalesce(((t == "ARRAY<STRING>") | (t == "ARRAY<VOID>") & (F.size(arr) == 0))
                       & F.forall(arr, lambda x: x.isNotNull()), F.lit(False))
    return F.when(valid, arr), valid


def decode_corpus(corpus: DataFrame) -> DataFrame:
    """One row per document (exact copies dropped), facts decoded from their JSON text."""
    docs = corpus.dropDuplicates(["doc_id"])
    facts, valid = decode_facts(F.col("expected_facts"))
    return docs.select("doc_id", "suite", "doc_type", "parsed_text", facts.alias("expected_facts"),
                       valid.alias("facts_valid"))


def load_corpus(corpus: DataFrame, fallback: DataFrame | None = None) -> DataFrame:
    """Decoded corpus; an empty corpus is replaced by the caller's fallback corpus."""
    if fallback is not None and corpus.isEmpty():
        corpus = fallback
    return decode_corpus(corpus)


def registered_versions(versions: DataFrame) -> DataFrame:
    """One row per (name, version), with the template's requested fields."""
    return (versions.dropDuplicates(["name", "version"])
            .select("name", "version", "template", required_fields(F.col("template")).alias("requested")))


def render_prompts(corpus: DataFrame, versions: DataFrame, salt_buckets: int = 16) -> DataFrame:
    """Every registered version of a suite's prompt, rendered with each of the suite's documents.

    The join on suite name is the product the job asks for. A suite may hold a large share
    of the corpus, so documents carry a hash salt and each version is replicated into every
    salt bucket: the join key (suite, salt) spreads a hot suite over ``salt_buckets`` tasks,
    at the cost of ``salt_buckets`` copies of the (much smaller) version table.
    """
    docs = (corpus.dropDuplicates(["doc_id"]).select("doc_id", "suite", "parsed_text")
            .withColumn("_salt", F.pmod(F.xxhash64("doc_id"), F.lit(salt_buckets)).cast("int")))
    vers = (versions.dropDuplicates(["name", "version"]).select("name", "version", "template")
            .withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1)))))
    pairs = docs.join(vers, (docs["suite"] == vers["name"]) & (docs["_salt"] == vers["_salt"]), "inner")
    return pairs.select("doc_id", F.col("name").alias("prompt_name"), F.col("version").alias("prompt_version"),
                        render_prompt(F.col("template"), F.col("parsed_text")).alias("prompt"), "template")


def evaluation_pairs(corpus: DataFrame, versions: DataFrame, responses: DataFrame) -> DataFrame:
    """Document and prompt-version pairs that have a stored evaluation response.

    Starts from the latest response per (doc, name, version) and joins each side on its
    key, so no join multiplies rows.
    """
    latest = latest_responses(responses, ["doc_ref", "prompt_name", "prompt_version"], purpose="evaluation",
                              carry=("response", "error_message"))
    docs = decode_corpus(corpus)
    vers = registered_versions(versions)
    pairs = (latest.join(docs, (latest["doc_ref"] == docs["doc_id"]) & (latest["prompt_name"] == docs["suite"]))
             .join(vers, (F.col("prompt_name") == vers["name"]) & (F.col("prompt_version") == vers["version"])))
    return decode_pair_response(pairs.select(
        "doc_id", "doc_type", "parsed_text", "expected_facts", "facts_valid", "prompt_name",
        F.col("prompt_version").cast("int").alias("prompt_version"), "template", "requested", "response",
        "error_message", "requested_at"))


def decode_pair_response(pairs: DataFrame) -> DataFrame:
    """Add ``cleaned`` (fence-free, null for a failed call), ``is_json``, ``_obj`` and ``_m`` (key map)."""
    failed = F.col("error_message").isNotNull() | F.col("response").isNull()
    staged = pairs.withColumn("cleaned", F.when(~failed, strip_code_fence(F.col("response"))))
    staged = staged.withColumn("_v", J.parse_variant(J.trim_ws(F.col("cleaned"))))
    staged = staged.withColumn("is_json", F.col("_v").isNotNull())
    staged = staged.withColumn("_obj", F.when(J.is_object(F.col("_v")), F.col("_v"))).drop("_v")
    return staged.withColumn("_m", J.object_map(F.col("_obj")))


# ---------------------------------------------------------------------------------------------------------------
# Offline scorers


def fact_met(m: Column, fact: Column) -> Column:
    value = J.as_text(F.try_element_at(m, fact_field(fact)))
    return F.coalesce(F.exists(fact_alternatives(fact),
                               lambda a: F.lower(J.trim_ws(a)) == F.lower(J.trim_ws(value))), F.lit(False))


KEYS = ("doc_id", "prompt_name", "prompt_version")


def correctness_columns() -> list[Column]:
    """Facts, facts met and the correctness verdict of a pair row."""
    facts = F.col("expected_facts")
    usable = F.col("facts_valid") & (F.size(facts) > 0)
    met = F.size(F.filter(facts, lambda f: fact_met(F.col("_m"), f) & F.col("_m").isNotNull()))
    return [F.when(usable, F.size(facts)).cast("int").alias("facts"),
            F.when(usable, met).cast("int").alias("facts_met"),
            F.when(usable, yes_no(met == F.size(facts))).alias("correctness")]


def fact_correctness(pairs: DataFrame) -> DataFrame:
    """Per pair: facts, facts met and ``yes`` when the response states every fact."""
    return pairs.select(*KEYS, *correctness_columns())


def _string_value(v: Column) -> Column:
    return F.when(J.variant_type(v) == "STRING", F.call_function("variant_get", v, F.lit("$"), F.lit("string")))


def iso_date(c: Column) -> Column:
    """Text shaped ``YYYY-MM-DD`` that names a real calendar date."""
    return F.coalesce(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z") & F.try_to_date(c, "yyyy-MM-dd").isNotNull(),
                      F.lit(False))


def guideline_columns() -> list[Column]:
    """The five offline guideline rules of a pair row and the overall verdict."""
    obj, m = F.col("_obj"), F.col("_m")
    has_obj = obj.isNotNull()
    checked = F.filter(F.col("requested"), lambda k: ~k.isin(*SOURCE_EXEMPT))
    from_source = F.forall(checked, lambda k: F.coalesce(
        contains_ci(F.col("parsed_text"), _string_value(F.try_element_at(m, k))), F.lit(True)))
    date = J.field(obj, "doc_date")
    iso = date.isNull() | J.is_json_null(date) | iso_date(_string_value(date))
    rating = J.field(obj, "risk_rating")
    bare = rating.isNull() | J.is_json_null(rating) | J.is_whole_number(rating)
    omitted = F.forall(F.col("requested"), lambda k: F.map_contains_key(m, k))
    rules = {
        "valid_json": F.coalesce(F.col("is_json"), F.lit(False)),
        "from_source": has_obj & F.coalesce(from_source, F.lit(False)),
        "iso_dates": has_obj & F.coalesce(iso, F.lit(False)),
        "nulls_not_omitted": has_obj & F.coalesce(omitted, F.lit(False)),
        "bare_rating": has_obj & F.coalesce(bare, F.lit(False)),
    }
    rules = {n: F.coalesce(c, F.lit(False)) for n, c in rules.items()}
    every = rules["valid_json"]
    for name in GUIDELINE_RULES[1:]:
        every = every & rules[name]
    return [c.alias(n) for n, c in rules.items()] + [yes_no(every).alias("guidelines")]


def guideline_checks(pairs: DataFrame) -> DataFrame:
    """The five offline guideline rules per pair and the overall verdict."""
    return pairs.select(*KEYS, *guideline_columns())


def scored_pairs(pairs: DataFrame) -> DataFrame:
    """Pairs with both verdicts and the guideline rule columns, in one projection."""
    return pairs.select(*KEYS, *correctness_columns(), *guideline_columns())


def aggregate_scores(results: DataFrame, scorer: str, by: list[str] | None = None) -> DataFrame:
    """Mean score of one scorer, per group (or overall).

    A numeric ``<scorer>/score`` column is averaged with nulls skipped (NaN treated as null,
    so an all-null group gives null); otherwise the share of ``<scorer>/value`` equal to
    ``yes``, a null counting as ``no``; without either column the score is 0.0.
    """
    by = by or []
    if f"{scorer}/score" in results.columns:
        c = F.col(f"`{scorer}/score`")
        agg = F.avg(F.when(F.isnan(c), F.lit(None)).otherwise(c))
    elif f"{scorer}/value" in results.columns:
        agg = yes_share(F.col(f"`{scorer}/value`"))
    else:
        agg = F.lit(0.0)
    return results.groupBy(*by).agg(agg.cast("double").alias(scorer))


def version_scores(scored: DataFrame) -> DataFrame:
    """Per prompt version: pairs and the shares of ``yes`` verdicts."""
    return (scored.groupBy("prompt_name", "prompt_version")
            .agg(F.count(F.lit(1)).alias("records"), mean_verdict(scored, "correctness").alias("avg_correctness"),
                 mean_verdict(scored, "guidelines").alias("avg_guidelines")))


def version_grades(graded: DataFrame) -> DataFrame:
    """Per prompt version: its graded pairs, and the mean of their grades, rounded half up to six decimals.

    ``graded`` holds numbers from 0 to 1 as ``correctness``, or verdicts, of which ``yes`` counts as 1.
    """
    grade = F.col("correctness")
    grade = F.when(~F.isnan(grade), grade) if is_numeric(graded, "correctness") else F.when(grade == "yes", 1.0).when(
        grade.isNotNull(), 0.0)
    means = graded.select("prompt_name", "prompt_version", grade.alias("grade")).where("grade IS NOT NULL").groupBy(
        "prompt_name", "prompt_version").agg(F.count(F.lit(1)).alias("documents"), F.avg("grade").alias("mean"))
    # the first rounding takes out what the order of summing leaves in the last digits
    return means.select("prompt_name", "prompt_version", "documents", F.round(F.round("mean", 12), 6).alias("score"))


def guideline_breakdown(checks: DataFrame) -> DataFrame:
    """Pass count and rate of each guideline rule per prompt version."""
    long = checks.select("prompt_name", "prompt_version", F.explode(F.array(*[
        F.struct(F.lit(r).alias("rule"), F.col(r).alias("ok")) for r in GUIDELINE_RULES])).alias("x"))
    agg = (long.groupBy("prompt_name", "prompt_version", "x.rule")
           .agg(F.count(F.lit(1)).alias("records"), F.count_if("x.ok").alias("passed")))
    return agg.select("prompt_name", "prompt_version", "rule", "records", "passed",
                      share(F.col("passed"), F.col("records")).alias("pass_rate"))


def field_summary(pairs: DataFrame, fields: Iterable[str] = ("fund_name", "isin", "risk_rating",
                                                            "ongoing_charges")) -> DataFrame:
    """Four key fields per pair as text; ``None`` for JSON null, ``N/A`` when absent or unusable."""
    obj = F.col("_obj")
    cols = [F.when(obj.isNull(), F.lit("N/A")).otherwise(J.as_display(J.field(obj, f))).alias(f) for f in fields]
    return pairs.select("doc_id", "doc_type", "prompt_name", "prompt_version", *cols)


def field_diff(pairs: DataFrame) -> DataFrame:
    """Field-by-field comparison of consecutive versions (v-1, v) on the same document."""
    left = pairs.select("doc_id", "prompt_name", F.col("prompt_version").alias("left_version"),
                        F.col("_m").alias("lm"))
    right = pairs.select("doc_id", "prompt_name", F.col("prompt_version").alias("right_version"),
                         F.col("_m").alias("rm"))
    both = left.join(right, ["doc_id", "prompt_name"]).where(F.col("right_version") == F.col("left_version") + 1)
    keys = F.array_union(F.coalesce(F.map_keys("lm"), F.array().cast("array<string>")),
                         F.coalesce(F.map_keys("rm"), F.array().cast("array<string>")))
    exploded = both.select("doc_id", "prompt_name", "left_version", "right_version", "lm", "rm",
                           F.explode(keys).alias("field"))

    def render(m: Column) -> Column:
        return F.when(F.coalesce(F.map_contains_key(m, F.col("field")), F.lit(False)),
                      J.as_display(F.try_element_at(m, F.col("field")))).otherwise(F.lit("N/A"))

    return exploded.select("doc_id", "prompt_name", "left_version", "right_version", "field",
                           render(F.col("lm")).alias("left_value"), render(F.col("rm")).alias("right_value"))


def evaluation_records(pairs: DataFrame) -> DataFrame:
    """Records of query, response and expected facts, with keys and the whole source text."""
    query = F.concat(F.lit("Extract structured data from this "), F.col("doc_type"), F.lit(" document (prompt: v"),
                     F.col("prompt_version").cast("string"), F.lit(")"))
    return pairs.select("doc_id", "prompt_name", "prompt_version", query.alias("query"),
                        F.col("cleaned").alias("response"), "expected_facts",
                        F.col("parsed_text").alias("source_text"))


def fact_presence(corpus_decoded: DataFrame) -> DataFrame:
    """Each expected fact and whether any of its values occurs in the document's text."""
    rows = corpus_decoded.where("facts_valid").select("doc_id", "parsed_text",
                                                      F.posexplode("expected_facts").alias("fact_index", "fact"))
    found = F.exists(fact_alternatives(F.col("fact")), lambda a: contains_ci(F.col("parsed_text"), J.trim_ws(a)))
    return rows.select("doc_id", F.col("fact_index").cast("int"), "fact",
                       F.when(fact_field(F.col("fact")).isNotNull(), found).alias("in_text"))


# ---------------------------------------------------------------------------------------------------------------
# Judges: records -> verdict and rationale


class OfflineFactJudge:
    """Correctness judge without a model: a response supports the facts when it states each one."""

    name = "offline-facts"

    def judge(self, pairs: DataFrame) -> DataFrame:
        facts = F.col("expected_facts")
        unmet = F.filter(facts, lambda f: ~(fact_met(F.col("_m"), f) & F.col("_m").isNotNull()))
        usable = F.col("facts_valid") & (F.size(facts) > 0)
        verdict = F.when(usable, yes_no(F.size(unmet) == 0))
        rationale = (F.when(~usable, F.lit("No usable expected facts"))
                     .when(F.size(unmet) == 0, F.format_string("All %d expected facts are stated", F.size(facts)))
                     .otherwise(F.concat(F.lit("Not stated: "), F.array_join(unmet, "; "))))
        return pairs.select("doc_id", "prompt_name", "prompt_version", verdict.alias("verdict"),
                            rationale.alias("rationale"), F.lit(self.name).alias("judge"))


class OfflineGuidelineJudge:
    """Guideline judge without a model: the offline rules, with the failing ones named."""

    name = "offline-guidelines"

    def judge(self, pairs: DataFrame) -> DataFrame:
        checks = guideline_checks(pairs)
        failing = F.filter(F.array(*[F.when(~F.col(r), F.lit(r)) for r in GUIDELINE_RULES]), lambda x: x.isNotNull())
        rationale = F.when(F.size(failing) == 0, F.lit("Follows every rule")).otherwise(
            F.concat(F.lit("Breaks: "), F.array_join(failing, ", ")))
        return checks.select("doc_id", "prompt_name", "prompt_version", F.col("guidelines").alias("verdict"),
                             rationale.alias("rationale"), F.lit(self.name).alias("judge"))


JudgeFn = Callable[[pd.DataFrame], pd.DataFrame]


class PandasJudge:
    """Adapter for a model judge: ``fn(records) -> frame(verdict, rationale)`` per Arrow batch.

    ``records`` carries query, response, expected_facts and source_text. An exception
    marks the batch's verdicts null with the error as rationale; the job never fails.
    Verdicts are ``yes`` or ``no``, or with ``numeric`` grades from 0 to 1.
    """

    def __init__(self, fn: JudgeFn, name: str, numeric: bool = False):
        self.fn, self.name, self.numeric = fn, name, numeric

    def judge(self, pairs: DataFrame) -> DataFrame:
        return self.judge_records(evaluation_records(pairs), KEYS)

    def judge_records(self, records: DataFrame, keys: Iterable[str]) -> DataFrame:
        """Verdict and rationale per record, under the columns that name it."""
        fn, name, keys = self.fn, self.name, list(keys)
        kind = "double" if self.numeric else "string"
        schema = extend(records.select(*keys).schema, ("verdict", kind), ("rationale", "string"), ("judge", "string"))

        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for pdf in batches:
                out = pdf[keys].copy()
                try:
                    res = fn(pdf)
                    out["verdict"], out["rationale"] = list(res["verdict"]), list(res["rationale"])
                except Exception as exc:  # recorded per row
                    out["verdict"], out["rationale"] = None, str(exc) or type(exc).__name__
                out["judge"] = name
                yield out

        return records.mapInPandas(run, schema)


def with_judges(scores: DataFrame, records: DataFrame, keys: Iterable[str], correctness: PandasJudge | None = None,
                guidelines: PandasJudge | None = None) -> DataFrame:
    """``scores`` with the verdicts of the judges given in place of the offline ones."""
    keys = list(keys)
    for verdict, judge in (("correctness", correctness), ("guidelines", guidelines)):
        if judge:
            judged = judge.judge_records(records.dropDuplicates(keys), keys).select(*keys, F.col("verdict").alias(verdict))
            scores = scores.drop(verdict).join(judged, keys, "left")
    return scores


# ---------------------------------------------------------------------------------------------------------------
# Quality gate


def gate_sample(gold: DataFrame, as_of: str, hours: int = 24, n: int = 100, per_tenant: bool = False) -> DataFrame:
    """The ``n`` newest extractions of the lookback, failed ones included (top-k, no full sort).

    With ``per_tenant`` these are the newest of each landing schema; each task first keeps its
    own newest, so a busy schema's rows are not gathered.
    """
    recent = gold.where(F.col("extracted_at") > cutoff(as_of, f"{hours} HOURS"))
    newest = [F.col("extracted_at").desc(), F.col("file_path").asc(), F.col("parsed_at").desc()]
    if per_tenant:
        tenants = recent.withColumn("_tenant", landing_schema(F.col("file_path"))).where(F.col("_tenant").isNotNull())
        top = tenants.withColumn("_rank", F.row_number().over(Window.partitionBy("_tenant").orderBy(*newest))) \
            .where(F.col("_rank") <= n)
    else:
        top = recent.orderBy(*newest).limit(n)
    return top.select("file_path", "full_text", *ENTITY_FIELDS, "extraction_error", "parsed_at", "extracted_at")


def gate_records(sample: DataFrame) -> DataFrame:
    """Gate records: text head as query, the nine fields as JSON (nulls kept), four format facts."""
    fields = [F.col(f).cast("string").alias(f) if f == "risk_rating" else F.col(f) for f in ENTITY_FIELDS]
    query = F.concat(F.lit("Extract structured data from this document: "), F.substring("full_text", 1, 500),
                     F.lit("..."))
    return sample.select("file_path", "parsed_at", query.alias("query"),
                         F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}).alias("response"),
                         F.array(*[F.lit(f) for f in GATE_FACTS]).alias("expected_facts"),
                         F.col("full_text").alias("source_text"))


def valid_place_names(regions: DataFrame) -> DataFrame:
    """Lower-cased countries and regions a jurisdiction may name (a small, bounded table)."""
    names = regions.select(F.col("country").alias("n")).unionByName(regions.select(F.col("region").alias("n")))
    return names.select(F.lower(J.trim_ws(F.col("n"))).alias("__place")).distinct()


def gate_checks(sample: DataFrame, regions: DataFrame) -> DataFrame:
    """The four format facts and the five guideline rules of each extraction, as two arrays of booleans."""
    names = broadcast_if_small(valid_place_names(regions), 10_000)
    keyed = sample.withColumn("__j", F.lower(J.trim_ws(F.col("jurisdiction"))))
    joined = keyed.join(names, keyed["__j"] == names["__place"], "left")
    text = F.col("full_text")
    date_ok = F.col("doc_date").isNull() | iso_date(F.col("doc_date"))
    facts = (F.col("doc_type").isin(*DOC_TYPES),
             ~F.coalesce(text.rlike(ISIN_WORD_PATTERN), F.lit(False)) | F.col("isin").isNotNull(),
             date_ok, F.col("__place").isNotNull())
    no_blank = F.lit(True)
    for f in ENTITY_FIELDS:
        if f != "risk_rating":
            no_blank = no_blank & F.coalesce(F.col(f) != "", F.lit(True))
    found = F.lit(True)
    for f in ("fund_name", "isin", "client_name", "ongoing_charges"):
        found = found & (F.col(f).isNull() | F.coalesce(contains_ci(text, F.col(f)), F.lit(False)))
    rules = (no_blank, F.col("isin").isNull() | F.col("isin").rlike(r"^[A-Za-z]{2}[A-Za-z0-9]{10}\z"),
             F.col("risk_rating").isNull() | F.col("risk_rating").between(1, 7), date_ok, found)
    return joined.select(*sample.columns, *[F.array(*[F.coalesce(c, F.lit(False)) for c in checks]).alias(name)
                                            for name, checks in (("facts", facts), ("rules", rules))])


def gate_scores(sample: DataFrame, regions: DataFrame) -> DataFrame:
    """Offline gate verdicts: correctness from the four format facts, guidelines from the rule list."""
    ok = F.col("extraction_error").isNull()
    return gate_checks(sample, regions).select("file_path", "parsed_at", *[
        yes_no(ok & F.forall(checks, lambda c: c)).alias(verdict)
        for verdict, checks in (("correctness", "facts"), ("guidelines", "rules"))])


def gate_grades(sample: DataFrame, regions: DataFrame, carry: Iterable[str] = ()) -> DataFrame:
    """The checks that each extraction passes, counted, and how many there are; failed extractions pass none."""
    ok = F.col("extraction_error").isNull()
    return gate_checks(sample, regions).select("file_path", "parsed_at", *carry, *[
        column for grade, checks in (("correctness", "facts"), ("guidelines", "rules")) for column in (
            F.when(ok, F.size(F.filter(checks, lambda c: c))).otherwise(0).alias(f"{grade}_held"),
            F.size(checks).alias(f"{grade}_of"))])


def graded_outcome(grades: DataFrame, by: Iterable[str], min_correctness: float = 0.7, min_guidelines: float = 0.8) -> DataFrame:
    """Mean grades per group, and whether they, or the shares of full marks, reach the thresholds.

    A column named ``correctness`` or ``guidelines`` holds a judge's verdicts, which take the place of
    the counted checks. Means are single divisions, so one that equals its threshold passes.
    """
    means, shares = [], []
    for grade in ("correctness", "guidelines"):
        if grade in grades.columns:
            verdict = F.col(grade)
            means.append(mean_verdict(grades, grade))
            full = verdict >= 1.0 if is_numeric(grades, grade) else verdict == "yes"
        else:
            held, of = F.col(f"{grade}_held"), F.col(f"{grade}_of")
            means.append(share(F.sum(held), F.sum(of)))
            full = held == of
        shares.append(share(F.count_if(F.coalesce(full, F.lit(False))), F.count(F.lit(1))))
    found = grades.groupBy(*by).agg(F.count(F.lit(1)).alias("num_records"), means[0].alias("avg_correctness"),
                                    means[1].alias("avg_guidelines"), shares[0].alias("_c"), shares[1].alias("_g"))

    def passed(c: str, g: str) -> Column:
        return F.coalesce((F.col(c) >= min_correctness) & (F.col(g) >= min_guidelines), F.lit(False))

    return found.select(*by, "num_records", "avg_correctness", "avg_guidelines",
                        passed("avg_correctness", "avg_guidelines").alias("gate_passed"), passed("_c", "_g").alias("strict_passed"))


def gate_outcome(scores: DataFrame, min_correctness: float = 0.7, min_guidelines: float = 0.8,
                 on_empty: str = "pass", by: Iterable[str] = ()) -> DataFrame:
    """One row (per group of ``by``): records, mean verdicts, pass flag and the reason for a miss.

    An empty sample passes as ``no_data``, or fails with that reason when ``on_empty="fail"``.
    """
    agg = scores.groupBy(*by).agg(F.count(F.lit(1)).alias("num_records"),
                                  mean_verdict(scores, "correctness").alias("avg_correctness"),
                                  mean_verdict(scores, "guidelines").alias("avg_guidelines"))
    c, g = F.col("avg_correctness"), F.col("avg_guidelines")
    c_ok, g_ok = c >= min_correctness, g >= min_guidelines
    empty = F.col("num_records") == 0
    reason = F.concat_ws("; ",
                         F.when(~c_ok, F.concat(F.lit("Correctness "), fmt3(c), F.lit(f" < {min_correctness}"))),
                         F.when(~g_ok, F.concat(F.lit("Guidelines "), fmt3(g), F.lit(f" < {min_guidelines}"))))
    passed = F.when(empty, F.lit(on_empty != "fail")).otherwise(F.coalesce(c_ok & g_ok, F.lit(False)))
    return agg.select(*by, "num_records", "avg_correctness", "avg_guidelines", passed.alias("gate_passed"),
                      F.when(empty, F.lit("no_data")).when(c_ok & g_ok, F.lit(None)).otherwise(reason)
                      .alias("reason"))
