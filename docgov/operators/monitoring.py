"""Monitoring operators: quality drift, failure rates, blocked releases, access reports, alerts.

Each lookback keeps rows with ``time > as_of - interval`` (strict, no upper bound); the
bound is a constant, so it is pushed to the Parquet scan. Audit events are filtered and
projected first, then de-duplicated by ``event_id`` (copies are identical rows), then
aggregated; every grouped aggregation is partial on the map side, so the service
account's hot groups are pre-aggregated before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docgov.config import READ_ACTIONS
from docgov.functions.numbers import nan_to_null, round3, share
from docgov.operators.common import cutoff


EVENT_DAY = "event_date"


def after(df: DataFrame, time_col: str, bound, day_col: str = EVENT_DAY) -> DataFrame:
    """Rows with ``time_col > bound``; on a log stored partitioned by ``day_col`` the day
    predicate prunes whole partitions before the scan."""
    out = df.where(F.col(time_col) > bound)
    if day_col in df.columns:
        out = out.where(F.col(day_col) >= F.to_date(bound))
    return out


EVENT_COLUMNS = ("event_time", "action_name", "user_email", "table_accessed", "schema_accessed", "status_code")


def flat_events(log: DataFrame, namespace: str | None = None, actions: Iterable[str] | None = None,
                since=None) -> DataFrame:
    """Audit events as flat columns, filtered; an event delivered twice is there twice.

    ``namespace`` is a literal, case-sensitive prefix of the three-part table name
    (``<namespace>.``); an underscore is not a wildcard.
    """
    df = log
    if since is not None:
        df = after(df, "event_time", since)
    if actions is not None:
        df = df.where(F.col("action_name").isin(list(actions)))
    flat = {
        "event_time": F.col("event_time"),
        "action_name": F.col("action_name"),
        "user_email": F.col("user_identity.email"),
        "table_accessed": F.try_element_at(F.col("request_params"), F.lit("full_name_arg")),
        "schema_accessed": F.try_element_at(F.col("request_params"), F.lit("schema_name_arg")),
        "status_code": F.col("response.status_code"),
    }
    df = df.select("event_id", *[flat[c].alias(c) for c in flat])
    if namespace is not None:
        df = df.where(F.col("table_accessed").startswith(namespace + "."))
    return df


def audit_events(log: DataFrame, namespace: str | None = None, actions: Iterable[str] | None = None,
                 since=None, columns: Iterable[str] = EVENT_COLUMNS) -> DataFrame:
    """:func:`flat_events` with one row per ``event_id``.

    Only ``columns`` (plus ``event_id``) are kept, so the de-duplication shuffles no more
    than the report needs. Events delivered twice are identical rows (the log's promise),
    which the de-duplication relies on.
    """
    df = flat_events(log, namespace, actions, since)
    # Rows sharing an event_id are identical copies, so a distinct over the projected
    # columns keeps one per event; it plans as a hash aggregate, where de-duplicating on
    # event_id alone would sort to carry the other columns along.
    return df.select("event_id", *columns).distinct()


def table_reads(log: DataFrame) -> DataFrame:
    """Successful reads of tables by known users: ``event_id, event_time, table_accessed, reader`` (in lower case).

    An event delivered twice is there twice.
    """
    reads = flat_events(log, actions=READ_ACTIONS).where((F.col("status_code") == 200) & F.col("user_email").isNotNull())
    return reads.select("event_id", "event_time", "table_accessed", F.lower("user_email").alias("reader"))


def entitlement_review(grants: DataFrame, reads: DataFrame) -> DataFrame:
    """Grants beside use, per user: ``unused`` grants, reads with ``no_grant``, or ``ok``."""
    granted = (grants.where(F.col("user_email").isNotNull()).groupBy(F.lower("user_email").alias("user_email"))
               .agg(F.array_sort(F.collect_set("jurisdiction")).alias("granted")))
    used = (reads.distinct().groupBy(F.col("reader").alias("user_email"))
            .agg(F.count(F.lit(1)).alias("used"), F.max("event_time").alias("last_read")))
    finding = F.when(F.col("granted").isNull(), "no_grant").when(F.col("used").isNull(), "unused").otherwise("ok")
    return granted.join(used, "user_email", "full").select(
        "user_email", F.coalesce("granted", F.array().cast("array<string>")).alias("jurisdictions"),
        F.coalesce("used", F.lit(0)).alias("reads"), "last_read", finding.alias("finding"))


def record_disclosures(records: DataFrame, reads: DataFrame) -> DataFrame:
    """Each record with the number of users who read its table since, and the first and last such read.

    ``records`` has ``table_accessed`` and ``extracted_at``. A user has seen a record when their
    last read of its table is not older, so counting last reads from the newest back gives the
    readers of every record without pairing records with reads. The count runs within each hour
    of a table and over the totals of its hours, so a busy table spreads over many tasks.
    """
    last = reads.groupBy("table_accessed", "reader").agg(F.max("event_time").alias("at"))
    times = reads.select("table_accessed", F.col("event_time").alias("at"), F.col("event_time").alias("read")).distinct()
    marks = (records.select("table_accessed", F.col("extracted_at").alias("at"), F.struct(*records.columns).alias("record"))
             .unionByName(times, allowMissingColumns=True)
             .unionByName(last.select("table_accessed", "at", F.lit(1).alias("reader")), allowMissingColumns=True)
             .withColumn("hour", F.date_trunc("hour", "at")))
    totals = {"readers": F.sum("reader"), "first_read": F.min("read"), "last_read": F.max("read")}
    after_hour = Window.partitionBy("table_accessed").orderBy(F.desc("hour")).rowsBetween(Window.unboundedPreceding, -1)
    hours = marks.groupBy("table_accessed", "hour").agg(*[t.alias(n) for n, t in totals.items()]).select(
        "table_accessed", "hour", F.struct(F.sum("readers").over(after_hour).alias("readers"),
                                           F.min("first_read").over(after_hour).alias("first_read"),
                                           F.max("last_read").over(after_hour).alias("last_read")).alias("later"))
    in_hour = Window.partitionBy("table_accessed", "hour").orderBy(F.desc("at")).rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    seen = marks.withColumns({n: t.over(in_hour) for n, t in totals.items()}).where(F.col("record").isNotNull())
    return seen.join(hours, ["table_accessed", "hour"], "left").select(
        "record.*", (F.coalesce("readers", F.lit(0)) + F.coalesce("later.readers", F.lit(0))).alias("readers"),
        F.least("first_read", "later.first_read").alias("first_read"),
        F.greatest("last_read", "later.last_read").alias("last_read"))


def quality_drift(history: DataFrame, as_of: str, hours: int = 24) -> DataFrame:
    """Hourly gate runs per pipeline: count, unweighted means (NaN and null skipped), status."""
    recent = history.where(F.col("eval_timestamp") > cutoff(as_of, f"{hours} HOURS"))
    hourly = (recent.groupBy("pipeline", F.date_trunc("hour", "eval_timestamp").alias("eval_hour"))
              .agg(F.count(F.lit(1)).alias("num_evaluations"),
                   F.avg(nan_to_null(F.col("avg_correctness"))).alias("_c"),
                   F.avg(nan_to_null(F.col("avg_guidelines"))).alias("_g")))
    status = (F.when(F.col("_c") < 0.7, F.lit("ALERT: Quality below threshold"))
              .when(F.col("_c") < 0.8, F.lit("WARNING: Quality degrading"))
              .otherwise(F.lit("OK")))
    return hourly.select("pipeline", "eval_hour", "num_evaluations", round3(F.col("_c")).alias("avg_correctness"),
                         round3(F.col("_g")).alias("avg_guidelines"), status.alias("status"))


def failure_summary(df: DataFrame, time_col: str, error_col: str, as_of: str, hours: int = 24) -> DataFrame:
    """One row over the lookback: rows, failed rows, rounded rate and sorted distinct errors."""
    recent = df.where(F.col(time_col) > cutoff(as_of, f"{hours} HOURS"))
    agg = recent.agg(F.count(F.lit(1)).alias("total_docs"),
                     F.count(F.col(error_col)).alias("failed_docs"),
                     F.array_sort(F.collect_set(error_col)).alias("error_types"))
    return agg.select("total_docs", "failed_docs",
                      round3(share(F.col("failed_docs"), F.col("total_docs"))).alias("failure_rate"),
                      "error_types")


def blocked_promotions(audit: DataFrame, as_of: str, hours: int = 24) -> DataFrame:
    """BLOCK decisions of the lookback: count, sorted ``v<version>: <reason>`` list, latest time."""
    blocked = audit.where((F.col("decision") == "BLOCK") & (F.col("timestamp") > cutoff(as_of, f"{hours} HOURS")))
    return blocked.agg(
        F.count(F.lit(1)).alias("blocked_count"),
        F.array_sort(F.collect_list(F.concat(F.lit("v"), F.col("staging_version").cast("string"), F.lit(": "),
                                             F.col("reason")))).alias("block_reasons"),
        F.max("timestamp").alias("latest_block"))


def access_summary(log: DataFrame, namespace: str, as_of: str, hours: int = 24,
                   actions: Iterable[str] = READ_ACTIONS) -> DataFrame:
    """Reads of the namespace's tables per user, action and table over the lookback."""
    ev = audit_events(log, namespace, actions, since=cutoff(as_of, f"{hours} HOURS"),
                      columns=("event_time", "action_name", "user_email", "table_accessed"))
    return (ev.groupBy("user_email", "action_name", "table_accessed")
            .agg(F.count(F.lit(1)).alias("access_count"), F.min("event_time").alias("first_access"),
                 F.max("event_time").alias("last_access")))


def recent_access(log: DataFrame, namespace: str, as_of: str, n: int = 20, hours: int = 1) -> DataFrame:
    """The latest ``n`` events on the namespace's tables in the lookback (top-k, no full sort)."""
    ev = audit_events(log, namespace, None, since=cutoff(as_of, f"{hours} HOURS"))
    return (ev.orderBy(F.col("event_time").desc(), F.col("event_id").desc()).limit(n)
            .select("event_time", F.col("user_email").alias("user"), "action_name", "table_accessed",
                    "status_code", "event_id"))


def prompt_change_report(audit: DataFrame, versions: DataFrame, n: int = 50) -> DataFrame:
    """The latest ``n`` release decisions with rounded scores and the staged version's author."""
    latest = audit.orderBy(F.col("timestamp").desc(), F.col("prompt_name").asc(),
                           F.col("staging_version").desc()).limit(n)
    authors = (versions.groupBy("name", "version")
               .agg(F.any_value(F.try_element_at(F.col("tags"), F.lit("author"))).alias("author")))
    joined = latest.join(authors, (latest["prompt_name"] == authors["name"])
                         & (latest["staging_version"] == authors["version"]), "left")
    return joined.select("timestamp", "prompt_name", "staging_version", "production_version",
                         round3(F.col("staging_correctness")).alias("staging_score"),
                         round3(F.col("production_correctness")).alias("prod_score"),
                         "decision", "reason", "author")


def first_reads(log: DataFrame, namespace: str, since=None, actions: Iterable[str] = READ_ACTIONS) -> DataFrame:
    """When each user first read each table, of the events after ``since``."""
    return flat_events(log, namespace, actions, since).where(F.col("user_email").isNotNull()).groupBy(
        "user_email", "table_accessed").agg(F.min("event_time").alias("first_read"))


def new_accessors(log: DataFrame, namespace: str, as_of: str, hours: int = 24,
                  actions: Iterable[str] = READ_ACTIONS, seen: DataFrame | None = None) -> DataFrame:
    """User and table pairs read in the lookback and never before it.

    Only the lookback's events are de-duplicated one by one; of the history before it, each
    task sends its distinct pairs. With ``seen`` (:func:`first_reads` rows) no older event is read.
    """
    edge = cutoff(as_of, f"{hours} HOURS")
    pair = ["user_email", "table_accessed"]
    recent = (audit_events(log, namespace, actions, since=edge, columns=("event_time", *pair))
              .where(F.col("user_email").isNotNull()).groupBy(*pair)
              .agg(F.min("event_time").alias("first_access"), F.count(F.lit(1)).alias("access_count")))
    if seen is None:
        seen = flat_events(log.where(F.col("event_time") <= edge), namespace, actions)
    else:
        seen = seen.where(F.col("first_read") <= edge)
    earlier = seen.select(*pair).distinct()
    return recent.join(earlier, pair, "left_anti").select(*pair, "first_access", "access_count")


def unusual_access(log: DataFrame, namespace: str, as_of: str, factor: int = 3,
                   actions: Iterable[str] = READ_ACTIONS) -> DataFrame:
    """Pairs whose last-day count exceeds ``factor`` times their daily mean of the 7 days before.

    Tested exactly in integers as ``7 * recent > factor * prior``; pairs with no prior
    access are skipped.
    """
    day = cutoff(as_of, "24 HOURS")
    ev = audit_events(log, namespace, actions, since=cutoff(as_of, "8 DAYS"),
                      columns=("event_time", "user_email", "table_accessed")).where(F.col("user_email").isNotNull())
    recent = F.col("event_time") > day
    pairs = (ev.groupBy("user_email", "table_accessed")
             .agg(F.count_if(recent).alias("recent_count"), F.count_if(~recent).alias("prior_count")))
    return pairs.where((F.col("prior_count") > 0)
                       & (F.col("recent_count") * 7 > F.col("prior_count") * F.lit(factor)))


def access_denied_summary(log: DataFrame) -> DataFrame:
    """Denied (403) events per user and object over the whole log."""
    denied = log.where(F.col("response.status_code") == 403)
    ev = audit_events(denied, columns=("user_email", "table_accessed", "schema_accessed", "event_time",
                                       "action_name")).select(
        "user_email", F.coalesce("table_accessed", "schema_accessed").alias("object"), "event_time", "action_name")
    return (ev.groupBy("user_email", "object")
            .agg(F.count(F.lit(1)).alias("denied"), F.min("event_time").alias("first_denied"),
                 F.max("event_time").alias("last_denied"),
                 F.array_sort(F.collect_set("action_name")).alias("actions")))


def evaluate_alerts(drift: DataFrame, failures: DataFrame, blocks: DataFrame) -> DataFrame:
    """Alert rows for drift (per hour), parse failures and blocked promotions, tested on rounded values."""
    def row(alert, pipeline, hour, value, threshold, fired):
        return [F.lit(alert).alias("alert"), pipeline.cast("string").alias("pipeline"),
                hour.cast("timestamp").alias("eval_hour"), value.cast("double").alias("value"),
                F.lit(threshold).cast("double").alias("threshold"), F.coalesce(fired, F.lit(False)).alias("fired")]

    none = F.lit(None)
    d = drift.select(*row("quality_drift", F.col("pipeline"), F.col("eval_hour"), F.col("avg_correctness"), 0.7,
                          F.col("avg_correctness") < 0.7))
    f = failures.select(*row("parse_failures", none, none, F.col("failure_rate"), 0.1, F.col("failure_rate") > 0.1))
    b = blocks.select(*row("blocked_promotions", none, none, F.col("blocked_count"), 0.0, F.col("blocked_count") > 0))
    return d.unionByName(f).unionByName(b)


def approx_distinct_readers(log: DataFrame, actions: Iterable[str] = READ_ACTIONS, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct readers per table and UTC day (HyperLogLog++, mergeable partial sketches).

    ``rsd`` 0.01 (16384 registers, about 12 KB per group) keeps each estimate well inside a 5%
    bound (about six standard errors); a coarser sketch (0.02) already missed it on test data.
    Small counts are estimated by linear counting, which is close to exact.
    """
    ev = (log.where(F.col("action_name").isin(list(actions)))
          .select(F.try_element_at(F.col("request_params"), F.lit("full_name_arg")).alias("table_accessed"),
                  F.to_date("event_time").alias("day"), F.col("user_identity.email").alias("email"))
          .where(F.col("table_accessed").isNotNull()))
    return ev.groupBy("table_accessed", "day").agg(F.approx_count_distinct("email", rsd).alias("readers"))


def busiest_tables(log: DataFrame, min_share: float = 0.01, actions: Iterable[str] = READ_ACTIONS) -> DataFrame:
    """Tables receiving at least ``min_share`` of all read events (events de-duplicated).

    Counts per table are partial-aggregated, so only one small row per table and task
    crosses the shuffle; the total is a one-row aggregate joined to every table.
    """
    ev = (audit_events(log, None, actions, columns=("table_accessed",))
          .where(F.col("table_accessed").isNotNull()).select("table_accessed"))
    counts = ev.groupBy("table_accessed").agg(F.count(F.lit(1)).alias("events"))
    total = counts.agg(F.sum("events").alias("_n"))
    return (counts.crossJoin(F.broadcast(total)).where(F.col("events") >= F.col("_n") * F.lit(min_share))
            .select("table_accessed", "events"))


def text_length_quantiles(silver: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per landing schema: successful parses and approximate p50/p90/p99 of text length."""
    ok = silver.where(F.col("parse_error").isNull()).select(
        F.split(F.col("file_path"), "/").getItem(3).alias("schema"), F.length("full_text").alias("n"))
    q = F.percentile_approx("n", [0.5, 0.9, 0.99], accuracy)
    agg = ok.groupBy("schema").agg(F.count(F.lit(1)).alias("docs"), q.alias("q"))
    return agg.select("schema", "docs", F.col("q")[0].cast("bigint").alias("p50"),
                      F.col("q")[1].cast("bigint").alias("p90"), F.col("q")[2].cast("bigint").alias("p99"))


def gate_pass_rate_daily(history: DataFrame) -> DataFrame:
    """Per pipeline and UTC day: gate runs, passed runs, pass rate and the lowest correctness mean."""
    return (history.groupBy("pipeline", F.to_date("eval_timestamp").alias("day"))
            .agg(F.count(F.lit(1)).alias("runs"), F.count_if("gate_passed").alias("passed"),
                 F.min(nan_to_null(F.col("avg_correctness"))).alias("min_correctness"))
            .withColumn("pass_rate", round3(share(F.col("passed"), F.col("runs"))))
            .select("pipeline", "day", "runs", "passed", "pass_rate", "min_correctness"))
