"""Session settings and the shared working folder."""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

#: Layout of stored job state.
STATE_FORMAT = 2

#: Spark's setting for how streams write their progress, and its choice that uses the plain file system interface.
PROGRESS_WRITER = "spark.sql.streaming.checkpointFileManagerClass"
PLAIN_FILES = "org.apache.spark.sql.execution.streaming.{}FileSystemBasedCheckpointFileManager"

#: Spark's setting for how long a stream keeps entries of its list of seen files that a newer list has replaced.
SEEN_FILES_KEPT = "spark.sql.streaming.fileSource.log.cleanupDelay"


def build_session(master: str | None = None, app_name: str = "docgov", shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or get a session with the settings the jobs expect (UTC, AQE on, no UI)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        "spark.sql.variant.allowDuplicateKeys": "true",
        # documents reach hundreds of kilobytes; small Arrow batches bound Python worker memory
        "spark.sql.execution.arrow.maxRecordsPerBatch": "256",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(extra or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings every job relies on to an existing session.

    Model responses may repeat a key; the last value wins, so JSON parsing into
    variants must accept duplicate keys. Times are read and bucketed in UTC, and adaptive
    execution is on.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    # adaptive execution: runtime broadcast from measured sizes, partition coalescing, skew joins
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    # split a hot key's join also where a count by the same key follows, which then shuffles its partial counts
    spark.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "true")
    # files are listed by as many tasks as run at once, not by one task for each path
    spark.conf.set("spark.sql.sources.parallelPartitionDiscovery.parallelism", str(spark.sparkContext.defaultParallelism))
    # every trigger lists these entries, so keeping them for Spark's ten minutes makes each trigger of a long run slower than
    # the one before; those of the last triggers, which a restart needs, stay anyway
    if not spark.conf.get(SEEN_FILES_KEPT, None):
        spark.conf.set(SEEN_FILES_KEPT, "0s")
    return spark


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder). When the
    session names none, a folder under the session's warehouse directory (the cluster's
    shared table storage) is used and registered as the checkpoint folder. Jobs never pick
    a machine-local temporary folder themselves.
    """
    value = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not value:
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        value = f"{warehouse}/_docgov_shared"
        spark.sparkContext.setCheckpointDir(value)
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(value)
    return value.rstrip("/")


def job_dir(spark: SparkSession, job: str, source_root: str) -> str:
    """Folder for one job's tables and checkpoints over one input root.

    The same job over the same input reuses its folder, so checkpointed streams resume
    instead of starting over. ``STATE_FORMAT`` changes only when stored tables or checkpoints
    can no longer be read, so upgrades keep the parse store, aliases and audit trails.
    """
    tag = hashlib.sha1(source_root.rstrip("/").encode()).hexdigest()[:12]
    root = shared_root(spark)
    # on mounted folders Spark's default starts several processes for every progress file, which takes most of a small
    # trigger's time; other storage and a session's own choice are left alone
    if spark.sparkContext.getCheckpointDir().startswith("file:") and not spark.conf.get(PROGRESS_WRITER, None):
        spark.conf.set(PROGRESS_WRITER, PLAIN_FILES.format("" if spark.version.startswith("4.0.") else "checkpointing."))
    return f"{root}/docgov/state-{STATE_FORMAT}/{job}/{tag}"
