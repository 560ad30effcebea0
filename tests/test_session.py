from docgov.session import PROGRESS_WRITER, STATE_FORMAT, job_dir, shared_root
from docgov.sources import catalog


def test_job_folders_are_stable_per_root(spark, small):
    root = shared_root(spark)
    assert root == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    a, b = job_dir(spark, "flow", small), job_dir(spark, "flow", small + "/")
    assert a == b and a.startswith(f"{root}/docgov/state-{STATE_FORMAT}/flow/")
    assert job_dir(spark, "flow", small + "x") != a


def test_schemas_of_two_catalogs_stay_apart(spark, tmp_path):
    for name in ("a", "b"):
        catalog.create_table(spark, spark.createDataFrame([(name,)], "v string"), str(tmp_path), f"{name}.docs", "t")
    assert [spark.table(f"{name}__docs.t").first().v for name in ("a", "b")] == ["a", "b"]


def test_progress_on_mounted_folders_is_written_without_processes(spark, small):
    before = spark.conf.get(PROGRESS_WRITER, None)
    try:
        spark.conf.unset(PROGRESS_WRITER)
        job_dir(spark, "flow", small)
        assert spark.conf.get(PROGRESS_WRITER).endswith(".FileSystemBasedCheckpointFileManager")
        spark.conf.set(PROGRESS_WRITER, "own.Choice")
        job_dir(spark, "flow", small)
        assert spark.conf.get(PROGRESS_WRITER) == "own.Choice"
    finally:
        spark.conf.unset(PROGRESS_WRITER)
        if before:
            spark.conf.set(PROGRESS_WRITER, before)
