from docgov import cli


def test_cli_runs_a_job_and_writes_parquet(spark, small, tmp_path):
    out = str(tmp_path / "summary")
    cli.main(["--job", "docgov.plans.monitoring:access_summary", "--root", small, "--out", out,
              "--param", "as_of=2024-01-31 00:00:00"])
    from docgov.plans import monitoring
    want = monitoring.access_summary(spark, small)
    assert sorted(map(tuple, spark.read.parquet(out).collect()), key=str) == \
        sorted(map(tuple, want.collect()), key=str)
