"""The command-line runner writes a job's result."""

from eventlens import jobs
from eventlens.plans import calls


def test_run_writes_the_result(spark, small_dir, tmp_path):
    out = str(tmp_path / "daily")
    jobs.run(spark, "station_daily_summary", small_dir, out)
    back = spark.read.parquet(out)
    expected = calls.station_daily_summary(spark, small_dir)
    assert back.exceptAll(expected).count() == 0 and expected.exceptAll(back).count() == 0


def test_every_job_takes_session_and_folder():
    import inspect
    for name, fn in jobs.JOBS.items():
        assert list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"], name
