"""The command-line job list."""

from dealtrail.__main__ import main
from dealtrail.jobs import JOBS


def test_jobs_are_callable():
    assert JOBS and all(callable(f) for f in JOBS.values())


def test_list_prints_jobs(capsys):
    main(["--list"])
    assert capsys.readouterr().out.split() == sorted(JOBS)


def test_run_one_job_to_parquet(spark, sf001, tmp_path):
    out = str(tmp_path / "top_streets")
    main(["top_streets", sf001, out])
    assert spark.read.parquet(out).count() == JOBS["top_streets"](spark, sf001).count() > 0
