"""The command-line runner lists every job and publishes one job's result."""

from __future__ import annotations

import os

from exposurekit.__main__ import main
from exposurekit.jobs import JOBS


def test_every_job_is_described():
    assert all((job.__doc__ or "").strip() for job in JOBS.values())


def test_list(capsys):
    assert main(["--list"]) == 0
    assert len(capsys.readouterr().out.splitlines()) == len(JOBS)


def test_run_publishes_the_result(spark, data_dir, scratch, capsys):
    target = f"{scratch}/daily"
    assert main(["daily_exposures", os.path.join(data_dir, "sf0.001"), target]) == 0
    rows = spark.read.parquet(target).count()
    assert f"daily_exposures: {rows} rows written" in capsys.readouterr().out
    assert rows == JOBS["daily_exposures"](spark, os.path.join(data_dir, "sf0.001")).count()
