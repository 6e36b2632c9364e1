"""Result-file parsing and the keyed report refresh, on hand-written files."""

from __future__ import annotations

import datetime as dt

import pytest

from exposurekit.operators.runs import (
    approx_run_time_quantiles,
    crash_reasons,
    parse_all_files,
    parse_run_logs,
    refresh_matched,
    refresh_report_times,
)
from exposurekit.sources.run_logs import read_run_logs

T0 = dt.datetime(2025, 1, 1)

# Made-up result files, with a crash traceback and odd encodings of the same lines.
FILES = [
    ("/r/1/a.txt", "OK  12.5s\n", T0),
    ("/r/2/a.txt", "﻿  OK  13s\r\n", T0 + dt.timedelta(hours=1)),
    ("/r/1/b.txt", "CRASH after 3.0s\n\nTraceback: waited 20s\n  ValueError: bad  \n\n", T0),
    ("/r/1/c.txt", "no timing", T0),
    ("/r/1/d.txt", "", T0),
    ("/r/1/e.txt", "OK  1.2.3s", T0),
    ("/r/1/f.txt", "CRASH after 4.5s\r\n\r\nboom\r\n", T0),
    ("/r/1/g.txt", "took 7s overall", T0),
    ("/r/1/h.txt.txt", "OK  2s\nOK  9s\n", T0),
]
SCHEMA = "log_path string, content string, modified_at timestamp_ntz"


@pytest.fixture
def logs(spark):
    return spark.createDataFrame(FILES, SCHEMA)


def test_parsing_rules(logs):
    got = {r.log_path: (r.name, r.status, r.seconds, r.error) for r in parse_run_logs(logs).collect()}
    assert got == {
        "/r/1/a.txt": ("a", "OK", 12.5, None),
        "/r/2/a.txt": ("a", "OK", 13.0, None),
        "/r/1/b.txt": ("b", "CRASH", 3.0, "Traceback: waited 20s\n  ValueError: bad  \n\n"),
        "/r/1/f.txt": ("f", "CRASH", 4.5, "boom\r\n"),
        "/r/1/g.txt": ("g", None, 7.0, None),
        "/r/1/h.txt.txt": ("h.txt", "OK", 2.0, None),
    }


def test_files_without_a_duration_are_kept_by_the_full_parse(logs):
    assert parse_all_files(logs).count() == len(FILES)


def test_crash_reason_is_the_last_non_blank_line(logs):
    got = {r.reason: (r.crashes, r.jobs) for r in crash_reasons(parse_run_logs(logs)).collect()}
    assert got == {"ValueError: bad": (1, 1), "boom": (1, 1)}


def test_reading_a_folder_of_files(spark, scratch):
    import os

    os.makedirs(f"{scratch}/day/run")
    for name, text in [("x.txt", "OK  1.5s\n"), ("y.txt", "CRASH after 2s\n\nerr"), ("z.log", "OK  9s")]:
        with open(f"{scratch}/day/run/{name}", "w") as fh:
            fh.write(text)
    runs = parse_run_logs(read_run_logs(spark, scratch)).collect()
    assert sorted((r.name, r.status, r.seconds) for r in runs) == [("x", "OK", 1.5), ("y", "CRASH", 2.0)]


def test_refresh_takes_the_latest_ok_run_and_inserts_nothing(spark, logs):
    report = spark.createDataFrame(
        [("a", 1.0, "c"), ("b", None, "c"), ("zz", 5.0, "c")], "name string, seconds double, compute string"
    )
    got = {r.name: (r.seconds, r.changed) for r in refresh_report_times(report, parse_run_logs(logs)).collect()}
    assert got == {"a": (13.0, True), "b": (None, False), "zz": (5.0, False)}


def test_refresh_rejects_repeated_update_keys(spark):
    target = spark.createDataFrame([("a", 1.0)], "name string, seconds double")
    updates = spark.createDataFrame([("a", 2.0), ("a", 3.0)], "name string, seconds double")
    with pytest.raises(Exception, match="repeated update key"):
        refresh_matched(target, updates, "name", ["seconds"]).collect()


def test_empty_updates_change_nothing(spark):
    target = spark.createDataFrame([("a", 1.0), ("b", None)], "name string, seconds double")
    updates = spark.createDataFrame([], "name string, seconds double")
    got = sorted((r.name, r.seconds, r.changed) for r in refresh_matched(target, updates, "name", ["seconds"]).collect())
    assert got == [("a", 1.0, False), ("b", None, False)]


def test_quantiles_are_observed_values_within_the_rank_bound(spark):
    values = [float(v) for v in range(1, 1001)]
    runs = spark.createDataFrame([(f"job_{i % 7}", "OK", v) for i, v in enumerate(values)], "name string, status string, seconds double")
    row = approx_run_time_quantiles(runs.withColumnRenamed("name", "name")).first()
    assert row.kind == "job" and row.runs == 1000
    for q, got in [(0.5, row.p50), (0.9, row.p90), (0.99, row.p99)]:
        assert got in values
        below = sum(v <= got for v in values) / len(values)
        above = sum(v >= got for v in values) / len(values)
        assert below >= q - 0.01 and above >= 1 - q - 0.01
