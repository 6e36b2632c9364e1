"""Resumable appends, keyed merges and streaming restarts give each row exactly once."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from exposurekit.operators.exposures import ExposureParams, experiment_exposures
from exposurekit.plans import publishing, streaming_jobs
from exposurekit.plans.run_records import finished, run_records
from exposurekit.plans.tables import event_log, experiment_registry
from exposurekit.sinks import incremental
from exposurekit.sinks.materialize import timed_run
from exposurekit.streaming import exposures as st
from tests.multiset import rows_of

PARAMS = ExposureParams(as_of="2025-03-31")


@pytest.fixture(scope="module")
def inputs(spark, data_dir):
    source = os.path.join(data_dir, "sf0.001")
    return event_log(spark, source), experiment_registry(spark, source)


def test_append_resumes_after_a_stopped_run(spark, inputs, scratch, monkeypatch):
    events, registry = inputs
    lo, hi = events.agg(F.min("ingested_at"), F.max("ingested_at")).first()
    mid = lo + (hi - lo) / 2
    target, marks = f"{scratch}/t", f"{scratch}/marks"

    def build(batch):
        return experiment_exposures(batch, registry, PARAMS)

    incremental.append_since_mark(events, build, target, marks, mid)
    real_save = incremental.save_mark

    def stop_before_mark(*args, **kwargs):
        raise RuntimeError("stopped")

    monkeypatch.setattr(incremental, "save_mark", stop_before_mark)
    with pytest.raises(RuntimeError):
        incremental.append_since_mark(events, build, target, marks, hi)
    monkeypatch.setattr(incremental, "save_mark", real_save)
    incremental.append_since_mark(events, build, target, marks, hi)
    incremental.append_since_mark(events, build, target, marks, hi)
    got = rows_of(incremental.read_appended(spark, target).collect())
    assert got == rows_of(experiment_exposures(events, registry, PARAMS).collect())


def test_restart_with_a_nearer_bound_repeats_nothing(spark, scratch, monkeypatch):
    # Made-up events: the stopped run had written row 2, which the next bound leaves out.
    days = [(i, dt.datetime(2025, 1, i)) for i in (1, 2)]
    events = spark.createDataFrame(days, "id int, ingested_at timestamp_ntz")
    target, marks = f"{scratch}/t", f"{scratch}/marks"

    def append(bound):
        incremental.append_since_mark(events, lambda batch: batch.select("id"), target, marks, bound)

    append(dt.datetime(2025, 1, 1))
    with monkeypatch.context() as patched:
        patched.setattr(incremental, "save_mark", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            append(dt.datetime(2025, 1, 3))
    append(dt.datetime(2025, 1, 1, 12))
    append(dt.datetime(2025, 1, 3))
    assert sorted(r.id for r in incremental.read_appended(spark, target).collect()) == [1, 2]


def test_merge_rewrites_only_touched_days_and_keeps_one_row_per_key(spark, scratch):
    # Made-up rows: key 1 is delivered again later, key 2 lies on another day.
    schema = "key int, day date, ingested int, value string"
    one, two = dt.date(2025, 1, 1), dt.date(2025, 1, 2)

    def merge(rows):
        incremental.merge_by_day(spark.createDataFrame(rows, schema), f"{scratch}/m", ["key"], "day", "ingested")

    merge([(1, one, 1, "old"), (1, one, 1, "old"), (2, two, 1, "b"), (3, one, 1, "c")])
    untouched = sorted(os.listdir(f"{scratch}/m/day=2025-01-02"))
    for _ in range(2):
        merge([(1, one, 5, "new")])
    stored = spark.read.schema(schema).parquet(f"{scratch}/m")
    assert sorted((r.key, r.value) for r in stored.collect()) == [(1, "new"), (2, "b"), (3, "c")]
    assert sorted(os.listdir(f"{scratch}/m/day=2025-01-02")) == untouched


def test_jobs_resume_on_a_named_target(spark, data_dir, scratch):
    source = os.path.join(data_dir, "sf0.001")
    first = publishing.exposures_incremental_append(spark, source, folder=f"{scratch}/append").count()
    files = sum(len(f) for _, _, f in os.walk(f"{scratch}/append"))
    assert publishing.exposures_incremental_append(spark, source, folder=f"{scratch}/append").count() == first
    assert sum(len(f) for _, _, f in os.walk(f"{scratch}/append")) == files


def test_jobs_without_exposures_return_no_rows(spark, data_dir, scratch):
    source = os.path.join(data_dir, "sf0.001")
    spark.read.parquet(f"{source}/event_log.parquet").where("false").write.parquet(f"{scratch}/event_log.parquet")
    spark.read.parquet(f"{source}/experiment_registry.parquet").write.parquet(f"{scratch}/experiment_registry.parquet")
    for job in (
        publishing.exposures_partitioned_by_day,
        publishing.exposures_incremental_append,
        publishing.exposures_upsert_by_event,
        streaming_jobs.streaming_daily_exposures,
    ):
        assert job(spark, scratch).schema == job(spark, source).schema
        assert job(spark, scratch).count() == 0


def test_crashed_runs_leave_a_record(spark):
    record = timed_run("made-up run", lambda: 1 / 0)
    with pytest.raises(RuntimeError):
        finished(spark, record)
    saved = run_records(spark).where("name = 'made-up run'").first()
    assert saved.status == "CRASH" and "ZeroDivisionError" in saved.error


def _land(df, folder, name):
    df.coalesce(1).write.parquet(f"{folder}/{name}")
    return [f"{folder}/{name}/{f}" for f in os.listdir(f"{folder}/{name}") if f.endswith(".parquet")]


def test_stream_restart_neither_loses_nor_repeats(spark, inputs, scratch):
    events, registry = inputs
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    cut = dt.datetime(2025, 2, 1)
    early, late = events.where(F.col("ingested_at") < cut), events.where(F.col("ingested_at") >= cut)
    for i, part in enumerate([early, late]):
        for j, f in enumerate(_land(part, f"{scratch}/staging", f"p{i}")):
            os.rename(f, f"{landing}/part-{i}-{j}.parquet")
        stream = st.read_event_stream(spark, landing, events.schema, max_files_per_trigger=1)
        query = st.start_exposure_stream(stream, registry, f"{scratch}/out", f"{scratch}/ckpt", PARAMS)
        query.awaitTermination()
    got = rows_of(spark.read.parquet(f"{scratch}/out").collect())
    assert got == rows_of(experiment_exposures(events, registry, PARAMS).collect())


def test_daily_counts_accept_late_rows_within_the_allowance(spark, scratch):
    # Made-up exposures arriving out of order in three micro-batches.
    schema = "experiment_id string, exposure_time timestamp_ntz"
    t = dt.datetime
    batches = [
        [("x", t(2025, 1, 10, 12)), ("x", t(2025, 1, 10, 13))],
        [("x", t(2025, 1, 20, 0))],
        [("x", t(2025, 1, 10, 23, 59)), ("y", t(2025, 1, 12))],
    ]
    landing = f"{scratch}/in"
    os.makedirs(landing)
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{scratch}/stage{i}")
        f = [n for n in os.listdir(f"{scratch}/stage{i}") if n.endswith(".parquet")][0]
        os.rename(f"{scratch}/stage{i}/{f}", f"{landing}/b{i}.parquet")
        stream = spark.readStream.schema(schema).parquet(landing)
        query = st.start_daily_counts(stream, f"{scratch}/out", f"{scratch}/ckpt", "14 days")
        query.awaitTermination()
    got = sorted((r.experiment_id, r.day, r.exposures) for r in st.read_daily_counts(spark, f"{scratch}/out").collect())
    d = dt.date
    assert got == [("x", d(2025, 1, 10), 3), ("x", d(2025, 1, 20), 1), ("y", d(2025, 1, 12), 1)]
