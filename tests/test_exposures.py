"""The exposure query's semantics on hand-written rows, its JSON reading, and the shape of its plan."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from exposurekit.functions.json import json_extract
from exposurekit.operators.exposures import (
    EXPOSURE_COLUMNS,
    ExposureParams,
    active_or_recent_with_cutoff,
    experiment_exposures,
    filter_active_or_recent,
    filter_event_type,
    filter_since,
    join_on_json_key,
    project_exposures,
)
from exposurekit.operators.joins import fits_broadcast, join_dimension

EDGE_PARAMS = ExposureParams(as_of="2025-06-30")


@pytest.fixture
def edge_experiments(spark):
    # Made-up registry rows, one per rule of the status-or-recent filter.
    d = dt.date
    rows = [
        ("e1", "old_running", "running", d(2020, 1, 1)),
        ("e2", "on_cutoff", "stopped", d(2025, 4, 1)),
        ("e3", "too_old", "stopped", d(2025, 3, 31)),
        ("e4", "no_status", None, d(2025, 6, 1)),
        ("e5", "no_date", "stopped", None),
        ("e6", "twin", "running", None),
        ("e7", "twin", "draft", d(2026, 1, 1)),
        ("e8", "42", "running", d(2025, 1, 1)),
        ("e9", None, "running", d(2025, 1, 1)),
    ]
    return spark.createDataFrame(rows, "id string, name string, status string, date_created date")


@pytest.fixture
def edge_events(spark):
    # Made-up exposure events: repeats, bounds, numeric keys, truncated and NULL payloads.
    def t(s):
        return None if s is None else dt.datetime.fromisoformat(s)

    rows = [
        (1, 1, "expose", "2025-01-01 00:00:00", '{"experiment_id":"old_running","variant_id":"a"}'),
        (1, 1, "expose", "2025-01-01 00:00:00", '{"experiment_id":"old_running","variant_id":"a"}'),
        (2, 1, "expose", "2024-12-31 23:59:59", '{"experiment_id":"old_running","variant_id":"a"}'),
        (3, 2, "expose", "2025-02-01 00:00:00", '{"experiment_id":"on_cutoff","variant_id":1}'),
        (4, 2, "expose", "2025-05-01 00:00:00", '{"experiment_id":"too_old","variant_id":"a"}'),
        (5, None, "expose", "2025-06-02 00:00:00", '{"experiment_id":"no_status"}'),
        (6, 3, "expose", "2025-05-01 00:00:00", '{"experiment_id":"no_date","variant_id":"a"}'),
        (7, 3, "expose", "2025-05-01 00:00:00", '{"experiment_id":"twin","variant_id":"b"}'),
        (8, 4, "expose", "2025-12-01 00:00:00", '{"experiment_id":42,"variant_id":null}'),
        (9, 4, "expose", "2025-05-01 00:00:00", '{"experiment_id":"e1","variant_id":"a"}'),
        (10, 5, "expose", "2025-05-01 00:00:00", '{"experiment_id":"old_running"'),
        (11, 5, "expose", "2025-05-01 00:00:00", None),
        (12, 6, "EXPOSE", "2025-05-01 00:00:00", '{"experiment_id":"old_running","variant_id":"a"}'),
        (13, 6, "expose", None, '{"experiment_id":"old_running","variant_id":"a"}'),
    ]
    data = [(s, u, f"experiment:{k}", t(ts), js) for s, u, k, ts, js in rows]
    return spark.createDataFrame(
        data, "session_id bigint, user_id bigint, event_type string, event_time timestamp_ntz, event_properties string"
    )


@pytest.mark.parametrize("strategy", ["broadcast", "shuffle", "auto"])
def test_edge_rows_give_exactly_the_seven_expected_exposures(edge_events, edge_experiments, strategy):
    out = experiment_exposures(edge_events, edge_experiments, EDGE_PARAMS, strategy=strategy)
    assert tuple(out.columns) == EXPOSURE_COLUMNS
    got = sorted((r.session_id, r.experiment_id, r.variant_id) for r in out.collect())
    assert got == [
        (1, "e1", "a"),
        (1, "e1", "a"),
        (3, "e2", "1"),
        (5, "e4", None),
        (7, "e6", "b"),
        (7, "e7", "b"),
        (8, "e8", None),
    ]


def test_the_parts_compose_to_the_query(edge_events, edge_experiments):
    events = filter_since(filter_event_type(edge_events, "experiment:expose"), "2025-01-01")
    experiments = filter_active_or_recent(edge_experiments, "running", 90, "2025-06-30")
    joined = join_on_json_key(events, experiments, "event_properties", "$.experiment_id", "name")
    by_parts = project_exposures(joined)
    whole = experiment_exposures(edge_events, edge_experiments, EDGE_PARAMS)
    assert by_parts.columns == whole.columns
    assert sorted(by_parts.collect(), key=str) == sorted(whole.collect(), key=str)


def test_output_types(edge_events, edge_experiments):
    out = experiment_exposures(edge_events, edge_experiments, EDGE_PARAMS)
    assert out.schema.simpleString() == (
        "struct<experiment_id:string,experiment_name:string,status:string,session_id:bigint,"
        "user_id:bigint,variant_id:string,exposure_time:timestamp_ntz>"
    )


def test_cutoff_is_a_date_ninety_days_before_as_of(edge_experiments):
    rows = active_or_recent_with_cutoff(edge_experiments, "running", 90, "2025-06-30").collect()
    assert {r.cutoff for r in rows} == {dt.date(2025, 4, 1)}
    assert sorted(r.id for r in rows) == ["e1", "e2", "e4", "e6", "e7", "e8", "e9"]


@pytest.mark.parametrize(
    "text, expected",
    [
        ('{"v":"a"}', "a"),
        ('{"v":1.50}', "1.5"),
        ('{"v":true}', "true"),
        ('{"v":""}', ""),
        ('{"v":{"a": 1}}', '{"a":1}'),
        ('{"v":null}', None),
        ("{}", None),
        ('{"V":1}', None),
        ('[{"v":1}]', None),
        ('{"v":"a"', None),
        ("nope", None),
        ("", None),
        (None, None),
        ('{"v":1,"v":2}', "1"),
        ('{"v":null,"v":2}', "2"),
        ("{'v':'a'}", "a"),
        ('{"v":"a"} x', "a"),
        ('{"v":"caf\\u00e9"}', "café"),
    ],
)
def test_lenient_json_reading(spark, text, expected):
    df = spark.createDataFrame([(text,)], "p string")
    assert df.select(json_extract("p", "$.v").alias("v")).first().v == expected


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plan_pushes_event_filters_and_broadcasts_the_registry(spark, data_dir, scratch):
    from exposurekit.plans.exposure_jobs import experiment_exposures_job

    plan = _plan(experiment_exposures_job(spark, f"{data_dir}/sf0.001"))
    assert "BroadcastHashJoin" in plan
    assert "PushedFilters: [IsNotNull(event_type), IsNotNull(event_time), EqualTo(event_type,experiment:expose)" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    # Only the columns the result needs are read from the event log.
    assert "ReadSchema: struct<session_id:bigint,user_id:bigint,event_type:string,event_time:timestamp_ntz," in plan


def test_shuffle_join_spreads_one_hot_key_over_many_tasks(spark):
    facts = spark.range(0, 20000).select(F.lit("hot").alias("k"), F.col("id"))
    dim = spark.createDataFrame([("hot", 1)], "dk string, v int")
    joined = join_dimension(facts, dim, "k", "dk", strategy="shuffle", salt_buckets=16)
    # Keep the small shuffle output from being merged into one partition.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert joined.count() == 20000
        sizes = joined.groupBy(F.spark_partition_id().alias("p")).count().collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert len(sizes) >= 4
    assert max(r["count"] for r in sizes) < 20000 / 2


def test_broadcast_check_goes_by_bytes(spark):
    assert fits_broadcast(spark.range(1000), 8000)
    assert not fits_broadcast(spark.range(1001), 8000)


def test_building_the_exposure_query_starts_no_job(spark, data_dir):
    events, registry = (
        spark.read.parquet(f"{data_dir}/sf0.001/{t}.parquet") for t in ("event_log", "experiment_registry")
    )
    spark.sparkContext.setJobGroup("building exposures", "")
    try:
        built = experiment_exposures(events, registry)
        assert not spark.sparkContext.statusTracker().getJobIdsForGroup("building exposures")
        assert built.count() > 0
        assert spark.sparkContext.statusTracker().getJobIdsForGroup("building exposures")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_as_of_today_records_its_run_date(spark, data_dir):
    from exposurekit.plans.exposure_jobs import exposures_as_of_today, run_date_of
    from exposurekit.plans.tables import event_log, experiment_registry

    source = f"{data_dir}/sf0.001"
    today = exposures_as_of_today(spark, source)
    run_date = run_date_of(today)
    again = experiment_exposures(
        event_log(spark, source), experiment_registry(spark, source), ExposureParams(as_of=run_date)
    )
    assert sorted(today.collect(), key=str) == sorted(again.collect(), key=str)
