"""Physical plans keep the properties that matter on large tables: pushdown, pruning, few shuffles."""

from __future__ import annotations

import os
import re

import pytest

from exposurekit.plans import exposure_jobs as ej
from exposurekit.plans import report_jobs as rp


@pytest.fixture(scope="module")
def source(data_dir):
    return os.path.join(data_dir, "sf0.01")


def formatted_plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


def shuffles(plan: str) -> list[str]:
    """The partitioning of every shuffle in the plan (broadcasts are not shuffles)."""
    return re.findall(r"^Arguments: (hashpartitioning\([^)]*\)|SinglePartition|rangepartitioning\([^)]*\))", plan, re.M)


def scans_of(plan: str, table: str) -> int:
    return len(re.findall(rf"Location: InMemoryFileIndex \[[^\]]*/{table}\.parquet\]", plan))


def test_exposure_query_is_one_map_only_stage(spark, source, capsys):
    plan = formatted_plan(ej.experiment_exposures_job(spark, source), capsys)
    assert shuffles(plan) == []
    assert "BroadcastHashJoin" in plan and "BroadcastExchange" in plan
    assert "GreaterThanOrEqual(event_time,2025-01-01T00:00)" in plan
    assert "ReadSchema: struct<session_id:bigint,user_id:bigint,event_type:string,event_time:timestamp_ntz,event_properties:string>" in plan
    assert "PythonUDF" not in plan and "EvalPython" not in plan


def test_deduplication_shuffles_exposure_keys_not_the_log(spark, source, capsys):
    plan = formatted_plan(ej.deduplicated_exposures_job(spark, source), capsys)
    parts = shuffles(plan)
    assert len(parts) == 1 and "event_id" in parts[0] and "experiment_id" in parts[0]
    assert "ingested_at" not in plan and "device_id" not in plan


def test_redelivery_combines_copies_before_the_shuffle(spark, source, capsys):
    plan = formatted_plan(ej.redelivered_events(spark, source), capsys)
    by_event = [p for p in shuffles(plan) if p.startswith("hashpartitioning(event_id")]
    assert len(by_event) == 1
    # The per-event day sets are built partially in each map task, so a hot id is one row per task.
    assert "partial_collect_set" in plan
    assert "ReadSchema: struct<event_id:bigint,ingested_at:timestamp_ntz>" in plan


def test_aggregates_combine_before_the_shuffle(spark, source, capsys):
    plan = formatted_plan(ej.exposure_counts_by_variant(spark, source), capsys)
    assert "HashAggregate" in plan
    assert re.search(r"Functions \[\d+\]: \[partial_count", plan) or "partial_count" in plan


def test_report_refresh_reads_each_input_once(spark, source, capsys):
    plan = formatted_plan(rp.refresh_report_times(spark, source), capsys)
    assert scans_of(plan, "job_logs") == 1 and scans_of(plan, "timing_report") == 1
    assert "ReadSchema: struct<log_path:string,content:string,modified_at:timestamp_ntz>" in plan


def test_frequent_keys_read_the_log_once(spark, source, capsys):
    df = ej.approx_frequent_experiment_keys(spark, source)
    plan = formatted_plan(df, capsys)
    # The per-key counts were saved when the job was built; the result reads them, not the log.
    assert scans_of(plan, "event_log") == 0
