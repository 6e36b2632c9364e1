"""Jobs whose results carry estimates, tests or timings run on the odd tables and keep their shape."""

from __future__ import annotations

import os

import pytest

from exposurekit.plans import exposure_jobs as ej
from exposurekit.plans import publishing as pub
from exposurekit.plans import report_jobs as rp

JOBS = {
    "sample_ratio_check": (ej.sample_ratio_check, "experiment_id k users chi_square p_value max_share"),
    "approx_distinct_users_per_variant": (ej.approx_distinct_users_per_variant, "experiment_id variant_id users_estimate"),
    "approx_distinct_sessions_per_day": (ej.approx_distinct_sessions_per_day, "day sessions_estimate"),
    "payload_key_inventory": (ej.payload_key_inventory, "event_type json_key events null_values"),
    "approx_run_time_quantiles": (rp.approx_run_time_quantiles, "kind runs p50 p90 p99"),
    "exposures_publish_many": (pub.exposures_publish_many, "name status rows seconds error"),
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_runs_on_odd_tables(spark, data_dir, name):
    job, columns = JOBS[name]
    rows = job(spark, os.path.join(data_dir, "odd")).collect()
    assert rows
    assert list(rows[0].asDict()) == columns.split()


def test_p_values_are_probabilities(spark, data_dir):
    rows = ej.sample_ratio_check(spark, os.path.join(data_dir, "odd")).collect()
    assert all(0.0 <= r.p_value <= 1.0 and r.k >= 2 and r.users >= 1 for r in rows)


def test_publish_many_records_the_missing_format_and_writes_the_rest(spark, data_dir):
    rows = {r.name: r for r in pub.exposures_publish_many(spark, os.path.join(data_dir, "odd"), "delta").collect()}
    assert rows["format_table"].status == "CRASH" and "delta" in rows["format_table"].error
    assert {rows[n].status for n in ("catalog_table", "parquet_directory")} == {"OK"}
    assert len({rows[n].rows for n in ("catalog_table", "parquet_directory")}) == 1
