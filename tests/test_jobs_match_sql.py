"""Every job with a SQL statement of its result gives exactly that result, on small and on odd tables."""

from __future__ import annotations

import os

import pytest

from exposurekit.plans import exposure_jobs as ej
from exposurekit.plans import publishing as pub
from exposurekit.plans import registry_jobs as rj
from exposurekit.plans import report_jobs as rp
from exposurekit.plans import sql_checks as sq
from exposurekit.plans import streaming_jobs as st
from tests.multiset import assert_same

CASES = {
    "experiment_exposures": (ej.experiment_exposures_job, sq.EXPERIMENT_EXPOSURES_SQL),
    "exposures_as_of_today": (ej.exposures_as_of_today, sq.EXPOSURES_AS_OF_TODAY_SQL),
    "exposure_events_only": (ej.exposure_events_only, sq.EXPOSURE_EVENTS_ONLY_SQL),
    "events_since": (ej.events_since, sq.EVENTS_SINCE_SQL),
    "active_or_recent_experiments": (ej.active_or_recent_experiments, sq.ACTIVE_OR_RECENT_EXPERIMENTS_SQL),
    "payload_fields": (ej.payload_fields_job, sq.PAYLOAD_FIELDS_SQL),
    "events_joined_to_registry": (ej.events_joined_to_registry_job, sq.EVENTS_JOINED_TO_REGISTRY_SQL),
    "exposures_unfiltered": (ej.exposures_unfiltered_job, sq.EXPOSURES_UNFILTERED_SQL),
    "deduplicated_exposures": (ej.deduplicated_exposures_job, sq.DEDUPLICATED_EXPOSURES_SQL),
    "exposures_on_merged_registry": (ej.exposures_on_merged_registry, sq.EXPOSURES_ON_MERGED_REGISTRY_SQL),
    "first_exposure_per_user": (ej.first_exposure_per_user, sq.FIRST_EXPOSURE_PER_USER_SQL),
    "variant_funnel": (ej.variant_funnel, sq.VARIANT_FUNNEL_SQL),
    "ordered_variant_funnel": (ej.ordered_variant_funnel, sq.ORDERED_VARIANT_FUNNEL_SQL),
    "exposure_counts_by_variant": (ej.exposure_counts_by_variant, sq.EXPOSURE_COUNTS_BY_VARIANT_SQL),
    "daily_exposures": (ej.daily_exposures, sq.DAILY_EXPOSURES_SQL),
    "multi_variant_users": (ej.multi_variant_users, sq.MULTI_VARIANT_USERS_SQL),
    "experiment_exposure_summary": (ej.experiment_exposure_summary, sq.EXPERIMENT_EXPOSURE_SUMMARY_SQL),
    "top_experiments_by_exposures": (ej.top_experiments_by_exposures, sq.TOP_EXPERIMENTS_BY_EXPOSURES_SQL),
    "exposures_by_platform": (ej.exposures_by_platform, sq.EXPOSURES_BY_PLATFORM_SQL),
    "exposures_before_creation": (ej.exposures_before_creation, sq.EXPOSURES_BEFORE_CREATION_SQL),
    "late_arriving_exposures": (ej.late_arriving_exposures, sq.LATE_ARRIVING_EXPOSURES_SQL),
    "undeclared_variants": (ej.undeclared_variants, sq.UNDECLARED_VARIANTS_SQL),
    "user_exposure_history": (ej.user_exposure_history, sq.USER_EXPOSURE_HISTORY_SQL),
    "variant_purchase_conversion": (ej.variant_purchase_conversion, sq.VARIANT_PURCHASE_CONVERSION_SQL),
    "approx_frequent_experiment_keys": (ej.approx_frequent_experiment_keys, sq.APPROX_FREQUENT_EXPERIMENT_KEYS_SQL),
    "event_type_inventory": (ej.event_type_inventory, sq.EVENT_TYPE_INVENTORY_SQL),
    "payload_quality_report": (ej.payload_quality_report, sq.PAYLOAD_QUALITY_REPORT_SQL),
    "quarantine_bad_payloads": (ej.quarantine_bad_payloads, sq.QUARANTINE_BAD_PAYLOADS_SQL),
    "unknown_experiment_keys": (ej.unknown_experiment_keys, sq.UNKNOWN_EXPERIMENT_KEYS_SQL),
    "redelivered_events": (ej.redelivered_events, sq.REDELIVERED_EVENTS_SQL),
    "event_log_validation": (rj.event_log_validation, sq.EVENT_LOG_VALIDATION_SQL),
    "registry_apply_changes": (rj.registry_apply_changes, sq.REGISTRY_APPLY_CHANGES_SQL),
    "registry_snapshot_as_of": (rj.registry_snapshot_as_of, sq.REGISTRY_SNAPSHOT_AS_OF_SQL),
    "registry_history": (rj.registry_history, sq.REGISTRY_HISTORY_SQL),
    "registry_name_conflicts": (rj.registry_name_conflicts, sq.REGISTRY_NAME_CONFLICTS_SQL),
    "registry_validation": (rj.registry_validation, sq.REGISTRY_VALIDATION_SQL),
    "scan_registry_by_name": (pub.scan_registry_by_name, sq.SCAN_REGISTRY_BY_NAME_SQL),
    "sql_text_exposures": (pub.sql_text_exposures, sq.EXPERIMENT_EXPOSURES_SQL),
    "exposures_to_parquet_directory": (pub.exposures_to_parquet_directory, sq.EXPERIMENT_EXPOSURES_SQL),
    "exposures_replace_table": (pub.exposures_replace_table, sq.EXPERIMENT_EXPOSURES_SQL),
    "exposures_replace_table_orc": (pub.exposures_replace_table_orc, sq.EXPERIMENT_EXPOSURES_SQL),
    "exposures_written_count": (pub.exposures_written_count, sq.EXPOSURES_WRITTEN_COUNT_SQL),
    "exposures_partitioned_by_day": (pub.exposures_partitioned_by_day, sq.EXPOSURES_PARTITIONED_BY_DAY_SQL),
    "exposures_incremental_append": (pub.exposures_incremental_append, sq.EXPERIMENT_EXPOSURES_SQL),
    "exposures_upsert_by_event": (pub.exposures_upsert_by_event, sq.DEDUPLICATED_EXPOSURES_SQL),
    "exposures_streaming": (st.exposures_streaming, sq.EXPERIMENT_EXPOSURES_SQL),
    "streaming_daily_exposures": (st.streaming_daily_exposures, sq.STREAMING_DAILY_EXPOSURES_SQL),
    "parse_run_logs": (rp.parse_run_logs, sq.PARSE_RUN_LOGS_SQL),
    "refresh_report_times": (rp.refresh_report_times, sq.REFRESH_REPORT_TIMES_SQL),
    "report_time_changes": (rp.report_time_changes, sq.REPORT_TIME_CHANGES_SQL),
    "report_update_from_logs": (rp.report_update_from_logs, sq.REPORT_UPDATE_FROM_LOGS_SQL),
    "latest_run_per_job": (rp.latest_run_per_job, sq.LATEST_RUN_PER_JOB_SQL),
    "job_run_stats": (rp.job_run_stats, sq.JOB_RUN_STATS_SQL),
    "crash_reasons": (rp.crash_reasons, sq.CRASH_REASONS_SQL),
    "report_coverage": (rp.report_coverage, sq.REPORT_COVERAGE_SQL),
    "timing_by_path": (rp.timing_by_path, sq.TIMING_BY_PATH_SQL),
    "run_status_by_day": (rp.run_status_by_day, sq.RUN_STATUS_BY_DAY_SQL),
    "run_time_trend": (rp.run_time_trend, sq.RUN_TIME_TREND_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, data_dir, folder, name):
    job, sql = CASES[name]
    source = os.path.join(data_dir, folder)
    assert_same(job(spark, source), source, sql)
