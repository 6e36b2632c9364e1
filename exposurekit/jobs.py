"""Every job by name, for running from the command line or a scheduler.

Each job is a function of ``(spark, source_dir)`` over a folder holding the
tables as ``<name>.parquet`` and returns a DataFrame.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from exposurekit.plans import exposure_jobs as ej
from exposurekit.plans import publishing as pub
from exposurekit.plans import registry_jobs as rj
from exposurekit.plans import report_jobs as rp
from exposurekit.plans import result_jobs as rs
from exposurekit.plans import streaming_jobs as st
from exposurekit.plans import table_jobs as tb

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    "experiment_exposures": ej.experiment_exposures_job,
    "exposures_as_of_today": ej.exposures_as_of_today,
    "deduplicated_exposures": ej.deduplicated_exposures_job,
    "exposures_on_merged_registry": ej.exposures_on_merged_registry,
    "exposures_unfiltered": ej.exposures_unfiltered_job,
    "first_exposure_per_user": ej.first_exposure_per_user,
    "exposure_counts_by_variant": ej.exposure_counts_by_variant,
    "daily_exposures": ej.daily_exposures,
    "multi_variant_users": ej.multi_variant_users,
    "experiment_exposure_summary": ej.experiment_exposure_summary,
    "top_experiments_by_exposures": ej.top_experiments_by_exposures,
    "exposures_by_platform": ej.exposures_by_platform,
    "exposures_before_creation": ej.exposures_before_creation,
    "late_arriving_exposures": ej.late_arriving_exposures,
    "undeclared_variants": ej.undeclared_variants,
    "user_exposure_history": ej.user_exposure_history,
    "variant_purchase_conversion": ej.variant_purchase_conversion,
    "variant_funnel": ej.variant_funnel,
    "ordered_variant_funnel": ej.ordered_variant_funnel,
    "sample_ratio_check": ej.sample_ratio_check,
    "approx_distinct_users_per_variant": ej.approx_distinct_users_per_variant,
    "approx_distinct_sessions_per_day": ej.approx_distinct_sessions_per_day,
    "approx_frequent_experiment_keys": ej.approx_frequent_experiment_keys,
    "experiment_scorecard": rs.experiment_scorecard,
    "segment_scorecard": rs.segment_scorecard,
    "pre_exposure_adjusted_results": rs.pre_exposure_adjusted_results,
    "retention_after_exposure": rs.retention_after_exposure,
    "daily_experiment_monitor": rs.daily_experiment_monitor,
    "guardrail_alerts": rs.guardrail_alerts,
    "exposure_volume_alerts": rs.exposure_volume_alerts,
    "experiment_interactions": rs.experiment_interactions,
    "planned_split_check": rs.planned_split_check,
    "assignment_exposure_audit": rs.assignment_exposure_audit,
    "identity_resolved_exposures": rs.identity_resolved_exposures,
    "recovered_exposures": rs.recovered_exposures,
    "exposure_change_report": rs.exposure_change_report,
    "event_type_inventory": ej.event_type_inventory,
    "payload_fields": ej.payload_fields_job,
    "payload_quality_report": ej.payload_quality_report,
    "payload_key_inventory": ej.payload_key_inventory,
    "quarantine_bad_payloads": ej.quarantine_bad_payloads,
    "unknown_experiment_keys": ej.unknown_experiment_keys,
    "redelivered_events": ej.redelivered_events,
    "event_log_validation": rj.event_log_validation,
    "registry_apply_changes": rj.registry_apply_changes,
    "registry_snapshot_as_of": rj.registry_snapshot_as_of,
    "registry_history": rj.registry_history,
    "registry_name_conflicts": rj.registry_name_conflicts,
    "registry_validation": rj.registry_validation,
    "sql_text_exposures": pub.sql_text_exposures,
    "exposures_publish_many": pub.exposures_publish_many,
    "materialization_speed_comparison": pub.materialization_speed_comparison,
    "exposures_incremental_append": pub.exposures_incremental_append,
    "exposures_upsert_by_event": pub.exposures_upsert_by_event,
    "exposure_table_refresh": tb.exposure_table_refresh,
    "publish_run_ledger": tb.publish_run_ledger,
    "erase_users_from_exposures": tb.erase_users_from_exposures,
    "compact_exposure_table": tb.compact_exposure_table,
    "exposures_for_sharing": tb.exposures_for_sharing,
    "exposures_streaming": st.exposures_streaming,
    "streaming_daily_exposures": st.streaming_daily_exposures,
    "parse_run_logs": rp.parse_run_logs,
    "refresh_report_times": rp.refresh_report_times,
    "report_time_changes": rp.report_time_changes,
    "report_update_from_logs": rp.report_update_from_logs,
    "latest_run_per_job": rp.latest_run_per_job,
    "job_run_stats": rp.job_run_stats,
    "crash_reasons": rp.crash_reasons,
    "report_coverage": rp.report_coverage,
    "timing_by_path": rp.timing_by_path,
    "run_status_by_day": rp.run_status_by_day,
    "run_time_trend": rp.run_time_trend,
    "approx_run_time_quantiles": rp.approx_run_time_quantiles,
}
