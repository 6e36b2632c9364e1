"""Jobs on results and assignments give exactly what their SQL statements say, on small and on odd tables."""

from __future__ import annotations

import os

import pytest

from exposurekit.plans import result_jobs as jobs
from exposurekit.plans import result_sql_checks as sql
from tests.multiset import assert_same

CASES = {
    "experiment_scorecard": (jobs.experiment_scorecard, sql.EXPERIMENT_SCORECARD_SQL),
    "pre_exposure_adjusted_results": (jobs.pre_exposure_adjusted_results, sql.PRE_EXPOSURE_ADJUSTED_RESULTS_SQL),
    "retention_after_exposure": (jobs.retention_after_exposure, sql.RETENTION_AFTER_EXPOSURE_SQL),
    "daily_experiment_monitor": (jobs.daily_experiment_monitor, sql.DAILY_EXPERIMENT_MONITOR_SQL),
    "guardrail_alerts": (jobs.guardrail_alerts, sql.GUARDRAIL_ALERTS_SQL),
    "segment_scorecard": (lambda *a: jobs.segment_scorecard(*a).drop("p_value", "adjusted_p_value"), sql.SEGMENT_SCORECARD_SQL),
    "exposure_volume_alerts": (jobs.exposure_volume_alerts, sql.EXPOSURE_VOLUME_ALERTS_SQL),
    "experiment_interactions": (jobs.experiment_interactions, sql.EXPERIMENT_INTERACTIONS_SQL),
    "assignment_exposure_audit": (jobs.assignment_exposure_audit, sql.ASSIGNMENT_EXPOSURE_AUDIT_SQL),
    "identity_resolved_exposures": (jobs.identity_resolved_exposures, sql.IDENTITY_RESOLVED_EXPOSURES_SQL),
    "recovered_exposures": (jobs.recovered_exposures, sql.RECOVERED_EXPOSURES_SQL),
    "exposure_change_report": (jobs.exposure_change_report, sql.EXPOSURE_CHANGE_REPORT_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, data_dir, folder, name):
    job, statement = CASES[name]
    source = os.path.join(data_dir, folder)
    assert_same(job(spark, source), source, statement)
