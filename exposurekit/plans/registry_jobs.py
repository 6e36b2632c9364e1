"""Registry and event-log table jobs: change-feed merges, history, snapshots and validation.

The jobs that the team publishes as tables write them into a fresh catalog
database under the shared folder and return the table read back; the rest
return lazy DataFrames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from exposurekit.operators import registry as reg
from exposurekit.plans.run_records import finished
from exposurekit.plans.tables import event_log, experiment_registry, registry_changes
from exposurekit.plans.workspace import job_database
from exposurekit.sinks.materialize import replace_table, timed_run
from exposurekit.sources.event_log import check_schema, split_valid
from exposurekit.sources.tables import scan_table


def _publish(spark: SparkSession, df: DataFrame, table: str | None, job: str, name: str) -> DataFrame:
    table = table or f"{job_database(spark, job)}.{name}"
    replace_table(df, table)
    return scan_table(spark, table)


def registry_apply_changes(spark: SparkSession, source_dir: str, table: str | None = None) -> DataFrame:
    """The registry with its change feed merged in, written as a table and read back.

    Replacing the table with the merge of the same registry and feed gives
    the same rows, so the job can be rerun safely.
    """
    merged = reg.apply_changes(experiment_registry(spark, source_dir), registry_changes(spark, source_dir))
    return _publish(spark, merged, table, "registry_merge", "experiment_registry")


def registry_snapshot_as_of(spark: SparkSession, source_dir: str, at: str = "2025-04-05 00:00:00") -> DataFrame:
    """The registry as it stood at ``at``."""
    return reg.snapshot_as_of(experiment_registry(spark, source_dir), registry_changes(spark, source_dir), at)


def registry_history(spark: SparkSession, source_dir: str, table: str | None = None) -> DataFrame:
    """Every version of every experiment with its validity interval, written as a table and read back."""
    history = reg.registry_history(experiment_registry(spark, source_dir), registry_changes(spark, source_dir))
    return _publish(spark, history, table, "registry_history", "experiment_history")


def registry_name_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Names registered under more than one id, which make the exposure join fan out."""
    return reg.name_conflicts(experiment_registry(spark, source_dir))


def registry_validation(spark: SparkSession, source_dir: str, as_of: str = "2025-03-31") -> DataFrame:
    """Registry rows with problems that change what the exposure query keeps or joins."""
    return reg.validate_registry(experiment_registry(spark, source_dir), as_of)


def validate_event_log(
    spark: SparkSession, source_dir: str, database: str | None = None
) -> tuple[DataFrame, DataFrame, int, int]:
    """Check the event log's schema, then write accepted and rejected rows as two tables.

    Returns the accepted table, the quarantine table and their row counts,
    which the run records keep too.
    The schema check reads no rows; both tables come from one pass each
    over the same scan.
    """
    checked = check_schema(event_log(spark, source_dir))
    accepted, rejected = split_valid(checked)
    db = database or job_database(spark, "event_log_validation")
    parts = {"events_accepted": accepted, "events_rejected": rejected.select("event_id", "ingested_at", "reason")}
    n_ok, n_bad = (
        finished(spark, timed_run(name, lambda n=name, d=df: replace_table(d, f"{db}.{n}"))).rows
        for name, df in parts.items()
    )
    return scan_table(spark, f"{db}.events_accepted"), scan_table(spark, f"{db}.events_rejected"), n_ok, n_bad


def event_log_validation(spark: SparkSession, source_dir: str, database: str | None = None) -> DataFrame:
    """The quarantined event-log rows, one per rejected row, with the first missing field."""
    _, rejected, _, _ = validate_event_log(spark, source_dir, database)
    return rejected
