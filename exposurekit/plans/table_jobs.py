"""Jobs that keep published exposure tables: refresh, ledger of runs, erasure, compaction and exports for sharing.

Targets are named by the caller; without a name a job makes a fresh one under the shared folder.
"""

from __future__ import annotations

import datetime as dt
import secrets
from collections.abc import Iterable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exposurekit.functions.tokens import keyed_token
from exposurekit.operators.exposure_metrics import has_session
from exposurekit.operators.exposures import (
    experiment_exposures,
    filter_active_or_recent,
    filter_event_type,
    filter_since,
    keyed_events,
    keyed_events_joined,
)
from exposurekit.operators.registry import snapshot_as_of
from exposurekit.plans.exposure_jobs import PARAMS
from exposurekit.plans.publishing import exposures
from exposurekit.plans.run_records import finished
from exposurekit.plans.tables import event_log, experiment_registry, registry_changes
from exposurekit.plans.workspace import job_database, job_folder, shared_root
from exposurekit.sinks import incremental
from exposurekit.sinks.ledger import open_ledger, publish_recorded
from exposurekit.sinks.materialize import overwrite_parquet, replace_table, timed_run
from exposurekit.sinks.upkeep import compact_table, erase_rows
from exposurekit.sources.tables import scan_table

#: The account that load tests run under.
LOAD_TEST_USERS = (7300000000000000001,)


def refresh_exposure_table(
    spark: SparkSession, source_dir: str, table: str, bound: str | dt.datetime, as_of: str, state: str | None = None
) -> int:
    """One scheduled run: takes in events and registry changes up to ``bound`` and brings ``table`` up to date.

    The table then equals the exposure query over all that was taken in so far, however it was split over runs. New events
    are read once and kept, without their payloads, in the folder ``state``, since a registry change can make old events count or not. The
    table is replaced only when the new rows are written. Returns its rows.
    """
    state = state or f"{shared_root(spark)}/exposurekit/refresh/{table}"
    events, registry, changes = (read(spark, source_dir) for read in (event_log, experiment_registry, registry_changes))
    bound = dt.datetime.fromisoformat(str(bound))

    def keyed(new: DataFrame) -> DataFrame:
        return keyed_events(filter_since(filter_event_type(new, PARAMS.exposure_type), PARAMS.since))

    def run() -> int:
        incremental.append_since_mark(events, keyed, f"{state}/events", f"{state}/marks", bound)
        known = snapshot_as_of(registry, changes, incremental.last_mark(spark, f"{state}/marks"))
        live = filter_active_or_recent(known, PARAMS.active_status, PARAMS.lookback_days, as_of)
        return replace_table(keyed_events_joined(incremental.read_appended(spark, f"{state}/events"), live), table)

    return finished(spark, timed_run(f"refresh {table}", run)).rows


def exposure_table_refresh(spark: SparkSession, source_dir: str, table: str | None = None) -> DataFrame:
    """An exposure table after three scheduled runs, the last one up to the end of both tables."""
    table = table or f"{job_database(spark, 'refresh')}.exposures"
    last = max(
        event_log(spark, source_dir).agg(F.max("ingested_at")).first()[0] or dt.datetime.min,
        registry_changes(spark, source_dir).agg(F.max("changed_at")).first()[0] or dt.datetime.min,
        dt.datetime(2025, 4, 10),
    )
    for bound, as_of in (("2025-03-01", "2025-03-01"), ("2025-04-05", "2025-04-05"), (last, "2025-04-10")):
        refresh_exposure_table(spark, source_dir, table, bound, as_of)
    return scan_table(spark, table)


def publish_run_ledger(spark: SparkSession, source_dir: str, ledger: str | None = None) -> DataFrame:
    """The ledger after three publishing runs, the second of which names an event table that doesn't exist."""
    database = job_database(spark, "ledger")
    ledger, folder = ledger or f"{database}.runs", job_folder(spark, "ledger")
    names = {"events": f"{database}_events", "registry": f"{database}_registry"}
    event_log(spark, source_dir).createOrReplaceTempView(names["events"])
    experiment_registry(spark, source_dir).createOrReplaceTempView(names["registry"])

    def publish(target: str, events: str) -> None:
        def build() -> DataFrame:
            return experiment_exposures(scan_table(spark, events), scan_table(spark, names["registry"]), PARAMS)

        publish_recorded(spark, ledger, folder, target, build, database)

    publish("exposures_a", names["events"])
    try:
        publish("exposures_b", f"{database}_no_such_events")
    except Exception as error:
        if "TABLE_OR_VIEW_NOT_FOUND" not in str(error):
            raise
    publish("exposures_a", names["events"])
    return open_ledger(spark, ledger, folder)


def erase_users(spark: SparkSession, table: str, user_ids: Iterable[int] = LOAD_TEST_USERS) -> int:
    """Removes users' rows from a published exposure table; returns how many there were."""
    return finished(spark, timed_run(f"erase users from {table}", lambda: erase_rows(spark, table, "user_id", user_ids))).rows


def erase_users_from_exposures(spark: SparkSession, source_dir: str, table: str | None = None) -> DataFrame:
    """A published exposure table without the load-test account."""
    table = table or f"{job_database(spark, 'erasure')}.exposures"
    replace_table(exposures(spark, source_dir), table)
    erase_users(spark, table)
    return scan_table(spark, table)


def compact_exposure_table(spark: SparkSession, source_dir: str, table: str | None = None) -> DataFrame:
    """What compaction did, by day, to an exposure table that three appends had filled."""
    table = table or f"{job_database(spark, 'compaction')}.exposures"
    events = event_log(spark, source_dir)
    bounds = ("0001-01-01", "2025-02-01", "2025-03-01", "9999-12-31")
    for low, high in zip(bounds, bounds[1:]):
        new = events.where(f"ingested_at >= timestamp_ntz'{low}' and ingested_at < timestamp_ntz'{high}'")
        rows = experiment_exposures(new, experiment_registry(spark, source_dir), replace(PARAMS))
        rows = rows.withColumn("exposure_date", F.to_date("exposure_time"))
        rows.write.mode("append").format("parquet").partitionBy("exposure_date").saveAsTable(table)
    return compact_table(spark, table, "exposure_date").withColumnRenamed("rows", "exposures")


def exposures_for_sharing(
    spark: SparkSession, source_dir: str, key: bytes | None = None, target: str | None = None
) -> DataFrame:
    """Exposures written for work outside the platform, with tokens for users and sessions and days for times.

    Exports with the same ``key`` can be joined. Without one, a fresh key is used and forgotten, so that nobody can trace
    the tokens.
    """
    key = key or secrets.token_bytes(32)
    target = target or f"{job_folder(spark, 'sharing')}/exposures"
    session = F.when(has_session(), F.col("session_id"))
    shared = exposures(spark, source_dir).select(
        "experiment_id", "experiment_name", "status",
        keyed_token(session, key, "session").alias("session_token"), keyed_token("user_id", key, "user").alias("user_token"),
        "variant_id", F.to_date("exposure_time").alias("exposure_day"),
    )
    overwrite_parquet(shared, target)
    return spark.read.parquet(target)
