"""Exposure jobs over a source folder holding ``event_log`` and ``experiment_registry``.

Each job takes ``(spark, source_dir)`` and returns a lazy DataFrame.  The
exposure constants are those the query has always used, with the lookback
measured from 2025-03-31, the last day of the event log, so that results
are reproducible; ``exposures_as_of_today`` measures it from the run date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exposurekit.operators import approx, exposure_metrics as m, payloads
from exposurekit.operators.exposures import (
    EXPOSURE_COLUMNS,
    ExposureParams,
    active_or_recent_with_cutoff,
    deduplicated_exposures,
    events_joined_to_registry,
    experiment_exposures,
    exposure_pairs,
    exposures_unfiltered,
    filter_event_type,
    filter_since,
    payload_fields,
)
from exposurekit.operators.registry import apply_changes
from exposurekit.plans.tables import event_log, experiment_registry, registry_changes
from exposurekit.sources.event_log import check_schema, split_valid

PARAMS = ExposureParams(as_of="2025-03-31")
# The change feed ends on 2025-04-10; exposures on the merged registry look back from there.
MERGED_PARAMS = ExposureParams(as_of="2025-04-10")


def _exposures(spark: SparkSession, source_dir: str) -> DataFrame:
    return experiment_exposures(event_log(spark, source_dir), experiment_registry(spark, source_dir), PARAMS)


def _pairs(spark: SparkSession, source_dir: str, event_columns=(), registry_columns=()) -> DataFrame:
    return exposure_pairs(
        event_log(spark, source_dir),
        experiment_registry(spark, source_dir),
        PARAMS,
        event_columns=event_columns,
        registry_columns=registry_columns,
    )


def experiment_exposures_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Who saw which variant of each running or recent experiment, in which session and when."""
    return _exposures(spark, source_dir)


def exposures_as_of_today(spark: SparkSession, source_dir: str) -> DataFrame:
    """The exposure query with the lookback measured from the session's current date.

    The run date is recorded in the result's ``run_date`` column metadata
    and by ``run_date_of``, so the rows can be checked against the same
    query run with that date as ``as_of``.
    """
    run_date = spark.range(1).select(F.current_date()).first()[0]
    params = ExposureParams(as_of=run_date)
    df = experiment_exposures(event_log(spark, source_dir), experiment_registry(spark, source_dir), params)
    return df.select(
        *[
            F.col(c).alias(c, metadata={"run_date": run_date.isoformat()}) if c == "exposure_time" else F.col(c)
            for c in EXPOSURE_COLUMNS
        ]
    )


def run_date_of(exposures: DataFrame) -> dt.date:
    """The run date recorded by ``exposures_as_of_today``."""
    return dt.date.fromisoformat(exposures.schema["exposure_time"].metadata["run_date"])


def exposure_events_only(spark: SparkSession, source_dir: str) -> DataFrame:
    """Events of the exposure type, by exact equality."""
    return filter_event_type(event_log(spark, source_dir), PARAMS.exposure_type)


def events_since(spark: SparkSession, source_dir: str) -> DataFrame:
    """Events at or after 2025-01-01, inclusive and open-ended."""
    return filter_since(event_log(spark, source_dir), PARAMS.since)


def active_or_recent_experiments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Running or recently created experiments, with the cutoff used."""
    return active_or_recent_with_cutoff(
        experiment_registry(spark, source_dir), PARAMS.active_status, PARAMS.lookback_days, PARAMS.as_of
    )


def payload_fields_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every event's experiment key and variant, read leniently from its payload."""
    return payload_fields(event_log(spark, source_dir))


def events_joined_to_registry_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every event paired with the registry rows named by its payload key."""
    return events_joined_to_registry(event_log(spark, source_dir), experiment_registry(spark, source_dir))


def exposures_unfiltered_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The exposure projection over the payload join, without any filter."""
    return exposures_unfiltered(event_log(spark, source_dir), experiment_registry(spark, source_dir))


def deduplicated_exposures_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exposures with redelivered events counted once."""
    return deduplicated_exposures(event_log(spark, source_dir), experiment_registry(spark, source_dir), PARAMS)


def exposures_on_merged_registry(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exposures against the registry after its change feed has been merged in."""
    merged = apply_changes(experiment_registry(spark, source_dir), registry_changes(spark, source_dir))
    return experiment_exposures(event_log(spark, source_dir), merged, MERGED_PARAMS)


def first_exposure_per_user(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each signed-in user's first exposure to each experiment: time, variant, session, and counts."""
    return m.first_exposure_per_user(_exposures(spark, source_dir))


def exposure_counts_by_variant(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exposures, distinct users and distinct real sessions per experiment and variant."""
    return m.exposure_counts_by_variant(_exposures(spark, source_dir))


def daily_exposures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exposures and distinct users per experiment and calendar day of the exposure."""
    return m.daily_exposures(_exposures(spark, source_dir))


def multi_variant_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Users who saw two or more variants of one experiment, which contaminates the comparison."""
    return m.multi_variant_users(_exposures(spark, source_dir))


def experiment_exposure_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """One line per exposed experiment: volume, reach, variants seen and time span."""
    return m.experiment_exposure_summary(_exposures(spark, source_dir))


def top_experiments_by_exposures(spark: SparkSession, source_dir: str) -> DataFrame:
    """The twenty experiments with the most exposures, ranked, ties by id."""
    return m.top_experiments_by_exposures(_exposures(spark, source_dir), k=20)


def exposures_by_platform(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exposures per experiment, variant and exact platform text."""
    return m.exposures_by_platform(_pairs(spark, source_dir, event_columns=["platform"]))


def exposures_before_creation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per experiment, exposures dated before its registered creation day."""
    return m.exposures_before_creation(_pairs(spark, source_dir, registry_columns=["date_created"]))


def late_arriving_exposures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per experiment, exposures ingested over a day late or before their own event time."""
    return m.late_arriving_exposures(_pairs(spark, source_dir, event_columns=["ingested_at"]), lateness_hours=24.0)


def undeclared_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exposures whose variant is missing or not among the experiment's declared variants."""
    return m.undeclared_variants(_pairs(spark, source_dir, registry_columns=["variants"]))


def user_exposure_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each signed-in user's experiments in the order first seen, with the first variant of each."""
    return m.user_exposure_history(m.first_exposure_per_user(_exposures(spark, source_dir)))


def variant_purchase_conversion(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per experiment and first variant, exposed users who purchased at or after exposure."""
    first = m.first_exposure_per_user(_exposures(spark, source_dir))
    return m.variant_purchase_conversion(first, event_log(spark, source_dir))


def sample_ratio_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Chi-square test of an even user split over each experiment's declared variants."""
    first = m.first_exposure_per_user(_exposures(spark, source_dir))
    return m.sample_ratio_check(first, experiment_registry(spark, source_dir))


def approx_distinct_users_per_variant(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct users per experiment and variant, from mergeable sketches."""
    return approx.approx_distinct_users_per_variant(_exposures(spark, source_dir))


def approx_distinct_sessions_per_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct real sessions with an exposure per day."""
    return approx.approx_distinct_sessions_per_day(_exposures(spark, source_dir))


def approx_frequent_experiment_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payload experiment keys holding at least 1% of keyed exposure events."""
    from exposurekit.plans.workspace import shared_root

    shared_root(spark)
    return approx.frequent_experiment_keys(event_log(spark, source_dir), 0.01, PARAMS.exposure_type)


def event_type_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Events and users per exact event type, flagging near misses of the exposure type."""
    return payloads.event_type_inventory(event_log(spark, source_dir), PARAMS.exposure_type)


def payload_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exposure events per payload category (missing, unparseable, no key, unknown, matched)."""
    return payloads.payload_quality_report(
        event_log(spark, source_dir), experiment_registry(spark, source_dir), PARAMS.exposure_type
    )


def quarantine_bad_payloads(spark: SparkSession, source_dir: str, database: str | None = None) -> DataFrame:
    """Write readable exposure events and quarantined ones to two tables; return the quarantine table.

    The readable events are what the exposure job should read; the
    quarantine table holds each set-aside event row with its reason.
    """
    from exposurekit.plans.workspace import job_database
    from exposurekit.sinks.materialize import replace_table
    from exposurekit.sources.tables import scan_table

    passing, quarantined = payloads.quarantine_bad_payloads(event_log(spark, source_dir), PARAMS.exposure_type)
    db = database or job_database(spark, "payload_quarantine")
    replace_table(passing, f"{db}.exposure_events")
    replace_table(quarantined, f"{db}.quarantined_events")
    return scan_table(spark, f"{db}.quarantined_events")


def variant_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per experiment and first variant, users who started checkout and who purchased after exposure."""
    first = m.first_exposure_per_user(_exposures(spark, source_dir))
    return m.variant_funnel(first, event_log(spark, source_dir))


def ordered_variant_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per experiment and first variant, users who started checkout after exposure, then purchased after that."""
    first = m.first_exposure_per_user(_exposures(spark, source_dir))
    return m.ordered_variant_funnel(first, event_log(spark, source_dir))


def unknown_experiment_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payload keys matching no registry name, with volume and likely causes."""
    return payloads.unknown_experiment_keys(
        event_log(spark, source_dir), experiment_registry(spark, source_dir), PARAMS.exposure_type
    )


def payload_key_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top-level payload keys per event type in strictly well-formed payloads."""
    return payloads.payload_key_inventory(event_log(spark, source_dir))


def redelivered_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per ingestion day, rows, distinct events, copies and events ingested on other days too."""
    from exposurekit.operators.events import redelivered_events as redelivered

    return redelivered(event_log(spark, source_dir))


def event_log_rejections(spark: SparkSession, source_dir: str) -> DataFrame:
    """Event-log rows missing a required field, with the first missing one; the schema is checked first."""
    _, rejected = split_valid(check_schema(event_log(spark, source_dir)))
    return rejected.select("event_id", "ingested_at", "reason")
