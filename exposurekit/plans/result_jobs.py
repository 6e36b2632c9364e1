"""Jobs on experiments' results and on who was assigned, exposed and matched, over a source folder.

Each job takes ``(spark, source_dir)`` and returns a DataFrame, with the exposure query's usual constants.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exposurekit.operators import assignments as asg
from exposurekit.operators import matching, results
from exposurekit.operators.exposure_metrics import daily_exposures, first_exposure_per_user
from exposurekit.operators.exposures import experiment_exposures, exposure_pairs
from exposurekit.plans.exposure_jobs import PARAMS
from exposurekit.plans.tables import (
    event_log,
    experiment_allocations,
    experiment_registry,
    registry_changes,
    variant_assignments,
)

#: The two refreshes that the change report compares: the last moment taken in, and the day looked back from.
REFRESHES = (("2025-03-01 00:00:00", "2025-03-01"), ("2025-04-05 00:00:00", "2025-04-05"))


def _exposures(spark: SparkSession, source_dir: str, **changed) -> DataFrame:
    params = replace(PARAMS, **changed)
    return experiment_exposures(event_log(spark, source_dir), experiment_registry(spark, source_dir), params)


def _firsts(spark: SparkSession, source_dir: str) -> DataFrame:
    return first_exposure_per_user(_exposures(spark, source_dir))


def experiment_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """How every variant moved the outcome metrics against the baseline, with confidence intervals."""
    registry = experiment_registry(spark, source_dir)
    return results.scorecard(_firsts(spark, source_dir), event_log(spark, source_dir), registry)


def segment_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """How variants moved purchases within client platforms and releases, corrected for looking at many of them."""
    events, registry = event_log(spark, source_dir), experiment_registry(spark, source_dir)
    pairs = exposure_pairs(events, registry, PARAMS, event_columns=["platform", "app_version"])
    pairs = pairs.withColumn("platform", F.lower("platform")).withColumn("release", F.substring_index("app_version", ".", 2))
    segments = ("platform", "release")
    return results.segment_scorecard(first_exposure_per_user(pairs, segments), events, registry, segments)


def pre_exposure_adjusted_results(spark: SparkSession, source_dir: str) -> DataFrame:
    """Purchases per variant, with the part removed that behavior before the exposure explains."""
    return results.pre_exposure_adjusted(_firsts(spark, source_dir), event_log(spark, source_dir))


def retention_after_exposure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Users who came back one day and one, two and four weeks after their first exposure."""
    return results.retention(_firsts(spark, source_dir), event_log(spark, source_dir))


def daily_experiment_monitor(spark: SparkSession, source_dir: str, last_day: str = "2025-03-31") -> DataFrame:
    """Purchase rates by day with bounds that stay valid however often one looks."""
    registry = experiment_registry(spark, source_dir)
    return results.daily_monitor(_firsts(spark, source_dir), event_log(spark, source_dir), registry, last_day)


def guardrail_alerts(spark: SparkSession, source_dir: str, last_day: str = "2025-03-31") -> DataFrame:
    """Variants that lower checkouts, purchases or page views, with the day since when this is certain."""
    registry = experiment_registry(spark, source_dir)
    return results.guardrails(_firsts(spark, source_dir), event_log(spark, source_dir), registry, last_day)


def exposure_volume_alerts(spark: SparkSession, source_dir: str, last_day: str = "2025-03-31") -> DataFrame:
    """Days on which an experiment's exposures broke off or surged against its own recent past."""
    return results.volume_alerts(daily_exposures(_exposures(spark, source_dir)), last_day)


def experiment_interactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Experiments that share users, and whether their variants are independent among them."""
    return results.interactions(_firsts(spark, source_dir))


def planned_split_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Users per variant against the planned traffic split, at assignment and at exposure."""
    allocations = experiment_allocations(spark, source_dir)
    return asg.planned_split(variant_assignments(spark, source_dir), _firsts(spark, source_dir), allocations)


def assignment_exposure_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Who was assigned but never exposed, exposed unassigned, or shown another variant."""
    rule = {"active_status": PARAMS.active_status, "lookback_days": PARAMS.lookback_days, "as_of": PARAMS.as_of}
    registry, exposures = experiment_registry(spark, source_dir), _exposures(spark, source_dir, since="1970-01-01")
    return asg.assignment_audit(variant_assignments(spark, source_dir), exposures, registry, **rule)


def identity_resolved_exposures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exposures with anonymous traffic credited to the only user of the same device."""
    return matching.identity_resolved(event_log(spark, source_dir), experiment_registry(spark, source_dir), PARAMS)


def recovered_exposures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exposures with those that misspelled event types and experiment keys would lose."""
    return matching.recovered_exposures(event_log(spark, source_dir), experiment_registry(spark, source_dir), PARAMS)


def exposure_change_report(
    spark: SparkSession, source_dir: str, first: tuple[str, str] = REFRESHES[0], second: tuple[str, str] = REFRESHES[1]
) -> DataFrame:
    """Why each experiment gained or lost exposures between two refreshes: new events or a changed registry."""
    registry, changes = experiment_registry(spark, source_dir), registry_changes(spark, source_dir)
    return matching.exposure_changes(event_log(spark, source_dir), registry, changes, first, second, PARAMS)
