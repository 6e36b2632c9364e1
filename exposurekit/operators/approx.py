"""Approximate aggregates for dashboards over the whole event log.

HyperLogLog sketches keep a few kilobytes of state per group
whatever the group's size, so a hot experiment costs no more memory than a
cold one, and partial sketches merge map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from exposurekit.functions.dates import calendar_day
from exposurekit.functions.json import json_extract
from exposurekit.operators.exposure_metrics import has_session
from exposurekit.operators.exposures import DEFAULTS, EXPERIMENT_KEY_PATH, filter_event_type

# Base-2 logarithm of the sketches' slots: errors stay well within 5%, and
# small groups are counted almost exactly.
SKETCH_BITS = 14


def _distinct(column: str) -> Column:
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(column, SKETCH_BITS)), F.lit(0)).cast("double")


def approx_distinct_users_per_variant(exposures: DataFrame) -> DataFrame:
    """Estimated distinct users per experiment and variant (NULL variant its own group)."""
    return exposures.groupBy("experiment_id", "variant_id").agg(
        _distinct("user_id").alias("users_estimate")
    )


def approx_distinct_sessions_per_day(exposures: DataFrame) -> DataFrame:
    """Estimated distinct real sessions per calendar day of exposure."""
    return (
        exposures.where(has_session())
        .groupBy(calendar_day("exposure_time").alias("day"))
        .agg(_distinct("session_id").alias("sessions_estimate"))
    )


def frequent_experiment_keys(
    events: DataFrame, min_share: float = 0.01, exposure_type: str = DEFAULTS.exposure_type
) -> DataFrame:
    """Payload experiment keys holding at least ``min_share`` of keyed exposure events, with counts.

    The event log is read once: counts per key are combined map-side,
    then written to the session's checkpoint folder, which also cuts their
    lineage.  The total, one number, and the threshold it sets both come
    from that small saved table.  The counts are exact, which meets any
    error bound an estimate would be held to.
    """
    keys = filter_event_type(events, exposure_type).select(
        json_extract("event_properties", EXPERIMENT_KEY_PATH).alias("experiment_key")
    )
    counts = (
        keys.where(F.col("experiment_key").isNotNull())
        .groupBy("experiment_key")
        .agg(F.count(F.lit(1)).alias("events_estimate"))
        .checkpoint()
    )
    total = counts.agg(F.sum("events_estimate")).first()[0] or 0
    return counts.where(F.col("events_estimate") >= F.lit(float(min_share) * float(total)))
