"""Payload and event-type diagnostics: what the exact exposure filter and lenient JSON reader drop."""

from __future__ import annotations

import json
import sys
from collections.abc import Callable

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from exposurekit.functions.json import json_extract, json_root
from exposurekit.functions.text import fold
from exposurekit.operators.exposures import DEFAULTS, EXPERIMENT_KEY_PATH, filter_event_type
from exposurekit.operators.joins import flag_matches


def event_type_inventory(events: DataFrame, exposure_type: str = DEFAULTS.exposure_type) -> DataFrame:
    """Events and users per exact event type, flagging exact and near matches of ``exposure_type``."""
    counts = events.groupBy("event_type").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").alias("users")
    )
    return counts.select(
        "event_type",
        "events",
        "users",
        (F.col("event_type") == F.lit(exposure_type)).alias("exact_match"),
        (fold("event_type") == F.lit(exposure_type)).alias("folded_match"),
    )


def payload_problem(json_col: str = "event_properties") -> Column:
    """Why a payload yields no experiment key: 'missing', 'unparseable', 'no_key', or NULL if it does."""
    return (
        F.when(F.col(json_col).isNull(), F.lit("missing"))
        .when(json_root(json_col).isNull(), F.lit("unparseable"))
        .when(json_extract(json_col, EXPERIMENT_KEY_PATH).isNull(), F.lit("no_key"))
    )


def quarantine_bad_payloads(
    events: DataFrame, exposure_type: str = DEFAULTS.exposure_type
) -> tuple[DataFrame, DataFrame]:
    """Split exposure events into (passing, quarantined).

    Quarantined rows carry ``event_id, ingested_at, event_properties`` and
    the first reason that applies; passing rows are the other exposure
    events, unchanged.  Both are lazy filters over one scan.
    """
    exposures = filter_event_type(events, exposure_type)
    problem = payload_problem()
    passing = exposures.where(problem.isNull())
    quarantined = exposures.select(
        "event_id", "ingested_at", "event_properties", problem.alias("reason")
    ).where(F.col("reason").isNotNull())
    return passing, quarantined


def payload_quality_report(
    events: DataFrame, experiments: DataFrame, exposure_type: str = DEFAULTS.exposure_type
) -> DataFrame:
    """Exposure events per payload category, with each category's share of all exposure events."""
    exposures = filter_event_type(events, exposure_type).select("event_properties")
    flagged = flag_matches(
        exposures, json_extract("event_properties", EXPERIMENT_KEY_PATH), experiments, "name", "_known"
    )
    category = F.coalesce(payload_problem(), F.when(F.col("_known"), F.lit("matched")).otherwise(F.lit("unknown")))
    counts = flagged.groupBy(category.alias("category")).agg(F.count(F.lit(1)).alias("events"))
    # At most five rows remain, so a window over all of them is cheap.
    total = F.sum("events").over(Window.partitionBy(F.lit(1)))
    return counts.select("category", "events", (F.col("events") / total).alias("share"))


def unknown_experiment_keys(
    events: DataFrame, experiments: DataFrame, exposure_type: str = DEFAULTS.exposure_type
) -> DataFrame:
    """Payload keys of exposure events that match no registry name, with volume and likely causes.

    Events are aggregated per key first, so the registry lookups that follow
    touch one row per distinct key, not one per event.
    """
    keyed = filter_event_type(events, exposure_type).select(
        json_extract("event_properties", EXPERIMENT_KEY_PATH).alias("experiment_key"), "user_id", "event_time"
    )
    per_key = (
        keyed.where(F.col("experiment_key").isNotNull())
        .groupBy("experiment_key")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_distinct("user_id").alias("users"),
            F.min("event_time").alias("first_seen"),
            F.max("event_time").alias("last_seen"),
        )
    )
    names = experiments.select("name")
    unknown = flag_matches(per_key, F.col("experiment_key"), names, "name", "_is_name").where(~F.col("_is_name"))
    with_id = flag_matches(unknown, F.col("experiment_key"), experiments, "id", "is_registry_id")
    folded_names = experiments.select(fold("name").alias("folded"))
    with_fold = flag_matches(with_id, fold("experiment_key"), folded_names, "folded", "folded_match")
    return with_fold.select(
        "experiment_key", "events", "users", "first_seen", "last_seen", "is_registry_id", "folded_match"
    )


# Ship the strict key reader with each task instead of importing it on
# executors, so it works where only the driver has the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _reject_constant(name: str) -> None:
    raise ValueError(f"non-standard JSON constant {name}")


def _object_keys(text: str | None, decode: Callable[[str], object]) -> dict[str, bool] | None:
    """Distinct top-level keys of a strict JSON object, each with whether all its values are null."""
    if text is None:
        return None
    try:
        pairs = decode(text)
    except (ValueError, RecursionError):
        return None
    if not isinstance(pairs, tuple):
        return None
    seen: dict[str, bool] = {}
    for key, value in pairs:
        seen[key] = seen.get(key, True) and value is None
    return seen


@F.pandas_udf(T.MapType(T.StringType(), T.BooleanType()))
def strict_object_keys(payloads: pd.Series) -> pd.Series:
    """Top-level keys of payloads that are strict JSON objects, with whether they are always null; NULL for anything else."""
    # One decoder serves a whole batch: making one costs more than reading a payload.
    # Objects come as tuples of their members, which tells them apart from arrays.
    decode = json.JSONDecoder(object_pairs_hook=tuple, parse_constant=_reject_constant).decode
    return payloads.map(lambda text: _object_keys(text, decode))


def payload_key_inventory(events: DataFrame, json_col: str = "event_properties") -> DataFrame:
    """Per event type and top-level payload key: rows holding the key and rows where it is always null.

    Only strictly well-formed JSON objects count: double quotes, no text
    after the object.  Spark's JSON functions are lenient on both points, so
    a strict parser runs on Arrow batches; each payload's keys are then
    counted by an ordinary Spark aggregation.
    """
    entries = events.select("event_type", F.explode(strict_object_keys(F.col(json_col))).alias("json_key", "all_null"))
    return entries.groupBy("event_type", "json_key").agg(
        F.count(F.lit(1)).alias("events"), F.count_if("all_null").alias("null_values")
    )
