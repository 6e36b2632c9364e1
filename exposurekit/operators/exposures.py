"""The exposure query: who saw which variant of which live experiment, and when.

Events are filtered to one event type and a start time, experiments to those
running or created within a lookback window, and the two are joined on the
experiment key held in each event's JSON payload.  The payload key matches
the registry's ``name``; the output's ``experiment_id`` is the registry's
``id``.  Nothing is deduplicated: repeated events and names registered under
two ids both multiply rows.

Every function returns a lazy DataFrame.  Filters are plain column-versus-
literal predicates, so they reach the Parquet scan, and only the columns the
result needs are read.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from exposurekit.functions.dates import DateLike, literal_like, lookback_cutoff
from exposurekit.functions.json import json_extract
from exposurekit.operators.joins import DEFAULT_BROADCAST_MAX_BYTES, join_dimension

EXPOSURE_COLUMNS = (
    "experiment_id",
    "experiment_name",
    "status",
    "session_id",
    "user_id",
    "variant_id",
    "exposure_time",
)

EXPERIMENT_KEY_PATH = "$.experiment_id"
VARIANT_PATH = "$.variant_id"


@dataclass(frozen=True)
class ExposureParams:
    """The exposure query's constants.

    ``as_of`` stands in for today's date when measuring the lookback; leave it
    ``None`` to use the session's current date at run time.
    """

    exposure_type: str = "experiment:expose"
    since: DateLike = "2025-01-01"
    active_status: str = "running"
    lookback_days: int = 90
    as_of: DateLike | None = None


DEFAULTS = ExposureParams()


def filter_event_type(events: DataFrame, exposure_type: str = DEFAULTS.exposure_type) -> DataFrame:
    """Events whose ``event_type`` equals ``exposure_type`` exactly (case, blanks, accents count)."""
    return events.where(F.col("event_type") == F.lit(exposure_type))


def filter_since(events: DataFrame, since: DateLike = DEFAULTS.since, column: str = "event_time") -> DataFrame:
    """Events at or after ``since``; inclusive, open-ended, NULL times dropped.

    The literal is cast to the column's own type (a date string becomes
    midnight of that day), never the column, so Parquet can push it down.
    """
    return events.where(F.col(column) >= literal_like(events, column, since))


def active_or_recent(
    active_status: str = DEFAULTS.active_status,
    lookback_days: int = DEFAULTS.lookback_days,
    as_of: DateLike | None = None,
) -> Column:
    """Whether an experiment's status is ``active_status`` or it was created on or after the cutoff."""
    return (F.col("status") == F.lit(active_status)) | (F.col("date_created") >= lookback_cutoff(lookback_days, as_of))


def filter_active_or_recent(
    experiments: DataFrame,
    active_status: str = DEFAULTS.active_status,
    lookback_days: int = DEFAULTS.lookback_days,
    as_of: DateLike | None = None,
) -> DataFrame:
    """Experiments whose status is ``active_status`` or created on or after the cutoff.

    Three-valued logic applies: a NULL status with a recent date passes, a
    non-matching status with a NULL date does not.  Creation dates after
    ``as_of`` count as recent.
    """
    return experiments.where(active_or_recent(active_status, lookback_days, as_of))


def active_or_recent_with_cutoff(
    experiments: DataFrame,
    active_status: str = DEFAULTS.active_status,
    lookback_days: int = DEFAULTS.lookback_days,
    as_of: DateLike | None = None,
) -> DataFrame:
    """``active_or_recent`` with the registry's identifying columns and the cutoff shown."""
    return filter_active_or_recent(experiments, active_status, lookback_days, as_of).select(
        "id", "name", "status", "date_created", lookback_cutoff(lookback_days, as_of).alias("cutoff")
    )


def payload_fields(events: DataFrame, json_col: str = "event_properties") -> DataFrame:
    """Every event's experiment key and variant read from its payload as text."""
    return events.select(
        "event_id",
        "event_type",
        json_extract(json_col, EXPERIMENT_KEY_PATH).alias("experiment_key"),
        json_extract(json_col, VARIANT_PATH).alias("variant_id"),
    )


def join_on_json_key(
    left: DataFrame,
    right: DataFrame,
    json_col: str,
    path: str,
    right_key: str,
    *,
    strategy: str = "auto",
    broadcast_max_bytes: int = DEFAULT_BROADCAST_MAX_BYTES,
) -> DataFrame:
    """Inner join of ``left`` rows to ``right`` rows whose ``right_key`` equals the JSON value at ``path``.

    The key is compared as text, so a numeric payload key matches a name
    made of the same digits.  The extracted key is kept as ``_json_key``.
    """
    keyed = left.withColumn("_json_key", json_extract(json_col, path))
    right_k = right.withColumn("_right_key", F.col(right_key).cast("string"))
    joined = join_dimension(
        keyed, right_k, "_json_key", "_right_key", strategy=strategy, broadcast_max_bytes=broadcast_max_bytes
    )
    return joined.drop("_right_key")


def project_exposures(joined: DataFrame, json_col: str = "event_properties") -> DataFrame:
    """The seven exposure columns from an event-to-registry join (as ``join_on_json_key`` returns it).

    Three registry columns are renamed, three event columns kept and the
    variant read from the payload as text.
    """
    return joined.select(
        F.col("id").alias("experiment_id"),
        F.col("name").alias("experiment_name"),
        "status",
        "session_id",
        "user_id",
        json_extract(json_col, VARIANT_PATH).alias("variant_id"),
        F.col("event_time").alias("exposure_time"),
    )


def exposure_pairs(
    events: DataFrame,
    experiments: DataFrame,
    params: ExposureParams = DEFAULTS,
    *,
    event_columns: Sequence[str] = (),
    registry_columns: Sequence[str] = (),
    filtered: bool = True,
    strategy: str = "auto",
    broadcast_max_bytes: int = DEFAULT_BROADCAST_MAX_BYTES,
) -> DataFrame:
    """The seven exposure columns, followed by extra event and registry columns.

    Both payload values are extracted before the join, so only the key and
    the few columns the result needs travel through any exchange; the raw
    JSON never does.  With ``filtered=False`` the event-type, time and
    experiment filters are all left out.
    """
    if filtered:
        events = filter_since(filter_event_type(events, params.exposure_type), params.since)
        experiments = filter_active_or_recent(experiments, params.active_status, params.lookback_days, params.as_of)
    return keyed_events_joined(
        keyed_events(events, event_columns), experiments, event_columns, registry_columns,
        strategy=strategy, broadcast_max_bytes=broadcast_max_bytes,
    )


def keyed_events(events: DataFrame, event_columns: Sequence[str] = ()) -> DataFrame:
    """What exposures need of an event: the experiment key and variant out of the payload, without the payload."""
    return events.select(
        "session_id",
        "user_id",
        F.col("event_time").alias("exposure_time"),
        json_extract("event_properties", EXPERIMENT_KEY_PATH).alias("_json_key"),
        json_extract("event_properties", VARIANT_PATH).alias("variant_id"),
        *event_columns,
    )


def keyed_events_joined(
    keyed: DataFrame, experiments: DataFrame, event_columns: Sequence[str] = (), registry_columns: Sequence[str] = (), **join
) -> DataFrame:
    """Exposures from ``keyed_events`` and the experiments they may belong to."""
    reg = experiments.select(
        F.col("id").alias("experiment_id"),
        F.col("name").alias("experiment_name"),
        "status",
        F.col("name").cast("string").alias("_right_key"),
        *registry_columns,
    )
    joined = join_dimension(keyed, reg, "_json_key", "_right_key", **join)
    return joined.select(*EXPOSURE_COLUMNS, *event_columns, *registry_columns)


def experiment_exposures(
    events: DataFrame,
    experiments: DataFrame,
    params: ExposureParams = DEFAULTS,
    *,
    strategy: str = "auto",
    broadcast_max_bytes: int = DEFAULT_BROADCAST_MAX_BYTES,
) -> DataFrame:
    """The exposure table: one row per qualifying event and matching live experiment."""
    return exposure_pairs(events, experiments, params, strategy=strategy, broadcast_max_bytes=broadcast_max_bytes)


def exposures_unfiltered(events: DataFrame, experiments: DataFrame, *, strategy: str = "auto") -> DataFrame:
    """The exposure projection over the payload join with no type, time or status filter."""
    return exposure_pairs(events, experiments, filtered=False, strategy=strategy)


def events_joined_to_registry(events: DataFrame, experiments: DataFrame, *, strategy: str = "auto") -> DataFrame:
    """Every event paired with each registry row whose name equals its payload key."""
    ev = events.select("event_id", "event_type", "event_time", "event_properties")
    reg = experiments.select("id", "name")
    joined = join_on_json_key(ev, reg, "event_properties", EXPERIMENT_KEY_PATH, "name", strategy=strategy)
    return joined.select("event_id", "event_type", "event_time", "id", "name")


def deduplicated_exposures(
    events: DataFrame, experiments: DataFrame, params: ExposureParams = DEFAULTS, *, strategy: str = "auto"
) -> DataFrame:
    """Exposures with redelivered events counted once, keyed by (event_id, experiment_id).

    Rows sharing an ``event_id`` are exact copies, so they pass the same
    filters and produce identical join rows.  Collapsing after the join
    therefore equals collapsing the raw log first, but shuffles only the
    exposure rows instead of the whole event log.
    """
    pairs = exposure_pairs(events, experiments, params, event_columns=["event_id"], strategy=strategy)
    return pairs.dropDuplicates(["event_id", "experiment_id"]).select("event_id", *EXPOSURE_COLUMNS)
