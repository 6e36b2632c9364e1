"""Who and what an exposure belongs to, where the plain match loses it, and why exposures come and go."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exposurekit.functions.dates import DateLike, literal_like
from exposurekit.functions.json import json_extract
from exposurekit.functions.text import fold
from exposurekit.operators.exposures import (
    DEFAULTS,
    EXPERIMENT_KEY_PATH,
    EXPOSURE_COLUMNS,
    ExposureParams,
    active_or_recent,
    exposure_pairs,
    filter_event_type,
    filter_since,
    keyed_events,
)
from exposurekit.operators.joins import join_dimension
from exposurekit.operators.registry import snapshot_as_of


def device_users(events: DataFrame) -> DataFrame:
    """Devices on which exactly one user ever signed in, with that user."""
    users = events.where("device_id is not null and user_id is not null").groupBy("device_id")
    both = users.agg(F.min("user_id").alias("device_user"), F.max("user_id").alias("_last"))
    return both.where("device_user = _last").drop("_last")


def identity_resolved(events: DataFrame, experiments: DataFrame, params: ExposureParams = DEFAULTS) -> DataFrame:
    """Exposures with anonymous ones credited to the only user of their device; ``user_source`` says where the user is from.

    Only anonymous exposures with a device are joined, so neither signed-in traffic nor events without device pile up
    under one key.
    """
    pairs = exposure_pairs(events, experiments, params, event_columns=["device_id"])
    open_ = F.col("user_id").isNull() & F.col("device_id").isNotNull()
    known = pairs.where(~open_).withColumn("user_source", F.when(F.col("user_id").isNotNull(), "event"))
    filled = pairs.where(open_).join(device_users(events), "device_id", "left").withColumn("user_id", F.col("device_user"))
    filled = filled.withColumn("user_source", F.when(F.col("user_id").isNotNull(), "device"))
    columns = [*EXPOSURE_COLUMNS, "user_source"]
    return known.select(columns).unionByName(filled.select(columns))


def _candidates(experiments: DataFrame, params: ExposureParams) -> DataFrame:
    """Registry rows by folded name and by folded id: everything that a payload key with this folded form may mean."""
    live = F.coalesce(active_or_recent(params.active_status, params.lookback_days, params.as_of), F.lit(False))
    row = F.struct("id", "name", "status", live.alias("live"))
    forms = F.explode(F.array(*[F.struct(fold(c).alias("folded"), F.lit(c == "id").alias("by_id")) for c in ("name", "id")]))
    rows = experiments.select(row.alias("row"), forms.alias("form")).where("form.folded is not null")
    return rows.groupBy(F.col("form.folded").alias("_folded")).agg(F.collect_list(F.struct("form.by_id", "row.*")).alias("_rows"))


def recovered_exposures(events: DataFrame, experiments: DataFrame, params: ExposureParams = DEFAULTS) -> DataFrame:
    """Exposures, with those whose event type or experiment key is misspelled; ``match`` says how the key was matched.

    A key is looked up as a name, then as an id, then as a name without regard to case and outer white space: 'name', 'id' or 'folded'.
    All that it can mean shares its folded form, so one join finds the candidates and each event picks the strictest match. The rule for live
    experiments comes last, so an experiment that it drops doesn't make way for a looser match.
    """
    typed = filter_since(events.where(fold("event_type") == params.exposure_type.lower().strip()), params.since)
    exact = (F.col("event_type") == params.exposure_type).alias("exact_type")
    keyed = keyed_events(typed.withColumn("exact_type", exact), ["exact_type"]).withColumn("_key", fold("_json_key"))
    rows, key = F.col("_rows"), F.col("_json_key")
    found = {
        "name": F.filter(rows, lambda r: ~r["by_id"] & (r["name"] == key)),
        "id": F.filter(rows, lambda r: r["by_id"] & (r["id"] == key)),
        "folded": F.filter(rows, lambda r: ~r["by_id"]),
    }
    best = F.coalesce(*[F.when(F.size(r) > 0, F.struct(F.lit(match).alias("match"), r.alias("rows"))) for match, r in found.items()])
    joined = join_dimension(keyed, _candidates(experiments, params), "_key", "_folded").withColumn("_best", best)
    joined = joined.withColumn("_row", F.explode("_best.rows")).where("_row.live")
    named = joined.withColumns(
        {"experiment_id": F.col("_row.id"), "experiment_name": F.col("_row.name"), "status": F.col("_row.status"), "match": F.col("_best.match")}
    )
    return named.select(*EXPOSURE_COLUMNS, "match", "exact_type")


def exposure_changes(
    events: DataFrame, experiments: DataFrame, changes: DataFrame,
    first: tuple[DateLike, DateLike], second: tuple[DateLike, DateLike], params: ExposureParams = DEFAULTS,
) -> DataFrame:
    """Per experiment, how many exposures a later refresh gained or lost against an earlier one, and why.

    A refresh is a pair of the last moment whose events and registry changes it takes in and the day it looks back from. Which
    exposures an experiment has depends on an event's key and age only, so events are counted by key first and
    the registry's two states are compared with these counts.
    """
    typed = filter_since(filter_event_type(events, params.exposure_type), params.since)
    old, new = (F.col("ingested_at") <= literal_like(events, "ingested_at", bound) for bound, _ in (first, second))
    keys = typed.where(new).groupBy(json_extract("event_properties", EXPERIMENT_KEY_PATH).alias("key")).agg(
        F.count_if(old).alias("old"), F.count_if(~old).alias("new")
    )

    def state(refresh: tuple[DateLike, DateLike], tag: str) -> DataFrame:
        bound, as_of = refresh
        registry = snapshot_as_of(experiments, changes, bound)
        live = F.coalesce(active_or_recent(params.active_status, params.lookback_days, as_of), F.lit(False))
        return registry.select("id", F.col("name").alias(f"name_{tag}"), live.alias(f"live_{tag}"), F.lit(True).alias(f"in_{tag}"))

    both = state(first, "1").join(state(second, "2"), "id", "full").na.fill(False, ["live_1", "live_2", "in_1", "in_2"])
    for tag in "12":
        counts = keys.select(F.col("key").alias(f"name_{tag}"), F.col("old").alias(f"old_{tag}"), F.col("new").alias(f"new_{tag}"))
        both = both.join(counts, f"name_{tag}", "left")
    renamed = ~F.col("name_1").eqNullSafe(F.col("name_2"))
    held, holds = F.col("live_1"), F.col("live_2")
    stays = held & holds & ~renamed
    gained_by = F.when(~F.col("in_1"), "created").when(renamed, "renamed").otherwise("activated")
    lost_by = F.when(~F.col("in_2"), "deleted").when(renamed, "renamed").otherwise("deactivated")
    cases = [
        ("gained", F.lit("new_event"), F.when(holds, F.col("new_2"))),
        ("gained", gained_by, F.when(holds & ~stays, F.col("old_2"))),
        ("lost", lost_by, F.when(held & ~stays, F.col("old_1"))),
    ]
    rows = F.explode(F.array(*[F.struct(F.lit(c).alias("change"), r.alias("reason"), n.alias("exposures")) for c, r, n in cases]))
    return both.select(F.col("id").alias("experiment_id"), rows.alias("row")).select("experiment_id", "row.*").where("exposures > 0")
