"""Event-log health: redelivered copies per ingestion day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exposurekit.functions.dates import calendar_day


def redelivered_events(events: DataFrame) -> DataFrame:
    """Per ingestion day: rows, distinct events, copies, and events also ingested on another day.

    Two aggregations over the two needed columns, both combined map-side so
    that no task gathers one event's copies: rows per day, and per event the
    set of days it was ingested on (bounded by the days the log spans, even
    for an event id that holds a large share of all rows).  The per-event
    sets are exploded and counted per day; the two per-day results, one row
    per day each, are joined.
    """
    dated = events.select("event_id", calendar_day("ingested_at").alias("day"))
    rows_per_day = dated.groupBy("day").agg(F.count(F.lit(1)).alias("rows"))
    days_of_event = dated.groupBy("event_id").agg(F.collect_set("day").alias("_days"))
    event_days = days_of_event.select(F.explode("_days").alias("day"), (F.size("_days") > 1).alias("_cross"))
    events_per_day = event_days.groupBy("day").agg(
        F.count(F.lit(1)).alias("events"), F.count_if("_cross").alias("cross_day")
    )
    return rows_per_day.join(events_per_day, "day").select(
        "day",
        F.col("rows").cast("bigint").alias("rows"),
        "events",
        (F.col("rows") - F.col("events")).cast("bigint").alias("copies"),
        "cross_day",
    )
