"""Redelivery counts per ingestion day, checked against a count done in plain Python."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

from exposurekit.operators.events import redelivered_events


def brute_force(rows):
    per_day = Counter(day for _, day in rows)
    days_of = defaultdict(set)
    for event_id, day in rows:
        days_of[event_id].add(day)
    out = {}
    for day, n in per_day.items():
        ids = {e for e, d in rows if d == day}
        cross = sum(1 for e in ids if len(days_of[e]) > 1)
        out[day] = (n, len(ids), n - len(ids), cross)
    return out


def test_hot_event_and_cross_day_copies(spark):
    base = dt.datetime(2025, 3, 1, 23, 30)
    rows = []
    # One event id holds most rows, copied on every day, several times a day.
    for i in range(600):
        rows.append((1, base + dt.timedelta(hours=i // 3)))
    # Ordinary events: once; twice on one day; once on each of two days.
    rows += [(2, base), (3, base), (3, base + dt.timedelta(minutes=10))]
    rows += [(4, base), (4, base + dt.timedelta(hours=1))]
    df = spark.createDataFrame(rows, "event_id bigint, ingested_at timestamp_ntz").repartition(5)
    got = {r.day: (r.rows, r.events, r.copies, r.cross_day) for r in redelivered_events(df).collect()}
    want = brute_force([(e, t.date()) for e, t in rows])
    assert got == want
    assert redelivered_events(df).schema.simpleString() == (
        "struct<day:date,rows:bigint,events:bigint,copies:bigint,cross_day:bigint>"
    )


def test_empty_log(spark):
    df = spark.createDataFrame([], "event_id bigint, ingested_at timestamp_ntz")
    assert redelivered_events(df).count() == 0
