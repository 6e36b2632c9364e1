"""Change-feed merges, snapshots and version history on a hand-written registry and feed."""

from __future__ import annotations

import datetime as dt

import pytest

from exposurekit.operators.registry import apply_changes, name_conflicts, registry_history, snapshot_as_of

T = dt.datetime
REG_SCHEMA = (
    "id string, name string, status string, date_created date, updated_at timestamp_ntz, "
    "owner string, variants array<string>"
)
CH_SCHEMA = (
    "change_id bigint, experiment_key string, op string, name string, status string, "
    "date_created date, changed_at timestamp_ntz"
)


@pytest.fixture
def registry(spark):
    # Made-up experiments: one untouched, one renamed, one deleted, one deleted and re-added.
    d = dt.date(2025, 1, 1)
    rows = [
        ("a", "alpha", "running", d, T(2025, 1, 1), "team", ["control", "treatment-1"]),
        ("b", "beta", "draft", d, T(2025, 1, 1), "team", ["0", "1"]),
        ("c", "gamma", "running", d, T(2025, 1, 1), None, None),
        ("d", "delta", "stopped", d, T(2025, 1, 1), "ops", ["control"]),
    ]
    return spark.createDataFrame(rows, REG_SCHEMA)


@pytest.fixture
def changes(spark):
    # Made-up feed, out of order, with a redelivered row and a tie on changed_at.
    d = dt.date(2025, 2, 1)
    rows = [
        (5, "b", "upsert", "beta2", "running", d, T(2025, 3, 1)),
        (3, "b", "upsert", "beta1", None, d, T(2025, 2, 1)),
        (3, "b", "upsert", "beta1", None, d, T(2025, 2, 1)),
        (4, "c", "delete", None, None, None, T(2025, 2, 1)),
        (6, "d", "delete", None, None, None, T(2025, 2, 1)),
        (7, "d", "upsert", "delta", "running", d, T(2025, 2, 1)),
        (8, "e", "upsert", "eps", "running", d, T(2025, 4, 1)),
    ]
    return spark.createDataFrame(rows, CH_SCHEMA)


def test_latest_change_wins_and_deletes_remove(registry, changes):
    got = {r.id: (r.name, r.status, r.updated_at, r.owner) for r in apply_changes(registry, changes).collect()}
    assert got == {
        "a": ("alpha", "running", T(2025, 1, 1), "team"),
        "b": ("beta2", "running", T(2025, 3, 1), "team"),
        "d": ("delta", "running", T(2025, 2, 1), "ops"),
        "e": ("eps", "running", T(2025, 4, 1), None),
    }


def test_applying_the_feed_twice_changes_nothing(registry, changes):
    once = apply_changes(registry, changes)
    assert sorted(apply_changes(once, changes).collect()) == sorted(once.collect())


def test_snapshot_replays_only_earlier_changes(registry, changes):
    at_start = snapshot_as_of(registry, changes, "2024-12-31 00:00:00")
    assert sorted(at_start.collect()) == sorted(registry.collect())
    mid = {r.id: r.name for r in snapshot_as_of(registry, changes, "2025-02-15 00:00:00").collect()}
    assert mid == {"a": "alpha", "b": "beta1", "d": "delta"}


def test_history_versions_and_intervals(registry, changes):
    rows = registry_history(registry, changes).collect()
    got = sorted((r.id, r.version, r.name, r.valid_from, r.valid_to, r.is_current) for r in rows)
    assert got == [
        ("a", 1, "alpha", T(2025, 1, 1), None, True),
        ("b", 1, "beta", T(2025, 1, 1), T(2025, 2, 1), False),
        ("b", 2, "beta1", T(2025, 2, 1), T(2025, 3, 1), False),
        ("b", 3, "beta2", T(2025, 3, 1), None, True),
        ("c", 1, "gamma", T(2025, 1, 1), T(2025, 2, 1), False),
        ("d", 1, "delta", T(2025, 1, 1), T(2025, 2, 1), False),
        ("d", 2, "delta", T(2025, 2, 1), None, True),
        ("e", 1, "eps", T(2025, 4, 1), None, True),
    ]


def test_name_conflicts(spark):
    reg = spark.createDataFrame(
        [("x1", "n", "running"), ("x2", "n", "draft"), ("x3", "m", "running"), ("x4", None, "running"), ("x5", None, None)],
        "id string, name string, status string",
    )
    got = [(r.name, r.ids, r.id_list, r.running) for r in name_conflicts(reg).collect()]
    assert got == [("n", 2, ["x1", "x2"], 1)]
