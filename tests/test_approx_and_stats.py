"""Estimates stay within their stated bounds of the exact answers; the chi-square tail is exact."""

from __future__ import annotations

import json
import math
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from exposurekit.operators import approx
from exposurekit.operators.payloads import payload_key_inventory, strict_object_keys
from exposurekit.operators.exposure_metrics import has_session, sample_ratio_check
from exposurekit.operators.exposures import ExposureParams, experiment_exposures
from exposurekit.plans.tables import event_log, experiment_registry


@pytest.fixture(scope="module")
def exposures(spark, data_dir):
    source = os.path.join(data_dir, "sf0.01")
    return experiment_exposures(event_log(spark, source), experiment_registry(spark, source), ExposureParams(as_of="2025-03-31"))


def test_distinct_users_within_five_percent(exposures):
    est = approx.approx_distinct_users_per_variant(exposures)
    exact = exposures.groupBy(
        F.col("experiment_id").alias("e_id"), F.col("variant_id").alias("e_variant")
    ).agg(F.count_distinct("user_id").alias("exact"))
    same = (est["experiment_id"] == exact["e_id"]) & est["variant_id"].eqNullSafe(exact["e_variant"])
    rows = est.join(exact, same, "full_outer").collect()
    assert rows
    for r in rows:
        assert r.users_estimate is not None and r.exact is not None
        assert abs(r.users_estimate - r.exact) <= 0.05 * r.exact


def test_distinct_sessions_within_five_percent(exposures):
    est = approx.approx_distinct_sessions_per_day(exposures)
    exact = (
        exposures.where(has_session())
        .groupBy(F.to_date("exposure_time").alias("day"))
        .agg(F.count_distinct("session_id").alias("exact"))
    )
    for r in est.join(exact, "day", "full_outer").collect():
        assert abs(r.sessions_estimate - r.exact) <= 0.05 * r.exact


def test_frequent_keys_have_at_least_the_share(spark, data_dir):
    events = event_log(spark, os.path.join(data_dir, "sf0.01"))
    keys = approx.frequent_experiment_keys(events, 0.01).collect()
    total = sum(r.events_estimate for r in approx.frequent_experiment_keys(events, 0.0).collect())
    assert keys and all(r.events_estimate >= 0.009 * total for r in keys)


def test_sample_ratio_counts_declared_variants_only(spark):
    # Made-up users: 30 to 10 over a and b; c is declared but never seen in the second experiment.
    seen = [("e1", "a")] * 30 + [("e1", "b")] * 10 + [("e1", "other")] * 5 + [("e1", None)]
    seen += [("e2", "a")] * 6 + [("e2", "b")] * 6 + [("one variant", "a")]
    first = spark.createDataFrame(seen, "experiment_id string, first_variant string")
    declared = [("e1", ["a", "b", "a"]), ("e2", ["a", "b", "c"]), ("one variant", ["a", "a"]), ("unseen", ["a", "b"])]
    experiments = spark.createDataFrame(declared, "id string, variants array<string>")
    got = {r.experiment_id: r for r in sample_ratio_check(first, experiments).collect()}
    assert got.keys() == {"e1", "e2"}
    for name, k, users, chi, p, share in [
        ("e1", 2, 40, 10.0, math.erfc(math.sqrt(5.0)), 0.75),
        ("e2", 3, 12, 6.0, math.exp(-3.0), 0.5),
    ]:
        r = got[name]
        assert (r.k, r.users) == (k, users)
        assert (r.chi_square, r.p_value, r.max_share) == pytest.approx((chi, p, share), rel=1e-9)


def test_small_groups_are_estimated_within_five_percent(spark):
    # Made-up exposures: 5,000 variants with 15 users each, every user twice.
    rows = spark.range(150_000).selectExpr(
        "cast(id % 5000 as string) AS experiment_id", "'a' AS variant_id", "cast(id % 75000 as string) AS user_id"
    )
    off = approx.approx_distinct_users_per_variant(rows).where("abs(users_estimate - 15) > 0.75")
    assert off.count() == 0


def test_payload_keys_skip_arrays_and_count_repeated_keys_once(spark):
    # Made-up payloads: arrays, scalars and broken texts are no objects.
    texts = ['{"a": null, "b": 1}', '{"a": 2, "a": null}', '[1]', '[]', '["a", 2]', '3', "{'a': 1}", "{", None]
    events = spark.createDataFrame([("x", t) for t in texts], "event_type string, event_properties string")
    got = {(r.json_key, r.events, r.null_values) for r in payload_key_inventory(events).collect()}
    assert got == {("a", 2, 1), ("b", 1, 0)}


def test_payload_keys_of_odd_texts(spark):
    # Made-up payloads, some deliberately malformed.
    deep = 100_000
    broken = ["", "null", '{"a": NaN}', '{"a": 01}', '{"a": 1,}', '{"a": 1}}', '{"a": 1} x', '{"a": ' * deep + "1" + "}" * deep, '\ufeff{"a": 1}']
    texts = ["{}", ' {"\\u0061": {"b": null}}\n', '{"a": [{}], "": null}', *broken, None]
    events = spark.createDataFrame([(None, t) for t in texts], "event_type string, event_properties string")
    assert sorted(tuple(r)[1:] for r in payload_key_inventory(events.union(events)).collect()) == [("", 2, 2), ("a", 4, 0)]


def test_one_decoder_reads_a_batch_of_payloads(monkeypatch):
    made, decoder = [], json.JSONDecoder
    monkeypatch.setattr(json, "JSONDecoder", lambda **options: made.append(options) or decoder(**options))
    keys = strict_object_keys.func(pd.Series(['{"a": 1}', None, "[]"] * 100))
    assert len(keys) == 300 and keys.notna().sum() == 100 and len(made) == 1
