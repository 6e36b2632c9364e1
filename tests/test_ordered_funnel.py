"""The ordered funnel against a brute-force search over small built rows."""

from __future__ import annotations

import datetime as dt
import itertools
import random

from exposurekit.operators.exposure_metrics import ordered_variant_funnel

STEPS = ("a", "b", "c")


def completes(exposed_at, times_by_step, j):
    """Whether some t1 <= ... <= tj exists with t1 >= exposed_at, by trying every combination."""
    lists = [times_by_step.get(s, []) for s in STEPS[:j]]
    for combo in itertools.product(*lists):
        chain = (exposed_at, *combo)
        if all(x <= y for x, y in itertools.pairwise(chain)):
            return True
    return False


def test_matches_brute_force_with_ties_and_odd_rows(spark):
    rng = random.Random(7)

    def at(minutes):
        return dt.datetime(2025, 2, 1) + dt.timedelta(minutes=minutes)

    events = []
    for user in range(1, 41):
        for _ in range(rng.randint(0, 6)):
            events.append((user, rng.choice([*STEPS, "other"]), at(rng.randint(0, 12))))
    # A very active user, steps in reverse order only: never completes two steps in order.
    events += [(99, "c", at(1))] * 50 + [(99, "b", at(2))] * 50 + [(99, "a", at(3))] * 50
    # Ties count as in order; rows without user or time are ignored.
    events += [(100, "a", at(5)), (100, "b", at(5)), (100, "c", at(5)), (None, "a", at(5)), (100, "c", None)]
    firsts = [(1 + u % 2, u, f"v{u % 3}", at(rng.randint(0, 8))) for u in [*range(1, 41), 99, 100]]
    firsts.append((1, 101, None, at(0)))  # no variant: left out, as in the unordered funnel
    ev = spark.createDataFrame(events, "user_id bigint, event_type string, event_time timestamp_ntz").repartition(4)
    fe = spark.createDataFrame(
        firsts, "experiment_id string, user_id bigint, first_variant string, first_exposure_time timestamp_ntz"
    )
    got = {
        (r.experiment_id, r.variant_id): (r.users, r.step_1, r.step_2, r.step_3)
        for r in ordered_variant_funnel(fe, ev, STEPS).collect()
    }
    by_user = {}
    for user, kind, t in events:
        if user is not None and t is not None and kind in STEPS:
            by_user.setdefault(user, {}).setdefault(kind, []).append(t)
    want = {}
    for exp, user, variant, exposed in firsts:
        if variant is None:
            continue
        row = want.setdefault((str(exp), variant), [0, 0, 0, 0])
        row[0] += 1
        for j in range(1, 4):
            row[j] += completes(exposed, by_user.get(user, {}), j)
    assert got == {k: tuple(v) for k, v in want.items()}
    assert all(s1 >= s2 >= s3 for _, s1, s2, s3 in got.values())
