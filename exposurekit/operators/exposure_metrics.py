"""Aggregates over the exposure table: volume, reach, first exposures and checks.

Each function takes exposure rows (as built by ``exposure_pairs``) and
returns a lazy aggregate.  Counts and minima are combined map-side before
any shuffle, so an experiment holding a large share of exposures adds a few
partial rows per task, not its raw rows.  Distinct counts are planned by
Spark on (group, value) pairs first, which spreads a hot group's values over
many tasks before the final count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from exposurekit.functions.dates import calendar_day


def has_session(col: str = "session_id") -> Column:
    """True for a real session: neither NULL nor -1, which means no session."""
    return F.col(col).isNotNull() & (F.col(col) != F.lit(-1))


def distinct_sessions(col: str = "session_id") -> Column:
    return F.count_distinct(F.when(has_session(col), F.col(col)))


def exposure_counts_by_variant(exposures: DataFrame) -> DataFrame:
    """Exposures, distinct users and distinct sessions per experiment and variant."""
    return exposures.groupBy("experiment_id", "variant_id").agg(
        F.count(F.lit(1)).alias("exposures"),
        F.count_distinct("user_id").alias("users"),
        distinct_sessions().alias("sessions"),
    )


def daily_exposures(exposures: DataFrame) -> DataFrame:
    """Exposures and distinct users per experiment and calendar day of the exposure."""
    return exposures.groupBy("experiment_id", calendar_day("exposure_time").alias("day")).agg(
        F.count(F.lit(1)).alias("exposures"),
        F.count_distinct("user_id").alias("users"),
    )


def experiment_exposure_summary(exposures: DataFrame) -> DataFrame:
    """One line per exposed experiment: volume, reach, variants and time span."""
    return exposures.groupBy("experiment_id").agg(
        F.first("experiment_name", ignorenulls=True).alias("experiment_name"),
        F.first("status", ignorenulls=True).alias("status"),
        F.count(F.lit(1)).alias("exposures"),
        F.count_distinct("user_id").alias("users"),
        distinct_sessions().alias("sessions"),
        F.count_distinct("variant_id").alias("variants"),
        F.min("exposure_time").alias("first_exposure"),
        F.max("exposure_time").alias("last_exposure"),
    )


def first_exposure_per_user(exposures: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """Each signed-in user's first exposure to each experiment.

    The earliest row wins; ties on time go to the smallest variant (NULL
    after any text), then the smallest session (NULL last).  Columns named in
    ``carried`` come from the same row (on a further tie NULL, then the smallest).  The choice is a
    ``min`` over an ordered struct, an ordinary aggregate that Spark combines
    map-side, so no group is ever gathered whole.
    """
    order_key = F.struct(
        F.col("exposure_time").alias("t"),
        F.col("variant_id").isNull().alias("v_null"),
        F.col("variant_id").alias("v"),
        F.col("session_id").isNull().alias("s_null"),
        F.col("session_id").alias("s"),
        *carried,
    )
    first = (
        exposures.where(F.col("user_id").isNotNull())
        .groupBy("experiment_id", "user_id")
        .agg(
            F.min(order_key).alias("_first"),
            F.count(F.lit(1)).alias("exposures"),
            F.count_distinct("variant_id").alias("variants"),
        )
    )
    return first.select(
        "experiment_id",
        "user_id",
        F.col("_first.t").alias("first_exposure_time"),
        F.col("_first.v").alias("first_variant"),
        F.col("_first.s").alias("first_session_id"),
        "exposures",
        "variants",
        *[F.col(f"_first.{c}") for c in carried],
    )


def multi_variant_users(exposures: DataFrame) -> DataFrame:
    """Users who saw two or more distinct variants of one experiment.

    Rows are first reduced to one per (experiment, user, variant) with its
    count, so the list built per user holds distinct variants only.
    """
    per_variant = (
        exposures.where(F.col("user_id").isNotNull() & F.col("variant_id").isNotNull())
        .groupBy("experiment_id", "user_id", "variant_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    grouped = per_variant.groupBy("experiment_id", "user_id").agg(
        F.sort_array(F.collect_list("variant_id")).alias("variants"),
        F.sum("n").alias("exposures"),
    )
    return grouped.where(F.size("variants") >= 2).select(
        "experiment_id", "user_id", "variants", F.col("exposures").cast("bigint").alias("exposures")
    )


def top_experiments_by_exposures(exposures: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` experiments with the most exposures, ranked 1..k, ties by id.

    Counting reduces the input to one row per experiment; ranking that small
    result is a top-k sort, which Spark runs as a per-task heap followed by a
    merge of ``k`` rows from each task.
    """
    counts = exposures.groupBy("experiment_id").agg(
        F.first("experiment_name", ignorenulls=True).alias("experiment_name"),
        F.count(F.lit(1)).alias("exposures"),
    )
    top = counts.orderBy(F.col("exposures").desc(), F.col("experiment_id").asc()).limit(k)
    # ``top`` holds at most k rows, so numbering them in one window is cheap.
    w = Window.orderBy(F.col("exposures").desc(), F.col("experiment_id").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"), "experiment_id", "experiment_name", "exposures"
    )


def exposures_by_platform(pairs: DataFrame) -> DataFrame:
    """Exposures per experiment, variant and exact platform text (needs ``platform``)."""
    return pairs.groupBy("experiment_id", "variant_id", "platform").agg(F.count(F.lit(1)).alias("exposures"))


def exposures_before_creation(pairs: DataFrame) -> DataFrame:
    """Per experiment, exposures dated before the registered creation day (needs ``date_created``)."""
    early = pairs.where(calendar_day("exposure_time") < F.col("date_created"))
    return early.groupBy("experiment_id").agg(
        F.first("date_created").alias("date_created"),
        F.count(F.lit(1)).alias("early_exposures"),
        F.min("exposure_time").alias("earliest"),
    )


def late_arriving_exposures(pairs: DataFrame, lateness_hours: float = 24.0) -> DataFrame:
    """Per experiment, exposures ingested late or before their event time (needs ``ingested_at``)."""
    lag = F.timestamp_diff("MICROSECOND", F.col("exposure_time"), F.col("ingested_at"))
    lag_seconds = lag.cast("double") / F.lit(1_000_000.0)
    return (
        pairs.withColumn("_lag", lag_seconds)
        .groupBy("experiment_id")
        .agg(
            F.count(F.lit(1)).alias("exposures"),
            F.count_if(F.col("_lag") > F.lit(lateness_hours * 3600.0)).alias("late"),
            F.count_if(F.col("_lag") < F.lit(0.0)).alias("early"),
            F.max("_lag").alias("max_lag_seconds"),
        )
    )


def undeclared_variants(pairs: DataFrame) -> DataFrame:
    """Exposures whose variant is NULL or absent from the experiment's declared list (needs ``variants``)."""
    declared = F.coalesce(F.array_contains(F.col("variants"), F.col("variant_id")), F.lit(False))
    counted = pairs.where(F.col("variant_id").isNull() | ~declared)
    return counted.groupBy("experiment_id", "variant_id").agg(F.count(F.lit(1)).alias("exposures"))


def user_exposure_history(first_exposures: DataFrame) -> DataFrame:
    """Per user, experiments in the order first seen, with the variant first seen in each.

    The list is the user's whole history, one element per experiment, which
    the registry's size bounds; it is sorted by time, then experiment id.
    """
    item = F.struct(
        F.col("first_exposure_time").alias("t"),
        F.col("experiment_id").alias("experiment_id"),
        F.col("first_variant").alias("first_variant"),
    )
    grouped = first_exposures.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("experiments"), F.sort_array(F.collect_list(item)).alias("_items")
    )
    history = F.transform(
        "_items",
        lambda x: F.struct(
            x["experiment_id"].alias("experiment_id"),
            x["first_variant"].alias("first_variant"),
            x["t"].alias("first_exposure_time"),
        ),
    )
    return grouped.select("user_id", "experiments", history.alias("history"))


def variant_purchase_conversion(first_exposures: DataFrame, events: DataFrame, purchase_type: str = "purchase") -> DataFrame:
    """Per experiment and first variant: exposed users, those who later purchased, and the rate.

    Each user's purchases are reduced to their latest time before joining:
    a user converted after a first exposure exactly when the latest purchase
    is at or after it.  The purchase side thus holds one row per buyer, and
    the join is a plain equi-join on ``user_id`` with no per-user fan-out.
    """
    last_purchase = (
        events.where((F.col("event_type") == F.lit(purchase_type)) & F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.max("event_time").alias("_last_purchase"))
    )
    users = first_exposures.where(F.col("first_variant").isNotNull()).select(
        "experiment_id", "user_id", "first_variant", "first_exposure_time"
    )
    joined = users.join(last_purchase, "user_id", "left")
    converted = F.coalesce(F.col("_last_purchase") >= F.col("first_exposure_time"), F.lit(False))
    agg = joined.groupBy("experiment_id", F.col("first_variant").alias("variant_id")).agg(
        F.count(F.lit(1)).alias("users"), F.count_if(converted).alias("converted")
    )
    return agg.withColumn("rate", F.col("converted").cast("double") / F.col("users").cast("double"))


def sample_ratio_check(first_exposures: DataFrame, experiments: DataFrame) -> DataFrame:
    """Chi-square test of an even user split across each experiment's declared variants.

    Users are those whose first variant is declared by the registry row with
    ``id = experiment_id`` (its list with repeats removed).  Experiments with
    fewer than two declared variants, or no such user, are left out.  Counts
    per declared variant are aggregated in Spark; only the per-experiment
    p-value, one number per row, is computed in a vectorised Python function.
    """
    from exposurekit.operators.stats import chi_square_survival

    declared = experiments.select(
        F.col("id").alias("experiment_id"), F.array_distinct("variants").alias("_declared")
    ).where(F.size("_declared") >= 2)
    users = first_exposures.select("experiment_id", F.col("first_variant").alias("variant"))
    per_variant = (
        users.join(declared, "experiment_id", "inner")
        .where(F.array_contains("_declared", F.col("variant")))
        .groupBy("experiment_id", "variant")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    observed = per_variant.groupBy("experiment_id").agg(
        F.map_from_entries(F.collect_list(F.struct("variant", "n"))).alias("_observed"),
        F.sum("n").alias("users"),
    )
    with_declared = observed.join(declared, "experiment_id", "inner")
    k = F.size("_declared")
    expected = F.col("users").cast("double") / k.cast("double")
    counts = F.transform("_declared", lambda v: F.coalesce(F.col("_observed")[v], F.lit(0)).cast("double"))
    chi = F.aggregate(
        counts, F.lit(0.0), lambda acc, o: acc + (o - expected) * (o - expected) / expected
    )
    max_share = F.array_max(counts) / F.col("users").cast("double")
    stats = with_declared.select(
        "experiment_id",
        k.cast("int").alias("k"),
        F.col("users").cast("bigint").alias("users"),
        chi.alias("chi_square"),
        max_share.alias("max_share"),
    )
    return stats.select(
        "experiment_id",
        "k",
        "users",
        "chi_square",
        chi_square_survival(F.col("chi_square"), (F.col("k") - 1)).alias("p_value"),
        "max_share",
    )


FUNNEL_STEPS = ("checkout:start", "purchase")


def variant_funnel(first_exposures: DataFrame, events: DataFrame, steps: tuple[str, ...] = FUNNEL_STEPS) -> DataFrame:
    """Per experiment and first variant: exposed users and how many reached each step afterwards.

    A user reached a step when the log holds an event of exactly that type
    at or after the user's first exposure.  Events are reduced to one row
    per user holding the latest time of each step, so the join to the
    exposed users is a plain equi-join on ``user_id`` with one row on the
    event side per user, however active the user is.
    """
    latest = (
        events.where(F.col("event_type").isin(*steps) & F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(*[F.max(F.when(F.col("event_type") == F.lit(s), F.col("event_time"))).alias(f"_last_{i}") for i, s in enumerate(steps)])
    )
    users = first_exposures.where(F.col("first_variant").isNotNull()).select(
        "experiment_id", "user_id", "first_variant", "first_exposure_time"
    )
    joined = users.join(latest, "user_id", "left")
    reached = [
        F.count_if(F.coalesce(F.col(f"_last_{i}") >= F.col("first_exposure_time"), F.lit(False))).alias(f"step_{i + 1}")
        for i in range(len(steps))
    ]
    agg = joined.groupBy("experiment_id", F.col("first_variant").alias("variant_id")).agg(
        F.count(F.lit(1)).alias("users"), *reached
    )
    rates = [
        (F.col(f"step_{i + 1}").cast("double") / F.col("users").cast("double")).alias(f"step_{i + 1}_rate")
        for i in range(len(steps))
    ]
    return agg.select("experiment_id", "variant_id", "users", *[f"step_{i + 1}" for i in range(len(steps))], *rates)


def ordered_variant_funnel(
    first_exposures: DataFrame, events: DataFrame, steps: tuple[str, ...] = FUNNEL_STEPS
) -> DataFrame:
    """Per experiment and first variant: exposed users and how many completed each step in order.

    A user completed steps 1..j when the log holds events of those types at
    times t1 <= t2 <= ... <= tj with t1 at or after the first exposure.  The
    check runs backwards, one row per user at a time: the chain for step j
    starts from the user's latest step-j event, and each earlier step takes
    its latest event at or before the step after it.  The prefix is complete
    exactly when the chain's first time is at or after the first exposure
    (the latest choices leave the most room for the steps before them).
    Each link joins events to one row per user by user and hour, so a very
    active user's events are spread over tasks by hour; of the hours before
    the bound's, only their latest times are needed, combined map-side.
    """
    timed = events.where(
        F.col("event_type").isin(*steps) & F.col("user_id").isNotNull() & F.col("event_time").isNotNull()
    )

    def times(i: int) -> DataFrame:
        step = timed.where(F.col("event_type") == F.lit(steps[i]))
        return step.select("user_id", F.date_trunc("hour", "event_time").alias("hour"), F.col("event_time").alias("t"))

    def latest_until(step: DataFrame, bound: DataFrame) -> DataFrame:
        last = bound.withColumn("last_hour", F.date_trunc("hour", "bound"))
        same = step.join(last.withColumnRenamed("last_hour", "hour"), ["user_id", "hour"]).where("t <= bound")
        hours = step.groupBy("user_id", "hour").agg(F.max("t").alias("t"))
        before = hours.join(last, "user_id").where("hour < last_hour")
        return same.select("user_id", "hour", "t").union(before.select("user_id", "hour", "t"))

    starts = []
    for j in range(len(steps)):
        bound = times(j).groupBy("user_id").agg(F.max("t").alias("bound"))
        for i in range(j - 1, -1, -1):
            bound = latest_until(times(i), bound).groupBy("user_id").agg(F.max("t").alias("bound"))
        starts.append(bound.select("user_id", F.lit(j).alias("_step"), "bound"))
    chained = starts[0]
    for more in starts[1:]:
        chained = chained.unionByName(more)
    per_user = chained.groupBy("user_id").agg(
        *[F.max(F.when(F.col("_step") == j, F.col("bound"))).alias(f"_start_{j}") for j in range(len(steps))]
    )
    users = first_exposures.where(F.col("first_variant").isNotNull()).select(
        "experiment_id", "user_id", "first_variant", "first_exposure_time"
    )
    joined = users.join(per_user, "user_id", "left")
    reached = [
        F.count_if(F.coalesce(F.col(f"_start_{j}") >= F.col("first_exposure_time"), F.lit(False))).alias(f"step_{j + 1}")
        for j in range(len(steps))
    ]
    agg = joined.groupBy("experiment_id", F.col("first_variant").alias("variant_id")).agg(
        F.count(F.lit(1)).alias("users"), *reached
    )
    rates = [
        (F.col(f"step_{j + 1}").cast("double") / F.col("users").cast("double")).alias(f"step_{j + 1}_rate")
        for j in range(len(steps))
    ]
    return agg.select("experiment_id", "variant_id", "users", *[f"step_{j + 1}" for j in range(len(steps))], *rates)
