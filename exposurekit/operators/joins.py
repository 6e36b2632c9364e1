"""Joining a large fact table to a dimension whose size is checked, not assumed.

A dimension small enough to copy to every executor is broadcast, so the fact
side is never shuffled.  Above the bound the join falls back to a shuffle
join on the key, with the fact side salted so that a key holding a large
share of the facts is spread over many tasks instead of landing on one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Estimated bytes of a dimension up to which a broadcast is used.  Estimates
# come from compressed files, so the copy in memory may be several times larger.
DEFAULT_BROADCAST_MAX_BYTES = 64 << 20


def fits_broadcast(df: DataFrame, max_bytes: int = DEFAULT_BROADCAST_MAX_BYTES) -> bool:
    """True when Spark's size estimate for ``df`` is at most ``max_bytes``.

    The estimate comes from the optimized plan, so no job runs.  Where Spark
    knows no size it assumes a very large one, and the answer is no.
    """
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= max_bytes


def default_salt_buckets(df: DataFrame) -> int:
    """A third of the session's shuffle partitions.

    A key's facts are split over this many buckets, so even a key that holds a
    third of all facts fills buckets no larger than an average partition.  Each
    dimension row is copied this often.
    """
    return max(2, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) // 3)


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    fact_key: str,
    dim_key: str,
    *,
    strategy: str = "auto",
    broadcast_max_bytes: int = DEFAULT_BROADCAST_MAX_BYTES,
    salt_buckets: int | None = None,
    salt_columns: list[str] | None = None,
) -> DataFrame:
    """Inner equi-join of ``facts.fact_key`` to ``dimension.dim_key``.

    ``strategy`` is ``"broadcast"``, ``"shuffle"`` or ``"auto"`` (broadcast
    when ``fits_broadcast`` says so).  NULL keys never match an inner
    equi-join, so on the shuffle path they are dropped before the exchange;
    kept, they would all hash to one shuffle partition.

    The shuffle path salts each fact row with a hash of ``salt_columns``
    (default: all fact columns), over ``default_salt_buckets`` unless
    ``salt_buckets`` is given.  The salt is a pure function of the row, so
    a recomputed task after an executor loss sends every row to the same
    place again.  Both inputs keep their own column names; the two key
    columns must differ in name.
    """
    dimension = dimension.where(F.col(dim_key).isNotNull())
    if strategy not in ("auto", "broadcast", "shuffle"):
        raise ValueError(f"unknown join strategy {strategy!r}")
    if strategy == "broadcast" or (strategy == "auto" and fits_broadcast(dimension, broadcast_max_bytes)):
        # A broadcast lookup skips NULL keys by itself; filtering them first
        # would only compute a derived key twice.
        return facts.join(F.broadcast(dimension), facts[fact_key] == dimension[dim_key], "inner")
    facts = facts.where(F.col(fact_key).isNotNull())
    salt_on = salt_columns or facts.columns
    salt_buckets = salt_buckets or default_salt_buckets(facts)
    salted = facts.withColumn("_salt", salt_of(salt_on, salt_buckets))
    spread = dimension.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1))))
    cond = (salted[fact_key] == spread[dim_key]) & (salted["_salt"] == spread["_salt"])
    return salted.join(spread, cond, "inner").drop(salted["_salt"]).drop(spread["_salt"])


def salt_of(columns: list[str], buckets: int) -> Column:
    """A deterministic bucket in ``[0, buckets)`` from a hash of ``columns``."""
    return F.pmod(F.xxhash64(*[F.col(c) for c in columns]), F.lit(buckets)).cast("int")


def flag_matches(
    facts: DataFrame,
    fact_key: Column,
    keys: DataFrame,
    key_col: str,
    flag: str,
    *,
    broadcast_max_bytes: int = DEFAULT_BROADCAST_MAX_BYTES,
    salt_buckets: int | None = None,
) -> DataFrame:
    """``facts`` plus a boolean column ``flag``: does ``fact_key`` equal some ``keys.key_col``?

    The key set is reduced to distinct non-NULL values, so no fact row is
    multiplied.  A small set is broadcast; a large one is joined by a salted
    left join that spreads hot fact keys like ``join_dimension`` does.
    """
    key_set = keys.select(F.col(key_col).cast("string").alias("_flag_key")).where(F.col("_flag_key").isNotNull())
    key_set = key_set.distinct().withColumn("_flag_hit", F.lit(True))
    keyed = facts.withColumn("_flag_fact_key", fact_key)
    if fits_broadcast(key_set, broadcast_max_bytes):
        joined = keyed.join(F.broadcast(key_set), keyed["_flag_fact_key"] == key_set["_flag_key"], "left")
    else:
        salt_buckets = salt_buckets or default_salt_buckets(facts)
        salted = keyed.withColumn("_salt", salt_of(facts.columns, salt_buckets))
        spread = key_set.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1))))
        cond = (salted["_flag_fact_key"] == spread["_flag_key"]) & (salted["_salt"] == spread["_salt"])
        joined = salted.join(spread, cond, "left").drop(salted["_salt"]).drop(spread["_salt"])
    return joined.withColumn(flag, F.coalesce(F.col("_flag_hit"), F.lit(False))).drop(
        "_flag_key", "_flag_hit", "_flag_fact_key"
    )
