"""The experiment registry: change-feed merges, point-in-time snapshots, version history and checks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from exposurekit.functions.dates import DateLike, literal_like
from exposurekit.functions.text import strip_ws

REGISTRY_COLUMNS = ("id", "name", "status", "date_created", "updated_at", "owner", "variants")

# Statuses the exposure query and its users recognise, exactly as written.
KNOWN_STATUSES = ("running", "stopped", "draft", "archived")


def latest_changes(changes: DataFrame) -> DataFrame:
    """One change per ``experiment_key``: the one with the greatest ``change_id``.

    Rows repeating a ``change_id`` are copies of one change, so taking the
    maximum over an ordered struct both removes them and picks the winner in
    a single aggregation that combines map-side.
    """
    latest = changes.groupBy("experiment_key").agg(
        F.max(F.struct("change_id", "op", "name", "status", "date_created", "changed_at")).alias("c")
    )
    return latest.select("experiment_key", "c.*")


def apply_changes(registry: DataFrame, changes: DataFrame) -> DataFrame:
    """The registry after its change feed: latest change per id wins.

    A winning delete removes the id.  A winning upsert sets name, status and
    date_created (NULLs included) and ``updated_at = changed_at``; owner and
    variants stay from the registry, NULL for new ids.  Ids without changes
    are unchanged.  Applying the same feed again gives the same rows.
    """
    latest = latest_changes(changes).select(
        F.col("experiment_key").alias("_c_key"),
        F.col("op").alias("_c_op"),
        F.col("name").alias("_c_name"),
        F.col("status").alias("_c_status"),
        F.col("date_created").alias("_c_date_created"),
        F.col("changed_at").alias("_c_changed_at"),
    )
    reg = registry.select(*REGISTRY_COLUMNS)
    merged = reg.join(latest, F.col("id") == F.col("_c_key"), "full_outer")
    changed = F.col("_c_key").isNotNull()
    return merged.where(~changed | (F.col("_c_op") == F.lit("upsert"))).select(
        F.coalesce(F.col("id"), F.col("_c_key")).alias("id"),
        F.when(changed, F.col("_c_name")).otherwise(F.col("name")).alias("name"),
        F.when(changed, F.col("_c_status")).otherwise(F.col("status")).alias("status"),
        F.when(changed, F.col("_c_date_created")).otherwise(F.col("date_created")).alias("date_created"),
        F.when(changed, F.col("_c_changed_at")).otherwise(F.col("updated_at")).alias("updated_at"),
        "owner",
        "variants",
    )


def snapshot_as_of(registry: DataFrame, changes: DataFrame, at: DateLike | dt.datetime = "2025-04-05 00:00:00") -> DataFrame:
    """The registry as it stood at ``at``: only changes with ``changed_at <= at`` are replayed."""
    return apply_changes(registry, changes.where(F.col("changed_at") <= literal_like(changes, "changed_at", at)))


def registry_history(registry: DataFrame, changes: DataFrame) -> DataFrame:
    """Every version of every experiment with its validity interval.

    Each registry row is version 1 of its id, valid from ``updated_at``.
    Changes apply per id in ``change_id`` order: an upsert opens a version
    and closes the open one at its ``changed_at``; a delete only closes.  A
    version therefore ends at the next change of its id, whatever its kind,
    and deletes open nothing.  The window is per id, whose change count the
    feed bounds.
    """
    base = registry.select(
        "id",
        F.lit(-1).cast("bigint").alias("seq"),
        F.lit("upsert").alias("op"),
        "name",
        "status",
        "date_created",
        F.col("updated_at").alias("at"),
    )
    feed = changes.dropDuplicates(["change_id"]).select(
        F.col("experiment_key").alias("id"),
        F.col("change_id").alias("seq"),
        "op",
        "name",
        "status",
        "date_created",
        F.col("changed_at").alias("at"),
    )
    steps = base.unionByName(feed)
    by_id = Window.partitionBy("id").orderBy("seq")
    with_next = steps.withColumn("_next_at", F.lead("at").over(by_id))
    versions = with_next.where(F.col("op") == F.lit("upsert"))
    numbered = versions.withColumn("version", F.row_number().over(Window.partitionBy("id").orderBy("seq")))
    return numbered.select(
        "id",
        F.col("version").cast("int").alias("version"),
        "name",
        "status",
        "date_created",
        F.col("at").alias("valid_from"),
        F.col("_next_at").alias("valid_to"),
        F.col("_next_at").isNull().alias("is_current"),
    )


def name_conflicts(registry: DataFrame, active_status: str = "running") -> DataFrame:
    """Names held by two or more registry rows, with their ids and how many are running."""
    grouped = (
        registry.where(F.col("name").isNotNull())
        .groupBy("name")
        .agg(
            F.count(F.lit(1)).alias("ids"),
            F.sort_array(F.collect_list("id")).alias("id_list"),
            F.count_if(F.col("status") == F.lit(active_status)).alias("running"),
        )
    )
    return grouped.where(F.col("ids") >= 2)


def validate_registry(registry: DataFrame, as_of: DateLike = "2025-03-31") -> DataFrame:
    """Registry rows with problems that change what the exposure query keeps or how it joins.

    Checks, in order: name_null, name_untrimmed, name_shared, status_null,
    status_unknown, date_null, date_future.  ``name_shared`` needs the count
    of rows per name, a window partitioned by name.
    """
    shared = F.count(F.lit(1)).over(Window.partitionBy("name"))
    rows = registry.withColumn("_same_name", F.when(F.col("name").isNotNull(), shared))
    as_of_date = F.lit(str(as_of)[:10]).cast("date")
    checks = [
        ("name_null", F.col("name").isNull()),
        ("name_untrimmed", F.col("name") != strip_ws("name")),
        ("name_shared", F.col("_same_name") > 1),
        ("status_null", F.col("status").isNull()),
        ("status_unknown", ~F.col("status").isin(*KNOWN_STATUSES)),
        ("date_null", F.col("date_created").isNull()),
        ("date_future", F.col("date_created") > as_of_date),
    ]
    flags = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks])
    problems = F.filter(flags, lambda x: x.isNotNull())
    return rows.select("id", problems.alias("problems")).where(F.size("problems") > 0)
