"""Tables kept up to date run after run: resumable appends and keyed upserts.

Neither needs a transactional table format.  An append replaces the partition
of its own run, an upsert the days that it touches, so a run that is stopped
and started again gives the same table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from exposurekit.sinks.files import exists
from exposurekit.sinks.materialize import count_written

RUN_COLUMN = "resumed_from"
FIRST_RUN = "start"


def last_mark(spark: SparkSession, marks_path: str) -> dt.datetime | None:
    """The ingestion mark saved by the last completed run, or None before the first run."""
    if not exists(spark, marks_path):
        return None
    return spark.read.parquet(marks_path).agg(F.max("mark")).first()[0]


def save_mark(spark: SparkSession, marks_path: str, mark: dt.datetime) -> None:
    """Record ``mark`` as completed; the append is committed whole or not at all."""
    schema = T.StructType([T.StructField("mark", T.TimestampNTZType())])
    spark.createDataFrame([(mark,)], schema).write.mode("append").parquet(marks_path)


def append_since_mark(
    events: DataFrame,
    build: Callable[[DataFrame], DataFrame],
    target: str,
    marks_path: str,
    upper_bound: dt.datetime,
    time_col: str = "ingested_at",
) -> int:
    """Append ``build(new_events)`` to ``target`` for events ingested after the last mark, up to ``upper_bound``.

    The new rows land in a partition named after the mark the run started
    from; the new mark is saved only after that write commits.  A run that
    stops before saving its mark is simply run again: it starts from the
    same mark and replaces its own partition, even by no rows, so no event
    is lost or counted twice.  Returns the rows appended.
    """
    spark = events.sparkSession
    mark = last_mark(spark, marks_path)
    window = F.col(time_col) <= _zone_less(upper_bound)
    if mark is not None:
        window = window & (F.col(time_col) > _zone_less(mark))
    new_rows = build(events.where(window))
    token = FIRST_RUN if mark is None else mark.strftime("%Y%m%dT%H%M%S%f")
    rows = count_written(
        new_rows,
        lambda d: d.write.mode("overwrite").parquet(f"{target}/{RUN_COLUMN}={token}"),
    )
    save_mark(spark, marks_path, upper_bound)
    return rows


def _zone_less(moment: dt.datetime) -> Column:
    """``moment`` as a zone-less timestamp literal, read exactly as written whatever the time zones."""
    return F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")


def read_appended(spark: SparkSession, target: str) -> DataFrame:
    """The appended table's rows, without the run partition column."""
    return spark.read.parquet(target).drop(RUN_COLUMN)


def merge_by_day(batch: DataFrame, target: str, keys: list[str], day_col: str, order_col: str) -> int:
    """Merge ``batch`` into the table at ``target``: one row per key, the one with the largest ``order_col``.

    The table is partitioned by ``day_col``, which all copies of a key must
    share, so only the days in the batch are read and written again.  Merging
    a batch again changes nothing.  Returns the rows of the rewritten days.
    """
    spark = batch.sparkSession
    merged = batch
    if exists(spark, target):
        days = batch.select(day_col).distinct()
        stored = spark.read.schema(batch.schema).parquet(target).join(days, day_col, "left_semi")
        merged = batch.unionByName(stored)
    values = [c for c in batch.columns if c not in (*keys, day_col, order_col)]
    latest = merged.groupBy(*keys, day_col).agg(F.max(F.struct(order_col, *values)).alias("_v"))
    rows = latest.select(*keys, day_col, "_v.*").select(batch.columns)
    return count_written(
        rows.hint("rebalance", day_col),
        lambda d: d.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(day_col)
        .parquet(target),
    )
