"""Changing published tables in place: taking rows out and merging small files.

Both work on plain file tables of the session catalog and assume that nobody else writes to the table meanwhile.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from exposurekit.sinks.files import folders, exists, move, remove_own, swap_into_place
from exposurekit.sinks.materialize import count_written, replace_table

#: Lists of values up to this length are copied to every executor.
MAX_BROADCAST_VALUES = 1_000_000
TARGET_FILE_BYTES = 128 << 20
#: Folders that begin with an underscore are no part of a table.
WORK_PREFIX = "_compacting-"


def table_detail(spark: SparkSession, table: str, name: str) -> str:
    """One entry of the catalog's description of a table, such as Provider or Location."""
    rows = spark.sql("DESCRIBE TABLE EXTENDED IDENTIFIER(:t)", args={"t": table})
    return rows.where(F.col("col_name") == name).first()["data_type"]


def erase_rows(spark: SparkSession, table: str, column: str, values: Iterable) -> int:
    """Takes all rows whose ``column`` has one of ``values`` out of a table; returns how many there were.

    Rows with a null stay. Only the one column is read to see whether there is anything to erase; if there isn't, the table is left
    alone. Otherwise the kept rows are written beside the table and swapped in, so a failed run leaves
    the table as it was. Format and partitions stay the same.
    """
    values = sorted(set(values) - {None})
    if not values:
        return 0
    rows = spark.table(table)
    listed = spark.createDataFrame([(v,) for v in values], f"`{column}` {rows.schema[column].dataType.simpleString()}")
    if len(values) <= MAX_BROADCAST_VALUES:
        listed = F.broadcast(listed)
    erased = rows.select(column).join(listed, column, "left_semi").count()
    if erased:
        partitions = [c.name for c in spark.catalog.listColumns(table) if c.isPartition]
        kept = rows.join(listed, column, "left_anti").select(rows.columns)
        replace_table(kept, table, table_detail(spark, table, "Provider"), partitions)
    return erased


def partition_files(spark: SparkSession, table: str, partition: str, target_bytes: int) -> list:
    """For each value of ``partition`` its rows, files, bytes and how many files are below half the target."""
    spark.catalog.refreshTable(table)
    files = spark.table(table).groupBy(partition, "_metadata.file_path", "_metadata.file_size").agg(F.count("*").alias("rows"))
    small = F.count_if(F.col("file_size") < target_bytes / 2)
    return files.groupBy(partition).agg(
        F.sum("rows").alias("rows"), F.count("*").alias("files"), F.sum("file_size").alias("bytes"), small.alias("small")
    ).collect()


def _restore(spark: SparkSession, location: str) -> None:
    """Moves back partitions that a run had put aside when it was killed."""
    for work in folders(spark, location):
        if work.startswith(WORK_PREFIX):
            for name in folders(spark, f"{location}/{work}/previous"):
                if not exists(spark, f"{location}/{name}"):
                    move(spark, f"{location}/{work}/previous/{name}", f"{location}/{name}")


def compact_table(spark: SparkSession, table: str, partition: str, target_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Merges the small files of a table that is partitioned by one column.

    Afterwards a partition of up to ``target_bytes`` has one file, and a larger one at most one file below half of
    that. Partitions in this state are left alone. The others are written anew, all in one job, into a folder that readers
    don't see, counted, and swapped in one by one. If a run is killed during a swap, the next one puts the
    old partition back. Returns the partition, rows, files_before and files_after.
    """
    location = table_detail(spark, table, "Location")
    _restore(spark, location)
    now = partition_files(spark, table, partition, target_bytes)
    before = {r[partition]: r["files"] for r in now}
    kind = spark.table(table).schema[partition].dataType.simpleString()
    while True:
        loose = [r for r in now if (r["files"] > 1 if r["bytes"] <= target_bytes else r["small"] > 1)]
        if not loose:
            break
        parts = [(r[partition], max(1, round(r["bytes"] / target_bytes))) for r in loose]
        n_files, n_rows = sum(n for _, n in parts), sum(r["rows"] for r in loose)
        _rewrite(spark, table, location, partition, spark.createDataFrame(parts, f"_value {kind}, _parts int"), n_files, n_rows)
        files, now = sum(r["files"] for r in now), partition_files(spark, table, partition, target_bytes)
        # Merged files compress better, so a partition may fit fewer files than planned; each round leaves fewer.
        if sum(r["files"] for r in now) >= files:
            break
    report = [(r[partition], r["rows"], before[r[partition]], r["files"]) for r in now]
    return spark.createDataFrame(report, f"`{partition}` {kind}, rows long, files_before long, files_after long")


def _rewrite(spark: SparkSession, table: str, location: str, partition: str, parts: DataFrame, n_files: int, n_rows: int) -> None:
    """Writes the listed partitions anew, each in about ``_parts`` files, and swaps them in."""
    rows = spark.table(table)
    # A row's part follows from its place in the old files, so repeated tasks agree on it.
    place: Column = F.xxhash64("_metadata.file_path", "_metadata.row_index")
    spread = rows.select("*", place.alias("_place")).join(F.broadcast(parts), F.col(partition).eqNullSafe(F.col("_value")))
    spread = spread.withColumn("_part", F.pmod("_place", "_parts")).repartition(n_files, partition, "_part").select(rows.columns)
    work = f"{location}/{WORK_PREFIX}{uuid.uuid4().hex[:12]}"
    try:
        written = count_written(spread, lambda d: d.write.partitionBy(partition).parquet(f"{work}/new"))
        if written != n_rows:
            raise RuntimeError(f"{table} changed while it was compacted: {n_rows} rows before, {written} written")
        for name in folders(spark, f"{work}/new"):
            if not name.startswith("_"):
                swap_into_place(spark, f"{work}/new/{name}", f"{location}/{name}", f"{work}/previous/{name}")
    except BaseException:
        remove_own(spark, f"{work}/new")
        raise
    remove_own(spark, work)
    spark.catalog.refreshTable(table)
