"""A ledger of publishing runs: a table that only grows and that later sessions can open again."""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from exposurekit.sinks.materialize import replace_table

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("run", T.IntegerType()),
        T.StructField("target", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("seconds", T.DoubleType()),
        T.StructField("error", T.StringType()),
    ]
)


def open_ledger(spark: SparkSession, name: str, folder: str) -> DataFrame:
    """The ledger ``name``, whose records lie in ``folder``.

    A catalog that forgets its tables with the session loses the name only: opening the ledger again finds all records.
    """
    if not spark.catalog.tableExists(name):
        spark.createDataFrame([], LEDGER_SCHEMA).write.mode("append").parquet(folder)
        spark.catalog.createTable(name, path=folder, source="parquet", schema=LEDGER_SCHEMA)
    spark.catalog.refreshTable(name)
    return spark.table(name)


def publish_recorded(
    spark: SparkSession, ledger: str, folder: str, target: str, build: Callable[[], DataFrame], database: str | None = None
) -> int:
    """Replaces the table ``target`` (in ``database``) with ``build()`` and adds the outcome to the ledger; returns the rows written.

    A crash, of ``build`` too, is recorded and then raised as it came; the target stays as it was. Runs are numbered in the order in
    which they start, by one publisher at a time.
    """
    run = (open_ledger(spark, ledger, folder).agg(F.max("run")).first()[0] or 0) + 1
    start = time.perf_counter()

    def record(status: str, rows: int | None, error: str | None) -> None:
        row = (run, target, status, rows, time.perf_counter() - start, error)
        spark.createDataFrame([row], LEDGER_SCHEMA).coalesce(1).write.insertInto(ledger)

    try:
        rows = replace_table(build(), f"{database}.{target}" if database else target)
    except Exception as error:
        record("CRASH", None, str(error))
        raise
    record("OK", rows, None)
    return rows
