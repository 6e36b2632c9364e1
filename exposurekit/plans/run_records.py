"""A lasting record of every publishing run: name, status, rows, seconds, error and when it ended."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exposurekit.plans.workspace import shared_root
from exposurekit.sinks.materialize import MANIFEST_SCHEMA, RunRecord


def _folder(spark: SparkSession) -> str:
    return f"{shared_root(spark)}/exposurekit/run_records"


def save_records(spark: SparkSession, records: Iterable[RunRecord]) -> None:
    """Append the outcomes, crashes included, to the records in the shared folder."""
    rows = [(r.name, r.status, r.rows, float(r.seconds), r.error) for r in records]
    saved = spark.createDataFrame(rows, MANIFEST_SCHEMA).withColumn("ended_at", F.current_timestamp())
    saved.coalesce(1).write.mode("append").parquet(_folder(spark))


def run_records(spark: SparkSession) -> DataFrame:
    """All outcomes saved so far."""
    return spark.read.parquet(_folder(spark))


def finished(spark: SparkSession, record: RunRecord) -> RunRecord:
    """Save the outcome of a run; one that crashed is raised again afterwards."""
    save_records(spark, [record])
    if record.status != "OK":
        raise RuntimeError(f"{record.name} failed after {record.seconds:.1f}s\n\n{record.error}")
    return record
