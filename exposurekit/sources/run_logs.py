"""Reading a folder of job result files into (log_path, content, modified_at) rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_run_logs(spark: SparkSession, directory: str, pattern: str = "*.txt") -> DataFrame:
    """One row per result file under ``directory`` (searched recursively).

    Each file is read whole, in parallel, with its full path and modification
    time taken from the file source's metadata column.  The parser in
    ``exposurekit.plans.runs`` works on these rows, not on files.
    """
    raw = (
        spark.read.option("wholetext", True)
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", pattern)
        .text(directory)
    )
    return raw.select(
        F.col("_metadata.file_path").alias("log_path"),
        F.col("value").alias("content"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("modified_at"),
    )
