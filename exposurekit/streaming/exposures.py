"""Exposures from the event log read as a stream.

The event stream is joined to the registry as a static table, which is read
once and broadcast after a size check, so each micro-batch is a map-only
step.  Progress lives in the checkpoint folder: a stopped query restarted on
the same checkpoint resumes from its last committed batch, and the file sink
commits each batch once, so no row is lost or repeated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from exposurekit.operators.exposures import DEFAULTS, ExposureParams, experiment_exposures

DAY_BATCH_COLUMN = "batch_id"


def read_event_stream(
    spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the Parquet files of the dataset at ``path``, oldest file first.

    ``path`` is a folder that files land in, or a single Parquet file; a
    single file is streamed from its folder with a filter on its name.
    """
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if is_directory(spark, path):
        return reader.parquet(path)
    folder, _, name = path.rstrip("/").rpartition("/")
    return reader.option("pathGlobFilter", name).parquet(folder or "/")


def is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def zone_free_event_time(col: str) -> Column:
    """A zone-less timestamp as the instant with the same wall-clock reading in UTC.

    Watermarks and windows need zoned timestamps.  Taking the wall clock as
    UTC keeps day windows on the column's own calendar days whatever the
    session's time zone.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", epoch, F.col(col)))


def exposure_stream(events: DataFrame, registry: DataFrame, params: ExposureParams = DEFAULTS) -> DataFrame:
    """Exposures of a streaming event DataFrame, matched exactly as the batch query matches them."""
    return experiment_exposures(events, registry, params)


def start_exposure_stream(
    events: DataFrame,
    registry: DataFrame,
    output: str,
    checkpoint: str,
    params: ExposureParams = DEFAULTS,
    available_now: bool = True,
) -> StreamingQuery:
    """Append exposures to the Parquet folder ``output``; returns the running query.

    ``available_now`` processes everything present and stops, which suits a
    scheduled job; otherwise the query keeps running.
    """
    writer = (
        exposure_stream(events, registry, params)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(output)


def daily_exposure_counts(exposures: DataFrame, allowed_lateness: str = "14 days") -> DataFrame:
    """Running exposure counts per experiment and calendar day, tolerating late rows.

    A row whose exposure time trails the largest time seen by at most
    ``allowed_lateness`` still updates its day; days older than that are
    final and their state is dropped, which bounds the state kept.
    """
    timed = exposures.withColumn("_event_time", zone_free_event_time("exposure_time"))
    counted = (
        timed.withWatermark("_event_time", allowed_lateness)
        .groupBy("experiment_id", F.window("_event_time", "1 day").alias("w"))
        .agg(F.count(F.lit(1)).alias("exposures"))
    )
    # Windows start at whole days since the epoch, which name the day directly.
    day = F.date_from_unix_date((F.unix_seconds(F.col("w.start")) / F.lit(86400)).cast("int"))
    return counted.select("experiment_id", day.alias("day"), "exposures")


def start_daily_counts(
    exposures: DataFrame, output: str, checkpoint: str, allowed_lateness: str = "14 days", available_now: bool = True
) -> StreamingQuery:
    """Keep ``output`` holding the latest count of every (experiment, day).

    Each micro-batch writes the counts it changed to its own partition;
    replaying a batch after a restart rewrites the same partition.  Read the
    current counts with ``read_daily_counts``.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn(DAY_BATCH_COLUMN, F.lit(batch_id).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(DAY_BATCH_COLUMN)
            .parquet(output)
        )

    writer = (
        daily_exposure_counts(exposures, allowed_lateness)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write_batch)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_daily_counts(spark: SparkSession, output: str, counts: T.StructType | None = None) -> DataFrame:
    """The latest count written for every (experiment, day); ``counts`` types a table that may have no rows yet."""
    reader = spark.read
    if counts is not None:
        reader = reader.schema(T.StructType([*counts.fields, T.StructField(DAY_BATCH_COLUMN, T.LongType())]))
    stored = reader.parquet(output)
    latest = stored.groupBy("experiment_id", "day").agg(
        F.max_by("exposures", DAY_BATCH_COLUMN).alias("exposures")
    )
    return latest.select("experiment_id", F.col("day").cast("date").alias("day"), "exposures")
