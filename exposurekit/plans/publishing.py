"""Publishing jobs: the exposure result written to each kind of destination and read back.

Every job computes the exposures over a source folder holding ``event_log``
and ``experiment_registry``, writes them with one of the sinks in
``exposurekit.sinks``, and returns the destination read back, so what a job
returns is what a reader of the destination would see.  Destinations live in
a fresh folder (and catalog database) under the shared checkpoint directory
named by the session; see ``exposurekit.plans.workspace``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from exposurekit.operators.exposures import EXPOSURE_COLUMNS, ExposureParams, experiment_exposures, exposure_pairs
from exposurekit.plans.exposure_jobs import PARAMS
from exposurekit.plans.run_records import finished
from exposurekit.plans.tables import event_log, experiment_registry
from exposurekit.plans.workspace import job_database, job_folder
from exposurekit.sinks import incremental
from exposurekit.sinks.materialize import (
    RunRecord,
    Sink,
    cache_result,
    catalog_table,
    count_written,
    materialize_many,
    overwrite_parquet,
    parquet_directory,
    replace_table,
    timed_run,
    write_partitioned_by_day,
)
from exposurekit.sources.tables import register_table, scan_table, sql_query

# The table format the replace-with-format job asks for when none is given:
# an open transactional table format, available when its package is on the
# session's classpath.
DEFAULT_TABLE_FORMAT = "delta"

# The exposure query as parameterized SQL text.  Table names and every
# constant are bound as named parameters, never spliced into the text.
EXPOSURE_SQL = """
SELECT r.id AS experiment_id,
       r.name AS experiment_name,
       r.status,
       e.session_id,
       e.user_id,
       get_json_object(e.event_properties, '$.variant_id') AS variant_id,
       e.event_time AS exposure_time
FROM IDENTIFIER(:event_table) AS e
JOIN IDENTIFIER(:registry_table) AS r
  ON get_json_object(e.event_properties, '$.experiment_id') = r.name
WHERE e.event_type = :exposure_type
  AND e.event_time >= :since
  AND (r.status = :active_status OR r.date_created >= date_sub(:as_of, :lookback_days))
"""


def exposures(spark: SparkSession, source_dir: str, params: ExposureParams = PARAMS) -> DataFrame:
    """The exposure query over the source folder, computed afresh each call."""
    return experiment_exposures(event_log(spark, source_dir), experiment_registry(spark, source_dir), params)


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """What a reader of the Parquet destination ``path`` sees."""
    return spark.read.parquet(path)


def exposures_to_parquet_directory(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Compute the exposures once, keep them, and replace a Parquet directory with them.

    The write is timed like any run and its record (name, status, seconds,
    error) is saved in the shared folder, also when it crashes.
    """
    target = target or f"{job_folder(spark, 'parquet_directory')}/exposures"
    df = exposures(spark, source_dir)

    def job() -> int:
        with cache_result(df) as kept:
            return overwrite_parquet(kept, target)

    finished(spark, timed_run("exposures_to_parquet_directory", job))
    return read_parquet(spark, target)


def exposures_replace_table(spark: SparkSession, source_dir: str, table: str | None = None) -> DataFrame:
    """Create or replace a catalog table in the session's default format holding the exposures."""
    table = table or f"{job_database(spark, 'replace_table')}.exposures"
    df = exposures(spark, source_dir)
    finished(spark, timed_run("exposures_replace_table", lambda: replace_table(df, table)))
    return scan_table(spark, table)


def exposures_replace_table_with_format(
    spark: SparkSession, source_dir: str, table_format: str = DEFAULT_TABLE_FORMAT, table: str | None = None
) -> DataFrame:
    """Replace a catalog table stored in ``table_format``.

    A format with no data source in the session fails the job with
    ``TableFormatUnavailable`` naming it; the target is left as it was and
    no other format is written in its place.
    """
    table = table or f"{job_database(spark, 'replace_table_format')}.exposures"
    df = exposures(spark, source_dir)
    finished(spark, timed_run("exposures_replace_table_with_format", lambda: replace_table(df, table, table_format))
    )
    return scan_table(spark, table)


def exposures_replace_table_orc(spark: SparkSession, source_dir: str) -> DataFrame:
    """The replace-with-format job with ORC named explicitly, a format every Spark session has."""
    return exposures_replace_table_with_format(spark, source_dir, "orc")


def exposures_written_count(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """The number of rows one write of the exposures saved, counted during that write."""
    target = target or f"{job_folder(spark, 'written_count')}/exposures"
    rows = count_written(exposures(spark, source_dir), lambda d: d.write.parquet(target))
    return spark.createDataFrame([(rows,)], T.StructType([T.StructField("rows", T.LongType())]))


def _sinks(spark: SparkSession, table_format: str) -> dict[str, Sink]:
    """Named sinks, all written by many tasks."""
    folder, db = job_folder(spark, "sinks"), job_database(spark, "sinks")
    return {
        "catalog_table": catalog_table(f"{db}.exposures"),
        "format_table": catalog_table(f"{db}.exposures_fmt", table_format),
        "parquet_directory": parquet_directory(f"{folder}/dir"),
    }


def exposures_publish_many(
    spark: SparkSession, source_dir: str, table_format: str = "orc", cache: bool = True
) -> DataFrame:
    """Publish the exposures to a directory and two tables, in name order.

    Returns the manifest: one row per destination with status, rows,
    seconds and error.  A destination that fails (for example a table
    format missing from the session) is recorded and the rest still run.
    """
    df = exposures(spark, source_dir)
    return materialize_many(df, _sinks(spark, table_format), cache=cache)


def materialization_speed_comparison(spark: SparkSession, source_dir: str, repeats: int = 3) -> DataFrame:
    """Wall time of each publishing path under equal conditions.

    Every path recomputes the exposures from the source (no shared cache),
    runs once to warm up and then ``repeats`` times; the table reports the
    rows written and the minimum, median and maximum seconds per path.
    """
    runs: list[RunRecord] = []
    for attempt in range(repeats + 1):
        df = exposures(spark, source_dir)
        manifest = materialize_many(df, _sinks(spark, "orc"), cache=False).collect()
        if attempt > 0:
            runs.extend(RunRecord(r.name, r.status, r.seconds, r.rows, r.error) for r in manifest)
    schema = T.StructType(
        [
            T.StructField("path", T.StringType()),
            T.StructField("status", T.StringType()),
            T.StructField("rows", T.LongType()),
            T.StructField("seconds", T.DoubleType()),
        ]
    )
    timed = spark.createDataFrame([(r.name, r.status, r.rows, float(r.seconds)) for r in runs], schema)
    return timed.groupBy("path").agg(
        F.max("rows").alias("rows"),
        F.count_if(F.col("status") == F.lit("OK")).alias("ok_runs"),
        F.min("seconds").alias("min_seconds"),
        F.median("seconds").alias("median_seconds"),
        F.max("seconds").alias("max_seconds"),
    )


def exposures_partitioned_by_day(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Write the exposures into one partition per exposure day and read the folder back."""
    target = target or f"{job_folder(spark, 'by_day')}/exposures"
    df = exposures(spark, source_dir)
    write_partitioned_by_day(df, target)
    schema = df.withColumn("exposure_date", F.to_date("exposure_time")).schema
    return spark.read.schema(schema).parquet(target)


def exposures_incremental_append(
    spark: SparkSession, source_dir: str, runs: int = 3, folder: str | None = None
) -> DataFrame:
    """Append the exposures of newly ingested events over ``runs`` runs that together cover the log.

    ``folder`` holds the table and the marks of completed runs: calling the job on the same folder
    again reads only events ingested since.  Run bounds split the new ingestion span evenly.
    """
    folder = folder or job_folder(spark, "incremental")
    target, marks = f"{folder}/target", f"{folder}/marks"
    events, registry = event_log(spark, source_dir), experiment_registry(spark, source_dir)
    mark = incremental.last_mark(spark, marks)
    lo, hi = events.agg(F.min("ingested_at"), F.max("ingested_at")).first()
    lo = lo if mark is None else mark

    def build(batch: DataFrame) -> DataFrame:
        return experiment_exposures(batch, registry, PARAMS)

    if hi is not None and (mark is None or hi > mark):
        step = (hi - lo) / runs
        for bound in [lo + step * (i + 1) for i in range(runs - 1)] + [hi]:
            incremental.append_since_mark(events, build, target, marks, bound)
    elif mark is None:
        return build(events)
    return incremental.read_appended(spark, target).select(*EXPOSURE_COLUMNS)


def exposures_upsert_by_event(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Merge the exposures into a table keyed by (event_id, experiment_id), the latest ingested copy winning."""
    target = target or f"{job_folder(spark, 'upsert')}/target"
    events = event_log(spark, source_dir)
    pairs = exposure_pairs(
        events, experiment_registry(spark, source_dir), PARAMS, event_columns=["event_id", "ingested_at"]
    ).withColumn("exposure_date", F.to_date("exposure_time"))
    incremental.merge_by_day(pairs, target, ["event_id", "experiment_id"], "exposure_date", "ingested_at")
    return spark.read.schema(pairs.schema).parquet(target).select("event_id", *EXPOSURE_COLUMNS)


def scan_registry_by_name(spark: SparkSession, source_dir: str) -> DataFrame:
    """Register the registry as a catalog table under ``database.table`` and read it back by that name."""
    name = f"{job_database(spark, 'registry')}.experiment_registry"
    register_table(experiment_registry(spark, source_dir), name)
    return scan_table(spark, name)


def sql_text_exposures(
    spark: SparkSession, source_dir: str, params: ExposureParams = PARAMS, views: Mapping[str, str] | None = None
) -> DataFrame:
    """The exposure query evaluated from parameterized SQL text over tables reachable by name.

    The inputs are exposed as temporary views (named by ``views``), and the
    table names and constants are bound as parameters.  Nothing runs until
    a sink or an action asks for rows.
    """
    views = dict(views or {"event_table": "event_log", "registry_table": "experiment_registry"})
    event_log(spark, source_dir).createOrReplaceTempView(views["event_table"])
    experiment_registry(spark, source_dir).createOrReplaceTempView(views["registry_table"])
    as_of = params.as_of
    if as_of is None:
        as_of = spark.range(1).select(F.current_date()).first()[0]
    args = {
        **views,
        "exposure_type": params.exposure_type,
        "since": str(params.since),
        "active_status": params.active_status,
        "as_of": dt.date.fromisoformat(str(as_of)[:10]),
        "lookback_days": int(params.lookback_days),
    }
    return sql_query(spark, EXPOSURE_SQL, args)
