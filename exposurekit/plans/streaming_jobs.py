"""Streaming exposure jobs over the event log read as a stream of Parquet files.

Each job streams the ``event_log`` dataset of a source folder, matches
events against the registry read once as a static table, and keeps its
progress in a checkpoint under the shared folder.  The jobs run with the
available-now trigger: everything present is processed, then the query
stops; a second start on the same checkpoint finds nothing new, which is
how a stopped job resumes without losing or repeating rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from exposurekit.plans.exposure_jobs import PARAMS
from exposurekit.plans.tables import event_log, experiment_registry
from exposurekit.plans.workspace import job_folder
from exposurekit.sources.tables import dataset_path
from exposurekit.streaming import exposures as st

# Files per micro-batch: bounds each batch's input whatever the backlog.
FILES_PER_TRIGGER = 64


def _event_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    schema = event_log(spark, source_dir).schema
    return st.read_event_stream(spark, dataset_path(source_dir, "event_log"), schema, FILES_PER_TRIGGER)


def exposures_streaming(spark: SparkSession, source_dir: str, restarts: int = 1, folder: str | None = None) -> DataFrame:
    """Stream exposures into an append-only Parquet folder, restart, and read the folder back.

    The query is started ``1 + restarts`` times on one checkpoint; each
    start processes only what earlier starts did not commit, and so does a
    later call on the same ``folder``.
    """
    folder = folder or job_folder(spark, "exposure_stream")
    registry = experiment_registry(spark, source_dir)
    for _ in range(1 + restarts):
        query = st.start_exposure_stream(
            _event_stream(spark, source_dir), registry, f"{folder}/out", f"{folder}/checkpoint", PARAMS
        )
        query.awaitTermination()
    return spark.read.parquet(f"{folder}/out")


def streaming_daily_exposures(spark: SparkSession, source_dir: str, restarts: int = 1, folder: str | None = None) -> DataFrame:
    """Daily exposure counts kept by a watermarked streaming aggregation, restarted once, read back."""
    folder = folder or job_folder(spark, "daily_stream")
    registry = experiment_registry(spark, source_dir)
    for _ in range(1 + restarts):
        exposures = st.exposure_stream(_event_stream(spark, source_dir), registry, PARAMS)
        query = st.start_daily_counts(exposures, f"{folder}/out", f"{folder}/checkpoint")
        query.awaitTermination()
    return st.read_daily_counts(spark, f"{folder}/out", st.daily_exposure_counts(exposures).schema)
