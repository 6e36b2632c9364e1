"""Where jobs put what they write: a folder under the cluster's shared checkpoint directory."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

from exposurekit.sources.tables import create_scratch_database


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a local master with no such setting, a fresh folder is created and
    set as the checkpoint directory, as tests do; on a cluster the setting
    is required, since a machine-local folder is not visible to executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    sc.setCheckpointDir(folder)
    return (sc.getCheckpointDir() or folder).rstrip("/")


def job_folder(spark: SparkSession, job: str) -> str:
    """A folder path, unique to this call, for one job's outputs and state."""
    return f"{shared_root(spark)}/exposurekit/{job}-{uuid.uuid4().hex[:12]}"


def job_database(spark: SparkSession, job: str) -> str:
    """A fresh catalog database whose tables live under the job's shared folder."""
    return create_scratch_database(spark, job_folder(spark, job), prefix=job)
