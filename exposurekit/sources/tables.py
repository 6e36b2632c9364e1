"""Reading inputs: Parquet datasets by path, catalog tables by name, SQL text."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession


def dataset_path(source_dir: str, name: str) -> str:
    """Where the dataset ``name`` lives under ``source_dir``."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_dataset(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read the Parquet dataset ``name`` stored under ``source_dir``.

    Datasets live at ``<source_dir>/<name>.parquet`` (a file or a folder of
    part files).  The read is lazy, so filters and column pruning of the
    query that uses it reach the scan.
    """
    return spark.read.parquet(dataset_path(source_dir, name))


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a catalog table by its (optionally qualified) name.

    An unknown name raises Spark's ``TABLE_OR_VIEW_NOT_FOUND`` error, which
    names the table.
    """
    return spark.table(name)


def sql_query(spark: SparkSession, text: str, args: Mapping[str, Any] | None = None) -> DataFrame:
    """Evaluate SQL text lazily to a DataFrame that any sink accepts.

    ``args`` binds named parameters (``:name`` markers); table names are bound
    with ``IDENTIFIER(:name)`` so no value is spliced into the text.
    """
    return spark.sql(text, args=dict(args) if args else None)


def create_scratch_database(spark: SparkSession, location: str, prefix: str = "exposurekit") -> str:
    """Create a uniquely named database stored under ``location``.

    A fresh name per run keeps managed-table folders from colliding with
    folders left by earlier sessions.
    """
    name = f"{prefix}_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{location.rstrip('/')}/{name}.db'")
    return name


def register_table(df: DataFrame, name: str, table_format: str = "parquet") -> DataFrame:
    """Save ``df`` as a new catalog table ``name`` and return it read back by name."""
    df.write.format(table_format).saveAsTable(name)
    return df.sparkSession.table(name)
