"""Reading the corpus tables and keeping intermediate results where every executor can read them."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from exposurekit.plans.workspace import job_folder
from exposurekit.sources.tables import read_dataset


def documents(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_dataset(spark, source_dir, "documents")


def kept(df: DataFrame, job: str) -> DataFrame:
    """``df`` written as Parquet under the shared folder and read back.

    Later steps start from the files, so losing an executor never repeats the
    work before them.
    """
    spark = df.sparkSession
    path = job_folder(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def id_type(df: DataFrame, column: str) -> str:
    """The SQL type of an id column, for the schema of a Python stage."""
    return df.schema[column].dataType.simpleString()


def record_batch(schema: pa.Schema, columns: list) -> pa.RecordBatch:
    """Columns (numpy arrays, lists or Arrow arrays) as one batch of the given schema."""
    arrays = [
        (c if isinstance(c, pa.Array) else pa.array(c)).cast(field.type)
        for c, field in zip(columns, schema)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)
