"""The datasets the jobs read, by name, from a source folder of Parquet datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from exposurekit.sources.tables import read_dataset


def event_log(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_dataset(spark, source_dir, "event_log")


def experiment_registry(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_dataset(spark, source_dir, "experiment_registry")


def registry_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_dataset(spark, source_dir, "registry_changes")


def job_logs(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_dataset(spark, source_dir, "job_logs")


def timing_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_dataset(spark, source_dir, "timing_report")


def variant_assignments(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_dataset(spark, source_dir, "variant_assignments")


def experiment_allocations(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_dataset(spark, source_dir, "experiment_allocations")
