"""Publishing: read-back equality, reruns, replaced schemas, empty results, failures and counts."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from exposurekit.operators.exposures import ExposureParams, experiment_exposures
from exposurekit.plans.tables import event_log, experiment_registry
from exposurekit.sinks.materialize import (
    ResultTooLarge,
    TableFormatUnavailable,
    cache_result,
    count_written,
    download_to_file,
    export_single_parquet,
    fetch_arrow,
    materialize_many,
    overwrite_parquet,
    parquet_directory,
    replace_table,
    single_file,
    write_partitioned_by_day,
)
from exposurekit.sources.tables import create_scratch_database
from tests.multiset import rows_of

PARAMS = ExposureParams(as_of="2025-03-31")
EMPTY = ExposureParams(since="2030-01-01", as_of="2025-03-31")


@pytest.fixture(scope="module")
def exposures(spark, data_dir):
    source = os.path.join(data_dir, "sf0.001")
    return experiment_exposures(event_log(spark, source), experiment_registry(spark, source), PARAMS)


@pytest.fixture(scope="module")
def empty(spark, data_dir):
    source = os.path.join(data_dir, "sf0.001")
    return experiment_exposures(event_log(spark, source), experiment_registry(spark, source), EMPTY)


def failing(df):
    """``df`` with a column that raises when any row is computed."""
    return df.withColumn("status", F.when(F.lit(True), F.raise_error(F.lit("boom"))).otherwise(F.col("status")))


@pytest.fixture
def database(spark, scratch):
    return create_scratch_database(spark, scratch)


def other_rows(spark):
    return spark.createDataFrame([(1, "x")], "a int, b string")


def test_parquet_directory_replaces_rows_and_schema_and_reruns(spark, exposures, scratch):
    target = f"{scratch}/out"
    other_rows(spark).write.parquet(target)
    expected = rows_of(exposures.collect())
    for _ in range(2):
        assert overwrite_parquet(exposures, target) == sum(expected.values())
        back = spark.read.parquet(target)
        assert back.schema == exposures.schema
        assert rows_of(back.collect()) == expected


def test_parquet_directory_keeps_old_contents_when_the_query_fails(spark, exposures, scratch):
    target = f"{scratch}/out"
    overwrite_parquet(exposures, target)
    with pytest.raises(Exception, match="boom"):
        overwrite_parquet(failing(exposures), target)
    assert spark.read.parquet(target).count() == exposures.count()
    assert [n for n in sorted(os.listdir(scratch)) if not n.endswith(".crc")] == ["out"]


def test_empty_result_leaves_a_readable_directory(spark, empty, scratch):
    assert overwrite_parquet(empty, f"{scratch}/out") == 0
    back = spark.read.parquet(f"{scratch}/out")
    assert back.count() == 0 and back.schema == empty.schema


def test_cached_result_is_released(exposures):
    with cache_result(exposures) as kept:
        kept.count()
        assert kept.storageLevel.useMemory or kept.storageLevel.useDisk
    assert not exposures.storageLevel.useMemory and not exposures.storageLevel.useDisk


def test_replace_table_replaces_schema_and_survives_failure(spark, exposures, database):
    name = f"{database}.t"
    other_rows(spark).write.saveAsTable(name)
    assert replace_table(exposures, name) == exposures.count()
    assert spark.table(name).schema == exposures.schema
    assert rows_of(spark.table(name).collect()) == rows_of(exposures.collect())
    with pytest.raises(Exception, match="boom"):
        replace_table(failing(exposures), name)
    assert spark.table(name).count() == exposures.count()


def test_replace_table_can_read_the_table_it_replaces(spark, exposures, database):
    name = f"{database}.t"
    replace_table(exposures, name)
    doubled = spark.table(name).unionByName(spark.table(name))
    assert replace_table(doubled, name) == 2 * exposures.count()
    assert spark.table(name).count() == 2 * exposures.count()


def test_replace_table_with_empty_result(spark, empty, database):
    name = f"{database}.t"
    assert replace_table(empty, name) == 0
    assert spark.table(name).count() == 0 and len(spark.table(name).columns) == 7


def test_replace_table_in_named_format(spark, exposures, database):
    name = f"{database}.t"
    replace_table(exposures, name, "orc")
    provider = [r for r in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect() if r.col_name == "Provider"]
    assert provider[0].data_type.lower() == "orc"
    assert rows_of(spark.table(name).collect()) == rows_of(exposures.collect())


def test_missing_table_format_fails_clearly_and_leaves_the_target(spark, exposures, database):
    name = f"{database}.t"
    other_rows(spark).write.saveAsTable(name)
    with pytest.raises(TableFormatUnavailable, match="no_such_format"):
        replace_table(exposures, name, "no_such_format")
    assert spark.table(name).columns == ["a", "b"]
    assert [t.name for t in spark.catalog.listTables(database) if not t.isTemporary] == ["t"]


def test_single_file_is_exactly_one_file_and_survives_failure(spark, exposures, empty, scratch):
    file = f"{scratch}/one.parquet"
    assert export_single_parquet(exposures, file) == exposures.count()
    assert os.path.isfile(file)
    assert pq.read_metadata(file).num_rows == exposures.count()
    assert rows_of(spark.read.parquet(file).collect()) == rows_of(exposures.collect())
    with pytest.raises(Exception, match="boom"):
        export_single_parquet(failing(exposures), file)
    assert pq.read_metadata(file).num_rows == exposures.count()
    # Hadoop's local file system keeps a checksum file beside each file; it holds no rows.
    assert [n for n in sorted(os.listdir(scratch)) if not n.endswith(".crc")] == ["one.parquet"]
    assert export_single_parquet(empty, file) == 0
    assert spark.read.parquet(file).schema == empty.schema


def test_arrow_fetch_keeps_zone_less_time_and_honours_the_limit(exposures, scratch):
    table = fetch_arrow(exposures)
    assert table.num_rows == exposures.count()
    assert str(table.schema.field("exposure_time").type) == "timestamp[us]"
    assert fetch_arrow(exposures, table.num_rows).num_rows == table.num_rows
    with pytest.raises(ResultTooLarge):
        fetch_arrow(exposures, table.num_rows - 1)
    local = f"{scratch}/local.parquet"
    with pytest.raises(ResultTooLarge):
        download_to_file(exposures, local, table.num_rows - 1)
    assert not os.path.exists(local)
    assert download_to_file(exposures, local) == table.num_rows


def test_count_comes_from_the_write_cached_or_not(spark, exposures, empty, scratch):
    n = exposures.count()
    assert count_written(exposures, lambda d: d.write.parquet(f"{scratch}/a")) == n
    with cache_result(exposures) as kept:
        assert count_written(kept, lambda d: d.write.parquet(f"{scratch}/b")) == n
    assert count_written(empty, lambda d: d.write.parquet(f"{scratch}/c")) == 0
    with pytest.raises(Exception, match="boom"):
        count_written(failing(exposures), lambda d: d.write.parquet(f"{scratch}/d"))


def test_publish_many_carries_on_after_a_failure(spark, exposures, scratch, database):
    sinks = {
        "b_broken": lambda df: replace_table(df, f"{database}.broken", "no_such_format"),
        "a_dir": parquet_directory(f"{scratch}/dir"),
        "c_file": single_file(f"{scratch}/one.parquet"),
    }
    manifest = materialize_many(exposures, sinks).collect()
    n = exposures.count()
    assert [(r.name, r.status, r.rows) for r in manifest] == [("a_dir", "OK", n), ("b_broken", "CRASH", None), ("c_file", "OK", n)]
    assert manifest[1].error and "no_such_format" in manifest[1].error
    assert all(r.seconds >= 0 for r in manifest) and manifest[0].error is None
    assert spark.read.parquet(f"{scratch}/dir").count() == n
    assert spark.read.parquet(f"{scratch}/one.parquet").count() == n


def test_partitioned_by_day_replaces_only_written_days(spark, exposures, scratch):
    target = f"{scratch}/by_day"
    one_day = exposures.where(F.to_date("exposure_time") == F.lit("2025-01-05").cast("date"))
    rest = exposures.where(F.to_date("exposure_time") != F.lit("2025-01-05").cast("date"))
    write_partitioned_by_day(exposures, target)
    write_partitioned_by_day(one_day, target)
    assert spark.read.parquet(target).count() == exposures.count()
    write_partitioned_by_day(rest.limit(0).unionByName(one_day.limit(1)), target)
    back = spark.read.parquet(target)
    assert back.count() == rest.count() + 1
    days = {r.exposure_date for r in back.select("exposure_date").distinct().collect()}
    assert len(days) == exposures.select(F.to_date("exposure_time")).distinct().count()


def test_job_folders_are_fresh_per_call(spark):
    from exposurekit.plans.workspace import job_folder

    a, b = job_folder(spark, "x"), job_folder(spark, "x")
    assert a != b and a.startswith(spark.sparkContext.getCheckpointDir().rstrip("/"))
