"""Published exposure tables that are refreshed, erased from, compacted, recorded and shared."""

from __future__ import annotations

import glob
import hashlib
import hmac
import os
import shutil

import pytest
from pyspark.sql import functions as F

from exposurekit.plans import result_sql_checks as more_sql
from exposurekit.plans import sql_checks as sql
from exposurekit.plans import table_jobs as jobs
from exposurekit.plans.publishing import exposures
from exposurekit.sinks.ledger import open_ledger, publish_recorded
from exposurekit.sinks.materialize import replace_table
from exposurekit.sinks.upkeep import compact_table, erase_rows
from exposurekit.sources.tables import create_scratch_database
from tests.multiset import assert_same, rows_of


@pytest.fixture
def database(spark, scratch):
    return create_scratch_database(spark, scratch)


@pytest.fixture
def source(data_dir):
    return os.path.join(data_dir, "sf0.001")


def rows(spark, table):
    spark.catalog.refreshTable(table)
    return rows_of(spark.table(table).collect())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_refreshed_table_equals_one_made_from_scratch(spark, data_dir, folder):
    source = os.path.join(data_dir, folder)
    assert_same(jobs.exposure_table_refresh(spark, source), source, sql.EXPOSURES_ON_MERGED_REGISTRY_SQL)
    assert_same(jobs.erase_users_from_exposures(spark, source), source, more_sql.ERASE_USERS_FROM_EXPOSURES_SQL)


def test_refresh_does_not_depend_on_how_runs_are_split_or_repeated(spark, source, database, scratch):
    def refresh(name, *bounds):
        for bound in bounds:
            jobs.refresh_exposure_table(spark, source, f"{database}.{name}", bound, "2025-04-10", f"{scratch}/{name}")
        return rows(spark, f"{database}.{name}")

    once = refresh("once", "2025-03-20")
    assert once == refresh("often", "2025-01-15", "2025-02-02 12:30:00", "2025-02-02 12:30:00", "2025-03-20", "2025-03-20")
    with pytest.raises(RuntimeError, match="refresh"):
        jobs.refresh_exposure_table(spark, source, f"{database}.once", "2025-04-20", "no day", f"{scratch}/once")
    assert rows(spark, f"{database}.once") == once
    assert refresh("once", "2025-04-20") == refresh("late", "2025-04-20") != once


def test_erasing_keeps_other_rows_format_and_partitions(spark, database):
    table = f"{database}.people"
    people = [(u, None if u is None else u % 3, f"d{i % 2}") for i, u in enumerate([1, 1, 2, 3, None, None, 4])]
    replace_table(spark.createDataFrame(people, "user_id long, n long, day string"), table, "orc", ["day"])
    assert erase_rows(spark, table, "user_id", []) == erase_rows(spark, table, "user_id", [77, 77]) == 0
    assert erase_rows(spark, table, "user_id", [1, 1, 3, 99]) == 3
    assert rows(spark, table) == rows_of(p for p in people if p[0] not in (1, 3))
    assert [c.name for c in spark.catalog.listColumns(table) if c.isPartition] == ["day"]
    assert any("orc" in r["data_type"].lower() for r in spark.sql(f"describe extended {table}").where("col_name = 'Provider'").collect())
    assert erase_rows(spark, table, "user_id", [1, 1, 3, 99]) == 0


def files(spark, table):
    return {r["f"] for r in spark.table(table).select(F.col("_metadata.file_path").alias("f")).distinct().collect()}


@pytest.mark.parametrize("target_bytes", [128 << 20, 6000])
def test_compaction_keeps_rows_and_rests_when_done(spark, source, database, target_bytes):
    table = f"{database}.exposures"
    dated = exposures(spark, source).withColumn("exposure_date", F.date_trunc("month", "exposure_time").cast("date"))
    for i in range(4):
        part = dated.where(F.pmod(F.hash("session_id"), F.lit(4)) == i).repartition(3)
        part.write.mode("append").partitionBy("exposure_date").saveAsTable(table)
    before, old = rows(spark, table), files(spark, table)
    report = compact_table(spark, table, "exposure_date", target_bytes).collect()
    assert rows(spark, table) == before and sum(r["rows"] for r in report) == sum(before.values())
    now = files(spark, table)
    assert sum(r["files_before"] for r in report) == len(old) and sum(r["files_after"] for r in report) == len(now)
    assert all(1 <= r["files_after"] <= r["files_before"] for r in report) and len(now) < len(old)
    sizes = spark.table(table).select("exposure_date", "_metadata.file_path", "_metadata.file_size").distinct().groupBy("exposure_date")
    for day in sizes.agg(F.collect_list("file_size").alias("sizes")).collect():
        small = sum(size < target_bytes / 2 for size in day["sizes"])
        assert len(day["sizes"]) == 1 if sum(day["sizes"]) <= target_bytes else small <= 1
    compact_table(spark, table, "exposure_date", target_bytes)
    assert files(spark, table) == now


def test_compaction_puts_back_what_a_killed_run_left_aside(spark, source, database):
    table = f"{database}.exposures"
    dated = exposures(spark, source).withColumn("exposure_date", F.to_date("exposure_time"))
    dated.write.partitionBy("exposure_date").saveAsTable(table)
    before = rows(spark, table)
    folder = spark.sql(f"describe extended {table}").where("col_name = 'Location'").first()["data_type"].removeprefix("file:")
    day = sorted(glob.glob(f"{folder}/exposure_date=*"))[0]
    os.makedirs(f"{folder}/_compacting-0/previous")
    shutil.move(day, f"{folder}/_compacting-0/previous/{os.path.basename(day)}")
    assert rows(spark, table) != before
    compact_table(spark, table, "exposure_date")
    assert rows(spark, table) == before


def test_ledger_outlives_its_name_and_raises_the_error_itself(spark, source, database, scratch):
    ledger, folder = f"{database}.runs", f"{scratch}/runs"
    assert publish_recorded(spark, ledger, folder, "a", lambda: spark.range(5), database) == 5

    def broken():
        raise KeyError("no such input")

    with pytest.raises(KeyError):
        publish_recorded(spark, ledger, folder, "a", broken, database)
    assert spark.table(f"{database}.a").count() == 5
    spark.sql(f"drop table {ledger}")
    publish_recorded(spark, ledger, folder, "b", lambda: spark.range(2), database)
    got = [tuple(r) for r in open_ledger(spark, ledger, folder).drop("seconds").orderBy("run").collect()]
    assert got == [(1, "a", "OK", 5, None), (2, "a", "CRASH", None, "'no such input'"), (3, "b", "OK", 2, None)]
    recorded = jobs.publish_run_ledger(spark, source).orderBy("run").collect()
    assert [(r["run"], r["target"], r["status"]) for r in recorded] == [
        (1, "exposures_a", "OK"), (2, "exposures_b", "CRASH"), (3, "exposures_a", "OK")
    ]


def test_shared_tokens_follow_from_the_key_alone(spark, source, capsys):
    key = b"made up for the test"
    shared = jobs.exposures_for_sharing(spark, source, key)
    mark = lambda kind, value: None if value is None else hmac.new(key, f"{kind}:{value}".encode(), hashlib.sha256).hexdigest()
    want = [
        (*r[:3], mark("session", None if r["session_id"] == -1 else r["session_id"]), mark("user", r["user_id"]), r["variant_id"], r["exposure_time"].date())
        for r in exposures(spark, source).collect()
    ]
    assert rows_of(shared.collect()) == rows_of(want)
    other = jobs.exposures_for_sharing(spark, source)
    assert other.join(shared, "user_token").count() == 0
