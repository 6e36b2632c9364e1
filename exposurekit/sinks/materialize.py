"""Publishing a DataFrame: cache, Parquet directory, catalog table, single file, Arrow.

Every sink takes any DataFrame, writes it with the cluster's executors in
parallel (except the Arrow download, whose purpose is to reach the caller),
and returns the number of rows it saved.  The count comes from an
``Observation`` on the write itself, so the result is never scanned twice.
"""

from __future__ import annotations

import contextlib
import time
import traceback
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from exposurekit.sinks.files import remove_own, sibling, single_data_file, swap_into_place

Sink = Callable[[DataFrame], int]


class ResultTooLarge(RuntimeError):
    """The result has more rows than the caller allowed into driver memory."""


class TableFormatUnavailable(RuntimeError):
    """The requested table format has no data source in this session."""


@contextlib.contextmanager
def cache_result(df: DataFrame) -> Iterator[DataFrame]:
    """Keep ``df`` for reuse within the block; the first action fills the cache, exit releases it."""
    kept = df.persist()
    try:
        yield kept
    finally:
        kept.unpersist()


def count_written(df: DataFrame, write: Callable[[DataFrame], object]) -> int:
    """Run ``write`` on ``df`` and return the rows it saved, counted during that write.

    The count is read only after ``write`` returns, so a failed write raises
    and reports nothing.
    """
    obs = Observation(f"rows_{uuid.uuid4().hex[:8]}")
    write(df.observe(obs, F.count(F.lit(1)).alias("rows")))
    return int(obs.get["rows"])


def overwrite_parquet(df: DataFrame, path: str) -> int:
    """Replace the Parquet directory at ``path`` with ``df``; returns the rows written.

    The rows go to a fresh sibling directory first and are swapped in only
    after the write commits, so a failing query leaves the old contents.  An
    empty result still gives a readable directory with the schema.
    """
    spark = df.sparkSession
    staged = sibling(path, "staging")
    try:
        rows = count_written(df, lambda d: d.write.mode("errorifexists").parquet(staged))
        swap_into_place(spark, staged, path)
    finally:
        remove_own(spark, staged)
    return rows


def _name_parts(name: str) -> list[str]:
    return [p.strip("`") for p in name.split(".")]


def _two_part(parts: list[str]) -> str:
    return ".".join(f"`{p}`" for p in parts[-2:])


def _is_unsupported(exc: Exception) -> bool:
    text = str(exc)
    return "UNSUPPORTED_FEATURE" in text or "TABLE_OPERATION" in text or "not support" in text.lower()


def _is_missing_source(exc: Exception) -> bool:
    text = str(exc)
    return "DATA_SOURCE_NOT_FOUND" in text or "Failed to find the data source" in text


def _v2_writer(df: DataFrame, name: str, provider: str | None, partition_by: Sequence[str]):
    writer = df.writeTo(name)
    if partition_by:
        writer = writer.partitionedBy(*[F.col(c) for c in partition_by])
    return writer.using(provider) if provider else writer


def _v1_writer(df: DataFrame, provider: str | None, partition_by: Sequence[str]):
    writer = df.write.partitionBy(*partition_by) if partition_by else df.write
    return writer.format(provider) if provider else writer


def _locate_partitions(spark: SparkSession, table: str) -> None:
    """Tell the catalog where a renamed table's partitions are now; some catalogs keep their old folders."""
    if any(c.isPartition for c in spark.catalog.listColumns(table)):
        spark.sql(f"MSCK REPAIR TABLE {table} SYNC PARTITIONS")


def replace_table(df: DataFrame, name: str, provider: str | None = None, partition_by: Sequence[str] = ()) -> int:
    """Create or replace catalog table ``name`` with ``df``, rows and schema both; returns rows written.

    A catalog that supports it replaces the table in one operation.  The
    built-in session catalog does not, so the rows are written to a staging
    table, the old table is renamed aside, the staging table renamed in, and
    the old one dropped.  A failing query therefore leaves the old table,
    and a query reading the table it replaces sees the old rows.  The swap
    is not atomic: for a moment the name is absent, and it assumes a single
    writer.  ``provider`` names the table format; if no data source of that
    name exists the call fails naming it, and the target is not touched.
    """
    spark = df.sparkSession
    parts = _name_parts(name)
    try:
        return count_written(df, lambda d: _v2_writer(d, name, provider, partition_by).createOrReplace())
    except Exception as exc:  # the built-in catalog rejects atomic replace
        if _is_missing_source(exc):
            raise TableFormatUnavailable(f"table format {provider!r} is not available in this session") from exc
        if not _is_unsupported(exc):
            raise
    staging = parts[:-1] + [f"{parts[-1]}__staging_{uuid.uuid4().hex[:8]}"]
    aside = parts[:-1] + [f"{parts[-1]}__previous_{uuid.uuid4().hex[:8]}"]
    staging_name = ".".join(f"`{p}`" for p in staging)
    try:
        rows = count_written(df, lambda d: _v1_writer(d, provider, partition_by).saveAsTable(staging_name))
    except Exception as exc:
        spark.sql(f"DROP TABLE IF EXISTS {staging_name}")
        if _is_missing_source(exc):
            raise TableFormatUnavailable(f"table format {provider!r} is not available in this session") from exc
        raise
    target = ".".join(f"`{p}`" for p in parts)
    had_old = spark.catalog.tableExists(".".join(parts))
    if had_old:
        spark.sql(f"ALTER TABLE {target} RENAME TO {_two_part(aside)}")
    try:
        if had_old:
            # Before the new table comes to the old folder, so that dropping the old one can't take its partitions.
            _locate_partitions(spark, ".".join(f"`{p}`" for p in aside))
        spark.sql(f"ALTER TABLE {staging_name} RENAME TO {_two_part(parts)}")
        _locate_partitions(spark, target)
    except Exception:
        if had_old:
            spark.sql(f"ALTER TABLE {'.'.join(f'`{p}`' for p in aside)} RENAME TO {_two_part(parts)}")
            _locate_partitions(spark, target)
        raise
    if had_old:
        spark.sql(f"DROP TABLE IF EXISTS {'.'.join(f'`{p}`' for p in aside)}")
    return rows


def replace_table_using(df: DataFrame, name: str, provider: str) -> int:
    """``replace_table`` with the table format named explicitly, for example ``"delta"`` or ``"orc"``."""
    return replace_table(df, name, provider)


def fetch_arrow(df: DataFrame, max_rows: int | None = None) -> pa.Table:
    """The whole result as one Arrow table in the calling program.

    With ``max_rows`` the query stops after ``max_rows + 1`` rows and the
    call fails if it found more, so an oversized result never fills the
    driver.  Exactly ``max_rows`` rows is allowed.
    """
    if max_rows is None:
        return df.toArrow()
    table = df.limit(max_rows + 1).toArrow()
    if table.num_rows > max_rows:
        raise ResultTooLarge(f"result has more than {max_rows} rows")
    return table


def download_to_file(df: DataFrame, local_file: str, max_rows: int | None = None) -> int:
    """Fetch the whole result to the driver as Arrow and save it as one local Parquet file.

    Nothing is written when the result exceeds ``max_rows``.  This path
    exists for callers who need the rows on their own machine; to produce a
    single file on shared storage use ``export_single_parquet``, which never
    moves rows through the driver.
    """
    table = fetch_arrow(df, max_rows)
    pq.write_table(table, local_file)
    return table.num_rows


def export_single_parquet(df: DataFrame, file: str) -> int:
    """Write the result as exactly one Parquet file at ``file``, replacing any file there.

    All rows are shuffled into one task, which writes one file; the scan and
    join before it stay parallel (``coalesce(1)`` would not).  The file is
    written into a staging directory and moved into place only afterwards,
    so a failing query keeps the previous file, and nothing else is left at
    the target.
    """
    spark = df.sparkSession
    staged = sibling(file, "staging")
    try:
        rows = count_written(df.repartition(1), lambda d: d.write.mode("errorifexists").parquet(staged))
        swap_into_place(spark, single_data_file(spark, staged), file)
    finally:
        remove_own(spark, staged)
    return rows


def write_partitioned_by_day(
    df: DataFrame, path: str, time_col: str = "exposure_time", day_col: str = "exposure_date"
) -> int:
    """Write under ``path`` with one partition per calendar day of ``time_col``.

    Days present in ``df`` are replaced whole; days already in the folder
    but absent from ``df`` are left as they are.  Rerunning gives the same
    rows.  Spark stages the new partitions and moves them in at commit.
    """
    dated = df.withColumn(day_col, F.to_date(F.col(time_col)))
    return count_written(
        dated.hint("rebalance", day_col),
        lambda d: d.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(day_col)
        .parquet(path),
    )


def parquet_directory(path: str) -> Sink:
    return lambda df: overwrite_parquet(df, path)


def catalog_table(name: str, provider: str | None = None) -> Sink:
    return lambda df: replace_table(df, name, provider)


def single_file(path: str) -> Sink:
    return lambda df: export_single_parquet(df, path)


def arrow_file(local_file: str, max_rows: int | None = None) -> Sink:
    return lambda df: download_to_file(df, local_file, max_rows)


@dataclass(frozen=True)
class RunRecord:
    """The outcome of one timed job, as its result file would state it."""

    name: str
    status: str
    seconds: float
    rows: int | None
    error: str | None

    def text(self) -> str:
        """The result-file text: ``OK  <s>s`` or ``CRASH after <s>s``, a blank line and the error."""
        if self.status == "OK":
            return f"OK  {self.seconds:.1f}s\n"
        return f"CRASH after {self.seconds:.1f}s\n\n{self.error}"


def timed_run(name: str, job: Callable[[], int]) -> RunRecord:
    """Run ``job``, timing it; a failure is recorded with its traceback instead of raised."""
    start = time.perf_counter()
    try:
        rows = job()
    except Exception:
        return RunRecord(name, "CRASH", time.perf_counter() - start, None, traceback.format_exc())
    return RunRecord(name, "OK", time.perf_counter() - start, int(rows), None)


MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("seconds", T.DoubleType()),
        T.StructField("error", T.StringType()),
    ]
)


def materialize_many(df: DataFrame, sinks: Mapping[str, Sink], cache: bool = True) -> DataFrame:
    """Write ``df`` to every sink in ascending name order and return a manifest of outcomes.

    A failing sink is recorded as ``CRASH`` with its error and the next one
    still runs.  With ``cache`` the result is computed once, kept for the
    remaining sinks and released at the end; pass ``cache=False`` when
    comparing the sinks' times, or the first pays for all.
    """
    spark: SparkSession = df.sparkSession
    records: list[RunRecord] = []
    source = df.persist() if cache else df
    try:
        for name in sorted(sinks):
            sink = sinks[name]
            records.append(timed_run(name, lambda s=sink: s(source)))
    finally:
        if cache:
            source.unpersist()
    return spark.createDataFrame(
        [(r.name, r.status, r.rows, float(r.seconds), r.error) for r in records], MANIFEST_SCHEMA
    )
