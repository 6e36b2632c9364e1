"""Run-log and timing-report jobs over a source folder holding ``job_logs`` and ``timing_report``.

``job_logs`` holds one row per result file (``log_path, content,
modified_at``), as ``exposurekit.sources.read_run_logs`` reads a folder of
files; each job takes ``(spark, source_dir)`` and returns a lazy DataFrame,
except the publishing job, which writes the refreshed report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exposurekit.operators import runs as r
from exposurekit.plans.tables import job_logs, timing_report
from exposurekit.plans.workspace import job_database
from exposurekit.sinks.materialize import replace_table
from exposurekit.sources.tables import scan_table

REPORT_COLUMNS = ("name", "seconds", "compute", "connector", "materialization")


def parsed_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    """The parsed runs of the source's result files, with every parsed column."""
    return r.parse_run_logs(job_logs(spark, source_dir))


def parse_run_logs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Job name, status, seconds and error text of every result file that carries a duration."""
    return parsed_runs(spark, source_dir).select(*r.RUN_COLUMNS)


def refresh_report_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """The report with each job's time taken from its latest successful run, and whether it changed."""
    refreshed = r.refresh_report_times(timing_report(spark, source_dir), parsed_runs(spark, source_dir))
    return refreshed.select(*REPORT_COLUMNS, "changed")


def report_time_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Old and new time of every report row a refresh would change."""
    return r.report_time_changes(timing_report(spark, source_dir), parsed_runs(spark, source_dir))


def publish_refreshed_report(spark: SparkSession, report: DataFrame, logs: DataFrame, table: str) -> tuple[int, int]:
    """Parse ``logs``, refresh ``report`` and replace catalog table ``table`` with the result.

    Returns ``(rows written, rows changed)``.  The table is replaced through
    a staging table, so a failure at any step leaves the previous report
    readable.  The refreshed rows are computed once and kept while both
    counts are taken.
    """
    refreshed = r.refresh_report_times(report, r.parse_run_logs(logs)).select(*REPORT_COLUMNS, "changed")
    kept = refreshed.persist()
    try:
        changed = kept.where(F.col("changed")).count()
        written = replace_table(kept.drop("changed"), table)
    finally:
        kept.unpersist()
    return written, changed


def report_update_from_logs(spark: SparkSession, source_dir: str, table: str | None = None) -> DataFrame:
    """Read, parse and refresh, then publish the report table and read it back.

    The number of changed rows is kept on the returned DataFrame's
    ``changed_rows`` attribute.
    """
    table = table or f"{job_database(spark, 'report')}.timing_report"
    _, changed = publish_refreshed_report(spark, timing_report(spark, source_dir), job_logs(spark, source_dir), table)
    published = scan_table(spark, table)
    published.changed_rows = changed
    return published


def latest_run_per_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each job's most recent parsed run and how many runs it has."""
    return r.latest_run_per_job(parsed_runs(spark, source_dir))


def job_run_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per job, runs by outcome and the spread of successful running times."""
    return r.job_run_stats(parsed_runs(spark, source_dir))


def crash_reasons(spark: SparkSession, source_dir: str) -> DataFrame:
    """Crashed runs grouped by the last line of their error text."""
    return r.crash_reasons(parsed_runs(spark, source_dir))


def report_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Jobs reported without result files, and result files of jobs not reported."""
    return r.report_coverage(timing_report(spark, source_dir), job_logs(spark, source_dir))


def timing_by_path(spark: SparkSession, source_dir: str) -> DataFrame:
    """Published running times per compute target, connector and destination."""
    return r.timing_by_path(timing_report(spark, source_dir))


def run_status_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Result files per day by outcome, including files with no timing."""
    return r.run_status_by_day(job_logs(spark, source_dir))


def approx_run_time_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile successful running time per kind of job."""
    return r.approx_run_time_quantiles(parsed_runs(spark, source_dir))


def run_time_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily median successful running time per job, to catch regressions between report refreshes."""
    return r.run_time_trend(parsed_runs(spark, source_dir))
