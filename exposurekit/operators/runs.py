"""Job result files: parsing them into runs and refreshing a published timing report.

A result file reads ``OK  <seconds>s`` after a successful run, or
``CRASH after <seconds>s``, a blank line and the error text after a failed
one.  Everything here is column expressions and aggregations, so a folder
of millions of files parses in parallel like any other table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from exposurekit.functions.dates import calendar_day
from exposurekit.functions.text import strip_ws

# The first run of digits and dots immediately followed by "s".
DURATION_PATTERN = r"([0-9.]+)s"
# A blank line: two consecutive line breaks, each LF or CRLF.
BLANK_LINE_PATTERN = r"\r?\n\r?\n"
BYTE_ORDER_MARK = "\ufeff"

RUN_COLUMNS = ("log_path", "name", "status", "seconds", "error", "modified_at")


def job_name(path_col: str = "log_path") -> Column:
    """The file name without directory and without a final ``.txt``."""
    base = F.regexp_extract(F.col(path_col), r"([^/]*)$", 1)
    return F.regexp_replace(base, r"\.txt$", "")


def run_status(content: Column) -> Column:
    """'OK' or 'CRASH' by how the text begins (after a byte-order mark and blanks), else NULL."""
    head = F.regexp_replace(content, "^" + BYTE_ORDER_MARK + r"?\s*", "")
    return F.when(head.startswith("OK"), F.lit("OK")).when(head.startswith("CRASH"), F.lit("CRASH"))


def run_seconds(content: Column) -> Column:
    """The first duration in the text as a double; NULL when there is none or it is not a number."""
    run = F.regexp_extract(content, DURATION_PATTERN, 1)
    return F.when(run != F.lit(""), run.try_cast("double"))


def error_text(content: Column) -> Column:
    """The text after the first blank line, NULL when there is none."""
    return F.when(
        content.rlike(BLANK_LINE_PATTERN),
        F.regexp_extract(content, "(?s)" + BLANK_LINE_PATTERN + "(.*)$", 1),
    )


def parse_all_files(logs: DataFrame) -> DataFrame:
    """Every file with its parsed fields; ``seconds`` is NULL for files that carry no duration."""
    content = F.col("content")
    status = run_status(content)
    return logs.select(
        "log_path",
        job_name("log_path").alias("name"),
        status.alias("status"),
        run_seconds(content).alias("seconds"),
        F.when(status == F.lit("CRASH"), error_text(content)).alias("error"),
        "modified_at",
    )


def parse_run_logs(logs: DataFrame) -> DataFrame:
    """One run per file that carries a duration: name, status, seconds, error text.

    ``logs`` has ``log_path, content, modified_at`` (see
    ``exposurekit.sources.read_run_logs``).  Files without a duration give no
    row; names repeat when one job ran many times.
    """
    return parse_all_files(logs).where(F.col("seconds").isNotNull())


def latest_ok_runs(runs: DataFrame) -> DataFrame:
    """Each job's latest successful run: latest ``modified_at``, ties to the greatest path."""
    latest = (
        runs.where(F.col("status") == F.lit("OK"))
        .groupBy("name")
        .agg(F.max(F.struct("modified_at", "log_path", "seconds")).alias("r"))
    )
    return latest.select("name", F.col("r.seconds").alias("seconds"), F.col("r.log_path").alias("source_path"))


def _reject_repeated_keys(updates: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """``updates`` reduced to one row per key, failing at run time if any key repeats.

    The check rides on the aggregation the refresh needs anyway, so it costs
    no extra pass over the updates.
    """
    grouped = updates.groupBy(key).agg(
        F.count(F.lit(1)).alias("_n"), *[F.first(c).alias(c) for c in columns]
    )
    guard = F.when(
        F.col("_n") > 1,
        F.raise_error(F.concat(F.lit(f"repeated update key in column {key}: "), F.col(key).cast("string"))),
    ).otherwise(F.lit(True))
    return grouped.where(guard.cast("boolean")).drop("_n")


def refresh_matched(
    target: DataFrame,
    updates: DataFrame,
    key: str,
    columns: Sequence[str],
    *,
    carry: Sequence[str] = (),
    changed_col: str = "changed",
) -> DataFrame:
    """Keyed update: target rows whose key has an update take its ``columns``; nothing is inserted.

    Updates must be unique per key, or the job fails rather than choose one.
    Target rows without an update keep their values, NULLs included, and
    update keys absent from the target add nothing.  ``changed`` is true
    where an update was applied, even to an equal value.  ``carry`` names
    further update columns to pass through (NULL where unmatched).
    """
    checked = _reject_repeated_keys(updates, key, [*columns, *carry])
    renamed = checked.select(
        F.col(key).alias("_u_key"),
        F.lit(True).alias("_u_hit"),
        *[F.col(c).alias(f"_u_{c}") for c in [*columns, *carry]],
    )
    joined = target.join(renamed, target[key] == renamed["_u_key"], "left")
    hit = F.coalesce(F.col("_u_hit"), F.lit(False))
    out = [
        F.when(hit, F.col(f"_u_{c}")).otherwise(target[c]).alias(c) if c in columns else target[c]
        for c in target.columns
    ]
    return joined.select(*out, hit.alias(changed_col), *[F.col(f"_u_{c}").alias(c) for c in carry])


def refresh_report_times(report: DataFrame, runs: DataFrame, *, carry_source: bool = False) -> DataFrame:
    """The report with each job's seconds replaced by its latest successful run's, where one exists."""
    updates = latest_ok_runs(runs)
    carry = ["source_path"] if carry_source else []
    return refresh_matched(report, updates, "name", ["seconds"], carry=carry)


def report_time_changes(report: DataFrame, runs: DataFrame) -> DataFrame:
    """Old and new seconds, their ratio and the source file for every report row a refresh changes."""
    old = report.select("name", F.col("seconds").alias("old_seconds"))
    refreshed = refresh_report_times(report, runs, carry_source=True).where(F.col("changed"))
    joined = refreshed.select("name", F.col("seconds").alias("new_seconds"), "source_path").join(old, "name")
    ratio = F.when(
        F.col("old_seconds").isNotNull() & (F.col("old_seconds") != F.lit(0.0)),
        F.col("new_seconds") / F.col("old_seconds"),
    )
    return joined.select("name", "old_seconds", "new_seconds", ratio.alias("ratio"), "source_path")


def latest_run_per_job(runs: DataFrame) -> DataFrame:
    """Each job's most recent parsed run (latest ``modified_at``, ties to the greatest path) and its run count."""
    latest = runs.groupBy("name").agg(
        F.max(F.struct("modified_at", "log_path", "status", "seconds")).alias("r"),
        F.count(F.lit(1)).alias("runs"),
    )
    return latest.select(
        "name",
        F.col("r.log_path").alias("log_path"),
        F.col("r.status").alias("status"),
        F.col("r.seconds").alias("seconds"),
        F.col("r.modified_at").alias("modified_at"),
        "runs",
    )


def job_run_stats(runs: DataFrame) -> DataFrame:
    """Per job: runs, outcomes, and min, max, mean and median seconds of successful runs.

    The median is exact (the mean of the two middle values for an even
    count); Spark keeps one counter per distinct value, not every row.
    """
    ok = F.col("status") == F.lit("OK")
    ok_seconds = F.when(ok, F.col("seconds"))
    return runs.groupBy("name").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(ok).alias("ok"),
        F.count_if(F.col("status") == F.lit("CRASH")).alias("crash"),
        F.count_if(F.col("status").isNull()).alias("other"),
        F.min(ok_seconds).alias("min_seconds"),
        F.max(ok_seconds).alias("max_seconds"),
        F.avg(ok_seconds).alias("mean_seconds"),
        F.median(ok_seconds).alias("median_seconds"),
    )


def last_nonblank_line(text: Column) -> Column:
    """The last line (LF or CRLF breaks) that is not blank, trimmed; NULL if every line is blank."""
    lines = F.transform(F.split(text, r"\r?\n"), lambda line: strip_ws(line))
    kept = F.filter(lines, lambda line: line != F.lit(""))
    return F.when(F.size(kept) > 0, F.element_at(kept, -1))


def crash_reasons(runs: DataFrame) -> DataFrame:
    """Crashed runs grouped by the final line of their error text."""
    crashed = runs.where((F.col("status") == F.lit("CRASH")) & F.col("error").isNotNull())
    reasons = crashed.select(last_nonblank_line(F.col("error")).alias("reason"), "name", "modified_at")
    return (
        reasons.where(F.col("reason").isNotNull())
        .groupBy("reason")
        .agg(
            F.count(F.lit(1)).alias("crashes"),
            F.count_distinct("name").alias("jobs"),
            F.max("modified_at").alias("last_seen"),
        )
    )


def report_coverage(report: DataFrame, logs: DataFrame) -> DataFrame:
    """Every job name in the report or among the files: reported?, files, successful parsed runs."""
    files = (
        parse_all_files(logs)
        .groupBy("name")
        .agg(
            F.count(F.lit(1)).alias("files"),
            F.count_if(F.col("seconds").isNotNull() & (F.col("status") == F.lit("OK"))).alias("ok_runs"),
        )
    )
    reported = report.select(F.col("name").alias("_r_name")).distinct()
    joined = reported.join(files, reported["_r_name"] == files["name"], "full_outer")
    return joined.select(
        F.coalesce(F.col("_r_name"), F.col("name")).alias("name"),
        F.col("_r_name").isNotNull().alias("in_report"),
        F.coalesce(F.col("files"), F.lit(0)).alias("files"),
        F.coalesce(F.col("ok_runs"), F.lit(0)).alias("ok_runs"),
    )


def timing_by_path(report: DataFrame) -> DataFrame:
    """Published times per compute target, connector and destination."""
    return report.groupBy("compute", "connector", "materialization").agg(
        F.count(F.lit(1)).alias("jobs"),
        F.count("seconds").alias("timed"),
        F.min("seconds").alias("fastest"),
        F.max("seconds").alias("slowest"),
        F.median("seconds").alias("median_seconds"),
    )


def run_status_by_day(logs: DataFrame) -> DataFrame:
    """Files per day of ``modified_at`` by outcome; ok + crash + other + unparsed = files."""
    parsed = parse_all_files(logs)
    has = F.col("seconds").isNotNull()
    return parsed.groupBy(calendar_day("modified_at").alias("day")).agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(has & (F.col("status") == F.lit("OK"))).alias("ok"),
        F.count_if(has & (F.col("status") == F.lit("CRASH"))).alias("crash"),
        F.count_if(has & F.col("status").isNull()).alias("other"),
        F.count_if(~has).alias("unparsed"),
    )


def approx_run_time_quantiles(runs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of successful run times per kind of job.

    The kind is the job name without its last ``_`` suffix.  The sketch's
    rank error is 1/``accuracy`` of each kind's runs, and every returned
    value is one of the observed values.
    """
    kind = F.regexp_replace(F.col("name"), r"_[^_]*$", "")
    ok = runs.where(F.col("status") == F.lit("OK")).withColumn("kind", kind)
    q = F.percentile_approx("seconds", [0.5, 0.9, 0.99], accuracy)
    agg = ok.groupBy("kind").agg(F.count(F.lit(1)).alias("runs"), q.alias("_q"))
    return agg.select(
        "kind", "runs", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )


def run_time_trend(runs: DataFrame) -> DataFrame:
    """Per job and day of ``modified_at``: successful runs and their median, fastest and slowest seconds."""
    ok = runs.where(F.col("status") == F.lit("OK"))
    return ok.groupBy("name", calendar_day("modified_at").alias("day")).agg(
        F.count(F.lit(1)).alias("ok_runs"),
        F.median("seconds").alias("median_seconds"),
        F.min("seconds").alias("fastest"),
        F.max("seconds").alias("slowest"),
    )
