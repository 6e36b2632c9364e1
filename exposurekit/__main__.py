"""Run one job over a source folder and publish its result as a Parquet directory.

    python -m exposurekit JOB SOURCE_DIR TARGET_DIR
    python -m exposurekit --list

The target directory is replaced only after the new result has been
written, so a failed run leaves the previous result readable.  The Spark
session comes from the environment (``spark-submit`` settings or defaults).
"""

from __future__ import annotations

import argparse
import sys


def main(argv: list[str] | None = None) -> int:
    from exposurekit.jobs import JOBS

    parser = argparse.ArgumentParser(prog="python -m exposurekit", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", choices=sorted(JOBS), metavar="JOB")
    parser.add_argument("source_dir", nargs="?")
    parser.add_argument("target_dir", nargs="?")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list:
        for name in sorted(JOBS):
            doc = (JOBS[name].__doc__ or "").strip().splitlines()
            print(f"{name:36s} {doc[0] if doc else ''}")
        return 0
    if not (args.job and args.source_dir and args.target_dir):
        parser.error("JOB, SOURCE_DIR and TARGET_DIR are required")

    from pyspark.sql import SparkSession

    from exposurekit.sinks.materialize import overwrite_parquet

    spark = SparkSession.builder.appName(f"exposurekit {args.job}").getOrCreate()
    rows = overwrite_parquet(JOBS[args.job](spark, args.source_dir), args.target_dir)
    print(f"{args.job}: {rows} rows written to {args.target_dir}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
