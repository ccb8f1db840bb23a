"""Run one job from the command line.

    python -m meterflow JOB TABLES_DIR [--output PATH] [--master local[8]]

The job's result is written as Parquet to ``--output`` when given; otherwise
its row count and first rows are printed. ``python -m meterflow --list``
names every job.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="meterflow", description="Run a meterflow job.")
    parser.add_argument("job", nargs="?", help="job name, as listed by --list")
    parser.add_argument("tables_dir", nargs="?", help="folder holding the input tables")
    parser.add_argument("--output", help="write the result as Parquet here (must not exist)")
    parser.add_argument("--master", help="Spark master, for a run outside spark-submit")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)

    from meterflow.plans.catalog import jobs

    known = jobs()
    if args.list:
        print("\n".join(sorted(known)))
        return 0
    if not args.job or not args.tables_dir:
        parser.error("a job and a tables folder are needed")
    if args.job not in known:
        parser.error(f"unknown job {args.job!r}; see --list")

    builder = SparkSession.builder.appName(f"meterflow-{args.job}")
    if args.master:
        builder = builder.master(args.master)
    spark = builder.getOrCreate()
    result = known[args.job](spark, args.tables_dir)
    if args.output:
        result.write.parquet(args.output)
        print(f"{args.job}: written to {args.output}")
    else:
        print(f"{args.job}: {result.count()} rows")
        result.show(10, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
