"""Command line: run one job over a folder of source tables.

    python -m spendgrid list
    python -m spendgrid run <job> <source_dir> [--output <folder>] [--show N]

With ``--output`` the result is written as Parquet; otherwise the first rows are printed.
"""

from __future__ import annotations

import argparse
import sys


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="spendgrid")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run a job")
    run.add_argument("job")
    run.add_argument("source_dir")
    run.add_argument("--output")
    run.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)

    from spendgrid.plans.catalog import JOBS

    if args.command == "list":
        for name, fn in JOBS.items():
            print(f"{name:36s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in JOBS:
        parser.error(f"unknown job {args.job!r}; see 'list'")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"spendgrid-{args.job}").getOrCreate()
    df = JOBS[args.job](spark, args.source_dir)
    if args.output:
        df.write.mode("overwrite").parquet(args.output)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
