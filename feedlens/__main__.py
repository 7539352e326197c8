"""Command line: run one job over a folder of input tables.

    spark-submit --py-files feedlens.zip feedlens/__main__.py JOB FOLDER [--out PATH] [--show N]
    python -m feedlens JOB FOLDER [--out PATH] [--show N]

The job's result is written as Parquet to PATH (replacing it) or, without
--out, its first N rows are printed. `--list` prints the job names. The session
comes from spark-submit's settings; set spark.checkpoint.dir to a shared folder.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from feedlens.jobs.catalog import JOBS


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="feedlens", description="Run a feedlens job.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("folder", nargs="?", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("--out", help="write the result as Parquet here")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --out")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list:
        for name in sorted(JOBS):
            print(name)
        return 0
    if not args.job or not args.folder:
        parser.error("give a job name and an input folder")
    if args.job not in JOBS:
        parser.error(f"unknown job {args.job!r}; see --list")
    spark = SparkSession.builder.appName(f"feedlens-{args.job}").getOrCreate()
    result = JOBS[args.job](spark, args.folder)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
