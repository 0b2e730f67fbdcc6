"""Run one job over a data folder and save its result as Parquet.

    python -m farebox driver_totals /data/trips /data/reports/driver_totals
    python -m farebox --list

On a cluster, submit this file with the package shipped alongside:
``spark-submit --py-files farebox.zip farebox/__main__.py JOB DATA_DIR OUTPUT``.

Jobs are the read-only reports, checks and bookkeeping views of
``farebox.plans``; each reads the folder and its result is written, replacing
any earlier output at the target path.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from farebox.plans import bookkeeping, maintenance, raw, stored

JOB_MODULES = (stored, raw, bookkeeping)


def available_jobs() -> dict:
    """Job name to job function, for every read-only job of the plan modules."""
    jobs = {}
    for module in JOB_MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            if name.startswith("_") or not callable(fn) or getattr(fn, "__module__", "") != module.__name__:
                continue
            jobs[name] = fn
    jobs["quarantine_invalid_rows"] = maintenance.quarantine_invalid_rows
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="farebox", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name; see --list")
    parser.add_argument("data_dir", nargs="?", help="folder holding the trip tables")
    parser.add_argument("output", nargs="?", help="where to write the result as Parquet")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list:
        for name in sorted(jobs):
            print(name)
        return 0
    if not (args.job and args.data_dir and args.output):
        parser.error("job, data_dir and output are required")
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see --list")
    spark = SparkSession.builder.appName(f"farebox-{args.job}").getOrCreate()
    jobs[args.job](spark, args.data_dir).write.mode("overwrite").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
