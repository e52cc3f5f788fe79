"""Run one job over a folder of filing tables and write its result.

    python -m ledgerlake income_statement s3a://bucket/filings s3a://bucket/out/income_statement \
        --partition-by dt_year
    python -m ledgerlake --list

The session comes from ``SparkSession.builder.getOrCreate()``, so the usual ``spark-submit`` or
``PYSPARK_SUBMIT_ARGS`` settings (master, memory, ``spark.checkpoint.dir``) apply.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from ledgerlake import jobs


def available_jobs() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == jobs.__name__
        and list(inspect.signature(fn).parameters) == ["spark", "root"]
    }


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ledgerlake", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name; --list shows them")
    parser.add_argument("root", nargs="?", help="folder holding one Parquet dataset per table")
    parser.add_argument("output", nargs="?", help="where to write the result")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--partition-by", nargs="*", default=[])
    parser.add_argument("--mode", default="errorifexists", choices=["errorifexists", "overwrite", "append"])
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)

    found = available_jobs()
    if args.list:
        for name in sorted(found):
            print(name)
        return 0
    if not (args.job and args.root and args.output):
        parser.error("job, root and output are required")
    if args.job not in found:
        parser.error(f"unknown job {args.job!r}; run with --list")

    spark = SparkSession.builder.appName(f"ledgerlake-{args.job}").getOrCreate()
    result = found[args.job](spark, args.root)
    writer = result.write.mode(args.mode).format(args.format)
    if args.format == "csv":
        writer = writer.option("header", True)
    if args.partition_by:
        writer = writer.partitionBy(*args.partition_by)
    writer.save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
