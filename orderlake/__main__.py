"""Command line: run one job over an export folder and show or save its result.

    python -m orderlake orders_per_day s3a://bucket/exports --show 20
    python -m orderlake category_sales_with_others s3a://bucket/exports --output s3a://bucket/out/chart --format csv
    python -m orderlake --list
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from orderlake.plans import jobs


def job_names() -> list[str]:
    """Batch jobs runnable by name: public functions of ``(spark, sf_dir)``."""
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if fn.__module__ == jobs.__name__ and not name.startswith("_"):
            params = list(inspect.signature(fn).parameters)
            if params == ["spark", "sf_dir"]:
                names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    parser = argparse.ArgumentParser(prog="orderlake", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("exports", nargs="?", help="folder of raw table exports (<table>.parquet)")
    parser.add_argument("--list", action="store_true", help="list the runnable jobs")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    parser.add_argument("--output", help="write the result here")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(job_names()))
        return 0
    if args.job not in job_names() or not args.exports:
        parser.error(f"unknown job {args.job!r} or missing export folder")
    spark = spark or SparkSession.builder.appName(f"orderlake-{args.job}").getOrCreate()
    result = getattr(jobs, args.job)(spark, args.exports)
    if args.output:
        writer = result.write.mode("overwrite")
        if args.format == "csv":
            from orderlake.sources.csv import write_csv

            write_csv(result, args.output)
        elif args.format == "json":
            writer.option("ignoreNullFields", "false").json(args.output)
        else:
            writer.parquet(args.output)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.output and not args.show:
        print(result.count())
    return 0


if __name__ == "__main__":
    sys.exit(main())
