"""Run one ledgerlens job from the command line and write its result.

    spark-submit -m ledgerlens kpi_summary /data/ap /data/out/kpi_summary
    spark-submit -m ledgerlens load_csv_files /data/exports /data/ap/ap_invoices.parquet
    python -m ledgerlens --list

The result is written as Parquet (overwriting), or shown with ``--show``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from ledgerlens import entrypoints


def available_jobs() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(entrypoints, inspect.isfunction)
        if fn.__module__ == entrypoints.__name__ and not name.startswith("_")
    }


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="ledgerlens", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name, e.g. kpi_summary")
    parser.add_argument("tables_dir", nargs="?", help="folder holding the AP tables")
    parser.add_argument("output", nargs="?", help="where to write the result as Parquet")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--show", type=int, default=0, help="print this many rows instead of writing")
    parser.add_argument("--snapshot-date", help="report as of this day, e.g. 2025-07-31")
    parser.add_argument("--fx-rates", help="rates to USD, e.g. USD=1,EUR=1.08")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        for name in sorted(jobs):
            print(name)
        return 0
    if args.job not in jobs or not args.tables_dir or not (args.output or args.show):
        parser.error("give a known job, a tables folder and an output path (or --show N)")
    spark = SparkSession.builder.appName(f"ledgerlens-{args.job}").getOrCreate()
    if args.snapshot_date:
        spark.conf.set("spark.ledgerlens.snapshotDate", args.snapshot_date)
    if args.fx_rates:
        spark.conf.set("spark.ledgerlens.fxRates", args.fx_rates)
    result = jobs[args.job](spark, args.tables_dir)
    if args.show:
        result.show(args.show, truncate=False)
    else:
        result.write.mode("overwrite").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
