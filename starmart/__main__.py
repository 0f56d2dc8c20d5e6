"""Command line: load the warehouse, refresh a month, or run a report.

    python -m starmart load --feeds /data/feeds --root s3a://bucket/warehouse
    python -m starmart reload --feeds /data/published --root s3a://bucket/warehouse --csv
    python -m starmart compact --root s3a://bucket/warehouse
    python -m starmart refresh --feeds /data/feeds --root s3a://bucket/warehouse --year 2016 --month 4
    python -m starmart report arrival_trends --feeds /data/feeds --out s3a://bucket/reports/trends

The session comes from ``SparkSession.builder.getOrCreate()``, so master,
resources and settings are whatever ``spark-submit`` provides.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from starmart import runners
from starmart.plans import commits, warehouse
from starmart.sources.feeds import ARRIVALS, read_feed, read_feeds, read_published_feeds


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="starmart")
    sub = parser.add_subparsers(dest="command", required=True)
    load = sub.add_parser("load", help="load all five tables under one root")
    load.add_argument("--feeds", required=True)
    load.add_argument("--root", required=True)
    reload = sub.add_parser("reload", help="load all five tables and switch readers to them at once")
    reload.add_argument("--feeds", required=True)
    reload.add_argument("--root", required=True)
    reload.add_argument("--csv", action="store_true", help="the reference feeds are CSV files as published")
    compact = sub.add_parser("compact", help="put small files of a fact stored by reload together")
    compact.add_argument("--root", required=True)
    refresh = sub.add_parser("refresh", help="replace one file month of the stored fact")
    refresh.add_argument("--feeds", required=True)
    refresh.add_argument("--root", required=True)
    refresh.add_argument("--year", type=int, required=True)
    refresh.add_argument("--month", type=int, required=True)
    report = sub.add_parser("report", help="run a report over the feeds and store it as Parquet")
    report.add_argument("name")
    report.add_argument("--feeds", required=True)
    report.add_argument("--out", required=True)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"starmart-{args.command}").getOrCreate()
    if args.command == "load":
        warehouse.load_warehouse(spark, read_feeds(spark, args.feeds), args.root).show(truncate=False)
    elif args.command == "reload":
        stored = commits.Warehouse(spark, args.root)
        commits.reload(stored, (read_published_feeds if args.csv else read_feeds)(spark, args.feeds))
        commits.row_counts(stored).show(truncate=False)
    elif args.command == "compact":
        commits.compact(commits.Warehouse(spark, args.root)).show(1000)
    elif args.command == "refresh":
        raw = read_feed(spark, args.feeds, ARRIVALS)
        warehouse.refresh_month(spark, raw, args.root, args.year, args.month).show(truncate=False)
        warehouse.rebuild_calendar(spark, args.root)
    else:
        job = getattr(runners, args.name, None)
        if job is None or args.name.startswith("_"):
            parser.error(f"unknown report {args.name!r}")
        job(spark, args.feeds).write.mode("overwrite").parquet(args.out)


if __name__ == "__main__":
    main()
