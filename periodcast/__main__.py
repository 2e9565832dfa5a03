"""Command-line entry point for the batch jobs.

    python -m periodcast daily --input FEED --output DAILY
    python -m periodcast quarterly --input DAILY --output REPORT [--timeline TIMELINE] [--weight 0.7]
    python -m periodcast feed-to-report --input FEED --daily-output DAILY --output REPORT [--weight 0.7]
    python -m periodcast quarantine --input FEED --clean CLEAN --quarantine REJECTS
    python -m periodcast repair --input DAILY --output REPAIRED
    python -m periodcast store --input FEED --store STORE [--buckets 64]
    python -m periodcast deliver --store STORE --input DELIVERIES --quarantine REJECTS --log LOG
    python -m periodcast deliver-by-month --store STORE --input DELIVERIES [--keep 3]
    python -m periodcast withdraw --store STORE --daily-store DAYS --feed FEED --input DELIVERIES --start TIME --end TIME --log LOG
    python -m periodcast full-history --input FEED --output DAILY
    python -m periodcast align --input FEED --official TOTALS --output DAILY
    python -m periodcast repair-periods --input FEED --output REPAIRED --quarantine REJECTS

The session comes from ``SparkSession.builder.getOrCreate()``, so master and resources are
whatever ``spark-submit`` or the environment configures. Inputs are Parquet unless
``--input-format csv`` is given; every output replaces earlier contents.
"""

from __future__ import annotations

import argparse
from datetime import datetime

from pyspark.sql import SparkSession

from periodcast.plans import delivery_jobs, jobs, stores
from periodcast.sources.tables import read_path
from periodcast.spec import DEFAULT_WEIGHT


def parse(argv=None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="periodcast", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="job", required=True)

    daily = sub.add_parser("daily", help="raw period feed to day-level feed")
    daily.add_argument("--input", required=True)
    daily.add_argument("--output", required=True)
    daily.add_argument("--input-format", default="parquet", choices=["parquet", "csv"])
    daily.add_argument("--output-format", default="parquet", choices=["parquet", "csv"])

    quarterly = sub.add_parser("quarterly", help="day-level feed to mid-quarter forecast report")
    quarterly.add_argument("--input", required=True)
    quarterly.add_argument("--output", required=True)
    quarterly.add_argument("--timeline")
    quarterly.add_argument("--weight", type=float, default=DEFAULT_WEIGHT)
    quarterly.add_argument("--input-format", default="parquet", choices=["parquet", "csv"])
    quarterly.add_argument("--output-format", default="parquet", choices=["parquet", "csv"])
    quarterly.add_argument("--timeline-format", default="parquet", choices=["parquet", "csv"])

    end_to_end = sub.add_parser("feed-to-report", help="both jobs through a stored day-level feed")
    end_to_end.add_argument("--input", required=True)
    end_to_end.add_argument("--daily-output", required=True)
    end_to_end.add_argument("--output", required=True)
    end_to_end.add_argument("--weight", type=float, default=DEFAULT_WEIGHT)
    end_to_end.add_argument("--input-format", default="parquet", choices=["parquet", "csv"])

    quarantine = sub.add_parser("quarantine", help="split the raw feed into clean and set-aside rows")
    quarantine.add_argument("--input", required=True)
    quarantine.add_argument("--clean", required=True)
    quarantine.add_argument("--quarantine", required=True)
    quarantine.add_argument("--input-format", default="parquet", choices=["parquet", "csv"])

    repair = sub.add_parser("repair", help="day-level feed with one complete row per series and day")
    repair.add_argument("--input", required=True)
    repair.add_argument("--output", required=True)
    repair.add_argument("--input-format", default="parquet", choices=["parquet", "csv"])

    store = sub.add_parser("store", help="store a period feed so that deliveries can be applied to it")
    store.add_argument("--input", required=True)
    store.add_argument("--store", required=True)
    store.add_argument("--buckets", type=int, default=stores.DEFAULT_BUCKETS)
    store.add_argument("--input-format", default="parquet", choices=["parquet", "csv"])

    deliver = sub.add_parser("deliver", help="apply deliveries to a stored period feed")
    deliver.add_argument("--store", required=True)
    deliver.add_argument("--input", required=True)
    deliver.add_argument("--quarantine", required=True)
    deliver.add_argument("--log", required=True)
    deliver.add_argument("--input-format", default="parquet", choices=["parquet", "csv"])

    monthly = sub.add_parser("deliver-by-month", help="apply deliveries month by month, a version each, and expire old versions")
    withdraw = sub.add_parser("withdraw", help="take the records received in a span of time back out of a stored feed")
    history = sub.add_parser("full-history", help="day-level feed from the best cadence that reaches each day")
    align = sub.add_parser("align", help="day-level feed whose quarters add up to the official totals")
    periods = sub.add_parser("repair-periods", help="period feed with one spelling per series and one row per period")
    further = {
        monthly: ("--store", "--input"),
        withdraw: ("--store", "--daily-store", "--feed", "--input", "--start", "--end", "--log"),
        history: ("--input", "--output"),
        align: ("--input", "--official", "--output"),
        periods: ("--input", "--output", "--quarantine"),
    }
    for job, names in further.items():
        for name in names:
            job.add_argument(name, required=True)
        job.add_argument("--input-format", default="parquet", choices=["parquet", "csv"])
    monthly.add_argument("--keep", type=int, default=3)
    return parser.parse_args(argv)


def main(argv=None) -> None:
    args = parse(argv)
    spark = SparkSession.builder.appName(f"periodcast-{args.job}").getOrCreate()
    if args.job == "daily":
        jobs.run_daily_conversion(spark, args.input, args.output, args.input_format, args.output_format)
    elif args.job == "quarterly":
        jobs.run_quarterly_report(
            spark, args.input, args.output, args.timeline, args.weight, args.input_format, args.output_format, args.timeline_format
        )
    elif args.job == "feed-to-report":
        jobs.run_feed_to_report(spark, args.input, args.daily_output, args.output, args.weight, args.input_format)
    elif args.job == "repair":
        jobs.run_daily_repair(spark, args.input, args.output, args.input_format)
    elif args.job == "store":
        stores.create_feed_store(read_path(spark, args.input, "period_feed", args.input_format), args.store, args.buckets)
    elif args.job == "deliver":
        arrived = read_path(spark, args.input, "feed_deliveries", args.input_format)
        delivery_jobs.run_deliveries(spark, args.store, arrived, args.quarantine, args.log)
    elif args.job == "deliver-by-month":
        delivery_jobs.apply_by_month(spark, args.store, read_path(spark, args.input, "feed_deliveries", args.input_format))
        for folder in stores.expire_versions(spark, args.store, args.keep):
            print(f"no longer used, may be deleted: {folder}")
    elif args.job == "withdraw":
        arrived = read_path(spark, args.input, "feed_deliveries", args.input_format)
        base = read_path(spark, args.feed, "period_feed", args.input_format)
        span = datetime.fromisoformat(args.start), datetime.fromisoformat(args.end)
        delivery_jobs.withdraw_deliveries(spark, args.store, args.daily_store, base, arrived, *span, args.log)
    elif args.job == "full-history":
        jobs.run_full_history_conversion(spark, args.input, args.output, args.input_format)
    elif args.job == "align":
        jobs.run_official_alignment(spark, args.input, args.official, args.output, args.input_format)
    elif args.job == "repair-periods":
        jobs.run_period_repair(spark, args.input, args.output, args.quarantine, args.input_format)
    else:
        jobs.run_feed_quarantine(spark, args.input, args.clean, args.quarantine, args.input_format)


if __name__ == "__main__":
    main()
