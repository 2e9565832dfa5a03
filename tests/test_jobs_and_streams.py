"""Jobs replace their outputs; stream jobs survive restarts and ignore arrival order."""

from __future__ import annotations

import datetime as dt
import glob
import os
import time

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from periodcast.operators import deliveries
from periodcast.operators.resample import daily_conversion
from periodcast.plans import catalog
from periodcast.sources.csv import read_feed_csv, write_csv
from periodcast.sources.tables import read_table, table_path
from periodcast.spec import DAILY_FEED_SCHEMA, DELIVERIES_SCHEMA


def assert_same_multiset(left, right):
    """Same rows with the same multiplicities, compared by Spark (NaN equals NaN there)."""
    assert left.count() == right.count()
    assert left.exceptAll(right).count() == 0
    assert right.exceptAll(left).count() == 0


def test_csv_single_file_and_replace(spark, small_dir, tmp_root):
    target = os.path.join(tmp_root, "csv")
    daily = read_table(spark, small_dir, "daily_feed")
    write_csv(daily, target, single_file=True)
    write_csv(daily, target, single_file=True)
    parts = [p for p in glob.glob(os.path.join(target, "part-*")) if not p.endswith(".crc")]
    assert len(parts) == 1
    back = read_feed_csv(spark, target, DAILY_FEED_SCHEMA)
    assert back.count() == daily.count()
    inferred = read_feed_csv(spark, target)
    types = dict(inferred.dtypes)
    assert types["VALUE"] == "double" and types["TICKER"] == "string"


def _split_deliveries(spark, folder, target, pieces, order_desc=False):
    """Write the deliveries as several files, in RECEIVED_AT order or reversed."""
    table = read_table(spark, folder, "feed_deliveries")
    ordered = table.orderBy(F.col("RECEIVED_AT").desc() if order_desc else F.col("RECEIVED_AT"), "RECORD_ID")
    rows = ordered.collect()
    size = (len(rows) + pieces - 1) // pieces
    os.makedirs(target, exist_ok=True)
    for k in range(pieces):
        chunk = rows[k * size:(k + 1) * size]
        if chunk:
            part = spark.createDataFrame(chunk, table.schema).toPandas()
            pq.write_table(
                pa.Table.from_pandas(part, preserve_index=False),
                os.path.join(target, f"batch-{k:03d}.parquet"),
                coerce_timestamps="us",
                allow_truncated_timestamps=True,
            )
    return table


def _stop_after_first_batch(query, timeout=120):
    """Stop a running query once it has completed one micro-batch with input."""
    deadline = time.time() + timeout
    while time.time() < deadline:
        if any(p.get("numInputRows", 0) > 0 for p in query.recentProgress):
            break
        time.sleep(0.5)
    query.stop()


def test_command_line_jobs(spark, small_dir, tmp_root):
    from periodcast.__main__ import main

    daily, report = os.path.join(tmp_root, "daily"), os.path.join(tmp_root, "report")
    main(["daily", "--input", table_path(small_dir, "period_feed"), "--output", daily])
    main(["quarterly", "--input", daily, "--output", report, "--weight", "0.7"])
    assert_same_multiset(spark.read.parquet(report), catalog.feed_to_forecast_report(spark, small_dir))
    clean, rejects = os.path.join(tmp_root, "clean"), os.path.join(tmp_root, "rejects")
    main(["quarantine", "--input", table_path(small_dir, "period_feed"), "--clean", clean, "--quarantine", rejects])
    total = read_table(spark, small_dir, "period_feed").count()
    assert spark.read.parquet(clean).count() + spark.read.parquet(rejects).count() == total


def _delivered(spark, rows):
    """Made-up deliveries from (record, day of receipt, ticker, label, period end, value) tuples."""
    full = [
        (record, day, dt.datetime(2026, 8, day), ticker, label, end, "Index", value, None, None, None, None, None)
        for record, day, ticker, label, end, value in rows
    ]
    return spark.createDataFrame(full, DELIVERIES_SCHEMA)
