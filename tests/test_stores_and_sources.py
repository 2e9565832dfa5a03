"""Stores after emptied buckets and stopped writes, and sources in other layouts and zones.

The feed rows are made up for the tests.
"""

from __future__ import annotations

import pytest

from periodcast.operators.deliveries import point_in_time
from periodcast.operators.normalize import ensure_columns
from periodcast.sources.csv import read_feed_csv
from periodcast.spec import DELIVERIES_SCHEMA, PERIOD_FEED_SCHEMA


def feed_row(label: str, end: str, value: str = "10") -> dict:
    return {"TICKER": "AAA", "INDEXNAME": "sales", "DURATION": label, "PERIODEND": end, "VALUE": value, "CUMULATIVEVALUE": value}


def table(spark, rows, schema):
    return spark.createDataFrame([tuple(row.get(name) for name in schema.names) for row in rows], schema)


@pytest.fixture
def weekly_record(spark):
    record = feed_row("Week", "2024-02-05") | {"RECORD_ID": 1, "BATCH_ID": 1}
    return table(spark, [record], DELIVERIES_SCHEMA).selectExpr(
        *[c if c != "RECEIVED_AT" else "timestamp '2024-03-01 12:00:00Z' as RECEIVED_AT" for c in DELIVERIES_SCHEMA.names]
    )


def test_csv_columns_are_found_by_name(spark, tmp_root):
    spark.sql("select 'sales' INDEXNAME, 'x' VENDOR, 'AAA' TICKER, '5' VALUE").write.option("header", True).csv(f"{tmp_root}/csv")
    row = read_feed_csv(spark, f"{tmp_root}/csv", PERIOD_FEED_SCHEMA).first()
    assert (row["TICKER"], row["INDEXNAME"], row["VALUE"], row["DURATION"], row["VENDOR"]) == ("AAA", "sales", "5", None, "x")


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Tokyo"])
def test_as_of_is_in_utc(spark, weekly_record, zone):
    feed = table(spark, [feed_row("Month", "2024-01-01")], PERIOD_FEED_SCHEMA)
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        assert point_in_time(feed, weekly_record, "2024-03-01 11:59:59").count() == 1
        assert point_in_time(feed, weekly_record, "2024-03-01 12:00:00").count() == 2
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_ensure_columns_adds_typed_nulls(spark):
    row = ensure_columns(spark.range(1), {"id": PERIOD_FEED_SCHEMA["VALUE"].dataType, "VALUE": PERIOD_FEED_SCHEMA["VALUE"].dataType})
    assert row.dtypes == [("id", "bigint"), ("VALUE", "string")] and row.first()["VALUE"] is None
