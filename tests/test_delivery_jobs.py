"""The batch delivery job and the day-feed repair, from the command line, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt

from periodcast.__main__ import main
from tests.rows import daily_rows


def record(number: int, day: int, end: str | None, value: str) -> tuple:
    received = dt.datetime(2024, 3, day, 12, tzinfo=dt.UTC)
    return (number, day, received, "AAA", "Month", end, "sales", value, value, None, None, None, None)


def rows_of(frame) -> list:
    return sorted(map(tuple, frame.collect()), key=repr)


def test_repair_fills_a_gap_from_the_levels(spark, tmp_root):
    days = [("AAA", "2024-01-01", "sales", 5.0, 5.0), ("AAA", "2024-01-04", "sales", 1.0, 12.0), ("AAA", "2024-01-04", "sales", None, 12.0)]
    daily_rows(spark, days).write.parquet(f"{tmp_root}/days")
    for source, target in (("days", "repaired"), ("repaired", "again")):
        main(["repair", "--input", f"{tmp_root}/{source}", "--output", f"{tmp_root}/{target}"])
        repaired = rows_of(spark.read.parquet(f"{tmp_root}/{target}").select("PERIODEND", "DURATION", "VALUE", "CUMULATIVEVALUE"))
        assert repaired == [
            ("2024-01-01", "Day", 5.0, 5.0), ("2024-01-02", "Day", 3.0, 8.0), ("2024-01-03", "Day", 3.0, 11.0), ("2024-01-04", "Day", 1.0, 12.0),
        ]
