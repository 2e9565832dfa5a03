"""Version history and withdrawal of deliveries, and the jobs that repair a feed, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

from periodcast.__main__ import main
from periodcast.operators.deliveries import within_ends
from periodcast.spec import QUARTER_ACTUALS_SCHEMA
from tests.rows import feed_rows


def record(number: int, month: int, end: str | None, value: str) -> tuple:
    received = dt.datetime(2024, month, 3, 12, tzinfo=dt.UTC)
    return (number, month, received, "AAA", "Month", end, "sales", value, value, None, None, None, None)


def values(frame) -> list:
    return sorted((row.PERIODEND, row.VALUE) for row in frame.collect())


def months(spark, *ends):
    return feed_rows(spark, [("AAA", "Month", end, "sales", "10", "10") for end in ends])


def test_repair_alignment_and_full_history_from_the_command_line(spark, tmp_root):
    def at(name):
        return f"{tmp_root}/{name}"

    raw = [
        ("AAA", "Month", "2024-01-01", "sales", "0", "0"), ("AAA", "month ", "2/1/2024", "sales", "1,031", None),
        (" aaa", "Month", "2024-03-01", "Sales", None, "1060"), ("AAA", "Month", "2024-04-01", "sales", "31", None),
        ("AAA", "Month", "TBD", "sales", "1", "1"), (None, "Month", "2024-04-01", "sales", "1", "1"),
        ("AAA", "Year", "2023-12-30", "sales", "1", "1"), ("AAA", "Year", "2024-01-03", "sales", "8", "9"),
    ]
    feed_rows(spark, raw).write.parquet(at("raw"))
    main(["repair-periods", "--input", at("raw"), "--output", at("feed"), "--quarantine", at("rejects")])
    main(["repair-periods", "--input", at("feed"), "--output", at("again"), "--quarantine", at("none")])
    feed = spark.read.parquet(at("feed"))
    monthly = feed.where("DURATION = 'Month'").orderBy("PERIODEND").selectExpr("TICKER", "INDEXNAME", "double(VALUE)", "double(CUMULATIVEVALUE)")
    assert [tuple(row) for row in monthly.collect()] == [("AAA", "sales", v, c) for v, c in ((0, 0), (1031, 1031), (29, 1060), (31, 1091))]
    assert feed.exceptAll(spark.read.parquet(at("again"))).isEmpty() and spark.read.parquet(at("rejects")).count() == 2

    official = (1, "AAA", "sales", dt.date(2024, 3, 31), 2000.0, 0, None)
    spark.createDataFrame([official], QUARTER_ACTUALS_SCHEMA).write.parquet(at("official"))
    main(["align", "--input", at("feed"), "--official", at("official"), "--output", at("aligned")])
    aligned = spark.read.parquet(at("aligned")).selectExpr("count(*)", "round(sum(VALUE), 6)", "round(max(CUMULATIVEVALUE), 6)")
    assert tuple(aligned.first()) == (91, 2000.0, 2000.0)

    main(["full-history", "--input", at("feed"), "--output", at("days")])
    early = spark.read.parquet(at("days")).where("PERIODEND < '2024-01-02'").orderBy("PERIODEND").select("PERIODEND", "VALUE")
    # the yearly row covers 30 December to 2 January; the months begin on 1 January
    expected = [("2023-12-30", 2.0), ("2023-12-31", 2.0), ("2024-01-01", 1031 / 31)]
    assert [(row[0], round(row[1], 9)) for row in early.collect()] == [(day, round(value, 9)) for day, value in expected]


def test_rows_outside_the_period_ends_of_some_keys_are_told_apart(spark):
    ends = spark.sql("select explode(array(date'2024-01-01', date'2024-02-01', date'2024-03-01', null)) PERIODEND_DATE")
    for keys, inside in ((ends.where("PERIODEND_DATE > '2024-01-15'"), 2), (ends.limit(0), 0)):
        within = within_ends(keys)
        assert (ends.where(within).count(), ends.where(~within).count()) == (inside, 4 - inside)
