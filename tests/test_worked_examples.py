"""Hand-worked examples of cadence choice, daily conversion and forecasts."""

from __future__ import annotations

import datetime as dt

import pytest

from periodcast.operators import cadence, forecast, normalize, report, resample
from tests.rows import daily_rows, feed_rows


@pytest.mark.parametrize(
    "labels, chosen",
    [
        (["Week", "Month", "Quarter"], "Week"),
        (["Mid-month", "Year"], "Year"),
        (["Day", "Custom Quarter"], "Custom Quarter"),
        (["Day", "Biweekly"], "Biweekly"),
        (["week", "Month"], "Month"),
        ([None, "Month"], "Month"),
        ([None, "Day"], None),
    ],
)
def test_cadence_choice(spark, labels, chosen):
    feed = feed_rows(spark, [("T", label, "2024-01-01", "I", "1", "1") for label in labels])
    got = cadence.preferred_cadence(feed).collect()
    assert len(got) == 1 and got[0]["DURATION"] == chosen


def _convert(spark, rows, ticker="T"):
    feed = feed_rows(spark, [(ticker, "Week", d, "I", v, c) for d, v, c in rows])
    out = resample.daily_rows(feed).orderBy("DAY_DATE", "CUMULATIVEVALUE").collect()
    return [(r["DAY_DATE"].day, r["VALUE"], r["CUMULATIVEVALUE"]) for r in out]


def jan(day):
    return f"2024-01-{day:02d}"


def test_basic_spread(spark):
    got = _convert(spark, [(jan(1), "50", "50"), (jan(8), "70", "120"), (jan(15), "140", "260")])
    assert got == [(d, 10.0, 50.0 + 10 * d) for d in range(1, 8)] + [(d, 20.0, 120.0 + 20 * (d - 7)) for d in range(8, 15)]


def test_one_row_series_vanishes(spark):
    assert _convert(spark, [(jan(1), "50", "50")]) == []


def test_gap_spreads_over_whole_gap(spark):
    got = _convert(spark, [(jan(1), "50", "50"), (jan(15), "140", "190")])
    assert got == [(d, 10.0, 50.0 + 10 * d) for d in range(1, 15)]


def test_null_opening_level_starts_from_zero(spark):
    got = _convert(spark, [(jan(1), "50", None), (jan(8), "70", "120")])
    assert got == [(d, 10.0, 10.0 * d) for d in range(1, 8)]


def test_null_value_gives_null_measures(spark):
    got = _convert(spark, [(jan(1), "50", "50"), (jan(8), None, "120")])
    assert got == [(d, None, None) for d in range(1, 8)]


def test_unreconciled_level_jumps(spark):
    got = _convert(spark, [(jan(1), "0", "0"), (jan(3), "20", "500"), (jan(5), "20", "520")])
    assert got == [(1, 10.0, 10.0), (2, 10.0, 20.0), (3, 10.0, 510.0), (4, 10.0, 520.0)]


def test_repeated_period_end_counts_twice(spark):
    got = _convert(spark, [(jan(8), "70", "120"), (jan(8), "70", "120")])
    assert sorted(got) == [(7, 70.0, 120.0), (8, 70.0, 190.0)]


def test_bad_date_and_null_key_rows(spark):
    basic = [(jan(1), "50", "50"), (jan(8), "70", "120"), (jan(15), "140", "260")]
    with_junk = basic + [("junk", "5", "5")]
    assert _convert(spark, with_junk) == _convert(spark, basic)
    assert _convert(spark, basic, ticker=None) == []


def test_series_split_across_year_buckets(spark):
    # One series crossing several years: the previous row of each year's first period
    # comes from the prior year's last row.
    ends = ["2022-12-26", "2023-01-02", "2023-12-25", "2024-01-01", "2024-01-08"]
    feed = feed_rows(spark, [("T", "Week", d, "I", "7", str(7 * (k + 1))) for k, d in enumerate(ends)])
    spans = resample.period_spans(resample.preferred_rows(feed)).orderBy("PERIODEND_DATE").collect()
    assert [(str(r["span_start"]), str(r["PERIODEND_DATE"])) for r in spans] == list(zip(ends[:-1], ends[1:]))
    assert [r["prev_cum"] for r in spans] == [7.0, 14.0, 21.0, 28.0]


MONTHLY = [
    ("2023-01-01", "100", "100"),
    ("2023-02-01", "310", "410"),
    ("2023-03-01", "280", "690"),
    ("2023-04-01", "620", "1310"),
    ("2023-05-01", "600", "1910"),
    ("2023-06-01", "620", "2530"),
    ("2023-07-01", "300", "2830"),
]


def _report(spark, rows):
    feed = feed_rows(spark, [("T", "Month", d, "I", v, c) for d, v, c in rows])
    loaded = resample.converted_for_forecast(feed)
    return {r["PERIODEND"]: r for r in report.format_report(forecast.snapshot_forecasts(loaded)).collect()}


def test_feed_to_report(spark):
    got = _report(spark, MONTHLY)
    assert set(got) == {"2023-03-31", "2023-06-30"}
    q1, q2 = got["2023-03-31"], got["2023-06-30"]
    assert q1["FORECAST_VALUE"] == pytest.approx(923.430061, abs=1e-6)
    assert q1["ORIGINAL_VALUE"] == pytest.approx(1210)
    assert q1["FORECAST_CUMULATIVEVALUE"] == pytest.approx(1023.430061, abs=1e-6)
    assert q1["ORIGINAL_CUMULATIVEVALUE"] == pytest.approx(710)
    assert q1["FORECAST_ERROR_PERCENTAGE"] == pytest.approx(-0.2368)
    assert q2["FORECAST_VALUE"] == pytest.approx(1811.853901, abs=1e-6)
    assert q2["ORIGINAL_VALUE"] == pytest.approx(1520)
    assert q2["FORECAST_CUMULATIVEVALUE"] == pytest.approx(3121.853901, abs=1e-6)
    assert q2["ORIGINAL_CUMULATIVEVALUE"] == pytest.approx(2540)
    assert q2["FORECAST_ERROR_PERCENTAGE"] == pytest.approx(0.1920)
    assert q1["DURATION"] == "Est. Quarter" and q1["COMMENT"] == "QTD Forecast"


def test_curve_looks_ahead(spark):
    alone = _report(spark, MONTHLY[:4])
    assert set(alone) == {"2023-03-31"}
    q1 = alone["2023-03-31"]
    assert q1["FORECAST_VALUE"] == pytest.approx(1003.5, abs=1e-6)
    assert q1["FORECAST_CUMULATIVEVALUE"] == pytest.approx(1103.5, abs=1e-6)
    assert q1["FORECAST_ERROR_PERCENTAGE"] == pytest.approx(-0.1707)


def test_day_date_parsing(spark):
    feed = feed_rows(
        spark,
        [("T", "Week", p, "I", v, "1") for p, v in [
            ("2024-01-08", "1,200.50"), (" 2024-1-8 ", " 12 "), ("2024-01-08 00:00:00", "n/a"),
            ("2024-01-08T10:30", ""), ("2025-02-30", "-1.5e3"), ("1/8/2024", "+.5"), ("TBD", "1."),
        ]],
    )
    got = normalize.normalize_feed(feed).select("PERIODEND_DATE", "VALUE").collect()
    jan8 = dt.date(2024, 1, 8)
    assert [r["PERIODEND_DATE"] for r in got] == [jan8, jan8, jan8, jan8, None, None, None]
    assert [r["VALUE"] for r in got] == [None, 12.0, None, None, -1500.0, 0.5, 1.0]
