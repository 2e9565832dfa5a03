"""Invariants of conversion and forecasts on generated, reconciled feeds without repeats."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from periodcast.operators import forecast, normalize, quarters, resample
from tests.rows import daily_rows, feed_rows

STEP_DAYS = {"Week": 7, "Month": 30, "Quarter": 91, "Mid-month": 15}

series_strategy = st.lists(
    st.tuples(
        st.sampled_from(sorted(STEP_DAYS)),
        st.lists(st.tuples(st.integers(1, 3), st.integers(-5000, 50000)), min_size=2, max_size=12),
    ),
    min_size=1,
    max_size=4,
)


def _build_feed(series):
    rows, expected = [], {}
    for k, (label, periods) in enumerate(series):
        day = dt.date(2022, 1, 3) + dt.timedelta(days=k)
        level = 0.0
        ends = []
        for gap, cents in periods:
            value = cents / 100
            level = round(level + value, 2)
            rows.append((f"T{k}", label, day.isoformat(), "I", f"{value:.2f}", f"{level:.2f}"))
            ends.append((day, value, level))
            day = day + dt.timedelta(days=STEP_DAYS[label] * gap)
        expected[f"T{k}"] = ends
    return rows, expected


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(series=series_strategy)
def test_conversion_invariants(spark, series):
    rows, expected = _build_feed(series)
    daily = resample.daily_rows(feed_rows(spark, rows)).collect()
    by_series = defaultdict(list)
    for r in daily:
        by_series[r["TICKER"]].append(r)
    for ticker, ends in expected.items():
        got = sorted(by_series[ticker], key=lambda r: r["DAY_DATE"])
        first, last = ends[0][0], ends[-1][0]
        # One row per day from the first period end up to the day before the last.
        assert [r["DAY_DATE"] for r in got] == [first + dt.timedelta(days=i) for i in range((last - first).days)]
        # Daily values add up to the reported values, less the anchor row's.
        assert abs(sum(r["VALUE"] for r in got) - sum(v for _, v, _ in ends[1:])) < 1e-6
        # Each period's last day reaches the reported level.
        levels = {r["DAY_DATE"]: r["CUMULATIVEVALUE"] for r in got}
        for end, _, level in ends[1:]:
            assert abs(levels[end - dt.timedelta(days=1)] - level) < 1e-6


day_values = st.lists(st.one_of(st.integers(-1000, 1000), st.just(0)), min_size=20, max_size=200)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=day_values, start=st.integers(0, 400))
def test_forecast_invariants(spark, values, start):
    first = dt.date(2022, 1, 1) + dt.timedelta(days=start)
    days = [((first + dt.timedelta(days=i)).isoformat(), float(v)) for i, v in enumerate(values)]
    daily = daily_rows(spark, [("T", d, "I", v, 0.0) for d, v in days])
    loaded = normalize.load_daily_feed(daily)
    metrics = quarters.quarter_metrics(loaded)
    last_rows = metrics.withColumn(
        "_last", F.max("day_of_quarter").over(Window.partitionBy("quarter_start"))
    ).where(F.col("day_of_quarter") == F.col("_last"))
    for r in last_rows.collect():
        assert abs(r["quarter_to_date_value"] - r["quarter_total"]) < 1e-6
    one = forecast.forecast_timeline(loaded, weight=1.0).orderBy("DAY_DATE").collect()
    zero = forecast.forecast_timeline(loaded, weight=0.0).orderBy("DAY_DATE").collect()
    for a, b in zip(one, zero):
        assert a["hybrid_forecast"] == a["simple_forecast"]
        if b["seasonal_forecast"] is not None:
            assert abs(b["hybrid_forecast"] - b["seasonal_forecast"]) < 1e-9 * max(1.0, abs(b["seasonal_forecast"]))
