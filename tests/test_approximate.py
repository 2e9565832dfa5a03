"""Approximate queries checked against exact answers within their allowed error."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from periodcast.plans import catalog
from periodcast.plans import reference_sql as ref
from tests.compare import duck_frame, duck_views


def _check_quantiles(result, values_by_ticker, fractions):
    """Each returned value is one of the group's values whose count of values at or below it
    lies within 1% of the target rank; when a run of ties leaves no such value (an all-zero
    ticker, say), it must be the exact quantile value."""
    assert set(result["TICKER"]) == set(values_by_ticker)
    for _, row in result.iterrows():
        values = np.sort(np.asarray(values_by_ticker[row["TICKER"]], dtype=float))
        n = len(values)
        assert row["n"] == n
        at_most = np.searchsorted(values, values, side="right")
        for q, col in fractions:
            got = row[col]
            matches = np.isclose(values, got, rtol=1e-9, atol=1e-12)
            assert matches.any(), (row["TICKER"], col, got)
            inside = ((q - 0.01) * n <= at_most) & (at_most <= (q + 0.01) * n + 1)
            if inside.any():
                assert (matches & inside).any(), (row["TICKER"], col, got, n)
            else:
                exact = values[max(int(np.ceil(q * n)) - 1, 0)]
                assert np.isclose(got, exact, rtol=1e-9, atol=1e-12), (row["TICKER"], col, got, exact)


def test_distinct_series_within_error(spark, mid_dir):
    exact = duck_frame(
        duck_views(mid_dir),
        """SELECT DURATION, count(*) AS rows, count(DISTINCT (TICKER, INDEXNAME)) AS series
           FROM period_feed WHERE TICKER IS NOT NULL AND INDEXNAME IS NOT NULL GROUP BY DURATION""",
    )
    got = catalog.distinct_series_approx(spark, mid_dir).toPandas()
    merged = exact.merge(got, on="DURATION", how="outer", suffixes=("_exact", "_approx"))
    assert len(merged) == len(exact) == len(got)
    assert (merged["rows_exact"] == merged["rows_approx"]).all()
    slack = np.maximum(0.05 * merged["series_exact"], 2)
    assert (np.abs(merged["series_approx"] - merged["series_exact"]) <= slack).all()


def test_daily_value_quantiles_are_exact(spark, small_dir):
    daily = duck_frame(duck_views(small_dir), ref.DAILY_SPREAD)
    daily = daily[daily["VALUE"].notna()]
    by_ticker = {t: g["VALUE"].to_numpy() for t, g in daily.groupby("TICKER")}
    result = catalog.daily_value_quantiles(spark, small_dir).toPandas()
    assert set(result["TICKER"]) == set(by_ticker)
    for row in result.itertuples():
        values = np.sort(by_ticker[row.TICKER])
        assert row.n == len(values)
        for q, got in [(0.5, row.p50), (0.99, row.p99)]:
            assert got == pytest.approx(values[max(int(np.ceil(q * row.n)) - 1, 0)], rel=1e-9, abs=1e-12)


def test_forecast_error_quantiles_within_rank_error(spark, small_dir):
    con = duck_views(small_dir)
    errors = duck_frame(
        con,
        ref.QUARTERLY_FORECAST_REPORT.replace(
            "SELECT TICKER, DURATION, PERIODEND, INDEXNAME, FORECAST_VALUE",
            "SELECT TICKER, forecast_error_pct, DURATION, PERIODEND, INDEXNAME, FORECAST_VALUE",
        ),
    )
    errors = errors[errors["TICKER"].notna() & errors["forecast_error_pct"].notna()]
    by_ticker = {t: g["forecast_error_pct"].to_numpy() for t, g in errors.groupby("TICKER")}
    result = catalog.forecast_error_quantiles(spark, small_dir).toPandas()
    _check_quantiles(result, by_ticker, [(0.1, "p10"), (0.5, "p50"), (0.9, "p90")])


def test_exact_medians_and_weighted_quantiles_match_brute_force(spark):
    from periodcast.operators.quantiles import exact_medians, weighted_quantiles

    rng = np.random.default_rng(7)
    rows = []
    # One heavy group with many ties, a few small groups, an even-sized group and nulls.
    rows += [("heavy", float(v), int(w)) for v, w in zip(rng.integers(0, 50, 5000), rng.integers(1, 9, 5000))]
    rows += [("small", float(v), 1) for v in [3.0, 1.0, 2.0]]
    rows += [("even", float(v), 2) for v in [4.0, 1.0, 3.0, 10.0]]
    rows += [("nulls", None, 1), ("nulls", 5.0, 1)]
    df = spark.createDataFrame(rows, "g string, v double, w long").repartition(6)
    medians = {r["g"]: r["median"] for r in exact_medians(df, "g", "v").collect()}
    quantiles = {r["g"]: r for r in weighted_quantiles(df, "g", "v", "w", [0.5, 0.9], ["p50", "p90"]).collect()}
    for g in {r[0] for r in rows}:
        values = np.array([v for k, v, _ in rows if k == g and v is not None])
        assert medians[g] == np.median(values)
        expanded = np.sort(np.repeat(values, [w for k, v, w in rows if k == g and v is not None]))
        n = len(expanded)
        assert quantiles[g]["n"] == n
        for q, col in [(0.5, "p50"), (0.9, "p90")]:
            assert quantiles[g][col] == expanded[max(int(np.ceil(q * n)) - 1, 0)]


def test_close_values_are_ranked_in_many_slices(spark):
    """A million values within 1 % of each other, nearly all rows under one key."""
    from periodcast.operators.quantiles import exact_medians, value_slice

    shuffled = (F.col("id") * 7919) % 1_000_001
    rows = spark.range(1_000_001).select(F.lit("g").alias("g"), (1000 + shuffled / 100_000).alias("v"))
    heaviest = rows.groupBy(value_slice(F.col("v"))).count().agg(F.max("count"), F.count("*")).first()
    assert heaviest[0] < 2_000 and heaviest[1] > 900
    others = spark.range(1000).select(F.concat(F.lit("o"), F.col("id") % 10).alias("g"), (F.col("id") / 10).alias("v"))
    medians = {row["g"]: row["median"] for row in exact_medians(rows.union(others), "g", "v").collect()}
    assert medians["g"] == 1005.0
    assert medians["o3"] == pytest.approx((49.3 + 50.3) / 2)


def test_ranks_of_empty_and_null_groups(spark):
    """Groups without a value, and rows without a group, give no result."""
    from periodcast.operators.quantiles import exact_medians, weighted_quantiles

    rows = spark.createDataFrame([("a", None, 1), (None, 2.0, 1), ("b", -0.0, 1), ("b", 0.0, 1)], "g string, v double, w long")
    assert [tuple(r) for r in exact_medians(rows, "g", "v").collect()] == [("b", 0.0)]
    assert exact_medians(rows.limit(0), "g", "v").count() == 0
    assert weighted_quantiles(rows.limit(0), "g", "v", "w", [0.5], ["p50"]).count() == 0


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_median_of_a_million_values_does_not_depend_on_exchange_reuse(spark, reuse):
    from periodcast.operators.quantiles import exact_medians

    before = spark.conf.get("spark.sql.exchange.reuse")
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        shuffled = (F.col("id") * 7919) % 1_000_000
        rows = spark.range(1_000_000).select(F.lit("g").alias("g"), ((shuffled - 400_000) / 1000).alias("v"))
        (row,) = exact_medians(rows, "g", "v").collect()
    finally:
        spark.conf.set("spark.sql.exchange.reuse", before)
    assert row["median"] == pytest.approx(99.9995, abs=1e-9)


def test_value_slices_rise_with_the_value(spark):
    from periodcast.operators.quantiles import value_slice

    values = [-math.inf, -1e300, -2.5, -2.0, -5e-324, 0.0, 5e-324, 1e-9, 1.0, 1.5, 1e300, math.inf, math.nan]
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v double")
    slices = [r["s"] for r in rows.select("i", value_slice(F.col("v")).alias("s")).orderBy("i").collect()]
    assert slices == sorted(slices)
    assert len(set(slices)) == len(values) - 1  # infinity and not-a-number share the last slice
