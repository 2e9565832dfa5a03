"""Physical plan checks: no Python evaluation, one scan, pruned columns, bounded shuffles."""

from __future__ import annotations

import pytest

from periodcast.operators import resample
from periodcast.operators.forecast import snapshot_forecasts
from periodcast.operators.official import align_to_official_totals
from periodcast.operators.report import format_report
from periodcast.operators.resample import converted_for_forecast, day_tasks, days_by_series, full_history_days
from periodcast.plans import catalog
from periodcast.spec import QUARTER_ACTUALS_SCHEMA
from tests.rows import daily_rows, feed_rows


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_reads_once_and_shuffles_three_times(spark, small_dir):
    # One exchange collapses exact copies after a map-side partial aggregate, one feeds the
    # (series, quarter) window, one the narrow (series, ordinal) curve window.
    plan = _plan(catalog.quarterly_forecast_report(spark, small_dir))
    assert "Python" not in plan
    assert plan.count("FileScan parquet") == 1
    assert plan.count("Exchange hashpartitioning") == 3
    assert "partial_count" in plan
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    assert "COMMENT" not in scan
    assert "PushedFilters: [IsNotNull(DURATION), EqualTo(DURATION,Day)]" in scan


def test_conversion_splits_series_by_time_bucket(spark, small_dir):
    plan = _plan(catalog.daily_conversion(spark, small_dir))
    assert "Python" not in plan
    assert "_bucket" in plan
    window_lines = [line for line in plan.splitlines() if "Window [lag(PERIODEND_DATE" in line]
    assert window_lines and all("_bucket" in line for line in window_lines)


def test_no_python_anywhere(spark, small_dir):
    names = [
        "feed_to_forecast_report", "feed_quarantine", "feed_validation_summary", "cadence_cross_check",
        "series_profile", "daily_value_quantiles", "forecast_error_bands", "hybrid_weight_fit",
        "feed_upsert_merge", "restatement_audit", "monthly_snapshot_forecasts",
    ]
    for name in names:
        plan = _plan(getattr(catalog, name)(spark, small_dir))
        assert "Python" not in plan and "CartesianProduct" not in plan, name
        assert "BroadcastNestedLoopJoin" not in plan, name


def test_converted_report_scans_the_feed_once_for_its_rows(spark, small_dir):
    # The spans' branches share one aggregate; after execution the adaptive plan reads the
    # feed's value columns once and reuses that shuffle for the other branches.
    df = catalog.feed_to_forecast_report(spark, small_dir)
    df.collect()
    plan = _plan(df)
    final = plan.split("== Initial Plan ==")[0]
    wide = [line for line in final.splitlines() if "FileScan parquet" in line and "VALUE" in line]
    assert len(wide) == 1
    assert "ReusedExchange" in final


def test_a_report_of_a_converted_feed_shuffles_periods_but_no_days(spark):
    feed = feed_rows(spark, [("A", "Month", f"2024-{month:02}-01", "I", "90", "1") for month in range(1, 13)])
    plan = _plan(format_report(snapshot_forecasts(converted_for_forecast(feed))))
    after_days, found, before_days = plan.partition("Generate explode(sequence(span_start")
    assert found and "Exchange" in before_days
    assert "Exchange" not in after_days


def test_aligned_days_and_days_of_the_full_history_are_not_shuffled(spark):
    feed = feed_rows(spark, [("A", "Month", f"2024-{month:02}-01", "I", "90", "1") for month in range(1, 13)])
    totals = spark.createDataFrame([], QUARTER_ACTUALS_SCHEMA)
    for days in (full_history_days(feed), align_to_official_totals(days_by_series(feed), totals)):
        after_days, found, before_days = _plan(days).partition("Generate explode(sequence(span_start")
        assert found and "Exchange" in before_days
        assert "Exchange" not in after_days


def test_large_conversions_read_and_shuffle_their_feed_once(spark, small_dir):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for a feed with many series
    try:
        for query in (catalog.daily_conversion, catalog.full_history_conversion):
            converted = query(spark, small_dir)
            converted.collect()
            final = _plan(converted).split("== Initial Plan ==")[0]
            assert len([line for line in final.splitlines() if "FileScan parquet" in line and "VALUE" in line]) == 1, query
            bucketed = [line for line in final.splitlines() if "_bucket" in line and "REPARTITION_BY_COL" in line and "ReusedExchange" not in line]
            assert len(bucketed) == 1, query
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_days_of_a_large_feed_are_dealt_over_more_tasks(spark):
    assert day_tasks(spark, 1000) == day_tasks(spark) < day_tasks(spark, 50_000_000) == 1000


@pytest.mark.parametrize("query", [catalog.period_feed_repair, catalog.period_value_outliers])
def test_larger_feeds_are_dealt_over_more_tasks(spark, small_dir, monkeypatch, query):
    """So that what one task puts in order does not grow with the feed."""
    monkeypatch.setattr(resample, "ROWS_PER_TASK", 50)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        tasks = query(spark, small_dir).rdd.getNumPartitions()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert tasks > 20 > int(spark.conf.get("spark.sql.shuffle.partitions"))
