"""Each named query against its DuckDB reference SQL, on the small and medium table sets."""

from __future__ import annotations

import pytest

from periodcast.plans import catalog
from periodcast.plans import reference_sql as ref
from tests.compare import assert_same_rows, duck_frame, duck_views

CASES = {
    "feed_normalize": (catalog.feed_normalize, ref.FEED_NORMALIZE),
    "daily_feed_load": (catalog.daily_feed_load, ref.DAILY_FEED_LOAD),
    "cadence_rank": (catalog.cadence_rank, ref.CADENCE_RANK),
    "preferred_cadence": (catalog.preferred_cadence, ref.PREFERRED_CADENCE),
    "cadence_filter": (catalog.cadence_filter, ref.CADENCE_FILTER),
    "period_spans": (catalog.period_spans, ref.PERIOD_SPANS),
    "daily_spread": (catalog.daily_spread, ref.DAILY_SPREAD),
    "daily_conversion": (catalog.daily_conversion, ref.DAILY_CONVERSION),
    "feed_union": (catalog.feed_union, ref.FEED_UNION),
    "cumulative_series": (catalog.cumulative_series, ref.CUMULATIVE_SERIES),
    "cumulative_chart_series": (catalog.cumulative_chart_series, ref.CUMULATIVE_CHART_SERIES),
    "quarter_to_date": (catalog.quarter_to_date, ref.QUARTER_TO_DATE),
    "quarter_totals": (catalog.quarter_totals, ref.QUARTER_TOTALS),
    "quarter_proportion": (catalog.quarter_proportion, ref.QUARTER_PROPORTION),
    "seasonal_curve": (catalog.seasonal_curve, ref.SEASONAL_CURVE),
    "run_rate_forecast": (catalog.run_rate_forecast, ref.RUN_RATE_FORECAST),
    "seasonal_forecast": (catalog.seasonal_forecast, ref.SEASONAL_FORECAST),
    "hybrid_forecast": (catalog.hybrid_forecast, ref.HYBRID_FORECAST),
    "cumulative_forecast": (catalog.cumulative_forecast, ref.CUMULATIVE_FORECAST),
    "forecast_error": (catalog.forecast_error, ref.FORECAST_ERROR),
    "forecast_timeline": (catalog.forecast_timeline, ref.FORECAST_TIMELINE),
    "mid_quarter_snapshot": (catalog.mid_quarter_snapshot, ref.MID_QUARTER_SNAPSHOT),
    "quarterly_forecast_report": (catalog.quarterly_forecast_report, ref.QUARTERLY_FORECAST_REPORT),
    "feed_to_forecast_report": (catalog.feed_to_forecast_report, ref.FEED_TO_FORECAST_REPORT),
    "feed_quarantine": (catalog.feed_quarantine, ref.FEED_QUARANTINE),
    "feed_validation_summary": (catalog.feed_validation_summary, ref.FEED_VALIDATION_SUMMARY),
    "duplicate_period_ends": (catalog.duplicate_period_ends, ref.DUPLICATE_PERIOD_ENDS),
    "period_gaps": (catalog.period_gaps, ref.PERIOD_GAPS),
    "level_reconciliation": (catalog.level_reconciliation, ref.LEVEL_RECONCILIATION),
    "cadence_cross_check": (catalog.cadence_cross_check, ref.CADENCE_CROSS_CHECK),
    "series_profile": (catalog.series_profile, ref.SERIES_PROFILE),
    "daily_feed_coverage": (catalog.daily_feed_coverage, ref.DAILY_FEED_COVERAGE),
    "daily_conversion_per_cadence": (catalog.daily_conversion_per_cadence, ref.DAILY_CONVERSION_PER_CADENCE),
    "period_value_outliers": (catalog.period_value_outliers, ref.PERIOD_VALUE_OUTLIERS),
    "latest_official_totals": (catalog.latest_official_totals, ref.LATEST_OFFICIAL_TOTALS),
    "official_total_reconciliation": (catalog.official_total_reconciliation, ref.OFFICIAL_TOTAL_RECONCILIATION),
    "forecast_vs_official": (catalog.forecast_vs_official, ref.FORECAST_VS_OFFICIAL),
    "backtest_metrics": (catalog.backtest_metrics, ref.BACKTEST_METRICS),
    "prior_year_seasonal_curve": (catalog.prior_year_seasonal_curve, ref.PRIOR_YEAR_SEASONAL_CURVE),
    "out_of_sample_forecast_report": (catalog.out_of_sample_forecast_report, ref.OUT_OF_SAMPLE_FORECAST_REPORT),
    "out_of_sample_backtest": (catalog.out_of_sample_backtest, ref.OUT_OF_SAMPLE_BACKTEST),
    "weight_sensitivity": (catalog.weight_sensitivity, ref.WEIGHT_SENSITIVITY),
    "hybrid_weight_fit": (catalog.hybrid_weight_fit, ref.HYBRID_WEIGHT_FIT),
    "forecast_error_bands": (catalog.forecast_error_bands, ref.FORECAST_ERROR_BANDS),
    "monthly_snapshot_forecasts": (catalog.monthly_snapshot_forecasts, ref.MONTHLY_SNAPSHOT_FORECASTS),
    "year_over_year_change": (catalog.year_over_year_change, ref.YEAR_OVER_YEAR_CHANGE),
    "accuracy_by_cadence": (catalog.accuracy_by_cadence, ref.ACCURACY_BY_CADENCE),
    "delivery_ingest": (catalog.delivery_ingest, ref.DELIVERY_INGEST),
    "feed_upsert_merge": (catalog.feed_upsert_merge, ref.FEED_UPSERT_MERGE),
    "point_in_time_feed": (catalog.point_in_time_feed, ref.POINT_IN_TIME_FEED),
    "vintage_forecast_report": (catalog.vintage_forecast_report, ref.VINTAGE_FORECAST_REPORT),
    "forecast_revisions": (catalog.forecast_revisions, ref.FORECAST_REVISIONS),
    "restatement_audit": (catalog.restatement_audit, ref.RESTATEMENT_AUDIT),
    "late_delivery_audit": (catalog.late_delivery_audit, ref.LATE_DELIVERY_AUDIT),
    "delivery_batch_summary": (catalog.delivery_batch_summary, ref.DELIVERY_BATCH_SUMMARY),
    "incremental_daily_refresh": (catalog.incremental_daily_refresh, ref.INCREMENTAL_DAILY_REFRESH),
    "stream_delivery_ingest": (catalog.stream_delivery_ingest, ref.STREAM_DELIVERY_INGEST),
    "stream_feed_upsert": (catalog.stream_feed_upsert, ref.STREAM_FEED_UPSERT),
    "stream_daily_refresh": (catalog.stream_daily_refresh, ref.STREAM_DAILY_REFRESH),
    "stream_forecast_report": (catalog.stream_forecast_report, ref.STREAM_FORECAST_REPORT),
    "stream_receipt_counts": (catalog.stream_receipt_counts, ref.STREAM_RECEIPT_COUNTS),
    "stream_series_latest": (catalog.stream_series_latest, ref.STREAM_SERIES_LATEST),
    "feed_csv_scan": (catalog.feed_csv_scan, ref.FEED_CSV_SCAN),
    "csv_sink": (catalog.csv_sink, ref.CSV_SINK),
    "quarter_calendar": (catalog.quarter_calendar, ref.QUARTER_CALENDAR),
    "day_of_quarter": (catalog.day_of_quarter, ref.DAY_OF_QUARTER),
    "mid_quarter_flag": (catalog.mid_quarter_flag, ref.MID_QUARTER_FLAG),
    "delivery_run": (catalog.delivery_run, ref.DELIVERY_RUN),
    "daily_report_refresh": (catalog.daily_report_refresh, ref.DAILY_REPORT_REFRESH),
    "current_quarter_forecast": (catalog.current_quarter_forecast, ref.CURRENT_QUARTER_FORECAST),
    "daily_feed_repair": (catalog.daily_feed_repair, ref.DAILY_FEED_REPAIR),
    "seasonal_stability": (catalog.seasonal_stability, ref.SEASONAL_STABILITY),
    "cadence_change_audit": (catalog.cadence_change_audit, ref.CADENCE_CHANGE_AUDIT),
    "full_history_conversion": (catalog.full_history_conversion, ref.FULL_HISTORY_CONVERSION),
    "official_total_alignment": (catalog.official_total_alignment, ref.OFFICIAL_TOTAL_ALIGNMENT),
    "period_feed_repair": (catalog.period_feed_repair, ref.PERIOD_FEED_REPAIR),
    "job_dry_run": (catalog.job_dry_run, ref.JOB_DRY_RUN),
    "feed_store_upkeep": (catalog.feed_store_upkeep, ref.FEED_STORE_UPKEEP),
    "delivery_withdrawal": (catalog.delivery_withdrawal, ref.DELIVERY_WITHDRAWAL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, small_dir, name):
    query, sql = CASES[name]
    expected = duck_frame(duck_views(small_dir), sql)
    assert_same_rows(query(spark, small_dir), expected)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql_on_dirty_tables(spark, odd_dir, name):
    query, sql = CASES[name]
    expected = duck_frame(duck_views(odd_dir), sql)
    assert_same_rows(query(spark, odd_dir), expected)
