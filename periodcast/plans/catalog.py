"""Named queries over a folder of feed tables.

Each function takes a session and the folder holding the tables (``period_feed``,
``daily_feed``, ``feed_deliveries``, ``quarter_actuals`` as Parquet) and returns the
query's DataFrame without running it. They are thin: the work is in the operators.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from periodcast.operators import (
    cadence,
    daily_repair,
    deliveries,
    dry_run,
    evaluation,
    feed_states,
    forecast,
    normalize,
    official,
    period_repair,
    quality,
    quarters,
    report,
    resample,
)
from periodcast.plans import delivery_jobs, stores
from periodcast.plans.jobs import quarterly_report, write_table
from periodcast.sources import csv
from periodcast.sources.csv import empty_text_as_null
from periodcast.sources.scratch import scratch_path, stored
from periodcast.streaming import deliveries as streaming
from periodcast.sources.tables import read_table
from periodcast.spec import DAILY_FEED_SCHEMA, DEFAULT_WEIGHT, PERIOD_FEED_SCHEMA, SERIES_KEYS

KEYED = (*SERIES_KEYS, "quarter_start", "day_of_quarter")


def _feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "period_feed")


def _loaded(spark: SparkSession, folder: str) -> DataFrame:
    return normalize.load_daily_feed(read_table(spark, folder, "daily_feed"))


def _narrow(spark: SparkSession, folder: str) -> DataFrame:
    """Loaded day rows with only the columns quarter metrics read.

    Rows tied in date, value and level give the same metric rows whichever order they
    take, so queries that output no other column need no further tie-breaking.
    """
    return _loaded(spark, folder).select(*SERIES_KEYS, "DAY_DATE", "VALUE", "CUMULATIVEVALUE")


def _metrics(spark: SparkSession, folder: str) -> DataFrame:
    return quarters.quarter_metrics(_narrow(spark, folder), tie_break=())


# --- typing and cadence ---------------------------------------------------------------


def feed_normalize(spark: SparkSession, folder: str) -> DataFrame:
    """The raw feed typed: parsed period ends and amounts, nothing dropped."""
    return normalize.normalize_feed(_feed(spark, folder))


def daily_feed_load(spark: SparkSession, folder: str) -> DataFrame:
    """The day-level feed's rows labelled exactly 'Day', with DAY_DATE."""
    return _loaded(spark, folder)


def cadence_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Each series' distinct cadence labels with their priority rank."""
    return cadence.cadence_ranks(_feed(spark, folder))


def preferred_cadence(spark: SparkSession, folder: str) -> DataFrame:
    """One preferred cadence per series."""
    return cadence.preferred_cadence(_feed(spark, folder))


def cadence_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Feed rows at their series' preferred cadence."""
    return cadence.filter_to_preferred(_feed(spark, folder))


# --- daily conversion -----------------------------------------------------------------


def period_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Each reported period's first and last day, length and opening level."""
    return resample.period_spans(resample.preferred_rows(_feed(spark, folder)))


def daily_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Typed daily rows with spread values and interpolated levels."""
    return resample.daily_rows(_feed(spark, folder))


def daily_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """The raw feed as a day-level feed in the feed's columns."""
    return resample.daily_conversion(_feed(spark, folder))


def feed_union(spark: SparkSession, folder: str) -> DataFrame:
    """The raw feed followed by its converted daily rows."""
    feed = _feed(spark, folder)
    return report.feed_union(feed, resample.daily_conversion(feed))


def cumulative_series(spark: SparkSession, folder: str) -> DataFrame:
    """Chart series (day, level, label) of the day-level feed."""
    return report.cumulative_series(read_table(spark, folder, "daily_feed"))


def cumulative_chart_series(spark: SparkSession, folder: str) -> DataFrame:
    """Chart series of the raw feed's 'Day' rows plus its converted rows."""
    feed = _feed(spark, folder)
    return report.cumulative_series(report.feed_union(feed, resample.daily_conversion(feed)))


# --- quarter metrics and forecasts ----------------------------------------------------


def quarter_to_date(spark: SparkSession, folder: str) -> DataFrame:
    """Ordinal and running quarter-to-date sum of every loaded day row."""
    return _metrics(spark, folder).select(
        *SERIES_KEYS,
        "DAY_DATE",
        "quarter_start",
        "quarter_end",
        "days_in_quarter",
        "day_of_quarter",
        "quarter_to_date_value",
    )


def quarter_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Total and row count per series and calendar quarter."""
    return quarters.quarter_totals(_loaded(spark, folder))


def quarter_proportion(spark: SparkSession, folder: str) -> DataFrame:
    """Share of the quarter total reached by each row's quarter-to-date value."""
    return _metrics(spark, folder).select(*KEYED, "quarter_total", "quarter_proportion")


def seasonal_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Mean quarter proportion per series and ordinal."""
    return quarters.seasonal_curve(_metrics(spark, folder))


def run_rate_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Run-rate extrapolation of each row's quarter-to-date value."""
    m = _metrics(spark, folder)
    return m.select(
        *KEYED,
        (F.col("quarter_to_date_value") / F.col("day_of_quarter") * F.col("days_in_quarter")).alias(
            "simple_forecast"
        ),
    )


def _timeline(spark: SparkSession, folder: str, weight: float = DEFAULT_WEIGHT) -> DataFrame:
    return forecast.forecast_timeline(_narrow(spark, folder), weight)


def seasonal_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Seasonal-curve estimate of each row's quarter total."""
    return _timeline(spark, folder).select(*KEYED, "avg_cum_prop", "seasonal_forecast")


def hybrid_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Blend of the run-rate and seasonal estimates (weight 0.7 on the run-rate)."""
    return _timeline(spark, folder).select(*KEYED, "hybrid_forecast")


def cumulative_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Each row's level projected to the quarter's end."""
    return _timeline(spark, folder).select(*KEYED, "forecast_cumulativevalue")


def forecast_error(spark: SparkSession, folder: str) -> DataFrame:
    """Signed relative error of each row's hybrid forecast against the quarter total."""
    return _timeline(spark, folder).select(*KEYED, "forecast_error_pct")


def forecast_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Every day row with its quarter metrics, curve and forecasts."""
    return forecast.forecast_timeline(_loaded(spark, folder))


def mid_quarter_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The first row on or after each quarter's third month, per series."""
    return forecast.mid_quarter_snapshot(_loaded(spark, folder))


def quarterly_forecast_report(spark: SparkSession, folder: str) -> DataFrame:
    """One mid-quarter hybrid forecast per series and quarter, with actuals and error."""
    return quarterly_report(read_table(spark, folder, "daily_feed"))


def feed_to_forecast_report(spark: SparkSession, folder: str) -> DataFrame:
    """The forecast report computed on the converted raw feed, in one plan."""
    loaded = resample.converted_for_forecast(_feed(spark, folder))
    return report.format_report(forecast.snapshot_forecasts(loaded))


# --- data quality ---------------------------------------------------------------------


def feed_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Raw feed rows set aside by validation, each with the first rule it breaks."""
    return quality.quarantine_split(_feed(spark, folder))[1]


def feed_validation_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and series breaking each data-quality rule."""
    return quality.validation_summary(_feed(spark, folder))


def duplicate_period_ends(spark: SparkSession, folder: str) -> DataFrame:
    """Series, label and period end keys reported more than once."""
    return quality.duplicate_period_ends(_feed(spark, folder))


def period_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Consecutive period ends further apart than their cadence allows."""
    return quality.period_gaps(_feed(spark, folder))


def level_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Levels that differ from the previous level plus the period's value."""
    return quality.level_reconciliation(_feed(spark, folder))


def cadence_cross_check(spark: SparkSession, folder: str) -> DataFrame:
    """Finer cadences summed over each coarser period, against that period."""
    return quality.cadence_cross_check(_feed(spark, folder))


def series_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per series: labels, preferred cadence, rows, dated span and converted rows."""
    feed = _feed(spark, folder)
    return quality.series_profile(feed, resample.daily_rows(feed))


def daily_feed_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """How completely day rows cover each series' quarter."""
    return quality.daily_feed_coverage(_loaded(spark, folder))


def daily_conversion_per_cadence(spark: SparkSession, folder: str) -> DataFrame:
    """Daily rows of every listed cadence of each series, side by side."""
    return quality.daily_conversion_per_cadence(_feed(spark, folder))


def distinct_series_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate number of distinct series per cadence label."""
    return quality.distinct_series_approx(_feed(spark, folder))


def daily_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 99th percentile of converted daily values per ticker."""
    spans = resample.period_spans(resample.preferred_rows(_feed(spark, folder)))
    return quality.value_quantiles(spans, (0.5, 0.99))


def period_value_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Periods whose daily rate is far from the series' median rate."""
    spans = resample.period_spans(resample.preferred_rows(_feed(spark, folder)))
    return quality.period_value_outliers(spans)


# --- official totals ------------------------------------------------------------------


def _latest(spark: SparkSession, folder: str) -> DataFrame:
    return official.latest_official_totals(read_table(spark, folder, "quarter_actuals"))


def latest_official_totals(spark: SparkSession, folder: str) -> DataFrame:
    """The latest published revision of each official quarter total."""
    return _latest(spark, folder)


def official_total_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Latest official totals against the feed's converted daily values per quarter."""
    return official.official_total_reconciliation(
        _latest(spark, folder), resample.daily_rows(_feed(spark, folder))
    )


def forecast_vs_official(spark: SparkSession, folder: str) -> DataFrame:
    """Feed-based mid-quarter forecasts against the latest official totals."""
    return official.forecast_vs_official(feed_to_forecast_report(spark, folder), _latest(spark, folder))


# --- forecast evaluation --------------------------------------------------------------

_SCORING = ("forecast_error_pct", "simple_forecast", "seasonal_forecast", "quarter_total", "hybrid_forecast")


def _scored_report(loaded: DataFrame, curve: str = "all_quarters") -> DataFrame:
    """Report rows with the unrounded error and the estimates behind them."""
    snaps = forecast.snapshot_forecasts(loaded, DEFAULT_WEIGHT, curve=curve)
    return report.format_report(snaps, keep=_SCORING)


def backtest_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """In-sample MAPE, bias and RMSE of the mid-quarter forecasts per series."""
    rows = _scored_report(_loaded(spark, folder))
    return evaluation.accuracy_scores(rows, "forecast_error_pct", "FORECAST_VALUE", "ORIGINAL_VALUE")


def prior_year_seasonal_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Seasonal curve from earlier same-quarter history only."""
    metrics = _metrics(spark, folder).where(
        F.col("TICKER").isNotNull() & F.col("INDEXNAME").isNotNull() & F.col("quarter_start").isNotNull()
    )
    curved = forecast.with_prior_curve(metrics.select(*KEYED, "quarter_proportion"))
    return curved.select(
        *KEYED, F.col("avg_cum_prop").alias("prior_prop"), F.col("num_quarters").alias("prior_quarters")
    )


def out_of_sample_forecast_report(spark: SparkSession, folder: str) -> DataFrame:
    """Mid-quarter report whose seasonal part uses earlier same-quarter history only."""
    snaps = forecast.snapshot_forecasts(_loaded(spark, folder), curve="prior_same_quarter")
    return report.format_report(snaps)


def out_of_sample_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """MAPE, bias and RMSE of the look-ahead-free forecasts per series."""
    rows = _scored_report(_loaded(spark, folder), curve="prior_same_quarter")
    return evaluation.accuracy_scores(rows, "forecast_error_pct", "FORECAST_VALUE", "ORIGINAL_VALUE")


def weight_sensitivity(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy of each series' mid-quarter forecasts over a grid of run-rate weights."""
    return evaluation.weight_sensitivity(forecast.snapshot_forecasts(_loaded(spark, folder)))


def hybrid_weight_fit(spark: SparkSession, folder: str) -> DataFrame:
    """The per-series run-rate weight that best fits realised quarter totals."""
    return evaluation.hybrid_weight_fit(forecast.snapshot_forecasts(_loaded(spark, folder)))


def forecast_error_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Intervals for each mid-quarter forecast from the series' earlier errors."""
    return evaluation.forecast_error_bands(_scored_report(_loaded(spark, folder)))


def forecast_error_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of mid-quarter errors per ticker."""
    return evaluation.error_quantiles(_scored_report(_loaded(spark, folder)))


def monthly_snapshot_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    """Each quarter's hybrid forecast at the first row of each of its months."""
    marked = forecast.marked_forecasts(_loaded(spark, folder), DEFAULT_WEIGHT, offsets=(0, 1, 2))
    return evaluation.monthly_snapshots(marked, offsets=(0, 1, 2))


def year_over_year_change(spark: SparkSession, folder: str) -> DataFrame:
    """Quarter totals against the same quarter a year earlier."""
    return evaluation.year_over_year(quarters.quarter_totals(_loaded(spark, folder)))


def accuracy_by_cadence(spark: SparkSession, folder: str) -> DataFrame:
    """Mid-quarter accuracy of the converted feed grouped by preferred cadence."""
    return evaluation.accuracy_by_cadence(
        feed_to_forecast_report(spark, folder), cadence.preferred_cadence(_feed(spark, folder))
    )


# --- deliveries -----------------------------------------------------------------------

DEFAULT_AS_OF = "2026-10-01 00:00:00"


def _deliveries(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "feed_deliveries")


def delivery_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """The delivery ledger: one row per distinct record, flagged mergeable or not."""
    return deliveries.ledger_rows(_deliveries(spark, folder))


def feed_upsert_merge(spark: SparkSession, folder: str) -> DataFrame:
    """The period feed with every delivered key at its latest version."""
    return deliveries.upsert_merge(_feed(spark, folder), _deliveries(spark, folder))


def point_in_time_feed(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The period feed as it was known at ``as_of`` (UTC)."""
    return deliveries.point_in_time(_feed(spark, folder), _deliveries(spark, folder), as_of)


def _report_of_feed(feed: DataFrame) -> DataFrame:
    loaded = resample.converted_for_forecast(feed)
    return report.format_report(forecast.snapshot_forecasts(loaded))


def vintage_forecast_report(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The forecast report as it would have been produced at ``as_of``."""
    known = point_in_time_feed(spark, folder, as_of).select(*feed_states.CONVERTED)
    return _report_of_feed(stored(known, "known-feed"))


def forecast_revisions(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """How the published report changed between ``as_of`` and all deliveries."""
    return feed_states.forecast_revisions(_feed(spark, folder), _deliveries(spark, folder), as_of)


def report_changes_by_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the forecast report that each delivery batch adds, drops or changes."""
    return feed_states.report_changes_by_batch(_feed(spark, folder), _deliveries(spark, folder))


def restatement_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered keys that restate a value, with versions, timing and movement."""
    return deliveries.restatement_audit(_feed(spark, folder), _deliveries(spark, folder))


def late_delivery_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Records and late records per UTC day of receipt."""
    return deliveries.late_delivery_audit(_deliveries(spark, folder))


def delivery_batch_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivery batch: arrival, records, copies, series and period-end span."""
    return deliveries.delivery_batch_summary(_deliveries(spark, folder))


def incremental_daily_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Store the day-level feed of the base feed, apply the deliveries to a stored feed,
    reconvert only the series they touch, and return the stored day-level feed."""
    root = scratch_path(spark, "daily-refresh")
    feed_store, daily_store = f"{root}/feed", f"{root}/daily"
    base = _feed(spark, folder)
    stores.create_feed_store(base, feed_store)
    stores.create_daily_store(base, daily_store)
    touched = stores.apply_to_feed_store(spark, feed_store, _deliveries(spark, folder))
    stores.refresh_daily_store(spark, daily_store, feed_store, touched)
    return stores.read_store(spark, daily_store)


# --- streaming ------------------------------------------------------------------------


def _stream(spark: SparkSession, folder: str) -> DataFrame:
    return streaming.read_delivery_stream(spark, folder, file_glob="feed_deliveries.parquet")


def _run(query) -> None:
    query.awaitTermination()


def stream_delivery_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the deliveries into the ledger exactly once; return the final ledger."""
    root = scratch_path(spark, "stream-ingest")
    _run(streaming.ingest_job(spark, _stream(spark, folder), f"{root}/ledger", f"{root}/quarantine", f"{root}/cp"))
    return streaming.read_ledger(spark, f"{root}/ledger")


def stream_feed_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert streamed deliveries into a stored copy of the period feed; return it."""
    root = scratch_path(spark, "stream-upsert")
    stores.create_feed_store(_feed(spark, folder), f"{root}/feed")
    _run(streaming.upsert_job(spark, _stream(spark, folder), f"{root}/feed", f"{root}/cp"))
    return stores.read_store(spark, f"{root}/feed")


def stream_daily_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Keep a stored day-level feed current from the delivery stream; return it."""
    root = scratch_path(spark, "stream-daily")
    base = _feed(spark, folder)
    stores.create_feed_store(base, f"{root}/feed")
    stores.create_daily_store(base, f"{root}/daily")
    _run(streaming.daily_refresh_job(spark, _stream(spark, folder), f"{root}/feed", f"{root}/daily", f"{root}/cp"))
    return stores.read_store(spark, f"{root}/daily")


def stream_forecast_report(spark: SparkSession, folder: str) -> DataFrame:
    """Republish the forecast report as deliveries stream in; return the last report."""
    root = scratch_path(spark, "stream-report")
    base = _feed(spark, folder)
    stores.create_feed_store(base, f"{root}/feed")
    stores.create_daily_store(base, f"{root}/daily")
    _run(
        streaming.forecast_report_job(
            spark, _stream(spark, folder), f"{root}/feed", f"{root}/daily", f"{root}/report", f"{root}/cp"
        )
    )
    return stores.read_versions(spark, f"{root}/report")


def stream_receipt_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Records and series per hour of receipt over the delivery stream."""
    root = scratch_path(spark, "stream-receipts")
    _run(streaming.receipt_counts_job(spark, _stream(spark, folder), f"{root}/ledger", f"{root}/counts", f"{root}/cp"))
    return streaming.read_ledger(spark, f"{root}/counts")


def stream_series_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Latest delivered period end and its current version per series and label."""
    root = scratch_path(spark, "stream-latest")
    _run(streaming.series_latest_job(spark, _stream(spark, folder), f"{root}/latest", f"{root}/cp"))
    return streaming.series_latest(stores.read_versions(spark, f"{root}/latest"))


def stream_watermarked_period_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Streamed records per series and period-end week behind a period-end watermark."""
    root = scratch_path(spark, "stream-weekly")
    _run(streaming.watermarked_counts_job(spark, _stream(spark, folder), f"{root}/counts", f"{root}/cp"))
    return spark.read.parquet(f"{root}/counts").drop("_month")


# --- CSV sources and sinks ------------------------------------------------------------


def feed_csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The period feed written as CSV with a header, read back with its declared schema."""
    target = scratch_path(spark, "feed-csv")
    csv.write_csv(_feed(spark, folder), target)
    return empty_text_as_null(csv.read_feed_csv(spark, target, PERIOD_FEED_SCHEMA, multiline=True))


def csv_sink(spark: SparkSession, folder: str) -> DataFrame:
    """The day-level feed written as CSV (replacing the target), read back with its schema."""
    target = scratch_path(spark, "daily-csv")
    daily = read_table(spark, folder, "daily_feed")
    csv.write_csv(daily, target)
    csv.write_csv(daily, target)
    return empty_text_as_null(csv.read_feed_csv(spark, target, DAILY_FEED_SCHEMA, multiline=True))


# --- single steps of the quarter metrics ----------------------------------------------


def quarter_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Each loaded day row's calendar quarter: first day, last day and length."""
    return quarters.with_quarter_calendar(_loaded(spark, folder)).select(
        *SERIES_KEYS, "DAY_DATE", "quarter_start", "quarter_end", "days_in_quarter"
    )


def day_of_quarter(spark: SparkSession, folder: str) -> DataFrame:
    """Each loaded day row's ordinal within its series and quarter."""
    return _metrics(spark, folder).select(*SERIES_KEYS, "DAY_DATE", "quarter_start", "day_of_quarter")


def mid_quarter_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each loaded day row falls on or after the start of its quarter's third month."""
    rows = quarters.with_quarter_calendar(_loaded(spark, folder))
    return rows.select(
        *SERIES_KEYS,
        "DAY_DATE",
        "quarter_start",
        F.col("DAY_DATE").alias("AS_OF_DATE"),
        forecast.is_mid_quarter().alias("is_mid_quarter"),
    )


# --- feeds kept current and in repair --------------------------------------------------


def delivery_run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the deliveries to a stored period feed; return what became of each record."""
    root = scratch_path(spark, "delivery-run")
    stores.create_feed_store(_feed(spark, folder), f"{root}/feed")
    delivery_jobs.run_deliveries(spark, f"{root}/feed", _deliveries(spark, folder), f"{root}/quarantine", f"{root}/log")
    return spark.read.parquet(f"{root}/log").select("RECORD_ID", "BATCH_ID", "outcome", "replaced_rows")


def daily_report_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Apply day-level deliveries to a stored day-level feed; return its forecast report."""
    root = scratch_path(spark, "daily-report")
    stores.create_feed_store(read_table(spark, folder, "daily_feed"), f"{root}/feed")
    arrived = read_table(spark, folder, "daily_deliveries")
    delivery_jobs.run_deliveries(spark, f"{root}/feed", arrived, f"{root}/quarantine", f"{root}/log", label="Day")
    write_table(quarterly_report(stores.read_store(spark, f"{root}/feed")), f"{root}/report")
    return spark.read.parquet(f"{root}/report")


def current_quarter_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Each series' quarter in progress, forecast from its newest delivered day."""
    arrived = read_table(spark, folder, "daily_deliveries").where(F.col("DURATION") == "Day")
    merged = normalize.load_daily_feed(deliveries.upsert_merge(read_table(spark, folder, "daily_feed"), arrived))
    narrow = merged.select(*SERIES_KEYS, "DAY_DATE", "VALUE", "CUMULATIVEVALUE")
    return forecast.current_quarter_forecast(quarters.quarter_metrics(narrow, tie_break=()))


def daily_feed_repair(spark: SparkSession, folder: str) -> DataFrame:
    """The day-level feed with one row per series and day, gaps filled from the levels."""
    return daily_repair.repair_days(_loaded(spark, folder))


def seasonal_stability(spark: SparkSession, folder: str) -> DataFrame:
    """How far each quarter's path departs from the same quarter a year earlier."""
    return evaluation.seasonal_stability(_metrics(spark, folder))


def cadence_change_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Series whose preferred cadence changes with the deliveries and backfills, and the days that move."""
    return feed_states.cadence_changes(_feed(spark, folder), _deliveries_and_backfills(spark, folder))


def _deliveries_and_backfills(spark: SparkSession, folder: str) -> DataFrame:
    # the two tables number their records separately: even and odd ids keep them apart
    late = read_table(spark, folder, "cadence_backfills").withColumn("RECORD_ID", F.col("RECORD_ID") * 2 + 1)
    return _deliveries(spark, folder).withColumn("RECORD_ID", F.col("RECORD_ID") * 2).unionByName(late)


def full_history_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """The merged feed as days, each from the best cadence that reaches it."""
    merged = deliveries.upsert_merge(_feed(spark, folder), _deliveries_and_backfills(spark, folder))
    return resample.full_history_days(stored(merged.select(*feed_states.CONVERTED), "merged-feed"))


def official_total_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """The converted feed with its quarters corrected to the official totals."""
    return official.align_to_official_totals(resample.days_by_series(_feed(spark, folder)), _latest(spark, folder))


def period_feed_repair(spark: SparkSession, folder: str) -> DataFrame:
    """The period feed with one spelling per series, one row per period, and missing figures filled in."""
    return period_repair.repair_periods(_feed(spark, folder))


def job_dry_run(spark: SparkSession, folder: str) -> DataFrame:
    """What the conversion and the forecast job would do with each input row."""
    return dry_run.dry_run(_feed(spark, folder), read_table(spark, folder, "daily_feed"))


def feed_store_upkeep(spark: SparkSession, folder: str, keep: int = 3) -> DataFrame:
    """Store the feed, merge the deliveries month by month, expire old versions; sum up those that are left."""
    store = scratch_path(spark, "upkeep")
    stores.create_feed_store(_feed(spark, folder), store)
    delivery_jobs.apply_by_month(spark, store, _deliveries(spark, folder))
    stores.expire_versions(spark, store, keep)
    return delivery_jobs.version_summary(spark, store)


def delivery_withdrawal(
    spark: SparkSession, folder: str, start: datetime = datetime(2026, 9, 1, tzinfo=UTC), end: datetime = datetime(2026, 10, 1, tzinfo=UTC)
) -> DataFrame:
    """Take the records of a month back out of a stored feed; return what each key that they had won holds now."""
    root = scratch_path(spark, "withdrawal")
    base, arrived = _feed(spark, folder), _deliveries(spark, folder)
    stores.create_feed_store(base, f"{root}/feed")
    stores.apply_to_feed_store(spark, f"{root}/feed", arrived)
    stores.create_daily_store(stores.read_store(spark, f"{root}/feed"), f"{root}/days")
    delivery_jobs.withdraw_deliveries(spark, f"{root}/feed", f"{root}/days", base, arrived, start, end, f"{root}/log")
    return spark.read.parquet(f"{root}/log")
