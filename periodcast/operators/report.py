"""Output shapes: the quarter forecast report, chart series and the feed union."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from periodcast.functions.numeric import round_half_away
from periodcast.functions.parse import parse_amount, series_label
from periodcast.operators.normalize import ensure_columns
from periodcast.spec import (
    COMMENT,
    CUMULATIVEVALUE,
    DAY_LABEL,
    DURATION,
    INDEXHEALTH,
    INDEXNAME,
    PERIODEND,
    RELEASEDDATE,
    REPORT_COMMENT,
    REPORT_DURATION,
    REPORT_METADATA_TYPES,
    TICKER,
    VALUE,
    YOYCHANGE,
)


def format_report(snapshots: DataFrame, error_scale: int = 4, keep: tuple[str, ...] = ()) -> DataFrame:
    """Project snapshot rows to the 13-column forecast report.

    PERIODEND is the quarter's last day as 'yyyy-MM-dd'; ORIGINAL_VALUE is the quarter
    total but ORIGINAL_CUMULATIVEVALUE the level on the snapshot day; any input COMMENT is
    replaced; the error is rounded half away from zero; metadata the input lacks is null.
    ``keep`` names further snapshot columns to append, such as the unrounded error.
    """
    rows = ensure_columns(snapshots, REPORT_METADATA_TYPES)
    return rows.select(
        TICKER,
        F.lit(REPORT_DURATION).alias(DURATION),
        F.date_format("quarter_end", "yyyy-MM-dd").alias(PERIODEND),
        INDEXNAME,
        F.col("hybrid_forecast").alias("FORECAST_VALUE"),
        F.col("quarter_total").alias("ORIGINAL_VALUE"),
        F.col("forecast_cumulativevalue").alias("FORECAST_CUMULATIVEVALUE"),
        F.col(CUMULATIVEVALUE).alias("ORIGINAL_CUMULATIVEVALUE"),
        F.lit(REPORT_COMMENT).alias(COMMENT),
        round_half_away("forecast_error_pct", error_scale).alias("FORECAST_ERROR_PERCENTAGE"),
        RELEASEDDATE,
        YOYCHANGE,
        INDEXHEALTH,
        *keep,
    )


def cumulative_series(feed: DataFrame) -> DataFrame:
    """(PERIODEND, CUMULATIVEVALUE, ticker_index) of rows labelled exactly 'Day', for charts.

    ticker_index joins the keys with '-', skipping null parts ('' when both are null).
    A text level is parsed like the raw feed's amounts.
    """
    level = F.col(CUMULATIVEVALUE)
    if dict(feed.dtypes)[CUMULATIVEVALUE] == "string":
        level = parse_amount(CUMULATIVEVALUE)
    return feed.where(F.col(DURATION) == F.lit(DAY_LABEL)).select(
        F.col(PERIODEND),
        level.cast("double").alias(CUMULATIVEVALUE),
        series_label(TICKER, INDEXNAME).alias("ticker_index"),
    )


def feed_union(feed: DataFrame, daily: DataFrame) -> DataFrame:
    """All source rows followed by all converted rows, matched by name, repeats kept.

    Source measures are parsed to doubles so both sides share the day-level types.
    """
    typed = feed
    for name in (VALUE, CUMULATIVEVALUE):
        if dict(feed.dtypes)[name] == "string":
            typed = typed.withColumn(name, parse_amount(name))
    return typed.unionByName(daily, allowMissingColumns=True)
