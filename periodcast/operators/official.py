"""Official quarter totals: latest revisions and comparisons with the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from periodcast.functions.calendar import days_in_quarter, quarter_end
from periodcast.functions.numeric import ratio
from periodcast.spec import CUMULATIVEVALUE, INDEXNAME, SERIES_KEYS, TICKER, VALUE

ACTUAL_COLUMNS = ("ACTUAL_ID", TICKER, INDEXNAME, "QUARTER_END", "OFFICIAL_TOTAL", "REVISION", "PUBLISHED_AT")


def latest_official_totals(actuals: DataFrame) -> DataFrame:
    """One row per (series, quarter end): the highest revision, then the later publication,
    then the larger id. A null total in the latest revision stays null.

    A key holds one row per revision, so the rank-1 window runs on tiny groups.
    """
    latest_first = Window.partitionBy(TICKER, INDEXNAME, "QUARTER_END").orderBy(
        F.col("REVISION").desc(), F.col("PUBLISHED_AT").desc(), F.col("ACTUAL_ID").desc()
    )
    return (
        actuals.withColumn("_rank", F.row_number().over(latest_first))
        .where(F.col("_rank") == 1)
        .select(*ACTUAL_COLUMNS)
    )


def official_total_reconciliation(latest: DataFrame, daily_rows: DataFrame) -> DataFrame:
    """Each latest official total beside the sum of the feed's converted daily values in
    that calendar quarter (null if none) and the number of those day rows.

    The daily rows are summed per series and quarter end first, a partial aggregate.
    """
    feed_totals = daily_rows.groupBy(*SERIES_KEYS, quarter_end("DAY_DATE").alias("QUARTER_END")).agg(
        F.sum(VALUE).alias("feed_total"), F.count(F.lit(1)).alias("covered_days")
    )
    joined = latest.join(feed_totals, [TICKER, INDEXNAME, "QUARTER_END"], "left")
    difference = F.col("feed_total") - F.col("OFFICIAL_TOTAL")
    return joined.select(
        TICKER,
        INDEXNAME,
        "QUARTER_END",
        "OFFICIAL_TOTAL",
        "feed_total",
        F.coalesce(F.col("covered_days"), F.lit(0)).cast("long").alias("covered_days"),
        difference.alias("difference"),
        ratio(difference, "OFFICIAL_TOTAL").alias("rel_difference"),
    )


def forecast_vs_official(report: DataFrame, latest: DataFrame) -> DataFrame:
    """Report rows matched to a non-null latest official total for their quarter, with the
    forecast's error against it."""
    officials = latest.where(F.col("OFFICIAL_TOTAL").isNotNull()).select(
        TICKER,
        INDEXNAME,
        "QUARTER_END",
        "OFFICIAL_TOTAL",
        F.date_format("QUARTER_END", "yyyy-MM-dd").alias("PERIODEND"),
    )
    joined = report.join(officials, [TICKER, INDEXNAME, "PERIODEND"])
    return joined.select(
        TICKER,
        INDEXNAME,
        "QUARTER_END",
        "FORECAST_VALUE",
        "ORIGINAL_VALUE",
        "OFFICIAL_TOTAL",
        ratio(F.col("FORECAST_VALUE") - F.col("OFFICIAL_TOTAL"), "OFFICIAL_TOTAL").alias("official_error"),
    )


def align_to_official_totals(days: DataFrame, latest: DataFrame) -> DataFrame:
    """Daily rows whose quarters add up to the official totals; ``aligned`` marks the rows of such quarters.

    A quarter is aligned if it has a total and a value on each of its days. The difference is spread evenly
    over its rows with a value, and levels follow from there on. Other values stay, and so do nulls.
    Aligning again changes nothing beyond rounding.

    Every step works by series, so days that lie together by series are neither shuffled nor stored.
    """
    quarter = Window.partitionBy(*SERIES_KEYS, "_quarter")
    so_far = quarter.orderBy("DAY_DATE").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy(*SERIES_KEYS).orderBy("_quarter").rangeBetween(Window.unboundedPreceding, -1)
    counted = days.withColumn("_quarter", F.year("DAY_DATE") * 4 + F.quarter("DAY_DATE")).withColumns({
        "_rows": F.count(VALUE).over(quarter),
        "_sum": F.sum(VALUE).over(quarter),
        "_days": F.size(F.collect_set(F.when(F.col(VALUE).isNotNull(), F.col("DAY_DATE"))).over(quarter)),  # 92 at most
        "_so_far": F.count(VALUE).over(so_far),
        "_row": F.row_number().over(quarter.orderBy("DAY_DATE")),
    })
    dated = F.struct("QUARTER_END", "OFFICIAL_TOTAL")
    totals = latest.groupBy(*SERIES_KEYS).agg(F.map_from_entries(F.collect_list(dated)).alias("_totals"))  # one for each quarter
    joined = counted.join(totals, list(SERIES_KEYS), "left").withColumn("_total", F.col("_totals")[quarter_end("DAY_DATE")]).drop("_totals")
    aligned = F.col("_total").isNotNull() & (F.col("_days") == days_in_quarter("DAY_DATE"))
    judged = joined.withColumn("aligned", aligned).withColumn("_gap", F.when(F.col("aligned"), F.col("_total") - F.col("_sum")).otherwise(0.0))
    before = F.coalesce(F.sum(F.when(F.col("_row") == 1, F.col("_gap"))).over(earlier), F.lit(0.0))
    share = F.when(F.col("aligned"), F.col("_gap") / F.col("_rows")).otherwise(0.0)
    return judged.withColumn("_earlier", before).select(
        *SERIES_KEYS, "DAY_DATE", (F.col(VALUE) + share).alias(VALUE),
        (F.col(CUMULATIVEVALUE) + F.col("_earlier") + F.col("_so_far") * share).alias(CUMULATIVEVALUE), "aligned",
    )
