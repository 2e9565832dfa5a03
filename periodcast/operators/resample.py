"""Period-to-day conversion: spans from consecutive period ends, then even daily spreading.

Semantics kept on purpose, since they define the outputs:

* A period end is exclusive: a row covers the previous period end through its own end
  minus one day, so the last period end of a series is never a day.
* A series' first row is only an anchor: its value is dropped, one-row series vanish.
* A period's length is ``max(end - previous end, 1)`` days whatever its label says, so
  after a missing period the next value is spread over the whole gap.
* The level restarts from the previous row's reported level (0 if null): it is not a
  running sum of the output, so an unreconciled feed jumps at the boundary.
* A repeated period end counts twice: its span runs from the end back one day.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from periodcast.operators.cadence import cadence_rank_of, filter_to_preferred
from periodcast.operators.copies import COPIES, COPY_INDEX, collapse_copies, expand_copies, expand_copies_inline
from periodcast.operators.normalize import align_to_feed_schema, normalize_feed
from periodcast.operators.previous import with_previous_row
from periodcast.spec import CUMULATIVEVALUE, DURATION, SERIES_KEYS, VALUE

SPAN_ORDER = ("PERIODEND_DATE", VALUE, CUMULATIVEVALUE)
TASKS_PER_PARTITION = 4
#: Reported periods whose days one task makes and puts in order, on average; their days fit its memory.
PERIODS_PER_TASK = 50_000
#: Rows that one task puts in order, on average, where it makes no days of them.
ROWS_PER_TASK = 100_000


def preferred_rows(feed: DataFrame) -> DataFrame:
    """Typed rows at each series' preferred cadence with a parsed period end.

    The cadence filter runs before parsing and expansion, so only kept rows are typed.
    """
    return normalize_feed(filter_to_preferred(feed)).where(F.col("PERIODEND_DATE").isNotNull())


def _span_parts(rows: DataFrame, keys: Sequence[str], bucket_unit: str) -> tuple[DataFrame, DataFrame]:
    """(spans of first copies, repeated-end spans of further copies with their count)."""
    fields = [*keys, "PERIODEND_DATE", VALUE, CUMULATIVEVALUE]
    bucket = F.trunc("PERIODEND_DATE", bucket_unit)
    # Every row has a date and a key. Said before the rows part, it holds for all their uses, which would
    # otherwise be filtered in different ways, and Spark only shares the shuffles of equal branches.
    stated = reduce(and_, [F.col(name).isNotNull() for name in keys], bucket.isNotNull())
    complete = rows.select(*fields).where(stated)
    distinct = collapse_copies(complete, fields)
    # Both branches read the copy count, so they share one aggregate and Spark reuses its
    # shuffle instead of scanning and parsing the feed twice.
    prev = with_previous_row(
        distinct.where(F.col(COPIES) >= 1),
        keys=keys,
        order=SPAN_ORDER,
        carry=("PERIODEND_DATE", CUMULATIVEVALUE),
        bucket=bucket,
    )
    first_copies = prev.where(F.col("prev_PERIODEND_DATE").isNotNull()).select(
        *keys,
        "PERIODEND_DATE",
        F.col("prev_PERIODEND_DATE").alias("span_start"),
        F.date_sub("PERIODEND_DATE", 1).alias("span_end"),
        F.greatest(F.datediff("PERIODEND_DATE", "prev_PERIODEND_DATE"), F.lit(1)).alias("days_in_period"),
        F.coalesce(F.col(f"prev_{CUMULATIVEVALUE}"), F.lit(0.0)).alias("prev_cum"),
        F.col(VALUE),
    )
    further = distinct.where(F.col(COPIES) > 1).select(
        *keys,
        "PERIODEND_DATE",
        F.col("PERIODEND_DATE").alias("span_start"),
        F.date_sub("PERIODEND_DATE", 1).alias("span_end"),
        F.lit(1).alias("days_in_period"),
        F.coalesce(F.col(CUMULATIVEVALUE), F.lit(0.0)).alias("prev_cum"),
        F.col(VALUE),
        (F.col(COPIES) - 1).alias(COPIES),
    )
    return first_copies, further


def period_spans(rows: DataFrame, keys: Sequence[str] = SERIES_KEYS, bucket_unit: str = "year") -> DataFrame:
    """One row per typed row that has a predecessor in its series.

    Rows are ordered by period end, then VALUE, then CUMULATIVEVALUE, ascending with nulls
    first. Output: keys, PERIODEND_DATE, span_start (previous end), span_end (own end minus
    a day, before span_start for a repeated end), days_in_period, prev_cum, VALUE.

    Copies of a row (equal keys, end, value and level) are collapsed with a map-side
    aggregate first, so a heavily repeated row never reaches one task whole. The first copy
    takes its predecessor from the previous distinct row; every further copy follows a copy
    of itself, so its span is the repeated-end span, emitted once per copy.
    """
    first_copies, further = _span_parts(rows, keys, bucket_unit)
    return first_copies.unionByName(expand_copies(further).drop(COPIES, COPY_INDEX))


def weighted_spans(rows: DataFrame, keys: Sequence[str] = SERIES_KEYS, bucket_unit: str = "year") -> DataFrame:
    """The spans of :func:`period_spans` with copies left collapsed: ``_copies`` counts
    how many identical spans each row stands for."""
    first_copies, further = _span_parts(rows, keys, bucket_unit)
    return first_copies.withColumn(COPIES, F.lit(1).cast("long")).unionByName(further)


def day_tasks(spark: SparkSession, periods: int = 0) -> int:
    """Number of tasks over which work on the days of so many periods is dealt."""
    return max(TASKS_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions")), periods // PERIODS_PER_TASK)


def row_tasks(rows: DataFrame) -> int:
    """Number of tasks over which these rows are dealt, so that what each puts in order fits its memory."""
    return max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), rows.count() // ROWS_PER_TASK)


def side_by_side(spans: DataFrame, *by: Column | str, periods: int = 0) -> DataFrame:
    """Deal the spans over tasks by ``by``, the series if nothing else is named.

    Days are then made and put in order where their spans lie, so only spans are shuffled. A span makes
    many days; there are several times as many tasks as in other shuffles, and more for a feed of many ``periods``,
    so that the days of each fit its memory.
    """
    return spans.repartition(day_tasks(spans.sparkSession, periods), *(by or SERIES_KEYS))


def daily_spread(spans: DataFrame, keys: Sequence[str] = SERIES_KEYS, days: Column | None = None) -> DataFrame:
    """One row per day of each span with the evenly spread value and interpolated level.

    A span whose end precedes its start (a repeated period end) yields the two days
    start - 1 and start. The level on day d is ``prev_cum + (d - span_start + 1) * daily``.
    ``days`` chooses some days of each span, all by default.
    """
    days = F.sequence("span_start", "span_end") if days is None else days
    daily_value = F.col(VALUE) / F.col("days_in_period")
    carried = [COPIES] if COPIES in spans.columns else []
    return (
        spans.select(
            *keys,
            F.explode(days).alias("DAY_DATE"),
            "span_start",
            daily_value.alias("_daily"),
            "prev_cum",
            *carried,
        )
        .select(
            *keys,
            "DAY_DATE",
            F.col("_daily").alias(VALUE),
            (
                F.col("prev_cum")
                + (F.datediff("DAY_DATE", "span_start") + F.lit(1)) * F.col("_daily")
            ).alias(CUMULATIVEVALUE),
            *carried,
        )
    )


def daily_rows(feed: DataFrame, by: Column | None = None, periods: int = 0) -> DataFrame:
    """Typed daily rows (keys, DAY_DATE, VALUE, CUMULATIVEVALUE) of a raw mixed-cadence feed.

    Rows with the same ``by``, if it is given, lie in one task; ``periods`` is then the size of the feed.
    """
    spans = period_spans(preferred_rows(feed))
    return daily_spread(spans if by is None else side_by_side(spans, by, periods=periods))


def days_by_series(feed: DataFrame) -> DataFrame:
    """The rows of :func:`daily_rows` with all days of a series in one task, where windows find them in place."""
    return daily_spread(side_by_side(period_spans(preferred_rows(feed)), periods=feed.count()))


def full_history_days(feed: DataFrame) -> DataFrame:
    """Typed daily rows from the best label that reaches each day, not from one label for a whole series.

    Each label of a series is converted by itself, and days without a value are left out. Of the
    others, a day keeps those of its best label, which SOURCE_DURATION names, so no day that some label
    reaches is lost. Rows without a key or a label are left out. Periods are dealt by series before they
    become days, so the labels of a day meet where it is made.
    """
    keys = (*SERIES_KEYS, DURATION)
    rows = normalize_feed(feed.dropna(subset=list(keys))).where(F.col("PERIODEND_DATE").isNotNull())
    days = daily_spread(side_by_side(weighted_spans(rows, keys=keys), periods=feed.count()), keys=keys)
    choice = F.struct(cadence_rank_of(DURATION).alias("rank"), F.col(DURATION).alias("label"))
    valued = F.col(VALUE).isNotNull()
    best = F.min(F.when(valued, choice)).over(Window.partitionBy(*SERIES_KEYS, "DAY_DATE"))
    kept = days.withColumn("_best", best).where(valued & (F.col("_best.label") == F.col(DURATION)))
    return expand_copies_inline(kept).select(*SERIES_KEYS, F.col(DURATION).alias("SOURCE_DURATION"), "DAY_DATE", VALUE, CUMULATIVEVALUE)


def daily_conversion(feed: DataFrame, by: Column | None = None, periods: int = 0) -> DataFrame:
    """The raw mixed-cadence feed converted to a day-level feed in the feed's own columns."""
    return align_to_feed_schema(daily_rows(feed, by, periods), feed.schema)


def converted_for_forecast(feed: DataFrame) -> DataFrame:
    """Converted day-level rows as the forecast operators load them (with DAY_DATE).

    Every converted row is labelled 'Day' with a valid date, so loading keeps them all;
    the date is carried through instead of being formatted and parsed again. Rows keep a
    ``_copies`` weight for repeated periods, which the quarter metrics use directly
    instead of collapsing the day rows again. All days of a series lie in one task.
    """
    weighted = daily_spread(side_by_side(weighted_spans(preferred_rows(feed)), periods=feed.count()))
    return align_to_feed_schema(weighted, feed.schema, keep_day=True, extra=(COPIES,))
