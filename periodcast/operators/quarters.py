"""Quarter metrics on day-level rows: calendar, ordinal, quarter-to-date, totals, curve.

Rows are grouped by series (TICKER, INDEXNAME) and calendar quarter, with null keys and
null dates grouping together, and ordered by DAY_DATE, VALUE, CUMULATIVEVALUE ascending
with nulls first; the remaining columns break any further tie so results repeat.

* ``day_of_quarter`` counts rows, not calendar days: gaps, late starts and repeated days
  shift it, while ``days_in_quarter`` stays the full quarter.
* Sums skip nulls and cover only the rows present; a null value still advances the ordinal.
* The quarter total is null for rows with a null key or date (such rows have no series).
* Proportions are not clamped.

All of it is one window over (series, quarter): the data is shuffled once, on keys that
also split a long series by quarter.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from periodcast.functions.calendar import days_in_quarter, quarter_end, quarter_start
from periodcast.functions.numeric import ratio
from periodcast.operators.copies import COPIES, COPY_INDEX, collapse_copies, expand_copies_inline
from periodcast.spec import (
    COMMENT,
    CUMULATIVEVALUE,
    DURATION,
    INDEXHEALTH,
    INDEXNAME,
    PERIODEND,
    RELEASEDDATE,
    SERIES_KEYS,
    TICKER,
    VALUE,
    YOYCHANGE,
)

ROW_ORDER = ("DAY_DATE", VALUE, CUMULATIVEVALUE)
TIE_BREAK = (PERIODEND, DURATION, RELEASEDDATE, YOYCHANGE, INDEXHEALTH, COMMENT)
# Tie-breakers that can change the forecast report's output (the metadata it copies).
REPORT_TIE_BREAK = (RELEASEDDATE, YOYCHANGE, INDEXHEALTH)


def with_quarter_calendar(rows: DataFrame) -> DataFrame:
    """Add quarter_start, quarter_end and days_in_quarter (90 to 92) of DAY_DATE."""
    return rows.withColumns(
        {
            "quarter_start": quarter_start("DAY_DATE"),
            "quarter_end": quarter_end("DAY_DATE"),
            "days_in_quarter": days_in_quarter("DAY_DATE").cast("int"),
        }
    )


def quarter_window(rows: DataFrame, tie_break=TIE_BREAK, by: Sequence[str] = ()) -> Window:
    """The (series, quarter) window in row order, with deterministic tie-breaking."""
    order = [c for c in ROW_ORDER] + [c for c in tie_break if c in rows.columns]
    return Window.partitionBy(*SERIES_KEYS, "quarter_start", *by).orderBy(
        *[F.col(c).asc_nulls_first() for c in order]
    )


def quarter_metrics(loaded: DataFrame, tie_break=TIE_BREAK, by: Sequence[str] = ()) -> DataFrame:
    """Loaded day rows plus calendar, day_of_quarter, quarter_to_date_value,
    quarter_total and quarter_proportion, computed in a single window pass.

    ``tie_break`` names the columns that order rows equal in date, value and level; a
    caller that outputs only some columns may pass just those. ``by`` names columns that keep several
    states of a quarter apart.

    Exact copies of a row are collapsed with a map-side aggregate first and the window runs
    on distinct rows weighted by their copy count, so a heavily repeated day never reaches
    one task whole; the copies are then expanded back in place, each with its own ordinal
    and running sum, without sorting or buffering. Rows that already carry a ``_copies``
    weight (as converted rows do) are used as they are.
    """
    rows = with_quarter_calendar(loaded)
    if COPIES in rows.columns:
        distinct = rows
    else:
        distinct = collapse_copies(rows, rows.columns)
    ordered = quarter_window(distinct, tie_break, by)
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    whole = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    weighted = F.col(VALUE) * F.col(COPIES)
    has_series = (
        F.col(TICKER).isNotNull() & F.col(INDEXNAME).isNotNull() & F.col("DAY_DATE").isNotNull()
    )
    summed = distinct.withColumns(
        {
            "_rows_before": F.coalesce(F.sum(COPIES).over(before), F.lit(0)),
            "_sum_before": F.sum(weighted).over(before),
            "quarter_total": F.when(has_series, F.sum(weighted).over(whole)),
        }
    )
    copies = expand_copies_inline(summed)
    qtd = F.when(F.col(VALUE).isNull(), F.col("_sum_before")).otherwise(
        F.coalesce(F.col("_sum_before"), F.lit(0.0)) + F.col(COPY_INDEX) * F.col(VALUE)
    )
    with_running = copies.withColumns(
        {
            "day_of_quarter": (F.col("_rows_before") + F.col(COPY_INDEX)).cast("int"),
            "quarter_to_date_value": qtd,
        }
    )
    return with_running.withColumn(
        "quarter_proportion", ratio("quarter_to_date_value", "quarter_total")
    ).select(
        *[c for c in rows.columns if c != COPIES],
        "day_of_quarter",
        "quarter_to_date_value",
        "quarter_total",
        "quarter_proportion",
    )


def quarter_totals(loaded: DataFrame) -> DataFrame:
    """One row per series and calendar quarter with a dated row: total and row count.

    Rows with a null key or date are left out. The total skips nulls (null if all are
    null) and counts repeated days each time. Computed as a partial aggregate.
    """
    rows = with_quarter_calendar(
        loaded.where(
            F.col(TICKER).isNotNull() & F.col(INDEXNAME).isNotNull() & F.col("DAY_DATE").isNotNull()
        )
    )
    return rows.groupBy(*SERIES_KEYS, "quarter_start", "quarter_end", "days_in_quarter").agg(
        F.sum(VALUE).alias("quarter_total"),
        F.count(F.lit(1)).alias("day_rows"),
    )


def seasonal_curve(metrics: DataFrame) -> DataFrame:
    """Per series and ordinal: mean quarter proportion and number of quarters reaching it.

    The mean covers every quarter of the series, the current, later and partial ones too,
    so the curve looks ahead. ``num_quarters`` counts quarters with a null proportion as
    well; since an ordinal is unique within a quarter, it is a plain count of quarter_start.
    Computed as a partial aggregate over (series, ordinal).
    """
    return (
        metrics.where(F.col(TICKER).isNotNull() & F.col(INDEXNAME).isNotNull())
        .groupBy(*SERIES_KEYS, "day_of_quarter")
        .agg(
            F.avg("quarter_proportion").alias("avg_cum_prop"),
            F.count("quarter_start").alias("num_quarters"),
        )
    )
