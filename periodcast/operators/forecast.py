"""Quarter forecasts for each day-level row, and the mid-quarter snapshot.

With ``qtd`` the quarter-to-date value, ``n`` the ordinal, ``D`` the days in the quarter,
``T`` the quarter total and ``c`` the seasonal curve at the row's ordinal:

* run-rate ``simple_forecast = qtd / n * D``;
* ``seasonal_forecast = qtd / c`` when ``c > 0``, else null;
* ``hybrid_forecast = w * simple + (1 - w) * seasonal``, or the run-rate when the seasonal
  estimate is null; ``w`` weights the run-rate and is not range-checked;
* ``forecast_cumulativevalue = CUMULATIVEVALUE - qtd + hybrid``;
* ``forecast_error_pct = (hybrid - T) / T``, a signed fraction, null when T is 0 or null.

The mid-quarter snapshot is the first row on or after the start of the quarter's third
month (1 March, June, September, December) and includes that day's own value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from periodcast.functions.numeric import ratio
from periodcast.operators.copies import COPIES
from periodcast.operators.quarters import REPORT_TIE_BREAK, quarter_metrics
from periodcast.spec import (
    CUMULATIVEVALUE,
    VALUE,
    DEFAULT_WEIGHT,
    FEED_COLUMNS,
    SERIES_KEYS,
    SNAPSHOT_MONTHS,
)

TIMELINE_COLUMNS = (
    "DAY_DATE",
    "quarter_start",
    "quarter_end",
    "days_in_quarter",
    "day_of_quarter",
    "quarter_to_date_value",
    "quarter_total",
    "quarter_proportion",
    "avg_cum_prop",
    "num_quarters",
    "simple_forecast",
    "seasonal_forecast",
    "hybrid_forecast",
    "forecast_cumulativevalue",
    "AS_OF_DATE",
    "is_mid_quarter",
    "forecast_error_pct",
)


def is_mid_quarter(months: int = SNAPSHOT_MONTHS):
    """True on days on or after the quarter's start plus ``months`` months."""
    return F.col("DAY_DATE") >= F.add_months("quarter_start", months)


def blend(simple, seasonal, weight: float):
    """Hybrid of the run-rate and seasonal estimates; the run-rate alone without a seasonal one."""
    simple = F.col(simple) if isinstance(simple, str) else simple
    seasonal = F.col(seasonal) if isinstance(seasonal, str) else seasonal
    mixed = F.lit(float(weight)) * simple + F.lit(1.0 - float(weight)) * seasonal
    return F.when(seasonal.isNotNull(), mixed).otherwise(simple)


def with_curve(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Attach the seasonal curve at each row's ordinal: avg_cum_prop and num_quarters.

    Computed as a window over (series, ordinal) on the rows themselves rather than an
    aggregate joined back, so the rows are not computed twice; the window splits a long
    series by ordinal. Rows with a null key have no series and get null curve values. ``by`` names
    columns that keep several states of a series apart.
    """
    by_ordinal = Window.partitionBy(*SERIES_KEYS, "day_of_quarter", *by)
    keyed = F.col(SERIES_KEYS[0]).isNotNull() & F.col(SERIES_KEYS[1]).isNotNull()
    return rows.withColumns(
        {
            "avg_cum_prop": F.when(keyed, F.avg("quarter_proportion").over(by_ordinal)),
            "num_quarters": F.when(keyed, F.count("quarter_start").over(by_ordinal)),
        }
    )


def with_forecasts(curved: DataFrame, weight: float = DEFAULT_WEIGHT) -> DataFrame:
    """Compute every forecast column of rows that carry their metrics and curve value."""
    simple = F.col("quarter_to_date_value") / F.col("day_of_quarter") * F.col("days_in_quarter")
    seasonal = F.when(
        F.col("avg_cum_prop") > 0, F.col("quarter_to_date_value") / F.col("avg_cum_prop")
    )
    staged = curved.withColumns({"simple_forecast": simple, "seasonal_forecast": seasonal})
    staged = staged.withColumn("hybrid_forecast", blend("simple_forecast", "seasonal_forecast", weight))
    return staged.withColumns(
        {
            "forecast_cumulativevalue": F.col(CUMULATIVEVALUE)
            - F.col("quarter_to_date_value")
            + F.col("hybrid_forecast"),
            "AS_OF_DATE": F.col("DAY_DATE"),
            "is_mid_quarter": is_mid_quarter(),
            "forecast_error_pct": ratio(
                F.col("hybrid_forecast") - F.col("quarter_total"), "quarter_total"
            ),
        }
    )


def _ordered_columns(df: DataFrame):
    base = [c for c in FEED_COLUMNS if c in df.columns]
    extra = [c for c in df.columns if c not in base and c not in TIMELINE_COLUMNS]
    return base + extra + list(TIMELINE_COLUMNS)


def forecast_timeline(loaded: DataFrame, weight: float = DEFAULT_WEIGHT) -> DataFrame:
    """Every loaded day row with its quarter metrics, curve and forecasts."""
    timeline = with_forecasts(with_curve(quarter_metrics(loaded)), weight)
    return timeline.select(*_ordered_columns(timeline))


def snapshot_rows(metrics: DataFrame, months: int = SNAPSHOT_MONTHS) -> DataFrame:
    """Per (series, quarter), null keys forming their own series, the flagged row with the
    lowest ordinal. Rows with a null date never qualify; a quarter without a row in its
    third month yields nothing. Spark plans the rank-1 filter as a per-group limit."""
    flagged = metrics.where(F.col("DAY_DATE").isNotNull() & is_mid_quarter(months))
    first = Window.partitionBy(*SERIES_KEYS, "quarter_start").orderBy("day_of_quarter")
    return flagged.withColumn("_snap", F.row_number().over(first)).where(F.col("_snap") == 1).drop("_snap")


def mid_quarter_snapshot(loaded: DataFrame, months: int = SNAPSHOT_MONTHS) -> DataFrame:
    """(TICKER, INDEXNAME, quarter_start, AS_OF_DATE, day_of_quarter) of each snapshot row."""
    narrow = loaded.select(*SERIES_KEYS, "DAY_DATE", VALUE, CUMULATIVEVALUE)
    snaps = snapshot_rows(quarter_metrics(narrow, tie_break=()), months)
    return snaps.select(
        *SERIES_KEYS,
        "quarter_start",
        F.col("DAY_DATE").alias("AS_OF_DATE"),
        "day_of_quarter",
    )


def with_prior_curve(rows: DataFrame) -> DataFrame:
    """Attach a look-ahead-free curve: for each row, the mean proportion at its ordinal over
    the same series' strictly earlier quarters of the same quarter of the year.

    Sets avg_cum_prop to that mean (null without such quarters, so a series' first year has
    no seasonal estimate) and num_quarters to the number of earlier quarters reaching the
    ordinal. Later data never changes earlier rows. Computed as a running window over
    (series, quarter of year, ordinal) in quarter order.
    """
    earlier = (
        Window.partitionBy(*SERIES_KEYS, F.quarter("quarter_start"), "day_of_quarter")
        .orderBy("quarter_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    keyed = (
        F.col(SERIES_KEYS[0]).isNotNull()
        & F.col(SERIES_KEYS[1]).isNotNull()
        & F.col("quarter_start").isNotNull()
    )
    return rows.withColumns(
        {
            "avg_cum_prop": F.when(keyed, F.avg("quarter_proportion").over(earlier)),
            "num_quarters": F.when(keyed, F.count("quarter_start").over(earlier)),
        }
    )


CURVES = {"all_quarters": with_curve, "prior_same_quarter": with_prior_curve}


def marked_forecasts(
    loaded: DataFrame,
    weight: float = DEFAULT_WEIGHT,
    offsets: tuple[int, ...] = (SNAPSHOT_MONTHS,),
    curve: str = "all_quarters",
    tie_break=REPORT_TIE_BREAK,
) -> DataFrame:
    """Forecast rows of the snapshots at several month offsets, in one pass over the day rows.

    For each offset k, the snapshot of a (series, quarter) is its first dated row on or
    after the quarter's start plus k months; column ``_first_k`` holds that row's ordinal.
    Snapshots depend only on dates and ordinals, so they are marked in the same
    (series, quarter) window pass that computes the metrics. Every row then moves once
    more, narrowly (keys, ordinal, proportion), to attach the curve; only marked rows carry
    their other columns along. ``curve`` is ``all_quarters`` (the in-sample curve) or
    ``prior_same_quarter`` (earlier same-quarter history only).
    """
    needed = [
        *SERIES_KEYS,
        "DAY_DATE",
        VALUE,
        CUMULATIVEVALUE,
        *[c for c in (*tie_break, COPIES) if c in loaded.columns],
    ]
    metrics = quarter_metrics(loaded.select(*needed), tie_break=tie_break)
    whole_quarter = Window.partitionBy(*SERIES_KEYS, "quarter_start")
    firsts = {
        f"_first_{k}": F.min(
            F.when(F.col("DAY_DATE").isNotNull() & is_mid_quarter(k), F.col("day_of_quarter"))
        ).over(whole_quarter)
        for k in offsets
    }
    marked = metrics.withColumns(firsts)
    is_snapshot = None
    for name in firsts:
        hit = F.coalesce(F.col("day_of_quarter") == F.col(name), F.lit(False))
        is_snapshot = hit if is_snapshot is None else is_snapshot | hit
    marked = marked.withColumn("_snap", is_snapshot)
    if COPIES in loaded.columns:
        # days converted from periods lie together by series: the curve is needed only at the snapshots' ordinals
        asked = F.collect_set(F.when(F.col("_snap"), F.col("day_of_quarter"))).over(Window.partitionBy(*SERIES_KEYS))
        marked = marked.withColumn("_asked", asked).where(F.array_contains("_asked", F.col("day_of_quarter"))).drop("_asked")
    narrow_cols = (*SERIES_KEYS, "day_of_quarter", "quarter_start", "quarter_proportion")
    payload = [c for c in marked.columns if c not in narrow_cols and c != "_snap"]
    narrow = marked.select(
        *narrow_cols, "_snap", *[F.when(F.col("_snap"), F.col(c)).alias(c) for c in payload]
    )
    curved = CURVES[curve](narrow).where(F.col("_snap")).drop("_snap")
    rows = with_forecasts(curved, weight)
    extra = [c for c in rows.columns if c.startswith("_first_")]
    return rows.select(*_ordered_columns(rows.drop(*extra)), *extra)


def snapshot_forecasts(
    loaded: DataFrame,
    weight: float = DEFAULT_WEIGHT,
    months: int = SNAPSHOT_MONTHS,
    curve: str = "all_quarters",
) -> DataFrame:
    """Timeline rows of the mid-quarter snapshots only (see :func:`marked_forecasts`).

    Ties among day rows are broken by the metadata the report copies, which is all that
    can differ in its output.
    """
    rows = marked_forecasts(loaded, weight, (months,), curve)
    return rows.drop(f"_first_{months}")


def current_quarter_forecast(metrics: DataFrame, weight: float = DEFAULT_WEIGHT) -> DataFrame:
    """Forecast each series' latest quarter from its newest day row.

    The seasonal part rests on the same quarter of earlier years only; without it the run-rate
    stands alone. Rows need a complete series key and a day; a null sum so far has no estimates.
    """
    rows = with_prior_curve(metrics.dropna(subset=[*SERIES_KEYS, "quarter_start"]))
    fields = ["quarter_start", "day_of_quarter", "DAY_DATE", "quarter_end", "days_in_quarter"]
    fields += ["quarter_to_date_value", "avg_cum_prop", "CUMULATIVEVALUE"]
    newest = rows.groupBy(*SERIES_KEYS).agg(F.max(F.struct(*fields)).alias("_row")).select(*SERIES_KEYS, "_row.*")
    so_far, run_rate, seasonal = F.col("quarter_to_date_value"), F.col("run_rate"), F.col("seasonal")
    return (
        newest.withColumn("run_rate", so_far / F.col("day_of_quarter") * F.col("days_in_quarter"))
        .withColumn("seasonal", F.when(F.col("avg_cum_prop") > 0, so_far / F.col("avg_cum_prop")))
        .withColumn("forecast", F.coalesce(weight * run_rate + (1 - weight) * seasonal, run_rate))
        .select(
            *SERIES_KEYS,
            F.col("DAY_DATE").alias("AS_OF_DATE"),
            "quarter_end",
            F.datediff("quarter_end", "DAY_DATE").alias("days_left"),
            "quarter_to_date_value",
            "run_rate",
            "seasonal",
            "forecast",
            (F.col("CUMULATIVEVALUE") - so_far + F.col("forecast")).alias("forecast_level"),
        )
    )
