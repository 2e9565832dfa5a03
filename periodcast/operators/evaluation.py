"""Evaluation of the quarter forecasts: accuracy scores, fitted weights, error bands.

All inputs are snapshot rows (one per series and quarter), so every aggregate here runs
on data that grows with series times quarters, not with day rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from periodcast.functions.numeric import ratio
from periodcast.operators.quantiles import grouped_quantiles
from periodcast.spec import DURATION, INDEXNAME, SERIES_KEYS, TICKER

WEIGHT_GRID = tuple(k / 10 for k in range(11))


def _keyed(df: DataFrame) -> DataFrame:
    return df.where(F.col(TICKER).isNotNull() & F.col(INDEXNAME).isNotNull())


def accuracy_scores(rows: DataFrame, error: str, forecast: str, actual: str) -> DataFrame:
    """Per keyed series over rows with a non-null ``error``: quarters, mape (mean |error|),
    bias (mean error) and rmse (root mean squared forecast - actual)."""
    scored = _keyed(rows).where(F.col(error).isNotNull())
    return scored.groupBy(*SERIES_KEYS).agg(
        F.count(F.lit(1)).alias("quarters"),
        F.avg(F.abs(error)).alias("mape"),
        F.avg(error).alias("bias"),
        F.sqrt(F.avg(F.pow(F.col(forecast) - F.col(actual), 2))).alias("rmse"),
    )


def weight_sensitivity(snapshots: DataFrame, weights=WEIGHT_GRID) -> DataFrame:
    """Per keyed series and run-rate weight on a fixed grid: quarters scored, mape and rmse
    of the hybrid against non-zero quarter totals. The grid is a generated column, so each
    snapshot row is scored under every weight without a join."""
    rows = _keyed(snapshots).where(F.col("quarter_total").isNotNull() & (F.col("quarter_total") != 0))
    grid = rows.select(
        *SERIES_KEYS,
        "simple_forecast",
        "seasonal_forecast",
        "quarter_total",
        F.explode(F.array(*[F.lit(float(w)) for w in weights])).alias("weight"),
    )
    hybrid = F.when(
        F.col("seasonal_forecast").isNotNull(),
        F.col("weight") * F.col("simple_forecast") + (F.lit(1.0) - F.col("weight")) * F.col("seasonal_forecast"),
    ).otherwise(F.col("simple_forecast"))
    scored = grid.withColumn("_h", hybrid).where(F.col("_h").isNotNull())
    miss = F.col("_h") - F.col("quarter_total")
    return scored.groupBy(*SERIES_KEYS, "weight").agg(
        F.count(F.lit(1)).alias("quarters"),
        F.avg(F.abs(miss) / F.abs("quarter_total")).alias("mape"),
        F.sqrt(F.avg(F.pow(miss, 2))).alias("rmse"),
    )


def hybrid_weight_fit(snapshots: DataFrame) -> DataFrame:
    """Per keyed series, the run-rate weight in [0, 1] minimising the squared error of the
    hybrid against realised totals, and the fit's rmse.

    With d = run-rate - seasonal and e = total - seasonal, the loss sum((w d - e)^2) is a
    parabola in w, minimised at sum(d e) / sum(d^2), clamped to [0, 1]; the weight is null
    when d is 0 on every row. The rmse is recomputed from the rows at the chosen weight.
    """
    rows = _keyed(snapshots).where(
        F.col("simple_forecast").isNotNull()
        & F.col("seasonal_forecast").isNotNull()
        & F.col("quarter_total").isNotNull()
    ).select(
        *SERIES_KEYS,
        "simple_forecast",
        "seasonal_forecast",
        "quarter_total",
        (F.col("simple_forecast") - F.col("seasonal_forecast")).alias("_d"),
        (F.col("quarter_total") - F.col("seasonal_forecast")).alias("_e"),
    )
    sums = rows.groupBy(*SERIES_KEYS).agg(
        F.count(F.lit(1)).alias("quarters"),
        F.sum(F.col("_d") * F.col("_d")).alias("_dd"),
        F.sum(F.col("_d") * F.col("_e")).alias("_de"),
    )
    fitted = sums.withColumn(
        "weight",
        F.when(F.col("_dd") > 0, F.least(F.lit(1.0), F.greatest(F.lit(0.0), F.col("_de") / F.col("_dd")))),
    )
    at_weight = rows.join(fitted.select(*SERIES_KEYS, "weight"), list(SERIES_KEYS))
    residual = F.coalesce(F.col("weight"), F.lit(0.0)) * F.col("_d") - F.col("_e")
    rmse = at_weight.groupBy(*SERIES_KEYS).agg(F.sqrt(F.avg(residual * residual)).alias("rmse_fit"))
    return fitted.join(rmse, list(SERIES_KEYS)).select(*SERIES_KEYS, "quarters", "weight", "rmse_fit")


def forecast_error_bands(report_rows: DataFrame, min_prior: int = 4) -> DataFrame:
    """Each keyed report row with an interval for the quarter total from the series' earlier
    errors: p10 and p90 are the ceil(0.1 n)-th and ceil(0.9 n)-th smallest of the n prior
    non-null errors (n >= ``min_prior``), lower = forecast / (1 + p90), upper = forecast /
    (1 + p10), each null unless its denominator is positive.

    The prior errors are an expanding window over the series' report rows, one per
    quarter, so a window holds at most the series' number of quarters.
    """
    rows = _keyed(report_rows)
    earlier = Window.partitionBy(*SERIES_KEYS).orderBy("PERIODEND").rowsBetween(Window.unboundedPreceding, -1)
    with_prior = rows.withColumn("_prior", F.array_sort(F.collect_list("forecast_error_pct").over(earlier)))
    n = F.size("_prior")
    enough = n >= min_prior
    p10 = F.when(enough, F.element_at("_prior", ((n + 9) / 10).cast("int")))
    p90 = F.when(enough, F.element_at("_prior", ((n * 9 + 9) / 10).cast("int")))
    banded = with_prior.withColumns({"n_prior": n.cast("long"), "p10": p10, "p90": p90})
    return banded.select(
        *SERIES_KEYS,
        "PERIODEND",
        "FORECAST_VALUE",
        "n_prior",
        "p10",
        "p90",
        F.when(F.lit(1.0) + F.col("p90") > 0, F.col("FORECAST_VALUE") / (F.lit(1.0) + F.col("p90"))).alias("lower"),
        F.when(F.lit(1.0) + F.col("p10") > 0, F.col("FORECAST_VALUE") / (F.lit(1.0) + F.col("p10"))).alias("upper"),
    )


def error_quantiles(report_rows: DataFrame, fractions=(0.1, 0.5, 0.9), accuracy: int = 10000) -> DataFrame:
    """Per ticker (index names pooled): exact count of non-null errors and approximate
    quantiles whose rank lies within 1% of the target."""
    rows = report_rows.where(F.col(TICKER).isNotNull())
    names = [f"p{round(f * 100):02d}" for f in fractions]
    return grouped_quantiles(rows, TICKER, "forecast_error_pct", fractions, names, accuracy)


def monthly_snapshots(marked: DataFrame, offsets=(0, 1, 2)) -> DataFrame:
    """Rows of :func:`~periodcast.operators.forecast.marked_forecasts` taken at the first row
    of each month of the quarter, one output row per (series, quarter, month) found."""
    months = F.filter(
        F.array(*[F.when(F.col("day_of_quarter") == F.col(f"_first_{k}"), F.lit(k + 1)) for k in offsets]),
        lambda m: m.isNotNull(),
    )
    rows = _keyed(marked).where(F.col("DAY_DATE").isNotNull())
    return rows.select(
        *SERIES_KEYS,
        "quarter_end",
        F.explode(months).alias("month_in_quarter"),
        "AS_OF_DATE",
        "day_of_quarter",
        "hybrid_forecast",
        "quarter_total",
        "forecast_error_pct",
    ).withColumn("month_in_quarter", F.col("month_in_quarter").cast("int"))


def year_over_year(totals: DataFrame) -> DataFrame:
    """Each series-quarter total beside the total of the quarter starting one year earlier."""
    prior = totals.select(
        *SERIES_KEYS,
        F.add_months("quarter_start", 12).alias("quarter_start"),
        F.col("quarter_total").alias("prior_total"),
    )
    joined = totals.join(prior, [*SERIES_KEYS, "quarter_start"], "left")
    return joined.select(
        *SERIES_KEYS,
        "quarter_start",
        "quarter_total",
        "prior_total",
        ratio(F.col("quarter_total") - F.col("prior_total"), "prior_total").alias("yoy_change"),
    )


def accuracy_by_cadence(report: DataFrame, preferred: DataFrame) -> DataFrame:
    """Report accuracy grouped by each series' preferred cadence: series, rows, scored rows,
    and mean and greatest absolute rounded error."""
    joined = report.join(preferred.select(*SERIES_KEYS, DURATION).withColumnRenamed(DURATION, "_cadence"),
                         list(SERIES_KEYS))
    err = F.abs("FORECAST_ERROR_PERCENTAGE")
    return joined.groupBy(F.col("_cadence").alias(DURATION)).agg(
        F.countDistinct(TICKER, INDEXNAME).alias("series"),
        F.count(F.lit(1)).alias("report_rows"),
        F.count("FORECAST_ERROR_PERCENTAGE").alias("scored_rows"),
        F.avg(err).alias("mean_abs_error"),
        F.max(err).alias("max_abs_error"),
    )


def seasonal_stability(metrics: DataFrame) -> DataFrame:
    """How far each quarter's path departs from that of the same quarter a year earlier.

    Rows of the two quarters are matched by their ordinal where both have a proportion. A
    quarter without a match has no row. One window over (series, quarter of year, ordinal).
    """
    known = metrics.dropna(subset=[*SERIES_KEYS, "quarter_start", "quarter_proportion"])
    same_place = Window.partitionBy(*SERIES_KEYS, F.quarter("quarter_start"), "day_of_quarter").orderBy("quarter_start")
    paired = known.withColumn("_before", F.lag(F.struct("quarter_start", "quarter_proportion")).over(same_place))
    matched = paired.where(F.col("_before.quarter_start") == F.add_months("quarter_start", -12))
    gap = F.abs(F.col("quarter_proportion") - F.col("_before.quarter_proportion"))
    return matched.groupBy(*SERIES_KEYS, "quarter_start").agg(
        F.count("*").alias("shared_days"), F.avg(gap).alias("mean_gap"), F.max(gap).alias("max_gap")
    )
