"""What the conversion and the forecast job would do with each input row, found without running either."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from periodcast.functions.calendar import quarter_start
from periodcast.functions.parse import parse_period_end
from periodcast.operators.cadence import preferred_cadence
from periodcast.operators.copies import COPIES
from periodcast.operators.normalize import load_daily_feed
from periodcast.operators.resample import preferred_rows, weighted_spans
from periodcast.spec import DAY_LABEL, DURATION, PERIODEND, SERIES_KEYS, SNAPSHOT_MONTHS

OUTCOMES = {
    "daily": ("null_key", "other_cadence", "no_date", "anchor", "converted"),
    "quarterly": ("not_day", "no_date", "no_snapshot", "reported"),
}


def _outcome(name: str, rows: Column, output: Column) -> Column:
    return F.struct(F.lit(name).alias("outcome"), rows.cast("long").alias("rows"), output.cast("long").alias("output"))


def conversion_outcomes(feed: DataFrame) -> DataFrame:
    """Rows and day rows by series and outcome of the conversion to days.

    The days of a span are counted, not made.
    """
    labels = preferred_cadence(feed).select(*SERIES_KEYS, F.col(DURATION).alias("_label"))
    dated = F.count(parse_period_end(PERIODEND)).alias("dated")
    counted = feed.groupBy(*SERIES_KEYS, DURATION).agg(F.count("*").alias("rows"), dated)
    judged = counted.join(labels, list(SERIES_KEYS), "left")  # a null key matches nothing
    keyed = F.col(SERIES_KEYS[0]).isNotNull() & F.col(SERIES_KEYS[1]).isNotNull()
    taken = keyed & F.coalesce(F.col(DURATION) == F.col("_label"), F.lit(False))
    none = F.lit(0)
    outcomes = F.when(~keyed, F.array(_outcome("null_key", F.col("rows"), none))).when(
        ~taken, F.array(_outcome("other_cadence", F.col("rows"), none))
    ).otherwise(
        F.array(
            _outcome("no_date", F.col("rows") - F.col("dated"), none),
            _outcome("anchor", F.least("dated", F.lit(1)), none),
            _outcome("converted", F.greatest(F.col("dated") - 1, none), none),
        )
    )
    # a repeated period end gives the day before and the day itself
    days = F.abs(F.datediff("span_end", "span_start")) + 1
    spans = weighted_spans(preferred_rows(feed)).groupBy(*SERIES_KEYS).agg(F.sum(days * F.col(COPIES)).alias("days"))
    made = spans.select(*SERIES_KEYS, _outcome("converted", none, F.col("days")).alias("o"))
    return judged.select(*SERIES_KEYS, F.explode(outcomes).alias("o")).unionByName(made)


def forecast_outcomes(daily: DataFrame) -> DataFrame:
    """Rows and report rows by series and outcome of the forecast job.

    A quarter has a report row if any of its days lies in its third month.
    """
    day = F.coalesce(F.col(DURATION) == DAY_LABEL, F.lit(False))
    others = daily.where(~day).groupBy(*SERIES_KEYS).agg(F.count("*").alias("rows"))
    quarters = load_daily_feed(daily).groupBy(*SERIES_KEYS, quarter_start("DAY_DATE").alias("quarter")).agg(
        F.count("*").alias("rows"), F.max("DAY_DATE").alias("last")
    )
    reported = F.col("last") >= F.add_months("quarter", SNAPSHOT_MONTHS)
    rows, none = F.col("rows"), F.lit(0)
    outcome = (
        F.when(F.col("quarter").isNull(), _outcome("no_date", rows, none))
        .when(reported, _outcome("reported", rows, F.lit(1)))
        .otherwise(_outcome("no_snapshot", rows, none))
    )
    return others.select(*SERIES_KEYS, _outcome("not_day", rows, none).alias("o")).unionByName(quarters.select(*SERIES_KEYS, outcome.alias("o")))


def dry_run(feed: DataFrame, daily: DataFrame) -> DataFrame:
    """Input rows, series and output rows by job and outcome; all outcomes are there, with zeros too."""
    both = conversion_outcomes(feed).withColumn("job", F.lit("daily")).unionByName(forecast_outcomes(daily).withColumn("job", F.lit("quarterly")))
    by_series = both.groupBy("job", "o.outcome", *SERIES_KEYS).agg(F.sum("o.rows").alias("rows"), F.sum("o.output").alias("output"))
    totals = by_series.where("rows > 0").groupBy("job", "outcome").agg(
        F.sum("rows").alias("input_rows"), F.count("*").alias("series"), F.sum("output").alias("output_rows")
    )
    names = F.array(*[F.struct(F.lit(job).alias("job"), F.lit(outcome).alias("outcome")) for job in OUTCOMES for outcome in OUTCOMES[job]])
    every = feed.sparkSession.range(1).select(F.explode(names).alias("name")).select("name.*")
    return every.join(totals, ["job", "outcome"], "left").na.fill(0)
