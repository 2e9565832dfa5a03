"""Data-quality checks on the raw feed and the day-level feed.

Checks never change the data: they flag, count or set aside rows. Keys and labels are
compared exactly (no trimming or case folding). Repeated rows are handled by counting
them with partial (map-side) aggregation rather than numbering them in a window, so a
group of copies holding a large share of the rows is not sent whole to one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from periodcast.functions.calendar import days_in_quarter, quarter_start
from periodcast.functions.parse import parse_amount, parse_period_end
from periodcast.operators.cadence import cadence_rank_of, preferred_cadence
from periodcast.operators.copies import COPIES, collapse_copies, expand_copies
from periodcast.operators.normalize import normalize_feed
from periodcast.operators.quantiles import exact_medians, weighted_quantiles
from periodcast.operators.resample import daily_spread, period_spans, row_tasks
from periodcast.sources.scratch import stored
from periodcast.spec import (
    CUMULATIVEVALUE,
    DURATION,
    FEED_COLUMNS,
    INDEXNAME,
    LISTED_LABELS,
    LONGEST_PERIOD_DAYS,
    PERIODEND,
    SERIES_KEYS,
    SNAPSHOT_MONTHS,
    TICKER,
    VALUE,
)

QUARANTINE_RULES = ("null_key", "bad_label", "bad_date", "bad_value", "bad_level", "repeat")
SUMMARY_RULES = QUARANTINE_RULES + ("conflict",)


def _keys_present() -> Column:
    return F.col(TICKER).isNotNull() & F.col(INDEXNAME).isNotNull()


def _listed_label() -> Column:
    return F.col(DURATION).isin(*LISTED_LABELS)


def row_rule_flags(feed: DataFrame) -> dict[str, Column]:
    """Per-row tests of the first five rules, each true when the row breaks it."""
    return {
        "null_key": ~_keys_present(),
        "bad_label": F.coalesce(~_listed_label(), F.lit(True)),
        "bad_date": parse_period_end(PERIODEND).isNull(),
        "bad_value": parse_amount(VALUE).isNull(),
        "bad_level": parse_amount(CUMULATIVEVALUE).isNull(),
    }


def first_broken_rule(feed: DataFrame) -> Column:
    """Name of the first of the five row rules the row breaks, null for a clean row."""
    flags = row_rule_flags(feed)
    reason = None
    for name in QUARANTINE_RULES[:-1]:
        reason = F.when(flags[name], F.lit(name)) if reason is None else reason.when(flags[name], F.lit(name))
    return reason


def quarantine_split(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the raw feed into (clean typed rows, quarantined raw rows with their reason).

    Rules apply in order: null_key, bad_label, bad_date, bad_value, bad_level, repeat
    (a row equal in all ten columns to another: every copy but one). A row is set aside
    under the first rule it breaks; every other row is clean, once each. Clean plus
    quarantined rows equal the input rows in number.
    """
    cols = [c for c in FEED_COLUMNS]
    reasoned = feed.select(*cols, first_broken_rule(feed).alias("reason"))
    failing = reasoned.where(F.col("reason").isNotNull())
    passing = collapse_copies(reasoned.where(F.col("reason").isNull()).select(*cols), cols)
    extra = passing.withColumn(COPIES, F.col(COPIES) - 1).where(F.col(COPIES) > 0)
    copies = expand_copies(extra).select(*cols).withColumn("reason", F.lit("repeat"))
    quarantined = failing.unionByName(copies)
    clean = normalize_feed(passing.drop(COPIES))
    return clean, quarantined


def validation_summary(feed: DataFrame) -> DataFrame:
    """Per rule, the rows breaking it and the distinct series (both keys non-null) among them.

    Each rule is tested on its own. ``repeat`` counts copies beyond the first of rows equal
    in all ten columns; ``conflict`` counts dated, listed, keyed rows whose (series, label,
    date) also holds a row with another parsed VALUE or CUMULATIVEVALUE (nulls equal).
    All seven rules are present, zero counts included.
    """
    flags = row_rule_flags(feed)
    keyed = _keys_present()
    per_series = feed.groupBy(*SERIES_KEYS).agg(
        *[F.sum(flag.cast("long")).alias(name) for name, flag in flags.items()]
    )
    row_totals = per_series.agg(
        *[F.sum(name).alias(f"{name}_rows") for name in flags],
        *[F.count(F.when(keyed & (F.col(name) > 0), F.lit(1))).alias(f"{name}_series") for name in flags],
    )
    stacked = ", ".join(f"'{name}', {name}_rows, {name}_series" for name in flags)
    row_rules = row_totals.select(
        F.expr(f"stack({len(flags)}, {stacked}) AS (rule, violation_rows, series)")
    )

    copies = feed.groupBy(*FEED_COLUMNS).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    repeat = copies.agg(
        F.lit("repeat").alias("rule"),
        F.sum(F.col("_n") - 1).alias("violation_rows"),
        F.countDistinct(TICKER, INDEXNAME).alias("series"),
    )

    typed = normalize_feed(feed).where(keyed & _listed_label() & F.col("PERIODEND_DATE").isNotNull())
    key = [TICKER, INDEXNAME, DURATION, "PERIODEND_DATE"]
    versions = (
        typed.groupBy(*key, VALUE, CUMULATIVEVALUE)
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy(*key)
        .agg(F.count(F.lit(1)).alias("_versions"), F.sum("_n").alias("_rows"))
        .where(F.col("_versions") > 1)
    )
    conflict = versions.agg(
        F.lit("conflict").alias("rule"),
        F.sum("_rows").alias("violation_rows"),
        F.countDistinct(TICKER, INDEXNAME).alias("series"),
    )
    return row_rules.unionByName(repeat).unionByName(conflict).select(
        "rule",
        F.coalesce(F.col("violation_rows").cast("long"), F.lit(0).cast("long")).alias("violation_rows"),
        F.coalesce(F.col("series").cast("long"), F.lit(0).cast("long")).alias("series"),
    )


def duplicate_period_ends(feed: DataFrame) -> DataFrame:
    """(series, label, parsed period end) keys held by two or more rows.

    row_count counts the rows; versions the distinct parsed (VALUE, CUMULATIVEVALUE)
    pairs, null counting as a value; min_value and max_value skip nulls. Different texts
    for one date are the same period end.
    """
    typed = normalize_feed(feed).where(
        _keys_present() & F.col(DURATION).isNotNull() & F.col("PERIODEND_DATE").isNotNull()
    )
    key = [TICKER, INDEXNAME, DURATION, "PERIODEND_DATE"]
    return (
        typed.groupBy(*key, VALUE, CUMULATIVEVALUE)
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy(*key)
        .agg(
            F.sum("_n").alias("row_count"),
            F.count(F.lit(1)).alias("versions"),
            F.min(VALUE).alias("min_value"),
            F.max(VALUE).alias("max_value"),
        )
        .where(F.col("row_count") >= 2)
    )


def _longest_period(label: Column) -> Column:
    days = None
    for name, value in LONGEST_PERIOD_DAYS.items():
        days = F.when(label == F.lit(name), F.lit(value)) if days is None else days.when(label == F.lit(name), F.lit(value))
    return days


def period_gaps(feed: DataFrame) -> DataFrame:
    """Consecutive distinct period ends of a series and label further apart than the
    label's longest period (Day 1, Week 7, Month and Mid-month 31, Quarter and Custom
    Quarter 92, Year 366 days). Repeats and other labels neither cause nor hide gaps.

    The window runs on distinct dates, so its groups are bounded by calendar days.
    """
    key = [TICKER, INDEXNAME, DURATION]
    dates = (
        normalize_feed(feed)
        .where(_keys_present() & _listed_label() & F.col("PERIODEND_DATE").isNotNull())
        .select(*key, "PERIODEND_DATE")
        .distinct()
    )
    ordered = Window.partitionBy(*key).orderBy("PERIODEND_DATE")
    paired = dates.withColumn("prev_end", F.lag("PERIODEND_DATE").over(ordered)).withColumn(
        "days_between", F.datediff("PERIODEND_DATE", "prev_end")
    )
    return paired.where(F.col("days_between") > _longest_period(F.col(DURATION))).select(
        *key, "prev_end", "PERIODEND_DATE", F.col("days_between").cast("int")
    )


def _unique_dated_rows(feed: DataFrame, need_level: bool) -> DataFrame:
    """Keyed, listed, dated rows with parsed amounts, exact repeats collapsed."""
    distinct_rows = feed.select(*FEED_COLUMNS).distinct()
    typed = normalize_feed(distinct_rows).where(
        _keys_present() & _listed_label() & F.col("PERIODEND_DATE").isNotNull() & F.col(VALUE).isNotNull()
    )
    if need_level:
        typed = typed.where(F.col(CUMULATIVEVALUE).isNotNull())
    return typed


def level_reconciliation(feed: DataFrame, tolerance: float = 0.02) -> DataFrame:
    """Reported levels that differ from the previous level plus the period's value.

    Uses keyed, listed rows with parsed date, value and level whose (series, label, date)
    is held by exactly one row after exact repeats are collapsed. Per series and label in
    date order, discrepancy = level - previous level - value; rows beyond ``tolerance`` are
    returned. A missing period shows up as its value.
    """
    key = [TICKER, INDEXNAME, DURATION, "PERIODEND_DATE"]
    rows = _unique_dated_rows(feed, need_level=True)
    single = rows.groupBy(*key).agg(F.count(F.lit(1)).alias("_held")).where(F.col("_held") == 1)
    unique = rows.join(single.select(*key), key, "left_semi")
    ordered = Window.partitionBy(TICKER, INDEXNAME, DURATION).orderBy("PERIODEND_DATE")
    paired = unique.select(
        TICKER,
        INDEXNAME,
        DURATION,
        F.lag("PERIODEND_DATE").over(ordered).alias("prev_end"),
        "PERIODEND_DATE",
        F.lag(CUMULATIVEVALUE).over(ordered).alias("prev_level"),
        VALUE,
        CUMULATIVEVALUE,
    ).where(F.col("prev_end").isNotNull())
    with_gap = paired.withColumn(
        "discrepancy", F.col(CUMULATIVEVALUE) - F.col("prev_level") - F.col(VALUE)
    )
    return with_gap.where(F.abs("discrepancy") > F.lit(tolerance))


def cadence_cross_check(feed: DataFrame) -> DataFrame:
    """Compare a series' finer cadence summed over each coarser period with that period.

    For each series and label pair (fine, coarse) with fine ranked lower, and each pair of
    consecutive distinct coarse dates (a, b) where the fine label has rows dated exactly a
    and b: every coarse row dated b against the fine rows dated after a up to b. Fine rows
    are first summed per date, and each fine date is assigned to the coarse period that
    contains it by a running "next coarse date" window, so no range join is needed.
    """
    rows = _unique_dated_rows(feed, need_level=False).where(F.col(DURATION) != F.lit("Day"))
    keyed_label = [TICKER, INDEXNAME, DURATION]
    fine_dates = rows.groupBy(*keyed_label, "PERIODEND_DATE").agg(
        F.sum(VALUE).alias("_sum"), F.count(F.lit(1)).alias("_rows")
    )
    labels = rows.select(*keyed_label).distinct().withColumn("_rank", cadence_rank_of(DURATION))
    pairs = (
        labels.alias("f")
        .join(labels.alias("c"), [TICKER, INDEXNAME])
        .where(F.col("f._rank") < F.col("c._rank"))
        .select(TICKER, INDEXNAME, F.col("f.DURATION").alias("fine"), F.col("c.DURATION").alias("coarse"))
    )
    coarse_dates = rows.select(*keyed_label, "PERIODEND_DATE").distinct()
    fine_side = pairs.join(
        fine_dates.withColumnRenamed(DURATION, "fine"), [TICKER, INDEXNAME, "fine"]
    ).select(TICKER, INDEXNAME, "fine", "coarse", "PERIODEND_DATE", F.lit(0).alias("_kind"), "_sum", "_rows")
    coarse_side = pairs.join(
        coarse_dates.withColumnRenamed(DURATION, "coarse"), [TICKER, INDEXNAME, "coarse"]
    ).select(
        TICKER, INDEXNAME, "fine", "coarse", "PERIODEND_DATE", F.lit(1).alias("_kind"),
        F.lit(None).cast("double").alias("_sum"), F.lit(None).cast("long").alias("_rows"),
    )
    stream = fine_side.unionByName(coarse_side)
    pair_key = [TICKER, INDEXNAME, "fine", "coarse"]
    ahead = Window.partitionBy(*pair_key).orderBy("PERIODEND_DATE", "_kind").rowsBetween(
        Window.currentRow, Window.unboundedFollowing
    )
    behind = Window.partitionBy(*pair_key).orderBy("PERIODEND_DATE", "_kind")
    coarse_date = F.when(F.col("_kind") == 1, F.col("PERIODEND_DATE"))
    marked = stream.withColumns(
        {
            "_period_end": F.first(coarse_date, ignorenulls=True).over(ahead),
            "_prev_coarse": F.last(
                F.when(F.col("_kind") == 1, F.col("PERIODEND_DATE")), ignorenulls=True
            ).over(behind.rowsBetween(Window.unboundedPreceding, -1)),
        }
    )
    fine_in_period = (
        marked.where((F.col("_kind") == 0) & F.col("_period_end").isNotNull())
        .groupBy(*pair_key, F.col("_period_end").alias("PERIODEND_DATE"))
        .agg(F.sum("_sum").alias("fine_sum"), F.sum("_rows").alias("fine_rows"))
    )
    periods = marked.where((F.col("_kind") == 1) & F.col("_prev_coarse").isNotNull()).select(
        *pair_key, F.col("_prev_coarse").alias("_a"), F.col("PERIODEND_DATE")
    )
    fine_on = fine_dates.select(
        TICKER, INDEXNAME, F.col(DURATION).alias("fine"), F.col("PERIODEND_DATE").alias("_on")
    )
    anchored = periods.join(
        fine_on.withColumnRenamed("_on", "_a"), [TICKER, INDEXNAME, "fine", "_a"], "left_semi"
    ).join(
        fine_on.withColumnRenamed("_on", "PERIODEND_DATE"), [TICKER, INDEXNAME, "fine", "PERIODEND_DATE"], "left_semi"
    )
    coarse_rows = rows.select(
        TICKER, INDEXNAME, F.col(DURATION).alias("coarse"), "PERIODEND_DATE", F.col(VALUE).alias("coarse_value")
    )
    return (
        anchored.join(fine_in_period, [*pair_key, "PERIODEND_DATE"])
        .join(coarse_rows, [TICKER, INDEXNAME, "coarse", "PERIODEND_DATE"])
        .select(
            TICKER,
            INDEXNAME,
            "fine",
            "coarse",
            "PERIODEND_DATE",
            "coarse_value",
            "fine_sum",
            F.col("fine_rows").cast("long"),
            (F.col("fine_sum") - F.col("coarse_value")).alias("difference"),
        )
    )


def series_profile(feed: DataFrame, daily_rows: DataFrame) -> DataFrame:
    """One row per keyed series: labels carried, preferred label, row counts, dated span
    and the number of daily rows conversion yields (0 if none).

    ``daily_rows`` are the converted typed rows of the same feed.
    """
    keyed = feed.where(_keys_present())
    stats = keyed.groupBy(*SERIES_KEYS).agg(
        F.array_sort(F.collect_set(DURATION)).alias("labels"),
        F.count(F.lit(1)).alias("feed_rows"),
        F.count(parse_period_end(PERIODEND)).alias("dated_rows"),
        F.min(parse_period_end(PERIODEND)).alias("first_end"),
        F.max(parse_period_end(PERIODEND)).alias("last_end"),
    )
    preferred = preferred_cadence(feed).where(_keys_present()).select(
        *SERIES_KEYS, F.col(DURATION).alias("preferred")
    )
    converted = daily_rows.groupBy(*SERIES_KEYS).agg(F.count(F.lit(1)).alias("daily_rows"))
    return (
        stats.join(preferred, list(SERIES_KEYS), "left")
        .join(converted, list(SERIES_KEYS), "left")
        .select(
            *SERIES_KEYS,
            "labels",
            "preferred",
            "feed_rows",
            "dated_rows",
            "first_end",
            "last_end",
            F.coalesce(F.col("daily_rows"), F.lit(0)).cast("long").alias("daily_rows"),
        )
    )


def daily_feed_coverage(loaded: DataFrame, months: int = SNAPSHOT_MONTHS) -> DataFrame:
    """Per series and calendar quarter: how completely day rows cover it.

    Days are counted once per date first (a partial aggregate), then per quarter.
    """
    rows = loaded.where(_keys_present() & F.col("DAY_DATE").isNotNull())
    per_day = rows.groupBy(*SERIES_KEYS, "DAY_DATE").agg(
        F.count(F.lit(1)).alias("_n"), F.count(F.when(F.col(VALUE).isNull(), F.lit(1))).alias("_nulls")
    )
    with_quarter = per_day.withColumn("quarter_start", quarter_start("DAY_DATE"))
    return with_quarter.groupBy(*SERIES_KEYS, "quarter_start").agg(
        F.first(days_in_quarter("DAY_DATE")).cast("int").alias("days_in_quarter"),
        F.sum("_n").alias("day_rows"),
        F.count(F.lit(1)).alias("distinct_days"),
        (F.first(days_in_quarter("DAY_DATE")) - F.count(F.lit(1))).cast("long").alias("missing_days"),
        F.count(F.when(F.col("_n") > 1, F.lit(1))).alias("repeated_days"),
        F.sum("_nulls").alias("null_values"),
        F.min("DAY_DATE").alias("first_day"),
        F.max("DAY_DATE").alias("last_day"),
        F.max(F.col("DAY_DATE") >= F.add_months("quarter_start", months)).alias("has_snapshot"),
    )


def daily_conversion_per_cadence(feed: DataFrame) -> DataFrame:
    """Daily rows of every exactly spelled listed cadence a series carries, each on its own.

    The same parsing, ordering, anchor row, spans and spreading as the preferred-cadence
    conversion, keyed by (series, label); unlisted labels and variants yield nothing.
    """
    keys = (TICKER, INDEXNAME, DURATION)
    rows = normalize_feed(
        feed.where(_keys_present() & _listed_label())
    ).where(F.col("PERIODEND_DATE").isNotNull())
    spread = daily_spread(period_spans(rows, keys=keys), keys=keys)
    return spread.select(
        TICKER, INDEXNAME, F.col(DURATION).alias("SOURCE_DURATION"), "DAY_DATE", VALUE, CUMULATIVEVALUE
    )


def distinct_series_approx(feed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per label as stored (null its own group): exact rows and an estimate of distinct
    keyed series, from a HyperLogLog++ sketch merged across tasks."""
    return (
        feed.where(_keys_present())
        .groupBy(DURATION)
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.approx_count_distinct(F.struct(TICKER, INDEXNAME), rsd).alias("series"),
        )
    )


def value_quantiles(spans: DataFrame, fractions=(0.5, 0.99)) -> DataFrame:
    """Per ticker (index names pooled): exact count of non-null converted daily values and,
    per fraction, a value whose rank lies within 1% of the target, ties respected.

    ``spans`` are the conversion's period spans. A span's daily value stands for each of its
    days, so the ranking runs on spans weighted by their day counts instead of the expanded
    day rows.
    """
    names = [f"p{round(f * 100):02d}" for f in fractions]
    per_span = spans.select(
        TICKER,
        (F.col(VALUE) / F.col("days_in_period")).alias(VALUE),
        (F.abs(F.datediff("span_end", "span_start")) + F.lit(1)).cast("long").alias("_days"),
    )
    return weighted_quantiles(per_span, TICKER, VALUE, "_days", fractions, names)


def period_value_outliers(spans: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Periods whose daily rate is more than ``threshold`` median absolute deviations from
    the series' median rate.

    Medians are exact (mean of the two middle values for an even count) and computed by
    ranking over slices of values, so a heavy series is never gathered into one task for them. The rates are stored, since
    each step reads them, and dealt over tasks by their number, so that a task's share does not grow with the feed.
    """
    rates = stored(
        spans.where(F.col(VALUE).isNotNull()).select(
            *SERIES_KEYS, "PERIODEND_DATE", (F.col(VALUE) / F.col("days_in_period")).alias("daily_rate")
        ),
        "daily-rates",
    )
    tasks = row_tasks(rates)
    medians = exact_medians(rates, list(SERIES_KEYS), "daily_rate", "median_rate", tasks).repartition(tasks, *SERIES_KEYS)
    centred = rates.repartition(tasks, *SERIES_KEYS).join(medians, list(SERIES_KEYS)).withColumn(
        "_dev", F.abs(F.col("daily_rate") - F.col("median_rate"))
    )
    mads = exact_medians(centred, list(SERIES_KEYS), "_dev", "mad", tasks)
    scored = centred.join(mads, list(SERIES_KEYS))
    return scored.where(
        (F.col("mad") > 0) & (F.col("_dev") > F.lit(threshold) * F.col("mad"))
    ).select(
        *SERIES_KEYS,
        "PERIODEND_DATE",
        "daily_rate",
        "median_rate",
        "mad",
        ((F.col("daily_rate") - F.col("median_rate")) / F.col("mad")).alias("score"),
    )
