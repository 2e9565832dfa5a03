"""Repair of a raw period feed, so that it is as the conversion to days expects it.

Series and labels get one spelling, further forms of dates and amounts are read, each period keeps
one row, and missing values and levels follow from the rows beside them. Repairing a repaired feed
changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from periodcast.functions.parse import parse_amount, parse_period_end
from periodcast.operators.resample import row_tasks
from periodcast.spec import (
    COMMENT,
    CUMULATIVEVALUE,
    DURATION,
    FEED_COLUMNS,
    INDEXHEALTH,
    INDEXNAME,
    LISTED_LABELS,
    PERIODEND,
    RELEASEDDATE,
    SERIES_KEYS,
    TICKER,
    VALUE,
    YOYCHANGE,
)

#: A date written month/day/year.
MONTH_FIRST = r"^\s*(\d{1,2})/(\d{1,2})/(\d{4})\s*$"
#: An amount with commas between all its thousands.
WITH_THOUSANDS = r"^\s*[+-]?\d{1,3}(,\d{3})+(\.\d*)?([eE][+-]?\d+)?\s*$"
_PLAIN = ("_ticker", "_index")


def plain(text: str) -> Column:
    """A text without blanks around it and in lower case."""
    return F.lower(F.trim(F.col(text)))


def read_date(text: str) -> Column:
    return parse_period_end(F.regexp_replace(text, MONTH_FIRST, "$3-$1-$2"))


def read_amount(text: str) -> Column:
    return parse_amount(F.when(F.rlike(text, F.lit(WITH_THOUSANDS)), F.replace(text, F.lit(","), F.lit(""))).otherwise(F.col(text)))


def with_common_spelling(feed: DataFrame) -> DataFrame:
    """Write each series as most of its rows do, ties to the smallest pair.

    Rows need a key. They are dealt by series, over as many tasks as the feed needs, and keep the columns ``_PLAIN`` by
    which they were, so that later steps find a series in place. Spellings are counted before they are compared.
    """
    keyed = feed.dropna(subset=list(SERIES_KEYS)).withColumns(dict(zip(_PLAIN, map(plain, SERIES_KEYS))))
    counted = keyed.groupBy(*_PLAIN, *SERIES_KEYS).agg(F.count("*").alias("_rows"))
    tasks = row_tasks(feed)
    chosen = counted.repartition(tasks, *_PLAIN).groupBy(*_PLAIN).agg(F.min(F.struct(-F.col("_rows"), *SERIES_KEYS)).alias("_pair"))
    spelled = keyed.repartition(tasks, *_PLAIN).join(chosen, list(_PLAIN))
    return spelled.withColumns({name: F.col(f"_pair.{name}") for name in SERIES_KEYS}).drop("_pair")


def with_listed_labels(feed: DataFrame) -> DataFrame:
    """Write listed labels as they are listed."""
    listed = [F.when(plain(DURATION) == label.lower(), F.lit(label)) for label in LISTED_LABELS]
    return feed.withColumn(DURATION, F.coalesce(*listed, F.col(DURATION)))


def repaired_and_set_aside(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The repaired rows, typed and with PERIODEND_DATE, and the rows that lack a key, a label or a date.

    Of several rows for a period the latest released stays, then the larger value, then the larger
    level. A missing value is the step between the levels; a missing level adds the value to the level
    before it, itself repaired. What cannot be worked out stays null.
    """
    labelled = with_listed_labels(feed)
    without_key = labelled.where(F.col(TICKER).isNull() | F.col(INDEXNAME).isNull())
    dated = with_common_spelling(labelled).withColumn("PERIODEND_DATE", read_date(PERIODEND))
    complete = F.col("PERIODEND_DATE").isNotNull() & F.col(DURATION).isNotNull()
    typed = dated.where(complete).withColumns({name: read_amount(name) for name in (VALUE, CUMULATIVEVALUE)})
    label = [*_PLAIN, *SERIES_KEYS, DURATION]
    period = [*label, "PERIODEND_DATE"]
    best = F.max(F.struct(RELEASEDDATE, VALUE, CUMULATIVEVALUE, COMMENT, YOYCHANGE, INDEXHEALTH)).alias("_best")
    kept = typed.groupBy(*period).agg(best).select(*period, "_best.*")

    # one row for each date is left, so a series fits a task
    series = Window.partitionBy(*label)
    known = F.col(CUMULATIVEVALUE).isNotNull()
    runs = kept.withColumn("_run", F.count(F.when(known, 1)).over(series.orderBy("PERIODEND_DATE")))
    so_far = Window.partitionBy(*label, "_run").orderBy("PERIODEND_DATE").rowsBetween(Window.unboundedPreceding, 0)
    unbroken = F.count(F.when(~known & F.col(VALUE).isNull(), 1)).over(so_far) == 0
    level = F.sum(F.coalesce(CUMULATIVEVALUE, VALUE)).over(so_far)  # a run starts with its known level
    levelled = runs.withColumn("_level", F.when(known, F.col(CUMULATIVEVALUE)).when((F.col("_run") > 0) & unbroken, level))
    step = F.col("_level") - F.lag("_level").over(series.orderBy("PERIODEND_DATE"))
    repaired = levelled.withColumn(VALUE, F.coalesce(F.col(VALUE), step)).withColumn(CUMULATIVEVALUE, F.col("_level"))
    text = F.date_format("PERIODEND_DATE", "yyyy-MM-dd")
    set_aside = dated.where(~complete).select(*feed.columns).unionByName(without_key)
    return repaired.withColumn(PERIODEND, text).select(*FEED_COLUMNS, "PERIODEND_DATE"), set_aside


def repair_periods(feed: DataFrame) -> DataFrame:
    """One typed row per series, label and period end."""
    return repaired_and_set_aside(feed)[0].select(TICKER, INDEXNAME, DURATION, "PERIODEND_DATE", VALUE, CUMULATIVEVALUE)
