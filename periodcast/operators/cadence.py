"""Cadence selection: rank each label, choose one cadence per series, keep its rows.

A series is (TICKER, INDEXNAME). Labels are ranked by a fixed priority list (Week,
Month, Quarter, Year, Mid-month, Custom Quarter), not by period length; any other label,
``Day`` included, ranks 999. Text compares exactly, so 'week' and 'Month ' are
unlisted labels. One cadence then covers the series' whole history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from periodcast.spec import CADENCE_RANKS, DURATION, INDEXNAME, SERIES_KEYS, TICKER, UNLISTED_RANK


def cadence_rank_of(label="DURATION", ranks: dict[str, int] = CADENCE_RANKS) -> Column:
    """Priority rank of a cadence label column; ``UNLISTED_RANK`` for any other text or null."""
    col = F.col(label) if isinstance(label, str) else label
    rank = None
    for name, value in ranks.items():
        rank = F.when(col == F.lit(name), F.lit(value)) if rank is None else rank.when(col == F.lit(name), F.lit(value))
    return rank.otherwise(F.lit(UNLISTED_RANK)).cast("int")


def cadence_ranks(feed: DataFrame, ranks: dict[str, int] = CADENCE_RANKS) -> DataFrame:
    """One row per distinct (TICKER, INDEXNAME, DURATION), nulls counting as values, with its rank."""
    return (
        feed.select(TICKER, INDEXNAME, DURATION)
        .distinct()
        .withColumn("duration_rank", cadence_rank_of(DURATION, ranks))
    )


def preferred_cadence(feed: DataFrame, ranks: dict[str, int] = CADENCE_RANKS) -> DataFrame:
    """One row per series: the label with the lowest rank, ties to the smallest label.

    Labels compare in code-point order with null first, so a series carrying only ``Day``
    and null labels gets null. The distinct (series, label) pairs are found first by a
    hash aggregate with map-side combining, so a series holding a large share of the rows
    costs no more than any other; the top-1 pick then runs on that small set.
    """
    labels = cadence_ranks(feed, ranks)
    best_first = Window.partitionBy(*SERIES_KEYS).orderBy(
        F.col("duration_rank").asc(), F.col(DURATION).asc_nulls_first()
    )
    return (
        labels.withColumn("_pick", F.row_number().over(best_first))
        .where(F.col("_pick") == 1)
        .select(TICKER, INDEXNAME, DURATION, "duration_rank")
    )


def filter_to_preferred(feed: DataFrame, preferred: DataFrame | None = None) -> DataFrame:
    """Feed rows, unchanged and with repeats, at their series' preferred cadence.

    Null keys and null labels never match, so such rows and series drop out. Rows at other
    cadences are dropped even where the preferred cadence lacks those dates. The series
    table has one row per series; Spark broadcasts it when its measured size allows.
    """
    chosen = (preferred if preferred is not None else preferred_cadence(feed)).select(
        TICKER, INDEXNAME, DURATION
    )
    return feed.join(chosen, [TICKER, INDEXNAME, DURATION], "left_semi").select(*feed.columns)
