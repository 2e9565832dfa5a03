"""Quantiles per group: approximate ones that respect tied values, and exact ones.

:func:`grouped_quantiles` is approximate. ``percentile_approx`` keeps a mergeable sketch per task, so a heavy group is summarised in
parallel; the value it returns sits within n / accuracy ranks of the target. When that value
opens a long run of equal values (converted daily values repeat for every day of a period),
the number of values at or below it can overshoot the target by the run's length. A second,
exact pass counts, per group, the values below and at the candidate and finds the largest
value below it; when the candidate overshoots the window ``(q ± slack) * n``, the value just
below the run is used instead. That pass is a partial aggregate, so nothing is sorted.

:func:`values_at_ranks` is exact, and medians and weighted quantiles rest on it. It counts the values in
narrow slices of the number line, finds the slice that holds each wanted rank, and sorts the values of
those slices only. No task ever sorts a group.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def grouped_quantiles(
    rows: DataFrame,
    group: str,
    value: str,
    fractions: Sequence[float],
    names: Sequence[str],
    accuracy: int = 10000,
    slack: float = 0.01,
) -> DataFrame:
    """Per ``group``: ``n`` (exact count of non-null ``value``) and one column per fraction."""
    data = rows.where(F.col(value).isNotNull()).select(group, value)
    sketch = data.groupBy(group).agg(F.percentile_approx(value, list(fractions), accuracy).alias("_q"))
    candidates = sketch.select(group, *[F.col("_q")[i].alias(f"_c{i}") for i in range(len(fractions))])
    joined = data.join(candidates, group)
    counts = joined.groupBy(group).agg(
        F.count("*").alias("n"),
        *[
            agg
            for i in range(len(fractions))
            for agg in (
                F.sum(F.when(F.col(value) <= F.col(f"_c{i}"), 1).otherwise(0)).alias(f"_le{i}"),
                F.sum(F.when(F.col(value) < F.col(f"_c{i}"), 1).otherwise(0)).alias(f"_lt{i}"),
                F.max(F.when(F.col(value) < F.col(f"_c{i}"), F.col(value))).alias(f"_below{i}"),
            )
        ],
    )
    merged = candidates.join(counts, group)
    picks = []
    for i, (q, name) in enumerate(zip(fractions, names)):
        high = F.lit(q + slack) * F.col("n") + F.lit(1)
        low = F.lit(q - slack) * F.col("n")
        step_down = (F.col(f"_le{i}") > high) & F.col(f"_below{i}").isNotNull() & (F.col(f"_lt{i}") >= low)
        picks.append(F.when(step_down, F.col(f"_below{i}")).otherwise(F.col(f"_c{i}")).alias(name))
    return merged.select(group, F.col("n").cast("long").alias("n"), *picks)


#: Slices of the values between a number and its double; each is about 0.001 % wide.
SLICES_PER_DOUBLING = 2**16


def value_slice(value: Column) -> Column:
    """The number of the slice of the number line that holds ``value``, rising with it; never null."""
    number = value.cast("double")
    size = F.abs(number)
    # the smallest double is about 2 ** -1074, so sizes above zero give a number above zero
    magnitude = F.floor((F.log2(size) + 1100) * SLICES_PER_DOUBLING)
    numbered = (
        F.when(F.isnan(number) | (number == float("inf")), F.lit(2**62))
        .when(number == float("-inf"), F.lit(-(2**62)))
        .when(number == 0, F.lit(0))
        .otherwise(magnitude * F.signum(number).cast("long"))
    )
    return F.coalesce(numbered, F.lit(0))


def values_at_ranks(
    rows: DataFrame, group: str | Sequence[str], value: str, ranks: dict[str, Column], weight: str | None = None, tasks: int | None = None
) -> DataFrame:
    """Per group: ``n``, its count of values, and the value at each of the ``ranks``.

    ``ranks`` names a result column for each rank, which counts from 1 and may refer to ``n``. A row counts as
    often as its ``weight`` says, once by default. Rows with a null in the value or the group are left out.

    Equal values are combined on each task first. A group's slices are then added up in order; there are
    about 65,000 for each doubling at most, however many values it has. Only values within 0.001 % of a wanted one are
    sorted, so a heavy group is spread over many tasks even where its values lie close together. ``tasks`` is the number
    of tasks, which Spark chooses by default.
    """
    keys = [group] if isinstance(group, str) else list(group)
    copies = F.col(weight) if weight is not None else F.lit(1)
    # both uses of these counts keep the same columns and filters, so Spark works them out once
    stated = rows.where(reduce(and_, [F.col(name).isNotNull() for name in [*keys, value]]))
    distinct = stated.groupBy(*keys, value).agg(F.sum(copies).cast("long").alias("_w"))
    distinct = distinct.withColumn("_slice", value_slice(F.col(value)))
    if tasks is not None:
        distinct = distinct.repartition(tasks, *keys, "_slice")

    in_order = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = distinct.groupBy(*keys, "_slice").agg(F.sum("_w").alias("_w"))
    if tasks is not None:
        counted = counted.repartition(tasks, *keys)
    slices = counted.select(
        *keys,
        "_slice",
        (F.sum("_w").over(in_order) - F.col("_w")).alias("_below"),
        F.sum("_w").over(in_order).alias("_up_to"),
        F.sum("_w").over(Window.partitionBy(*keys)).alias("n"),
    )
    holds = [(F.col("_below") < rank) & (rank <= F.col("_up_to")) for rank in ranks.values()]
    wanted = slices.where(reduce(or_, holds)).drop("_up_to")

    within = Window.partitionBy(*keys, "_slice").orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = distinct.join(wanted, [*keys, "_slice"]).withColumn("_up_to", F.col("_below") + F.sum("_w").over(within))
    at_rank = [
        F.max(F.when((F.col("_up_to") - F.col("_w") < rank) & (rank <= F.col("_up_to")), F.col(value))).alias(name)
        for name, rank in ranks.items()
    ]
    return ranked.groupBy(*keys, "n").agg(*at_rank)


def exact_medians(
    rows: DataFrame, group: str | Sequence[str], value: str, name: str = "median", tasks: int | None = None
) -> DataFrame:
    """Per group, the exact median of the non-null values: the middle value, or the mean of
    the two middle values for an even count. For ``tasks`` see :func:`values_at_ranks`."""
    keys = [group] if isinstance(group, str) else list(group)
    middle = {"_low": F.floor((F.col("n") + 1) / 2), "_high": F.floor(F.col("n") / 2) + 1}
    return values_at_ranks(rows, keys, value, middle, tasks=tasks).select(*keys, ((F.col("_low") + F.col("_high")) / 2).alias(name))


def weighted_quantiles(
    rows: DataFrame, group: str, value: str, weight: str, fractions: Sequence[float], names: Sequence[str]
) -> DataFrame:
    """Per group: ``n`` (total weight) and, for each fraction q, the exact quantile: the smallest value
    with at least q * n values at or below it."""
    ranks = {name: F.greatest(F.ceil(F.lit(q) * F.col("n")), F.lit(1)) for q, name in zip(fractions, names)}
    return values_at_ranks(rows, group, value, ranks, weight)
