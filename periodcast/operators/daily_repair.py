"""Repair of a day-level feed: one complete row per series and calendar day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from periodcast.spec import CUMULATIVEVALUE, RELEASEDDATE, SERIES_KEYS, VALUE


def repair_days(loaded: DataFrame) -> DataFrame:
    """One row per series and day from its first to its last complete day; ``filled`` marks new ones.

    ``loaded`` holds day rows with DAY_DATE. Rows without a key, day, value or level are left out. Of
    several rows for a day the latest released stays, then the larger value, then the larger level.
    Missing days share the amount by which the level moved over the gap evenly, which is negative
    where the level fell. The window runs over distinct days, so a series never outgrows a task.
    """
    needed = [*SERIES_KEYS, "DAY_DATE", VALUE, CUMULATIVEVALUE]
    best = F.max(F.struct(RELEASEDDATE, VALUE, CUMULATIVEVALUE)).alias("best")
    days = loaded.dropna(subset=needed).groupBy(*SERIES_KEYS, "DAY_DATE").agg(best)
    kept = days.select(*SERIES_KEYS, "DAY_DATE", f"best.{VALUE}", f"best.{CUMULATIVEVALUE}")
    following = F.lead(F.struct("DAY_DATE", VALUE, CUMULATIVEVALUE)).over(Window.partitionBy(*SERIES_KEYS).orderBy("DAY_DATE"))
    gaps = kept.withColumn("_next", following).withColumn(
        "_missing", F.coalesce(F.datediff("_next.DAY_DATE", "DAY_DATE") - 1, F.lit(0))
    )
    share = (F.col(f"_next.{CUMULATIVEVALUE}") - F.col(f"_next.{VALUE}") - F.col(CUMULATIVEVALUE)) / F.col("_missing")
    each_day = gaps.withColumn("_share", F.when(F.col("_missing") > 0, share)).withColumn(
        "_step", F.explode(F.sequence(F.lit(0), F.col("_missing")))
    )
    filled = F.col("_step") > 0
    return each_day.select(
        *SERIES_KEYS,
        F.date_add("DAY_DATE", F.col("_step")).alias("DAY_DATE"),
        F.when(filled, F.col("_share")).otherwise(F.col(VALUE)).alias(VALUE),
        F.when(filled, F.col(CUMULATIVEVALUE) + F.col("_step") * F.col("_share")).otherwise(F.col(CUMULATIVEVALUE)).alias(CUMULATIVEVALUE),
        filled.alias("filled"),
    )
