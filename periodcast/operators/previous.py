"""Previous row within a keyed, ordered group, split into time buckets.

A plain ``lag`` over ``Window.partitionBy(keys)`` sends each key's whole history to one
task, so one heavy series would bound the job. Here the window is partitioned by the keys
plus a time bucket, which spreads a long or heavily repeated series over many tasks. The
first row of each bucket takes its predecessor from the last row of the nearest earlier
bucket of the same keys, read from a per-bucket aggregate that holds one row per key and
bucket. The result is the same as the unsplit window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET = "_bucket"


def with_previous_row(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    carry: Sequence[str],
    bucket: Column,
) -> DataFrame:
    """Add ``prev_<c>`` for each ``c`` in ``carry``: its value on the preceding row.

    Rows are ordered within ``keys`` by the ``order`` columns, ascending with nulls first;
    ``bucket`` must be non-decreasing in that order (for example the year of the leading
    date column), and ``carry`` must be a subset of ``order`` so that rows tied in the order
    carry the same values. Keys must be non-null. The first row of a group gets nulls.
    """
    missing = [c for c in carry if c not in order]
    if missing:
        raise ValueError(f"carried columns must be ordering columns: {missing}")
    keys = list(keys)
    bucketed = df.withColumn(BUCKET, bucket).repartition(*keys, BUCKET)
    in_bucket = Window.partitionBy(*keys, BUCKET).orderBy(*[F.col(c).asc_nulls_first() for c in order])
    lagged = bucketed.withColumns(
        {f"prev_{c}": F.lag(c).over(in_bucket) for c in carry}
        | {"_bucket_row": F.row_number().over(in_bucket)}
    )
    last_in_bucket = bucketed.groupBy(*keys, BUCKET).agg(
        F.max(F.struct(*[F.col(c) for c in order])).alias("_last")
    )
    earlier = Window.partitionBy(*keys).orderBy(BUCKET)
    carried = last_in_bucket.select(
        *keys, BUCKET, F.lag("_last").over(earlier).alias("_carry")
    )
    joined = lagged.join(carried, [*keys, BUCKET], "left")
    return joined.withColumns(
        {
            f"prev_{c}": F.when(F.col("_bucket_row") == 1, F.col(f"_carry.{c}")).otherwise(
                F.col(f"prev_{c}")
            )
            for c in carry
        }
    ).drop(BUCKET, "_bucket_row", "_carry")
