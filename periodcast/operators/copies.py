"""Collapsing exact copies before a shuffle and expanding them back afterwards.

A group of identical rows can hold a large share of a table. Windows that must see such
rows in order would send the whole group to one task, so operators collapse copies first
with a partial (map-side) aggregate that keeps a copy count, do their ordered work on the
distinct rows with the count as a weight, and expand the copies back at the end. Small
counts expand inline; a count above ``chunk`` is cut into chunks that are spread over
tasks, so even one huge group is produced by many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COPIES = "_copies"
COPY_INDEX = "_copy"
DEFAULT_CHUNK = 100_000


def collapse_copies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct rows over ``columns`` with the number of copies of each in ``_copies``."""
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias(COPIES))


def expand_copies(df: DataFrame, count_col: str = COPIES, chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Each row ``count_col`` times, with ``_copy`` numbering the copies from 1.

    Rows with a count up to ``chunk`` expand where they are; larger counts are cut into
    chunks, hash-spread over tasks, and each chunk expands its own share.
    """
    count = F.col(count_col)
    small = df.where(count <= chunk).withColumn(COPY_INDEX, F.explode(F.sequence(F.lit(1), count.cast("int"))))
    large = df.where(count > chunk).withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0), F.floor((count - 1) / chunk).cast("int")))
    )
    spread = large.repartition(F.col("_chunk"), *[F.col(c) for c in df.columns[:2]])
    size = F.least(F.lit(chunk), count - F.col("_chunk") * chunk).cast("int")
    expanded = (
        spread.withColumn("_within", F.explode(F.sequence(F.lit(1), size)))
        .withColumn(COPY_INDEX, F.col("_chunk") * chunk + F.col("_within"))
        .drop("_chunk", "_within")
    )
    return small.unionByName(expanded)


def expand_copies_inline(df: DataFrame, count_col: str = COPIES) -> DataFrame:
    """Each row ``count_col`` times, numbered by ``_copy`` from 1, expanded where it is.

    Used after an ordered window, where splitting the expansion would make Spark compute
    the window twice; the expansion only generates rows, so even a large count streams
    through its task without sorting or buffering.
    """
    return df.withColumn(COPY_INDEX, F.explode(F.sequence(F.lit(1), F.col(count_col).cast("int"))))
