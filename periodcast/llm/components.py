"""Connected components of a graph that Spark holds as a table of edges."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from periodcast.sources.scratch import checkpoint_root


def smallest_reached(count: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of ``count`` numbers, the smallest that links lead to."""
    label = np.arange(count)
    while True:
        before = label.copy()
        np.minimum.at(label, left, before[right])
        np.minimum.at(label, right, label[left])
        label = label[label]
        if np.array_equal(label, before):
            return label


def connected_components(edges: DataFrame) -> DataFrame:
    """Rows (``node``, ``component``): each node of ``edges`` (``a``, ``b``) and the smallest it reaches.

    Alternates two steps until nothing changes: every node links its larger neighbours, then its
    smaller ones, to the smallest of all. The number of passes grows with the logarithm of the
    longest path. No neighbour list is ever gathered, so a node may have any number of links.
    """
    checkpoint_root(edges.sparkSession)
    higher, lower = F.greatest("a", "b"), F.least("a", "b")
    links = edges.where("a <> b").select(higher.alias("a"), lower.alias("b")).distinct().checkpoint()
    seen = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = large.distinct()
        below = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(below, "a").select("a", "b", "least")
        links = (
            small.select("a", F.col("least").alias("b"))
            .unionByName(small.where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b")))
            .distinct()
            .checkpoint()
        )
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
