"""Sharding of documents by size, keeping equal texts together.

Groups of texts stand in a fixed order and are cut into contiguous shards. A binary search finds the
smallest capacity with which a greedy pass needs no more than the wanted number of shards. A group
that sets this capacity by itself has a shard of its own, and what is left is cut anew in the same
way, so all shards are in use and the others stay even.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate, pairwise

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from periodcast.sources.scratch import checkpoint_root

#: Texts are grouped by this many hash values, so that what reaches the driver is bounded.
GROUPS = 1 << 16
#: Rows of a shard are numbered in this many parts.
PARTS = 1024


def shard_ends(sizes: list[int], shards: int) -> list[int]:
    """Ends (excluded) of the contiguous shards whose largest size is as small as possible.

    There are as many shards as wanted, or one for each group with a size if those are fewer.
    """
    filled = [i for i, size in enumerate(sizes) if size]
    sums = [0, *accumulate(sizes[i] for i in filled)]

    def cut(ranges: list[tuple[int, int]], capacity: int, most: int) -> list[int]:
        ends: list[int] = []
        for end, stop in ranges:
            while end < stop and len(ends) <= most:
                end = min(stop, bisect_right(sums, sums[end] + capacity) - 1)
                ends.append(end)
        return ends

    ranges, alone = [(0, len(filled))] if filled else [], []
    ends: list[int] = []
    while ranges:
        left = shards - len(alone)
        largest, place = max((sums[i + 1] - sums[i], i) for start, stop in ranges for i in range(start, stop))
        low, high = largest, sums[-1]
        while low < high:
            capacity = (low + high) // 2
            if len(cut(ranges, capacity, left)) <= left:
                high = capacity
            else:
                low = capacity + 1
        if low > largest:
            ends = cut(ranges, low, left)
            break
        alone.append(place)
        parts = [part for start, stop in ranges for part in ([(start, place), (place + 1, stop)] if start <= place < stop else [(start, stop)])]
        ranges = [(start, stop) for start, stop in parts if start < stop]
    ends = sorted({*ends, *(place + 1 for place in alone), *(place for place in alone if place)})
    while len(ends) < min(shards, len(filled)):
        start, stop = max(((a, b) for a, b in pairwise([0, *ends]) if b - a > 1), key=lambda part: sums[part[1]] - sums[part[0]])
        middle = min(range(start + 1, stop), key=lambda i: max(sums[i] - sums[start], sums[stop] - sums[i]))
        ends = sorted([*ends, middle])
    return [*(filled[end - 1] + 1 for end in ends[:-1]), len(sizes)] if ends else []


def balanced_shards(documents: DataFrame, shards: int = 8, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Put every document into one of ``shards`` shards of near equal bytes.

    The result has the key, ``size`` (UTF-8 bytes of the text plus 1), ``text_crc32``, ``shard`` and
    ``slot``, the row's gapless number in its shard. Equal texts share a shard; a null text counts as
    an empty one. Rows with the same key are numbered in any order.
    """
    checkpoint_root(documents.sparkSession)
    whole = F.coalesce(F.col(text), F.lit(""))
    rows = documents.select(
        F.col(key),
        (F.octet_length(whole).cast("long") + 1).alias("size"),
        F.crc32(whole.cast("binary")).alias("text_crc32"),
        F.pmod(F.xxhash64(whole), F.lit(GROUPS)).cast("int").alias("group"),
        F.pmod(F.xxhash64(key), F.lit(PARTS)).cast("int").alias("part"),
    ).checkpoint()
    sizes = [0] * GROUPS
    for group, size in rows.groupBy("group").agg(F.sum("size")).collect():
        sizes[group] = size
    shard = sum((F.col("group") >= end).cast("int") for end in shard_ends(sizes, shards)[:-1]) + F.lit(0)
    placed = rows.withColumn("shard", shard.cast("int")).drop("group")
    before = W.partitionBy("shard").orderBy("part").rowsBetween(W.unboundedPreceding, -1)
    counts = placed.groupBy("shard", "part").agg(F.count("*").alias("rows"))
    offsets = counts.select("shard", "part", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("before"))
    number = F.row_number().over(W.partitionBy("shard", "part").orderBy(key)) - 1
    numbered = placed.withColumn("number", number).join(offsets, ["shard", "part"])
    return numbered.select(key, "size", "text_crc32", "shard", (F.col("before") + F.col("number")).alias("slot"))
