"""Similarity join of documents on their word shingles, and the groups that its links form.

Texts with equal shingle sets are taken together first. Keys made of several minimum hashes lead
every pair that is alike enough into one family. In a family, a signature tree over the sets finds
the links: each node holds the OR of its sets' shingle bitmaps and the range of their sizes, and a
walk over pairs of nodes leaves out those whose overlap cannot suffice.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from periodcast.llm.components import connected_components, smallest_reached
from periodcast.llm.text import BASE, in_chunks, mixed, shingle_set
from periodcast.sources.scratch import checkpoint_root

HASHES_PER_KEY = 6
#: Chance that a pair just alike enough shares no key, per pair.
MISS_CHANCE = 1e-13
#: Shingles that one task compares; families beyond that are split into blocks.
BLOCK_SHINGLES = 1_000_000
#: Keys that one bucket compares.
BUCKET_KEYS = 1_000_000
FANOUT = 8
#: Machine words of bitmaps compared at once, and node pairs whose children are.
STEP_WORDS, OPENED_PAIRS = 2_000_000, 5_000


def key_count(percent: int) -> int:
    """Keys for each set, so that a pair at the threshold misses all with ``MISS_CHANCE``."""
    return math.ceil(math.log(MISS_CHANCE) / math.log1p(-((percent / 100) ** HASHES_PER_KEY)))


def family_keys(shingles: np.ndarray, keys: int) -> np.ndarray:
    """Keys of a shingle set, each made of ``HASHES_PER_KEY`` minimum hashes."""
    factors = (mixed(np.arange(1, keys * HASHES_PER_KEY + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(factors), 2**32 - 1, dtype=np.uint32)
    for start in range(0, len(short), 512):
        np.minimum(least, (factors[:, None] * short[None, start : start + 512]).min(axis=1), out=least)
    joined = np.arange(keys, dtype=np.uint64)
    for part in least.reshape(keys, HASHES_PER_KEY).T.astype(np.uint64):
        joined = joined * BASE + part
    return mixed(joined).view(np.int64)


class SignatureTree:
    """Shingle sets under nodes with OR-combined bitmaps and size ranges, level 0 being the sets."""

    def __init__(self, sets: list[np.ndarray]):
        sizes = np.array([len(s) for s in sets], dtype=np.int64)
        _, ids, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        shared = counts > 1  # a shingle of one set alone is in no overlap
        bit = np.cumsum(shared) - 1
        owner = np.repeat(np.arange(len(sets)), sizes)[shared[ids]]
        at = bit[ids[shared[ids]]]
        bits = np.zeros((len(sets), int(shared.sum()) // 64 + 1), dtype=np.uint64)
        np.bitwise_or.at(bits, (owner, at // 64), np.uint64(1) << (at % 64).astype(np.uint64))
        self.levels = [(bits, sizes, sizes)]
        while len(bits) > FANOUT:
            starts = np.arange(0, len(bits), FANOUT)
            _, low, high = self.levels[-1]
            bits = np.bitwise_or.reduceat(bits, starts, axis=0)
            self.levels.append((bits, np.minimum.reduceat(low, starts), np.maximum.reduceat(high, starts)))

    def links(self, percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of set numbers whose overlap is at least ``percent`` of their union, some at a time."""
        top = len(self.levels) - 1
        yield from self._below(top, *np.triu_indices(len(self.levels[top][0])), percent)

    def _below(self, level: int, left: np.ndarray, right: np.ndarray, percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Linked sets under these pairs of nodes. Depth first, so that few pairs are held at once."""
        bits, low, high = self.levels[level]
        step = max(1, STEP_WORDS // bits.shape[1])
        for start in range(0, len(left), step):
            a, b = left[start : start + step], right[start : start + step]
            overlap = np.bitwise_count(bits[a] & bits[b]).sum(axis=1, dtype=np.int64)
            most = np.minimum(overlap, np.minimum(high[a], high[b]))
            # overlap / (a + b - overlap) >= p  is the same as  overlap * (1 + p) >= p * (a + b)
            fits = most * (100 + percent) >= percent * (low[a] + low[b])
            a, b = a[fits], b[fits]
            if level == 0:
                apart = a < b
                yield a[apart], b[apart]
                continue
            below = len(self.levels[level - 1][0])
            step_a, step_b = np.divmod(np.arange(FANOUT * FANOUT), FANOUT)
            for at in range(0, len(a), OPENED_PAIRS):
                inner_a = (a[at : at + OPENED_PAIRS, None] * FANOUT + step_a).ravel()
                inner_b = (b[at : at + OPENED_PAIRS, None] * FANOUT + step_b).ravel()
                there = (inner_a <= inner_b) & (inner_b < below)
                yield from self._below(level - 1, inner_a[there], inner_b[there], percent)


def linked_sets(sets: list[np.ndarray], copies: np.ndarray, apart: np.ndarray | None, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """The smallest set number that each set's links lead to, and how many documents it links with.

    ``copies`` says how many documents each set stands for. With ``apart``, only links between sets
    of different ``apart`` count. Links are added up as they are found and not kept.
    """
    numbers = reached = np.arange(len(sets))
    links = np.zeros(len(sets), dtype=np.int64)
    for left, right in SignatureTree(sets).links(percent) if len(sets) > 1 else ():
        if apart is not None:
            across = apart[left] != apart[right]
            left, right = left[across], right[across]
        np.add.at(links, left, copies[right])
        np.add.at(links, right, copies[left])
        moved = np.flatnonzero(reached != numbers)
        reached = smallest_reached(len(sets), np.r_[left, moved], np.r_[right, reached[moved]])
    return reached, links


def _sketches(documents: DataFrame, key: str, text: str, width: int, keys: int) -> DataFrame:
    def sketched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in in_chunks(batches, text):
            sets = [shingle_set(value, width) for value in batch[text]]
            yield pd.DataFrame({
                "id": batch["id"],
                "n_shingles": [len(s) for s in sets],
                "set_id": [xxhash.xxh3_128_digest(s.tobytes()) for s in sets],
                "keys": [family_keys(s, keys) if len(s) else None for s in sets],
            })

    rows = documents.select(F.col(key).cast("long").alias("id"), text)
    return rows.mapInPandas(sketched, "id long, n_shingles long, set_id binary, keys array<long>")


def sharing_keys(keys: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, pd.DataFrame]:
    """The distinct keys, the first id of each, and rows (``a``, ``b``) that connect all ids with a common key."""
    order = np.lexsort((ids, keys))
    keys, ids = keys[order], ids[order]
    first = np.r_[True, keys[1:] != keys[:-1]][: len(keys)]
    known, numbers = np.unique(ids, return_inverse=True)
    again = np.flatnonzero(~first)
    reached = smallest_reached(len(known), numbers[again], numbers[again - 1])
    moved = np.flatnonzero(reached != np.arange(len(known)))
    return keys[first], ids[first], pd.DataFrame({"a": known[moved], "b": known[reached[moved]]})


def _families(sets: DataFrame, buckets: int) -> DataFrame:
    """Rows (``node``, ``component``) for the sets that share a key with another one.

    Keys meet in buckets, to which they travel packed, many to a row. What shares a key within a
    batch is connected there, and one of them goes on for all, so no key fills a bucket.
    """

    def dealt(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids = np.repeat(batch["id"].to_numpy(dtype=np.int64), [len(keys) for keys in batch["keys"]])
            keys, ids, found = sharing_keys(np.concatenate([*batch["keys"], np.empty(0, np.int64)]).astype(np.int64), ids)
            bucket = (mixed(keys.view(np.uint64)) % np.uint64(buckets)).astype(np.int32)
            order = np.argsort(bucket, kind="stable")
            parts = np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1) if len(order) else []
            rows = [(int(bucket[part[0]]), keys[part].tobytes(), ids[part].tobytes(), False) for part in parts]
            if len(found):
                rows.append((int(found["a"].iloc[0] % buckets), found["a"].to_numpy().tobytes(), found["b"].to_numpy().tobytes(), True))
            yield pd.DataFrame(rows, columns=["bucket", "keys", "ids", "settled"])

    def met(group: pd.DataFrame) -> pd.DataFrame:
        settled, others = group[group["settled"]], group[~group["settled"]]
        keys, ids, known_a, known_b = (
            np.frombuffer(b"".join(packed), dtype=np.int64) for packed in (others["keys"], others["ids"], settled["keys"], settled["ids"])
        )
        return pd.concat([sharing_keys(keys, ids)[2], pd.DataFrame({"a": known_a, "b": known_b})])

    packed = sets.select("id", "keys").mapInPandas(dealt, "bucket int, keys binary, ids binary, settled boolean")
    return connected_components(packed.groupBy("bucket").applyInPandas(met, "a long, b long"))


def _blocks(members: DataFrame) -> DataFrame:
    """Deal each family's sets to tasks: ``task`` and whether the set is of the task's first block.

    Families share a task up to ``BLOCK_SHINGLES``. A larger one is cut into blocks, and there is a
    task for each pair of its blocks, so that every pair of sets meets once.
    """
    sizes = members.groupBy("component").agg(F.sum("n_shingles").alias("total"))
    total = sizes.agg(F.sum("total")).first()[0] or 0
    tasks = max(1, -(-total // (BLOCK_SHINGLES // 4)))
    parts = F.ceil(F.col("total") / (BLOCK_SHINGLES // 2)).cast("int")
    own = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    dealt = members.join(sizes.select("component", parts.alias("parts")), "component").withColumn("own", own)
    whole = dealt.where("parts = 1").select(
        "id", "component", F.concat(F.lit("-"), F.pmod(F.xxhash64("component"), F.lit(tasks)).cast("string")).alias("task"),
        F.lit(0).alias("own"), F.lit(0).alias("other"))
    split = dealt.where("parts > 1").withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    pair = F.concat_ws("-", "component", F.least("own", "other"), F.greatest("own", "other"))
    return whole.unionByName(split.select("id", "component", pair.alias("task"), "own", "other"))


def near_duplicate_groups(
    documents: DataFrame, key: str = "doc_id", text: str = "text", width: int = 5, percent: int = 80
) -> DataFrame:
    """Link documents whose shingle sets overlap by ``percent`` of their union or more.

    Shingles are ``width`` consecutive words with A-Z in lower case; a shorter text has one shingle.
    The result has a row for each document: ``key``, ``n_shingles``, ``component_id`` (the smallest
    key that links lead to, its own included) and ``n_links`` (documents that it links with). A text
    without words links with nothing. Rows with one key count as one document; a row without a key
    stays alone. A pair at the threshold is missed with a chance of 1e-13, a closer one with less.
    """
    spark = documents.sparkSession
    checkpoint_root(spark)
    sketches = _sketches(documents, key, text, width, key_count(percent)).checkpoint()
    named = sketches.where("id is not null and n_shingles > 0")
    sets = named.groupBy("set_id").agg(
        F.min("id").alias("id"), F.count("*").alias("copies"), F.first("n_shingles").alias("n_shingles"), F.first("keys").alias("keys")
    )
    families = _families(sets, -(-named.count() * key_count(percent) // BUCKET_KEYS) or 1)
    members = sets.select("id", "n_shingles", "copies").join(families.withColumnRenamed("node", "id"), "id").checkpoint()
    texts = documents.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    dealt = _blocks(members).join(members.select("id", "copies"), "id").join(texts, "id")

    def joined(group: pd.DataFrame) -> pd.DataFrame:
        results = []
        for _, family in group.groupby("component", sort=False):
            shingles = [shingle_set(value, width) for value in family["text"]]
            order = np.argsort([len(s) for s in shingles], kind="stable")
            order = order[[len(shingles[i]) > 0 for i in order]]
            ids, copies = family["id"].to_numpy()[order], family["copies"].to_numpy()[order]
            own, other = family["own"].to_numpy()[order], family["other"].to_numpy()[order]
            # in a task for two blocks, pairs within one belong to that block's own task
            reached, links = linked_sets([shingles[i] for i in order], copies, own if (own != other).any() else None, percent)
            results.append(pd.DataFrame({"id": ids, "reached": ids[reached], "links": links}))
        return pd.concat(results)

    links = dealt.groupBy("task").applyInPandas(joined, "id long, reached long, links long").where("links > 0").checkpoint()
    groups = connected_components(links.select(F.col("id").alias("a"), F.col("reached").alias("b")))
    counts = links.groupBy("id").agg(F.sum("links").alias("links"))
    by_set = (
        sets.select("set_id", "id", "copies")
        .join(groups.withColumnRenamed("node", "id"), "id", "left")
        .join(counts, "id", "left")
        .select("set_id", F.coalesce("component", "id").alias("component"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"))
    )
    alone = F.col("id").isNull() | (F.col("n_shingles") == 0)
    return sketches.select("id", "n_shingles", "set_id").join(by_set, "set_id", "left").select(
        F.col("id").alias(key),
        "n_shingles",
        F.when(alone, F.col("id")).otherwise(F.col("component")).alias("component_id"),
        F.when(alone, 0).otherwise(F.col("links")).alias("n_links"),
    )
