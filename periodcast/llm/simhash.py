"""Near duplicates by fingerprints that differ in a few bits.

A SimHash fingerprint has a bit set where most of a text's shingle hashes have it. Two fingerprints
at most ``2 * radius`` bits apart share a variant, a number that is at most ``radius`` bits from both.
So each fingerprint stands for all its variants, and those that share one are linked. Variants are
shuffled by their leading bits: a fingerprint travels once to each value of them that its variants
have, and its variants with that value are written out there.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from periodcast.llm.components import connected_components, smallest_reached
from periodcast.llm.text import in_chunks, words_of
from periodcast.sources.scratch import checkpoint_root

BITS = 64
SEED = 42
#: Fingerprints that share leading bits in one group, on average.
GROUP_ROWS = 20_000
#: Variants written out at once.
STEP_VARIANTS = 4_000_000
#: Shingle hashes whose bits are added up at once.
STEP_HASHES = 500_000


def fingerprint(text: str | None, width: int) -> int:
    """The bits that over half of the shingle hashes have; 0 for a text without words.

    Shingles are ``width`` consecutive words with A-Z in lower case, repeats included; a text with
    fewer words is one shingle.
    """
    words = words_of(text, lower=True)
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(itertools.accumulate(len(word) + 1 for word in words))
    starts = [0, *ends[:-1]]
    spans = zip(starts, ends[min(width, len(words)) - 1 :], strict=False)
    shingles = [joined[start : end - 1] for start, end in spans]
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), dtype="<u8", count=len(shingles))
    ones = np.zeros(BITS, dtype=np.int64)
    for start in range(0, len(hashes), STEP_HASHES):
        part = hashes[start : start + STEP_HASHES]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def flips(bits: int, count: int) -> list[int]:
    """All numbers of ``bits`` bits with exactly ``count`` ones."""
    return [sum(1 << place for place in places) for places in itertools.combinations(range(bits), count)]


def leading_bits(fingerprints: int, radius: int) -> int:
    """Leading bits to shuffle by, so that a group has about ``GROUP_ROWS`` fingerprints."""
    bits = radius + 1
    while bits < BITS // 2 and fingerprints * sum(math.comb(bits, r) for r in range(radius + 1)) > GROUP_ROWS << bits:
        bits += 1
    return bits


def shared_variants(prints: np.ndarray, prefix: int, bits: int, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of fingerprints that share a variant whose first ``bits`` bits are ``prefix``.

    All owners of a variant are chained: each is paired with the next one. If there are too many
    variants for one step, the two longer prefixes are taken one after the other.
    """
    low = BITS - bits
    apart = np.bitwise_count((prints >> np.uint64(low)) ^ np.uint64(prefix))
    near = np.flatnonzero(apart <= radius)
    if len(near) < 2:
        return
    spare = radius - apart[near].astype(np.int64)
    count = sum(int((spare >= r).sum()) * math.comb(low, r) for r in range(radius + 1))
    if low and (count > STEP_VARIANTS or len(near) > 1 << bits):
        yield from shared_variants(prints, prefix << 1, bits + 1, radius)
        yield from shared_variants(prints, prefix << 1 | 1, bits + 1, radius)
        return
    # the owner's number takes the place of the leading bits, which all variants here have in common
    owner_bits = np.uint64(min(bits, BITS - 1))
    rest = (prints[near] & np.uint64((1 << low) - 1)) << owner_bits
    owners = np.arange(len(near), dtype=np.uint64)
    made = []
    for r in range(radius + 1):
        able = spare >= r
        masks = np.array(flips(low, r), dtype=np.uint64) << owner_bits
        made.append(((rest[able, None] ^ masks) | owners[able, None]).ravel())
    variants = np.sort(np.concatenate(made))
    same = np.flatnonzero(variants[1:] >> owner_bits == variants[:-1] >> owner_bits)
    owner = (variants & ((np.uint64(1) << owner_bits) - np.uint64(1))).astype(np.int64)
    pairs = np.unique(owner[same] * len(near) + owner[same + 1])
    left, right = near[pairs // len(near)], near[pairs % len(near)]
    linked = np.bitwise_count(prints[left] ^ prints[right]) <= 2 * radius
    yield left[linked], right[linked]


def _links(prints: DataFrame, bits: int, radius: int) -> DataFrame:
    """Rows (``a``, ``b``) of linked fingerprints that connect all that are linked; ``prints`` are distinct."""
    masks = F.array(*[F.lit(mask).cast("long") for r in range(radius + 1) for mask in flips(bits, r)])
    own = F.shiftrightunsigned("fingerprint", BITS - bits)
    dealt = prints.select("fingerprint", F.explode(F.transform(masks, lambda mask: own.bitwiseXOR(mask))).alias("prefix"))

    def linked(group: pd.DataFrame) -> pd.DataFrame:
        values = group["fingerprint"].to_numpy(dtype=np.int64)
        label = numbers = np.arange(len(values))
        for left, right in shared_variants(values.view(np.uint64), int(group["prefix"].iloc[0]), bits, radius):
            moved = np.flatnonzero(label != numbers)
            label = smallest_reached(len(values), np.r_[left, moved], np.r_[right, label[moved]])
        moved = np.flatnonzero(label != numbers)
        return pd.DataFrame({"a": values[moved], "b": values[label[moved]]})

    return dealt.groupBy("prefix").applyInPandas(linked, "a long, b long")


def fingerprint_groups(
    documents: DataFrame, key: str = "doc_id", text: str = "text", width: int = 5, radius: int = 2
) -> DataFrame:
    """Fingerprint each whole text and group documents whose fingerprints are ``2 * radius`` bits apart or less.

    The result has a row for each document: ``key``, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the smallest key that links lead to, its own included. Texts that are null or
    have no words all have the fingerprint zero and link like any other. A row without a key has a
    fingerprint but no group. Rows with one key belong to one group only if their texts do.
    """
    checkpoint_root(documents.sparkSession)

    def printed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in in_chunks(batches, "text"):
            values = np.array([fingerprint(value, width) for value in batch["text"]], dtype=np.uint64)
            yield pd.DataFrame({"id": batch["id"], "fingerprint": values.view(np.int64)})

    rows = documents.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    prints = rows.mapInPandas(printed, "id long, fingerprint long").checkpoint()
    distinct = prints.where("id is not null").groupBy("fingerprint").agg(F.min("id").alias("id")).checkpoint()
    links = _links(distinct.select("fingerprint"), leading_bits(distinct.count(), radius), radius)
    roots = connected_components(links).withColumnRenamed("node", "fingerprint")
    grouped = distinct.join(roots, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = grouped.groupBy("component").agg(F.min("id").alias("component_id"))
    of_print = grouped.join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(of_print, "fingerprint", "left").select(
        F.col("id").alias(key),
        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        F.when(F.col("id").isNotNull(), F.col("component_id")).alias("component_id"),
    )
