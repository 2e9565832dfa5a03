"""Token counts of documents under a byte-level BPE vocabulary.

Pieces of text are held as one ragged numpy array of symbols. In each round, every piece has its
own lowest-ranked pair applied at all places at once; the symbols that survive are its tokens.
"""

from __future__ import annotations

import functools
import json
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from periodcast.llm.pieces import PartCache
from periodcast.llm.text import in_chunks

NO_PAIR = np.int32(2**31 - 1)


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class PairTable:
    """Ranks of the mergeable pairs and the symbols that they make, looked up in bulk.

    Symbols are numbered by themselves: 0 to 255 are the bytes and 256 + r is what the merge of
    rank r makes.
    """

    def __init__(self, merges: list[tuple[str, str]]):
        symbols: dict[str, int] = dict(byte_letters())
        keys = np.empty(len(merges), dtype=np.int64)
        for rank, (left, right) in enumerate(merges):
            keys[rank] = symbols[left] << 32 | symbols[right]
            symbols.setdefault(left + right, 256 + rank)
        self.made = np.array([symbols[a + b] for a, b in merges], dtype=np.int32)
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order.astype(np.int32)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        wanted = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.ranks[at], NO_PAIR)


def merged_counts(pieces: list[bytes], table: PairTable) -> np.ndarray:
    """The number of symbols that each piece keeps once no pair can be merged."""
    counts = np.fromiter(map(len, pieces), dtype=np.int64, count=len(pieces))
    symbols = np.frombuffer(b"".join(pieces), dtype=np.uint8).astype(np.int32)
    owner = np.repeat(np.arange(len(pieces)), counts)
    while len(symbols) > 1:
        rank = table.rank(symbols[:-1], symbols[1:])
        rank[owner[:-1] != owner[1:]] = NO_PAIR
        starts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
        lowest = np.minimum.reduceat(np.r_[rank, NO_PAIR], starts)
        sizes = np.diff(np.r_[starts, len(symbols)])
        best = np.repeat(lowest, sizes)
        hits = np.flatnonzero((rank == best[:-1]) & (rank != NO_PAIR))
        # in a run like "aaa" the pair overlaps itself; from the left, every other place merges
        run = np.r_[True, np.diff(hits) != 1] if len(hits) else np.empty(0, dtype=bool)
        first = np.maximum.accumulate(np.where(run, np.arange(len(hits)), 0)) if len(hits) else run
        hits = hits[(np.arange(len(hits)) - first) % 2 == 0]
        symbols[hits] = table.made[rank[hits]]
        keep = best != NO_PAIR  # a piece without a pair is done
        keep[hits + 1] = False
        counts -= np.bincount(owner[hits], minlength=len(counts))
        symbols, owner = symbols[keep], owner[keep]
    return counts


@functools.lru_cache(maxsize=2)
def _counter(vocabulary: str) -> tuple[PartCache, regex.Pattern | None]:
    spec = json.loads(vocabulary)
    merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in spec["model"]["merges"]]
    table = PairTable(merges)
    added = sorted((t["content"] for t in spec.get("added_tokens", [])), key=len, reverse=True)
    special = regex.compile("|".join(map(regex.escape, added))) if added else None
    return PartCache(lambda pieces: merged_counts([p.encode() for p in pieces], table).tolist(), sum), special


def count_tokens(documents: DataFrame, vocabulary_path: str, text: str = "text", limit: int = 512) -> DataFrame:
    """Add ``n_bytes``, ``n_tokens`` and ``over_limit`` to ``documents``.

    ``vocabulary_path`` names a byte-level BPE vocabulary in the JSON format of the tokenizers
    library, read on the driver (its size is that of the vocabulary). Counts are those of that
    library without added tokens: a special string inside a text is one token. A null text counts
    as empty. Columns of ``documents`` with one of the three names are replaced.
    """
    with open(vocabulary_path, encoding="utf-8") as file:
        vocabulary = file.read()

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cache, special = _counter(vocabulary)
        for batch in in_chunks(batches, text):
            texts = batch[text].fillna("").tolist()
            # texts with special strings are cut there, each string counting as one token
            cuts = [special.split(t) if special and special.search(t) else [t] for t in texts]
            each = iter(cache.encode_texts([part for parts in cuts for part in parts]))
            yield batch.assign(
                n_bytes=[len(t.encode()) for t in texts],
                n_tokens=[sum(next(each) for _ in parts) + len(parts) - 1 for parts in cuts],
            )

    kept = documents.drop("n_bytes", "n_tokens", "over_limit")
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    counted = kept.mapInPandas(count, f"{columns}, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
