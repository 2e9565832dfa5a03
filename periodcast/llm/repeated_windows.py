"""Removal of passages that repeat an earlier document.

Every window of consecutive words has a Rabin-Karp hash. Spark deals the hashes into buckets, where
equal ones meet and the smallest document that holds each is found. The windows of later documents
are repeats. They go back to their documents, where overlapping ones merge into the longest
intervals, which are cut out.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from periodcast.llm.text import in_chunks, mixed, window_hashes, word_hashes, words_of

WINDOW_WORDS = 13
#: Text whose windows make up one bucket, so that a bucket fits a task at any size of the table.
BUCKET_BYTES = 16 << 20
#: Hashes travel as their low seven bytes; the bucket stands for the high bits.
HASH_BYTES = 7
HASH_MASK = np.uint64((1 << 8 * HASH_BYTES) - 1)
_WORD_AND_SPACE_BEFORE = re.compile(rb"[\x09-\x0d\x20]*[^\x09-\x0d\x20]+")


def _hashes(text: str | None, width: int) -> np.ndarray:
    return mixed(window_hashes(word_hashes(words_of(text)), width))


def _pack(hashes: np.ndarray) -> bytes:
    return hashes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :HASH_BYTES].tobytes()


def _unpack(packed: bytes) -> np.ndarray:
    wide = np.zeros((len(packed) // HASH_BYTES, 8), dtype=np.uint8)
    wide[:, :HASH_BYTES] = np.frombuffer(packed, dtype=np.uint8).reshape(-1, HASH_BYTES)
    return wide.view("<u8").ravel()


def _later_holders(hashes: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two masks: the first entry of each hash's smallest document, and the entries of later ones."""
    order = np.lexsort((docs, hashes))
    sorted_hashes, sorted_docs = hashes[order], docs[order]
    first = np.r_[True, sorted_hashes[1:] != sorted_hashes[:-1]][: len(order)]
    smallest = sorted_docs[first][np.cumsum(first) - 1]
    owners, later = np.empty(len(order), dtype=bool), np.empty(len(order), dtype=bool)
    owners[order], later[order] = first, sorted_docs > smallest
    return owners, later


PACKED = "docs binary, runs binary, hashes binary"


def _packed(by: str, numbers: np.ndarray, hashes: np.ndarray, docs: np.ndarray) -> pd.DataFrame:
    """A row for each number in ``numbers``, with its entries: documents, entries of each, hashes."""
    order = np.lexsort((docs, numbers))
    numbers, hashes, docs = numbers[order], hashes[order], docs[order]
    edges = np.flatnonzero(np.r_[True, numbers[1:] != numbers[:-1]]) if len(order) else order
    rows = []
    for start, end in zip(edges.tolist(), [*edges[1:].tolist(), len(order)], strict=False):
        part = docs[start:end]
        runs = np.flatnonzero(np.r_[True, part[1:] != part[:-1]])
        lengths = np.diff(np.r_[runs, len(part)]).astype(np.int32)
        rows.append((numbers[start], part[runs].tobytes(), lengths.tobytes(), _pack(hashes[start:end])))
    return pd.DataFrame(rows, columns=[by, "docs", "runs", "hashes"])


def _unpacked(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and documents of packed rows."""
    runs = np.frombuffer(b"".join(rows["runs"]), dtype=np.int32)
    docs = np.frombuffer(b"".join(rows["docs"]), dtype=np.int64)
    return _unpack(b"".join(rows["hashes"])), np.repeat(docs, runs)


def _spread(values: np.ndarray, buckets: int) -> np.ndarray:
    """The bucket of each hash, by its high bits."""
    return ((values >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int32)


def dealt_windows(rows: DataFrame, key: str, text: str, width: int, buckets: int) -> DataFrame:
    """Packed window hashes by bucket; ``settled`` ones are known to repeat a smaller key."""

    def dealt(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # each task starts at a bucket of its own, so that settled repeats fill all buckets alike
        start = int(mixed(np.array([TaskContext.get().partitionId() + 1], dtype=np.uint64))[0] % np.uint64(buckets))
        for turn, batch in enumerate(in_chunks(batches, text), start):
            each = [_hashes(t, width) for t in batch[text]]
            docs = np.repeat(batch[key].to_numpy(dtype=np.int64), [len(h) for h in each])
            hashes = np.concatenate(each)
            # equal windows in these texts are settled here; one entry of each travels on
            owners, later = _later_holders(hashes, docs)
            settled = np.full(int(later.sum()), turn % buckets, dtype=np.int32)
            yield _packed("bucket", settled, hashes[later], docs[later]).assign(settled=True)
            hashes, docs = hashes[owners], docs[owners]
            yield _packed("bucket", _spread(hashes, buckets), hashes, docs).assign(settled=False)

    return rows.mapInPandas(dealt, f"bucket int, {PACKED}, settled boolean")


def repeated_hashes(documents: DataFrame, key: str, text: str, width: int) -> DataFrame:
    """For each document with repeats, the hashes of its windows that a smaller key holds too."""
    size = documents.agg(F.sum(F.octet_length(text))).first()[0] or 0
    buckets = max(1, -(-size // BUCKET_BYTES))

    def judged(group: pd.DataFrame) -> pd.DataFrame:
        known_hashes, known_docs = _unpacked(group[group["settled"]])
        hashes, docs = _unpacked(group[~group["settled"]])
        _, later = _later_holders(hashes, docs)
        hashes, docs = np.r_[known_hashes, hashes[later]], np.r_[known_docs, docs[later]]
        return _packed("home", _spread(mixed(docs.view(np.uint64)), buckets), hashes, docs)

    def gathered(group: pd.DataFrame) -> pd.DataFrame:
        hashes, docs = _unpacked(group)
        order = np.argsort(docs, kind="stable")
        keys, starts = np.unique(docs[order], return_index=True)
        return pd.DataFrame({key: keys, "repeats": [_pack(part) for part in np.split(hashes[order], starts[1:])]})

    rows = documents.select(F.col(key).cast("long").alias(key), text).where(F.col(key).isNotNull() & F.col(text).isNotNull())
    met = dealt_windows(rows, key, text, width, buckets).groupBy("bucket")
    found = met.applyInPandas(judged, f"home int, {PACKED}").groupBy("home")
    return found.applyInPandas(gathered, f"`{key}` long, repeats binary")


def covered_words(repeated: np.ndarray, n_words: int, width: int) -> np.ndarray:
    """Mask of the words that lie in a repeated window, given a mask of windows."""
    steps = np.zeros(n_words + 1, dtype=np.int64)
    starts = np.flatnonzero(repeated)
    steps[starts] += 1
    np.subtract.at(steps, starts + width, 1)
    return np.cumsum(steps[:-1]) > 0


def remove_repeats(documents: DataFrame, key: str = "doc_id", text: str = "text", width: int = WINDOW_WORDS) -> DataFrame:
    """Cut from each text the words of every ``width``-word window that a smaller key also holds.

    Windows are judged on the texts as given. The white space before a kept word stays, a text
    without repeats is unchanged, and a null text or key leaves the row as it is. Adds ``n_words``
    (before the cut), ``n_removed`` and ``removed``, the intervals as word positions, end excluded;
    columns of those names are replaced.
    """
    made = ["n_words", "n_removed", "removed", "repeats"]
    documents = documents.drop(*made)
    repeats = repeated_hashes(documents, key, text, width).withColumnRenamed(key, "repeats_of")
    joined = documents.join(repeats, F.col(key).cast("long") == F.col("repeats_of"), "left").drop("repeats_of")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in in_chunks(batches, text):
            texts, counts, removals, spans = [], [], [], []
            for value, found in zip(batch[text], batch["repeats"], strict=True):
                words = words_of(value)
                counts.append(len(words))
                if found is None or not words:
                    texts.append(value), removals.append(0), spans.append([])
                    continue
                hashes = mixed(window_hashes(word_hashes(words), width)) & HASH_MASK
                gone = covered_words(np.isin(hashes, _unpack(found)), len(words), width)
                kept = np.flatnonzero(~gone).tolist()
                pieces = _WORD_AND_SPACE_BEFORE.findall(value.encode("utf-8", "replace"))
                texts.append(b"".join([pieces[i] for i in kept]).decode() if len(kept) < len(words) else value)
                removals.append(len(words) - len(kept))
                edges = np.flatnonzero(np.diff(np.r_[False, gone, False]))
                spans.append([{"start": a, "end": b} for a, b in edges.reshape(-1, 2).tolist()])
            yield batch.drop(columns="repeats").assign(**{text: texts}, n_words=counts, n_removed=removals, removed=spans)

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema)
    return joined.mapInPandas(cut, f"{fields}, n_words long, n_removed long, removed array<struct<start:long,end:long>>")
