"""Word and hash helpers shared by the text operators.

A word is a run of bytes other than ASCII white space (space, tab, line feed, vertical tab,
form feed, carriage return), which is what ``bytes.split()`` returns.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash

#: Odd multiplier of the polynomial hashes, taken modulo 2**64.
BASE = np.uint64(0x9E3779B97F4A7C15)
#: Texts are worked on in groups of about this many characters, which bounds a task's memory.
CHUNK_CHARS = 4_000_000


def words_of(text: str | None, lower: bool = False) -> list[bytes]:
    """The words of a text as UTF-8; ``lower`` maps A-Z to a-z. A null text has none."""
    if text is None:
        return []
    raw = text.encode("utf-8", "replace")
    return (raw.lower() if lower else raw).split()


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash for each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Rabin-Karp hash of every window of ``width`` consecutive words, modulo 2**64."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.empty(0, dtype=np.uint64)
    rolled = np.zeros(n, dtype=np.uint64)
    for i in range(width):
        rolled = rolled * BASE + hashes[i : i + n]
    return rolled


def mixed(hashes: np.ndarray) -> np.ndarray:
    """The hashes with their bits stirred, so that their order and low bits look random."""
    h = hashes ^ (hashes >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct hashes of a text's lower-cased shingles of ``width`` words.

    A text with fewer words has one shingle, its whole word sequence; one without words none.
    """
    words = words_of(text, lower=True)
    if not words:
        return np.empty(0, dtype=np.uint64)
    hashes = word_hashes(words)
    return np.unique(mixed(window_hashes(hashes, min(width, len(words)))))


def in_chunks(batches: Iterator[pd.DataFrame], column: str = "text") -> Iterator[pd.DataFrame]:
    """Cut the batches so that the texts of each piece stay near ``CHUNK_CHARS`` characters."""
    for batch in batches:
        if batch.empty:
            continue
        size = batch[column].str.len().fillna(0).to_numpy(dtype=np.int64).cumsum()
        group = size // CHUNK_CHARS
        cuts = np.flatnonzero(np.diff(group)) + 1
        for start, end in zip([0, *cuts], [*cuts, len(batch)], strict=True):
            yield batch.iloc[start:end]
