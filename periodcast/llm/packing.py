"""Packing of tokenized documents into training windows by best-fit decreasing.

Documents longer than a window are first cut into full windows. What is left of them, and the
shorter documents, go from long to short into the open window that they fill most tightly.
"""

from __future__ import annotations

import functools
import json
import os
import string
import struct
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, compress, pairwise

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from periodcast.llm.text import in_chunks, words_of

#: Tokens that a task holds back to pack together, which bounds its memory.
POOL_TOKENS = 6_000_000
#: Words whose token ids a Python worker remembers.
KNOWN_WORDS = 1_000_000
#: New words that reach the tokenizer in one line.
LINE_WORDS = 100
#: The bytes that make up the UTF-8 of letters to U+00FF, and signs that a vocabulary keeps apart from letters.
LETTERS = string.ascii_letters.encode() + "".join(map(chr, {*range(0xC0, 0x100)} - {0xD7, 0xF7})).encode()
SIGNS = b",.!?;:%*#$"


class OpenWindows:
    """Open windows by remaining room, in a segment tree over the amounts of room."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.by_room: dict[int, list[int]] = defaultdict(list)

    def _change(self, room: int, by: int) -> None:
        node = room + self.leaves
        while node:
            self.count[node] += by
            node >>= 1

    def put(self, window: int, room: int) -> None:
        self.by_room[room].append(window)
        self._change(room, 1)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """The window with the least room that holds ``size``, and its room; it leaves the tree."""
        node = size + self.leaves
        while not self.count[node]:
            while node & 1:  # a right child: all amounts of room beside it are smaller
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.count[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._change(room, -1)
        return self.by_room[room].pop(), room


def best_fit_decreasing(sizes: list[int], capacity: int) -> tuple[list[int], list[int], int]:
    """The window and the offset of each piece, and the number of windows."""
    windows, offsets, used = [0] * len(sizes), [0] * len(sizes), 0
    opened = OpenWindows(capacity)
    for piece in sorted(range(len(sizes)), key=sizes.__getitem__, reverse=True):
        found = opened.take_tightest(sizes[piece])
        window, room = found or (used, capacity)
        used += found is None
        windows[piece], offsets[piece] = window, capacity - room
        if room > sizes[piece]:
            opened.put(window, room - sizes[piece])
    return windows, offsets, used


class WordTokens:
    """Packed token ids of texts under a vocabulary that drops white space.

    Such a vocabulary encodes each white-space separated word by itself, so the ids of a word
    seen before are looked up and only new words reach the tokenizer. Signs after the letters of a
    word are tokens of their own, so new words that differ only in them or in case share the work.
    """

    def __init__(self, vocabulary: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
        self.tokenizer = Tokenizer.from_str(vocabulary)
        suffix = json.loads(vocabulary)["model"].get("end_of_word_suffix")
        tokens = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(tokens.values()) + 1, dtype=bool)
        self.ends_word[[i for token, i in tokens.items() if suffix and token.endswith(suffix)]] = True
        self.known: dict[bytes, bytes] = {}
        self.known_parts: dict[bytes, bytes] = {}

    def _encode_each(self, words: list[bytes]) -> list[bytes]:
        encoded = self.tokenizer.encode_batch_fast([w.decode() for w in words], add_special_tokens=False)
        return [struct.pack(f"<{len(e.ids)}I", *e.ids) for e in encoded]

    def _encode_letters(self, words: list[bytes]) -> list[bytes]:
        """Ids of words made of letters, many to a line; the tokens that end a word part them."""
        lines = [b" ".join(words[i : i + LINE_WORDS]).decode() for i in range(0, len(words), LINE_WORDS)]
        encoded = self.tokenizer.encode_batch_fast(lines, add_special_tokens=False)
        ids = np.fromiter(chain.from_iterable(e.ids for e in encoded), dtype="<u4")
        ends = 4 * (np.flatnonzero(self.ends_word[ids]) + 1)
        if len(ends) != len(words):  # the vocabulary does not mark the ends of words
            return self._encode_each(words)
        packed = ids.tobytes()
        return [packed[a:b] for a, b in pairwise([0, *ends.tolist()])]

    def _learn(self, words: list[bytes]) -> None:
        """Add the ids of new words to those known."""
        stems = [word.rstrip(SIGNS).lower() for word in words]
        plain = [stem != b"" and not stem.translate(None, LETTERS) for stem in stems]
        if len(self.known_parts) > KNOWN_WORDS:
            self.known_parts = {}
        letters = list(set(compress(stems, plain)).difference(self.known_parts))
        self.known_parts.update(zip(letters, self._encode_letters(letters), strict=True))
        signs = list({word[len(stem) :] for word, stem in compress(zip(words, stems, strict=True), plain)}.difference(self.known_parts))
        self.known_parts.update(zip(signs, self._encode_each(signs), strict=True))
        parts = self.known_parts
        for word, stem in compress(zip(words, stems, strict=True), plain):
            self.known[word] = parts[stem] + parts[word[len(stem) :]]
        others = [word for word, is_plain in zip(words, plain, strict=True) if not is_plain]
        self.known.update(zip(others, self._encode_each(others), strict=True))

    def encode(self, texts: list[str]) -> list[bytes]:
        split = [words_of(text) for text in texts]
        wanted = set().union(*split)
        missing = list(wanted.difference(self.known))
        if len(self.known) + len(missing) > KNOWN_WORDS:
            self.known = {word: self.known[word] for word in wanted.difference(missing)}
        self._learn(missing)
        return [b"".join(map(self.known.__getitem__, words)) for words in split]


@functools.lru_cache(maxsize=2)
def word_tokens(vocabulary: str) -> WordTokens:
    """The vocabulary, built once for each Python worker."""
    return WordTokens(vocabulary)


def pack_documents(
    documents: DataFrame, vocabulary_path: str, end_id: int, capacity: int = 2048, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens.

    ``vocabulary_path`` names a tokenizers file whose vocabulary drops white space; it is read on
    the driver. Each document's ids are followed by ``end_id``; a null text is that id alone. The
    result has a row for each piece: the document's key, ``start`` (its ids before the piece),
    ``length``, ``token_ids`` (packed little-endian unsigned 32-bit integers), ``doc_tokens``,
    ``sequence_id`` and ``offset`` within the sequence. Each task packs what it reads, so nothing
    is shuffled and a lost task is redone alone; sequence ids start with the task's number.
    """
    with open(vocabulary_path, encoding="utf-8") as file:
        vocabulary = file.read()
    end = np.array([end_id], dtype="<u4").tobytes()
    columns = [key, "start", "length", "token_ids", "doc_tokens", "sequence_id", "offset"]

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokens = word_tokens(vocabulary)
        next_id = TaskContext.get().partitionId() << 40
        pool: list[tuple] = []
        held = 0

        def close_pool() -> pd.DataFrame:
            nonlocal next_id, held
            windows, offsets, used = best_fit_decreasing([row[2] for row in pool], capacity)
            frame = pd.DataFrame(pool, columns=columns[:5])
            frame["sequence_id"] = next_id + np.array(windows, dtype=np.int64)
            frame["offset"] = np.array(offsets, dtype=np.int64)
            next_id, held = next_id + used, 0
            pool.clear()
            return frame

        for batch in in_chunks(batches, text):
            full: list[tuple] = []
            for doc, ids in zip(batch[key], tokens.encode(batch[text].tolist()), strict=True):
                ids += end
                total = len(ids) // 4
                rest = total - total % capacity
                for start in range(0, rest, capacity):
                    full.append((doc, start, capacity, ids[4 * start : 4 * (start + capacity)], total, next_id, 0))
                    next_id += 1
                if rest < total:
                    pool.append((doc, rest, total - rest, ids[4 * rest :], total))
                    held += total - rest
            if full:
                yield pd.DataFrame(full, columns=columns)
            if held >= POOL_TOKENS:
                yield close_pool()
        if pool:
            yield close_pool()

    kind = documents.schema[key].dataType.simpleString()
    return documents.select(key, text).mapInPandas(
        packed,
        f"`{key}` {kind}, start long, length long, token_ids binary, doc_tokens long, sequence_id long, offset long",
    )
