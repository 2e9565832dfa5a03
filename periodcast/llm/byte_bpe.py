"""Byte-level BPE encoding and decoding by replaying the merges over many pieces at once.

An inverted index leads from each pair of neighbouring tokens to the places where it stands. The
merges are applied in rank order, each at all its places, and only the neighbours of a merged pair
are touched and indexed anew.
"""

from __future__ import annotations

import base64
import functools
import heapq
import itertools
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from periodcast.llm.pieces import PartCache
from periodcast.llm.text import in_chunks

#: Between pieces, where no pair may form, and in place of a token that a merge took.
GAP, TAKEN = -1, -2
#: Bytes of new pieces that are encoded at once; the index over them takes some 60 times as much.
STEP_BYTES = 500_000
#: Characters of the parts that a worker remembers.
KEPT_CHARS = 3_000_000


def read_ranks(file_text: str) -> dict[bytes, int]:
    """Token bytes and their ranks from the lines ``<base64> <rank>`` of a rank file."""
    pairs = (line.split() for line in file_text.splitlines() if line.strip())
    return {base64.b64decode(token): int(rank) for token, rank in pairs}


def byte_pairs(raw: np.ndarray, gaps: np.ndarray) -> Iterator[tuple[int, int, list[int]]]:
    """Each pair of neighbouring bytes with its places, leaving out pairs across ``gaps``."""
    pairs = raw[:-1].astype(np.int32) << 8 | raw[1:]
    pairs[gaps[:-1]] = pairs[gaps[1:] - 1] = GAP
    order = np.argsort(pairs, kind="stable")
    found, starts = np.unique(pairs[order], return_index=True)
    for pair, places in zip(found.tolist(), np.split(order, starts[1:]), strict=True):
        if pair != GAP:
            yield pair >> 8, pair & 255, places.tolist()


def encode_pieces(pieces: list[bytes], ranks: dict[bytes, int], tokens: dict[int, bytes]) -> list[bytes]:
    """Token ids of each piece, packed as little-endian unsigned 32-bit integers."""
    if not pieces:
        return []
    single = np.array([ranks[bytes([b])] for b in range(256)])
    gaps = np.cumsum([0, *(len(piece) + 1 for piece in pieces)])
    raw = np.frombuffer(b"\0".join([b"", *pieces, b""]), dtype=np.uint8)
    first = single[raw]
    first[gaps] = GAP
    ids = array("i", first.astype(np.int32).tobytes())
    following = array("i", np.arange(1, len(ids) + 1, dtype=np.int32).tobytes())
    previous = array("i", np.arange(-1, len(ids) - 1, dtype=np.int32).tobytes())
    made: dict[tuple[int, int], int | None] = {}  # the token that a pair merges into
    places: dict[tuple[int, int], list[int]] = {}
    queue: list[tuple[int, tuple[int, int]]] = []

    for left, right, found in byte_pairs(raw, gaps):
        pair = (ids[found[0]], ids[found[0] + 1])
        made[pair] = ranks.get(bytes([left, right]))
        if made[pair] is not None:
            places[pair] = found
            queue.append((made[pair], pair))
    heapq.heapify(queue)

    def register(pair: tuple[int, int], place: int) -> None:
        if pair in places:
            places[pair].append(place)
            return
        if pair not in made:
            made[pair] = ranks.get(tokens[pair[0]] + tokens[pair[1]])
        if made[pair] is not None:
            places[pair] = [place]
            heapq.heappush(queue, (made[pair], pair))

    while queue:
        token, pair = heapq.heappop(queue)
        left, right = pair
        for place in sorted(places.pop(pair)):
            after = following[place]
            if ids[place] != left or ids[after] != right:
                continue  # an earlier merge took one of the two
            ids[place], ids[after] = token, TAKEN
            following[place] = end = following[after]
            previous[end] = place
            before = previous[place]
            if ids[before] != GAP:
                register((ids[before], token), before)
            if ids[end] != GAP:
                register((token, ids[end]), place)
    left_over = np.frombuffer(ids, dtype=np.int32)
    left_over = left_over[left_over != TAKEN]
    cuts = np.flatnonzero(left_over == GAP)
    packed, starts = left_over.astype("<u4").tobytes(), (cuts[:-1] + 1) * 4
    return [packed[a:b] for a, b in zip(starts.tolist(), (cuts[1:] * 4).tolist(), strict=True)]


class ByteBpe:
    """A vocabulary given by token ranks, with lookups for both directions."""

    def __init__(self, rank_file: str):
        self.ranks = read_ranks(rank_file)
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.parts = PartCache(self._encode, b"".join, most_chars=KEPT_CHARS)

    def _encode(self, pieces: list[str]) -> list[bytes]:
        raw = [piece.encode() for piece in pieces]
        step = np.cumsum([len(piece) for piece in raw], dtype=np.int64) // STEP_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(step)) + 1).tolist(), len(raw)]
        packed: list[bytes] = []
        for start, end in itertools.pairwise(cuts):
            packed += encode_pieces(raw[start:end], self.ranks, self.tokens)
        return packed

    def encode(self, texts: list[str]) -> list[bytes]:
        """Packed token ids of each text."""
        return self.parts.encode_texts(texts)

    def decode(self, packed: bytes) -> bytes:
        """The bytes that the packed ids stand for."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(packed, dtype="<u4").tolist()))


@functools.lru_cache(maxsize=2)
def vocabulary(rank_file: str) -> ByteBpe:
    """The vocabulary of a rank file's text, built once for each Python worker."""
    return ByteBpe(rank_file)


def _with_column(frame: DataFrame, name: str, kind: str) -> str:
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in frame.schema if f.name != name]
    return ", ".join([*fields, f"`{name}` {kind}"])


def encode(
    documents: DataFrame, rank_path: str, text: str = "text", ids: str = "token_ids", keep_text: bool = True
) -> DataFrame:
    """Add the token ids of each whole text, packed as little-endian unsigned 32-bit integers.

    ``rank_path`` names a rank file, read on the driver (its size is that of the vocabulary).
    Special tokens are ordinary text, and a null text has no ids. ``ids`` replaces a column of
    that name, and the text goes unless ``keep_text`` is set.
    """
    with open(rank_path, encoding="ascii") as file:
        rank_file = file.read()
    gone = [ids] if keep_text else [ids, text]

    def encoded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe = vocabulary(rank_file)
        for batch in in_chunks(batches, text):
            packed = bpe.encode(batch[text].fillna("").tolist())
            yield batch.drop(columns=gone, errors="ignore").assign(**{ids: packed})

    return documents.mapInPandas(encoded, _with_column(documents.drop(*gone), ids, "binary"))


def decode(encoded: DataFrame, rank_path: str, ids: str = "token_ids", to: str = "decoded") -> DataFrame:
    """Add the bytes that packed token ids stand for; null ids give no bytes."""
    with open(rank_path, encoding="ascii") as file:
        rank_file = file.read()

    def decoded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe = vocabulary(rank_file)
        for batch in in_chunks(batches, ids):
            texts = [bpe.decode(packed or b"") for packed in batch[ids]]
            yield batch.drop(columns=to, errors="ignore").assign(**{to: texts})

    return encoded.mapInPandas(decoded, _with_column(encoded, to, "binary"))
