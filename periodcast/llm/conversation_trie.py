"""Trie of conversations: which openings they share, and what sharing them would save.

Conversations are dealt to shards by their opening turns, so that a shard holds whole subtrees. Each
shard packs its turns, numbered densely, into a double array: the child of a node by turn ``t`` lies at
``BASE[node] + t`` and names its parent in ``CHECK``. Openings of too many conversations for one shard
are shared between shards; their figures are added up over all of them afterwards.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from periodcast.sources.scratch import checkpoint_root

#: Turns that one shard holds. Openings with more turns below them are shared between shards.
SHARD_TURNS = 200_000
#: Failed places for a node's children before the search leaves the filled part of the array.
TRIES = 200
FREE, ROOT = -2, -1
EMPTY_SHA256 = hashlib.sha256().hexdigest()
WORD = r"[^\\x20\\x09-\\x0D]+"


class DoubleArray:
    """A trie of turn sequences (numbers from 1, sorted and distinct) in the arrays BASE and CHECK."""

    def __init__(self, sequences: list[list[int]]):
        self.base, self.check = [0], [ROOT]
        self.first_free = self.roomy = 1
        waiting = deque([(0, 0, len(sequences), 0)])
        while waiting:
            node, start, end, depth = waiting.popleft()
            while start < end and len(sequences[start]) == depth:
                start += 1
            starts = [i for i in range(start, end) if i == start or sequences[i][depth] != sequences[i - 1][depth]]
            if not starts:
                continue
            turns = [sequences[i][depth] for i in starts]
            self.base[node] = base = self._place(turns)
            for turn, a, b in zip(turns, starts, [*starts[1:], end], strict=True):
                self.check[base + turn] = node
                waiting.append((base + turn, a, b, depth + 1))

    def _is_free(self, at: int) -> bool:
        return at >= len(self.check) or self.check[at] == FREE

    def _place(self, turns: list[int]) -> int:
        """A BASE that puts all of the turns in free places."""
        while not self._is_free(self.first_free):
            self.first_free += 1
        at = self.first_free if len(turns) == 1 else max(self.first_free, self.roomy)
        tries = 0
        while not all(self._is_free(at - turns[0] + turn) for turn in turns):
            at, tries = at + 1, tries + 1
            if tries == TRIES:
                self.roomy = at
        grown = at - turns[0] + turns[-1] + 1 - len(self.check)
        self.base += [0] * grown
        self.check += [FREE] * grown
        return at - turns[0]

    def walk(self, turns: list[int]) -> Iterator[int]:
        """The nodes on the way along the turns, from the root, as far as the trie has them."""
        node = 0
        yield node
        for turn in turns:
            child = self.base[node] + turn
            if not 0 < child < len(self.check) or self.check[child] != node:
                return
            yield (node := child)


def opening_ids(turns: list[bytes]) -> list[bytes]:
    """An id for each opening of a conversation, from the empty one to the whole."""
    ids = [b""]
    for turn in turns:
        ids.append(hashlib.blake2b(ids[-1] + turn, digest_size=16).digest())
    return ids


def _sequences(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Each conversation's turns in order as digests (``turns``), their ``words``, and its openings (``path``)."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary")))
    turn = F.struct("turn", digest.alias("digest"), F.expr(f"cast(regexp_count(coalesce(text, ''), '{WORD}') as long)").alias("words"))
    rows = turns.select("conv_id", turn.alias("turn")).unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    whole = rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))

    def with_path(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(path=[opening_ids(list(turns)) for turns in batch["turns"]])

    columns = whole.select("conv_id", F.col("turns.digest").alias("turns"), F.col("turns.words").alias("words"))
    return columns.mapInPandas(with_path, "conv_id long, turns array<binary>, words array<long>, path array<binary>")


def shard_nodes(shard: pd.DataFrame) -> pd.DataFrame:
    """All nodes of a shard's trie. The first ``shared`` nodes on a path may have parts in other shards.

    For those, only what lies wholly in this shard is counted below them, and ``saved`` counts each
    conversation's words, the first one's included.
    """
    numbers = {turn: i for i, turn in enumerate(sorted({turn for turns in shard["turns"] for turn in turns}), 1)}
    rows = sorted((([numbers[turn] for turn in row.turns], row) for row in shard.itertuples()), key=lambda pair: pair[0])
    trie = DoubleArray([turns for turns, _ in rows])
    nodes: dict[int, dict] = {}
    for turns, row in rows:
        for depth, at in enumerate(trie.walk(turns)):
            node = nodes.get(at)
            if node is None:
                node = nodes[at] = {
                    "node": row.path[depth], "parent": row.path[depth - 1] if depth else None, "depth": depth,
                    "above": list(row.path[: depth + 1]) if depth < row.shared else None, "words": int(row.words[depth - 1]) if depth else 0,
                    "conv_id": row.conv_id, "parent_conv_id": None, "n_convs": 0, "n_children": 0, "n_leaves": 0, "saved": 0,
                }
            node["n_convs"] += row.copies
            node["conv_id"] = min(node["conv_id"], row.conv_id)
    for at in sorted(nodes, key=lambda at: -nodes[at]["depth"]):
        node, parent = nodes[at], nodes.get(trie.check[at])
        whole = node["above"] is None
        node["n_leaves"] += whole and not node["n_children"]
        node["saved"] += (node["n_convs"] - whole) * node["words"]
        if parent:
            parent["n_children"] += whole
            parent["n_leaves"] += node["n_leaves"]
            parent["saved"] += node["saved"]
            node["parent_conv_id"] = parent["conv_id"] if parent["above"] is None else None
    return pd.DataFrame(list(nodes.values())).astype({"parent_conv_id": "Int64"})


NODES = (
    "node binary, parent binary, depth long, above array<binary>, words long, conv_id long, parent_conv_id long, "
    "n_convs long, n_children long, n_leaves long, saved long"
)


def _end_digests(ends: DataFrame) -> DataFrame:
    """For each ``node``, the SHA-256 of the ids of the conversations that end there, in order.

    Ids are joined in blocks of 4096 numbers first; the blocks then pass one after the other.
    """
    ids = F.transform(F.sort_array(F.collect_list("conv_id")), lambda i: i.cast("string"))
    blocks = ends.groupBy("node", F.shiftright("conv_id", 12).alias("block")).agg(F.array_join(ids, ",").alias("ids"))

    def digested(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, digest = None, None
        for batch in batches:
            done = []
            for node, ids in zip(batch["node"], batch["ids"], strict=True):
                if node != current:
                    if digest:
                        done.append((current, digest.hexdigest()))
                    current, digest = node, hashlib.sha256(ids.encode())
                else:
                    digest.update(b"," + ids.encode())
            yield pd.DataFrame(done, columns=["node", "ends_sha256"])
        if digest:
            yield pd.DataFrame({"node": [current], "ends_sha256": [digest.hexdigest()]})

    return blocks.repartition("node").sortWithinPartitions("node", "block").mapInPandas(digested, "node binary, ends_sha256 string")


def opening_nodes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """A row for each distinct opening of the conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    An opening is a conversation's first ``depth`` turns, from none to all. The row has the smallest
    ``conv_id`` that starts with it, that of the opening one turn shorter (``parent_conv_id``),
    ``n_convs`` that start with it, ``n_children`` openings one turn longer, ``n_leaves`` whole
    conversations below or at it that no other continues, ``saved_tokens``, the words that need not
    be read again if each opening below or at it is read once, and ``ends_sha256``, a digest of the
    ids that end there.

    Turns without a number come first; equal numbers go by content, and repeated rows count as turns.
    A null role or text is empty. Rows without ``conv_id`` are left out. ``conversations`` names
    conversations that may have no turns; they end at the root. Without any, there is no row.
    """
    checkpoint_root(turns.sparkSession)
    of_conversation = _sequences(turns, turns.select("conv_id").limit(0) if conversations is None else conversations).checkpoint()
    last = F.element_at("path", -1)
    sequences = of_conversation.groupBy(last.alias("end")).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("copies"),
        *[F.first(name).alias(name) for name in ("turns", "words", "path")],
    ).checkpoint()
    on_path = sequences.select("end", F.size("path").alias("turns"), F.posexplode("path").alias("depth", "node"))
    # an opening of several sequences has children; only the root may be shared without any
    below = on_path.groupBy("node").agg(F.sum("turns").alias("turns"), F.count("*").alias("sequences"))
    crowded = below.where((F.octet_length("node") == 0) | ((F.col("turns") > SHARD_TURNS) & (F.col("sequences") > 1)))
    shared = on_path.join(crowded.select("node"), "node").groupBy("end").agg((F.max("depth") + 1).alias("shared"))
    total = sequences.agg(F.sum(F.size("path"))).first()[0] or 0
    top = F.element_at("path", F.least(F.col("shared") + 1, F.size("path")))
    shard = F.pmod(F.xxhash64(top), F.lit(-(-total // (SHARD_TURNS // 2)) or 1))
    dealt = sequences.join(shared, "end").withColumn("shard", shard).drop("end")
    nodes = dealt.groupBy("shard").applyInPandas(shard_nodes, NODES).checkpoint()

    parts = nodes.where("above is not null").groupBy("node", "parent", "depth", "above", "words").agg(
        F.min("conv_id").alias("conv_id"), *[F.sum(name).alias(name) for name in ("n_convs", "n_children", "n_leaves", "saved")]
    )
    # what a shard can't know: shared children, and the first reading of each shared opening
    below = parts.select("depth", "words", F.posexplode("above").alias("at", "node")).groupBy("node").agg(
        F.sum("words").alias("first_words"), F.count_if(F.col("depth") == F.col("at") + 1).alias("shared_children")
    )
    merged = parts.join(below, "node").select(
        "node", "parent", "depth", "conv_id", F.lit(None).cast("long").alias("parent_conv_id"), "n_convs",
        (F.col("n_children") + F.col("shared_children")).alias("n_children"), F.greatest("n_leaves", F.lit(1)).alias("n_leaves"),
        (F.col("saved") - F.col("first_words")).alias("saved"),
    ).checkpoint()
    every = nodes.where("above is null").select(merged.columns).unionByName(merged)
    parents = merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("shared_parent"))
    ends = _end_digests(of_conversation.select("conv_id", last.alias("node")))
    return every.join(parents, "parent", "left").join(ends, "node", "left").select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "shared_parent").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves",
        F.col("saved").alias("saved_tokens"), F.coalesce("ends_sha256", F.lit(EMPTY_SHA256)).alias("ends_sha256"),
    )
