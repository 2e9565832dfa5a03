"""Mining of phrases whose words stand together more often than chance would have it.

Words are counted first, then word pairs, then longer phrases. A phrase is at most as frequent as the
phrases in it, so each count leaves out what the one before has ruled out. Each task counts the word
windows of its texts in a HAT-trie: hash containers hang under a shallow trie of word ids and burst
into deeper ones where they grow. When memory runs short, whole subtrees leave as sorted runs. A run
holds windows that agree in a hash of their first two or three words, so all counts of a phrase meet
in one partition, where the runs are merged.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from periodcast.llm.text import BASE, in_chunks, mixed
from periodcast.sources.scratch import checkpoint_root

LONGEST = 5
#: Text whose windows make up one partition; word pairs take less room than longer windows.
BUCKET_BYTES, PAIR_BUCKET_BYTES = 12 << 20, 24 << 20
#: Windows in a container before it bursts, and in the whole trie before subtrees leave it.
BURST, ENTRIES = 20_000, 600_000
#: Words numbered in a task before the trie is emptied and numbering starts anew.
VOCABULARY = 500_000
#: Bits for each frequent phrase in the table that tasks look phrases up in, and in all at most.
BITS_EACH, MOST_BITS = 16, 1 << 27
#: Signs that end a piece of text; no phrase reaches across one.
PIECE_ENDS = ".,;:!?\n\v\f\r"
_PIECE_ENDS = bytes.maketrans(PIECE_ENDS.encode(), b"\n" * len(PIECE_ENDS))
#: Words whose windows are made at once.
STEP_WORDS = 500_000
_ID_BYTES = 4
UNKNOWN_LANG = "und"


class PhraseFilter:
    """Tells phrases that may be frequent from those that are not, by one bit of a hash.

    Its size is bounded. Where hashes meet, a rare phrase passes and is only counted in vain.
    """

    def __init__(self, hashes: DataFrame, count: int):
        size = 1 << min(MOST_BITS, max(1 << 15, count * BITS_EACH)).bit_length() - 1
        slot = F.col("hash").bitwiseAND(F.lit(size - 1)) + 1
        bits = hashes.groupBy(F.bitmap_bucket_number(slot).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
        table = np.zeros((size >> 15, 1 << 12), dtype=np.uint8)
        for part, found in bits.collect():
            table[part - 1] = np.frombuffer(found, dtype=np.uint8)
        self.bits, self.last = table.ravel(), np.uint64(size - 1)

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        slots = hashes & self.last
        return (self.bits[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


class Numbering(dict):
    """Gives each new word that may be frequent the next number, from 1; others are 0."""

    def __init__(self, frequent: PhraseFilter | None = None):
        self.hashes = [0]
        if frequent:
            self.bits, self.last = frequent.bits.tobytes(), int(frequent.last)
        else:
            self.bits, self.last = b"\1", 0

    def __missing__(self, word: bytes) -> int:
        found = xxhash.xxh64_intdigest(word, 42)
        slot = found & self.last
        if not self.bits[slot >> 3] >> (slot & 7) & 1:
            return 0
        return self._number(word, found)

    def _number(self, word: bytes, found: int) -> int:
        self.hashes.append(found)
        self[word] = number = len(self.hashes) - 1
        return number

    def of_language(self, name: str) -> int:
        """A language's number. It starts with a blank, as no word of a text does."""
        word = b" " + name.encode("unicode_escape")
        return self[word] if word in self else self._number(word, xxhash.xxh64_intdigest(word, 42))


def pair_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash of two neighbouring words from theirs."""
    return left ^ (right >> np.uint64(1))


class HatTrie:
    """Counts of windows, which are packed word ids, in containers under a trie of their first words."""

    def __init__(self, columns: int):
        self.columns = columns
        self.containers: dict[bytes, dict[bytes, int] | None] = {}  # None: burst into deeper ones

    def __len__(self) -> int:
        return sum(len(counts) for counts in self.containers.values() if counts)

    def add(self, windows: list[bytes]) -> None:
        containers, root = self.containers, 2 * _ID_BYTES
        for window in windows:
            depth = root
            counts = containers.setdefault(window[:depth], {})
            while counts is None:
                depth += _ID_BYTES
                counts = containers.setdefault(window[:depth], {})
            counts[window] = counts.get(window, 0) + 1

    def burst(self) -> None:
        """Deal the windows of each full container to containers that are one word deeper."""
        full = [prefix for prefix, counts in self.containers.items() if counts and len(counts) > BURST]
        while full:
            prefix = full.pop()
            counts, depth = self.containers[prefix], len(prefix) + _ID_BYTES
            if depth >= self.columns * _ID_BYTES:
                continue
            self.containers[prefix] = None
            for window, count in counts.items():
                self.containers.setdefault(window[:depth], {})[window] = count
            full += [p for p in {window[:depth] for window in counts} if len(self.containers[p]) > BURST]

    def take(self, left_over: int) -> tuple[np.ndarray, np.ndarray]:
        """Remove the largest subtrees until at most ``left_over`` windows stay; their ids and counts."""
        filled = sorted((p for p, counts in self.containers.items() if counts), key=lambda p: -len(self.containers[p]))
        stay, taken = len(self), []
        for prefix in filled:
            if stay <= left_over:
                break
            taken.append(self.containers.pop(prefix))
            stay -= len(taken[-1])
        rows = np.frombuffer(b"".join([window for counts in taken for window in counts]), dtype=np.int32)
        return rows.reshape(-1, self.columns), np.array([n for counts in taken for n in counts.values()], dtype=np.int64)


def windows_of(
    texts: Iterable[tuple[str, int]], numbers: Numbering, least: int, most: int, pairs: PhraseFilter | None = None
) -> Iterator[list[bytes]]:
    """For each word of the ``texts`` (with the number of their language), up to ``most`` words from it on.

    A window is the language and the words as packed ids, with zeros after the end. It ends with its
    piece of the text, before a rare word, and within a rare pair, if frequent ``pairs`` are given.
    Windows with fewer than ``least`` words are left out.
    """
    ids: list[int] = []
    langs: list[tuple[int, int]] = []
    gap, before = [0] * most, 0
    for text, lang in texts:
        for piece in text.encode("utf-8", "replace").lower().translate(_PIECE_ENDS).split(b"\n"):
            words = piece.split()
            if len(words) >= least:
                ids += map(numbers.__getitem__, words)
                ids += gap
                if len(ids) > STEP_WORDS:
                    yield _packed_windows(ids, [*langs, (lang, len(ids) - before)], numbers, least, most, pairs)
                    ids, langs, before = [], [], 0
        langs.append((lang, len(ids) - before))
        before = len(ids)
    if ids:
        yield _packed_windows(ids, langs, numbers, least, most, pairs)


def _packed_windows(
    ids: list[int], langs: list[tuple[int, int]], numbers: Numbering, least: int, most: int, pairs: PhraseFilter | None
) -> list[bytes]:
    row = np.array(ids, dtype=np.int32)
    linked = (row[:-1] > 0) & (row[1:] > 0)
    if pairs:
        at = np.flatnonzero(linked)
        hashes = np.array(numbers.hashes, dtype=np.uint64)
        linked[at] = pairs.may_hold(pair_hashes(hashes[row[at]], hashes[row[at + 1]]))
    starts = row[: len(row) - most] > 0  # each piece has ``most`` zeros behind it
    for word in range(least - 1):
        starts &= linked[word : len(starts) + word]
    starts = np.flatnonzero(starts)
    table = np.zeros((len(starts), most + 1), dtype=np.int32)
    table[:, 0] = np.repeat(*np.array(langs).T)[starts]
    table[:, 1] = row[starts]
    goes_on = np.ones(len(starts), dtype=bool)
    for word in range(1, most):
        goes_on &= linked[starts + word - 1]
        table[:, word + 1] = row[starts + word] * goes_on
    packed, size = table.tobytes(), (most + 1) * _ID_BYTES
    return [packed[at : at + size] for at in range(0, len(packed), size)]


def sorted_runs(rows: np.ndarray, counts: np.ndarray, numbers: Numbering, least: int, buckets: int) -> pd.DataFrame:
    """Sorted runs of windows, dealt to buckets by their first ``least`` words; each has its own list of words."""
    names = np.array([b"", *numbers], dtype=object)
    hashes = np.array(numbers.hashes, dtype=np.uint64)
    dealt = np.zeros(len(rows), dtype=np.uint64)
    for column in range(least + 1):
        dealt = dealt * BASE + hashes[rows[:, column]]
    bucket = (mixed(dealt) % np.uint64(buckets)).astype(np.int32)
    order = np.lexsort([*rows.T[::-1], bucket])
    runs, pack = [], zstandard.ZstdCompressor(level=1).compress
    for part in np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1) if len(order) else []:
        used, local = np.unique(rows[part], return_inverse=True)
        packed = np.vstack([local.reshape(len(part), -1).T, counts[part]])
        width = np.uint16 if packed.max() < 1 << 16 else np.int64
        # first the low bytes of all numbers, then the next ones, which compress well
        planes = packed.astype(width).reshape(-1, 1).view(np.uint8).T.tobytes()
        runs.append((bucket[part[0]], pack(b"\n".join(names[used])), len(part), pack(planes)))
    return pd.DataFrame(runs, columns=["bucket", "words", "size", "windows"])


def merged_runs(runs: pd.DataFrame, shortest: int, columns: int, least: int) -> pd.DataFrame:
    """Phrases of ``shortest`` words or more that occur ``least`` times or more in the runs."""
    numbers: dict[bytes, int] = {b"": 0}
    opened, unpack = [], zstandard.ZstdDecompressor().decompress
    for run in runs.itertuples():
        ids = np.array([numbers.setdefault(name, len(numbers)) for name in unpack(run.words).split(b"\n")])
        planes = np.frombuffer(unpack(run.windows), dtype=np.uint8).reshape(-1, (columns + 1) * run.size)
        width = np.uint16 if len(planes) == 2 else np.int64
        packed = np.ascontiguousarray(planes.T).view(width).reshape(columns + 1, run.size)
        opened.append(np.vstack([ids[packed[:-1]], packed[-1:]]))
    rows = np.concatenate(opened, axis=1)
    names = np.array(list(numbers), dtype=object)
    prefix, results = rows[0], []
    for last in range(1, columns):
        _, first, prefix = np.unique(prefix * len(names) + rows[last], return_index=True, return_inverse=True)
        if last < shortest:
            continue
        sums = np.zeros(len(first), dtype=np.int64)
        np.add.at(sums, prefix, rows[-1])
        often = (sums >= least) & (rows[last][first] > 0)
        found = rows[:, first[often]]
        results.append(pd.DataFrame({
            "lang": [name[1:].decode("unicode_escape") for name in names[found[0]]],
            "length": last,
            "phrase": [b" ".join(names[ids]).decode() for ids in found[1 : last + 1].T],
            "count": sums[often],
        }))
        stays = often[prefix]  # a longer phrase is at most as frequent as its beginning
        rows, prefix = rows[:, stays], prefix[stays]
    return pd.concat(results)


PHRASES = "lang string, length int, phrase string, count long"


def word_counts(texts: DataFrame, least: int) -> DataFrame:
    """Words found ``least`` times in a language; the others are added up in a row without a word."""
    blanks = PIECE_ENDS + "\t"
    plain = F.translate("text", string.ascii_uppercase + blanks, string.ascii_lowercase + " " * len(blanks))
    words = texts.select("lang", F.explode(F.split(plain, " ")).alias("phrase")).where("phrase <> ''")
    counts = words.groupBy("lang", "phrase").count()
    named = counts.select("lang", F.when(F.col("count") >= least, F.col("phrase")).alias("phrase"), "count")
    summed = named.groupBy("lang", "phrase").agg(F.sum("count").alias("count"))
    return summed.select("lang", F.lit(1).alias("length"), "phrase", "count")


def longer_counts(
    texts: DataFrame, shortest: int, longest: int, least: int, buckets: int, words: PhraseFilter, pairs: PhraseFilter | None
) -> DataFrame:
    """Phrases of ``shortest`` to ``longest`` words found ``least`` times in a language."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        trie, numbers = HatTrie(longest + 1), Numbering(words)
        for batch in in_chunks(batches, "text"):
            langs = [numbers.of_language(name) for name in batch["lang"]]
            for windows in windows_of(zip(batch["text"], langs, strict=True), numbers, shortest, longest, pairs):
                trie.add(windows)
            trie.burst()
            full = len(numbers) > VOCABULARY
            if full or len(trie) > ENTRIES:
                yield sorted_runs(*trie.take(0 if full else ENTRIES // 2), numbers, shortest, buckets)
            if full:
                trie, numbers = HatTrie(longest + 1), Numbering(words)
        yield sorted_runs(*trie.take(0), numbers, shortest, buckets)

    runs = texts.mapInPandas(counted, "bucket int, words binary, size int, windows binary")
    return runs.groupBy("bucket").applyInPandas(lambda group: merged_runs(group, shortest, longest + 1, least), PHRASES)


def phrase_counts(documents: DataFrame, text: str, lang: str, least: int) -> tuple[DataFrame, DataFrame]:
    """Phrases found ``least`` times in a language (``lang``, ``length``, ``phrase``, ``count``), and all its words (``lang``, ``n``)."""
    texts = documents.select(F.col(text).alias("text"), F.coalesce(F.col(lang).cast("string"), F.lit(UNKNOWN_LANG)).alias("lang"))
    texts = texts.where("text is not null")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets, pair_buckets = (max(1, -(-size // each)) for each in (BUCKET_BYTES, PAIR_BUCKET_BYTES))
    all_words = word_counts(texts, least).checkpoint()
    words = all_words.where("phrase is not null")
    known_words = PhraseFilter(words.select(F.xxhash64("phrase").alias("hash")), words.count())
    pairs = longer_counts(texts, 2, 2, least, pair_buckets, known_words, None).checkpoint()
    left, right = F.xxhash64(F.substring_index("phrase", " ", 1)), F.xxhash64(F.substring_index("phrase", " ", -1))
    pair_hash = left.bitwiseXOR(F.shiftrightunsigned(right, 1))
    known_pairs = PhraseFilter(pairs.select(pair_hash.alias("hash")), pairs.count())
    longer = longer_counts(texts, 3, LONGEST, least, buckets, known_words, known_pairs).checkpoint()
    return words.unionByName(pairs).unionByName(longer), all_words.groupBy("lang").agg(F.sum("count").alias("n"))


def collocations(
    documents: DataFrame, text: str = "text", lang: str = "lang", least: int = 100, top: int = 2000
) -> DataFrame:
    """The ``top`` phrases of two to five words of each language, by how firmly they hold together.

    Words are runs of signs other than blanks and tabs, with A-Z in lower case; no phrase reaches
    across ``.,;:!?`` or a line end. A phrase needs ``a``, its number of occurrences, to be ``least`` or more. Cut in two,
    with parts found ``l`` and ``r`` times among the ``n`` words of the language, it scores
    ``floor(1000 * a * n / (l * r))``; the worst cut counts, the first of equal ones. A phrase within
    a longer one that is found as often is left out. Equal scores go by ``a``, then by the phrase.
    A null text has no words, and a null language is ``und``.
    """
    checkpoint_root(documents.sparkSession)
    counts, totals = phrase_counts(documents, text, lang, least)
    known = counts.withColumnRenamed("count", "a")
    phrases = known.where("length > 1")
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("length") - 1))).withColumn(
        "left", F.expr("substring_index(phrase, ' ', k)")
    ).withColumn("right", F.expr("substring_index(phrase, ' ', k - length)"))
    scored = (
        cuts.join(known.select("lang", F.col("phrase").alias("left"), F.col("a").alias("l")), ["lang", "left"])
        .join(known.select("lang", F.col("phrase").alias("right"), F.col("a").alias("r")), ["lang", "right"])
        .join(totals, "lang")
        .withColumn("score", F.expr("(1000 * cast(a as decimal(18, 0)) * cast(n as decimal(16, 0))) div (cast(l as decimal(19, 0)) * r)"))
        .groupBy("lang", "phrase", "a", "n")
        .agg(F.min(F.struct("score", "k", "l", "r")).alias("worst"))
    )
    # of the longer phrases around one, those with one word more are the most frequent
    parts = F.array(F.expr("substring_index(phrase, ' ', length - 1)"), F.expr("substring_index(phrase, ' ', 1 - length)"))
    around = phrases.where("length > 2").select("lang", F.explode(parts).alias("phrase"), F.col("a").alias("longer"))
    widest = around.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    alone = scored.join(widest, ["lang", "phrase"], "left").where("longer is null or longer < a")
    best = Window.partitionBy("lang").orderBy(F.desc("worst.score"), F.desc("a"), "phrase")
    ranked = alone.withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= top)
    return ranked.select("lang", "rank", "phrase", "a", "worst.l", "worst.r", "n", "worst.score")
