"""Phrase counts and scores against brute force. All texts here are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from periodcast.llm import collocations

SCHEMA = "doc_id long, text string, lang string, phrase string, n string, rank string"


def slow_collocations(rows, least, top):
    """The same list from plain loops over all phrases."""
    found = defaultdict(Counter)
    totals = Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda c: c[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, 6):
                found[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    results = []
    for lang, counts in found.items():
        n, kept = totals[lang], []
        often = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        inside = {q[i:j] for q, a in often.items() for i in range(len(q)) for j in range(i + 2, len(q) + 1) if j - i < len(q) and often[q[i:j]] == a}
        for phrase, a in often.items():
            if phrase in inside:
                continue
            cuts = [(1000 * a * n // (counts[phrase[:k]] * counts[phrase[k:]]), k) for k in range(1, len(phrase))]
            score, k = min(cuts)
            kept.append((-score, -a, " ".join(phrase).encode(), counts[phrase[:k]], counts[phrase[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(kept)[:top], 1):
            results.append((lang, rank, phrase.decode(), -a, left, right, n, -score))
    return sorted(results)


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(4)
    words = ["The", "a", "of", "été", "日本", "x\x00y", "b\\n", *(f"w{i}" for i in range(15))]
    fixed = ["new york city hall", "a a a a a a", "rare pair"]
    texts = [None, "", " \t\n", "one", "w1 " * 3_000, "z" * 40_000]
    for _ in range(300):
        parts = [draw.choice(fixed) if draw.random() < 0.2 else draw.choice(words) for _ in range(40)]
        texts.append("".join(part + draw.choice([" ", " ", " ", "\t ", ", ", ".\n", "\r"]) for part in parts))
    return [(text, draw.choice(["en", "EN", None, "und", "odd\nname", ""])) for text in texts * 2]


@pytest.mark.parametrize("entries", [300, 600_000])
def test_matches_brute_force(spark, rows, monkeypatch, entries):
    """With a trie that bursts and empties all the time, and with one that holds everything."""
    table = spark.createDataFrame([(i, *row, "taken", "taken", "taken") for i, row in enumerate(rows)], SCHEMA)
    monkeypatch.setattr(collocations, "BUCKET_BYTES", 20_000)
    monkeypatch.setattr(collocations, "PAIR_BUCKET_BYTES", 20_000)
    got = collocations.collocations(table, least=8, top=40)
    assert sorted(map(tuple, got.collect())) == slow_collocations(rows, 8, 40)
    merged, expected = Counter(), Counter()
    trie, numbers = collocations.HatTrie(6), collocations.Numbering()
    monkeypatch.setattr(collocations, "BURST", entries // 10)
    for text, _ in rows:
        windows = [w for some in collocations.windows_of([(text or "", 1)], numbers, 1, 5) for w in some]
        expected.update(windows)
        trie.add(windows)
        trie.burst()
        if len(trie) > entries:
            windows, counts = trie.take(entries // 2)
            merged.update(dict(zip(map(bytes, windows), counts.tolist(), strict=True)))
    windows, counts = trie.take(0)
    merged.update(dict(zip(map(bytes, windows), counts.tolist(), strict=True)))
    assert merged == expected and len(trie) == 0


def test_no_documents(spark):
    assert collocations.collocations(spark.createDataFrame([], SCHEMA)).count() == 0
