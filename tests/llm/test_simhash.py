"""Fingerprint groups against brute force. All texts here are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import xxhash

from periodcast.llm import simhash
from periodcast.llm.components import smallest_reached

SCHEMA = "doc_id long, text string, fingerprint string, component_id string, id string, prefix string"


def slow_fingerprint(text, width):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for space in "\t\n\v\f\r":
        lowered = lowered.replace(space, " ")
    words = [w for w in lowered.split(" ") if w]
    if not words:
        return 0
    last = max(1, len(words) - width + 1)
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + width]).encode(), 42) for i in range(last)]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_groups(prints, bits):
    """The smallest position that each fingerprint reaches by links."""
    pairs = [(i, j) for i in range(len(prints)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= bits]
    left, right = np.array(pairs, dtype=int).reshape(-1, 2).T
    return smallest_reached(len(prints), left, right).tolist()


def test_groups_match_brute_force(spark):
    draw = random.Random(5)
    words = [f"W{i}" for i in range(300)] + ["é", "日本", " "]
    texts = [None, "", " \n", "One", "one", "a b c", "A\tb\vc", "x" * 50_000, " ".join(draw.choices(words, k=9_000))]
    for _ in range(25):
        base = draw.choices(words, k=300)
        texts.append(" ".join(base))
        for _ in range(draw.choice([0, 1, 6])):
            changed = list(base)
            changed[draw.randrange(300)] = "new"
            texts.append(" ".join(changed))
    rows = [(5 + 3 * i, text, "taken", "taken", "taken", "taken") for i, text in enumerate(texts)]
    rows += [rows[3], (None, "one", None, None, None, None)]
    found = simhash.fingerprint_groups(spark.createDataFrame(rows, SCHEMA), width=4).collect()
    assert len(found) == len(rows)
    prints = [slow_fingerprint(text, 4) for text in texts]
    expected = {5 + 3 * i: (f"{p:016x}", 5 + 3 * root) for i, (p, root) in enumerate(zip(prints, slow_groups(prints, 4), strict=True))}
    expected[None] = (expected[5 + 3 * 3][0], None)
    assert {row["doc_id"]: (row["fingerprint"], row["component_id"]) for row in found} == expected
    assert len({root for _, root in expected.values()}) < len(set(prints))


def test_no_documents(spark):
    assert simhash.fingerprint_groups(spark.createDataFrame([], SCHEMA)).count() == 0


def test_links_do_not_depend_on_the_size_of_a_step(monkeypatch):
    """A crowd of fingerprints a few bits apart, and lone ones, under every leading value."""
    draw = random.Random(8)
    prints = [draw.getrandbits(64) for _ in range(40)]
    prints = list({p ^ sum(1 << draw.randrange(64) for _ in range(draw.randrange(5))) for p in prints * 12})
    expected = slow_groups(prints, 4)
    values = np.array(prints, dtype=np.uint64)
    for step in (20_000, 4_000_000):
        monkeypatch.setattr(simhash, "STEP_VARIANTS", step)
        found = [pair for prefix in range(8) for pair in simhash.shared_variants(values, prefix, 3, 2)]
        left, right = (np.concatenate(side) for side in zip(*found, strict=True))
        assert smallest_reached(len(prints), left, right).tolist() == expected
