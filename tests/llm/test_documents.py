"""The document operators against brute force, exact round trips and held-out labels.

All texts here are made up for the tests.
"""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from periodcast.llm import (
    byte_bpe,
    fingerprints,
    near_duplicates,
    packing,
    quality_classifier,
    quality_rules,
    repeated_windows,
    shards,
    surrogates,
    token_counts,
)
from periodcast.llm.components import connected_components

SCHEMA = "doc_id long, text string, lang string, source string, n_words string, repeats string, id string"


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def odd_documents(spark):
    """Nulls, empty, blank, very long and repeated texts, repeated rows, and extra columns."""
    draw = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    base = [draw.choice(words) for _ in range(120)]
    near = base[:60] + ["changed"] + base[61:]
    texts = [None, "", " \n\t ", "one", "one", "a  b\n\n c", " ".join(base), " ".join(near), " ".join(base).upper()]
    texts += ["aaaa " * 50, "x" * 30_000, " ".join(draw.choice(words) for _ in range(20_000)), "café 日本語 \xa0 don't <|endoftext|>"]
    texts += [" ".join(base[:40] + [draw.choice(words) for _ in range(80)]) for _ in range(5)]
    rows = [(i, text, None if i % 3 else "en", "s", "taken", "taken", "taken") for i, text in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[6], (None, "no key", None, None, None, None, None)], SCHEMA)


@pytest.fixture(scope="module")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)


def pairs(frame):
    return [(row["doc_id"], row["text"] or "") for row in frame.select("doc_id", "text").collect()]


def test_token_counts_match_the_library(odd_documents, no_documents):
    path = vocabulary("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    expected = Counter((d, len(library.encode(t, add_special_tokens=False).ids)) for d, t in pairs(odd_documents))
    counted = token_counts.count_tokens(odd_documents, path)
    assert Counter((r["doc_id"], r["n_tokens"]) for r in counted.collect()) == expected
    assert token_counts.count_tokens(no_documents, path).count() == 0


def test_byte_bpe_matches_the_library_and_round_trips(odd_documents):
    import tiktoken

    from periodcast.llm.pieces import SPLIT_PATTERN

    path = vocabulary("byte_bpe_multi_50k.tiktoken")
    with open(path, encoding="ascii") as file:
        ranks = byte_bpe.read_ranks(file.read())
    library = tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    decoded = byte_bpe.decode(byte_bpe.encode(odd_documents, path), path)
    for row in decoded.collect():
        text = row["text"] or ""
        assert np.frombuffer(row["token_ids"], dtype="<u4").tolist() == library.encode_ordinary(text)
        assert bytes(row["decoded"]).decode() == text


def test_word_by_word_encoding_equals_the_tokenizer():
    # texts made up from pieces that meet at the borders of words, letters, signs and special tokens
    path = vocabulary("word_bpe_49k.json")
    pieces = ["a", "B", "É", "×", "ß", "İ", "H", "\u0331", "\u0301", "'s", "'", "<|endoftext|>", "<|ENDOFTEXT|>", ",", ".", "#", " ", "\n", "\u2003", "1", "中", "ж", "|>", "<|"]
    chance = random.Random(5)
    texts = ["".join(chance.choices(pieces, k=chance.randint(0, 9))) for _ in range(5000)]
    with open(path, encoding="utf-8") as file:
        encoded = packing.WordTokens(file.read()).encode(texts)
    expected = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    assert encoded == [np.array(e.ids, dtype="<u4").tobytes() for e in expected]


def test_packing_loses_no_token(odd_documents, no_documents):
    path = vocabulary("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    pieces = packing.pack_documents(odd_documents.dropDuplicates(["doc_id"]), path, end_id=1, capacity=256).collect()
    joined, windows = defaultdict(list), defaultdict(list)
    for piece in sorted(pieces, key=lambda p: p["start"]):
        assert piece["start"] == len(joined[piece["doc_id"]])
        joined[piece["doc_id"]] += np.frombuffer(piece["token_ids"], dtype="<u4").tolist()
        windows[piece["sequence_id"]].append((piece["offset"], piece["length"]))
    for doc, text in dict(pairs(odd_documents)).items():
        assert joined[doc] == [*library.encode(text, add_special_tokens=False).ids, 1]
    for held in windows.values():
        ends = [0, *np.cumsum([length for _, length in sorted(held)])]
        assert [offset for offset, _ in sorted(held)] == ends[:-1] and ends[-1] <= 256
    assert packing.pack_documents(no_documents, path, end_id=1).count() == 0


def test_best_fit_takes_the_tightest_window():
    windows, offsets, used = packing.best_fit_decreasing([6, 7, 3, 4], 10)
    assert used == 2 and windows == [1, 0, 0, 1] and offsets == [0, 0, 7, 6]


def test_repeats_match_brute_force(odd_documents, no_documents):
    first: dict[tuple, int] = {}
    split = [(d, t.encode().split()) for d, t in pairs(odd_documents)]
    for doc, words in split:
        for i in range(len(words) - 12) if doc is not None else ():
            window = tuple(words[i : i + 13])
            first[window] = min(doc, first.get(window, doc))
    expected = Counter()
    for doc, words in split:
        gone = set()
        for i in range(len(words) - 12) if doc is not None else ():
            if first[tuple(words[i : i + 13])] < doc:
                gone.update(range(i, i + 13))
        expected[doc, len(words), len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone)] += 1
    cut = repeated_windows.remove_repeats(odd_documents)
    found = Counter((r["doc_id"], r["n_words"], r["n_removed"], b" ".join((r["text"] or "").encode().split())) for r in cut.collect())
    assert found == expected and sum(key[2] for key in found) > 0
    assert repeated_windows.remove_repeats(no_documents).count() == 0


def test_repeats_settled_in_a_task_spread_over_all_buckets(spark):
    copies = spark.range(0, 128, numPartitions=64).select(F.col("id").alias("doc_id"), F.lit("a b c d e f").alias("text"))
    settled = repeated_windows.dealt_windows(copies, "doc_id", "text", width=5, buckets=16).where("settled")
    rows = [r["count"] for r in settled.groupBy("bucket").count().collect()]
    assert sum(rows) == 64 and len(rows) > 12 and max(rows) < 16


@pytest.mark.parametrize(("width", "percent"), [(4, 85), (5, 80), (1, 60)])
def test_similarity_join_matches_brute_force(odd_documents, no_documents, width, percent):
    sets = {}
    for doc, text in pairs(odd_documents):
        words = text.encode().lower().split()
        sets[doc] = {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()
    group = {doc: doc for doc in sets}
    keyed = sorted(doc for doc in sets if doc is not None and sets[doc])
    for _ in keyed:
        for a in keyed:
            for b in keyed:
                if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = near_duplicates.near_duplicate_groups(odd_documents, width=width, percent=percent)
    assert {(r["doc_id"], r["n_shingles"], r["component_id"]) for r in found.collect()} == {(d, len(sets[d]), group[d]) for d in sets}
    assert near_duplicates.near_duplicate_groups(no_documents).count() == 0


def test_families_beyond_one_block_keep_their_links(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 1000)
    base = [f"b{i}" for i in range(200)]
    rows = [(i, " ".join([*base[: 3 * i], "new", *base[3 * i + 1 :]])) for i in range(40)]
    found = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["component_id"] for r in found} == {0} and {r["n_links"] for r in found} == {39}


def test_components_of_a_long_path(spark):
    edges = spark.range(1, 40).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {r["component"] for r in connected_components(edges).collect()} == {1}


def test_shards_are_minimax_and_gapless(odd_documents, no_documents):
    assert shards.shard_ends([7, 2, 5, 10, 8], 2) == [3, 5]
    # one group with a third of all bytes leaves the other shards even
    assert shards.shard_ends([1] * 4 + [4] + [1] * 4, 5) == [2, 4, 5, 7, 9]
    placed = shards.balanced_shards(odd_documents, shards=4).collect()
    slots = defaultdict(list)
    for row in placed:
        slots[row["shard"]].append(row["slot"])
    assert len(placed) == odd_documents.count()
    assert all(sorted(held) == list(range(len(held))) for held in slots.values())
    assert shards.balanced_shards(no_documents).count() == 0


def test_text_statistics_match_brute_force(odd_documents):
    for row in quality_rules.text_statistics(odd_documents.select("doc_id", "text", F.col("text").alias("kept"))).collect():
        text = row["kept"] or ""
        words = text.encode().split()
        windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        repeated = {i + k for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for k in range(5)}
        lines = [line for line in text.split("\n") if line.encode().split()]
        assert (row["n_words"], row["n_repeat_words"], row["n_dup_lines"]) == (len(words), len(repeated), len(lines) - len(set(lines)))


def test_quality_rules_part_clean_from_junk(spark, mid_dir, odd_documents, no_documents):
    documents = spark.read.parquet(f"{mid_dir}/documents.parquet")
    labels = spark.read.parquet(f"{mid_dir}/labels.parquet")
    judged = quality_rules.screen_documents(documents).where("not base_failed").join(labels, "doc_id")
    kept = {r["quality"]: r["kept"] for r in judged.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert kept[1] > 0.97 and kept[0] < 0.1
    assert quality_rules.screen_documents(odd_documents).count() == odd_documents.count()
    assert quality_rules.screen_documents(no_documents).count() == 0


@pytest.mark.parametrize("size", [150, 250])
def test_a_clean_source_with_its_own_style_is_kept_at_any_size(spark, size):
    draw = random.Random(size)
    words = ["".join(draw.choices("abcdefghij", k=draw.randint(3, 8))) for _ in range(2000)]
    plain = [(" ".join(draw.choices(words, k=80)), f"plain {i % 6}") for i in range(1000)]
    marked = [(" ".join(f"#{word}*" if draw.random() < 0.9 else word for word in draw.choices(words, k=80)), "marked") for _ in range(size)]
    stray = [(" ".join(f"#{word}*" for word in draw.choices(words, k=80)), "plain 0") for _ in range(5)]
    rows = [(i, text, "en", source) for i, (text, source) in enumerate([*plain, *marked, *stray])]
    judged = quality_rules.screen_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    kept = {r["doc_id"] for r in judged.where("kept").collect()}
    assert len(kept & set(range(1000))) > 970 and len(kept & set(range(1000, 1000 + size))) > 0.97 * size
    assert not kept & set(range(1000 + size, len(rows)))


def test_classifier_on_held_out_labels(spark, mid_dir, odd_documents):
    documents = spark.read.parquet(f"{mid_dir}/documents.parquet").select("doc_id", "text")
    labelled = documents.join(spark.read.parquet(f"{mid_dir}/labels.parquet"), "doc_id").withColumnRenamed("quality", "label")
    held_out = F.col("doc_id") % 4 == 0
    model = quality_classifier.fit(labelled.where(~held_out))
    scored = quality_classifier.score(labelled.where(held_out), model)
    right = scored.select(F.avg(((F.col("score") >= 0.5) == (F.col("label") == 1)).cast("int"))).first()[0]
    assert right > 0.95
    assert quality_classifier.score(odd_documents, model).where("score between 0 and 1").count() == odd_documents.count()


def test_surrogates_keep_kind_and_form(spark, no_documents):
    # invented people, numbers and keys
    text = (
        "Mrs. Anna Smith, +1 (499) 555-6503, jo.55@mail.example.com and jo.55@mail.example.com; "
        'card 4111 1111 1111 1111, host 173.33.203.46, token = "ab8ca1b325bc4f85aa6a79e73fc4cbfc2098878e"'
    )
    rows = spark.createDataFrame([(1, text), (2, "Write to jo.55@mail.example.com"), (3, "Nothing: here"), (4, None)], "doc_id long, text string")
    new = {r["doc_id"]: r for r in surrogates.replace_personal_data(rows, "secret").collect()}
    for private in ("Anna", "Smith", "555-6503", "jo.55", "4111", "173.33", "ab8ca1b3"):
        assert private not in new[1]["text"]
    address = new[2]["text"].removeprefix("Write to ")
    assert new[1]["text"].count(address) == 2 and len(new[1]["text"].split()) == len(text.split())
    assert (new[3]["text"], new[3]["n_replaced"], new[4]["text"]) == ("Nothing: here", 0, None)
    assert surrogates.replace_personal_data(no_documents, "secret").count() == 0


def test_telephone_numbers_in_common_forms_are_replaced(spark):
    # invented numbers
    numbers = [
        "+14155552671", "+1 4155552671", "+1 (017) 555-7713", "(415)555-2671", "(415) 555-2671", "415-555-2671", "06 12 34 56 78",
        "+33 6 12 34 56 78", "+49 30 1234567", "+49 (0)30 1234567", "+4915123456789", "030 1234567", "020 7946 0958", "(030) 12 34",
    ]
    others = ["01.02.2024 12:30", "2024-01-02", "(2019) 1500", "4155552671", "+12345", "0.25 1234567", "1 000 000"]
    texts = [f"Call {value} now" for value in [*numbers, *others]]
    rows = spark.createDataFrame([*enumerate(texts), (99, "(415)555-2671 12 times")], "doc_id long, text string")
    new = {r["doc_id"]: r["text"] for r in surrogates.replace_personal_data(rows, "secret").collect()}
    assert [text for i, text in enumerate(texts) if new[i] == text] == texts[len(numbers) :]
    for i, text in enumerate(texts):
        assert [c for c in new[i] if not c.isdigit()] == [c for c in text if not c.isdigit()]
    assert new[0].startswith("Call +1") and new[8].startswith("Call +49 ") and new[99].endswith(" 12 times")


def test_ordinary_numbers_stay_and_long_addresses_do_not(spark):
    # invented numbers and addresses
    ordinary = ["120 000 000 people", "1.250.000.000 euros", "ISBN 978-3-16-148410-0", "9783161484100", "978-1-234-56-789-0", "at 12:30:45", "std::vector", "a::b"]
    private = ["2001:db8::8a2e:370:7334", "2001:0db8:85a3:0000:0000:8a2e:0370:7334", "fe80::1", "Tel. 612 345 678", "4111-1111-1111-1111"]
    rows = spark.createDataFrame(list(enumerate([*ordinary, *private])), "doc_id long, text string")
    new = {r["doc_id"]: r["text"] for r in surrogates.replace_personal_data(rows, "secret").collect()}
    assert [new[i] for i in range(len(ordinary))] == ordinary
    for i, text in enumerate(private, len(ordinary)):
        assert new[i] != text and len(new[i]) == len(text) and [c for c in new[i] if not c.isalnum()] == [c for c in text if not c.isalnum()]


def test_a_person_keeps_one_surrogate_under_all_forms_of_the_name(spark):
    # invented people
    texts = [
        "Mr. John Smith came. Mr. Smith's car, said Smith, is John's. Smithfield stays.",
        "Smith met Mrs. Anna-Maria Brown\nThe brown dog saw the man. The end, Anna Brown.",
        "Dr. O'Brien wrote to господин Иванов; O'Brien and Иванов agreed.",
    ]
    rows = spark.createDataFrame([(i, text, "kept") for i, text in enumerate(texts)], "doc_id long, text string, words string")
    new = {r["doc_id"]: r for r in surrogates.replace_personal_data(rows, "secret").collect()}
    john, smith = new[0]["text"].split()[1:3]
    assert john != "John" and smith != "Smith" and new[0]["words"] == "kept"
    assert new[0]["text"] == texts[0].replace("Smithfield", "*").replace("Smith", smith).replace("John", john).replace("*", "Smithfield")
    anna, maria, brown = new[1]["text"].replace("-", " ").split()[3:6]
    assert anna[-1] == maria[-1] == "a" and not {anna, maria, brown} & {"Anna", "Maria", "Brown"}
    assert new[1]["text"].endswith(f" brown dog saw the man. The end, {anna} {brown}.")
    brien, ivanov = new[2]["text"].split()[1], new[2]["text"].split()[5].strip(";")
    assert new[2]["text"] == texts[2].replace("O'Brien", brien).replace("Иванов", ivanov) and brien != "O'Brien" and ivanov != "Иванов"
    assert [new[i]["n_replaced"] for i in range(3)] == [4, 2, 4]


def test_surrogates_stay_distinct_where_few_are_free(spark):
    names = [f"Mr. {a}{b}" for a in "ABCDEFGHIJ" for b in "abcdefghijklmnopqrst"]
    rows = spark.createDataFrame(list(enumerate(names)), "doc_id long, text string")
    new = [r["text"] for r in surrogates.replace_personal_data(rows, "secret").collect()]
    assert len(set(new)) == len(names) and not set(new) & set(names)


def test_fingerprints_estimate_overlap(spark, odd_documents):
    words = [f"w{i}" for i in range(3000)]
    row = spark.createDataFrame([(" ".join(words), " ".join(words[:2000]), None)], "whole string, part string, none string")
    whole, part, none = (fingerprints.bottom_k(name) for name in row.columns)
    sketched = row.select(whole.alias("w"), part.alias("p"), none.alias("n"))
    w, p, n = F.col("w"), F.col("p"), F.col("n")
    result = sketched.select(
        fingerprints.resemblance(w, p), fingerprints.containment(p, w), fingerprints.distinct_shingles(w),
        fingerprints.resemblance(n, n), fingerprints.merged(w, p) == w,
    ).first()
    assert abs(result[0] - 2 / 3) < 0.15 and result[1] > 0.8 and abs(result[2] / 2996 - 1) < 0.3
    assert result[3] == 1 and result[4]
    assert odd_documents.select(fingerprints.bottom_k("text")).count() == odd_documents.count()
