"""The corpus pipeline end to end on the small tables."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_stages_hand_on_documents(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    counts = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, small_dir).checkpoint()
        assert docs.columns == corpus_pipeline.COLUMNS
        counts.append(docs.count())
    assert counts == sorted(counts, reverse=True) and counts[-1] > counts[0] / 2
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, small_dir)
    assert packed.select("doc_id").distinct().count() == counts[-1]


def test_one_row_of_each_group_stays(spark, small_dir):
    """Repeated rows, copies without an id, and different texts under one id; made up for the test."""
    first, second, third = (" ".join(f"{name}{i}" for i in range(60)) for name in "abc")
    rows = [(1, first), (1, first), (2, second), (2, first), (None, third), (None, third + " more"), (3, None), (3, None), (4, " "), (5, "alone")]
    docs = spark.createDataFrame([(i, text, "en", None, None) for i, text in rows], SCHEMA)
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, small_dir)
    assert kept.columns == corpus_pipeline.COLUMNS
    texts = Counter((row.text or "").removesuffix(" more") for row in kept.collect())
    assert texts == {first: 1, second: 1, third: 1, "": 2, " ": 1, "alone": 1}


def test_stages_take_nulls_and_empty_tables(spark, small_dir):
    odd = [(None, None, None, None, None), (None, "", None, None, None), (7, "one line\nand more " * 40, "en", "s", 1), (7, None, "en", "s", 0)]
    for rows in ([], odd):
        docs = spark.createDataFrame(rows, SCHEMA)
        for name, stage in corpus_pipeline.STAGES:
            docs = stage(spark, docs, small_dir).checkpoint()
            assert docs.count() <= len(rows), name
