"""Each document meets the text of the next one, however ids are spread."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from periodcast.llm.neighbours import in_blocks, with_next_text

SCHEMA = "doc_id long, text string, block string, guest string"


def _next_texts(spark, rows, **options):
    """Also gives the table further columns whose names the operator uses itself."""
    table = spark.createDataFrame([(*row, "x", "y") for row in rows], SCHEMA).repartition(3)
    return sorted((tuple(row) for row in with_next_text(table, **options).collect()), key=str)


@pytest.mark.parametrize("ids", [
    list(range(100)),
    [*range(90), 10**6, 10**12, 2**62],  # nearly all in one narrow range
    [-5, 0, 7],
    [4],
])
def test_next_text_matches_brute_force(spark, ids):
    ordered = sorted(ids, reverse=True)
    expected = [(i, f"t{i}", f"t{ordered[(k + 1) % len(ordered)]}") for k, i in enumerate(ordered)]
    assert _next_texts(spark, [(i, f"t{i}") for i in ids], block_rows=10) == sorted(expected, key=str)


def test_next_text_of_odd_rows(spark):
    assert _next_texts(spark, []) == []
    assert _next_texts(spark, [(None, "a"), (None, None)]) == [(None, "", ""), (None, "a", "")]
    rows = [(2, "b"), (2, "a"), (1, None), (None, "z")]
    assert _next_texts(spark, rows) == [(1, "", "a"), (2, "a", "b"), (2, "b", ""), (None, "z", "")]


def test_blocks_are_even_for_clustered_ids(spark):
    """One id far above the rest does not put all others into one block."""
    ids = spark.range(10_000).union(spark.createDataFrame([(10**15,)], "id long")).withColumnRenamed("id", "doc_id")
    sizes = in_blocks(ids, 10_001, 1000).groupBy("block").count().agg(F.max("count"), F.count("*")).first()
    assert sizes[0] < 2_000 and sizes[1] >= 10
