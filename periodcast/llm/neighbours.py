"""Bring each document together with the next one in the order of their ids."""

from __future__ import annotations

from pyspark.ml.feature import QuantileDiscretizer
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

BLOCK_ROWS = 1000
#: So many blocks at most, since a row for each of them is broadcast. Beyond 50 million documents blocks get larger.
MOST_BLOCKS = 50_000


def in_blocks(docs: DataFrame, rows: int, block_rows: int) -> DataFrame:
    """Number blocks of neighbouring ids, with about ``block_rows`` of the ``rows`` documents in each."""
    blocks = min(MOST_BLOCKS, -(-rows // block_rows))
    if blocks < 2:
        return docs.withColumn("block", F.lit(0.0))
    borders = QuantileDiscretizer(numBuckets=blocks, relativeError=0.25 / blocks, inputCol="doc_id", outputCol="block")
    return borders.fit(docs.select("doc_id")).transform(docs)


def with_next_text(documents: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """doc_id, text and next_text: the text of the next document by descending doc_id, and of the first after the last.

    Documents are dealt into blocks of neighbouring ids with about ``block_rows`` rows each, however the ids
    are spread. The first document of the block below joins each block as a guest, so one shuffle
    brings all neighbours together.

    A null text counts as empty. Equal ids follow each other by text. A document without an id has no
    neighbours, and an empty ``next_text``.
    """
    every = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = every.where(F.col("doc_id").isNotNull())
    rows, high = docs.agg(F.count("*"), F.max("doc_id")).first()
    own = in_blocks(docs, rows, block_rows)
    tops = own.groupBy("block").agg(F.max("doc_id").alias("top"))
    below = tops.select("block", F.lead("top", 1, high).over(W.orderBy(F.desc("block"))).alias("doc_id"))
    guests = docs.join(F.broadcast(below), "doc_id").withColumn("guest", F.lit(1))
    order = W.partitionBy("block").orderBy("guest", F.desc("doc_id"), "text")
    together = own.withColumn("guest", F.lit(0)).unionByName(guests).withColumn("next_text", F.lead("text").over(order))
    apart = every.where(F.col("doc_id").isNull()).withColumn("next_text", F.lit(""))
    return together.where("guest = 0").select("doc_id", "text", "next_text").unionByName(apart)
