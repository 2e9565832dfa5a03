"""Preparation of a training corpus from the ``documents`` table, stage by stage.

Each stage is a function of the session, the documents that the stage before it kept, and the folder
of the tables. Its result is written as Parquet and read again for the next stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from periodcast.llm import near_duplicates, packing, quality_classifier, queries, repeated_windows, surrogates
from periodcast.sources.scratch import scratch_path

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
#: Documents with a lower quality score are rejected.
LEAST_SCORE = 0.3


def as_documents(changed: DataFrame) -> DataFrame:
    """The columns of ``documents``, with ``n_chars`` counted anew."""
    return changed.withColumn("n_chars", F.length("text").cast("long")).select(COLUMNS)


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that a classifier fitted on the labelled ones rejects."""
    model = quality_classifier.fit(queries.labelled_for_training(spark, sf_dir))
    return quality_classifier.score(docs, model).where(F.col("score") >= LEAST_SCORE).select(COLUMNS)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first row of each group of near duplicates.

    Rows are numbered and stored first, so that a row counts by itself even if its ``doc_id`` is
    null or stands for other texts too. Texts without words are no duplicates and stay.
    """
    path = scratch_path(spark, "numbered")
    docs.select(COLUMNS).withColumn("row", F.monotonically_increasing_id()).write.parquet(path)
    rows = spark.read.parquet(path)
    groups = near_duplicates.near_duplicate_groups(rows, key="row")
    others = groups.where("component_id <> row").select("row")
    return rows.join(others, "row", "left_anti").select(COLUMNS)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that repeat an earlier document; documents with nothing left go."""
    cut = repeated_windows.remove_repeats(docs)
    return as_documents(cut.where("n_removed = 0 or n_removed < n_words"))


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put surrogates in place of personal data."""
    key = os.environ.get("SURROGATE_KEY", queries.PUBLIC_KEY)
    return as_documents(surrogates.replace_personal_data(docs, key))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the token ids of all documents into sequences of 2048."""
    return packing.pack_documents(docs, queries.tokenizer_file("word_bpe_49k.json"), end_id=1)


STAGES = [
    ("quality", keep_good),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeats),
    ("personal data", hide_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = queries.read_documents(spark, sf_dir)
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
