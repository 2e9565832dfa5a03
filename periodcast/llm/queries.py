"""Each text operator applied to the whole ``documents`` table of a folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from periodcast.llm import (
    byte_bpe,
    collocations,
    near_duplicates,
    packing,
    quality_classifier,
    quality_rules,
    repeated_windows,
    shards,
    simhash,
    surrogates,
    token_counts,
)
from periodcast.sources.tables import table_path

#: Stands in where SURROGATE_KEY is not set; its surrogates are no secret.
PUBLIC_KEY = "set SURROGATE_KEY to a secret of your own"


def read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(sf_dir, "documents"))


def tokenizer_file(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_counts_of_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds 512 tokens."""
    documents = read_documents(spark, sf_dir).select("doc_id", "text")
    return token_counts.count_tokens(documents, tokenizer_file("byte_bpe_50k.json")).drop("text")


def token_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document encoded to token ids and decoded again, as digests of both."""
    path = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    encoded = byte_bpe.encode(read_documents(spark, sf_dir).select("doc_id", "text"), path, keep_text=False)
    return byte_bpe.decode(encoded, path).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, a row for each piece."""
    pieces = packing.pack_documents(read_documents(spark, sf_dir), tokenizer_file("word_bpe_49k.json"), end_id=1)
    return pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids")


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words of each document, how many repeat an earlier document, and a digest of the rest."""
    cut = repeated_windows.remove_repeats(read_documents(spark, sf_dir).select("doc_id", "text"))
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(words.cast("binary"), 256).alias("kept_sha256"), "removed")


def near_duplicates_of_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of documents that share 85 % of their four-word shingles, for each document."""
    return near_duplicates.near_duplicate_groups(read_documents(spark, sf_dir), width=4, percent=85)


def screened_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Text statistics of each document and whether the quality rules keep it."""
    return quality_rules.screen_documents(read_documents(spark, sf_dir))


def sharded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in eight shards of near equal bytes."""
    placed = shards.balanced_shards(read_documents(spark, sf_dir), shards=8)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of each document from a model fitted on four fifths of the labelled ones."""
    documents = read_documents(spark, sf_dir).select("doc_id", "text")
    model = quality_classifier.fit(labelled_for_training(spark, sf_dir))
    scored = quality_classifier.score(documents, model)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def held_out() -> Column:
    """Whether a document is kept out of training, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def labelled_for_training(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Labelled documents that are not held out: ``doc_id``, ``text`` and ``label``."""
    labels = spark.read.parquet(table_path(sf_dir, "labels")).where(~held_out())
    chosen = labels.where("quality is not null").orderBy(F.xxhash64("doc_id")).limit(quality_classifier.TRAINING_ROWS)
    return read_documents(spark, sf_dir).select("doc_id", "text").join(chosen.select("doc_id", F.col("quality").alias("label")), "doc_id")


def documents_with_surrogates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents with keyed surrogates in place of personal data."""
    key = os.environ.get("SURROGATE_KEY", PUBLIC_KEY)
    return surrogates.replace_personal_data(read_documents(spark, sf_dir).select("doc_id", "text"), key)


def fingerprint_groups_of_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's fingerprint and the group of documents linked by at most four differing bits."""
    return simhash.fingerprint_groups(read_documents(spark, sf_dir), width=4, radius=2)


def phrases_of_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2,000 firmest phrases of each language that occur a hundred times or more."""
    return collocations.collocations(read_documents(spark, sf_dir), least=100, top=2000)
