"""From raw documents to training batches: language, quality, near duplicates, repeats, packing.

Each stage takes the documents that the stage before it kept, written as Parquet in between, and all
but the last return the columns of ``documents``. The first stage drops null and empty texts, as texts
without letters; repeated texts go with the near duplicates. Empty tables pass every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumops.llm import byte_bpe, language, length_buckets, minhash, repeated_text, text_quality, word_tokens
from forumops.runtime import store
from forumops.sources.tables import read_table


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters, and those that look like no language of the corpus. Without any
    labelled document only the first are dropped."""
    return language.identify(docs, language.train(docs)).where("accepted").select(docs.columns)


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are unlikely to get the best rating."""
    return text_quality.grade(docs, text_quality.train(docs, text_quality.document_ratings(spark, sf_dir))).where("accepted").select(docs.columns)


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    kept = minhash.near_duplicates(docs).where("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").select(docs.columns)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut every copy of passages of 50 words or more that stand more than once, and drop documents of
    which nothing is left."""
    cleaned = repeated_text.without_repeats(docs, least=50, by_word=True).where(
        (F.size("removed") == 0) | F.decode("kept", "UTF-8").rlike(r"\S"))
    cleaned = cleaned.withColumn("text", F.when(F.size("removed") == 0, F.col("text")).otherwise(F.decode("kept", "UTF-8")))
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def training_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The padded training batch of each document, by its byte-pair tokens."""
    vocabulary = byte_bpe.read_vocabulary(None, "byte_bpe_50k.json")
    return length_buckets.pack(word_tokens.count_tokens(docs, vocabulary), F.col("n_tokens"))


STAGES = [
    ("language", known_languages),
    ("quality", good_quality),
    ("near duplicates", one_of_near_duplicates),
    ("repeated passages", without_repeated_passages),
    ("training batches", training_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``, each one stored before the next reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), "corpus")
    return docs
