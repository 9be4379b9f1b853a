"""Training batches of texts of similar length, with as little padding as can be.

Every batch is padded to the upper length of its bucket. A dynamic program over the histogram of all
lengths chooses the bucket boundaries that minimise the padding in total. Inside a bucket, texts are
numbered without gaps and cut into batches that fill a token budget.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forumops.llm.byte_bpe import read_vocabulary
from forumops.llm.word_tokens import count_tokens
from forumops.runtime import materialize
from forumops.sources.tables import read_table

#: Texts numbered in one task.
SHARD_ROWS = 50_000


def best_boundaries(lengths: list[int], counts: list[int], buckets: int) -> list[int]:
    """At most ``buckets`` upper lengths, taken from the ascending ``lengths``, with the least
    padding: the sum of boundary minus length over all texts."""
    if not lengths:
        return []
    size = np.array(lengths, dtype=np.float64)
    n = np.concatenate([[0], np.cumsum(np.array(counts, dtype=np.float64))])
    total = np.concatenate([[0], np.cumsum(size * counts)])
    best = np.concatenate([[0.0], np.full(len(size), np.inf)])
    choices = []
    for _ in range(min(buckets, len(size))):
        now, choice = best.copy(), np.full(len(best), -1)
        for end in range(1, len(best)):
            cost = best[:end] + size[end - 1] * (n[end] - n[:end]) - (total[end] - total[:end])
            start = int(cost.argmin())
            if cost[start] < now[end]:
                now[end], choice[end] = cost[start], start
        best = now
        choices.append(choice)
    end, out = len(size), []
    for choice in reversed(choices):
        if choice[end] >= 0:
            out.append(lengths[end - 1])
            end = int(choice[end])
    return out[::-1]


def pack(docs: DataFrame, length: Column, id_col: str = "doc_id", buckets: int = 16, budget: int = 16_384, step: int = 8) -> DataFrame:
    """(id, n_tokens, padded_tokens, bucket, batch): the batch of every row of ``docs``.

    ``length`` gives a text's tokens (null counts as 0). Lengths are padded to multiples of
    ``step``. Batches are numbered from 0 inside each bucket; rows * ``padded_tokens`` stays within
    ``budget``. A text longer than the budget is a batch of its own, padded only to its step, in
    bucket -1. Only the histogram of the lengths within the budget, ``budget / step`` rows at most,
    reaches the driver. Repeated rows stay.
    """
    size = F.greatest(F.ceil(F.col("n_tokens") / step), F.lit(1)) * step
    texts = materialize(docs.select(F.col(id_col).alias("id"), F.coalesce(length.cast("long"), F.lit(0)).alias("n_tokens")).withColumn("size", size))
    histogram = sorted(tuple(r) for r in texts.where(F.col("size") <= budget).groupBy("size").count().collect())
    bounds = best_boundaries([h[0] for h in histogram], [h[1] for h in histogram], buckets)
    bucket, padded = F.lit(-1), F.col("size")
    for k in reversed(range(len(bounds))):
        bucket = F.when(F.col("size") <= bounds[k], k).otherwise(bucket)
        padded = F.when(F.col("size") <= bounds[k], bounds[k]).otherwise(padded)
    shards = texts.count() // SHARD_ROWS + 1
    texts = texts.select("id", "n_tokens", padded.cast("long").alias("padded_tokens"), bucket.alias("bucket"),
                         F.pmod(F.xxhash64("id", "n_tokens"), F.lit(shards)).alias("shard"))
    # A text's number in its bucket is its shard's first number plus its place in the shard.
    counts = texts.groupBy("bucket", "shard").agg(F.count("*").alias("n"))
    first = F.sum("n").over(Window.partitionBy("bucket").orderBy("shard")) - F.col("n")
    place = F.row_number().over(Window.partitionBy("bucket", "shard").orderBy("n_tokens", "id")) - 1
    rows = F.when(F.col("bucket") < 0, 1).otherwise(F.floor(F.lit(budget) / F.col("padded_tokens")))
    return texts.withColumn("place", place).join(counts.select("bucket", "shard", first.alias("first")), ["bucket", "shard"]).select(
        F.col("id").alias(id_col), "n_tokens", "padded_tokens", "bucket", F.floor((F.col("first") + F.col("place")) / rows).alias("batch"))


def document_batches(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The padded training batch of every document, by its byte-pair tokens."""
    vocabulary = read_vocabulary(tokenizer_dir, "byte_bpe_50k.json")
    return pack(count_tokens(read_table(spark, data_dir, "documents"), vocabulary), F.col("n_tokens"))
