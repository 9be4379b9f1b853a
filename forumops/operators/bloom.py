"""A Bloom filter built and applied with Spark aggregates.

The filter is a one-row table: ``bits``, ``hashes`` and ``words``, a dense array of
``ceil(bits / 64)`` longs. Its size is fixed by ``bits`` (125 kB for a million bits), not by
the data, which is what makes broadcasting it safe.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _positions(key: Column, bits: int, hashes: int) -> Column:
    k = key.cast("bigint")
    return F.transform(F.sequence(F.lit(0), F.lit(hashes - 1)),
                       lambda i: F.pmod(F.xxhash64(k, i), F.lit(bits)))


def build_bloom(df: DataFrame, key: str, bits: int = 1_000_000, hashes: int = 8) -> DataFrame:
    """One-row Bloom filter over the non-NULL values of ``key``.

    Each task ORs its keys' bits into at most ``ceil(bits / 64)`` words before the shuffle,
    so the build cost grows with the data but the shuffled volume does not.
    """
    n_words = (bits + 63) // 64
    pos = df.filter(F.col(key).isNotNull()).select(F.explode(_positions(F.col(key), bits, hashes)).alias("p"))
    masks = pos.select(
        F.floor(F.col("p") / 64).cast("int").alias("w"),
        F.call_function("shiftleft", F.lit(1).cast("bigint"), (F.col("p") % 64).cast("int")).alias("m"),
    )
    # A zero mask for every word makes the sorted words an array without gaps.
    zeros = df.sparkSession.range(n_words).select(F.col("id").cast("int").alias("w"), F.lit(0).cast("bigint").alias("m"))
    words = masks.unionByName(zeros).groupBy("w").agg(F.bit_or("m").alias("m"))
    return words.agg(F.array_sort(F.collect_list(F.struct("w", "m"))).alias("_w")).select(
        F.lit(bits).alias("bits"), F.lit(hashes).alias("hashes"), F.col("_w.m").alias("words"))


def might_contain(key: Column, bits: int, hashes: int, words: Column) -> Column:
    """True when every hashed bit of ``key`` is set; never false for a key that was added."""
    k = key.cast("bigint")
    return k.isNotNull() & F.forall(
        F.sequence(F.lit(0), F.lit(hashes - 1)),
        lambda i: F.getbit(
            F.get(words, F.floor(F.pmod(F.xxhash64(k, i), F.lit(bits)) / 64).cast("int")),
            (F.pmod(F.xxhash64(k, i), F.lit(bits)) % 64).cast("int"),
        ) == 1,
    )


def bloom_filter_rows(df: DataFrame, key: str, bloom: DataFrame, bits: int, hashes: int) -> DataFrame:
    """Rows of ``df`` whose ``key`` may be in the filter: an approximate semi join with no
    false negatives. The one-row filter is broadcast to every task."""
    joined = df.crossJoin(F.broadcast(bloom.select(F.col("words").alias("_bloom_words"))))
    return joined.filter(might_contain(F.col(key), bits, hashes, F.col("_bloom_words"))).drop("_bloom_words")
