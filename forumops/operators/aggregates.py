"""Grouped statistics. Every aggregate here combines partially before the shuffle, so a hot
key costs one partial row per task, not its whole group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _cols(keys: str | Column | list) -> list:
    return keys if isinstance(keys, list) else [keys]


def min_max_count(df: DataFrame, keys, value: str, names=("first_date", "last_date", "n")) -> DataFrame:
    """Least and greatest ``value`` and the row count per key."""
    lo, hi, n = names
    return df.groupBy(*_cols(keys)).agg(
        F.min(value).alias(lo), F.max(value).alias(hi), F.count(F.lit(1)).alias(n)
    )


def average_by(df: DataFrame, keys, value: Column, names=("n", "mean")) -> DataFrame:
    """Row count and mean of ``value`` (as a double) per key."""
    n, mean = names
    return df.groupBy(*_cols(keys)).agg(F.count(F.lit(1)).alias(n), F.avg(value.cast("double")).alias(mean))


def median_stddev_by(df: DataFrame, keys, value: Column, names=("median", "stddev")) -> DataFrame:
    """Exact median (mean of the two middle values for an even count) and sample standard
    deviation (NULL for one row) per key.

    The exact median keeps one count per distinct value of a group, which is small for
    lengths and other bounded integers.
    """
    med, sd = names
    return df.groupBy(*_cols(keys)).agg(
        F.median(value).cast("double").alias(med), F.stddev_samp(value.cast("double")).alias(sd)
    )


def approx_quantiles_by(df: DataFrame, keys, value: Column, fractions: dict[str, float],
                        accuracy: int = 1000) -> DataFrame:
    """Approximate quantiles per key; the rank error is at most n / accuracy."""
    q = F.percentile_approx(value, list(fractions.values()), accuracy)
    agg = df.groupBy(*_cols(keys)).agg(q.alias("_q"))
    return agg.select(*_cols(keys), *[F.get(F.col("_q"), i).alias(name) for i, name in enumerate(fractions)])


def approx_distinct_by(df: DataFrame, keys, value: Column, name: str = "distinct", rsd: float = 0.03) -> DataFrame:
    """HyperLogLog++ estimate of distinct values per key (relative standard deviation ``rsd``)."""
    return df.groupBy(*_cols(keys)).agg(F.approx_count_distinct(value, rsd).alias(name))


def count_by_key(df: DataFrame, key: str, name: str = "n") -> DataFrame:
    """Row count per non-NULL key."""
    return df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(name))


def mean_rows_per_key(counts: DataFrame, n: str = "n",
                      names=("total", "keys", "mean")) -> DataFrame:
    """One row from per-key counts: total rows, number of keys and rows per key."""
    total, keys, mean = names
    return counts.agg(
        F.coalesce(F.sum(n), F.lit(0)).cast("long").alias(total),
        F.count(F.lit(1)).alias(keys),
        (F.sum(n) / F.count(F.lit(1))).cast("double").alias(mean),
    )


def average_per_bin(df: DataFrame, bin_col: str, value: str, name: str = "mean") -> DataFrame:
    """Mean of the known values of each bin; a bin with no known value gives no row."""
    return df.filter(F.col(value).isNotNull()).groupBy(bin_col).agg(F.avg(F.col(value).cast("double")).alias(name))


def count_by_label(df: DataFrame, label: Column, name: str = "label", count_name: str = "n") -> DataFrame:
    """Row count per computed label."""
    return df.groupBy(label.alias(name)).agg(F.count(F.lit(1)).alias(count_name))


def inverted_index(pairs: DataFrame, term: str, doc: str, unique: bool = False,
                   name: str = "ids") -> DataFrame:
    """For each term, the space-separated ascending doc ids; repeats kept unless ``unique``.

    With ``unique`` the (term, doc) pairs are made distinct first, which also shrinks the
    lists that reach the final merge.
    """
    src = pairs.select(term, doc)
    if unique:
        src = src.distinct()
    grouped = src.groupBy(term).agg(F.array_sort(F.collect_list(doc)).alias("_ids"))
    out = grouped.select(term, F.array_join(F.transform("_ids", lambda x: x.cast("string")), " ").alias(name),
                         F.size("_ids").cast("long").alias("_n"))
    return out
