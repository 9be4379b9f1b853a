"""Order and placement: top-k, total order, seeded shuffles, year shards and named bins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: list[Column], k: int = 10, rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` with their rank 1..k.

    Planned as a per-task top-k followed by a final top-k (``TakeOrderedAndProject``); the
    rank is numbered over the k survivors only.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def distinct_top_k(df: DataFrame, value: str, tiebreak: str, k: int = 10,
                   rank_name: str = "rank") -> DataFrame:
    """The ``k`` highest distinct values of ``value``, each with the row of least ``tiebreak``.

    ``tiebreak`` must tell rows with the same value apart. The least tiebreak per value is a
    hash aggregate (partial per task), the top k values a per-task then final top-k, and the k
    chosen rows are fetched with a broadcast of those at most k keys.
    """
    per_value = df.groupBy(F.col(value).alias("_v")).agg(F.min(tiebreak).alias("_t"))
    head = per_value.orderBy(F.col("_v").desc()).limit(k)
    ranked = head.withColumn(rank_name, F.row_number().over(Window.orderBy(F.col("_v").desc())).cast("int"))
    picked = df.join(F.broadcast(ranked), (df[value] == ranked["_v"]) & (df[tiebreak] == ranked["_t"]))
    return picked.select(rank_name, *[df[c] for c in df.columns])


def total_sort(df: DataFrame, keys: list[str], partitions: int) -> DataFrame:
    """Range-partition into ``partitions`` and sort each, so files are in global order."""
    return df.repartitionByRange(partitions, *keys).sortWithinPartitions(*keys)


def seeded_order(seed: int, cols: list[str]) -> Column:
    """A hash of the seed and the row's values, as a sort key for a repeatable shuffle."""
    return F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])


def shuffle_rows(df: DataFrame, seed: int, position: tuple[str, ...] = ()) -> DataFrame:
    """All rows in a random order fixed by ``seed`` and independent of cluster layout.

    The order key is a hash of the seed, the row's values and its ``position`` columns, which are
    dropped. Without a position, repeated rows stand together.
    """
    cols = df.columns
    return df.withColumn("_o", seeded_order(seed, cols)).orderBy("_o", *cols).drop("_o", *position)


def year_shards(df: DataFrame, ts: str, base_year: int = 2010, shards: int = 4) -> DataFrame:
    """Adds ``access_year`` and ``shard = (year - base_year) mod shards`` (always 0..shards-1)."""
    year = F.year(F.col(ts))
    return df.filter(F.col(ts).isNotNull()).withColumn("access_year", year).withColumn(
        "shard", F.pmod(year - F.lit(base_year), F.lit(shards)).cast("int")
    )


def bin_by_tags(df: DataFrame, tag_array: Column, text: Column, tags: tuple[str, ...],
                keywords: dict[str, str], require_tags: bool = True, bin_col: str = "bin") -> DataFrame:
    """One row per (row, bin): ``<tag>-tag`` for each listed tag present, and the bin of each
    keyword the lower-cased text contains. Rows without tags get no bins when ``require_tags``.
    """
    names = [F.when(F.array_contains(tag_array, F.lit(t)), F.lit(f"{t}-tag")) for t in tags]
    kws = [F.when(F.lower(text).contains(F.lit(kw)), F.lit(bin_name)) for bin_name, kw in keywords.items()]
    bins = F.array_compact(F.array(*names, *kws))
    if require_tags:
        bins = F.when(F.size(tag_array) > 0, bins).otherwise(F.array().cast("array<string>"))
    return df.select(F.explode(bins).alias(bin_col), *df.columns)
