"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumops.runtime import materialize

#: Links that one task handles, and the fewest tasks.
TASK_LINKS, TASKS = 100_000, 8


def _smallest(pairs: DataFrame) -> DataFrame:
    """Each ``u`` with the smallest of itself and its ``v``."""
    return pairs.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links(a, b)``; component is its smallest node.

    Alternates two steps that hang neighbours on the smallest node in sight: first each node's
    larger neighbours, then its smaller ones. It ends, after about log(nodes) rounds, when every
    node hangs directly on its component's smallest. Each round is two aggregations and joins of
    link rows; nothing is gathered by node, so a node with very many links is no special case. The
    number of tasks follows the links: with one for every shuffle partition, each round of a small
    graph would leave more files than data.
    """
    edges = materialize(links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    before = _fingerprint(edges)
    tasks = before[0] // TASK_LINKS + TASKS
    edges = edges.coalesce(tasks)
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = both.join(_smallest(both), "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.where("u <> v").coalesce(tasks).distinct().coalesce(tasks)
        least = _smallest(large)
        small = large.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = materialize(small.unionByName(least.select("u", F.col("m").alias("v"))).where("u <> v").coalesce(tasks).distinct().coalesce(tasks))
        now = _fingerprint(edges)
        if now == before:
            break
        before = now
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
