"""Near-duplicate embeddings: a small-world graph for each shard, searched by all vectors."""

from __future__ import annotations

import pickle

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumops.llm.components import components
from forumops.llm.small_worlds import SmallWorld, close_pairs
from forumops.llm.vectors import is_usable, matrix
from forumops.runtime import materialize
from forumops.sources.tables import read_table

#: Vectors in one graph, vectors that search it in one task, and pairs verified at a time.
SHARD_ROWS, QUERY_ROWS, PAIRS = 20_000, 20_000, 1 << 16


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _joining(group: np.ndarray, a: np.ndarray, b: np.ndarray) -> list[tuple[int, int]]:
    """Those of the links a - b that join two groups of nodes, each written between two members.

    ``group`` has for each node one member of its group, and is brought up to date.
    """
    new = []
    apart = group[a] != group[b]
    for pair in np.unique(group[a[apart]] * len(group) + group[b[apart]]).tolist():
        x, y = (group[node] for node in divmod(pair, len(group)))
        if x != y:
            group[group == x] = y
            new.append((int(x), int(y)))
    return new


def near_vectors(table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", group_col: str = "label", least: float = 0.98) -> DataFrame:
    """(id, n_links, component_id, kept): one row per vector, linked at a cosine of ``least`` or more.

    Vectors are compared within their group and only with those of equal dimension. Null groups,
    and vectors that are null, empty, zero or hold a null or non-finite component, have no links.
    ``n_links`` counts the other vectors linked directly, ``component_id`` is the smallest id
    reachable by links, ``kept`` marks it. Equal vectors are searched once and counted in full.
    Ids must be distinct longs; other columns are not read.
    """
    rows = table.select(F.col(id_col).cast("long").alias("id"), F.col(group_col).cast("string").alias("label"), F.col(vector_col).cast("array<double>").alias("vector"))
    usable = is_usable(F.col("vector")) & F.exists("vector", lambda x: x != 0) & F.col("label").isNotNull()
    classes = materialize(rows.where(usable).groupBy("label", "vector").agg(F.min("id").alias("id"), F.count("*").alias("n")))
    group = ["label", "width"]
    sized = classes.withColumn("width", F.size("vector"))
    counts = sized.groupBy(group).agg(
        F.ceil(F.count("*") / SHARD_ROWS).cast("int").alias("shards"), F.ceil(F.count("*") / QUERY_ROWS).cast("int").alias("blocks"))
    placed = sized.join(counts, group).withColumns({
        "shard": F.pmod(F.xxhash64("id"), "shards").cast("int"), "block": F.pmod(F.xxhash64("id", F.lit(1)), "blocks").cast("int")})

    def build(part: pd.DataFrame) -> pd.DataFrame:
        vectors = _unit(matrix(part["vector"], int(part["width"].iloc[0])))
        stored = pickle.dumps((SmallWorld(vectors), part["id"].to_numpy(), part["n"].to_numpy(), vectors))
        return part.iloc[:1][["label", "width", "shard", "blocks"]].assign(graph=stored)

    graphs = materialize(placed.groupBy("label", "width", "shard").applyInPandas(build, "label string, width int, shard int, blocks int, graph binary"))
    columns = ["label", "width", "shard", "block", "id", "vector", "graph"]
    upto = lambda name: F.explode(F.sequence(F.lit(0), F.col(name) - 1))
    asked = placed.withColumn("graph", F.lit(None).cast("binary")).withColumn("shard", upto("shards")).select(columns)
    given = graphs.withColumns({"id": F.lit(None).cast("long"), "vector": F.lit(None).cast("array<double>"), "block": upto("blocks")}).select(columns)

    def search(part: pd.DataFrame) -> pd.DataFrame:
        stored = part["graph"].notna()
        graph, ids, n, vectors = pickle.loads(part.loc[stored, "graph"].iloc[0])
        part = part[~stored]
        own, queries = part["id"].to_numpy(dtype=np.int64), _unit(matrix(part["vector"], int(part["width"].iloc[0])))
        every = np.unique(np.concatenate([own, ids]))
        asking, asked_for = np.searchsorted(every, own), np.searchsorted(every, ids)
        links, group, new = np.zeros(len(own), dtype=np.int64), np.arange(len(every)), []
        stands = np.full(len(every), -1)
        stands[asked_for] = np.arange(len(ids))
        for rows, near in close_pairs(graph, queries, stands[asking], least):
            for at in range(0, len(rows), PAIRS):
                i, j = rows[at: at + PAIRS], near[at: at + PAIRS]
                sure = (own[i] != ids[j]) & (np.einsum("nd,nd->n", queries[i], vectors[j]) >= least)
                i, j = i[sure], j[sure]
                np.add.at(links, i, n[j])
                new += _joining(group, asking[i], asked_for[j])
        joining = pd.DataFrame([(every[a], 0, every[b]) for a, b in new], columns=["id", "links", "other"], dtype=np.int64)
        return pd.concat([pd.DataFrame({"id": own, "links": links, "other": own}), joining])

    found = materialize(asked.unionByName(given).groupBy("label", "width", "shard", "block").applyInPandas(search, "id long, links long, other long"))
    joined = components(found.where("id <> other").select(F.col("id").alias("a"), F.col("other").alias("b")))
    direct = found.groupBy("id").agg(F.sum("links").alias("links"))
    classes = classes.join(direct, "id").join(joined.withColumnRenamed("node", "id"), "id", "left").select(
        "label", "vector", (F.col("links") + F.col("n") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    return rows.join(classes, ["label", "vector"], "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "id").alias("component_id"),
        (F.coalesce("component_id", "id") == F.col("id")).alias("kept"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embeddings with the same label and a cosine of 0.98 or more, and the one to keep."""
    return near_vectors(read_table(spark, data_dir, "embeddings"))
