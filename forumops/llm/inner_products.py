"""Exact search for the largest inner products, with most candidates never fully multiplied.

Candidates are ordered by descending length. A rotation by the singular vectors of all candidates
moves most of every vector into its first components. By the Cauchy-Schwarz inequality the product
over the first components plus the product of the two remaining lengths bounds an inner product from
above; only candidates whose bound reaches a query's current k-th best score are multiplied further.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forumops.llm.vectors import is_usable, matrix
from forumops.runtime import materialize
from forumops.sources.tables import read_table

#: Rows of one block of candidates and of queries, and candidates compared at a time.
CANDIDATE_ROWS, QUERY_ROWS, STEP = 50_000, 2_000, 1_024


def _rotation(vectors: DataFrame, width: int) -> np.ndarray:
    """Right singular vectors of all vectors, from sums of ``width`` * ``width`` products."""
    def products(batches):
        total = np.zeros((width, width))
        for rows in batches:
            x = matrix(rows["vector"], width)
            x /= np.maximum(np.abs(x).max(initial=0), 1)
            total += x.T @ x
        yield pd.DataFrame({"row": np.arange(width), "sums": list(total)})

    rows = vectors.select("vector").mapInPandas(products, "row int, sums array<double>").groupBy("row").agg(
        *[F.sum(F.col("sums")[k]).alias(f"c{k}") for k in range(width)]).orderBy("row").collect()
    return np.linalg.eigh(np.array([r[1:] for r in rows]))[1][:, ::-1]


def best_products(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, rotation: np.ndarray,
                  k: int, floor: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row of the query, id and score of each query's ``k`` best candidates, itself excluded.

    Integer vectors; ``floor`` is a score that a query's k-th best is known to reach. Candidates
    that end up below it may be missing or present. Ties go to the smaller id.
    """
    order = np.lexsort((ids, -np.linalg.norm(vectors.astype(np.float64), axis=1)))
    vectors, ids = vectors[order], ids[order]
    q, x = queries @ rotation, vectors @ rotation
    head = max(1, queries.shape[1] // 4)
    q_norm, x_norm = np.linalg.norm(q, axis=1), np.linalg.norm(x, axis=1)
    q_rest, x_rest = np.linalg.norm(q[:, head:], axis=1), np.linalg.norm(x[:, head:], axis=1)
    least = floor.astype(np.float64).copy()
    rows, found, scores = (np.zeros(0, dtype=np.int64) for _ in range(3))
    for at in range(0, len(ids), STEP):
        part = slice(at, at + STEP)
        slack = 1e-9 * q_norm * x_norm[at] + 1e-6  # rounding of the bounds
        open_rows = np.flatnonzero(q_norm * x_norm[at] + slack >= least)
        if not len(open_rows):
            break
        sums = q[open_rows, :head] @ x[part, :head].T
        need = (least - slack)[open_rows, None]
        near = at + np.flatnonzero((sums + q_rest[open_rows, None] * x_rest[None, part] >= need).any(axis=0))
        # Candidates within reach of some query get their remaining sums; pairs still in reach, whole-number products.
        sums = sums[:, near - at] + q[open_rows, head:] @ x[near, head:].T
        sums[ids[None, near] == query_ids[open_rows, None]] = -np.inf
        if at == 0 and len(near) >= k:
            need = np.maximum(need, np.partition(sums, -k, axis=1)[:, -k, None] - 2 * slack[open_rows, None])
        i, j = np.nonzero((sums >= need) & (sums > -np.inf))
        i, j = open_rows[i], near[j]
        exact = np.concatenate([np.einsum("nd,nd->n", queries[i[a: a + 65536]], vectors[j[a: a + 65536]]) for a in range(0, max(1, len(i)), 65536)])
        rows, found, scores = np.concatenate([rows, i]), np.concatenate([found, ids[j]]), np.concatenate([scores, exact])
        order = np.lexsort((found, -scores, rows))
        rows, found, scores = rows[order], found[order], scores[order]
        place = np.arange(len(rows)) - np.searchsorted(rows, rows)
        full = rows[place == k - 1]
        least[full] = np.maximum(least[full], scores[place == k - 1])
        rows, found, scores = rows[place < k], found[place < k], scores[place < k]
    return rows, found, scores


def _level(length: Column) -> Column:
    """Classes of similar length, at most about 1,500 for any data: -1 for 0, else 32 to each factor e."""
    return F.when(length >= 1, F.floor(F.log(length) * 32)).otherwise(-1).cast("int")


def length_blocks(counts: dict[int, int]) -> list[tuple[int, int, int]]:
    """(level, first block, number of blocks) by descending level.

    Neighbouring levels share their blocks until these have ``CANDIDATE_ROWS`` vectors; a level with very
    many is dealt over several blocks.
    """
    spots, start, together, rows = [], 0, [], 0
    for level in sorted(counts, reverse=True):
        together.append(level)
        rows += counts[level]
        if rows >= CANDIDATE_ROWS or level == min(counts):
            parts = rows // (2 * CANDIDATE_ROWS) + 1
            spots += [(each, start, parts) for each in together]
            start, together, rows = start + parts, [], 0
    return spots


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """(query_id, rank, id, score): the ``k`` largest inner products of each query.

    Both tables have (id long, vector array<long>) without nulls, and distinct ids; a query's own
    id is no candidate. Shorter vectors count as ending in zeros. Scores must fit a long. Ties rank
    the smaller id first; with fewer candidates than ``k`` all are returned.
    """
    found = "query_id long, id long, score long"
    width = max(t.agg(F.max(F.size("vector"))).first()[0] or 0 for t in (vectors, queries))
    if not width or vectors.isEmpty():
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, id long, score long")
    rotation = _rotation(vectors, width)
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x.cast("double")))
    vectors = vectors.withColumn("length", length)
    query_blocks = queries.count() // QUERY_ROWS + 1
    # Blocks by descending length: the first one gives every query a high score to beat.
    vectors = vectors.withColumn("level", _level(F.col("length")))
    spots = length_blocks({r[0]: r[1] for r in vectors.groupBy("level").count().collect()})
    levels = F.broadcast(vectors.sparkSession.createDataFrame(spots, "level int, start int, parts int"))
    # Many equal lengths must not fill one block without bound.
    place = F.col("start") + F.pmod(F.xxhash64("id"), F.col("parts"))
    vectors = vectors.join(levels, "level").select("id", "vector", place.cast("int").alias("block"), F.lit(None).cast("long").alias("least"))
    queries = queries.select("id", "vector", length.alias("length"), F.pmod(F.xxhash64("id"), F.lit(query_blocks)).cast("int").alias("query_block"))
    columns = ["block", "query_block", "id", "vector", "least"]

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        asked, given = rows[rows["least"].notna()], rows[rows["least"].isna()]
        if not len(asked) or not len(given):
            return pd.DataFrame({"query_id": [], "id": [], "score": []}, dtype=np.int64)
        ids = asked["id"].to_numpy()
        at, near, scores = best_products(matrix(asked["vector"], width, np.int64), ids, matrix(given["vector"], width, np.int64),
                                         given["id"].to_numpy(), rotation, k, asked["least"].to_numpy())
        return pd.DataFrame({"query_id": ids[at], "id": near, "score": scores})

    def meet(asked: DataFrame, start: int, end: Column) -> DataFrame:
        """Each query with the blocks of candidates from ``start`` to before ``end``."""
        asked = asked.where(end > start).withColumn("block", F.explode(F.sequence(F.lit(start), end - 1))).select(*columns)
        every = F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1)))
        given = vectors.where(F.col("block") < first if start == 0 else F.col("block") >= start).withColumn("query_block", every).select(*columns)
        return asked.unionByName(given).groupBy("block", "query_block").applyInPandas(search, found)

    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    lowest, first = F.lit(-(2**62)), spots[0][2]
    results = materialize(meet(queries.withColumn("least", lowest), 0, F.lit(first)))
    if spots[-1][1] > 0:
        ranked = results.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") == k)
        least = ranked.select(F.col("query_id").alias("id"), F.col("score").alias("least"))
        # By the Cauchy-Schwarz inequality, vectors shorter than this can't reach the query's score.
        shortest = F.when(F.col("least") > 0, _level(F.col("least") / F.col("length")) - 1).otherwise(-1)
        asked = queries.join(least, "id", "left").withColumn("least", F.coalesce("least", lowest)).withColumn("shortest", shortest)
        ends = [(level, max((start + parts for other, start, parts in spots if other >= level), default=0)) for level in range(-2, spots[0][0] + 1)]
        ends = F.broadcast(vectors.sparkSession.createDataFrame(ends, "shortest int, end int"))
        results = results.unionByName(meet(asked.join(ends, "shortest"), first, F.col("end")))
    return results.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def embedding_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 embeddings with the largest inner product for every twentieth one, each component
    taken as a whole number of 64ths."""
    rows = read_table(spark, data_dir, "embeddings").where(is_usable(F.col("embedding")))
    scaled = F.transform(F.col("embedding").cast("array<double>"), lambda x: F.floor(x * 64).cast("long"))
    vectors = rows.select(F.col("vec_id").cast("long").alias("id"), scaled.alias("vector"))
    found = top_products(vectors, vectors.where("id % 20 = 0"))
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")
