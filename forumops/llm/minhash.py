"""Near-duplicate texts by MinHash bands, sequential Bayesian pruning and exact verification.

1. Each text becomes the set of its word runs and a signature of 128 minimum hashes. Texts with
   equal sets are one class from here on.
2. Classes that share a band of minimum hashes are candidates. Bands are as long as the threshold
   allows: two texts at the threshold share none with probability 0.0001 or less (at 85 %, 21 bands of
   6 hashes). Every bucket hangs its members on its smallest one; members whose signature shows some
   likeness to it form families (connected components).
3. Families are compared in blocks of bounded size, and between blocks only where candidates are not
   connected yet. Signatures are compared 16 hashes at a time; a pair is dropped once the posterior probability that it reaches the
   threshold falls below ``miss``. Surviving pairs are verified on their full sets, unless links
   found before already connect them. Only links that connect something new leave the task, so
   the number of rows stays in proportion to the texts, not to the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import lgamma

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forumops.llm.components import components
from forumops.llm.text_bytes import mix, shingle_sets
from forumops.operators import bloom
from forumops.runtime import materialize
from forumops.sources.tables import read_table

HASHES, BATCH = 128, 16
#: Share of equal minimum hashes, of the threshold, above which a text joins the family of a bucket's first text.
LIKE = 0.47
#: Bytes of shingle sets, and texts, that one block of a family may hold.
BLOCK_BYTES, BLOCK_TEXTS = 8 << 20, 512
#: Bits for each id in a filter of wanted ids, and the most bits that such a filter may have.
ID_BITS, MOST_BITS = 16, 1 << 27
#: Pairs by which a component of a large family is compared first; what they miss is found later.
NEAREST = 16

_A = mix(np.arange(1, HASHES + 1, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)
_B = mix(np.arange(1001, HASHES + 1001, dtype=np.uint64)).astype(np.uint32)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The minimum of each of the hash functions over a non-empty set of shingle hashes."""
    low = np.full(HASHES, 2**32 - 1, dtype=np.uint32)
    for at in range(0, len(shingles), 1024):
        part = (shingles[at: at + 1024] >> np.uint64(32)).astype(np.uint32)
        np.minimum(low, (_A[:, None] * part[None, :] + _B[:, None]).min(axis=1), out=low)
    return low


def band_rows(threshold: float, miss: float) -> int:
    """The most hashes in a band with which a pair at ``threshold`` shares no band with probability
    ``miss`` at most."""
    return max([r for r in range(1, HASHES + 1) if (1 - threshold**r) ** (HASHES // r) <= miss], default=1)


@lru_cache(maxsize=16)
def fewest_matches(threshold: float, miss: float) -> tuple[int, ...]:
    """For 16, 32, ... compared hashes, the fewest equal ones with which a pair stays.

    With a uniform prior, the similarity of a pair with m of n equal hashes is distributed as
    Beta(m + 1, n - m + 1); a pair goes once its mass from ``threshold`` up is below ``miss``.
    """
    grid = (np.arange(20_000) + 0.5) / 20_000
    least = []
    for n in range(BATCH, HASHES + 1, BATCH):
        for m in range(n + 1):
            log = lgamma(n + 2) - lgamma(m + 1) - lgamma(n - m + 1) + m * np.log(grid) + (n - m) * np.log1p(-grid)
            if np.exp(log)[grid >= threshold].mean() * (1 - threshold) >= miss:
                break
        least.append(m)
    return tuple(least)


def plausible_pairs(left: np.ndarray, right: np.ndarray, threshold: float, miss: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows of two signature tables that share a band and survive the sequential comparison, and
    their numbers of equal hashes."""
    banded, rows = np.zeros((len(left), len(right)), dtype=bool), band_rows(threshold, miss)
    for b in range(0, HASHES // rows * rows, rows):
        same = left[:, b, None] == right[None, :, b]
        for k in range(b + 1, b + rows):
            same &= left[:, k, None] == right[None, :, k]
        banded |= same
    i, j = np.nonzero(banded)
    equal = np.zeros(len(i), dtype=np.int64)
    # Eight comparisons at a tenth of ``miss`` lose fewer pairs at the threshold than ``miss``.
    for step, least in enumerate(fewest_matches(threshold, miss / 10)):
        batch = slice(step * BATCH, (step + 1) * BATCH)
        equal += (left[i, batch] == right[j, batch]).sum(axis=1)
        keep = equal >= least
        i, j, equal = i[keep], j[keep], equal[keep]
    return i, j, equal


class Sets:
    """Disjoint sets of row numbers."""

    def __init__(self, size: int):
        self.parent = list(range(size))

    def find(self, x: int) -> int:
        while self.parent[x] != x:
            self.parent[x] = x = self.parent[self.parent[x]]
        return x

    def join(self, x: int, y: int) -> None:
        self.parent[self.find(x)] = self.find(y)


def _links(ids: list[int], labels: list[int], sets: list[np.ndarray], first: np.ndarray, percent: int, miss: float) -> Iterator[tuple[int, int]]:
    """Links that connect the texts of one cell, or with ``first`` mixed those of its two sides. Texts
    with equal labels count as connected already."""
    signatures = np.stack([signature(s) for s in sets])
    rows = [np.flatnonzero(first), np.flatnonzero(~first)]
    left, right = rows if len(rows[0]) and len(rows[1]) else (np.arange(len(ids)), np.arange(len(ids)))
    i, j, equal = plausible_pairs(signatures[left], signatures[right], percent / 100, miss)
    i, j = left[i], right[j]
    once = (i < j) | (len(left) < len(ids))
    i, j, equal = i[once], j[once], equal[once]
    joined, seen = Sets(len(ids)), {}
    for k, label in enumerate(labels):
        joined.join(k, seen.setdefault(label, k))
    for k in np.argsort(-equal, kind="stable").tolist():
        a, b = int(i[k]), int(j[k])
        if joined.find(a) != joined.find(b):
            common = len(np.intersect1d(sets[a], sets[b], assume_unique=True))
            if 100 * common >= percent * (len(sets[a]) + len(sets[b]) - common):
                joined.join(a, b)
                yield ids[a], ids[b]


def wanted(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """The ``rows`` whose id is in ``ids``, and very few others. Neither texts nor signatures are moved
    for it: a Bloom filter of the ids, of bounded size, goes to the tasks that read the rows. An id may
    stand in many places; it enters the filter once."""
    ids = materialize(ids.select("id").distinct())
    bits = min(max(ids.count() * ID_BITS, 1 << 10), MOST_BITS)
    return bloom.bloom_filter_rows(rows, "id", bloom.build_bloom(ids, "id", bits, 4), bits, 4)


def compare(docs: DataFrame, places: DataFrame, size: int, percent: int, miss: float) -> DataFrame:
    """Links (a, b) found among the texts that meet in a cell.

    ``places`` has (id, label, cell, first, task): a text may be in several cells, and all cells of one
    ``task`` are handled together.
    """
    columns = ["id", "label", "cell", "first", "task"]

    def sets(batches):
        for batch in batches:
            shingles = pa.array([s.tobytes() for s in shingle_sets(batch["text"], size)], pa.binary())
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in columns), shingles], [*columns, "shingles"])

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        for _, cell in rows.groupby("cell", sort=False):
            if len(cell) > 1:
                own = [np.frombuffer(s, dtype=np.uint64) for s in cell["shingles"]]
                found += _links(cell["id"].tolist(), cell["label"].tolist(), own, cell["first"].to_numpy(dtype=bool), percent, miss)
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    places = materialize(places)
    full = wanted(docs, places).join(places, "id").select(*columns, "text").mapInArrow(sets, "id long, label long, cell long, first boolean, task long, shingles binary")
    return materialize(full.groupBy("task").applyInPandas(link, "a long, b long"))


def alike(pairs: DataFrame, classes: DataFrame, share: float) -> DataFrame:
    """The ``pairs`` (id, head, ...) with at least ``share`` of their minimum hashes equal, and that share as ``equal``."""
    names = pairs.columns

    def keep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            if len(rows):
                a, b = (np.frombuffer(b"".join(rows[c]), dtype=np.uint32).reshape(-1, HASHES) for c in ("a", "b"))
                rows = rows[names].assign(equal=(a == b).mean(axis=1))
                yield rows[rows["equal"] >= share]

    pairs = materialize(pairs)
    ends = wanted(classes.select("id", "signature"), pairs.select("id").unionByName(pairs.select(F.col("head").alias("id"))))
    signed = pairs.join(ends.select("id", F.col("signature").alias("a")), "id").join(
        ends.select(F.col("id").alias("head"), F.col("signature").alias("b")), "head")
    return signed.mapInPandas(keep, ", ".join(f"{c} long" for c in names) + ", equal double")


def _parts(texts: Column, shingles: Column) -> Column:
    """How many parts of bounded size some texts need."""
    return F.greatest(F.ceil(F.greatest(shingles * 8 / BLOCK_BYTES, texts / BLOCK_TEXTS)), F.lit(1)).cast("int")


def _labelled(members: DataFrame, banded: DataFrame, links: DataFrame) -> DataFrame:
    """Each member once for every bucket, with the component that ``links`` put it in and its size."""
    known = members.join(components(links).select(F.col("node").alias("id"), F.col("component").alias("label")), "id", "left")
    known = materialize(known.withColumn("label", F.coalesce("label", "id")))
    weights = known.groupBy("label").agg(F.count("*").alias("weight"))
    return materialize(known.join(weights, "label").join(banded, "id"))


def links_between_blocks(docs: DataFrame, classes: DataFrame, members: DataFrame, banded: DataFrame, links: DataFrame,
                         size: int, percent: int, miss: float) -> DataFrame:
    """All links of large families, given those inside their blocks.

    First, each component is compared with others that it shares buckets with, by the ``NEAREST`` pairs of
    texts that are most alike, which joins most copies of one text. Then a text visits another block only if that holds a candidate in a larger component
    than its own, so texts of the largest one stay where they are.
    """
    spots = _labelled(members, banded, links)
    some = spots.groupBy("family", "bucket", "label").agg(F.min("id").alias("id"))
    heads = some.groupBy("family", "bucket").agg(F.min(F.struct("label", "id")).alias("to"), F.count("*").alias("n")).where("n > 1")
    pairs = some.join(heads, ["family", "bucket"]).where("label <> to.label").select(
        "label", "id", F.col("to.id").alias("head")).distinct()
    nearest = Window.partitionBy("label").orderBy(F.desc("equal"), "id", "head")
    pairs = alike(pairs, classes, fewest_matches(percent / 100, miss / 10)[-1] / HASHES).withColumn("rank", F.row_number().over(nearest))
    pairs = materialize(pairs.where(F.col("rank") <= NEAREST).select("id", "head"))
    cell = F.xxhash64("id", "head").alias("cell")
    ends = pairs.select("id", cell, F.lit(True).alias("first")).unionByName(pairs.select(F.col("head").alias("id"), cell, F.lit(False).alias("first")))
    tasks = ends.join(members, "id").agg(_parts(F.count("*"), F.coalesce(F.sum("n_shingles"), F.lit(0)))).first()[0]
    ends = ends.select("id", F.col("id").alias("label"), "cell", "first", F.pmod("cell", F.lit(tasks)).cast("long").alias("task"))
    links = links.unionByName(compare(docs, ends, size, percent, miss))

    spots = _labelled(members, banded, links).withColumn("own", F.struct("weight", "label"))
    tops = materialize(spots.groupBy("family", "bucket", F.col("block").alias("at")).agg(F.max("own").alias("top")))
    peaks = tops.groupBy("family", "bucket").agg(F.max("top").alias("peak"))
    smaller = spots.join(peaks, ["family", "bucket"]).where(F.col("own") < F.col("peak"))
    visits = smaller.join(tops, ["family", "bucket"]).where((F.col("at") != F.col("block")) & (F.col("own") < F.col("top")))
    visits = materialize(visits.select("id", "label", "n_shingles", "family", "at").distinct())
    parties = visits.groupBy("family", "at").agg(_parts(F.count("*"), F.sum("n_shingles")).alias("parties"))
    visitors = visits.join(parties, ["family", "at"]).withColumns({"party": F.pmod(F.xxhash64("id"), "parties").cast("int"), "first": F.lit(False)})
    residents = spots.select("id", "label", "family", F.col("block").alias("at")).distinct().join(parties, ["family", "at"]).withColumns(
        {"party": F.explode(F.sequence(F.lit(0), F.col("parties") - 1)), "first": F.lit(True)})
    cell = F.xxhash64("family", "at", "party")
    met = [t.select("id", "label", cell.alias("cell"), "first", cell.alias("task")) for t in (visitors, residents)]
    return links.unionByName(compare(docs, met[0].unionByName(met[1]), size, percent, miss))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5,
                    percent: int = 80, miss: float = 1e-4) -> DataFrame:
    """(id, n_shingles, component_id, kept): one row per text; linked texts share a component.

    Texts are linked when 100 * common >= ``percent`` * united distinct runs of ``size`` words.
    ``component_id`` is the smallest id of the component, ``kept`` marks that text. Null, empty
    and wordless texts have no runs and are linked with nothing. Ids must be distinct longs;
    other columns of ``docs`` are not read.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))

    def describe(batches):
        for batch in batches:
            sizes, keys, signatures = [], [], []
            for s in shingle_sets(batch["text"], size):
                sizes.append(len(s))
                keys.append(f"{int(s.sum())}:{int(mix(s).sum())}" if len(s) else None)
                signatures.append(signature(s).tobytes() if len(s) else None)
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(sizes, pa.int64()), pa.array(keys, pa.string()), pa.array(signatures, pa.binary())], ["id", "n_shingles", "key", "signature"])

    texts = materialize(docs.mapInArrow(describe, "id long, n_shingles long, key string, signature binary"))
    classes = texts.where("n_shingles > 0").groupBy("key", "n_shingles").agg(F.min("id").alias("id"), F.min("signature").alias("signature"))
    classes = materialize(classes)

    rows = band_rows(percent / 100, miss)
    band = lambda b: F.xxhash64(F.lit(b), F.substring("signature", 4 * rows * b + 1, 4 * rows))
    banded = classes.select("id", F.explode(F.array(*map(band, range(HASHES // rows)))).alias("bucket"))
    shared = banded.groupBy("bucket").agg(F.min("id").alias("head"), F.count("*").alias("n")).where("n > 1")
    stars = banded.join(shared, "bucket").where("id <> head").select("id", "head").distinct()

    families = components(alike(stars, classes, LIKE * percent / 100).select(F.col("id").alias("a"), F.col("head").alias("b")))
    members = materialize(families.join(classes.select(F.col("id").alias("node"), "n_shingles"), "node"))
    sizes = members.groupBy("component").agg(_parts(F.count("*"), F.sum("n_shingles")).alias("blocks"), F.sum("n_shingles").alias("total"))
    total, most = sizes.agg(F.coalesce(F.sum("total"), F.lit(0)), F.max("blocks")).first()
    members = members.join(sizes, "component").select(F.col("node").alias("id"), F.col("component").alias("family"), "n_shingles", "blocks",
                                                      F.pmod(F.xxhash64("node"), "blocks").cast("int").alias("block"))

    # Small families share a task with others; each block of a large one has its own.
    cell = F.xxhash64("family", "block")
    task = F.when(F.col("blocks") == 1, F.pmod(cell, F.lit(total * 8 // BLOCK_BYTES + 1))).otherwise(cell)
    links = compare(docs, members.select("id", F.col("id").alias("label"), cell.alias("cell"), F.lit(True).alias("first"), task.alias("task")), size, percent, miss)
    if (most or 0) > 1:
        links = links_between_blocks(docs, classes, materialize(members.where("blocks > 1")), banded, links, size, percent, miss)
    linked = components(links)
    classes = classes.join(linked.withColumnRenamed("node", "id"), "id", "left").select(
        "key", F.col("n_shingles").alias("n"), F.coalesce("component", "id").alias("component_id"))
    return texts.join(classes, (texts["key"] == classes["key"]) & (texts["n_shingles"] == classes["n"]), "left").select(
        F.col("id").alias(id_col), "n_shingles", F.coalesce("component_id", "id").alias("component_id"),
        (F.coalesce("component_id", "id") == F.col("id")).alias("kept"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents whose sets of three-word runs overlap by 85 % or more, and the one to keep."""
    return near_duplicates(read_table(spark, data_dir, "documents"), size=3, percent=85)
