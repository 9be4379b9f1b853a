"""Text quality from graded ratings: an ordinal regression with cumulative links.

One weight for each hashed word and byte run is shared by all grades; ordered thresholds cut the
resulting score into grades: P(grade > k) = sigmoid(score - threshold k). That gives each text an
expected grade and the probability that it reaches the highest grade, by which texts are selected.
The model is fitted by stochastic gradient descent on a bounded sample of rated texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumops.llm.text_bytes import run_counts, word_buckets
from forumops.sources.tables import read_table

WORDS, RUNS, RUN_WEIGHT = 1 << 16, 1 << 10, 30.0


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def features(column: pa.Array):
    """For each text the buckets of its distinct words, and the shares of its three-byte runs."""
    for words, runs in zip(word_buckets(column, WORDS), run_counts(column, RUNS, (3,)), strict=True):
        yield words, (RUN_WEIGHT * runs / max(1, runs.sum())).astype(np.float32)


@dataclass
class GradeModel:
    weights: np.ndarray
    thresholds: np.ndarray
    #: Texts below this probability of the highest grade are rejected.
    least: float

    def score(self, words: np.ndarray, runs: np.ndarray) -> float:
        return float(self.weights[words].sum() + self.weights[WORDS:] @ runs)

    def above(self, scores: np.ndarray) -> np.ndarray:
        """P(grade > k) for each text and each grade k but the highest."""
        return sigmoid(np.asarray(scores, dtype=np.float64)[:, None] - self.thresholds)


def fit(words: list[np.ndarray], runs: np.ndarray, grades: np.ndarray, epochs: int = 20, rate: float = 0.1,
        shrink: float = 1e-3, lost: float = 0.003, seen_in: int = 5, seed: int = 1) -> GradeModel:
    """Fit on texts' features and grades 0, 1, ...; every fifth text only sets the rejection.

    Words in fewer than ``seen_in`` texts are ignored. ``lost`` is the share of the texts with the
    highest grade that rejection may cost.
    """
    rnd = np.random.default_rng(seed)
    order = rnd.permutation(len(grades))
    held, rest = (order[::5], np.delete(order, np.s_[::5])) if len(order) >= 50 else (order, order)
    seen = np.bincount(np.concatenate([words[i] for i in rest]), minlength=WORDS)
    common = seen >= seen_in
    top = int(grades.max())
    weights, size = np.zeros(WORDS + runs.shape[1]), np.full(WORDS + runs.shape[1], 1e-4)
    thresholds, moved = np.linspace(-1, 1, top) if top > 1 else np.zeros(top), np.full(top, 1e-4)
    used = [w[common[w]] for w in words]
    for _ in range(epochs):
        rnd.shuffle(rest)
        for at in range(0, len(rest), 32):
            rows = rest[at: at + 32]
            y, one = grades[rows], np.arange(len(rows))
            at_word, row = np.concatenate([used[i] for i in rows]), np.repeat(one, [len(used[i]) for i in rows])
            scores = np.bincount(row, weights=weights[at_word], minlength=len(rows)) + runs[rows] @ weights[WORDS:]
            # P(grade > -1) = 1 and P(grade > top) = 0 stand at the ends.
            above = np.pad(sigmoid(scores[:, None] - thresholds), ((0, 0), (1, 1)), constant_values=((0, 0), (1, 0)))
            slope = above * (1 - above)
            chance = np.maximum(above[one, y] - above[one, y + 1], 1e-9)
            push = (slope[one, y] - slope[one, y + 1]) / chance
            step = np.concatenate([np.bincount(at_word, weights=push[row], minlength=WORDS), push @ runs[rows]]) / len(rows) - shrink * weights
            size += step * step
            weights += rate * step / np.sqrt(size)
            k = np.arange(top)
            lift = ((y[:, None] == k).astype(int) - (y[:, None] == k + 1)) * slope[:, 1:-1] / chance[:, None]
            lift = lift.mean(axis=0)
            moved += lift * lift
            thresholds = np.sort(thresholds + rate * lift / np.sqrt(moved))
    weights[:WORDS][~common] = 0
    model = GradeModel(weights, thresholds, 0.0)
    best = [i for i in held if grades[i] == top]
    if best and top:
        model.least = min(0.5, float(np.quantile(model.above([model.score(used[i], runs[i]) for i in best])[:, -1], lost)))
    return model


def train(docs: DataFrame, ratings: DataFrame, id_col: str = "doc_id", text_col: str = "text", rows: int = 6000) -> GradeModel | None:
    """Fit on at most ``rows`` rated texts; ``ratings`` has (id, grade), grades from 0.

    Null texts and grades are left out. Without two different grades there is no model.
    """
    rated = ratings.select(F.col(id_col).alias("id"), F.col("grade").cast("int").alias("grade")).dropna()
    sample = docs.where(F.col(text_col).isNotNull()).select(F.col(id_col).alias("id")).join(rated, "id").orderBy(F.xxhash64("id"), "id", "grade").limit(rows)

    def describe(batches):
        for batch in batches:
            words, runs = zip(*features(batch["text"]), strict=True) if batch.num_rows else ((), ())
            yield pa.RecordBatch.from_arrays(
                [batch["id"].cast(pa.string()), batch["grade"], pa.array([w.astype(np.int32).tobytes() for w in words], pa.binary()),
                 pa.array([r.tobytes() for r in runs], pa.binary())], ["id", "grade", "words", "runs"])

    chosen = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(sample), "id")
    found = chosen.mapInArrow(describe, "id string, grade int, words binary, runs binary").collect()
    if len({r.grade for r in found}) < 2:
        return None
    found.sort(key=lambda r: (r.id, r.grade))
    return fit([np.frombuffer(r.words, np.int32) for r in found], np.stack([np.frombuffer(r.runs, np.float32) for r in found]),
               np.array([r.grade for r in found]))


def grade(docs: DataFrame, model: GradeModel | None, text_col: str = "text") -> DataFrame:
    """``docs`` with ``expected_grade``, ``p_best`` and ``accepted`` added or replaced.

    ``p_best`` is the probability of the highest grade. Null and empty texts are graded as texts
    without words. Without a model both numbers are null and every text is accepted.
    """
    docs = docs.drop("expected_grade", "p_best", "accepted")
    if model is None:
        return docs.withColumns({"expected_grade": F.lit(None).cast("double"), "p_best": F.lit(None).cast("double"), "accepted": F.lit(True)})
    schema = docs.withColumns({"expected_grade": F.lit(0.0), "p_best": F.lit(0.0), "accepted": F.lit(True)}).schema

    def run(batches):
        for batch in batches:
            above = model.above([model.score(*f) for f in features(batch[text_col])])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(above.sum(axis=1)), pa.array(above[:, -1]), pa.array(above[:, -1] >= model.least)],
                [f.name for f in schema])

    return docs.mapInArrow(run, schema)


def document_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """(doc_id, grade): one point for good writing and one for the absence of abuse."""
    return read_table(spark, data_dir, "labels").select("doc_id", (F.col("quality") + 1 - F.col("toxic")).alias("grade"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's expected grade, its chance of the best grade, and whether to keep it."""
    docs = read_table(spark, data_dir, "documents")
    return grade(docs.select("doc_id", "text"), train(docs, document_ratings(spark, data_dir))).drop("text")
