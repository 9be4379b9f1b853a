"""Language identification: averaged embeddings of hashed byte runs and a linear softmax.

A text is the average of the embeddings of its runs of two to four bytes. Embeddings and softmax
weights are fitted by stochastic gradient descent on a bounded sample of labelled texts. A part of
the sample is held back to calibrate the scores and to set the score below which a text is rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forumops.llm.text_bytes import run_counts
from forumops.sources.tables import read_table

BUCKETS, SIZES, WIDTH = 1 << 12, (2, 3, 4), 16
UNKNOWN = "und"


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def averages(column: pa.Array) -> np.ndarray:
    """The share of each bucket in each text's byte runs."""
    rows = [c / max(1, c.sum()) for c in run_counts(column, BUCKETS, SIZES, lower=True)]
    return np.array(rows, dtype=np.float32).reshape(-1, BUCKETS)


@dataclass
class LanguageModel:
    languages: list[str]
    #: Embeddings times softmax weights: averaging and this product may change places.
    weights: np.ndarray
    bias: np.ndarray
    #: Scores below this one are rejected.
    least: float

    def scores(self, shares: np.ndarray) -> np.ndarray:
        return softmax(shares @ self.weights + self.bias)


def fit(shares: np.ndarray, langs: list[str], epochs: int = 40, rate: float = 4.0, seed: int = 1) -> LanguageModel:
    """Fit on rows of ``averages`` and their languages; every fifth row only calibrates."""
    languages = sorted(set(langs))
    y = np.array([languages.index(x) for x in langs], dtype=np.int64)
    rnd = np.random.default_rng(seed)
    order = rnd.permutation(len(y))
    held, rest = (order[::5], np.delete(order, np.s_[::5])) if len(y) >= 50 else (order, order)
    # Frequent runs would drown the others: each bucket is measured by its usual size.
    scale = 1 / np.sqrt((shares[rest] ** 2).mean(axis=0) + 1e-6)
    x = shares * scale / np.sqrt(BUCKETS)
    embeddings = rnd.normal(0, 0.1, (BUCKETS, WIDTH)).astype(np.float32)
    out, bias = np.zeros((WIDTH, len(languages)), dtype=np.float32), np.zeros(len(languages), dtype=np.float32)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for at in range(0, len(rest), 32):
            rows = rnd.choice(rest, min(32, len(rest)), replace=False)
            mean = x[rows] @ embeddings
            wrong = softmax(mean @ out + bias)
            wrong[np.arange(len(rows)), y[rows]] -= 1
            wrong /= len(rows)
            back = x[rows].T @ (wrong @ out.T)
            out -= step * (mean.T @ wrong)
            bias -= step * wrong.sum(axis=0)
            embeddings -= step * back
    weights = (embeddings @ out) * (scale / np.sqrt(BUCKETS))[:, None]
    # One factor for all outputs makes the scores fit the share of right answers.
    raw = shares[held] @ weights + bias
    losses = {f: -np.log(softmax(raw * f)[np.arange(len(held)), y[held]] + 1e-9).mean() for f in np.geomspace(0.1, 5, 30)}
    factor = min(losses, key=losses.get)
    model = LanguageModel(languages, (weights * factor).astype(np.float32), (bias * factor).astype(np.float32), 0.0)
    scores = model.scores(shares[held])
    right = scores.max(axis=1)[scores.argmax(axis=1) == y[held]]
    model.least = min(0.5, float(np.quantile(right, 0.002))) if len(right) else 0.0
    return model


def train(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", rows: int = 2000) -> LanguageModel | None:
    """Fit on at most about ``rows`` labelled texts, as many of each language as there are.

    Rows without text or language are left out; without any others there is no model.
    """
    known = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"))
    languages = known.agg(F.count_distinct("lang")).first()[0]
    if not languages:
        return None
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id"))
    sample = known.select("*", place.alias("place")).where(F.col("place") <= max(1, rows // languages))
    chosen = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(sample), "id")

    def describe(batches):
        for batch in batches:
            shares = [averages(batch["text"].slice(k, 1)).astype(np.float16).tobytes() for k in range(batch.num_rows)]
            yield pa.RecordBatch.from_arrays([batch["lang"], batch["place"], pa.array(shares, pa.binary())], ["lang", "place", "shares"])

    found = chosen.select("text", "lang", "place").mapInArrow(describe, "lang string, place int, shares binary").collect()
    found.sort(key=lambda r: (r.lang, r.place, r.shares))
    return fit(np.stack([np.frombuffer(r.shares, np.float16) for r in found]).astype(np.float32), [r.lang for r in found])


def identify(docs: DataFrame, model: LanguageModel | None, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` (0 to 1) and ``accepted`` added or replaced.

    A text that is null or has no letter gets ``und``, score 0 and is not accepted. Without a model,
    every text gets ``und`` and score 0, and those with letters are accepted. Whole texts are read;
    nothing but the text is looked at.
    """
    docs = docs.drop("lang_pred", "score", "accepted")
    letters = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))
    if model is None:
        return docs.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0), "accepted": letters})

    def run(batches):
        for batch in batches:
            *columns, lettered = batch.columns
            parts = [model.scores(averages(batch[text_col].slice(at, 250))) for at in range(0, max(1, batch.num_rows), 250)]
            scores = np.concatenate(parts)
            ok = np.array(lettered.to_pylist(), dtype=bool)
            best = np.where(ok, scores.max(axis=1), 0.0)
            langs = np.where(ok, np.array(model.languages, dtype=object)[scores.argmax(axis=1)], UNKNOWN)
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(langs, pa.string()), pa.array(best, pa.float64()), pa.array(ok & (best >= model.least))],
                [f.name for f in schema])

    schema = docs.withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0), "accepted": F.lit(True)}).schema
    return docs.select("*", letters.alias("_letters")).mapInArrow(run, schema)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document. A fourth of the documents, chosen by a checksum
    of their ids, is held out from training to measure accuracy."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = train(docs.where(~held_out))
    return identify(docs.select("doc_id", "text", held_out.alias("held_out")), model).drop("text")
