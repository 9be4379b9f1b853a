"""Seeded random comments whose text is drawn from the words of a prose vocabulary.

Every value is a hash of (seed, row number, field), so the same arguments give the same
rows on any cluster layout. Words are drawn in proportion to their frequency: each token
occurrence of the vocabulary has one index, and a draw picks an index uniformly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forumops.functions.text import WHITESPACE_CLASS

# Generated times lie in [2008-01-01T00:00:00.000, 2017-01-01T00:00:00.000), whole milliseconds.
TIME_START = "2008-01-01 00:00:00"
TIME_SPAN_MS = 283_996_800_000  # milliseconds from 2008-01-01 to 2017-01-01

ID_RANGE = 100_000
POST_RANGE = 10_000
SCORE_RANGE = 100
MAX_WORDS = 30


def _draw(seed: int, row: Column, field: str, n: int | Column, *extra: Column) -> Column:
    """A uniform integer in [0, n) from a hash of (seed, row, field, extra...)."""
    h = F.xxhash64(F.lit(seed), row, F.lit(field), *extra)
    return F.pmod(h, n if isinstance(n, Column) else F.lit(n))


def vocabulary_tokens(vocab_lines: DataFrame, line_no: str = "line_no", line: str = "line") -> DataFrame:
    """(idx, word): every white-space-separated token occurrence with a dense index from 0.

    Lines are numbered in order; only the per-line token counts pass through the single-task
    running sum that turns them into offsets.
    """
    tokens = vocab_lines.select(
        F.col(line_no).alias("line_no"),
        F.posexplode(F.array_remove(F.split(F.col(line), WHITESPACE_CLASS + "+"), "")).alias("pos", "word"),
    )
    per_line = tokens.groupBy("line_no").agg(F.count(F.lit(1)).alias("n"))
    offsets = per_line.select(
        "line_no",
        (F.sum("n").over(Window.orderBy("line_no").rowsBetween(Window.unboundedPreceding, -1))).alias("offset"),
    ).fillna(0, subset=["offset"])
    return tokens.join(offsets, "line_no").select(
        (F.col("offset") + F.col("pos")).cast("long").alias("idx"), "word"
    )


def generate_comments(spark: SparkSession, vocab_lines: DataFrame, partitions: int = 1,
                      rows_per_partition: int = 1000, seed: int = 0) -> DataFrame:
    """Exactly ``partitions * rows_per_partition`` random comments.

    Id and UserId lie in [0, 100000), PostId in [0, 10000), Score in [0, 100); Text holds 1 to
    30 vocabulary words joined by single spaces; CreationDate lies in [2008, 2017) with whole
    milliseconds. Ids may repeat.
    """
    tokens = vocabulary_tokens(vocab_lines)
    n_tokens = tokens.agg(F.count(F.lit(1))).scalar()
    total = partitions * rows_per_partition
    rows = spark.range(0, total, 1, numPartitions=partitions).withColumnRenamed("id", "row")
    r = F.col("row")
    base = rows.select(
        "row",
        _draw(seed, r, "Id", ID_RANGE).alias("Id"),
        _draw(seed, r, "PostId", POST_RANGE).alias("PostId"),
        _draw(seed, r, "Score", SCORE_RANGE).cast("int").alias("Score"),
        F.timestamp_add("MILLISECOND", _draw(seed, r, "CreationDate", TIME_SPAN_MS),
                        F.to_timestamp_ntz(F.lit(TIME_START))).alias("CreationDate"),
        _draw(seed, r, "UserId", ID_RANGE).alias("UserId"),
        (_draw(seed, r, "words", MAX_WORDS) + 1).alias("n_words"),
    )
    # One row per drawn word, joined to the vocabulary by index, then regrouped per comment
    # (at most 30 words per group).
    draws = base.select("row", F.explode(F.sequence(F.lit(1), F.col("n_words"))).alias("i")).select(
        "row", "i", _draw(seed, F.col("row"), "word", n_tokens, F.col("i")).alias("idx"))
    words = draws.join(tokens, "idx").groupBy("row").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("i", "word"))), lambda x: x["word"]), " ").alias("Text")
    )
    return base.join(words, "row").select("Id", "PostId", "Score", "Text", "CreationDate", "UserId")
