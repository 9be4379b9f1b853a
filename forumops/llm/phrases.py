"""Phrases whose words stand together far more often than their parts' counts suggest.

1. Texts of one language are joined into blocks of bounded size. A block keeps its distinct words once,
   and the sequence of its words as numbers.
2. Words that are frequent over all blocks get ids, which are handed back to the blocks that have these
   words. No phrase is more frequent than its words, so phrases with other words need no counting.
3. Each block counts its phrases in a counting quotient filter. The filters are cut into ranges, and each
   range is merged over all blocks in a task of its own. A phrase comes at most once from each block,
   so very frequent ones don't crowd a task.
4. Scores, and the removal of phrases that are mostly a part of longer ones, are joins of the frequent
   phrases with the counts of their parts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forumops.llm.counting_filter import FIELDS, CountingFilter
from forumops.runtime import store
from forumops.sources.tables import read_table

#: Bytes of text in a block, frequent words numbered in one task, and words whose phrases one task merges.
BLOCK, SHARD_ROWS, RANGE_WORDS = 4 << 20, 50_000, 1 << 20

#: Lower-cases A-Z, makes tabs spaces and every end of a piece a full stop.
_ENDS = b".,;:!?\n\x0b\x0c\r"
_FOLD = bytes.maketrans(bytes(range(65, 91)) + b"\t" + _ENDS, bytes(range(97, 123)) + b" " + b"." * len(_ENDS))


def _word_blocks(docs: DataFrame) -> DataFrame:
    """(block, lang, n_words, ids, words, counts) from (lang, text): ``ids`` has 0 at each end of a
    piece and else the place of a word in ``words``, from 1."""
    def encode(data: bytes, lang: str, block: int) -> pa.RecordBatch:
        coded = pa.array([b".", *data.replace(b".", b" . ").split()], pa.binary()).dictionary_encode()
        ids = coded.indices.to_numpy()
        counts = np.bincount(ids)[1:]
        return pa.RecordBatch.from_arrays(
            [pa.array([block]), pa.array([lang]), pa.array([int(counts.sum())]), pa.array([ids.astype(np.int32).tobytes()], pa.binary()),
             pa.ListArray.from_arrays([0, len(counts)], coded.dictionary[1:].cast(pa.string())), pa.array([counts], pa.list_(pa.int64()))],
            ["block", "lang", "n_words", "ids", "words", "counts"])

    def run(batches):
        block, waiting = TaskContext.get().partitionId() << 32, {}
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"], strict=True):
                parts = waiting.setdefault(lang, [0, []])
                data = (text.as_py() or "").encode().translate(_FOLD)
                while len(data) > BLOCK:  # a very long text is cut where a piece ends
                    end = data.rfind(b".", 0, BLOCK) + 1 or data.find(b".", BLOCK) + 1 or len(data)
                    yield encode(data[:end], lang, block)
                    data, block = data[end:], block + 1
                parts[0] += len(data)
                parts[1].append(data)
                if parts[0] >= BLOCK:
                    yield encode(b".".join(parts[1]), lang, block)
                    block += 1
                    del waiting[lang]
        for lang, (_, texts) in waiting.items():
            yield encode(b".".join(texts), lang, block)
            block += 1

    return docs.mapInArrow(run, "block long, lang string, n_words long, ids binary, words array<string>, counts array<long>")


def _numbered(words: DataFrame) -> DataFrame:
    """``words`` with ids from 1 that leave few gaps."""
    words = store(words, "words")
    shards = words.count() // SHARD_ROWS + 1
    place = F.row_number().over(Window.partitionBy("shard").orderBy("lang", "word")) - 1
    return store(words.withColumn("shard", F.pmod(F.xxhash64("lang", "word"), F.lit(shards))).select(
        "lang", "word", "n", (place * shards + F.col("shard") + 1).alias("id")), "words")


def frequent_phrases(blocks: DataFrame, words: DataFrame, least: int) -> DataFrame:
    """(a, b, c, n): the ids of all phrases of two (c = 0) and three words that occur ``least`` times."""
    bits = int(words.agg(F.max("id")).first()[0] or 1).bit_length()
    if bits > 32:
        raise OverflowError("more than 2**32 different frequent words")
    total = blocks.agg(F.sum("n_words")).first()[0] or 0
    filters = {size: CountingFilter(size, bits, int(total // RANGE_WORDS).bit_length()) for size in (2, 3)}
    seen = blocks.select("block", "lang", F.posexplode("words").alias("at", "word"))
    known = seen.join(words.select("lang", "word", "id"), ["lang", "word"]).select("block", "at", "id")

    def count(own: pa.Table, known: pa.Table) -> pa.Table:
        rows = []
        for packed in own["ids"].to_pylist():
            places = np.frombuffer(packed, np.int32)
            table = np.zeros(int(places.max(initial=0)) + 1, dtype=np.int64)
            table[known["at"].to_numpy() + 1] = known["id"].to_numpy()
            ids = table[places]
            for size, counting in filters.items():
                columns = [ids[k: len(ids) - size + 1 + k] for k in range(size)]
                whole = np.logical_and.reduce([c > 0 for c in columns])
                rows += [(size, part, *fields) for part, fields in counting.build([c[whole] for c in columns])]
        return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True) if rows else [()] * 8, kinds, strict=True)], names)

    def merge(group: pa.Table) -> pa.Table:
        size, part = group["size"][0].as_py(), group["part"][0].as_py()
        segments = list(zip(*(group[name].to_pylist() for name in names[2:]), strict=True))
        columns, n = filters[size].merge(part, segments, least)
        columns = [*columns, np.zeros(len(n))][:3]
        return pa.Table.from_arrays([pa.array(c.astype(np.int64)) for c in (*columns, n)], ["a", "b", "c", "n"])

    names = ["size", "part", *(f.split()[0] for f in FIELDS.split(", "))]
    kinds = [pa.int32(), pa.int32(), *[pa.binary()] * 6]
    counted = blocks.select(F.col("block").alias("own"), "ids").groupBy("own").cogroup(known.groupBy("block")).applyInArrow(count, f"size int, part int, {FIELDS}")
    return counted.groupBy("size", "part").applyInArrow(merge, "a long, b long, c long, n long")


def score(a: str, left: str, right: str) -> Column:
    """floor(1000000 * a * a / (left * right)), exact for counts of up to 16 digits."""
    a, left, right = (f"CAST({name} AS DECIMAL(16, 0))" for name in (a, left, right))
    return F.expr(f"({a} * {a} * 1000000) DIV ({left} * {right})")


def collocations(docs: DataFrame, lang_col: str = "lang", text_col: str = "text", least: int = 10, share: int = 50, top: int = 2000) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the ``top`` phrases of two or three words of each language.

    Words stand between spaces and tabs and are compared with A-Z lower-cased; no phrase crosses a line end or
    one of ``.,;:!?``. ``a`` counts a phrase, ``n`` all words of its language. ``l`` and ``r`` count the two
    parts of the cut with the lowest score 1000000 * a * a / (l * r), rounded down. Phrases with ``a`` below
    ``least`` don't count, nor those of which ``share`` percent or more stand inside one longer phrase.
    Ties go to the higher ``a``, then the phrase by its bytes. A null language is ``und``; null and
    empty texts have no words.
    """
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    blocks = store(_word_blocks(texts), "blocks")
    each = blocks.select("lang", F.explode(F.arrays_zip("words", "counts")).alias("w")).select("lang", F.col("w.words").alias("word"), F.col("w.counts").alias("n"))
    words = _numbered(each.groupBy("lang", "word").agg(F.sum("n").alias("n")).where(F.col("n") >= least))
    phrases = store(frequent_phrases(blocks, words, least), "phrases")

    pairs, triples = phrases.where("c = 0").drop("c"), phrases.where("c > 0")
    word = lambda of: words.select(F.col("id").alias(of), F.col("word").alias(f"word_{of}"), F.col("n").alias(f"n_{of}"))
    longer = triples.select("a", "b", "n").unionByName(triples.select(F.col("b").alias("a"), F.col("c").alias("b"), "n"))
    longer = longer.groupBy("a", "b").agg(F.max("n").alias("longest"))
    two = pairs.join(longer, ["a", "b"], "left").where(F.coalesce(100 * F.col("longest") < share * F.col("n"), F.lit(True)))
    two = two.join(word("b"), "b").select("a", "n", F.col("word_b").alias("rest"), F.col("n_b").alias("l2"), F.lit(None).cast("long").alias("r2"), F.col("n_b").alias("r1"))
    three = triples.join(word("b").drop("n_b"), "b").join(word("c"), "c").join(pairs.withColumnRenamed("n", "ab"), ["a", "b"]).join(
        pairs.toDF("b", "c", "bc"), ["b", "c"]).select("a", "n", F.concat_ws(" ", "word_b", "word_c").alias("rest"), F.col("ab").alias("l2"), F.col("n_c").alias("r2"), F.col("bc").alias("r1"))
    found = two.unionByName(three).join(words.select(F.col("id").alias("a"), "lang", "word", F.col("n").alias("l1")), "a")
    found = found.withColumns({"s1": score("n", "l1", "r1"), "s2": F.when(F.col("r2").isNotNull(), score("n", "l2", "r2"))})
    second = F.coalesce(F.col("s2") < F.col("s1"), F.lit(False))
    found = found.select("lang", F.concat_ws(" ", "word", "rest").alias("phrase"), F.col("n").alias("a"), F.when(second, F.col("l2")).otherwise(F.col("l1")).alias("l"),
                         F.when(second, F.col("r2")).otherwise(F.col("r1")).alias("r"), F.least("s1", "s2").alias("score"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    best = found.withColumn("rank", rank).where(F.col("rank") <= top)
    return best.join(blocks.groupBy("lang").agg(F.sum("n_words").alias("n")), "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language of the documents."""
    return collocations(read_table(spark, data_dir, "documents"))
