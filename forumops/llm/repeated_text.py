"""Removal of long passages that occur more than once, judged byte by byte or word by word.

A suffix array tells which substrings repeat, but sorting every position of a large corpus several
times moves many times its size. Here only chosen positions are compared, by hashes; the results are exact:

* The windows of ``least`` bytes that start near each other share the position with the smallest hash
  among their first ones. Equal windows choose the same position, wherever they stand, so comparing
  the chosen positions (about one in a hundred) is enough.
* Two steps narrow them down. Positions drop out when the bytes that all their windows share occur
  once. Positions whose windows cover equal bytes are settled together.
* Where contexts are equal in part, their windows are divided into short runs, and the same two steps
  settle most of those. Only the windows of runs in which a difference begins are compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumops.llm.text_bytes import SubstringHashes, mix, text_blocks, words
from forumops.runtime import store
from forumops.sources.tables import read_table

#: Bytes or words by which positions are chosen, and bytes of one text looked at together.
GRAM_BYTES, GRAM_WORDS, PIECE = 16, 2, 1 << 18
BUCKETS = 1 << 20
#: Columns of a run of windows that share a chosen position, ``ahead`` bytes after the first one's start.
RUN = ["id", "start", "more", "ahead", "shared", "covered", "single"]
RUN_TYPES = "id long, start long, more int, ahead int, shared long, covered long, single boolean"


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each run of ``width`` values."""
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, dtype=np.uint64)
    padded[: len(values)] = values
    rows = padded.reshape(-1, width)
    before = np.minimum.accumulate(rows, axis=1).ravel()
    after = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    count = len(values) - width + 1
    return np.minimum(after[:count], before[width - 1: width - 1 + count])


def chosen_positions(data: np.ndarray, ends: np.ndarray, least: int) -> tuple[np.ndarray, ...]:
    """The positions that windows of ``least`` bytes, or word hashes, choose in one block of texts.

    ``ends`` has for each byte the end of its text. Returned are the first and last start of the
    windows of each chosen position, its distance from the first, the hash of the bytes they all share,
    and the hash of all bytes they cover.
    """
    width, gram = least // 2, GRAM_WORDS if data.dtype == np.uint64 else GRAM_BYTES
    if len(data) < least:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    hashes = SubstringHashes(data)
    starts = np.arange(len(data) - gram + 1)
    grams = (hashes.sums[gram:] - hashes.sums[:-gram]) * hashes.inverse[: len(starts)] * np.uint64(0x9E3779B97F4A7C15)
    low = np.uint64(20)
    place = _sliding_least(grams >> low << low | starts.astype(np.uint64), width) & np.uint64((1 << 20) - 1)
    windows = np.flatnonzero(np.arange(least, len(data) + 1) <= ends[: len(data) - least + 1])
    if not len(windows):
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    place = place[windows].astype(np.int64)
    cut = np.flatnonzero(np.diff(place)) + 1
    first, last, place = windows[np.append(0, cut)], windows[np.append(cut, len(windows)) - 1], place[np.append(0, cut)]
    shared = hashes.of(place, place + least - width + 1)
    covered = mix(hashes.of(first, last + least) + (place - first).astype(np.uint64))
    return first, last, place - first, shared.view(np.int64), covered.view(np.int64)


def window_runs(hashes: SubstringHashes, places: pa.StructArray, least: int, length: int) -> list[pa.Array]:
    """The windows of some ``places`` of one text in runs of at most ``length``: the columns of ``RUN``.

    Runs are cut at fixed distances from the chosen position, so equal windows fall into the same one. As
    ``shared`` they have the hash of the bytes common to all windows that a full run has there.
    """
    start, more, ahead, shared = (places.field(c).to_numpy().astype(np.int64) for c in ("start", "more", "ahead", "shared"))
    nearest = (ahead - more) // length
    count = ahead // length - nearest + 1
    of = np.repeat(np.arange(len(start)), count)
    near = (nearest[of] + np.arange(len(of)) - np.repeat(np.cumsum(count) - count, count)) * length
    far = np.minimum(ahead[of], near + length - 1)
    position = (start + ahead)[of]
    more = far - np.maximum((ahead - more)[of], near)
    common = hashes.of(position - near, position - near - length + 1 + least)
    covered = mix(hashes.of(position - far, position - far + more + least) + far.astype(np.uint64)).view(np.int64) ^ shared[of]
    return [pa.array(position - far), pa.array(more.astype(np.int32)), pa.array(far.astype(np.int32)), pa.array(common.view(np.int64)),
            pa.array(covered), places.field("single").take(pa.array(of))]


def _repeated(rows: DataFrame, *key: str) -> DataFrame:
    """The rows whose key occurs more than once."""
    again = rows.groupBy(*key).agg(F.count("*").alias("n")).where("n > 1").select(*key)
    return rows.join(again, [*key], "left_semi")


def _settle(runs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The ``runs`` of which every window is repeated, and those of which only some may be.

    The latter come once for each context; ``single`` marks those whose windows aren't settled yet, the
    others are there to be compared with."""
    runs = store(_repeated(runs, "shared"), "places")
    contexts = runs.groupBy("shared", "covered").agg(F.count("*").alias("n"), F.min(F.struct("id", "start", "more", "ahead", "single")).alias("one"))
    contexts = store(contexts.select("shared", "covered", "n", "one", ((F.col("n") == 1) & F.col("one.single")).alias("single")), "contexts")
    settled = runs.where("single").join(contexts.where("n > 1").select("shared", "covered"), ["shared", "covered"], "left_semi")
    mixed = contexts.groupBy("shared").agg(F.count("*").alias("kinds"), F.max("single").alias("unsettled")).where("kinds > 1 and unsettled").select("shared")
    return settled, contexts.join(mixed, "shared", "left_semi").select("one.id", "one.start", "one.more", "one.ahead", "shared", "single")


def _word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word, and the number of words before each text."""
    starts, ends, firsts = words(data, offsets)
    return SubstringHashes(data).of(starts, ends), firsts


def _pieces(column: pa.Array, least: int, by_word: bool) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, int]]:
    """Blocks of texts; a very long text comes in pieces that overlap by ``least`` - 1 bytes. Each has
    the row and the text's end for each byte, and the place of its first byte in a long text. With
    ``by_word``, words take the place of bytes."""
    for row, _, data, offsets in text_blocks(column, PIECE):
        if by_word:
            data, offsets = _word_hashes(data, offsets)
        rows = np.repeat(np.arange(row, row + len(offsets) - 1), np.diff(offsets))
        ends = np.repeat(offsets[1:], np.diff(offsets))
        for at in range(0, max(1, len(data) - least + 1), PIECE):
            part = slice(at, at + PIECE + least - 1)
            yield data[part], rows[part], np.minimum(ends[part] - at, PIECE + least - 1), at


def _cut(text: bytes, spans: list[tuple[int, int]], by_word: bool) -> tuple[bytes, list[dict]]:
    """What is left of a text, and the maximal removed runs. Words go with the space after them."""
    runs: list[dict] = []
    if by_word and spans:
        starts = np.append(words(np.frombuffer(text, dtype=np.uint8), np.array([0, len(text)]))[0], len(text)).tolist()
        spans = [(starts[a], starts[b]) for a, b in spans]
    for start, end in sorted(spans):
        if runs and start <= runs[-1]["end"]:
            runs[-1]["end"] = max(end, runs[-1]["end"])
        else:
            runs.append({"start": start, "end": end})
    edges = [0, *(x for r in runs for x in (r["start"], r["end"])), len(text)]
    return b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)), runs


def _holding(docs: DataFrame, id_col: str, ids: DataFrame, how: str = "left_semi") -> DataFrame:
    """The rows of ``docs`` whose id may be in ``ids`` (or with ``left_anti`` the others), found
    without moving any text: at most ``BUCKETS`` hash buckets of ids are broadcast."""
    bucket = F.pmod(F.xxhash64(F.col(id_col).cast("long")), F.lit(BUCKETS))
    wanted = ids.select(F.pmod(F.xxhash64("id"), F.lit(BUCKETS)).alias("_bucket")).distinct()
    return docs.join(F.broadcast(wanted), bucket == F.col("_bucket"), how)


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: int = 400, by_word: bool = False) -> DataFrame:
    """``docs`` with ``kept`` and ``removed`` added or replaced.

    Every byte is removed that is covered by a string of ``least`` UTF-8 bytes which also starts
    anywhere else in the table, in the same text or another one. With ``by_word``, ``least`` counts
    words between white space instead, whatever white space that is. ``kept`` (binary) has the remaining
    bytes, ``removed`` the maximal removed runs as (start, end) byte offsets. Null texts count as
    empty. Ids must be distinct longs.
    """
    docs = docs.drop("kept", "removed")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))

    def choose(batches):
        for batch in batches:
            ids = batch["id"].to_numpy(zero_copy_only=False)
            for data, rows, ends, at in _pieces(batch["text"], least, by_word):
                first, last, ahead, shared, covered = chosen_positions(data, ends, least)
                begin = first if at else first - np.searchsorted(rows, rows[first]) if len(first) else first
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[rows[first]] if len(first) else first), pa.array(begin + at), pa.array((last - first).astype(np.int32)),
                     pa.array(ahead.astype(np.int32)), pa.array(shared), pa.array(covered), pa.array(np.ones(len(first), dtype=bool))], RUN)

    def divide(places: DataFrame, length: int) -> DataFrame:
        def runs(batches):
            for batch in batches:
                for k in range(batch.num_rows):
                    data = np.frombuffer(batch["text"][k].as_py().encode(), dtype=np.uint8)
                    if by_word:
                        data, _ = _word_hashes(data, np.array([0, len(data)]))
                    columns = window_runs(SubstringHashes(data), batch["places"][k].values, least, length)
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(columns[0]), batch["id"][k].as_py())), *columns], RUN)

        by_text = places.groupBy("id").agg(F.collect_list(F.struct("start", "more", "ahead", "shared", "single")).alias("places"))
        return store(_holding(texts, "id", places).join(by_text, "id").mapInArrow(runs, RUN_TYPES), "windows")

    settled, unclear = _settle(store(texts.where(F.octet_length("text") >= least).mapInArrow(choose, RUN_TYPES), "places"))
    in_part, unclear = _settle(divide(unclear, max(2, isqrt(least // 2))))
    one_by_one = _repeated(divide(unclear, 1), "shared", "covered").where("single")
    spans = settled.unionByName(in_part).unionByName(one_by_one).select("id", "start", (F.col("start") + F.col("more") + least).alias("end"))
    spans = store(spans.groupBy("id").agg(F.collect_list(F.struct("start", "end")).alias("removed")), "spans")

    def cut(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                cuts = [_cut((t or "").encode(), [(s["start"], s["end"]) for s in found or []], by_word)
                        for t, found in zip(part[text_col].to_pylist(), part["removed"].to_pylist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:-1], pa.array([c[0] for c in cuts], pa.binary()), pa.array([c[1] for c in cuts], part["removed"].type)],
                    [*part.schema.names[:-1], "kept", "removed"])

    result = docs.withColumns({"kept": F.coalesce(F.col(text_col), F.lit("")).cast("binary"), "removed": F.array().cast("array<struct<start:long,end:long>>")})
    found = _holding(docs, id_col, spans).join(spans.withColumnRenamed("id", "_id"), F.col(id_col).cast("long") == F.col("_id"), "left").drop("_id")
    return found.mapInArrow(cut, result.schema).unionByName(_holding(result, id_col, spans, "left_anti"))


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document stands elsewhere too, and a digest of the rest."""
    docs = without_repeats(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    lengths = F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"])
    return docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), lengths.alias("n_removed"),
                       F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
