"""Training sequences of fixed length, filled by best-fit decreasing.

Pieces are placed from the longest to the shortest, each into the fullest sequence that still has
room. Pieces of equal length are alike, and so are sequences with equal room. The plan is therefore
made for whole groups of them, from the histogram of lengths alone: it has at most a row for each
length and group of sequences, however many pieces there are. A segment tree over the remaining room
finds the tightest group in logarithmic time. Every piece then looks up its place by its number
among the pieces of its length.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forumops.llm import word_tokens
from forumops.llm.byte_bpe import read_vocabulary
from forumops.runtime import store
from forumops.sources.tables import read_table

#: Pieces numbered in one task.
SHARD_ROWS = 50_000


class RoomTree:
    """A segment tree over amounts of room: which of them some open sequence has."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.used = [False] * (2 * self.leaves)

    def set(self, room: int, used: bool) -> None:
        node = room + self.leaves
        while node and self.used[node] != used:
            self.used[node] = used
            node //= 2
            used = self.used[2 * node] or self.used[2 * node + 1]

    def tightest(self, size: int) -> int | None:
        """The least room in use that is not below ``size``."""
        node = size + self.leaves
        while not self.used[node]:
            while node % 2:  # a right child has nothing further right below its parent
                node //= 2
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.used[2 * node] else 2 * node + 1
        return node - self.leaves


def best_fit_plan(sizes: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Where the pieces of each size go: (size, first, sequence, offset, per sequence).

    ``sizes`` counts the pieces of each size from 1 to ``capacity``. The pieces of one size, numbered
    from ``first`` up to the next row's ``first``, fill the sequences from ``sequence`` on, so many in each,
    starting at ``offset``.
    """
    tree, groups = RoomTree(capacity), [[] for _ in range(capacity + 1)]
    plan, opened = [], 0

    def put(room: int, first: int, count: int) -> None:
        if count:
            groups[room].append((first, count))
            tree.set(room, True)

    for size in sorted(sizes, reverse=True):
        placed, count = 0, sizes[size]
        while placed < count:
            room = tree.tightest(size)
            if room is None:
                new = -(-(count - placed) // (capacity // size))
                put(capacity, opened, new)
                opened, room = opened + new, capacity
            first, sequences = groups[room].pop()
            tree.set(room, bool(groups[room]))
            each = room // size
            full = min(sequences, (count - placed) // each)
            last = min(each - 1, count - placed - full * each) if full < sequences else 0
            for start, filled, pieces in ((first, full, each), (first + full, int(last > 0), last)):
                if filled:
                    plan.append((size, placed, start, capacity - room, pieces))
                    placed += filled * pieces
                    put(room - pieces * size, start, filled)
            begun = full + int(last > 0)
            put(room, first + begun, sequences - begun)
    return plan


def pack(pieces: DataFrame, length_col: str = "length", capacity: int = 2048) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset`` added or replaced.

    The rows of one sequence follow each other without gaps from offset 0 and hold ``capacity`` tokens
    at most together. A longer row gets a sequence of its own; null and lengths below 1 take one
    place. Repeated rows are packed once each. Only the counts of lengths reach the driver.
    """
    pieces = pieces.drop("sequence_id", "offset")
    names = pieces.columns
    size = F.least(F.greatest(F.coalesce(F.col(length_col), F.lit(1)), F.lit(1)), F.lit(capacity)).cast("int")
    rows = store(pieces.select(F.struct("*").alias("row"), size.alias("size"), F.monotonically_increasing_id().alias("number")), "pieces")
    shards = rows.count() // SHARD_ROWS + 1
    rows = rows.withColumn("shard", F.pmod(F.xxhash64("number"), F.lit(shards)))
    counts = rows.groupBy("size", "shard").agg(F.count("*").alias("n"))
    plan = best_fit_plan({r["size"]: r["n"] for r in counts.groupBy("size").agg(F.sum("n").alias("n")).collect()}, capacity)
    wide = np.int64(1) << np.int64(48)
    table = np.array(sorted(plan), dtype=np.int64).reshape(-1, 5)
    keys = table[:, 0] * wide + table[:, 1]

    # A row's number among those of its size is its shard's first number plus its place in the shard.
    first = F.sum("n").over(Window.partitionBy("size").orderBy("shard")) - F.col("n")
    place = F.row_number().over(Window.partitionBy("size", "shard").orderBy("number")) - 1
    numbered = rows.withColumn("place", place).join(counts.select("size", "shard", first.alias("first")), ["size", "shard"]).select(
        "row", F.col("size").cast("long").alias("size"), (F.col("first") + F.col("place")).alias("place"))

    def look_up(batches):
        for batch in batches:
            size, place = batch["size"].to_numpy(), batch["place"].to_numpy()
            at = np.searchsorted(keys, size * wide + place, "right") - 1
            _, start, sequence, offset, each = table[at].T
            yield pa.RecordBatch.from_arrays(
                [batch["row"], pa.array(sequence + (place - start) // each), pa.array(offset + (place - start) % each * size)], ["row", "sequence_id", "offset"])

    schema = numbered.select("row", F.lit(0).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset")).schema
    return numbered.mapInArrow(look_up, schema).select(*[F.col("row")[name].alias(name) for name in names], "sequence_id", "offset")


def token_pieces(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text", end: int = 0, capacity: int = 2048) -> DataFrame:
    """(id, piece, start, length, token_ids): every whole text's ids and ``end``, cut where they pass
    ``capacity``.

    ``vocabulary`` is the text of a lower-casing word tokenizer's file. ``token_ids`` are little-endian
    unsigned 32-bit integers, ``start`` counts the text's ids before the piece. Null and empty texts
    are one piece with ``end`` alone. Other columns are not read.
    """
    def run(batches):
        tokens = word_tokens.load(vocabulary)
        closing = end.to_bytes(4, "little")
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part, source, cuts = batch.slice(at, 500), [], []
                for row, text in enumerate(part["text"].to_pylist()):
                    ids = tokens.ids(text or "") + closing
                    cuts += [(k, ids[4 * k: 4 * (k + capacity)]) for k in range(0, len(ids) // 4, capacity)]
                    source += [row] * (len(cuts) - len(source))
                starts = np.array([k for k, _ in cuts], dtype=np.int64)
                yield pa.RecordBatch.from_arrays(
                    [part["id"].take(pa.array(source)), pa.array((starts // capacity).astype(np.int32)), pa.array(starts),
                     pa.array([len(ids) // 4 for _, ids in cuts], pa.int64()), pa.array([ids for _, ids in cuts], pa.binary())],
                    ["id", "piece", "start", "length", "token_ids"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        run, f"id {kind}, piece int, start long, length long, token_ids binary").withColumnRenamed("id", id_col)


def document_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The place of every document's tokens in training sequences of 2048, with a checksum of its ids."""
    vocabulary = read_vocabulary(tokenizer_dir, "word_bpe_49k.json")
    pieces = token_pieces(read_table(spark, data_dir, "documents"), vocabulary)
    return pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("token_ids").alias("ids_crc32")))
