"""Runs of words that repeat with a period, and texts with the repeats taken out.

A run of period q that is at least 4 q words long holds four equal words at distance q that start on
the grid 0, q, 2q, ... of its text. Looking at every period's grid takes n log n steps for n words, and
leaves few candidates. How far a candidate reaches to both sides is the longest common extension
(LCE) of two positions a period apart. It is answered without sorting all suffixes: only those at
positions of a difference cover are sorted. Any two positions reach such a pair together after fewer
than ``STEP`` words, which are compared one by one; a sparse table of range minima over the
common prefixes of neighbours in the sorted order gives the rest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumops.llm.text_bytes import text_blocks

#: A difference cover: every distance modulo STEP occurs between two of its members.
STEP, COVER = 31, (0, 1, 3, 8, 12, 18)

#: Bytes of text, and pairs of words, handled at once.
BLOCK, PAIRS = 1 << 20, 1 << 21


def _reach() -> np.ndarray:
    """For positions i and j with i mod STEP and j mod STEP: words until both are in the cover."""
    member = np.isin(np.arange(STEP), COVER)
    i, j, k = np.ogrid[:STEP, :STEP, :STEP]
    return (member[(i + k) % STEP] & member[(j + k) % STEP]).argmax(axis=2)


REACH = _reach()


class Extensions:
    """Longest common extensions to the right in an array of words.

    The words after which an extension must end occur once in the array, as its last one does.
    """

    def __init__(self, words: np.ndarray):
        self.words = np.append(words, np.full(2 * STEP, -1, dtype=words.dtype))
        size = len(words)
        sampled = np.flatnonzero(np.isin(np.arange(size) % STEP, COVER))
        blocks = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(self.words, STEP)[sampled])
        _, rank = np.unique(blocks.view(np.dtype((np.void, blocks.itemsize * STEP))).ravel(), return_inverse=True)
        # Ranks of 1, 2, 4, ... blocks from each sampled position, until all differ.
        at = np.full(size + STEP, -1, dtype=np.int64)
        at[sampled] = np.arange(len(sampled))
        levels, ahead = [rank.ravel()], STEP
        while levels[-1].max(initial=0) + 1 < len(sampled):
            after = np.where(sampled + ahead < size, at[np.minimum(sampled + ahead, size)], -1)
            pair = levels[-1] * (len(sampled) + 1) + np.where(after >= 0, levels[-1][after], -1) + 1
            levels.append(np.unique(pair, return_inverse=True)[1].ravel())
            ahead *= 2
        self.place = np.zeros(size + STEP, dtype=np.int64)
        self.place[sampled] = levels[-1]
        order = sampled[np.argsort(levels[-1])]
        # Common blocks of neighbours in the sorted order, from the longest ranks to the shortest.
        left, right = order[:-1].copy(), order[1:].copy()
        common = np.zeros(len(left), dtype=np.int32)
        for k in reversed(range(len(levels))):
            inside = (left < size) & (right < size)
            same = inside & (levels[k][at[np.minimum(left, size)]] == levels[k][at[np.minimum(right, size)]])
            common[same] += 1 << k
            left[same] += STEP << k
            right[same] += STEP << k
        self.least = [common]
        while 2 << (len(self.least) - 1) <= len(common):
            half = 1 << (len(self.least) - 1)
            self.least.append(np.minimum(self.least[-1][:-half], self.least[-1][half:]))

    def _compare(self, i: np.ndarray, j: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Equal words from i and j on, ``most`` at the most (fewer than STEP)."""
        length, going = np.zeros(len(i), dtype=np.int64), np.arange(len(i))
        for k in range(STEP):
            going = going[(k < most[going]) & (self.words[i[going] + k] == self.words[j[going] + k])]
            if not len(going):
                break
            length[going] += 1
        return length

    def of(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """How many words from positions ``i`` on equal those from ``j`` on; i differs from j."""
        near = REACH[i % STEP, j % STEP]
        length = self._compare(i, j, near)
        far = np.flatnonzero(length == near)
        a, b = self.place[i[far] + near[far]], self.place[j[far] + near[far]]
        low, high = np.minimum(a, b), np.maximum(a, b)
        level = np.frexp(high - low)[1] - 1
        blocks = np.zeros(len(far), dtype=np.int64)
        for k in np.unique(level).tolist():
            one = level == k
            blocks[one] = np.minimum(self.least[k][low[one]], self.least[k][high[one] - (1 << k)])
        length[far] += STEP * blocks
        rest = self._compare(i[far] + length[far], j[far] + length[far], np.full(len(far), STEP - 1))
        length[far] += rest
        return length


def _candidates(words: np.ndarray, firsts: np.ndarray, sizes: np.ndarray, times: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions and periods where ``times`` equal words stand on the grid of a period."""
    most = sizes // times
    text = np.repeat(np.arange(len(sizes)), most)
    period = np.arange(len(text)) - np.repeat(np.cumsum(most) - most, most) + 1
    points = (sizes[text] - 1) // period - (times - 2)
    ends = np.cumsum(points)
    row = 0
    while row < len(text):
        end = max(row + 1, int(np.searchsorted(ends, ends[row] - points[row] + PAIRS, "right")))
        n, q = points[row:end], period[row:end]
        step = np.repeat(q, n)
        at = np.repeat(firsts[text[row:end]], n) + (np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)) * step
        for k in range(1, times):
            same = words[at] == words[at + k * step]
            at, step = at[same], step[same]
        yield at, step
        row = end


def runs(words: np.ndarray, sizes: np.ndarray, times: int = 4, least: int = 6) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, lengths and periods of all runs in texts of ``sizes`` words that follow each other.

    A run is a longest stretch inside one text with smallest period q and at least
    max(``least``, ``times`` * q) words. They are sorted by start, then period.
    """
    firsts = np.cumsum(sizes) - sizes
    found = list(_candidates(words, firsts, sizes, times))
    at, period = (np.concatenate([f[k] for f in found]) if found else np.zeros(0, np.int64) for k in (0, 1))
    # Only texts with candidates are sorted; each ends in a word of its own.
    text = np.searchsorted(firsts + sizes, at, "right")
    chosen = np.unique(text)
    if not len(chosen):
        return at, at, at
    own = sizes[chosen] + 1
    moved = np.cumsum(own) - own
    source = np.arange(own.sum()) + np.repeat(firsts[chosen] - moved, own)
    last = moved + own - 1
    part = words[np.minimum(source, len(words) - 1)].astype(np.int32)
    part[last] = -2 - np.arange(len(last))
    shift = (moved - firsts[chosen])[np.searchsorted(chosen, text)]
    at = at + shift
    after = Extensions(part).of(at, at + period)
    # Backwards, a text ends where the one before it has its last word.
    turned, size = np.append(part[::-1], np.int32(-1 - 2**30)), len(part)
    before = Extensions(turned).of(size - at, size - at - period)
    start, length = at - before, before + after + period
    long = length >= np.maximum(least, times * period)
    start, length, period = (start - shift)[long], length[long], period[long]
    # The same stretch is also found with multiples of its period.
    order = np.lexsort((period, length, start))
    start, length, period = start[order], length[order], period[order]
    once = np.append(True, (np.diff(start) != 0) | (np.diff(length) != 0))[: len(start)]
    start, length, period = start[once], length[once], period[once]
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", times: int = 4, least: int = 6) -> DataFrame:
    """(id, runs, collapsed): the periodic runs of every whole text, and the text without their repeats.

    Words stand between ASCII white space and are numbered from 0. ``runs`` has (start, length,
    period) of each stretch that repeats with smallest period q, is at least max(``least``, ``times`` * q)
    words long and can't be extended; it is sorted by start, then period. ``collapsed`` joins by one
    space the words that no run contains after its first period. Null, empty and wordless texts have
    no runs and an empty rest. Repeated rows stay; other columns are not read.
    """
    def run(batches):
        for batch in batches:
            for row, end, data, offsets in text_blocks(batch["text"], BLOCK):
                raw = data.tobytes()
                split = [raw[a:b].split() for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)]
                sizes = np.array([len(s) for s in split], dtype=np.int64)
                flat = [w for s in split for w in s]
                words = pa.array(flat, pa.binary()).dictionary_encode().indices.to_numpy()
                start, length, period = runs(words, sizes, times, least)
                covered = np.bincount(start + period, minlength=len(words) + 1) - np.bincount(start + length, minlength=len(words) + 1)
                dropped = np.cumsum(covered) > 0
                ends = np.cumsum(sizes)
                cuts = np.searchsorted(start, np.append(0, ends))
                texts = []
                for k, own in enumerate(split):
                    if cuts[k] < cuts[k + 1]:
                        own = [w for w, gone in zip(own, dropped[ends[k] - sizes[k]: ends[k]].tolist(), strict=True) if not gone]
                    texts.append(b" ".join(own).decode())
                inside = start - np.repeat(ends - sizes, np.diff(cuts))
                found = pa.StructArray.from_arrays([pa.array(inside), pa.array(length), pa.array(period)], ["start", "length", "period"])
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].slice(row, end - row), pa.ListArray.from_arrays(pa.array(cuts.astype(np.int32)), found), pa.array(texts, pa.string())],
                    ["id", "runs", "collapsed"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        run, f"id {kind}, runs array<struct<start:long,length:long,period:long>>, collapsed string").withColumnRenamed("id", id_col)


def run_summary(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each text's number of runs, its run with the most periods, and digests of all runs and of the
    collapsed text.

    Of runs with equally many periods the first counts, then that with the shortest period; the four columns
    are null without runs.
    """
    top = F.aggregate("runs", F.get("runs", F.lit(0)), lambda best, r: F.when(r["length"] * best["period"] > best["length"] * r["period"], r).otherwise(best))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    return collapse_runs(docs, id_col, text_col).withColumn("top", top).select(
        id_col, F.size("runs").cast("long").alias("n_runs"), "top.start", "top.length", "top.period",
        F.floor(1000 * F.col("top.length") / F.col("top.period")).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
