"""Hashes of words and substrings over the UTF-8 bytes of whole Arrow text columns.

Every hash is polynomial modulo 2**64 over a random value for each byte, so one running sum over
the bytes gives the hash of any substring in constant time.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

_ODD = 0x9E3779B97F4A7C15
SEPARATORS = b" \t\n\x0b\x0c\r"


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values whose every output bit depends on all input bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=8)
def _powers(seed: int, length: int) -> tuple[np.ndarray, np.ndarray]:
    base = (_ODD * (2 * seed + 1)) | 1
    both = []
    for b in (base, pow(base, -1, 1 << 64)):
        p = np.full(length + 1, b & (2**64 - 1), dtype=np.uint64)
        p[0] = 1
        both.append(np.multiply.accumulate(p))
    return both[0], both[1]


@lru_cache(maxsize=8)
def byte_values(seed: int, lower: bool) -> np.ndarray:
    """A random 64-bit value for each byte; with ``lower``, A-Z share the values of a-z."""
    table = mix(np.arange(256, dtype=np.uint64) + np.uint64(1 + 1000 * seed)) * np.uint64(_ODD)
    if lower:
        table[65:91] = table[97:123]
    return table


class SubstringHashes:
    """Hashes of substrings of one array of bytes, or of 64-bit hashes: ``of(starts, ends)``."""

    def __init__(self, data: np.ndarray, seed: int = 0, lower: bool = False):
        values = data if data.dtype == np.uint64 else byte_values(seed, lower)[data]
        size = 1 << max(16, int(len(data)).bit_length())
        power, self.inverse = _powers(seed, size)
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(values * power[: len(data)], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.inverse[starts] + (ends - starts).astype(np.uint64))


def text_blocks(column: pa.Array, limit: int = 1 << 18) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of rows of a text column with at most ``limit`` bytes together (a longer text stands
    alone): first row, end row, their bytes, and each text's offsets in them. Nulls are empty."""
    if pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type):
        kind = np.int64
    else:
        kind = np.int32
    if column.null_count:
        column = column.fill_null("" if "string" in str(column.type) else b"")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=kind)[column.offset: column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield row, end, data[offsets[row]: offsets[end]], offsets[row: end + 1] - offsets[row]
        row = end


_IS_SEPARATOR = np.zeros(256, dtype=bool)
_IS_SEPARATOR[list(SEPARATORS)] = True


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words between white space, and the number of words before each text.

    A word never crosses from one text into the next.
    """
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = ~_IS_SEPARATOR[data]
    step = np.diff(inside)
    starts, ends = np.flatnonzero(step == 1), np.flatnonzero(step == -1)
    cuts = np.unique(offsets[1:-1])
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    if len(cuts):
        cuts = cuts[(inside[cuts] == 1) & (inside[cuts + 1] == 1)]
        starts, ends = np.sort(np.concatenate([starts, cuts])), np.sort(np.concatenate([ends, cuts]))
    return starts, ends, np.searchsorted(starts, offsets)


def shingle_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its runs of ``size`` words, A-Z lower-cased.

    A text of fewer words gives one hash of the whole sequence; one without words gives none.
    """
    for _, _, data, offsets in text_blocks(column):
        starts, ends, firsts = words(data, offsets)
        hashes = SubstringHashes(data, lower=True).of(starts, ends) if len(starts) else np.zeros(0, np.uint64)
        runs = np.zeros(max(0, len(hashes) - size + 1), dtype=np.uint64)
        for k in range(size):
            runs = runs * np.uint64(_ODD) + hashes[k: k + len(runs)]
        runs = mix(runs)
        for a, b in zip(firsts[:-1].tolist(), firsts[1:].tolist(), strict=True):
            if b - a >= size:
                yield np.unique(runs[a: b - size + 1])
            elif b > a:
                whole = b - a
                for h in hashes[a:b].tolist():
                    whole = (whole * _ODD + h) % (1 << 64)
                yield mix(np.array([whole], dtype=np.uint64))
            else:
                yield np.zeros(0, dtype=np.uint64)


def run_counts(column: pa.Array, buckets: int, sizes: tuple[int, ...], lower: bool = False) -> Iterator[np.ndarray]:
    """For each text, how many of its byte runs of the given sizes fall in each hash bucket.

    ``buckets`` is a power of two; runs never cross from one text into the next.
    """
    shift = np.uint64(65 - buckets.bit_length())
    for _, _, data, offsets in text_blocks(column):
        values, parts = byte_values(4, lower)[data], []
        for size in sizes:
            hashed = np.zeros(max(0, len(data) - size + 1), dtype=np.uint64)
            for k in range(size):
                hashed = hashed * np.uint64(_ODD) + values[k: k + len(hashed)]
            hashed = ((hashed ^ (hashed >> np.uint64(29))) * np.uint64(_ODD) >> shift).astype(np.int64)
            parts.append((size, hashed))
        for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
            yield sum(np.bincount(hashed[a: max(a, b - size + 1)], minlength=buckets) for size, hashed in parts)


def word_buckets(column: pa.Array, buckets: int) -> Iterator[np.ndarray]:
    """For each text the distinct hash buckets of its words, A-Z lower-cased."""
    shift = np.uint64(65 - buckets.bit_length())
    for _, _, data, offsets in text_blocks(column):
        starts, ends, firsts = words(data, offsets)
        hashed = (SubstringHashes(data, lower=True).of(starts, ends) >> shift).astype(np.int64)
        for a, b in zip(firsts[:-1].tolist(), firsts[1:].tolist(), strict=True):
            yield np.unique(hashed[a:b])
