"""Counting quotient filters for runs of word ids, without false positives.

A run of ids is a number of fixed width. It is first permuted by an invertible mixing, so that
frequent words don't crowd. Its highest bits, the quotient, are not stored: one bit for each quotient says
whether it occurs, and one bit for each entry whether it is the last with its quotient. All other bits, the
remainder, are stored in full, so that the ids can be restored. Entries are sorted, hence filters
can be cut into ranges of quotients and merged range by range.
"""

from __future__ import annotations

import numpy as np

from forumops.llm.text_bytes import mix

#: Bits of a quotient, at most.
QUOTIENT = 20
_ODD = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)

#: The columns of one range of a filter.
FIELDS = "occupied binary, ends binary, high binary, low binary, counts binary, large binary"


def permute(first: np.ndarray, rest: np.ndarray, bits: int, rest_bits: int, back: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """A one-to-one scrambling of pairs of ``bits`` and ``rest_bits`` (64 at most), or its inverse."""
    mask, top = np.uint64((1 << rest_bits) - 1), np.uint64((1 << bits) - 1)
    shift, drop = np.uint64((rest_bits + 1) // 2), np.uint64(64 - bits)
    if back:
        first = (first - (mix(rest) >> drop)) & top
        rest = rest * np.uint64(pow(_ODD[1], -1, 1 << 64)) & mask
        return first, (rest ^ (rest >> shift)) * np.uint64(pow(_ODD[0], -1, 1 << 64)) & mask
    rest = rest * np.uint64(_ODD[0]) & mask
    rest = (rest ^ (rest >> shift)) * np.uint64(_ODD[1]) & mask
    return (first + (mix(rest) >> drop)) & top, rest


def _sorted_counts(first: np.ndarray, rest: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs in order, with their summed counts."""
    order = np.lexsort((rest, first))
    first, rest = first[order], rest[order]
    starts = np.flatnonzero(np.append(True, (first[1:] != first[:-1]) | (rest[1:] != rest[:-1]))[: len(first)])
    return first[starts], rest[starts], np.add.reduceat(counts[order], starts) if len(starts) else counts


class CountingFilter:
    """Counts of runs of ``size`` ids of ``bits`` bits each, cut into 2 ** ``cut`` ranges."""

    def __init__(self, size: int, bits: int, cut: int):
        self.size, self.bits, self.rest_bits = size, bits, bits * (size - 1)
        self.quotient = min(bits, QUOTIENT)
        self.cut = min(cut, self.quotient)

    def build(self, columns: list[np.ndarray]):
        """Count the rows of ``size`` columns of ids: (range, fields) for each range with entries."""
        rest = np.zeros(len(columns[0]), dtype=np.uint64)
        for column in columns[1:]:
            rest = rest << np.uint64(self.bits) | column.astype(np.uint64)
        keys = permute(columns[0].astype(np.uint64), rest, self.bits, self.rest_bits)
        first, rest, counts = _sorted_counts(*keys, np.ones(len(rest), dtype=np.int64))
        part = (first >> np.uint64(self.bits - self.cut)).astype(np.int64)
        edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(part)] if len(part) else [0]
        for a, b in zip(edges[:-1], edges[1:], strict=True):
            yield int(part[a]), self._pack(first[a:b], rest[a:b], counts[a:b])

    def _pack(self, first: np.ndarray, rest: np.ndarray, counts: np.ndarray) -> list[bytes]:
        low = self.bits - self.quotient
        quotient = (first >> np.uint64(low)).astype(np.int64) & ((1 << (self.quotient - self.cut)) - 1)
        occupied = np.zeros(1 << (self.quotient - self.cut), dtype=bool)
        occupied[quotient] = True
        ends = np.append(np.diff(quotient) != 0, True)
        return [np.packbits(occupied).tobytes(), np.packbits(ends).tobytes(), (first & np.uint64((1 << low) - 1)).astype(np.uint16).tobytes() if low else b"",
                rest.astype(np.uint32 if self.rest_bits <= 32 else np.uint64).tobytes(),
                np.minimum(counts, 255).astype(np.uint8).tobytes(), counts[counts >= 255].tobytes()]

    def _unpack(self, part: int, fields: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        occupied, ends, high, rest, small, large = fields
        counts = np.frombuffer(small, np.uint8).astype(np.int64)
        counts[counts == 255] = np.frombuffer(large, np.int64)
        last = np.unpackbits(np.frombuffer(ends, np.uint8), count=len(counts))
        quotient = np.flatnonzero(np.unpackbits(np.frombuffer(occupied, np.uint8)))[np.cumsum(last) - last]
        low = self.bits - self.quotient
        first = (np.uint64(part << (self.bits - self.cut)) | quotient.astype(np.uint64) << np.uint64(low))
        if low:
            first |= np.frombuffer(high, np.uint16)
        return first, np.frombuffer(rest, np.uint32 if self.rest_bits <= 32 else np.uint64).astype(np.uint64), counts

    def merge(self, part: int, filters: list[list[bytes]], least: int) -> tuple[list[np.ndarray], np.ndarray]:
        """The id columns and summed counts of the runs that one range of several filters counts
        ``least`` times or more."""
        parts = [self._unpack(part, f) for f in filters]
        first, rest, counts = _sorted_counts(*(np.concatenate([p[k] for p in parts]) for k in range(3)))
        often = counts >= least
        first, rest = permute(first[often], rest[often], self.bits, self.rest_bits, back=True)
        mask = np.uint64((1 << self.bits) - 1)
        return [first, *((rest >> np.uint64(self.bits * k)) & mask for k in reversed(range(self.size - 1)))], counts[often]
