"""Sorting suffixes of a byte buffer by hashed comparisons, in numpy.

Prefix sums of a polynomial hash give the hash of any substring in constant
time, and binary search over lengths then gives how far two suffixes agree.
A mergesort that compares this way never scans the text.
"""

from __future__ import annotations

import numpy as np

_COMPARED = 1 << 20


class SubstringHash:
    """Hashes of substrings of one buffer, modulo 2**64.

    Position i adds value(byte) * base**i to the prefix sum; dividing by
    base**start makes equal substrings hash alike wherever they start.
    """

    _powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def __init__(self, data: np.ndarray, seed: int = 1):
        rng = np.random.default_rng(seed)
        values = rng.integers(1, 2**63, 256, dtype=np.uint64)
        base = int(rng.integers(1, 2**62, dtype=np.uint64)) * 2 + 1
        up, self.down = self._power_tables(seed, base, len(data) + 1)
        self.data = data
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(values[data] * up[:len(data)], out=self.sums[1:])

    @classmethod
    def _power_tables(cls, seed: int, base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
        tables = cls._powers.get(seed)
        if tables is None or len(tables[0]) < size:
            tables = tuple(np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(size - 1, b, np.uint64))])
                           for b in (base, pow(base, -1, 2**64)))
            cls._powers[seed] = tables
        return tables

    def of(self, start: np.ndarray, size: np.ndarray | int) -> np.ndarray:
        return (self.sums[start + size] - self.sums[start]) * self.down[start]

    def of_all(self, size: int) -> np.ndarray:
        """Hash of the substring of this size at every position where one fits."""
        n = max(0, len(self.data) - size + 1)
        return (self.sums[size:size + n] - self.sums[:n]) * self.down[:n]

    def agreement(self, a: np.ndarray, b: np.ndarray, depth: int) -> np.ndarray:
        """Length of the common prefix of suffixes a and b, up to ``depth``."""
        low, high = np.zeros(len(a), np.int64), np.full(len(a), depth, np.int64)
        equal = self.of(a, depth) == self.of(b, depth)
        low[equal] = depth
        open_ = np.flatnonzero(~equal)
        high[open_] -= 1
        while len(open_):
            middle = (low[open_] + high[open_] + 1) >> 1
            same = self.of(a[open_], middle) == self.of(b[open_], middle)
            low[open_[same]] = middle[same]
            high[open_[~same]] = middle[~same] - 1
            open_ = open_[low[open_] < high[open_]]
        return low

    def less(self, a: np.ndarray, b: np.ndarray, depth: int, or_equal: np.ndarray) -> np.ndarray:
        """Whether suffix a comes before b within ``depth`` bytes."""
        common = self.agreement(a, b, depth)
        full = common == depth
        at = np.where(full, 0, common)
        return np.where(full, or_equal, self.data[a + at] < self.data[b + at])


def _leading_bytes(data: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    key = np.zeros(len(suffixes), np.uint64)
    for i in range(8):
        key = (key << np.uint64(8)) | data[suffixes + i].astype(np.uint64)
    return key


def sort_suffixes(hashes: SubstringHash, suffixes: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Order suffixes by their first ``depth`` bytes (8 or more, all within the buffer).

    Returns the order and, for each place in it, whether the suffix there
    agrees with the one before in all ``depth`` bytes. Suffixes are arranged
    by their first eight bytes; those that tie are merged in runs of doubling
    length, each finding its place in the neighbouring run by binary search.
    """
    n = len(suffixes)
    lead = _leading_bytes(hashes.data, suffixes)
    order = np.argsort(lead, kind="stable")
    lead = lead[order]
    heads = np.flatnonzero(np.concatenate([np.ones(min(n, 1), bool), lead[1:] != lead[:-1]]))
    sizes = np.diff(np.append(heads, n))
    first, size = np.repeat(heads, sizes), np.repeat(sizes, sizes)
    width, longest = 1, int(sizes.max(initial=0))
    while width < longest:
        at = np.flatnonzero(size > width)
        group, rank = first[at], at - first[at]
        run = rank // width
        other = (run ^ 1) * width
        low = np.minimum(other, size[at])
        start = low.copy()
        high = np.minimum(other + width, size[at])
        own, is_second = suffixes[order[at]], (run & 1).astype(bool)
        open_ = np.flatnonzero(low < high)
        while len(open_):
            middle = (low[open_] + high[open_]) >> 1
            there = suffixes[order[group[open_] + middle]]
            before = hashes.less(there, own[open_], depth, is_second[open_])
            low[open_[before]] = middle[before] + 1
            high[open_[~before]] = middle[~before]
            open_ = open_[low[open_] < high[open_]]
        merged = order.copy()
        merged[group + (run & ~1) * width + rank % width + low - start] = order[at]
        order, width = merged, width * 2
    placed = suffixes[order]
    same = np.zeros(n, bool)
    if n > 1:
        same[1:] = hashes.of(placed[1:], depth) == hashes.of(placed[:-1], depth)
    return order, same


def same_bytes(data: np.ndarray, a: np.ndarray, b: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Whether substrings at a and b of the given sizes (1 or more) are equal, byte by byte.

    Compares about ``_COMPARED`` bytes at a time, whose indexes take eight times their room.
    """
    ends = np.cumsum(size)
    cuts = np.unique(np.searchsorted(ends, np.arange(0, int(size.sum()), _COMPARED), "right")).tolist()
    equal = np.zeros(len(a), bool)
    for first, last in zip(cuts, [*cuts[1:], len(a)]):
        n = size[first:last]
        shift = np.cumsum(n) - n
        step = np.arange(int(n.sum())) - np.repeat(shift, n)
        alike = data[np.repeat(a[first:last], n) + step] == data[np.repeat(b[first:last], n) + step]
        equal[first:last] = np.logical_and.reduceat(alike, shift)
    return equal
