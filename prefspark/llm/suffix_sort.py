"""Which strings of a fixed length occur twice, by a suffix sort that compares hashes.

Prefix polynomial hashes give the hash of any substring at once, so a binary search finds
how far two suffixes agree, and one comparison costs a logarithm of the length. A merge
sort with these comparisons runs over all groups at the same time in numpy.
"""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15 | 1


class Suffixes:
    """Suffixes of a byte string, compared on their first ``length`` bytes."""

    def __init__(self, data: bytes, length: int):
        self.length = length
        self.data = np.frombuffer(data, dtype=np.uint8)
        self.powers = np.full(len(data) + 1, BASE, dtype=np.uint64)
        self.powers[0] = 1
        np.multiply.accumulate(self.powers, out=self.powers)
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum((self.data + np.uint64(1)) * self.powers[:-1], out=self.sums[1:])

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many bytes the suffixes at ``a`` and ``b`` share, ``length`` at most."""
        low, high = np.zeros(len(a), dtype=np.int64), np.full(len(a), self.length, dtype=np.int64)
        shift_a, shift_b = self.powers[np.maximum(b - a, 0)], self.powers[np.maximum(a - b, 0)]
        from_a, from_b = self.sums[a], self.sums[b]
        middle = high  # most pairs in question agree all the way
        for _ in range(self.length.bit_length() + 1):
            same = (self.sums[a + middle] - from_a) * shift_a == (self.sums[b + middle] - from_b) * shift_b
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
            if (low >= high).all():
                break
            middle = (low + high + 1) // 2
        return low

    def before(self, a: np.ndarray, b: np.ndarray, ties: bool) -> np.ndarray:
        """Whether the suffixes at ``a`` sort before those at ``b``; ``ties`` is for equal ones."""
        shared = self.common(a, b)
        end = len(self.data) - 1
        less = self.data[np.minimum(a + shared, end)] < self.data[np.minimum(b + shared, end)]
        return np.where(shared == self.length, ties, less)

    def sort(self, places: np.ndarray, groups: np.ndarray) -> np.ndarray:
        """``places`` with each group's suffixes sorted; a group's members lie side by side."""
        places = places.copy()
        first = np.flatnonzero(np.append(True, groups[1:] != groups[:-1]))
        size = np.diff(np.append(first, len(groups)))
        begin, end = np.repeat(first, size), np.repeat(first + size, size)
        rank = np.arange(len(places)) - begin
        width = 1
        while width < size.max():
            left = rank // width % 2 == 0
            start = begin + rank // width * width
            other = np.where(left, start + width, start - width)
            busy = np.flatnonzero((other < end) & (end - begin > width))
            own, left, start, other = places[busy], left[busy], start[busy], other[busy]
            low, high = other.copy(), np.minimum(other + width, end[busy])
            while (open_ := np.flatnonzero(low < high)).size:  # how many of the other run come first
                middle = (low[open_] + high[open_]) // 2
                ahead = np.empty(len(open_), dtype=bool)
                for side in (True, False):  # equal ones: the left run comes first
                    mine = np.flatnonzero(left[open_] == side)
                    ahead[mine] = self.before(places[middle[mine]], own[open_][mine], ties=not side)
                low[open_] = np.where(ahead, middle + 1, low[open_])
                high[open_] = np.where(ahead, high[open_], middle)
            moved = np.minimum(start, other) + (busy - start) + (low - other)
            places[moved] = own
            width *= 2
        return places

    def equal(self, a: np.ndarray, b: np.ndarray, part: int = 20_000) -> np.ndarray:
        """Byte by byte: whether the strings at ``a`` and ``b`` are the same."""
        steps = np.arange(self.length)
        return np.concatenate([np.zeros(0, dtype=bool)] + [
            (self.data[a[k: k + part, None] + steps] == self.data[b[k: k + part, None] + steps]).all(axis=1)
            for k in range(0, len(a), part)])


def repeated(data: bytes, places: np.ndarray, groups: np.ndarray, length: int) -> np.ndarray:
    """For each place, whether its string of ``length`` bytes occurs at another place of its group."""
    found = np.zeros(len(places), dtype=bool)
    order = np.argsort(groups, kind="stable")
    sorted_groups = groups[order]
    same = sorted_groups[1:] == sorted_groups[:-1]
    several = np.append(same, False) | np.append(False, same)
    order, sorted_groups = order[several], sorted_groups[several]
    if not len(order):
        return found
    suffixes = Suffixes(data, length)
    line = suffixes.sort(places[order], sorted_groups)
    near = np.flatnonzero(sorted_groups[1:] == sorted_groups[:-1])
    near = near[suffixes.common(line[near], line[near + 1]) == length]
    near = near[suffixes.equal(line[near], line[near + 1])]
    twice = np.unique(np.concatenate([line[near], line[near + 1]]))
    return np.isin(places, twice)
