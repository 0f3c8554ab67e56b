"""Order of strings inside a long text, compared by hashes.

A running polynomial hash gives the hash of any stretch in two lookups.  A
binary search over such hashes finds how far two strings agree, so a comparison
takes few steps however long the common part is.
"""

from __future__ import annotations

import functools

import numpy as np

BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
INVERSE = pow(BASE, -1, 2**64)


@functools.lru_cache(maxsize=4)
def _power_table(base: int, bits: int) -> np.ndarray:
    out = np.full(1 << bits, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def _powers(base: int, n: int) -> np.ndarray:
    return _power_table(base, max(16, n.bit_length()))[:n]


class HashedText:
    """Bytes with their running hash."""

    def __init__(self, data: np.ndarray) -> None:
        self.data = data
        self.running = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers(BASE, len(data)), out=self.running[1:])
        self.shift = _powers(INVERSE, len(data) + 1)

    def hashes(self, at: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        """Hash of the stretch of ``length`` bytes at each place."""
        return (self.running[at + length] - self.running[at]) * self.shift[at]

    def all_hashes(self, length: int) -> np.ndarray:
        """Hash of every stretch of ``length`` bytes."""
        return (self.running[length:] - self.running[:-length]) * self.shift[:len(self.running) - length]

    def common(self, a: np.ndarray, b: np.ndarray, length: int) -> np.ndarray:
        """How many of the next ``length`` bytes agree at ``a`` and ``b``."""
        whole = self.hashes(a, length) == self.hashes(b, length)
        a, b = a[~whole], b[~whole]
        agreed, step = np.zeros(len(a), np.int64), 1 << (length.bit_length() - 1)
        while step and len(a):
            further = np.minimum(step, length - agreed)
            agreed += further * (self.hashes(a + agreed, further) == self.hashes(b + agreed, further))
            step >>= 1
        out = np.full(len(whole), length)
        out[~whole] = agreed
        return out

    def compare(self, a: np.ndarray, b: np.ndarray, length: int) -> np.ndarray:
        """Below, equal to or above 0 as the string at ``a`` sorts before, with or after that at ``b``."""
        agreed = self.common(a, b, length)
        last = np.minimum(agreed, length - 1)
        order = self.data[a + last].astype(np.int64) - self.data[b + last]
        return np.where(agreed == length, 0, order)

    def same(self, a: np.ndarray, b: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        """Whether the bytes themselves agree, which hashes only suggest."""
        length, equal = np.broadcast_to(length, len(a)), np.ones(len(a), bool)
        for i in range(int(length.max(initial=0))):
            inside = i < length
            equal &= ~inside | (self.data[np.where(inside, a + i, 0)] == self.data[np.where(inside, b + i, 0)])
        return equal


def merge_sort(text: HashedText, at: np.ndarray, group: np.ndarray, length: int) -> np.ndarray:
    """Order that sorts the strings at ``at`` within each group.

    ``group`` is ascending.  All runs of a width merge at once: each string
    finds by binary search how many of the neighbouring run come before it.
    """
    order = np.arange(len(at))
    first = np.flatnonzero(np.diff(group, prepend=group[:1] - 1))
    size = np.diff(np.append(first, len(at)))
    start, end = np.repeat(first, size), np.repeat(first + size, size)
    width = 1
    while width < size.max(initial=0):
        place = np.flatnonzero(end - start > width)
        s, e = start[place], end[place]
        run, rank = np.divmod(place - s, width)
        low = np.minimum(s + (run ^ 1) * width, e)
        high, begin = np.minimum(low + width, e), low.copy()
        while len(open_ := np.flatnonzero(low < high)):
            middle = (low[open_] + high[open_]) // 2
            sign = text.compare(at[order[middle]], at[order[place[open_]]], length)
            before = (sign < 0) | ((sign == 0) & (run[open_] % 2 == 1))
            low[open_] = np.where(before, middle + 1, low[open_])
            high[open_] = np.where(before, high[open_], middle)
        merged = order.copy()
        merged[s + (run & ~1) * width + rank + low - begin] = order[place]
        order, width = merged, 2 * width
    return order


def equal_strings(text: HashedText, at: np.ndarray, group: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted order of the strings, and the number of the distinct string at each place of it."""
    order = merge_sort(text, at, group, length)
    a, b, g = at[order[:-1]], at[order[1:]], group[order]
    alike = (g[1:] == g[:-1]) & (text.hashes(a, length) == text.hashes(b, length))
    if not text.same(a[alike], b[alike], length).all():
        # Different strings with one hash: sort by the bytes.
        strings = text.data[at[:, None] + np.arange(length)].view(f"V{length}").ravel()
        _, number = np.unique(strings, return_inverse=True)
        order = np.lexsort((number, group))
        alike = (np.diff(number[order]) == 0) & (np.diff(group[order]) == 0)
    return order, np.concatenate([[0], np.cumsum(~alike)])[:len(at)]
