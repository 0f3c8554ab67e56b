"""A Bloom filter that holds quantised counts.

A count is kept as its order of magnitude: an item is inserted once per
doubling of its count, beginning with the least count that is kept.  A lookup
probes level after level until it misses, so a false positive can only raise a
count, and rarely by more than one doubling.  The first level has more probes:
there, a false positive would make an unknown item a known one.
"""

from __future__ import annotations

import numpy as np

FIRST_PROBES, PROBES = 14, 9
BITS_PER_PROBE = 2
# In a shorter segment, the probes of two items would often fall in line.
LEAST_BITS = 65_536


def mix(keys: np.ndarray) -> np.ndarray:
    """Spread 64-bit keys with two multiply-and-shift steps."""
    keys = (keys ^ (keys >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    keys = (keys ^ (keys >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return keys ^ (keys >> np.uint64(31))


def _first_and_step(keys: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
    """Each probe of an item at a level lies one step after the last."""
    first = mix(keys + np.uint64(level * 0x9E3779B97F4A7C15 % 2**64))
    return first, mix(first) | np.uint64(1)


def segment_of(keys: np.ndarray, n_segments: int) -> np.ndarray:
    """The segment that holds each key."""
    return (mix(keys ^ np.uint64(0x5DEECE66D)) % np.uint64(n_segments)).astype(np.int64)


def build_segment(keys: np.ndarray, counts: np.ndarray, least: int) -> bytes:
    """The filter over the keys of one segment, whose counts are ``least`` or more."""
    depth = 1 + np.floor(np.log2(counts / least)).astype(np.int64)
    probes = PROBES * int(depth.sum()) + (FIRST_PROBES - PROBES) * len(depth)
    bits = np.zeros(max(LEAST_BITS, 8 * (1 + probes * BITS_PER_PROBE // 8)), bool)
    for level in range(1, int(depth.max(initial=0)) + 1):
        at, step = _first_and_step(keys[depth >= level], level)
        for _ in range(FIRST_PROBES if level == 1 else PROBES):
            bits[at % np.uint64(len(bits))] = True
            at = at + step
    return np.packbits(bits, bitorder="little").tobytes()


class CountFilter:
    """All segments side by side."""

    def __init__(self, segments: dict[int, bytes], n_segments: int, least: int) -> None:
        parts = [np.frombuffer(segments.get(i, bytes(1)), np.uint8) for i in range(n_segments)]
        self.bits, self.least = np.concatenate(parts), least
        self.sizes = np.array([8 * len(part) for part in parts], np.uint64)
        self.starts = np.cumsum(self.sizes) - self.sizes

    def counts(self, keys: np.ndarray) -> np.ndarray:
        """Estimated count of each key: 0, or the middle of its doubling."""
        segment = segment_of(keys, len(self.sizes))
        level, reached, alive = 0, np.zeros(len(keys)), np.arange(len(keys))
        while len(alive):
            level += 1
            at, step = _first_and_step(keys[alive], level)
            start, size = self.starts[segment[alive]], self.sizes[segment[alive]]
            for probes in (2, (FIRST_PROBES if level == 1 else PROBES) - 2):  # most misses show at once
                hit = np.ones(len(alive), bool)
                for _ in range(probes):
                    place = start + at % size
                    hit &= (self.bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 > 0
                    at = at + step
                alive, at, step, start, size = (x[hit] for x in (alive, at, step, start, size))
            reached[alive] = level
        return np.where(reached > 0, self.least * np.sqrt(2) * 2.0 ** (reached - 1), 0)
