"""A trie of n-gram sets that finds every similar pair in one traversal.

The sets are stored as sorted sequences in one order of n-grams, most common
first, so sets with much in common share a path.  Going down a path counts, for
all sets at once, how much each of them overlaps with it.
"""

from __future__ import annotations

import numpy as np


class SetTrie:
    """Sets as sequences in trie order, with the length that neighbours share."""

    def __init__(self, sets: list[np.ndarray]) -> None:
        self.sizes = np.array([len(s) for s in sets], np.int64)
        owner = np.repeat(np.arange(len(sets)), self.sizes)
        _, gram, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        by_count = np.argsort(-counts, kind="stable")
        place = np.empty(len(counts), np.int64)
        place[by_count] = np.arange(len(counts))
        place = place[gram]
        shared = place < (counts > 1).sum()  # an n-gram of one set overlaps with nothing
        place, owner = place[shared], owner[shared]
        self.holders = owner[np.argsort(place, kind="stable")]
        self.first = np.concatenate([[0], np.cumsum(counts[by_count])])
        ends = np.cumsum(np.bincount(owner, minlength=len(sets)))
        paths = np.split(place[np.lexsort((place, owner))], ends[:-1])
        self.order = np.array(sorted(range(len(sets)), key=[p.astype(">u4").tobytes() for p in paths].__getitem__))
        self.paths = [paths[i] for i in self.order]
        self.lengths = np.array([len(p) for p in self.paths])
        self.common = np.array([0, *map(_common_length, self.paths, self.paths[1:])])

    def overlaps(self, path: np.ndarray) -> np.ndarray:
        """How many n-grams of ``path`` each set holds."""
        held = [self.holders[self.first[g]:self.first[g + 1]] for g in path]
        return np.bincount(np.concatenate(held), minlength=len(self.sizes))


def _common_length(a: np.ndarray, b: np.ndarray) -> int:
    n = min(len(a), len(b))
    differ = a[:n] != b[:n]
    return int(differ.argmax()) if differ.any() else n


def linked_sets(sets: list[np.ndarray], alike: int) -> np.ndarray:
    """For each set, the first one that links connect it with.

    Sets are linked when they are at least ``alike`` per cent the same.  A
    subtree is left when the n-grams that remain cannot make up for those
    missed on the way, or when all that could still be linked is connected.
    """
    trie, group = SetTrie(sets), np.arange(len(sets))
    # a and b are linked if whole * overlap >= alike * (size of a + size of b)
    whole, needed = 100 + alike, alike * trie.sizes
    at_best = whole * trie.lengths - needed[trie.order]
    stack = [(0, len(sets), 0, np.zeros(len(sets), np.int64))]
    while stack:
        start, end, depth, overlap = stack.pop()
        below = trie.common[start + 1:end]
        reach = int(below.min()) if len(below) else int(trie.lengths[start])
        if reach > depth:
            overlap = overlap + trie.overlaps(trie.paths[start][depth:reach])
        possible = group[whole * (overlap - reach) + at_best[start:end].max() >= needed]
        if not (possible != possible[:1]).any():
            continue
        cuts = [start, *(start + 1 + np.flatnonzero(below == reach)), end]
        for a, b in zip(cuts, cuts[1:]):
            if trie.lengths[a] > reach:
                stack.append((a, b, reach, overlap))
                continue
            linked = group[whole * overlap >= needed + needed[trie.order[a]]]
            if (linked != linked[:1]).any():
                group[np.isin(group, linked)] = linked.min()
    return group
