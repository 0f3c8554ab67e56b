"""Cutting-stock plans by column generation.

Pieces of given sizes are to be cut from as few bars of one length as
possible.  A linear program over cutting patterns starts from one pattern per
size; a knapsack over its prices finds the pattern that would save most, until
none saves anything.
"""

from __future__ import annotations

import numpy as np


def best_pattern(prices: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The pattern of greatest total price, without pieces that add nothing.
    ``prices[i]`` is that of size i + 1."""
    worth = np.where(prices > 1e-12, prices, -np.inf)
    value, last = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(1, capacity + 1):
        options = worth[:room] + value[room - 1::-1][:len(prices)]
        best = options.argmax()
        if options[best] > value[room - 1] + 1e-12:
            value[room], last[room] = options[best], best
        else:
            value[room] = value[room - 1]  # one unit stays empty
    counts, room = np.zeros(len(prices), int), capacity
    while room > 0:
        if last[room] >= 0:
            counts[last[room]] += 1
        room -= max(last[room], 0) + 1
    return value[capacity], counts


def fractional_plan(demand: np.ndarray, capacity: int, rounds: int = 5000) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (one per column) and how often to cut each, fractions allowed.

    ``demand[i]`` pieces of size i + 1 are needed.  Every step keeps a plan
    that meets the demand, so stopping after ``rounds`` costs bars, not pieces.
    """
    sizes = np.flatnonzero(demand) + 1
    fits = capacity // sizes
    patterns, inverse, used = np.diag(fits), np.diag(1 / fits), demand[sizes - 1] / fits
    for _ in range(rounds):
        prices = np.zeros(len(demand))
        prices[sizes - 1] = inverse.sum(axis=0)
        value, pattern = best_pattern(prices, capacity)
        if value <= 1 + 1e-7:
            break
        pattern = pattern[sizes - 1]
        change = inverse @ pattern
        falls = np.flatnonzero(change > 1e-9)
        out = falls[np.argmin(used[falls] / change[falls])]
        step = used[out] / change[out]
        used = np.maximum(used - step * change, 0)
        used[out] = step
        patterns[:, out] = pattern
        inverse[out] /= change[out]
        others = np.arange(len(sizes)) != out
        inverse[others] -= np.outer(change[others], inverse[out])
    whole = np.zeros((len(demand), len(sizes)), int)
    whole[sizes - 1] = patterns
    return whole, used


def cutting_plan(demand: np.ndarray, capacity: int) -> list[tuple[np.ndarray, int]]:
    """Patterns with whole numbers of bars that yield exactly ``demand``.

    The fractional plan is rounded down; what is then missing is placed
    largest first, each bar taking as many of the largest pieces as fit.
    """
    patterns, used = fractional_plan(demand, capacity)
    plan, left = [], demand.copy()
    for pattern, n in zip(patterns.T, np.floor(used + 1e-6)):
        n = int(min(n, *(left[pattern > 0] // pattern[pattern > 0])))
        if n > 0:
            plan.append((pattern, n))
            left = left - pattern * n
    while left.any():
        room, pattern = capacity, np.zeros(len(demand), int)
        for i in np.flatnonzero(left)[::-1]:
            pattern[i] = min(left[i], room // (i + 1))
            room -= pattern[i] * (i + 1)
        runs = int((left[pattern > 0] // pattern[pattern > 0]).min())
        plan.append((pattern, runs))
        left = left - pattern * runs
    return plan
