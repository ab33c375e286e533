"""The one-dimensional cutting-stock problem, by column generation.

Given how many items there are of each length, find patterns (how many items
of each length share one roll) and how often to repeat each, with few rolls.
The problem has one row per distinct length, however many items there are.
"""

from __future__ import annotations

import numpy as np


def best_pattern(lengths: np.ndarray, prices: np.ndarray, capacity: int) -> tuple[np.ndarray, float]:
    """The most valuable filling of one roll: an unbounded knapsack, solved by dynamic programming."""
    value = np.zeros(capacity + 1)
    choice = np.full(capacity + 1, -1)
    for room in range(1, capacity + 1):
        fits = np.searchsorted(lengths, room, side="right")
        value[room] = value[room - 1]
        if fits:
            offers = value[room - lengths[:fits]] + prices[:fits]
            k = int(np.argmax(offers))
            if offers[k] > value[room] + 1e-12:
                value[room], choice[room] = offers[k], k
    pattern = np.zeros(len(lengths), np.int64)
    room = capacity
    while room > 0:
        if choice[room] < 0:
            room -= 1
        else:
            pattern[choice[room]] += 1
            room -= lengths[choice[room]]
    return pattern, float(value[capacity])


def relaxed_solution(
    lengths: np.ndarray, demand: np.ndarray, capacity: int, gap: float = 0.002
) -> tuple[np.ndarray, np.ndarray]:
    """Fractional repeats, by the simplex method: ``patterns`` (one per column) and ``repeats``.

    A best pattern worth ``v`` rolls proves that no solution needs fewer than
    ``1 / v`` of the present rolls, so the search ends within ``gap`` of the optimum.
    """
    patterns = np.diag(capacity // lengths)
    inverse = np.diag(1.0 / (capacity // lengths))
    repeats = inverse @ demand
    while True:
        prices = inverse.sum(axis=0)
        pattern, value = best_pattern(lengths, prices, capacity)
        if value <= 1 + gap:
            return patterns, repeats
        change = inverse @ pattern
        limits = np.full(len(repeats), np.inf)
        limits[change > 1e-9] = np.maximum(repeats[change > 1e-9], 0) / change[change > 1e-9]
        out = int(np.argmin(limits))
        step = limits[out]
        repeats = repeats - step * change
        repeats[out] = step
        patterns[:, out] = pattern
        inverse[out] /= change[out]
        change[out] = 0
        inverse -= np.outer(change, inverse[out])


def cutting_plan(counts: np.ndarray) -> list[tuple[np.ndarray, int]]:
    """Patterns and whole repeats that hold exactly ``counts[k]`` items of length ``k``.

    Rolls have length ``len(counts) - 1``.  Fractional repeats are rounded
    down; the few items left over fill further rolls, longest first.
    """
    capacity = len(counts) - 1
    lengths = np.flatnonzero(counts)
    lengths = lengths[lengths > 0]
    left = counts[lengths].astype(np.int64)
    plan = []

    def use(pattern: np.ndarray, times: int) -> None:
        full = np.zeros(capacity + 1, np.int64)
        full[lengths] = pattern
        plan.append((full, times))
        left[:] -= pattern * times

    if len(lengths):
        patterns, repeats = relaxed_solution(lengths, left.astype(float), capacity)
        for k in np.argsort(-repeats, kind="stable"):
            own = patterns[:, k]
            times = min(int(repeats[k] + 1e-6), int((left[own > 0] // own[own > 0]).min()))
            if times > 0:
                use(own, times)
    while left.any():
        room, pattern = capacity, np.zeros(len(lengths), np.int64)
        for k in range(len(lengths) - 1, -1, -1):
            pattern[k] = min(left[k], room // lengths[k])
            room -= pattern[k] * lengths[k]
        use(pattern, int((left[pattern > 0] // pattern[pattern > 0]).min()))
    return plan
