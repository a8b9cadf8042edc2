"""Filling sequences of one length from a histogram of piece lengths.

The linear program "how often is each filling pattern used so that all pieces
are placed in the fewest sequences" is solved by column generation: a few
patterns are in the program, and a knapsack over the current prices of the
lengths finds the pattern that would help most, until none does.
"""

from __future__ import annotations

import numpy as np

#: Lengths are rounded up to a multiple of this in the program, which keeps it small.
GRAIN = 8
#: Stop when the program is within this share of its lower bound.
GAP = 5e-3


def _best_pattern(price: np.ndarray, size: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The most valuable pattern of sizes within the capacity (sizes ascending, any number of each)."""
    value, choice = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    fitting = np.searchsorted(size, np.arange(capacity + 1), side="right")
    for room in range(1, capacity + 1):
        value[room], choice[room] = value[room - 1], -1
        if k := fitting[room]:
            total = price[:k] + value[room - size[:k]]
            best = int(total.argmax())
            if total[best] > value[room] + 1e-12:
                value[room], choice[room] = total[best], best
    pattern, room = np.zeros(len(size)), capacity
    while room > 0:
        if choice[room] < 0:
            room -= 1
        else:
            pattern[choice[room]] += 1
            room -= size[choice[room]]
    return value[capacity], pattern


def _solve(size: np.ndarray, need: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Patterns as columns and how often each is used; fractions are allowed."""
    patterns = np.diag((capacity // size).astype(float))
    inverse = np.diag(1 / np.diag(patterns))
    used = inverse @ need
    for _ in range(40 * len(size)):
        price = inverse.sum(axis=0)
        value, pattern = _best_pattern(price, size, capacity)
        if value <= 1 + GAP:  # used.sum() / value is a lower bound
            break
        step = inverse @ pattern
        ratio = np.where(step > 1e-9, used / np.where(step > 1e-9, step, 1), np.inf)
        out = int(ratio.argmin())
        used = np.maximum(used - ratio[out] * step, 0)
        used[out] = ratio[out]
        patterns[:, out] = pattern
        row = inverse[out] / step[out]
        inverse -= np.outer(step, row)
        inverse[out] = row
    return patterns, used


def _first_fit(size: np.ndarray, left: np.ndarray, capacity: int) -> list[tuple[np.ndarray, int]]:
    """Patterns for the pieces that rounding leaves over: the longest that fits comes next."""
    found = []
    left = left.copy()
    while left.any():
        pattern, room = np.zeros(len(size), np.int64), capacity
        for i in np.flatnonzero(left)[::-1]:
            take = min(left[i], room // size[i])
            pattern[i] += take
            room -= take * size[i]
        times = int((left[pattern > 0] // pattern[pattern > 0]).min())
        left -= times * pattern
        found.append((pattern, times))
    return found


def filling_patterns(lengths: np.ndarray, counts: np.ndarray, capacity: int) -> list[tuple[dict[int, int], int]]:
    """Patterns that place ``counts`` pieces of ``lengths``, with how often each is used.

    A pattern maps lengths to numbers of pieces and fills at most ``capacity``.
    All pieces are placed exactly once.
    """
    order = np.argsort(lengths)
    lengths, counts = np.asarray(lengths)[order], np.asarray(counts)[order]
    if not len(lengths):
        return []
    grain = GRAIN if capacity % GRAIN == 0 else 1
    size, member = np.unique(-(-lengths // grain), return_inverse=True)
    need = np.bincount(member, counts).astype(np.int64)
    patterns, used = _solve(size, need.astype(float), capacity // grain)
    left = need.copy()
    chosen = []
    for k in np.argsort(-used, kind="stable"):
        pattern = patterns[:, k].astype(np.int64)
        here = pattern > 0
        if here.any() and (times := int(min(used[k] + 1e-6, (left[here] // pattern[here]).min()))) > 0:
            left -= times * pattern
            chosen.append((pattern, times))
    chosen += _first_fit(size, left, capacity // grain)
    return _by_length(chosen, lengths, counts.copy(), member, len(size))


def _by_length(chosen, lengths, counts, member, classes) -> list[tuple[dict[int, int], int]]:
    """Give each class of rounded lengths in the patterns the real lengths it stands for."""
    stock = [[[int(lengths[i]), int(counts[i])] for i in np.flatnonzero(member == c)] for c in range(classes)]
    result = []
    for pattern, times in chosen:
        while times:
            real: dict[int, int] = {}
            taken: dict[tuple[int, int], int] = {}
            for c in np.flatnonzero(pattern):
                wanted, at = int(pattern[c]), 0
                while wanted:
                    while not stock[c][at][1]:
                        at += 1
                    take = min(wanted, stock[c][at][1])
                    real[stock[c][at][0]] = real.get(stock[c][at][0], 0) + take
                    taken[c, at] = take
                    wanted, at = wanted - take, at + 1
            repeat = min([times, *(stock[c][at][1] // n for (c, at), n in taken.items())])
            for (c, at), n in taken.items():
                stock[c][at][1] -= n * repeat
            result.append((real, repeat))
            times -= repeat
    return result
