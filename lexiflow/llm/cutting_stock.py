"""Filling sequences of one length from pieces of many lengths."""

from __future__ import annotations

import numpy as np

Pattern = tuple[dict[int, int], int]


def best_pattern(lengths: np.ndarray, prices: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The dearest choice of pieces, repeats allowed, that fits into ``capacity``: a knapsack by dynamic programming."""
    best, last = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    fitting = np.searchsorted(lengths, np.arange(capacity + 1), side="right")
    for room in range(1, capacity + 1):
        best[room] = best[room - 1]
        if k := fitting[room]:
            values = best[room - lengths[:k]] + prices[:k]
            i = int(values.argmax())
            if values[i] > best[room]:
                best[room], last[room] = values[i], i
    counts, room = np.zeros(len(lengths)), capacity
    while room > 0:
        if last[room] < 0:
            room -= 1
        else:
            counts[last[room]] += 1
            room -= lengths[last[room]]
    return best[capacity], counts


def plan_patterns(demand: dict[int, int], capacity: int, gap: float = 0.002, max_columns: int = 1500) -> list[Pattern]:
    """Patterns (pieces by length, how many sequences use it) that hold exactly ``demand``.

    Column generation on the linear program that needs the fewest sequences: the dual
    prices of the lengths go to a knapsack, whose best pattern enters the basis. It ends when
    no pattern is worth more than a sequence, or when at most one sequence or the share ``gap`` could
    still be saved, by the prices or by the room that all pieces fill. Whole uses of the patterns are kept. What rounding leaves,
    less than one sequence a length, is packed greedily, longest pieces first.
    """
    lengths = np.array(sorted(k for k, n in demand.items() if n > 0), dtype=np.int64)
    if not len(lengths):
        return []
    wanted = np.array([demand[int(k)] for k in lengths], dtype=np.float64)
    columns = np.diag(capacity // lengths).astype(np.float64)
    inverse, used = np.diag(1 / np.diag(columns)), wanted / np.diag(columns)
    least = wanted @ lengths / capacity
    for _ in range(max_columns):
        if used.sum() <= max(least + 1, least / (1 - gap)):
            break
        worth, entering = best_pattern(lengths, np.maximum(inverse.sum(axis=0), 0), capacity)
        if worth <= 1 + 1e-9 or 1 - 1 / worth < gap:
            break
        change = inverse @ entering
        ratios = np.where(change > 1e-9, used / np.where(change > 1e-9, change, 1), np.inf)
        leaving = int(ratios.argmin())
        amount = ratios[leaving]
        used = np.maximum(used - amount * change, 0)
        used[leaving] = amount
        row = inverse[leaving] / change[leaving]
        inverse = inverse - np.outer(change, row)
        inverse[leaving] = row
        columns[:, leaving] = entering
    left = {int(k): demand[int(k)] for k in lengths}
    patterns: list[Pattern] = []
    for i in np.argsort(-used, kind="stable"):
        counts = {int(k): int(n) for k, n in zip(lengths, columns[:, i], strict=True) if n}
        times = min([int(used[i] + 1e-6), *(left[k] // n for k, n in counts.items())])
        if times:
            patterns.append((counts, times))
            left = {k: n - times * counts.get(k, 0) for k, n in left.items()}
    return patterns + _greedy(left, capacity)


def _greedy(left: dict[int, int], capacity: int) -> list[Pattern]:
    patterns = []
    while left := {k: n for k, n in left.items() if n}:
        counts, room = {}, capacity
        for k in sorted(left, reverse=True):
            if n := min(left[k], room // k):
                counts[k] = n
                room -= n * k
        times = min(left[k] // n for k, n in counts.items())
        patterns.append((counts, times))
        left = {k: n - times * counts.get(k, 0) for k, n in left.items()}
    return patterns
