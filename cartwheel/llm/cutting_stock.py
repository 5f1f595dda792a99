"""How to fill sequences with pieces of given lengths: a cutting-stock plan.

Column generation: a linear program over patterns (how many pieces of each length
a sequence takes) starts with one pattern for each length.  Its dual prices say
what a piece of each length is worth, a knapsack search finds the pattern worth
most, and that pattern enters the program until none is worth more than a sequence.
"""

from __future__ import annotations

import numpy as np

Pattern = tuple[np.ndarray, int]  # pieces of each length, and how many sequences are filled so


def _best_pattern(worth: np.ndarray, lengths: np.ndarray, capacity: int) -> np.ndarray:
    """The pattern worth most, by dynamic programming over the filled length."""
    value, choice = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for filled in range(1, capacity + 1):
        fits = np.searchsorted(lengths, filled, side="right")
        value[filled] = value[filled - 1]
        if fits:
            options = value[filled - lengths[:fits]] + worth[:fits]
            best = int(options.argmax())
            if options[best] > value[filled]:
                value[filled], choice[filled] = options[best], best
    pattern, filled = np.zeros(len(lengths)), capacity
    while filled > 0:
        if choice[filled] < 0:
            filled -= 1
        else:
            pattern[choice[filled]] += 1
            filled -= lengths[choice[filled]]
    return pattern


def plan(demand: dict[int, int], capacity: int, gap: float = 0.005, patience: int = 300) -> list[Pattern]:
    """Patterns that take exactly ``demand`` pieces of each length (1 to ``capacity``).

    Lengths stand in ascending order.  The search ends when the program is within
    ``gap`` of the fewest sequences possible, or when ``patience`` patterns in a row
    save nothing; either can cost padding but never a piece.
    """
    lengths = np.array(sorted(k for k, n in demand.items() if n > 0), dtype=np.int64)
    if not len(lengths):
        return []
    wanted = np.array([demand[int(k)] for k in lengths], dtype=float)
    patterns = np.diag((capacity // lengths).astype(float))  # a column for each pattern in use
    inverse = np.diag(1 / np.diag(patterns))
    fewest = wanted @ lengths / capacity
    best, idle = np.inf, 0
    while idle < patience:
        copies, worth = inverse @ wanted, inverse.sum(axis=0)
        pattern = _best_pattern(worth, lengths, capacity)
        if pattern @ worth <= 1 + 1e-7 or copies.sum() <= (1 + gap) * fewest:
            break
        change = inverse @ pattern
        ratio = np.full(len(change), np.inf)
        np.divide(np.maximum(copies, 0), change, out=ratio, where=change > 1e-6)
        ties = ratio <= ratio.min() + 1e-9 * wanted.sum()
        leaves = int(np.where(ties, change, 0).argmax())  # a large pivot keeps the inverse exact
        patterns[:, leaves] = pattern
        row = inverse[leaves] / change[leaves]
        inverse -= np.outer(change, row)
        inverse[leaves] = row
        idle = 0 if copies.sum() < best * (1 - 1e-6) else idle + 1
        best = min(best, copies.sum())
    copies = np.floor(np.maximum(inverse @ wanted, 0) + 1e-6).astype(np.int64)
    left, out = wanted.astype(np.int64), []
    for column, n in zip(patterns.T.astype(np.int64), copies):
        used = column > 0
        n = min(int(n), int((left[used] // column[used]).min()))
        if n > 0:
            out.append((column, n))
            left -= n * column
    while left.any():  # what rounding left over: longest pieces first
        pattern, room = np.zeros(len(lengths), dtype=np.int64), capacity
        for i in range(len(lengths) - 1, -1, -1):
            pattern[i] = min(left[i], room // lengths[i])
            room -= pattern[i] * lengths[i]
        used = pattern > 0
        n = int((left[used] // pattern[used]).min())
        out.append((pattern, n))
        left -= n * pattern
    return out
