"""Suffix order of texts to a fixed depth, and the earlier matches it gives."""

from __future__ import annotations

import numpy as np


def prefix_names(data: np.ndarray, length: int) -> np.ndarray:
    """For each position, the rank of the ``length`` bytes that start there.

    Prefix doubling: ranks of 8 bytes give those of 16, and so on; two
    overlapping ranks then give that of ``length`` (8 or more). Past the end, the data counts
    as zeros.
    """
    padded = np.concatenate([data, np.zeros(length + 8, np.uint8)]).astype(np.uint64)
    n = len(data) + length
    keys = np.zeros(n, np.uint64)
    for j in range(8):
        keys = keys << np.uint64(8) | padded[j : j + n]
    names = np.unique(keys, return_inverse=True)[1]
    depth = 8
    while depth < length:
        step = min(depth, length - depth)
        after = np.zeros(n, np.int64)
        after[: n - step] = names[step:]
        names = np.unique(names * np.int64(n + 1) + after, return_inverse=True)[1]
        depth += step
    return names[: len(data)]


def previous_smaller(values: np.ndarray) -> np.ndarray:
    """For each entry, the index of the nearest smaller one before it, or -1."""
    found = np.arange(-1, len(values) - 1)
    open_ = np.flatnonzero(found >= 0)
    while len(open_):
        open_ = open_[values[found[open_]] > values[open_]]
        # All between an entry's pointer and itself are larger, so pointers can be followed at any time.
        found[open_] = found[found[open_]]
        open_ = open_[found[open_] >= 0]
    return found


def repeated_starts(data: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """For ascending ``starts``: does their ``length`` bytes' string start earlier; at any other start?

    In suffix order, the longest match that starts before a position is with the
    previous or the next smaller position, so these two decide.
    """
    names = prefix_names(data, length)[starts]
    order = np.argsort(names, kind="stable")
    names, positions = names[order], starts[order]
    before = previous_smaller(positions)
    after = len(positions) - 1 - previous_smaller(positions[::-1])[::-1]
    after[after == len(positions)] = -1
    earlier, repeated = np.zeros(len(starts), bool), np.zeros(len(starts), bool)
    for other in (before, after):
        match = np.flatnonzero((other >= 0) & (names[other] == names))
        earlier[order[match]] = True
        # Both ends of a link repeat; the first of equal strings is where another's link leads.
        repeated[order[match]] = repeated[order[other[match]]] = True
    return earlier, repeated
