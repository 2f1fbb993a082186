"""Long repeats within a pool of byte strings, by a run-length compressed Burrows-Wheeler transform.

In suffix order, text before equal contexts is often equal too, so the
transform of repetitive strings has few runs. Only at the ends of runs are the
matches between neighbouring suffixes compared; within a run, the match of the
next position is one byte shorter than that of the one before. A stream over
the text therefore gives every position's longest match from the samples.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

_PACKED = 7  # symbols of nine bits in one number


def repeated_starts(strings: Sequence[bytes], length: int) -> list[np.ndarray]:
    """For each string, a flag for each start: does its ``length``-byte string start elsewhere in the pool too?

    Strings that are too short get an empty array.
    """
    sizes = np.array([len(s) for s in strings], np.int64)
    ends = np.cumsum(sizes + 1)  # a separator follows each string
    symbols = np.frombuffer(b"\0".join([*strings, b""]), np.uint8).astype(np.int64) + 1
    symbols[ends - 1] = 0
    matches = _longest_matches(symbols)
    return [matches[end - 1 - size : end - length] >= length if size >= length else np.empty(0, bool) for end, size in zip(ends, sizes, strict=True)]


def _longest_matches(symbols: np.ndarray) -> np.ndarray:
    """For each position, the length of its longest match with another position."""
    packed = _packed(symbols)
    order = _suffix_order(symbols, packed)
    before = np.where(order > 0, symbols[order - 1], 0)
    run_starts = 1 + np.flatnonzero((before[1:] != before[:-1]) | (before[1:] == 0))
    upper, lower = order[run_starts - 1], order[run_starts]
    common = _common_prefix(packed, upper, lower)
    reach = np.zeros((2, len(symbols)), np.int64)
    reach[0, lower], reach[1, upper] = lower + common, upper + common
    return np.maximum.accumulate(reach, axis=1).max(axis=0) - np.arange(len(symbols))


def _packed(symbols: np.ndarray) -> np.ndarray:
    """The next symbols of each position in one number; zeros from the string's end on."""
    padded = np.concatenate([symbols, np.zeros(_PACKED, np.int64)])
    out, open_ = np.zeros(len(symbols), np.int64), np.ones(len(symbols), bool)
    for i in range(_PACKED):
        ahead = padded[i : i + len(symbols)]
        open_ &= ahead > 0
        out = out << 9 | np.where(open_, ahead, 0)
    return out


def _suffix_order(symbols: np.ndarray, packed: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in order, by doubling the sorted length where ties are left.

    A suffix ends with its string; of equal ones, that of the earlier string is first.
    """
    order = np.argsort(packed, kind="stable")
    order = order[symbols[order] > 0]
    closed = (packed & 511) == 0  # the string ends within the packed symbols: settled by position
    new = np.concatenate([[True], (packed[order[1:]] != packed[order[:-1]]) | closed[order[1:]]]) if len(order) else np.empty(0, bool)
    rank = np.zeros(len(symbols) + 1, np.int64)
    known = _PACKED
    while True:
        starts = np.flatnonzero(new)
        sizes = np.diff(starts, append=len(order))
        rank[order] = np.repeat(starts, sizes) + 1
        tied = np.flatnonzero(np.repeat(sizes > 1, sizes))
        if not len(tied):
            return order
        at = order[tied]
        group, following = rank[at], rank[np.minimum(at + known, len(symbols))]
        by = np.lexsort((following, group))
        order[tied], group, following = at[by], group[by], following[by]
        new[tied[1:]] |= (following[1:] != following[:-1]) | (group[1:] != group[:-1])
        # two suffixes whose strings end right after the known length: settled by position
        new[tied[1:]] |= following[1:] == 0
        known *= 2


def _common_prefix(packed: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Common bytes of each pair of suffixes."""
    found = np.zeros(len(a), np.int64)
    going = np.arange(len(a))
    while len(going):
        x, y = packed[a[going] + found[going]], packed[b[going] + found[going]]
        equal, live = np.zeros(len(going), np.int64), np.ones(len(going), bool)
        for shift in range(9 * (_PACKED - 1), -1, -9):
            p = x >> shift & 511
            live &= (p == (y >> shift & 511)) & (p > 0)
            equal += live
        found[going] += equal
        going = going[live]
    return found
