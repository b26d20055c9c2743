"""An enhanced suffix array in numpy: maximal repeats of a text with all their occurrences."""

from __future__ import annotations

import numpy as np

_FIRST = 7  # symbols of 9 bits that fit one key


def _classes(symbols: np.ndarray, longest: int) -> list[tuple[int, np.ndarray]]:
    """For doubling lengths the number of each position's string of that length, in the order
    of the strings.  Strings that run over the end are filled up with zeros."""
    padded = np.concatenate([symbols.astype(np.uint64), np.zeros(_FIRST, np.uint64)])
    keys = np.zeros(len(symbols), np.uint64)
    for k in range(_FIRST):
        keys = keys << np.uint64(9) | padded[k : k + len(symbols)]
    length, levels = _FIRST, [(1, symbols.astype(np.int32))]
    while True:
        own = (np.unique(keys, return_inverse=True)[1] + 1).astype(np.int32)
        levels.append((length, own))
        if length >= longest:
            return levels
        after = np.concatenate([own[length:], np.zeros(min(length, len(own)), own.dtype)])
        keys = own.astype(np.uint64) << np.uint64(32) | after.astype(np.uint64)
        length *= 2


def maximal_repeats(
    symbols: np.ndarray, room: np.ndarray, before: np.ndarray, least: int
) -> tuple[np.ndarray, list[tuple[int, int, int]]]:
    """Repeats of at least ``least`` symbols: the sorted suffixes, and for each maximal repeat
    its length and the first and last suffix that begin with it.

    ``room`` tells how many symbols a match from each position may have, and ``before`` the
    symbol to its left, or -1 where the text is cut.  Neighbouring suffixes are scanned with a
    stack of open intervals with a common prefix.  An interval is reported if what stands
    before its suffixes differs, so that the repeat can't be extended to the left.
    """
    levels = _classes(symbols, int(room.max(initial=0)))
    starts = np.flatnonzero(room >= least)
    suffixes = starts[np.argsort(levels[-1][1][starts], kind="stable")]
    a, b = suffixes[:-1], suffixes[1:]
    common = np.zeros(len(a), np.int64)
    for length, own in [*levels[:0:-1], *[levels[0]] * (_FIRST - 1)]:
        own = np.concatenate([own, np.zeros(1, own.dtype)])
        at, to = np.minimum(a + common, len(symbols)), np.minimum(b + common, len(symbols))
        common += length * ((own[at] == own[to]) & (at < len(symbols)) & (to < len(symbols)))
    common = np.minimum(common, np.minimum(room[a], room[b]))
    left = before[suffixes]
    changes = np.concatenate([[0], np.cumsum((left[1:] != left[:-1]) | (left[1:] < 0))]).tolist()
    found, opened = [], []  # of (length, first suffix)
    close_to = np.flatnonzero(common >= least)
    previous = -2
    for k, length in zip(close_to.tolist(), common[close_to].tolist()):
        if k != previous + 1:
            _close(opened, 0, previous + 1, changes, found)
        first = _close(opened, length, k, changes, found)
        if not opened or opened[-1][0] < length:
            opened.append((length, k if first is None else first))
        previous = k
    _close(opened, 0, previous + 1, changes, found)
    return suffixes, found


def _close(opened: list, length: int, last: int, changes: list, found: list) -> int | None:
    """Close the open intervals longer than ``length``, which end at suffix ``last``."""
    first = None
    while opened and opened[-1][0] > length:
        own, first = opened.pop()
        if changes[last] > changes[first]:
            found.append((own, first, last))
    return first
