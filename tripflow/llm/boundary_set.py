"""A compressed set of text positions with fast counting and selection.

Positions are kept in containers of 2**16, each in the form that takes least room: a list of
members, a bitmap, or runs of consecutive members.  The number of members before each container
is kept, too, so the member with any number is found by choosing its container and selecting
inside it, and nothing has to count through the text.
"""

from __future__ import annotations

import numpy as np

_SPAN = 1 << 16


class _List:
    """Few members: their places in the container."""

    def __init__(self, members: np.ndarray):
        self.members = np.flatnonzero(members).astype(np.uint16)

    def select(self, numbers: np.ndarray) -> np.ndarray:
        return self.members[numbers].astype(np.int64)

    def rank(self, places: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.members, places)


class _Bitmap:
    """Many scattered members: one bit per place, and the number of members before each byte."""

    def __init__(self, members: np.ndarray):
        self.bits = np.packbits(members, bitorder="little")
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.bits), dtype=np.int32)])

    def select(self, numbers: np.ndarray) -> np.ndarray:
        byte = np.searchsorted(self.before, numbers, "right") - 1
        bits = np.unpackbits(self.bits[byte][:, None], axis=1, bitorder="little")
        wanted = (numbers - self.before[byte] + 1)[:, None]
        return byte * 8 + (np.cumsum(bits, axis=1) == wanted).argmax(axis=1)

    def rank(self, places: np.ndarray) -> np.ndarray:
        byte = np.minimum(places >> 3, len(self.bits) - 1)
        below = (1 << (places - byte * 8)) - 1
        return self.before[byte] + np.bitwise_count(self.bits[byte] & below.astype(np.uint16))


class _Runs:
    """Members in few unbroken runs: where each begins and how many members precede it."""

    def __init__(self, members: np.ndarray):
        turns = np.flatnonzero(np.diff(np.concatenate([[0], members.view(np.int8), [0]])))
        self.starts, sizes = turns[::2], turns[1::2] - turns[::2]
        self.before = np.concatenate([[0], np.cumsum(sizes)])

    def select(self, numbers: np.ndarray) -> np.ndarray:
        run = np.searchsorted(self.before, numbers, "right") - 1
        return self.starts[run] + numbers - self.before[run]

    def rank(self, places: np.ndarray) -> np.ndarray:
        run = np.searchsorted(self.starts, places, "right") - 1
        inside = np.minimum(self.before[run] + places - self.starts[run], self.before[run + 1])
        return np.where(run < 0, 0, inside)


def _container(members: np.ndarray) -> _List | _Bitmap | _Runs:
    """The smallest form: 2 bytes for a listed member, 8 for a run, 1 for 8 places."""
    count, runs = np.count_nonzero(members), np.count_nonzero(members[1:] > members[:-1]) + 1
    sizes = {_Runs: 8 * runs, _List: 2 * count, _Bitmap: len(members) // 8 + 1}
    return min(sizes, key=sizes.get)(members)


class BoundarySet:
    """The positions at which ``members`` (one bool per position) is true."""

    def __init__(self, members: np.ndarray):
        parts = [members[k : k + _SPAN] for k in range(0, len(members), _SPAN)]
        self.containers = [_container(x) for x in parts]
        self.before = np.concatenate([[0], np.cumsum([np.count_nonzero(x) for x in parts], dtype=np.int64)])

    def _each(self, chosen: np.ndarray, inside: np.ndarray, how: str) -> np.ndarray:
        result = np.zeros(len(chosen), np.int64)
        for k in np.unique(chosen).tolist():
            own = np.flatnonzero(chosen == k)
            result[own] = getattr(self.containers[k], how)(inside[own])
        return result

    def select(self, numbers: np.ndarray) -> np.ndarray:
        """The position of each member with one of ``numbers``, counted from 0."""
        chosen = np.searchsorted(self.before, numbers, "right") - 1
        return chosen * _SPAN + self._each(chosen, numbers - self.before[chosen], "select")

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """How many members lie before each of ``positions``."""
        chosen = np.minimum(positions // _SPAN, len(self.containers) - 1)
        return self.before[chosen] + self._each(chosen, positions - chosen * _SPAN, "rank")
