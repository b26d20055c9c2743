"""Where equal windows of different documents are sure to meet.

Every window of a fixed length picks, of all grams in it, the one with the smallest hash.  The
choice depends on the window's content alone, so equal windows pick equal grams wherever they
occur.  Neighbouring windows mostly pick the same gram; they form one segment with it.  Sent
to a shard chosen by the gram, segments with equal windows meet there, and each window of a
text is part of exactly one segment.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard

from tripflow.llm import text_arrays as ta


def segments(hashes: np.ndarray, grams: int, valid: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First window, number of windows and anchor position of every segment.

    ``hashes`` are those of the grams that begin at each position, a window has ``grams`` of
    them, and ``valid`` tells which positions begin a window."""
    count = len(valid)
    if not valid.any():
        return (np.zeros(0, np.int64),) * 3
    place_bits = np.uint64(max(24, len(hashes).bit_length()))
    lowest = hashes >> place_bits << place_bits | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while span < grams:
        step = min(span, grams - span)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        span += step
    anchor = (lowest[:count] & np.uint64((1 << int(place_bits)) - 1)).astype(np.int64)
    anchor[~valid[: len(anchor)]] = -1
    first = np.flatnonzero((anchor >= 0) & (np.concatenate([[-1], anchor[:-1]]) != anchor))
    ends = np.flatnonzero((anchor >= 0) & (np.concatenate([anchor[1:], [-1]]) != anchor)) + 1
    return first, ends - first, anchor[first]


def dealt(shard: np.ndarray, rows: np.ndarray, known: np.ndarray, texts: list[bytes] | None = None) -> pa.RecordBatch:
    """Rows for the shards: one for each ``shard`` that gets any of ``rows``, with an even share of
    ``known``, which any shard can pass on, and the joined ``texts`` of its rows."""
    order = np.argsort(shard, kind="stable")
    own, first = np.unique(shard[order], return_index=True)
    chosen = np.split(order, first[1:]) if len(order) else []
    columns = {
        "shard": pa.array(own, pa.int32()),
        "rows": pa.array([ta.packed(rows[x]) for x in chosen], pa.binary()),
        "known": pa.array([ta.packed(x) for x in np.array_split(known, len(chosen))] if chosen else [], pa.binary()),
    }
    if texts is not None:
        joined = [b"".join([texts[k] for k in x.tolist()]) for x in chosen]
        columns["texts"] = pa.array([zstandard.compress(x, 3) for x in joined], pa.binary())
    return pa.record_batch(columns)
