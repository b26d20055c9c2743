"""Near-duplicate documents by SimHash, searched with vantage-point trees.

Each document gets a 64-bit fingerprint of its word shingles.  Documents whose fingerprints
differ in at most ``radius`` bits are linked, and linked documents form groups.

Pairs are found by a vantage-point tree: rows are split by their Hamming distance to a
vantage fingerprint.  By the triangle inequality, two rows within the radius can only fall
on different sides if the outer one lies within the radius of the border, so exactly those
outer rows are also handed to the inner side.  No pair is lost, and no other branch needs a
look.  The tree's top, built from a bounded sample, deals the fingerprints to shards; each
shard grows its own tree further down.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm import text_arrays as ta
from tripflow.llm.components import connected_components, local_components
from tripflow.llm.storage import bounded_batches, stored
from tripflow.sources.tables import read_table

SHINGLE_WORDS = 3
RADIUS = 2
HASH_SEED = 42
SAMPLE_ROWS = 16_384
SHARD_ROWS = 1_024
_BRUTE_ROWS = 192


def fingerprints(texts: pa.Array, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """SimHash of every text: a bit is set if more than half of the text's shingle hashes
    have it.  Shingles are runs of ``shingle_words`` lower-cased words joined by a space,
    repeats included; a shorter text is one shingle.  A text without words gets 0."""
    parts = [_piece_fingerprints(x, shingle_words) for x in ta.pieces(texts)]
    return np.concatenate(parts) if parts else np.zeros(0, np.uint64)


def _piece_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    data, bounds = ta.text_bytes(texts)
    starts, ends, firsts = ta.word_spans(data, bounds)
    data, starts, ends = ta.single_spaced(ta.lower_ascii(data), starts, ends)
    words = np.diff(firsts)
    shingles = np.where(words >= shingle_words, words - shingle_words + 1, np.minimum(words, 1))
    offsets = np.cumsum(shingles) - shingles
    first = np.arange(shingles.sum()) + np.repeat(firsts[:-1] - offsets, shingles)
    last = np.minimum(first + shingle_words, np.repeat(firsts[1:], shingles)) - 1
    joined = data.tobytes()
    hashes = np.fromiter(
        (xxhash.xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in zip(starts[first].tolist(), ends[last].tolist())),
        np.uint64,
        len(first),
    )
    result = np.zeros(len(words), np.uint64)
    full = shingles > 0
    if full.any():
        bits = np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        ones = np.add.reduceat(bits, offsets[full], axis=0, dtype=np.int32)
        majority = 2 * ones > shingles[full][:, None]
        result[full] = np.packbits(majority, axis=1).view(">u8").ravel()
    return result


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of a text column, as the signed 64-bit number with the same bits."""

    @F.arrow_udf("long")
    def fingerprint(texts: pa.Array) -> pa.Array:
        return pa.array(fingerprints(texts, shingle_words).view(np.int64))

    return fingerprint(text)


def _distances(prints: np.ndarray, vantage: np.uint64) -> np.ndarray:
    return np.bitwise_count(prints ^ vantage)


def _best_cut(distances: np.ndarray, radius: int) -> int | None:
    """The distance that leaves the larger side smallest, or None if no cut helps."""
    within = np.cumsum(np.bincount(distances, minlength=65))
    cuts = np.arange(64)
    larger = np.maximum(within[np.minimum(cuts + radius, 64)], len(distances) - within[cuts])
    cut = int(np.argmin(larger))
    return cut if larger[cut] <= 0.95 * len(distances) else None


def _sides(prints: np.ndarray, rows: np.ndarray, vantage: np.uint64, cut: int, radius: int):
    distances = _distances(prints[rows], vantage)
    return rows[distances <= cut + radius], rows[distances > cut]


def vantage_tree(prints: np.ndarray, radius: int, leaf_rows: int) -> list[tuple]:
    """A tree over sampled fingerprints: nodes ``(vantage, cut, inner node, outer node)``,
    the first being the root, with leaves ``(None, leaf number)``."""
    nodes: list[tuple] = [()]
    pending, leaves = [(0, prints)], 0
    while pending:
        at, rows = pending.pop()
        cut = None
        if len(rows) > leaf_rows:
            vantage = rows[len(rows) // 2]
            cut = _best_cut(_distances(rows, vantage), radius)
        if cut is None:
            nodes[at] = (None, leaves)
            leaves += 1
            continue
        inner, outer = _sides(rows, np.arange(len(rows)), vantage, cut, radius)
        nodes[at] = (vantage, cut, len(nodes), len(nodes) + 1)
        pending += [(len(nodes), rows[inner]), (len(nodes) + 1, rows[outer])]
        nodes += [(), ()]
    return nodes


def _shards_of(prints: np.ndarray, nodes: list[tuple], radius: int) -> pa.Array:
    """For each fingerprint the leaves it must be compared in."""
    rows, leaves = [], []
    pending = [(0, np.arange(len(prints)))]
    while pending:
        at, own = pending.pop()
        node = nodes[at]
        if node[0] is None:
            rows.append(own)
            leaves.append(np.full(len(own), node[1], np.int32))
        elif len(own):
            inner, outer = _sides(prints, own, node[0], node[1], radius)
            pending += [(node[2], inner), (node[3], outer)]
    row, leaf = np.concatenate(rows), np.concatenate(leaves)
    offsets = np.searchsorted(np.sort(row), np.arange(len(prints) + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(leaf[np.argsort(row, kind="stable")]))


def close_pairs(prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all rows within ``radius`` bits of each other, directly or through
    other rows.  The tree ends in small leaves, where every pair is compared."""
    left, right = [], []
    pending = [np.arange(len(prints))]
    while pending:
        rows = pending.pop()
        cut = None
        if len(rows) > _BRUTE_ROWS:
            vantage = prints[rows[len(rows) // 2]]
            cut = _best_cut(_distances(prints[rows], vantage), radius)
        if cut is not None:
            pending += _sides(prints, rows, vantage, cut, radius)
            continue
        for at in range(0, len(rows), _BRUTE_ROWS):
            block = rows[at : at + _BRUTE_ROWS]
            i, j = np.nonzero(np.bitwise_count(prints[block][:, None] ^ prints[rows[at:]][None, :]) <= radius)
            keep = j > i
            left.append(block[i[keep]])
            right.append(rows[at:][j[keep]])
    return np.concatenate(left), np.concatenate(right)


def link_fingerprints(prints: DataFrame, radius: int = RADIUS, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """Links ``node, root`` that connect fingerprints within ``radius`` bits.

    ``prints`` has one row per distinct ``fingerprint`` with the ``node`` number that stands
    for it.  At most ``SAMPLE_ROWS`` fingerprints, picked by hash, shape the shards.  A
    shard returns one link per row at most, so dense groups don't multiply.
    """
    count = prints.count()
    sample = prints.orderBy(F.xxhash64("fingerprint"), "fingerprint").limit(SAMPLE_ROWS).select("fingerprint").toArrow()
    sampled = sample["fingerprint"].to_numpy().view(np.uint64)
    nodes = vantage_tree(sampled, radius, max(16, shard_rows * len(sampled) // max(1, count)))

    @F.arrow_udf("array<int>")
    def shards(column: pa.Array) -> pa.Array:
        return _shards_of(column.to_numpy(zero_copy_only=False).view(np.uint64), nodes, radius)

    def link(shard: pa.Table) -> pa.Table:
        own, node = (shard[x].to_numpy() for x in ("fingerprint", "node"))
        order = np.argsort(node)
        node = node[order]
        root = local_components(len(node), *close_pairs(own[order].view(np.uint64), radius))
        moved = root != np.arange(len(node))
        return pa.table({"node": node[moved], "root": node[root[moved]]})

    return (
        prints.select("fingerprint", "node", F.explode(shards("fingerprint")).alias("shard"))
        .groupBy("shard")
        .applyInArrow(link, "node long, root long")
    )


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """Each document's ``doc_id, fingerprint`` (16 hex digits) and ``component_id``: the
    smallest ``doc_id`` reachable over links of at most ``radius`` differing bits.

    Documents without words share fingerprint zero and are linked like any others.  Equal
    fingerprints are one row in the search, so large groups of copies cost nothing there.
    Rows without a ``doc_id`` join the group of their fingerprint; if no row of a group has
    one, its ``component_id`` is NULL.  Other columns of ``docs`` are ignored.
    """
    bounded_batches(docs.sparkSession)
    prints = stored(docs.select("doc_id", simhash(F.col("text"), shingle_words).alias("fingerprint")))
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")))
    roots = connected_components(link_fingerprints(distinct.where("node is not null"), radius))
    groups = distinct.join(roots, "node", "left").select("fingerprint", F.coalesce("root", "node").alias("component_id"))
    return prints.join(groups, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def near_duplicate_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))
