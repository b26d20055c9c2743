"""Byte strings that occur more than once in all documents, found with suffix arrays.

A byte is removed if a string of LENGTH bytes that covers it also starts anywhere else.

Two steps keep what moves small.  First only the anchors of all windows (see ``anchors``) are
counted: a window can only repeat if its anchor does.  Then the text around repeated anchors
goes to shards, where an enhanced suffix array and its tree of common-prefix intervals give all
maximal repeats.  Equal anchors and equal segments are combined within a task before they
move, so text that very many documents share is not one shard's burden.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm import anchors
from tripflow.llm import text_arrays as ta
from tripflow.llm.storage import bounded_batches
from tripflow.llm.suffix_array import maximal_repeats
from tripflow.sources.tables import read_table

LENGTH = 200
_GRAM = 40
# A segment of a text: ``windows`` strings of LENGTH bytes from ``first`` on, all with the
# anchor ``gram``.  A negative number marks a segment that stands for several known repeats
# and is sent only to tell others of its content.
_SEGMENT = np.dtype([("gram", "<u8"), ("doc", "<i8"), ("first", "<i4"), ("windows", "<i4")])
_DEALT = "shard int, rows binary, known binary"
_PART_BYTES = 1 << 20  # of text in one suffix array, or a single anchor's
_SPANS = "doc_id long, gram long, first int, windows int"


def _anchored(texts: pa.Array, docs: np.ndarray) -> np.ndarray:
    data, bounds = ta.text_bytes(texts)
    begins = np.arange(max(0, len(data) - _GRAM + 1))
    grams = ta.span_hashes(data, begins, begins + _GRAM)
    whole = ta.starts_within(bounds, LENGTH, max(0, len(data) - LENGTH + 1))
    first, windows, anchor = anchors.segments(grams, LENGTH - _GRAM + 1, whole)
    text = np.searchsorted(bounds, first, "right") - 1
    rows = np.zeros(len(first), _SEGMENT)
    rows["gram"], rows["doc"], rows["first"], rows["windows"] = grams[anchor], docs[text], first - bounds[text], windows
    return rows


def _share(rows: np.ndarray, keys: np.ndarray, texts: list[bytes] | None, shards: int) -> pa.RecordBatch:
    """The segments for their shards, with equal keys combined: they are known repeats."""
    _, index, inverse, counts = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
    known = rows[counts[inverse] > 1]
    rows = rows[index]
    rows["windows"][counts > 1] *= -1
    own = None if texts is None else [texts[k] for k in index.tolist()]
    return anchors.dealt((rows["gram"] % np.uint64(shards)).astype(np.int64), rows, known, own)


def _deal_anchors(shards: int):
    """A function for mapInArrow from ``doc_id, text`` to the anchors of all windows."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs, at, found = batch["doc_id"].to_numpy(), 0, [np.zeros(0, _SEGMENT)]
            for piece in ta.pieces(batch["text"]):
                found.append(_anchored(piece, docs[at : at + len(piece)]))
                at += len(piece)
            rows = np.concatenate(found)
            if len(rows):
                yield _share(rows, rows["gram"], None, shards)

    return deal


def _deal_segments(shards: int):
    """A function for mapInArrow from ``doc_id, text, spans`` to the segments of the spans."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = batch["spans"]
            sizes = np.diff(spans.offsets.to_numpy())
            own = np.zeros(int(sizes.sum()), _SEGMENT)
            flat = spans.flatten()
            for name in ("gram", "first", "windows"):
                own[name] = pc.struct_field(flat, name).to_numpy().view(_SEGMENT[name])
            own["doc"] = np.repeat(batch["doc_id"].to_numpy(), sizes)
            data, bounds = ta.text_bytes(batch["text"])
            begins = np.repeat(bounds[:-1], sizes) + own["first"]
            ends = begins + own["windows"] + LENGTH - 1
            joined = data.tobytes()
            texts = [joined[a:b] for a, b in zip(begins.tolist(), ends.tolist())]
            if len(own):
                yield _share(own, ta.span_hashes(data, begins, ends), texts, shards)

    return deal


def _unpacked(shard: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return ta.all_unpacked(shard["rows"], _SEGMENT), ta.all_unpacked(shard["known"], _SEGMENT)


def _spans(rows: np.ndarray) -> pa.Table:
    return pa.table({"doc_id": rows["doc"], "gram": rows["gram"].view(np.int64), "first": rows["first"], "windows": rows["windows"]})


def _repeated_anchors(shard: pa.Table) -> pa.Table:
    """The segments whose anchor occurs in other segments, too."""
    rows, known = _unpacked(shard)
    _, inverse, counts = np.unique(rows["gram"], return_inverse=True, return_counts=True)
    return _spans(np.concatenate([rows[(counts[inverse] > 1) & (rows["windows"] > 0)], known]))


def repeated_windows(texts: list[bytes]) -> list[list[tuple[int, int]]]:
    """For each of some different texts the runs of windows that also start elsewhere in them,
    as ``(first, count)``."""
    sizes = np.array([len(x) for x in texts])
    begins = np.cumsum(sizes + 1) - sizes - 1
    places = ta.runs(begins, sizes)
    symbols = np.zeros(int((sizes + 1).sum()), np.int16)
    symbols[places] = np.frombuffer(b"".join(texts), np.uint8).astype(np.int16) + 1
    room = np.zeros(len(symbols), np.int64)
    room[places] = np.repeat(begins + sizes, sizes) - places
    before = np.concatenate([[-1], symbols[:-1]])
    before[begins] = -1
    suffixes, groups = maximal_repeats(symbols, room, before, LENGTH)
    longest = np.zeros(len(suffixes), np.int64)
    for length, first, last in sorted(groups):
        longest[first : last + 1] = length
    hit = longest > 0
    edges = np.zeros(len(symbols) + 1, np.int64)
    np.add.at(edges, suffixes[hit], 1)
    np.add.at(edges, suffixes[hit] + longest[hit] - LENGTH + 1, -1)
    repeated = np.concatenate([[False], np.cumsum(edges) > 0])
    turns = np.flatnonzero(repeated[1:] != repeated[:-1]).reshape(-1, 2)
    owner = np.searchsorted(begins, turns[:, 0], "right") - 1
    result: list[list[tuple[int, int]]] = [[] for _ in texts]
    for text, (first, end) in zip(owner.tolist(), turns.tolist()):
        result[text].append((first - int(begins[text]), end - first))
    return result


def _parts(texts: list[bytes], grams: np.ndarray) -> Iterator[np.ndarray]:
    """Numbers of the texts that can share windows, in parts of about _PART_BYTES.

    Only texts with one anchor can, so a part has all texts of each of its anchors.  A text alone
    with its anchor is left out: windows of one segment are never equal, since each would have
    the anchor at another place."""
    order = np.argsort(grams, kind="stable")
    first = np.flatnonzero(np.diff(grams[order], prepend=grams[order][:1] + np.uint64(1)))
    part, size = [], 0
    for own in np.split(order, first[1:]):
        if len(own) > 1:
            part.append(own)
            size += sum(len(texts[k]) for k in own.tolist())
            if size >= _PART_BYTES:
                yield np.concatenate(part)
                part, size = [], 0
    if part:
        yield np.concatenate(part)


def _repeated_segments(shard: pa.Table) -> pa.Table:
    """The windows of one shard's segments that occur more than once."""
    rows, known = _unpacked(shard)
    joined = b"".join([zstandard.decompress(x) for x in shard["texts"].to_pylist()])
    ends = np.cumsum(np.abs(rows["windows"]) + LENGTH - 1)
    numbers: dict[bytes, int] = {}
    own = np.array([numbers.setdefault(joined[a:b], len(numbers)) for a, b in zip([0, *ends.tolist()], ends.tolist())], np.int64)
    del joined
    copied = np.bincount(own)[own] > 1
    asks = rows["windows"] > 0
    found = [known, rows[copied & asks]]
    texts, grams = list(numbers), np.zeros(len(numbers), np.uint64)
    grams[own] = rows["gram"]
    asking = np.full(len(texts), -1)
    asking[own[~copied & asks]] = np.flatnonzero(~copied & asks)
    for part in _parts(texts, grams):
        runs = zip(asking[part].tolist(), repeated_windows([texts[k] for k in part.tolist()]))
        places = [(row, first, count) for row, own_runs in runs if row >= 0 for first, count in own_runs]
        if places:
            row, first, count = np.array(places).T
            some = rows[row]
            some["first"] += first.astype(np.int32)
            some["windows"] = count
            found.append(some)
    return _spans(np.concatenate(found))


def kept_bytes(text: bytes, spans: list[dict] | None) -> tuple[list[bytes], int]:
    """The parts of a text that no repeated window covers, and the number of removed runs."""
    if not spans:
        return [text], 0
    edges = np.zeros(len(text) + 2, np.int64)
    np.add.at(edges, np.array([x["first"] for x in spans]) + 1, 1)
    np.add.at(edges, np.array([x["first"] + x["windows"] + LENGTH for x in spans]), -1)
    covered = np.cumsum(edges) > 0  # one place later than in the text
    covered[-1] = False
    turns = np.flatnonzero(covered[1:] != covered[:-1]).tolist()
    return [text[a:b] for a, b in zip([0, *turns[1::2]], [*turns[::2], len(text)])], len(turns) // 2


def _without_repeats(text: Column, spans: Column) -> Column:
    kind = pa.struct([("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())])

    @F.arrow_udf("struct<n_bytes:long,n_removed:long,n_spans:long,kept:binary>")
    def clean(texts: pa.Array, spans: pa.Array) -> pa.Array:
        result = []
        for text, own in zip(texts.cast(pa.binary()), spans):
            whole = text.as_py() or b""
            parts, count = kept_bytes(whole, own.as_py())
            kept = b"".join(parts)
            result.append({"n_bytes": len(whole), "n_removed": len(whole) - len(kept), "n_spans": count, "kept": kept})
        return pa.array(result, kind)

    return clean(text, spans)


def remove_repeated_bytes(docs: DataFrame) -> DataFrame:
    """Each document without the bytes that repeated strings cover: ``doc_id, n_bytes,
    n_removed, n_spans`` (removed runs) and ``kept``, the remaining bytes.

    All occurrences of a repeated string go, also within one document.  A NULL text is empty,
    and texts shorter than LENGTH bytes stay whole, as do documents without a ``doc_id``,
    which must name one text."""
    spark = docs.sparkSession
    bounded_batches(spark)
    shards = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.select("doc_id", "text")
    spans = F.collect_list(F.struct("gram", "first", "windows")).alias("spans")
    anchored = docs.where("doc_id is not null and text is not null").mapInArrow(_deal_anchors(shards), _DEALT)
    around = anchored.groupBy("shard").applyInArrow(_repeated_anchors, _SPANS).groupBy("doc_id").agg(spans)
    segments = docs.join(around, "doc_id").select("doc_id", "text", "spans").mapInArrow(_deal_segments(shards), f"{_DEALT}, texts binary")
    repeats = segments.groupBy("shard").applyInArrow(_repeated_segments, _SPANS).groupBy("doc_id").agg(spans)
    cleaned = docs.join(repeats, "doc_id", "left").select("doc_id", _without_repeats(F.col("text"), F.col("spans")).alias("clean"))
    return cleaned.select("doc_id", "clean.*")


def repeated_bytes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeats in all documents: ``doc_id, n_bytes, n_removed, n_spans, kept_sha256``."""
    cleaned = remove_repeated_bytes(read_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
