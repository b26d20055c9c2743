"""Passages that repeat an earlier document, removed with an FM-index per shard.

A window of WINDOW consecutive words is a repeat if the same words also occur in a document
with a smaller id.  All words that a repeat covers are removed.

Windows are dealt to shards by content (see ``anchors``), each word as one byte of its hash, and
each window with 16 bits of a hash of all its words.  Each shard indexes its distinct segments
and looks up all their windows by backward search.  The range of matching suffixes tells which
documents seem to share the window.

Two windows that differ in one word only are told apart by few of these bits, so a match is no
proof yet.  The few matched windows are hashed again from their text, with 64 bits of all their
words, and these hashes decide.  Within a task, equal segments and equal windows are combined
before they move, so a passage that very many documents share is not one shard's burden.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm import anchors
from tripflow.llm import text_arrays as ta
from tripflow.llm.fm_index import FmIndex
from tripflow.llm.storage import bounded_batches
from tripflow.sources.tables import read_table

WINDOW = 13
_GRAM = 5
_MOST_WINDOWS = WINDOW - _GRAM + 1  # in a segment
_MOST_WORDS = WINDOW + _MOST_WINDOWS - 1
_WIDTH = 40  # bytes of a segment's content: one for each word, two for each window, filled up
_SEGMENT = np.dtype([("doc", "<i8"), ("first", "<i4"), ("windows", "u1"), ("anchor", "u1"), ("copied", "u1"), ("content", "u1", _WIDTH)])
_SETTLED = np.dtype([("doc", "<i8"), ("first", "<i4"), ("windows", "u1")])
_MATCHED = np.dtype([("hash", "<u8"), ("doc", "<i8"), ("first", "<i4")])
_DEALT = "shard int, rows binary, known binary"
_PLACE = np.dtype([("doc", "<i8"), ("first", "<i4")])


def _segments(texts: pa.Array, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All segments of the texts, and the hash of each one's anchor."""
    data, bounds = ta.text_bytes(texts)
    starts, ends, firsts = ta.word_spans(data, bounds)
    hashes = ta.span_hashes(data, starts, ends)
    grams = ta.shingle_hashes(hashes, _GRAM)
    whole = ta.starts_within(firsts, WINDOW, max(0, len(hashes) - WINDOW + 1))
    first, windows, anchor = anchors.segments(grams, _MOST_WINDOWS, whole)
    text = np.searchsorted(firsts, first, "right") - 1
    result = np.zeros(len(first), _SEGMENT)
    result["doc"], result["first"], result["windows"], result["anchor"] = docs[text], first - firsts[text], windows, anchor - first
    # One byte of each word's hash, never zero, which fills up the rest.  Which byte depends on
    # the distance to the anchor, so a word repeated over and over shows its whole hash.
    width = np.arange(_MOST_WORDS)
    checks = np.concatenate([ta.shingle_hashes(hashes, WINDOW) >> np.uint64(48), np.zeros(_MOST_WINDOWS, np.uint64)])
    hashes = np.concatenate([hashes, np.zeros(_MOST_WORDS, np.uint64)])[first[:, None] + width]
    shift = (width - (anchor - first)[:, None]) % 8 * 8
    symbols = np.maximum(1, hashes >> shift.astype(np.uint64) & np.uint64(255))
    result["content"][:, :_MOST_WORDS] = symbols * (width < (windows + WINDOW - 1)[:, None])
    number = np.arange(_MOST_WINDOWS)
    checks = (checks[first[:, None] + number] * (number < windows[:, None])).astype("<u2")
    result["content"][:, _MOST_WORDS : _MOST_WORDS + 2 * _MOST_WINDOWS] = checks.view(np.uint8)
    return result, grams[anchor]


def _sorted_by_content(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order of the segments by content, then document, and where new content begins in it."""
    keys = np.ascontiguousarray(rows["content"]).view("<u8")
    order = np.lexsort((rows["doc"], *keys.T))
    keys = keys[order]
    return order, np.concatenate([[True], (keys[1:] != keys[:-1]).any(axis=1)])[: len(rows)]


def _deal(shards: int):
    """A function for mapInArrow from ``doc_id, text`` to packed segments for each shard."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs, at, found = batch["doc_id"].to_numpy(), 0, []
            for piece in ta.pieces(batch["text"]):
                found.append(_segments(piece, docs[at : at + len(piece)]))
                at += len(piece)
            if not sum(len(x[0]) for x in found):
                continue
            rows, grams = (np.concatenate(x) for x in zip(*found))
            order, new = _sorted_by_content(rows)
            rows, shard = rows[order], (grams[order] % np.uint64(shards)).astype(np.int64)
            # Where an earlier document here has the same segment, all windows of both match.
            own = np.cumsum(new) - 1
            settled = rows["doc"] > rows["doc"][np.flatnonzero(new)][own]
            rows["copied"] = np.bincount(own, settled)[own] > 0
            known = np.zeros(int(settled.sum()), _SETTLED)
            for name in _SETTLED.names:
                known[name] = rows[name][settled]
            yield anchors.dealt(shard[~settled], rows[~settled], known)

    return deal


def _matched_windows(rows: np.ndarray) -> np.ndarray:
    """For each segment, as bits, which of its windows another document seems to have."""
    result = np.where(rows["copied"] > 0, (1 << rows["windows"].astype(np.int32)) - 1, 0)
    gram = np.take_along_axis(rows["content"], rows["anchor"].astype(np.int64)[:, None] + np.arange(8), axis=1)
    gram[:, _GRAM:] = 0
    _, inverse, counts = np.unique(gram.view("<u8").ravel(), return_inverse=True, return_counts=True)
    shared = np.flatnonzero(counts[inverse] > 1)  # other anchors occur once, and so do their windows
    if not len(shared):
        return result
    order, new = _sorted_by_content(rows[shared])
    shared = shared[order]
    own = np.cumsum(new) - 1
    most = np.iinfo(np.int64).max
    distinct, earliest = rows["content"][shared[new]], rows["doc"][shared[new]]
    latest = np.maximum.reduceat(np.where(rows["copied"][shared] > 0, most, rows["doc"][shared]), np.flatnonzero(new))
    text = np.pad(distinct[:, :_MOST_WORDS], ((0, 0), (0, 1))).ravel()  # a zero ends each segment
    index = FmIndex(text)
    counts = rows["windows"][shared[new]].astype(np.int64)
    segment = np.repeat(np.arange(len(distinct)), counts)
    window = ta.runs(np.zeros(len(distinct), np.int64), counts)
    begins = np.zeros(len(segment), np.int64)
    for k in range(0, len(segment), 1 << 17):
        part = slice(k, k + (1 << 17))
        begins[part] = index.search(text[(segment[part] * (_MOST_WORDS + 1) + window[part])[:, None] + np.arange(WINDOW)])[0]
    # The ranges of equally long patterns are equal or apart, so its begin identifies a range.
    checks = np.ascontiguousarray(distinct[:, _MOST_WORDS : _MOST_WORDS + 2 * _MOST_WINDOWS]).view("<u2")
    _, same = np.unique(begins << 16 | checks[segment, window], return_inverse=True)
    smallest, largest = np.full(len(same), most), np.full(len(same), -most - 1)
    np.minimum.at(smallest, same, earliest[segment])
    np.maximum.at(largest, same, latest[segment])
    matched = np.zeros((len(distinct), _MOST_WINDOWS), bool)
    matched[segment, window] = (smallest < largest)[same]
    result[shared] |= (matched @ (1 << np.arange(_MOST_WINDOWS)))[own]
    return result


def _look_up(shard: pa.Table) -> pa.Table:
    """Matches of one shard: ``doc_id, first, matches`` with one bit per window from ``first``."""
    rows, known = ta.all_unpacked(shard["rows"], _SEGMENT), ta.all_unpacked(shard["known"], _SETTLED)
    found = _matched_windows(rows)
    hit = found > 0
    return pa.table(
        {
            "doc_id": np.concatenate([rows["doc"][hit], known["doc"]]),
            "first": np.concatenate([rows["first"][hit], known["first"]]),
            "matches": np.concatenate([found[hit], (1 << known["windows"].astype(np.int32)) - 1]).astype(np.int32),
        }
    )


def _deal_matched(shards: int):
    """A function for mapInArrow from ``doc_id, text, matches`` to packed windows for each shard."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs, matches, at, found = batch["doc_id"].to_numpy(), batch["matches"], 0, []
            for piece in ta.pieces(batch["text"]):
                data, bounds = ta.text_bytes(piece)
                starts, ends, firsts = ta.word_spans(data, bounds)
                hashes = ta.shingle_hashes(ta.span_hashes(data, starts, ends), WINDOW)
                own = matches.slice(at, len(piece))
                text = np.repeat(np.arange(len(piece)), np.diff(own.offsets.to_numpy()))
                first, bits = (pc.struct_field(own.flatten(), k).to_numpy() for k in ("first", "matches"))
                row, window = np.nonzero(bits[:, None] >> np.arange(_MOST_WINDOWS) & 1)
                rows = np.zeros(len(row), _MATCHED)
                rows["doc"], rows["first"] = docs[at + text[row]], first[row] + window
                rows["hash"] = hashes[firsts[text[row]] + rows["first"]]
                found.append(rows)
                at += len(piece)
            rows = np.concatenate([np.zeros(0, _MATCHED), *found])
            earlier = _has_earlier(rows)
            known, asked = rows[earlier], rows[~earlier]
            places = np.zeros(len(known), _PLACE)
            places["doc"], places["first"] = known["doc"], known["first"]
            yield anchors.dealt((asked["hash"] % np.uint64(shards)).astype(np.int64), asked, places)

    return deal


def _has_earlier(rows: np.ndarray) -> np.ndarray:
    """For each window whether a smaller document among ``rows`` has the same words."""
    hashes, same = np.unique(rows["hash"], return_inverse=True)
    smallest = np.full(len(hashes), np.iinfo(np.int64).max)
    np.minimum.at(smallest, same, rows["doc"])
    return rows["doc"] > smallest[same]


def _confirm(shard: pa.Table) -> pa.Table:
    """The windows of one shard that an earlier document has: ``doc_id, first``."""
    rows, known = ta.all_unpacked(shard["rows"], _MATCHED), ta.all_unpacked(shard["known"], _PLACE)
    rows = rows[_has_earlier(rows)]
    return pa.table({"doc_id": np.concatenate([rows["doc"], known["doc"]]), "first": np.concatenate([rows["first"], known["first"]])})


def kept_words(text: str | None, repeats: np.ndarray | None) -> tuple[list[bytes], int]:
    """The words of a text that no repeated window covers, and the number of all its words.
    ``repeats`` are the first words of those windows."""
    data, bounds = ta.text_bytes(pa.array([text], pa.string()))
    starts, ends, _ = ta.word_spans(data, bounds)
    begun = np.zeros(len(starts) + 1, np.int32)
    if repeats is not None:
        np.add.at(begun, repeats, 1)
        np.add.at(begun, repeats + WINDOW, -1)
    kept = np.cumsum(begun)[: len(starts)] == 0
    joined = data.tobytes()
    return [joined[a:b] for a, b in zip(starts[kept].tolist(), ends[kept].tolist())], len(starts)


def _without_repeats(text: Column, repeats: Column) -> Column:
    kind = pa.struct([("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept_text", pa.string())])

    @F.arrow_udf("struct<n_words:long,n_removed:long,kept_text:string>")
    def clean(texts: pa.Array, repeats: pa.Array) -> pa.Array:
        result = []
        for text, own in zip(texts, repeats):
            words, count = kept_words(text.as_py(), own.values.to_numpy() if own.is_valid else None)
            result.append({"n_words": count, "n_removed": count - len(words), "kept_text": b" ".join(words).decode()})
        return pa.array(result, kind)

    return clean(text, repeats)


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Each document without the words that an earlier document's windows cover: ``doc_id,
    n_words, n_removed, kept_text``, the kept words joined by one space.

    A NULL text has no words, and texts shorter than WINDOW words lose none.  Documents without
    a ``doc_id`` are neither earlier nor later than others and stay whole.  A ``doc_id`` names
    one text; rows that repeat it don't repeat each other."""
    spark = docs.sparkSession
    bounded_batches(spark)
    shards = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.select("doc_id", "text")
    named = docs.where("doc_id is not null")  # the same on both joins, so texts move once
    matches = (
        named.where("text is not null")
        .mapInArrow(_deal(shards), _DEALT)
        .groupBy("shard")
        .applyInArrow(_look_up, "doc_id long, first int, matches int")
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("first", "matches")).alias("matches"))
    )
    repeats = (
        named.join(matches, "doc_id")
        .select("doc_id", "text", "matches")
        .mapInArrow(_deal_matched(shards), _DEALT)
        .groupBy("shard")
        .applyInArrow(_confirm, "doc_id long, first int")
        .groupBy("doc_id")
        .agg(F.collect_list("first").alias("repeats"))
    )
    nameless = docs.where("doc_id is null").withColumn("repeats", F.lit(None).cast("array<int>"))
    cleaned = named.join(repeats, "doc_id", "left").select("doc_id", "text", "repeats").unionAll(nameless)
    return cleaned.select("doc_id", _without_repeats(F.col("text"), F.col("repeats")).alias("kept")).select("doc_id", "kept.*")


def repeated_passages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeats in all documents: ``doc_id, n_words, n_removed, kept_sha256``."""
    cleaned = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2(F.encode("kept_text", "UTF-8"), 256).alias("kept_sha256"))
