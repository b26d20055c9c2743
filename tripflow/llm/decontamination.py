"""Benchmark passages found in training documents, so that they can be taken out.

Benchmark items are compared with windows of the same number of words in every document.
Each window has a SimHash of its word shingles.  The fingerprints of the items are indexed by
eight blocks of eight bits: two fingerprints within ``RADIUS`` = 23 differing bits differ in at
most two bits of some block, so looking up each block finds every such item.  The exact
weighted similarity of the shingles then decides.

A window can only reach the wanted similarity if enough of its shingles occur in some item at
all, which running counts tell, so only such windows are fingerprinted.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm import text_arrays as ta
from tripflow.llm.storage import bounded_batches, stored
from tripflow.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILARITY = 0.8
RADIUS = 23
BLOCK_BYTES = 8 << 20  # of benchmark text that documents are compared with in one pass

_NEAR_KEYS = np.array([0] + [sum(1 << b for b in bits) for n in (1, 2) for bits in combinations(range(8), n)])
_BLOCKS = np.arange(8) * 256
_MATCHES = "array<struct<item_id:long,first_word:int,n_words:int,similarity:double>>"


def _window_fingerprints(hashes: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """SimHash of ``length`` shingle hashes from each start on."""
    bits = np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
    ones = np.zeros((len(hashes) + 1, 64), np.int32)
    np.cumsum(bits, axis=0, out=ones[1:])
    majority = 2 * (ones[starts + length] - ones[starts]) > length
    return np.packbits(majority, axis=1).view(">u8").ravel().astype(np.uint64)


def _block_keys(prints: np.ndarray) -> np.ndarray:
    """For each fingerprint its eight bytes, numbered apart by block."""
    return prints.astype(">u8").view(np.uint8).reshape(-1, 8) + _BLOCKS


def weighted_similarity(a: Counter, b: Counter) -> float:
    """Shared weight over total weight of two bags of shingles; each weighs its repeats."""
    shared = (a & b).total()
    total = a.total() + b.total() - shared
    return shared / total if total else 0.0


class ItemIndex:
    """Benchmark items of one shingle length, ready to be looked up.

    Items shorter than a usual shingle are one shingle each and make indexes of their own."""

    def __init__(self, ids: list[int], items: list[np.ndarray], shingle_words: int):
        self.ids, self.shingle_words = ids, shingle_words
        self.bags = [Counter(x.tolist()) for x in items]
        self.lengths = np.array([len(x) for x in items])
        self.known = np.unique(np.concatenate(items))
        # One bit per hash prefix rules out nearly all other shingles before the exact search.
        self.shift = np.uint64(64 - max(16, int(len(self.known)).bit_length() + 6))
        self.maybe = np.zeros(1 << int(64 - self.shift), bool)
        self.maybe[self.known >> self.shift] = True
        self.prints = np.concatenate([_window_fingerprints(x, np.zeros(1, np.int64), len(x)) for x in items])
        block, byte = _block_keys(self.prints) & ~255, _block_keys(self.prints) & 255
        keys = (block[:, :, None] + (byte[:, :, None] ^ _NEAR_KEYS)).reshape(len(items), -1)
        order = np.argsort(keys.ravel(), kind="stable")
        self.bucket_items = order // keys.shape[1]
        self.bucket_bounds = np.searchsorted(keys.ravel()[order], np.arange(8 * 256 + 1))

    def occurrences(self, words: np.ndarray, firsts: np.ndarray) -> Iterator[tuple[int, int, int, int, float]]:
        """Matching windows as ``text, item_id, first word in all texts, words, similarity``."""
        hashes = ta.shingle_hashes(words, self.shingle_words)
        if not len(hashes):
            return
        hit = np.flatnonzero(self.maybe[hashes >> self.shift])
        hit = hit[np.isin(hashes[hit], self.known)]
        hit = hit[ta.starts_within(firsts, self.shingle_words, len(hashes))[hit]]
        if not len(hit):
            return
        known = np.zeros(len(hashes) + 1, np.int32)
        known[hit + 1] = 1
        known = np.cumsum(known, dtype=np.int32)
        for length in np.unique(self.lengths).tolist():
            # Equal-sized bags reach the similarity only with this many shared shingles.
            least = int(np.ceil(2 * length * SIMILARITY / (1 + SIMILARITY) - 1e-9))
            # A matching window starts at most length - least shingles before its first known one.
            starts = np.unique((hit[:, None] - np.arange(length - least + 1)).ravel())
            text = np.searchsorted(firsts, starts, "right") - 1
            fits = (starts >= 0) & (starts + length + self.shingle_words - 1 <= firsts[np.minimum(text + 1, len(firsts) - 1)])
            starts = starts[fits]
            starts = starts[known[starts + length] - known[starts] >= least]
            yield from self._verified(hashes, starts, length, firsts)

    def _verified(self, hashes, starts, length, firsts):
        for at in range(0, len(starts), 4096):
            some = starts[at : at + 4096]
            rows, inverse = np.unique((some[:, None] + np.arange(length)).ravel(), return_inverse=True)
            # Windows that touch lie next to each other here, too, so running counts serve all.
            prints = _window_fingerprints(hashes[rows], inverse.reshape(-1, length)[:, 0], length)
            keys = _block_keys(prints)
            counts = self.bucket_bounds[keys + 1] - self.bucket_bounds[keys]
            items = self.bucket_items[ta.runs(self.bucket_bounds[keys].ravel(), counts.ravel())]
            windows = np.repeat(np.arange(len(some)), counts.sum(axis=1))
            close = (self.lengths[items] == length) & (np.bitwise_count(self.prints[items] ^ prints[windows]) <= RADIUS)
            for pair in np.unique(windows[close] * len(self.ids) + items[close]).tolist():
                start, item = int(some[pair // len(self.ids)]), pair % len(self.ids)
                similarity = weighted_similarity(Counter(hashes[start : start + length].tolist()), self.bags[item])
                if similarity >= SIMILARITY:
                    text = int(np.searchsorted(firsts, start, "right")) - 1
                    yield text, self.ids[item], start, length + self.shingle_words - 1, similarity


def _word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, bounds = ta.text_bytes(texts)
    starts, ends, firsts = ta.word_spans(data, bounds)
    return ta.span_hashes(ta.lower_ascii(data), starts, ends), firsts


def index_items(items: pa.Table) -> list[ItemIndex]:
    """Indexes over ``item_id, text``.  Items without words match nothing and are left out."""
    words, firsts = _word_hashes(items["text"].combine_chunks())
    grouped: dict[int, tuple[list, list]] = {}
    for item, a, b in zip(items["item_id"].to_pylist(), firsts[:-1], firsts[1:]):
        if b > a:
            length = min(SHINGLE_WORDS, int(b - a))
            ids, bags = grouped.setdefault(length, ([], []))
            ids.append(item)
            bags.append(ta.shingle_hashes(words[a:b], length))
    return [ItemIndex(ids, bags, length) for length, (ids, bags) in grouped.items()]


def matches(texts: pa.Array, indexes: list[ItemIndex]) -> list[list[dict]]:
    """For every text, each item it contains, with the most similar (then first) window."""
    result: list[list[dict]] = []
    for piece in ta.pieces(texts):
        words, firsts = _word_hashes(piece)
        best: dict[tuple, tuple] = {}
        for index in indexes:
            for text, item, start, size, similarity in index.occurrences(words, firsts):
                first = int(start - firsts[text])
                best[text, item] = max(best.get((text, item), (0.0, 0, 0)), (similarity, -first, size))
        found: list[list[dict]] = [[] for _ in range(len(piece))]
        for (text, item), (similarity, first, size) in best.items():
            found[text].append({"item_id": item, "first_word": -first, "n_words": size, "similarity": similarity})
        result += found
    return result


def benchmark_blocks(items: DataFrame) -> Iterator[pa.Table]:
    """The benchmark in blocks of a bounded size: however large it grows, each block fits a
    task and the driver, and the documents are read once per block."""
    numbered = stored(items.select(F.col("item_id").cast("long").alias("item_id"), F.coalesce("text", F.lit("")).alias("text")))
    blocks = max(1, -(-(numbered.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 0) // BLOCK_BYTES))
    for k in range(blocks):
        yield numbered.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).toArrow()


def _item_matches(text: Column, indexes: list[ItemIndex]) -> Column:
    @F.arrow_udf(_MATCHES)
    def match(column: pa.Array) -> pa.Array:
        kind = pa.struct([("item_id", pa.int64()), ("first_word", pa.int32()), ("n_words", pa.int32()), ("similarity", pa.float64())])
        return pa.array(matches(column, indexes), pa.list_(kind))

    return match(text)


def contaminated_documents(docs: DataFrame, items: DataFrame) -> DataFrame:
    """One row for each document and each benchmark item that it contains:
    ``doc_id, item_id, first_word, n_words, similarity`` of the best matching window.

    Words are compared without regard to A-Z case.  NULL and empty texts match nothing.
    Repeated documents and items each give their own rows."""
    bounded_batches(docs.sparkSession)
    found = None
    for block in benchmark_blocks(items):
        part = docs.select("doc_id", F.inline(_item_matches(F.col("text"), index_items(block))))
        found = part if found is None else found.unionAll(part)
    return found


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows whose text contains no benchmark item, with all their columns."""
    bounded_batches(docs.sparkSession)
    for block in benchmark_blocks(items):
        docs = docs.where(F.size(_item_matches(F.col("text"), index_items(block))) == 0)
    return docs


def benchmark_leaks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that contains an item of the ``benchmark`` table, with the item."""
    return contaminated_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
