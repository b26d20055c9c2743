"""Tokenised documents in a compact binary format that decodes in parallel.

Token ids are entropy coded with a range asymmetric numeral system (rANS) whose frequency
table, counted over all documents, is shared by the whole data set.  A data set is a folder
with three Parquet tables:

``frequencies``  one row per token id that occurs: ``token, share`` (shares add up to a power of two)
``parts``        one row per writing task: ``part, offset``, the number of tokens before it
``blocks``       one row per block of whole documents:

* ``part, first_token``: where the block begins, counted from its part's offset
* ``doc_ids, doc_tokens``: its documents, in order, and their numbers of tokens
* ``states``: the decoder's states at the block's start, one 64-bit number per lane
* ``words``: the code, in 32-bit words
* ``checksum``: CRC-32 of the decoded ids as little-endian 32-bit numbers

Each block starts from its own states, so any block can be decoded alone.  Within a block,
consecutive ids go to different lanes, which numpy codes side by side.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from tripflow.llm import text_arrays as ta
from tripflow.llm.storage import bounded_batches, new_table_path, stored
from tripflow.sources.tables import read_table

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2
BLOCK_TOKENS = 1 << 18
LANES = 1024
_KNOWN_WORDS = 1_000_000
_PIECE_BYTES = 2 << 20
_LOW = np.uint64(1 << 31)
_WORD_BITS = np.uint64(32)


_SPECIAL = b"<|"  # begins the special tokens, which must keep their case
_PLAIN = re.compile("[a-zà-öø-ÿ]+")
_BATCH_WORDS = 1000


def _parts(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every part of the texts that the tokenizer encodes alike alone and in its
    text, and for each text the number of its first part.  Parts are words; a comma or full stop
    that closes one is a part of its own, which leaves fewer different ones."""
    starts, ends, firsts = ta.word_spans(data, bounds)
    padded = np.concatenate([np.zeros(2, np.uint8), data])
    last, before, lead = padded[ends + 1], padded[ends], padded[ends - 1]
    plain = ((before >= ord("a")) & (before <= ord("z"))) | ((before >= ord("0")) & (before <= ord("9")))
    accented = (lead == 0xC3) & (before >= 0xA0) & (before <= 0xBF) & (before != 0xB7)  # à to ÿ, without ÷
    closed = ((last == ord(",")) | (last == ord("."))) & ((plain & (ends - starts > 1)) | (accented & (ends - starts > 2)))
    at = np.flatnonzero(closed)
    firsts = firsts + np.searchsorted(at, firsts)
    return np.insert(starts, at + 1, ends[at] - 1), np.insert(ends, at, ends[at] - 1), firsts


class WordTokenizer:
    """Encodes texts with a tokenizer that ignores A-Z case and whose tokens cross neither
    white space nor the edge between a word and punctuation, so each distinct word is encoded
    once and looked up by its hash from then on."""

    def __init__(self, path: str):
        self.tokenizer, self.plain = Tokenizer.from_file(path), Tokenizer.from_file(path)
        # Words of nothing but small letters need no normalising, and are parted by white space.
        self.plain.normalizer = normalizers.Sequence([])
        alone = [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)]
        self.plain.pre_tokenizer = pre_tokenizers.Sequence(alone)
        vocabulary = self.tokenizer.get_vocab()
        self.closes = np.zeros(max(vocabulary.values()) + 1, bool)
        self.closes[[k for token, k in vocabulary.items() if token.endswith("</w>")]] = True
        # Sorted hashes of the known words, and where each one's ids lie.
        self.hashes, self.begins, self.sizes = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _forget(self) -> None:
        """Keep the words met first, which are the frequent ones."""
        half = np.sort(self.begins)[len(self.begins) // 2]
        kept = self.begins < half
        self.hashes, self.begins, self.sizes = self.hashes[kept], self.begins[kept], self.sizes[kept]
        self.ids = self.ids[:half]

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in a row, and their numbers."""
        alone = np.array([_PLAIN.fullmatch(x) is None for x in words], bool)
        letters = [x for x, other in zip(words, alone.tolist()) if not other]
        joined = [" ".join(letters[k : k + _BATCH_WORDS]) for k in range(0, len(letters), _BATCH_WORDS)]
        found = [x.ids for x in self.plain.encode_batch_fast(joined, add_special_tokens=False)]
        plain = np.array([i for x in found for i in x], np.uint32)
        others = [words[k] for k in np.flatnonzero(alone).tolist()]
        found = [x.ids for x in self.tokenizer.encode_batch_fast(others, add_special_tokens=False)]
        sizes = np.zeros(len(words), np.int64)
        sizes[~alone] = np.diff(np.flatnonzero(self.closes[plain]), prepend=-1)
        sizes[alone] = [len(x) for x in found]
        ids, own = np.zeros(int(sizes.sum()), np.uint32), np.repeat(alone, sizes)
        ids[~own], ids[own] = plain, [i for x in found for i in x]
        return ids, sizes

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        if len(self.hashes) > _KNOWN_WORDS:
            self._forget()
        ids, sizes = self._encode_words(words)
        begins = len(self.ids) + np.cumsum(sizes) - sizes
        hashes = np.concatenate([self.hashes, hashes])
        order = np.argsort(hashes)
        self.hashes = hashes[order]
        self.begins, self.sizes = np.concatenate([self.begins, begins])[order], np.concatenate([self.sizes, sizes])[order]
        self.ids = np.concatenate([self.ids, ids])

    def _unknown(self, hashes: np.ndarray) -> np.ndarray:
        place = np.searchsorted(self.hashes, hashes)
        found = np.concatenate([self.hashes, np.zeros(1, np.uint64)])[place] == hashes
        return np.flatnonzero(~found | (place == len(self.hashes)))

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, each text closed by ``end_id``, and their numbers."""
        data, bounds = ta.text_bytes(texts)
        lower = ta.lower_ascii(data)
        if _SPECIAL in (joined := data.tobytes()):
            for a, b in zip(bounds.tolist(), bounds[1:].tolist()):
                if _SPECIAL in joined[a:b]:
                    lower[a:b] = data[a:b]
        starts, ends, firsts = _parts(lower, bounds)
        hashes = ta.span_hashes(lower, starts, ends)
        first, which = ta.distinct(hashes)
        words = hashes[first]
        if len(new := self._unknown(words)):
            joined, at = lower.tobytes(), first[new]
            self._learn(words[new], [joined[a:b].decode() for a, b in zip(starts[at].tolist(), ends[at].tolist())])
            if len(again := self._unknown(words)):  # forgotten for the new ones
                at = first[again]
                self._learn(words[again], [joined[a:b].decode() for a, b in zip(starts[at].tolist(), ends[at].tolist())])
        place = np.searchsorted(self.hashes, words)
        lengths = self.sizes[place][which]
        sizes = np.diff(np.concatenate([[0], np.cumsum(lengths)])[firsts]) + 1
        ids = np.full(int(sizes.sum()), end_id, np.uint32)
        text_ids = np.ones(len(ids), bool)
        text_ids[np.cumsum(sizes) - 1] = False
        ids[text_ids] = self.ids[ta.runs(self.begins[place][which], lengths)]
        return ids, sizes


@lru_cache(maxsize=1)
def _word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer for each Python worker, which keeps its known words between tasks."""
    return WordTokenizer(path)


def token_ids(text: Column, tokenizer_path: str, end_id: int = END_ID, kind: str = "<u4") -> Column:
    """Each text's ids as little-endian unsigned numbers of 32 bits, or of 16 bits with the
    ``kind`` ``<u2``; NULL counts as empty."""
    width = np.dtype(kind).itemsize
    @F.arrow_udf("binary")
    def encode(column: pa.Array) -> pa.Array:
        tokenizer = _word_tokenizer(tokenizer_path)
        result: list[bytes] = []
        for piece in ta.pieces(column, _PIECE_BYTES):
            ids, sizes = tokenizer.encode(piece, end_id)
            ends = np.cumsum(sizes) * width
            joined = ids.astype(kind).tobytes()
            result += [joined[b - n * width : b] for b, n in zip(ends.tolist(), sizes.tolist())]
        return pa.array(result, pa.binary())

    return encode(text)


class Coder:
    """rANS over a fixed table of token shares, which add up to ``2**bits``."""

    def __init__(self, tokens: np.ndarray, shares: np.ndarray):
        self.tokens, self.shares = tokens.astype(np.uint32), shares.astype(np.uint64)
        self.begins = np.cumsum(self.shares) - self.shares
        self.bits = np.uint64(max(1, int(self.shares.sum())).bit_length() - 1)
        self.slots = np.repeat(np.arange(len(tokens)), shares)
        self.places = np.zeros(int(tokens.max()) + 1 if len(tokens) else 0, np.int64)
        self.places[tokens] = np.arange(len(tokens))

    def encode(self, ids: np.ndarray) -> tuple[bytes, bytes]:
        """The lanes' final states and the words, in the order in which decoding needs them."""
        lanes = min(LANES, len(ids))
        states, written = np.full(lanes, _LOW, np.uint64), []
        places = self.places[ids]
        shares, begins = self.shares[places], self.begins[places]
        for at in range((len(ids) - 1) // lanes * lanes, -1, -lanes):
            share, begin = shares[at : at + lanes], begins[at : at + lanes]
            state = states[: len(share)]
            full = state >= share << (np.uint64(63) - self.bits)
            written.append(state[full].astype("<u4"))
            state = np.where(full, state >> _WORD_BITS, state)
            whole, rest = np.divmod(state, share)
            states[: len(share)] = (whole << self.bits) + rest + begin
        return states.astype("<u8").tobytes(), np.concatenate(written[::-1]).tobytes()

    def decode(self, states: bytes, words: bytes, count: int) -> np.ndarray:
        state_of, word = np.frombuffer(states, "<u8").astype(np.uint64), np.frombuffer(words, "<u4").astype(np.uint64)
        lanes, ids, used = len(state_of), np.zeros(count, np.uint32), 0
        for at in range(0, count, lanes):
            state = state_of[: min(lanes, count - at)]
            slot = state & np.uint64((1 << int(self.bits)) - 1)
            place = self.slots[slot.astype(np.int64)]
            ids[at : at + lanes] = self.tokens[place]
            state = self.shares[place] * (state >> self.bits) + slot - self.begins[place]
            empty = np.flatnonzero(state < _LOW)
            state[empty] = state[empty] << _WORD_BITS | word[used : used + len(empty)]
            used += len(empty)
            state_of[: len(state)] = state
        return ids


def table_shares(counts: np.ndarray) -> np.ndarray:
    """Counts scaled to shares of a power of two, at least 1 each, with as little loss as
    whole numbers allow: the most frequent tokens take up the rounding."""
    if not len(counts):
        return counts.astype(np.int64)
    total = 1 << max(16, len(counts).bit_length() + 3)
    shares = np.maximum(1, counts * (total / counts.sum())).astype(np.int64)
    while excess := int(shares.sum()) - total:
        largest = np.argsort(-shares, kind="stable")[: abs(excess)]
        step = np.sign(excess) * np.maximum(1, abs(excess) // len(largest))
        shares[largest] = np.maximum(1, shares[largest] - step)
    return shares


def _count_tokens(kind: str):
    """A function for mapInArrow from ``ids`` to how often each occurs in the partition."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(0, np.int64)
        for batch in batches:
            data, _ = ta.text_bytes(batch["ids"])
            own = np.bincount(data.view(kind), minlength=len(counts))
            own[: len(counts)] += counts
            counts = own
        seen = np.flatnonzero(counts)
        yield pa.record_batch({"token": seen, "n": counts[seen]})

    return count


def _code_blocks(coder: Coder, block_tokens: int, kind: str):
    """A function for mapInArrow from sorted ``doc_id, ids`` to blocks."""

    width = np.dtype(kind).itemsize

    def block(part: int, first: int, docs: list[int | None], ids: list[bytes]) -> dict:
        joined = np.frombuffer(b"".join(ids), kind).astype("<u4")
        states, words = coder.encode(joined)
        sizes = [len(x) // width for x in ids]
        return {"part": part, "first_token": first, "doc_ids": docs, "doc_tokens": sizes, "states": states, "words": words, "checksum": crc32(joined)}

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, first, size = TaskContext.get().partitionId(), 0, 0
        docs: list[int | None] = []
        ids: list[bytes] = []
        for batch in batches:
            for doc, own in zip(batch["doc_id"].to_pylist(), batch["ids"].to_pylist()):
                if docs and size + len(own) // width > block_tokens:
                    yield pa.RecordBatch.from_pylist([block(part, first, docs, ids)], _BLOCK_TYPE)
                    first, size, docs, ids = first + size, 0, [], []
                docs.append(doc)
                ids.append(own)
                size += len(own) // width
        if docs:
            yield pa.RecordBatch.from_pylist([block(part, first, docs, ids)], _BLOCK_TYPE)

    return code


_BLOCK_SCHEMA = "part int, first_token long, doc_ids array<long>, doc_tokens array<long>, states binary, words binary, checksum long"
_BLOCK_TYPE = pa.schema(
    [("part", pa.int32()), ("first_token", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("doc_tokens", pa.list_(pa.int64()))]
    + [("states", pa.binary()), ("words", pa.binary()), ("checksum", pa.int64())]
)


def write_tokens(
    docs: DataFrame, path: str, tokenizer_path: str, order: tuple[str, ...] = ("doc_id",), end_id: int = END_ID
) -> None:
    """Tokenise ``docs`` and write them at ``path``, which must be new, sorted by ``order``.

    Texts are tokenised once; the ids are counted, sorted over the cluster and coded from a
    stored table.  A document of any length stays in one block.  Rows that repeat a
    ``doc_id`` are written each for themselves; without documents the tables are empty."""
    spark = docs.sparkSession
    bounded_batches(spark)
    keys = [F.col(x).alias(f"order_{k}") for k, x in enumerate(order)]
    kind = "<u2" if max(Tokenizer.from_file(tokenizer_path).get_vocab_size() - 1, end_id) < 1 << 16 else "<u4"
    ids = stored(docs.select("doc_id", *keys, token_ids(F.col("text"), tokenizer_path, end_id, kind).alias("ids")))
    counts = ids.select("ids").mapInArrow(_count_tokens(kind), "token long, n long").groupBy("token").agg(F.sum("n").alias("n")).toArrow()
    tokens = counts["token"].to_numpy()
    rank = np.argsort(tokens)
    tokens, shares = tokens[rank], table_shares(counts["n"].to_numpy()[rank])
    spark.createDataFrame(pa.table({"token": tokens, "share": shares}), "token long, share long").coalesce(1).write.parquet(f"{path}/frequencies")
    sort_keys = [f"order_{k}" for k in range(len(order))]
    in_order = ids.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys).select("doc_id", "ids")
    in_order.mapInArrow(_code_blocks(Coder(tokens, shares), BLOCK_TOKENS, kind), _BLOCK_SCHEMA).write.parquet(f"{path}/blocks")
    size = F.aggregate("doc_tokens", F.lit(0).cast("long"), lambda a, b: a + b)
    parts = spark.read.parquet(f"{path}/blocks").groupBy("part").agg(F.sum(size).alias("n"))
    before = F.sum("n").over(W.orderBy("part").rowsBetween(W.unboundedPreceding, W.currentRow)) - F.col("n")
    parts.select("part", before.alias("offset")).coalesce(1).write.parquet(f"{path}/parts")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a written data set: ``doc_id, start`` (tokens of all documents before
    it), ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit numbers).  A block whose
    checksum differs stops the read."""
    table = spark.read.parquet(f"{path}/frequencies").orderBy("token").toArrow()
    coder = Coder(table["token"].to_numpy(), table["share"].to_numpy())

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = coder.decode(row["states"], row["words"], sum(row["doc_tokens"])).astype("<u4").tobytes()
                if crc32(ids) != row["checksum"]:
                    raise ValueError(f"damaged block at token {row['first_token']} of part {row['part']}")
                sizes = np.array(row["doc_tokens"], np.int64)
                ends = np.cumsum(sizes)
                own = [ids[(b - n) * 4 : b * 4] for b, n in zip(ends.tolist(), sizes.tolist())]
                starts = row["offset"] + row["first_token"] + ends - sizes
                yield pa.record_batch({"doc_id": pa.array(row["doc_ids"], pa.int64()), "start": starts, "n_tokens": sizes, "ids": pa.array(own, pa.binary())})

    blocks = spark.read.parquet(f"{path}/blocks").join(spark.read.parquet(f"{path}/parts"), "part")
    return blocks.mapInArrow(decode, "doc_id long, start long, n_tokens long, ids binary")


def default_tokenizer() -> str:
    """The tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def token_index(tokens: DataFrame) -> DataFrame:
    """Where each document lies, with the CRC-32 of its ids."""
    return tokens.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def token_blocks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token blocks in ``doc_id`` order and index what is read back."""
    path = new_table_path(spark)
    write_tokens(read_table(spark, data_dir, "documents"), path, default_tokenizer())
    return token_index(read_tokens(spark, path))
