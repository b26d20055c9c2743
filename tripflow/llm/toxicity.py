"""Toxic text found by compression distance.

Two zstandard dictionaries are made from labelled texts: one from what toxic texts say, one
from ordinary texts.  A short window of a new text is compressed with each.  Where the toxic
dictionary saves bytes over the ordinary one, the window says something that toxic texts say.
How many windows save how many bytes is turned into a score by thresholds calibrated on
labelled texts, so accidental matches of a byte or two weigh little.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm import text_arrays as ta
from tripflow.llm.storage import bounded_batches, stored
from tripflow.sources.tables import read_table

THRESHOLD = 0.3
MOST_TOXIC = 3_000  # labelled texts used for training, of each class
MOST_ORDINARY = 6_000
SAMPLE_CHARS = 4_096  # of each such text that goes into the dictionaries
WINDOW = 32
OVERLAP = 12
LEVEL = 6
MOST_SAVED = 9  # windows that save as much or more are counted together
_WORD = re.compile(rb"[a-z\x80-\xff]{4,}")


@dataclass(frozen=True)
class ToxicityModel:
    toxic_words: bytes
    ordinary_words: bytes
    weights: tuple[float, ...] = ()


def _contexts(texts: list[str]) -> Counter:
    """In how many different contexts each word beginning of 4 to 12 bytes occurs.  A context
    is the word before with the whole word, so passages copied between texts count once."""
    seen: set[int] = set()
    words: Counter = Counter()
    for text in texts:
        before = b""
        for word in _WORD.findall(text.encode().lower()):
            context = hash((before, word))
            if context not in seen:
                seen.add(context)
                words[word] += 1
            before = word
    seen.clear()
    beginnings: Counter = Counter()
    for word, count in words.items():
        for k in range(4, min(len(word), 12) + 1):
            beginnings[word[:k]] += count
    return beginnings


def _telling(own: Counter, other: Counter, most: int = 300) -> list[bytes]:
    """Word beginnings at least eight times as frequent in ``own``, the surest first."""
    size, other_size = max(1, own.total()), max(1, other.total())
    found = []
    for word, count in own.items():
        rate, other_rate = count / size, other[word] / other_size
        if count >= 10 and rate > 8 * (other[word] + 1) / other_size:
            pooled = (count + other[word]) / (size + other_size)
            sureness = (rate - other_rate) / np.sqrt(pooled * (1 - pooled) * (1 / size + 1 / other_size))
            if sureness > 4:
                found.append((-sureness, -len(word), word))
    kept: list[bytes] = []
    for _, _, word in sorted(found):
        if len(kept) < most and not any(x.startswith(word) for x in kept):
            kept.append(word)
    return kept


def train_dictionaries(toxic: list[str], ordinary: list[str]) -> ToxicityModel:
    """The content of both dictionaries: words that both classes share, then those that tell the
    class, the surest last, where a match takes fewest bytes.  The last parts have equal lengths,
    so shared words cost the same with either dictionary."""
    own, other = _contexts(toxic), _contexts(ordinary)
    parts = [b" " + b" ".join(_telling(a, b)[::-1]) + b" " for a, b in ((own, other), (other, own))]
    size, other_size = max(1, own.total()), max(1, other.total())
    share = {x: min(own[x] / size, other[x] / other_size) for x in own.keys() & other.keys()}
    shared = b" " + b" ".join(sorted(share, key=lambda x: (-share[x], x))[1_999::-1])
    length = max(64, *map(len, parts))
    padding = np.random.default_rng(1).integers(0x80, 0xFF, length, dtype=np.uint8).tobytes()
    return ToxicityModel(*(shared + padding[len(x) :] + x for x in parts))


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    words = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=words, write_content_size=False, write_dict_id=False)


def _lengths(compressor: zstandard.ZstdCompressor, data: bytes, spans: np.ndarray) -> np.ndarray:
    frames = compressor.multi_compress_to_buffer(zstandard.BufferWithSegments(data, spans.tobytes()), threads=1)
    return np.fromiter(map(len, frames), np.int64, len(spans))


def saved_bytes(texts: pa.Array, model: ToxicityModel) -> np.ndarray:
    """For every text: a one, the log counts of its windows by bytes saved (1 to MOST_SAVED),
    and the log count of all its windows.  The whole text is covered."""
    toxic, ordinary = _compressor(model.toxic_words), _compressor(model.ordinary_words)
    rows = [np.zeros((0, MOST_SAVED + 2))]
    for piece in ta.pieces(texts):
        data, bounds = ta.text_bytes(piece)
        sizes = np.diff(bounds)
        windows = np.where(sizes > 0, np.maximum(1, -(-(sizes - OVERLAP) // WINDOW)), 0)
        owner = np.repeat(np.arange(len(sizes)), windows)
        at = (np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)) * WINDOW
        spans = np.stack([bounds[owner] + at, np.minimum(WINDOW + OVERLAP, sizes[owner] - at)], axis=1).astype(np.uint64)
        counts = np.zeros((len(sizes), MOST_SAVED + 2))
        counts[:, 0], counts[:, -1] = np.e - 1, windows
        if len(spans):
            joined = ta.lower_ascii(data).tobytes()
            saved = np.clip(_lengths(ordinary, joined, spans) - _lengths(toxic, joined, spans), 0, MOST_SAVED)
            hits = saved > 0
            np.add.at(counts, (owner[hits], saved[hits]), 1)
        rows.append(np.log1p(counts))
    return np.concatenate(rows)


def _logistic(score: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(score, -30, 30)))


def calibrate(features: np.ndarray, toxic: np.ndarray) -> tuple[float, ...]:
    """Weights of a logistic regression with a slight pull towards zero (Newton's method)."""
    weights = np.zeros(features.shape[1])
    for _ in range(30):
        p = _logistic(features @ weights)
        slope = features.T @ (toxic - p) - 0.1 * weights
        bend = (features * (p * (1 - p))[:, None]).T @ features + 0.1 * np.eye(len(weights))
        weights = weights + np.linalg.solve(bend, slope)
    return tuple(weights.tolist())


def train(texts: DataFrame) -> ToxicityModel:
    """Train on ``text, toxic`` (0 or 1), at most MOST_TOXIC and MOST_ORDINARY rows, which the
    caller has picked.  The driver sees SAMPLE_CHARS of each text; the calibration works on
    whole texts, and only its few numbers a text reach the driver."""
    texts = stored(texts.select(F.coalesce("text", F.lit("")).alias("text"), F.col("toxic").cast("int").alias("toxic")))
    room = F.greatest(F.lit(1), F.length("text") - SAMPLE_CHARS)
    begin = F.pmod(F.xxhash64("text"), room).cast("int") + 1
    sample = texts.select(F.substring("text", begin, F.lit(SAMPLE_CHARS)).alias("text"), "toxic").toArrow().to_pylist()
    model = train_dictionaries(*([x["text"] for x in sample if x["toxic"] == k] for k in (1, 0)))

    @F.arrow_udf("array<double>")
    def measured(column: pa.Array) -> pa.Array:
        return pa.array(list(saved_bytes(column, model)), pa.list_(pa.float64()))

    rows = texts.select(measured("text").alias("x"), "toxic").orderBy("toxic", F.xxhash64("x")).toArrow()
    features = np.array(rows["x"].to_pylist()).reshape(-1, MOST_SAVED + 2)
    return ToxicityModel(model.toxic_words, model.ordinary_words, calibrate(features, rows["toxic"].to_numpy()))


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Score from 0 to 1 of a text column; NULL counts as empty."""

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        return pa.array(_logistic(saved_bytes(column, model) @ np.array(model.weights)))

    return score(text)


def labelled_sample(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Texts and labels to train on: the labelled documents that come first by a hash of their
    id, up to the documented number of each class.  Rows without a label or id are left out."""
    known = labels.where("doc_id is not null and toxic is not null").select("doc_id", "toxic")
    picked = [
        known.where(F.col("toxic") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
        for k, most in ((1, MOST_TOXIC), (0, MOST_ORDINARY))
    ]
    return docs.select("doc_id", "text").join(F.broadcast(picked[0].unionAll(picked[1])), "doc_id").select("text", "toxic")


def held_out(doc_id: Column) -> Column:
    """A quarter of the documents, by id, that no training may see."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def fold_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """The model trained on the labelled documents that are not held out."""
    bounded_batches(docs.sparkSession)
    return train(labelled_sample(docs, labels.where(~held_out(F.col("doc_id")))))


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """The rows whose whole text scores below ``threshold``, with all their columns."""
    bounded_batches(docs.sparkSession)
    return docs.where(toxicity(F.col("text"), model) < threshold)


def toxicity_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document: ``doc_id, held_out, score, predicted`` (1 from THRESHOLD
    on).  ``held_out`` marks the documents whose labels the training did not see."""
    docs = read_table(spark, data_dir, "documents")
    model = fold_model(docs, read_table(spark, data_dir, "labels"))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
