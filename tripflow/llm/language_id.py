"""Language of a text by cross-parsing entropy.

A suffix automaton of sample text knows every string that occurs in the sample.  A new text is
parsed against it from left to right into the longest phrases that occur there.  The better
the sample's language fits, the longer the phrases and the fewer of them.  The language whose
automaton needs the fewest phrases, each weighed by the logarithm of its sample's length, wins.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm import text_arrays as ta
from tripflow.llm.storage import bounded_batches
from tripflow.sources.tables import read_table

NO_LANGUAGE = "und"
SNIPPETS = 256  # texts sampled for each language
SNIPPET_CHARS = 120
_COMMON = 64  # symbols of the gap between words and the most frequent letters, looked up fastest
_LANE = 128  # symbols that are parsed in a row; long texts are many lanes


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For every code point whether it is a letter."""
    return np.fromiter((chr(x).isalpha() for x in range(0x110000)), bool, 0x110000)


@dataclass(frozen=True)
class Automaton:
    """Transitions of a suffix automaton; state 0 is the first and none leads there."""

    common: np.ndarray  # [state, symbol] for symbols below _COMMON; 0 means none
    keys: np.ndarray  # state and symbol of all other transitions, sorted
    targets: np.ndarray

    def following(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """The state after each symbol, or 0."""
        rare = np.flatnonzero(symbols >= _COMMON)
        if not len(rare):
            return self.common.ravel()[states * _COMMON + symbols]
        result = self.common.ravel()[states * _COMMON + np.minimum(symbols, _COMMON - 1)]
        keys = _key(states[rare], symbols[rare])
        place = np.searchsorted(self.keys[:-1], keys)
        result[rare] = np.where(self.keys[place] == keys, self.targets[place], 0)
        return result


def _key(state: np.ndarray, symbol: np.ndarray) -> np.ndarray:
    return state.astype(np.int64) << 21 | symbol


def _automaton(symbols: np.ndarray) -> Automaton:
    """The suffix automaton of a sample: it knows every string that occurs there."""
    following: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for symbol in symbols.tolist():
        new = len(following)
        following.append({})
        length.append(length[last] + 1)
        link.append(0)
        at, last = last, new
        while at >= 0 and symbol not in following[at]:
            following[at][symbol] = new
            at = link[at]
        if at < 0:
            continue
        target = following[at][symbol]
        if length[target] != length[at] + 1:
            copy = len(following)
            following.append(dict(following[target]))
            length.append(length[at] + 1)
            link.append(link[target])
            link[target] = copy
            while at >= 0 and following[at].get(symbol) == target:
                following[at][symbol] = copy
                at = link[at]
            target = copy
        link[new] = target
    moves = np.array([(state, x, to) for state, own in enumerate(following) for x, to in own.items()], np.int64).reshape(-1, 3)
    table = np.zeros((len(following), _COMMON), np.int32)
    often = moves[moves[:, 1] < _COMMON]
    table[often[:, 0], often[:, 1]] = often[:, 2]
    state, symbol, target = moves[moves[:, 1] >= _COMMON].T
    keys = _key(state, symbol)
    order = np.argsort(keys)
    return Automaton(table, np.append(keys[order], -1), np.append(target[order], 0).astype(np.int32))


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    symbols: np.ndarray  # of each code point
    automata: tuple[Automaton, ...]
    weights: tuple[float, ...]  # of a phrase


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def _symbols_of(text: str, table: np.ndarray) -> np.ndarray:
    """The text as symbols, with one gap between words."""
    symbols = table[_code_points(text)]
    return symbols[(symbols > 0) | (np.concatenate([[1], symbols[:-1]]) > 0)] if len(symbols) else symbols


def train(samples: dict[str, list[str]]) -> LanguageModel:
    """A model from sample texts of each language.  Letters are lower-cased, and each
    has a symbol of its own, whatever the script; the most frequent have the lowest."""
    points = np.concatenate([np.zeros(0, np.uint32)] + [_code_points(x.lower()) for own in samples.values() for x in own])
    points, counts = np.unique(points[_letters()[points]], return_counts=True)
    table = np.zeros(0x110000, np.int32)
    for symbol, point in enumerate(points[np.argsort(-counts, kind="stable")].tolist(), 1):
        for letter in {chr(point), chr(point).upper()}:
            if len(letter) == 1:
                table[ord(letter)] = symbol
    texts = {lang: np.concatenate([_symbols_of(x + " ", table) for x in own]) for lang, own in sorted(samples.items())}
    return LanguageModel(tuple(texts), table, tuple(map(_automaton, texts.values())), tuple(float(np.log2(len(x) + 2)) for x in texts.values()))


def _phrases(lanes: np.ndarray, lengths: np.ndarray, automaton: Automaton) -> np.ndarray:
    """Number of longest phrases in each lane; ``lanes`` are sorted by length, longest first."""
    states, phrases = np.zeros(len(lanes), np.int32), np.ones(len(lanes), np.int32)
    for k in range(lanes.shape[1]):
        count = int(np.searchsorted(-lengths, -k, "left"))  # lanes longer than k
        if not count:
            break
        symbols = lanes[:count, k]
        following = automaton.following(states[:count], symbols)
        ended = following == 0
        phrases[:count] += ended
        following[ended] = automaton.following(np.zeros(int(ended.sum()), np.int32), symbols[ended])
        states[:count] = following
    return phrases


def predictions(texts: pa.Array, model: LanguageModel) -> tuple[list[str], np.ndarray]:
    """Language and score of every text, from all of its symbols.  The score is by how much
    fewer phrases the winner needs than the runner-up: 0 for a tie, at most 1."""
    languages: list[str] = []
    scores = []
    for piece in ta.pieces(texts, 4 << 20):
        symbols = [_symbols_of(x or "", model.symbols) for x in piece.to_pylist()]
        lettered = np.array([bool(x) and bool(_letters()[_code_points(x)].any()) for x in piece.to_pylist()])
        sizes = np.array([len(x) for x in symbols])
        count = -(-sizes // _LANE)
        owner = np.repeat(np.arange(len(sizes)), count)
        at = (np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)) * _LANE
        lengths = np.minimum(_LANE, sizes[owner] - at)
        lanes = np.zeros((len(owner), _LANE), np.int32)
        lanes[np.arange(_LANE) < lengths[:, None]] = np.concatenate(symbols) if len(symbols) else []
        order = np.argsort(-lengths, kind="stable")
        lanes, lengths, owner = lanes[order], lengths[order], owner[order]
        needed = np.zeros((len(sizes), max(1, len(model.languages))))
        for k, (automaton, weight) in enumerate(zip(model.automata, model.weights)):
            needed[:, k] = np.bincount(owner, _phrases(lanes, lengths, automaton), len(sizes)) * weight
        best = needed.argmin(axis=1)
        known = lettered & bool(model.languages)
        languages += [model.languages[b] if k else NO_LANGUAGE for b, k in zip(best.tolist(), known.tolist())]
        ranked = np.sort(needed, axis=1)
        second = ranked[:, 1] if ranked.shape[1] > 1 else ranked[:, 0]
        scores.append(np.where(known & (second > 0), 1 - ranked[:, 0] / np.maximum(second, 1e-9), 0.0))
    return languages, np.concatenate(scores) if scores else np.zeros(0)


def language(text: Column, spark: SparkSession, model: LanguageModel) -> Column:
    """``lang_pred`` and ``score`` of a text column.  A text that is NULL or has no letter is
    ``und`` with score 0."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang_pred:string,score:double>")
    def predict(column: pa.Array) -> pa.Array:
        languages, scores = predictions(column, shared.value)
        return pa.StructArray.from_arrays([pa.array(languages, pa.string()), pa.array(scores)], ["lang_pred", "score"])

    return predict(text)


def sample_texts(docs: DataFrame) -> dict[str, list[str]]:
    """At most SNIPPETS stretches of SNIPPET_CHARS characters for each ``lang``, from as many
    texts.  Each is the first by hash of its slice of the texts, so every task keeps a few."""
    place = F.xxhash64("text")
    begin = F.pmod(place, F.greatest(F.lit(1), F.length("text") - SNIPPET_CHARS)).cast("int") + 1
    rows = (
        docs.where("text is not null and lang is not null")
        .select("lang", place.alias("place"), F.substring("text", begin, F.lit(SNIPPET_CHARS)).alias("snippet"))
        .groupBy("lang", F.pmod("place", F.lit(SNIPPETS)).alias("slice"))
        .agg(F.min(F.struct("place", "snippet"))["snippet"].alias("snippet"))
        .orderBy("lang", "slice")
        .select("lang", "snippet")
    )
    samples: dict[str, list[str]] = {}
    for row in rows.toArrow().to_pylist():
        samples.setdefault(row["lang"], []).append(row["snippet"])
    return samples


def held_out(doc_id: Column) -> Column:
    """A third of the documents, by id, whose languages no training may see."""
    return F.crc32(doc_id.cast("string")) % 3 == 1


def document_languages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document: ``doc_id, held_out, lang_pred, score``."""
    bounded_batches(spark)
    docs = read_table(spark, data_dir, "documents")
    model = train(sample_texts(docs.where(~held_out(F.col("doc_id")))))
    predicted = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), language(F.col("text"), spark, model).alias("found"))
    return predicted.select("doc_id", "held_out", "found.*")
