"""What each quality filter removes in every order in which the filters can be applied.

Filters overlap, so how many documents one of them removes depends on what ran before it.
Every document is read once to learn which filters it fails, as one bit each.  Documents of a
source that fail the same filters are alike from then on, so they are counted in one cell.  A
recursive query extends sequences of filters by each filter not yet used and follows all cells
through them.  It handles a fixed number of rows, however many documents and sources there are.
"""

from __future__ import annotations

from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tripflow.llm import text_arrays as ta
from tripflow.llm.storage import bounded_batches, stored
from tripflow.sources.tables import read_table

# The filters, and when a document fails them.
FILTERS = "ABCDE"
LEAST_WORDS = 50  # A: fewer words
LEAST_DISTINCT_PERCENT = 65  # B: fewer different words among its words
MOST_CAPITALS_PERCENT = 5  # C: more letters A-Z among its characters
MARKUP = b"#$%&*|"  # D: any of these characters
_COPY = 1 << FILTERS.index("E")  # E: the text of a document with a smaller id

_STEPS_SQL = """
WITH RECURSIVE steps AS (
    SELECT failed, '' AS sequence, '' AS letter, 0 AS step, 0 AS applied,
           false AS kept, false AS removed, false AS redundant, false AS unique_fail
    FROM {cells}
  UNION ALL
    SELECT failed, concat(sequence, next.letter), next.letter, step + 1, applied | next.bit,
           failed & (applied | next.bit) = 0,
           failed & next.bit > 0 AND failed & applied = 0,
           failed & next.bit > 0 AND failed & applied > 0,
           failed = next.bit
    FROM steps
    LATERAL VIEW inline(filter({filters}, x -> applied & x.bit = 0)) next AS letter, bit
)
SELECT * FROM steps WHERE step > 0
"""


def _per_text(members: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many ``members`` each text has."""
    return np.diff(np.concatenate([[0], np.cumsum(members, dtype=np.int64)])[bounds])


def _failed(texts: pa.Array) -> np.ndarray:
    data, bounds = ta.text_bytes(texts)
    starts, ends, firsts = ta.word_spans(data, bounds)
    words = np.diff(firsts)
    owner, hashes = np.repeat(np.arange(len(words)), words), ta.span_hashes(data, starts, ends)
    order = np.lexsort((hashes, owner))
    owner, hashes = owner[order], hashes[order]
    new = np.ones(len(owner), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (hashes[1:] != hashes[:-1])
    distinct = np.bincount(owner[new], minlength=len(words))
    capitals = _per_text((data >= ord("A")) & (data <= ord("Z")), bounds)
    markup = _per_text(np.isin(data, np.frombuffer(MARKUP, np.uint8)), bounds)
    fails = [
        words < LEAST_WORDS,
        100 * distinct < LEAST_DISTINCT_PERCENT * words,
        100 * capitals > MOST_CAPITALS_PERCENT * _per_text((data & 0xC0) != 0x80, bounds),
        markup > 0,
    ]
    return sum(own.astype(np.int32) << k for k, own in enumerate(fails))


def failed_filters(text: Column) -> Column:
    """The filters A to D that a text fails, one bit each; NULL counts as empty."""

    @F.arrow_udf("int")
    def failed(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([np.zeros(0, np.int32), *map(_failed, ta.pieces(texts))]), pa.int32())

    return failed(text)


def failure_cells(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents counted by source and failed filters: ``part, failed, docs, good, toxic``.

    Texts count as copies if their 128-bit digests are equal.  Of a text's documents, those with
    the smallest ``doc_id`` are no copies; documents without one come last.  Copies are counted
    before their group meets, so one text that very many documents share is no burden."""
    bounded_batches(docs.sparkSession)
    known = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    text = F.coalesce("text", F.lit(""))
    part = F.coalesce("source", F.lit("")).alias("part")
    rows = docs.select("doc_id", part, F.unhex(F.md5(text)).alias("digest"), failed_filters(F.col("text")).alias("failed"))
    rows = rows.join(known, "doc_id", "left").fillna(False, ["good", "toxic"])
    alike = ["digest", "part", "failed", "good", "toxic"]
    rows = rows.groupBy(*alike, "doc_id").agg(F.count("*").alias("n"))
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "n")).alias("first")
    groups = rows.groupBy(*alike).agg(first, F.sum("n").alias("n"))
    earliest = F.min("first").over(W.partitionBy("digest"))
    originals = F.when(F.col("first.doc_id").eqNullSafe(earliest["doc_id"]), F.col("first.n")).otherwise(0)
    split = F.inline(
        F.array(
            F.struct("failed", F.col("originals").alias("docs")),
            F.struct(F.col("failed").bitwiseOR(_COPY).alias("failed"), (F.col("n") - F.col("originals")).alias("docs")),
        )
    )
    cells = groups.withColumn("originals", originals).select("part", "good", "toxic", split).where("docs > 0")
    return cells.groupBy("part", "failed").agg(
        F.sum("docs").alias("docs"),
        F.sum(F.when(F.col("good"), F.col("docs")).otherwise(0)).alias("good"),
        F.sum(F.when(F.col("toxic"), F.col("docs")).otherwise(0)).alias("toxic"),
    )


def filter_steps(spark: SparkSession, filters: str = FILTERS) -> DataFrame:
    """What happens to each set of ``failed`` filters in every sequence of filters: ``failed,
    sequence, letter`` (its last filter), ``step`` (its length), and whether a document of the
    set is ``kept`` after it, ``removed`` by its last filter, ``redundant`` there because an
    earlier one removed it, and whether that filter is the only one it fails."""
    every = ", ".join(f"named_struct('letter', '{x}', 'bit', {1 << k})" for k, x in enumerate(filters))
    cells = spark.range(1 << len(filters)).select(F.col("id").cast("int").alias("failed"))
    return spark.sql(_STEPS_SQL.replace("{filters}", f"array({every})"), cells=cells)


def filter_interactions(cells: DataFrame, filters: str = FILTERS) -> DataFrame:
    """For each ``part``, order of the filters and step, what the step's filter does there.

    ``cells`` counts documents by ``part`` and ``failed`` filters, as ``failure_cells`` returns
    them.  Columns: ``part, filter_order, step, kept, removed, redundant, unique_fails,
    good_lost, toxic_lost`` and ``shapley``, the filter's ``removed`` added up over all orders.
    Without cells the result is empty."""
    steps = stored(filter_steps(cells.sparkSession, filters))  # 325 sequences of 32 sets for five filters
    met = cells.join(F.broadcast(steps), "failed")

    def count(of: str, where: str) -> Column:
        return F.sum(F.when(F.col(where), F.col(of)).otherwise(0))

    per_step = met.groupBy("part", "sequence", "letter", "step").agg(
        count("docs", "kept").alias("kept"),
        count("docs", "removed").alias("removed"),
        count("docs", "redundant").alias("redundant"),
        count("docs", "unique_fail").alias("unique_fails"),
        count("good", "removed").alias("good_lost"),
        count("toxic", "removed").alias("toxic_lost"),
    )
    orders_with = F.element_at(F.array(*[F.lit(factorial(len(filters) - k)) for k in range(1, len(filters) + 1)]), F.col("step"))
    shapley = F.sum(F.col("removed") * orders_with).over(W.partitionBy("part", "letter"))
    orders = steps.where(F.col("step") == len(filters)).select(F.col("sequence").alias("filter_order")).distinct()
    begun = F.explode(F.sequence(F.lit(1), F.lit(len(filters)))).alias("length")
    orders = orders.select("filter_order", begun).withColumn("sequence", F.expr("left(filter_order, length)"))
    measured = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    return (
        per_step.withColumn("shapley", shapley)
        .join(F.broadcast(orders), "sequence")
        .select("part", "filter_order", "step", *[F.col(x).cast("long") for x in measured])
    )


def filter_interactions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five filters over all documents, by source."""
    cells = failure_cells(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return filter_interactions(cells)
