"""Mix sources to target weights along a curriculum.

A source's weight may change while training runs.  Integrating its schedule gives the tokens
it must have delivered by any moment; inverting that demand turns the number of a document's
first token within its source into a position in training.  Sorting by position interleaves
the sources as scheduled.  Everything is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tripflow.sources.tables import read_table

# Weights at the start and the end of training, of the sources in code point order, repeating.
# Their means 3, 1 and 2 set the shares; the first source gives way to the others.
WEIGHTS = ((4.0, 2.0), (0.5, 1.5), (1.5, 2.5))
TOTAL_SHARE = 1.5  # words in the mix over words in all documents
MOST_REPEATS = 2  # times a source, and each of its documents, may be used
_SLICES = 4_096


def word_count(text: Column) -> Column:
    """Words between ASCII white space.  NULL has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def sized_documents(docs: DataFrame, columns: list[str]) -> DataFrame:
    """What the mix needs to know of each document: its ``source``, its ``size`` in words and
    a hash that sets its ``place``.  The listed columns travel along in ``row``, so no name
    of theirs can clash."""
    return docs.select(
        F.struct(*(docs[f"`{x}`"] for x in columns)).alias("row"),
        "source",
        word_count(F.col("text")).alias("size"),
        F.xxhash64("doc_id", "text").alias("place"),
    )


def source_targets(sizes: DataFrame, weights: tuple = WEIGHTS, total_share: float = TOTAL_SHARE) -> DataFrame:
    """Words each source gives to the mix: adds ``target, start_weight, end_weight`` to
    ``source, source_size``.

    Sources in code point order, NULL last, take the weights in turn.  A weight is a number,
    or a pair for the start and the end of training whose mean sets the share; a source whose
    weight is 0 throughout gives nothing.  A target stops
    at MOST_REPEATS times the source's size, and the excess goes to the others by weight.
    With the sources sorted by size over weight, those that stop come first, and running sums
    give the words per weight that are left for the rest; no repeated rounds are needed.
    """
    pairs = [x if isinstance(x, tuple) else (x, x) for x in weights]
    schedule = F.array(*(F.struct(F.lit(float(a)).alias("start_weight"), F.lit(float(b)).alias("end_weight")) for a, b in pairs))
    turn = F.pmod(F.row_number().over(W.orderBy(F.col("source").isNull(), "source")) - 1, F.lit(len(pairs)))
    cap = F.col("source_size") * float(MOST_REPEATS)
    weighted = (
        sizes.select("source", "source_size", F.get(schedule, turn).alias("schedule"))
        .select("source", "source_size", "schedule.*", cap.alias("cap"))
        .withColumn("weight", (F.col("start_weight") + F.col("end_weight")) / 2)
        .withColumn("fullness", F.struct(F.coalesce(F.try_divide("cap", "weight"), F.lit(float("inf"))), F.col("source").isNull(), F.col("source")))
    )
    everything, fuller = W.partitionBy(), W.orderBy("fullness").rowsBetween(W.unboundedPreceding, W.currentRow)
    # What is left for this source and all after it, once those before it have stopped.
    words_left = F.sum("source_size").over(everything) * float(total_share) - F.sum("cap").over(fuller) + F.col("cap")
    weight_left = F.sum("weight").over(everything) - F.sum("weight").over(fuller) + F.col("weight")
    levels = weighted.withColumn("level", F.when(F.col("weight") > 0, F.try_divide(words_left, weight_left)))
    open_source = F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.struct("fullness", "level"))
    level = F.min(open_source).over(everything)["level"]
    target = F.when(F.col("weight") > 0, F.least("cap", F.coalesce(level * F.col("weight"), "cap"))).otherwise(0.0)
    return levels.select("source", "source_size", target.alias("target"), "start_weight", "end_weight")


def _moment(demand: Column) -> Column:
    """When in training, from 0 to 1, a source has delivered this share of its words.

    With weight a at the start and b at the end, the share delivered by the moment t is
    (a t + (b - a) t**2 / 2) / ((a + b) / 2); this is the inverse."""
    a, b = F.col("start_weight"), F.col("end_weight")
    return F.coalesce(F.try_divide(demand * (a + b), a + F.sqrt(a * a + (b * b - a * a) * demand)), F.lit(0.0))


def training_mix(sized: DataFrame, weights: tuple = WEIGHTS, total_share: float = TOTAL_SHARE) -> DataFrame:
    """How often and when each document of ``sized_documents`` is used: adds ``source_size,
    target, taken`` (words, repeats counted) and ``positions``, one moment for each use.

    A source's documents follow each other in the order of a hash, from the first to the last
    and then again.  A use counts if its middle word comes before the target is reached, so a
    source misses its target by half a document at most.  A source without words gives
    nothing.  Equal rows are separate documents.

    Running word counts are found in two steps: over slices of the hash range, then within
    each slice.  A source with a third of all rows is thus spread over thousands of groups.
    """
    sized = sized.withColumn("slice", F.pmod("place", F.lit(_SLICES)))
    earlier = W.partitionBy("source").orderBy("slice").rowsBetween(W.unboundedPreceding, W.currentRow)
    slices = (
        sized.groupBy("source", "slice")
        .agg(F.sum("size").alias("words"))
        .select("source", "slice", (F.sum("words").over(earlier) - F.col("words")).alias("before_slice"))
    )
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, total_share)
    within = W.partitionBy("source", "slice").orderBy("place").rowsBetween(W.unboundedPreceding, W.currentRow)
    placed = sized.withColumn("middle", F.sum("size").over(within) - F.col("size") / 2)
    for table, keys in ((slices, ("source", "slice")), (targets, ("source",))):
        same = [placed[k].eqNullSafe(table[k]) for k in keys]
        placed = placed.join(table, same).select(placed["*"], *(table[x] for x in table.columns if x not in keys))
    begun = F.array(*(F.col("before_slice") + F.col("middle") + F.col("source_size") * k for k in range(MOST_REPEATS)))
    uses = F.transform(F.filter(begun, lambda x: x < F.col("target")), lambda x: _moment(F.try_divide(x, F.col("target"))))
    return placed.withColumn("positions", uses).select(
        "row", "place", "size", "source_size", "target", (F.col("size") * F.size("positions")).alias("taken"), "positions"
    )


def mix_documents(docs: DataFrame, weights: tuple = WEIGHTS, total_share: float = TOTAL_SHARE) -> DataFrame:
    """The documents in training order, each as often as the mix uses it, with their columns."""
    mixed = training_mix(sized_documents(docs, docs.columns), weights, total_share)
    return mixed.select("row", "place", F.explode("positions").alias("position")).orderBy("position", "place").select("row.*")


def source_mix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words that the mix takes of every document: ``doc_id, size, source_size, target,
    taken, positions``, in the order in which training first uses them.  Unused ones come last."""
    docs = sized_documents(read_table(spark, data_dir, "documents"), ["doc_id"])
    mixed = training_mix(docs).orderBy(F.get("positions", F.lit(0)).asc_nulls_last(), "place")
    return mixed.select("row.doc_id", "size", "source_size", "target", "taken", "positions")
