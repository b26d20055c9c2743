"""Training texts for filling in a missing middle.

A text is cut at two random places into prefix, middle and suffix, and written with the middle
last, each part behind a marker.  A model trained on such texts learns to write what belongs
between two given parts.

Cuts are drawn in code points, but texts are stored as UTF-8 bytes.  The code points' first
bytes of a whole batch of texts form one compressed set (see ``boundary_set``), which turns
code point numbers into byte offsets.  Everything else is done by built-in functions.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm import text_arrays as ta
from tripflow.llm.boundary_set import BoundarySet
from tripflow.llm.storage import bounded_batches
from tripflow.sources.tables import read_table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN_PERCENT = 10  # of all texts stay as they are
SUFFIX_FIRST_PERCENT = 20  # of the others have the suffix before the prefix

_CUTS = [("n", pa.int64()), ("first", pa.int64()), ("last", pa.int64()), ("first_byte", pa.int32()), ("last_byte", pa.int32())]


def _cut(texts: pa.Array, one: np.ndarray, other: np.ndarray) -> dict[str, np.ndarray]:
    data, bounds = ta.text_bytes(texts)
    # UTF-8 marks every byte but a code point's first by its two upper bits.  The end of the
    # last text is a boundary, too.
    points = BoundarySet(np.concatenate([(data & 0xC0) != 0x80, [True]]))
    before = points.rank(bounds)
    n = np.diff(before)
    drawn = np.sort(np.stack([one % (n + 1), other % (n + 1)]), axis=0)
    first, last = (points.select(before[:-1] + x) - bounds[:-1] for x in drawn)
    return {"n": n, "first": drawn[0], "last": drawn[1], "first_byte": first, "last_byte": last}


def cut_points(text: Column, one: Column, other: Column) -> Column:
    """Where two draws (non-negative numbers) cut a text of ``n`` code points: both modulo
    n + 1, the smaller ``first``, counted in code points and in bytes.  NULL counts as empty."""

    @F.arrow_udf("struct<n:long,first:long,last:long,first_byte:int,last_byte:int>")
    def cut(texts: pa.Array, one: pa.Array, other: pa.Array) -> pa.Array:
        at, found = 0, []
        for piece in ta.pieces(texts):
            own = slice(at, at + len(piece))
            found.append(_cut(piece, one.to_numpy()[own], other.to_numpy()[own]))
            at += len(piece)
        columns = [pa.array(np.concatenate([np.zeros(0, np.int64), *[x[name] for x in found]]), kind) for name, kind in _CUTS]
        return pa.StructArray.from_arrays(columns, fields=[pa.field(*x) for x in _CUTS])

    return cut(text, one, other)


def draws(doc_id: Column, epoch: int = 1) -> list[Column]:
    """Four random numbers of 32 bits for a document, other ones in each ``epoch``."""
    digest = F.sha2(F.concat(F.lit(f"{epoch}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, k, 8), 16, 10).cast("long") for k in (1, 9, 17, 25)]


def fill_in_middle(docs: DataFrame, epoch: int = 1) -> DataFrame:
    """Each document as a training text: ``doc_id, n`` (code points), ``form``, ``prefix_chars,
    middle_chars`` and ``output``.

    The form is ``psm`` or ``spm``, by the order of prefix, suffix and middle, or ``plain`` for
    an unchanged text: PLAIN_PERCENT of all, empty and NULL ones (both give an empty output) and
    those that contain a marker, which could not be told from the added ones.  A plain text has
    no ``prefix_chars`` and ``middle_chars``.  What is drawn depends on ``doc_id`` and ``epoch``
    alone, so rows with the same ``doc_id`` are cut alike; a NULL counts as an id of its own."""
    bounded_batches(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    drawn = [x.alias(f"h{k}") for k, x in enumerate(draws(F.col("doc_id"), epoch), 1)]
    rows = docs.select("doc_id", text.alias("text"), *drawn)
    rows = rows.withColumn("cut", cut_points(F.col("text"), F.col("h1"), F.col("h2")))
    marked = F.col("text").contains(PREFIX) | F.col("text").contains(SUFFIX) | F.col("text").contains(MIDDLE)
    plain = (F.col("text") == "") | marked | (F.col("h3") % 100 >= 100 - PLAIN_PERCENT)
    form = F.when(plain, "plain").when(F.col("h4") % 100 < SUFFIX_FIRST_PERCENT, "spm").otherwise("psm")
    data, first, last = F.col("text").cast("binary"), F.col("cut.first_byte"), F.col("cut.last_byte")
    parts = {
        PREFIX: F.substring(data, F.lit(1), first),
        MIDDLE: F.substring(data, first + 1, last - first),
        SUFFIX: F.substring(data, last + 1, F.octet_length(data) - last),
    }

    def joined(*order: str) -> Column:
        return F.concat(*[x for name in order for x in (F.lit(name).cast("binary"), parts[name])]).cast("string")

    output = F.when(F.col("form") == "plain", F.col("text")).when(F.col("form") == "spm", joined(SUFFIX, PREFIX, MIDDLE))
    cut = F.col("form") != "plain"
    return rows.withColumn("form", form).select(
        "doc_id",
        "cut.n",
        "form",
        F.when(cut, F.col("cut.first")).alias("prefix_chars"),
        F.when(cut, F.col("cut.last") - F.col("cut.first")).alias("middle_chars"),
        output.otherwise(joined(PREFIX, SUFFIX, MIDDLE)).alias("output"),
    )


def original_text(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` turned into ``output``."""
    part = F.split(output, "|".join([PREFIX, SUFFIX, MIDDLE]), -1)
    psm = F.concat(part[1], part[3], part[2])
    return F.when(form == "plain", output).when(form == "psm", psm).otherwise(F.concat(part[2], part[3], part[1]))


def fill_in_middle_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents cut and put together again: ``doc_id, n, form, prefix_chars, middle_chars,
    output_sha256, restored_sha256``."""
    texts = fill_in_middle(read_table(spark, data_dir, "documents"))
    return texts.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(original_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
