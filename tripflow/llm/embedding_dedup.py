"""Near-duplicate embeddings found with randomly rotated binary codes.

A vector is rotated at random and each coordinate's sign is kept: one bit per dimension.  With
the stored inner product of a vector and its own code, the code gives an unbiased estimate of
the cosine with any other vector, and a bound on the estimate's error.  Only pairs whose
estimate comes within the bound of the wanted cosine are computed exactly.

Candidates meet in buckets of equal bits of rotated signs, in several tables.  Their number
follows from the wanted cosine: a pair just at it is missed with a probability of MISSED at
most, closer pairs less.  Bits and tables follow from the vectors of each label, since only
these meet; a label of few vectors is one bucket.  A bucket with very many vectors is compared
in blocks.
"""

from __future__ import annotations

import math
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.components import connected_components, local_components
from tripflow.llm.storage import stored
from tripflow.sources.tables import read_table

LEAST_COSINE = 0.93
MISSED = 0.01
BUCKET_ROWS = 64  # wanted in an ordinary bucket
BLOCK_ROWS = 2_048
_DEVIATIONS = 4.0  # of the estimate's error that the bound allows for


@cache
def rotation(dimensions: int, number: int) -> np.ndarray:
    """A random orthogonal matrix, the same for everyone."""
    return np.linalg.qr(np.random.default_rng([dimensions, number]).standard_normal((dimensions, dimensions)))[0]


def table_plan(rows: int, least_cosine: float) -> tuple[int, int]:
    """Bits of a bucket and number of tables for a label of so many vectors."""
    if rows <= BLOCK_ROWS:
        return 0, 1
    bits = min(24, round(math.log2(rows / BUCKET_ROWS)))
    together = (1 - math.acos(least_cosine) / math.pi) ** bits
    return bits, math.ceil(math.log(MISSED) / math.log(1 - together))


def _matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Lists of one length as rows."""
    return pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)


def _unit_rows(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def codes(vectors: np.ndarray, bits: int, tables: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sign code (packed), correction factor and bucket of each table for rows of a size."""
    units = _unit_rows(vectors)
    size = units.shape[1]
    rotated = units @ rotation(size, 0)
    signs = np.concatenate([rotated] + [units @ rotation(size, k) for k in range(1, -(-bits * tables // size))], axis=1) > 0
    buckets = signs[:, : bits * tables].reshape(len(units), tables, bits) @ (1 << np.arange(bits))
    return np.packbits(rotated > 0, axis=1), np.abs(rotated).sum(axis=1) / math.sqrt(size), buckets


def _coded(vector: Column, rows: Column, least_cosine: float) -> Column:
    """``codes`` of a vector whose label has so many ``rows``."""

    @F.arrow_udf("struct<code:binary,factor:double,buckets:array<int>>")
    def encode(column: pa.Array, rows: pa.Array) -> pa.Array:
        plans = {x: table_plan(x, least_cosine) for x in rows.unique().to_pylist()}
        kinds = np.array([(size, *plans[x]) for size, x in zip(pc.list_value_length(column).to_pylist(), rows.to_pylist())])
        result: list[dict] = [{}] * len(column)
        for kind in np.unique(kinds, axis=0):
            own = np.flatnonzero((kinds == kind).all(axis=1))
            for k, *found in zip(own.tolist(), *codes(_matrix(column.take(pa.array(own))), *kind[1:].tolist())):
                result[k] = {"code": found[0].tobytes(), "factor": found[1], "buckets": found[2].tolist()}
        return pa.array(result, pa.struct([("code", pa.binary()), ("factor", pa.float64()), ("buckets", pa.list_(pa.int32()))]))

    return encode(vector, rows)


def _compare(least_cosine: float):
    """A function for applyInArrow over one bucket, or two blocks of one."""

    def compare(group: pa.Table) -> pa.Table:
        group = group.sort_by("node")
        node, copies, block = (group[x].to_numpy() for x in ("node", "copies", "block"))
        first, second, table = (group[x][0].as_py() for x in ("first_block", "second_block", "table"))
        vectors = _unit_rows(_matrix(group["embedding"]))
        size = vectors.shape[1]
        bits = np.unpackbits(np.frombuffer(b"".join(group["code"].to_pylist()), np.uint8).reshape(len(node), -1), axis=1, count=size)
        factor = group["factor"].to_numpy()
        rotated = vectors @ rotation(size, 0)
        bound = _DEVIATIONS * np.sqrt(np.maximum(0, 1 - factor**2) / max(1, size - 1)) / factor
        buckets = np.array(group["buckets"].to_pylist())
        left, right = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for at in range(0, len(node), 512):
            rows = slice(at, at + 512)
            estimate = (bits[rows] * 2.0 - 1) @ rotated.T / math.sqrt(size) / factor[rows, None]
            i, j = np.nonzero(estimate + bound[rows, None] >= least_cosine)
            i += at
            wanted = (i < j) if first == second else (block[i] == first) & (block[j] == second)
            # A pair counts in the first table where it meets.
            wanted &= ~(buckets[i, :table] == buckets[j, :table]).any(axis=1)
            i, j = i[wanted], j[wanted]
            exact = np.concatenate([np.zeros(0)] + [(vectors[i[k : k + 65536]] * vectors[j[k : k + 65536]]).sum(axis=1) for k in range(0, len(i), 65536)])
            left.append(i[exact >= least_cosine])
            right.append(j[exact >= least_cosine])
        i, j = np.concatenate(left), np.concatenate(right)
        links = np.bincount(i, copies[j], len(node)) + np.bincount(j, copies[i], len(node))
        linked = links > 0
        return pa.table({"node": node[linked], "root": node[local_components(len(node), i, j)[linked]], "links": links[linked].astype(np.int64)})

    return compare


def near_duplicate_vectors(vectors: DataFrame, least_cosine: float = LEAST_COSINE) -> DataFrame:
    """Links between ``vec_id, embedding, label`` rows of one label: ``vec_id, n_links,
    component_id, kept``.

    ``n_links`` counts the other vectors with a cosine of ``least_cosine`` or more, and
    ``component_id`` is the smallest ``vec_id`` reachable over links.  ``kept`` marks the one
    vector of each component to keep.  Vectors that are NULL, empty, zero or hold a NULL or
    non-finite number, and those without a label, link with nothing, nor do vectors of
    different sizes.  Equal vectors are compared once for all of them."""
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(F.col("label").isNotNull() & usable & F.exists("embedding", lambda x: x != 0), F.lit(False))
    rows = vectors.select("vec_id", "label", F.when(usable, F.col("embedding")).alias("embedding"))
    distinct = stored(
        rows.where("embedding is not null").groupBy("label", "embedding").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
    )
    counted = distinct.join(distinct.groupBy("label").agg(F.count("*").alias("rows")), "label")
    coded = _coded(F.col("embedding"), F.col("rows"), least_cosine)
    coded = stored(counted.withColumn("coded", coded).select("*", "coded.*").drop("coded", "rows"))
    met = coded.select("*", F.size("embedding").alias("size"), F.posexplode("buckets").alias("table", "bucket"))
    keys = ["label", "size", "table", "bucket"]
    crowded = met.groupBy(*keys).count().where(F.col("count") > BLOCK_ROWS)
    blocks = F.coalesce(F.ceil(F.col("count") / BLOCK_ROWS), F.lit(1)).cast("int")
    met = met.join(crowded, keys, "left").withColumn("blocks", blocks)
    met = met.withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    met = met.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    met = met.withColumns({"first_block": F.least("block", "other"), "second_block": F.greatest("block", "other")})
    found = stored(
        met.select("node", "copies", "embedding", "code", "factor", "buckets", "block", "first_block", "second_block", *keys)
        .groupBy(*keys, "first_block", "second_block")
        .applyInArrow(_compare(least_cosine), "node long, root long, links long")
    )
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    roots = connected_components(found.select("node", "root"))
    nodes = distinct.join(links, "node", "left").join(roots, "node", "left")
    group = F.coalesce("root", "node", "vec_id")
    return rows.join(nodes, ["label", "embedding"], "left").select(
        "vec_id",
        (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"),
        group.alias("component_id"),
        (F.col("vec_id") == group).alias("kept"),
    )


def near_duplicate_vectors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near duplicates of the whole ``embeddings`` table."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))
