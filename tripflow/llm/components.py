"""Connected components of links that may be too many for one machine."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from each linked node.

    ``links`` has two columns of node numbers, in any order, repeats allowed; rows with a
    NULL are ignored.  Returns ``node, root`` for every node that is not itself the
    smallest of its component.

    Every node alternately hangs its larger and its smaller neighbours on the smallest node
    it knows ("large star" and "small star"), which ends in one star per component after
    a number of steps logarithmic in the nodes.  Minima are combined before they move, so a
    node with very many neighbours is no single task's work.
    """
    a, b = links.columns
    links = stored(
        links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
        .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("a") > F.col("b")))
        .distinct()
    )
    before, now = None, _signature(links)
    while now[0] and now != before:
        links = stored(_small_star(_large_star(links)))
        before, now = now, _signature(links)
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _signature(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.col("b").cast("decimal(38,0)"))).first())


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = both.groupBy("a").agg(F.min("b").alias("low"))
    return (
        both.join(lowest, "a")
        .where(F.col("b") > F.col("a"))
        .select(F.col("b").alias("a"), F.least("a", "low").alias("b"))
        .distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    lowest = links.groupBy("a").agg(F.min("b").alias("low"))
    moved = links.join(lowest, "a").where(F.col("b") > F.col("low")).select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.unionAll(lowest.select("a", F.col("low").alias("b"))).distinct()


def local_components(count: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Smallest row number reachable from each of ``count`` rows over links between rows."""
    root = np.arange(count)
    while len(left):
        low = np.minimum(root[left], root[right])
        np.minimum.at(root, root[left], low)
        np.minimum.at(root, root[right], low)
        while not np.array_equal(up := root[root], root):
            root = up
        open_links = root[left] != root[right]
        left, right = left[open_links], right[open_links]
    return root
