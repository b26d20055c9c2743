"""Fill-in-the-middle texts against plain Python, and the boundary set against plain counting."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripflow.llm.boundary_set import BoundarySet
from tripflow.llm.fill_in_middle import fill_in_middle, original_text

TEXTS = ["", None, "a", "\n", "plain words, nothing more", "é", "日本語" * 40_000, "héllo wörld " * 9_000, "a<S>b", "<<P", "S>M><", "x" * 200_000, "😀 and é"]


@pytest.mark.parametrize("share", [0.0001, 0.01, 0.5, 0.9999, 1.0])
def test_boundary_set_counts_and_selects(share):
    members = np.random.default_rng(5).random(300_000) < share
    members[70_000:140_000] = share > 0.4  # a container with one run or none
    members[-1] = True
    positions, found = np.flatnonzero(members), BoundarySet(members)
    assert (found.select(np.arange(len(positions))) == positions).all()
    at = np.arange(len(members) + 1)
    assert (found.rank(at) == np.concatenate([[0], np.cumsum(members)])).all()


def expected(doc_id, text):
    text = text or ""
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h = [int(digest[k : k + 8], 16) for k in (0, 8, 16, 24)]
    if not text or any(x in text for x in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return len(text), "plain", None, None, text
    a, b = sorted((h[0] % (len(text) + 1), h[1] % (len(text) + 1)))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h[3] % 100 < 20:
        return len(text), "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(text), "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_texts_are_cut_as_drawn_and_restored(spark):
    rows = [(k, TEXTS[k % len(TEXTS)], "another column", k) for k in range(8 * len(TEXTS))]
    docs = spark.createDataFrame([*rows, rows[4]], "doc_id long, text string, form string, n int").repartition(3)
    found = fill_in_middle(docs).withColumn("restored", original_text(F.col("output"), F.col("form"))).collect()
    assert len(found) == len(rows) + 1
    for row in found:
        text = TEXTS[row["doc_id"] % len(TEXTS)]
        assert tuple(row)[1:6] == expected(row["doc_id"], text)
        assert row["restored"] == (text or "")
    assert {x["form"] for x in found} == {"plain", "psm", "spm"}


def test_documents_without_id_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "some text")], "doc_id long, text string")
    assert fill_in_middle(docs).count() == 1
    assert fill_in_middle(docs.limit(0)).collect() == []
