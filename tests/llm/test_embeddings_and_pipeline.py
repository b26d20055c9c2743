"""Embedding links against brute force, and the whole pipeline on a small corpus."""

from __future__ import annotations

import os

import corpus_pipeline
import numpy as np

from tripflow.llm import embedding_dedup


def test_links_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    base = rng.standard_normal((60, 32))
    near = np.concatenate([base, *[base[:20] + rng.standard_normal((20, 32)) * 0.15 for _ in range(6)], base[:3], base[:3]])
    rows = [(k, x.tolist(), k % 2, "extra") for k, x in enumerate(near)]
    odd = [None, [], [0.0] * 32, [float("nan")] * 32, [None] * 32, [1.0, 2.0]]
    rows += [(1000 + k, x, 0, "odd") for k, x in enumerate(odd)] + [(2000, near[0].tolist(), None, "no label")]
    found = {x["vec_id"]: x for x in embedding_dedup.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, node string")).collect()}
    unit = near / np.linalg.norm(near, axis=1, keepdims=True)
    label = np.arange(len(near)) % 2
    linked = (unit @ unit.T >= 0.93) & (label[:, None] == label)
    links = np.array([found[k]["n_links"] for k in range(len(near))])
    truth = linked.sum(axis=1) - 1
    assert (links <= truth).all() and links.sum() >= 0.97 * truth.sum() > 0
    for k in [*range(1000, 1006), 2000]:
        assert (found[k]["n_links"], found[k]["component_id"], found[k]["kept"]) == (0, k, True)


def test_a_label_of_few_vectors_is_compared_whole(spark):
    """Also where the table has many labels: all links just at the wanted cosine are found."""
    rng = np.random.default_rng(5)
    one, other = (np.linalg.qr(rng.standard_normal((1200, 32, 2)))[0].transpose(2, 0, 1))
    near = np.concatenate([one, 0.931 * one + np.sqrt(1 - 0.931**2) * other])
    rows = [(k, x.tolist(), k % 1200 // 20) for k, x in enumerate(near)]
    found = embedding_dedup.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"))
    assert {x["vec_id"]: x["component_id"] for x in found.collect()} == {k: k % 1200 for k in range(2400)}


def test_stages_run_in_order_and_keep_the_columns(spark, tmp_path):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    columns = docs.columns
    for k, (name, stage) in enumerate(corpus_pipeline.STAGES):
        result = stage(spark, docs, data_dir)
        assert k == len(corpus_pipeline.STAGES) - 1 or result.columns == columns, name
        result.write.parquet(str(tmp_path / name))
        before, docs = docs.count(), spark.read.parquet(str(tmp_path / name))
        assert docs.count() > 0 and (name == "source_mixing" or docs.count() <= before), name
    assert docs.agg({"start": "min"}).first()[0] == 0
