"""Nearest neighbours: recall against all pairs, complete probing, and odd vectors."""

from __future__ import annotations

import numpy as np
import pytest

from dimstar.llm import neighbours
from dimstar.llm.neighbours import embedding_neighbours, nearest_neighbours


def test_recall(spark, data_dir):
    table = spark.read.parquet(f"{data_dir}/sf0.1/embeddings.parquet").toPandas()
    vectors = np.stack(table.embedding).astype(float)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    ids = table.vec_id.to_numpy()
    found = {}
    for row in embedding_neighbours(spark, f"{data_dir}/sf0.1").collect():
        found.setdefault(row.query_id, set()).add(row.vec_id)
    hits = 0
    for at in np.flatnonzero(ids % 50 == 0):
        scores = vectors @ vectors[at]
        scores[at] = -2
        hits += len(found[ids[at]] & set(ids[np.argsort(-scores)[:5]].tolist()))
    assert hits >= 0.9 * 5 * len(found)


def test_probing_retrieves_every_code():
    draw = np.random.default_rng(0)
    vectors = draw.normal(size=(3000, 64))
    model = neighbours.learn_rotation(vectors)
    index = neighbours._Index(np.arange(3000), vectors, model)
    for at in range(20):
        for radius in (3, 13, 22, 30, 64):
            distance = np.bitwise_count(index.codes ^ index.codes[at])
            assert index.within(index.codes[at], radius).tolist() == np.flatnonzero(distance <= radius).tolist()


def test_odd_vectors(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 3)
    rows = [(0, [1.0, 0.0]), (1, [2.0, 0.1]), (2, [1.0, 0.0]), (3, [1.0, 0.0]), (4, None), (5, [0.0, 0.0]), (6, [float("nan"), 1.0]), (7, [None, 1.0]),
            (8, [float("inf"), 1.0]), (9, [1.0]), (10, [-1.0, 0.0]), (None, [1.0, 1.0]), (3, [1.0, 0.0])]
    frame = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<float>, rank int")
    found = nearest_neighbours(frame, frame.where("vec_id in (0, 5)"), k=3).orderBy("rank").collect()
    assert [(r.query_id, r.rank, r.vec_id) for r in found] == [(0, 1, 2), (0, 2, 3), (0, 3, 1)]
    assert found[0].score == 1.0
    assert len(nearest_neighbours(frame, frame.where("vec_id = 0"), k=9).collect()) == 4
    assert nearest_neighbours(frame.limit(0), frame.limit(0)).collect() == []


@pytest.mark.parametrize("sampled", [20_000, 1])
def test_vectors_of_several_lengths(spark, monkeypatch, sampled):
    monkeypatch.setattr(neighbours, "SAMPLE_ROWS", sampled)
    draw = np.random.default_rng(4)
    vectors = {i: draw.normal(size=(3, 8, 70)[i % 7 % 3]) for i in range(60)}
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in vectors.items()], "vec_id long, embedding array<double>")
    # The queries' commonest length is not that of the rows.
    found = nearest_neighbours(frame, frame.where("size(embedding) = 70 or vec_id = 0"), k=100, radius=64).collect()
    cosine = lambda a, b: a @ b / np.linalg.norm(a) / np.linalg.norm(b)
    expected = {(q, i): cosine(v, w) for q, v in vectors.items() if len(v) == 70 or q == 0
                for i, w in vectors.items() if len(w) == len(v) and i != q}
    assert {(r.query_id, r.vec_id): r.score for r in found} == pytest.approx(expected)
