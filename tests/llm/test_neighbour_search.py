"""Searches through pruned graphs against comparing all vectors."""

from __future__ import annotations

import numpy as np
import pytest

from matchcast.llm import neighbour_search
from matchcast.llm.pruned_graph import DEGREE, beam_search, build_graph, spread_first

SCHEMA = "vec_id long, embedding array<float>, score string, shard string"


def _unit(count, length, seed=1):
    vectors = np.random.default_rng(seed).normal(size=(count, length)).astype(np.float32)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _search(spark, rows, nearest=3, queries=None):
    table = spark.createDataFrame([(i, v, "clash", "clash") for i, v in rows], SCHEMA)
    index = neighbour_search.index_vectors(table, nearest)
    asked = table if queries is None else table.where(queries)
    found = {}
    for r in sorted(neighbour_search.nearest_vectors(index, asked, nearest).collect()):
        found.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    return found


@pytest.mark.parametrize("count", [0, 1, 2, 3000])
def test_walks_reach_the_nearest(count):
    # Two thirds of the vectors crowd around one place, and a few around another.
    vectors = _unit(count, 24)
    vectors[: 2 * count // 3] = vectors[: 2 * count // 3] * 0.05 + vectors[:1]
    vectors[-count // 100 :] = vectors[-count // 100 :] * 0.05 - vectors[:1]
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors = vectors[spread_first(vectors)]
    edges = build_graph(vectors)
    assert edges.shape == (count, DEGREE)
    if count:
        wanted = vectors[::7]
        found, _, _ = beam_search(vectors, edges, wanted, 64)
        true = np.argsort(-(wanted @ vectors.T), axis=1)[:, :5]
        assert np.mean([len(set(a[:5]) & set(b)) / len(b) for a, b in zip(found, true)]) >= 0.95


def test_equals_comparing_all_on_odd_rows(spark):
    vectors = _unit(60, 6).tolist()
    rows = list(enumerate(vectors))
    rows += [(100 + i, vectors[0]) for i in range(20)]  # copies
    rows += [(200, [2 * x for x in vectors[3]]), (5, vectors[5])]  # a scaled vector, a repeated row
    rows += [(300, None), (301, [0.0] * 6), (302, [float("nan"), *vectors[0][1:]]), (303, [None, *vectors[0][1:]]), (None, vectors[1])]
    rows += [(304, []), (305, [float("inf")] * 6), (400, [1.0, 0.0]), (401, [1.0, 1.0])]  # the last two: another length
    found = _search(spark, rows)
    usable = {i: np.array(v, np.float32).astype(float) for i, v in rows if i is not None and not 300 <= i < 400}
    assert set(found) == set(usable)
    for i, own in usable.items():
        scores = [
            (-round(float(own @ v / np.sqrt(own @ own) / np.sqrt(v @ v)), 9), j)
            for j, v in usable.items() if j != i and len(v) == len(own)
        ]
        assert [(-round(score, 9), j) for _, j, score in found[i]] == sorted(scores)[:3]
        assert [rank for rank, _, _ in found[i]] == list(range(1, len(found[i]) + 1))


def test_empty_table_gives_no_rows(spark):
    assert _search(spark, []) == {}


def test_recall_over_several_shards(spark, mid_tables, monkeypatch):
    monkeypatch.setattr(neighbour_search, "LEAST_SHARD_ROWS", 100)
    table = spark.read.parquet(f"{mid_tables}/embeddings.parquet")
    index = neighbour_search.index_vectors(table, 5)
    assert index.select("shard").distinct().count() > 1
    found = neighbour_search.nearest_vectors(index, table, 5).toPandas()
    given = table.toPandas()
    vectors = np.stack(given["embedding"]).astype(float)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -2)
    ids = given["vec_id"].to_numpy()
    true = {(ids[i], ids[j]) for i, row in enumerate(scores) for j in np.argsort(-row)[:5]}
    assert len(true & set(zip(found["query_id"], found["vec_id"]))) >= 0.95 * len(true)
