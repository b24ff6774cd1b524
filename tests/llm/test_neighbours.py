from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitwall.llm import neighbours
from pitwall.llm.jobs import nearest_vectors
from pitwall.llm.neighbours import chi_square_bound, nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, score string, rank int"


def brute_force(ids, vectors, query_ids, k):
    """All inner products, sorted by product, then id."""
    out = {}
    for q in query_ids:
        scores = (vectors * vectors[ids == q][0]).sum(1)
        order = [i for i in np.lexsort((ids, -scores)) if ids[i] != q][:k]
        out[int(q)] = [(int(ids[i]), float(scores[i])) for i in order]
    return out


def grouped(rows):
    out = {}
    for r in sorted(rows, key=lambda r: (r.query_id, r.rank)):
        assert r.rank == len(out.setdefault(r.query_id, [])) + 1
        out[r.query_id].append((r.vec_id, r.score))
    return out


def test_odd_vectors_and_ties(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 40)
    rng = np.random.default_rng(2)
    vectors = np.concatenate([rng.normal(size=(150, 6)), np.ones((100, 6))]).astype(np.float32)
    rows = [(i, v.tolist(), "x", 1) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1001, []), (1002, [0.0] * 6), (1003, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (1005, [float("nan")] * 6),
           (1010, [float("inf")] * 6), (None, [1.0] * 6), (1015, [2.0, 1.0]), (1020, [1.0, 1.0])]
    table = spark.createDataFrame(rows + [(i, v, "", 0) for i, v in odd] + rows[:3], SCHEMA)
    found = grouped(nearest_neighbours(table, F.col("vec_id") % 5 == 0, k=8, probability=0.999999).collect())
    expected = brute_force(np.arange(250), vectors.astype(float), range(0, 250, 5), 8)
    expected |= {1015: [(1020, 3.0)], 1020: [(1015, 3.0)]}
    assert {q: [i for i, _ in n] for q, n in found.items()} == {q: [i for i, _ in n] for q, n in expected.items()}
    assert all(np.isclose(a[1], b[1]) for q in found for a, b in zip(found[q], expected[q]))


def leaf_by_leaf(ids, vectors, query_ids, queries, floors, k, longest, bound, seed):
    """What a search finds that compares whole leaves, eight at a time, and stops as soon as it may."""
    tree = neighbours.KdTree(neighbours.project(vectors, longest, seed))
    points = queries @ neighbours.projection(vectors.shape[1], seed)[:-1]
    for query_id, query, floor, distances in zip(query_ids, queries, floors, tree.leaf_distances(points)):
        leaves, best = np.argsort(distances), []
        for at in range(0, len(leaves), 8):
            last = max(floor, -best[-1][0]) if len(best) == k else floor
            if distances[leaves[at]] > bound * (longest ** 2 + query @ query - 2 * last):
                break
            rows = np.concatenate([tree.order[tree.ends[leaf]:tree.ends[leaf + 1]] for leaf in leaves[at:at + 8]])
            scores = np.einsum("ij,j->i", vectors[rows], query)
            best = sorted(best + [(-s, i) for s, i in zip(scores.tolist(), ids[rows].tolist()) if i != query_id])[:k]
        yield query_id, [i for _, i in best], [-s for s, _ in best]


def vectors_of(kind, rng):
    if kind == "clustered":
        return rng.normal(size=(20, 9))[rng.integers(0, 20, 3000)] + 0.05 * rng.normal(size=(3000, 9))
    if kind == "equal products":
        return rng.integers(-1, 2, (3000, 4)) + 0.0
    return rng.normal(size=(15 if kind == "few" else 3000, 9))


@pytest.mark.parametrize("kind", ["even", "clustered", "equal products", "few"])
def test_block_search_finds_what_whole_leaves_hold_and_compares_few_vectors(monkeypatch, kind):
    rng, compared = np.random.default_rng(5), []
    vectors = vectors_of(kind, rng)
    ids = rng.permutation(len(vectors)) // 2  # every id twice
    longest = np.sqrt((vectors ** 2).sum(1).max())
    exact = neighbours.inner_products
    monkeypatch.setattr(neighbours, "inner_products", lambda rows, query: compared.append(len(rows)) or exact(rows, query))
    asked = slice(0, 50)
    floors = np.full(len(ids[asked]), -longest ** 2)
    for _ in range(2):
        task = (ids, vectors, ids[asked], vectors[asked], floors, 20, longest, chi_square_bound(0.97), 11)
        found = [(q, i.tolist(), s.tolist()) for q, i, s in neighbours.search_block(*task)]
        assert found == list(leaf_by_leaf(*task))
        floors = np.array([scores[-1] for _, _, scores in found])
    if kind == "even":
        assert sum(compared) < 100 * 2 * len(floors)


def test_recall_on_the_landed_vectors(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    table = spark.read.parquet(os.path.join(root, "embeddings.parquet")).toPandas()
    table = table[[v is not None and np.isfinite(v).all() and np.any(v) for v in table["embedding"]]]
    ids, vectors = table["vec_id"].to_numpy(), np.stack(table["embedding"]).astype(float)
    found = grouped(nearest_vectors(spark, root).collect())
    expected = brute_force(ids, vectors, ids[ids % 20 == 0], 20)
    assert set(found) == set(expected)
    hits = sum(len({i for i, _ in found[q]} & {i for i, _ in expected[q]}) for q in expected)
    assert hits >= 0.95 * sum(map(len, expected.values()))


def test_no_vectors(spark):
    assert nearest_neighbours(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0


def test_chi_square_bound():
    draws = (np.random.default_rng(1).standard_normal((200_000, 8)) ** 2).sum(1)
    assert abs((draws < chi_square_bound(0.9)).mean() - 0.9) < 0.005
