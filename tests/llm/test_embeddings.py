"""Whitening and nearest neighbours against numpy, on small made-up vectors with odd ones among them."""

from __future__ import annotations

import numpy as np
import pytest

from lexrec.llm import neighbours
from lexrec.llm.neighbours import nearest_by_product, scan, squared_distances
from lexrec.llm.whitening import eigenvectors, whiten

SCHEMA = "vec_id long, embedding array<float>, list string, score double"
ODD = [None, [], [0.0] * 8, [None] + [1.0] * 7, [float("nan")] + [1.0] * 7, [float("inf")] + [1.0] * 7]


def frame(spark, vectors, first_id=0):
    rows = [(first_id + i, v if v is None else [c if c is None else float(c) for c in v], "x", 0.5) for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.mark.parametrize(
    "values",
    [[5, 5, 5, 1, 1, 0.5], [1e3, 1e3 - 1e-7, 3, 2, 2 - 1e-12, 1e-9], [4.0], [0, 0, 0], list(np.linspace(1, 1.001, 40))],
)
def test_eigenvectors_of_close_eigenvalues(values):
    values = np.sort(np.array(values, float))[::-1]
    basis = np.linalg.qr(np.random.default_rng(1).normal(size=(len(values),) * 2))[0]
    matrix = (basis * values) @ basis.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = eigenvectors(matrix)
    scale = values.max() or 1.0
    assert np.allclose(found, values, atol=1e-13 * scale)
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-14)
    assert np.allclose(matrix @ vectors, vectors * found, atol=1e-14 * scale)


def test_whitening_matches_numpy(spark):
    draw = np.random.default_rng(2)
    vectors = (draw.normal(size=(60, 8)) * np.arange(1, 9)).astype(np.float32)
    df = frame(spark, [*vectors, *ODD[:2], *ODD[3:], *[vectors[0]] * 40])
    found = {row.vec_id: row for row in whiten(df, components=5).collect()}
    assert len(found) == 100
    x = np.floor(64 * vectors.astype(float))
    variances, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    expected = (x - x.mean(axis=0)) @ directions[:, ::-1][:, :5] / np.sqrt(variances[::-1][:5])
    got = np.array([found[i].whitened for i in range(60)])
    assert np.allclose(np.abs(got), np.abs(expected), atol=1e-9)
    assert np.allclose(got.T @ got / 60, np.eye(5), atol=1e-9)
    row = found[0]
    assert (row.n, row.whitened) == (60, found[99].whitened)
    assert row.identity_error < 1e-9 and np.allclose(row.explained, variances[::-1][:5] / variances.sum())
    whole = [[int(c) + 1_000_000 for c in line] for line in x]
    assert row.deviation == sum((60 * whole[0][j] - sum(line[j] for line in whole)) ** 2 for j in range(8))


def test_whitening_without_spread(spark):
    assert whiten(frame(spark, [])).count() == 0
    assert whiten(frame(spark, ODD[:2])).count() == 0
    alike = whiten(frame(spark, [[1.0, 2.0]] * 3)).collect()
    assert [(row.n, row.deviation, row.whitened) for row in alike] == [(1, 0, [])] * 3
    line = whiten(frame(spark, [[1.0, 2.0], [2.0, 2.0]])).collect()
    assert [len(row.whitened) for row in line] == [1, 1]
    with pytest.raises(ValueError):
        whiten(frame(spark, [[1.0, 2.0], [2.0]]))


def brute_force(rows: list[tuple[int, np.ndarray]], query_id: int, query: np.ndarray, k: int) -> list[int]:
    scored = {(-float(np.dot(query.astype(float), v.astype(float))), i) for i, v in rows if i != query_id}
    return [i for _, i in sorted(scored)[:k]]


def test_neighbours_of_few_vectors_match_brute_force(spark):
    draw = np.random.default_rng(3)
    vectors = draw.integers(-3, 4, size=(70, 8)).astype(np.float32)  # Small whole numbers give many ties.
    vectors[~vectors.any(axis=1)] = 1
    vectors[40:70] = vectors[40]
    df = frame(spark, [*vectors, *ODD])
    df = df.union(df.limit(10)).union(spark.createDataFrame([(None, [1.0] * 8, "x", 0.5)], SCHEMA))
    found = nearest_by_product(df, df.where("vec_id % 2 = 0"), k=5).orderBy("query_id", "rank").collect()
    rows = list(enumerate(vectors))
    for q in range(0, 70, 2):
        mine = [row for row in found if row.query_id == q]
        assert [row.vec_id for row in mine] == brute_force(rows, q, vectors[q], 5)
        assert [row["rank"] for row in mine] == [1, 2, 3, 4, 5]
        assert all(row.score == float(vectors[q] @ vectors[row.vec_id]) for row in mine)
    assert {row.query_id for row in found} == set(range(0, 70, 2))


def test_neighbours_in_many_lists(spark, monkeypatch):
    for name, value in {"SAMPLE_ROWS": 256, "LIST_ROWS": 64, "PART_ROWS": 50, "TRIAL_QUERIES": 32}.items():
        monkeypatch.setattr(neighbours, name, value)
    draw = np.random.default_rng(4)
    centres = draw.normal(size=(12, 24)) * 3
    vectors = (centres[draw.integers(12, size=1500)] + draw.normal(size=(1500, 24))).astype(np.float32)
    df = frame(spark, vectors)
    found = nearest_by_product(df, df.where("vec_id % 20 = 0"), k=10).groupBy("query_id").agg({"vec_id": "collect_list"}).collect()
    rows = list(enumerate(vectors))
    shares = [len(set(ids) & set(brute_force(rows, q, vectors[q], 10))) / 10 for q, ids in found]
    assert len(shares) == 75 and all(len(ids) == 10 for _, ids in found)
    assert np.mean(shares) >= 0.9


def test_neighbours_of_nothing(spark):
    assert nearest_by_product(frame(spark, []), frame(spark, []), k=5).count() == 0
    one = frame(spark, [[1.0, 2.0]])
    assert nearest_by_product(one, one, k=5).count() == 0
    assert nearest_by_product(one, frame(spark, []), k=5).count() == 0
    assert [row.vec_id for row in nearest_by_product(one, frame(spark, [[1.0, 1.0]], 7), k=5).collect()] == [0]


def test_scan_keeps_the_nearest():
    draw = np.random.default_rng(5)
    candidates, queries = draw.normal(size=(3000, 64)), draw.normal(size=(20, 64))
    q, c = scan(candidates, queries, np.full(20, np.inf), 10)
    nearest = np.argsort(squared_distances(queries, candidates), axis=1)[:, :10]
    kept = set(zip(q, c))
    assert np.mean([(i, j) in kept for i, row in enumerate(nearest) for j in row]) > 0.97
    assert len(kept) <= 20 * 10
