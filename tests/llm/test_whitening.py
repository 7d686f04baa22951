"""Whitened embeddings against a plain eigenvalue decomposition of small tables made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from tagspark.llm import jobs, whitening


def expected(vectors: list) -> tuple[np.ndarray, int, np.ndarray, np.ndarray, np.ndarray]:
    x = np.array([[int(np.floor(1024 * float(c))) + 100000 for c in v] for v in vectors], object)
    n, total = len(x), x.sum(axis=0)
    deviation = ((n * x - total) ** 2).sum(axis=1)
    centred = ((n * x - total) / n).astype(float)
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    order = np.argsort(-values)[:8]
    return deviation, n, centred @ directions[:, order] / np.sqrt(values[order]), values[order] / values.sum(), total


def test_components_match_a_plain_decomposition(spark, tmp_path):
    draw = np.random.default_rng(3)
    good = (draw.standard_normal((400, 12)) * np.geomspace(1, 0.05, 12)).astype(np.float32)
    rows = [(k, [float(c) for c in v], "extra") for k, v in enumerate(good)]
    odd = [(1000, None, "x"), (1001, [None] + [1.0] * 11, "x"), (1002, [float("nan")] + [1.0] * 11, "x"), (1003, [float("inf")] * 12, None), (1004, [1.0, 2.0], None), (1005, [], None)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, whitened string")
    table.repartition(5).write.parquet(f"{tmp_path}/embeddings.parquet")
    found = jobs.whitened_embeddings(spark, str(tmp_path)).orderBy("vec_id", "component").collect()
    deviation, n, whitened, share, _ = expected(good)
    assert [(r.vec_id, r.component) for r in found] == [(k, c) for k in range(400) for c in range(1, 9)]
    assert {r.n for r in found} == {n} and [r.deviation for r in found[::8]] == deviation.tolist()
    own = np.array([r.whitened for r in found]).reshape(400, 8)
    signs = np.sign((own * whitened).sum(axis=0))
    assert np.allclose(own * signs, whitened, atol=1e-9)
    assert np.allclose([r.explained for r in found[:8]], share)
    assert len({r.identity_error for r in found}) == 1 and found[0].identity_error < 1e-9


@pytest.mark.parametrize("vectors", [[], [[1.0, 2.0]], [[1.0, 2.0]] * 5])
def test_vectors_without_variance_give_no_rows(spark, vectors):
    table = spark.createDataFrame([(k, v) for k, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    model = whitening.fit(table)
    assert model.n == len(vectors) and whitening.whiten(table, model, "vec_id").count() == 0


def test_fewer_directions_than_components_and_repeated_rows(spark):
    table = spark.createDataFrame([(k % 3, [float(k % 3), 1.0, 2.0 * (k % 3)]) for k in range(30)], "vec_id long, embedding array<double>")
    model = whitening.fit(table)
    assert model.to_unit.shape == (3, 1) and model.explained[0] == pytest.approx(1)
    found = whitening.whiten(table, model, "vec_id").collect()
    assert len(found) == 30 and np.std([r.whitened[0] for r in found]) == pytest.approx(1)


@pytest.mark.parametrize("values", [[5, 5, 5, 3, 3, 1], [1, 2, 3, 4, 5, 6], [7, 0, 0, 0, 0, 0], [5, 5 - 1e-9, 2, 1, 1, 1]])
def test_divide_and_conquer_on_ties_and_gaps(values):
    basis = np.linalg.qr(np.random.default_rng(5).standard_normal((6, 6)))[0]
    a = basis * values @ basis.T
    found, vectors = whitening.components((a + a.T) / 2, 4)
    assert np.allclose(found, values[:4] if values[0] != 1 else [6, 5, 4, 3])
    assert np.allclose(a @ vectors, vectors * found) and np.allclose(vectors.T @ vectors, np.eye(4))


def test_deviation_beyond_a_long_is_null():
    assert whitening._deviation(np.array([[3, 4], [1 << 31, 1 << 31], [1 << 32, 0]])).to_pylist() == [25, None, None]
