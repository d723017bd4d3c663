"""Whitened embeddings against a plain calculation in exact fractions."""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pytest

from bulkmerge.llm.whitening import learn_whitening, usable, whitened_embeddings

SCHEMA = "vec_id long, embedding array<float>, n long, component string"


def frame(spark, vectors):
    return spark.createDataFrame([(i, v, None, "x") for i, v in enumerate(vectors)], SCHEMA).repartition(3)


def plain_covariance(vectors):
    """Exact covariance of the fixed-point entries, one product at a time."""
    x = [[math.floor(1024 * float(np.float32(c))) + 100_000 for c in v] for v in vectors]
    n = len(x)
    mean = [Fraction(sum(column), n) for column in zip(*x)]
    centred = [[c - m for c, m in zip(v, mean)] for v in x]
    size = len(mean)
    covariance = [[sum(v[i] * v[j] for v in centred) / n for j in range(size)] for i in range(size)]
    return covariance, [sum((n * c) ** 2 for c in v) for v in centred]


@pytest.fixture(scope="module")
def vectors():
    draw = np.random.default_rng(3)
    mixing = draw.normal(size=(10, 10)) * np.linspace(0.2, 3, 10)
    return (draw.normal(size=(150, 10)) @ mixing + 40).astype(np.float32).tolist()


def test_covariances_deviations_and_unit_variance(spark, vectors):
    embeddings = frame(spark, vectors)
    covariance, deviations = plain_covariance(vectors)
    exact = np.array(covariance, dtype=float)
    variances = np.linalg.eigvalsh(exact)[::-1]
    rows = whitened_embeddings(embeddings).collect()
    assert len(rows) == 150 * 8 and {r["n"] for r in rows} == {150}
    assert all(int(r["deviation"]) == deviations[r["vec_id"]] for r in rows)
    assert all(math.isclose(r["explained"], variances[r["component"] - 1] / np.trace(exact), rel_tol=1e-9) for r in rows)
    table = np.zeros((150, 8))
    for r in rows:
        table[r["vec_id"], r["component"] - 1] = r["whitened"]
    assert np.abs(np.cov(table.T, bias=True) - np.eye(8)).max() < 1e-9
    assert all(r["identity_error"] < 1e-9 for r in rows)
    model = learn_whitening(usable(embeddings))
    for k, direction in enumerate(model.directions.T):
        assert np.allclose(exact @ direction, variances[k] * direction, rtol=0, atol=1e-8 * variances[0])


def test_large_entries_stay_exact(spark):
    """Entries beyond what 64-bit squares hold; made up for the test."""
    vectors = [[2.0**31, 1.0], [-(2.0**31), 3.0], [5.0, -7.0]]
    _, deviations = plain_covariance(vectors)
    assert {r["vec_id"]: int(r["deviation"]) for r in whitened_embeddings(frame(spark, vectors)).collect()} == dict(enumerate(deviations))


def test_odd_vectors(spark, vectors):
    odd = [None, [], [1.0, None], [float("nan")] * 10, [float("inf")] * 10, [1.0] * 9]
    rows = whitened_embeddings(frame(spark, vectors[:20] + odd + vectors[:1])).collect()
    assert {r["vec_id"] for r in rows} == {*range(20), 26}
    same = {(r["component"], r["whitened"]) for r in rows if r["vec_id"] in (0, 26)}
    assert len(same) == 8
    assert whitened_embeddings(frame(spark, odd[:1])).count() == 0
    assert whitened_embeddings(frame(spark, [])).count() == 0
    single = whitened_embeddings(frame(spark, [[1.0, 2.0]])).collect()
    assert [(r["component"], r["whitened"], int(r["deviation"])) for r in single] == [(1, None, 0), (2, None, 0)]
