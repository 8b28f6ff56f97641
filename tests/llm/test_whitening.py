"""Whitening against a full eigendecomposition of the covariance."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterledger.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, label int"


def vectors(spark, points, extra=()):
    rows = [(k, [float(np.float32(c)) for c in p], None) for k, p in enumerate(points)]
    return spark.createDataFrame([*rows, *extra], SCHEMA).repartition(4)


@pytest.mark.parametrize("dimensions, rows", [(64, 500), (5, 40), (50, 20)])
def test_whitened_vectors(spark, dimensions, rows):
    rng = np.random.default_rng(dimensions)
    points = (rng.standard_normal((rows, dimensions)) * np.linspace(1.3, 1, dimensions)).astype(np.float32)
    points[0] = points[1]
    nan, inf = float("nan"), float("inf")
    odd = [(900, None, 1), (901, [1.0, None] * (dimensions // 2), 1), (902, [nan] * dimensions, 1), (903, [inf] * dimensions, 1), (904, [], 1)]
    frame = vectors(spark, points, odd).withColumn("x", F.lit("mine")).withColumn("id", F.lit(3))
    x = np.floor(1024 * points.astype(float)).astype(np.int64) + 100_000
    centred = x - x.mean(axis=0)
    values, directions = np.linalg.eigh(centred.T @ centred / rows)
    width = min(8, dimensions)
    values, directions = values[::-1][:width], directions[:, ::-1][:, :width]
    got = defaultdict(dict)
    for r in whitening.whiten(frame).collect():
        got[r.component][r.id] = r
        assert r.n == rows and r.identity_error < 1e-9
        assert math.isclose(r.explained, values[r.component - 1] / np.trace(centred.T @ centred / rows), rel_tol=1e-9)
        assert r.deviation == sum((rows * int(c) - int(s)) ** 2 for c, s in zip(x[r.id], x.sum(axis=0)))
    assert set(got) == set(range(1, width + 1)) and all(set(g) == set(range(rows)) for g in got.values())
    want = centred @ directions / np.sqrt(values)
    for k, g in got.items():
        own = np.array([g[i].whitened for i in range(rows)])
        assert min(np.abs(own - want[:, k - 1]).max(), np.abs(own + want[:, k - 1]).max()) < 1e-7


def test_vectors_without_spread(spark):
    assert whitening.whiten(vectors(spark, [])).count() == 0
    assert whitening.whiten(vectors(spark, [[1.0, 2.0]] * 3)).count() == 0
    line = whitening.whiten(vectors(spark, [[k, 2.0 * k] for k in range(5)])).collect()  # all on one line
    assert {r.component for r in line} == {1} and len(line) == 5


def test_vectors_of_different_length(spark):
    with pytest.raises(ValueError, match="from 1 to 2 entries"):
        whitening.whiten(vectors(spark, [[1.0, 2.0], [1.0]]))
