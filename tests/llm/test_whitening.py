"""Whitening against NumPy's eigenvectors, on vectors made up here."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from rentsignal.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<float>, x string"


def table(spark, vectors):
    return spark.createDataFrame([(i, v, "x") for i, v in enumerate(vectors)], SCHEMA)


def test_equals_eigenvectors(spark):
    rng = np.random.default_rng(1)
    vectors = (rng.normal(size=(60, 9)) * np.arange(1, 10)).astype(np.float32)
    rows = [*vectors.tolist(), *[vectors[0].tolist()] * 40, None, [None] * 9, [float("nan")] * 9, [float("inf")] + [0.0] * 8, [1.0], []]
    found = whiten(table(spark, rows), components=4).toPandas()
    x = np.floor(vectors.astype(float) * 64)
    unique = np.unique(x, axis=0)
    centred = x - unique.mean(axis=0)
    values, axes = np.linalg.eigh(np.cov(unique.T, bias=True))
    values, axes = values[::-1], axes[:, ::-1]
    want = centred @ axes[:, :4] / np.sqrt(values[:4])
    got = found.pivot(index="id", columns="component", values="whitened")
    assert list(got.index) == list(range(100)) and set(found["n"]) == {len(unique)}
    assert np.allclose(np.abs(got.to_numpy()[:60]), np.abs(want), atol=1e-9) and np.allclose(got.loc[0], got.loc[99], atol=0)
    assert np.allclose(found["explained"][:4], values[:4] / values.sum(), rtol=1e-10) and found["identity_error"].max() < 1e-9
    exact = ((len(unique) * x - unique.sum(axis=0)) ** 2).sum(axis=1)
    assert list(found[found["component"] == 1].set_index("id")["deviation"].loc[:59]) == exact.astype(int).tolist()


def test_equal_and_missing_variances(spark):
    corners = [[a, b, c, 2.0, 0.0] for a in (-1.0, 1.0) for b in (-1.0, 1.0) for c in (-1.0, 1.0)]  # three equal components
    found = whiten(table(spark, corners)).toPandas()
    assert sorted(set(found["component"])) == [1, 2, 3]
    assert np.allclose(found["explained"], 1 / 3) and found["identity_error"].max() < 1e-12


@pytest.mark.parametrize("rows", [[], [None], [[1.0, 2.0]] * 5, [[]]])
def test_no_variance_gives_no_rows(spark, rows):
    assert whiten(table(spark, rows)).count() == 0


def test_distance_beyond_a_long_is_null(spark):
    found = whiten(table(spark, [[0.0, 1.0], [1e12, 0.0], [0.0, 3.0]])).where(F.col("component") == 1).collect()
    assert len(found) == 3 and all(r["deviation"] is None for r in found)
