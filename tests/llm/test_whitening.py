"""Whitened embeddings against a dense eigensolver, on vectors made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from tipster.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, cells string, n int"  # with names that the operator uses itself
VALUES = {
    "close": np.linspace(90, 40, 300), "threefold": np.repeat(np.arange(1.0, 101), 3), "falling": 1e4 * 0.9 ** np.arange(300),
    "few": np.r_[np.arange(1.0, 11), np.zeros(90)], "small": np.arange(1.0, 6)}


@pytest.mark.parametrize("name", VALUES)
def test_leading_eigenvectors(name):
    values = VALUES[name]
    turn = np.linalg.qr(np.random.default_rng(1).standard_normal((len(values), len(values))))[0]
    matrix = (turn * values) @ turn.T
    count = min(16, len(values))
    found, vectors = whitening.leading_eigenvectors(lambda block: matrix @ block, len(values), count)
    assert np.allclose(found, np.sort(values)[::-1][:count], rtol=0, atol=1e-13 * values.max())
    assert np.linalg.norm(matrix @ vectors - vectors * found, axis=0).max() < 1e-12 * values.max()
    assert np.abs(vectors.T @ vectors - np.eye(count)).max() < 1e-13


@pytest.mark.parametrize("parts", [1, 64])
def test_whitening(spark, monkeypatch, parts):
    monkeypatch.setattr(whitening, "PARTS", parts)
    vectors = np.random.default_rng(2).standard_normal((400, 40)).astype(np.float32) * np.linspace(1, 3, 40, dtype=np.float32)
    rows = [(n, vector.tolist(), "x", 0) for n, vector in enumerate(vectors)] + [(900 + k, vectors[7].tolist(), "x", 0) for k in range(50)]
    rows += [(7, vectors[7].tolist(), "x", 0), (None, vectors[8].tolist(), None, None)]
    odd = [None, [], [float("nan")] * 40, [float("inf")] * 40, [None] * 40, [1.0] * 39]
    found = whitening.whiten(spark.createDataFrame(rows + [(2000 + n, v, "x", 0) for n, v in enumerate(odd)], SCHEMA).repartition(5)).toPandas()
    assert len(found) == 16 * len(rows)

    cells = np.floor(64 * np.array([r[1] for r in rows])).astype(int) + 1_000_000
    distinct = np.unique(cells, axis=0)
    n, sums = len(distinct), distinct.sum(0)
    centred = (n * distinct - sums) / n
    covariance = centred.T @ centred / n
    values, turn = np.linalg.eigh(covariance)
    values, turn = values[::-1][:16], turn[:, ::-1][:, :16]
    wanted = (n * cells - sums) / n @ turn / np.sqrt(values)
    ids = np.array([-1 if r[0] is None else r[0] for r in rows])
    order = np.argsort(ids, kind="stable")
    found = found.fillna({"vec_id": -1}).sort_values("vec_id", kind="stable")
    whitened, wanted = found.whitened.to_numpy().reshape(-1, 16), wanted[order]
    assert np.allclose(whitened * np.sign((whitened * wanted).sum(0)), wanted, atol=1e-9)  # either sign, but the same for all rows
    assert (found[found.component == 1].deviation.to_numpy() == ((n * cells - sums) ** 2).sum(1)[order]).all()
    assert np.allclose(found.explained[:16], values / np.trace(covariance)) and (found.n == n).all()
    assert found.identity_error.nunique() == 1 and found.identity_error.iloc[0] < 1e-12


def test_nothing_to_whiten(spark):
    same = spark.createDataFrame([(1, [1.0, 2.0], "", 0), (2, [1.0, 2.0], "", 0), (3, None, "", 0)], SCHEMA)
    for vectors in (same, same.limit(0), same.where("vec_id = 3")):
        found = whitening.whiten(vectors)
        assert found.collect() == [] and found.columns[0] == "vec_id"
