import numpy as np
import pytest

from strata.llm.plans import whitened_embeddings
from strata.llm.whitening import fit_whitening, identity_error, whiten

SCHEMA = "vec_id long, vector array<long>, component string"


def vectors(spark, rows):
    return spark.createDataFrame([(i, None if v is None else [None if c is None else int(c) for c in v], "x") for i, v in rows], SCHEMA)


def test_components_equal_an_eigendecomposition(spark):
    """Large means and spreads from 1 to 20,000, which a covariance of raw values would lose."""
    rng = np.random.default_rng(1)
    mixed = np.linalg.qr(rng.normal(size=(9, 9)))[0]
    x = np.rint(rng.normal(size=(700, 9)) * np.geomspace(20_000, 5, 9) @ mixed).astype(np.int64) + 1_000_000_000
    rows = [*enumerate(x), (None, x[0]), (7, x[7])]
    table = vectors(spark, rows + [(800, None), (801, []), (802, [1, 2]), (803, [None] * 9)])
    model = fit_whitening(table, components=6)
    found = whiten(table, model).collect()
    every = np.array([v for _, v in rows])
    n, sums = len(rows), [sum(int(v[i]) for v in every) for i in range(9)]
    exact = {i: sum((n * int(c) - s) ** 2 for c, s in zip(v, sums, strict=True)) for i, v in rows}
    assert len(found) == n * 6 and model.n == n
    assert all(r.deviation == exact[r.vec_id] for r in found)
    centred = every - every.mean(0)
    values, turned = np.linalg.eigh(centred.T @ centred / n)
    best = np.argsort(-values)[:6]
    want = centred @ turned[:, best] / np.sqrt(values[best])
    got = {(r.vec_id, r.component): r.whitened for r in found}
    for k in range(6):
        mine = np.array([got[i, k + 1] for i, _ in rows])
        assert min(np.abs(mine - want[:, k]).max(), np.abs(mine + want[:, k]).max()) < 1e-8
    assert np.allclose([r.explained for r in found if r.vec_id == 5], values[best] / values.sum(), rtol=1e-9)
    assert identity_error(table, model) < 1e-9


def test_constant_and_repeated_directions_are_no_components(spark):
    rng = np.random.default_rng(2)
    x = rng.integers(-50, 50, (300, 3))
    table = vectors(spark, enumerate(np.column_stack([x, x[:, 0], np.full(300, 4), x[:, 1] * 2])))
    model = fit_whitening(table)
    assert len(model.explained) == 3 and model.explained.sum() == pytest.approx(1)
    assert identity_error(table, model) < 1e-9


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [3, 4]), (2, [3, 4])]])
def test_rows_without_spread_have_no_components(spark, rows):
    table = vectors(spark, rows)
    model = fit_whitening(table)
    assert whiten(table, model).collect() == [] and identity_error(table, model) == 0


def test_deviations_beyond_a_long_are_null(spark):
    table = vectors(spark, [(1, [0, 0]), (2, [4_000_000_000, 1]), (3, [5, 9])])
    found = whiten(table, fit_whitening(table)).collect()
    assert {r.vec_id: r.deviation is None for r in found} == {1: True, 2: True, 3: True}


def test_embeddings_with_entries_that_are_no_numbers_are_left_out(spark, tmp_path):
    rng = np.random.default_rng(4)
    rows = [(i, [float(c) for c in v]) for i, v in enumerate(rng.normal(size=(50, 3)))]
    bad = [(100, None), (101, [1.0, None, 2.0]), (102, [float("nan"), 0.0, 0.0]), (103, [0.0, float("-inf"), 0.0])]
    spark.createDataFrame(rows + bad, "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    found = whitened_embeddings(spark, str(tmp_path)).collect()
    assert sorted((r.vec_id, r.component) for r in found) == [(i, k) for i in range(50) for k in (1, 2, 3)]
    assert all(r.n == 50 and r.identity_error < 1e-9 for r in found)
    spark.createDataFrame([(200, [3e38, 0.0, 1.0])], "vec_id long, embedding array<float>").write.mode("append").parquet(f"{tmp_path}/embeddings.parquet")
    assert whitened_embeddings(spark, str(tmp_path)).select("vec_id").distinct().count() == 51
