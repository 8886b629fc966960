"""Operators on small hand-built inputs, checked against NumPy."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from lintab.jobs import vectors
from lintab.operators import elementwise, products, reductions


def _cells(spark, mats: dict[int, np.ndarray], drop_zeros: bool = False):
    rows = [
        (k, i, j, float(m[i, j]))
        for k, m in mats.items()
        for i in range(m.shape[0])
        for j in range(m.shape[1])
        if not (drop_zeros and m[i, j] == 0)
    ]
    return spark.createDataFrame(rows, "mid long, row_idx long, col_idx long, val double")


def _dense(rows, n: int, m: int | None = None) -> np.ndarray:
    d = np.zeros((n, m or n))
    for r in rows:
        d[r.row_idx, r.col_idx] = r.val
    return d


def test_dense_gram_matches_numpy_for_uneven_tiles(spark):
    rng = np.random.default_rng(3)
    mats = {1: rng.normal(size=(5, 5)), 2: rng.normal(size=(7, 7)), 3: rng.normal(size=(1, 1))}
    cells = _cells(spark, mats)
    orders = spark.createDataFrame([(k, m.shape[0]) for k, m in mats.items()], "mid long, n long")
    g = products.dense_gram(cells.join(orders, "mid"), "n", ["mid"], block=2).collect()
    for k, m in mats.items():
        got = [r for r in g if r.mid == k]
        assert len(got) == m.shape[0] ** 2
        assert np.allclose(_dense(got, m.shape[0]), m @ m.T, rtol=1e-12, atol=1e-12)


def test_sparse_gram_and_matmul_match_numpy(spark):
    a = np.array([[1.0, 0, 2], [0, 0, 3], [4, 5, 0]])
    b = np.array([[0.0, 1], [2, 0], [0, 3]])
    ca = _cells(spark, {0: a}, drop_zeros=True)
    cb = _cells(spark, {0: b}, drop_zeros=True)
    g = products.gram(ca, ["mid"]).collect()
    assert np.allclose(_dense(g, 3), a @ a.T)
    c = products.matmul(ca, cb, ["mid"]).collect()
    assert np.allclose(_dense(c, 3, 2), a @ b)


def test_products_cut_heavy_inner_keys_into_blocks(spark):
    # Column 0 is held by all 40 rows, the others by one row each.
    cells = [(i, 0, float(i % 5) + 1) for i in range(40)] + [(i, i + 1, 2.0) for i in range(40)]
    a = spark.createDataFrame(cells, "row_idx long, col_idx long, val double")
    dense = np.zeros((40, 41))
    for i, j, v in cells:
        dense[i, j] = v
    g = products.gram(a, block_cells=4).collect()
    assert len(g) == 1600
    assert all(math.isclose(r.val, (dense @ dense.T)[r.row_idx, r.col_idx]) for r in g)
    left = a.selectExpr("row_idx", "col_idx AS _j", "val AS _a")
    right = a.selectExpr("row_idx AS _k", "col_idx AS _j", "val AS _b")
    pairs = products._inner_join(left, right, ["_j"], "row_idx", "_k", 4).groupBy("_j", "_l_block", "_r_block").count()
    assert pairs.agg(F.max("count")).first()[0] <= 100 and pairs.agg(F.sum("count")).first()[0] == 1640


def test_matvec_skips_missing_entries_and_keeps_keys_apart(spark):
    a = _cells(spark, {0: np.array([[2.0, 1.0], [0.0, 3.0]]), 1: np.array([[1.0, 1.0], [1.0, 1.0]])}, drop_zeros=True)
    x = spark.createDataFrame([(0, 0, 1.0), (0, 1, 2.0), (1, 1, 5.0)], "mid long, idx long, val double")
    y = {(r.mid, r.idx): r.val for r in products.matvec(a, x, ["mid"]).collect()}
    assert y == {(0, 0): 4.0, (0, 1): 6.0, (1, 0): 5.0, (1, 1): 5.0}


def test_scalar_division_by_zero_follows_ieee(spark):
    x = spark.createDataFrame([(0, 1.0), (1, -2.0), (2, 0.0)], "idx long, val double")
    got = {r.idx: r.val for r in elementwise.vector_div_scalar(x, 0.0).collect()}
    assert got[0] == math.inf and got[1] == -math.inf and math.isnan(got[2])


def test_zip_keeps_only_shared_indices_and_reductions(spark):
    x = spark.createDataFrame([(0, 3.0), (1, 4.0), (5, 1.0)], "idx long, val double")
    y = spark.createDataFrame([(0, 1.0), (1, 2.0), (7, 9.0)], "idx long, val double")
    added = {r.idx: r.val for r in elementwise.vector_add(x, y).collect()}
    assert added == {0: 4.0, 1: 6.0}
    assert reductions.vector_dot(x, y).collect()[0][0] == 11.0
    norm = reductions.vector_norm(x).collect()[0][0]
    assert math.isclose(norm, math.sqrt(26.0))


def test_transpose_swaps_keys(spark):
    a = _cells(spark, {4: np.array([[1.0, 2.0], [3.0, 4.0]])})
    t = elementwise.matrix_transpose(a).where(F.col("mid") == 4).collect()
    assert np.allclose(_dense(t, 2), np.array([[1.0, 3.0], [2.0, 4.0]]))


def test_chunk_gaps_are_found_across_ranges(spark, tmp_path):
    rows = [(1, 10 * i, [0.0] * (10 if i % 7 else 8)) for i in range(60)] + [(1, 100, [0.0] * 150), (1, 100, [0.0]), (None, 0, [0.0]), (None, 5, [0.0])]
    spark.createDataFrame(rows, "vector_id long, start long, vals array<double>").write.parquet(str(tmp_path / "vector_chunks.parquet"))
    got = {tuple(r) for r in vectors.chunk_gap_report(spark, str(tmp_path), range_chunks=4).collect()}
    gaps = {(1, 10 * i + 8, 10 * i + 9, 2) for i in range(0, 60, 7) if not 100 <= 10 * i + 8 < 250}
    assert got == gaps | {(None, 1, 4, 4)}
