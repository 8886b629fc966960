"""Jobs whose results are estimates or numerical solutions, checked against exact NumPy values.

Exact values come from DuckDB-assembled inputs, so Spark and the check share
no code.  Each job is held to its stated error bound.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pandas as pd
import pytest
from compare import duckdb_rows
from conftest import data_dir
from test_solves import dense_cg

from lintab.jobs import matrices, random, rows
from lintab.jobs.sql import sql_text

SCALES = ["sf0.001", "odd"]


def _frame(base: str, sql: str) -> pd.DataFrame:
    r = duckdb_rows(base, sql)
    return pd.DataFrame(r.rows, columns=r.columns)


def _assembled(base: str) -> pd.DataFrame:
    return _frame(base, sql_text("assemble_matrices"))


def _square(cells: pd.DataFrame) -> np.ndarray:
    keys = np.unique(np.concatenate([cells.row_idx, cells.col_idx]))
    pos = {k: i for i, k in enumerate(keys)}
    a = np.zeros((len(keys), len(keys)))
    a[[pos[k] for k in cells.row_idx], [pos[k] for k in cells.col_idx]] = cells.val.to_numpy()
    return a


def _rect(cells: pd.DataFrame) -> np.ndarray:
    rows_, r = np.unique(cells.row_idx, return_inverse=True)
    cols, c = np.unique(cells.col_idx, return_inverse=True)
    a = np.zeros((len(rows_), len(cols)))
    a[r, c] = cells.val.to_numpy()
    return a


def _requested(base: str) -> set[int]:
    return {int(v) for v in _frame(base, "SELECT DISTINCT matrix_id FROM solve_requests").matrix_id}


def _of_kind(base: str, kind: str) -> set[int]:
    sql = f"SELECT matrix_id FROM matrix_catalog WHERE lower(trim(kind)) = '{kind}'"
    return {int(v) for v in _frame(base, sql).matrix_id}


def _normal_equations(base: str) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    ne = _frame(base, sql_text("normal_equations"))
    out = {}
    for mid, part in ne.groupby("matrix_id"):
        k = int(part[part.part == "rhs"].i.max()) + 1
        g = np.zeros((k, k))
        gram = part[part.part == "gram"]
        g[gram.i.astype(int), gram.j.astype(int)] = gram.val
        rhs = part[part.part == "rhs"]
        b = np.zeros(k)
        b[rhs.i.astype(int)] = rhs.val
        out[int(mid)] = (g, b)
    return out


@pytest.mark.parametrize("scale", SCALES)
def test_least_squares_weights_are_the_minimum_norm_minimizer(spark, scale):
    base = data_dir(scale)
    fit = rows.least_squares_fit(spark, base).toPandas()
    for mid, (g, b) in _normal_equations(base).items():
        exact = np.linalg.pinv(g, rcond=1e-12, hermitian=True) @ b
        mine = fit[fit.matrix_id == mid].sort_values("j")
        assert list(mine.j) == list(range(len(exact)))
        assert np.allclose(mine.weight.to_numpy(), exact, rtol=1e-6, atol=1e-8), mid


@pytest.mark.parametrize("scale", SCALES)
def test_fit_quality_agrees_with_predictions(spark, scale):
    base = data_dir(scale)
    preds = rows.least_squares_predictions(spark, base).toPandas()
    quality = {r.matrix_id: r for r in rows.least_squares_fit_quality(spark, base).collect()}
    assert set(quality) == set(preds[preds.label.notna()].matrix_id)
    labelled = preds[preds.label.notna()]
    for mid, p in labelled.groupby("matrix_id"):
        q = quality[mid]
        err = p.prediction - p.label
        assert q.n_used == len(p)
        assert math.isclose(q.rmse, math.sqrt((err**2).mean()), rel_tol=1e-9, abs_tol=1e-12)
        ss = ((p.label - p.label.mean()) ** 2).sum()
        if ss == 0:
            assert q.r2 is None
        else:
            assert math.isclose(q.r2, 1 - (err**2).sum() / ss, rel_tol=1e-9, abs_tol=1e-9)


@pytest.mark.parametrize("scale", SCALES)
def test_approx_distinct_keys_within_five_percent(spark, scale):
    base = data_dir(scale)
    exact = _frame(
        base,
        "SELECT matrix_id, count(DISTINCT row_idx) AS r, count(DISTINCT col_idx) AS c FROM cell_records "
        "WHERE row_idx IS NOT NULL AND col_idx IS NOT NULL AND val IS NOT NULL AND isfinite(val) GROUP BY matrix_id",
    ).set_index("matrix_id")
    got = matrices.approx_distinct_keys(spark, base).toPandas().set_index("matrix_id")
    assert sorted(got.index) == sorted(exact.index)
    for mid, row in exact.iterrows():
        assert abs(got.loc[mid, "approx_rows"] - row.r) <= 0.05 * row.r
        assert abs(got.loc[mid, "approx_cols"] - row.c) <= 0.05 * row.c


@pytest.mark.parametrize("scale", SCALES)
def test_approx_quantiles_within_rank_error(spark, scale):
    base = data_dir(scale)
    cells = _assembled(base)
    got = matrices.approx_value_quantiles(spark, base).toPandas().set_index("matrix_id")
    assert sorted(got.index) == sorted(set(cells.matrix_id))
    for mid, part in cells.groupby("matrix_id"):
        vals = np.sort(part.val.to_numpy())
        c = len(vals)
        for q, col in ((0.5, "p50"), (0.99, "p99")):
            # cell values are sums, which two engines may round differently in the last place
            v = got.loc[mid, col]
            v = vals[np.argmin(np.abs(vals - v))] if np.isclose(vals, v, rtol=1e-12, atol=0).any() else v
            lo = np.searchsorted(vals, v, side="left")
            hi = np.searchsorted(vals, v, side="right")
            # some rank in [lo, hi] must lie within 0.01·c of q·c
            assert lo - 0.01 * c - 1 <= q * c <= hi + 0.01 * c + 1, (mid, col, v)
            assert vals[0] <= v <= vals[-1]


def _u(text: str) -> float:
    return int(hashlib.md5(text.encode()).hexdigest()[:13], 16) / 2.0**52


def test_demo_random_system_matches_dense_run(spark, small):
    specs = _frame(small, "SELECT * FROM random_specs WHERE lower(trim(kind)) = 'system'")
    got = {r.spec_id: r for r in random.demo_random_system(spark, small).collect()}
    assert set(got) == set(specs.spec_id)
    for s in specs.itertuples():
        if s.n > 80:
            continue  # the large specs are covered by the generator tests; these keep the check quick
        n, key = int(s.n), int(s.draw_key)
        m = np.array([[_u(f"{key}:{i}:{j}") for j in range(n)] for i in range(n)])
        c = np.array([_u(f"{key}:{i}") for i in range(n)])
        a = s.matrix_scale * (m @ m.T) + s.matrix_shift
        b = s.vector_scale * c + s.vector_shift
        status, x, steps, _, _, _ = dense_cg(a, b, np.zeros(n), 1e-6, 100)
        row = got[s.spec_id]
        assert row.status == status, (s.spec_id, row, status)
        if status == "converged":
            # an order-n system reaches r·r ≈ 0 after about n steps in exact
            # arithmetic; whether round-off leaves it just under or over tol
            # there decides between two neighbouring step counts
            assert abs(row.iterations - steps) <= 1
            assert row.residual_norm < 1.1e-3
    assert got[specs[specs.draw_key == 43].spec_id.iloc[0]].status == "converged"


def test_least_squares_keeps_digits_of_small_and_nearly_equal_features(spark, monkeypatch):
    """Weights from factored blocks equal those that NumPy finds on the raw rows."""
    monkeypatch.setattr(rows, "BLOCK_ROWS", 40)
    monkeypatch.setattr(rows, "FAN_IN", 3)
    draw = np.random.default_rng(5)
    x = draw.normal(size=(600, 3))
    sets = {1: x * [1, 1e-4, 1e-7], 2: np.c_[x, x[:, 0] + 1e-6 * draw.normal(size=600)], 3: np.c_[x, x[:, 1]], 4: np.c_[x, np.zeros(600)]}
    labels = x @ [1.0, -2.0, 3.0] + 0.01 * draw.normal(size=600)
    table = [(m, i, v.tolist(), float(y)) for m, part in sets.items() for i, (v, y) in enumerate(zip(part, labels))]
    frame = spark.createDataFrame(table, "matrix_id long, row_idx long, vals array<double>, label double")
    fit = rows.least_squares_weights(frame).toPandas()
    for m, part in sets.items():
        exact = np.linalg.lstsq(part, labels, rcond=None)[0]
        got = fit[fit.matrix_id == m].sort_values("j").weight.to_numpy()
        assert np.allclose(got, exact, rtol=1e-6, atol=1e-9), m


def test_tables_stream_from_any_file_system(spark, small, tmp_path):
    """A folder named by a URI is watched as a folder."""
    from lintab.sources.tables import read_table, stream_table

    base = f"file://{tmp_path}"
    read_table(spark, small, "vector_records").repartition(3).write.parquet(f"{base}/vector_records.parquet")
    query = stream_table(spark, base, "vector_records").writeStream.format("memory").queryName("seen").trigger(availableNow=True).start()
    query.awaitTermination()
    assert spark.table("seen").count() == read_table(spark, small, "vector_records").count()
