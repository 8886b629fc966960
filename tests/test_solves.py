"""Conjugate-gradient solves against a dense NumPy run of the same recurrence.

The inputs of the NumPy run (assembled matrices, loaded vectors) come from the
reference SQL executed by DuckDB, so Spark and the check share no code.
"""

from __future__ import annotations

import functools
import math

import numpy as np
import pandas as pd
import pytest
from compare import duckdb_rows
from conftest import data_dir
from pyspark.sql import functions as F

from lintab.jobs import solves
from lintab.jobs.sql import sql_text


def _frame(rows) -> pd.DataFrame:
    return pd.DataFrame(rows.rows, columns=rows.columns)


def dense_cg(a: np.ndarray, b: np.ndarray, x0: np.ndarray, tol: float, max_iter: int):
    """Status, x, steps, final r·r, the trace and the starting r·r of plain conjugate gradient."""
    x = x0.copy()
    r = b - a @ x
    p = r.copy()
    rr = float(r @ r)
    rr0 = rr
    trace = []
    if rr == 0.0:
        return "converged", x, 0, rr, trace, rr0
    for k in range(1, max(max_iter, 0) + 1):
        ap = a @ p
        pap = float(p @ ap)
        if pap == 0.0 or not math.isfinite(pap):
            return "breakdown", x, k - 1, rr, trace, rr0
        alpha = rr / pap
        x_new = x + alpha * p
        r = r - alpha * ap
        rr_new = float(r @ r)
        beta = rr_new / rr
        if not (math.isfinite(alpha) and math.isfinite(rr_new) and math.isfinite(beta) and np.isfinite(x_new).all()):
            return "breakdown", x, k - 1, rr, trace, rr0
        x = x_new
        trace.append((k, alpha, beta, rr_new))
        if rr_new < tol:
            return "converged", x, k, rr_new, trace, rr0
        p = r + beta * p
        rr = rr_new
    return "max_iterations", x, max(max_iter, 0), rr, trace, rr0


def reference_solves(base: str) -> dict[int, tuple]:
    cells = _frame(duckdb_rows(base, sql_text("assemble_matrices")))
    vecs = _frame(duckdb_rows(base, sql_text("load_vectors")))
    requests = _frame(duckdb_rows(base, "SELECT * FROM solve_requests"))
    out = {}
    for req in requests.itertuples():
        a_cells = cells[cells.matrix_id == req.matrix_id]
        b = vecs[vecs.vector_id == req.rhs_vector_id]
        x0 = vecs[vecs.vector_id == req.x0_vector_id] if not pd.isna(req.x0_vector_id) else vecs.iloc[0:0]
        tol = 1e-6 if pd.isna(req.tol) else float(req.tol)
        max_iter = 100 if pd.isna(req.max_iter) else int(req.max_iter)
        if a_cells.empty or b.empty or (not pd.isna(req.x0_vector_id) and x0.empty) or not tol > 0:
            continue
        keys = np.unique(np.concatenate([a_cells.row_idx, a_cells.col_idx, b.idx]))
        pos = {k: i for i, k in enumerate(keys)}
        a = np.zeros((len(keys), len(keys)))
        np.add.at(a, ([pos[k] for k in a_cells.row_idx], [pos[k] for k in a_cells.col_idx]), a_cells.val.to_numpy())
        bv = np.zeros(len(keys))
        bv[[pos[k] for k in b.idx]] = b.val.to_numpy()
        xv = np.zeros(len(keys))
        inside = x0[x0.idx.isin(pos)]
        xv[[pos[k] for k in inside.idx]] = inside.val.to_numpy()
        status, x, steps, rr, trace, rr0 = dense_cg(a, bv, xv, tol, max_iter)
        out[int(req.request_id)] = (status, dict(zip(keys.tolist(), x.tolist())), steps, rr, trace, rr0)
    return out


def _close(a: float, b: float, rel: float = 1e-6, abs_tol: float = 1e-8) -> bool:
    return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)


@pytest.fixture(scope="module")
def solved(spark, tmp_path_factory):
    """Folder with the tables of one solve for each scale; a second run on the finished state replaces them by the same."""

    @functools.cache
    def run(scale: str) -> str:
        folder = tmp_path_factory.mktemp("solves")
        for _ in range(2):
            solves.run_solve_requests(spark, data_dir(scale), str(folder / "out"), state_dir=str(folder / "state"))
        return str(folder / "out")

    return run


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_status_solutions_and_trace_match_dense_cg(spark, scale, solved):
    base, out = data_dir(scale), solved(scale)
    expected = reference_solves(base)
    status = {r.request_id: r for r in spark.read.parquet(f"{out}/status").collect()}
    assert len(status) == len(duckdb_rows(base, "SELECT request_id FROM solve_requests"))
    solved = {rid for rid, r in status.items() if r.status != "rejected"}
    assert solved == set(expected)
    # Round-off in conjugate gradient grows with the step count, so residuals
    # are compared relative to the starting r·r.  A system that does not
    # converge (not positive definite) amplifies round-off without bound, so
    # only its status and step count are compared.
    for rid, (st, _, steps, rr, _, rr0) in expected.items():
        got = status[rid]
        assert got.status == st, (rid, got, st)
        assert got.iterations == steps
        if st == "converged":
            assert _close(got.residual_sq, rr, rel=1e-3, abs_tol=1e-9 * rr0)

    x = spark.read.parquet(f"{out}/solutions").toPandas()
    for rid, (st, xs, _, rr, _, _) in expected.items():
        mine = x[x.request_id == rid]
        assert sorted(mine.idx) == sorted(xs)
        if st != "converged":
            continue
        # Both runs stop once r·r < tol, so x is only pinned down to about ‖r‖.
        slack = 1e-6 + 10 * math.sqrt(rr)
        for idx, val in zip(mine.idx, mine.x):
            assert _close(val, xs[idx], rel=1e-5, abs_tol=slack), (rid, idx, val, xs[idx])

    trace = spark.read.parquet(f"{out}/trace").toPandas()
    for rid, (st, _, steps, _, rows, rr0) in expected.items():
        mine = trace[trace.request_id == rid].sort_values("iteration")
        assert list(mine.iteration) == [k for k, *_ in rows] == list(range(1, steps + 1))
        compared = rows if st == "converged" else rows[:10]
        for got, want in zip(mine.itertuples(), compared):
            assert _close(got.alpha, want[1], rel=1e-3)
            assert _close(got.residual_sq, want[3], rel=1e-3, abs_tol=1e-9 * rr0)


def test_rejections_follow_first_failing_check(spark, solved):
    status = spark.read.parquet(f"{solved('odd')}/status")
    rejected = status.where(F.col("status") == "rejected")
    assert rejected.where(F.col("reason").isNull()).count() == 0
    assert rejected.where(F.col("iterations").isNotNull() | F.col("residual_sq").isNotNull()).count() == 0
    assert status.where((F.col("status") != "rejected") & F.col("reason").isNotNull()).count() == 0


def _laplacian(spark, n: int, hub: bool):
    """A diagonally dominant tridiagonal system; with ``hub`` key 0 couples to every key."""
    cells = []
    for i in range(n):
        cells.append((i, i, 4.0 + (n if hub and i == 0 else 0)))
        if i + 1 < n:
            cells += [(i, i + 1, -1.0), (i + 1, i, -1.0)]
        if hub and i > 1:
            cells += [(0, i, 0.5), (i, 0, 0.5)]
    a = spark.createDataFrame(cells, "row_idx long, col_idx long, val double")
    b = spark.createDataFrame([(i, float(i % 7) - 3.0) for i in range(n)], "idx long, val double")
    dense = np.zeros((n, n))
    for i, j, v in cells:
        dense[i, j] += v
    return a, b, dense, np.array([float(i % 7) - 3.0 for i in range(n)])


def _solution(result) -> dict[int, float]:
    return {r.idx: r.x for r in result.solution.collect()}
