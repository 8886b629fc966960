"""Strongest components of matrices against a dense singular value decomposition."""

from __future__ import annotations

import numpy as np
import pytest
from lintab.plans import factors


def check(found: list, matrices: dict[int, np.ndarray], rows: dict[int, list[int]], columns: dict[int, list[int]]) -> None:
    parts: dict[tuple, dict[int, float]] = {}
    sigmas: dict[int, dict[int, float]] = {}
    for r in found:
        vector = parts.setdefault((r[0], r.component, r.side), {})
        assert r.idx not in vector
        vector[r.idx] = r.value
        assert sigmas.setdefault(r[0], {}).setdefault(r.component, r.sigma) == r.sigma
    for m, a in matrices.items():
        s = np.linalg.svd(a, compute_uv=False)
        s = s[(s > 1e-9 * s.max(initial=0)) & (s > 0)][:10]
        mine = [sigmas.get(m, {})[c] for c in range(1, len(sigmas.get(m, {})) + 1)]
        assert len(mine) == len(s) and np.allclose(mine, s, rtol=0.01), m
        if not mine:
            continue
        u = np.array([[parts[m, c, "left"][i] for i in rows[m]] for c in range(1, len(s) + 1)]).T
        v = np.array([[parts[m, c, "right"][j] for j in columns[m]] for c in range(1, len(s) + 1)]).T
        assert (np.linalg.norm(a @ v - u * mine, axis=0) <= 0.01 * s).all() and (np.linalg.norm(a.T @ u - v * mine, axis=0) <= 0.01 * s).all()
        for side in (u, v):
            assert np.abs(side.T @ side - np.eye(len(s))).max() < 1e-3


def test_components_match_dense_decomposition(spark, monkeypatch):
    monkeypatch.setattr(factors, "PART_KEYS", 30)
    monkeypatch.setattr(factors, "FAN_IN", 2)
    draw = np.random.default_rng(7)
    matrices = {
        1: draw.poisson(0.5, size=(150, 90)).astype(float),
        2: np.kron(np.eye(20), [[3.0, 1.0]]),  # twenty equal singular values
        3: draw.normal(size=(60, 4)) @ draw.normal(size=(4, 50)),  # rank 4
        4: np.zeros((3, 5)),
        5: draw.normal(size=(40, 3)),
        6: np.array([[2.0]]),
        7: np.diag([1.0, 1e-3, 1e-6, 1e-11]),
    }
    cells = [(m, i * 7 - 50, -j, float(a[i, j])) for m, a in matrices.items() for i in range(a.shape[0]) for j in range(a.shape[1])]
    found = factors.singular_components(spark.createDataFrame(cells, "sid long, row_idx long, col_idx long, val double")).collect()
    rows = {m: [i * 7 - 50 for i in range(a.shape[0])] for m, a in matrices.items()}
    check(found, matrices, rows, {m: [-j for j in range(a.shape[1])] for m, a in matrices.items()})


def test_no_cells_no_components(spark):
    assert factors.singular_components(spark.createDataFrame([], "sid long, row_idx long, col_idx long, val double")).isEmpty()
