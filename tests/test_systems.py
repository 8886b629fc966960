"""Random systems and diffusion over networks against dense NumPy runs."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from lintab.jobs.diffusion import diffuse
from lintab.jobs.random import solve_random_systems

SPECS = "spec_id long, draw_key long, n long, matrix_scale double, matrix_shift double, diagonal_shift double, vector_scale double, vector_shift double"


def draw(text: str) -> float:
    return int(hashlib.md5(text.encode()).hexdigest()[:13], 16) / 2**52


def test_random_systems_match_numpy(spark):
    specs = [
        (1, 77, 12, None, None, 4.0, 4.0, -2.0),
        (2, 78, 9, 6.0, -3.0, 5.0, None, None),
        (3, 79, 1, None, None, None, None, -0.5),
        (4, 80, 5, 0.0, 0.0, 0.0, None, 1.0),  # a matrix of zeros
        (5, 81, 0, None, None, None, None, None),
    ]
    got = {r.spec_id: r for r in solve_random_systems(spark.createDataFrame(specs, SPECS)).collect()}
    assert sorted(got) == [1, 2, 3, 4]
    assert (got[4].status, got[4].iterations) == ("breakdown", 0)
    assert got[4].residual_norm == pytest.approx(np.linalg.norm([draw(f"80:{i}") + 1 for i in range(5)]))
    for spec_id, key, n, scale, shift, diagonal, times, plus in specs[:3]:
        m = np.array([[draw(f"{key}:{i}:{j}") for j in range(n)] for i in range(n)])
        a = (1 if scale is None else scale) * m @ m.T + (shift or 0) + (diagonal or 0) * np.eye(n)
        b = np.array([(times or 1) * draw(f"{key}:{i}") + (plus or 0) for i in range(n)])
        x, r = np.zeros(n), b.copy()
        p, steps = r.copy(), 0
        while steps == 0 or r @ r >= 1e-6:
            alpha = r @ r / (p @ a @ p)
            x, after = x + alpha * p, r - alpha * (a @ p)
            p, r, steps = after + (after @ after) / (r @ r) * p, after, steps + 1
        assert (got[spec_id].n, got[spec_id].status, got[spec_id].iterations) == (n, "converged", steps)
        assert got[spec_id].residual_norm == pytest.approx(np.linalg.norm(a @ x - b), abs=1e-6)


def test_diffusion_matches_dense_steps(spark):
    rng = np.random.default_rng(3)
    wild = np.where(rng.random((12, 12)) < 0.4, 10 ** rng.uniform(-3, 6, (12, 12)) * rng.choice([-1, 1], (12, 12)), 0)
    matrices = {1: wild, 2: np.diag([5.0, 6.0, 7.0]), 3: np.diag(np.ones(7), 1)}
    cells = [(m, i - 3, j - 3, float(a[i, j])) for m, a in matrices.items() for i in range(len(a)) for j in range(len(a)) if a[i, j]]
    networks = [(10, 1), (11, 1), (20, 2), (30, 3)]
    # Node 99 is in no matrix; most nodes start at 0.
    starts = {sid: {-3: 40.0, 1: -2.0, 99: 8.0} for sid, _ in networks} | {11: {0: 1.0}}
    frames = [
        spark.createDataFrame(cells, "matrix_id long, row_idx long, col_idx long, val double"),
        spark.createDataFrame(networks, "sid long, matrix_id long"),
        spark.createDataFrame([(s, i, v) for s, found in starts.items() for i, v in found.items()], "sid long, idx long, val double"),
    ]
    got: dict[tuple, dict[int, float]] = {}
    for r in diffuse(*frames).collect():
        state = got.setdefault((r.sid, r.step), {})
        assert r.idx not in state
        state[r.idx] = r.val
    assert len(got) == 5 * len(networks)
    for sid, m in networks:
        nodes = sorted({i for c in cells if c[0] == m for i in c[1:3]} | set(starts[sid]))
        at = {node: k for k, node in enumerate(nodes)}
        w = np.zeros((len(nodes), len(nodes)))
        for _, i, j, v in (c for c in cells if c[0] == m and c[1] != c[2]):
            w[at[i], at[j]] += abs(v) / 2
            w[at[j], at[i]] += abs(v) / 2
        x = np.array([starts[sid].get(node, 0.0) for node in nodes])
        for step in range(1, 6):
            x = np.linalg.solve(np.eye(len(nodes)) + 0.1 * (np.diag(w.sum(axis=1)) - w), x)
            mine = got[sid, step]
            assert sorted(mine) == nodes and np.allclose([mine[node] for node in nodes], x, rtol=1e-6, atol=1e-8)
            assert sum(mine.values()) == pytest.approx(sum(starts[sid].values()), abs=1e-6)
