"""Influence of regression rows and ridge penalties against plain NumPy, and the jobs that write weights."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from lintab.jobs import rows

SCHEMA = "matrix_id long, row_idx long, vals array<double>, label double"


def plain_influence(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray | None]:
    scaled = x / np.where(np.linalg.norm(x, axis=0) > 0, np.linalg.norm(x, axis=0), 1)
    hat = scaled @ np.linalg.pinv(scaled, rcond=1e-12)
    rank, e, h = round(np.trace(hat)), y - hat @ y, np.diag(hat)
    if rank in (0, len(y)) or e @ e <= 1e-18 * (y @ y):
        return e, h, None
    return e, h, e**2 * h / (rank * (e @ e) / (len(y) - rank) * (1 - h) ** 2)


def test_influence_matches_numpy(spark, monkeypatch):
    monkeypatch.setattr(rows, "BLOCK_ROWS", 40)
    draw = np.random.default_rng(2)
    x = draw.normal(size=(150, 5)) * [1, 1e6, 1e-6, 1, 1]
    sets = {1: x, 2: np.column_stack([x, x[:, 0] + x[:, 3]]), 3: x[:4], 4: x[:60] * [1, 1, 1, 0, 1]}
    labels = {m: draw.normal(size=len(v)) for m, v in sets.items()} | {4: sets[4][:, 0] * 2}
    table = [(m, i, [float(v) for v in row], float(labels[m][i])) for m, found in sets.items() for i, row in enumerate(found)]
    got: dict[int, dict[int, tuple]] = {}
    for r in rows.row_influence(spark.createDataFrame([*table, (5, 0, [], 3.0)], SCHEMA)).collect():
        got.setdefault(r.matrix_id, {})[r.row_idx] = r[2:]
    assert got.pop(5) == {0: (3.0, 0.0, None)}
    for m, found in sets.items():
        e, h, distance = plain_influence(found, labels[m])
        mine = [got[m][i] for i in range(len(found))]
        assert np.allclose([r[0] for r in mine], e, rtol=1e-6, atol=1e-9) and np.allclose([r[1] for r in mine], h, rtol=1e-6, atol=1e-9)
        assert [r[2] for r in mine] == [None] * len(mine) if distance is None else np.allclose([r[2] for r in mine], distance, rtol=1e-6, atol=1e-9)


def test_leverages_of_the_tables_sum_to_whole_ranks(spark, odd):
    for r in rows.regression_row_influence(spark, odd).groupBy("matrix_id").agg(F.sum("leverage").alias("rank")).collect():
        assert r.rank == pytest.approx(round(r.rank), abs=1e-6)


def test_one_bad_value_spoils_no_fit(spark, tmp_path):
    table = [(m, i, [float(i), 1.0], 2.0 * i + 1) for m in (1, 2) for i in range(20)] + [(1, 99, [float("nan"), 1.0], 0.0), (2, 99, [1.0, 1.0], float("inf"))]
    whole = spark.createDataFrame(table, SCHEMA).select(F.monotonically_increasing_id().alias("row_key"), "*", F.current_timestamp().alias("loaded_at"))
    whole.write.parquet(str(tmp_path / "row_arrays.parquet"))
    rows.run_least_squares_fit(spark, str(tmp_path), str(tmp_path / "weights"))
    got = {(r.matrix_id, r.j): r.weight for r in spark.read.parquet(str(tmp_path / "weights")).collect()}
    assert got == {(m, j): pytest.approx([2.0, 1.0][j]) for m in (1, 2) for j in (0, 1)}


def plain_ridge(x: np.ndarray, y: np.ndarray, penalty: float) -> np.ndarray:
    return np.linalg.solve(x.T @ x + penalty * np.eye(x.shape[1]), x.T @ y)


def test_ridge_penalties_match_numpy(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(rows, "BLOCK_ROWS", 10)
    monkeypatch.setattr(rows, "FAN_IN", 3)
    draw = np.random.default_rng(4)
    x = draw.normal(size=(120, 6)) * [1, 1, 30, 0.1, 1, 1]
    # Data set 2 repeats a column, 3 has fewer rows than features, 4 has all rows in one fold, 5 only zeros.
    sets = {1: x, 2: np.column_stack([x, x[:, 0]]), 3: x[:4], 4: x[:9], 5: x[:20] * 0}
    index = {m: np.arange(len(v)) * (5 if m == 4 else 1) - 10 for m, v in sets.items()}
    labels = {m: v[:, 0] * 3 + draw.normal(size=len(v)) * 2 for m, v in sets.items()}
    table = [(m, int(index[m][i]), [float(v) for v in row], float(labels[m][i])) for m, found in sets.items() for i, row in enumerate(found)]
    table += [(6, 0, [], 3.0), (6, 1, [], 1.0), (1, 500, [float("nan")] * 6, 1.0)]
    whole = spark.createDataFrame(table, SCHEMA).select(F.monotonically_increasing_id().alias("row_key"), "*", F.current_timestamp().alias("loaded_at"))
    whole.write.parquet(str(tmp_path / "row_arrays.parquet"))
    rows.run_choose_ridge_penalty(spark, str(tmp_path), str(tmp_path / "penalties"), str(tmp_path / "weights"))
    got: dict[int, dict[float, tuple]] = {}
    for r in spark.read.parquet(str(tmp_path / "penalties")).collect():
        got.setdefault(r.matrix_id, {})[r.penalty] = (r.cv_mse, r.chosen)
    weights: dict[int, dict[int, float]] = {}
    for r in spark.read.parquet(str(tmp_path / "weights")).collect():
        weights.setdefault(r.matrix_id, {})[r.j] = r.weight
    assert got.pop(6) == {p: (5.0, p == 1000) for p in rows.PENALTIES} and 6 not in weights
    for m, found in sets.items():
        fold, y = index[m] % 5, labels[m]
        errors = {}
        for p in rows.PENALTIES:
            fits = {f: plain_ridge(found[fold != f], y[fold != f], p) for f in set(fold)}
            errors[p] = np.mean([(row @ fits[f] - label) ** 2 for row, f, label in zip(found, fold, y)])
        best = max(p for p in errors if errors[p] <= min(errors.values()) * (1 + 1e-9))
        assert got[m] == {p: (pytest.approx(errors[p], rel=1e-7), p == best) for p in rows.PENALTIES}
        assert np.allclose([weights[m][j] for j in range(found.shape[1])], plain_ridge(found, y, best), rtol=1e-6, atol=1e-9)
