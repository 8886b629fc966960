"""Independent blocks of systems against a plain search."""

from __future__ import annotations

import random
from collections import Counter

import duckdb
import pytest

from lintab.jobs.structure import blocks_of, independent_subsystems


def plain_blocks(cells: list[tuple[int, int, int]]) -> list[tuple]:
    near: dict[tuple[int, int], set[int]] = {}
    for m, i, j in cells:
        near.setdefault((m, i), set()).add(j)
        near.setdefault((m, j), set()).add(i)
    block: dict[tuple[int, int], int] = {}
    for m, start in sorted(near):
        stack = [start]
        while stack:
            node = stack.pop()
            if (m, node) not in block:
                block[m, node] = start
                stack += near[m, node]
    sizes = Counter((m, root) for (m, _), root in block.items())
    return sorted((m, node, root, sizes[m, root]) for (m, node), root in block.items())


def found(cells) -> list[tuple]:
    return sorted(map(tuple, blocks_of(cells).collect()))


def test_chains_stars_and_isolated_unknowns(spark):
    draw = random.Random(5)
    keys = draw.sample(range(-10_000, 10_000), 900)
    cells = [(1, keys[i], keys[i + 1]) for i in range(299)]  # a chain in random order
    cells += [(1, keys[300], k) for k in keys[300:500]]  # a hub
    cells += [(1, k, k) for k in keys[500:520]]  # unknowns without links
    cells += [(2, draw.choice(keys), draw.choice(keys)) for _ in range(500)]
    cells += [(3, -(2**63), 2**63 - 1), (3, 0, -1), (1, keys[0], keys[1])]
    table = spark.createDataFrame([(*c, draw.choice([0.0, 1.0])) for c in cells], "matrix_id long, row_idx long, col_idx long, val double")
    assert found(table) == plain_blocks(cells)


def test_no_cells(spark):
    assert found(spark.createDataFrame([], "matrix_id long, row_idx long, col_idx long, val double")) == []


@pytest.mark.parametrize("tables", ["small", "odd"])
def test_requested_matrices(spark, request, tables):
    base = request.getfixturevalue(tables)
    cells = duckdb.sql(f"""
        SELECT DISTINCT matrix_id, row_idx, col_idx FROM '{base}/cell_records.parquet'
        WHERE row_idx IS NOT NULL AND col_idx IS NOT NULL AND isfinite(val)
          AND matrix_id IN (SELECT matrix_id FROM '{base}/solve_requests.parquet')
    """).fetchall()
    assert sorted(map(tuple, independent_subsystems(spark, base).collect())) == plain_blocks(cells)
