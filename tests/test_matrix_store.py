"""The stored matrix table: assembly, edits and reading only the wanted matrices."""

from __future__ import annotations

from pathlib import Path

from lintab.jobs import matrices
from lintab.jobs.inputs import assembled, requested_matrices
from lintab.sources.cells import read_matrix_store


def _cells(df) -> dict:
    return {(r.matrix_id, r.row_idx, r.col_idx): round(r.val, 9) for r in df.collect()}


def test_edits_are_upserted_into_the_store_and_may_be_repeated(spark, odd, tmp_path):
    store, rejects = str(tmp_path / "cells"), str(tmp_path / "rejects")
    for _ in range(2):
        matrices.run_assembly(spark, odd, store, rejects)
    assert _cells(read_matrix_store(spark, store)) == _cells(matrices.assemble_matrices(spark, odd))
    assert spark.read.parquet(rejects).count() == matrices.quarantine_cell_records(spark, odd).count()
    assert all(len(list(folder.glob("*.parquet"))) == 1 for folder in Path(store).glob("matrix_id=*"))
    for _ in range(2):
        matrices.run_cell_updates(spark, odd, store)
        assert _cells(read_matrix_store(spark, store)) == _cells(matrices.merge_cell_updates(spark, odd))


def test_unwanted_matrices_are_dropped_before_the_first_shuffle_of_records(spark, small):
    cells = assembled(spark, small, only=requested_matrices(spark, small))
    plan = cells._jdf.queryExecution().optimizedPlan().toString()
    # Deeper operators come later in the plan's text.
    assert plan.index("Join LeftSemi") > plan.rindex("Aggregate [record_id")
