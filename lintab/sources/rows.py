"""Dense rows held as arrays (``row_arrays``), the input of regressions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_rows(rows: DataFrame) -> DataFrame:
    """One row per ``(matrix_id, row_idx)``: latest ``loaded_at``, ties to larger ``row_key``.

    Copies of a ``row_key`` are identical, so they never change the winner.
    """
    win = F.max_by(F.struct("vals", "label"), F.struct("loaded_at", "row_key")).alias("w")
    return rows.groupBy("matrix_id", "row_idx").agg(win).select(
        "matrix_id", "row_idx", F.col("w.vals").alias("vals"), F.col("w.label").alias("label")
    )


def has_null_element(vals: str = "vals"):
    """True when the array holds a null; null for a null array."""
    return F.exists(F.col(vals), lambda e: e.isNull())


def complete_rows(rows: DataFrame) -> DataFrame:
    """Winning rows whose array is present and free of nulls."""
    return latest_rows(rows).where(F.col("vals").isNotNull() & ~has_null_element())


def row_cells(rows: DataFrame) -> DataFrame:
    """``matrix_id, row_idx, col_idx, val``: one cell per array position, zeros kept."""
    return rows.select(
        "matrix_id", "row_idx", F.posexplode("vals").alias("col_idx", "val")
    ).select("matrix_id", "row_idx", F.col("col_idx").cast("bigint"), "val")
