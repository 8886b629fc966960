"""Laying vectors and matrices out as dense arrays, the inverse of the array sources.

A vector becomes fixed-width chunks ``start, vals`` and a matrix one array per
row.  A chunk or row is written only when its indices are contiguous from its
first position; sorting alone would silently shift values into the wrong
slots.  Each group holds at most one chunk (``width`` elements) or one row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_GAP_ERROR = "a chunk or row to export has a gap in its indices"


def _finish(grouped: DataFrame, keys: list[str], on_gap: str) -> DataFrame:
    if on_gap == "flag":
        return grouped
    if on_gap == "error":
        vals = F.when(F.col("complete"), F.col("vals")).otherwise(F.raise_error(F.lit(_GAP_ERROR)))
        return grouped.select(*keys, vals.alias("vals"))
    if on_gap == "skip":
        return grouped.where("complete").select(*keys, "vals")
    raise ValueError(f"on_gap must be 'error', 'skip' or 'flag', not {on_gap!r}")


def vector_to_arrays(x: DataFrame, width: int = 1000, keys: Sequence[str] = (), on_gap: str = "error") -> DataFrame:
    """``[*keys,] start, vals``: chunk ``start = idx - pmod(idx, width)`` in index order.

    ``on_gap``: ``'error'`` fails the job on a gap, ``'skip'`` leaves such
    chunks out and ``'flag'`` keeps them with ``complete = false``.
    """
    keys = list(keys)
    start = (F.col("idx") - F.pmod(F.col("idx"), F.lit(width))).alias("start")
    grouped = (
        x.select(*keys, start, "idx", "val")
        .groupBy(*keys, "start")
        .agg(
            F.min("idx").alias("_lo"),
            F.max("idx").alias("_hi"),
            F.count(F.lit(1)).alias("_m"),
            F.sort_array(F.collect_list(F.struct("idx", "val"))).alias("_e"),
        )
    )
    complete = (F.col("_lo") == F.col("start")) & (F.col("_hi") - F.col("_lo") + 1 == F.col("_m"))
    grouped = grouped.select(*keys, "start", F.col("_e.val").alias("vals"), complete.alias("complete"))
    return _finish(grouped, [*keys, "start"], on_gap)


def matrix_to_rows(a: DataFrame, keys: Sequence[str] = (), on_gap: str = "error") -> DataFrame:
    """``[*keys,] row_idx, vals``: each row's values in column order.

    A row is complete when its column keys are exactly 0 .. m-1.
    """
    keys = list(keys)
    grouped = a.groupBy(*keys, "row_idx").agg(
        F.min("col_idx").alias("_lo"),
        F.max("col_idx").alias("_hi"),
        F.count(F.lit(1)).alias("_m"),
        F.sort_array(F.collect_list(F.struct("col_idx", "val"))).alias("_e"),
    )
    complete = (F.col("_lo") == 0) & (F.col("_hi") + 1 == F.col("_m"))
    grouped = grouped.select(*keys, "row_idx", F.col("_e.val").alias("vals"), complete.alias("complete"))
    return _finish(grouped, [*keys, "row_idx"], on_gap)
