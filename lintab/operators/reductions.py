"""Reductions over vectors and matrices: sizes, norms, dot products, line sums.

All are partial-then-final aggregates, so every task pre-aggregates its slice
before anything is shuffled.  With ``keys`` they return one row per key; the
un-keyed forms return one row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _agg(df: DataFrame, keys: Sequence[str], *aggs) -> DataFrame:
    return df.groupBy(*keys).agg(*aggs) if keys else df.agg(*aggs)


def vector_size(x: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """``n``: stored elements."""
    return _agg(x, keys, F.count(F.lit(1)).alias("n"))


def vector_norm(x: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """``norm``: Euclidean length, ``sqrt(sum(v*v))``, unscaled (overflow gives Infinity).

    An empty vector has norm 0.0.
    """
    return _agg(x, keys, F.sqrt(F.coalesce(F.sum(F.col("val") * F.col("val")), F.lit(0.0))).alias("norm"))


def vector_dot(x: DataFrame, y: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """``dot``: sum of ``x_i * y_i`` over shared indices; 0.0 when none are shared."""
    on = [*keys, "idx"]
    pairs = x.select(*on, F.col("val").alias("_x")).join(y.select(*on, F.col("val").alias("_y")), on, "inner")
    return _agg(pairs, keys, F.coalesce(F.sum(F.col("_x") * F.col("_y")), F.lit(0.0)).alias("dot"))


def matrix_size(a: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """``cells``, ``size`` = floor(sqrt(cells)), ``n_rows`` and ``n_cols`` (distinct keys)."""
    out = _agg(
        a,
        keys,
        F.count(F.lit(1)).alias("cells"),
        F.count_distinct("row_idx").alias("n_rows"),
        F.count_distinct("col_idx").alias("n_cols"),
    )
    return out.select(
        *keys,
        "cells",
        F.floor(F.sqrt(F.col("cells").cast("double"))).cast("bigint").alias("size"),
        "n_rows",
        "n_cols",
    )


def row_sums(a: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """``row_idx, total, cells``: ``A·1`` with the count of stored cells per row."""
    return a.groupBy(*keys, "row_idx").agg(F.sum("val").alias("total"), F.count(F.lit(1)).alias("cells"))


def column_sums(a: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """``col_idx, total, cells``: ``Aᵀ·1`` with the count of stored cells per column."""
    return a.groupBy(*keys, "col_idx").agg(F.sum("val").alias("total"), F.count(F.lit(1)).alias("cells"))


def frobenius_norm(a: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """``norm``: square root of the sum of squared cells."""
    return vector_norm(a, keys)
