"""Element-wise arithmetic: scalar operations, transpose and vector zips.

Scalar operations touch stored elements and cells only: ``A + k`` adds ``k``
to every *stored* cell and never creates the unstored ones, so a sparse
matrix stays sparse.  Zeros are real entries and are never filtered out.
None of these operators shuffles, except the zips, which are one inner
equi-join on the index: indices present in only one operand are dropped.

The binary function of the ``*_map_scalar`` and ``vector_zip_with`` operators
is any ``(Column, Column) -> Column`` callable, so the expression stays
visible to Catalyst (a caller's ``pandas_udf`` has the same shape).
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lintab.functions.arith import as_column, ieee_divide

BinaryOp = Callable[[Column, Column], Column]


def _map_val(df: DataFrame, op: BinaryOp, k) -> DataFrame:
    return df.withColumn("val", op(F.col("val"), as_column(k)))


def vector_map_scalar(x: DataFrame, op: BinaryOp, k) -> DataFrame:
    """``op(x_i, k)`` for every element."""
    return _map_val(x, op, k)


def vector_add_scalar(x: DataFrame, k) -> DataFrame:
    return _map_val(x, operator.add, k)


def vector_sub_scalar(x: DataFrame, k) -> DataFrame:
    return _map_val(x, operator.sub, k)


def vector_mul_scalar(x: DataFrame, k) -> DataFrame:
    return _map_val(x, operator.mul, k)


def vector_div_scalar(x: DataFrame, k) -> DataFrame:
    """``x_i / k`` with IEEE results (±Infinity, NaN) when ``k`` is zero."""
    return _map_val(x, ieee_divide, k)


def matrix_map_scalar(a: DataFrame, op: BinaryOp, k) -> DataFrame:
    """``op(A_ij, k)`` for every stored cell."""
    return _map_val(a, op, k)


def matrix_add_scalar(a: DataFrame, k) -> DataFrame:
    return _map_val(a, operator.add, k)


def matrix_sub_scalar(a: DataFrame, k) -> DataFrame:
    return _map_val(a, operator.sub, k)


def matrix_mul_scalar(a: DataFrame, k) -> DataFrame:
    return _map_val(a, operator.mul, k)


def matrix_div_scalar(a: DataFrame, k) -> DataFrame:
    """``A_ij / k`` with IEEE results when ``k`` is zero."""
    return _map_val(a, ieee_divide, k)


def matrix_transpose(a: DataFrame) -> DataFrame:
    """Swap row and column keys of every cell; other columns pass through."""
    others = [c for c in a.columns if c not in ("row_idx", "col_idx")]
    return a.select(
        *[F.col(c) for c in others if c != "val"],
        F.col("col_idx").alias("row_idx"),
        F.col("row_idx").alias("col_idx"),
        F.col("val"),
    )


def vector_zip_with(x: DataFrame, y: DataFrame, op: BinaryOp, keys: Sequence[str] = ()) -> DataFrame:
    """``op(x_i, y_i)`` over the indices present in both vectors (per key)."""
    on = [*keys, "idx"]
    left = x.select(*on, F.col("val").alias("_x"))
    right = y.select(*on, F.col("val").alias("_y"))
    return left.join(right, on, "inner").select(*on, op(F.col("_x"), F.col("_y")).alias("val"))


def vector_add(x: DataFrame, y: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    return vector_zip_with(x, y, operator.add, keys)


def vector_sub(x: DataFrame, y: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    return vector_zip_with(x, y, operator.sub, keys)


def vector_mul(x: DataFrame, y: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Element-wise (Hadamard) product."""
    return vector_zip_with(x, y, operator.mul, keys)


def vector_div(x: DataFrame, y: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Element-wise quotient with IEEE results for zero divisors."""
    return vector_zip_with(x, y, ieee_divide, keys)
