"""Turning ordinary tables into vectors and matrices.

A *vector* is a DataFrame ``[*keys,] idx bigint, val double`` and a *matrix* is
``[*keys,] row_idx bigint, col_idx bigint, val double``.  Optional ``keys``
columns hold many vectors or matrices in one frame (a batch), and every
operator works per key.  Indices are 64-bit keys, not positions: they need
not start at 0 or be contiguous.

These constructors refuse NULL indices, values and arrays with a runtime
error, because a later ``sum`` would otherwise skip them silently.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lintab.functions.arith import as_column


def _not_null(c: Column, what: str) -> Column:
    return F.when(c.isNull(), F.raise_error(F.lit(f"NULL {what} is not allowed in a vector or matrix"))).otherwise(c)


def _keys(keys: Sequence[str]) -> list[Column]:
    return [F.col(k) for k in keys]


def vector_from_table(
    df: DataFrame,
    index="idx",
    value="val",
    keys: Sequence[str] = (),
    sum_duplicates: bool = False,
) -> DataFrame:
    """Treat index/value records as a vector, casting to ``bigint``/``double``.

    Unique indices are a precondition; for a fact table with repeated indices
    pass ``sum_duplicates=True`` to add the values of one index.
    """
    out = df.select(
        *_keys(keys),
        _not_null(as_column(index).cast("bigint"), "index").alias("idx"),
        _not_null(as_column(value).cast("double"), "value").alias("val"),
    )
    if sum_duplicates:
        out = out.groupBy(*keys, "idx").agg(F.sum("val").alias("val"))
    return out


def vector_from_array(df: DataFrame, vals="vals", start=None, keys: Sequence[str] = ()) -> DataFrame:
    """Number the elements of an array column from ``start`` (default 0).

    One vector may span many records, each holding a slice that begins at its
    own ``start`` offset.
    """
    arr = _not_null(as_column(vals), "array")
    offset = F.lit(0).cast("bigint") if start is None else as_column(start).cast("bigint")
    return df.select(*_keys(keys), offset.alias("_start"), F.posexplode(arr).alias("_pos", "_v")).select(
        *_keys(keys),
        (F.col("_start") + F.col("_pos")).alias("idx"),
        _not_null(F.col("_v").cast("double"), "array element").alias("val"),
    )


def matrix_from_table(
    df: DataFrame,
    row="row_idx",
    col="col_idx",
    value="val",
    keys: Sequence[str] = (),
    sum_duplicates: bool = False,
) -> DataFrame:
    """Treat cell records as a matrix; ``sum_duplicates`` adds repeated cells."""
    out = df.select(
        *_keys(keys),
        _not_null(as_column(row).cast("bigint"), "row index").alias("row_idx"),
        _not_null(as_column(col).cast("bigint"), "column index").alias("col_idx"),
        _not_null(as_column(value).cast("double"), "value").alias("val"),
    )
    if sum_duplicates:
        out = out.groupBy(*keys, "row_idx", "col_idx").agg(F.sum("val").alias("val"))
    return out


def matrix_from_rows(df: DataFrame, row="row_idx", vals="vals", keys: Sequence[str] = ()) -> DataFrame:
    """One cell per array position: ``(row, j, vals[j])``, zeros kept, ragged rows accepted."""
    arr = _not_null(as_column(vals), "array")
    return df.select(
        *_keys(keys),
        _not_null(as_column(row).cast("bigint"), "row index").alias("row_idx"),
        F.posexplode(arr).alias("col_idx", "_v"),
    ).select(
        *_keys(keys),
        "row_idx",
        F.col("col_idx").cast("bigint"),
        _not_null(F.col("_v").cast("double"), "array element").alias("val"),
    )
