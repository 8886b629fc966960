"""Matrix products over coordinate (sparse) matrices.

A product is one inner equi-join on the inner index followed by a keyed sum:
``C_ik = sum_j A_ij * B_jk``.  Missing cells contribute nothing and computed
zeros stay.  The sum is a partial plus final aggregate, so partial products
are combined inside each task before the shuffle.  Both join sides are
shuffled on the inner index; the cells of a hub index are cut into blocks on
both sides, so that no task pairs more than a fixed number of them.

Cost: the join emits one partial product per matching pair, that is
``sum_j (cells in column j of A) * (cells in row j of B)``.  Coordinate form
suits sparse and tall-narrow matrices; a dense product of order ``n`` emits
``n**3`` pairs (:func:`dense_gram` multiplies dense tiles instead).  For a
chain write ``A·(B·x)``, never ``(A·B)·x``.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from lintab.udf import ship_by_value


def matvec(a: DataFrame, x: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """``y_i = sum_j A_ij * x_j`` over columns ``j`` that ``x`` holds.

    Rows of ``A`` with no matching column give no element.
    """
    left = a.select(*keys, "row_idx", F.col("col_idx").alias("_j"), F.col("val").alias("_a"))
    right = x.select(*keys, F.col("idx").alias("_j"), F.col("val").alias("_x"))
    return (
        left.join(right, [*keys, "_j"], "inner")
        .groupBy(*keys, "row_idx")
        .agg(F.sum(F.col("_a") * F.col("_x")).alias("val"))
        .withColumnRenamed("row_idx", "idx")
    )


def _inner_join(left: DataFrame, right: DataFrame, on: list[str], row: str, col: str, block_cells: int) -> DataFrame:
    """All pairs of cells that share the inner index, at most about ``block_cells ** 2`` for each join key.

    An index with more pairs has its cells hashed by ``row`` (left) and ``col``
    (right) into blocks of about ``block_cells``; every left block meets every right one.
    """
    heavy = (
        left.groupBy(*on).agg(F.count(F.lit(1)).alias("_l"))
        .join(right.groupBy(*on).agg(F.count(F.lit(1)).alias("_r")), on)
        .where(F.col("_l").cast("double") * F.col("_r") > float(block_cells) ** 2)
        .select(*on, *[F.ceil(F.col(c) / F.lit(block_cells)).alias(c) for c in ("_l", "_r")])
    )

    def blocks(side: DataFrame, key: str, own: str, other: str) -> DataFrame:
        count = lambda c: F.coalesce(c, F.lit(1))
        return side.join(heavy, on, "left").select(
            *side.columns,
            F.pmod(F.xxhash64(key), count(own)).alias(f"{own}_block"),
            F.explode(F.sequence(F.lit(0).cast("long"), count(other) - 1)).alias(f"{other}_block"),
        )

    return blocks(left, row, "_l", "_r").join(blocks(right, col, "_r", "_l"), [*on, "_l_block", "_r_block"])


def matmul(a: DataFrame, b: DataFrame, keys: Sequence[str] = (), block_cells: int = 5_000) -> DataFrame:
    """``C = A·B``, pairing A's column key with B's row key (never ``A·Bᵀ``)."""
    left = a.select(*keys, "row_idx", F.col("col_idx").alias("_j"), F.col("val").alias("_a"))
    right = b.select(*keys, F.col("row_idx").alias("_j"), F.col("col_idx").alias("_k"), F.col("val").alias("_b"))
    return (
        _inner_join(left, right, [*keys, "_j"], "row_idx", "_k", block_cells)
        .groupBy(*keys, "row_idx", "_k")
        .agg(F.sum(F.col("_a") * F.col("_b")).alias("val"))
        .withColumnRenamed("_k", "col_idx")
    )


def gram(a: DataFrame, keys: Sequence[str] = (), block_cells: int = 5_000) -> DataFrame:
    """``A·Aᵀ``: dot products of every pair of rows sharing a column key.

    Transpose first (``gram(matrix_transpose(A))``) to get ``Aᵀ·A``.  The
    result is a matrix ``row_idx, col_idx, val`` indexed by row keys of ``A``.
    """
    left = a.select(*keys, F.col("row_idx").alias("_a_row"), F.col("col_idx").alias("_j"), F.col("val").alias("_a"))
    right = a.select(*keys, F.col("row_idx").alias("_b_row"), F.col("col_idx").alias("_j"), F.col("val").alias("_b"))
    return (
        _inner_join(left, right, [*keys, "_j"], "_a_row", "_b_row", block_cells)
        .groupBy(*keys, "_a_row", "_b_row")
        .agg(F.sum(F.col("_a") * F.col("_b")).alias("val"))
        .select(*keys, F.col("_a_row").alias("row_idx"), F.col("_b_row").alias("col_idx"), "val")
    )


def _block_product(block: int, keys: Sequence[str]):
    """Task code: one output block pair ``(lo, hi)`` of ``M·Mᵀ`` from inner block ``k``."""

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        lo, hi, k = (int(pdf[c].iat[0]) for c in ("_lo", "_hi", "_k"))
        which = pdf["row_idx"].to_numpy() // block

        def dense(part: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
            rows, pos = np.unique(part["row_idx"].to_numpy(), return_inverse=True)
            d = np.zeros((len(rows), block))
            np.add.at(d, (pos, part["col_idx"].to_numpy() - k * block), part["val"].to_numpy())
            return rows, d

        rows_a, a = dense(pdf[which == lo])
        rows_b, b = dense(pdf[which == hi])
        p = a @ b.T
        i = np.repeat(rows_a, len(rows_b))
        j = np.tile(rows_b, len(rows_a))
        v = p.ravel()
        if lo != hi:
            i, j, v = np.concatenate([i, j]), np.concatenate([j, i]), np.concatenate([v, v])
        key_values = {c: np.full(len(v), pdf[c].iat[0]) for c in keys}
        return pd.DataFrame({**key_values, "row_idx": i, "col_idx": j, "val": v})

    return run


def dense_gram(a: DataFrame, order: str, keys: Sequence[str] = (), block: int = 256) -> DataFrame:
    """``A·Aᵀ`` of dense matrices by ``block × block`` tiles multiplied with NumPy.

    ``a``: ``[*keys,] row_idx, col_idx, val`` with indices in ``0 .. n-1`` and
    column ``order`` = ``n`` per key.  Every cell travels to the ``ceil(n / block)``
    output tile pairs that need it, grouped by ``(row tile, row tile, inner
    tile)``: a group holds at most ``2 * block**2`` cells whatever ``n`` is.
    Each group gives one partial tile (mirrored for off-diagonal pairs), and a
    keyed sum over inner tiles finishes the product.  Rows shuffled:
    ``n**3 / block`` instead of the ``n**3`` pairs of :func:`gram`.
    """
    tiles = F.floor((F.col(order) + F.lit(block - 1)) / F.lit(block)).cast("bigint")
    own = F.floor(F.col("row_idx") / F.lit(block)).cast("bigint")
    spread = a.select(
        *keys,
        "row_idx",
        "col_idx",
        "val",
        own.alias("_own"),
        F.floor(F.col("col_idx") / F.lit(block)).cast("bigint").alias("_k"),
        F.explode(F.sequence(F.lit(0).cast("bigint"), tiles - 1)).alias("_t"),
    ).select(
        *keys,
        "row_idx",
        "col_idx",
        "val",
        F.least("_own", "_t").alias("_lo"),
        F.greatest("_own", "_t").alias("_hi"),
        "_k",
    )
    key_fields = [f for f in a.schema.fields if f.name in keys]
    schema = StructType(
        [*key_fields, StructField("row_idx", LongType()), StructField("col_idx", LongType()), StructField("val", DoubleType())]
    )
    partial = spread.groupBy(*keys, "_lo", "_hi", "_k").applyInPandas(_block_product(block, list(keys)), schema)
    return partial.groupBy(*keys, "row_idx", "col_idx").agg(F.sum("val").alias("val"))


ship_by_value(__name__)
