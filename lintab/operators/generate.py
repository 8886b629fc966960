"""Reproducible random vectors and matrices generated on the executors.

Values come from :func:`lintab.functions.random.uniform_from_text`, a pure
function of ``(draw_key, i)`` or ``(draw_key, i, j)``, so the same request
gives the same numbers on every run and at every partition count.

Index ranges are produced in two levels: a request of length ``n`` becomes
``ceil(n / chunk)`` chunk rows, which are spread over the cluster before each
expands into at most ``chunk`` indices.  No single task or array ever holds a
whole long vector or large matrix.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lintab.functions.arith import as_column
from lintab.functions.random import matrix_key, uniform_from_text, vector_key
from lintab.operators.products import dense_gram

DEFAULT_CHUNK = 1 << 16


def spread_range(df: DataFrame, length, keys: Sequence[str], chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Every row of ``df`` repeated with ``id`` = 0 .. length - 1.

    Chunks are hash-distributed over ``defaultParallelism`` partitions before
    they expand, so a long range is generated by many tasks.
    """
    spark = df.sparkSession
    n = as_column(length).cast("bigint")
    n_chunks = F.floor((n + F.lit(chunk - 1)) / F.lit(chunk)).cast("bigint")
    chunks = df.withColumn("_n", n).withColumn(
        "_c",
        F.explode(F.when(n_chunks > 0, F.sequence(F.lit(0).cast("bigint"), n_chunks - 1)).otherwise(F.array().cast("array<bigint>"))),
    )
    parts = max(1, spark.sparkContext.defaultParallelism)
    spread = chunks.repartition(parts, *[F.col(k) for k in keys], F.col("_c"))
    lo = F.col("_c") * F.lit(chunk)
    hi = F.least(F.col("_n"), lo + F.lit(chunk)) - 1
    return spread.withColumn("id", F.explode(F.sequence(lo, hi))).drop("_c", "_n")


def _affine(u, scale, shift):
    s = F.coalesce(as_column(scale), F.lit(1.0)) if scale is not None else F.lit(1.0)
    t = F.coalesce(as_column(shift), F.lit(0.0)) if shift is not None else F.lit(0.0)
    return s * u + t


def random_vectors(
    specs: DataFrame,
    keys: Sequence[str] = ("spec_id",),
    n="n",
    draw_key="draw_key",
    scale=None,
    shift=None,
    chunk: int = DEFAULT_CHUNK,
) -> DataFrame:
    """``[*keys,] idx, val`` with ``val = scale * u('K:idx') + shift`` for each spec row.

    A null scale counts as 1 and a null shift as 0.
    """
    base = specs.select(
        *keys,
        as_column(n).alias("_len"),
        as_column(draw_key).alias("_key"),
        (F.lit(None).cast("double") if scale is None else as_column(scale)).alias("_scale"),
        (F.lit(None).cast("double") if shift is None else as_column(shift)).alias("_shift"),
    )
    cells = spread_range(base, F.col("_len"), keys, chunk)
    u = uniform_from_text(vector_key(F.col("_key"), F.col("id")))
    return cells.select(*keys, F.col("id").alias("idx"), _affine(u, F.col("_scale"), F.col("_shift")).alias("val"))


def random_matrices(
    specs: DataFrame,
    keys: Sequence[str] = ("spec_id",),
    n="n",
    draw_key="draw_key",
    scale=None,
    shift=None,
    chunk: int = DEFAULT_CHUNK,
) -> DataFrame:
    """``[*keys,] row_idx, col_idx, val``: all ``n*n`` cells, ``scale * u('K:i:j') + shift``."""
    base = specs.select(
        *keys,
        as_column(n).cast("bigint").alias("_order"),
        as_column(draw_key).alias("_key"),
        (F.lit(None).cast("double") if scale is None else as_column(scale)).alias("_scale"),
        (F.lit(None).cast("double") if shift is None else as_column(shift)).alias("_shift"),
    )
    cells = spread_range(base, F.col("_order") * F.col("_order"), keys, chunk)
    i = F.floor(F.col("id") / F.col("_order")).cast("bigint")
    j = F.pmod(F.col("id"), F.col("_order"))
    cells = cells.select(*keys, "_key", "_scale", "_shift", i.alias("row_idx"), j.alias("col_idx"))
    u = uniform_from_text(matrix_key(F.col("_key"), F.col("row_idx"), F.col("col_idx")))
    return cells.select(*keys, "row_idx", "col_idx", _affine(u, F.col("_scale"), F.col("_shift")).alias("val"))


def random_spd_matrices(
    specs: DataFrame,
    keys: Sequence[str] = ("spec_id",),
    n="n",
    draw_key="draw_key",
    scale=None,
    shift=None,
) -> DataFrame:
    """``scale * (M·Mᵀ) + shift`` for a random ``M`` per spec row.

    Symmetric; positive definite whenever ``M`` is invertible, ``scale > 0``
    and ``shift = 0``.  The shift reaches every cell.
    """
    params = specs.select(
        *keys,
        (F.lit(None).cast("double") if scale is None else as_column(scale)).alias("_scale"),
        (F.lit(None).cast("double") if shift is None else as_column(shift)).alias("_shift"),
    )
    orders = specs.select(*keys, as_column(n).cast("bigint").alias("_order"))
    m = random_matrices(specs, keys, n, draw_key).join(orders, list(keys), "inner")
    g = dense_gram(m, "_order", keys)
    return g.join(F.broadcast(params), list(keys), "inner").select(
        *keys, "row_idx", "col_idx", _affine(F.col("val"), F.col("_scale"), F.col("_shift")).alias("val")
    )


def _single(spark: SparkSession, n: int, seed: int) -> DataFrame:
    return spark.createDataFrame([(0, int(n), int(seed))], "_one int, n bigint, draw_key bigint")


def random_vector(spark: SparkSession, n: int, seed: int, scale: float = 1.0, shift: float = 0.0) -> DataFrame:
    """``n`` uniform values in ``[0, 1)`` (then scaled and shifted), indexed 0 .. n-1."""
    v = random_vectors(_single(spark, n, seed), ["_one"], scale=F.lit(float(scale)), shift=F.lit(float(shift)))
    return v.drop("_one")


def random_matrix(spark: SparkSession, n: int, seed: int, scale: float = 1.0, shift: float = 0.0) -> DataFrame:
    """``n × n`` uniform values in ``[0, 1)`` (then scaled and shifted)."""
    m = random_matrices(_single(spark, n, seed), ["_one"], scale=F.lit(float(scale)), shift=F.lit(float(shift)))
    return m.drop("_one")


def random_spd_matrix(spark: SparkSession, n: int, seed: int, scale: float = 1.0, shift: float = 0.0) -> DataFrame:
    """``scale * M·Mᵀ + shift`` for a random ``n × n`` matrix ``M``."""
    m = random_spd_matrices(_single(spark, n, seed), ["_one"], scale=F.lit(float(scale)), shift=F.lit(float(shift)))
    return m.drop("_one")
