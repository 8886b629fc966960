"""Reproducible random test data from ``random_specs``, and random systems built and solved from specs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lintab.operators.generate import random_matrices, random_spd_matrices, random_vectors
from lintab.plans.cg import cg_solve_many, true_residual_norms
from lintab.session import new_work_dir
from lintab.sources.cells import normalized_kind
from lintab.sources.tables import read_table

DEMO_TOL = 1e-6
DEMO_MAX_ITER = 100


def specs_of_kind(spark: SparkSession, base: str, kind: str) -> DataFrame:
    return read_table(spark, base, "random_specs").where(normalized_kind() == F.lit(kind))


def random_vectors_from_specs(spark: SparkSession, base: str) -> DataFrame:
    specs = specs_of_kind(spark, base, "vector")
    return random_vectors(specs, ["spec_id"], scale="vector_scale", shift="vector_shift")


def random_matrices_from_specs(spark: SparkSession, base: str) -> DataFrame:
    specs = specs_of_kind(spark, base, "matrix")
    return random_matrices(specs, ["spec_id"], scale="matrix_scale", shift="matrix_shift")


def random_spd_from_specs(spark: SparkSession, base: str) -> DataFrame:
    specs = specs_of_kind(spark, base, "spd")
    return random_spd_matrices(specs, ["spec_id"], scale="matrix_scale", shift="matrix_shift")


def demo_random_system(spark: SparkSession, base: str, work_dir: str | None = None) -> DataFrame:
    """Generate each 'system' spec's ``A = scale·M·Mᵀ + shift`` and ``b``, solve by
    conjugate gradient from zero and report status, steps and ``‖A·x - b‖``.

    The generated matrices are written once under ``work_dir`` (a fresh
    folder under ``spark.checkpoint.dir`` by default) so the solver and the
    residual check read them instead of regenerating them.
    """
    root = work_dir or new_work_dir(spark, "demo")
    specs = specs_of_kind(spark, base, "system")
    a_path = os.path.join(root, "matrices")
    b_path = os.path.join(root, "rhs")
    random_spd_matrices(specs, ["spec_id"], scale="matrix_scale", shift="matrix_shift").withColumnRenamed(
        "spec_id", "matrix_id"
    ).write.mode("overwrite").parquet(a_path)
    random_vectors(specs, ["spec_id"], scale="vector_scale", shift="vector_shift").withColumnRenamed(
        "spec_id", "sid"
    ).write.mode("overwrite").parquet(b_path)
    cells = spark.read.parquet(a_path)
    rhs = spark.read.parquet(b_path)
    systems = specs.select(
        F.col("spec_id").alias("sid"),
        F.col("spec_id").alias("matrix_id"),
        F.lit(DEMO_TOL).alias("tol"),
        F.lit(DEMO_MAX_ITER).alias("max_iter"),
    )
    result = cg_solve_many(systems, cells, rhs, state_dir=os.path.join(root, "solve"))
    residual = true_residual_norms(cells, systems, rhs, result.solution)
    return result.status.join(residual, "sid", "left").select(
        F.col("sid").alias("spec_id"),
        "status",
        F.col("iterations").cast("int"),
        F.col("true_residual").alias("residual_norm"),
    )


def random_system_factors(specs: DataFrame) -> DataFrame:
    """Cells ``matrix_id, row_idx, col_idx, val, weight`` of ``N``, with ``N·W·Nᵀ`` the matrix of each spec.

    ``N = [M | 1 | I]``: the random matrix weighs ``matrix_scale``, a column of ones
    (key -1) brings ``matrix_shift`` to every cell, and unit columns (keys from
    ``n``) bring ``diagonal_shift`` to the diagonal.
    """
    weigh = lambda name, default: F.coalesce(name, F.lit(default)).alias("weight")
    drawn = random_matrices(specs, ["spec_id"]).join(specs.select("spec_id", weigh("matrix_scale", 1.0)), "spec_id")
    keys = specs.select("spec_id", "n", "draw_key", "matrix_shift", "diagonal_shift")
    rows = random_vectors(keys, ["spec_id"]).select("spec_id", "idx").join(keys, "spec_id")
    ones = rows.select("spec_id", "idx", F.lit(-1).cast("long"), F.lit(1.0), weigh("matrix_shift", 0.0))
    units = rows.select("spec_id", "idx", F.col("idx") + F.col("n"), F.lit(1.0), weigh("diagonal_shift", 0.0))
    return drawn.select("spec_id", "row_idx", "col_idx", "val", "weight").union(ones).union(units).withColumnRenamed("spec_id", "matrix_id")


def factored_cells(factors: DataFrame) -> DataFrame:
    """``[[0, N·W], [Nᵀ, 0]]``, whose square holds ``N·W·Nᵀ``; column key ``j`` of ``N`` becomes ``-2 - j``."""
    column = -2 - F.col("col_idx")
    there = factors.select("matrix_id", "row_idx", column.alias("col_idx"), (F.col("val") * F.col("weight")).alias("val"))
    return there.union(factors.select("matrix_id", column, "row_idx", "val"))


def solve_random_systems(specs: DataFrame) -> DataFrame:
    """``spec_id, n, status, iterations, residual_norm`` of the random system of every spec with unknowns.

    A step costs as much as the random matrix has cells: its product with its own
    transpose is never formed.
    """
    spark = specs.sparkSession
    root = new_work_dir(spark, "random-systems")
    specs = specs.where("n >= 1")
    random_system_factors(specs).write.parquet(os.path.join(root, "factors"))
    random_vectors(specs, ["spec_id"], scale="vector_scale", shift="vector_shift").withColumnRenamed("spec_id", "sid").write.parquet(os.path.join(root, "rhs"))
    factors = spark.read.parquet(os.path.join(root, "factors"))
    rhs = spark.read.parquet(os.path.join(root, "rhs"))
    systems = specs.select(F.col("spec_id").alias("sid"), F.col("spec_id").alias("matrix_id"), F.lit(DEMO_TOL).alias("tol"), F.lit(DEMO_MAX_ITER).alias("max_iter"))
    result = cg_solve_many(systems, factored_cells(factors), rhs, state_dir=os.path.join(root, "solve"), factored=True)
    x = result.solution.select(F.col("sid").alias("matrix_id"), F.col("idx").alias("row_idx"), "x")
    inner = factors.join(x, ["matrix_id", "row_idx"]).groupBy("matrix_id", "col_idx").agg(F.sum(F.col("val") * F.col("weight") * F.col("x")).alias("q"))
    found = factors.join(inner, ["matrix_id", "col_idx"]).groupBy(F.col("matrix_id").alias("sid"), F.col("row_idx").alias("idx")).agg(F.sum(F.col("val") * F.col("q")).alias("ax"))
    off = F.coalesce("ax", F.lit(0.0)) - F.col("val")
    norms = rhs.join(found, ["sid", "idx"], "left").groupBy("sid").agg(F.sqrt(F.sum(off * off)).alias("residual_norm"))
    told = result.status.join(norms, "sid").withColumnRenamed("sid", "spec_id").join(specs.select("spec_id", "n"), "spec_id")
    return told.select("spec_id", F.col("n").cast("long"), "status", F.col("iterations").cast("int"), "residual_norm")


def solve_from_random_specs(spark: SparkSession, base: str) -> DataFrame:
    """Generate and solve the random system of every row of ``system_specs``."""
    return solve_random_systems(read_table(spark, base, "system_specs"))
