"""Jobs around solve requests: validation, conjugate-gradient solves and diagnostics."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lintab.jobs.inputs import assembled, requested_matrices, vectors
from lintab.jobs.matrices import current_matrices
from lintab.plans.cg import SolveResult, cg_solve_many, true_residual_norms
from lintab.sources.tables import read_table

DEFAULT_TOL = 1e-6
DEFAULT_MAX_ITER = 100

REQUEST = ["request_id", "matrix_id", "rhs_vector_id", "x0_vector_id", "tol", "max_iter"]


def validated_requests(requests: DataFrame, cells: DataFrame, vecs: DataFrame) -> DataFrame:
    """Requests with defaults applied and ``reason`` set for invalid ones.

    The first reason that applies: ``unknown_matrix`` (no assembled cells),
    ``unknown_rhs``, ``unknown_x0`` (named but absent), ``bad_tol`` (tol <= 0).
    """
    matrices = cells.select("matrix_id").distinct().withColumn("_has_matrix", F.lit(True))
    vector_ids = vecs.select("vector_id").distinct()
    rhs_ids = vector_ids.select(F.col("vector_id").alias("rhs_vector_id"), F.lit(True).alias("_has_rhs"))
    x0_ids = vector_ids.select(F.col("vector_id").alias("x0_vector_id"), F.lit(True).alias("_has_x0"))
    tol = F.coalesce(F.col("tol"), F.lit(DEFAULT_TOL))
    reason = (
        F.when(F.col("_has_matrix").isNull(), F.lit("unknown_matrix"))
        .when(F.col("_has_rhs").isNull(), F.lit("unknown_rhs"))
        .when(F.col("x0_vector_id").isNotNull() & F.col("_has_x0").isNull(), F.lit("unknown_x0"))
        .when(~(tol > 0.0), F.lit("bad_tol"))
    )
    return (
        requests.select(*REQUEST)
        .join(matrices, "matrix_id", "left")
        .join(rhs_ids, "rhs_vector_id", "left")
        .join(x0_ids, "x0_vector_id", "left")
        .select(
            "request_id",
            "matrix_id",
            "rhs_vector_id",
            "x0_vector_id",
            tol.alias("tol"),
            F.coalesce(F.col("max_iter"), F.lit(DEFAULT_MAX_ITER)).cast("int").alias("max_iter"),
            reason.alias("reason"),
        )
    )


def solve_requests(
    spark: SparkSession, base: str, cells: DataFrame | None = None, state_dir: str | None = None
) -> tuple[DataFrame, SolveResult, DataFrame, DataFrame]:
    """Validate every request and solve the valid ones together.

    Returns ``(validated requests, solve result, cells, vectors)``; results
    are keyed by ``sid`` = ``request_id``.
    """
    cells = assembled(spark, base, only=requested_matrices(spark, base)) if cells is None else cells
    vecs = vectors(spark, base)
    checked = validated_requests(read_table(spark, base, "solve_requests"), cells, vecs)
    valid = checked.where(F.col("reason").isNull())
    systems = valid.select(F.col("request_id").alias("sid"), "matrix_id", "tol", "max_iter")
    rhs = valid.select(F.col("request_id").alias("sid"), F.col("rhs_vector_id").alias("vector_id")).join(
        vecs, "vector_id", "inner"
    ).select("sid", "idx", "val")
    starts = valid.where(F.col("x0_vector_id").isNotNull()).select(
        F.col("request_id").alias("sid"), F.col("x0_vector_id").alias("vector_id")
    ).join(vecs, "vector_id", "inner").select("sid", "idx", "val")
    result = cg_solve_many(systems, cells, rhs, starts, state_dir=state_dir)
    return checked, result, cells, rhs


def _solution(result: SolveResult) -> DataFrame:
    return result.solution.select(F.col("sid").alias("request_id"), "idx", "x")


def solve_requested_systems(spark: SparkSession, base: str, state_dir: str | None = None) -> DataFrame:
    """``request_id, idx, x``: the conjugate-gradient solution of every valid request."""
    _, result, _, _ = solve_requests(spark, base, state_dir=state_dir)
    return _solution(result)


def _status_table(checked: DataFrame, result: SolveResult, cells: DataFrame, rhs: DataFrame) -> DataFrame:
    systems = checked.where(F.col("reason").isNull()).select(F.col("request_id").alias("sid"), "matrix_id")
    residual = true_residual_norms(cells, systems, rhs, result.solution)
    solved = result.status.join(residual, "sid", "left").withColumnRenamed("sid", "request_id")
    return checked.select("request_id", "reason").join(solved, "request_id", "left").select(
        "request_id",
        F.when(F.col("reason").isNotNull(), F.lit("rejected")).otherwise(F.col("status")).alias("status"),
        "reason",
        F.col("iterations").cast("int").alias("iterations"),
        "residual_sq",
        "true_residual",
    )


def solve_status(spark: SparkSession, base: str, state_dir: str | None = None) -> DataFrame:
    """One row per request: status, reason, steps, final ``r·r`` and true residual norm."""
    checked, result, cells, rhs = solve_requests(spark, base, state_dir=state_dir)
    return _status_table(checked, result, cells, rhs)


def cg_trace(spark: SparkSession, base: str, state_dir: str | None = None) -> DataFrame:
    """Step-by-step ``alpha``, ``beta`` and ``r·r`` of every solve."""
    _, result, _, _ = solve_requests(spark, base, state_dir=state_dir)
    return result.trace.select(
        F.col("sid").alias("request_id"), F.col("iteration").cast("int"), "alpha", "beta", "residual_sq"
    )


def run_solve_requests(spark: SparkSession, base: str, out: str, state_dir: str | None = None, cells: DataFrame | None = None) -> None:
    """Write ``solutions``, ``status`` and ``trace`` tables under ``out``.

    With a ``state_dir`` from a stopped run, the solve resumes where it stopped.
    """
    checked, result, cells, rhs = solve_requests(spark, base, cells=cells, state_dir=state_dir)
    _solution(result).write.mode("overwrite").parquet(os.path.join(out, "solutions"))
    _status_table(checked, result, cells, rhs).write.mode("overwrite").parquet(os.path.join(out, "status"))
    result.trace.withColumnRenamed("sid", "request_id").write.mode("overwrite").parquet(os.path.join(out, "trace"))


def _updated_cells(spark: SparkSession, base: str) -> DataFrame:
    return current_matrices(spark, base, only=requested_matrices(spark, base))


def solve_updated_systems(spark: SparkSession, base: str, state_dir: str | None = None) -> DataFrame:
    """Solutions of every valid request against the matrices with cell edits applied."""
    _, result, _, _ = solve_requests(spark, base, cells=_updated_cells(spark, base), state_dir=state_dir)
    return _solution(result)


def run_solve_updated_systems(spark: SparkSession, base: str, out: str, state_dir: str | None = None) -> None:
    """``run_solve_requests`` against the matrices with cell edits applied."""
    run_solve_requests(spark, base, out, state_dir, cells=_updated_cells(spark, base))


def residual_norm(spark: SparkSession, base: str) -> DataFrame:
    """``‖A·x0 - b‖`` per request whose matrix, right-hand side and named start exist."""
    cells = assembled(spark, base, only=requested_matrices(spark, base))
    vecs = vectors(spark, base)
    checked = validated_requests(read_table(spark, base, "solve_requests"), cells, vecs)
    ok = checked.where(F.col("reason").isNull() | (F.col("reason") == "bad_tol"))
    systems = ok.select(F.col("request_id").alias("sid"), "matrix_id")
    rhs = ok.select(F.col("request_id").alias("sid"), F.col("rhs_vector_id").alias("vector_id")).join(
        vecs, "vector_id", "inner"
    ).select("sid", "idx", "val")
    x0 = ok.select(F.col("request_id").alias("sid"), F.col("x0_vector_id").alias("vector_id")).join(
        vecs, "vector_id", "inner"
    ).select("sid", "idx", F.col("val").alias("x"))
    norms = true_residual_norms(cells, systems, rhs, x0)
    return systems.join(norms, "sid", "left").select(
        F.col("sid").alias("request_id"), F.coalesce("true_residual", F.lit(0.0)).alias("residual_norm")
    )


def index_mismatch_report(spark: SparkSession, base: str) -> DataFrame:
    """Per request: right-hand side keys without an equation, equations without a
    right-hand side, and start-vector keys outside the matrix."""
    requests = read_table(spark, base, "solve_requests").select("request_id", "matrix_id", "rhs_vector_id", "x0_vector_id")
    cells = assembled(spark, base, only=requested_matrices(spark, base))
    vecs = vectors(spark, base).select("vector_id", "idx")
    rows = cells.select("matrix_id", F.col("row_idx").alias("idx")).distinct()
    keys = rows.union(cells.select("matrix_id", F.col("col_idx").alias("idx"))).distinct()

    b = requests.join(vecs.withColumnRenamed("vector_id", "rhs_vector_id"), "rhs_vector_id", "inner")
    rhs_only = b.join(rows, ["matrix_id", "idx"], "left_anti").groupBy("request_id").agg(
        F.count(F.lit(1)).alias("rhs_only")
    )
    a_rows = requests.join(rows, "matrix_id", "inner")
    no_rhs = a_rows.join(
        vecs.withColumnRenamed("vector_id", "rhs_vector_id"), ["rhs_vector_id", "idx"], "left_anti"
    ).groupBy("request_id").agg(F.count(F.lit(1)).alias("rows_without_rhs"))
    x0 = requests.where(F.col("x0_vector_id").isNotNull()).join(
        vecs.withColumnRenamed("vector_id", "x0_vector_id"), "x0_vector_id", "inner"
    )
    outside = x0.join(keys, ["matrix_id", "idx"], "left_anti").groupBy("request_id").agg(
        F.count(F.lit(1)).alias("x0_outside")
    )
    return (
        requests.select("request_id")
        .join(rhs_only, "request_id", "left")
        .join(no_rhs, "request_id", "left")
        .join(outside, "request_id", "left")
        .select(
            "request_id",
            F.coalesce("rhs_only", F.lit(0)).cast("bigint").alias("rhs_only"),
            F.coalesce("rows_without_rhs", F.lit(0)).cast("bigint").alias("rows_without_rhs"),
            F.coalesce("x0_outside", F.lit(0)).cast("bigint").alias("x0_outside"),
        )
    )


def requests_by_requester(spark: SparkSession, base: str) -> DataFrame:
    """Requests, distinct systems and resubmissions per normalized requester."""
    requester = F.lower(F.regexp_replace(F.col("requested_by"), r"^\s+|\s+$", ""))
    requests = read_table(spark, base, "solve_requests").withColumn("requester", requester)
    system = ["matrix_id", "rhs_vector_id", "x0_vector_id", "tol", "max_iter"]
    per_system = requests.groupBy("requester", *system).agg(
        F.count(F.lit(1)).alias("_n"), F.min("requested_at").alias("_first"), F.max("requested_at").alias("_last")
    )
    return per_system.groupBy("requester").agg(
        F.sum("_n").alias("requests"),
        F.count(F.lit(1)).alias("distinct_systems"),
        (F.sum("_n") - F.count(F.lit(1))).alias("resubmissions"),
        F.min("_first").alias("first_at"),
        F.max("_last").alias("last_at"),
    )

