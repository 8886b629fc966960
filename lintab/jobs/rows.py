"""Jobs over regression rows (``row_arrays``): cells, quality reports and least squares."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lintab.functions.arith import is_finite
from lintab.operators.dense import dense_dot, row_normal_equations
from lintab.session import new_work_dir
from lintab.sources.rows import complete_rows, has_null_element, latest_rows, row_cells
from lintab.sources.tables import read_table
from lintab.udf import ship_by_value

ship_by_value(__name__)


def load_row_matrices(spark: SparkSession, base: str) -> DataFrame:
    """Cells of every complete winning row, one per array position."""
    return row_cells(complete_rows(read_table(spark, base, "row_arrays")))


def quarantined_rows(spark: SparkSession, base: str) -> DataFrame:
    """Winning rows refused by the cell conversion (null array or null element)."""
    rows = latest_rows(read_table(spark, base, "row_arrays"))
    return rows.where(F.col("vals").isNull() | has_null_element()).select("matrix_id", "row_idx")


def run_load_row_matrices(spark: SparkSession, base: str, cells: str, quarantine: str) -> None:
    load_row_matrices(spark, base).write.mode("overwrite").parquet(cells)
    quarantined_rows(spark, base).write.mode("overwrite").parquet(quarantine)


def ragged_rows_report(spark: SparkSession, base: str) -> DataFrame:
    """Winning rows with a null array, a null element, or a length off the usual width.

    The width of a data set is its most common array length, ties to the
    larger length: a count per (data set, length) and a ``max`` over
    ``(count, length)``, both aggregated before any shuffle.
    """
    rows = latest_rows(read_table(spark, base, "row_arrays")).withColumn("length", F.size("vals"))
    rows = rows.withColumn("length", F.when(F.col("vals").isNull(), F.lit(None)).otherwise(F.col("length")))
    widths = (
        rows.where(F.col("vals").isNotNull())
        .groupBy("matrix_id", "length")
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy("matrix_id")
        .agg(F.max(F.struct("_n", "length")).alias("_w"))
        .select("matrix_id", F.col("_w.length").alias("width"))
    )
    problem = (
        F.when(F.col("vals").isNull(), "null_array")
        .when(has_null_element(), "null_element")
        .when(F.col("length") < F.col("width"), "short")
        .when(F.col("length") > F.col("width"), "long")
    )
    return (
        rows.join(widths, "matrix_id", "left")
        .select("matrix_id", "row_idx", problem.alias("problem"), F.col("length").cast("int"), F.col("width").cast("int"))
        .where(F.col("problem").isNotNull())
    )


def fit_rows(spark: SparkSession, base: str) -> DataFrame:
    """Complete winning rows with a label: the rows a least-squares fit uses."""
    return complete_rows(read_table(spark, base, "row_arrays")).where(F.col("label").isNotNull())


def finite_fit_rows(spark: SparkSession, base: str) -> DataFrame:
    """``fit_rows`` without rows that hold NaN or an infinite value, which would spoil a whole fit."""
    return fit_rows(spark, base).where(is_finite("label") & ~F.exists("vals", lambda v: ~is_finite(v)))


def normal_equations(spark: SparkSession, base: str) -> DataFrame:
    """``Xᵀ·X`` (part 'gram') and ``Xᵀ·y`` (part 'rhs') of every regression data set."""
    ne = row_normal_equations(fit_rows(spark, base))
    return ne.select("matrix_id", "part", "i", "j", "val")


def feature_cosine_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Cosine similarity of every ordered pair of non-zero feature columns."""
    rows = complete_rows(read_table(spark, base, "row_arrays"))
    g = row_normal_equations(rows, label=None)
    diag = g.where(F.col("i") == F.col("j")).select("matrix_id", "i", F.col("val").alias("_d"))
    a = diag.withColumnRenamed("i", "col_a").withColumnRenamed("_d", "_da")
    b = diag.withColumnRenamed("i", "col_b").withColumnRenamed("_d", "_db")
    pairs = g.select("matrix_id", F.col("i").alias("col_a"), F.col("j").alias("col_b"), "val")
    joined = pairs.join(a, ["matrix_id", "col_a"]).join(b, ["matrix_id", "col_b"])
    cosine = F.when(F.col("col_a") == F.col("col_b"), F.lit(1.0)).otherwise(
        F.col("val") / F.sqrt(F.col("_da") * F.col("_db"))
    )
    return joined.where((F.col("_da") > 0) & (F.col("_db") > 0)).select(
        "matrix_id", "col_a", "col_b", cosine.alias("cosine")
    )


# --- least squares --------------------------------------------------------

#: Rows of one block, which a single task factors.
BLOCK_ROWS = 20_000
#: Factors combined at a time.
FAN_IN = 32

_FACTOR_SCHEMA = "matrix_id long, block long, width int, n long, factor binary"


def _triangle(table: np.ndarray, first: pd.Series, block: int, n: int) -> pd.DataFrame:
    """The triangular QR factor of ``table``: all that a least-squares fit needs to know of its rows."""
    factor = np.linalg.qr(table, mode="r")
    return pd.DataFrame({"matrix_id": [first["matrix_id"]], "block": [block], "width": [first["width"]], "n": [n], "factor": [factor.tobytes()]})


def _factor_rows(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
    first = pdf.iloc[0]
    table = np.zeros((len(pdf), first["width"] + 1))
    for row, vals in zip(table, pdf["vals"]):
        row[: len(vals)] = vals
    table[:, -1] = pdf["label"]
    return _triangle(table, first, key[1], len(pdf))


def _read_factor(factor: bytes, width: int) -> np.ndarray:
    return np.frombuffer(factor).reshape(-1, width + 1)


def _combine_factors(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
    first = pdf.iloc[0]
    table = np.concatenate([_read_factor(f, first["width"]) for f in pdf["factor"]])
    return _triangle(table, first, key[1], int(pdf["n"].sum()))


def _solve_factors(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in parts:
        for row in pdf.itertuples():
            table = _read_factor(row.factor, row.width)
            precision = np.finfo(float).eps * max(row.n, row.width)
            weights = np.linalg.lstsq(table[:, :-1], table[:, -1], rcond=precision)[0]
            yield pd.DataFrame({"matrix_id": row.matrix_id, "j": np.arange(row.width), "weight": weights})


def _row_blocks(rows: DataFrame, folds: int = 1) -> tuple[DataFrame, DataFrame]:
    """The rows with their data set's ``width`` and a ``block`` of bounded size, and ``matrix_id, width, blocks``.

    The remainder of ``block`` by ``folds`` is that of ``row_idx``.
    """
    blocks = F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).alias("blocks")
    sizes = rows.groupBy("matrix_id").agg(F.max(F.size("vals")).alias("width"), blocks).where("width > 0")
    block = (F.pmod(F.xxhash64("row_idx"), "blocks") * folds + F.pmod("row_idx", F.lit(folds))).alias("block")
    return rows.join(sizes, "matrix_id").select("matrix_id", "row_idx", "width", "vals", "label", block), sizes


def _factors(dealt: DataFrame, sizes: DataFrame, folds: int = 1) -> DataFrame:
    """One triangular QR factor of ``[X | label]`` for each data set and fold, which ``block`` then names."""
    factors = dealt.drop("row_idx").groupBy("matrix_id", "block").applyInPandas(_factor_rows, _FACTOR_SCHEMA)
    most = sizes.agg(F.max("blocks")).first()[0] or 0
    while most > 1:
        upper = (F.floor(F.col("block") / (folds * FAN_IN)) * folds + F.pmod("block", F.lit(folds))).alias("upper")
        factors = factors.groupBy("matrix_id", upper).applyInPandas(_combine_factors, _FACTOR_SCHEMA)
        most = -(-most // FAN_IN)
    return factors


def least_squares_weights(rows: DataFrame) -> DataFrame:
    """``matrix_id, j, weight`` minimizing ``sum (X·w - label)**2`` per data set.

    Bounded blocks of rows ``[X | label]`` are reduced to triangular QR factors,
    which are combined in levels until each data set has one.  The matrix is
    never squared, so features of very different scales and nearly equal
    features keep their digits.  Of several minimizers the shortest is taken.
    Short rows count as having zeros at their end.
    """
    return _factors(*_row_blocks(rows)).mapInPandas(_solve_factors, "matrix_id long, j long, weight double")


def least_squares_fit(spark: SparkSession, base: str) -> DataFrame:
    return least_squares_weights(finite_fit_rows(spark, base))


def run_least_squares_fit(spark: SparkSession, base: str, weights: str) -> None:
    """Write the fitted weights, keyed by ``matrix_id`` and ``j``."""
    least_squares_fit(spark, base).write.mode("overwrite").parquet(weights)


def _influence_of_block(rows: pd.DataFrame, factor: pd.DataFrame) -> pd.DataFrame:
    """Residual and leverage of a block's rows.

    With ``R = U·S·Vᵀ`` for the factor of columns scaled to length 1, the rows of
    ``X·V/S`` are orthonormal coordinates, so a row's leverage is its squared
    length there.  Directions without weight, from dependent columns, are left out.
    """
    if rows.empty or factor.empty:
        return pd.DataFrame({"matrix_id": [], "row_idx": [], "residual": [], "leverage": [], "rank": []})
    width, n = int(factor["width"][0]), int(factor["n"][0])
    table = _read_factor(factor["factor"][0], width)
    scale = np.linalg.norm(table[:, :-1], axis=0)
    scale[scale == 0] = 1
    u, s, vt = np.linalg.svd(table[:, :-1] / scale, full_matrices=False)
    kept = s > np.finfo(float).eps * max(n, width) * max(s.max(initial=0), np.finfo(float).tiny)
    x = np.zeros((len(rows), width))
    for row, vals in zip(x, rows["vals"]):
        row[: len(vals)] = vals
    places = (x / scale) @ (vt[kept].T / s[kept])
    residual = rows["label"].to_numpy() - places @ (u[:, kept].T @ table[:, -1])
    leverage = np.minimum((places**2).sum(axis=1), 1.0)
    return pd.DataFrame({"matrix_id": rows["matrix_id"], "row_idx": rows["row_idx"], "residual": residual, "leverage": leverage, "rank": int(kept.sum())})


def row_influence(rows: DataFrame) -> DataFrame:
    """``matrix_id, row_idx, residual, leverage, distance``: how strongly each row pulls its data set's least-squares fit.

    ``leverage`` is how much a row's own label moves its prediction.  ``distance``
    (Cook's) joins it with the residual; it is null where the fit leaves nothing
    to compare with: as many independent features as rows, a row that alone
    decides its prediction, or a perfect fit.
    """
    dealt, sizes = _row_blocks(rows)
    factors = _factors(dealt, sizes).select("matrix_id", "width", "n", "factor").join(sizes.select("matrix_id", "blocks"), "matrix_id")
    copies = factors.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    schema = "matrix_id long, row_idx long, residual double, leverage double, rank long"
    key = ["matrix_id", "block"]
    path = os.path.join(new_work_dir(rows.sparkSession, "influence"), "rows")
    dealt.groupBy(*key).cogroup(copies.groupBy(*key)).applyInPandas(_influence_of_block, schema).write.parquet(path)
    placed = rows.sparkSession.read.schema(schema).parquet(path)

    spread = dealt.groupBy("matrix_id").agg(F.sum(F.col("label") * F.col("label")).alias("size"))
    sums = placed.groupBy("matrix_id").agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("residual") * F.col("residual")).alias("sse")).join(spread, "matrix_id")
    e, h, p = F.col("residual"), F.col("leverage"), F.col("rank")
    told = (F.col("n") > p) & (p > 0) & (h < 1 - 1e-9) & (F.col("sse") > 1e-18 * F.col("size"))
    distance = F.when(told, e * e * h / (p * (F.col("sse") / (F.col("n") - p)) * (1 - h) * (1 - h)))
    fitted = placed.join(sums, "matrix_id").select("matrix_id", "row_idx", "residual", "leverage", distance.alias("distance"))
    # Data sets without any feature have no factor; nothing predicts their labels.
    bare = rows.groupBy("matrix_id").agg(F.max(F.size("vals")).alias("width")).where("width = 0")
    unfitted = rows.join(bare, "matrix_id", "left_semi").select("matrix_id", "row_idx", F.col("label").cast("double"), F.lit(0.0), F.lit(None).cast("double"))
    return fitted.union(unfitted)


def regression_row_influence(spark: SparkSession, base: str) -> DataFrame:
    """Residual, leverage and Cook's distance of every row that a data set's fit uses."""
    return row_influence(finite_fit_rows(spark, base))


# --- ridge regression ---------------------------------------------------------

PENALTIES = (0.01, 0.1, 1.0, 10.0, 100.0, 1000.0)
FOLDS = 5
#: Errors this close, relative to the smallest, count as equal.
_TIE = 1e-9

_RIDGE_SCHEMA = "matrix_id long, penalty double, cv_mse double, chosen boolean, weights array<double>"


def _ridge_weights(tables: list[np.ndarray], width: int) -> np.ndarray:
    """One column of weights for each penalty, from the stacked factors of the rows to fit."""
    if not tables:
        return np.zeros((width, len(PENALTIES)))
    table = np.concatenate(tables)
    u, s, vt = np.linalg.svd(table[:, :-1], full_matrices=False)
    shrunk = s[:, None] / (s[:, None] ** 2 + np.array(PENALTIES))
    return vt.T @ (shrunk * (u.T @ table[:, -1])[:, None])


def _choose_penalty(pdf: pd.DataFrame) -> pd.DataFrame:
    """Errors of every penalty on rows it was not fitted on, and the weights of the best one.

    A fold's factor keeps the length of ``X·w - label`` for every ``w``, so the
    errors on its rows are read off the factor.
    """
    width = int(pdf["width"].iloc[0])
    tables = [_read_factor(f, width) for f in pdf["factor"]]
    errors = np.zeros(len(PENALTIES))
    for i, held_out in enumerate(tables):
        weights = _ridge_weights(tables[:i] + tables[i + 1 :], width)
        errors += ((held_out[:, :-1] @ weights - held_out[:, -1:]) ** 2).sum(axis=0)
    errors /= pdf["n"].sum()
    best = int(np.flatnonzero(errors <= errors.min() * (1 + _TIE))[-1])
    chosen = np.arange(len(PENALTIES)) == best
    refitted = _ridge_weights(tables, width)[:, best]
    return pd.DataFrame({"matrix_id": pdf["matrix_id"].iloc[0], "penalty": PENALTIES, "cv_mse": errors, "chosen": chosen, "weights": [refitted if c else None for c in chosen]})


def ridge_penalties(rows: DataFrame) -> DataFrame:
    """``matrix_id, penalty, cv_mse, chosen, weights``: how well each ridge penalty predicts unseen rows.

    A row's fold is its ``row_idx`` modulo ``FOLDS``; its error comes from
    weights fitted without that fold.  The rows are read once, into one QR factor
    for each fold; all penalties share one decomposition.  ``weights``, refitted on all
    rows, are given for the chosen penalty: the best, or the largest of equally good ones.
    """
    found = _factors(*_row_blocks(rows, FOLDS), FOLDS).groupBy("matrix_id").applyInPandas(_choose_penalty, _RIDGE_SCHEMA)
    # Without any feature every penalty predicts 0.
    bare = rows.groupBy("matrix_id").agg(F.max(F.size("vals")).alias("width"), F.avg(F.col("label") * F.col("label")).alias("cv_mse"))
    penalty = F.explode(F.array(*map(F.lit, PENALTIES))).alias("penalty")
    unfitted = bare.where("width = 0").select("matrix_id", penalty, "cv_mse")
    last = F.col("penalty") == max(PENALTIES)
    return found.union(unfitted.select("*", last, F.when(last, F.array().cast("array<double>"))))


def choose_ridge_penalty(spark: SparkSession, base: str) -> DataFrame:
    """Cross-validated error of every ridge penalty for each regression data set, with the best one marked."""
    return ridge_penalties(finite_fit_rows(spark, base)).drop("weights")


def run_choose_ridge_penalty(spark: SparkSession, base: str, penalties: str, weights: str) -> None:
    """Write the penalties with their errors, and the weights refitted with the chosen one by ``matrix_id`` and ``j``."""
    path = os.path.join(new_work_dir(spark, "ridge"), "penalties")
    ridge_penalties(finite_fit_rows(spark, base)).write.parquet(path)
    found = spark.read.schema(_RIDGE_SCHEMA).parquet(path)
    found.drop("weights").write.mode("overwrite").parquet(penalties)
    refitted = found.where("chosen").select("matrix_id", F.posexplode("weights").alias("j", "weight"))
    refitted.select("matrix_id", F.col("j").cast("long"), "weight").write.mode("overwrite").parquet(weights)


def _weight_arrays(weights: DataFrame) -> DataFrame:
    """One array of weights per data set, in position order (k values, bounded by the feature count)."""
    return weights.groupBy("matrix_id").agg(
        F.sort_array(F.collect_list(F.struct("j", "weight"))).alias("_w")
    ).select("matrix_id", F.col("_w.weight").alias("weights"))


def least_squares_predictions(spark: SparkSession, base: str) -> DataFrame:
    """Prediction of every complete row (labelled or not) from its data set's weights."""
    weights = _weight_arrays(least_squares_fit(spark, base))
    rows = complete_rows(read_table(spark, base, "row_arrays"))
    return rows.join(weights, "matrix_id", "inner").select(
        "matrix_id", "row_idx", dense_dot("vals", "weights").alias("prediction"), "label"
    )


def least_squares_fit_quality(spark: SparkSession, base: str) -> DataFrame:
    """Rows used, root-mean-square error and R² of each data set's fit."""
    rows = finite_fit_rows(spark, base)
    weights = _weight_arrays(least_squares_weights(rows))
    scored = rows.join(weights, "matrix_id", "inner").select(
        "matrix_id", "label", (dense_dot("vals", "weights") - F.col("label")).alias("_e")
    )
    means = scored.groupBy("matrix_id").agg(F.avg("label").alias("_mean"))
    stats = (
        scored.join(means, "matrix_id")
        .groupBy("matrix_id")
        .agg(
            F.count(F.lit(1)).alias("n_used"),
            F.sum(F.col("_e") * F.col("_e")).alias("_sse"),
            F.sum((F.col("label") - F.col("_mean")) * (F.col("label") - F.col("_mean"))).alias("_sst"),
            (F.min("label") < F.max("label")).alias("_varied"),
        )
    )
    return stats.select(
        "matrix_id",
        "n_used",
        F.sqrt(F.col("_sse") / F.col("n_used")).alias("rmse"),
        F.when(F.col("_varied"), 1.0 - F.col("_sse") / F.col("_sst")).alias("r2"),
    )
