"""Jobs over assembled matrices: assembly, arithmetic, products and profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lintab.functions.arith import greatest_of
from lintab.jobs.inputs import assembled, assembled_of_kind, requested_matrices
from lintab.operators import elementwise as ew
from lintab.operators import products, reductions
from lintab.operators.sinks import matrix_to_rows
from lintab.sources.cells import (
    CELL_KEY,
    STORED_CELLS,
    assemble_cells,
    normalized_kind,
    quarantined_cell_records,
    valid_cell_condition,
    valid_cell_records,
    write_matrix_store,
)
from lintab.sources.tables import read_table

MATRIX_COLUMNS = ["matrix_id", "row_idx", "col_idx", "val"]


# --- assembly -------------------------------------------------------------


def assemble_matrices(spark: SparkSession, base: str) -> DataFrame:
    """Assembled cells with ``n_records``, the distinct records summed into each."""
    return assembled(spark, base, with_counts=True).select(*MATRIX_COLUMNS, "n_records")


def quarantine_cell_records(spark: SparkSession, base: str) -> DataFrame:
    """Refused cell records with the first reason that applies."""
    return quarantined_cell_records(read_table(spark, base, "cell_records"))


def run_assembly(spark: SparkSession, base: str, store: str, quarantine: str) -> None:
    """Assemble every matrix into the store and write the refused records beside it.

    Re-running replaces the matrices it assembles (dynamic partition
    overwrite) and the quarantine table.
    """
    records = read_table(spark, base, "cell_records")
    write_matrix_store(assemble_cells(records, with_counts=True), store)
    quarantined_cell_records(records).write.mode("overwrite").parquet(quarantine)


# --- element-wise ---------------------------------------------------------


def matrix_transpose(spark: SparkSession, base: str) -> DataFrame:
    return ew.matrix_transpose(assembled(spark, base)).select(*MATRIX_COLUMNS)


def matrix_add_scalar(spark: SparkSession, base: str, k: float = 2.0) -> DataFrame:
    return ew.matrix_add_scalar(assembled(spark, base), k)


def matrix_sub_scalar(spark: SparkSession, base: str, k: float = 2.0) -> DataFrame:
    return ew.matrix_sub_scalar(assembled(spark, base), k)


def matrix_mul_scalar(spark: SparkSession, base: str, k: float = 2.0) -> DataFrame:
    return ew.matrix_mul_scalar(assembled(spark, base), k)


def matrix_div_scalar(spark: SparkSession, base: str, k: float = 2.0) -> DataFrame:
    return ew.matrix_div_scalar(assembled(spark, base), k)


def matrix_map_scalar(spark: SparkSession, base: str, k: float = 0.0) -> DataFrame:
    """Clip negative cells to ``k`` (0.0) with the binary function ``greatest``."""
    return ew.matrix_map_scalar(assembled(spark, base), greatest_of, k)


# --- reductions -----------------------------------------------------------


def matrix_size(spark: SparkSession, base: str) -> DataFrame:
    return reductions.matrix_size(assembled(spark, base), ["matrix_id"])


def row_sums(spark: SparkSession, base: str) -> DataFrame:
    return reductions.row_sums(assembled(spark, base), ["matrix_id"])


def column_sums(spark: SparkSession, base: str) -> DataFrame:
    return reductions.column_sums(assembled(spark, base), ["matrix_id"])


def frobenius_norms(spark: SparkSession, base: str) -> DataFrame:
    return reductions.frobenius_norm(assembled(spark, base), ["matrix_id"])


def top_heavy_rows(spark: SparkSession, base: str, top: int = 5) -> DataFrame:
    """The ``top`` rows with most stored cells per matrix, ties to the smaller row key.

    The rank filter becomes a per-partition group limit before the shuffle,
    so a matrix with very many rows is cut to ``top`` candidates per task.
    """
    per_row = reductions.row_sums(assembled(spark, base), ["matrix_id"]).select("matrix_id", "row_idx", "cells")
    totals = per_row.groupBy("matrix_id").agg(F.sum("cells").alias("_all"))
    order = Window.partitionBy("matrix_id").orderBy(F.col("cells").desc(), F.col("row_idx").asc())
    ranked = per_row.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(totals, "matrix_id").select(
        "matrix_id",
        F.col("rank").cast("int"),
        "row_idx",
        "cells",
        (F.col("cells") / F.col("_all")).alias("share"),
    )


def approx_distinct_keys(spark: SparkSession, base: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct row and column keys per matrix.

    One pass, no shuffle of keys: each task keeps a fixed-size sketch.
    ``rsd`` 0.01 keeps the estimate within a few percent.
    """
    valid = read_table(spark, base, "cell_records").where(valid_cell_condition())
    return valid.groupBy("matrix_id").agg(
        F.approx_count_distinct("row_idx", rsd).alias("approx_rows"),
        F.approx_count_distinct("col_idx", rsd).alias("approx_cols"),
    )


def approx_value_quantiles(spark: SparkSession, base: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 99th percentile of summed cell values per matrix.

    ``percentile_approx`` keeps a bounded sketch per task; the rank error is
    at most ``1 / accuracy`` of the cell count.
    """
    q = F.percentile_approx("val", [0.5, 0.99], accuracy)
    return (
        assembled(spark, base)
        .groupBy("matrix_id")
        .agg(q.alias("_q"))
        .select("matrix_id", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p99"))
    )


# --- products -------------------------------------------------------------


def matmul(spark: SparkSession, base: str) -> DataFrame:
    """Every requested product ``L·R`` (``Lᵀ·R`` when ``transpose_left``)."""
    requests = read_table(spark, base, "product_requests").select(
        "request_id", "left_matrix_id", "right_matrix_id", "transpose_left"
    )
    wanted = requests.select(F.explode(F.array("left_matrix_id", "right_matrix_id")).alias("matrix_id")).distinct()
    cells = assembled(spark, base, only=wanted)
    left = cells.join(requests, cells.matrix_id == requests.left_matrix_id, "inner").select(
        "request_id",
        F.when(F.col("transpose_left"), F.col("col_idx")).otherwise(F.col("row_idx")).alias("row_idx"),
        F.when(F.col("transpose_left"), F.col("row_idx")).otherwise(F.col("col_idx")).alias("col_idx"),
        "val",
    )
    right = cells.join(requests, cells.matrix_id == requests.right_matrix_id, "inner").select(
        "request_id", "row_idx", "col_idx", "val"
    )
    return products.matmul(left, right, ["request_id"]).select("request_id", "row_idx", "col_idx", "val")


def gram(spark: SparkSession, base: str) -> DataFrame:
    """``A·Aᵀ`` of every dense matrix."""
    g = products.gram(assembled_of_kind(spark, base, "dense"), ["matrix_id"])
    return g.select("matrix_id", F.col("row_idx").alias("row_a"), F.col("col_idx").alias("row_b"), "val")


def cooccurrence_gram(spark: SparkSession, base: str) -> DataFrame:
    """``Aᵀ·A`` of every general (count) matrix."""
    a = ew.matrix_transpose(assembled_of_kind(spark, base, "general"))
    g = products.gram(a, ["matrix_id"])
    return g.select("matrix_id", F.col("row_idx").alias("col_a"), F.col("col_idx").alias("col_b"), "val")


# --- export ---------------------------------------------------------------


def dense_rows(spark: SparkSession, base: str) -> DataFrame:
    """Rows of dense matrices with a ``complete`` flag (column keys exactly 0 .. m-1)."""
    return matrix_to_rows(assembled_of_kind(spark, base, "dense"), ["matrix_id"], on_gap="flag")


def export_matrix_rows(spark: SparkSession, base: str) -> DataFrame:
    """Dense matrices as one array per row; rows with gaps are left out."""
    return dense_rows(spark, base).where("complete").select("matrix_id", "row_idx", "vals")


def run_export_matrix_rows(spark: SparkSession, base: str, out: str, gaps: str) -> None:
    """Write complete rows as Parquet to ``out`` and the refused rows to ``gaps``."""
    rows = dense_rows(spark, base).cache()
    try:
        rows.where("complete").select("matrix_id", "row_idx", "vals").write.mode("overwrite").parquet(out)
        rows.where(~F.col("complete")).select("matrix_id", "row_idx").write.mode("overwrite").parquet(gaps)
    finally:
        rows.unpersist()


# --- updates --------------------------------------------------------------


def winning_updates(updates: DataFrame) -> DataFrame:
    """Per cell, the edit with the latest ``updated_at`` (ties to larger ``update_id``).

    Copies of an update are identical, so the ``max`` ignores them; the
    result does not depend on arrival order.
    """
    win = F.max(F.struct("updated_at", "update_id", "new_val")).alias("w")
    return updates.groupBy(*CELL_KEY).agg(win).select(*CELL_KEY, F.col("w.new_val").alias("new_val"))


def apply_updates(cells: DataFrame, winners: DataFrame) -> DataFrame:
    """Upsert winning edits into cells; a null edit deletes its cell."""
    merged = cells.join(winners.withColumn("_edited", F.lit(True)), CELL_KEY, "full_outer")
    return merged.where(F.col("_edited").isNull() | F.col("new_val").isNotNull()).select(
        *CELL_KEY, F.when(F.col("_edited"), F.col("new_val")).otherwise(F.col("val")).alias("val")
    )


def current_matrices(spark: SparkSession, base: str, only: DataFrame | None = None) -> DataFrame:
    """Assembled matrices (those of ``only``, if given) with every cell edit and deletion applied."""
    updates = read_table(spark, base, "cell_updates")
    if only is not None:
        updates = updates.join(only, "matrix_id", "left_semi")
    return apply_updates(assembled(spark, base, only=only), winning_updates(updates))


def merge_cell_updates(spark: SparkSession, base: str) -> DataFrame:
    return current_matrices(spark, base)


def run_cell_updates(spark: SparkSession, base: str, store: str) -> None:
    """Upsert every cell edit into the matrix store that :func:`run_assembly` wrote.

    Only matrices with edits are rewritten.  A deleted cell stays in the store
    with a null value, which :func:`read_matrix_store` leaves out, so a matrix
    that loses all its cells is replaced too.  Applying the same edits again
    changes nothing.
    """
    winners = winning_updates(read_table(spark, base, "cell_updates")).withColumn("_edited", F.lit(True))
    stored = spark.read.schema(STORED_CELLS).parquet(store).join(winners, "matrix_id", "left_semi")
    merged = stored.join(winners, CELL_KEY, "full_outer").select(
        *CELL_KEY, F.when(F.col("_edited"), F.col("new_val")).otherwise(F.col("val")).alias("val"), "n_records"
    )
    write_matrix_store(merged, store)


# --- checks and profiles --------------------------------------------------


def symmetry_check(spark: SparkSession, base: str, rel_tol: float = 1e-9) -> DataFrame:
    """How far each requested matrix is from symmetric, over ``A`` and ``Aᵀ`` positions."""
    a = assembled(spark, base, only=requested_matrices(spark, base))
    t = ew.matrix_transpose(a).withColumnRenamed("val", "_t")
    both = a.join(t, CELL_KEY, "full_outer").select(
        "matrix_id", F.coalesce("val", F.lit(0.0)).alias("_a"), F.coalesce("_t", F.lit(0.0)).alias("_t")
    )
    diff = F.abs(F.col("_a") - F.col("_t"))
    bound = F.lit(rel_tol) * F.greatest(F.lit(1.0), F.abs("_a"), F.abs("_t"))
    return (
        both.groupBy("matrix_id")
        .agg(
            F.max(diff).alias("max_abs_diff"),
            F.count(F.when(diff > bound, True)).alias("asymmetric_cells"),
        )
        .withColumn("symmetric", F.col("asymmetric_cells") == 0)
    )


def matrix_profile(spark: SparkSession, base: str) -> DataFrame:
    """Records, cells, zeros, shape, value range and load time per matrix, with registration."""
    valid = valid_cell_records(read_table(spark, base, "cell_records"))
    cells = valid.groupBy(*CELL_KEY).agg(
        F.sum("val").alias("val"), F.count(F.lit(1)).alias("_n"), F.max("loaded_at").alias("_loaded")
    )
    prof = cells.groupBy("matrix_id").agg(
        F.sum("_n").alias("records"),
        F.count(F.lit(1)).alias("cells"),
        F.count(F.when(F.col("val") == 0.0, True)).alias("zero_cells"),
        F.count_distinct("row_idx").alias("n_rows"),
        F.count_distinct("col_idx").alias("n_cols"),
        F.min("val").alias("min_val"),
        F.max("val").alias("max_val"),
        F.max("_loaded").alias("last_loaded"),
    )
    catalog = read_table(spark, base, "matrix_catalog").select("matrix_id", normalized_kind().alias("kind"))
    return prof.join(catalog.withColumn("_reg", F.lit(True)), "matrix_id", "left").select(
        "matrix_id",
        "records",
        "cells",
        "zero_cells",
        "n_rows",
        "n_cols",
        "min_val",
        "max_val",
        "last_loaded",
        F.coalesce("_reg", F.lit(False)).alias("registered"),
        "kind",
    )


def catalog_inventory(spark: SparkSession, base: str) -> DataFrame:
    """Registered matrices per normalized kind, how many hold cells, and their cells."""
    catalog = read_table(spark, base, "matrix_catalog").select("matrix_id", normalized_kind().alias("kind"))
    per_matrix = assembled(spark, base).groupBy("matrix_id").agg(F.count(F.lit(1)).alias("_cells"))
    return (
        catalog.join(per_matrix, "matrix_id", "left")
        .groupBy("kind")
        .agg(
            F.count(F.lit(1)).alias("registered"),
            F.count("_cells").alias("with_cells"),
            F.coalesce(F.sum("_cells"), F.lit(0)).cast("bigint").alias("cells"),
        )
    )


def empty_registered_matrices(spark: SparkSession, base: str) -> DataFrame:
    """Catalog matrices (other than row-array data sets) with no valid cell record."""
    catalog = read_table(spark, base, "matrix_catalog").select(
        "matrix_id", "name", normalized_kind().alias("kind"), "created_at"
    )
    holding = read_table(spark, base, "cell_records").where(valid_cell_condition()).select("matrix_id")
    return catalog.where(F.col("kind") != "rows").join(holding, "matrix_id", "left_anti")


def orphan_cell_records(spark: SparkSession, base: str) -> DataFrame:
    """Matrices that receive records but are not in the catalog."""
    catalog = read_table(spark, base, "matrix_catalog").select("matrix_id")
    records = (
        read_table(spark, base, "cell_records")
        .join(catalog, "matrix_id", "left_anti")
        .dropDuplicates(["record_id"])
    )
    return records.groupBy("matrix_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("emitted_at").alias("first_emitted"),
        F.max("emitted_at").alias("last_emitted"),
        F.max("loaded_at").alias("last_loaded"),
    )


def duplicate_delivery_report(spark: SparkSession, base: str) -> DataFrame:
    """Rows delivered, distinct records, re-deliveries and the worst copy count per matrix."""
    per_record = (
        read_table(spark, base, "cell_records")
        .groupBy("matrix_id", "record_id")
        .agg(F.count(F.lit(1)).alias("_copies"))
    )
    return (
        per_record.groupBy("matrix_id")
        .agg(
            F.sum("_copies").alias("rows"),
            F.count(F.lit(1)).alias("records"),
            F.max("_copies").alias("worst"),
        )
        .select("matrix_id", "rows", "records", (F.col("rows") - F.col("records")).alias("redelivered"), "worst")
    )


def utc_day(ts: str):
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(ts)) / F.lit(86_400_000_000)).cast("int"))


def delay_micros(later: str, earlier: str):
    return F.unix_micros(F.col(later)) - F.unix_micros(F.col(earlier))


DAY_MICROS = 86_400_000_000


def late_arrivals_report(spark: SparkSession, base: str) -> DataFrame:
    """Per matrix and UTC emission day: records, those over a day late, the longest delay."""
    records = read_table(spark, base, "cell_records").select(
        "record_id", "matrix_id", "emitted_at", "loaded_at"
    ).dropDuplicates(["record_id"])
    delay = delay_micros("loaded_at", "emitted_at")
    return (
        records.select("matrix_id", utc_day("emitted_at").alias("day"), delay.alias("_d"))
        .groupBy("matrix_id", "day")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count(F.when(F.col("_d") > DAY_MICROS, True)).alias("late"),
            F.max(F.floor(F.col("_d") / F.lit(1_000_000))).cast("bigint").alias("max_delay_seconds"),
        )
    )


def cells_outside_declared_shape(spark: SparkSession, base: str) -> DataFrame:
    """Valid records whose position falls outside the shape declared in the catalog."""
    catalog = read_table(spark, base, "matrix_catalog").where(
        F.col("n_rows").isNotNull() | F.col("n_cols").isNotNull()
    ).select("matrix_id", "n_rows", "n_cols")
    valid = valid_cell_records(read_table(spark, base, "cell_records"))
    row_out = F.col("n_rows").isNotNull() & ((F.col("row_idx") < 0) | (F.col("row_idx") >= F.col("n_rows")))
    col_out = F.col("n_cols").isNotNull() & ((F.col("col_idx") < 0) | (F.col("col_idx") >= F.col("n_cols")))
    which = F.when(row_out & col_out, "both").when(row_out, "row").when(col_out, "col")
    return (
        valid.join(catalog, "matrix_id", "inner")
        .select("record_id", "matrix_id", "row_idx", "col_idx", which.alias("which"))
        .where(F.col("which").isNotNull())
    )
