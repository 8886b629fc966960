"""The cleaned inputs most jobs start from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lintab.sources.cells import assemble_cells, matrices_of_kind
from lintab.sources.tables import read_table
from lintab.sources.vectors import latest_vector_elements


def assembled(spark: SparkSession, base: str, with_counts: bool = False, only: DataFrame | None = None) -> DataFrame:
    """Assembled matrices ``matrix_id, row_idx, col_idx, val`` from ``cell_records``.

    ``only`` (``matrix_id``) names the wanted matrices; records of all others
    are dropped before the shuffle that removes re-deliveries.
    """
    records = read_table(spark, base, "cell_records")
    if only is not None:
        records = records.join(only, "matrix_id", "left_semi")
    return assemble_cells(records, with_counts=with_counts)


def requested_matrices(spark: SparkSession, base: str) -> DataFrame:
    """``matrix_id`` of every matrix that a solve request names."""
    return read_table(spark, base, "solve_requests").select("matrix_id").distinct()


def assembled_of_kind(spark: SparkSession, base: str, kind: str) -> DataFrame:
    ids = matrices_of_kind(read_table(spark, base, "matrix_catalog"), kind)
    return assembled(spark, base, only=ids)


def vectors(spark: SparkSession, base: str) -> DataFrame:
    """Loaded vectors ``vector_id, idx, val``: latest valid record per element."""
    return latest_vector_elements(read_table(spark, base, "vector_records"))


def requested_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Distinct ``(rhs_vector_id, x0_vector_id)`` of solve requests that name a start vector."""
    return (
        read_table(spark, base, "solve_requests")
        .where(F.col("x0_vector_id").isNotNull())
        .select("rhs_vector_id", "x0_vector_id")
        .distinct()
    )


def pair_operands(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    """Right-hand sides and start vectors keyed by their request pair."""
    pairs = requested_pairs(spark, base)
    vec = vectors(spark, base)
    rhs = pairs.join(vec.withColumnRenamed("vector_id", "rhs_vector_id"), "rhs_vector_id", "inner")
    x0 = pairs.join(vec.withColumnRenamed("vector_id", "x0_vector_id"), "x0_vector_id", "inner")
    return rhs, x0
