"""Matrix assembly from raw coordinate contributions (``cell_records``).

A record is valid when its row key, column key and value are present and the
value is finite.  Copies of one ``record_id`` are re-deliveries of the same
record and count once.  A cell's value is the sum of its valid contributions.

Both steps are skew-safe: re-deliveries are removed by an aggregation on
``record_id`` (partial de-duplication happens map-side, so a record copied
many times never reaches one reducer whole), and the per-cell sum is a partial
plus final aggregate, so a hot cell or hub row is combined before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lintab.functions.arith import is_finite

CELL_KEY = ["matrix_id", "row_idx", "col_idx"]
STORED_CELLS = "row_idx long, col_idx long, val double, n_records long, matrix_id long"


def valid_cell_condition() -> Column:
    """True for a cell record that may enter a matrix."""
    return F.col("row_idx").isNotNull() & F.col("col_idx").isNotNull() & is_finite("val")


def quarantine_reason() -> Column:
    """First reason a cell record is refused, or null for a valid record."""
    return (
        F.when(F.col("row_idx").isNull() | F.col("col_idx").isNull(), F.lit("null_index"))
        .when(F.col("val").isNull(), F.lit("null_value"))
        .when(~is_finite("val"), F.lit("non_finite"))
    )


def valid_cell_records(records: DataFrame) -> DataFrame:
    """Valid records, one row per ``record_id``.

    Copies of a record are identical, so any copy stands for it.
    """
    return (
        records.where(valid_cell_condition())
        .select("record_id", *CELL_KEY, "val", "loaded_at")
        .dropDuplicates(["record_id"])
    )


def quarantined_cell_records(records: DataFrame) -> DataFrame:
    """One row per refused ``record_id`` with the first reason that applies."""
    return (
        records.select("record_id", "matrix_id", quarantine_reason().alias("reason"))
        .where(F.col("reason").isNotNull())
        .dropDuplicates(["record_id"])
    )


def assemble_cells(records: DataFrame, with_counts: bool = True) -> DataFrame:
    """Sum valid, de-duplicated contributions per cell.

    Returns ``matrix_id, row_idx, col_idx, val`` and, with ``with_counts``,
    ``n_records`` (distinct records summed).  Cells whose sum is zero stay.
    """
    aggs = [F.sum("val").alias("val")]
    if with_counts:
        aggs.append(F.count(F.lit(1)).alias("n_records"))
    return valid_cell_records(records).groupBy(*CELL_KEY).agg(*aggs)


def normalized_kind(column: str = "kind") -> Column:
    """Catalog kind with surrounding white space removed and lower-cased."""
    return F.lower(F.regexp_replace(F.col(column), r"^\s+|\s+$", ""))


def matrices_of_kind(catalog: DataFrame, kind: str) -> DataFrame:
    """``matrix_id`` of catalog entries of one kind (spd, general, dense or rows)."""
    return catalog.where(normalized_kind() == F.lit(kind)).select("matrix_id").distinct()


def write_matrix_store(cells: DataFrame, path: str, cells_per_file: int = 5_000_000) -> None:
    """Write assembled cells as a Parquet table partitioned by ``matrix_id``.

    Dynamic partition overwrite replaces exactly the matrices present in
    ``cells``, so re-running an assembly replaces those matrices and never
    doubles them, while other matrices in the store are left alone.  A matrix
    is cut into files of about ``cells_per_file`` cells: a small one gives one
    file, and a large one never lands in one task.
    """
    files = cells.groupBy("matrix_id").agg(F.ceil(F.count(F.lit(1)) / F.lit(cells_per_file)).alias("_files"))
    (
        cells.join(files, "matrix_id")
        .withColumn("_file", F.pmod(F.xxhash64("row_idx", "col_idx"), F.col("_files")))
        .repartition("matrix_id", "_file")
        .drop("_files", "_file")
        .sortWithinPartitions(*CELL_KEY)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("matrix_id")
        .parquet(path)
    )


def read_matrix_store(spark: SparkSession, path: str) -> DataFrame:
    """The cells of a store that :func:`write_matrix_store` wrote, without deleted ones."""
    return spark.read.schema(STORED_CELLS).parquet(path).where(F.col("val").isNotNull())
