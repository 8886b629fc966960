"""Vector loading from element records and from chunked arrays.

An element ``(vector_id, idx)`` may be delivered several times; the valid
record with the latest ``loaded_at`` counts and ties go to the larger
``record_id``.  Picking the winner is a ``max`` over a struct ordered by
``(loaded_at, record_id)``: a declarative aggregate with map-side partial
aggregation, so corrections and copies of a hot element are combined before
the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lintab.functions.arith import is_finite

VECTOR_KEY = ["vector_id", "idx"]


def valid_vector_condition() -> Column:
    return F.col("idx").isNotNull() & is_finite("val")


def vector_quarantine_reason() -> Column:
    return (
        F.when(F.col("idx").isNull(), F.lit("null_index"))
        .when(F.col("val").isNull(), F.lit("null_value"))
        .when(~is_finite("val"), F.lit("non_finite"))
    )


def quarantined_vector_records(records: DataFrame) -> DataFrame:
    """One row per refused ``record_id`` with the first reason that applies."""
    return (
        records.select("record_id", "vector_id", vector_quarantine_reason().alias("reason"))
        .where(F.col("reason").isNotNull())
        .dropDuplicates(["record_id"])
    )


def latest_vector_elements(records: DataFrame) -> DataFrame:
    """``vector_id, idx, val``: the latest valid value of every element."""
    latest = F.max(F.struct("loaded_at", "record_id", "val")).alias("w")
    return (
        records.where(valid_vector_condition())
        .groupBy(*VECTOR_KEY)
        .agg(latest)
        .select(*VECTOR_KEY, F.col("w.val").alias("val"))
    )


def invalid_counts_per_vector(records: DataFrame) -> DataFrame:
    """``vector_id, ignored``: distinct invalid records per vector."""
    return quarantined_vector_records(records).groupBy("vector_id").agg(F.count(F.lit(1)).alias("ignored"))


def chunk_elements(chunks: DataFrame) -> DataFrame:
    """Every array position of every chunk as ``vector_id, idx, val, loaded_at, chunk_id``."""
    return chunks.select(
        "vector_id",
        "chunk_id",
        "loaded_at",
        "start",
        F.posexplode_outer("vals").alias("pos", "val"),
    ).where(F.col("pos").isNotNull()).select(
        "vector_id",
        (F.col("start") + F.col("pos")).alias("idx"),
        "val",
        "loaded_at",
        "chunk_id",
    )


def resolve_chunk_elements(chunks: DataFrame) -> DataFrame:
    """Winning value per element: latest ``loaded_at``, ties to larger ``chunk_id``.

    The winner may hold null; such elements are kept here with a null ``val``
    so the caller can report them.
    """
    win = F.max(F.struct("loaded_at", "chunk_id", "val")).alias("w")
    return (
        chunk_elements(chunks)
        .groupBy(*VECTOR_KEY)
        .agg(win)
        .select(*VECTOR_KEY, F.col("w.val").alias("val"))
    )


def load_chunked(chunks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(elements, null elements) of vectors delivered as arrays."""
    resolved = resolve_chunk_elements(chunks)
    return resolved.where(F.col("val").isNotNull()), resolved.where(F.col("val").isNull()).select(*VECTOR_KEY)


def write_vector_store(vectors: DataFrame, path: str) -> None:
    """Write ``vector_id, idx, val`` sorted by key within each file."""
    vectors.sortWithinPartitions(*VECTOR_KEY).write.mode("overwrite").parquet(path)
