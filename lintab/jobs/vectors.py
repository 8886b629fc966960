"""Jobs over loaded vectors: loading, arithmetic, reductions, export and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lintab.functions.arith import greatest_of
from lintab.jobs.inputs import assembled, pair_operands, requested_pairs, vectors
from lintab.operators import elementwise as ew
from lintab.operators import products, reductions
from lintab.operators.sinks import vector_to_arrays
from lintab.sources.tables import read_table
from lintab.sources.vectors import (
    invalid_counts_per_vector,
    latest_vector_elements,
    load_chunked,
    quarantined_vector_records,
    valid_vector_condition,
    write_vector_store,
)

PAIR = ["rhs_vector_id", "x0_vector_id"]


# --- loading --------------------------------------------------------------


def load_vectors(spark: SparkSession, base: str) -> DataFrame:
    return vectors(spark, base)


def run_load_vectors(spark: SparkSession, base: str, store: str, ignored: str) -> None:
    """Write the vector store and the count of ignored invalid records per vector."""
    records = read_table(spark, base, "vector_records")
    write_vector_store(latest_vector_elements(records), store)
    invalid_counts_per_vector(records).write.mode("overwrite").parquet(ignored)


def quarantine_vector_records(spark: SparkSession, base: str) -> DataFrame:
    return quarantined_vector_records(read_table(spark, base, "vector_records"))


def load_chunked_vectors(spark: SparkSession, base: str) -> DataFrame:
    elements, _ = load_chunked(read_table(spark, base, "vector_chunks"))
    return elements


def run_load_chunked_vectors(spark: SparkSession, base: str, store: str, nulls: str) -> None:
    """Write the elements of chunked vectors and report winning null elements."""
    elements, null_elements = load_chunked(read_table(spark, base, "vector_chunks"))
    write_vector_store(elements, store)
    null_elements.write.mode("overwrite").parquet(nulls)


# --- scalar arithmetic ----------------------------------------------------


def vector_add_scalar(spark: SparkSession, base: str, k: float = 2.0) -> DataFrame:
    return ew.vector_add_scalar(vectors(spark, base), k)


def vector_sub_scalar(spark: SparkSession, base: str, k: float = 2.0) -> DataFrame:
    return ew.vector_sub_scalar(vectors(spark, base), k)


def vector_mul_scalar(spark: SparkSession, base: str, k: float = 2.0) -> DataFrame:
    return ew.vector_mul_scalar(vectors(spark, base), k)


def vector_div_scalar(spark: SparkSession, base: str, k: float = 2.0) -> DataFrame:
    return ew.vector_div_scalar(vectors(spark, base), k)


def vector_map_scalar(spark: SparkSession, base: str, k: float = 0.0) -> DataFrame:
    """The larger of each element and ``k`` (0.0): negative values become 0.0."""
    return ew.vector_map_scalar(vectors(spark, base), greatest_of, k)


# --- pairs of requested vectors -------------------------------------------


def _zip(spark: SparkSession, base: str, op) -> DataFrame:
    rhs, x0 = pair_operands(spark, base)
    return op(rhs, x0, PAIR).select(*PAIR, "idx", "val")


def vector_add(spark: SparkSession, base: str) -> DataFrame:
    return _zip(spark, base, ew.vector_add)


def vector_sub(spark: SparkSession, base: str) -> DataFrame:
    return _zip(spark, base, ew.vector_sub)


def vector_mul(spark: SparkSession, base: str) -> DataFrame:
    return _zip(spark, base, ew.vector_mul)


def vector_div(spark: SparkSession, base: str) -> DataFrame:
    return _zip(spark, base, ew.vector_div)


def vector_zip_with(spark: SparkSession, base: str) -> DataFrame:
    """Combine each pair with the caller's binary function, here ``greatest``."""
    return _zip(spark, base, lambda x, y, keys: ew.vector_zip_with(x, y, greatest_of, keys))


def vector_dot(spark: SparkSession, base: str) -> DataFrame:
    """Dot product per requested pair; 0.0 when nothing is shared or a vector is absent."""
    rhs, x0 = pair_operands(spark, base)
    dots = reductions.vector_dot(rhs, x0, PAIR)
    return (
        requested_pairs(spark, base)
        .join(dots, PAIR, "left")
        .select(*PAIR, F.coalesce("dot", F.lit(0.0)).alias("dot"))
    )


# --- reductions -----------------------------------------------------------


def vector_size(spark: SparkSession, base: str) -> DataFrame:
    return reductions.vector_size(vectors(spark, base), ["vector_id"])


def vector_norm(spark: SparkSession, base: str) -> DataFrame:
    return reductions.vector_norm(vectors(spark, base), ["vector_id"])


def matvec(spark: SparkSession, base: str) -> DataFrame:
    """``A·b`` for each distinct (matrix, right-hand side) of the solve requests."""
    pairs = read_table(spark, base, "solve_requests").select(
        "matrix_id", F.col("rhs_vector_id").alias("vector_id")
    ).distinct()
    a = assembled(spark, base, only=pairs.select("matrix_id").distinct()).join(pairs, "matrix_id", "inner")
    x = vectors(spark, base).join(pairs, "vector_id", "inner")
    return products.matvec(a, x, ["matrix_id", "vector_id"]).select("matrix_id", "vector_id", "idx", "val")


# --- export ---------------------------------------------------------------


def vector_chunks(spark: SparkSession, base: str, width: int = 1000) -> DataFrame:
    return vector_to_arrays(vectors(spark, base), width, ["vector_id"], on_gap="flag")


def export_vectors_as_chunks(spark: SparkSession, base: str, width: int = 1000) -> DataFrame:
    """Contiguous fixed-width chunks of every vector; chunks with gaps are left out."""
    return vector_chunks(spark, base, width).where("complete").select("vector_id", "start", "vals")


def run_export_vectors_as_chunks(spark: SparkSession, base: str, out: str, gaps: str, width: int = 1000) -> None:
    """Write complete chunks as Parquet to ``out`` and report chunks with gaps in ``gaps``."""
    chunks = vector_chunks(spark, base, width).cache()
    try:
        chunks.where("complete").select("vector_id", "start", "vals").write.mode("overwrite").parquet(out)
        chunks.where(~F.col("complete")).select("vector_id", "start").write.mode("overwrite").parquet(gaps)
    finally:
        chunks.unpersist()


# --- reports --------------------------------------------------------------


def chunk_gap_report(spark: SparkSession, base: str, range_chunks: int = 1000) -> DataFrame:
    """Index ranges that no chunk covers, between a vector's first and last covered index.

    Coverage intervals are sorted and compared with the running maximum of the
    ends before them (a window over intervals, not elements), so overlapping and
    re-sent chunks never open a gap.  Each vector's intervals are cut into
    ranges of about ``range_chunks``; only the greatest end of each range is
    carried along the vector, so a large vector is the work of many tasks.
    """
    chunks = read_table(spark, base, "vector_chunks").select(
        "vector_id", F.col("start").alias("lo"), (F.col("start") + F.size("vals") - 1).alias("hi")
    ).where(F.col("hi") >= F.col("lo"))
    # Of chunks with one start only the longest matters.
    chunks = chunks.groupBy("vector_id", "lo").agg(F.max("hi").alias("hi"))
    spans = chunks.groupBy(F.col("vector_id").alias("_id")).agg(
        F.min("lo").alias("_from"), F.ceil((F.max("lo") - F.min("lo") + 1) / F.ceil(F.count("*") / range_chunks)).alias("_width")
    )
    # Dealt out by range: the join alone would leave a vector's rows together.
    dealt = chunks.join(spans, F.col("vector_id").eqNullSafe(F.col("_id"))).select(
        "vector_id", "lo", "hi", F.floor((F.col("lo") - F.col("_from")) / F.col("_width")).alias("_range")
    ).repartition("vector_id", "_range")
    earlier = Window.partitionBy("vector_id").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ends = dealt.groupBy("vector_id", "_range").agg(F.max("hi").alias("_end"))
    ends = ends.select(F.col("vector_id").alias("_id"), F.col("_range").alias("_at"), F.max("_end").over(earlier).alias("_before"))
    order = Window.partitionBy("vector_id", "_range").orderBy("lo").rowsBetween(Window.unboundedPreceding, -1)
    with_prev = dealt.join(ends, F.col("vector_id").eqNullSafe(F.col("_id")) & (F.col("_range") == F.col("_at"))).withColumn(
        "_reach", F.greatest("_before", F.max("hi").over(order))
    )
    gaps = with_prev.where(F.col("_reach").isNotNull() & (F.col("lo") > F.col("_reach") + 1))
    return gaps.select(
        "vector_id",
        (F.col("_reach") + 1).alias("gap_start"),
        (F.col("lo") - 1).alias("gap_end"),
        (F.col("lo") - F.col("_reach") - 1).alias("size"),
    )


def vector_correction_report(spark: SparkSession, base: str) -> DataFrame:
    """Per vector: elements, corrected elements, changed values and tied latest deliveries."""
    records = (
        read_table(spark, base, "vector_records")
        .where(valid_vector_condition())
        .select("record_id", "vector_id", "idx", "val", "loaded_at")
        .dropDuplicates(["record_id"])
    )
    per_element = records.groupBy("vector_id", "idx").agg(
        F.count(F.lit(1)).alias("_n"),
        F.max(F.struct("loaded_at", "record_id", "val")).alias("_last"),
        F.min(F.struct("loaded_at", "record_id", "val")).alias("_first"),
    )
    latest_ties = (
        records.join(
            per_element.select("vector_id", "idx", F.col("_last.loaded_at").alias("loaded_at")),
            ["vector_id", "idx", "loaded_at"],
            "inner",
        )
        .groupBy("vector_id", "idx")
        .agg(F.count(F.lit(1)).alias("_at_last"))
    )
    return (
        per_element.join(latest_ties, ["vector_id", "idx"], "left")
        .groupBy("vector_id")
        .agg(
            F.count(F.lit(1)).alias("elements"),
            F.count(F.when(F.col("_n") > 1, True)).alias("corrected"),
            F.count(F.when(F.col("_last.val") != F.col("_first.val"), True)).alias("changed"),
            F.count(F.when(F.col("_at_last") > 1, True)).alias("ties"),
        )
    )
