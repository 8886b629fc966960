"""Declared schemas of the service's input tables.

Every reader applies these schemas instead of inferring them, so a file that
drifts from the declared schema fails at read time rather than producing wrong sums.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


CELL_RECORDS = _schema(
    ("record_id", LongType()),
    ("matrix_id", LongType()),
    ("row_idx", LongType()),
    ("col_idx", LongType()),
    ("val", DoubleType()),
    ("producer", StringType()),
    ("emitted_at", TimestampType()),
    ("loaded_at", TimestampType()),
)

MATRIX_CATALOG = _schema(
    ("matrix_id", LongType()),
    ("name", StringType()),
    ("kind", StringType()),
    ("n_rows", LongType()),
    ("n_cols", LongType()),
    ("owner", StringType()),
    ("created_at", TimestampType()),
    ("description", StringType()),
    ("tags", ArrayType(StringType())),
)

VECTOR_RECORDS = _schema(
    ("record_id", LongType()),
    ("vector_id", LongType()),
    ("idx", LongType()),
    ("val", DoubleType()),
    ("source", StringType()),
    ("loaded_at", TimestampType()),
)

VECTOR_CHUNKS = _schema(
    ("chunk_id", LongType()),
    ("vector_id", LongType()),
    ("start", LongType()),
    ("vals", ArrayType(DoubleType())),
    ("loaded_at", TimestampType()),
)

ROW_ARRAYS = _schema(
    ("row_key", LongType()),
    ("matrix_id", LongType()),
    ("row_idx", LongType()),
    ("vals", ArrayType(DoubleType())),
    ("label", DoubleType()),
    ("loaded_at", TimestampType()),
)

SOLVE_REQUESTS = _schema(
    ("request_id", LongType()),
    ("matrix_id", LongType()),
    ("rhs_vector_id", LongType()),
    ("x0_vector_id", LongType()),
    ("tol", DoubleType()),
    ("max_iter", IntegerType()),
    ("requested_by", StringType()),
    ("requested_at", TimestampType()),
    ("note", StringType()),
)

PRODUCT_REQUESTS = _schema(
    ("request_id", LongType()),
    ("left_matrix_id", LongType()),
    ("right_matrix_id", LongType()),
    ("transpose_left", BooleanType()),
    ("requested_at", TimestampType()),
)

CELL_UPDATES = _schema(
    ("update_id", LongType()),
    ("matrix_id", LongType()),
    ("row_idx", LongType()),
    ("col_idx", LongType()),
    ("new_val", DoubleType()),
    ("updated_at", TimestampType()),
    ("loaded_at", TimestampType()),
)

RANDOM_SPECS = _schema(
    ("spec_id", LongType()),
    ("draw_key", LongType()),
    ("kind", StringType()),
    ("n", LongType()),
    ("matrix_scale", DoubleType()),
    ("matrix_shift", DoubleType()),
    ("vector_scale", DoubleType()),
    ("vector_shift", DoubleType()),
)

SYSTEM_SPECS = _schema(
    ("spec_id", LongType()),
    ("draw_key", LongType()),
    ("n", LongType()),
    ("matrix_scale", DoubleType()),
    ("matrix_shift", DoubleType()),
    ("diagonal_shift", DoubleType()),
    ("vector_scale", DoubleType()),
    ("vector_shift", DoubleType()),
)

TABLES: dict[str, StructType] = {
    "cell_records": CELL_RECORDS,
    "matrix_catalog": MATRIX_CATALOG,
    "vector_records": VECTOR_RECORDS,
    "vector_chunks": VECTOR_CHUNKS,
    "row_arrays": ROW_ARRAYS,
    "solve_requests": SOLVE_REQUESTS,
    "product_requests": PRODUCT_REQUESTS,
    "cell_updates": CELL_UPDATES,
    "random_specs": RANDOM_SPECS,
    "system_specs": SYSTEM_SPECS,
}
