"""Every job with reference SQL returns the rows that SQL states, computed by DuckDB.

Run over the smallest scale and over the copy with nulls, repeated rows and
repeated keys.  The random generators produce millions of rows from fixed
specs, so for them both sides are reduced to per-spec counts and weighted sums
before comparing.
"""

from __future__ import annotations

import pytest
from compare import assert_same_rows, duckdb_rows, spark_rows
from conftest import data_dir
from pyspark.sql import functions as F

from lintab.jobs import matrices, random, rows, solves, vectors
from lintab.jobs.sql import available, sql_text

MODULES = [matrices, vectors, rows, random, solves]
GENERATED = {"random_vectors_from_specs", "random_matrices_from_specs", "random_spd_from_specs"}


def job(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if fn is not None:
            return fn
    raise KeyError(name)


EXACT = [n for n in available() if n not in GENERATED]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", EXACT)
def test_matches_reference_sql(spark, name, scale):
    base = data_dir(scale)
    actual = spark_rows(job(name)(spark, base))
    expected = duckdb_rows(base, sql_text(name))
    assert_same_rows(actual, expected)


def _summary_sql(sql: str, key_columns: list[str]) -> str:
    weight = " * ".join(f"({c} + 1)" for c in key_columns)
    return (
        f"SELECT spec_id, count(*) AS n, sum(val) AS s, sum(val * {weight} / 1e6) AS w, min(val) AS lo, max(val) AS hi "
        f"FROM ({sql}) GROUP BY spec_id"
    )


def _summary(df, key_columns: list[str]):
    weight = F.lit(1.0)
    for c in key_columns:
        weight = weight * (F.col(c) + 1)
    return df.groupBy("spec_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("val").alias("s"),
        F.sum(F.col("val") * weight / 1e6).alias("w"),
        F.min("val").alias("lo"),
        F.max("val").alias("hi"),
    )


@pytest.mark.parametrize(
    "name, key_columns",
    [
        ("random_vectors_from_specs", ["idx"]),
        ("random_matrices_from_specs", ["row_idx", "col_idx"]),
        ("random_spd_from_specs", ["row_idx", "col_idx"]),
    ],
)
def test_generated_values_match_reference_sql(spark, small, name, key_columns):
    actual = spark_rows(_summary(job(name)(spark, small), key_columns))
    expected = duckdb_rows(small, _summary_sql(sql_text(name), key_columns))
    assert_same_rows(actual, expected, rel=1e-9, abs_tol=1e-6)
