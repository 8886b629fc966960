"""Small helpers shared by the corpus operators: saved tables, words and Arrow maps."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from lintab.session import new_work_dir

#: ASCII white space, which separates words.  ``bytes.split()`` splits at the same characters.
SPACE = "\\x20\\x09-\\x0D"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(base_dir, f"{name}.parquet"))


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back.

    It is computed once, its lineage ends there, and a lost executor costs nothing.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def words_of(text: Column) -> Column:
    """The words of a text, none for a null one."""
    trimmed = F.trim(F.coalesce(text, F.lit("")), F.lit(" \t\n\x0b\x0c\r"))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, f"[{SPACE}]+"))


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, also where ``use`` reads it inside a lambda."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def map_columns(df: DataFrame, convert: Callable[[dict[str, list]], dict], schema: str, rows: int = 256) -> DataFrame:
    """Apply ``convert`` to the columns of ``rows`` rows at a time; it returns columns of any one length.

    Rows travel in Arrow batches; short slices bound what one call holds when texts are long.
    """
    fields = [part.split() for part in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, rows):
                made = convert(batch.slice(start, rows).to_pydict())
                yield pa.record_batch([_array(made[name], _ARROW[kind]) for name, kind in fields], names=[name for name, _ in fields])

    return df.mapInArrow(run, schema)


def _array(values: object, kind: pa.DataType) -> pa.Array:
    return values if isinstance(values, pa.Array) else pa.array(values, kind)


_ARROW = {
    "long": pa.int64(), "int": pa.int32(), "double": pa.float64(), "string": pa.string(), "binary": pa.binary(), "boolean": pa.bool_(),
    "array<int>": pa.list_(pa.int32()), "array<long>": pa.list_(pa.int64()), "array<float>": pa.list_(pa.float32()), "array<double>": pa.list_(pa.float64()),
}
