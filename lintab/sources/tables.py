"""Readers for the service's Parquet tables, always with the declared schema."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from lintab.schemas import TABLES
from lintab.session import is_folder


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` under the folder ``base``.

    A table is either a single ``name.parquet`` file or a folder of that name.
    """
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(base, name))


def stream_table(spark: SparkSession, base: str, name: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Read an input table as a stream of files.

    ``base`` may hold the table as ``name.parquet`` (one file or a folder of
    part files).  Each new file that lands is one arrival; ``max_files_per_trigger``
    bounds how many files a micro-batch takes.
    """
    path = table_path(base, name)
    reader = (
        spark.readStream.schema(TABLES[name])
        .option("maxFilesPerTrigger", max_files_per_trigger)
    )
    if is_folder(spark, path):
        return reader.parquet(path)
    # A single file: watch its folder, but only pick up that file name.
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
