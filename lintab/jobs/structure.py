"""How the unknowns of requested systems hang together."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lintab.jobs.inputs import assembled, requested_matrices
from lintab.plans.components import connected_components
from lintab.session import new_work_dir


def blocks_of(cells: DataFrame) -> DataFrame:
    """``matrix_id, idx, block, block_size`` of every row and column key of ``cells``.

    Unknowns are linked by stored cells, whatever their value.  A block is named
    after its smallest key; an unknown without links is a block of its own.
    """
    spark = cells.sparkSession
    links = cells.select(F.col("matrix_id").alias("sid"), F.col("row_idx").alias("a"), F.col("col_idx").alias("b"))
    path = os.path.join(new_work_dir(spark, "blocks"), "links")
    links.write.parquet(path)
    links = spark.read.schema("sid long, a long, b long").parquet(path)

    roots = connected_components(links)
    alone = links.where("a = b").select("sid", F.col("a").alias("idx")).distinct().join(roots, ["sid", "idx"], "left_anti")
    named = roots.union(alone.select("sid", "idx", F.col("idx").alias("root")))
    sizes = named.groupBy("sid", "root").agg(F.count(F.lit(1)).alias("block_size"))
    return named.join(sizes, ["sid", "root"]).select(
        F.col("sid").alias("matrix_id"), "idx", F.col("root").alias("block"), "block_size"
    )


def independent_subsystems(spark: SparkSession, base: str) -> DataFrame:
    """Blocks of unknowns that don't affect each other, for every requested matrix; each can be solved alone."""
    return blocks_of(assembled(spark, base, only=requested_matrices(spark, base)))
