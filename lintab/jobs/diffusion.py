"""How a quantity spreads over networks whose links are matrix cells."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lintab.jobs.inputs import assembled, requested_matrices, vectors
from lintab.plans.cg import CONVERGED, cg_solve_many
from lintab.session import new_work_dir
from lintab.sources.tables import read_table

STEPS = 5
RATE = 0.1
#: Largest error that one time step may add to any node.
STEP_ERROR = 1e-9
#: Far more solver steps than any network needs that double precision can tell apart.
_MAX_ITER = 1_000_000


def _scaled_system(cells: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The matrix of one time step, scaled to a diagonal of ones, and ``matrix_id, idx, root`` with the scales.

    A step solves ``(I + RATE·L)·y = x`` with the network's Laplacian ``L``.  With
    ``root²`` the diagonal, ``z = root·y`` solves a system whose solver steps don't
    depend on how unequal the weights of different nodes are.
    """
    weight = (F.abs("val") / 2).alias("weight")
    there = cells.select("matrix_id", "row_idx", "col_idx", weight)
    back = cells.select("matrix_id", F.col("col_idx").alias("row_idx"), F.col("row_idx").alias("col_idx"), weight)
    links = there.union(back).groupBy("matrix_id", "row_idx", "col_idx").agg(F.sum("weight").alias("weight"))
    outward = F.when(F.col("row_idx") != F.col("col_idx"), F.col("weight")).otherwise(0.0)
    nodes = links.groupBy("matrix_id", F.col("row_idx").alias("idx")).agg(F.sqrt(1 + RATE * F.sum(outward)).alias("root"))
    at = lambda end, name: nodes.select("matrix_id", F.col("idx").alias(end), F.col("root").alias(name))
    scaled = links.where("row_idx != col_idx").join(at("row_idx", "_r"), ["matrix_id", "row_idx"]).join(at("col_idx", "_c"), ["matrix_id", "col_idx"])
    value = (-RATE * F.col("weight") / F.col("_r") / F.col("_c")).alias("val")
    diagonal = nodes.select("matrix_id", F.col("idx").alias("row_idx"), F.col("idx").alias("col_idx"), F.lit(1.0).alias("val"))
    return scaled.select("matrix_id", "row_idx", "col_idx", value).union(diagonal), nodes


def diffuse(cells: DataFrame, networks: DataFrame, starts: DataFrame, steps: int = STEPS) -> DataFrame:
    """``sid, step, idx, val``: the state of every network after each time step.

    ``cells``: ``matrix_id, row_idx, col_idx, val``; two nodes are linked by the mean
    size of the two cells between them.  ``networks``: ``sid, matrix_id``.
    ``starts``: ``sid, idx, val``, 0 at nodes without a row; nodes that only
    ``starts`` names have no links and keep their value.

    No node's error grows by more than the largest residual of a step, since
    the inverse of ``I + RATE·L`` only averages; the solver's tolerance follows from that.
    """
    spark = cells.sparkSession
    root = new_work_dir(spark, "diffusion")
    read = lambda name: spark.read.parquet(os.path.join(root, name))
    scaled, nodes = _scaled_system(cells)
    scaled.write.parquet(os.path.join(root, "matrices"))
    nodes.join(networks, "matrix_id").select("sid", "idx", "root").write.parquet(os.path.join(root, "nodes"))
    nodes = read("nodes")
    greatest = nodes.groupBy("sid").agg(F.max("root").alias("_root"))
    tol = F.pow(F.lit(STEP_ERROR) / F.col("_root"), 2).alias("tol")
    systems = networks.join(greatest, "sid").select("sid", "matrix_id", tol, F.lit(_MAX_ITER).alias("max_iter"))
    systems.write.parquet(os.path.join(root, "systems"))

    state = nodes.join(starts, ["sid", "idx"], "left").select("sid", "idx", "root", F.coalesce("val", F.lit(0.0)).alias("val"))
    states = []
    for step in range(1, steps + 1):
        # The state before is a good first guess of the state after.
        rhs = state.select("sid", "idx", (F.col("val") / F.col("root")).alias("val"))
        guess = state.select("sid", "idx", (F.col("val") * F.col("root")).alias("val"))
        result = cg_solve_many(read("systems"), read("matrices"), rhs, guess, state_dir=os.path.join(root, f"solve_{step}"))
        failed = result.status.where(F.col("status") != CONVERGED).first()
        if failed:
            raise ArithmeticError(f"time step {step} of network {failed['sid']} ended in {failed['status']}")
        state = nodes.join(result.solution, ["sid", "idx"]).select("sid", "idx", "root", (F.col("x") / F.col("root")).alias("val"))
        states.append(state.select("sid", F.lit(step).alias("step"), "idx", "val"))
    apart = starts.join(networks, "sid", "left_semi").join(nodes, ["sid", "idx"], "left_anti")
    found = apart.select("sid", F.explode(F.sequence(F.lit(1), F.lit(steps))).alias("step"), "idx", "val")
    for after in states:
        found = found.union(after)
    return found


def simulate_network_diffusion(spark: SparkSession, base: str) -> DataFrame:
    """Spread each requested right-hand side over its matrix's network for ``STEPS`` time steps."""
    root = new_work_dir(spark, "networks")
    cells, values = os.path.join(root, "cells"), os.path.join(root, "vectors")
    assembled(spark, base, only=requested_matrices(spark, base)).write.parquet(cells)
    requests = read_table(spark, base, "solve_requests")
    wanted = requests.select(F.col("rhs_vector_id").alias("vector_id")).distinct()
    vectors(spark, base).join(wanted, "vector_id", "left_semi").write.parquet(values)
    cells, values = spark.read.parquet(cells), spark.read.parquet(values)
    pairs = requests.groupBy("matrix_id", F.col("rhs_vector_id").alias("vector_id")).agg(F.min("request_id").alias("sid"))
    pairs = pairs.join(cells, "matrix_id", "left_semi").join(values, "vector_id", "left_semi")
    starts = pairs.join(values, "vector_id").select("sid", "idx", "val")
    return diffuse(cells, pairs.select("sid", "matrix_id"), starts).join(pairs, "sid").select("matrix_id", "vector_id", "step", "idx", "val")
