"""Strongest singular components of many sparse matrices at once, by block Lanczos.

A block of random vectors over the column keys is multiplied by ``A`` and ``Aᵀ``
in turn.  Each step adds to an orthonormal basis ``Q`` what its products hold
that ``Q`` lacks, so equal singular values are found as reliably as separate
ones.  A matrix is done when its strongest components within ``Q`` change by less
than the tolerance under a further product, or when ``Q`` holds all its products,
as with few columns or a low rank.

Products are joins and keyed sums.  Vectors stay in tables, by key.  They are made
orthogonal by QR factors of bounded groups of keys, combined in levels, so that
only small triangles meet in one task.  Each step writes its tables under
``spark.checkpoint.dir``; only counts reach the driver.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lintab.functions.random import uniform_from_text
from lintab.session import new_work_dir
from lintab.udf import ship_by_value

ship_by_value(__name__)

#: Vectors that advance together; more than the wanted components, as those converge sooner then.
BLOCK = 16
#: Keys whose vector elements one task holds.
PART_KEYS = 20_000
#: Triangles combined at a time.
FAN_IN = 32
#: Singular values below this share of the largest count as zero.
RANK_TOL = 1e-9
#: A product's part outside the basis is rounding error below this share of the whole.
_ROUNDING = 1e-12

_CELLS = "sid long, row_idx long, col_idx long, val double"
_KEYED = "sid long, part long, idx long, q array<double>"
_VECTORS = "sid long, idx long, v array<double>"
_TRIANGLE = "sid long, part long, width int, triangle binary"
_TURN = "sid long, width int, fresh int, done boolean, gram binary, own binary, shift binary, mix binary"
_MIX = "sid long, sigma array<double>, coefficients binary"
_COMPONENTS = "sid long, component int, idx long, sigma double, value double"


def _saved(df: DataFrame, schema: str, *path: str) -> DataFrame:
    folder = os.path.join(*path)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(schema).parquet(folder)


def _matrix(data: bytes, width: int) -> np.ndarray:
    return np.frombuffer(data).reshape(-1, width) if width else np.zeros((0, 0))


def _times(cells: DataFrame, vectors: DataFrame, over: str, to: str) -> DataFrame:
    """``sid, idx, v``: each matrix times its vectors ``v``, summed over the keys ``over``."""
    sums = [F.coalesce(F.sum(F.col("val") * F.get("v", F.lit(i))), F.lit(0.0)) for i in range(BLOCK)]
    images = F.slice(F.array(*sums), F.lit(1), F.max(F.size("v")))
    return cells.join(vectors.withColumnRenamed("idx", over), ["sid", over]).groupBy("sid", F.col(to).alias("idx")).agg(images.alias("v"))


def _parts(keys: DataFrame) -> DataFrame:
    """``sid, parts``: the number of groups that each matrix's keys are dealt to."""
    return keys.groupBy("sid").agg(F.ceil(F.count(F.lit(1)) / PART_KEYS).alias("parts"))


def _triangle(table: np.ndarray, sid: int, part: int) -> pd.DataFrame:
    factor = np.linalg.qr(table, mode="r")
    return pd.DataFrame({"sid": [sid], "part": [part], "width": [table.shape[1]], "triangle": [factor.tobytes()]})


def _of_keys(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
    return _triangle(np.stack(pdf["q"]), *key)


def _of_triangles(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
    return _triangle(np.concatenate([_matrix(t, w) for t, w in zip(pdf["triangle"], pdf["width"])]), *key)


def _triangles(keyed: DataFrame, most: int) -> DataFrame:
    """One triangular QR factor of all rows ``q`` for each matrix, whose keys lie in up to ``most`` parts."""
    found = keyed.select("sid", "part", "q").groupBy("sid", "part").applyInPandas(_of_keys, _TRIANGLE)
    while most > 1:
        found = found.groupBy("sid", F.floor(F.col("part") / FAN_IN).alias("part")).applyInPandas(_of_triangles, _TRIANGLE)
        most = -(-most // FAN_IN)
    return found


def _with_each_part(keyed: DataFrame, parts: DataFrame, by_matrix: DataFrame, work: Callable, schema: str) -> DataFrame:
    """``work`` on every part's keys together with the row of ``by_matrix`` for their matrix."""
    part = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part")
    copies = by_matrix.join(parts, "sid").select(*by_matrix.columns, part)
    return keyed.groupBy("sid", "part").cogroup(copies.groupBy("sid", "part")).applyInPandas(work, schema)


def _turns(components: int, tol: float) -> Callable:
    """How each matrix's basis takes up the newest products, and whether it needs them.

    Rows of the triangle belong to ``[Q | W]``, with ``W = AᵀA`` times the newest
    ``fresh`` vectors of ``Q``.  ``gram`` is ``QᵀAᵀAQ``.
    """

    def turn(rows: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in rows:
            for row in pdf.itertuples():
                width, fresh = int(row.old_width), int(row.fresh)
                triangle = _matrix(row.triangle, row.width)
                own, outside = triangle[:width, :width], triangle[width:, width:]
                shift = np.linalg.solve(own, triangle[:width, width:])
                gram = np.zeros((width, width))
                old = width - fresh
                if width:
                    gram[:old, :old] = _matrix(row.gram, old)
                    gram[:, old:] = shift
                    gram[old:, :old] = shift[:old].T
                    gram[old:, old:] = (shift[old:] + shift[old:].T) / 2
                _, s, vt = np.linalg.svd(outside, full_matrices=False)
                values, vectors = np.linalg.eigh(gram)
                kept = s > _ROUNDING * max(values.max(initial=0), s.max(initial=0))
                settled = False
                if width >= components:
                    missed = np.linalg.norm(outside @ vectors[old:, -components:], axis=0)
                    settled = bool((missed <= tol * values[-components:]).all())
                yield pd.DataFrame(
                    {
                        "sid": [row.sid], "width": [width], "fresh": [int(kept.sum())], "done": [settled or not kept.any()],
                        "gram": [gram.tobytes()], "own": [own.tobytes()], "shift": [shift.tobytes()],
                        "mix": [(vt[kept].T / s[kept]).tobytes()],
                    }
                )

    return turn


def _extend(keys: pd.DataFrame, turn: pd.DataFrame) -> pd.DataFrame:
    """The newest products, freed from what the basis holds and made orthonormal, after the old basis."""
    if keys.empty or turn.empty:
        return pd.DataFrame({"sid": [], "part": [], "idx": [], "q": []})
    width, fresh = int(turn["width"][0]), int(turn["fresh"][0])
    table = np.stack(keys["q"])
    basis, products = table[:, :width], table[:, width:]
    if width:
        products = products - basis @ _matrix(turn["shift"][0], products.shape[1])
    grown = np.hstack([basis, products @ _matrix(turn["mix"][0], fresh)])
    return keys[["sid", "part", "idx"]].assign(q=list(grown))


def _mixes(components: int) -> Callable:
    """Singular values, and the components' coefficients in the basis, from the triangles of ``A·Q`` and ``Q``."""

    def mix(rows: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in rows:
            for row in pdf.itertuples():
                own = _matrix(row.own, row.width)
                _, s, vt = np.linalg.svd(np.linalg.solve(own.T, _matrix(row.triangle, row.width).T).T, full_matrices=False)
                kept = np.flatnonzero((s > RANK_TOL * s.max(initial=0)) & (s > 0))[:components]
                yield pd.DataFrame({"sid": [row.sid], "sigma": [s[kept]], "coefficients": [np.linalg.solve(own, vt[kept].T).tobytes()]})

    return mix


def _elements(left: bool) -> Callable:
    def elements(keys: pd.DataFrame, mix: pd.DataFrame) -> pd.DataFrame:
        if keys.empty or mix.empty or not len(mix["sigma"][0]):
            return pd.DataFrame({"sid": [], "component": [], "idx": [], "sigma": [], "value": []})
        sigma = np.asarray(mix["sigma"][0])
        values = np.stack(keys["q"]) @ _matrix(mix["coefficients"][0], len(sigma))
        if left:
            values = values / sigma
        n = len(keys)
        return pd.DataFrame(
            {
                "sid": keys["sid"].iloc[0], "component": np.repeat(np.arange(1, len(sigma) + 1), n),
                "idx": np.tile(keys["idx"], len(sigma)), "sigma": np.repeat(sigma, n), "value": values.T.ravel(),
            }
        )

    return elements


def _most(parts: DataFrame) -> int:
    return parts.agg(F.max("parts")).first()[0] or 0


def singular_components(cells: DataFrame, components: int = 10, tol: float = 0.005) -> DataFrame:
    """``sid, component, side, idx, sigma, value``: the largest singular values with their unit vectors.

    ``cells``: ``sid, row_idx, col_idx, val``, one row per cell, finite.  ``side``
    is ``left`` (row keys) or ``right`` (column keys).  ``A·v = sigma·u`` up to
    rounding, and ``Aᵀ·u`` differs from ``sigma·v`` by at most ``tol`` of
    ``sigma``.  A matrix of lower rank has fewer components.
    """
    if components > BLOCK:
        raise ValueError(f"at most {BLOCK} components")
    spark = cells.sparkSession
    root = new_work_dir(spark, "factors")
    cells = _saved(cells.select("sid", "row_idx", "col_idx", "val"), _CELLS, root, "cells")
    columns = cells.select("sid", F.col("col_idx").alias("idx")).distinct()
    parts = _saved(_parts(columns), "sid long, parts long", root, "parts")
    most = _most(parts)
    part = F.pmod(F.xxhash64("idx"), "parts").alias("part")
    draws = F.array(*[uniform_from_text(F.concat_ws(":", F.lit(f"factors:{i}"), "idx")) - 0.5 for i in range(BLOCK)])
    keyed = _saved(columns.join(parts, "sid").select("sid", part, "idx", draws.alias("q")), _KEYED, root, "products_000")
    before = parts.select("sid", F.lit(0).alias("old_width"), F.lit(0).alias("fresh"), F.lit(None).cast("binary").alias("gram"))
    step = 0
    while True:
        observed = Observation()
        turns = _triangles(keyed, most).join(before, "sid").mapInPandas(_turns(components, tol), _TURN)
        turns = _saved(turns.observe(observed, F.count_if(~F.col("done")).alias("active")), _TURN, root, f"turns_{step:03d}")
        if not observed.get.get("active"):
            break
        going = turns.where(~F.col("done"))
        basis = _saved(_with_each_part(keyed.join(going, "sid", "left_semi"), parts.join(going, "sid", "left_semi"), going, _extend, _KEYED), _KEYED, root, f"basis_{step:03d}")
        step += 1
        sizes = going.select("sid", (F.col("width") + F.col("fresh")).alias("old_width"), "fresh", "gram")
        newest = basis.join(sizes.select("sid", "old_width", "fresh"), "sid").select("sid", "idx", F.slice("q", F.col("old_width") - F.col("fresh") + 1, F.col("fresh")).alias("v"))
        images = _saved(_times(cells, newest, "col_idx", "row_idx"), _VECTORS, root, f"images_{step:03d}")
        back = _times(cells, images, "row_idx", "col_idx")
        keyed = _saved(basis.join(back, ["sid", "idx"]).select("sid", "part", "idx", F.concat("q", "v").alias("q")), _KEYED, root, f"products_{step:03d}")
        before = sizes
    return _components(spark, root, step, parts, components)


def _all_steps(spark: SparkSession, root: str, name: str, schema: str, steps: int) -> DataFrame:
    """A table of every step, with its number ``step``."""
    whole = spark.read.schema(schema).parquet(*[os.path.join(root, f"{name}_{k:03d}") for k in range(1, steps + 1)])
    return whole.withColumn("step", F.regexp_extract(F.input_file_name(), rf"/{name}_(\d+)/", 1).cast("int"))


def _components(spark: SparkSession, root: str, steps: int, parts: DataFrame, components: int) -> DataFrame:
    """Left and right vectors of every matrix, from the basis with which it was done."""
    if not steps:
        return spark.createDataFrame([], "sid long, component int, side string, idx long, sigma double, value double")
    ended = _all_steps(spark, root, "turns", _TURN, steps).where("done").select("sid", "step", "width", "own")
    basis = _all_steps(spark, root, "products", _KEYED, steps).join(ended.drop("own"), ["sid", "step"])
    right = basis.select("sid", "part", "idx", F.slice("q", F.lit(1), F.col("width")).alias("q"))
    in_order = F.sort_array(F.collect_list(F.struct("step", "v")))
    images = _all_steps(spark, root, "images", _VECTORS, steps).groupBy("sid", "idx").agg(F.flatten(in_order["v"]).alias("q"))
    images = _saved(images, "sid long, idx long, q array<double>", root, "images")
    row_parts = _saved(_parts(images), "sid long, parts long", root, "row_parts")
    left = images.join(row_parts, "sid").select("sid", F.pmod(F.xxhash64("idx"), "parts").alias("part"), "idx", "q")
    triangles = _triangles(left, _most(row_parts)).select("sid", "width", "triangle")
    mixes = _saved(triangles.join(ended.select("sid", "own"), "sid").mapInPandas(_mixes(components), _MIX), _MIX, root, "mixes")
    sides = [
        _with_each_part(keyed, by_part, mixes, _elements(side == "left"), _COMPONENTS).withColumn("side", F.lit(side))
        for side, keyed, by_part in (("left", left, row_parts), ("right", right, parts))
    ]
    return sides[0].union(sides[1]).select("sid", "component", "side", "idx", "sigma", "value")
