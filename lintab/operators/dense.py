"""Normal equations of dense row data (``Xᵀ·X`` and ``Xᵀ·y``) by partial aggregation.

Row data (one array of features per row, possibly ragged) would turn into
``k**2`` pair records per row if expressed as a coordinate self-join.
Instead each task multiplies the rows it holds as one NumPy block
(``X_blockᵀ · X_block``) and emits ``k**2 + k`` partial sums per data set; a
keyed ``sum`` then adds the partials of all tasks.  The shuffle carries
``tasks × k**2`` numbers, independent of the number of rows.

Positions a short row lacks count as 0; a long row adds a feature.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lintab.udf import ship_by_value

ship_by_value(__name__)

_PARTIAL_SCHEMA = "_key long, part string, i long, j long, val double"


def _block(vals: pd.Series) -> np.ndarray:
    """Stack ragged arrays into a zero-padded 2-D block without a Python loop per value."""
    lens = vals.map(len).to_numpy()
    width = int(lens.max()) if len(lens) else 0
    out = np.zeros((len(lens), width))
    if width == 0:
        return out
    flat = np.concatenate([np.asarray(v, dtype=float) for v in vals.to_numpy()])
    rows = np.repeat(np.arange(len(lens)), lens)
    cols = np.arange(flat.size) - np.repeat(np.cumsum(lens) - lens, lens)
    out[rows, cols] = flat
    return out


def _partial_sums(with_rhs: bool):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        gram: dict[int, np.ndarray] = {}
        rhs: dict[int, np.ndarray] = {}
        for pdf in batches:
            for key, group in pdf.groupby("_key", sort=False):
                x = _block(group["_vals"])
                g = x.T @ x
                prev = gram.get(key)
                if prev is not None and prev.shape != g.shape:
                    n = max(prev.shape[0], g.shape[0])
                    grown = np.zeros((n, n))
                    grown[: prev.shape[0], : prev.shape[0]] += prev
                    grown[: g.shape[0], : g.shape[0]] += g
                    g, prev = grown, None
                gram[key] = g if prev is None else prev + g
                if with_rhs:
                    c = x.T @ group["_y"].to_numpy(dtype=float)
                    old = rhs.get(key)
                    if old is not None and old.shape != c.shape:
                        n = max(old.shape[0], c.shape[0])
                        grown_c = np.zeros(n)
                        grown_c[: old.shape[0]] += old
                        grown_c[: c.shape[0]] += c
                        c, old = grown_c, None
                    rhs[key] = c if old is None else old + c
        for key, g in gram.items():
            k = g.shape[0]
            ii, jj = np.meshgrid(np.arange(k), np.arange(k), indexing="ij")
            yield pd.DataFrame(
                {"_key": key, "part": "gram", "i": ii.ravel(), "j": jj.ravel(), "val": g.ravel()}
            )
            if with_rhs:
                c = rhs[key]
                yield pd.DataFrame(
                    {"_key": key, "part": "rhs", "i": np.arange(c.shape[0]), "j": None, "val": c}
                ).astype({"j": "Int64"})

    return run


def row_normal_equations(
    rows: DataFrame, key: str = "matrix_id", vals: str = "vals", label: str | None = "label"
) -> DataFrame:
    """``key, part, i, j, val``: ``part='gram'`` holds ``Xᵀ·X`` (every pair of
    positions below the longest row) and ``part='rhs'`` holds ``Xᵀ·y`` with a
    null ``j``.  Without ``label`` only the gram part is produced.

    Rows must have non-null arrays free of null elements (and a non-null
    label when one is used).
    """
    cols = [F.col(key).alias("_key"), F.col(vals).alias("_vals")]
    if label is not None:
        cols.append(F.col(label).cast("double").alias("_y"))
    partial = rows.select(*cols).mapInPandas(_partial_sums(label is not None), _PARTIAL_SCHEMA)
    return (
        partial.groupBy("_key", "part", "i", "j")
        .agg(F.sum("val").alias("val"))
        .withColumnRenamed("_key", key)
    )


def dense_dot(vals: str, weights: str):
    """``sum_j vals[j] * weights[j]``, a missing weight or value counting 0."""
    products = F.zip_with(
        F.col(vals), F.col(weights), lambda a, b: F.coalesce(a, F.lit(0.0)) * F.coalesce(b, F.lit(0.0))
    )
    return F.aggregate(products, F.lit(0.0), lambda acc, v: acc + v)
