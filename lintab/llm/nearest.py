"""Exact top-k search by inner product, with candidates ruled out by their distances to pivots."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from lintab.llm.tables import map_columns, saved

PIVOTS = 64
#: Vectors of one block; a task compares a block of queries with a block of candidates.
BLOCK = 4096
#: Candidates compared at a time, in the order of their bounds.
STEP = 256


def _distances(x: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum((x**2).sum(axis=1)[:, None] + (pivots**2).sum(axis=1) - 2 * x @ pivots.T, 0))


def search_block(queries: tuple, candidates: tuple, k: int) -> list[tuple[int, int, float]]:
    """``query_id, vec_id, score`` of each query's best ``k`` candidates, smaller ids first among equals.

    Each side is ids, vectors and distances to the pivots.  By the triangle
    inequality the greatest difference of two vectors' distances to a pivot is a
    lower bound of their own distance, hence an upper bound of their inner
    product.  Candidates are compared in the order of their bounds until the
    next bound can't reach the k-th best score.
    """
    (query_ids, q, q_far), (ids, x, x_far) = queries, candidates
    squares = (x**2).sum(axis=1)
    found = []
    for own, vector, far in zip(query_ids, q, q_far):
        size = vector @ vector
        least = np.abs(x_far - far).max(axis=1)
        # The margin covers the rounding of distances.
        most = (size + squares - least**2) / 2 + 1e-6 * (size + squares)
        order = np.argsort(-most)
        best_ids, best = np.zeros(0, np.int64), np.zeros(0)
        for start in range(0, len(order), STEP):
            part = order[start : start + STEP]
            if len(best) == k and most[part[0]] < best[-1]:
                break
            part = part[ids[part] != own]
            best_ids, best = np.concatenate((best_ids, ids[part])), np.concatenate((best, x[part] @ vector))
            first = np.lexsort((best_ids, -best))[:k]
            best_ids, best = best_ids[first], best[first]
        found.extend((own, i, score) for i, score in zip(best_ids.tolist(), best.tolist()))
    return found


def _packed(vectors: DataFrame, width: int, pivots: np.ndarray) -> tuple[DataFrame, int]:
    """Blocks of about ``BLOCK`` vectors, with ids, vectors and distances to the pivots as bytes, and the blocks' number."""
    blocks = max(1, -(-vectors.count() // BLOCK))

    def pack(key: tuple, table: pa.Table) -> pa.Table:
        x = np.zeros((table.num_rows, width))
        for row, vector in zip(x, table.column("vector").to_pylist()):
            row[: len(vector)] = vector
        ids = table.column("id").to_numpy()
        return pa.table({"block": [key[0].as_py()], "ids": [ids.tobytes()], "x": [x.tobytes()], "far": [_distances(x, pivots).tobytes()]})

    dealt = vectors.select("id", "vector", F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block"))
    return saved(dealt.groupBy("block").applyInArrow(pack, "block long, ids binary, x binary, far binary"), "vectors"), blocks


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    finite = lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf"))
    return F.coalesce(vector.isNotNull() & F.forall(vector, finite), F.lit(False))


def top_k(vectors: DataFrame, queries: Column, k: int = 5, pivots: int = PIVOTS) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` vectors with the greatest inner products with each query.

    ``vectors`` has ``id`` and ``vector``; ``queries`` is a condition that picks the
    queries.  A query isn't its own candidate, and ties go to smaller ids.
    Vectors that aren't ``usable`` take no part, nor do rows without an id;
    shorter vectors count as having zeros at their end.  Of repeated ids the
    smallest vector counts.  An empty table gives no rows.
    """
    clean = saved(vectors.where(usable(F.col("vector")) & F.col("id").isNotNull()).groupBy("id").agg(F.min("vector").alias("vector")), "vectors")
    width = clean.agg(F.max(F.size("vector"))).first()[0] or 0
    # A fixed number of vectors, however many there are.
    chosen = [r["vector"] for r in clean.orderBy(F.xxhash64("id"), "id").limit(pivots).collect()]
    far = np.array([v + [0.0] * (width - len(v)) for v in chosen]).reshape(len(chosen), width)
    if not chosen:
        far = np.zeros((1, width))

    (asked, ask_blocks), (among, blocks) = _packed(clean.where(queries), width, far), _packed(clean, width, far)
    # Every block of queries meets every block of candidates in a task of its own.
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)).cast("array<bigint>"))
    left = asked.select(F.col("block").alias("a"), each(blocks).alias("b"), F.struct("ids", "x", "far").alias("q"))
    right = among.select(each(ask_blocks).alias("a"), F.col("block").alias("b"), F.struct("ids", "x", "far").alias("c"))
    # Broadcasting one side would gather the copies of all its blocks in the driver.
    pairs = left.hint("merge").join(right, ["a", "b"]).select("q", "c")

    def unpack(block: dict) -> tuple:
        ids = np.frombuffer(block["ids"], np.int64)
        return ids, np.frombuffer(block["x"]).reshape(len(ids), width), np.frombuffer(block["far"]).reshape(len(ids), len(far))

    def convert(read: dict[str, list]) -> dict:
        found = [row for q, c in zip(read["q"], read["c"]) for row in search_block(unpack(q), unpack(c), k)]
        return {name: [row[i] for row in found] for i, name in enumerate(("query_id", "vec_id", "score"))}

    best = map_columns(pairs, convert, "query_id long, vec_id long, score double", rows=1)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
