"""Connected components of many graphs at once, each graph held as links between whole-number keys.

Every pass has two halves.  First each node hands its larger neighbours over to
the smallest of its neighbours and itself, then its smaller ones.  Links never
leave their component, and chains fold up until every node hangs on its
component's smallest key.  The number of passes grows with the logarithm of the
longest chain (Kiveris and others, "Connected Components in MapReduce and
Beyond", 2014).

Each half writes the smallest neighbours and the new links under
``spark.checkpoint.dir``.  That cuts the plan, survives lost executors, and lets
adaptive execution split the join where a hub has very many links.  Only counts
and sums of hashes reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from lintab.session import new_work_dir

_LINKS = "sid long, hi long, lo long"
_LEAST = "sid long, node long, least long"


def _saved(df: DataFrame, schema: str) -> tuple[DataFrame, tuple]:
    """``df`` written and read back, with its row count and a sum of row hashes."""
    path = new_work_dir(df.sparkSession, "components")
    seen = Observation()
    row_hash = F.xxhash64(*df.columns).cast("decimal(20,0)")
    df.observe(seen, F.count(F.lit(1)).alias("n"), F.sum(row_hash).alias("hash")).write.parquet(path)
    return df.sparkSession.read.schema(schema).parquet(path), (seen.get["n"], seen.get["hash"])


def _links(pairs: DataFrame) -> DataFrame:
    """Each link once, from its larger to its smaller end."""
    ends = pairs.where("a != b").select("sid", F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
    return ends.distinct()


def _half(links: DataFrame, larger: bool) -> tuple[DataFrame, tuple]:
    """Link the larger (or smaller) neighbours of every node to the smallest node around it."""
    down = links.select("sid", F.col("hi").alias("node"), F.col("lo").alias("other"))
    both = down.union(links.select("sid", F.col("lo").alias("node"), F.col("hi").alias("other"))) if larger else down
    least, _ = _saved(both.groupBy("sid", "node").agg(F.least("node", F.min("other")).alias("least")), _LEAST)
    handed = links.select("sid", F.col("lo").alias("node"), F.col("hi").alias("other")) if larger else down
    moved = handed.join(least, ["sid", "node"]).select("sid", F.col("other").alias("a"), F.col("least").alias("b"))
    if not larger:
        moved = moved.union(least.select("sid", F.col("node").alias("a"), F.col("least").alias("b")))
    return _saved(_links(moved), _LINKS)


def connected_components(links: DataFrame) -> DataFrame:
    """``sid, idx, root``: the smallest key in the component of every node that has a link.

    ``links``: ``sid, a, b`` (longs) in any direction, repeats and loops allowed.
    A node without a link to another has no row.
    """
    now, state = _saved(_links(links), _LINKS)
    while True:
        large, _ = _half(now, larger=True)
        now, after = _half(large, larger=False)
        if after == state:
            break
        state = after
    leaves = now.select("sid", F.col("hi").alias("idx"), F.col("lo").alias("root"))
    return leaves.union(now.select("sid", F.col("lo").alias("idx"), F.col("lo").alias("root")).distinct())
