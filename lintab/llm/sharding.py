"""Placement of documents on a tree of regions, racks and shards by weighted hash draws."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, functions as F

from lintab.llm.tables import let


@dataclass(frozen=True)
class Node:
    """A region, a rack or, without children, a shard.  ``name`` seeds its draws and never changes."""

    name: str
    children: tuple["Node", ...] = ()
    own_weight: float = 1.0
    shard: int = -1

    @property
    def weight(self) -> float:
        return sum(c.weight for c in self.children) if self.children else self.own_weight


def shard_tree(shards: int, racks_per_region: int = 3, shards_per_rack: int = 4, planned: int = 24) -> Node:
    """The tree of ``shards`` equal shards.

    The first ``planned`` ones fill racks and regions in order.  Each later
    shard opens a region of its own, so it changes the weight of no older
    subtree and takes documents from all of them into itself alone.
    """
    leaf = lambda i: Node(f"shard-{i}", shard=i)
    first = min(shards, planned)
    racks = [Node(f"rack-{i // shards_per_rack}", tuple(map(leaf, range(i, min(i + shards_per_rack, first))))) for i in range(0, first, shards_per_rack)]
    regions = [Node(f"region-{i // racks_per_region}", tuple(racks[i : i + racks_per_region])) for i in range(0, len(racks), racks_per_region)]
    return Node("root", (*regions, *(Node(f"region-of-{i}", (leaf(i),)) for i in range(planned, shards))))


def reweighted(tree: Node, weights: dict[int, float]) -> Node:
    """``tree`` with other weights for some shards."""
    return replace(tree, children=tuple(reweighted(c, weights) for c in tree.children), own_weight=weights.get(tree.shard, tree.own_weight))


def place(tree: Node, key: Column) -> Column:
    """The shard of ``key``: at each level the child whose weighted draw is best.

    A child's draw is -ln(u) / weight, with u from a hash of the key and the
    child's name, so children win in proportion to their weights, and a changed
    weight moves keys only into or out of the subtree that holds it.  Children
    of weight 0 get nothing.
    """
    inner, leaves, depth, level = {}, {}, 0, [tree]
    while level:
        inner |= {node.name: [c for c in node.children if c.weight > 0] for node in level if node.children}
        leaves |= {node.name: node.shard for node in level if not node.children}
        level = [c for node in level for c in node.children]
        depth += bool(level)
    member = lambda c: F.struct(F.lit(c.name).alias("name"), F.lit(float(c.weight)).alias("weight"))
    children = F.create_map(*[x for name, below in inner.items() for x in (F.lit(name), F.array(*map(member, below)))]) if inner else None
    shards = F.create_map(*[x for name, shard in leaves.items() for x in (F.lit(name), F.lit(shard))])

    def draw(child: Column) -> Column:
        u = (F.shiftrightunsigned(F.xxhash64(key, child["name"]), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
        return F.struct((-F.log(u) / child["weight"]).alias("draw"), child["name"].alias("name"))

    node = F.lit(tree.name)
    for _ in range(depth):
        node = let(node, lambda at: F.coalesce(F.array_min(F.transform(F.try_element_at(children, at), draw))["name"], at))
    return F.try_element_at(shards, node)


def numbered(rows: DataFrame, group: str, order: list[str], block_rows: int = 100_000) -> DataFrame:
    """``rows`` with ``slot`` (long): their numbers from 0, without gaps, within each value of ``group``.

    Each group is numbered in blocks of about ``block_rows`` rows, dealt by a
    hash of ``order``, in parallel; the blocks' sizes give where each starts.
    """
    blocks = max(1, rows.count() // block_rows)
    dealt = rows.withColumn("_block", F.pmod(F.xxhash64(*order), F.lit(blocks)))
    sizes = dealt.groupBy(group, "_block").agg(F.count("*").alias("_n"))
    before = Window.partitionBy(group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(group, "_block", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    within = F.row_number().over(Window.partitionBy(group, "_block").orderBy(*order))
    return dealt.join(starts, [group, "_block"]).select(*rows.columns, (F.col("_start") + within - 1).alias("slot"))


def shard_documents(docs: DataFrame, shards: int = 24, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot, grown_shard`` of every row.

    The id and the number of shards alone decide the shard; ``grown_shard`` is
    the shard with one more of them, either the same or the new one.  ``size``
    is the text's UTF-8 bytes plus 8.  Null texts count as empty.  Repeated
    rows and rows without an id share a shard and get slots of their own.
    """
    text = F.encode(F.coalesce(F.col(text_col), F.lit("")), "UTF-8")
    key = F.coalesce(F.col(id_col).cast("string"), F.lit(""))
    rows = docs.select(
        F.col(id_col).alias("doc_id"),
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        place(shard_tree(shards), key).alias("shard"),
        place(shard_tree(shards + 1, planned=shards), key).alias("grown_shard"),
    )
    return numbered(rows, "shard", ["doc_id", "text_crc32"])
