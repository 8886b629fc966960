"""Near-duplicate documents by 64-bit SimHash fingerprints and multi-index hashing."""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, Window, functions as F

from lintab.llm.components import connected_components
from lintab.llm.tables import map_columns, saved

BITS = 64
SEED = 42


def fingerprint(text: bytes | None, shingle_words: int = 3) -> int:
    """Signed 64-bit SimHash of a UTF-8 text; zero for a text without words.

    A-Z count as lower case.  Every shingle votes as often as it occurs, and a
    bit is set if more than half of the votes set it.  A text shorter than a
    shingle is one shingle.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    size = min(shingle_words, len(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))[: len(words) - size + 1].tolist()
    digest = xxhash.xxh64_intdigest
    ones, votes = np.zeros(BITS, np.int64), len(starts)
    ends = ends[size - 1 :].tolist()
    for at in range(0, votes, 65536):
        hashes = [digest(joined[a:b], SEED) for a, b in zip(starts[at : at + 65536], ends[at : at + 65536])]
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * ones > votes).view("<i8")[0])


def text_hash(text_col: str = "text") -> Column:
    """Tells apart different texts with the same id."""
    return F.xxhash64(F.col(text_col).cast("binary")).alias("text_hash")


def fingerprints(docs: DataFrame, shingle_words: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, text_hash, fingerprint`` (longs) of every row of ``docs``, whole texts."""

    def convert(read: dict[str, list]) -> dict:
        return {"doc_id": read["doc_id"], "text_hash": read["text_hash"], "fingerprint": [fingerprint(text, shingle_words) for text in read["text"]]}

    slim = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"), text_hash(text_col))
    return map_columns(slim, convert, "doc_id long, text_hash long, fingerprint long")


def fingerprint_links(prints: DataFrame, max_distance: int = 2) -> DataFrame:
    """Links ``a, b`` that connect any two distinct fingerprints within ``max_distance`` (0 or 2) bits.

    A fingerprint has two segments of 32 bits.  For each segment it is entered
    in the table under every value of the segment's Hamming ball of radius 1,
    next to the other segment's own value.  Two fingerprints differ in at most
    two bits exactly if they meet under a common entry.  An entry has at most
    65 members, each linked to the smallest one after its complete distance is
    verified, so a crowd of near-equal fingerprints makes no square of pairs.
    """
    if max_distance not in (0, 2):
        raise ValueError("max_distance is 0 or 2")
    distinct = prints.select("fingerprint").distinct()
    if max_distance == 0:
        return distinct.select(F.col("fingerprint").alias("a"), F.col("fingerprint").alias("b")).where("a != b")
    flips = [0] + [1 << i if i < BITS - 1 else -(1 << i) for i in range(BITS)]
    entries = distinct.select(
        F.col("fingerprint").alias("a"),
        F.explode(F.array(*[F.col("fingerprint").bitwiseXOR(F.lit(flip).cast("long")) for flip in flips])).alias("entry"),
    )
    met = entries.withColumn("b", F.min("a").over(Window.partitionBy("entry")))
    return met.where((F.col("a") != F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance)).select("a", "b")


def _classes(prints: DataFrame, max_distance: int) -> DataFrame:
    """``fingerprint, root, component_id`` of every distinct fingerprint; ``root`` is one fingerprint of its class."""
    first = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(fingerprint_links(prints, max_distance))
    linked = roots.join(first, roots["node"] == first["fingerprint"]).select("node", "root", "first_id")
    least = linked.groupBy("root").agg(F.min("first_id").alias("component_id"))
    classes = linked.join(least, "root").select(F.col("node").alias("fingerprint"), "root", "component_id")
    return first.join(classes, "fingerprint", "left").select(
        "fingerprint", F.coalesce("root", "fingerprint").alias("root"), F.coalesce("component_id", "first_id").alias("component_id")
    )


def near_duplicate_classes(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every row: documents linked by near-equal fingerprints, directly or in a chain.

    ``component_id`` is the smallest id of the component.  Equal fingerprints
    collapse to one before any search, so thousands of copies cost one entry.
    Null and empty texts share the fingerprint zero.  A repeated row is
    returned as often as it occurs; an empty table gives an empty result.
    """
    prints = saved(fingerprints(docs, shingle_words, id_col, text_col), "fingerprints")
    # Saved, so that the join can split a fingerprint that very many copies share.
    return prints.join(saved(_classes(prints, max_distance), "classes"), "fingerprint").select("doc_id", "fingerprint", "component_id")


def one_of_each_class(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """One row of ``docs`` for each class, that with the smallest ``doc_id``, with all its columns.

    Different texts may have the same ``doc_id``; each stands for its own class.
    Rows without a ``doc_id`` can't stand for a class; they all stay.
    """
    prints = saved(fingerprints(docs, shingle_words), "fingerprints")
    first = prints.where("doc_id IS NOT NULL").groupBy("fingerprint").agg(F.min(F.struct("doc_id", "text_hash")).alias("first"))
    kept = first.join(_classes(prints, max_distance), "fingerprint").groupBy("root").agg(F.min("first").alias("first")).select("first.*")
    hashed = docs.withColumn("text_hash", text_hash())
    named = hashed.join(kept, ["doc_id", "text_hash"], "left_semi").dropDuplicates(["doc_id", "text_hash"]).select(docs.columns)
    return named.union(docs.where("doc_id IS NULL"))
