"""Removal of passages of whole lines that an earlier document, or an earlier part of the same one, already holds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from lintab.llm.tables import SPACE, let

WINDOW = 3


def _hashes(text: Column) -> Column:
    """Position and hash of every line that holds a word."""
    lines = F.transform(F.split(text, "\n"), lambda line, i: F.struct(i.alias("at"), F.xxhash64(line).alias("h"), line.rlike(f"[^{SPACE}]").alias("has_word")))
    return F.filter(lines, lambda line: line["has_word"])


def _windows(lines: Column) -> Column:
    """Two hashes and the line numbers of every three consecutive lines."""
    return F.transform(
        F.sequence(F.lit(0), F.size(lines) - WINDOW),
        lambda i: F.struct(
            F.xxhash64(*[F.get(lines, i + k)["h"] for k in range(WINDOW)]).alias("key"),
            F.get(lines, i + 1)["h"].alias("middle"),
            F.array(*[F.get(lines, i + k)["at"] for k in range(WINDOW)]).alias("covers"),
        ),
    )


def repeated_line_positions(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, text_hash, covered``: the line numbers, from 0, that later occurrences of repeated three-line windows cover.

    A window is three consecutive lines with words; blank lines between them
    don't count.  Of every window the occurrence with the smallest document id
    and position stays, all others are covered.  Windows are judged on the
    input.  A window's key is two hashes, 128 bits together.  The text's hash
    tells documents with the same id apart.
    """
    lines = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(F.col(text_col)).alias("text_hash"), _hashes(F.col(text_col)).alias("lines"))
    windows = F.when(F.size("lines") >= WINDOW, let(F.col("lines"), _windows))
    found = lines.select("doc_id", "text_hash", F.explode(windows).alias("w")).select("doc_id", "text_hash", "w.*")
    place = F.struct("doc_id", "text_hash", F.col("covers")[0].alias("at"))
    firsts = found.groupBy("key", "middle").agg(F.count("*").alias("n"), F.min(place).alias("first")).where("n > 1").drop("n")
    later = found.join(firsts, ["key", "middle"]).where(~place.eqNullSafe(F.col("first")))
    return later.groupBy("doc_id", "text_hash").agg(F.array_distinct(F.flatten(F.collect_list("covers"))).alias("covered"))


def remove_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with the covered lines cut from ``text_col``, and ``n_lines_removed`` (long).

    The covered positions of overlapping windows are merged, so a passage goes
    as a whole.  Null and short texts come back unchanged.  Repeated rows, with
    equal ids and texts, count as one occurrence and lose the same lines.  An
    extra column of any name is carried along, except that one named
    ``n_lines_removed`` is replaced.
    """
    covered = repeated_line_positions(docs, id_col, text_col).alias("covered")
    kept = docs.drop("n_lines_removed").alias("docs")
    same = F.col(f"docs.{id_col}").eqNullSafe(F.col("covered.doc_id")) & (F.xxhash64(F.col(f"docs.{text_col}")) == F.col("covered.text_hash"))
    text, gone = F.col(f"docs.{text_col}"), F.col("covered.covered")
    rest = let(F.split(text, "\n"), lambda lines: F.transform(F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), gone), lambda i: F.get(lines, i)))
    columns = [F.when(gone.isNull(), text).otherwise(F.array_join(rest, "\n")).alias(c) if c == text_col else F.col(f"docs.`{c}`") for c in kept.columns]
    return kept.join(covered, same, "left").select(*columns, F.coalesce(F.size(gone), F.lit(0)).cast("long").alias("n_lines_removed"))
