"""From raw documents to encoded training data, in five stages.

Each stage works on what the one before it kept and is written before the next
one starts.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from lintab.llm import classifier, lines, pieces, queries, simhash
from lintab.llm.tables import read_table, saved

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier scores below ``queries.GOOD``."""
    score = classifier.quality_score(queries.quality_model(spark, sf_dir), F.col("text"))
    return docs.select(*COLUMNS, score.alias("score")).where(F.col("score") >= queries.GOOD).select(COLUMNS)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of three lines and more that occurred before; documents that keep no word go."""
    left = lines.remove_repeated_lines(docs.select(COLUMNS))
    emptied = (F.col("n_lines_removed") > 0) & (F.trim("text") == "")
    size = F.when(F.col("n_lines_removed") > 0, F.char_length("text")).otherwise(F.col("n_chars")).cast("long").alias("n_chars")
    return left.where(~F.coalesce(emptied, F.lit(False))).select("doc_id", "text", "lang", "source", size)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group with near-equal SimHash fingerprints."""
    return simhash.one_of_each_class(docs, shingle_words=3, max_distance=2).select(COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each document as often as the mixture of sources asks for."""
    mixed = queries.mix_documents(docs).where("mix_copies > 0")
    return mixed.withColumn("copy", F.explode(F.sequence(F.lit(1), "mix_copies"))).select(COLUMNS)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Piece ids of every document."""
    return pieces.encode_documents(docs, pieces.Pieces.load(pieces.default_model()))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", remove_repeated_lines),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("mix sources", mix_sources),
    ("encode", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
