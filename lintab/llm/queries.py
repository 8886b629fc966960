"""Ready-made corpus jobs of the form ``job(spark, base_dir)`` over the tables ``documents``, ``labels`` and ``embeddings``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from lintab.llm import classifier, likelihood, lines, mixing, nearest, passages, personal, phrases, pieces, runs, sharding, simhash
from lintab.llm.tables import read_table

#: Least score of a good document.
GOOD = 0.7
#: The mixture takes about a third from the crawl and shares the rest among the curated sources of each language.
TARGET = mixing.Share(
    children={
        name: mixing.Share(weight, children={"en": mixing.Share(0.6), "de": mixing.Share(0.15), "fr": mixing.Share(0.15), "es": mixing.Share(0.1)}, default=0.05)
        for name, weight in {"crawl": 0.35, "curated": 0.65}.items()
    }
)


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document belong to passages of 35 words or more that the corpus repeats, and a digest of the rest."""
    kept = passages.remove_repeated_passages(read_table(spark, base_dir, "documents"), length=35)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))


def documents_without_repeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents, without the lines of three-line windows that occurred before."""
    return lines.remove_repeated_lines(read_table(spark, base_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's SimHash and the smallest id among the documents that chains of near-equal fingerprints link to it."""
    classes = simhash.near_duplicate_classes(read_table(spark, base_dir, "documents"), shingle_words=3, max_distance=2)
    return classes.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's shard among 24, its place there, and its shard after one more is added."""
    placed = sharding.shard_documents(read_table(spark, base_dir, "documents"), shards=24)
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def document_quality_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text statistics and the verdict of the likelihood ratio; documents marked good and not toxic are the trusted ones."""
    trusted = read_table(spark, base_dir, "labels").where("quality = 1 AND toxic = 0").select("doc_id")
    return likelihood.judge_documents(read_table(spark, base_dir, "documents"), trusted)


def encoded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Piece ids of every document, and whether they decode to the very text."""
    return pieces.encode_documents(read_table(spark, base_dir, "documents"), pieces.Pieces.load(pieces.default_model()))


def held_out(doc_id: str = "doc_id") -> Column:
    """A quarter of the ids, whose labels no model learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def quality_model(spark: SparkSession, base_dir: str) -> classifier.FactorisationMachine:
    """The classifier fitted on labelled documents that aren't held out."""
    labels = read_table(spark, base_dir, "labels").where(~held_out()).select("doc_id", F.col("quality").alias("label"))
    return classifier.fit_on_sample(read_table(spark, base_dir, "documents"), labels)


def document_quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's chance to be a good one, and the verdict at ``GOOD``."""
    score = classifier.quality_score(quality_model(spark, base_dir), F.col("text"))
    return read_table(spark, base_dir, "documents").select("doc_id", score.alias("score")).select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))


def mixed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with the number of times that the mixture takes it."""
    return mix_documents(read_table(spark, base_dir, "documents")).drop("text")


def mix_documents(docs: DataFrame) -> DataFrame:
    domain = F.when(F.col("source") == "src0", "crawl").otherwise("curated")
    return mixing.mix(docs, {"domain": domain, "lang": F.col("lang"), "source": F.col("source")}, TARGET, budget_share=1.0, max_epochs=2)


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five vectors with the greatest inner products with every fiftieth vector, in whole 256ths."""
    vectors = read_table(spark, base_dir, "embeddings")
    usable = vectors.where(nearest.usable(F.col("embedding")))
    whole = usable.select(F.col("vec_id").cast("long").alias("id"), F.transform("embedding", lambda v: F.floor(v.cast("double") * 256).cast("double")).alias("vector"))
    best = nearest.top_k(whole, queries=F.col("id") % 50 == 0, k=5)
    return best.select("query_id", "rank", "vec_id", F.col("score").cast("long").alias("score"))


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Each document's runs of repeated words: how many, the one with the most periods, and digests of all runs and of the text without their repeats."""
    found = runs.collapse_periodic_runs(docs).withColumn("runs", F.arrays_zip(F.col("starts").alias("start"), F.col("lengths").alias("length"), F.col("periods").alias("period")))
    most = F.aggregate("runs", F.get("runs", F.lit(0)), lambda best, run: F.when(run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best))
    listed = F.array_join(F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n"))), "")
    best = found.select("*", most.alias("best"))
    return best.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(listed.cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )


def collocations_by_language(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 2000 phrases of two and three words of each language that stand out most from their parts."""
    found = phrases.collocations(read_table(spark, base_dir, "documents"), min_count=10, max_words=3)
    best = phrases.best_of_each_language(found, 2000)
    return best.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's counts of strictly valid personal data by kind, a digest of their places, and the places of all that was found."""
    found = personal.find_personal_data(read_table(spark, base_dir, "documents"))
    names = F.array(*[F.lit(kind.name) for kind in personal.KINDS])

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda span: F.concat_ws(":", F.get(names, span["kind"]), span["start"], span["end"])), ",")

    def count(number: int) -> Column:
        return F.size(F.filter("strict", lambda span: span["kind"] == number)).cast("long")

    counts = [count(k).alias(f"n_{kind.name}") for k, kind in enumerate(personal.KINDS)]
    everything = F.array_sort(F.concat("strict", "added"))
    return found.select("doc_id", *counts, F.sha2(listed(F.col("strict")).cast("binary"), 256).alias("base_sha256"), listed(everything).alias("spans"))
