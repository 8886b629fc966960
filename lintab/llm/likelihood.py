"""Quality rules: text statistics and the likelihood ratio of hashed n-grams between trusted documents and the whole corpus."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from lintab.llm.tables import SPACE, let, words_of

#: Buckets of hashed n-grams.
BUCKETS = 1 << 16
#: Words of the windows that count as repeated.
REPEAT_WORDS = 8


def _grams(hashes: Column) -> Column:
    """The buckets of a text's words and of its pairs of neighbouring words."""
    pairs = F.when(F.size(hashes) > 1, F.zip_with(F.slice(hashes, 1, F.size(hashes) - 1), F.slice(hashes, 2, F.size(hashes) - 1), lambda a, b: F.xxhash64(a, b)))
    grams = F.concat(hashes, F.coalesce(pairs, F.array().cast("array<bigint>")))
    return F.transform(grams, lambda h: F.pmod(h, F.lit(BUCKETS)).cast("int"))


def _repeated_words(hashes: Column) -> Column:
    """Words in windows that the text holds twice or more."""
    starts = F.when(F.size(hashes) > REPEAT_WORDS, F.sequence(F.lit(0), F.size(hashes) - REPEAT_WORDS))
    windows = F.transform(starts, lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(REPEAT_WORDS)]))

    def covered(ordered: Column) -> Column:
        same = lambda x, i, by: F.coalesce(x["w"] == F.get(ordered, i + by)["w"], F.lit(False))
        found = F.sort_array(F.transform(F.filter(ordered, lambda x, i: same(x, i, -1) | same(x, i, 1)), lambda x: x["i"]))
        step = lambda sum_, i: F.struct(
            (sum_["n"] + i + REPEAT_WORDS - F.greatest(i, sum_["end"])).alias("n"), (i + REPEAT_WORDS).alias("end")
        )
        return F.aggregate(found, F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")), step)["n"]

    def count(windows: Column) -> Column:
        ordered = F.sort_array(F.transform(windows, lambda w, i: F.struct(w.alias("w"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(windows)) < F.size(windows), let(ordered, covered)).otherwise(0)

    return F.coalesce(let(windows, count), F.lit(0)).cast("long")


def log_ratios(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row, ``ratios``: for each bucket log(p / q), with p its share of the trusted documents' n-grams and q that of all.

    ``trusted`` has the ids of trusted documents.  Counts cover all documents;
    each bucket counts one occurrence more on either side, so none is zero.
    """
    marks = trusted.select(F.col(id_col).alias("_trusted_id")).where("_trusted_id IS NOT NULL").distinct().withColumn("trusted", F.lit(1))
    # Trusted ids grow with the corpus, so they are joined by shuffling at every size, never broadcast.
    marked = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("text")).join(marks.hint("merge"), F.col("_id") == F.col("_trusted_id"), "left")
    hashes = F.transform(words_of(F.col("text")), lambda w: F.xxhash64(w))
    counts = marked.select("trusted", F.explode(let(hashes, _grams)).alias("bucket")).groupBy("bucket").agg(F.count("*").alias("n"), F.count("trusted").alias("good"))
    every = docs.sparkSession.range(BUCKETS).select(F.col("id").cast("int").alias("bucket")).join(counts, "bucket", "left").na.fill(0)
    # The table's size is fixed, whatever the size of the corpus.
    table = every.agg(F.sort_array(F.collect_list(F.struct("bucket", "n", "good"))).alias("b"), F.sum("n").alias("all_n"), F.sum("good").alias("all_good"))
    norm = F.log((F.col("all_n") + BUCKETS) / (F.col("all_good") + BUCKETS))
    return table.select(F.transform("b", lambda b: F.log((b["good"] + 1) / (b["n"] + 1)) + norm).alias("ratios"))


def judge_documents(
    docs: DataFrame, trusted: DataFrame, threshold: float = -0.2, min_words: int = 20, max_repeat_percent: int = 30,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """``doc_id``, text statistics, ``log_ratio``, ``base_failed`` and ``kept`` of every row.

    ``log_ratio`` is the mean over the document's n-grams of log(p / q): above 0
    it reads like the trusted documents.  A document is kept if it passes the
    base rules, ``min_words`` and ``max_repeat_percent``, and its ratio is at least
    ``threshold``.  Null and empty texts have no words, ratio 0, and fail the
    base rules.  Rows are judged one by one, so repeated rows get equal verdicts.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    ratios = log_ratios(docs, trusted, id_col, text_col).scalar()
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(f"[^{SPACE}]"))
    mean = lambda grams: F.aggregate(grams, F.lit(0.0), lambda sum_, b: sum_ + F.get("ratios", b)) / F.greatest(F.size(grams), F.lit(1))

    def measured(words: Column) -> Column:
        from_hashes = let(F.transform(words, lambda w: F.xxhash64(w)), lambda h: F.struct(_repeated_words(h).alias("repeated"), let(_grams(h), mean).alias("ratio")))
        return F.struct(F.size(words).cast("long").alias("n_words"), F.char_length(F.array_join(words, "")).cast("long").alias("word_chars"), from_hashes.alias("h"))

    return (
        docs.select(F.col(id_col).alias("doc_id"), text.alias("text"), ratios.alias("ratios"))
        .select(
            "doc_id",
            let(words_of(F.col("text")), measured).alias("m"),
            F.regexp_count("text", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
            let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        )
        .select("doc_id", "m.n_words", "m.word_chars", "n_symbols", "n_dup_lines", F.col("m.h.repeated").alias("n_repeat_words"), F.col("m.h.ratio").alias("log_ratio"))
        .withColumn("base_failed", (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")))
        .withColumn("kept", ~F.col("base_failed") & (F.col("log_ratio") >= threshold))
    )
