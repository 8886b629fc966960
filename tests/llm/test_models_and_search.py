"""Classifier by held-out labels, top-k search, fingerprints, placement, mixtures and licences by brute force on small rows."""

from __future__ import annotations

import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from lintab.llm import classifier, licenses, mixing, nearest, notices, queries, sharding, simhash


def test_pairs_are_summed_in_linear_time():
    draw = np.random.default_rng(1)
    x, v, w = draw.normal(size=9), draw.normal(size=(9, 4)), draw.normal(size=9)
    model = classifier.FactorisationMachine(0.3, w, v, np.zeros(9), np.ones(9))
    plain = 0.3 + x @ w + sum(v[i] @ v[j] * x[i] * x[j] for i, j in itertools.combinations(range(9), 2))
    assert np.isclose(model.scores(x[None])[0], 1 / (1 + np.exp(-plain)))


def test_held_out_documents_are_judged_well(spark):
    base = data_dir("sf0.01")
    scored = queries.document_quality_scores(spark, base).join(spark.read.parquet(base + "/labels.parquet"), "doc_id").where("held_out").collect()
    right = [r["predicted"] == r["quality"] for r in scored]
    assert len(right) > 50 and sum(right) / len(right) > 0.95


def test_classifier_without_labels_or_texts(spark):
    docs = spark.createDataFrame([(1, None), (None, ""), (2, "some words")], "doc_id long, text string")
    model = classifier.fit_on_sample(docs, spark.createDataFrame([], "doc_id long, label int"))
    scores = [r[0] for r in docs.select(classifier.quality_score(model, F.col("text"))).collect()]
    assert np.allclose(scores, 0.5, atol=0.01)


def test_one_very_long_word_spoils_no_score(spark):
    """Also with extra columns that have the names of the fit's own."""
    texts = [f"plain words number {i} and more of them" if i % 2 else "### !!! ###" for i in range(40)] + ["x" * 1_000_000]
    docs = spark.createDataFrame([(i, text, "clash", 1) for i, text in enumerate(texts)], "doc_id long, text string, label string, _id int")
    model = classifier.fit_on_sample(docs, spark.createDataFrame([(i, i % 2) for i in range(41)], "doc_id long, label int"))
    scores = [r[0] for r in docs.select(classifier.quality_score(model, F.col("text"))).collect()]
    assert len(scores) == 41 and all(0 <= score <= 1 for score in scores) and scores[1] > 0.5 > scores[0]


def test_top_k_is_exact(spark, monkeypatch):
    monkeypatch.setattr(nearest, "BLOCK", 60)
    monkeypatch.setattr(nearest, "STEP", 7)
    draw = np.random.default_rng(2)
    centres = draw.normal(size=(5, 6)) * 200
    vectors = {i: np.floor(centres[i % 5] + draw.normal(size=6) * 9).tolist() for i in range(250)}
    vectors |= {250: vectors[3], 251: vectors[3], 252: [0.0] * 6, 253: [1.0]}
    rows = [*vectors.items(), (3, vectors[3]), (300, None), (301, [None] * 6), (302, [float("nan")] * 6), (303, [float("inf")] * 6), (None, vectors[1])]
    got = defaultdict(list)
    for r in nearest.top_k(spark.createDataFrame(rows, "id long, vector array<double>"), F.col("id") % 7 == 3, k=4).orderBy("query_id", "rank").collect():
        got[r["query_id"]].append((r["vec_id"], r["score"]))
    wide = {i: np.array(v + [0.0] * (6 - len(v))) for i, v in vectors.items()}
    for q in (i for i in wide if i % 7 == 3):
        assert got.pop(q) == sorted(((i, float(v @ wide[q])) for i, v in wide.items() if i != q), key=lambda x: (-x[1], x[0]))[:4]
    assert not got
    assert nearest.top_k(spark.createDataFrame([], "id long, vector array<double>"), F.col("id") > 0).collect() == []


def test_copies_of_vector_blocks_are_not_broadcast(spark, monkeypatch):
    plans = []
    convert = nearest.map_columns
    monkeypatch.setattr(nearest, "map_columns", lambda df, *rest, **options: plans.append(df._jdf.queryExecution().executedPlan().toString()) or convert(df, *rest, **options))
    rows = [(i, [float(i), 1.0]) for i in range(50)]
    assert nearest.top_k(spark.createDataFrame(rows, "id long, vector array<double>"), F.col("id") % 10 == 0, k=2).count() == 10
    assert len(plans) == 1 and "Join" in plans[0] and "Broadcast" not in plans[0]


def test_fingerprint_classes(spark):
    draw = random.Random(4)
    base = " ".join(f"w{draw.randrange(999)}" for _ in range(400))
    texts = [base, base.upper(), *(base.replace(f"w{n}", "x", 1) for n in range(40)), "", None, "a", "a b", " ".join(f"v{n}" for n in range(99))]
    rows = [(i + 5, t, i) for i, t in enumerate(texts)] + [(5, base, 0)]
    prints = [(i, simhash.fingerprint(t.encode() if t else None)) for i, t, _ in rows]
    root = {i: i for i, _ in prints}
    changed = True
    while changed:
        changed = False
        for (a, x), (b, y) in itertools.combinations(prints, 2):
            if ((x ^ y) & (1 << 64) - 1).bit_count() <= 2 and root[a] != root[b]:
                root[a] = root[b] = min(root[a], root[b])
                changed = True
    got = simhash.near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string, fingerprint int")).collect()
    assert len(got) == len(rows) and {r["doc_id"]: r["component_id"] for r in got} == root


def test_different_texts_with_one_id_both_stay(spark):
    rows = [(1, "the sun rose over the quiet harbour"), (1, "prices of grain fell again last week"), (1, "prices of grain fell again last week"), (2, "the sun rose over the quiet harbour"), (None, "no id")]
    got = simhash.one_of_each_class(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter(map(tuple, got)) == Counter([rows[0], rows[1], rows[4]])


def test_placement_moves_only_what_weights_change(spark):
    keys = spark.range(4000).select(F.col("id").cast("string").alias("key"))
    tree = sharding.shard_tree(24)
    changed = sharding.reweighted(tree, {5: 0.0})
    grown = sharding.shard_tree(25, planned=24)
    rows = keys.select(*[sharding.place(t, F.col("key")).alias(n) for t, n in ((tree, "a"), (changed, "b"), (grown, "c"))]).collect()
    counts = Counter(r["a"] for r in rows)
    assert set(counts) == set(range(24)) and max(counts.values()) < 1.5 * 4000 / 24
    assert all(r["c"] in (r["a"], 24) for r in rows) and any(r["c"] == 24 for r in rows)
    assert all(r["b"] != 5 and (r["b"] == r["a"] or r["a"] < 12) for r in rows)


def test_slots_have_no_gaps(spark):
    rows = [(i % 90, "text " * (i % 4), "x") for i in range(300)] + [(None, None, "x")] * 2
    got = sharding.shard_documents(spark.createDataFrame(rows, "doc_id long, text string, slot string"), shards=5).collect()
    by_shard = defaultdict(list)
    for r in got:
        by_shard[r["shard"]].append(r["slot"])
    assert len(got) == 302 and all(sorted(s) == list(range(len(s))) for s in by_shard.values())


def test_shortages_go_to_siblings_first():
    share = mixing.Share(children={"a": mixing.Share(1), "b": mixing.Share(1)})
    supply = {("a", "x"): 10, ("a", "y"): 500, ("b", "z"): 500}
    assert mixing.plan_budget(supply, 400, share, max_epochs=1) == {("a", "x"): 10, ("a", "y"): 190, ("b", "z"): 200}
    assert mixing.plan_budget(supply, 10_000, share, max_epochs=2) == {("a", "x"): 20, ("a", "y"): 1000, ("b", "z"): 1000}


def test_mixture_keeps_to_its_budget(spark):
    rows = [(i, "w " * (i % 13 + 1), "a" if i % 3 else None, "big" if i % 2 else "small", "clash") for i in range(600)] + [(None, None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, epochs string")
    share = mixing.Share(children={"big": mixing.Share(3), "small": mixing.Share(1)})
    got = mixing.mix(docs, {"source": F.col("source"), "lang": F.col("lang")}, share, budget_share=0.9, max_epochs=2).collect()
    assert len(got) == 601
    have, taken = Counter(), Counter()
    for r in got:
        have[r["mix_source"], r["mix_lang"]] += r["mix_tokens"]
        taken[r["mix_source"], r["mix_lang"]] += r["mix_tokens"] * r["mix_copies"]
    plan = mixing.plan_budget(dict(have), 0.9 * have.total(), share, 2)
    assert all(plan[leaf] - 13 <= taken[leaf] <= plan[leaf] for leaf in plan)
    assert mixing.mix(docs.limit(0), {"source": F.col("source")}, share, 1.0).collect() == []


def test_licences_come_from_the_file_or_the_nearest_folder(spark):
    mit, gpl = licenses.NOTICES["MIT"], licenses.NOTICES["GPL-3.0"]
    words = "plain words that say nothing of the kind\nand more of this work under the sun"
    rows = [
        ("/a/LICENSE", f"{mit}.", 1), ("/a/b/c/COPYING.txt", f"x\n\n{gpl}.\n", 1), ("/a/b/f", words, 1), ("/a/b/c/d/f", words, 1), ("/a/b/c/g", f"{words}\n{mit}\n{words}", 1),
        ("/z/f", words, 1), ("/z/LICENSES.md", mit, 1), (None, mit, 1), (None, None, 1), ("/ab/f", "", 1),
    ]
    got = Counter((r["path"], r["licence"], r["origin"], r["licence_folder"]) for r in licenses.scan_licences(spark.createDataFrame(rows, "path string, text string, folder int")).collect())
    assert got == Counter([
        ("/a/LICENSE", "MIT", "own", None), ("/a/b/c/COPYING.txt", "GPL-3.0", "own", None), ("/a/b/f", "MIT", "inherited", "/a"), ("/a/b/c/d/f", "GPL-3.0", "inherited", "/a/b/c"),
        ("/a/b/c/g", "MIT", "own", None), ("/z/f", None, None, None), ("/z/LICENSES.md", "MIT", "own", None), (None, "MIT", "own", None), (None, None, None, None), ("/ab/f", None, None, None),
    ])
    assert licenses.scan_licences(spark.createDataFrame([], "path string, text string")).collect() == []


def test_common_words_around_a_notice_do_not_hide_it(spark):
    rows = [(f"/a/{i}", "this program and its many parts are made under the sun" if i % 3 else "the rest is of no account") for i in range(400)]
    rows += [("/b/common", "This program and its parts are released under the MIT License"), ("/b/rare", "Zyx qwv released under the MIT License jkp")]
    got = {r["path"]: r["licence"] for r in licenses.scan_licences(spark.createDataFrame(rows, "path string, text string")).where("path LIKE '/b/%'").collect()}
    assert got == {"/b/common": "MIT", "/b/rare": None}


def test_licences_are_known_by_text_title_header_and_tag(spark):
    texts = notices.whole_texts()
    rows = [(f"/{name}/LICENSE", f"Copyright (c) 2020 Qwv Zyx\n\n{text}", name) for name, text in texts.items()]
    rows += [(f"/{name}/src/a.c", "int main;", name) for name in texts]
    rows += [
        ("/t/1", "The MIT License (MIT)", "MIT"), ("/t/2", "GNU GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007", "GPL-3.0"), ("/t/3", "x = 1  # SPDX-License-Identifier: MIT", "MIT"),
        ("/t/4", "/* SPDX-License-Identifier: (GPL-2.0-only OR MIT) */", "(GPL-2.0 OR MIT)"), ("/t/5", texts["MIT"].split("\n\n")[1], "MIT"),
        ("/t/6", "/*\n" + texts["BSD-3-Clause"] + "*/\nint main;", "BSD-3-Clause"), ("/t/7", "License", None), ("/t/8", "Released under the license", None),
        ("/t/9", "# This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU General Public License as published by\n"
         "# the Free Software Foundation, either version 2 of the License, or\n# (at your option) any later version.", "GPL-2.0"),
    ]
    found = licenses.scan_licences(spark.createDataFrame([r[:2] for r in rows], "path string, text string")).collect()
    assert {r["path"]: r["licence"] for r in found} == {path: licence for path, _, licence in rows}


@pytest.mark.parametrize("job", [queries.document_quality_rules, queries.near_duplicate_documents, queries.mixed_documents, queries.repeated_passages])
def test_every_row_of_odd_tables_has_a_result(spark, odd, job):
    assert job(spark, odd).count() == spark.read.parquet(odd + "/documents.parquet").count()
