"""Collocations against a brute-force count of every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from lintab.llm import phrases

SCHEMA = "lang string, text string, phrase string, f int"


def brute_force(rows: list[tuple], min_count: int, most: int) -> list[tuple]:
    counts: dict[str, Counter] = {}
    for lang, text, *_ in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", lower):
            words = re.findall("[^ \t]+", piece)
            of = counts.setdefault(lang or "und", Counter())
            of.update(tuple(words[i : i + size]) for size in (1, 2, 3) for i in range(len(words) - size + 1))
    out = []
    for lang, of in counts.items():
        total = sum(c for phrase, c in of.items() if len(phrase) == 1)
        wanted = {phrase: a for phrase, a in of.items() if len(phrase) > 1 and a >= min_count}
        best = []
        for phrase, a in wanted.items():
            if len(phrase) == 2 and any(100 * b >= 50 * a and phrase in (p[:2], p[1:]) for p, b in wanted.items() if len(p) == 3):
                continue
            score, k = min((1_000_000 * a * a // (of[phrase[:k]] * of[phrase[k:]]), k) for k in range(1, len(phrase)))
            best.append((-score, -a, " ".join(phrase).encode(), of[phrase[:k]], of[phrase[k:]]))
        best.sort()
        out += [(lang, rank, p.decode(), -a, left, right, total, -score) for rank, (score, a, p, left, right) in enumerate(best[:most], 1)]
    return sorted(out)


def made_up_rows(seed: int) -> list[tuple]:
    draw = random.Random(seed)
    words = ["the", "The", "of", "é", "É", "a", "b", "c", "ß", "new", "york", "city", "x" * 500]
    text = lambda: "".join(draw.choice(words) + draw.choice([" "] * 9 + [" \t", ", ", ".", "\n", "!? "]) for _ in range(draw.randrange(60)))
    rows = [(draw.choice(["en", "de", None]), text() + draw.choice(["", "new york city", "new york"]), "clash", 1) for _ in range(150)]
    return rows + [("en", None, None, None), ("fr", "", None, None), ("es", " ,. ", None, None), ("en", "hot dog " * 3000, None, None), rows[0], rows[0]]


def mined(docs, most):
    found = phrases.best_of_each_language(phrases.collocations(docs), most)
    return sorted(map(tuple, found.select("lang", "rank", "phrase", "a", "l", "r", "n", "score").collect()))


@pytest.mark.parametrize("seed, most, block, bucket", [(1, 2000, 8 << 20, 2_000_000), (2, 5, 8 << 20, 50), (3, 2000, 300, 200)])
def test_collocations_match_brute_force(spark, monkeypatch, seed, most, block, bucket):
    monkeypatch.setattr(phrases, "BLOCK_BYTES", block)
    monkeypatch.setattr(phrases, "BUCKET_KEYS", bucket)
    rows = made_up_rows(seed)
    assert mined(spark.createDataFrame(rows, SCHEMA).repartition(3), most) == brute_force(rows, 10, most)


def test_tables_without_phrases(spark):
    assert mined(spark.createDataFrame([], SCHEMA), 9) == []
    assert mined(spark.createDataFrame([("en", "one two", None, None), (None, None, None, None)], SCHEMA), 9) == []
