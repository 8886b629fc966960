"""Periodic runs against a brute-force search of every period."""

from __future__ import annotations

import random

import numpy as np
import pytest

from lintab.llm import runs

SCHEMA = "doc_id long, text string, starts string"


def brute_force(words: list) -> list[tuple[int, int, int]]:
    found: dict[tuple[int, int], int] = {}
    for q in range(1, len(words) // 3 + 1):
        start = 0
        for i in range(len(words) - q + 1):
            if i == len(words) - q or words[i] != words[i + q]:
                if i + q - start >= max(24, 3 * q):
                    found.setdefault((start, i + q), q)
                start = i + 1
    return sorted((start, end - start, q) for (start, end), q in found.items())


def collapsed(words: list[str]) -> str:
    gone = {i for start, length, q in brute_force(words) for i in range(start + q, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def made_up_words(draw: random.Random) -> list[str]:
    """Stretches of random words, some repeated with whole or broken periods, also one within another."""
    words: list[str] = []
    for _ in range(draw.randrange(1, 6)):
        many = draw.choice([1, 2, 3, 50])
        unit = [f"w{draw.randrange(many)}" for _ in range(draw.randrange(1, 70))]
        if draw.random() < 0.4:
            unit = unit[:9] * draw.randrange(1, 5) + unit[9:14]
        words += (unit * 9)[: draw.randrange(1, 6 * len(unit))]
    return words


@pytest.mark.parametrize("seed", range(400))
def test_runs_match_brute_force(seed):
    words = made_up_words(random.Random(seed))
    draw = np.random.default_rng(seed).integers(0, 1 << 63, 100, np.uint64)
    got = runs.find_runs(np.array([draw[int(w[1:])] for w in words]), len(words))
    assert list(map(tuple, got.tolist())) == brute_force(words)


def test_every_text_is_collapsed_alone(spark):
    draw = random.Random(1)
    texts = [draw.choice([" ", "\n", " \t"]).join(made_up_words(draw)) for _ in range(120)]
    texts += ["", None, " \n", "a " * 24, "a " * 23, "a b " * 5000, "é ß " * 12, "x" * 300_000, texts[0], texts[0]]
    rows = [(i, text, "clash") for i, text in enumerate(texts)] + [(None, "z " * 30, None), (3, texts[3], None)]
    got = runs.collapse_periodic_runs(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    plain = [tuple([*row[:2], list(zip(row["starts"], row["lengths"], row["periods"])), row["collapsed"]]) for row in got]
    words = [(row[0], (row[1] or "").split()) for row in rows]
    assert sorted(plain, key=str) == sorted([(i, len(w), brute_force(w) if len(w) < 5000 else [(0, len(w), 2)], collapsed(w) if len(w) < 5000 else "a b") for i, w in words], key=str)


def test_empty_table(spark):
    assert runs.collapse_periodic_runs(spark.createDataFrame([], SCHEMA)).collect() == []
