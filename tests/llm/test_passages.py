"""Removal of repeated passages against a brute-force count of every window."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from lintab.llm import passages

SCHEMA = "doc_id long, text string, k1 string"


def brute_force(rows: list[tuple], length: int) -> list[tuple]:
    words = [(row[1] or "").encode().split() for row in rows]
    seen = Counter(tuple(w[i : i + length]) for w in words for i in range(len(w) - length + 1))
    out = []
    for row, w in zip(rows, words):
        gone = {i + j for i in range(len(w) - length + 1) if seen[tuple(w[i : i + length])] > 1 for j in range(length)}
        out.append((row[0], len(w), len(gone), b" ".join(x for i, x in enumerate(w) if i not in gone).decode()))
    return sorted(out, key=str)


def made_up_rows(seed: int) -> list[tuple]:
    """Random words with shared passages, copies, edited copies, repeats within a text and odd rows."""
    draw = random.Random(seed)
    words = lambda n, many=5000: [f"w{draw.randrange(many)}" for _ in range(n)]
    shared = [words(n) for n in (34, 35, 36, 60, 200)]
    texts = []
    for _ in range(60):
        parts = [words(draw.randrange(60)) for _ in range(3)]
        for passage in draw.sample(shared, 2):
            parts.insert(draw.randrange(4), passage)
        texts.append(sum(parts, []))
    texts += [texts[0], texts[0], [w if i % 50 else "edited" for i, w in enumerate(texts[1])]]
    texts += [["same"] * 300, ["a", "b"] * 100, words(50) * 3, [], words(34), words(400, many=3)]
    rows = [(i, draw.choice([" ", "\n", "\t "]).join(t), "clash") for i, t in enumerate(texts)]
    return rows + [(900, None, None), (None, " ".join(shared[3]), None), rows[5], rows[5], (5, "é " + " ".join(shared[4]), None)]


@pytest.mark.parametrize("contexts", [500, 2])
def test_words_of_repeated_windows_go(spark, monkeypatch, contexts):
    monkeypatch.setattr(passages, "MAX_CONTEXTS", contexts)
    monkeypatch.setattr(passages, "SHARD_WORDS", 300)
    rows = made_up_rows(contexts)
    got = passages.remove_repeated_passages(spark.createDataFrame(rows, SCHEMA).repartition(5), 35).collect()
    assert sorted(map(tuple, got), key=str) == brute_force(rows, 35)


def test_periodic_words_repeat_windows_within_one_segment(spark):
    words = lambda name, many: [f"{name}{i}" for i in range(many)]
    texts = [["a"] * 36, ["b"] * 35 + ["c"], words("d", 3) * 13, words("e", 60) + words("f", 20) * 3 + words("g", 60), words("h", 90)]
    rows = [(i, " ".join(text), None) for i, text in enumerate(texts)]
    got = passages.remove_repeated_passages(spark.createDataFrame(rows, SCHEMA), 35).collect()
    assert [row["n_removed"] for row in sorted(got)] == [36, 0, 39, 60, 0]
    assert sorted(map(tuple, got), key=str) == brute_force(rows, 35)


def test_empty_table(spark):
    assert passages.remove_repeated_passages(spark.createDataFrame([], SCHEMA)).collect() == []


def test_automaton_finds_the_longest_repeated_passage():
    automaton = passages.SuffixAutomaton([([1, 2, 3, 4, 1, 2], 1), ([3, 4, 5], 1), ([7, 8], 2)])
    assert list(automaton.matching([1, 2, 3, 4, 5, 7, 8, 9])) == [1, 2, 1, 2, 0, 1, 2, 0]
    assert list(automaton.matching([1, 2, 3, 4, 5], times=1)) == [1, 2, 3, 4, 3]
