"""Personal data against Python's regular expressions, and the trees on rows that they didn't learn from."""

from __future__ import annotations

import hashlib
import os
import random
import re

from lintab.llm import boosting, personal, queries

SCHEMA = "doc_id long, text string, strict string, kind int"


def luhn(digits: str) -> bool:
    twice = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 * (d > 9) for d in twice)) % 10 == 0


def strict_spans(text: str | None) -> list[tuple]:
    text = text or ""
    found = [(0, m.start(), m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [(1, m.start(), m.end()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(part) <= 255 for part in m[0].split("."))]
    for kind, pattern, least, most in [(2, r"[0-9]([\x20-]?[0-9])+", 16, 19), (3, r"\+[0-9][\x20().0-9-]+[0-9]", 8, 15)]:
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if least <= len(digits) <= most and (kind == 3 or luhn(digits)):
                found.append((kind, m.start(), m.end()))
    return found


def made_up_card(draw: random.Random, right: bool = True) -> str:
    """A made-up number of 16 digits with a right or wrong last digit."""
    digits = "4" + "".join(str(draw.randrange(10)) for _ in range(14))
    last = next(d for d in "0123456789" if luhn(digits + d))
    return digits + (last if right else str((int(last) + 3) % 10))


def made_up_texts(draw: random.Random) -> list[str | None]:
    """Random mixtures of the characters that the patterns treat specially, and made-up personal data."""
    parts = ["a", "b@", "@", "c.d", ".", "_x", "1", "22", "300", ".4", "+", "+1", " ", "-", "(", ")", "é", "😀", "\n", " +49 30 1234567 ", "x.y@mail.example", " 10.0.0.1 ", "(at)", "%", ","]
    texts = ["".join(draw.choice(parts) for _ in range(draw.randrange(80))) for _ in range(1500)]
    texts += [f"Karte {draw.choice(['', 'é😀 '])}{made_up_card(draw)}{draw.choice([' x', '.', ''])}" for _ in range(300)]
    return texts + ["", None, "x" * 900, "1" * 900, "1 " * 500, "a." * 500 + "@b" + ".c" * 500, "+1" * 500, " a@b.c" * 900, "1.1.1.1," * 400, "0" * 16, "000255.0.0.0", "1.2.3.4.5.6.7.8"]


def test_strict_spans_match_python(spark):
    texts = made_up_texts(random.Random(3))
    rows = [(i, text, "clash", 1) for i, text in enumerate(texts)] + [(None, texts[5], None, None), (5, texts[5], None, None)]
    got = personal.find_personal_data(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()
    assert len(got) == len(rows)
    for row in got:
        assert list(map(tuple, row["strict"])) == strict_spans(texts[5 if row["doc_id"] is None else row["doc_id"]]), row["doc_id"]


def test_mistyped_cards_are_added_and_plain_numbers_are_not(spark):
    draw = random.Random(1)
    rows = [(i, f"pay with card {made_up_card(draw, right=i % 50 > 0)} today") for i in range(1000)]
    rows += [(i, f"token = {draw.randrange(10**15, 10**16)}") for i in range(1000, 2000)]
    got = {row["doc_id"]: row for row in personal.find_personal_data(spark.createDataFrame(rows, SCHEMA[:24])).collect()}
    assert all([tuple(span) for span in got[i]["added"]] == ([(2, 14, 30)] if i < 1000 and i % 50 == 0 else []) for i in range(2000))


def test_very_long_texts_take_linear_time(spark):
    texts = ["x" * 500_000, "1" * 500_000, "1 " * 300_000, "a." * 300_000 + "@b" + ".c" * 300_000, "+1" * 300_000, " a@b.c" * 20_000, "(" * 500_000, "+1" + " " * 500_000]
    got = sorted(personal.find_personal_data(spark.createDataFrame(list(enumerate(texts)), SCHEMA[:24])).select("doc_id", "strict").collect())
    assert [len(row["strict"]) for row in got] == [0, 0, 0, 1, 0, 20_000, 0, 0]
    assert tuple(got[5]["strict"][-1]) == (0, 119_995, 120_000)


def test_tables_without_personal_data(spark):
    assert personal.find_personal_data(spark.createDataFrame([], SCHEMA)).collect() == []
    assert [tuple(row) for row in personal.find_personal_data(spark.createDataFrame([(1, "no numbers", None, None), (None, None, None, None)], SCHEMA)).collect()].count((1, [], [])) == 1


def test_trees_predict_held_out_rows():
    draw = random.Random(2)
    cells: dict[tuple, list[int]] = {}
    rows = [tuple(draw.randrange(6) for _ in range(4)) for _ in range(6000)]
    truth = [(f[0] > 2) != (f[1] == 3) and f[2] < 5 for f in rows]
    for features, positive in zip(rows[:3000], truth):
        of = cells.setdefault(features, [0, 0])
        of[0] += 1
        of[1] += positive
    model = boosting.BoostedTrees.fit([(features, *of) for features, of in cells.items()])
    right = sum((model.score(features) > 0.5) == positive for features, positive in zip(rows[3000:], truth[3000:]))
    assert right > 0.97 * 3000


def test_report_lists_and_counts_spans_by_kind(spark, tmp_path):
    text = f"x@mail.example, 10.0.0.1 and {made_up_card(random.Random(4))} or +49 30 1234567"
    spark.createDataFrame([(1, text), (2, None), (3, "10.0.0.1 10.0.0.2")], SCHEMA[:24]).write.parquet(os.path.join(tmp_path, "documents.parquet"))
    got = {row["doc_id"]: tuple(row)[1:] for row in queries.personal_data(spark, str(tmp_path)).collect()}
    digest = lambda spans: (hashlib.sha256(spans.encode()).hexdigest(), spans)
    assert got == {
        1: (1, 1, 1, 1, *digest("email:0:14,ip:16:24,card:29:45,phone:49:63")), 2: (0, 0, 0, 0, *digest("")), 3: (0, 2, 0, 0, *digest("ip:0:8,ip:9:17")),
    }
