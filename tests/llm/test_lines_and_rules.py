"""Line windows and quality rules against plain Python over made-up texts."""

from __future__ import annotations

import math
import random
from collections import Counter

import xxhash

from lintab.llm import likelihood, lines

SCHEMA = "doc_id long, text string, covered string, n_lines_removed string"


def made_up_texts(seed: int) -> list[str | None]:
    """Random lines with shared passages, blank lines and repeats; nothing here is real text."""
    draw = random.Random(seed)
    line = lambda: " ".join(f"w{draw.randrange(300)}" for _ in range(draw.randrange(1, 9)))
    shared = [line() for _ in range(6)]
    texts = ["\n".join(draw.choice([line(), line(), "", "  "]) for _ in range(6)) for _ in range(25)]
    texts = [t + "\n" + "\n".join(shared[: draw.randrange(7)]) if i % 2 else t for i, t in enumerate(texts)]
    return texts + ["a b\n" * 9, "one two three four five six seven eight nine " * 4, "", " \n ", None, "é #x\n\n<y>\nz"]


def test_later_line_windows_go(spark):
    rows = [(i, t, "c", "n") for i, t in enumerate(made_up_texts(3))]
    seen, expected = set(), {}
    for i, text, *_ in rows:
        at = [n for n, line in enumerate((text or "").split("\n")) if line.split()]
        gone = set()
        for three in zip(at, at[1:], at[2:]):
            window = tuple(text.split("\n")[n] for n in three)
            gone |= set(three) if window in seen else set()
            seen.add(window)
        expected[i] = (text if not gone else "\n".join(x for n, x in enumerate(text.split("\n")) if n not in gone), len(gone))
    got = lines.remove_repeated_lines(spark.createDataFrame(rows, SCHEMA).repartition(4))
    assert got.columns == ["doc_id", "text", "covered", "n_lines_removed"]
    assert {r["doc_id"]: (r["text"], r["n_lines_removed"]) for r in got.collect()} == expected


def test_repeated_ids_keep_their_own_lines(spark):
    rows = [(1, "a\nb\nc", "", ""), (2, "x\ny\nz\na\nb\nc", "", ""), (2, "p\nq\nr\ns\nt\nu", "", ""), (None, "a\nb\nc\nd", "", "")]
    got = {r["text"] for r in lines.remove_repeated_lines(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {"", "x\ny\nz", "p\nq\nr\ns\nt\nu", "a\nb\nc\nd"}  # the row without an id comes first


def spark_hash(*values: bytes | int) -> int:
    seed = 42
    for v in values:
        seed = xxhash.xxh64_intdigest(v if isinstance(v, bytes) else v.to_bytes(8, "little"), seed)
    return seed


def test_quality_rules_match_plain_python(spark):
    texts = made_up_texts(5)
    docs = spark.createDataFrame([(i, t, "c", "n") for i, t in enumerate(texts)], SCHEMA)
    trusted = set(range(0, 20, 2))

    def buckets(text):
        words = [spark_hash(w) for w in (text or "").encode().split()]
        return [h % likelihood.BUCKETS if h < 1 << 63 else (h - (1 << 64)) % likelihood.BUCKETS for h in words + [spark_hash(*p) for p in zip(words, words[1:])]]

    every = Counter(b for t in texts for b in buckets(t))
    good = Counter(b for i, t in enumerate(texts) if i in trusted for b in buckets(t))
    norm = math.log((every.total() + likelihood.BUCKETS) / (good.total() + likelihood.BUCKETS))
    got = likelihood.judge_documents(docs, spark.createDataFrame([(i,) for i in [*trusted, 0]], "doc_id long")).collect()
    assert len(got) == len(texts)
    for row in got:
        text = texts[row["doc_id"]] or ""
        words = text.split()
        windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        repeated = {i + k for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for k in range(8)}
        held = [x for x in text.split("\n") if x.split()]
        assert row["n_words"] == len(words) and row["word_chars"] == sum(map(len, words)) and row["n_repeat_words"] == len(repeated)
        assert row["n_symbols"] == sum(text.count(c) for c in "#*$%&|<>") and row["n_dup_lines"] == len(held) - len(set(held))
        ratio = sum(math.log((good[b] + 1) / (every[b] + 1)) + norm for b in buckets(text)) / max(1, len(buckets(text)))
        assert math.isclose(row["log_ratio"], ratio, abs_tol=1e-9)
        failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
        assert row["base_failed"] == failed and row["kept"] == (not failed and ratio >= -0.2)
