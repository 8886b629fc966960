"""Licences of files: notices found by TF-IDF cosine to templates, and inherited from the nearest folder with a licence file."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

from lintab.llm.notices import TELLING, Wording, common_wordings
from lintab.llm.tables import map_columns, saved

#: Short notices of common licences, by SPDX name.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "CC-BY-4.0": "This work is licensed under CC BY 4.0",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3",
    "MIT": "Released under the MIT License",
    "MPL-2.0": "This file is subject to the terms of the Mozilla Public License, v. 2.0",
}
LICENCE_FILE = r"(?i)^(licen[cs]e|copying)([-._].*)?$"
_WORD = re.compile(r"[^\s.,;:()\"'*#/]+(?:\.\d+)*")


def _words(text: str) -> list[str]:
    return _WORD.findall(text.lower())


#: Who holds the copyright differs from file to file and says nothing of the licence.
_HOLDER = re.compile(r"(?im)^\W*(?:copyright\b(?!\s+(?:notice|holder|owner|law|licen[cs]e|and|or|in|on|disclaimer|statement)).*|all rights reserved\W*)$")
_COMMENT = re.compile(r"/\*.*?\*/|<!--.*?-->", re.S)
_TAG = "spdx-license-identifier"
_TAGGED = re.compile(_TAG + r":[ \t]*(\(*[\w.+-]*\w\+?\)*(?:[ \t]+(?:AND|OR|WITH)[ \t]+\(*[\w.+-]*\w\+?\)*)*)", re.I)


def _parts(text: str, whole: bool) -> Iterator[str]:
    """Every line, every paragraph and comment of several lines, and the whole text if asked for: a notice may take any of these forms."""
    for paragraph in re.split(r"\n\s*\n", text):
        lines = paragraph.split("\n")
        yield from lines
        if len(lines) > 1:
            yield _HOLDER.sub("", paragraph)
    for comment in _COMMENT.findall(text):
        yield _HOLDER.sub("", comment)
    if whole:
        yield _HOLDER.sub("", text)


def _tagged(text: str, names: dict[str, str]) -> str | None:
    """The licence expression of the first SPDX tag; ``names`` has the usual spelling of lower-case names."""
    tag = _TAGGED.search(text)
    if not tag:
        return None
    plain = lambda m: names.get(re.sub(r"(-only|-or-later|\+)$", "", m[0].lower()), m[0])
    return re.sub(r"[\w.+-]+", plain, tag[1])


@dataclass(frozen=True)
class Templates:
    """Template vectors over words weighted by their rarity among the files.

    Without any of a template's ``anchors`` a text can't reach the cosine ``least`` to it.
    """

    wordings: list[tuple[str, bool]]
    vectors: list[dict[str, float]]
    telling: list[frozenset[str]]
    rarity: dict[str, float]
    anchors: dict[str, list[int]]
    names: dict[str, str]
    least: float

    @classmethod
    def weighted(cls, wordings: list[Wording], seen: dict[str, int], files: int, least: float) -> "Templates":
        wordings = sorted(set(wordings))
        counts = [Counter(_words(_HOLDER.sub("", w.text) if w.whole else w.text)) for w in wordings]
        rarity = {word: math.log((1 + files) / (1 + seen.get(word, 0))) + 1 for words in counts for word in words}
        vectors, anchors = [], defaultdict(list)
        for at, words in enumerate(counts):
            vector = {w: (1 + math.log(n)) * rarity[w] for w, n in words.items()}
            length = math.sqrt(sum(v * v for v in vector.values()))
            vectors.append({w: v / length for w, v in vector.items()})
            # A cosine is at most the length of the template's part that is shared.
            lacking = 0.0
            for word, value in sorted(vectors[-1].items(), key=lambda x: (-x[1], x[0])):
                if lacking > 1 - least**2 + 1e-9:
                    break
                anchors[word].append(at)
                lacking += value * value
        telling = [frozenset() if w.whole else TELLING & words.keys() for w, words in zip(wordings, counts)]
        names = {w.licence.lower(): w.licence for w in wordings}
        return cls([(w.licence, w.whole) for w in wordings], vectors, telling, rarity, dict(anchors), names, least)

    def candidates(self, text: str, whole: bool) -> set[tuple[str, int, float, float, str]]:
        """``licence, rank, product, inside, others`` of every part of ``text`` that may reach the cosine ``least``.

        The cosine is ``product / sqrt(inside + outside)``.  ``outside`` is the
        squared length of ``others``, the words that no template has; every word
        weighs 1 at least, which rules out nearly all parts beforehand.  SPDX
        tags and whole licences have rank 0, before notices.
        """
        found = set()
        seen = set(_words(text))
        if _TAG in seen and (tagged := _tagged(text, self.names)):
            return {(tagged, 0, 1.0, 1.0, "")}
        if self.anchors.keys().isdisjoint(seen):
            return found
        for part in _parts(text, whole):
            words = Counter(_words(part))
            near = {at for word in self.anchors.keys() & words.keys() for at in self.anchors[word] if self.telling[at] <= words.keys()}
            if not near:
                continue
            values = {w: (1 + math.log(n)) * self.rarity[w] for w, n in sorted(words.items()) if w in self.rarity}
            inside = sum(v * v for v in values.values())
            others = [w for w in sorted(words) if w not in self.rarity]
            bound = self.least * math.sqrt(inside + sum((1 + math.log(words[w])) ** 2 for w in others)) - 1e-9
            products = {at: sum(v * self.vectors[at].get(w, 0.0) for w, v in values.items()) for at in near}
            best = min(products, key=lambda at: (-round(products[at], 9), at))
            if products[best] >= bound:
                licence, full = self.wordings[best]
                found.add((licence, 0 if full else 1, products[best], inside, " ".join(w for w in others for _ in range(words[w]))))
        return found


def _files_with_words(files: DataFrame) -> DataFrame:
    """``word, n``: in how many files each word occurs; the empty word stands for all files."""

    def convert(read: dict[str, list]) -> dict:
        found = Counter(w for text in read["text"] for w in set(_words(text or "")))
        return {"word": ["", *found], "n": [len(read["text"]), *found.values()]}

    return saved(map_columns(files.select("text"), convert, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")), "words")


def _own_notices(files: DataFrame, wordings: list[Wording], least: float) -> DataFrame:
    """``path, own, similarity`` of every row: the licence that a part of its text is most like, the first name among equals."""
    seen = _files_with_words(files)
    known = sorted({"", *(w for wording in wordings for w in _words(wording.text))})
    words = F.broadcast(files.sparkSession.createDataFrame([(w,) for w in known], "word string"))
    counts = {r["word"]: r["n"] for r in seen.join(words, "word").collect()}
    total = counts.pop("", 0)
    templates = Templates.weighted(wordings, counts, total, least)

    def convert(read: dict[str, list]) -> dict:
        rows = []
        for row, path, text in zip(read["row"], read["path"], read["text"]):
            whole = bool(re.match(LICENCE_FILE, (path or "").rsplit("/", 1)[-1]))
            rows += [(row, path, *[None] * 5), *((row, None, *c) for c in sorted(templates.candidates(text or "", whole)))]
        return dict(zip(columns, zip(*rows))) if rows else dict.fromkeys(columns, [])

    columns = ("row", "path", "own", "rank", "product", "inside", "others")
    schema = "row long, path string, own string, rank int, product double, inside double, others string"
    parts = saved(map_columns(files.withColumn("row", F.monotonically_increasing_id()), convert, schema), "notices")
    found = parts.where("own IS NOT NULL").drop("path")

    # Words outside the templates are weighed once for each distinct set of them.
    word = F.explode(F.split("others", " ")).alias("word")
    others = found.where("others != ''").select("others").distinct().select("others", word).groupBy("others", "word").agg(F.count("*").alias("times"))
    value = (1 + F.log("times")) * (F.log((1 + F.lit(total)) / (1 + F.col("n"))) + 1)
    outside = saved(others.join(seen, "word").groupBy("others").agg(F.sum(value * value).alias("outside")), "others")
    cosine = F.round(F.col("product") / F.sqrt(F.col("inside") + F.coalesce("outside", F.lit(0.0))), 12)
    judged = found.join(outside, "others", "left").select("row", "own", "rank", cosine.alias("similarity")).where(F.col("similarity") >= least)
    best = judged.groupBy("row").agg(F.min(F.struct("rank", (-F.col("similarity")).alias("order"), "own")).alias("best"))
    return parts.where("own IS NULL").select("row", "path").join(best, "row", "left").select("path", F.col("best.own").alias("own"), (-F.col("best.order")).alias("similarity"))


def _folder(path: Column) -> Column:
    return F.regexp_replace(path, "/?[^/]*$", "")


def scan_licences(files: DataFrame, notices: dict[str, str] | None = None, least: float = 0.8) -> DataFrame:
    """``path, licence, similarity, origin, licence_folder`` of every row of ``files`` (``path``, ``text``).

    Texts are compared to ``NOTICES`` and the wordings of ``common_wordings``, or
    to ``notices`` alone if given; SPDX tags are read as they stand.
    A file's own notice counts first (``origin`` is ``own``).  Other files take
    the licence of the nearest folder above them that has a licence file
    (``inherited``, with that folder).  Of several licence files in one folder
    the most similar one counts, then the first name.  Files without either have
    nulls, as have rows without a path, which inherit nothing.  Null texts hold
    no notice.  Repeated rows are judged one by one; other columns aren't used.
    """
    files = files.select(F.col("path").cast("string").alias("path"), F.col("text").cast("string").alias("text"))
    wordings = [Wording(*n) for n in (NOTICES if notices is None else notices).items()] + (common_wordings() if notices is None else [])
    own = saved(_own_notices(files, wordings, least).withColumn("folder", _folder(F.col("path"))), "licences")
    is_licence = F.regexp_extract("path", "[^/]*$", 0).rlike(LICENCE_FILE)
    best = F.min(F.struct((-F.col("similarity")).alias("order"), F.col("own")))
    licensed = saved(own.where(is_licence & F.col("own").isNotNull()).groupBy("folder").agg(best["own"].alias("found")), "folders")

    # Inheritance is settled once for each folder, then handed to its files.
    steps = F.filter(F.split("folder", "/"), lambda s: s != "")
    depths = F.sequence(F.lit(0), F.size("steps"))
    above = own.where("own IS NULL AND path IS NOT NULL").select("folder").distinct().withColumn("steps", steps)
    above = above.select("folder", "steps", F.explode(depths).alias("depth"))
    prefix = F.when(F.col("folder").startswith("/") & (F.col("depth") > 0), "/").otherwise("")
    above = above.select("folder", "depth", F.concat(prefix, F.array_join(F.slice("steps", F.lit(1), F.col("depth")), "/")).alias("upper"))
    nearest = above.join(licensed.withColumnRenamed("folder", "upper"), "upper").groupBy("folder").agg(F.max(F.struct("depth", "found", "upper")).alias("up"))
    joined = own.join(saved(nearest, "folders"), "folder", "left")
    inherits = F.col("own").isNull() & F.col("up").isNotNull()
    return joined.select(
        "path",
        F.coalesce("own", "up.found").alias("licence"),
        F.when(F.col("own").isNotNull(), F.col("similarity")).alias("similarity"),
        F.when(F.col("own").isNotNull(), "own").when(inherits, "inherited").alias("origin"),
        F.when(inherits, F.col("up.upper")).alias("licence_folder"),
    )
