"""Removal of word passages that the corpus holds more than once, by suffix automata over shards of the corpus."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from lintab.llm.hashing import Fingerprints, word_hashes
from lintab.llm.tables import map_columns, saved

#: Words of the n-grams that decide a window's shard.
ANCHOR_WORDS = 8
#: Most windows of one segment; they fit the bits of a long.
MAX_WINDOWS = 60
#: Words that one automaton takes before the next one starts.
SHARD_WORDS = 50_000
#: Anchors with more different segments than this are counted window by window.
MAX_CONTEXTS = 500


class SuffixAutomaton:
    """Suffix automaton of several word sequences that knows how often each of their passages occurs."""

    def __init__(self, sequences: Iterable[tuple[list[int], int]]):
        """``sequences`` are words with the number of times that the sequence occurs."""
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length, self.count = [-1], [0], [0]
        for words, times in sequences:
            state = 0
            for word in words:
                state = self._extend(state, word)
                self.count[state] += times
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__, reverse=True):
            self.count[self.link[state]] += self.count[state]

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            known = self.next[last][word]
            return known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        new = self._state({}, self.length[last] + 1, 0)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            known = self.next[last][word]
            self.link[new] = known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        return new

    def _split(self, last: int, word: int, known: int) -> int:
        """Give the shorter passages of ``known``, those reached from ``last``, a state of their own."""
        shorter = self._state(dict(self.next[known]), self.length[last] + 1, self.link[known])
        self.link[known] = shorter
        while last >= 0 and self.next[last].get(word) == known:
            self.next[last][word] = shorter
            last = self.link[last]
        return shorter

    def _state(self, following: dict[int, int], length: int, link: int) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        self.count.append(0)
        return len(self.next) - 1

    def matching(self, words: Iterable[int], times: int = 2) -> Iterator[int]:
        """At each word the length of the longest passage that ends there and occurs ``times`` times or more."""
        state = matched = 0
        for word in words:
            while state and word not in self.next[state]:
                state = self.link[state]
                matched = self.length[state]
            if word in self.next[state]:
                state = self.next[state][word]
                matched += 1
            frequent, length = state, matched
            while frequent and self.count[frequent] < times:
                frequent = self.link[frequent]
                length = self.length[frequent]
            yield length


def segments(hashes: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Cut a text's windows of ``length`` words into segments: anchor, content hash, first window, number of windows and whether it repeats one.

    A window's anchor is the least hash among its n-grams, so equal windows have
    equal anchors wherever they stand.  Neighbouring windows mostly share their
    anchor; such a run is one segment.  Where words repeat periodically, a single
    segment can hold the same window several times.
    """
    n = len(hashes)
    if n < length:
        return (*(np.zeros(0, np.int64),) * 4, np.zeros(0, bool))
    prints = Fingerprints(hashes)
    gram = min(ANCHOR_WORDS, length)
    at = np.arange(n - gram + 1)
    least = prints.of(at, at + gram)
    span, need = 1, length - gram + 1
    while span < need:
        step = min(span, need - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    change = np.flatnonzero(least[1:] != least[:-1]) + 1
    starts = np.concatenate(([0], change))
    sizes = np.diff(np.concatenate((starts, [len(least)])))
    if sizes.max() > MAX_WINDOWS:
        starts = np.concatenate([np.arange(a, a + size, MAX_WINDOWS) for a, size in zip(starts, sizes)])
        sizes = np.diff(np.concatenate((starts, [len(least)])))
    content = prints.of(starts, starts + sizes + length - 1)

    windows, segment = prints.of(at[: len(least)], at[: len(least)] + length), np.repeat(np.arange(len(starts)), sizes)
    order = np.argsort(windows, kind="stable")
    equal = np.flatnonzero(windows[order[1:]] == windows[order[:-1]])
    before, after = segment[order[equal]], segment[order[equal + 1]]
    repeats = np.isin(np.arange(len(starts)), before[before == after])
    return least[starts].view(np.int64), content.view(np.int64), starts, sizes, repeats


def _text_key(text: Column) -> list[Column]:
    """128 bits that tell texts apart."""
    return [F.xxhash64(text).alias("k1"), F.xxhash64(F.lit(1), text).alias("k2")]


def _all_segments(texts: DataFrame, length: int) -> DataFrame:
    def convert(read: dict[str, list]) -> dict:
        parts = [segments(word_hashes(text), length) for text in read["text"]]
        sizes = [len(p[0]) for p in parts]
        made = {name: np.concatenate([p[i] for p in parts]) for i, name in enumerate(("anchor", "content", "start", "windows", "repeats"))}
        return made | {k: np.repeat(np.array(read[k], np.int64), sizes) for k in ("k1", "k2")}

    return map_columns(texts, convert, "anchor long, content long, k1 long, k2 long, start int, windows int, repeats boolean")


def _contents(texts: DataFrame, length: int) -> DataFrame:
    """The word hashes of the segments listed in ``wanted``, eight bytes each."""

    def convert(read: dict[str, list]) -> dict:
        made: dict[str, list] = {"anchor": [], "content": [], "times": [], "crowded": [], "words": []}
        for text, wanted in zip(read["text"], read["wanted"]):
            hashes = word_hashes(text)
            for s in wanted:
                for name in ("anchor", "content", "times", "crowded"):
                    made[name].append(s[name])
                made["words"].append(hashes[s["start"] : s["start"] + s["windows"] + length - 1].tobytes())
        return made

    return map_columns(texts, convert, "anchor long, content long, times long, crowded boolean, words binary", rows=64)


def _matched(parts: DataFrame, length: int) -> DataFrame:
    """``anchor, content, repeated``: bit i tells if the segment's window i occurs more than once in its shard.

    ``parts`` come ordered by anchor.  Whole anchors are gathered until a shard
    has ``SHARD_WORDS``; its automaton is built and the shard's segments run through it.
    """

    def flush(shard: list[tuple]) -> pa.RecordBatch:
        texts = [np.frombuffer(words, np.uint64).tolist() for *_, words in shard]
        automaton = SuffixAutomaton((words, times) for words, (_, _, times, _) in zip(texts, shard))
        masks = []
        for words in texts:
            ends = list(automaton.matching(words))[length - 1 :]
            masks.append(sum(1 << i for i, matched in enumerate(ends) if matched >= length))
        columns = [pa.array([s[0] for s in shard], pa.int64()), pa.array([s[1] for s in shard], pa.int64()), pa.array(masks, pa.int64())]
        return pa.record_batch(columns, names=["anchor", "content", "repeated"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, size = [], 0
        for batch in batches:
            for row in zip(*(batch.column(name).to_pylist() for name in ("anchor", "content", "times", "words"))):
                if size >= SHARD_WORDS and row[0] != shard[-1][0]:
                    yield flush(shard)
                    shard, size = [], 0
                shard.append(row)
                size += len(row[3]) // 8
        if shard:
            yield flush(shard)

    return parts.mapInArrow(run, "anchor long, content long, repeated long")


def _counted(parts: DataFrame, length: int) -> DataFrame:
    """The same for anchors in very many different segments: every window is counted by its own hash, on any number of tasks."""

    def convert(read: dict[str, list]) -> dict:
        made: dict[str, list] = {"anchor": [], "content": [], "times": [], "at": [], "window": []}
        for anchor, content, times, words in zip(read["anchor"], read["content"], read["times"], read["words"]):
            hashes = np.frombuffer(words, np.uint64)
            at = np.arange(len(hashes) - length + 1)
            windows = Fingerprints(hashes).of(at, at + length).view(np.int64)
            for name, value in (("anchor", anchor), ("content", content), ("times", times)):
                made[name].extend([value] * len(windows))
            made["at"].extend(range(len(windows)))
            made["window"].extend(windows.tolist())
        return made

    windows = saved(map_columns(parts, convert, "anchor long, content long, times long, at int, window long"), "windows")
    several = saved(windows.groupBy("anchor", "window").agg(F.sum("times").alias("n")).where("n > 1").drop("n"), "windows")
    bits = F.expr("bit_or(CASE WHEN more THEN shiftleft(1L, at) ELSE 0L END)")
    found = windows.join(several.withColumn("more", F.lit(True)), ["anchor", "window"], "left")
    return found.groupBy("anchor", "content").agg(bits.alias("repeated"))


def repeated_windows(docs: DataFrame, length: int, text_col: str = "text") -> DataFrame:
    """``k1, k2, found``: of each text, by its key, the starts and bits of windows of ``length`` words that the corpus holds more than once.

    Every window belongs to the corpus shard of its anchor, which holds all its
    other occurrences too, so a document's segments meet only automata that can
    match them.  Anchors of a single segment without equal windows are dropped before any automaton, and
    segments that recur as a whole enter one with their number of occurrences.
    """
    texts = docs.where(F.col(text_col).isNotNull()).select(*_text_key(F.col(text_col)), F.col(text_col).cast("binary").alias("text"))
    every = saved(_all_segments(texts, length), "segments")
    repeats = F.bool_or("repeats").alias("repeats")
    several = saved(every.groupBy("anchor").agg(F.count("*").alias("n"), repeats).where("n > 1 OR repeats").select("anchor"), "anchors")
    found = saved(every.join(several, "anchor"), "segments")

    place = F.struct("k1", "k2", "start", "windows")
    # Both are saved so that the join below can split an anchor with very many contents.
    kinds = saved(found.groupBy("anchor", "content").agg(F.count("*").alias("times"), F.min(place).alias("place"), repeats), "contents")
    contexts = saved(kinds.groupBy("anchor").agg(F.count("*").alias("contexts"), repeats).where("contexts > 1 OR repeats").drop("repeats"), "contexts")
    mixed = kinds.join(contexts, "anchor").select("anchor", "content", "times", "place.*", (F.col("contexts") > MAX_CONTEXTS).alias("crowded"))
    wanted = mixed.groupBy("k1", "k2").agg(F.collect_list(F.struct("anchor", "content", "times", "start", "windows", "crowded")).alias("wanted"))
    parts = saved(_contents(texts.dropDuplicates(["k1", "k2"]).join(wanted, ["k1", "k2"]).select("text", "wanted"), length), "contents")

    sharded = parts.where("NOT crowded").repartition("anchor").sortWithinPartitions("anchor")
    bits = saved(_matched(sharded, length).union(_counted(parts.where("crowded"), length)), "matches")
    every_bit = F.expr("shiftleft(1L, windows) - 1")
    marked = found.join(bits, ["anchor", "content"], "left").withColumn("repeated", F.coalesce("repeated", every_bit))
    return marked.where("repeated != 0").groupBy("k1", "k2").agg(F.collect_set(F.struct("start", "repeated")).alias("found"))


def remove_repeated_passages(docs: DataFrame, length: int = 35, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_words, n_removed, kept_text`` of every row, without the words of passages that the corpus holds elsewhere.

    A passage is ``length`` or more consecutive words that also start at another
    place, in the same document or another one; all its occurrences go.
    Passages are judged on the input.  The kept words are joined by one space.
    Null texts have no words, and texts shorter than ``length`` stay whole.
    Repeated rows count as copies of each other.  Other columns aren't used.
    """
    found = saved(repeated_windows(docs, length, text_col), "found")
    text = F.coalesce(F.col(text_col), F.lit(""))
    slim = docs.select(F.col(id_col).cast("long").alias("doc_id"), *_text_key(F.col(text_col)), text.cast("binary").alias("text"))

    def convert(read: dict[str, list]) -> dict:
        made: dict[str, list] = {"doc_id": read["doc_id"], "n_words": [], "n_removed": [], "kept_text": []}
        for text, found in zip(read["text"], read["found"]):
            words = text.split()
            kept = words
            if found:
                edges = np.zeros(len(words) + 1, np.int64)
                for segment in found:
                    bits = segment["repeated"]
                    starts = segment["start"] + np.flatnonzero([bits >> i & 1 for i in range(bits.bit_length())])
                    edges[starts] += 1
                    edges[starts + length] -= 1
                kept = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
            made["n_words"].append(len(words))
            made["n_removed"].append(len(words) - len(kept))
            made["kept_text"].append(b" ".join(kept).decode())
        return made

    joined = slim.join(found, ["k1", "k2"], "left").select("doc_id", "text", "found")
    return map_columns(joined, convert, "doc_id long, n_words long, n_removed long, kept_text string")
