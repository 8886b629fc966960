"""Periodic runs of words, found by string synchronising sets.

A run is a stretch of consecutive words with smallest period ``q`` (words ``q``
apart are equal) that holds at least three periods and 24 words and that no
neighbouring word extends.
"""

from __future__ import annotations

import itertools

import numpy as np
from pyspark.sql import DataFrame, functions as F

from lintab.llm.hashing import word_hashes
from lintab.llm.tables import map_columns

#: Fewest words of a run, and fewest periods.
LEAST_WORDS, LEAST_PERIODS = 24, 3
#: Periods up to this one are found by comparing the words with themselves, shifted.
SMALL_PERIODS = 8
#: Words searched together; texts are put together up to this size.
SEARCHED_WORDS = 200_000

_NONE = np.uint64(0xFFFFFFFFFFFFFFFF)


def _mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """A 64-bit hash of pairs."""
    x = (a ^ (a >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9) + np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(27))) + b * np.uint64(0x94D049BB133111EB)
    return (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)


class Contexts:
    """Hashes of all stretches whose length is a power of two: ``levels[k][i]`` stands for the ``2**k`` words from ``i`` on."""

    def __init__(self, words: np.ndarray, longest: int):
        self.levels = [words]
        while 2 ** len(self.levels) <= min(longest, len(words)):
            last, half = self.levels[-1], 2 ** (len(self.levels) - 1)
            self.levels.append(_mix(last[:-half], last[half:]))

    def _same(self, k: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        level = self.levels[k]
        inside = (a >= 0) & (b < len(level))
        return inside & (level[np.where(inside, a, 0)] == level[np.where(inside, b, 0)])

    def widest(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of the widest stretches around ``a < b`` that keep the period ``b - a``."""
        low, high = a.copy(), b.copy()
        for k in reversed(range(len(self.levels))):
            high += self._same(k, high - b + a, high) * 2**k
            low -= self._same(k, low - 2**k, low - 2**k + b - a) * 2**k
        return low, high


def _small_periods(words: np.ndarray) -> list[tuple[np.ndarray, ...]]:
    """``start, end, period`` of all stretches of three and more periods, for small periods."""
    found = []
    for q in range(1, min(SMALL_PERIODS, len(words) - 1) + 1):
        same = np.concatenate(([False], words[q:] == words[:-q], [False]))
        edges = np.flatnonzero(same[1:] != same[:-1])
        start, end = edges[::2], edges[1::2] + q
        long = end - start >= LEAST_PERIODS * q
        found.append((start[long], end[long], np.full(long.sum(), q)))
    return found


def synchronising_set(contexts: Contexts, k: int, periodic: tuple[np.ndarray, ...]) -> np.ndarray:
    """Positions selected by the least hash among the stretches of ``t = 2**k`` words that start up to ``t`` words further on.

    Equal stretches of ``2 * t`` words are selected alike wherever they stand,
    and among any ``t`` consecutive positions one is selected, unless the words
    there repeat with a period of at most a third of ``t``.  Such stretches, taken
    from the runs ``periodic`` (``start, end, period``), don't compete.
    """
    t, hashes = 2**k, contexts.levels[k].copy()
    start, end, period = periodic
    out = (3 * period <= t) & (end - start >= t)
    marks = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(marks, start[out], 1)
    np.add.at(marks, end[out] - t + 1, -1)
    hashes[np.cumsum(marks[:-1]) > 0] = _NONE
    least = hashes
    for j in range(k):
        least = np.minimum(least[: -(2**j)], least[2**j :])
    least = np.minimum(least[:-1], least[1:])
    return np.flatnonzero((least != _NONE) & ((least == hashes[:-t]) | (least == hashes[t:])))


def _proposed_periods(contexts: Contexts, k: int, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of selected positions with equal contexts, between ``2 * t`` and ``4 * t`` words apart.

    The same context recurs more than a third of ``t`` words later, so at most
    twelve occurrences lie that close.
    """
    t, context = 2**k, contexts.levels[k + 1][chosen]
    order = np.argsort(context, kind="stable")
    at, context = chosen[order], context[order]
    first, second = [], []
    for step in range(1, min(13, len(at))):
        apart = at[step:] - at[:-step]
        fits = (context[step:] == context[:-step]) & (apart >= 2 * t) & (apart < 4 * t)
        first.append(at[:-step][fits])
        second.append(at[step:][fits])
    none = [np.zeros(0, np.int64)]
    return np.concatenate(none + first), np.concatenate(none + second)


def find_runs(words: np.ndarray, longest: int) -> np.ndarray:
    """Rows ``start, length, period`` of all runs, by start and period.

    ``words`` are 64-bit hashes; no run may be longer than ``longest`` words.
    Periods between ``2 * t`` and ``4 * t`` come from the synchronising set of
    scale ``t``, for each power of two.
    """
    contexts = Contexts(words, longest)
    found = _small_periods(words)
    for k in range(2, len(contexts.levels) - 1):
        if LEAST_PERIODS * 2 ** (k + 1) > longest:
            break
        chosen = synchronising_set(contexts, k, tuple(map(np.concatenate, zip(*found))))
        a, b = _proposed_periods(contexts, k, chosen)
        start, end = contexts.widest(a, b)
        runs = np.unique(np.stack([start, end, b - a], axis=1)[end - start >= LEAST_PERIODS * (b - a)], axis=0)
        found.append(tuple(runs.T))
    if not found:
        return np.zeros((0, 3), np.int64)
    start, end, period = map(np.concatenate, zip(*found))
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    # A multiple of a run's period covers the same words; the smallest counts.
    new = np.concatenate(([True], (start[1:] != start[:-1]) | (end[1:] != end[:-1])))[: len(start)]
    new &= end - start >= LEAST_WORDS
    runs = np.stack([start, end - start, period], axis=1)[new]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _runs_of_texts(hashes: list[np.ndarray]) -> list[np.ndarray]:
    """The runs of each text.  All texts are searched as one sequence, with a word between them that occurs once."""
    sizes = np.array([len(h) for h in hashes])
    starts = np.cumsum(sizes + 1) - sizes - 1
    numbers = np.arange(len(hashes), dtype=np.uint64)
    between = _mix(numbers, numbers)
    runs = find_runs(np.concatenate([part for pair in zip(hashes, between[:, None]) for part in pair]), int(sizes.max()))
    owner = np.searchsorted(starts, runs[:, 0], side="right") - 1
    runs[:, 0] -= starts[owner]
    return np.split(runs, np.searchsorted(owner, np.arange(1, len(hashes))))


def collapse(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words, joined by blanks, with only the first period of each run."""
    if len(runs):
        marks = np.zeros(len(words) + 1, np.int64)
        np.add.at(marks, runs[:, 0] + runs[:, 2], 1)
        np.add.at(marks, runs[:, 0] + runs[:, 1], -1)
        words = itertools.compress(words, np.cumsum(marks[:-1]) == 0)
    return b" ".join(words)


def collapse_periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_words, starts, lengths, periods, collapsed`` of every row: its runs of words, and the text without their repeats.

    Runs are listed by start, then period; starts count words from 0.  A word
    goes if any run holds it after that run's first period.  Words are what
    ASCII white space separates.  Null and empty texts have no words and
    an empty ``collapsed``.  Repeated rows are treated one by one; an empty
    table gives an empty result; other columns aren't read.
    """

    def convert(read: dict[str, list]) -> dict:
        texts = [text or b"" for text in read["text"]]
        hashes = [word_hashes(text) for text in texts]
        runs = [np.zeros((0, 3), np.int64)] * len(texts)
        together, size = [], 0
        for i, h in enumerate(hashes):
            if len(h) >= LEAST_WORDS:
                together.append(i)
                size += len(h)
            if together and (size >= SEARCHED_WORDS or i == len(hashes) - 1):
                for j, found in zip(together, _runs_of_texts([hashes[j] for j in together])):
                    runs[j] = found
                together, size = [], 0
        starts, lengths, periods = ([found[:, column].tolist() for found in runs] for column in range(3))
        collapsed = [collapse(text.split(), found).decode(errors="replace") for text, found in zip(texts, runs)]
        return {"doc_id": read["doc_id"], "n_words": [len(h) for h in hashes], "starts": starts, "lengths": lengths, "periods": periods, "collapsed": collapsed}

    slim = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    return map_columns(slim, convert, "doc_id long, n_words long, starts array<long>, lengths array<long>, periods array<long>, collapsed string")
