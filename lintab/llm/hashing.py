"""64-bit hashes of all words of a text, or of any of its passages, in a few array operations."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Bytes of a text that are hashed at a time, up to the next blank.
BLOCK_BYTES = 1 << 20

_FACTOR = 0x9E3779B97F4A7C13
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_BYTES = np.random.default_rng(7).integers(1, 1 << 64, 256, np.uint64)
_powers = {1: np.ones(1, np.uint64), -1: np.ones(1, np.uint64)}


def _power(sign: int, n: int) -> np.ndarray:
    """The first ``n`` powers of an odd factor, or of its inverse, modulo 2^64."""
    if len(_powers[sign]) < n:
        steps = np.full(2 * n, pow(_FACTOR, sign, 1 << 64), np.uint64)
        steps[0] = 1
        _powers[sign] = np.cumprod(steps, dtype=np.uint64)
    return _powers[sign][:n]


class Fingerprints:
    """Polynomial hashes of the stretches of a sequence: equal stretches have equal hashes wherever they stand."""

    def __init__(self, values: np.ndarray):
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * _power(1, len(values)), dtype=np.uint64, out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        found = (self.sums[ends] - self.sums[starts]) * _power(-1, len(self.sums))[starts]
        return (found ^ (found >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)


def _blocks(text: bytes) -> Iterator[bytes]:
    start = 0
    while start < len(text):
        end = text.find(b" ", start + BLOCK_BYTES)
        end = len(text) if end < 0 else end
        yield text[start:end]
        start = end


def word_hashes(text: bytes) -> np.ndarray:
    """One hash for each of the words that ``text.split()`` gives."""
    found = [np.zeros(0, np.uint64)]
    for block in _blocks(text):
        values = np.frombuffer(block, np.uint8)
        edges = np.flatnonzero(np.diff(np.concatenate(([True], _SPACE[values], [True]))))
        found.append(Fingerprints(_BYTES[values]).of(edges[::2], edges[1::2]))
    return np.concatenate(found)
