"""Quality classifier: a factorisation machine over hashed words, text structure and length."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from lintab.llm.hashing import word_hashes
from lintab.llm.tables import map_columns, saved

WORD_BUCKETS = 2048
#: Most labelled documents that the model is fitted on; those with the smallest hashed ids.
SAMPLE = 8000
FACTORS = 8

_CLASSES = {
    "upper": range(65, 91), "lower": range(97, 123), "digit": range(48, 58), "space": (32, 9, 10, 13), "symbol": b"#*$%&|<>{}[]=_~^\\/@+",
    "stop": b".!?", "exclaim": b"!", "comma": b",;:", "quote": b"\"'()-", "other": range(128, 256), "bar": b"|", "line": b"\n",
}
_MEMBERS = np.stack([np.isin(np.arange(256), list(members)) for members in _CLASSES.values()], axis=1).astype(np.float64)
STRUCTURE = len(_CLASSES) + 5
WIDTH = WORD_BUCKETS + STRUCTURE


def features(text: bytes | None) -> np.ndarray:
    """Hashed word counts, damped and scaled to length 1, and statistics of the whole text's structure and size."""
    text = text or b""
    hashes = word_hashes(text)
    words = np.log1p(np.bincount((hashes >> np.uint64(40)).astype(np.int64) % WORD_BUCKETS, minlength=WORD_BUCKETS))
    shares = np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ _MEMBERS / max(1, len(text))
    lines = [line for line in text.split(b"\n") if line.strip()]
    several = np.array([
        len(np.unique(hashes)) / max(1, len(hashes)),
        len(set(lines)) / max(1, len(lines)),
        np.log1p(len(text) / max(1, len(hashes))) / 3,
        np.log1p(len(hashes)) / 10,
        np.log1p(len(text)) / 12,
    ])
    return np.concatenate((words / max(1.0, np.sqrt(words @ words)), shares, several)).astype(np.float32)


@dataclass(frozen=True)
class FactorisationMachine:
    """Bias, weights and factors; ``mean`` and ``scale`` put the features on one footing."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray
    mean: np.ndarray
    scale: np.ndarray

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Chances of label 1.  All pairs of features count, in time linear in their number:
        the sum over pairs of products is half the sum's square less the squares' sum."""
        x = (x - self.mean) * self.scale
        sums = x @ self.factors
        pairs = 0.5 * ((sums**2).sum(axis=1) - (x**2) @ (self.factors**2).sum(axis=1))
        return 1 / (1 + np.exp(-np.clip(self.bias + x @ self.weights + pairs, -30, 30)))

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray, epochs: int = 20, batch: int = 256, rate: float = 0.01, decay: float = 1e-5) -> "FactorisationMachine":
        """Logistic loss by Adam steps over shuffled batches; the same rows in the same order give the same model."""
        draw = np.random.default_rng(0)
        mean, scale = np.zeros(x.shape[1], np.float32), np.ones(x.shape[1], np.float32)
        if len(x):
            mean[WORD_BUCKETS:], scale[WORD_BUCKETS:] = x[:, WORD_BUCKETS:].mean(axis=0), 1 / (3 * x[:, WORD_BUCKETS:].std(axis=0) + 1e-2)
        values = [np.zeros(1), np.zeros(x.shape[1]), draw.normal(0, 0.01, (x.shape[1], FACTORS))]
        first, second, step = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values], 0
        for _ in range(epochs):
            order = draw.permutation(len(x))
            for start in range(0, len(x), batch):
                rows = order[start : start + batch]
                part = (x[rows] - mean) * scale
                bias, weights, factors = values
                error = cls(bias[0], weights, factors, 0, 1).scores(part) - y[rows]
                by_row = error[:, None] / len(rows)
                squares = (part**2 * by_row).sum(axis=0)[:, None]
                slopes = [by_row.sum(axis=0), (part * by_row).sum(axis=0), part.T @ (by_row * (part @ factors)) - squares * factors]
                step += 1
                for v, m, s, slope in zip(values, first, second, slopes):
                    slope = slope + decay * v
                    m += 0.1 * (slope - m)
                    s += 0.001 * (slope**2 - s)
                    v -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)
        if not all(np.isfinite(v).all() for v in values):
            raise FloatingPointError("the model's weights aren't finite")
        return cls(float(values[0][0]), *values[1:], mean, scale)


def fit_on_sample(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, id_col: str = "doc_id", text_col: str = "text") -> FactorisationMachine:
    """Fit on at most ``sample`` documents of ``labels`` (``doc_id, label``).

    The sample's features, of fixed size each, are made by the tasks from whole
    texts.  Of an id with several rows or labels the smallest counts; rows
    without id or label don't take part.
    """
    chosen = labels.select(F.col(id_col).cast("long").alias("_id"), F.col("label").cast("int").alias("label")).dropna().groupBy("_id").agg(F.min("label").alias("label"))
    chosen = chosen.orderBy(F.xxhash64("_id"), "_id").limit(sample)
    slim = docs.select(F.col(id_col).cast("long").alias("_id"), F.col(text_col).cast("binary").alias("text"))
    found = slim.join(F.broadcast(chosen), "_id").select("_id", "label", "text")

    def convert(read: dict[str, list]) -> dict:
        return {"id": read["_id"], "label": read["label"], "x": [features(text).tobytes() for text in read["text"]]}

    made = saved(map_columns(found, convert, "id long, label int, x binary"), "features")
    rows = made.groupBy("id").agg(F.min("label").alias("label"), F.min("x").alias("x")).orderBy("id").collect()
    x = np.frombuffer(b"".join(bytes(r["x"]) for r in rows), np.float32).reshape(-1, WIDTH)
    return FactorisationMachine.fit(x, np.array([r["label"] for r in rows], np.float32))


def quality_score(model: FactorisationMachine, text: Column) -> Column:
    """The score of every row, from its whole text alone.  Null texts count as empty, and empty texts have a score too."""

    def score(texts: pd.Series) -> pd.Series:
        parts = [model.scores(np.stack([features(text) for text in texts[i : i + 256]])) for i in range(0, len(texts), 256)]
        return pd.Series(np.concatenate([np.zeros(0), *parts]))

    return F.pandas_udf(score, "double")(text.cast("binary"))
