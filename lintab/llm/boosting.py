"""Small gradient-boosted trees over counted feature combinations, scored as SQL expressions."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, functions as F

#: A cell counts the rows that share a combination of small whole-number features: ``(features, rows, positive rows)``.
Cell = tuple[tuple[int, ...], int, int]


@dataclass(frozen=True)
class Split:
    """Rows with ``feature`` up to ``most`` go to ``low``, others to ``high``."""

    feature: int
    most: int
    low: "Split | float"
    high: "Split | float"


def _leaf(slope: float, curve: float, ridge: float) -> float:
    return -slope / (curve + ridge)


def _grow(rows: list[tuple[tuple[int, ...], float, float]], depth: int, ridge: float) -> Split | float:
    """The tree that lowers a loss with the given slopes and curvatures most, split by split."""
    slope, curve = sum(r[1] for r in rows), sum(r[2] for r in rows)
    best = None
    for feature in range(len(rows[0][0])) if depth else ():
        by_value: dict[int, list[float]] = defaultdict(lambda: [0.0, 0.0])
        for features, s, c in rows:
            of = by_value[features[feature]]
            of[0] += s
            of[1] += c
        low_slope = low_curve = 0.0
        for value in sorted(by_value)[:-1]:
            low_slope += by_value[value][0]
            low_curve += by_value[value][1]
            gain = low_slope**2 / (low_curve + ridge) + (slope - low_slope) ** 2 / (curve - low_curve + ridge)
            if best is None or gain > best[0]:
                best = gain, feature, value
    if best is None or best[0] <= slope**2 / (curve + ridge) + 1e-9:
        return _leaf(slope, curve, ridge)
    _, feature, most = best
    sides = [[r for r in rows if (r[0][feature] <= most) == low] for low in (True, False)]
    return Split(feature, most, *(_grow(side, depth - 1, ridge) for side in sides))


@dataclass(frozen=True)
class BoostedTrees:
    trees: tuple[Split | float, ...]
    rate: float = 0.4

    @classmethod
    def fit(cls, cells: list[Cell], rounds: int = 20, depth: int = 3, ridge: float = 1.0) -> "BoostedTrees":
        """Newton steps on the logistic loss; equal cells in any order give equal trees."""
        cells = sorted(cells)
        margins, trees = [0.0] * len(cells), []
        for _ in range(rounds if cells else 0):
            rows = []
            for (features, n, positive), margin in zip(cells, margins):
                chance = 1 / (1 + math.exp(-margin))
                rows.append((features, n * chance - positive, n * chance * (1 - chance)))
            trees.append(_grow(rows, depth, ridge))
            margins = [max(-30.0, min(30.0, m + cls.rate * _value(trees[-1], c[0]))) for m, c in zip(margins, cells)]
        return cls(tuple(trees))

    def score(self, features: tuple[int, ...]) -> float:
        """The chance of a positive row."""
        margin = sum(self.rate * _value(tree, features) for tree in self.trees)
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, margin))))

    def margin_column(self, feature: Callable[[int], Column]) -> Column:
        """The log-odds of a row as an SQL expression."""
        return sum((self.rate * _column(tree, feature) for tree in self.trees), F.lit(0.0))


def _value(tree: Split | float, features: tuple[int, ...]) -> float:
    while isinstance(tree, Split):
        tree = tree.low if features[tree.feature] <= tree.most else tree.high
    return tree


def _column(tree: Split | float, feature: Callable[[int], Column]) -> Column:
    if not isinstance(tree, Split):
        return F.lit(float(tree))
    return F.when(feature(tree.feature) <= tree.most, _column(tree.low, feature)).otherwise(_column(tree.high, feature))


def least_margins(model: BoostedTrees, cells: list[Cell], group: int, share: float) -> dict[int, float]:
    """For each value of the feature ``group``, the least log-odds from which on at least ``share`` of the rows in ``cells`` are positive.

    A group in which no such point exists is left out.
    """
    by_group: dict[int, dict[float, list[int]]] = defaultdict(lambda: defaultdict(lambda: [0, 0]))
    for features, n, positive in cells:
        of = by_group[features[group]][sum(model.rate * _value(tree, features) for tree in model.trees)]
        of[0] += n
        of[1] += positive
    found = {}
    for value, margins in by_group.items():
        rows = positives = 0
        for margin in sorted(margins, reverse=True):
            rows += margins[margin][0]
            positives += margins[margin][1]
            if positives >= share * rows:
                found[value] = margin - 1e-9
    return found
