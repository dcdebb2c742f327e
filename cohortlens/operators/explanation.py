"""Exact Shapley values of a saved tree ensemble's features, by walking its paths.

A path from root to leaf is a set of tests on a few features. Whether a mix of
two vectors reaches the leaf depends only on which of these tests each of them
passes, so a whole background is described by how many of its vectors pass which
tests of each path. These counts are as small as the model.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import factorial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .trees import Ensemble, Node


@dataclass
class Path:
    """A way to a leaf: the leaf's weighted output and, per feature, its tests (threshold, went left)."""

    output: float
    tests: dict[int, list[tuple[float, bool]]]

    def passed(self, vectors: np.ndarray) -> np.ndarray:
        """Per vector, a number with one bit for each feature whose tests it passes."""
        bits = np.zeros(len(vectors), np.int64)
        for place, (feature, tests) in enumerate(self.tests.items()):
            # A feature that a vector lacks goes right, as in scoring.
            values = vectors[:, feature] if feature < vectors.shape[1] else np.full(len(vectors), np.nan)
            bits |= np.all([(values <= threshold) == left for threshold, left in tests], axis=0).astype(np.int64) << place
        return bits


def paths(model: Ensemble) -> list[Path]:
    """All paths of the ensemble; a walk stops where scoring stops."""
    model.check()
    found = []

    def walk(nodes: dict[int, Node], at: int, tests: list, weight: float) -> None:
        node = nodes[at]
        if node.is_leaf or node.feature is None or node.threshold is None:
            ends = [tests]
        else:
            ends = []
            for child, left in ((node.left, True), (node.right, False)):
                further = [*tests, (node.feature, node.threshold, left)]
                if child in nodes:
                    walk(nodes, child, further, weight)
                else:
                    ends.append(further)
        for end in ends:
            grouped: dict[int, list] = {}
            for feature, threshold, left in end:
                grouped.setdefault(feature, []).append((threshold, left))
            found.append(Path(weight * node.predict, grouped))

    for number, nodes in sorted(model.trees.items()):
        walk(nodes, 1, [], model.weights.get(number, 0.0))
    return found


def passed_counts(vectors: DataFrame, ways: list[Path]) -> list[dict[int, int]]:
    """Per path, how many of ``vectors`` pass which of its tests."""
    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                table = np.stack(frame["features"])
                for number, way in enumerate(ways):
                    passed, times = np.unique(way.passed(table), return_counts=True)
                    yield pd.DataFrame({"path": number, "passed": passed, "times": times})

    counts: list[dict[int, int]] = [{} for _ in ways]
    summed = vectors.select("features").mapInPandas(count, "path int, passed long, times long").groupBy("path", "passed").agg(F.sum("times").alias("times"))
    for row in summed.collect():
        counts[row["path"]][row["passed"]] = row["times"]
    return counts


def path_shares(way: Path, background: dict[int, int]) -> np.ndarray:
    """For each number of passed tests, what each feature of the path adds to the mean output over the background."""
    n, everyone = len(way.tests), sum(background.values())
    shares = np.zeros((1 << n, n))
    for own in range(1 << n):
        for other, times in background.items():
            if own | other != (1 << n) - 1:
                continue
            # Reached once all features that only the sample passes are its own, and none that only the other passes.
            needed, barred = (own & ~other).bit_count(), (other & ~own).bit_count()
            for place in range(n):
                if (own ^ other) >> place & 1:
                    sign, joined = (1, (needed - 1, barred)) if own >> place & 1 else (-1, (needed, barred - 1))
                    shares[own, place] += sign * times * factorial(joined[0]) * factorial(joined[1]) / factorial(needed + barred)
    return shares * way.output / everyone


def contributions(vectors: DataFrame, background: DataFrame, model: Ensemble) -> DataFrame:
    """``vectors`` with ``contributions``: per feature, its Shapley value for the margin against the ``background``.

    Without a background there are no rows. Both tables have the array ``features``.
    """
    ways = paths(model)
    counts = passed_counts(background, ways)
    if not counts[0]:
        return vectors.withColumn("contributions", F.col("features")).limit(0)
    tables = [path_shares(way, count) for way, count in zip(ways, counts)]

    @F.pandas_udf("array<double>")
    def explain(features: pd.Series) -> pd.Series:
        if not len(features):
            return features
        table = np.stack(features)
        total = np.zeros(table.shape)
        for way, shares in zip(ways, tables):
            added = shares[way.passed(table)]
            for place, feature in enumerate(way.tests):
                if feature < table.shape[1]:
                    total[:, feature] += added[:, place]
        return pd.Series(list(total))

    return vectors.withColumn("contributions", explain("features"))
