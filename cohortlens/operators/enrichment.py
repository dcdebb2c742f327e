"""Whether sets of clusters gather at the top of a ranking: a weighted running sum and its chance distribution."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession


def running_sums(sizes: np.ndarray, inside: np.ndarray) -> np.ndarray:
    """The sum after each cluster of a ranking, rounded to 9 decimals.

    A cluster of the set adds its part of the set's total size of t, any other
    takes away its part of one.
    """
    total, outside = sizes[inside].sum(), len(sizes) - inside.sum()
    return np.round(np.cumsum(np.where(inside, sizes / (total or 1.0), -1 / outside)), 9)


def chance_enrichments(spark: SparkSession, clusters: list[int], sizes: list[float], members: list[int], rounds: int) -> DataFrame:
    """(round, members, enrichment) of sets dealt by digest, for each number of ``members`` and every round.

    ``clusters`` and ``sizes`` are the ranking, which is no longer than the catalog.
    """
    ranked = np.array(sizes)

    def deal(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for number in frame["id"]:
                order = np.argsort([hashlib.md5(f"{number}:{cluster}".encode()).digest() for cluster in clusters])
                found = []
                for n in members:
                    inside = np.zeros(len(ranked), bool)
                    inside[order[:n]] = True
                    found.append(running_sums(ranked, inside).max())
                yield pd.DataFrame({"round": number, "members": members, "enrichment": found})

    parts = min(rounds, 4 * spark.sparkContext.defaultParallelism)
    return spark.range(1, rounds + 1, numPartitions=parts).mapInPandas(deal, "round long, members int, enrichment double")
