"""Selection of clusters whose sample scores do not repeat one another."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .scoring import SAMPLE_KEY

# Ranked clusters that are compared with each other and with the kept ones at a time.
BLOCK = 64


def correlations(scores: DataFrame, ranks: DataFrame) -> DataFrame:
    """(a, b, r) for each pair of the clusters in ``ranks`` (cluster_id, rank), a ranking before b.

    Pearson's r over the samples with a score in both. It is null where there
    are fewer than two or one side does not vary. A sample has at most as many
    entries as ``ranks`` has rows, and pairs are summed in each task before any
    shuffle.
    """
    entries = (scores.join(F.broadcast(ranks.select("cluster_id", "rank")), "cluster_id")
               .groupBy(*SAMPLE_KEY).agg(F.array_sort(F.collect_list(F.struct("rank", "score"))).alias("e")))
    firsts = entries.select("e", F.posexplode("e").alias("at", "first"))
    pairs = firsts.select("first", F.explode(F.slice("e", F.col("at") + 2, F.size("e"))).alias("second"))
    varies = lambda side: F.min(f"{side}.score") < F.max(f"{side}.score")
    return (pairs.groupBy(F.col("first.rank").alias("a"), F.col("second.rank").alias("b"))
            .agg(F.corr("first.score", "second.score").alias("r"), (varies("first") & varies("second")).alias("varies"))
            .select("a", "b", F.when(F.col("varies"), F.col("r")).alias("r")))


def keep_distinct(scores: Callable[[DataFrame], DataFrame], ranking: DataFrame, n: int, limit: float) -> DataFrame:
    """(cluster_id, pick, max_abs_r) of up to ``n`` clusters, going down ``ranking``.

    ``scores`` gives the sample scores of the clusters in a part of the ranking.
    A cluster is passed over if the absolute correlation of its scores with an
    earlier kept one is above ``limit`` (to 9 decimals). ``max_abs_r`` is the
    largest one with those kept before it, null for the first.
    """
    spark, kept, start = ranking.sparkSession, {}, 1
    while len(kept) < n:
        block = ranking.where(F.col("rank").between(start, start + BLOCK - 1) | F.col("rank").isin(*kept, 0))
        cluster_of = {r["rank"]: r["cluster_id"] for r in block.select("rank", "cluster_id").collect()}
        if max(cluster_of, default=0) < start:
            break
        known = {(r["a"], r["b"]): abs(r["r"] or 0.0) for r in correlations(scores(block), block).collect()}
        for rank in sorted(cluster_of):
            if rank >= start and len(kept) < n:
                largest = max((known.get((other, rank), 0.0) for other in kept), default=None)
                if largest is None or round(largest, 9) <= limit:
                    kept[rank] = (cluster_of[rank], largest)
        start += BLOCK
    rows = [(cluster_id, pick, largest) for pick, (cluster_id, largest) in enumerate(kept.values(), 1)]
    return spark.createDataFrame(rows, "cluster_id bigint, pick int, max_abs_r double")
