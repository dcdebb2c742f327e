"""Fixed-width feature vectors over a list of clusters.

A list of k clusters is numbered 1..k by ascending numeric id; element idx-1 of
a sample's vector is its score in the cluster with that idx, 0.0 where it has
none, so a missing cluster never shifts later positions. Scores are first
restricted to the listed clusters (a semi-join on a lookup-sized list), then
gathered per sample: each sample holds at most k entries, whatever the data size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .joins import join_lookup


def with_width(index: DataFrame) -> DataFrame:
    """(cluster_id, idx, k): the list's index with its width on every row."""
    return index.withColumn("k", F.count(F.lit(1)).over(Window.partitionBy()))


def feature_vectors(scores: DataFrame, index: DataFrame, keys: list[str], missing: float | None = 0.0) -> DataFrame:
    """(keys..., features array<double>) for every key with a score in a listed cluster, ``missing`` where it has none.

    ``scores`` has keys, cluster_id and score (one row per key and cluster);
    ``index`` has cluster_id and idx.
    """
    listed = join_lookup(scores.select(*keys, "cluster_id", "score"), with_width(index), "cluster_id")
    gathered = listed.groupBy(*keys).agg(
        F.map_from_entries(F.collect_list(F.struct("idx", "score"))).alias("m"),
        F.max("k").alias("k"))
    features = F.transform(F.sequence(F.lit(1), F.col("k")),
                           lambda i: F.coalesce(F.try_element_at(F.col("m"), i), F.lit(missing)))
    return gathered.select(*keys, features.alias("features"))


def chosen_features(vectors: DataFrame, places: list[int]) -> DataFrame:
    """``vectors`` with only the ``places`` (from 0) of their features, 0.0 for null; rows without a value there go."""
    chosen = F.transform(F.array(*map(F.lit, places)).cast("array<int>"), lambda place: F.get(F.col("features"), place))
    held = vectors.withColumn("features", chosen).where(F.exists("features", lambda x: x.isNotNull()))
    return held.withColumn("features", F.transform("features", lambda x: F.coalesce(x, F.lit(0.0))))


def sparse_layout(scores: DataFrame, ids: DataFrame, keys: list[str]) -> DataFrame:
    """(keys..., indices, values): each key's scored clusters numbered 1..n by id.

    The compatibility layout of older training files: a missing cluster shifts
    the following ones left.
    """
    listed = join_lookup(scores.select(*keys, "cluster_id", "score"), ids.select("cluster_id"),
                         "cluster_id", "left_semi")
    gathered = listed.groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.struct("cluster_id", "score"))).alias("entries"))
    return gathered.select(
        *keys,
        F.sequence(F.lit(1), F.size("entries")).cast("array<int>").alias("indices"),
        F.transform("entries", lambda e: e["score"]).alias("values"))
