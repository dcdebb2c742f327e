"""Laws of the t-score ranking, checked on derived copies of the labelled table."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from cohortlens.plans import ranking


def _variant(spark, sf001, transform):
    folder = tempfile.mkdtemp(prefix="cohortlens-variant-")
    for name in ["gene_clusters", "feature_lists"]:
        spark.read.parquet(os.path.join(sf001, f"{name}.parquet")).write.parquet(f"{folder}/{name}.parquet")
    transform(spark.read.parquet(os.path.join(sf001, "expr_labelled.parquet"))) \
        .write.parquet(f"{folder}/expr_labelled.parquet")
    return folder


def _t(spark, folder):
    return {r.cluster_id: r.t_score for r in ranking.cluster_t_scores(spark, folder).collect()}


def test_swapping_cohorts_negates_t(spark, sf001):
    swap = F.when(F.col("diagnosis") == "1", "4").when(F.col("diagnosis").isin("4", "5"), "1") \
        .otherwise(F.col("diagnosis"))
    folder = _variant(spark, sf001, lambda df: df.withColumn("diagnosis", swap))
    base, swapped = _t(spark, sf001), _t(spark, folder)
    assert base.keys() == swapped.keys()
    for c, t in base.items():
        assert swapped[c] == pytest.approx(-t, rel=1e-9, abs=1e-9)


def test_scaling_keeps_t(spark, sf001):
    def scale(df):
        cells = F.transform("vals", lambda c: F.when(c.rlike(r"^[+-]?[0-9]+(\.[0-9]+)?$"),
                                                    (c.cast("double") * 4).cast("string")).otherwise(c))
        return df.withColumn("vals", F.when(F.col("sample_id") == "PATIENT_ID", F.col("vals")).otherwise(cells))
    folder = _variant(spark, sf001, scale)
    base, scaled = _t(spark, sf001), _t(spark, folder)
    assert base.keys() == scaled.keys()
    for c, t in base.items():
        assert scaled[c] == pytest.approx(t, rel=1e-6, abs=1e-9)


def test_row_order_does_not_matter(spark, sf001):
    folder = _variant(spark, sf001, lambda df: df.orderBy(F.rand(7)).repartition(5))
    a = [(r.cluster_id, round(r.t_score, 9)) for r in ranking.rank_clusters(spark, sf001).collect()]
    b = [(r.cluster_id, round(r.t_score, 9)) for r in ranking.rank_clusters(spark, folder).collect()]
    assert sorted(a) == sorted(b)


def test_top_k_sets_nest(spark, sf001):
    prev = set()
    for k in (1, 5, 20, 40):
        ids = {r.cluster_id for r in ranking.rank_clusters(spark, sf001, k=k).collect()}
        assert prev <= ids
        prev = ids


def test_threshold_is_prefix_of_ranking(spark, sf001):
    above = ranking.rank_clusters_above_threshold(spark, sf001, threshold=3.5).collect()
    top = ranking.rank_clusters(spark, sf001, k=len(above) + 5).collect()
    assert [r.cluster_id for r in above] == [r.cluster_id for r in top[:len(above)]]
