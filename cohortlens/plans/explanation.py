"""Jobs that explain diagnoses and test whether feature lists still hold."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import stats, trees
from ..operators.enrichment import chance_enrichments, running_sums
from ..operators.explanation import contributions
from ..session import materialize
from .features import labelled_vectors, unlabelled_vectors
from .ranking import t_scores
from .study import Study


def explain_predictions(spark: SparkSession, data_dir: str, model_name: str = "gbt_top20_10i") -> DataFrame:
    """How much each cluster pushed a sample's diagnosis towards case (above 0) or control, one row per sample and cluster.

    A sample's contributions add up to its margin minus the mean margin of the
    labelled samples; a cluster that no tree splits on gets 0.
    """
    study = Study(spark, data_dir)
    model = trees.load_ensemble(study.gbt_models, study.gbt_nodes, model_name)
    index = study.list_index(trees.model_feature_list(study.gbt_models, model_name))
    explained = contributions(trees.score(unlabelled_vectors(study, index), model), labelled_vectors(study, index), model)
    clusters = F.broadcast(index.agg(F.array_sort(F.collect_list(F.struct("idx", "cluster_id"))).alias("clusters")))
    parts = (explained.join(clusters).select("sample_id", "margin", F.explode(F.arrays_zip("clusters", "features", "contributions")).alias("p"))
             .select("sample_id", F.col("p.clusters.cluster_id").alias("cluster_id"), F.col("p.features").alias("score"),
                     F.round("p.contributions", 9).alias("contribution"), "margin"))
    order = Window.partitionBy("sample_id").orderBy(F.abs("contribution").desc(), "cluster_id")
    return parts.select("sample_id", "cluster_id", "score", "contribution", F.row_number().over(order).alias("rank"), "margin")


def feature_list_enrichment(spark: SparkSession, data_dir: str, rounds: int = 1000) -> DataFrame:
    """Per stored feature list, how far its clusters gather at the top of the current ranking, and how often chance does as well.

    ``leading`` are its clusters up to where the running sum peaks. Lists that
    hold none or all of the ranked clusters give no row.
    """
    study = Study(spark, data_dir)
    # The ranking and the lists are no longer than the catalog.
    ranked = [(row["cluster_id"], abs(row["t_score"])) for row in stats.rank_all(t_scores(study)).orderBy("rank").collect()]
    clusters, sizes = [row[0] for row in ranked], np.array([row[1] for row in ranked])
    lists = study.feature_index.groupBy("list_name").agg(F.collect_set("cluster_id").alias("ids")).collect()
    found = []
    for row in lists:
        inside = np.isin(clusters, row["ids"])
        if 0 < inside.sum() < len(clusters) and sizes[inside].sum() > 0:
            sums = running_sums(sizes, inside)
            leading = [cluster for cluster, held in zip(clusters[:int(sums.argmax()) + 1], inside) if held]
            found.append((row["list_name"], int(inside.sum()), float(sums.max()), leading))
    real = spark.createDataFrame(found, "list_name string, size int, enrichment double, leading array<bigint>")
    if not found:
        return real.select("list_name", "size", "enrichment", F.lit(1.0).alias("p_value"), "leading")
    chance = materialize(chance_enrichments(spark, clusters, sizes.tolist(), sorted({row[1] for row in found}), rounds)
                         .select(F.col("members").alias("size"), F.col("enrichment").alias("dealt")))
    return (real.join(chance, "size").groupBy("list_name", "size", "enrichment", "leading")
            .agg(((1 + F.count_if(F.col("dealt") >= F.col("enrichment"))) / F.lit(rounds + 1)).alias("p_value"))
            .select("list_name", "size", "enrichment", "p_value", "leading"))
