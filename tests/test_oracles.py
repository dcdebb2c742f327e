"""Each job against its reference SQL, run in DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest

from cohortlens.plans import inputs, inputs_sql, ranking, ranking_sql
from oracle import assert_same_rows

CASES = {
    "rank_clusters": (ranking.rank_clusters, ranking_sql.RANK_CLUSTERS_SQL),
    "rank_clusters_above_threshold": (ranking.rank_clusters_above_threshold,
                                      ranking_sql.RANK_CLUSTERS_ABOVE_THRESHOLD_SQL),
    "cluster_scores": (ranking.cluster_scores, ranking_sql.CLUSTER_SCORES_SQL),
    "unlabelled_cluster_scores": (ranking.unlabelled_cluster_scores, ranking_sql.UNLABELLED_CLUSTER_SCORES_SQL),
    "cohort_cluster_stats": (ranking.cohort_cluster_stats, ranking_sql.COHORT_CLUSTER_STATS_SQL),
    "cluster_t_scores": (ranking.cluster_t_scores, ranking_sql.CLUSTER_T_SCORES_SQL),
    "untestable_clusters": (ranking.untestable_clusters, ranking_sql.UNTESTABLE_CLUSTERS_SQL),
}
CASES.update({
    name: (getattr(inputs, name), getattr(inputs_sql, name.upper() + "_SQL"))
    for name in ["labelled_cells", "unlabelled_cells", "labelled_gene_header", "unlabelled_gene_header",
                 "cluster_catalog", "cluster_membership", "feature_list_ids", "feature_index",
                 "feature_cluster_members", "sample_cohorts", "fill_missing_code", "validate_labelled_matrix",
                 "validate_unlabelled_matrix", "quarantine_labelled_rows", "repeated_samples", "excluded_samples",
                 "sample_census", "missingness_by_sample", "missingness_by_gene", "catalog_quality_report",
                 "panel_differences", "unmatched_catalog_genes", "cluster_panel_coverage", "excluded_clusters"]
})


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, data_root, folder, name):
    job, sql = CASES[name]
    data_dir = os.path.join(data_root, folder)
    assert_same_rows(job(spark, data_dir), sql, data_dir) >= 0
