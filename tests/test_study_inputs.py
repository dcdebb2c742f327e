"""Text studies, lookups above the broadcast limit, labelled exports, folds and list statistics."""

from __future__ import annotations

import os
from hashlib import md5

import pytest
from pyspark.sql import functions as F

from cohortlens.operators import joins
from cohortlens.plans import features, inputs, models, ranking
from fixture import write_study


def rows_of(frame):
    return sorted(map(repr, frame.collect()))


@pytest.fixture(scope="module")
def study_dir(spark, tmp_path_factory):
    return write_study(spark, str(tmp_path_factory.mktemp("study")))


def as_text(spark, source: str, target: str) -> str:
    """The matrices, catalog and feature lists of a Parquet study as comma-separated text."""
    cells = F.array_join("vals", ",", "")
    read = lambda name: spark.read.parquet(os.path.join(source, f"{name}.parquet"))
    read("expr_labelled").select(F.concat_ws(",", "sample_id", F.coalesce("diagnosis", F.lit("")), cells)) \
        .write.text(os.path.join(target, "expr_labelled.csv"))
    read("expr_unlabelled").select(F.concat_ws(",", "sample_id", cells)).write.text(os.path.join(target, "expr_unlabelled.csv"))
    # Titles may hold commas, which unquoted text cannot carry.
    read("gene_clusters").select(F.concat_ws(",", *[F.coalesce(name, F.lit("")) for name in ["cluster_id", "source", "organism"]],
                                             F.lit("title"), F.coalesce("genes", F.lit("")))) \
        .write.text(os.path.join(target, "gene_clusters.csv"))
    os.makedirs(os.path.join(target, "feature_lists.csv"))
    for name, lines in read("feature_lists").groupBy("list_name").agg(F.collect_list("line")).collect():
        with open(os.path.join(target, "feature_lists.csv", f"{name}.txt"), "w") as file:
            file.write("\n".join(lines))
    return target


def test_text_studies_give_the_same_rows(spark, sf001, tmp_path):
    text = as_text(spark, sf001, str(tmp_path))
    for job in (ranking.rank_clusters, features.build_training_set, inputs.feature_list_ids):
        want = rows_of(job(spark, sf001))
        assert want and rows_of(job(spark, text)) == want


def test_lookups_above_the_limit_change_no_result(spark, study_dir, monkeypatch):
    jobs = [ranking.cluster_scores, inputs.labelled_cells, features.unlabelled_feature_vectors]
    arguments = [{}, {}, {"list_name": "fx"}]
    want = [rows_of(job(spark, study_dir, **more)) for job, more in zip(jobs, arguments)]
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 100)
    assert [rows_of(job(spark, study_dir, **more)) for job, more in zip(jobs, arguments)] == want


def test_labelled_export_ranks_like_its_source(spark, study_dir, tmp_path):
    exported = features.export_cohorts_labelled(spark, study_dir, out_dir=f"{tmp_path}/expr_labelled.csv").collect()
    assert sorted((r.cohort, r.sample_id, r.diagnosis) for r in exported) == [
        ("case", "PATIENT_ID", "DIAGNOSIS"), ("case", "p1", "4"), ("case", "p2", "5"), ("case", "p3", "4"),
        ("control", "PATIENT_ID", "DIAGNOSIS"), ("control", "p4", "1"), ("control", "p5", "1"), ("control", "p6", "1")]
    spark.read.parquet(f"{study_dir}/gene_clusters.parquet").write.parquet(f"{tmp_path}/gene_clusters.parquet")
    assert rows_of(ranking.rank_clusters(spark, str(tmp_path))) == rows_of(ranking.rank_clusters(spark, study_dir))


def test_folds_come_from_the_id(spark, study_dir):
    want = {f"p{i}": int(md5(f"42:p{i}".encode()).hexdigest()[:8], 16) % 3 for i in range(1, 7)}
    assert {r.sample_id: r.fold for r in features.assign_folds(spark, study_dir).collect()} == want


def test_statistics_of_a_feature_list(spark, study_dir):
    """Scores by hand: cluster 2 has 6, 10, 6 against 2, 4, 6; cluster 10 has 1, 3, 2 against 5, 9."""
    rows = {r.cluster_id: r for r in ranking.feature_list_stats(spark, study_dir, list_name="fx").collect()}
    assert (rows[2].case_mean, rows[2].control_mean) == (pytest.approx(22 / 3), 4)
    assert (rows[10].case_mean, rows[10].control_mean, rows[10].control_std) == (2, 7, 2)
    assert rows[10].t_score == pytest.approx(-5 / ((2 / 3) / 3 + 4 / 2) ** 0.5)
    assert sorted(r["rank"] for r in rows.values()) == list(range(1, len(rows) + 1))


def test_accuracy_on_many_points(spark, data_root):
    result = models.evaluate_classifier(spark, os.path.join(data_root, "sf0.1")).first()
    assert result.n >= 400 and result.accuracy >= 0.75
