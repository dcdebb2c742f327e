"""Known answers on the hand-made study."""

from __future__ import annotations

import tempfile

import pytest
from cohortlens.plans import features, inputs, ranking
from fixture import write_study


@pytest.fixture(scope="module")
def study_dir(spark):
    return write_study(spark, tempfile.mkdtemp(prefix="cohortlens-fixture-"))


def test_scores(spark, study_dir):
    got = {(r.sample_id, r.cluster_id): (r.score, r.n_values)
           for r in ranking.cluster_scores(spark, study_dir).collect()}
    assert got[("p3", 2)] == (6.0, 1)            # a blank cell is skipped, not zero-filled
    assert ("p5", 10) not in got                 # no value at all: no score row
    assert got[("p3", 15)] == (12.0, 2)          # a gene listed twice counts twice
    assert {s for s, _ in got} == {"p1", "p2", "p3", "p4", "p5", "p6"}
    assert {c for _, c in got} == {2, 10, 11, 15}


def test_ranking(spark, study_dir):
    rows = ranking.rank_clusters(spark, study_dir, k=10).collect()
    assert [r.cluster_id for r in rows] == [10, 2, 15]
    assert [r.rank for r in rows] == [1, 2, 3]
    assert rows[0].t_score == pytest.approx(-3.354102, abs=1e-6)
    assert rows[1].t_score == pytest.approx(2.314550, abs=1e-6)
    assert rows[2].t_score == pytest.approx(1.897367, abs=1e-6)
    assert rows[0].control_std == pytest.approx(2.0)
    untestable = {r.cluster_id: r.reason for r in ranking.untestable_clusters(spark, study_dir).collect()}
    assert untestable == {11: "zero_error"}


def test_top_k_edges(spark, study_dir):
    assert ranking.rank_clusters(spark, study_dir, k=0).count() == 0
    assert ranking.rank_clusters(spark, study_dir, k=100).count() == 3


def test_vectors_keep_positions(spark, study_dir):
    vecs = {r.sample_id: (r.label, r.features)
            for r in features.build_training_set(spark, study_dir, list_name="fx").collect()}
    assert vecs["p1"] == (1.0, [6.0, 1.0, 4.0])
    assert vecs["p5"] == (0.0, [4.0, 0.0, 6.0])  # the missing cluster keeps its slot
    old = {r.sample_id: (r.indices, r.values)
           for r in features.build_training_set_reference_layout(spark, study_dir, list_name="fx").collect()}
    assert old["p5"] == ([1, 2], [4.0, 6.0])     # the older layout shifts left


def test_excluded(spark, study_dir):
    reasons = {r.cluster_id: r.reason for r in inputs.excluded_clusters(spark, study_dir).collect()}
    assert reasons == {12: "not_human", 13: "no_genes", 14: "no_panel_gene"}
    samples = {r.sample_id: r.reason for r in inputs.excluded_samples(spark, study_dir).collect()}
    assert samples == {"p7": "excluded_code", "p8": "excluded_code"}
    codes = {r.sample_id: r.code for r in inputs.fill_missing_code(spark, study_dir).collect()}
    assert codes["p8"] == "NA"


def test_missing_header_fails(spark):
    folder = tempfile.mkdtemp(prefix="cohortlens-noheader-")
    write_study(spark, folder)
    df = spark.read.parquet(f"{folder}/expr_labelled.parquet").where("sample_id <> 'PATIENT_ID'")
    df.write.mode("overwrite").parquet(f"{folder}/headerless.parquet")
    from cohortlens.sources import matrix
    with pytest.raises(matrix.HeaderError):
        matrix.check_header(spark.read.parquet(f"{folder}/headerless.parquet"))
