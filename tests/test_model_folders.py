"""Saved models as folders, models too large for one expression, and the comparison of models."""

from __future__ import annotations

import random

import pytest
from pyspark.mllib.regression import LabeledPoint
from pyspark.mllib.tree import GradientBoostedTrees

from cohortlens.operators import trees
from cohortlens.plans import models, predictions
from cohortlens.sources.model_folders import load_model
from cohortlens.streaming import jobs


def test_folder_of_the_rdd_trainer_loads(spark, tmp_path, monkeypatch):
    draw = random.Random(3)
    points = [[draw.uniform(-1, 1) for _ in range(4)] for _ in range(200)]
    labelled = [LabeledPoint(float(p[0] * p[1] + p[2] > 0), p) for p in points]
    model = GradientBoostedTrees.trainClassifier(spark.sparkContext.parallelize(labelled), {}, numIterations=5)
    model.save(spark.sparkContext, str(tmp_path / "model"))
    loaded, feature_list = load_model(spark, str(tmp_path / "model"))
    assert feature_list is None
    vectors = spark.createDataFrame([(i, p) for i, p in enumerate(points)], "i int, features array<double>")
    expected = model.predict(spark.sparkContext.parallelize(points)).collect()
    compiled = trees.score(vectors, loaded).orderBy("i").collect()
    assert [r.prediction for r in compiled] == expected
    monkeypatch.setattr(trees, "COMPILED_NODES", 0)
    walked = trees.score(vectors, loaded).orderBy("i").collect()
    assert [r.margin for r in walked] == pytest.approx([r.margin for r in compiled])


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_walked_models_score_like_compiled_ones(spark, folder, request, monkeypatch):
    data = request.getfixturevalue(folder)
    compiled = sorted(models.labelled_predictions_given_model(spark, data).collect())
    monkeypatch.setattr(trees, "COMPILED_NODES", 0)
    walked = sorted(models.labelled_predictions_given_model(spark, data).collect())
    assert [r.sample_id for r in walked] == [r.sample_id for r in compiled]
    assert [r.margin for r in walked] == pytest.approx([r.margin for r in compiled])


def test_comparison_by_all_pairs(spark, sf001):
    for row in models.compare_saved_models(spark, sf001).collect():
        scored = models.labelled_predictions_given_model(spark, sf001, row.model_name).collect()
        cases, controls = ([round(r.margin, 9) for r in scored if r.label == label] for label in (1, 0))
        won = sum((a > b) + (a == b) / 2 for a in cases for b in controls)
        assert row.auc == pytest.approx(won / len(cases) / len(controls))
        assert row.n == len(scored) == row.tp + row.tn + row.fp + row.fn
        assert row.accuracy == pytest.approx(sum(r.prediction == r.label for r in scored) / len(scored))


def test_streamed_predictions_match_the_batch(spark, sf001):
    assert sorted(jobs.stream_merge_predictions(spark, sf001).collect()) == sorted(predictions.merge_predictions(spark, sf001).collect())
