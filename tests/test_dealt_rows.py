"""Scores in all clusters of a catalog: rows are dealt by sample, and the scores stay where they are."""

from __future__ import annotations

import re

from cohortlens.operators import scoring
from cohortlens.plans.ranking import labelled_keyed_scores
from cohortlens.plans.study import Study


def rounded(scores):
    return sorted((*r[:4], round(r.score, 6), r.n_values) for r in scores.collect())


def test_scores_of_a_catalog_are_not_shuffled(spark, sf001):
    scores = labelled_keyed_scores(Study(spark, sf001))
    plan = scores._jdf.queryExecution().executedPlan().toString()
    assert not re.findall(r"Exchange hashpartitioning\(.*cluster_id", plan)


def test_samples_with_many_rows_are_scored_where_they_lie(spark, sf001, monkeypatch):
    want = rounded(labelled_keyed_scores(Study(spark, sf001), many=False))
    monkeypatch.setattr(scoring, "ROWS_OF_SAMPLE", 1)
    assert rounded(labelled_keyed_scores(Study(spark, sf001))) == want


def test_scores_of_samples_with_one_row_are_not_shuffled_and_made_once(spark):
    rows = spark.createDataFrame([("a", 1, ["1.5", "", "2"]), ("b", 0, ["NA", "4", None]), ("c", 0, ["", "", "x"])],
                                 "sample_id string, label int, vals array<string>")
    rows = rows.select("*", *scoring.sample_key())
    pos_map = spark.createDataFrame([(0, 7, 2), (2, 7, 1), (1, 8, 1), (5, 8, 1)], "pos int, cluster_id bigint, copies bigint")
    scores = scoring.cohort_scores(rows, pos_map)
    plan = scores._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1
    named = scores.join(rows.select("sample_id", *scoring.SAMPLE_KEY), scoring.SAMPLE_KEY)
    assert sorted(tuple(r) for r in named.select("sample_id", "cluster_id", "score", "n_values").collect()) == [
        ("a", 7, 5.0, 3), ("b", 8, 4.0, 1)]
