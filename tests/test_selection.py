"""Choosing clusters: from plate files, without near copies, and against dealt labels."""

from __future__ import annotations

from collections import defaultdict
from hashlib import md5

import numpy as np
import pytest
from cohortlens.plans import models, ranking
from fixture import HEADER


def plate(name: str, order: list[int], rows: list[tuple]) -> list[tuple[str, str]]:
    """Lines of one plate file whose genes stand in ``order``."""
    lines = [["PATIENT_ID", "DIAGNOSIS", *(HEADER[i] for i in order)]]
    lines += [[sample, code, *(cells[i] for i in order)] for sample, code, cells in rows]
    return [(name, ",".join(line)) for line in lines]


@pytest.fixture(scope="module")
def scored(spark, sf001):
    """Scores by cluster and sample, labels by sample, and the full ranking."""
    scores, labels = defaultdict(dict), {}
    for r in ranking.cluster_scores(spark, sf001).collect():
        scores[r.cluster_id][r.sample_id] = r.score
        labels[r.sample_id] = int(r.cohort == "case")
    t = {r.cluster_id: r.t_score for r in ranking.cluster_t_scores(spark, sf001).collect()}
    return scores, labels, t


def test_k_sweep_matches_single_runs(spark, sf001):
    row, = models.in_fold_selection_k_sweep(spark, sf001, ks=(20,)).collect()
    honest = models.in_fold_selection_cv(spark, sf001).first()
    assert (row.k, row.n, row.accuracy) == (20, honest.n, pytest.approx(honest.accuracy))
    assert row.bias == pytest.approx(row.sweep_accuracy - row.accuracy)


def test_rankings_without_a_fold_count_each_score_once(spark, sf001, scored, monkeypatch):
    scores, _, _ = scored
    moments, made = models.stats.cluster_moments, []
    monkeypatch.setattr(models.stats, "cluster_moments", lambda *args: made.append(moments(*args)) or made[-1])
    study = models.Study(spark, sf001)
    sweep = models.Sweep(study, 20, 3, [models.NO_FOLD, 0, 1, 2])
    assert sum(r.n_case + r.n_control for r in made[0].collect()) == sum(map(len, scores.values()))
    monkeypatch.undo()
    keyed = study.labelled_dictionary.join(models.folds_of(study, 3), "sample_id").drop("sample_id")
    others = ranking.labelled_keyed_scores(study).join(keyed, models.scoring.SAMPLE_KEY).where("fold != 1")
    expected = models.stats.top_k_clusters(models.stats.cluster_t_scores(others), 20).orderBy("rank").collect()
    assert sweep.ranked[1] == [r.cluster_id for r in expected]
