"""Training, saving, reloading and cross-validating boosted trees."""

from __future__ import annotations

import pytest

from cohortlens.plans import models


def test_train_and_save(spark, sf001):
    rows = models.train_and_save(spark, sf001).collect()
    assert [r.tree_id for r in rows] == list(range(10))
    assert [r.weight for r in rows] == [1.0] + [0.1] * 9
    assert all(r.depth <= 3 for r in rows)
    assert len({r.train_accuracy for r in rows}) == 1


def test_round_trip(spark, sf001):
    row = models.model_round_trip(spark, sf001).first()
    assert row.mismatches == 0 and row.trees == 10 and row.n > 0


def test_evaluate_counts_sum(spark, sf001):
    row = models.evaluate_classifier(spark, sf001).first()
    assert row.tp + row.tn + row.fp + row.fn == row.n
    assert 0.0 <= row.accuracy <= 1.0
