"""Probabilities of margins against a plain pooling of neighbours."""

from __future__ import annotations

import random
from bisect import bisect_right

import pytest

from cohortlens.operators.calibration import with_probability
from cohortlens.plans.models import classify_samples, classify_with_probability, labelled_predictions_given_model


def pooled(known):
    """The smallest known margin of each pool, and the pools' shares of cases."""
    pools = []
    for margin in sorted({round(m, 9) for m, _ in known}):
        labels = [label for m, label in known if round(m, 9) == margin]
        pools.append([margin, sum(labels), len(labels)])
        while len(pools) > 1 and pools[-2][1] * pools[-1][2] >= pools[-1][1] * pools[-2][2]:
            _, cases, n = pools.pop()
            pools[-1][1] += cases
            pools[-1][2] += n
    return [p[0] for p in pools], [p[1] / p[2] for p in pools]


def expected(known, margin):
    starts, shares = pooled(known)
    return shares[max(0, bisect_right(starts, round(margin, 9)) - 1)]


def test_probabilities_equal_pooled_neighbours(spark):
    rng = random.Random(4)
    known = [(round(m, 1), int(rng.random() < 0.5 + m / 4)) for m in (rng.gauss(0, 1) for _ in range(300))]
    asked = [-9.0, 9.0, *(rng.gauss(0, 1) for _ in range(50)), *(m for m, _ in known[:50])]
    table = lambda rows: spark.createDataFrame(rows, "margin double, label int")
    scored = spark.createDataFrame([*enumerate(asked)], "id int, margin double")
    got = {r.id: r.probability for r in with_probability(scored, table(known)).collect()}
    assert got == {i: pytest.approx(expected(known, m), abs=1e-9) for i, m in enumerate(asked)}
    one = with_probability(scored, table([(0.5, 1)])).select("probability").distinct().collect()
    assert [r.probability for r in one] == [1.0]
    none = with_probability(scored, table([])).collect()
    assert len(none) == len(asked) and all(r.probability is None for r in none)


def test_diagnoses_keep_their_margins(spark, sf001):
    known = [(r.margin, r.label) for r in labelled_predictions_given_model(spark, sf001).collect()]
    got = {r.sample_id: r for r in classify_with_probability(spark, sf001).collect()}
    plain = classify_samples(spark, sf001).collect()
    assert len(plain) == len(got)
    for row in plain:
        assert (got[row.sample_id].margin, got[row.sample_id].prediction) == (pytest.approx(row.margin), row.prediction)
        assert got[row.sample_id].probability == pytest.approx(expected(known, row.margin), abs=1e-9)
