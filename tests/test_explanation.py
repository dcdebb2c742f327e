"""Shares of features in a prediction against all orders, and enrichment against a plain walk down the ranking."""

from __future__ import annotations

import hashlib
import random
from itertools import permutations

import numpy as np
import pytest

from cohortlens.operators.explanation import contributions
from cohortlens.operators.trees import Ensemble, Node
from cohortlens.plans import ranking
from cohortlens.plans.explanation import explain_predictions, feature_list_enrichment
from cohortlens.plans.models import classify_samples
from cohortlens.sources.feature_lists import feature_list_ids


def made_up_model(rng: random.Random) -> Ensemble:
    """Trees that split on a feature twice, on one that no vector has, and into a missing child."""
    def split(feature, left, right):
        return Node(False, rng.gauss(0, 1), feature, round(rng.gauss(0, 1), 2), left, right)

    leaf = lambda: Node(True, rng.gauss(0, 1), None, None, None, None)
    trees = {t: {1: split(rng.randrange(4), 2, 3), 2: split(rng.randrange(4), 4, 5), 3: split(rng.randrange(5), 6, 7),
                 **{n: leaf() for n in (4, 5, 6, 7)}} for t in range(6)}
    del trees[0][5]
    return Ensemble(trees, {t: 1.0 if t == 0 else 0.1 for t in trees})


def margin(model: Ensemble, x) -> float:
    total = 0.0
    for number, nodes in model.trees.items():
        at = 1
        while not nodes[at].is_leaf:
            node = nodes[at]
            child = node.left if node.feature < len(x) and x[node.feature] <= node.threshold else node.right
            if child not in nodes:
                break
            at = child
        total += model.weights[number] * nodes[at].predict
    return total


def test_contributions_are_means_over_all_orders(spark):
    rng = random.Random(8)
    model = made_up_model(rng)
    vector = lambda: [rng.gauss(0, 1) for _ in range(4)]
    rows, others = [vector() for _ in range(5)], [vector() for _ in range(9)]
    frame = lambda table: spark.createDataFrame([(i, x) for i, x in enumerate(table)], "id int, features array<double>")
    got = {r.id: r.contributions for r in contributions(frame(rows), frame(others), model).collect()}
    for i, x in enumerate(rows):
        worth = lambda own: np.mean([margin(model, [x[f] if f in own else b[f] for f in range(4)]) for b in others])
        want = np.zeros(4)
        for order in permutations(range(4)):
            for place, feature in enumerate(order):
                want[feature] += (worth(set(order[:place + 1])) - worth(set(order[:place]))) / 24
        assert got[i] == pytest.approx(want.tolist(), abs=1e-9)
    assert contributions(frame(rows), frame([]), model).count() == 0


def test_explained_margins_add_up(spark, sf001):
    rows = explain_predictions(spark, sf001).toPandas()
    margins = {r.sample_id: r.margin for r in classify_samples(spark, sf001).collect()}
    assert set(rows["sample_id"]) == set(margins)
    gap = rows.groupby("sample_id")["contribution"].sum() - rows.groupby("sample_id")["margin"].first()
    assert gap.max() - gap.min() < 1e-6      # the mean margin of the background, the same for all
    assert all(sorted(ranks) == list(range(1, len(ranks) + 1)) for _, ranks in rows.groupby("sample_id")["rank"])


def test_enrichment_equals_a_walk_down_the_ranking(spark, sf001):
    order = ranking.stats.rank_all(ranking.cluster_t_scores(spark, sf001)).orderBy("rank").collect()
    clusters, sizes = [r.cluster_id for r in order], [abs(r.t_score) for r in order]

    def walk(members):
        total, sum_, best, at = sum(s for c, s in zip(clusters, sizes) if c in members), 0.0, None, 0
        for place, (cluster, size) in enumerate(zip(clusters, sizes)):
            sum_ += size / total if cluster in members else -1 / (len(clusters) - len(members))
            if best is None or round(sum_, 9) > best:
                best, at = round(sum_, 9), place
        return best, [c for c in clusters[:at + 1] if c in members]

    lists = {}
    for row in feature_list_ids(spark.read.parquet(f"{sf001}/feature_lists.parquet")).collect():
        lists.setdefault(row.list_name, set()).add(row.cluster_id)
    got = {r.list_name: r for r in feature_list_enrichment(spark, sf001, rounds=20).collect()}
    for name, ids in lists.items():
        members = ids & set(clusters)
        best, leading = walk(members)
        dealt = [walk(set(sorted(clusters, key=lambda c: hashlib.md5(f"{b}:{c}".encode()).hexdigest())[:len(members)]))[0] for b in range(1, 21)]
        row = got.pop(name)
        assert (row.size, row.leading, row.enrichment) == (len(members), leading, pytest.approx(best, abs=2e-9))
        assert row.p_value == pytest.approx((1 + sum(d >= best for d in dealt)) / 21)
    assert not got
