"""Compiled ensemble scoring against a plain tree walk."""

from __future__ import annotations

import os

import pytest

from cohortlens.operators import trees


def walk(nodes, x):
    """Plain tree walk; it stops at a split it cannot follow."""
    node = nodes[1]
    while not node["is_leaf"] and node["f"] is not None and node["thr"] is not None:
        child = node["left"] if x[node["f"]] <= node["thr"] else node["right"]
        if child not in nodes:
            break
        node = nodes[child]
    return node["p"]


def test_model_trees_depth(spark, sf001):
    from cohortlens.plans import models
    rows = models.model_trees(spark, sf001).collect()
    assert {r.model_name for r in rows} == {"gbt_top20_10i", "gbt_curated_6i", "gbt_top20_1i"}
    for r in rows:
        assert 0 <= r.depth <= 3
        assert r.n_leaves == (r.n_nodes + 1) // 2
        assert r.weight == (1.0 if r.tree_id == 0 else 0.1)
