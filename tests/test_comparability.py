"""Drift between distributions and normalised rows against plain numpy, on made-up values."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from cohortlens.plans.comparability import gene_distances, normalise_expression, normalise_rows
from cohortlens.plans.inputs import labelled_cells


def test_distances_between_distributions(spark):
    rng = random.Random(6)
    sides = {gene: [[round(rng.gauss(shift * side, 1), 1) for _ in range(n)] for side, n in enumerate(sizes)]
             for gene, shift, sizes in [("a", 0, (80, 50)), ("b", 2, (300, 7)), ("c", 0, (1, 1)), ("d", 0, (5, 0))]}
    sides["same"], sides["apart"] = [[1.0, 2.0], [2.0, 1.0] * 3], [[1.0], [1e9, 2.0]]
    rows = [(gene, side, value) for gene, both in sides.items() for side, values in enumerate(both) for value in values]
    got = {r.gene_id: r for r in gene_distances(spark.createDataFrame(rows, "gene_id string, side int, value double")).collect()}
    assert got.keys() == sides.keys() - {"d"}
    for gene, row in got.items():
        one, other = map(np.array, sides[gene])
        gaps = [(round(abs((one <= v).mean() - (other <= v).mean()), 9), -v) for v in {*one, *other}]
        assert (row.n0, row.n1) == (len(one), len(other))
        assert (row.distance, row.at_value) == (pytest.approx(max(gaps)[0], abs=1e-8), -max(gaps)[1])
        x = row.distance * math.sqrt(len(one) * len(other) / (len(one) + len(other)))
        tail = 2 * sum((-1) ** (k - 1) * math.exp(-2 * k * k * x * x) for k in range(1, 2000)) if x else 1
        assert row.p_value == pytest.approx(tail, abs=1e-9)


def test_rows_get_the_common_distribution(spark):
    rows = [[3.0, 1.0, 2.0, 4.0], [30.0, None, 10.0, 10.0], [None, 7.0, None, None], [None] * 4, []]
    frame = spark.createDataFrame([(i, r) for i, r in enumerate(rows)], "id int, numbers array<double>")
    points, curves = np.linspace(0, 1, 4), []
    for row in rows:
        values = sorted(v for v in row if v is not None)
        if values:
            curves.append(np.interp(points, np.linspace(0, 1, len(values)), values) if len(values) > 1 else np.full(4, values[0]))
    common = np.mean(curves, axis=0)
    at = lambda x: float(np.interp(x, points, common))
    want = {0: [at(2 / 3), at(0), at(1 / 3), at(1)], 1: [at(1), None, at(0.25), at(0.25)], 2: [None, at(0.5), None, None], 3: [None] * 4, 4: []}
    got = {r.id: [None if v is None or math.isnan(v) else v for v in r.normalised] for r in normalise_rows(frame, 4).collect()}
    assert got.keys() == want.keys() and all(
        [v if v is None else pytest.approx(v) for v in want[i]] == got[i] for i in want)


def test_normalised_cells_are_the_matrix_cells(spark, odd_dir):
    cells = normalise_expression(spark, odd_dir)
    known = labelled_cells(spark, odd_dir)
    assert cells.where("normalised IS NULL OR isnan(normalised)").count() == 0
    columns = ["sample_id", "diagnosis", "pos", "gene_id", "value"]
    assert cells.select(columns).exceptAll(known.select(columns)).count() == 0 and cells.count() == known.count()
