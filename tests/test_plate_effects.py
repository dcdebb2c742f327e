"""Plate effects: against the method written out for one matrix, and what it must leave alone."""

from __future__ import annotations

import random

import numpy as np
import pytest

from cohortlens.operators import scoring
from cohortlens.plans.adjustment import adjust_plates, rank_clusters_plate_adjusted
from cohortlens.sources import plates

GENES = [str(100 + g) for g in range(12)]


def made_up_lines(seed: int = 4) -> list[tuple[str, str]]:
    """Three plates with shifts and scales of their own; some cells are missing, one gene is constant."""
    rng = random.Random(seed)
    lines = []
    for plate, (shift, scale, size) in enumerate([(0, 1, 9), (3, 2, 7), (-2, 0.5, 6)]):
        genes = GENES[plate:]
        rng.shuffle(genes)
        lines.append((f"p{plate}", ",".join(["PATIENT_ID", "DIAGNOSIS", *genes])))
        for n in range(size):
            code = rng.choice("145") if n > 1 else "14"[n]
            cell = lambda g: "7" if g == "111" else "" if rng.random() < 0.15 else str(round(5 + int(g) % 7 + shift + (code != "1") + scale * rng.gauss(0, 1), 3))
            lines.append((f"p{plate}", ",".join([f"s{plate}-{n}", code, *map(cell, genes)])))
    return lines


def adjusted_by_hand(lines):
    """{(sample, gene): adjusted value} with a design matrix and a plain loop."""
    headers = {file: line.split(",")[2:] for file, line in lines if line.startswith("PATIENT_ID")}
    values = {}
    for file, line in lines:
        sample, code, *cells = line.split(",")
        if sample != "PATIENT_ID":
            values.update({(file, sample, gene): (float(cell), float(code != "1")) for gene, cell in zip(headers[file], cells) if cell})
    fits, result = {}, {(sample, gene): y for (_, sample, gene), (y, _) in values.items()}
    for gene in GENES:
        keys = [key for key in values if key[2] == gene]
        files = sorted({key[0] for key in keys})
        y = np.array([values[key][0] for key in keys])
        design = np.array([[float(key[0] == file) for file in files] + [values[key][1]] for key in keys])
        solution = np.linalg.lstsq(design, y, rcond=None)[0]
        pooled = ((y - design @ solution) ** 2).mean()
        base = (design[:, :-1] @ solution[:-1]).mean()
        if pooled < 1e-12:
            continue
        for place, file in enumerate(files):
            on = design[:, place] == 1
            z = ((y - base - design[:, -1] * solution[-1]) / np.sqrt(pooled))[on]
            if len(z) > 1:
                fits[file, gene] = (z, base, solution[-1], np.sqrt(pooled), [keys[i] for i in np.flatnonzero(on)])
    for file in headers:
        means, variances = zip(*[(z.mean(), z.var(ddof=1)) for (f, _), (z, *_) in fits.items() if f == file])
        m, s = np.mean(variances), np.var(variances, ddof=1)
        for (f, gene), (z, base, effect, spread, keys) in fits.items():
            if f == file:
                g, d = z.mean(), z.var(ddof=1)
                for _ in range(2000):
                    g = (len(z) * np.var(means, ddof=1) * z.mean() + d * np.mean(means)) / (len(z) * np.var(means, ddof=1) + d)
                    d = ((m * s + m ** 3) / s + ((z - g) ** 2).sum() / 2) / (len(z) / 2 + (2 * s + m ** 2) / s - 1)
                for key, value in zip(keys, z):
                    result[key[1], gene] = spread * (value - g) / np.sqrt(d) + base + effect * values[key][1]
    return result


def test_adjusted_values_equal_the_written_out_method(spark, tmp_path):
    made = made_up_lines()
    lines = spark.createDataFrame(made, "file string, line string")
    headers = plates.plate_headers(lines)
    rows = scoring.cohort_rows(plates.usable_rows(lines, headers), cells=("file", "vals"))
    got = {(r.sample_id, r.gene_id): r.adjusted for r in adjust_plates(rows, headers, str(tmp_path / "cells")).collect()}
    want = adjusted_by_hand(made)
    assert got.keys() == want.keys()
    assert all(got[key] == pytest.approx(want[key], rel=1e-7, abs=1e-7) for key in want)
    assert {value for (_, gene), value in got.items() if gene == "111"} == {7.0}
