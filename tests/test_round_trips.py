"""Written outputs read back to the rows the jobs returned."""

from __future__ import annotations

import os
import tempfile

import pytest

from cohortlens.plans import features, models, ranking
from cohortlens.sources import matrix


def test_ranking_report_reads_back(spark, sf001):
    out = tempfile.mkdtemp(prefix="cohortlens-report-")
    rows = ranking.rank_clusters(spark, sf001, k=20, out_dir=out).collect()
    lines = spark.read.text(out).collect()
    parsed = [[float(x) for x in r.value.split(",")] for r in lines]
    assert len(parsed) == len(rows)
    for got, want in zip(sorted(parsed, key=lambda p: -abs(p[1])), rows):
        assert int(got[0]) == want.cluster_id
        assert got[1:] == pytest.approx([want.t_score, want.case_mean, want.control_mean,
                                         want.case_std, want.control_std], rel=1e-12)


def test_exported_cohorts_read_back(spark, sf001):
    out = tempfile.mkdtemp(prefix="cohortlens-export-")
    exported = features.export_cohorts(spark, sf001, out_dir=out).collect()
    for cohort in ("case", "control"):
        back = matrix.read_text_matrix(spark, os.path.join(out, f"cohort={cohort}"), labelled=False)
        matrix.check_header(back)
        want = sorted((r.sample_id, tuple(r.vals)) for r in exported if r.cohort == cohort)
        got = sorted((r.sample_id, tuple(r.vals)) for r in back.collect())
        assert got == want
    first = sorted(f for f in os.listdir(os.path.join(out, "cohort=case")) if f.startswith("part-"))[0]
    with open(os.path.join(out, "cohort=case", first)) as fh:
        assert fh.readline().startswith("PATIENT_ID,")


def test_predictions_file(spark, sf001):
    out = tempfile.mkdtemp(prefix="cohortlens-pred-")
    rows = models.classify_samples(spark, sf001, out_dir=out).collect()
    back = spark.read.csv(out, schema="sample_id string, prediction double").collect()
    assert sorted((r.sample_id, r.prediction) for r in back) == sorted((r.sample_id, r.prediction) for r in rows)
