"""Forgotten predictions: the stream over one or several files against a plain pass over scored submissions."""

from __future__ import annotations

import os
import tempfile
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from cohortlens.plans.predictions import SubmissionScorer, submissions
from cohortlens.plans.study import Study
from cohortlens.streaming.jobs import stream_expire_predictions

KEPT = timedelta(days=90)


def expected(spark, folder):
    study = Study(spark, folder)
    scorer = SubmissionScorer(study, "gbt_top20_10i")
    clock = submissions(study.unlabelled).agg(F.max("received_at")).first()[0]
    best = {}
    for r in scorer.score(scorer.identify(submissions(study.unlabelled))).collect():
        best[r.sample_id] = max(best.get(r.sample_id, (r.received_at, r.margin, r.prediction)), (r.received_at, r.margin, r.prediction))
    return {(s, at, p, at + KEPT) for s, (at, _, p) in best.items() if clock - at <= KEPT}, len(best)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_restarted_stream_keeps_what_is_not_stale(spark, data_root, name):
    folder = os.path.join(data_root, name)
    want, _ = expected(spark, folder)
    rows = spark.read.parquet(f"{folder}/expr_unlabelled.parquet")
    scratch = tempfile.mkdtemp(prefix="cohortlens-expiry-")
    # Newest first, so that the older half arrives late, after a stop.
    middle = rows.agg(F.percentile_approx(F.unix_micros("received_at"), 0.5)).first()[0]
    late = F.coalesce(F.unix_micros("received_at") < middle, F.lit(False))
    for part in (~late, late):
        rows.where(part).write.mode("append").parquet(f"{scratch}/arrivals")
        got = stream_expire_predictions(spark, folder, out_dir=f"{scratch}/out", folder=f"{scratch}/arrivals").collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_old_samples_leave_the_state(spark, sf001):
    scratch = tempfile.mkdtemp(prefix="cohortlens-expiry-")
    rows = spark.read.parquet(f"{sf001}/expr_unlabelled.parquet")
    run = lambda: stream_expire_predictions(spark, sf001, out_dir=f"{scratch}/out", folder=f"{scratch}/arrivals").count()
    rows.write.parquet(f"{scratch}/arrivals")
    assert run() > 1
    # Made up for the test: one sample is sent again a year later.
    again = rows.where("received_at IS NOT NULL").orderBy(F.desc("received_at")).limit(1)
    again.withColumn("received_at", F.col("received_at") + F.expr("INTERVAL 365 DAYS")).write.mode("append").parquet(f"{scratch}/arrivals")
    assert run() == 1
    assert spark.read.format("statestore").load(f"{scratch}/out/checkpoint").count() == 1


def test_old_rows_may_arrive_in_any_batch(spark, data_root):
    """More files than one batch reads, in an order that has nothing to do with their receipt."""
    sf01 = os.path.join(data_root, "sf0.1")
    want, _ = expected(spark, sf01)
    scratch = tempfile.mkdtemp(prefix="cohortlens-expiry-")
    order = F.xxhash64("sample_id", "received_at")
    spark.read.parquet(f"{sf01}/expr_unlabelled.parquet").repartitionByRange(40, order).write.parquet(f"{scratch}/arrivals")
    got = stream_expire_predictions(spark, sf01, out_dir=f"{scratch}/out", folder=f"{scratch}/arrivals").collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want
