"""Streaming jobs: restart after a stop, late rows, and equality with the batch jobs."""

from __future__ import annotations

import os
import tempfile
from functools import reduce

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.operators import stats
from cohortlens.plans import predictions, ranking
from cohortlens.streaming import jobs, partials
from fixture import LABELLED_ROWS, write_study


def _split(spark, src: str, folder: str, n: int, order: str) -> list[str]:
    """Write a table as n Parquet files (header rows in the first), return their names."""
    df = spark.read.parquet(src)
    part = F.when(F.col("sample_id") == "PATIENT_ID", 0).otherwise(F.abs(F.xxhash64("sample_id", F.lit(order))) % n)
    names = []
    for i in range(n):
        name = f"{folder}/staging-{i}"
        df.where(part == i).coalesce(1).write.parquet(name)
        names.append(name)
    return names


def _land(name: str, landing: str, i: int) -> None:
    """Move one staged file into the landing folder, as an upstream writer would."""
    f = [x for x in os.listdir(name) if x.endswith(".parquet")][0]
    os.replace(os.path.join(name, f), os.path.join(landing, f"part-{i:03d}.parquet"))


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="cohortlens-stream-")


def test_rank_restart_equals_batch(spark, sf001, scratch):
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    staged = _split(spark, os.path.join(sf001, "expr_labelled.parquet"), scratch, 3, "x")
    out = f"{scratch}/job"
    _land(staged[0], landing, 0)
    _land(staged[1], landing, 1)
    jobs.stream_rank_clusters(spark, sf001, out_dir=out, folder=landing).collect()
    _land(staged[2], landing, 2)                      # more rows after a stop
    streamed = jobs.stream_rank_clusters(spark, sf001, out_dir=out, folder=landing).collect()
    again = jobs.stream_rank_clusters(spark, sf001, out_dir=out, folder=landing).collect()
    batch = ranking.rank_clusters(spark, sf001).collect()
    key = lambda rows: [(r.rank, r.cluster_id, round(r.t_score, 6), round(r.case_mean, 6)) for r in rows]
    assert key(sorted(streamed, key=lambda r: r.rank)) == key(batch)
    assert key(sorted(again, key=lambda r: r.rank)) == key(batch)   # a rerun doubles nothing


def test_moments_equal_batch(spark, sf001, scratch):
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    for i, name in enumerate(_split(spark, os.path.join(sf001, "expr_labelled.parquet"), scratch, 2, "y")):
        _land(name, landing, i)
    streamed = {(r.cluster_id, r.cohort): (r.n, r.total, r.variance)
                for r in jobs.stream_cluster_moments(spark, sf001, out_dir=f"{scratch}/job", folder=landing).collect()}
    batch = {(r.cluster_id, r.cohort): (r.n, r.total, r.variance)
             for r in ranking.cohort_cluster_stats(spark, sf001).collect()}
    assert streamed.keys() == batch.keys()
    for k, (n, total, var) in batch.items():
        assert streamed[k][0] == n
        assert streamed[k][1] == pytest.approx(total, rel=1e-9)
        assert streamed[k][2] == pytest.approx(var, rel=1e-6, abs=1e-9)


def test_classify_arrivals_late_rows(spark, sf001, scratch):
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    src = os.path.join(sf001, "expr_unlabelled.parquet")
    staged = _split(spark, src, scratch, 3, "z")
    out = f"{scratch}/job"
    for i in (2, 0):                                   # newest file order is not arrival order
        _land(staged[i], landing, i)
        jobs.stream_classify_arrivals(spark, sf001, out_dir=out, folder=landing).collect()
    _land(staged[1], landing, 1)
    streamed = {r.sample_id: (r.received_at, r.prediction)
                for r in jobs.stream_classify_arrivals(spark, sf001, out_dir=out, folder=landing).collect()}
    merged = {r.sample_id: (r.received_at, r.prediction)
              for r in predictions.merge_predictions(spark, sf001).collect()}
    assert streamed == merged


def test_arrival_counts_match_batch(spark, sf001, scratch):
    got = {r.day: (r.rows, r.samples) for r in jobs.stream_arrival_counts(spark, sf001, out_dir=scratch).collect()}
    df = spark.read.parquet(os.path.join(sf001, "expr_unlabelled.parquet")) \
        .where("sample_id <> 'PATIENT_ID' AND received_at IS NOT NULL")
    day = F.to_date(F.to_utc_timestamp("received_at", spark.conf.get("spark.sql.session.timeZone")))
    want = {r.day: (r.rows, r.samples) for r in
            df.groupBy(day.alias("day")).agg(F.count("*").alias("rows"),
                                             F.countDistinct("sample_id").alias("samples")).collect()}
    assert got == want


def test_merge_is_idempotent(spark, sf001, scratch):
    target = f"{scratch}/predictions"
    first = sorted(predictions.merge_predictions(spark, sf001, target=target).collect())
    second = sorted(predictions.merge_predictions(spark, sf001, target=target).collect())
    assert first == second
    assert all(r.submissions >= 1 for r in first)


def test_submission_contents_count_exact_copies(spark):
    # Made-up submissions: one stored 50 times, a re-run with other values, a one-off.
    t = "2025-03-01 10:00:00"
    rows = ([("N1", t, ["1.0", "2.0"])] * 50
            + [("N1", t, ["1.0", "2.5"]), ("N2", "2025-03-02 09:00:00", ["", "NA"])])
    df = spark.createDataFrame(rows, "sample_id string, received_at string, vals array<string>") \
        .select("sample_id", F.to_timestamp("received_at").alias("received_at"), "vals").repartition(4)
    keyed = predictions.submission_contents(df)
    assert "Exchange" not in keyed.drop("vals")._jdf.queryExecution().optimizedPlan().toString()
    scored = keyed.select("*", F.lit(0.5).alias("margin"), F.lit(1.0).alias("prediction"))
    got = sorted((r.sample_id, r.row_copies) for r in predictions.count_copies(scored).collect())
    assert got == [("N1", 1), ("N1", 50), ("N2", 1)]


def test_merging_predictions_moves_no_cells(spark, sf001):
    study = predictions.Study(spark, sf001)
    scorer = predictions.SubmissionScorer(study, "gbt_top20_10i")
    rows = predictions.submissions(study.unlabelled).coalesce(1)
    plan = scorer.score(rows.select("sample_id", "received_at", "vals", F.lit(1).cast("bigint").alias("fp_a"),
                                    F.lit(1).alias("fp_b"), F.lit(1).cast("bigint").alias("row_no")))
    text = plan._jdf.queryExecution().executedPlan().toString()
    below = [line for line in text.split("\n") if "hashpartitioning" in line]
    assert below and not any("vals" in line for line in below)


def _as_folders(spark, source: str, target: str) -> str:
    """A copy of the study whose two matrices are folders of part files."""
    for name in os.listdir(source):
        if name in ("expr_labelled.parquet", "expr_unlabelled.parquet"):
            spark.read.parquet(f"{source}/{name}").repartition(3).write.parquet(f"{target}/{name}")
        elif name.startswith(("gene_clusters", "feature_lists", "gbt_")):
            os.symlink(f"{source}/{name}", f"{target}/{name}")
    return target


@pytest.mark.parametrize("job", [jobs.stream_arrival_counts, jobs.stream_quarantine_unlabelled, jobs.stream_classify_arrivals,
                                 jobs.stream_cluster_moments, jobs.stream_rank_clusters])
def test_tables_stored_as_folders_stream_whole(spark, data_root, scratch, job):
    source = os.path.join(data_root, "sf0.001")
    # Sums depend on the order of rows in their last digits only.
    rows = lambda folder: sorted(([x if isinstance(x, float) else str(x) for x in r] for r in job(spark, folder).collect()),
                                 key=lambda r: [x for x in r if isinstance(x, str)])
    expected, got = rows(source), rows(_as_folders(spark, source, scratch))
    assert expected and len(got) == len(expected)
    for a, b in zip(got, expected):
        assert a == [pytest.approx(x, rel=1e-6, abs=1e-6) if isinstance(x, float) else x for x in b]


def test_arriving_header_of_another_order_stops_the_stream(spark, sf001, scratch):
    source = spark.read.parquet(os.path.join(sf001, "expr_unlabelled.parquet"))
    source.where("sample_id = 'PATIENT_ID'").withColumn("vals", F.reverse("vals")).write.parquet(f"{scratch}/landing")
    with pytest.raises(Exception, match="differs from the matrix's header"):
        jobs.stream_arrival_counts(spark, sf001, out_dir=f"{scratch}/job", folder=f"{scratch}/landing")


def test_a_batch_that_runs_again_doubles_nothing(spark, scratch):
    total = lambda rows: rows.groupBy("k").agg(F.sum("n").alias("n"))
    read = lambda: {r.k: r.n for r in partials.read(spark, f"{scratch}/t", "k int, n bigint", total).collect()}
    assert read() == {}
    for batch in [*range(11), 10, 4]:
        partials.write(spark.createDataFrame([(batch % 3, 1)], "k int, n bigint"), f"{scratch}/t", batch, total)
    assert read() == {0: 4, 1: 4, 2: 3}


def test_a_row_is_stored_once_with_all_its_scores(spark, data_root, scratch):
    source = os.path.join(data_root, "sf0.001")
    assert jobs.stream_cluster_moments(spark, source, out_dir=scratch).count()
    arrived = spark.read.parquet(os.path.join(source, "expr_labelled.parquet")).where("diagnosis IN ('1', '4', '5')")
    assert spark.read.parquet(f"{scratch}/table").count() == arrived.where("sample_id != 'PATIENT_ID'").count()


def test_ranking_reads_scores_again_only_of_samples_sent_again(spark, scratch, monkeypatch):
    # Made-up rows: p2 is sent again with other values, p5 with a conflicting code, p9 is new.
    later = [("p2", "4", ["1", "2", "3", "7", "9"]), ("p5", "4", ["3", "1", "", "7", "9"]), ("p9", "1", ["8", "1", "2", "7", "9"])]
    batches = [LABELLED_ROWS[:4], LABELLED_ROWS[4:], later]
    whole = write_study(spark, f"{scratch}/study", [row for rows in batches for row in rows])
    os.makedirs(f"{scratch}/landing")
    summed, scores = [], jobs._sample_scores
    monkeypatch.setattr(jobs, "_sample_scores", lambda rows: summed.append(
        sorted({row.sample_id for row in rows.select("sample_id").collect()})) or scores(rows))
    for number, rows in enumerate(batches):
        arrived = spark.read.parquet(f"{write_study(spark, f'{scratch}/study-{number}', rows)}/expr_labelled.parquet")
        arrived.coalesce(1).write.parquet(f"{scratch}/batch-{number}")
        _land(f"{scratch}/batch-{number}", f"{scratch}/landing", number)
        got = jobs.stream_rank_clusters(spark, whole, out_dir=f"{scratch}/job", folder=f"{scratch}/landing").collect()
    assert summed == [["p1", "p2", "p3", "p4"], ["p5", "p6"], ["p2", "p5"], ["p2", "p5", "p9"]]
    expected = ranking.rank_clusters(spark, whole).collect()
    written = spark.read.parquet(f"{scratch}/job/ranking").orderBy("rank").collect()
    assert expected and len(got) == len(written) == len(expected)
    for a, b, c in zip(sorted(got, key=lambda r: r.rank), written, expected):
        assert list(a) == pytest.approx(list(c)) and list(b) == pytest.approx(list(c))


def test_spread_that_is_taken_out_again_is_not_trusted(spark):
    scores = lambda values: stats.cluster_moments(spark.createDataFrame(
        [(1, label, float(x)) for x in values for label in (0, 1)], "cluster_id bigint, label int, score double"))
    part = lambda values, times: scores(values).withColumn("times", F.lit(times))
    merged = lambda *parts: stats.merge_moments(reduce(DataFrame.unionByName, parts)).first()
    kept = merged(part([0.1, 0.7, 5.3], 1), part([2.2, 0.4], 1), part([5.3], -1))
    expected = scores([0.1, 0.7, 2.2, 0.4]).first()
    assert not kept.unsure and list(kept)[:-1] == pytest.approx(list(expected))
    assert merged(part([0.1, 0.1, 5.3], 1), part([0.1], 1), part([5.3], -1)).unsure
    equal = merged(part([0.1] * 3, 1), part([0.1] * 7, 1), part([0.1], -1))
    assert (equal.unsure, equal.case_var, equal.control_var) == (False, 0.0, 0.0)
