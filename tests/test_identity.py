"""Cell values, row identity and outputs without rows, on rows made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from cohortlens.operators import quality, scoring
from cohortlens.plans import features, inputs, models
from cohortlens.sources import matrix

MATRIX = "sample_id string, diagnosis string, vals array<string>"


def test_null_cells_tell_rows_apart(spark):
    rows = spark.createDataFrame([("A", "1", ["1", None, "2"]), ("A", "1", [None, "1", "2"]), ("A", "1", [None, "1", "2"])], MATRIX)
    got = quality.repeated_samples(rows).first()
    assert (got.n_rows, got.n_distinct) == (3, 2)


def test_colliding_sample_keys_stop_a_job(spark, monkeypatch):
    monkeypatch.setattr(scoring, "sample_key", lambda: [F.lit(1).alias("sk1"), F.lit(1).alias("sk2")])
    rows = spark.createDataFrame([("A", "1", ["1"]), ("B", "4", ["1"])], MATRIX)
    with pytest.raises(scoring.SampleKeyCollision):
        scoring.cohort_rows(rows)


def test_differing_headers_are_an_error(spark):
    rows = spark.createDataFrame([("PATIENT_ID", "DIAGNOSIS", ["10", "11"]), ("PATIENT_ID", "DIAGNOSIS", ["11", "10"])], MATRIX)
    with pytest.raises(matrix.HeaderError):
        matrix.check_header(rows)


def test_written_tables_without_rows_are_empty(spark, tmp_path):
    spark.createDataFrame([("PATIENT_ID", "DIAGNOSIS", ["10", "11"])], MATRIX).write.parquet(f"{tmp_path}/expr_labelled.parquet")
    spark.createDataFrame([], "line string").write.parquet(f"{tmp_path}/training_libsvm.parquet")
    for job in (features.materialize_cells_table, inputs.quarantine_labelled_rows, models.quarantine_libsvm_lines):
        assert job(spark, str(tmp_path)).count() == 0
