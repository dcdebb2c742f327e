"""Jobs that need few clusters never store the scores of all samples in all clusters."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrameWriter

from cohortlens.plans import features


def test_cells_are_not_sorted_by_cohort(spark, sf001, monkeypatch):
    """A write of several partitions at once sorts all cells first."""
    monkeypatch.setattr(DataFrameWriter, "partitionBy", lambda *_: pytest.fail("one write for several cohorts"))
    table = features.materialize_cells_table(spark, sf001)
    assert {row.cohort for row in table.select("cohort").distinct().collect()} == {"case", "control"}
