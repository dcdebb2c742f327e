"""Scans are spread by the tasks that find rows, not by the splits."""

from __future__ import annotations

from pyspark.sql import functions as F

from cohortlens.sources import matrix


def test_one_row_group_is_spread_and_many_are_not(spark, tmp_path):
    one, many = str(tmp_path / "one"), str(tmp_path / "many")
    rows = spark.range(2000).select("id", F.md5(F.col("id").cast("string")).alias("text"))
    rows.coalesce(1).write.parquet(one)
    rows.repartition(6).write.parquet(many)
    slots = spark.sparkContext.defaultParallelism
    assert matrix.busy_tasks(spark.read.parquet(one)) == 1
    assert matrix.spread(spark.read.parquet(one)).rdd.getNumPartitions() == slots
    assert "Exchange" not in matrix.spread(spark.read.parquet(many))._jdf.queryExecution().toString()
