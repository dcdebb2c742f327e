"""The sample that the personal-data tagger learns from, on made-up rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from cohortlens.llm import personal_data


def test_sample_is_bounded_and_full_whatever_the_ids(spark, monkeypatch):
    monkeypatch.setattr(personal_data, "SAMPLE_DOCUMENTS", 20)
    texts = spark.range(600).select(F.when(F.col("id") % 3 > 0, F.col("id")).alias("doc_id"), F.concat(F.lit("text "), "id").alias("text"))
    copies = spark.range(500).select(F.lit(None).cast("long").alias("doc_id"), F.lit("the same text").alias("text"))
    chosen = personal_data.sample(texts.union(copies))
    assert len(chosen) == chosen["text"].nunique() == 20
    assert 0 < chosen["doc_id"].isna().sum() < 20
    assert sorted(personal_data.sample(copies.union(texts.repartition(5)))["text"]) == sorted(chosen["text"])
    assert len(personal_data.sample(texts.limit(7))) == 7
