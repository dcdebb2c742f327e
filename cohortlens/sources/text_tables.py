"""Study tables kept as comma-separated text, as an alternative to Parquet.

A table ``name`` is the file or folder ``name.csv`` of the study folder. Fields
are not quoted. Feature lists are one file per list, named like the list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .matrix import read_text_matrix
from .plates import catalog_rows, read_lines


def labelled_matrix(spark: SparkSession, path: str) -> DataFrame:
    """(sample_id, diagnosis, vals) of lines with an id, a code and the cells."""
    return read_text_matrix(spark, path, labelled=True)


def unlabelled_matrix(spark: SparkSession, path: str) -> DataFrame:
    """(sample_id, received_at, vals) of lines with an id and the cells; the time is not known."""
    return read_text_matrix(spark, path, labelled=False).select(
        "sample_id", F.lit(None).cast("timestamp").alias("received_at"), "vals")


def gene_clusters(spark: SparkSession, path: str) -> DataFrame:
    """The catalog's columns: cluster_id, source, organism, title, genes."""
    return catalog_rows(read_lines(spark, path))


def feature_lists(spark: SparkSession, path: str) -> DataFrame:
    """(list_name, line) of every line of every list."""
    return read_lines(spark, path).select(F.regexp_replace("file", r"\.[^.]*$", "").alias("list_name"), "line")


READERS = {"expr_labelled": labelled_matrix, "expr_unlabelled": unlabelled_matrix,
           "gene_clusters": gene_clusters, "feature_lists": feature_lists}
