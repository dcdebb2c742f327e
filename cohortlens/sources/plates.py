"""Matrices stored as comma-separated text, one file per plate, each with its own header.

Files differ in which genes they measure and in which order. A file is usable
when it has a header and all its header lines agree; any other file is set aside
whole, since its cells cannot be paired with genes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.joins import join_in_parts, join_lookup
from .matrix import data_rows, header_rows


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """(file, line) of the text files at ``path``."""
    return spark.read.text(path).select(F.col("_metadata.file_name").alias("file"), F.col("value").alias("line"))


def plate_rows(lines: DataFrame) -> DataFrame:
    """(file, sample_id, diagnosis, vals) of every line with two fields or more; quotes mean nothing."""
    parts = F.split("line", ",", -1)
    return lines.where(F.contains("line", F.lit(","))).select(
        "file", parts[0].alias("sample_id"), parts[1].alias("diagnosis"), F.slice(parts, 3, F.size(parts)).alias("vals"))


def plate_headers(lines: DataFrame) -> DataFrame:
    """(file, genes, reason): each file's header, or why the file is set aside."""
    headers = (header_rows(plate_rows(lines)).groupBy("file")
               .agg(F.min("vals").alias("lowest"), F.max("vals").alias("highest")))
    same = F.col("lowest") == F.col("highest")
    return lines.select("file").distinct().join(headers, "file", "left").select(
        "file", F.when(same, F.col("lowest")).alias("genes"),
        F.when(F.col("lowest").isNull(), F.lit("no_header")).when(~same, F.lit("different_headers")).alias("reason"))


def usable_rows(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Data rows of the files that are not set aside."""
    aside = headers.where(F.col("reason").isNotNull()).select("file")
    return join_lookup(data_rows(plate_rows(lines)), aside, "file", "left_anti")


def gene_cells(rows: DataFrame, headers: DataFrame, keep: list[str]) -> DataFrame:
    """One row per non-blank cell: ``keep`` columns, gene_id and ``cell``, paired through the file's own header."""
    genes = headers.where(F.col("reason").isNull()).select("file", "genes")
    paired = join_in_parts(rows, genes, "file")
    cells = paired.select(*keep, F.explode(F.arrays_zip("genes", "vals")).alias("c")).select(
        *keep, F.col("c.genes").alias("gene_id"), F.col("c.vals").alias("cell"))
    return cells.where(F.col("gene_id").isNotNull() & (F.col("cell") != ""))


def catalog_rows(lines: DataFrame) -> DataFrame:
    """Catalog columns of comma-separated catalog lines; a line without a fifth field lists no genes."""
    parts = F.split("line", ",", -1)
    return lines.select(*[F.get(parts, i).alias(name) for i, name in enumerate(
        ["cluster_id", "source", "organism", "title", "genes"])])
