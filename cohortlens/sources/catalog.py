"""Gene cluster catalog: one line per cluster listing, genes separated by ';'."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import HUMAN, parse_id


def gene_list(genes: F.Column) -> F.Column:
    """Split a ';'-separated gene text, dropping empty pieces; NULL gives []."""
    pieces = F.filter(F.split(genes, ";"), lambda g: g != "")
    return F.coalesce(pieces, F.array().cast("array<string>"))


def parse_catalog(gene_clusters: DataFrame) -> DataFrame:
    """(cluster_id bigint, organism, genes array<string>), one row per catalog line.

    Lines whose id is not a decimal integer (such as a header line) are skipped;
    repeats and order of genes are kept.
    """
    return (gene_clusters
            .select(parse_id(F.col("cluster_id")).alias("cluster_id"), "organism",
                    gene_list(F.col("genes")).alias("genes"))
            .where(F.col("cluster_id").isNotNull()))


def cluster_membership(gene_clusters: DataFrame, organism: str = HUMAN) -> DataFrame:
    """(cluster_id, gene_id, copies): how often each cluster lists each gene.

    Keeps lines whose organism is exactly ``organism``. Repeated genes in one
    list, repeated lines and several lines sharing an id all add to copies, so
    a gene listed twice counts twice in a score.
    """
    return (parse_catalog(gene_clusters)
            .where(F.col("organism") == organism)
            .select("cluster_id", F.explode("genes").alias("gene_id"))
            .groupBy("cluster_id", "gene_id")
            .agg(F.count(F.lit(1)).alias("copies")))
