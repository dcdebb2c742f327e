"""Ranking of a study's clusters after differences between its plates are removed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import is_finite, parse_number
from ..operators import plate_effects, scoring, stats
from ..operators.joins import join_in_parts
from ..session import materialize, table_path, work_dir
from ..sources import catalog, plates


def value_cells(rows: DataFrame, headers: DataFrame, keep: list[str]) -> DataFrame:
    """``keep``, gene_id and value of every value cell, paired through the file's own header."""
    cells = plates.gene_cells(rows, headers, keep).select(*keep, "gene_id", parse_number(F.col("cell")).alias("value"))
    return cells.where(is_finite(F.col("value")))


def adjust_plates(rows: DataFrame, headers: DataFrame, path: str) -> DataFrame:
    """Write the values of case and control ``rows`` with and without plate effects to ``path``, and read them back.

    Columns: sample_id, its key, label, file, gene_id, value and adjusted.
    """
    effects = materialize(plate_effects.gene_effects(value_cells(rows, headers, ["file", "label"])))
    fits = plate_effects.shrunken_effects(effects)
    # Fits travel with the file's header, in its order, so cells are not shuffled to meet them.
    genes = headers.where("reason IS NULL").select("file", F.posexplode("genes").alias("pos", "gene_id"))
    listed = F.struct("pos", "gene_id", F.when(F.col("base").isNotNull(), F.struct("base", "effect", "shift", "scale")).alias("fit"))
    fitted = materialize(genes.join(fits, ["file", "gene_id"], "left").groupBy("file").agg(F.array_sort(F.collect_list(listed)).alias("fits")))
    keep = ["sample_id", *scoring.SAMPLE_KEY, "label", "file"]
    cells = (join_in_parts(rows, fitted, "file").select(*keep, F.explode(F.arrays_zip("fits", "vals")).alias("c"))
             .select(*keep, F.col("c.fits.gene_id").alias("gene_id"), F.col("c.fits.fit").alias("fit"), parse_number(F.col("c.vals")).alias("value"))
             .where(F.col("gene_id").isNotNull() & is_finite(F.col("value"))))
    (cells.select(*keep, "gene_id", "value", plate_effects.adjusted(F.col("value"), F.col("label"), F.col("fit")).alias("adjusted"))
     .write.mode("overwrite").parquet(path))
    return rows.sparkSession.read.parquet(path)


def rank_clusters_plate_adjusted(spark: SparkSession, data_dir: str, k: int = 20, out_dir: str | None = None) -> DataFrame:
    """The top-k clusters of the plate files once plates are made comparable, beside their t-score without that.

    Writes to ``out_dir``: ``set_aside`` (the files left out, with the reason)
    and ``cells`` (every value with and without its plate's effect).
    """
    out = out_dir or work_dir(spark, "rank_clusters_plate_adjusted")
    lines, catalog_lines = (spark.read.parquet(table_path(data_dir, name)) for name in ("plate_lines", "catalog_lines"))
    headers = materialize(plates.plate_headers(lines))
    headers.where("reason IS NOT NULL").select("file", "reason").write.mode("overwrite").parquet(f"{out}/set_aside")
    rows = scoring.cohort_rows(plates.usable_rows(lines, headers), cells=("file", "vals"))
    cells = adjust_plates(rows, headers, f"{out}/cells")
    membership = materialize(catalog.cluster_membership(plates.catalog_rows(catalog_lines)))
    members = lambda part: part.groupBy("gene_id").agg(F.collect_list(F.struct("cluster_id", "copies")).alias("members"))
    keys = [*scoring.SAMPLE_KEY, "label"]
    fed = (join_in_parts(cells.select(*keys, "gene_id", "value", "adjusted"), membership, "gene_id", members)
           .select(*keys, "value", "adjusted", F.explode("members").alias("m")))
    scores = materialize(fed.groupBy(*keys, F.col("m.cluster_id").alias("cluster_id")).agg(
        F.sum(F.col("m.copies") * F.col("adjusted")).alias("score"), F.sum(F.col("m.copies") * F.col("value")).alias("plain")))
    ranking = stats.top_k_clusters(stats.cluster_t_scores(scores), k)
    plain = stats.cluster_t_scores(scores.select(*keys, "cluster_id", F.col("plain").alias("score")))
    return ranking.join(plain.select("cluster_id", F.col("t_score").alias("plain_t_score")), "cluster_id", "left").select(
        "rank", "cluster_id", "t_score", "plain_t_score", "case_mean", "control_mean")
