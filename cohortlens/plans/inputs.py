"""Jobs that parse the study inputs and report on their quality.

Each job takes ``(spark, data_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import CASE, COHORT_CODES, CONTROL, cohort_of, is_value
from ..operators import quality, scoring
from ..operators.joins import join_lookup
from ..session import work_dir
from ..sources import catalog, feature_lists, matrix
from .study import Study


def labelled_gene_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gene ids of the labelled header by 0-based position."""
    return Study(spark, data_dir).labelled_header


def unlabelled_gene_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gene ids of the unlabelled header by 0-based position."""
    return Study(spark, data_dir).unlabelled_header


def labelled_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per value cell of every labelled data row, paired with its header gene."""
    study = Study(spark, data_dir)
    return matrix.matrix_cells(study.labelled, ["sample_id", "diagnosis"], study.labelled_header)


def unlabelled_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per value cell of every unlabelled data row, through its own header."""
    study = Study(spark, data_dir)
    return matrix.matrix_cells(study.unlabelled, ["sample_id", "received_at"], study.unlabelled_header)


def cluster_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog lines with a numeric id: cluster_id, organism and gene list."""
    return catalog.parse_catalog(Study(spark, data_dir).gene_clusters)


def cluster_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """(cluster_id, gene_id, copies) of human clusters."""
    return Study(spark, data_dir).membership


def feature_list_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """(list_name, cluster_id) selected by each stored feature list."""
    return feature_lists.feature_list_ids(Study(spark, data_dir).feature_lists)


def feature_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """(list_name, cluster_id, idx): vector positions 1..k by ascending id."""
    return Study(spark, data_dir).feature_index


def feature_cluster_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Memberships of the clusters of every stored feature list."""
    study = Study(spark, data_dir)
    ids = feature_lists.feature_list_ids(study.feature_lists)
    return (join_lookup(study.membership, ids, "cluster_id")
            .select("list_name", "cluster_id", "gene_id", "copies"))


def sample_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort and 0/1 label of every sample with a case or control row."""
    return scoring.sample_cohorts(Study(spark, data_dir).labelled)


def fill_missing_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled data rows with blank diagnosis replaced by 'NA'."""
    return quality.fill_missing_code(Study(spark, data_dir).labelled)


def _validate(m: DataFrame, extra: list[DataFrame], extra_counts: dict | None = None) -> DataFrame:
    check = matrix.check_header(m)
    counts = quality.matrix_checks(check.length)
    counts.update(extra_counts or {})
    parts = [quality.header_checks(m), quality.check_table(counts, m), quality.cell_checks(m, check.length), *extra]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def validate_labelled_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Defect counts of the labelled matrix; fails on a missing or inconsistent header."""
    m = Study(spark, data_dir).labelled
    is_data = ~F.col("sample_id").eqNullSafe("PATIENT_ID")
    excluded = {"excluded_code_rows": F.count_if(is_data & ~F.col("diagnosis").isin(*COHORT_CODES))}
    return _validate(m, [quality.conflict_sample_count(m),
                         quality.repeated_row_count(m, ["sample_id", "diagnosis"])], excluded)


def validate_unlabelled_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Defect counts of the unlabelled matrix; fails on a missing or inconsistent header."""
    m = Study(spark, data_dir).unlabelled
    is_data = ~F.col("sample_id").eqNullSafe("PATIENT_ID")
    resubmitted = (matrix.data_rows(m).groupBy("sample_id").count()
                   .agg(F.count_if(F.col("count") > 1).cast("bigint").alias("count"))
                   .select(F.lit("resubmitted_samples").alias("check"), "count"))
    return _validate(m, [resubmitted], {"missing_time": F.count_if(is_data & F.col("received_at").isNull())})


def quarantine_labelled_rows(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Data rows that cannot be trusted, with the first reason: ragged, conflict or junk.

    Writes the quarantined rows (with reason) and the clean rows side by side as
    Parquet under ``out_dir`` and returns the quarantine read back.
    """
    study = Study(spark, data_dir)
    m = study.labelled
    length = study.labelled_check.length
    conflicts = quality.sample_label_bounds(m).where(F.col("lo") != F.col("hi")).select(
        "sample_id", F.lit(True).alias("conflict"))
    rows = join_lookup(matrix.data_rows(m), conflicts, "sample_id", "left")
    reason = (F.when(F.size("vals") != length, F.lit("ragged"))
              .when(F.coalesce(F.col("conflict"), F.lit(False)), F.lit("conflict"))
              .when(quality.has_junk(length), F.lit("junk")))
    tagged = rows.select("sample_id", "diagnosis", "vals", reason.alias("reason"))
    out = out_dir or work_dir(spark, "quarantine_labelled_rows")
    tagged.write.mode("overwrite").partitionBy("reason").parquet(out)
    written = spark.read.schema(tagged.schema).parquet(out)
    return written.where(F.col("reason").isNotNull()).select("sample_id", "diagnosis", "reason")


def repeated_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Samples stored in more than one row: copies, re-runs and conflicting codes."""
    return quality.repeated_samples(Study(spark, data_dir).labelled)


def excluded_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Samples that never reach the statistics, with the reason and their codes."""
    return quality.excluded_samples(Study(spark, data_dir).labelled)


def sample_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and distinct samples per diagnosis code, with the cohort it enters."""
    return quality.sample_census(Study(spark, data_dir).labelled)


def approx_distinct_samples_by_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact rows and approximate distinct samples per diagnosis code."""
    return quality.approx_samples_by_code(Study(spark, data_dir).labelled)


def missingness_by_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per labelled sample: rows, cells, missing cells and their share."""
    study = Study(spark, data_dir)
    return quality.missingness_by_sample(study.labelled, study.labelled_check.length)


def missingness_by_gene(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per header position and cohort: cells present and the share that is missing.

    Every (position, cohort) pair of the header appears, with cells 0 and a
    NULL share where no row of that cohort reaches the position.
    """
    study = Study(spark, data_dir)
    rows = (matrix.data_rows(study.labelled).where(F.col("diagnosis").isin(*COHORT_CODES))
            .select(cohort_of(F.col("diagnosis")).alias("cohort"), "vals"))
    cells = (matrix.spread(rows)
             .select("cohort", F.posexplode("vals").alias("pos", "cell"))
             .groupBy(F.col("pos").cast("int").alias("pos"), "cohort")
             .agg(F.count(F.lit(1)).alias("cells"),
                  F.count_if(~is_value(F.coalesce(F.col("cell"), F.lit("")))).alias("missing")))
    grid = study.labelled_header.select("pos", "gene_id", F.explode(F.array(F.lit(CASE), F.lit(CONTROL)))
                                        .alias("cohort"))
    return (grid.join(cells, ["pos", "cohort"], "left")
            .select("pos", "gene_id", "cohort",
                    F.coalesce("cells", F.lit(0)).alias("cells"), F.coalesce("missing", F.lit(0)).alias("missing"),
                    F.when(F.col("cells") > 0, F.col("missing") / F.col("cells")).alias("missing_share")))


def catalog_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of catalog defects before the catalog is used."""
    return quality.catalog_checks(Study(spark, data_dir).gene_clusters)


def panel_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genes present in only one of the labelled and unlabelled headers."""
    study = Study(spark, data_dir)
    lab = study.labelled_header.groupBy("gene_id").agg(F.count(F.lit(1)).cast("int").alias("lab"))
    unl = study.unlabelled_header.groupBy("gene_id").agg(F.count(F.lit(1)).cast("int").alias("unl"))
    both = lab.join(unl, "gene_id", "full_outer")
    return (both.where(F.col("lab").isNull() | F.col("unl").isNull())
            .select("gene_id",
                    F.when(F.col("unl").isNull(), F.lit("labelled_only")).otherwise(F.lit("unlabelled_only"))
                    .alias("side"),
                    F.coalesce("lab", "unl").alias("positions")))


def unmatched_catalog_genes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genes listed by human clusters that the labelled header never measures."""
    study = Study(spark, data_dir)
    header_genes = study.labelled_header.select("gene_id").distinct()
    missing = join_lookup(study.membership, header_genes, "gene_id", "left_anti")
    return missing.groupBy("gene_id").agg(F.count_distinct("cluster_id").alias("n_clusters"))


def cluster_panel_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each human cluster the labelled panel measures."""
    study = Study(spark, data_dir)
    positions = study.labelled_header.groupBy("gene_id").agg(F.count(F.lit(1)).alias("n_pos"))
    joined = study.membership.join(positions, "gene_id", "left")
    return (joined.groupBy("cluster_id")
            .agg(F.sum("copies").alias("listings"), F.count(F.lit(1)).alias("distinct_genes"),
                 F.count("n_pos").alias("panel_genes"),
                 F.coalesce(F.sum(F.col("n_pos") * F.col("copies")), F.lit(0)).alias("header_positions"))
            .select("cluster_id", *[F.col(c).cast("bigint") for c in
                                    ["listings", "distinct_genes", "panel_genes", "header_positions"]]))


def excluded_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog clusters that ranking cannot use: not human, no genes, or no panel gene."""
    study = Study(spark, data_dir)
    parsed = catalog.parse_catalog(study.gene_clusters)
    human = F.col("organism") == "Human"
    per_id = parsed.groupBy("cluster_id").agg(
        F.max(human).alias("any_human"),
        F.max(human & (F.size("genes") > 0)).alias("human_genes"))
    header_genes = study.labelled_header.select("gene_id").distinct()
    matched = (join_lookup(study.membership, header_genes, "gene_id", "left_semi")
               .select("cluster_id").distinct().withColumn("matched", F.lit(True)))
    out = per_id.join(matched, "cluster_id", "left")
    reason = (F.when(~F.col("any_human"), F.lit("not_human"))
              .when(~F.col("human_genes"), F.lit("no_genes"))
              .when(F.col("matched").isNull(), F.lit("no_panel_gene")))
    return out.select("cluster_id", reason.alias("reason")).where(F.col("reason").isNotNull())
