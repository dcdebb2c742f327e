"""Jobs that build feature vectors and export or materialize the labelled matrix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import CASE, COHORT_CODES, CONTROL, cohort_of, md5_fold
from ..operators import features, scoring
from ..operators.joins import join_lookup
from ..session import work_dir
from ..sources import matrix
from .sinks import matrix_line, write_libsvm, write_libsvm_sparse
from .ranking import labelled_keyed_scores, unlabelled_keyed_scores
from .study import Study


def restricted_membership(study: Study, ids: DataFrame) -> DataFrame:
    """Human memberships of the listed clusters only (cuts the melt fan-out)."""
    return join_lookup(study.membership, ids.select("cluster_id"), "cluster_id", "left_semi")


def labelled_list_scores(study: Study, ids: DataFrame, many: bool = False) -> DataFrame:
    """Keyed case/control cluster scores restricted to the listed clusters."""
    return labelled_keyed_scores(study, restricted_membership(study, ids), many)


def unlabelled_list_scores(study: Study, ids: DataFrame) -> DataFrame:
    """Keyed unlabelled cluster scores restricted to the listed clusters."""
    return unlabelled_keyed_scores(study, restricted_membership(study, ids), many=False)


def training_vectors(scores: DataFrame, index: DataFrame, dictionary: DataFrame, missing: float | None = 0.0) -> DataFrame:
    """(sample_id, label double, features) from keyed labelled scores and a list index."""
    vecs = features.feature_vectors(scores, index, [*scoring.SAMPLE_KEY, "label"], missing)
    return scoring.with_sample_ids(vecs, dictionary).select(
        "sample_id", F.col("label").cast("double").alias("label"), "features")


def labelled_vectors(study: Study, index: DataFrame) -> DataFrame:
    return training_vectors(labelled_list_scores(study, index), index, study.labelled_dictionary)


def unlabelled_vectors(study: Study, index: DataFrame) -> DataFrame:
    """(sample_id, features) of unlabelled samples over a list index."""
    vecs = features.feature_vectors(unlabelled_list_scores(study, index), index, scoring.SAMPLE_KEY)
    return scoring.with_sample_ids(vecs, study.unlabelled_dictionary).select("sample_id", "features")


def build_training_set(spark: SparkSession, data_dir: str, list_name: str = "top20",
                       out_dir: str | None = None) -> DataFrame:
    """Labelled fixed-width vectors over a stored feature list, written as LibSVM text.

    The list's cluster-to-index table is written beside the LibSVM output.
    """
    study = Study(spark, data_dir)
    index = study.list_index(list_name)
    vectors = labelled_vectors(study, index).checkpoint(eager=True)
    out = out_dir or work_dir(spark, "build_training_set")
    write_libsvm(vectors, f"{out}/libsvm")
    index.write.mode("overwrite").parquet(f"{out}/feature_index")
    return vectors


def unlabelled_feature_vectors(spark: SparkSession, data_dir: str, list_name: str = "top20") -> DataFrame:
    """Fixed-width vectors of unlabelled samples over a stored feature list."""
    study = Study(spark, data_dir)
    return unlabelled_vectors(study, study.list_index(list_name))


def build_training_set_reference_layout(spark: SparkSession, data_dir: str, list_name: str = "top20",
                                        out_dir: str | None = None) -> DataFrame:
    """Labelled vectors in the older sparse layout, written as LibSVM text."""
    study = Study(spark, data_dir)
    ids = study.list_index(list_name).select("cluster_id")
    scores = labelled_list_scores(study, ids)
    keyed = features.sparse_layout(scores, ids, [*scoring.SAMPLE_KEY, "label"])
    rows = scoring.with_sample_ids(keyed, study.labelled_dictionary).select(
        "sample_id", F.col("label").cast("double").alias("label"), "indices", "values")
    rows = rows.checkpoint(eager=True)
    write_libsvm_sparse(rows, out_dir or work_dir(spark, "build_training_set_reference_layout"))
    return rows


def assign_folds(spark: SparkSession, data_dir: str, k: int = 3, seed: int = 42) -> DataFrame:
    """Case and control samples with a reproducible fold 0..k-1 from md5 of the seed and id."""
    cohorts = scoring.sample_cohorts(Study(spark, data_dir).labelled)
    return (cohorts.where(F.col("cohort").isin("case", "control"))
            .select("sample_id", md5_fold(F.col("sample_id"), seed, k).alias("fold")))


def materialize_cells_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the typed long cell table of case and control rows, partitioned by cohort.

    Overwrites the target, so a rerun replaces the table. Returns the table read back.
    """
    study = Study(spark, data_dir)
    rows = matrix.data_rows(study.labelled).where(F.col("diagnosis").isin(*COHORT_CODES))
    cells = matrix.matrix_cells(rows.withColumn("cohort", cohort_of(F.col("diagnosis"))),
                                ["cohort", "sample_id"], study.labelled_header)
    out = out_dir or work_dir(spark, "materialize_cells_table")
    # One write per cohort: a write of several partitions sorts all cells by cohort first.
    for cohort in (CASE, CONTROL):
        cells.where(F.col("cohort") == cohort).drop("cohort").write.mode("overwrite").parquet(f"{out}/cohort={cohort}")
    return spark.read.schema(cells.schema).parquet(out).select("cohort", "sample_id", "gene_id", "pos", "value")


def _cohort_export(study: Study, keep_code: bool) -> DataFrame:
    """Each cohort's header line followed by its data rows, cells as stored.

    The two header lines come first in partition order, so a partitioned text
    write puts each header in the lowest-numbered file of its cohort folder
    without shuffling or sorting the data rows.
    """
    cols = ["sample_id", "diagnosis", "vals"] if keep_code else ["sample_id", "vals"]
    header = matrix.header_rows(study.labelled).select(*cols).limit(1)
    case_header = header.select(F.lit(CASE).alias("cohort"), F.lit(True).alias("is_header"), *cols)
    control_header = header.select(F.lit(CONTROL).alias("cohort"), F.lit(True).alias("is_header"), *cols)
    data = (matrix.data_rows(study.labelled)
            .where(F.col("diagnosis").isin(*COHORT_CODES))
            .select(cohort_of(F.col("diagnosis")).alias("cohort"), F.lit(False).alias("is_header"), *cols))
    return case_header.unionByName(control_header).unionByName(data)


def _write_cohorts(df: DataFrame, out: str, cols: list[str]) -> None:
    """One comma-separated text folder per cohort (cohort=case, cohort=control)."""
    (df.select("cohort", matrix_line(cols).alias("value"))
     .write.mode("overwrite").partitionBy("cohort").text(out))


def export_cohorts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Case and control rows as two unlabelled text matrices, header line first."""
    study = Study(spark, data_dir)
    study.labelled_check
    exported = _cohort_export(study, keep_code=False)
    _write_cohorts(exported, out_dir or work_dir(spark, "export_cohorts"), ["sample_id"])
    return exported


def export_cohorts_labelled(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Case and control rows as two labelled text matrices, header line first."""
    study = Study(spark, data_dir)
    study.labelled_check
    exported = _cohort_export(study, keep_code=True)
    _write_cohorts(exported, out_dir or work_dir(spark, "export_cohorts_labelled"), ["sample_id", "diagnosis"])
    return exported

