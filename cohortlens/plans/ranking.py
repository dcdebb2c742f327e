"""Jobs that score clusters and rank them by how well they separate cohorts.

Each job takes ``(spark, data_dir)`` plus its parameters and returns a
DataFrame; jobs that produce files also write them under ``out_dir`` (a new
folder under the session's shared folder when not given).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import COHORT_CODES, cohort_name
from ..operators import scoring, stats
from ..operators.joins import join_lookup
from ..session import work_dir
from ..sources import matrix
from .sinks import write_ranking
from .study import Study


def labelled_keyed_scores(study: Study, membership: DataFrame | None = None, many: bool = True) -> DataFrame:
    """(sk1, sk2, label, cluster_id, score, n_values) of the case and control samples.

    ``many`` is False for a ``membership`` of few clusters (see ``scoring.cohort_scores``).
    """
    pos_map = scoring.position_clusters(study.labelled_header,
                                        study.membership if membership is None else membership)
    return scoring.cohort_scores(study.cohort_rows, pos_map, many)


def labelled_scores(study: Study) -> DataFrame:
    """Cluster scores of the study's case and control samples, by sample_id."""
    keyed = labelled_keyed_scores(study)
    return (scoring.with_sample_ids(keyed, study.labelled_dictionary)
            .select("sample_id", cohort_name(F.col("label")).alias("cohort"), "cluster_id", "score", "n_values"))


def t_scores(study: Study) -> DataFrame:
    return stats.cluster_t_scores(labelled_keyed_scores(study))


def cluster_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each case or control sample in each human cluster (sum of values)."""
    return labelled_scores(Study(spark, data_dir))


def unlabelled_keyed_scores(study: Study, membership: DataFrame | None = None,
                            many: bool = True) -> DataFrame:
    """(sk1, sk2, cluster_id, score, n_values) of every unlabelled sample; ``many`` as for labelled ones."""
    pos_map = scoring.position_clusters(study.unlabelled_header,
                                        study.membership if membership is None else membership)
    return (scoring.sample_scores if many else scoring.score_rows)(study.unlabelled_rows, pos_map, scoring.SAMPLE_KEY)


def unlabelled_cluster_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each unlabelled sample in each human cluster through its own header."""
    study = Study(spark, data_dir)
    return (scoring.with_sample_ids(unlabelled_keyed_scores(study), study.unlabelled_dictionary)
            .select("sample_id", "cluster_id", "score", "n_values"))


def cohort_cluster_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cluster and cohort: n, total, mean, population variance and std of scores."""
    return stats.cohort_cluster_stats(labelled_keyed_scores(Study(spark, data_dir)))


def cluster_t_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Welch-form t-score, case minus control, for every testable human cluster."""
    return t_scores(Study(spark, data_dir))


def untestable_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored clusters that get no t-score: a cohort is missing or the error is zero."""
    return stats.untestable_clusters(labelled_keyed_scores(Study(spark, data_dir)))


def ranking_for(study: Study, k: int) -> DataFrame:
    return stats.top_k_clusters(t_scores(study), k)


def rank_clusters(spark: SparkSession, data_dir: str, k: int = 20, out_dir: str | None = None) -> DataFrame:
    """Flagship job: the top-k human clusters by abs(t), written as a CSV report.

    Checks the header first, writes ``cluster_id,t,case_mean,control_mean,
    case_std,control_std`` lines in rank order, and returns the ranking with
    its rank column. No testable cluster gives an empty report, not an error.
    """
    study = Study(spark, data_dir)
    study.labelled_check
    ranking = ranking_for(study, k).checkpoint(eager=True)
    write_ranking(ranking, out_dir or work_dir(spark, "rank_clusters"))
    return ranking


def rank_clusters_above_threshold(spark: SparkSession, data_dir: str, threshold: float = 3.5,
                                  out_dir: str | None = None) -> DataFrame:
    """Every testable cluster with abs(t) strictly above ``threshold``, written as a feature file."""
    study = Study(spark, data_dir)
    selected = stats.clusters_above_threshold(t_scores(study), threshold).checkpoint(eager=True)
    write_ranking(selected, out_dir or work_dir(spark, "rank_clusters_above_threshold"))
    return selected


def feature_list_stats(spark: SparkSession, data_dir: str, list_name: str = "top100") -> DataFrame:
    """Current t-scores and cohort moments of the clusters of a stored feature list."""
    study = Study(spark, data_dir)
    ids = study.list_index(list_name).select("cluster_id")
    listed = join_lookup(t_scores(study), ids, "cluster_id", "left_semi")
    ranked = stats.rank_all(listed)
    return ranked.select("cluster_id", "rank", "t_score", "case_mean", "control_mean",
                         "case_std", "control_std")


QUANTILE_ACCURACY = 10_000


def quartiles(col: str) -> list:
    """q25, q50, q75 of ``col`` from a mergeable quantile sketch (rank error 1/10000)."""
    q = F.percentile_approx(col, [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    return [q[0].alias("q25"), q[1].alias("q50"), q[2].alias("q75")]


def approx_cluster_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of sample scores per cluster and cohort, with exact n."""
    scores = labelled_keyed_scores(Study(spark, data_dir))
    return (scores.groupBy("cluster_id", "label").agg(F.count("score").alias("n"), *quartiles("score"))
            .select("cluster_id", cohort_name(F.col("label")).alias("cohort"), "n", "q25", "q50", "q75"))


def approx_gene_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of each gene's values over case and control rows, with exact n."""
    study = Study(spark, data_dir)
    rows = matrix.data_rows(study.labelled).where(F.col("diagnosis").isin(*COHORT_CODES))
    cells = matrix.matrix_cells(rows, ["sample_id"], study.labelled_header)
    return cells.groupBy("gene_id").agg(F.count("value").alias("n"), *quartiles("value"))


def approx_gene_quantiles_unlabelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of each gene's submitted values, through that matrix's own header, with exact n."""
    study = Study(spark, data_dir)
    cells = matrix.matrix_cells(matrix.data_rows(study.unlabelled), ["sample_id"], study.unlabelled_header)
    return cells.groupBy("gene_id").agg(F.count("value").alias("n"), *quartiles("value"))


class ReportError(RuntimeError):
    """A ranking report does not read back to the ranking it was written from."""


def rank_clusters_report_file(spark: SparkSession, data_dir: str, k: int = 20, out_dir: str | None = None) -> DataFrame:
    """Write the ranking report as one file and read its lines back, with their numbers.

    Fails if a line's numbers differ from those that were ranked.
    """
    out = out_dir or work_dir(spark, "rank_clusters_report_file")
    ranking = rank_clusters(spark, data_dir, k, out)
    numbers = ["t_score", "case_mean", "control_mean", "case_std", "control_std"]
    parts = F.split("value", ",", -1)
    # The report is one file of at most k lines, so one task numbers them in their order.
    lines = spark.read.text(out).coalesce(1).select(
        (F.monotonically_increasing_id() + 1).cast("int").alias("line_no"), F.col("value").alias("line"),
        F.get(parts, 0).try_cast("bigint").alias("cluster_id"),
        *[F.get(parts, i).try_cast("double").alias(name) for i, name in enumerate(numbers, 1)]).checkpoint(eager=True)
    read = lines.select(F.col("line_no").alias("rank"), "cluster_id", *numbers)
    ranked = ranking.select(F.col("rank").cast("int").alias("rank"), "cluster_id", *numbers)
    if read.exceptAll(ranked).count() or ranked.exceptAll(read).count():
        raise ReportError(f"the report in {out} differs from the ranking")
    return lines


def ranked_cluster_gene_contributions(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """What each gene of a ranked cluster adds to the difference between the cohorts' mean scores.

    A gene's part is its summed values, times its copies in the cluster, over
    the samples scored in the cluster. The parts of a cluster add up to its means.
    """
    study = Study(spark, data_dir)
    scored = t_scores(study).checkpoint(eager=True)
    top = (stats.top_k_clusters(scored, k).select("rank", "cluster_id")
           .join(scored.select("cluster_id", "n_case", "n_control", "case_mean", "control_mean"), "cluster_id"))
    # Genes are summed once for all clusters; only these few sums meet the membership.
    totals = (matrix.melt_values(study.cohort_rows, ["label"]).groupBy("pos", "label").agg(F.sum("value").alias("total"))
              .join(study.labelled_header, "pos").groupBy("gene_id")
              .agg(F.sum(F.when(F.col("label") == 1, F.col("total")).otherwise(0.0)).alias("case_total"),
                   F.sum(F.when(F.col("label") == 0, F.col("total")).otherwise(0.0)).alias("control_total")))
    parts = totals.join(study.membership, "gene_id").join(top, "cluster_id").select(
        "rank", "cluster_id", "gene_id", (F.col("copies") * F.col("case_total") / F.col("n_case")).alias("case_part"),
        (F.col("copies") * F.col("control_total") / F.col("n_control")).alias("control_part"),
        (F.col("case_mean") - F.col("control_mean")).alias("gap"))
    difference = F.col("case_part") - F.col("control_part")
    return parts.select(F.col("rank").cast("int").alias("rank"), "cluster_id", "gene_id", "case_part", "control_part",
                        difference.alias("difference"), F.when(F.col("gap") != 0, difference / F.col("gap")).alias("share"))
