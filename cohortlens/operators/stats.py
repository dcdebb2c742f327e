"""Cohort statistics of cluster scores and the Welch-form t-score ranking.

All moments of both cohorts come from one hash aggregate keyed by cluster, with
conditional aggregates instead of per-cohort tables joined back together. The
variance is the population variance (divide by n), from Spark's one-pass,
mergeable moment aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import CASE, CONTROL, cohort_name, round_rank_key

RANKING_COLUMNS = ["rank", "cluster_id", "t_score", "case_mean", "control_mean", "case_std", "control_std"]
REPORT_COLUMNS = ["cluster_id", "t_score", "case_mean", "control_mean", "case_std", "control_std"]


def cohort_cluster_stats(scores: DataFrame) -> DataFrame:
    """(cluster_id, cohort, n, total, mean, variance, std) of sample scores.

    ``scores`` carries the cohort as ``label`` (1 case, 0 control).
    """
    return (scores.groupBy("cluster_id", "label")
            .agg(F.count("score").alias("n"), F.sum("score").alias("total"),
                 F.avg("score").alias("mean"), F.var_pop("score").alias("variance"),
                 F.stddev_pop("score").alias("std"))
            .select("cluster_id", cohort_name(F.col("label")).alias("cohort"),
                    "n", "total", "mean", "variance", "std"))


def cluster_moments(scores: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """One row per scored cluster with n, mean and population variance of both cohorts.

    ``scores`` carries the cohort as ``label`` (1 case, 0 control). Groups of
    samples named by the columns ``by`` are kept apart.
    """
    found = []
    for label, cohort in ((1, CASE), (0, CONTROL)):
        score = F.when(F.col("label") == label, F.col("score"))
        # Sums round: equal scores have exactly their own mean and no variance.
        equal = F.min(score) == F.max(score)
        found.append({"n": F.count(score).alias(f"n_{cohort}"),
                      "mean": F.when(equal, F.min(score)).otherwise(F.avg(score)).alias(f"{cohort}_mean"),
                      "var": F.when(equal, 0.0).otherwise(F.var_pop(score)).alias(f"{cohort}_var")})
    return scores.groupBy(*by, "cluster_id").agg(*[of[name] for name in ("n", "mean", "var") for of in found])


# Share of the spread that came and went below which what is left may be rounding.
LEAST_SPREAD = 1e-9


def merge_moments(parts: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """``cluster_moments`` of all samples from those of parts of them, without their scores.

    ``times`` is 1 for a part whose samples count and -1 for one whose samples
    are taken out again. ``unsure`` marks clusters whose variance is lost to
    rounding, because nearly all of their spread was taken out.
    """
    around = Window.partitionBy(*by, "cluster_id")
    sums = []
    for cohort in (CASE, CONTROL):
        # Means are taken from one of them, so that equal scores leave a variance of exactly zero.
        parts = parts.withColumn(f"{cohort}_from", F.min(f"{cohort}_mean").over(around))
        n, shift = F.col(f"n_{cohort}"), F.col(f"{cohort}_mean") - F.col(f"{cohort}_from")
        spread = n * (F.col(f"{cohort}_var") + shift * shift)
        sums += [F.sum(F.col("times") * n).alias(f"n_{cohort}"), F.min(f"{cohort}_from").alias(f"{cohort}_from"),
                 F.sum(F.col("times") * n * shift).alias(f"{cohort}_shift"),
                 F.sum(F.col("times") * spread).alias(f"{cohort}_spread"), F.sum(spread).alias(f"{cohort}_moved")]
    merged = parts.groupBy(*by, "cluster_id").agg(*sums)
    means, variances, unsure = [], [], F.lit(False)
    for cohort in (CASE, CONTROL):
        n = F.col(f"n_{cohort}")
        shift = F.try_divide(F.col(f"{cohort}_shift"), n)
        left = F.when(n == 1, 0.0).otherwise(F.col(f"{cohort}_spread") - n * shift * shift)
        means.append((F.col(f"{cohort}_from") + shift).alias(f"{cohort}_mean"))
        variances.append(F.try_divide(F.greatest(left, F.lit(0.0)), n).alias(f"{cohort}_var"))
        unsure |= F.coalesce((n > 1) & (left < LEAST_SPREAD * F.col(f"{cohort}_moved")), F.lit(False))
    return merged.select(*by, "cluster_id", "n_case", "n_control", *means, *variances, unsure.alias("unsure"))


def _with_se(moments: DataFrame) -> DataFrame:
    se = F.sqrt(F.col("case_var") / F.col("n_case") + F.col("control_var") / F.col("n_control"))
    return moments.withColumn(
        "se", F.when((F.col("n_case") > 0) & (F.col("n_control") > 0), se))


def cluster_t_scores(scores: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Welch-form t-score, case minus control, for every testable cluster.

    Testable: both cohorts have scores and the standard error is above zero.
    """
    return t_scores(cluster_moments(scores, by), by)


def t_scores(moments: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """``cluster_t_scores`` from the moments of both cohorts."""
    m = _with_se(moments).where(F.col("se") > 0)
    return m.select(
        *by, "cluster_id", "n_case", "n_control", "case_mean", "control_mean",
        F.sqrt("case_var").alias("case_std"), F.sqrt("control_var").alias("control_std"),
        "se", ((F.col("case_mean") - F.col("control_mean")) / F.col("se")).alias("t_score"))


def untestable_clusters(scores: DataFrame) -> DataFrame:
    """(cluster_id, n_case, n_control, reason) for scored clusters with no t-score."""
    m = _with_se(cluster_moments(scores)).where(F.col("se").isNull() | (F.col("se") <= 0))
    reason = F.when((F.col("n_case") == 0) | (F.col("n_control") == 0), F.lit("missing_cohort")) \
        .otherwise(F.lit("zero_error"))
    return m.select("cluster_id", "n_case", "n_control", reason.alias("reason"))


def _ranked(t_scores: DataFrame) -> DataFrame:
    w = Window.orderBy(round_rank_key(F.col("t_score")).desc(), F.col("cluster_id").asc())
    return t_scores.withColumn("rank", F.row_number().over(w).cast("int")).select(*RANKING_COLUMNS)


def top_k_clusters(t_scores: DataFrame, k: int) -> DataFrame:
    """The k clusters with the largest abs(t), sign kept, with their 1-based rank.

    Orders by abs(t) rounded to 9 places descending, then cluster_id. The limit
    runs first as a top-k (TakeOrderedAndProject), so at most k rows reach the
    single-partition rank window.
    """
    if k <= 0:
        return _ranked(t_scores.limit(0))
    top = t_scores.orderBy(round_rank_key(F.col("t_score")).desc(), F.col("cluster_id").asc()).limit(k)
    return _ranked(top)


def rank_all(t_scores: DataFrame) -> DataFrame:
    """Rank every row of a t-score table (a selection bounded by the catalog)."""
    return _ranked(t_scores)


def clusters_above_threshold(t_scores: DataFrame, threshold: float) -> DataFrame:
    """Every testable cluster with abs(t) strictly above ``threshold``, ranked."""
    return _ranked(t_scores.where(F.abs(F.col("t_score")) > F.lit(threshold)))
