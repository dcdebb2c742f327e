"""Per-submission diagnosis and the keyed table of current predictions.

Every unlabelled data row with a receipt time is one submission, scored on its
own (its vector comes from that row only). Submissions are identified by
content: sample id, receipt time and a 96-bit fingerprint of the cells.
Every row is scored where it is read; only the narrow results are grouped by
content, with a copy count, so the cells never move. Merging keeps the largest
copy count seen for a key, so merging the same input twice changes nothing.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import null_safe_cells
from ..operators import features, scoring, trees
from ..operators.joins import join_lookup
from ..session import work_dir
from ..sources import matrix
from ..streaming import partials
from .study import Study

CONTENT_KEY = ["sample_id", "received_at", "fp_a", "fp_b"]
ROW_KEY = [*CONTENT_KEY, "row_no"]
HISTORY_SCHEMA = ("sample_id string, received_at timestamp, fp_a bigint, fp_b int, row_copies bigint, "
                  "margin double, prediction double")


class SubmissionScorer:
    """Scores submissions with a saved ensemble over its feature list."""

    def __init__(self, study: Study, model_name: str):
        self.ensemble = trees.load_ensemble(study.gbt_models, study.gbt_nodes, model_name)
        list_name = trees.model_feature_list(study.gbt_models, model_name)
        self.index = study.list_index(list_name)
        membership = join_lookup(study.membership, self.index.select("cluster_id"), "cluster_id", "left_semi")
        self.pos_map = scoring.position_clusters(study.unlabelled_header, membership)

    def identify(self, rows: DataFrame) -> DataFrame:
        return submission_contents(rows)

    def score(self, keyed_rows: DataFrame) -> DataFrame:
        """(content key..., row_copies, margin, prediction) for rows with a score in a listed cluster."""
        scores = scoring.score_rows(keyed_rows, self.pos_map, ROW_KEY)
        vectors = features.feature_vectors(scores, self.index, ROW_KEY)
        return count_copies(trees.score(vectors, self.ensemble))


def submission_contents(rows: DataFrame) -> DataFrame:
    """Each submission with its content key, a row number of its own and vals; no row is moved for it."""
    cells = null_safe_cells(F.col("vals"))
    return matrix.spread(rows).select(
        "sample_id", "received_at", "vals",
        F.xxhash64("sample_id", "received_at", cells).alias("fp_a"),
        F.hash("sample_id", "received_at", cells).alias("fp_b"),
        F.monotonically_increasing_id().alias("row_no"))


def count_copies(scored: DataFrame) -> DataFrame:
    """One row per distinct content: content key, row_copies, margin and prediction."""
    return scored.groupBy(*CONTENT_KEY).agg(F.count(F.lit(1)).alias("row_copies"), F.max("margin").alias("margin"),
                                            F.max("prediction").alias("prediction"))


def merge_contents(rows: DataFrame, copies=F.max) -> DataFrame:
    """One row per content key of several histories.

    ``copies`` joins the copy counts: the largest where the histories may cover
    the same submissions, the sum where each submission is in one of them.
    """
    return rows.groupBy(*CONTENT_KEY).agg(copies("row_copies").alias("row_copies"), F.max("margin").alias("margin"),
                                          F.max("prediction").alias("prediction"))


def submissions(unlabelled: DataFrame) -> DataFrame:
    """Data rows with a receipt time."""
    return matrix.data_rows(unlabelled).where(F.col("received_at").isNotNull())


def current_predictions(history: DataFrame) -> DataFrame:
    """Latest submission per sample (ties: larger margin), with history counts."""
    latest = F.max(F.struct("received_at", "margin", "prediction"))
    return (history.groupBy("sample_id")
            .agg(latest.alias("latest"), F.sum("row_copies").alias("submissions"),
                 (F.min("prediction") != F.max("prediction")).alias("changed"))
            .select("sample_id", F.col("latest.received_at").alias("received_at"),
                    F.col("latest.prediction").alias("prediction"), "submissions", "changed"))


def merge_predictions(spark: SparkSession, data_dir: str, model_name: str = "gbt_top20_10i",
                      target: str | None = None) -> DataFrame:
    """Upsert per-submission predictions into a keyed history and return current predictions.

    The history table under ``target`` is keyed by submission, so rerunning on
    the same input leaves it unchanged; the current prediction of a sample is
    always its newest submission, whatever order the inputs were merged in.
    """
    study = Study(spark, data_dir)
    scorer = SubmissionScorer(study, model_name)
    scored = scorer.score(scorer.identify(submissions(study.unlabelled)))
    table = target or work_dir(spark, "merge_predictions")
    # A key seen again keeps its largest copy count; its margin and prediction depend only on the content.
    partials.write(scored, table, uuid4().hex, merge_contents)
    return current_predictions(partials.read(spark, table, HISTORY_SCHEMA, merge_contents))
