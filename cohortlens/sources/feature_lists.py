"""Stored feature lists: any text whose first comma-separated field is a cluster id."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import parse_id


def feature_list_ids(feature_lists: DataFrame) -> DataFrame:
    """(list_name, cluster_id): the distinct ids each list selects.

    The first field of a line is kept if it is digits only, so an elapsed-time
    line, header words and blank lines are skipped, and a repeated id counts once.
    """
    return (feature_lists
            .select("list_name", parse_id(F.substring_index("line", ",", 1)).alias("cluster_id"))
            .where(F.col("cluster_id").isNotNull())
            .distinct())


def feature_index(feature_lists: DataFrame) -> DataFrame:
    """(list_name, cluster_id, idx): ids numbered 1..k by ascending numeric id.

    These are the vector positions that training and scoring share.
    """
    w = Window.partitionBy("list_name").orderBy("cluster_id")
    return (feature_list_ids(feature_lists)
            .withColumn("idx", F.row_number().over(w).cast("int")))


def index_from_ids(ids: DataFrame) -> DataFrame:
    """(cluster_id, idx) for any one-column table of selected cluster ids."""
    w = Window.orderBy("cluster_id")
    return ids.select("cluster_id").distinct().withColumn("idx", F.row_number().over(w).cast("int"))
