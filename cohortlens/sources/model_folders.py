"""Saved tree ensembles as folders: ``metadata`` (one line of JSON text) and ``data`` (a Parquet table of nodes).

This is the layout in which Spark's RDD-based boosted trees save themselves, so
their folders load here too.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.trees import Ensemble, ensemble

# Node columns in a folder, and their names in a node table.
COLUMNS = {"treeId": "tree_id", "nodeId": "node_id", "predict": "predict", "impurity": "impurity", "isLeaf": "is_leaf",
           "split": "split", "leftNodeId": "left_node_id", "rightNodeId": "right_node_id", "infoGain": "info_gain"}


def save_model(nodes: DataFrame, metadata: str, feature_list: str, path: str) -> None:
    """Save one model's node table and metadata, with the name of the feature list it reads."""
    line = json.dumps(json.loads(metadata) | {"featureList": feature_list})
    spark = nodes.sparkSession
    spark.createDataFrame([(line,)], "value string").coalesce(1).write.mode("overwrite").text(f"{path}/metadata")
    nodes.select(*[F.col(name).alias(saved) for saved, name in COLUMNS.items()]).write.mode("overwrite").parquet(f"{path}/data")


def load_model(spark: SparkSession, path: str) -> tuple[Ensemble, str | None]:
    """The model in ``path`` and its feature list's name, if the folder holds one."""
    metadata = json.loads(spark.read.text(f"{path}/metadata").first()["value"])
    weights = metadata["metadata"]["treeWeights"]
    nodes = spark.read.parquet(f"{path}/data").withColumnsRenamed(COLUMNS)
    return ensemble(nodes, dict(enumerate(map(float, weights)))), metadata.get("featureList")
