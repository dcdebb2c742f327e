"""A small hand-made study whose scores, t-scores and vectors are known.

All patients, codes, genes and clusters here are made up for the tests.
"""

from __future__ import annotations

import json
import os

HEADER = ["101", "102", "103", "104", "105"]

# (sample_id, diagnosis, cells) -- made-up matrix rows.
LABELLED_ROWS = [
    ("p1", "4", ["2", "4", "1", "7", "9"]),
    ("p2", "5", ["4", "6", "3", "7", "9"]),
    ("p3", "4", ["6", "", "2", "7", "9"]),
    ("p4", "1", ["1", "1", "5", "7", "9"]),
    ("p5", "1", ["3", "1", "", "7", "9"]),
    ("p6", "1", ["2", "4", "9", "7", "9"]),
    ("p7", "2", ["50", "50", "50", "50", "50"]),
    ("p8", "", ["60", "60", "60", "60", "60"]),
]

# (cluster_id, source, organism, title, genes) -- made-up catalog lines.
CATALOG = [
    ("cluster_id", "source", "organism", "title", "genes"),
    ("2", "a", "Human", "x", "101;102"),
    ("10", "b", "Human", "x", "103"),
    ("11", "c", "Human", "x", "104"),
    ("12", "d", "Mouse", "x", "101"),
    ("13", "e", "Human", "x", ""),
    ("14", "f", "Human", "x", "999"),
    ("15", "g", "Human", "x", "101;101"),
]

FEATURE_LINES = [("fx", 1, "12.5"), ("fx", 2, "15,1.8"), ("fx", 3, "2"), ("fx", 4, "10"), ("fx", 5, "2")]

# Two stumps: weight 1.0 on x[0] <= 5 ? -1 : +1, weight 0.1 on x[1] <= 4 ? -1 : +1.
STUMP_NODES = [
    (0, 1, False, 0, 5.0, 2, 3, 0.0), (0, 2, True, None, None, None, None, -1.0), (0, 3, True, None, None, None, None, 1.0),
    (1, 1, False, 1, 4.0, 2, 3, 0.0), (1, 2, True, None, None, None, None, -1.0), (1, 3, True, None, None, None, None, 1.0),
]


def write_study(spark, folder: str, labelled_rows=None, catalog=None) -> str:
    """Write the fixture tables as Parquet into ``folder`` and return it."""
    labelled_rows = LABELLED_ROWS if labelled_rows is None else labelled_rows
    catalog = CATALOG if catalog is None else catalog
    rows = [("PATIENT_ID", "DIAGNOSIS", HEADER)] + list(labelled_rows)
    spark.createDataFrame(rows, "sample_id string, diagnosis string, vals array<string>") \
        .write.mode("overwrite").parquet(os.path.join(folder, "expr_labelled.parquet"))
    unl = [("PATIENT_ID", None, HEADER)] + [(s, None, cells) for s, _, cells in labelled_rows]
    spark.createDataFrame(unl, "sample_id string, received_at timestamp, vals array<string>") \
        .write.mode("overwrite").parquet(os.path.join(folder, "expr_unlabelled.parquet"))
    spark.createDataFrame(catalog, "cluster_id string, source string, organism string, title string, genes string") \
        .write.mode("overwrite").parquet(os.path.join(folder, "gene_clusters.parquet"))
    spark.createDataFrame(FEATURE_LINES, "list_name string, line_no int, line string") \
        .write.mode("overwrite").parquet(os.path.join(folder, "feature_lists.parquet"))
    meta = json.dumps({"class": "GradientBoostedTreesModel", "version": "1.0",
                       "metadata": {"algo": "Classification", "treeAlgo": "Regression",
                                    "combiningStrategy": "Sum", "treeWeights": [1.0, 0.1]}})
    spark.createDataFrame([("stumps", "fx", meta)], "model_name string, feature_list string, metadata string") \
        .write.mode("overwrite").parquet(os.path.join(folder, "gbt_models.parquet"))
    nodes = [("stumps", t, n, (p, 0.0), 0.0, leaf,
              None if leaf else (f, thr, 0, []), left, right, None if leaf else 0.1)
             for t, n, leaf, f, thr, left, right, p in STUMP_NODES]
    spark.createDataFrame(nodes, "model_name string, tree_id bigint, node_id bigint, "
                                 "predict struct<predict double, prob double>, impurity double, is_leaf boolean, "
                                 "split struct<feature int, threshold double, featureType int, categories array<double>>, "
                                 "left_node_id bigint, right_node_id bigint, info_gain double") \
        .write.mode("overwrite").parquet(os.path.join(folder, "gbt_nodes.parquet"))
    return folder
