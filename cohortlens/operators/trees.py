"""Saved boosted-tree ensembles in node-table form, scored as column expressions.

An ensemble is a table of nodes (tree_id, node_id, is_leaf, split, children,
predict) plus per-tree weights stored in its metadata JSON. Scoring compiles
each tree into nested ``CASE WHEN`` expressions over the feature array and sums
them with their weights, so prediction runs inside whole-stage code generation
next to the vector building, with no Python per row. Models of more nodes than
fit one expression are broadcast as node arrays, and each row walks them. Only
the model is read on the driver, like any MLlib model.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Nodes up to which an ensemble is compiled into one expression; a larger one is walked.
COMPILED_NODES = 20_000


def tree_weights(gbt_models: DataFrame) -> DataFrame:
    """(model_name, tree_id int, weight double) from metadata.treeWeights."""
    weights = F.from_json(F.get_json_object("metadata", "$.metadata.treeWeights"), "array<double>")
    return gbt_models.select("model_name", F.posexplode(weights).alias("tree_id", "weight")) \
        .select("model_name", F.col("tree_id").cast("int"), "weight")


@dataclass(frozen=True)
class Node:
    is_leaf: bool
    predict: float
    feature: int | None
    threshold: float | None
    left: int | None
    right: int | None


@dataclass(frozen=True)
class Ensemble:
    """Trees as node dictionaries with their weights, ready to compile."""

    trees: dict[int, dict[int, Node]]
    weights: dict[int, float]

    def check(self) -> None:
        """Fail if a tree has no root."""
        rootless = [t for t, nodes in self.trees.items() if 1 not in nodes]
        if rootless:
            raise ValueError(f"trees {sorted(rootless)} have no root node (node_id 1)")

    def margin(self, features: Column) -> Column:
        """Weighted sum of the trees' outputs for the feature array ``features``."""
        self.check()
        terms = [F.lit(self.weights.get(t, 0.0)) * _compile(nodes, 1, features)
                 for t, nodes in sorted(self.trees.items())]
        total = terms[0]
        for term in terms[1:]:
            total = total + term
        return total


def _compile(nodes: dict[int, Node], node_id: int, features: Column) -> Column:
    """One tree as nested CASE WHEN, walked from ``node_id``.

    A walk that reaches a split without a feature or threshold, or that takes a
    branch whose child node is missing, stops there and takes that node's own
    prediction.
    """
    node = nodes[node_id]
    here = F.lit(float(node.predict))
    if node.is_leaf or node.feature is None or node.threshold is None:
        return here

    def branch(child: int | None) -> Column:
        return _compile(nodes, child, features) if child in nodes else here

    x = F.try_element_at(features, F.lit(node.feature + 1))
    return F.when(x <= F.lit(float(node.threshold)), branch(node.left)).otherwise(branch(node.right))


def load_ensemble(gbt_models: DataFrame, gbt_nodes: DataFrame, model_name: str) -> Ensemble:
    """Read one model's weights and nodes from the tables of saved models."""
    weights = {int(r["tree_id"]): float(r["weight"]) for r in
               tree_weights(gbt_models.where(F.col("model_name") == model_name)).collect()}
    try:
        return ensemble(gbt_nodes.where(F.col("model_name") == model_name), weights)
    except ValueError as error:
        raise ValueError(f"model {model_name}: {error}") from error


def ensemble(nodes: DataFrame, weights: dict[int, float]) -> Ensemble:
    """One model from its node table."""
    rows = nodes.select("tree_id", "node_id", "is_leaf", F.col("predict.predict").alias("p"),
                        F.col("split.feature").alias("f"), F.col("split.threshold").alias("thr"),
                        "left_node_id", "right_node_id").distinct().collect()
    if not rows:
        raise ValueError("the model has no nodes")
    trees: dict[int, dict[int, Node]] = {}
    for r in rows:
        trees.setdefault(int(r["tree_id"]), {})[int(r["node_id"])] = Node(
            bool(r["is_leaf"]), r["p"], r["f"], r["thr"], r["left_node_id"], r["right_node_id"])
    return Ensemble(trees, weights)


def node_arrays(spark: SparkSession, model: Ensemble) -> DataFrame:
    """One row: ``trees``, an array of weight, depth and nodes, in which children are positions."""
    rows = []
    for number, nodes in sorted(model.trees.items()):
        order, at, depth = [1], 0, {1: 0}
        place = {1: 0}
        while at < len(order):
            node = nodes[order[at]]
            if not (node.is_leaf or node.feature is None or node.threshold is None):
                for child in (node.left, node.right):
                    if child in nodes and child not in place:
                        place[child], depth[child] = len(order), depth[order[at]] + 1
                        order.append(child)
            at += 1
        # A leaf, or a branch without a node, leads back to the node itself.
        rows.append((model.weights.get(number, 0.0), max(depth.values()), [
            (float(nodes[n].predict), nodes[n].feature or 0, nodes[n].threshold or 0.0,
             place.get(nodes[n].left, i), place.get(nodes[n].right, i)) for i, n in enumerate(order)]))
    schema = ("trees array<struct<weight:double,depth:int,"
              "nodes:array<struct<predict:double,feature:int,threshold:double,left:int,right:int>>>>")
    return spark.createDataFrame([(rows,)], schema)


def walked_margin(trees: Column, features: Column) -> Column:
    """The same sum as ``Ensemble.margin``, over ``node_arrays``."""
    def step(tree: Column, at: Column) -> Column:
        node = tree["nodes"][at]
        return F.when(F.try_element_at(features, node["feature"] + 1) <= node["threshold"], node["left"]).otherwise(node["right"])

    def output(tree: Column) -> Column:
        levels = F.sequence(F.lit(0), tree["depth"])
        return tree["nodes"][F.aggregate(levels, F.lit(0), lambda at, _: step(tree, at))]["predict"]

    return F.aggregate(trees, F.lit(0.0), lambda total, tree: total + tree["weight"] * output(tree))


def score(vectors: DataFrame, model: Ensemble, features: str = "features") -> DataFrame:
    """Add margin and prediction (1.0 when the margin is above 0) to ``vectors``."""
    model.check()
    if sum(map(len, model.trees.values())) <= COMPILED_NODES:
        scored = vectors.withColumn("margin", model.margin(F.col(features)))
    else:
        trees = node_arrays(vectors.sparkSession, model)
        scored = (vectors.crossJoin(F.broadcast(trees.withColumnRenamed("trees", "_trees")))
                  .withColumn("margin", walked_margin(F.col("_trees"), F.col(features))).drop("_trees"))
    return scored.withColumn("prediction", F.when(F.col("margin") > 0, F.lit(1.0)).otherwise(F.lit(0.0)))


def model_feature_list(gbt_models: DataFrame, model_name: str) -> str:
    """Name of the feature list a saved model was trained on."""
    row = gbt_models.where(F.col("model_name") == model_name).select("feature_list").first()
    if row is None:
        raise ValueError(f"no model named {model_name}")
    return row["feature_list"]


def reachable_nodes(gbt_nodes: DataFrame) -> DataFrame:
    """(model_name, tree_id, node_id) of nodes reachable from the root.

    Node n is reachable when every ancestor n>>1, n>>2, ..., 1 exists and is an
    internal node: one explode and one join over the (bounded) node table.
    """
    nodes = gbt_nodes.select("model_name", "tree_id", "node_id").distinct()
    internal = gbt_nodes.where(~F.col("is_leaf")).select(
        "model_name", "tree_id", F.col("node_id").alias("ancestor")).distinct()
    levels = F.floor(F.log2(F.col("node_id"))).cast("int")
    anc = nodes.select("model_name", "tree_id", "node_id", levels.alias("levels"),
                       F.explode_outer(F.when(levels > 0, F.sequence(F.lit(1), levels))).alias("shift"))
    anc = anc.withColumn("ancestor", F.expr("shiftright(node_id, shift)"))
    matched = anc.join(internal.withColumn("ok", F.lit(1)), ["model_name", "tree_id", "ancestor"], "left")
    per = matched.groupBy("model_name", "tree_id", "node_id", "levels").agg(F.sum("ok").alias("ok"))
    return per.where((F.col("levels") == 0) | (F.col("ok") == F.col("levels"))) \
        .select("model_name", "tree_id", "node_id")


def model_trees(gbt_models: DataFrame, gbt_nodes: DataFrame) -> DataFrame:
    """Per saved tree: weight, node and leaf counts, depth and features split on."""
    per_tree = gbt_nodes.groupBy("model_name", "tree_id").agg(
        F.count(F.lit(1)).cast("int").alias("n_nodes"),
        F.count_if(F.col("is_leaf")).cast("int").alias("n_leaves"),
        F.array_sort(F.collect_set(F.when(~F.col("is_leaf"), F.col("split.feature")))).alias("features_used"))
    depth = reachable_nodes(gbt_nodes).groupBy("model_name", "tree_id").agg(
        F.floor(F.log2(F.max("node_id"))).cast("int").alias("depth"))
    weights = tree_weights(gbt_models)
    models = gbt_models.select("model_name")
    return (per_tree.join(models, "model_name", "left_semi")
            .join(depth, ["model_name", "tree_id"], "left")
            .withColumn("tree_id", F.col("tree_id").cast("int"))
            .join(weights, ["model_name", "tree_id"], "left")
            .select("model_name", "tree_id", "weight", "n_nodes", "n_leaves",
                    F.coalesce("depth", F.lit(0)).alias("depth"), "features_used"))


def model_feature_usage(gbt_models: DataFrame, gbt_nodes: DataFrame, feature_index: DataFrame) -> DataFrame:
    """Per model and cluster: internal nodes splitting on it, their weight and trees."""
    internal = gbt_nodes.where(~F.col("is_leaf")).select(
        "model_name", F.col("tree_id").cast("int").alias("tree_id"), "node_id",
        (F.col("split.feature") + 1).alias("idx"))
    with_list = internal.join(gbt_models.select("model_name", F.col("feature_list").alias("list_name")),
                              "model_name")
    mapped = with_list.join(feature_index, ["list_name", "idx"])
    weighted = mapped.join(tree_weights(gbt_models), ["model_name", "tree_id"], "left")
    return weighted.groupBy("model_name", "cluster_id").agg(
        F.count(F.lit(1)).alias("n_splits"),
        F.coalesce(F.sum("weight"), F.lit(0.0)).alias("weighted_splits"),
        F.count_distinct("tree_id").alias("trees"))
