"""The prefix trie of conversations: which ones begin alike, and what a shared prefix saves.

A node is a distinct sequence of first turns. It is known by a 128-bit hash of
its turns and their places, so nodes are found by grouping and no conversation
is ever held whole.

Sums over subtrees come from centroid decomposition. A piece of the forest is
cut at its centroid, the deepest node with more than half of the piece's weight
below it. The nodes with more than half below them are exactly the path from the
centroid to the piece's top, so the centroid's total is added to those, and the
pieces left over have at most half the weight each. Large pieces are cut as
tables, small ones many at a time within tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.operators.joins import join_lookup
from cohortlens.session import materialize

# Weight (turns, copies included) up to which a piece is cut within one task.
PIECE = 100_000
NODE, PARENT = ["k1", "k2"], ["p1", "p2"]


def numbered_turns(turns: DataFrame, order: list[str]) -> DataFrame:
    """``turns`` with ``place``, from 1 within the conv_id along ``order``, and ``last``, the largest one.

    Rows are dealt out by ranges, so a very long conversation is numbered by
    many tasks; each adds what lies in the ranges before its own.
    """
    rows = materialize(turns.repartitionByRange("conv_id", *order).withColumn("range", F.spark_partition_id()))
    counts = rows.groupBy("conv_id", "range").agg(F.count("*").alias("here"))
    whole = Window.partitionBy("conv_id")
    before = F.sum("here").over(whole.orderBy("range").rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select("conv_id", "range", F.coalesce(before, F.lit(0)).alias("before"), F.sum("here").over(whole).alias("last"))
    at = F.row_number().over(Window.partitionBy("conv_id", "range").orderBy(*order))
    return rows.withColumn("at", at).join(offsets, ["conv_id", "range"]).select(
        *turns.columns, (F.col("before") + F.col("at")).alias("place"), "last", "range")


def prefixes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per conversation and depth, 0 included: its node, the parent node and the characters of the last turn."""
    said = [F.coalesce(name, F.lit("")) for name in ("role", "text")]
    narrow = turns.where("conv_id IS NOT NULL").select(
        "conv_id", "turn", F.xxhash64(*said).alias("h1"), F.xxhash64(F.lit(1), *said).alias("h2"), F.length(said[1]).alias("chars"))
    placed = numbered_turns(narrow, ["turn", "h1", "h2"]).select("*", *[
        F.xxhash64(F.lit(n), "h1", "h2", "place").alias(f"m{n}") for n in (1, 2)])
    # A node's key joins the hashes of all turns up to its last, those of earlier ranges included.
    within = Window.partitionBy("conv_id", "range").orderBy("place")
    keyed = materialize(placed.select("conv_id", "range", "place", "last", "chars", "m1", "m2", *[
        F.bit_xor(f"m{n}").over(within).alias(f"x{n}") for n in (1, 2)]))
    earlier = Window.partitionBy("conv_id").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    carried = (keyed.groupBy("conv_id", "range").agg(F.bit_xor("m1").alias("r1"), F.bit_xor("m2").alias("r2"))
               .select("conv_id", "range", *[F.coalesce(F.bit_xor(f"r{n}").over(earlier), F.lit(0)).alias(f"c{n}") for n in (1, 2)]))
    key = [F.col(f"x{n}").bitwiseXOR(F.col(f"c{n}")) for n in (1, 2)]
    deep = keyed.join(carried, ["conv_id", "range"]).select(
        "conv_id", F.col("place").alias("depth"), "last", "chars", *[key[n - 1].alias(f"k{n}") for n in (1, 2)],
        *[key[n - 1].bitwiseXOR(F.col(f"m{n}")).alias(f"p{n}") for n in (1, 2)])
    zero = F.lit(0).cast("long")
    lengths = deep.where("depth = last").select("conv_id", "last")
    tops = (conversations.where("conv_id IS NOT NULL").select("conv_id", zero.alias("last")).unionByName(lengths)
            .groupBy("conv_id").agg(F.max("last").alias("last"))
            .select("conv_id", zero.alias("depth"), "last", F.lit(0).alias("chars"), *[zero.alias(name) for name in NODE + PARENT]))
    return materialize(deep.unionByName(tops))


def subtree_sums(parent: np.ndarray, below: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sums of ``values`` (one row per node) over each node's subtree, by centroid decomposition.

    ``parent`` holds each node's parent by place, -1 for the top of a piece, and
    ``below`` the weight in its subtree, which is less for a child than for its parent.
    """
    children: list[list[int]] = [[] for _ in parent]
    tops = []
    for node, above in enumerate(parent.tolist()):
        (tops if above < 0 else children[above]).append(node)
    # In this order a subtree is one run of nodes.
    order, depth, stack = [], np.zeros(len(parent), np.int64), tops[::-1]
    while stack:
        node = stack.pop()
        order.append(node)
        for child in children[node]:
            depth[child] = depth[node] + 1
            stack.append(child)
    order, below, sums = np.array(order, np.int64), below.copy(), np.zeros_like(values)
    starts = np.flatnonzero(parent[order] < 0)
    pieces = np.split(order, starts[1:]) if len(order) else []
    while pieces:
        piece = pieces.pop()
        if len(piece) == 1:
            sums[piece] += values[piece]
            continue
        path = np.flatnonzero(2 * below[piece] > below[piece[0]])
        at = path[-1]
        centroid = piece[at]
        outside = np.flatnonzero(depth[piece[at + 1:]] <= depth[centroid])
        end = at + 1 + outside[0] if len(outside) else len(piece)
        sums[piece[path]] += values[piece[at:end]].sum(axis=0)
        below[piece[path[:-1]]] -= below[centroid]
        under = piece[at + 1:end]
        if len(under):
            pieces.extend(np.split(under, np.flatnonzero(depth[under] == depth[centroid] + 1)[1:]))
        if at:
            pieces.append(np.concatenate([piece[:at], piece[end:]]))
    return sums


def _same(one: list[str], other: list[str]) -> Column:
    return (F.col(one[0]) == F.col(other[0])) & (F.col(one[1]) == F.col(other[1]))


def roll_up(nodes: DataFrame, rows: DataFrame, names: list[str], limit: int = PIECE) -> DataFrame:
    """k1, k2 and, for each of ``names``, its sum over the node's subtree.

    ``nodes`` has a node's key, its parent's, conv_id (one of its conversations),
    depth, ``below`` (the weight of its subtree) and the columns ``names``.
    ``rows`` has the node of every conversation and depth.
    """
    at = rows.select("conv_id", F.col("depth").alias("level"), F.col("k1").alias("a1"), F.col("k2").alias("a2"),
                     F.col("p1").alias("b1"), F.col("p2").alias("b2"))
    zero = F.lit(0).cast("long")
    state = nodes.select(*NODE, *PARENT, "conv_id", "depth", "below", *names, *[zero.alias(f"sum_{n}") for n in names],
                         zero.alias("t1"), zero.alias("t2"), F.lit(False).alias("done"))
    own, top = state.columns, ["t1", "t2"]
    while True:
        state = materialize(state)
        large = materialize(state.where("NOT done").groupBy(*top).agg(F.max("below").alias("weight")).where(F.col("weight") > limit))
        if not large.limit(1).count():
            break
        heavy = 2 * F.col("below") > F.col("weight")
        centroids = (join_lookup(state.where("NOT done"), large, top).where(heavy).groupBy(*top)
                     .agg(F.min(F.struct("below", F.col("depth").alias("level"), *NODE)).alias("c"), F.max("weight").alias("weight"))
                     .select(*top, "weight", F.col("c.below").alias("cut"), (F.col("c.level") + 1).alias("level"),
                             F.col("c.k1").alias("c1"), F.col("c.k2").alias("c2")))
        cut = join_lookup(state.where("NOT done"), materialize(centroids), top)
        # The ancestor just below the centroid's depth tells whether a node hangs under the centroid, and in which piece.
        cut = materialize(cut.join(at, ["conv_id", "level"], "left").select(
            *own, "cut", heavy.alias("heavy"), _same(NODE, ["c1", "c2"]).alias("centre"), "a1", "a2",
            F.coalesce((F.col("depth") >= F.col("level")) & _same(["b1", "b2"], ["c1", "c2"]), F.lit(False)).alias("under")))
        totals = cut.where("under OR centre").groupBy(*top).agg(*[F.sum(n).alias(f"all_{n}") for n in names])
        moved = join_lookup(cut, materialize(totals), top).select(
            *NODE, *PARENT, "conv_id", "depth",
            F.when(F.col("heavy") & ~F.col("centre"), F.col("below") - F.col("cut")).otherwise(F.col("below")).alias("below"), *names,
            *[(F.col(f"sum_{n}") + F.when(F.col("heavy"), F.col(f"all_{n}")).otherwise(0)).alias(f"sum_{n}") for n in names],
            *[F.when(F.col("under"), F.col(a)).otherwise(F.col(t)).alias(t) for a, t in (("a1", "t1"), ("a2", "t2"))],
            F.col("centre").alias("done"))
        rest = join_lookup(state.where("NOT done"), large.drop("weight"), top, "left_anti")
        state = state.where("done").unionByName(rest).unionByName(moved)

    # Whole pieces are dealt to groups of about the limit's weight.
    weight = nodes.agg(F.max("below")).first()[0] or 0
    groups = F.pmod(F.xxhash64(*top), F.lit(1 + 2 * weight // limit))

    def finish(frame: pd.DataFrame) -> pd.DataFrame:
        key = pd.MultiIndex.from_frame(frame[NODE])
        parent = key.get_indexer(pd.MultiIndex.from_frame(frame[PARENT]))
        ends = ((frame["k1"] == frame["t1"]) & (frame["k2"] == frame["t2"])).to_numpy()
        sums = subtree_sums(np.where(ends, -1, parent), frame["below"].to_numpy(), frame[names].to_numpy(np.int64))
        return frame[NODE].assign(**{n: frame[f"sum_{n}"] + sums[:, i] for i, n in enumerate(names)})

    schema = ", ".join(f"{name} long" for name in NODE + names)
    small = state.where("NOT done").withColumn("group", groups).groupBy("group").applyInPandas(finish, schema)
    return small.unionByName(state.where("done").select(*NODE, *[F.col(f"sum_{n}").alias(n) for n in names]))


def end_digests(rows: DataFrame) -> DataFrame:
    """k1, k2 and the SHA-256 of the ids, in order and comma-joined, of the conversations that end at the node.

    Ids are gathered by the thousand and hashed in passing, so a node where very
    many conversations end needs no more memory than another.
    """
    runs = (rows.where("depth = last").groupBy(*NODE, F.shiftright("conv_id", 10).alias("run"))
            .agg(F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda x: x.cast("string")), ",").alias("ids")))

    def digest(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node = state = None
        for frame in frames:
            found = []
            for k1, k2, ids in zip(frame["k1"], frame["k2"], frame["ids"]):
                if node == (k1, k2):
                    state.update(b"," + ids.encode())
                    continue
                if node is not None:
                    found.append((*node, state.hexdigest()))
                node, state = (k1, k2), hashlib.sha256(ids.encode())
            yield pd.DataFrame(found, columns=[*NODE, "ends_sha256"])
        if node is not None:
            yield pd.DataFrame([(*node, state.hexdigest())], columns=[*NODE, "ends_sha256"])

    return runs.repartition(*NODE).sortWithinPartitions(*NODE, "run").select(*NODE, "ids").mapInPandas(
        digest, "k1 long, k2 long, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, limit: int = PIECE) -> DataFrame:
    """One row per distinct sequence of first turns of ``turns`` (conv_id, turn, role, text), the empty one included.

    conv_id (the smallest of its conversations), depth, parent_conv_id (the
    parent's conv_id, null at the root), n_convs, n_children, n_leaves (childless
    nodes in its subtree), saved_tokens (over its subtree, the characters that
    repeat what an earlier conversation has said) and ends_sha256 (of the ids of
    conversations that end here).

    ``conversations`` (conv_id) may add conversations without turns. Null turns
    come first, and turns of equal number are ordered by a hash of what is said.
    A null role or text is empty. Rows without a conv_id are left out; without
    conversations there is no node.
    """
    rows = prefixes(turns, turns.select("conv_id").limit(0) if conversations is None else conversations)
    # Every conversation adds its turns from here on to the weight below a node.
    found = materialize(rows.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.min("depth").alias("depth"), F.min("p1").alias("p1"),
        F.min("p2").alias("p2"), F.min("chars").alias("chars"), F.sum(F.col("last") - F.col("depth") + 1).alias("below")))
    children = found.where("depth > 0").groupBy(F.col("p1").alias("k1"), F.col("p2").alias("k2")).agg(F.count("*").alias("n_children"))
    nodes = materialize(found.join(children, NODE, "left").select(
        "*", F.col("n_children").isNull().cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("chars")).alias("saved_tokens")).fillna(0, ["n_children"]))
    sums = roll_up(nodes, rows, ["n_leaves", "saved_tokens"], limit)
    parents = nodes.select(F.col("k1").alias("p1"), F.col("k2").alias("p2"), F.col("conv_id").alias("parent_conv_id"))
    whole = nodes.drop("n_leaves", "saved_tokens").join(sums, NODE).join(end_digests(rows), NODE, "left")
    return whole.join(parents, PARENT, "left").select(
        "conv_id", "depth", F.when(F.col("depth") > 0, F.col("parent_conv_id")).alias("parent_conv_id"), "n_convs", "n_children",
        "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.lit(hashlib.sha256(b"").hexdigest())).alias("ends_sha256"))
