"""Near-duplicate groups of documents by SimHash and covering bit masks.

Each document gets a 64-bit fingerprint, the per-bit majority of its shingles'
hashes. Fingerprints that differ in at most ``radius`` bits are linked, and
linked documents form groups.

Links are found without comparing all pairs. Every bit position gets a nonzero
code word of ``radius + 1`` bits, and every nonzero code word v yields a mask of
the positions whose code has an odd product with v. For up to ``radius``
differing positions there is always a v orthogonal to all their codes, so the
two fingerprints agree under that mask: no pair within the radius is missed.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.texts import text_column
from cohortlens.session import checkpoint_root, materialize, work_dir

BITS = 64
# Fingerprints under one mask key that are compared pair by pair; larger sets
# are linked through their common neighbours instead.
PAIRED = 16


def fingerprint(text: str, words: int = 3, seed: int = 42) -> int:
    """SimHash of a text's word shingles, repeats included; 0 for a text without words.

    Only the letters A-Z are lower-cased and only ASCII white space separates words.
    """
    parts = text.encode("utf-8", "surrogatepass").lower().split()
    if not parts:
        return 0
    shingles = map(b" ".join, zip(*(parts[i:] for i in range(words)))) if len(parts) >= words else [b" ".join(parts)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(shingle, seed) for shingle in shingles), np.uint64)
    ones = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), 65536):
        part = hashes[start:start + 65536].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def covering_masks(radius: int) -> list[int]:
    """The bit masks, as signed 64-bit numbers, of which every pair within ``radius`` shares one."""
    codes = [1 + i % (2 ** (radius + 1) - 1) for i in range(BITS)]
    masks = [sum(1 << i for i, code in enumerate(codes) if (code & v).bit_count() % 2) for v in range(1, 2 ** (radius + 1))]
    return [mask - (1 << BITS) if mask >> (BITS - 1) else mask for mask in masks]


def links(prints: DataFrame, radius: int = 2) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``radius``; ``prints`` has distinct ``fp``.

    Two fingerprints within the radius are linked directly or through
    fingerprints that are also within it of both.
    """
    table = F.explode(F.array(*[F.struct(F.lit(n).alias("mask"), F.col("fp").bitwiseAND(F.lit(mask)).alias("key"))
                                for n, mask in enumerate(covering_masks(radius))]))
    keyed = prints.select("fp", table.alias("t")).select("fp", "t.*")
    shared = keyed.groupBy("mask", "key").agg(F.count("*").alias("members")).where("members > 1")
    candidates = materialize(keyed.join(shared, ["mask", "key"]))
    few = candidates.where(F.col("members") <= PAIRED)
    pairs = (few.select("mask", "key", F.col("fp").alias("a"))
             .join(few.select("mask", "key", F.col("fp").alias("b")), ["mask", "key"])
             .where(F.col("a") < F.col("b"))
             .where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= radius)
             .select("a", "b"))
    # Members of larger sets meet at the fingerprints halfway between them: all
    # within half the radius of one are within the radius of each other.
    many = candidates.where(F.col("members") > PAIRED).select("fp").distinct()
    near = F.array(F.col("fp"))
    for _ in range(-(-radius // 2)):
        near = F.array_distinct(F.flatten(F.transform(near, lambda x: F.concat(
            F.array(x), F.transform(F.array(*[F.lit(_signed(1 << i)) for i in range(BITS)]), lambda bit: x.bitwiseXOR(bit))))))
    met = many.select("fp", F.explode(near).alias("middle"))
    if radius % 2:
        raise ValueError("radius must be even")
    stars = (met.groupBy("middle").agg(F.collect_set("fp").alias("fps")).where(F.size("fps") > 1)
             .select(F.array_min("fps").alias("a"), F.explode("fps").alias("b")).where("a < b"))
    return pairs.unionByName(stars).distinct()


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is connected to, for every node of ``edges`` (a, b).

    Each round takes the smallest label among a node's neighbours and then the
    label of that label, until nothing changes. Labels are checkpointed every
    round, so a lost executor costs one round.
    """
    both = materialize(edges.select("a", "b").union(edges.select("b", "a")))
    labels = materialize(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("node")).alias("component")))
    while True:
        offered = (both.join(labels, both.b == labels.node).groupBy(F.col("a").alias("node"))
                   .agg(F.min("component").alias("offer")))
        lower = labels.join(offered, "node").select(
            "node", F.col("component").alias("before"), F.least("component", "offer").alias("next"))
        jump = lower.select(F.col("node").alias("next"), F.col("next").alias("beyond"))
        moved = materialize(lower.join(jump, "next", "left").select(
            "node", "before", F.least("next", "beyond").alias("component")))
        changed = moved.where("component < before").limit(1).count()
        labels = moved.select("node", "component")
        if not changed:
            return labels


def _fingerprints(words: int):
    """A column function for the fingerprint of a text."""
    def make():
        return lambda texts: pd.DataFrame({"fp": [fingerprint(text, words) for text in texts]})

    return lambda text: text_column(make, "fp long")(text)["fp"]


def group_fingerprints(prints: DataFrame, radius: int = 2) -> DataFrame:
    """Every distinct ``fp`` of ``prints`` and its ``group``, the smallest fingerprint it is connected to."""
    nodes = materialize(prints.select("fp").distinct())
    return nodes.join(components(links(nodes, radius)), F.col("fp") == F.col("node"), "left").select(
        "fp", F.coalesce("component", "fp").alias("group"))


def group_documents(docs: DataFrame, words: int = 3, radius: int = 2) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id per document.

    ``component_id`` is the smallest doc_id of the group; a document like no
    other is its own. Null and empty texts have the fingerprint zero and are
    linked like any other. Rows with a null doc_id stay and never name a group.
    Repeated rows stay repeated.
    """
    checkpoint_root(docs.sparkSession)
    prints = materialize(docs.select("doc_id", _fingerprints(words)("text").alias("fp")))
    groups = materialize(prints.groupBy("fp").agg(F.min("doc_id").alias("least")).join(group_fingerprints(prints, radius), "fp"))
    names = groups.groupBy("group").agg(F.min("least").alias("component_id"))
    return prints.join(groups.join(names, "group").select("fp", "component_id"), "fp", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame, words: int = 3, radius: int = 2) -> DataFrame:
    """One row of ``docs`` for each group of near-duplicates: the one with the smallest doc_id, null ids last.

    Rows are told apart by a key of their own, whatever their doc_id. The keys
    are written with the rows, so they stay the same when a task is run again.
    """
    spark = docs.sparkSession
    path = f"{work_dir(spark, 'near_duplicates')}/rows"
    docs.select(F.struct(*docs.columns).alias("own"), _fingerprints(words)("text").alias("fp"),
                F.monotonically_increasing_id().alias("row")).write.parquet(path)
    rows = spark.read.parquet(path)
    order = F.struct(F.col("own.doc_id").isNull().alias("unnamed"), F.col("own.doc_id").alias("doc_id"), "row")
    # One row for each fingerprint comes first, so copies never meet in one task.
    firsts = rows.groupBy("fp").agg(F.min(order).alias("first")).join(group_fingerprints(rows, radius), "fp")
    kept = firsts.groupBy("group").agg(F.min("first").alias("first")).select(F.col("first.row").alias("row"))
    return rows.join(kept, "row", "left_semi").select("own.*")
