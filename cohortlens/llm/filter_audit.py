"""How document filters interact: what each removes at each place of every order, and its fair share.

Each document fails some subset of the filters. Counting documents by that
subset gives, for every coalition of filters, how many documents it removes
together; all else follows from these counts. What a filter removes at a step is
the difference between two coalitions. Its share over all orders is its Shapley
value, found as the exact solution of a constrained least-squares problem: the
additive shares that fit all coalitions best under the Shapley kernel's weights
and add up to what all filters remove.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from itertools import permutations
from math import comb, factorial

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.texts import text_column
from cohortlens.session import materialize

FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")
LEAST_WORDS = 200
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
SYMBOLS = b"#$%&*|"


def text_failures(text: str) -> int:
    """Bits of the filters A to D that ``text`` fails.

    A: under 200 words. B: under half of the words are distinct. C: over two in
    a hundred characters are capitals. D: one of the symbols occurs.
    """
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()
    capitals = len(data) - len(data.translate(None, CAPITALS))
    failed = (len(words) < LEAST_WORDS, 100 * len(set(words)) < 50 * len(words), 100 * capitals > 2 * len(text),
              len(data) != len(data.translate(None, SYMBOLS)))
    return sum(1 << place for place, fails in enumerate(failed) if fails)


def _examined():
    return lambda texts: pd.DataFrame({
        "failures": [text_failures(text) for text in texts],
        "content": [xxhash.xxh3_128_digest(text.encode("utf-8", "surrogatepass")) for text in texts]})


def shapley_weights(n: int) -> np.ndarray:
    """For each of ``n`` players the weight of every coalition's worth in its Shapley value, times n!.

    Solves the normal equations of min sum_S w(S) (v(S) - sum_{i in S} x_i)^2
    under sum_i x_i = v(all) in rational numbers, once for all worths v. An
    empty coalition is worth nothing.
    """
    everyone = (1 << n) - 1
    weight = {s: Fraction(n - 1, comb(n, s.bit_count()) * s.bit_count() * (n - s.bit_count())) for s in range(1, everyone)}
    # Unknowns: the n shares and the multiplier of the constraint; one right-hand side per coalition.
    rows = []
    for i in range(n):
        left = [sum(w for s, w in weight.items() if s >> i & 1 and s >> j & 1) for j in range(n)] + [Fraction(1)]
        rows.append(left + [weight[s] if s in weight and s >> i & 1 else Fraction(0) for s in range(everyone + 1)])
    rows.append([Fraction(1)] * n + [Fraction(0)] + [Fraction(s == everyone) for s in range(everyone + 1)])
    for i in range(n + 1):
        pivot = next(r for r in range(i, n + 1) if rows[r][i])
        rows[i], rows[pivot] = rows[pivot], rows[i]
        rows[i] = [x / rows[i][i] for x in rows[i]]
        for r in range(n + 1):
            if r != i and rows[r][i]:
                rows[r] = [x - rows[r][i] * y for x, y in zip(rows[r], rows[i])]
    return np.array([[int(x * factorial(n)) for x in row[n + 1:]] for row in rows[:n]], dtype=np.int64)


def removed_by(counts: np.ndarray) -> np.ndarray:
    """For every coalition, how many documents fail at least one of its filters; ``counts`` is by failed subset."""
    subsets = np.arange(len(counts))
    return (((subsets[:, None] & subsets) != 0) * counts).sum(axis=1)


def steps(part: str, documents: np.ndarray, good: np.ndarray, toxic: np.ndarray, weights: np.ndarray) -> pd.DataFrame:
    """All orders and steps of one part, from its counts by failed subset."""
    total, (gone, good_gone, toxic_gone) = int(documents.sum()), map(removed_by, (documents, good, toxic))
    shares = weights @ gone
    rows, everyone = [], len(documents) - 1
    for order in permutations(range(len(FILTERS))):
        name, before = "".join(FILTERS[i] for i in order), 0
        for step, i in enumerate(order, 1):
            after = before | 1 << i
            removed = int(gone[after] - gone[before])
            rows.append((part, name, step, total - int(gone[after]), removed, int(gone[1 << i]) - removed,
                         int(documents[1 << i]), int(good_gone[after] - good_gone[before]),
                         int(toxic_gone[after] - toxic_gone[before]), int(shares[i])))
            before = after
    return pd.DataFrame(rows, columns=["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails",
                                       "good_lost", "toxic_lost", "shapley"])


def failures(docs: DataFrame) -> DataFrame:
    """doc_id, part and ``failures`` (a bit per filter) of every row of ``docs``.

    Filter E fails a document whose text another one with a smaller doc_id has.
    A row without a doc_id comes after all others; of such rows with one text
    and no named copy, all pass. Null texts are empty, and empty texts are
    copies of each other.
    """
    examined = text_column(_examined, "failures int, content binary")
    rows = materialize(docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), examined(F.col("text")).alias("made"))
                       .select("doc_id", "part", "made.*"))
    # Joined by text and id, so copies are spread over all tasks.
    first = rows.groupBy("content").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    same = rows["content"].eqNullSafe(first["content"]) & rows["doc_id"].eqNullSafe(first["doc_id"])
    return rows.join(first, same, "left").select(
        rows["doc_id"], "part", F.when(F.col("first"), F.col("failures")).otherwise(F.col("failures").bitwiseOR(F.lit(COPY))).alias("failures"))


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per part (the documents' ``source``), order of the filters and step.

    kept: documents left after the step. removed: those it removes. redundant:
    those that fail its filter but were removed before. unique_fails: those that
    fail no other filter. good_lost and toxic_lost: removed ones that ``labels``
    (doc_id, quality, toxic) marks. shapley: what the filter removes, summed over
    all orders. A document with several label rows is marked if one of them marks
    it; a null source is the part ''. An empty table has no parts.
    """
    marks = labels.where("doc_id IS NOT NULL").groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    counted = (failures(docs).join(marks, "doc_id", "left").groupBy("part", "failures")
               .agg(F.count("*").alias("documents"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic")))
    # At most one entry for each subset of the filters.
    parts = counted.groupBy("part").agg(F.collect_list(F.struct("failures", "documents", "good", "toxic")).alias("counts"))
    weights = shapley_weights(len(FILTERS))

    def expand(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for part, counts in zip(frame["part"], frame["counts"]):
                table = np.zeros((3, 1 << len(FILTERS)), np.int64)
                for entry in counts:
                    table[:, entry["failures"]] = entry["documents"], entry["good"], entry["toxic"]
                yield steps(part, *table, weights)

    return parts.mapInPandas(expand, "part string, filter_order string, step int, kept long, removed long, redundant long, "
                                     "unique_fails long, good_lost long, toxic_lost long, shapley long")
