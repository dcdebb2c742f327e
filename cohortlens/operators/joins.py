"""Joins against lookup tables whose size is checked before broadcasting.

A lookup side (a gene header, a position-to-cluster map, a list of conflicting
samples) is usually small, but nothing in the data guarantees it. These helpers
measure the lookup side first: under the limit it is broadcast, so the large
side is never shuffled. Over the limit the join is left to a shuffled plan or,
where few keys hold all rows of the large side, made with one part of the lookup
at a time.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bytes of a lookup table that may be broadcast to every task.
BROADCAST_BYTES = 256 << 20
# What a row takes in a broadcast table beside its values.
ROW_BYTES = 32


def broadcast_parts(small: DataFrame) -> int:
    """How many parts ``small`` has to be cut into for each to be broadcast (one small job).

    Rows are measured as JSON text, which is at least as long as their binary
    form for ids, numbers and names, and covers lists.
    """
    row = F.octet_length(F.to_json(F.struct("*"))) + ROW_BYTES
    return max(1, -(-(small.agg(F.sum(row)).first()[0] or 0) // BROADCAST_BYTES))


def join_lookup(big: DataFrame, small: DataFrame, on, how: str = "inner") -> DataFrame:
    """Join ``big`` with a lookup table, broadcasting it only when it is small."""
    return big.join(F.broadcast(small) if broadcast_parts(small) == 1 else small, on, how)


def join_in_parts(big: DataFrame, small: DataFrame, on: str,
                  prepare: Callable[[DataFrame], DataFrame] = lambda part: part) -> DataFrame:
    """Inner join that never shuffles ``big``, for keys that each hold a large share of its rows.

    Each part of ``small`` passes over ``big`` as a broadcast; ``prepare`` may
    group a part's rows by ``on`` before.
    """
    parts = broadcast_parts(small)
    joined = None
    for number in range(parts):
        part = small if parts == 1 else small.where(F.pmod(F.xxhash64(*small.columns), F.lit(parts)) == number)
        found = big.join(F.broadcast(prepare(part)), on)
        joined = found if joined is None else joined.unionByName(found)
    return joined
