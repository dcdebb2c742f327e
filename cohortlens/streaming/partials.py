"""Results of a stream as plain Parquet: one folder of partial results per micro-batch.

``foreachBatch`` writes what a batch adds to ``batch=<id>``, replacing what an
earlier try of the same batch left there, so a restart neither loses nor doubles
rows. Readers combine the partial results by an aggregate that does not depend
on their order (sums, smallest, largest, newest).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Merge = Callable[[DataFrame], DataFrame]


def write(rows: DataFrame, table: str, batch: int | str, merge: Merge) -> None:
    """Write the partial results of one batch."""
    merge(rows).write.mode("overwrite").parquet(f"{table}/batch={batch}")


def read(spark: SparkSession, table: str, schema: str, merge: Merge) -> DataFrame:
    """The combined results; empty with columns of ``schema`` if nothing was written."""
    empty = spark.createDataFrame([], schema)
    try:
        rows = spark.read.schema(schema).parquet(table)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return empty
    return merge(rows.select(empty.columns))


def newest(key: str, order: list[str]) -> Merge:
    """Keep, per key, the row with the largest ``order``: an older row that arrives late never replaces a newer one."""
    def merge(rows: DataFrame) -> DataFrame:
        others = [c for c in rows.columns if c != key and c not in order]
        best = F.max(F.struct(*order, *others))
        return rows.groupBy(key).agg(best.alias("best")).select(
            *[F.col(c) if c == key else F.col("best")[c].alias(c) for c in rows.columns])
    return merge
