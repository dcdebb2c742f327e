"""Writers for the study's text outputs.

Writes are parallel; a single-file layout is available with ``single_file`` and
uses ``repartition(1)`` at the very end so upstream work stays parallel.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.stats import REPORT_COLUMNS


def _maybe_single(df: DataFrame, single_file: bool) -> DataFrame:
    return df.repartition(1) if single_file else df


def write_ranking(ranking: DataFrame, path: str) -> None:
    """Headerless CSV report, six fields per line, in rank order.

    The ranking is at most k rows, so the ordered write is one small task.
    """
    (ranking.orderBy("rank").select(*REPORT_COLUMNS).coalesce(1)
     .write.mode("overwrite").csv(path, header=False))


def write_libsvm(points: DataFrame, path: str) -> None:
    """LibSVM text, ``label idx:value ...`` with 1-based indices ascending."""
    out = points.select(F.col("label").cast("double").alias("label"),
                        array_to_vector(F.col("features")).alias("features"))
    writer = out.write.mode("overwrite").format("libsvm")
    writer.save(path)


def write_libsvm_sparse(rows: DataFrame, path: str) -> None:
    """LibSVM text from parallel ``indices``/``values`` arrays, as text lines."""
    pairs = F.transform(F.arrays_zip("indices", "values"),
                        lambda p: F.concat(p["indices"].cast("string"), F.lit(":"),
                                           p["values"].cast("string")))
    line = F.concat_ws(" ", F.col("label").cast("string"), F.array_join(pairs, " "))
    rows.select(line.alias("value")).write.mode("overwrite").text(path)


def write_predictions(predictions: DataFrame, path: str, single_file: bool = False) -> None:
    """``sample_id,prediction`` lines."""
    (_maybe_single(predictions.select("sample_id", "prediction"), single_file)
     .write.mode("overwrite").csv(path, header=False))


def matrix_line(cols: list[str]) -> F.Column:
    """One comma-separated matrix line from leading text columns and ``vals``."""
    parts = [F.coalesce(F.col(c), F.lit("")) for c in cols]
    return F.concat_ws(",", *parts, F.array_join(F.col("vals"), ",", ""))
