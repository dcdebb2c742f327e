"""Jobs that tell whether values of different rows and matrices can be compared, and make them so."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import cell_value
from ..operators.joins import join_in_parts, join_lookup
from ..session import materialize, work_dir
from ..sources import matrix
from .study import Study

# Ranges into which a gene's values are cut, so that no task orders all of them.
RANGES = 256


def kolmogorov_tail(x: Column) -> Column:
    """Probability that a variable with the limiting Kolmogorov distribution exceeds ``x``."""
    def series(term) -> Column:
        return F.aggregate(F.sequence(F.lit(1), F.lit(20)), F.lit(0.0), lambda total, k: total + term(k))

    small = 1 - F.sqrt(F.lit(2 * np.pi)) / x * series(lambda k: F.exp(-F.pow((2 * k - 1) * F.lit(np.pi) / x, F.lit(2)) / 8))
    large = 2 * series(lambda k: F.when(k % 2 == 1, 1).otherwise(-1) * F.exp(-2 * F.pow(k * x, F.lit(2))))
    return F.when(x <= 0, 1.0).when(x < 1, small).otherwise(large)


def gene_distances(values: DataFrame) -> DataFrame:
    """Per gene the largest distance between two distributions, from ``values`` (gene_id, side 0 or 1, value).

    gene_id, n0 and n1 (values per side), distance, at_value (the smallest value
    where it is reached) and p_value. Genes with values on one side only give no row.
    """
    counts = materialize(values.groupBy("gene_id", "value").agg(*[F.count_if(F.col("side") == side).alias(f"c{side}") for side in (0, 1)]))
    totals = materialize(counts.groupBy("gene_id").agg(F.sum("c0").alias("n0"), F.sum("c1").alias("n1"), F.min("value").alias("low"),
                                                       F.max("value").alias("high")).where("n0 > 0 AND n1 > 0"))
    span = F.try_divide(F.col("value") - F.col("low"), F.col("high") - F.col("low"))
    ranged = join_lookup(counts, totals, "gene_id").withColumn("range", F.floor(F.coalesce(span, F.lit(0.0)) * RANGES))
    before = Window.partitionBy("gene_id").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranged.groupBy("gene_id", "range").agg(F.sum("c0").alias("r0"), F.sum("c1").alias("r1")).select(
        "gene_id", "range", *[F.coalesce(F.sum(f"r{side}").over(before), F.lit(0)).alias(f"b{side}") for side in (0, 1)])
    upto = Window.partitionBy("gene_id", "range").orderBy("value")
    share = lambda side: (F.col(f"b{side}") + F.sum(f"c{side}").over(upto)) / F.col(f"n{side}")
    gaps = ranged.join(starts, ["gene_id", "range"]).select("gene_id", "n0", "n1", "value", F.abs(share(0) - share(1)).alias("gap"))
    widest = gaps.groupBy("gene_id", "n0", "n1").agg(
        F.max("gap").alias("distance"), F.max(F.struct(F.round("gap", 9).alias("gap"), (-F.col("value")).alias("least"))).alias("first"))
    scale = F.sqrt(F.col("n0") * F.col("n1") / (F.col("n0") + F.col("n1")))
    return widest.select("gene_id", "n0", "n1", "distance", (-F.col("first.least")).alias("at_value"),
                         kolmogorov_tail(F.col("distance") * scale).alias("p_value"))


def gene_drift_between_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per gene that both matrices measure, how far apart its values are distributed in them."""
    study = Study(spark, data_dir)
    sides = [matrix.matrix_cells(rows, ["sample_id"], header).select("gene_id", F.lit(side).alias("side"), "value") for side, (rows, header)
             in enumerate([(study.labelled, study.labelled_header), (study.unlabelled, study.unlabelled_header)])]
    return gene_distances(sides[0].unionByName(sides[1])).withColumnsRenamed({"n0": "n_labelled", "n1": "n_unlabelled"})


def mean_curve(rows: DataFrame, length: int) -> np.ndarray:
    """The mean of all rows' curves at ``length`` points; ``rows`` has the array ``numbers``, null where missing.

    A row's curve is its values in order at equal steps from 0 to 1, joined by
    straight lines. Each task adds up the curves of its rows.
    """
    points = np.linspace(0, 1, length)

    def add_up(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, held = np.zeros(length), 0
        for frame in frames:
            for numbers in frame["numbers"]:
                values = np.sort(numbers[~np.isnan(numbers)])
                if len(values):
                    total += np.interp(points, np.linspace(0, 1, len(values)), values) if len(values) > 1 else values[0]
                    held += 1
        if held:
            yield pd.DataFrame({"pos": range(length), "total": total, "held": held})

    sums = rows.select("numbers").mapInPandas(add_up, "pos int, total double, held long").groupBy("pos").agg(
        (F.sum("total") / F.sum("held")).alias("height"))
    return np.array([row["height"] for row in sums.orderBy("pos").collect()])


def normalise_rows(rows: DataFrame, length: int) -> DataFrame:
    """``rows`` with ``normalised``: each number replaced by the height of the mean curve at its rank."""
    curve = mean_curve(rows, length)
    points = np.linspace(0, 1, length)

    def heights(numbers: np.ndarray) -> np.ndarray:
        held = ~np.isnan(numbers)
        result = np.full(len(numbers), np.nan)
        if held.any():
            _, place, times = np.unique(numbers[held], return_inverse=True, return_counts=True)
            # Equal values share their mean rank, counted from 0.
            rank = (np.cumsum(times) - (times + 1) / 2)[place]
            result[held] = np.interp(rank / (held.sum() - 1) if held.sum() > 1 else np.array([0.5]), points, curve)
        return result

    @F.pandas_udf("array<double>")
    def normalise(column: pd.Series) -> pd.Series:
        return column.map(heights)

    return rows.withColumn("normalised", normalise("numbers"))


def normalise_expression(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every value of the labelled matrix beside its value in the distribution common to all rows.

    Ranks within a row are kept, so brighter and noisier arrays compare fairly.
    Writes the cells to ``cells`` in ``out_dir``.
    """
    study = Study(spark, data_dir)
    length = study.labelled_check.length
    rows = matrix.spread(matrix.data_rows(study.labelled)).select(
        "sample_id", "diagnosis", F.transform(F.slice("vals", 1, length), lambda cell: cell_value(cell)).alias("numbers"))
    zipped = F.posexplode(F.arrays_zip("numbers", "normalised")).alias("pos", "c")
    cells = normalise_rows(rows, length).select("sample_id", "diagnosis", zipped).where("c.numbers IS NOT NULL")
    out = out_dir or work_dir(spark, "normalise_expression")
    (join_in_parts(cells, study.labelled_header, "pos")
     .select("sample_id", "diagnosis", "pos", "gene_id", F.col("c.numbers").alias("value"), F.col("c.normalised").alias("normalised"))
     .write.mode("overwrite").parquet(f"{out}/cells"))
    return spark.read.parquet(f"{out}/cells")
