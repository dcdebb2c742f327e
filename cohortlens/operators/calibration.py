"""Probabilities from margins: the best fit to known labels that never falls as the margin rises."""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_probability(scored: DataFrame, known: DataFrame) -> DataFrame:
    """``scored`` with ``probability``, learned from the margins and labels (0 or 1) of ``known``.

    A margin gets the value of the largest known margin that is not above it,
    and one below all known margins that of the smallest. Margins are compared
    to 9 decimals. Without known samples the probability is null.
    """
    points = known.groupBy(F.round("margin", 9).alias("margin")).agg(
        F.avg(F.col("label").cast("double")).alias("label"), F.count("*").cast("double").alias("weight"))
    if not points.limit(1).count():
        return scored.withColumn("probability", F.lit(None).cast("double"))
    model = IsotonicRegression(featuresCol="margin", labelCol="label", weightCol="weight").fit(points)
    # The model keeps only the two ends of each level, not the samples.
    starts, levels = model.boundaries.toArray().tolist(), model.predictions.toArray().tolist()
    steps = scored.sparkSession.createDataFrame([(float(n), p) for n, p in enumerate([levels[0], *levels])], "step double, probability double")
    steps = steps.withColumn("probability", F.least(F.greatest("probability", F.lit(0.0)), F.lit(1.0)))
    finder = Bucketizer(splits=[float("-inf"), *starts, float("inf")], inputCol="rounded", outputCol="step")
    return (finder.transform(scored.withColumn("rounded", F.round("margin", 9)))
            .join(F.broadcast(steps), "step").select(*scored.columns, "probability"))
