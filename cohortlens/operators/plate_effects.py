"""Removal of plate effects from expression values by parametric empirical Bayes.

The method of Johnson, Li and Rabinovic (2007): plates are batches and the
cohort is a covariate whose effect stays. Each gene's shift and scale on a plate
are drawn towards what the plate does to its other genes, so a plate with few
samples is not trusted too far. Count, mean and variance per gene, plate and
cohort are all that is needed of the values, so only these small tables are
shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# A smaller pooled variance counts as none.
LEAST_VARIANCE = 1e-12


def gene_effects(cells: DataFrame) -> DataFrame:
    """Each gene's least-squares fit per plate, from cells (file, gene_id, label, value).

    file, gene_id, n, base and effect (the gene's level in controls and what a
    case adds), spread (pooled deviation), shift and variance (mean and sample
    variance on the plate, of standardised values). Left out are genes with
    fewer than two values on the plate, a pooled variance of almost nothing, or
    no plate with both cohorts.
    """
    cohorts = [F.col("label") == label for label in (0, 1)]
    found = cells.groupBy("file", "gene_id").agg(*[agg for i, cohort in enumerate(cohorts) for agg in (
        F.count_if(cohort).alias(f"n{i}"), F.coalesce(F.avg(F.when(cohort, F.col("value"))), F.lit(0.0)).alias(f"m{i}"),
        F.coalesce(F.var_pop(F.when(cohort, F.col("value"))), F.lit(0.0)).alias(f"v{i}"))])
    gene = Window.partitionBy("gene_id")
    n, both = F.col("n0") + F.col("n1"), F.col("n0") * F.col("n1") / (F.col("n0") + F.col("n1"))
    fitted = (found.withColumn("n", n).withColumn("total", F.sum("n").over(gene))
              .withColumn("effect", F.try_divide(F.sum(both * (F.col("m1") - F.col("m0"))).over(gene), F.sum(both).over(gene)))
              .withColumn("level", (F.col("n0") * F.col("m0") + F.col("n1") * (F.col("m1") - F.col("effect"))) / F.col("n"))
              .withColumn("base", F.sum(F.col("n") * F.col("level")).over(gene) / F.col("total")))
    rest = sum((F.col(f"n{i}") * (F.col(f"v{i}") + F.pow(F.col(f"m{i}") - F.col("level") - i * F.col("effect"), F.lit(2))) for i in (0, 1)),
               F.lit(0.0))
    pooled = fitted.withColumn("rest", rest).withColumn("pooled", F.sum("rest").over(gene) / F.col("total"))
    return pooled.where((F.col("n") > 1) & (F.col("pooled") >= LEAST_VARIANCE)).select(
        "file", "gene_id", "n", "base", "effect", F.sqrt("pooled").alias("spread"),
        ((F.col("level") - F.col("base")) / F.sqrt("pooled")).alias("shift"),
        (F.col("rest") / F.col("pooled") / (F.col("n") - 1)).alias("variance"))


def settle(n, shift, variance, shift_mean, shift_var, var_mean, var_var) -> tuple[np.ndarray, np.ndarray]:
    """Posterior shift and variance, iterated until neither changes any more.

    The priors are normal for the shift and inverse gamma for the variance, with
    the given means and variances. A prior without variance is taken as it is.
    """
    fixed = var_var <= 0
    ratio = var_mean ** 2 / np.where(fixed, 1.0, var_var)
    shape, scale = ratio + 2, var_mean * (ratio + 1)
    new_shift, new_variance = shift, variance
    for _ in range(10_000):
        before = new_shift, new_variance
        weight = n * shift_var + new_variance
        new_shift = np.where(weight > 0, (n * shift_var * shift + new_variance * shift_mean) / np.where(weight > 0, weight, 1), shift)
        squares = (n - 1) * variance + n * (shift - new_shift) ** 2
        new_variance = np.where(fixed, var_mean, (scale + squares / 2) / (n / 2 + shape - 1))
        if all(np.allclose(a, b, rtol=1e-12, atol=1e-14) for a, b in zip(before, (new_shift, new_variance))):
            break
    return new_shift, new_variance


def shrunken_effects(effects: DataFrame) -> DataFrame:
    """file, gene_id, base, effect, shift (in units of the values) and scale that ``adjusted`` takes away."""
    priors = effects.groupBy("file").agg(*[F.coalesce(f(name), F.lit(0.0)).alias(f"{name}_{kind}") for name in ("shift", "variance")
                                           for kind, f in (("mean", F.avg), ("var", F.var_samp))])
    given = ["n", "shift", "variance", "shift_mean", "shift_var", "variance_mean", "variance_var"]

    def shrink(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            shift, variance = settle(*(frame[name].to_numpy(float) for name in given))
            yield frame[["file", "gene_id", "base", "effect"]].assign(
                shift=shift * frame["spread"], scale=np.where(variance > 0, np.sqrt(variance), 1.0))

    return effects.join(priors, "file").mapInPandas(
        shrink, "file string, gene_id string, base double, effect double, shift double, scale double")


def adjusted(value: F.Column, label: F.Column, fit: F.Column) -> F.Column:
    """``value`` without the plate's effect; unchanged where the plate has no ``fit`` for its gene."""
    expected = fit["base"] + label * fit["effect"]
    return F.coalesce((value - expected - fit["shift"]) / fit["scale"] + expected, value)
