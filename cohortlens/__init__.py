"""cohortlens: case/control cluster analysis of wide expression matrices on Spark.

The library turns a patient-by-gene expression matrix and a catalog of gene
clusters into per-sample cluster scores, ranks clusters by a Welch-form
two-sample t-score, builds fixed-width feature vectors over chosen clusters and
trains, applies and cross-validates gradient-boosted tree classifiers.

Every function is a lazy DataFrame transformation unless its docstring says it
writes output or runs a model fit.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
