"""Data quality reports over the raw matrices and the catalog.

Counts over cells use array functions on each stored row (``slice`` to the
header length, then ``filter``/``size``) instead of melting, so a report is one
scan plus small aggregates. Row identity for "repeated row" checks uses a
96-bit fingerprint of the cells (xxhash64 and murmur3 over the array, plus its
length) next to the exact id and code, so duplicate detection shuffles a few
bytes per row instead of whole rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import (COHORT_CODES, CONFLICT, HUMAN, ID_PATTERN, cohort_of, is_finite, is_value,
                                 null_safe_cells, parse_number)
from ..sources.catalog import gene_list
from ..sources.matrix import data_rows, header_rows, spread


def row_fingerprint(*cols: str) -> list[F.Column]:
    """Columns that identify a row's cell contents without carrying them."""
    cells = null_safe_cells(F.col("vals"))
    return [F.size(F.col("vals")).alias("fp_len"),
            F.xxhash64(*[F.col(c) for c in cols], cells).alias("fp_a"),
            F.hash(*[F.col(c) for c in cols], cells).alias("fp_b")]


def _within_header(length: int) -> F.Column:
    return F.slice(F.col("vals"), 1, length)


def has_junk(length: int) -> F.Column:
    """True when a cell within the header length is neither blank nor a value."""
    return F.exists(_within_header(length),
                    lambda c: c.isNull() | ((c != "") & ~is_value(F.coalesce(c, F.lit("")))))


def check_table(counts: dict[str, F.Column], source: DataFrame) -> DataFrame:
    """One (check, count) row per named aggregate, computed in a single pass."""
    agg = source.agg(*[F.coalesce(expr, F.lit(0)).cast("bigint").alias(name) for name, expr in counts.items()])
    stack = ", ".join(f"'{name}', `{name}`" for name in counts)
    return agg.selectExpr(f"stack({len(counts)}, {stack}) AS (check, count)")


def matrix_checks(header_length: int) -> dict[str, F.Column]:
    """Row-level aggregates shared by the labelled and unlabelled validation reports."""
    is_data = ~F.col("sample_id").eqNullSafe("PATIENT_ID")
    size = F.size("vals")
    return {
        "data_rows": F.count_if(is_data),
        "short_rows": F.count_if(is_data & (size < header_length)),
        "long_rows": F.count_if(is_data & (size > header_length)),
    }


def header_cells(rows: DataFrame, keep: list[str], header_length: int) -> DataFrame:
    """(keep..., pos, cell, num) for every cell within the header length.

    Rows with no cell there give one row with NULL pos, so row counts survive.
    Each cell's text is parsed once, in this projection.
    """
    exploded = spread(rows.select(*keep, "vals")).select(
        *keep, F.posexplode_outer(F.slice("vals", 1, header_length)).alias("pos", "cell"))
    return exploded.select(*keep, "pos", "cell", parse_number(F.col("cell")).alias("num"))


def cell_checks(matrix: DataFrame, header_length: int) -> DataFrame:
    """(check, count) rows for 'blank_cells' and 'junk_cells' of the data rows."""
    cells = header_cells(data_rows(matrix), [], header_length).where(F.col("pos").isNotNull())
    blank = F.col("cell") == ""
    junk = F.col("cell").isNull() | (~blank & ~is_finite(F.col("num")))
    return check_table({"blank_cells": F.count_if(blank), "junk_cells": F.count_if(junk)}, cells)


def repeated_row_count(matrix: DataFrame, cols: list[str]) -> DataFrame:
    """(check 'repeated_rows', count): data rows minus distinct data rows."""
    fp = data_rows(matrix).select(*cols, *row_fingerprint(*cols))
    groups = fp.groupBy(*cols, "fp_len", "fp_a", "fp_b").agg(F.count(F.lit(1)).alias("n"))
    return groups.agg((F.sum("n") - F.count(F.lit(1))).cast("bigint").alias("count")) \
        .select(F.lit("repeated_rows").alias("check"), F.coalesce("count", F.lit(0)).alias("count"))


def conflict_sample_count(matrix: DataFrame) -> DataFrame:
    """(check 'conflict_samples', count) of samples with case and control rows."""
    bounds = sample_label_bounds(matrix)
    return bounds.agg(F.count_if(F.col("lo") != F.col("hi")).cast("bigint").alias("count")) \
        .select(F.lit("conflict_samples").alias("check"), "count")


def header_checks(matrix: DataFrame) -> DataFrame:
    """(check, count) rows for 'header_rows' and 'header_variants'."""
    return check_table({"header_rows": F.count(F.lit(1)),
                        "header_variants": F.count_distinct("vals")}, header_rows(matrix))


def sample_label_bounds(matrix: DataFrame) -> DataFrame:
    """(sample_id, lo, hi) over a sample's case/control rows (label 1 case, 0 control)."""
    code = F.col("diagnosis")
    label = F.when(code.isin("4", "5"), 1).when(code == "1", 0)
    return (data_rows(matrix).where(code.isin(*COHORT_CODES))
            .groupBy("sample_id").agg(F.min(label).alias("lo"), F.max(label).alias("hi")))


def repeated_samples(matrix: DataFrame) -> DataFrame:
    """Samples stored in two or more data rows, with distinct contents and codes."""
    rows = data_rows(matrix).select("sample_id", "diagnosis", *row_fingerprint("diagnosis"))
    per_content = rows.groupBy("sample_id", "diagnosis", "fp_len", "fp_a", "fp_b").agg(
        F.count(F.lit(1)).alias("n"))
    code = F.col("diagnosis")
    return (per_content.groupBy("sample_id")
            .agg(F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct"),
                 F.array_sort(F.collect_set("diagnosis")).alias("codes"),
                 (F.max(code.isin("4", "5")) & F.max(code == "1")).alias("conflict"))
            .where(F.col("n_rows") >= 2)
            .select("sample_id", F.col("n_rows").cast("bigint"), F.col("n_distinct").cast("bigint"),
                    "codes", "conflict"))


def sample_census(matrix: DataFrame) -> DataFrame:
    """Rows and distinct samples per exact diagnosis text, with its cohort."""
    return (data_rows(matrix).groupBy("diagnosis")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("sample_id").alias("samples"))
            .select("diagnosis", F.coalesce(cohort_of(F.col("diagnosis")), F.lit("excluded")).alias("cohort"),
                    "rows", "samples"))


def approx_samples_by_code(matrix: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact rows and HyperLogLog++ distinct-sample estimate per diagnosis text."""
    return (data_rows(matrix).groupBy("diagnosis")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.approx_count_distinct("sample_id", rsd).alias("approx_samples")))


def excluded_samples(matrix: DataFrame) -> DataFrame:
    """Samples that never reach the statistics: conflicting or without a cohort code."""
    code = F.col("diagnosis")
    return (data_rows(matrix).groupBy("sample_id")
            .agg(F.max(code.isin("4", "5")).alias("has_case"), F.max(code == "1").alias("has_control"),
                 F.array_sort(F.collect_set("diagnosis")).alias("codes"))
            .where(F.col("has_case") == F.col("has_control"))
            .select("sample_id",
                    F.when(F.col("has_case") & F.col("has_control"), F.lit(CONFLICT))
                    .otherwise(F.lit("excluded_code")).alias("reason"),
                    "codes"))


def fill_missing_code(matrix: DataFrame) -> DataFrame:
    """(sample_id, code): blank diagnosis becomes 'NA', all else as stored."""
    return data_rows(matrix).select(
        "sample_id", F.when(F.col("diagnosis") == "", F.lit("NA")).otherwise(F.col("diagnosis")).alias("code"))


def missingness_by_sample(matrix: DataFrame, header_length: int) -> DataFrame:
    """Per sample: rows, cells within the header length, missing cells and their share."""
    cells = header_cells(data_rows(matrix), ["sample_id"], header_length)
    pos = F.col("pos")
    return (cells.groupBy("sample_id")
            .agg(F.count_if(pos.isNull() | (pos == 0)).alias("rows"),
                 F.count(pos).alias("cells"),
                 F.count_if(pos.isNotNull() & ~is_finite(F.col("num"))).alias("missing"))
            .withColumn("missing_share", F.when(F.col("cells") > 0, F.col("missing") / F.col("cells"))))


def catalog_checks(gene_clusters: DataFrame) -> DataFrame:
    """Counts of catalog defects, one row per check, all checks present.

    Lines are first grouped by their full content (so repeats collapse with a
    multiplicity), then by id, then summed; no step joins tables.
    """
    cols = ["cluster_id", "source", "organism", "title", "genes"]
    genes = gene_list(F.col("genes"))
    numeric = F.col("cluster_id").rlike(ID_PATTERN)
    lines = (gene_clusters.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
             .select("cluster_id", "n",
                     numeric.alias("numeric"),
                     (F.col("organism") == HUMAN).alias("human"),
                     (F.size(genes) == 0).alias("empty"),
                     (F.size(genes) > F.size(F.array_distinct(genes))).alias("repeated_gene"),
                     F.coalesce(F.col("genes").endswith(";"), F.lit(False)).alias("trailing")))

    def n_if(cond):
        return F.sum(F.when(cond, F.col("n")).otherwise(0))

    per_id = lines.groupBy("cluster_id", "numeric").agg(
        F.sum("n").alias("lines"), F.count(F.lit(1)).alias("distinct_lines"),
        n_if(F.col("human")).alias("human_lines"),
        n_if(~F.coalesce(F.col("human"), F.lit(False))).alias("other_lines"),
        n_if(F.col("empty")).alias("empty_lines"),
        n_if(F.col("repeated_gene")).alias("repeated_gene_lines"),
        n_if(F.col("trailing")).alias("trailing_lines"))
    is_num = F.col("numeric")
    return check_table({
        "lines": F.sum("lines"),
        "non_numeric_ids": F.sum(F.when(~is_num, F.col("lines"))),
        "human_lines": F.sum("human_lines"),
        "other_organism_lines": F.sum(F.when(is_num, F.col("other_lines"))),
        "empty_gene_lists": F.sum(F.when(is_num, F.col("empty_lines"))),
        "repeated_lines": F.sum("lines") - F.sum("distinct_lines"),
        "shared_ids": F.count_if(is_num & (F.col("distinct_lines") >= 2)),
        "repeated_gene_lines": F.sum("repeated_gene_lines"),
        "trailing_separator": F.sum("trailing_lines"),
    }, per_id)
