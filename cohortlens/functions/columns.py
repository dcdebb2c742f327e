"""Column expressions shared by the jobs.

All of these are built-in Spark SQL expressions, so they run inside whole-stage
code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A measured cell: optional sign, digits, an optional point with fraction digits
# and an optional exponent, with no surrounding space.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
# A cluster or feature id: digits only.
ID_PATTERN = r"^[0-9]+\z"

# sample_id that marks a header row of an expression matrix.
HEADER_ID = "PATIENT_ID"

# Diagnosis codes, compared as exact text: 4 and 5 are cases, 1 is control.
CASE_CODES = ("4", "5")
CONTROL_CODES = ("1",)
COHORT_CODES = CASE_CODES + CONTROL_CODES
CASE = "case"
CONTROL = "control"
CONFLICT = "conflict"

# Catalog organism kept for scoring, compared exactly.
HUMAN = "Human"


def parse_number(cell: Column) -> Column:
    """Double of a cell written as a decimal number, else NULL (one regex test).

    Overflowing text parses to +/-infinity; ``is_finite`` rejects it.
    """
    return F.when(cell.rlike(DECIMAL_PATTERN), cell.try_cast("double"))


def is_finite(num: Column) -> Column:
    """True for a non-NULL finite double."""
    return num.isNotNull() & (F.abs(num) < F.lit(float("inf")))


def cell_value(cell: Column) -> Column:
    """Double value of a text cell, or NULL when the cell is not a finite number.

    '', 'NA', 'nan', 'NaN', padded text and anything that overflows to
    infinity are all missing.
    """
    parsed = F.when(cell.rlike(DECIMAL_PATTERN), cell.try_cast("double"))
    return F.when(~F.isnan(parsed) & (F.abs(parsed) < F.lit(float("inf"))), parsed)


def is_value(cell: Column) -> Column:
    """True when the cell holds a finite decimal number."""
    return cell_value(cell).isNotNull()


def is_junk(cell: Column) -> Column:
    """True when a cell is neither blank nor a finite decimal number."""
    return (cell.isNull() | (cell != "")) & ~is_value(F.coalesce(cell, F.lit("")))


def cohort_of(code: Column) -> Column:
    """'case', 'control' or NULL for a diagnosis code."""
    return (F.when(code.isin(*CASE_CODES), F.lit(CASE))
            .when(code.isin(*CONTROL_CODES), F.lit(CONTROL)))


def label_of(code: Column) -> Column:
    """1 for a case code, 0 for the control code, NULL otherwise."""
    return (F.when(code.isin(*CASE_CODES), F.lit(1))
            .when(code.isin(*CONTROL_CODES), F.lit(0)))


def cohort_name(label: Column) -> Column:
    """'case' for label 1, 'control' for label 0."""
    return F.when(label == 1, F.lit(CASE)).when(label == 0, F.lit(CONTROL))


def parse_id(text: Column) -> Column:
    """bigint of a digits-only id, else NULL."""
    return F.when(text.rlike(ID_PATTERN), text.try_cast("bigint"))


def null_safe_cells(cells: Column) -> Column:
    """``cells`` with NULL cells written out, since Spark's hashes pass over them."""
    return F.when(F.exists(cells, lambda c: c.isNull()),
                  F.transform(cells, lambda c: F.coalesce(c, F.lit("\0null")))).otherwise(cells)


def md5_fold(key: Column, seed: int, k: int) -> Column:
    """Fold number 0..k-1 from the first 8 hex digits of md5('<seed>:' || key).

    Depends only on the key, so it is the same on every run, row order and
    partitioning, and in any engine with md5.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key))
    head = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
    return F.pmod(head, F.lit(k)).cast("int")


def round_rank_key(t_score: Column) -> Column:
    """Ranking key: abs(t) rounded to 9 places so near-ties order by id."""
    return F.round(F.abs(t_score), 9)
