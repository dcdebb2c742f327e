"""Expression matrices: wide rows of text cells, paired with genes by position.

A matrix table has one row per stored line: ``sample_id``, for a labelled matrix
a ``diagnosis`` code, and ``vals``, the text cells in header order. Header rows
carry ``PATIENT_ID`` as sample id and the gene ids in ``vals``. The gene axis is
never turned into columns: cells are melted with ``posexplode`` into long rows,
so a wider panel means more rows, never a wider schema.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import HEADER_ID, is_finite, parse_number
from ..operators.joins import join_in_parts


class HeaderError(ValueError):
    """The matrix has no header row, or its header rows differ."""


@dataclass(frozen=True)
class HeaderCheck:
    """Result of inspecting the header rows of a matrix."""

    header_rows: int
    header_variants: int
    length: int | None


def read_matrix(spark: SparkSession, path: str) -> DataFrame:
    """Read a matrix stored as Parquet (sample_id, [diagnosis | received_at], vals)."""
    return spark.read.parquet(path)


def read_text_matrix(spark: SparkSession, path: str, labelled: bool, sep: str = ",") -> DataFrame:
    """Read a delimited text matrix: id, [diagnosis,] then one cell per gene.

    Blank lines are skipped. No quoting is honoured, as in the study files; the
    CSV reader is not used because it caps the number of columns.
    """
    parts = F.split(F.col("value"), _regex_escape(sep), -1)
    first_cell = 3 if labelled else 2
    cols = [parts.getItem(0).alias("sample_id")]
    if labelled:
        cols.append(F.get(parts, 1).alias("diagnosis"))
    cols.append(F.slice(parts, first_cell, F.greatest(F.size(parts) - first_cell + 1, F.lit(0))).alias("vals"))
    return spark.read.text(path).where(F.col("value") != "").select(*cols)


def _regex_escape(sep: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?{}[]\|()" else ch for ch in sep)


def header_rows(matrix: DataFrame) -> DataFrame:
    """Rows whose sample_id is exactly PATIENT_ID."""
    return matrix.where(F.col("sample_id") == HEADER_ID)


def data_rows(matrix: DataFrame) -> DataFrame:
    """All rows that are not header rows."""
    return matrix.where(~F.col("sample_id").eqNullSafe(HEADER_ID))


def inspect_header(matrix: DataFrame) -> HeaderCheck:
    """Count header rows and distinct header contents (one small job)."""
    row = (header_rows(matrix)
           .agg(F.count(F.lit(1)).alias("n"),
                F.count_distinct(F.col("vals")).alias("variants"),
                F.max(F.size("vals")).alias("length"))
           .first())
    return HeaderCheck(int(row["n"]), int(row["variants"] or 0), row["length"])


def check_header(matrix: DataFrame) -> HeaderCheck:
    """Fail unless the matrix has at least one header row and all are identical."""
    check = inspect_header(matrix)
    if check.header_rows == 0:
        raise HeaderError("the matrix has no header row (sample_id 'PATIENT_ID')")
    if check.header_variants > 1:
        raise HeaderError(f"the matrix has {check.header_variants} different header rows")
    return check


def check_arriving_header(rows: DataFrame, header: DataFrame) -> None:
    """Fail if a header row among newly arrived ``rows`` differs from the known gene header."""
    known = [row["gene_id"] for row in header.orderBy("pos").collect()]
    for row in header_rows(rows).select("vals").distinct().limit(2).collect():
        if row["vals"] != known:
            raise HeaderError("a header row has arrived that differs from the matrix's header")


def gene_header(matrix: DataFrame, check: bool = True) -> DataFrame:
    """(pos int, gene_id string): the header's genes by 0-based position.

    Repeated gene ids keep one row per position. Once the header rows are
    known to be identical, any one of them is the header.
    """
    if check:
        check_header(matrix)
    return (header_rows(matrix).select("vals").limit(1)
            .select(F.posexplode("vals").alias("pos", "gene_id"))
            .select(F.col("pos").cast("int").alias("pos"), "gene_id"))


# Usual size of a Parquet row group, which one task reads whatever the splits.
ROW_GROUP_BYTES = 128 << 20


def busy_tasks(rows: DataFrame) -> int:
    """How many tasks of a scan find rows to read.

    Small files are cut into splits too, but a row group is read by one task and
    leaves the other splits empty.
    """
    size = int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    return min(rows.rdd.getNumPartitions(), max(len(rows.inputFiles()), -(-size // ROW_GROUP_BYTES)))


def spread(rows: DataFrame) -> DataFrame:
    """Spread a scan that would leave most of the session's task slots idle.

    A matrix stored as one file with one row group is read by a single task;
    every cell of it would then be melted and joined in that task. Rows are only
    moved where that makes at least four times as many tasks; a scan of many row
    groups stays as it is and is not shuffled. Call it on plans without
    exchanges (a scan with filters and projections), where counting partitions
    runs nothing.
    """
    return rows.repartition(rows.sparkSession.sparkContext.defaultParallelism) if is_narrow(rows) else rows


def is_narrow(rows: DataFrame) -> bool:
    """Whether a scan would leave most of the session's task slots idle."""
    return not rows.isStreaming and busy_tasks(rows) * 4 <= rows.sparkSession.sparkContext.defaultParallelism


def melt_text(rows: DataFrame, keep: list[str]) -> DataFrame:
    """One row per non-blank cell: ``keep`` columns, pos and the raw ``cell`` text."""
    exploded = rows.select(*keep, F.posexplode("vals").alias("pos", "cell"))
    return exploded.where(F.col("cell") != "").select(*keep, F.col("pos").cast("int").alias("pos"), "cell")


def melt_numbers(rows: DataFrame, keep: list[str]) -> DataFrame:
    """One row per non-blank cell: ``keep`` columns, pos and ``num``.

    ``num`` is the cell parsed once; it is NULL or infinite for cells that are
    not values, so consumers test it with ``is_finite``. Positions are not yet
    matched to a header, so cells past the header end are still present.
    """
    cells = melt_text(rows, keep)
    return cells.select(*keep, "pos", parse_number(F.col("cell")).alias("num"))


def melt_values(rows: DataFrame, keep: list[str]) -> DataFrame:
    """One row per value cell: ``keep`` columns, pos and value.

    Blank and junk cells give no row.
    """
    nums = melt_numbers(rows, keep)
    return nums.where(is_finite(F.col("num"))).select(*keep, "pos", F.col("num").alias("value"))


def matrix_cells(matrix: DataFrame, keep: list[str], header: DataFrame | None = None) -> DataFrame:
    """Melt data rows into (keep..., pos, gene_id, value) cells.

    Each value pairs with the header gene at its position; cells past the header
    length are dropped and short rows just end early.
    """
    header = gene_header(matrix) if header is None else header
    cells = melt_values(spread(data_rows(matrix)), keep)
    return join_in_parts(cells, header, "pos").select(*keep, "pos", "gene_id", "value")
