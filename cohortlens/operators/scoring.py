"""Cluster scores: the sum of a sample's measured values over a cluster's genes.

Only the cells that feed a cluster are parsed. Each task then adds them up for
whole batches of rows, with the small position-to-cluster map at hand, so cells
never become rows of their own. A sample's scores in all clusters of a catalog
take more room than its cells; those of a sample with one row are final where
they are made and are not shuffled.

Matrices whose files have different headers are melted instead. Their cells meet
the clusters by gene through a broadcast join (size-checked), with the rows dealt
by sample first.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import CONFLICT, COHORT_CODES, cohort_name, label_of
from ..functions.columns import is_finite, parse_number
from ..session import materialize
from ..sources.matrix import data_rows, is_narrow, spread
from .joins import broadcast_parts, join_in_parts, join_lookup


# Rows that one task scores in all clusters, and how many of them may be of one sample.
ROWS_OF_TASK, ROWS_OF_SAMPLE = 1000, 500
# Rows whose cells are laid out by cluster at once.
ROWS_AT_ONCE = 32


def position_clusters(header: DataFrame, membership: DataFrame) -> DataFrame:
    """(pos, cluster_id, copies): which clusters each header position feeds.

    Genes at two header positions feed both; genes missing from the header
    feed nothing. Both inputs are lookup-sized (panel width, catalog size).
    """
    return (header.join(membership, "gene_id")
            .select("pos", "cluster_id", "copies"))


def sample_cohorts(matrix: DataFrame) -> DataFrame:
    """(sample_id, cohort, label, n_rows) for samples with a case or control row.

    Only rows whose diagnosis is exactly '1', '4' or '5' count. A sample whose
    rows hold both a case and the control code is a 'conflict' with NULL label.
    The aggregate reads only sample_id and diagnosis, never the cells.
    """
    rows = (data_rows(matrix).select("sample_id", "diagnosis")
            .where(F.col("diagnosis").isin(*COHORT_CODES))
            .select("sample_id", label_of(F.col("diagnosis")).alias("label")))
    agg = rows.groupBy("sample_id").agg(F.min("label").alias("lo"), F.max("label").alias("hi"),
                                        F.count(F.lit(1)).alias("n_rows"))
    same = F.col("lo") == F.col("hi")
    return agg.select(
        "sample_id",
        F.when(same, cohort_name(F.col("lo"))).otherwise(F.lit(CONFLICT)).alias("cohort"),
        F.when(same, F.col("lo")).cast("int").alias("label"),
        "n_rows")


def conflict_samples(matrix: DataFrame) -> DataFrame:
    """(sample_id) of samples with both case and control rows."""
    return sample_cohorts(matrix).where(F.col("cohort") == CONFLICT).select("sample_id")


class SampleKeyCollision(RuntimeError):
    """Two different sample ids share a 96-bit sample key."""


SAMPLE_KEY = ["sk1", "sk2"]


def sample_key() -> list[F.Column]:
    """Numeric key of sample_id: xxhash64 and murmur3 of the id (96 bits).

    Aggregating on numeric keys lets Spark use its code-generated fast hash
    map; string keys fall back to a slower generic map. ``cohort_rows`` and
    ``sample_dictionary`` check that no two ids share a key, so results stay exact.
    """
    return [F.xxhash64("sample_id").alias("sk1"), F.hash("sample_id").alias("sk2")]


def sample_dictionary(rows: DataFrame) -> DataFrame:
    """(sk1, sk2, sample_id) for the samples of ``rows``, checked to be one-to-one.

    Raises SampleKeyCollision when two ids share a key (one small job).
    """
    ids = materialize(rows.select("sample_id").distinct().select(*sample_key(), "sample_id"))
    check_sample_keys(ids)
    return ids


def check_sample_keys(ids: DataFrame) -> None:
    """Raise SampleKeyCollision when two rows of ``ids``, one per sample, share a key."""
    if ids.groupBy(*SAMPLE_KEY).count().where(F.col("count") > 1).limit(1).count():
        raise SampleKeyCollision("two sample ids share a 96-bit sample key")


def cohort_rows(matrix: DataFrame, cells: tuple[str, ...] = ("vals",)) -> DataFrame:
    """Case and control data rows of samples without conflicting codes.

    Columns: sample_id, sk1, sk2, label and ``cells``. The conflict list is
    anti-joined before any cell is melted; it is broadcast when its size allows.
    """
    rows = (data_rows(matrix).where(F.col("diagnosis").isin(*COHORT_CODES))
            .select("sample_id", label_of(F.col("diagnosis")).alias("label"), *cells))
    cohorts = materialize(sample_cohorts(matrix).select("sample_id", "cohort", *sample_key()))
    check_sample_keys(cohorts)
    conflicts = cohorts.where(F.col("cohort") == CONFLICT).select("sample_id")
    kept = join_lookup(rows, conflicts, "sample_id", "left_anti").select("sample_id", *sample_key(), "label", *cells)
    return kept.repartition(kept.sparkSession.sparkContext.defaultParallelism) if is_narrow(rows) else kept


def keyed_rows(matrix: DataFrame) -> DataFrame:
    """All data rows with their numeric sample key: sample_id, sk1, sk2, vals."""
    return spread(data_rows(matrix).select("sample_id", *sample_key(), "vals"))


def by_sample(rows: DataFrame, score: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``score(rows)`` with the rows of a sample in one task, so that sums per sample need no further shuffle.

    ``score`` must group by the sample key. Samples with very many rows are
    scored where their rows lie, and only their sums are shuffled.
    """
    counts = materialize(rows.groupBy(*SAMPLE_KEY).count())
    total, most = counts.agg(F.sum("count"), F.max("count")).first()
    tasks = max(rows.sparkSession.sparkContext.defaultParallelism, -(-(total or 0) // ROWS_OF_TASK))
    if (most or 0) <= ROWS_OF_SAMPLE:
        return score(rows.repartition(tasks, *SAMPLE_KEY))
    frequent = counts.where(F.col("count") > ROWS_OF_SAMPLE).select(*SAMPLE_KEY)
    few, many = (join_lookup(rows, frequent, SAMPLE_KEY, how).select(*rows.columns) for how in ("left_anti", "left_semi"))
    return score(few.repartition(tasks, *SAMPLE_KEY)).unionByName(score(many))


def score_rows(rows: DataFrame, pos_map: DataFrame, keys: list[str]) -> DataFrame:
    """Sum copies * value per (keys..., cluster_id) over the cells of ``rows``.

    ``rows`` must carry ``vals``. Returns keys, cluster_id, score, n_values,
    where n_values counts contributing (cell, copy) pairs. Groups without any
    value give no row: missing cells are never zero-filled.
    """
    return add_up(row_scores(rows, pos_map, keys), keys)


def by_cluster(scored: DataFrame, keys: list[str]) -> DataFrame:
    """One row per entry of ``scores``."""
    # Not inline(): Spark would test for empty lists first, and make the scores twice for it.
    return scored.select(*keys, F.inline_outer("scores")).where(F.col("cluster_id").isNotNull())


def add_up(scored: DataFrame, keys: list[str]) -> DataFrame:
    """One score per (keys..., cluster_id) of ``row_scores`` output."""
    return (by_cluster(scored, keys).groupBy(*keys, "cluster_id")
            .agg(F.sum("score").alias("score"), F.sum("n_values").alias("n_values")))


def add_up_samples(rows: DataFrame, keys: list[str], sample: list[str],
                   score: Callable[[DataFrame], DataFrame] = lambda part: part) -> DataFrame:
    """``add_up`` of ``score(rows)`` for very many clusters; ``keys`` has one value per ``sample``.

    A sample's scores take more room than its cells. Most samples have one row,
    whose scores are final and never shuffled. The scores of other rows are dealt
    by sample, and those of samples with very many rows are first summed in each task.
    """
    repeated = materialize(rows.groupBy(*sample).count().where(F.col("count") > 1))
    total, most = repeated.agg(F.sum("count"), F.max("count")).first()
    if not total:
        return by_cluster(score(rows), keys)

    def scored(samples: DataFrame, how: str) -> DataFrame:
        return score(join_lookup(rows, samples.select(*sample), sample, how))

    tasks = max(rows.sparkSession.sparkContext.defaultParallelism, -(-total // ROWS_OF_TASK))
    few, many = (repeated.where(has) for has in (F.col("count") <= ROWS_OF_SAMPLE, F.col("count") > ROWS_OF_SAMPLE))
    scores = (by_cluster(scored(repeated, "left_anti"), keys)
              .unionByName(add_up(scored(few, "left_semi").repartition(tasks, *sample), keys)))
    return scores.unionByName(add_up(scored(many, "left_semi"), keys)) if most > ROWS_OF_SAMPLE else scores


def sample_scores(rows: DataFrame, pos_map: DataFrame, keys: list[str]) -> DataFrame:
    """``score_rows`` for rows with a sample key and very many clusters."""
    return add_up_samples(rows, keys, SAMPLE_KEY, lambda part: row_scores(part, pos_map, keys))


def row_scores(rows: DataFrame, pos_map: DataFrame, keys: list[str]) -> DataFrame:
    """``keys`` of each row and ``scores``: cluster_id, score and n_values of the clusters it has a value for.

    ``pos_map`` goes to every task, in parts of whole clusters if it is very large.
    """
    parts = broadcast_parts(pos_map)
    scored = None
    for number in range(parts):
        part = pos_map if parts == 1 else pos_map.where(F.pmod(F.xxhash64("cluster_id"), F.lit(parts)) == number)
        found = rows.select(*keys, _scores(part).alias("scores"))
        scored = found if scored is None else scored.unionByName(found)
    return scored


SCORES = "array<struct<cluster_id: bigint, score: double, n_values: bigint>>"


def _scores(pos_map: DataFrame) -> Column:
    """The scores of a row's ``vals`` in the clusters of ``pos_map``, made for whole batches of rows."""
    feeds = pos_map.select("cluster_id", "pos", "copies").toArrow().sort_by([("cluster_id", "ascending"), ("pos", "ascending")])
    if not len(feeds):
        return F.lit(None).cast(SCORES)
    copies = feeds["copies"].to_numpy()
    clusters, starts = np.unique(np.repeat(feeds["cluster_id"].to_numpy(), copies), return_index=True)
    positions, place = np.unique(np.repeat(feeds["pos"].to_numpy(), copies), return_inverse=True)

    @F.arrow_udf(SCORES)
    def scores(cells: pa.Array) -> pa.Array:
        values = cells.flatten().to_numpy(zero_copy_only=False).reshape(len(cells), len(positions))
        found = []
        for first in range(0, len(values), ROWS_AT_ONCE):
            block = values[first:first + ROWS_AT_ONCE].T
            known = np.isfinite(block)
            total = np.add.reduceat(np.ascontiguousarray(np.where(known, block, 0.0))[place], starts).T
            count = np.add.reduceat(np.ascontiguousarray(known, dtype=float)[place], starts).T
            scored = count > 0
            found.append((np.broadcast_to(clusters, scored.shape)[scored], total[scored],
                          count[scored].astype("i8"), scored.sum(axis=1)))
        if not found:
            return pa.array([], pa.list_(pa.struct({"cluster_id": pa.int64(), "score": pa.float64(), "n_values": pa.int64()})))
        *entries, sizes = map(np.concatenate, zip(*found))
        ends = np.concatenate([[0], np.cumsum(sizes)]).astype("i4")
        return pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays(entries, ["cluster_id", "score", "n_values"]))

    # Only the positions that feed a cluster are parsed; a row that ends early has no value there.
    return scores(F.transform(F.lit(positions), lambda pos: parse_number(F.get("vals", pos))))


def score_cells(melted: DataFrame, feeds: DataFrame, on: str, keys: list[str]) -> DataFrame:
    """``score_rows`` for cells that are melted already: keys, ``on`` and ``cell``.

    ``feeds`` says which clusters each value of ``on`` feeds: on, cluster_id, copies.
    """
    # One lookup row per position or gene with the clusters it feeds: the join
    # drops those no requested cluster uses before any cell is parsed, and
    # emits one row per cell; the fan-out to clusters happens after parsing.
    # A position holds a cell of every sample, so cells are never shuffled by it.
    cells = join_in_parts(melted, feeds, on, lambda part: part.groupBy(on).agg(
        F.collect_list(F.struct("cluster_id", "copies")).alias("members")))
    parsed = cells.select(*keys, parse_number(F.col("cell")).alias("num"), "members")
    joined = parsed.select(*keys, "num", F.explode("members").alias("m")) \
        .select(*keys, "num", F.col("m.cluster_id").alias("cluster_id"), F.col("m.copies").alias("copies"))
    # Junk cells ride along and are skipped inside the sums, so each cell's
    # text is parsed exactly once; a group with no value has NULL sums.
    ok = is_finite(F.col("num"))
    return (joined.groupBy(*keys, "cluster_id")
            .agg(F.sum(F.when(ok, F.col("copies") * F.col("num"))).alias("score"),
                 F.sum(F.when(ok, F.col("copies"))).alias("n_values"))
            .where(F.col("n_values").isNotNull()))


def cohort_scores(rows: DataFrame, pos_map: DataFrame, many: bool = True) -> DataFrame:
    """(sk1, sk2, label, cluster_id, score, n_values) from ``cohort_rows`` output.

    ``many`` says that ``pos_map`` leads to so many clusters that their scores
    should not be shuffled.
    """
    return (sample_scores if many else score_rows)(rows, pos_map, [*SAMPLE_KEY, "label"])


def with_sample_ids(keyed: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Replace the numeric sample key by sample_id through a checked dictionary."""
    return join_lookup(keyed, dictionary, SAMPLE_KEY).drop(*SAMPLE_KEY)


def cluster_scores(matrix: DataFrame, header: DataFrame, membership: DataFrame) -> DataFrame:
    """(sample_id, cohort, cluster_id, score, n_values) for case and control samples.

    All rows of a sample add up, so a sample stored twice has twice the sum.
    """
    rows = cohort_rows(matrix)
    keyed = cohort_scores(rows, position_clusters(header, membership))
    return (with_sample_ids(keyed, sample_dictionary(rows))
            .select("sample_id", cohort_name(F.col("label")).alias("cohort"), "cluster_id", "score", "n_values"))


def unlabelled_scores(matrix: DataFrame, header: DataFrame, membership: DataFrame) -> DataFrame:
    """(sample_id, cluster_id, score, n_values) over every data row of a matrix.

    Matches genes through this matrix's own header; repeated submissions of a
    sample add up.
    """
    rows = keyed_rows(matrix)
    pos_map = position_clusters(header, membership)
    keyed = sample_scores(rows, pos_map, SAMPLE_KEY)
    return with_sample_ids(keyed, sample_dictionary(rows)).select(
        "sample_id", "cluster_id", "score", "n_values")
