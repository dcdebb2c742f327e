"""Structured Streaming jobs over arriving matrix rows.

Each job reads its matrix as a file stream (new Parquet files landing in a
folder), keeps its progress in a checkpoint under the session's shared folder
and writes results to a keyed table (see ``partials``). Static inputs (catalog,
feature lists, saved models and the matrix header) are read once when the query
starts; a header row that arrives later and differs stops it. ``run_*`` functions start a query; the job functions
run it until all available input is processed (``availableNow``) and return the
result table, so a stopped job restarted on the same checkpoint resumes where
it left off.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import COHORT_CODES, HEADER_ID, is_value, label_of
from ..operators import scoring, stats, trees
from ..operators.joins import join_lookup
from ..plans.predictions import HISTORY_SCHEMA, SubmissionScorer, current_predictions, merge_contents, submissions
from ..plans.study import Study
from ..session import materialize, table_path, work_dir
from ..sources import matrix
from . import expiry, partials

SCORES_SCHEMA = f"sample_id string, label int, scores {scoring.SCORES}"
MOMENTS_SCHEMA = ("cluster_id bigint, n_case bigint, n_control bigint, case_mean double, control_mean double, "
                  "case_var double, control_var double, times int")


def read_stream(spark: SparkSession, folder: str, pattern: str, schema, files_per_trigger: int = 16) -> DataFrame:
    """Stream the Parquet files of ``folder`` whose names match ``pattern``."""
    return (spark.readStream.schema(schema)
            .option("pathGlobFilter", pattern)
            .option("maxFilesPerTrigger", files_per_trigger)
            .parquet(folder))


def _stream_of(study: Study, name: str, folder: str | None, pattern: str | None) -> DataFrame:
    schema = study.table(name).schema
    if folder is None:
        # A table is one file, or a folder of part files.
        path = table_path(study.data_dir, name)
        hadoop_path = study.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        files = hadoop_path.getFileSystem(study.spark.sparkContext._jsc.hadoopConfiguration())
        if files.getFileStatus(hadoop_path).isDirectory():
            return read_stream(study.spark, path, "*.parquet", schema)
        return read_stream(study.spark, study.data_dir, f"{name}.parquet", schema)
    return read_stream(study.spark, folder, pattern or "*.parquet", schema)


def _run(stream: DataFrame, header: DataFrame, checkpoint: str, process) -> None:
    """Run ``process`` on every micro-batch whose header rows agree with ``header``."""
    def checked(batch: DataFrame, batch_id: int) -> None:
        matrix.check_arriving_header(batch, header)
        process(batch, batch_id)

    q = (stream.writeStream.foreachBatch(checked)
         .option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def _locations(spark: SparkSession, name: str, out_dir: str | None) -> tuple[str, str]:
    base = out_dir or work_dir(spark, name)
    return f"{base}/checkpoint", f"{base}/table"


# ------------------------------------------------------------ arrivals per day

def utc_day(spark: SparkSession, ts: F.Column) -> F.Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.to_date(F.to_utc_timestamp(ts, spark.conf.get("spark.sql.session.timeZone")))


def stream_arrival_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          folder: str | None = None, pattern: str | None = None) -> DataFrame:
    """Submissions and distinct samples per UTC day of receipt, late rows included.

    Keeps (day, sample_id, rows) in a keyed table: each micro-batch adds its
    counts to the keys it touches, so no day is ever closed and a submission
    arriving 30 days late still counts in its own day.
    """
    study = Study(spark, data_dir)
    checkpoint, table = _locations(spark, "stream_arrival_counts", out_dir)
    stream = _stream_of(study, "expr_unlabelled", folder, pattern)

    def total(rows: DataFrame) -> DataFrame:
        return rows.groupBy("day", "sample_id").agg(F.sum("rows").alias("rows"))

    def process(batch: DataFrame, batch_id: int) -> None:
        arrived = submissions(batch).select(
            utc_day(spark, F.col("received_at")).alias("day"), "sample_id", F.lit(1).cast("bigint").alias("rows"))
        partials.write(arrived, table, batch_id, total)

    _run(stream, study.unlabelled_header, checkpoint, process)
    per_sample = partials.read(spark, table, "day date, sample_id string, rows bigint", total)
    return per_sample.groupBy("day").agg(F.sum("rows").cast("bigint").alias("rows"),
                                         F.count(F.lit(1)).alias("samples"))


# ------------------------------------------------------------ quarantine

def stream_quarantine_unlabelled(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                                 folder: str | None = None, pattern: str | None = None) -> DataFrame:
    """Divert unusable unlabelled submissions as they arrive: no_time, ragged or junk.

    Accepted and quarantined rows go to two Parquet folders through Spark's
    exactly-once file sink, so a restart neither drops nor repeats rows.
    """
    study = Study(spark, data_dir)
    length = study.unlabelled_check.length
    base = out_dir or work_dir(spark, "stream_quarantine_unlabelled")
    rows = matrix.data_rows(_stream_of(study, "expr_unlabelled", folder, pattern))
    junk = F.exists(F.slice("vals", 1, length),
                    lambda c: c.isNull() | ((c != "") & ~is_value(F.coalesce(c, F.lit("")))))
    reason = (F.when(F.col("received_at").isNull(), F.lit("no_time"))
              .when(F.size("vals") != length, F.lit("ragged"))
              .when(junk, F.lit("junk")))
    tagged = rows.withColumn("reason", reason)
    quarantined = (tagged.where(F.col("reason").isNotNull())
                   .select("sample_id", "received_at", "reason")
                   .writeStream.format("parquet").option("path", f"{base}/quarantine")
                   .option("checkpointLocation", f"{base}/checkpoint-quarantine")
                   .trigger(availableNow=True).start())
    accepted = (tagged.where(F.col("reason").isNull()).drop("reason")
                .writeStream.format("parquet").option("path", f"{base}/accepted")
                .option("checkpointLocation", f"{base}/checkpoint-accepted")
                .trigger(availableNow=True).start())
    quarantined.awaitTermination()
    accepted.awaitTermination()
    return spark.read.schema("sample_id string, received_at timestamp, reason string") \
        .parquet(f"{base}/quarantine")


# ------------------------------------------------------------ classification

def stream_classify_arrivals(spark: SparkSession, data_dir: str, model_name: str = "gbt_top20_10i",
                             out_dir: str | None = None, folder: str | None = None,
                             pattern: str | None = None) -> DataFrame:
    """Score each arriving submission alone and keep the newest prediction per sample.

    The result table keeps, per sample, the submission with the latest receipt
    time (ties: larger margin); a late row never replaces a newer result.
    """
    study = Study(spark, data_dir)
    scorer = SubmissionScorer(study, model_name)
    checkpoint, table = _locations(spark, "stream_classify_arrivals", out_dir)
    stream = _stream_of(study, "expr_unlabelled", folder, pattern)
    newest = partials.newest("sample_id", ["received_at", "margin"])

    def process(batch: DataFrame, batch_id: int) -> None:
        scored = scorer.score(scorer.identify(submissions(batch)))
        partials.write(scored.select("sample_id", "received_at", "margin", "prediction"), table, batch_id, newest)

    _run(stream, study.unlabelled_header, checkpoint, process)
    return partials.read(spark, table, "sample_id string, received_at timestamp, margin double, prediction double", newest)


def stream_merge_predictions(spark: SparkSession, data_dir: str, model_name: str = "gbt_top20_10i",
                             out_dir: str | None = None, folder: str | None = None,
                             pattern: str | None = None) -> DataFrame:
    """The table of current predictions per sample, kept while submissions arrive.

    Each submission is scored alone and counts once however often the stream is
    restarted; a copy that arrives later counts as one more submission.
    """
    study = Study(spark, data_dir)
    scorer = SubmissionScorer(study, model_name)
    checkpoint, table = _locations(spark, "stream_merge_predictions", out_dir)
    merge = partial(merge_contents, copies=F.sum)

    def process(batch: DataFrame, batch_id: int) -> None:
        partials.write(scorer.score(scorer.identify(submissions(batch))), table, batch_id, merge)

    _run(_stream_of(study, "expr_unlabelled", folder, pattern), study.unlabelled_header, checkpoint, process)
    return current_predictions(partials.read(spark, table, HISTORY_SCHEMA, merge))


def stream_expire_predictions(spark: SparkSession, data_dir: str, model_name: str = "gbt_top20_10i",
                              out_dir: str | None = None, folder: str | None = None,
                              pattern: str | None = None) -> DataFrame:
    """Current predictions per sample, without those whose submission is more than 90 days older than the latest one.

    A forgotten sample leaves the stream's state and is current again when it is
    sent again. Late submissions replace nothing newer.
    """
    study = Study(spark, data_dir)
    scorer = SubmissionScorer(study, model_name)
    checkpoint, _ = _locations(spark, "stream_expire_predictions", out_dir)
    header = matrix.header_rows(study.unlabelled).select(F.xxhash64("vals").alias("print")).first()["print"]
    stream = _stream_of(study, "expr_unlabelled", folder, pattern)
    other = (F.col("sample_id") == HEADER_ID) & (F.xxhash64("vals") != F.lit(header))
    checked = stream.where(F.when(other, F.raise_error(F.lit("a header row has arrived that differs from the matrix's header")).cast("boolean"))
                           .otherwise(F.lit(True)))
    scored = trees.score(expiry.row_features(submissions(checked), scorer.pos_map, scorer.index), scorer.ensemble)
    own = [F.when(F.col("features").isNotNull(), F.col(name)).alias(name) for name in ("margin", "prediction")]
    query = (expiry.keep_current(scored.select("sample_id", "received_at", *own)).writeStream.format("noop").outputMode("update")
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return expiry.current(spark, checkpoint)


# ------------------------------------------------------------ cluster moments

def _keep_row_scores(study: Study, table: str, checkpoint: str, folder: str | None,
                     pattern: str | None, after_batch=None) -> None:
    """Keep the cohort label and the cluster scores of every case or control row that arrives.

    A row's scores stay together, so a batch is written as it is read, without a
    shuffle. A row without any value still tells its sample's label.
    """
    pos_map = scoring.position_clusters(study.labelled_header, study.membership)
    stream = _stream_of(study, "expr_labelled", folder, pattern)

    def process(batch: DataFrame, batch_id: int) -> None:
        cohorts = matrix.data_rows(batch).where(F.col("diagnosis").isin(*COHORT_CODES))
        rows = matrix.spread(cohorts.select("sample_id", label_of(F.col("diagnosis")).alias("label"), "vals"))
        partials.write(scoring.row_scores(rows, pos_map, ["sample_id", "label"]), table, batch_id, lambda scored: scored)
        if after_batch is not None:
            after_batch(batch_id)

    _run(stream, study.labelled_header, checkpoint, process)


def kept_scores(spark: SparkSession, table: str) -> DataFrame:
    """(sample_id, label, cluster_id, score, n_values) of all samples so far that have no conflicting codes."""
    return _sample_scores(partials.read(spark, table, SCORES_SCHEMA, lambda scored: scored))


def _sample_scores(rows: DataFrame) -> DataFrame:
    conflicts = materialize(rows.groupBy("sample_id").agg(F.min("label").alias("lo"), F.max("label").alias("hi"))
                            .where(F.col("lo") != F.col("hi")).select("sample_id"))
    return scoring.add_up_samples(join_lookup(rows, conflicts, "sample_id", "left_anti"), ["sample_id", "label"], ["sample_id"])


def _count_batch(spark: SparkSession, table: str, moments: str, batch_id: int) -> None:
    """Keep the cluster moments that the newest rows of ``table`` add to ``moments``.

    A sample that was sent before is taken out as it counted then and counted
    anew with all its rows, so other samples' scores are not read again.
    """
    rows = partials.read(spark, table, f"{SCORES_SCHEMA}, batch bigint", lambda scored: scored)
    counted = [row["batch"] for row in partials.read(spark, moments, f"{MOMENTS_SCHEMA}, batch bigint", lambda parts: parts)
               .where(F.col("batch") != batch_id).select("batch").distinct().collect()]
    old = F.col("batch").isin(counted)
    new, earlier = rows.where(~old), rows.where(old)
    # Ids are read of all earlier batches, scores only of those that hold a sample sent again.
    again = materialize(join_lookup(earlier.select("sample_id", "batch"), new.select("sample_id").distinct(),
                                    "sample_id", "left_semi").distinct())
    batches = [row["batch"] for row in again.select("batch").distinct().collect()]
    if not batches:
        found = stats.cluster_moments(_sample_scores(new)).withColumn("times", F.lit(1))
    else:
        before = materialize(join_lookup(earlier.where(F.col("batch").isin(batches)), again.select("sample_id").distinct(),
                                         "sample_id", "left_semi").select(rows.columns))
        found = (stats.cluster_moments(_sample_scores(before)).withColumn("times", F.lit(-1))
                 .unionByName(stats.cluster_moments(_sample_scores(new.unionByName(before))).withColumn("times", F.lit(1))))
    partials.write(found, moments, batch_id, lambda parts: parts)


def stream_cluster_moments(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                           folder: str | None = None, pattern: str | None = None) -> DataFrame:
    """Per-cluster, per-cohort score moments kept current as labelled rows arrive."""
    study = Study(spark, data_dir)
    study.labelled_check
    checkpoint, table = _locations(spark, "stream_cluster_moments", out_dir)
    _keep_row_scores(study, table, checkpoint, folder, pattern)
    return stats.cohort_cluster_stats(kept_scores(spark, table))


def stream_rank_clusters(spark: SparkSession, data_dir: str, k: int = 20, out_dir: str | None = None,
                         folder: str | None = None, pattern: str | None = None) -> DataFrame:
    """Top-k cluster ranking kept current as labelled rows arrive; rewritten after each batch.

    A batch adds its samples to the moments of each cluster; scores of earlier
    batches are only read for samples that are sent again.
    """
    study = Study(spark, data_dir)
    study.labelled_check
    base = out_dir or work_dir(spark, "stream_rank_clusters")
    checkpoint, table, moments = f"{base}/checkpoint", f"{base}/table", f"{base}/moments"

    def ranking() -> DataFrame:
        merged = materialize(stats.merge_moments(partials.read(spark, moments, MOMENTS_SCHEMA, lambda parts: parts)))
        if merged.where("unsure").limit(1).count():
            return stats.top_k_clusters(stats.cluster_t_scores(kept_scores(spark, table)), k)
        return stats.top_k_clusters(stats.t_scores(merged), k)

    def after_batch(batch_id: int) -> None:
        _count_batch(spark, table, moments, batch_id)
        ranking().write.mode("overwrite").parquet(f"{base}/ranking")

    _keep_row_scores(study, table, checkpoint, folder, pattern, after_batch)
    return ranking()
