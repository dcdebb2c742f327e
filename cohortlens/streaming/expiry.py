"""Current predictions that are forgotten when they are too old, kept in Spark's own keyed state.

Each sample's state holds its newest scored submission and the time it was last
seen. The clock is the event-time watermark; an event-time timer drops the state
of a sample that was not seen for ``KEPT_DAYS``. The state store in the stream's
checkpoint is the only table of results, so it never grows with old samples.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ..functions.columns import is_finite, parse_number

KEPT_DAYS = 90
KEPT_MICROS = KEPT_DAYS * 24 * 3600 * 10 ** 6
STATE_SCHEMA = "seen long, received long, margin double, prediction double"


def row_features(rows: DataFrame, pos_map: DataFrame, index: DataFrame) -> DataFrame:
    """``rows`` with ``features``, the vector of that row's own cells; null without a value in any listed cluster.

    Needs no aggregate over the rows, so a stream keeps no state for it. The
    lookup is one row, as long as the genes of the listed clusters.
    """
    feeds = (index.join(pos_map, "cluster_id", "left").groupBy("idx")
             .agg(F.collect_list(F.when(F.col("pos").isNotNull(), F.struct("pos", "copies"))).alias("cells"))
             .agg(F.transform(F.array_sort(F.collect_list(F.struct("idx", "cells"))), lambda f: f["cells"]).alias("_feeds")))

    def part(feed):
        value = parse_number(F.get(F.col("vals"), feed["pos"]))
        return F.when(is_finite(value), feed["copies"] * value)

    def score(cells):
        parts = F.filter(F.transform(cells, part), lambda x: x.isNotNull())
        return F.when(F.size(parts) > 0, F.aggregate(parts, F.lit(0.0), lambda total, x: total + x))

    scored = rows.crossJoin(F.broadcast(feeds)).withColumn("_scores", F.transform("_feeds", score))
    filled = F.transform("_scores", lambda x: F.coalesce(x, F.lit(0.0)))
    return scored.withColumn("features", F.when(F.exists("_scores", lambda x: x.isNotNull()), filled)).drop("_feeds", "_scores")


def remember(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Keep a sample's newest scored submission (ties: larger margin), or forget the sample when its time is over."""
    if state.hasTimedOut:
        state.remove()
        return
    seen, *best = state.get if state.exists else (None, None, None, None)
    for frame in frames:
        latest = int(frame["received"].max())
        seen = latest if seen is None else max(seen, latest)
        scored = frame[frame["margin"].notna()]
        if len(scored):
            row = scored.sort_values(["received", "margin"]).iloc[-1]
            newest = [int(row["received"]), float(row["margin"]), float(row["prediction"])]
            best = newest if best[0] is None else max(best, newest)
    # The watermark lies KEPT_DAYS and a millisecond behind the clock. Rows may still
    # arrive that it passed since the last batch; no timer can be set for them.
    end = seen // 1000 + 1
    if end <= state.getCurrentWatermarkMs():
        if state.exists:
            state.remove()
        return
    state.update((seen, *best))
    state.setTimeoutTimestamp(end)
    yield pd.DataFrame({"sample_id": [key[0]]})


def keep_current(scored: DataFrame) -> DataFrame:
    """The stream of touched samples for submissions (sample_id, received_at, margin, prediction), scored or not."""
    rows = scored.select("sample_id", "received_at", F.unix_micros("received_at").alias("received"), "margin", "prediction")
    return (rows.withWatermark("received_at", f"{KEPT_DAYS * 24} hours 1 millisecond").groupBy("sample_id")
            .applyInPandasWithState(remember, "sample_id string", STATE_SCHEMA, "update", GroupStateTimeout.EventTimeTimeout))


def current(spark: SparkSession, checkpoint: str) -> DataFrame:
    """sample_id, received_at, prediction and expires_at of the samples whose newest scored submission is not stale."""
    state = spark.read.format("statestore").load(checkpoint).select("key.sample_id", "value.groupState.*")
    clock = state.agg(F.max("seen").alias("clock"))
    return (state.join(F.broadcast(clock), F.col("clock") - F.col("received") <= KEPT_MICROS)
            .select("sample_id", F.timestamp_micros("received").alias("received_at"), "prediction",
                    F.timestamp_micros(F.col("received") + KEPT_MICROS).alias("expires_at")))
