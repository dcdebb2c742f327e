"""Language identification: multinomial naive Bayes over hashed character n-grams.

Counts per language are gathered by Spark from a bounded sample of labelled
documents. The matrix of log-probabilities is small and of fixed height, so it
travels to every task, where numpy scores whole batches of texts at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.texts import batches, text_column, with_struct

BUCKETS = 1 << 15
ORDERS = (1, 2, 3)
# Labelled documents learned from, per language, and the longest of them.
SAMPLE_DOCUMENTS = 1500
SAMPLE_CHARS = 50_000


@dataclass
class Model:
    languages: list[str]
    log_prob: np.ndarray  # n-gram bucket by language, with a last row of zeros
    prior: np.ndarray


def grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of every n-gram, one row per order, and the text of every position; BUCKETS where a text ends early."""
    lowered = [text.lower() + " " for text in texts]
    of = np.repeat(np.arange(len(texts)), [len(text) for text in lowered])
    chars = np.frombuffer("".join(lowered).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    rows, value = [], np.zeros(len(chars), np.uint64)
    for n in range(1, max(ORDERS) + 1):
        value = value[:len(chars) - n + 1] * np.uint64(0x9E3779B97F4A7C15) + chars[n - 1:]
        if n in ORDERS:
            mixed = (value ^ (value >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            row = np.full(len(chars), BUCKETS, np.int64)
            row[:len(value)] = np.where(of[:len(value)] == of[n - 1:], (mixed >> np.uint64(49)).astype(np.int64), BUCKETS)
            rows.append(row)
    return np.stack(rows), of


def train(docs: DataFrame, learn: Column) -> Model:
    """Fit on a sample of the rows of ``docs`` where ``learn`` holds and ``lang`` is set.

    At most about SAMPLE_DOCUMENTS per language are used, chosen by a hash of
    doc_id, and no text longer than SAMPLE_CHARS.
    """
    labelled = docs.where(learn & F.col("lang").isNotNull() & (F.length("text") <= SAMPLE_CHARS))
    sizes = docs.where(learn & F.col("lang").isNotNull()).groupBy("lang").count().collect()
    if not sizes:
        return Model([], np.zeros((BUCKETS + 1, 0)), np.zeros(0))
    languages = sorted(row["lang"] for row in sizes)
    share = F.element_at(F.create_map(*[F.lit(x) for row in sizes for x in (row["lang"], SAMPLE_DOCUMENTS / row["count"])]),
                         F.col("lang"))
    sample = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000).select("lang", "text")

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for lang, rows in frame.groupby("lang"):
                total = sum(np.bincount(grams(part)[0].ravel(), minlength=BUCKETS + 1) for part in batches(rows["text"].tolist()))
                seen = np.flatnonzero(total[:BUCKETS])
                yield pd.DataFrame({"lang": lang, "bucket": seen, "n": total[seen]})

    counts = np.full((BUCKETS + 1, len(languages)), 0.5)
    for row in (sample.mapInPandas(count, "lang string, bucket int, n long")
                .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toLocalIterator()):
        counts[row["bucket"], languages.index(row["lang"])] += row["n"]
    log_prob = np.log(counts / counts[:BUCKETS].sum(axis=0))
    log_prob[BUCKETS] = 0
    found = {row["lang"]: row["count"] for row in sizes}
    prior = np.log(np.array([found[lang] for lang in languages]) / sum(found.values()))
    return Model(languages, log_prob.astype(np.float32), prior)


def score(model: Model, texts: list[str]) -> pd.DataFrame:
    """Most probable language and its posterior probability for every text."""
    buckets, of = grams(texts)
    total = np.tile(model.prior, (len(texts), 1))
    starts = np.searchsorted(of, np.arange(len(texts)))
    for row in buckets:
        total += np.add.reduceat(model.log_prob[row], starts, axis=0, dtype=np.float64)
    best = total.argmax(axis=1)
    certainty = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
    lettered = np.array([any(map(str.isalpha, text)) for text in texts])
    return pd.DataFrame({"lang_pred": np.where(lettered, np.array(model.languages, object)[best], "und"),
                         "score": np.where(lettered, certainty, 0.0)})


def identify(docs: DataFrame, model: Model, keep: list[str] | None = None) -> DataFrame:
    """``keep`` columns (default: doc_id) with lang_pred and score (0 to 1) per document.

    The language is ``und``, with score 0, where the text is null or has no
    letter, or where nothing could be learned. Only the text decides.
    """
    if not model.languages:
        return docs.select(*(keep or ["doc_id"]), F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        return lambda texts: score(shared.value, texts)

    return with_struct(docs, text_column(make, "lang_pred string, score double")("text"), keep or ["doc_id"])
