"""A quality classifier made of two compression dictionaries.

One Zstandard dictionary is built from good and one from bad labelled text. A
text that compresses better with the first is more like the good ones: the
difference of its compressed sizes, per byte, becomes a probability through a
logistic curve fitted on labelled texts that neither dictionary has seen.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.texts import text_column, with_struct

DICTIONARY_BYTES = 65536
# Texts are compressed piece by piece, so that a long one cannot become its own dictionary.
PIECE_BYTES = 512
LEVEL = 3
# Labelled documents learned from, per class, and the longest of them.
SAMPLE_DOCUMENTS = 2500
SAMPLE_CHARS = 50_000


@dataclass
class Model:
    good: bytes
    bad: bytes
    slope: float
    offset: float


def pieces(text: str) -> list[bytes]:
    data = text.encode("utf-8", "surrogatepass")
    return [data[i:i + PIECE_BYTES] for i in range(0, len(data), PIECE_BYTES)]


def margins(texts: list[str], good: bytes, bad: bytes) -> np.ndarray:
    """Bytes saved by the good dictionary against the bad one, per byte of each text."""
    packers = [zstandard.ZstdCompressor(
        level=LEVEL, dict_data=zstandard.ZstdCompressionDict(words), write_checksum=False, write_content_size=False,
        write_dict_id=False).compress for words in (bad, good)]
    result = np.zeros(len(texts))
    for i, text in enumerate(texts):
        if parts := pieces(text):
            with_bad, with_good = (sum(len(pack(part)) for part in parts) for pack in packers)
            result[i] = (with_bad - with_good) / sum(map(len, parts))
    return result


def logistic(margin: np.ndarray, label: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the probability of label 1, by Newton's method with a little shrinkage."""
    design, weight = np.stack([margin * 100, np.ones_like(margin)], axis=1), np.zeros(2)
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(design @ weight, -30, 30)))
        curve = (design * (chance * (1 - chance))[:, None]).T @ design + 0.1 * np.eye(2)
        weight += np.linalg.solve(curve, design.T @ (label - chance) - 0.1 * weight)
    return float(weight[0] * 100), float(weight[1])


def dictionary(texts: list[str]) -> bytes:
    """A dictionary of the common parts of ``texts``; their plain ends where they are too few to find any."""
    samples = [part for text in texts for part in pieces(text)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-DICTIONARY_BYTES:]


def train(docs: DataFrame, labels: DataFrame, learn: Column) -> Model:
    """Fit on a sample of the labelled rows for which ``learn``, a condition on doc_id, holds.

    At most SAMPLE_DOCUMENTS per class are used, in the order of a hash of
    doc_id; texts longer than SAMPLE_CHARS are passed over.
    """
    def sample(quality: int) -> DataFrame:
        return (labels.where(learn & (F.col("quality") == quality)).select("doc_id", "quality")
                .orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCUMENTS))

    chosen = sample(0).union(sample(1)).dropDuplicates(["doc_id"])
    rows = (docs.where(F.length("text") <= SAMPLE_CHARS).select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .select("doc_id", "quality", "text").toPandas().sort_values("doc_id"))
    # Half of each class makes the dictionaries, the other half the curve.
    half = rows.groupby("quality").cumcount() % 2
    texts = {(q, h): rows["text"][(rows["quality"] == q) & (half == h)].tolist() for q in (0, 1) for h in (0, 1)}
    good, bad = dictionary(texts[1, 0]), dictionary(texts[0, 0])
    labelled = np.repeat([0.0, 1.0], [len(texts[0, 1]), len(texts[1, 1])])
    return Model(good, bad, *logistic(margins(texts[0, 1] + texts[1, 1], good, bad), labelled))


def rate(docs: DataFrame, model: Model, threshold: float = 0.7, keep: list[str] | None = None) -> DataFrame:
    """``keep`` columns (default: doc_id) with score (0 to 1, higher is better) and predicted (1 or 0).

    A null or empty text saves nothing with either dictionary and gets the
    score of an undecided text. Repeated rows stay repeated.
    """
    def make():
        def work(texts: list[str]) -> pd.DataFrame:
            power = model.slope * margins(texts, model.good, model.bad) + model.offset
            score = 1 / (1 + np.exp(-np.clip(power, -700, 700)))
            return pd.DataFrame({"score": score, "predicted": (score >= threshold).astype(np.int32)})
        return work

    return with_struct(docs, text_column(make, "score double, predicted int")("text"), keep or ["doc_id"])
