"""Helpers shared by the text operators: table access and Arrow-batched text functions."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Characters handed to a vectorised text function at once; bounds a task's memory.
BATCH_CHARS = 2_000_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def batches(texts: list[str], limit: int = BATCH_CHARS) -> Iterator[list[str]]:
    """Consecutive runs of ``texts`` of about ``limit`` characters; a longer text stands alone."""
    run, size = [], 0
    for text in texts:
        if run and size + len(text) > limit:
            yield run
            run, size = [], 0
        run.append(text)
        size += len(text)
    if run:
        yield run


def text_column(make: Callable[[], Callable[[list[str]], pd.DataFrame]], schema: str) -> Callable[[Column], Column]:
    """A column function that maps whole texts to a struct of ``schema``.

    ``make`` runs once per task and returns the function that turns a list of
    texts into a frame with one row per text. A null text counts as empty. Only
    the text column travels to Python, so other columns keep their names and
    types whatever they are.
    """
    fields = [part.strip().split(" ")[0] for part in schema.split(", ")]

    @F.pandas_udf(schema)
    def run(columns: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        work = make()
        for column in columns:
            texts = [text if isinstance(text, str) else "" for text in column]
            frames = [work(part) for part in batches(texts)]
            yield (pd.concat(frames, ignore_index=True) if frames else pd.DataFrame(columns=fields))[fields]

    return run.asNondeterministic()


def with_struct(frame: DataFrame, struct: Column, keep: list[str]) -> DataFrame:
    """``keep`` columns followed by the fields of ``struct``, computed once per row.

    A field takes the place of a kept column of the same name.
    """
    made = frame.select(struct.alias("made")).schema["made"].dataType.names
    keep = [name for name in keep if name.lower() not in made]
    own = F.struct(*keep) if keep else F.struct(F.lit(None).alias("none"))
    return frame.select(own.alias("own"), struct.alias("made")).select(
        *[F.col("own").getField(name).alias(name) for name in keep], "made.*")
