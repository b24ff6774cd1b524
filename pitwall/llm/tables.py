"""Helpers shared by the text operators: table access, word splitting and Arrow batches."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from pitwall.session import shared_root

# A word is a run of bytes other than the six ASCII blanks (space, tab to
# carriage return). ``bytes.split()`` splits at exactly these.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One landed text table."""
    return spark.read.parquet(os.path.join(root, f"{name}.parquet"))


def split_words(text: bytes | None) -> list[bytes]:
    """The words of a text in UTF-8; a missing text has none."""
    return text.split() if text else []


def as_bytes(name: str = "text"):
    """A text column as its UTF-8 bytes, which Python reads without decoding."""
    return F.col(name).cast("binary").alias(name)


def map_arrow(df: DataFrame, make: Callable[[pa.RecordBatch], dict[str, object]], schema: str) -> DataFrame:
    """Apply ``make`` to every Arrow batch of ``df``; it returns one list or array per column of ``schema``."""
    fields = df.sparkSession.createDataFrame([], schema).schema
    arrow = to_arrow_schema(fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = make(batch)
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[f.name], type=f.type) if not isinstance(columns[f.name], pa.Array)
                 else columns[f.name] for f in arrow], schema=arrow)

    return df.mapInArrow(run, fields)


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the session's shared checkpoint folder, so that later
    reads neither repeat the work nor depend on any executor."""
    shared_root(df.sparkSession)
    return df.checkpoint()
