"""Spark helpers that several corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakehop.session import new_run_folder, ship_package

#: A side of a join is broadcast only when it was measured to be at most this large.
BROADCAST_BYTES = 32 << 20


def map_batches(df: DataFrame, function, schema) -> DataFrame:
    """df.mapInArrow, for functions of this package."""
    ship_package(df.sparkSession)
    return df.mapInArrow(function, schema)


def saved(df: DataFrame, name: str) -> DataFrame:
    """The frame written to the shared work folder and read back.

    Later steps then start from files that outlive any executor, and what made them runs
    once.
    """
    path = new_run_folder(df.sparkSession, f"llm/{name}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_within(df: DataFrame, row_bytes: int | Column, limit: int = BROADCAST_BYTES) -> DataFrame:
    """A saved frame, marked for broadcast if its rows take at most limit bytes.

    row_bytes is what a row takes, or a column that says it. Beyond the limit the frame is
    returned as it is, and Spark joins by a shuffle.
    """
    size = F.lit(row_bytes) if isinstance(row_bytes, int) else row_bytes
    return F.broadcast(df) if (df.agg(F.sum(size)).first()[0] or 0) <= limit else df


def text_column(df: DataFrame, text: str):
    """The text as a string, empty where it is null."""
    return F.coalesce(df[text].cast("string"), F.lit(""))
