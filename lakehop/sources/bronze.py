"""Bronze tables: every topic record unchanged plus its UTC partition date."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakehop.functions import kafka_date
from lakehop.schemas import BRONZE, BRONZE_COLUMNS, BRONZE_PARTITION


def to_bronze(envelope: DataFrame) -> DataFrame:
    """Add kafka_date, the UTC date of the record timestamp; nothing else changes."""
    return envelope.withColumn(BRONZE_PARTITION, kafka_date("timestamp")).select(*BRONZE_COLUMNS)


def land_bronze_batch(envelope: DataFrame, path: str, mode: str = "append") -> None:
    """Write records as a bronze table partitioned by date in one batch job.

    Rows are rebalanced on the date so each task writes few, large files per date.
    """
    (to_bronze(envelope).hint("rebalance", BRONZE_PARTITION)
     .write.mode(mode).partitionBy(BRONZE_PARTITION).parquet(path))


def bronze_batch(spark: SparkSession, path: str) -> DataFrame:
    """A bronze table as a batch DataFrame with its declared schema."""
    return spark.read.schema(BRONZE).parquet(path)


def bronze_stream(spark: SparkSession, path: str, *, max_bytes_per_trigger: int | None = None,
                  max_files_per_trigger: int | None = None,
                  starting_timestamp: dt.datetime | None = None,
                  options: dict[str, str] | None = None) -> DataFrame:
    """Newly appended bronze rows as a stream.

    With ``starting_timestamp`` only files committed at or after that time are read: the
    commit time of a bronze file is its modification time, so late records inside later
    commits are read and records committed earlier are skipped whatever their timestamp.
    """
    reader = spark.readStream.schema(BRONZE)
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    if max_bytes_per_trigger is not None:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    df = reader.parquet(path)
    if starting_timestamp is not None:
        df = (df.where(F.col("_metadata.file_modification_time") >= F.lit(starting_timestamp))
              .select(*BRONZE_COLUMNS))
    return df


def bronze_date_range(spark: SparkSession, path: str, start: dt.date, end: dt.date) -> DataFrame:
    """Bronze rows whose partition date lies in [start, end]; only those folders are read."""
    return bronze_batch(spark, path).where(F.col(BRONZE_PARTITION).between(
        F.lit(start), F.lit(end)))
