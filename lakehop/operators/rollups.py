"""Rollups and freshness views over bronze and silver rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakehop.functions import decimal_int, micros_between, unit_int
from lakehop.operators.offsets import TP, TPO


def weather_rollup(silver: DataFrame, location: str) -> DataFrame:
    """One location's readings per record timestamp: the text maximum of temperature
    ('9' beats '100') and integer maxima of precipitation, humidity and wind."""
    return (silver.where(F.col("location") == F.lit(location))
            .groupBy("kafka_timestamp").agg(
                F.max("temperature").alias("temperature"),
                F.max(unit_int("precipitation", "%")).alias("precipitation"),
                F.max(unit_int("humidiy", "%")).alias("humidity"),
                F.max(unit_int("wind", " mph")).alias("wind")))


def weather_daily_rollup(silver: DataFrame) -> DataFrame:
    """Per location and day: text and numeric maximum temperature side by side, maxima
    of precipitation, humidity and wind, and the number of readings."""
    return (silver.where(F.col("location").isNotNull())
            .groupBy("location", "kafka_date").agg(
                F.max("temperature").alias("temperature_text_max"),
                F.max(decimal_int("temperature")).alias("temperature_max"),
                F.max(unit_int("precipitation", "%")).alias("precipitation_max"),
                F.max(unit_int("humidiy", "%")).alias("humidity_max"),
                F.max(unit_int("wind", " mph")).alias("wind_mph_max"),
                F.count(F.lit(1)).alias("readings")))


def top_distinct_values(df: DataFrame, column: str, k: int) -> list:
    """Scalar subqueries for the k greatest distinct values of a column, greatest first.

    Each is one global maximum below the previous, so no step shuffles the rows.
    """
    values = []
    for _ in range(k):
        rows = df.select(column).where(F.col(column).isNotNull())
        if values:
            rows = rows.where(F.col(column) < values[-1])
        values.append(rows.agg(F.max(column)).scalar())
    return values


def temperature_series(silver: DataFrame, k: int = 2) -> DataFrame:
    """Text maximum of temperature for the k newest record timestamps, newest first."""
    newest = top_distinct_values(silver, "kafka_timestamp", k)
    oldest = F.coalesce(*reversed(newest))
    return (silver.where(F.col("kafka_timestamp") >= oldest)
            .groupBy("kafka_timestamp").agg(F.max("temperature").alias("temperature"))
            .orderBy(F.col("kafka_timestamp").desc()))


def freshness(bronze: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Per topic: the clock time given, the newest record time and the lag in seconds."""
    clock = F.lit(as_of).cast("timestamp")
    return (bronze.groupBy("topic").agg(F.max("timestamp").alias("latest_timestamp"))
            .select("topic", clock.alias("as_of"), "latest_timestamp",
                    (micros_between(clock, F.col("latest_timestamp")) / 1e6).alias("lag_seconds")))


def latest_reading(silver: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Newest reading per location and the minutes since it arrived."""
    clock = F.lit(as_of).cast("timestamp")
    reading = F.struct("temperature", "humidiy", "wind")
    return (silver.where(F.col("location").isNotNull())
            .groupBy("location").agg(F.max("kafka_timestamp").alias("latest_timestamp"),
                                     F.max_by(reading, "kafka_timestamp").alias("r"))
            .select("location", "latest_timestamp", "r.temperature", "r.humidiy", "r.wind",
                    (micros_between(clock, F.col("latest_timestamp")) / 6e7).alias("minutes_since")))


def recent_readings(silver: DataFrame, location: str, as_of: dt.datetime,
                    minutes: int = 60) -> DataFrame:
    """Readings of one location after as_of minus the window; later rows are kept."""
    since = F.lit(as_of).cast("timestamp") - F.expr(f"INTERVAL {int(minutes)} MINUTES")
    return silver.where((F.col("kafka_timestamp") > since) & (F.col("location") == F.lit(location)))


def silences(records: DataFrame, key: str, time: str, hours: int) -> DataFrame:
    """The times in which a key had no record for more than some hours: key, silent_from, silent_until, hours.

    A key silent until the newest record of all has no silent_until. Records less than that many hours
    apart enclose no silence, so only the first and last record of each such stretch are ordered, not all
    records of a busy key.
    """
    length = hours * 3_600_000_000
    ends = records.groupBy(key, F.floor(F.unix_micros(time) / length).alias("_stretch")).agg(
        F.min(time).alias("_first"), F.max(time).alias("_last"))
    following = F.lead("_first").over(Window.partitionBy(key).orderBy("_stretch"))
    newest = records.agg(F.max(time)).scalar()
    pause = micros_between(F.coalesce("silent_until", newest), F.col("silent_from"))
    return (ends.select(key, F.col("_last").alias("silent_from"), following.alias("silent_until"))
            .withColumn("_pause", pause).where(F.col("_pause") > length)
            .select(key, "silent_from", "silent_until", (F.col("_pause") / 3.6e9).alias("hours")))


def newest_records(bronze: DataFrame, k: int = 10) -> DataFrame:
    """The k newest records: timestamp descending, partition ascending, offset descending."""
    return (bronze.orderBy(F.col("timestamp").desc(), F.col("partition").asc(), F.col("offset").desc())
            .limit(k))


def topic_volume(bronze: DataFrame) -> DataFrame:
    """Daily rows, distinct records, key-less rows and payload bytes per topic.

    Copies share their date, so a first aggregation per record position removes them and
    a second one per day combines, both with map-side partial aggregation.
    """
    per_record = bronze.groupBy("topic", "kafka_date", "partition", "offset").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("key").isNull()).alias("null_keys"),
        F.sum(F.coalesce(F.length("value"), F.lit(0))).alias("bytes"))
    return per_record.groupBy("topic", "kafka_date").agg(
        F.sum("n").alias("rows"), F.count(F.lit(1)).alias("distinct_records"),
        F.sum("null_keys").alias("null_keys"), F.sum("bytes").cast("bigint").alias("value_bytes"))


def approx_keys(bronze: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-NULL keys per topic and day (HyperLogLog++, ~1% error)."""
    return (bronze.groupBy("topic", "kafka_date")
            .agg(F.approx_count_distinct("key", rsd).cast("double").alias("estimated_keys")))


def key_activity(records: DataFrame) -> DataFrame:
    """Per key: distinct records, first and last timestamp and partitions used.

    Copies of a record are merged first, then the records of each partition, so a hot key
    is combined map-side."""
    distinct = (records.where(F.col("key").isNotNull()).groupBy("topic", "key", "partition", "offset")
                .agg(F.min("timestamp").alias("timestamp")))
    per_part = (distinct.groupBy("key", "partition").agg(
                    F.count(F.lit(1)).alias("n"), F.min("timestamp").alias("lo"),
                    F.max("timestamp").alias("hi")))
    return per_part.groupBy("key").agg(
        F.sum("n").alias("records"), F.min("lo").alias("first_timestamp"),
        F.max("hi").alias("last_timestamp"), F.count(F.lit(1)).alias("partitions"))


def partition_skew(records: DataFrame) -> DataFrame:
    """Distinct records per topic partition and each partition's share of its topic."""
    per = records.select(*TPO).distinct().groupBy(*TP).agg(F.count(F.lit(1)).alias("records"))
    total = F.sum("records").over(Window.partitionBy("topic"))
    return per.select("topic", "partition", "records", (F.col("records") / total).alias("share"))


def top_keys(records: DataFrame, k: int = 5) -> DataFrame:
    """The k keys with most distinct records per topic; ties by key bytes ascending."""
    counts = (records.where(F.col("key").isNotNull()).select("key", *TPO).distinct()
              .groupBy("topic", "key").agg(F.count(F.lit(1)).alias("records")))
    w = Window.partitionBy("topic").orderBy(F.col("records").desc(), F.col("key").asc())
    return (counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("topic", "rank", "key", "records"))


def header_entries(bronze: DataFrame) -> DataFrame:
    """One row per header entry with its zero-based position."""
    return bronze.select("topic", "partition", "offset",
                         F.posexplode("headers").alias("header_pos", "h")).select(
        "topic", "partition", "offset", "header_pos",
        F.col("h.key").alias("header_key"), F.col("h.value").alias("header_value"))
