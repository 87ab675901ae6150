"""Batch views of the bronze layer: freshness, inspection, volume, keys and quality."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakehop.functions import is_document
from lakehop.operators import offsets, quality, rollups
from lakehop.operators.drift import field_drift
from lakehop.operators.transform import silver_transform
from lakehop.plans.inputs import Inputs
from lakehop.plans.weather import CLOCK, WEATHER_SILVER_TABLE, WEATHER_STAGING_TOPIC, WEATHER_TOPIC, silver_settings
from lakehop.session import new_run_folder
from lakehop.sources import bronze_date_range as scan_date_range
from lakehop.sources import to_bronze

DIGITS_TOPIC = "digits_prd_v1"
#: Where the payload schemas of the topics lie.
PAYLOAD_SCHEMAS = {WEATHER_TOPIC: "/lake/conf/prd/schema/weather_v1_schema.json",
                   "forecast_prd_v1": "/lake/conf/prd/schema/forecast_v1_schema.json"}


def bronze_freshness(spark: SparkSession, data_dir: str, as_of: dt.datetime = CLOCK) -> DataFrame:
    """Per topic: the given clock, the newest record time landed and the lag."""
    return rollups.freshness(Inputs(spark, data_dir).bronze(), as_of)


def latest_rows(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k newest records of the weather topic."""
    return (rollups.newest_records(Inputs(spark, data_dir).bronze(WEATHER_TOPIC), k)
            .select("topic", "partition", "offset", "timestamp", "key", "value"))


def preview(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Any k bronze rows, for a look at the data."""
    return Inputs(spark, data_dir).bronze().limit(k)


def bronze_date_range(spark: SparkSession, data_dir: str, start: dt.date = dt.date(2024, 3, 10),
                      end: dt.date = dt.date(2024, 3, 12), bronze_path: str | None = None) -> DataFrame:
    """Bronze rows of all topics whose partition date lies in [start, end].

    Of a bronze table only the matching kafka_date folders are read; without one, the
    topic records are filtered by their time in the scan.
    """
    inputs = Inputs(spark, data_dir)
    if bronze_path is None:
        after = end + dt.timedelta(days=1)
        return to_bronze(inputs.records().where(
            (F.col("timestamp") >= F.lit(start).cast("timestamp"))
            & (F.col("timestamp") < F.lit(after).cast("timestamp"))))
    return scan_date_range(spark, bronze_path, start, end)


def message_decode(spark: SparkSession, data_dir: str, topic: str = DIGITS_TOPIC) -> DataFrame:
    """A topic read from its first offset, each value decoded as a {data} document."""
    records = Inputs(spark, data_dir).records(topic)
    text = F.col("value").cast("string")
    data = F.when(is_document(text), F.from_json(text, "data string").getField("data"))
    return records.select("partition", "offset", "timestamp", data.alias("data"))


def message_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per header entry with its position, all topics."""
    return rollups.header_entries(Inputs(spark, data_dir).bronze())


def topic_volume_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily rows, distinct records, key-less rows and payload bytes per topic."""
    return rollups.topic_volume(Inputs(spark, data_dir).bronze())


def approx_key_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct keys per topic and day."""
    return rollups.approx_keys(Inputs(spark, data_dir).bronze())


def station_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per weather station: records, time span and partitions used."""
    per_key = rollups.key_activity(Inputs(spark, data_dir).records(WEATHER_TOPIC))
    return per_key.select(F.col("key").cast("string").alias("station_key"), "records",
                          "first_timestamp", "last_timestamp", "partitions")


def partition_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per topic partition and its share of the topic."""
    return rollups.partition_skew(Inputs(spark, data_dir).records())


def top_keys(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The busiest message keys of each topic."""
    return rollups.top_keys(Inputs(spark, data_dir).records(), k)


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic positions delivered more than once."""
    return quality.duplicate_deliveries(Inputs(spark, data_dir).records())


def producer_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records repeating the previous record of their partition byte for byte."""
    return offsets.producer_retries(Inputs(spark, data_dir).records())


def payload_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fields that weather and forecast messages really have, by path and JSON type, and whether the
    declared schemas know them; what they don't know becomes NULL in silver."""
    inputs = Inputs(spark, data_dir)
    schemas = {topic: inputs.schema(path) for topic, path in PAYLOAD_SCHEMAS.items()}
    return field_drift(offsets.distinct_records(inputs.records(*schemas)), schemas)


def bad_payload_quarantine(spark: SparkSession, data_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Weather records whose payload cannot be parsed, with the reason, in a quarantine table.

    The others go on to silver unchanged, in a table beside it. Each value is judged once: one pass writes
    both kinds of records apart.
    """
    inputs = Inputs(spark, data_dir)
    folder = new_run_folder(spark, "bad_payload_quarantine")
    judged = quality.with_problem(inputs.bronze(WEATHER_TOPIC, WEATHER_STAGING_TOPIC))
    judged = judged.withColumn("bad", F.col("reason").isNotNull().cast("int"))
    judged.hint("rebalance", "bad").write.partitionBy("bad").parquet(f"{folder}/judged")
    judged = spark.read.schema(judged.schema).parquet(f"{folder}/judged")
    settings = silver_settings(inputs, WEATHER_SILVER_TABLE)
    good = silver_transform(judged.where("bad = 0"), *inputs.spec_and_schema(settings.spec_path, settings.schema_path))
    good.write.parquet(f"{folder}/silver")
    bad = offsets.distinct_records(judged.where("bad = 1")).select("topic", "partition", "offset", "reason", "value")
    path = quarantine_path or f"{folder}/quarantine"
    bad.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def quarantine_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily count of distinct weather records that cannot be parsed, per topic and
    reason, to watch producer health over time."""
    bad = quality.bad_payloads(Inputs(spark, data_dir).bronze(WEATHER_TOPIC, WEATHER_STAGING_TOPIC))
    return (bad.groupBy("topic", "kafka_date", "reason").agg(F.count(F.lit(1)).alias("records")))


# DuckDB statements of what the bronze jobs return, over the input tables as views.

_BRONZE_SQL = """SELECT *, CAST(timezone('UTC', "timestamp") AS DATE) AS kafka_date FROM topic_messages"""

BRONZE_FRESHNESS_SQL = """
SELECT topic, TIMESTAMPTZ '2024-05-01 00:00:00+00' AS as_of, max("timestamp") AS latest_timestamp,
       (epoch_us(TIMESTAMPTZ '2024-05-01 00:00:00+00') - epoch_us(max("timestamp"))) / 1e6 AS lag_seconds
FROM topic_messages GROUP BY topic
"""

LATEST_ROWS_SQL = """
SELECT topic, "partition", "offset", "timestamp", "key", "value" FROM topic_messages
WHERE topic = 'weather_prd_v1' ORDER BY "timestamp" DESC, "partition" ASC, "offset" DESC LIMIT 10
"""

BRONZE_DATE_RANGE_SQL = f"""
SELECT * FROM ({_BRONZE_SQL}) WHERE kafka_date BETWEEN DATE '2024-03-10' AND DATE '2024-03-12'
"""

MESSAGE_DECODE_SQL = """
WITH raw AS (SELECT *, TRY(decode("value")) AS txt FROM topic_messages WHERE topic = 'digits_prd_v1')
SELECT "partition", "offset", "timestamp",
       CASE WHEN json_valid(txt) AND json_type(txt) = 'OBJECT' THEN json_extract_string(txt, '$.data') END AS data
FROM raw
"""

MESSAGE_HEADERS_SQL = """
WITH h AS (
  SELECT topic, "partition", "offset", UNNEST(range(len(headers))) AS header_pos, UNNEST(headers) AS e
  FROM topic_messages WHERE headers IS NOT NULL AND len(headers) > 0
)
SELECT topic, "partition", "offset", CAST(header_pos AS INTEGER) AS header_pos,
       e['key'] AS header_key, e['value'] AS header_value FROM h
"""

TOPIC_VOLUME_DAILY_SQL = f"""
SELECT topic, kafka_date, count(*) AS "rows",
       count(DISTINCT struct_pack(p := "partition", o := "offset")) AS distinct_records,
       count(*) FILTER (WHERE "key" IS NULL) AS null_keys,
       sum(coalesce(octet_length("value"), 0)) AS value_bytes
FROM ({_BRONZE_SQL}) GROUP BY topic, kafka_date
"""

STATION_ACTIVITY_SQL = """
WITH d AS (SELECT DISTINCT "key", "partition", "offset", "timestamp" FROM topic_messages
           WHERE topic = 'weather_prd_v1' AND "key" IS NOT NULL)
SELECT decode("key") AS station_key, count(*) AS records, min("timestamp") AS first_timestamp,
       max("timestamp") AS last_timestamp, count(DISTINCT "partition") AS partitions
FROM d GROUP BY "key"
"""

PARTITION_SKEW_SQL = """
WITH p AS (SELECT topic, "partition", count(DISTINCT "offset") AS records FROM topic_messages GROUP BY ALL)
SELECT topic, "partition", records, records / sum(records) OVER (PARTITION BY topic) AS share FROM p
"""

TOP_KEYS_SQL = """
WITH c AS (SELECT topic, "key", count(DISTINCT struct_pack(p := "partition", o := "offset")) AS records
           FROM topic_messages WHERE "key" IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY topic ORDER BY records DESC, "key" ASC) AS rank FROM c)
SELECT topic, CAST(rank AS INTEGER) AS rank, "key", records FROM r WHERE rank <= 5
"""

DUPLICATE_DELIVERIES_SQL = """
SELECT topic, "partition", "offset", count(*) AS copies FROM topic_messages
GROUP BY ALL HAVING count(*) >= 2
"""

PRODUCER_RETRIES_SQL = """
WITH d AS (SELECT DISTINCT topic, "partition", "offset", "key", "value" FROM topic_messages),
w AS (SELECT *, lag("offset") OVER p AS prev_offset, lag("key") OVER p AS prev_key,
             lag("value") OVER p AS prev_value
      FROM d WINDOW p AS (PARTITION BY topic, "partition" ORDER BY "offset"))
SELECT topic, "partition", "offset", prev_offset AS previous_offset FROM w
WHERE "key" IS NOT NULL AND "value" IS NOT NULL AND "key" = prev_key AND "value" = prev_value
"""

QUARANTINE_DAILY_SQL = """
WITH d AS (SELECT DISTINCT topic, "partition", "offset", "timestamp", "value" FROM topic_messages
           WHERE topic IN ('weather_prd_v1', 'weather_stg_v1')),
t AS (SELECT *, TRY(decode("value")) AS txt FROM d),
r AS (SELECT topic, CAST(timezone('UTC', "timestamp") AS DATE) AS kafka_date,
        CASE WHEN "value" IS NULL THEN 'null_value'
             WHEN octet_length("value") = 0 THEN 'empty_value'
             WHEN txt IS NULL THEN 'invalid_utf8'
             WHEN NOT json_valid(txt) THEN 'invalid_json'
             WHEN json_type(txt) <> 'OBJECT' OR coalesce(json_type(txt, '$.data'), '') <> 'OBJECT'
               THEN 'no_data_object' END AS reason
      FROM t)
SELECT topic, kafka_date, reason, count(*) AS records FROM r WHERE reason IS NOT NULL GROUP BY ALL
"""

BAD_PAYLOAD_QUARANTINE_SQL = """
WITH d AS (SELECT DISTINCT topic, "partition", "offset", "value" FROM topic_messages
           WHERE topic IN ('weather_prd_v1', 'weather_stg_v1')),
t AS (SELECT *, TRY(decode("value")) AS txt FROM d),
r AS (SELECT topic, "partition", "offset", "value",
        CASE WHEN "value" IS NULL THEN 'null_value'
             WHEN octet_length("value") = 0 THEN 'empty_value'
             WHEN txt IS NULL THEN 'invalid_utf8'
             WHEN NOT json_valid(txt) THEN 'invalid_json'
             WHEN json_type(txt) <> 'OBJECT' OR coalesce(json_type(txt, '$.data'), '') <> 'OBJECT'
               THEN 'no_data_object' END AS reason
      FROM t)
SELECT topic, "partition", "offset", reason, "value" FROM r WHERE reason IS NOT NULL
"""
