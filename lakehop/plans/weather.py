"""Weather silver rows and the rollups, freshness and quality views built on them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakehop.operators import quality, rollups
from lakehop.operators.transform import silver_transform, with_payload
from lakehop.plans.inputs import BRONZE_CONTROL_FILE, DEFAULT_ENV, Inputs
from lakehop.schemas import WEATHER_SILVER_COLUMNS
from lakehop.session import new_run_folder
from lakehop.streaming.settings import SilverSettings

WEATHER_TOPIC = "weather_prd_v1"
WEATHER_STAGING_TOPIC = "weather_stg_v1"
WEATHER_SILVER_TABLE = "weather_v1"
ROLLUP_LOCATION = "Port Elsbeth"
CLOCK = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)
RECENT_CLOCK = dt.datetime(2024, 4, 30, 12, 0, tzinfo=dt.timezone.utc)


def bronze_topic(inputs: Inputs, bronze_table: str, env: str = DEFAULT_ENV) -> str:
    """The topic the bronze control rows land in a bronze table."""
    rows = (inputs.templated("bronze", BRONZE_CONTROL_FILE, env)
            .where((F.trim("bronze_table") == F.lit(bronze_table)) & F.col("kafka_topic").isNotNull())
            .orderBy("line_no").select(F.trim("kafka_topic").alias("t")).limit(1).collect())
    return rows[0]["t"] if rows else bronze_table


def silver_settings(inputs: Inputs, silver_table: str, env: str = DEFAULT_ENV) -> SilverSettings:
    return SilverSettings.from_row(inputs.silver_row(silver_table, env))


def silver_rows(inputs: Inputs, silver_table: str = WEATHER_SILVER_TABLE,
                env: str = DEFAULT_ENV) -> DataFrame:
    """Silver rows of a pipeline computed from bronze in batch, with the same
    transformation code as its stream."""
    st = silver_settings(inputs, silver_table, env)
    spec, schema = inputs.spec_and_schema(st.spec_path, st.schema_path if st.use_schema else None)
    topic = bronze_topic(inputs, st.bronze_table, env)
    return silver_transform(inputs.bronze(topic), spec, schema)


def weather_silver_backfill(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Rebuild silver weather_v1 from the whole bronze history in one batch run,
    replacing the table's contents; running it again gives the same table."""
    inputs = Inputs(spark, data_dir)
    st = silver_settings(inputs, WEATHER_SILVER_TABLE)
    path = target or f"{new_run_folder(spark, 'weather_silver_backfill')}/{st.database}/{st.table}"
    rows = silver_rows(inputs)
    parts = [c for c in st.partition_cols if c in rows.columns]
    writer = (rows.hint("rebalance", *parts) if parts else rows).write.mode("overwrite")
    if parts:
        writer = writer.partitionBy(*parts)
    writer.parquet(path)
    return spark.read.parquet(path).select(*WEATHER_SILVER_COLUMNS)


def weather_rollup(spark: SparkSession, data_dir: str, location: str = ROLLUP_LOCATION) -> DataFrame:
    """Per record timestamp of one location: text max of temperature, integer maxima of
    precipitation, humidity and wind with their units stripped."""
    return rollups.weather_rollup(silver_rows(Inputs(spark, data_dir)), location)


def weather_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily weather summary per location."""
    return rollups.weather_daily_rollup(silver_rows(Inputs(spark, data_dir)))


def temperature_series(spark: SparkSession, data_dir: str, k: int = 2) -> DataFrame:
    """Text maximum of temperature for the newest record timestamps."""
    return rollups.temperature_series(silver_rows(Inputs(spark, data_dir)), k)


def location_latest_reading(spark: SparkSession, data_dir: str, as_of: dt.datetime = CLOCK) -> DataFrame:
    """Newest reading per location and how long ago it arrived."""
    return rollups.latest_reading(silver_rows(Inputs(spark, data_dir)), as_of)


def recent_readings(spark: SparkSession, data_dir: str, location: str = ROLLUP_LOCATION,
                    as_of: dt.datetime = RECENT_CLOCK) -> DataFrame:
    """Readings of one location from the hour before as_of onwards."""
    return rollups.recent_readings(silver_rows(Inputs(spark, data_dir)), location, as_of)


def payload_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each weather record's value parsed against the declared payload schema."""
    inputs = Inputs(spark, data_dir)
    st = silver_settings(inputs, WEATHER_SILVER_TABLE)
    parsed = with_payload(inputs.bronze(WEATHER_TOPIC), inputs.schema(st.schema_path))
    return parsed.select("topic", "partition", "offset", "payload")


def reading_quality_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily data-quality counts of the weather topics."""
    inputs = Inputs(spark, data_dir)
    st = silver_settings(inputs, WEATHER_SILVER_TABLE)
    parsed = with_payload(inputs.bronze(WEATHER_TOPIC, WEATHER_STAGING_TOPIC), inputs.schema(st.schema_path))
    return quality.reading_quality(parsed)


# DuckDB statements of what the weather jobs return, over the input tables as views.

def weather_silver_sql(source: str) -> str:
    """Bronze rows of a source query mapped by the weather_v1 spec (lineage and the
    seven readings)."""
    return f"""
WITH raw AS (
  SELECT *, TRY(decode("value")) AS txt FROM ({source})
), parsed AS (
  SELECT *, CASE WHEN json_valid(txt) AND json_type(txt, '$.data') = 'OBJECT' THEN txt END AS doc FROM raw
)
SELECT concat_ws('-', topic, "partition", "offset",
         rtrim(rtrim(strftime(timezone('UTC', "timestamp"), '%Y-%m-%d %H:%M:%S.%f'), '0'), '.')) AS message_key,
       current_timestamp AS load_time,
       topic AS kafka_topic, "partition" AS kafka_partition, "offset" AS kafka_offset,
       "timestamp" AS kafka_timestamp, CAST(timezone('UTC', "timestamp") AS DATE) AS kafka_date,
       json_extract_string(doc, '$.data.location') AS location,
       json_extract_string(doc, '$.data.time') AS time,
       json_extract_string(doc, '$.data.info') AS info,
       json_extract_string(doc, '$.data.temperature') AS temperature,
       json_extract_string(doc, '$.data.precipitation') AS precipitation,
       json_extract_string(doc, '$.data.humidiy') AS humidiy,
       json_extract_string(doc, '$.data.wind') AS wind
FROM parsed
"""


#: Weather bronze rows mapped by the weather_v1 spec.
WEATHER_SILVER_SQL = weather_silver_sql("SELECT * FROM topic_messages WHERE topic = 'weather_prd_v1'")


def _unit_int_sql(column: str, unit: str) -> str:
    stripped = f"replace({column}, '{unit}', '')"
    return (f"CASE WHEN regexp_full_match({stripped}, '\\s*[+-]?[0-9]+\\s*') "
            f"THEN TRY_CAST(trim({stripped}) AS INTEGER) END")


WEATHER_ROLLUP_SQL = f"""
WITH silver AS ({WEATHER_SILVER_SQL})
SELECT kafka_timestamp, max(temperature) AS temperature,
       max({_unit_int_sql('precipitation', '%')}) AS precipitation,
       max({_unit_int_sql('humidiy', '%')}) AS humidity,
       max({_unit_int_sql('wind', ' mph')}) AS wind
FROM silver WHERE location = 'Port Elsbeth' GROUP BY kafka_timestamp
"""

WEATHER_DAILY_ROLLUP_SQL = f"""
WITH silver AS ({WEATHER_SILVER_SQL})
SELECT location, kafka_date, max(temperature) AS temperature_text_max,
       max(TRY_CAST(trunc(TRY_CAST(temperature AS DECIMAL(38, 9))) AS INTEGER)) AS temperature_max,
       max({_unit_int_sql('precipitation', '%')}) AS precipitation_max,
       max({_unit_int_sql('humidiy', '%')}) AS humidity_max,
       max({_unit_int_sql('wind', ' mph')}) AS wind_mph_max,
       count(*) AS readings
FROM silver WHERE location IS NOT NULL GROUP BY location, kafka_date
"""

TEMPERATURE_SERIES_SQL = f"""
WITH silver AS ({WEATHER_SILVER_SQL})
SELECT kafka_timestamp, max(temperature) AS temperature FROM silver
GROUP BY kafka_timestamp ORDER BY kafka_timestamp DESC LIMIT 2
"""

LOCATION_LATEST_READING_SQL = f"""
WITH silver AS ({WEATHER_SILVER_SQL})
SELECT location, max(kafka_timestamp) AS latest_timestamp,
       arg_max(struct_pack(temperature, humidiy, wind), kafka_timestamp).temperature AS temperature,
       arg_max(struct_pack(temperature, humidiy, wind), kafka_timestamp).humidiy AS humidiy,
       arg_max(struct_pack(temperature, humidiy, wind), kafka_timestamp).wind AS wind,
       (epoch_us(TIMESTAMPTZ '2024-05-01 00:00:00+00') - epoch_us(max(kafka_timestamp))) / 6e7 AS minutes_since
FROM silver WHERE location IS NOT NULL GROUP BY location
"""

RECENT_READINGS_SQL = f"""
WITH silver AS ({WEATHER_SILVER_SQL})
SELECT * FROM silver
WHERE location = 'Port Elsbeth' AND kafka_timestamp > TIMESTAMPTZ '2024-04-30 11:00:00+00'
"""

PAYLOAD_TYPED_SQL = """
WITH raw AS (
  SELECT *, TRY(decode("value")) AS txt FROM topic_messages WHERE topic = 'weather_prd_v1'
)
SELECT topic, "partition", "offset",
  CASE WHEN "value" IS NULL OR octet_length("value") = 0 THEN NULL
       WHEN json_valid(txt) AND json_type(txt, '$.data') = 'OBJECT' THEN struct_pack(data := struct_pack(
         location := json_extract_string(txt, '$.data.location'),
         time := json_extract_string(txt, '$.data.time'),
         info := json_extract_string(txt, '$.data.info'),
         temperature := json_extract_string(txt, '$.data.temperature'),
         precipitation := json_extract_string(txt, '$.data.precipitation'),
         humidiy := json_extract_string(txt, '$.data.humidiy'),
         wind := json_extract_string(txt, '$.data.wind')))
       ELSE struct_pack(data := NULL) END AS payload
FROM raw
"""

READING_QUALITY_DAILY_SQL = """
WITH raw AS (
  SELECT topic, CAST(timezone('UTC', "timestamp") AS DATE) AS kafka_date, TRY(decode("value")) AS txt
  FROM topic_messages WHERE topic IN ('weather_prd_v1', 'weather_stg_v1')
), p AS (
  SELECT topic, kafka_date, doc IS NOT NULL AS ok,
         json_extract_string(doc, '$.data.temperature') AS t, json_extract_string(doc, '$.data.wind') AS w
  FROM (SELECT *, CASE WHEN json_valid(txt) AND json_type(txt, '$.data') = 'OBJECT' THEN txt END AS doc FROM raw)
)
SELECT topic, kafka_date, count(*) AS records,
       count(*) FILTER (WHERE NOT ok) AS unparsed,
       count(*) FILTER (WHERE ok AND t IS NULL) AS missing_temperature,
       count(*) FILTER (WHERE ok AND t IS NOT NULL AND NOT regexp_full_match(t, '[+-]?[0-9]+')) AS non_integer_temperature,
       count(*) FILTER (WHERE ok AND w IS NOT NULL AND NOT regexp_full_match(w, '[0-9]+ mph')) AS non_mph_wind
FROM p GROUP BY topic, kafka_date
"""
