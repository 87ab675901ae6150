"""Clean daily tables for dashboards, made from silver readings and forecasts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakehop.functions import composed, title_case
from lakehop.plans.forecasts import FORECAST_DAYS_SQL, forecast_days
from lakehop.plans.inputs import Inputs
from lakehop.plans.weather import WEATHER_SILVER_SQL, silver_rows
from lakehop.session import new_run_folder
from lakehop.tables import Lake, create_database, register_table

GOLD_TABLE = "weather_daily"
KM_PER_MILE = 1.609344


def clean_place(location: Column | str) -> Column:
    """A place's name in one spelling: composed Unicode, trimmed, title case; NULL if blank."""
    return F.nullif(title_case(composed(location)), F.lit(""))


def decimal_value(text: str) -> Column:
    """An optionally signed whole or decimal number; NULL for any other text."""
    return F.when(F.col(text).rlike(r"^[+-]?[0-9]+(\.[0-9]+)?$"), F.col(text).try_cast("double"))


def wind_mph(text: str) -> Column:
    """Miles per hour of '8 mph' or '8 km/h'; NULL for any other text."""
    speed = F.regexp_extract(text, r"^([0-9]+) (mph|km/h)$", 1).try_cast("double")
    return F.when(F.endswith(F.col(text), F.lit(" km/h")), speed / KM_PER_MILE).otherwise(speed)


def daily_weather(readings: DataFrame, forecasts: DataFrame) -> DataFrame:
    """One row for each clean place and day that has a reading or a forecast of an earlier day.

    readings are silver weather rows; forecasts are as forecast_days returns them. Each is cut down to a
    row for each place and day before the two meet.
    """
    observed = (readings.dropDuplicates(["kafka_partition", "kafka_offset"])
                .select(clean_place("location").alias("location"), F.col("kafka_date").alias("date"),
                        decimal_value("temperature").alias("temperature"), wind_mph("wind").alias("wind"))
                .where("location is not null").groupBy("location", "date")
                .agg(F.count(F.lit(1)).alias("readings"), F.min("temperature").alias("temperature_min"),
                     F.max("temperature").alias("temperature_max"), F.avg("temperature").alias("temperature_mean"),
                     F.max("wind").alias("wind_max_mph")))
    expected = (forecasts.where("lead_days >= 1")
                .select(clean_place("location").alias("location"), F.col("forecast_date").alias("date"),
                        F.col("high").cast("double").alias("high"), F.struct("issued", "timestamp", "partition", "offset").alias("made"))
                .where("location is not null").groupBy("location", "date").agg(F.max_by("high", "made").alias("forecast_high")))
    return observed.join(expected, ["location", "date"], "full_outer").fillna(0, ["readings"])


def weather_gold_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily weather of each place as numbers, beside its latest forecast, as table gold.weather_daily."""
    inputs = Inputs(spark, data_dir)
    lake = Lake(new_run_folder(spark, "weather_gold_daily"))
    rows, path = daily_weather(silver_rows(inputs), forecast_days(inputs)), lake.table_path("gold", GOLD_TABLE)
    rows.write.parquet(path)
    create_database(spark, "gold", f"{lake.root}/gold.db")
    register_table(spark, "gold", GOLD_TABLE, path, rows.schema)
    return spark.table(f"gold.{GOLD_TABLE}")


# DuckDB statement of the daily table, over the input tables as views. Its title case covers names whose
# words are parted by spaces, hyphens or apostrophes.

_PLACE_SQL = r"""list_reduce(list_transform(regexp_extract_all(lower(trim(nfc_normalize(location), ' ')), '\p{L}+|\P{L}+'),
  lambda w: upper(w[1]) || w[2:]), lambda a, b: a || b)"""

WEATHER_GOLD_DAILY_SQL = rf"""
WITH r AS (SELECT DISTINCT ON (kafka_partition, kafka_offset) * FROM ({WEATHER_SILVER_SQL})),
o AS (SELECT {_PLACE_SQL} AS location, kafka_date AS date,
        CASE WHEN regexp_full_match(temperature, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(temperature AS DOUBLE) END AS t,
        CASE WHEN regexp_full_match(wind, '[0-9]+ mph') THEN CAST(replace(wind, ' mph', '') AS DOUBLE)
             WHEN regexp_full_match(wind, '[0-9]+ km/h') THEN CAST(replace(wind, ' km/h', '') AS DOUBLE) / 1.609344 END AS w
      FROM r WHERE trim(location) <> ''),
d AS (SELECT location, date, count(*) AS readings, min(t) AS temperature_min, max(t) AS temperature_max,
        avg(t) AS temperature_mean, max(w) AS wind_max_mph FROM o GROUP BY ALL),
f AS (SELECT {_PLACE_SQL} AS location, forecast_date AS date,
        arg_max(CAST(high AS DOUBLE), (issued, "timestamp", "partition", "offset")) AS forecast_high
      FROM ({FORECAST_DAYS_SQL}) WHERE lead_days >= 1 AND trim(location) <> '' GROUP BY ALL)
SELECT location, CAST(date AS DATE) AS date, coalesce(readings, 0) AS readings, temperature_min, temperature_max,
       temperature_mean, wind_max_mph, forecast_high FROM d FULL JOIN f USING (location, date)
"""
