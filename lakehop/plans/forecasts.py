"""Weather forecasts beside what was observed later."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakehop.operators import correction, rollups
from lakehop.operators.offsets import distinct_records
from lakehop.operators.transform import with_payload
from lakehop.plans.inputs import Inputs
from lakehop.plans.streams import FORECAST_TABLE
from lakehop.plans.weather import WEATHER_DAILY_ROLLUP_SQL, bronze_topic, silver_rows, silver_settings, weather_daily_rollup
from lakehop.session import new_run_folder
from lakehop.tables import written

#: How forecasts write the time at which they were issued.
ISSUED = "yyyy-MM-dd HH:mm:ss"
_ISSUED_TEXT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"

#: Forecasts issued from this day on are corrected; earlier days are learned from.
CORRECTED_SINCE = dt.date(2024, 4, 15)


def forecast_days(inputs: Inputs) -> DataFrame:
    """One row for each day that a forecast record speaks of: partition, offset, timestamp, issued,
    location, lead_days, forecast_date and high.

    A day counts if it has a whole number as its high, and its record a location and a valid time
    of issue. Its date follows from its place in the record, not from its name.
    """
    settings = silver_settings(inputs, FORECAST_TABLE)
    records = distinct_records(inputs.bronze(bronze_topic(inputs, settings.bronze_table)))
    parsed = with_payload(records, inputs.schema(settings.schema_path)).select("partition", "offset", "timestamp", "payload.data.*")
    issued = F.when(F.col("issued").rlike(_ISSUED_TEXT), F.try_to_timestamp("issued", F.lit(ISSUED)))
    days = (parsed.withColumn("issued", issued).where("issued is not null and location is not null")
            .select("partition", "offset", "timestamp", "issued", "location", F.posexplode("days").alias("lead_days", "day")))
    return days.where(F.col("day.high").rlike(r"^[+-]?[0-9]+$")).select(
        "partition", "offset", "timestamp", "issued", "location", "lead_days",
        F.date_add(F.to_date("issued"), F.col("lead_days")).alias("forecast_date"), F.col("day.high").alias("high"))


def with_observed(days: DataFrame, daily: DataFrame) -> DataFrame:
    """Forecast days with observed, the greatest temperature of their location and date; NULL if there is none."""
    seen = daily.select("location", F.col("kafka_date").alias("forecast_date"), F.col("temperature_max").alias("observed"))
    return days.join(seen, ["location", "forecast_date"], "left")


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far forecast highs are from the temperatures observed later, by location and days ahead."""
    days = with_observed(forecast_days(Inputs(spark, data_dir)), weather_daily_rollup(spark, data_dir))
    error = F.col("high").cast("double") - F.col("observed")
    return days.groupBy("location", "lead_days").agg(
        F.count(F.lit(1)).alias("forecasts"), F.count("observed").alias("compared"),
        F.avg(error).alias("mean_error"), F.avg(F.abs(error)).alias("mean_abs_error"))


def forecast_correction(spark: SparkSession, data_dir: str, since: dt.date = CORRECTED_SINCE) -> DataFrame:
    """Forecast highs issued since a day, corrected by what is known of forecasts and temperatures before it.

    The model is a table beside the result; correction.corrected applies it to other forecasts.
    """
    inputs, folder = Inputs(spark, data_dir), new_run_folder(spark, "forecast_correction")
    days, start = forecast_days(inputs), F.lit(since)
    observed = rollups.weather_daily_rollup(silver_rows(inputs).where(F.col("kafka_date") < start))
    past = with_observed(days.where(F.col("forecast_date") < start), observed)
    model = written(correction.fit(past, "location", "forecast_date", "high", "observed"), f"{folder}/model")
    rows = correction.corrected(days.where(F.col("issued") >= start), model, "location", "forecast_date", "high", "corrected_high")
    return written(rows.select("partition", "offset", "lead_days", "location", "forecast_date", "high", "corrected_high"), f"{folder}/forecasts")


# DuckDB statements of the forecast days and of forecast_accuracy, over the input tables as views.

FORECAST_DAYS_SQL = r"""
WITH raw AS (SELECT DISTINCT ON ("partition", "offset") *, TRY(decode("value")) AS txt FROM topic_messages WHERE topic = 'forecast_prd_v1'),
doc AS (SELECT *, CASE WHEN json_valid(txt) AND json_type(txt, '$.data') = 'OBJECT' THEN txt END AS d FROM raw),
p AS (SELECT "partition", "offset", "timestamp", json_extract_string(d, '$.data.location') AS location,
             TRY_STRPTIME(json_extract_string(d, '$.data.issued'), '%Y-%m-%d %H:%M:%S') AS issued,
             CASE WHEN json_type(d, '$.data.days') = 'ARRAY' THEN json_extract(d, '$.data.days[*]') END AS days FROM doc),
e AS (SELECT *, unnest(range(len(days))) AS lead_days, unnest(days) AS day FROM p WHERE issued IS NOT NULL AND location IS NOT NULL)
SELECT "partition", "offset", "timestamp", issued, location, CAST(lead_days AS INTEGER) AS lead_days,
       CAST(issued AS DATE) + CAST(lead_days AS INTEGER) AS forecast_date, json_extract_string(day, '$.high') AS high
FROM e WHERE regexp_full_match(json_extract_string(day, '$.high'), '[+-]?[0-9]+')
"""

FORECAST_ACCURACY_SQL = f"""
WITH f AS ({FORECAST_DAYS_SQL}), o AS ({WEATHER_DAILY_ROLLUP_SQL}),
j AS (SELECT f.*, CAST(high AS DOUBLE) - temperature_max AS error
      FROM f LEFT JOIN o ON o.location = f.location AND o.kafka_date = f.forecast_date)
SELECT location, lead_days, count(*) AS forecasts, count(error) AS compared, avg(error) AS mean_error,
       avg(abs(error)) AS mean_abs_error FROM j GROUP BY location, lead_days
"""
