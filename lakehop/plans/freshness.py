"""How far each step of the lake lags the one before it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakehop.operators import rollups
from lakehop.operators.offsets import TPO, records_in_ranges
from lakehop.plans.inputs import DEFAULT_ENV, SILVER_CONTROL_FILE, Inputs
from lakehop.plans.merges import CURRENT_TABLE
from lakehop.plans.weather import WEATHER_TOPIC

#: How long a station may be silent: as long as streams wait for late records.
SILENCE_HOURS = 72


def silver_freshness(spark: SparkSession, data_dir: str, env: str = DEFAULT_ENV) -> DataFrame:
    """Per silver table: its newest record and load time, and how far it lags its topic.

    Tables that were never loaded are listed with NULLs.
    """
    inputs = Inputs(spark, data_dir)
    current = CURRENT_TABLE.format(env=env)
    tables = (inputs.templated("silver", SILVER_CONTROL_FILE, env)
              .select(F.trim("silver_table").alias("silver_table"), F.trim("bronze_table").alias("bronze_table"))
              .dropna().distinct())
    rows = inputs.table("silver_lineage").where(F.col("silver_table") != current).unionByName(
        inputs.table("station_current").withColumn("silver_table", F.lit(current)), allowMissingColumns=True)
    loaded = rows.groupBy("silver_table").agg(F.max("kafka_timestamp").alias("latest_kafka_timestamp"),
                                              F.max("load_time").alias("latest_load_time"))
    landed = inputs.records().groupBy(F.col("topic").alias("bronze_table")).agg(
        F.max("timestamp").alias("bronze_latest_timestamp"))
    lag = (F.unix_micros("bronze_latest_timestamp") - F.unix_micros("latest_kafka_timestamp")) / 1e6
    return (tables.join(loaded, "silver_table", "left").join(landed, "bronze_table", "left")
            .select("silver_table", "bronze_table", "latest_kafka_timestamp", "latest_load_time",
                    "bronze_latest_timestamp", lag.alias("lag_seconds")))


def ingest_delay_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ingest stream and day of commit: how long records waited until they were committed.

    Records are first counted by whole seconds of delay, so the quantiles, which are exact, are
    taken over seconds and not over records.
    """
    inputs = Inputs(spark, data_dir)
    commits = inputs.table("stream_commits").dropDuplicates(["query_name", "partition", "batch_id"])
    read = records_in_ranges(inputs.records().select(*TPO, "timestamp").dropDuplicates(TPO), commits)
    delay = F.floor((F.unix_micros("committed_at") - F.unix_micros("timestamp")) / 1_000_000)
    day = ["query_name", "commit_date"]
    counts = (read.groupBy("query_name", F.to_date("committed_at").alias("commit_date"), delay.alias("delay"))
              .agg(F.count(F.lit(1)).alias("n")))
    up_to = F.sum("n").over(Window.partitionBy(*day).orderBy("delay"))
    ranked = counts.select("*", up_to.alias("up_to"), F.sum("n").over(Window.partitionBy(*day)).alias("total"))

    def least(percent: int):
        return F.min(F.when(F.col("up_to") * 100 >= F.col("total") * percent, F.col("delay")))

    return ranked.groupBy(*day).agg(F.sum("n").alias("records"), least(50).alias("median_delay"),
                                    least(95).alias("p95_delay"), F.max("delay").alias("max_delay"))


def station_silences(spark: SparkSession, data_dir: str, hours: int = SILENCE_HOURS) -> DataFrame:
    """The times in which a weather station sent nothing for longer than late records may take."""
    records = Inputs(spark, data_dir).records(WEATHER_TOPIC).where("key is not null")
    return rollups.silences(records.select(F.col("key").cast("string").alias("station_key"), "timestamp"), "station_key", "timestamp", hours)


# DuckDB statements of what these jobs return, over the input tables as views.

SILVER_FRESHNESS_SQL = """
WITH p AS (SELECT DISTINCT trim(replace(silver_table, '{env}', 'prd')) AS silver_table,
                  trim(replace(bronze_table, '{env}', 'prd')) AS bronze_table
           FROM silver_controls WHERE control_file = 'silver_metadata.csv'
            AND silver_table IS NOT NULL AND bronze_table IS NOT NULL),
r AS (SELECT silver_table, kafka_timestamp, load_time FROM silver_lineage WHERE silver_table <> 'weather_current_prd'
      UNION ALL SELECT 'weather_current_prd', kafka_timestamp, load_time FROM station_current),
l AS (SELECT silver_table, max(kafka_timestamp) AS k, max(load_time) AS t FROM r GROUP BY silver_table),
b AS (SELECT topic, max("timestamp") AS newest FROM topic_messages GROUP BY topic)
SELECT p.silver_table, p.bronze_table, l.k AS latest_kafka_timestamp, l.t AS latest_load_time,
       b.newest AS bronze_latest_timestamp, (epoch_us(b.newest) - epoch_us(l.k)) / 1e6 AS lag_seconds
FROM p LEFT JOIN l ON l.silver_table = p.silver_table LEFT JOIN b ON b.topic = p.bronze_table
"""

INGEST_DELAY_DAILY_SQL = """
WITH c AS (SELECT DISTINCT * FROM stream_commits),
m AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM topic_messages),
d AS (SELECT c.query_name, CAST(timezone('UTC', c.committed_at) AS DATE) AS commit_date,
             CAST(floor((epoch_us(c.committed_at) - epoch_us(m."timestamp")) / 1e6) AS BIGINT) AS delay
      FROM c JOIN m ON m.topic = c.topic AND m."partition" = c."partition"
       AND m."offset" >= c.start_offset AND m."offset" < c.end_offset)
SELECT query_name, commit_date, count(*) AS records, quantile_disc(delay, 0.5) AS median_delay,
       quantile_disc(delay, 0.95) AS p95_delay, max(delay) AS max_delay
FROM d GROUP BY query_name, commit_date
"""

STATION_SILENCES_SQL = """
WITH r AS (SELECT DISTINCT decode("key") AS station_key, "timestamp" AS t FROM topic_messages WHERE topic = 'weather_prd_v1' AND "key" IS NOT NULL),
n AS (SELECT station_key, t AS silent_from, lead(t) OVER (PARTITION BY station_key ORDER BY t) AS silent_until FROM r),
h AS (SELECT *, (epoch_us(coalesce(silent_until, (SELECT max(t) FROM r))) - epoch_us(silent_from)) / 3.6e9 AS hours FROM n)
SELECT * FROM h WHERE hours > 72
"""
