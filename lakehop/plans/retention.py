"""Expired dates removed from bronze, once silver has all of their records."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakehop.operators.joins import broadcast_if_small
from lakehop.operators.offsets import TPO
from lakehop.operators.reconcile import compare_rows
from lakehop.plans.inputs import Inputs
from lakehop.plans.rebuild import TOPIC_FOLDERS, build_bronze
from lakehop.plans.reconcile import APPENDED, expected_rows, in_own_topic
from lakehop.plans.streams import landing_pipelines
from lakehop.schemas import BRONZE_PARTITION
from lakehop.session import new_run_folder
from lakehop.tables import Lake, create_database, file_system, list_children, written

AS_OF = dt.date(2024, 5, 1)
KEEP_DAYS = 14


def unloaded_records(inputs: Inputs) -> DataFrame:
    """topic, partition and offset of the records that a silver table lacks rows of, not loaded yet or lost."""
    rows = compare_rows(expected_rows(inputs), inputs.table("silver_lineage").where(in_own_topic()))
    topics = inputs.spark.createDataFrame(list(APPENDED.items()), "silver_table string, topic string")
    return (rows.where("silver_rows < expected_rows").join(F.broadcast(topics), "silver_table")
            .select("topic", F.col("kafka_partition").alias("partition"), F.col("kafka_offset").alias("offset")))


def date_actions(bronze: DataFrame, unloaded: DataFrame, oldest_kept: dt.date) -> DataFrame:
    """Per topic and date: its records, those that silver lacks, and whether to keep, hold or drop the date."""
    records = bronze.select(*TPO, BRONZE_PARTITION).distinct()
    pending = records.join(unloaded, TPO, "left_semi").groupBy("topic", BRONZE_PARTITION).agg(F.count(F.lit(1)).alias("pending_records"))
    action = (F.when(F.col(BRONZE_PARTITION) >= F.lit(oldest_kept), "keep")
              .when(F.col("pending_records") > 0, "hold").otherwise("drop"))
    return (records.groupBy("topic", BRONZE_PARTITION).agg(F.count(F.lit(1)).alias("records"))
            .join(broadcast_if_small(pending), ["topic", BRONZE_PARTITION], "left").fillna(0, ["pending_records"])
            .withColumn("action", action))


def bronze_retention(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF, keep_days: int = KEEP_DAYS) -> DataFrame:
    """Land all topics in bronze, then drop the dates older than keep_days, but none that silver still needs.

    The tables read whole folders without a log of their files, so streams that read them go on afterwards.
    """
    inputs = Inputs(spark, data_dir)
    lake = Lake(new_run_folder(spark, "bronze_retention"))
    create_database(spark, "bronze", f"{lake.root}/bronze.db")
    tables = {(s.database, s.table): s for s in landing_pipelines(inputs)}
    build_bronze(inputs, lake, tables)
    unloaded = written(unloaded_records(inputs), f"{lake.root}/unloaded")
    actions = written(date_actions(inputs.bronze(), unloaded, as_of - dt.timedelta(days=keep_days)), f"{lake.root}/actions")
    expired = {(r["topic"], str(r[BRONZE_PARTITION])) for r in actions.where("action = 'drop'").collect()}
    for (database, table), settings in tables.items():
        dates = [f"PARTITION ({BRONZE_PARTITION} = '{date}')" for topic, date in sorted(expired) if topic == settings.topic]
        if dates:
            spark.sql(f"ALTER TABLE `{database}`.`{table}` DROP IF EXISTS {', '.join(dates)}")
    for topic_folder, _, _ in list_children(spark, f"{lake.root}/{TOPIC_FOLDERS}"):
        for folder, _, _ in list_children(spark, topic_folder):
            topic, date = (part.partition("=")[2] for part in folder.rstrip("/").split("/")[-2:])
            if (topic, date) in expired:
                files, path, _ = file_system(spark, folder)
                files.delete(path, True)
    for database, table in tables:
        spark.catalog.refreshTable(f"`{database}`.`{table}`")
    return actions


# DuckDB statement of what bronze_retention returns, given one that has a row for each expected silver row.

BRONZE_RETENTION_SQL = """
WITH e AS (SELECT silver_table, kafka_partition, kafka_offset, count(*) AS n FROM ({expected}) GROUP BY ALL),
s AS (SELECT silver_table, kafka_topic, kafka_partition, kafka_offset, count(*) AS n FROM silver_lineage GROUP BY ALL),
t AS (SELECT * FROM (VALUES ('weather_v1', 'weather_prd_v1'), ('digits_v1', 'digits_prd_v1'), ('forecast_hourly_v1', 'forecast_prd_v1')) AS t(silver_table, topic)),
lacking AS (SELECT topic, e.kafka_partition AS "partition", e.kafka_offset AS "offset" FROM e JOIN t USING (silver_table)
            LEFT JOIN s ON s.silver_table = e.silver_table AND s.kafka_topic = topic AND s.kafka_partition = e.kafka_partition
                       AND s.kafka_offset = e.kafka_offset WHERE coalesce(s.n, 0) < e.n),
r AS (SELECT DISTINCT topic, "partition", "offset", CAST(timezone('UTC', "timestamp") AS DATE) AS kafka_date FROM topic_messages),
p AS (SELECT topic, kafka_date, count(*) AS records, count(l."offset") AS pending_records
      FROM r LEFT JOIN lacking l USING (topic, "partition", "offset") GROUP BY ALL)
SELECT *, CASE WHEN kafka_date >= DATE '2024-04-17' THEN 'keep' WHEN pending_records > 0 THEN 'hold' ELSE 'drop' END AS action FROM p
"""
