"""Topics refilled from bronze after the broker lost them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakehop.operators.offsets import renumbered, resume_positions
from lakehop.plans.inputs import Inputs
from lakehop.schemas import ENVELOPE_COLUMNS
from lakehop.session import new_run_folder
from lakehop.tables import Lake, create_database, register_table

RESUME_TABLE = "resume_positions"


def topic_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every bronze record once to a message folder with one folder for each topic, and list them.

    A topic's records keep their partition and order, but get new offsets without gaps. Table
    bronze.resume_positions says at which of them each ingest stream goes on.
    """
    inputs = Inputs(spark, data_dir)
    lake = Lake(new_run_folder(spark, "topic_restore"))
    folder, positions = f"{lake.root}/messages", lake.table_path("bronze", RESUME_TABLE)
    rows = renumbered(inputs.records()).withColumnRenamed("offset", "old_offset").withColumnRenamed("new_offset", "offset")
    rows.select(*ENVELOPE_COLUMNS, "old_offset").write.partitionBy("topic").parquet(folder)
    resume = resume_positions(inputs.records(), inputs.table("stream_commits"))
    resume.write.parquet(positions)
    create_database(spark, "bronze", f"{lake.root}/bronze.db")
    register_table(spark, "bronze", RESUME_TABLE, positions, resume.schema)
    published = spark.read.schema(rows.select(*ENVELOPE_COLUMNS, "old_offset").schema).parquet(folder)
    return published.select("topic", "partition", F.col("offset").alias("new_offset"), "old_offset", "timestamp", "key", "value", "headers")


# DuckDB statements of the published records and of the resume positions, over the input tables as views.

_RECORDS_SQL = """SELECT DISTINCT ON (topic, "partition", "offset") * FROM topic_messages ORDER BY topic, "partition", "offset", "timestamp" """

TOPIC_RESTORE_SQL = f"""
SELECT topic, "partition", row_number() OVER (PARTITION BY topic, "partition" ORDER BY "offset") - 1 AS new_offset,
       "offset" AS old_offset, "timestamp", "key", "value", headers FROM ({_RECORDS_SQL})
"""

RESUME_POSITIONS_SQL = f"""
WITH c AS (SELECT query_name, topic, "partition", max(end_offset) AS e FROM stream_commits GROUP BY ALL)
SELECT query_name, c.topic, c."partition", count(r."offset") AS next_offset
FROM c LEFT JOIN ({_RECORDS_SQL}) r ON r.topic = c.topic AND r."partition" = c."partition" AND r."offset" < e GROUP BY ALL
"""
