"""Silver tables against the bronze records that feed them: what appends lost or repeated."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakehop.operators.offsets import TPO
from lakehop.operators.reconcile import RECORD, reconcile, repair
from lakehop.plans.inputs import Inputs
from lakehop.plans.weather import silver_rows
from lakehop.session import new_run_folder
from lakehop.tables import written

#: The append-only silver tables, and the topic of each.
APPENDED = {"weather_v1": "weather_prd_v1", "digits_v1": "digits_prd_v1", "forecast_hourly_v1": "forecast_prd_v1"}


def expected_rows(inputs: Inputs) -> DataFrame:
    """A row for each row that the records should have given their silver table."""
    tables = [silver_rows(inputs, table).select(F.lit(table).alias("silver_table"), "kafka_partition", "kafka_offset")
              for table in APPENDED]
    return reduce(DataFrame.unionByName, tables)


def in_own_topic() -> F.Column:
    """Whether a stored row comes from the topic of its silver table."""
    return reduce(lambda a, b: a | b, [(F.col("silver_table") == table) & (F.col("kafka_topic") == topic)
                                       for table, topic in APPENDED.items()])


def silver_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The records that failed or retried appends lost, or wrote too often, in each silver table.

    Records above the offset that the table has reached in their partition are still to come.
    """
    inputs = Inputs(spark, data_dir)
    return reconcile(expected_rows(inputs), inputs.table("silver_lineage").where(in_own_topic()))


def silver_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lineage of all silver rows after the repair of what silver_reconciliation lists.

    Records that the topic no longer holds can't be rebuilt; their rows stay. A table beside the result has
    the number of rows removed and added for each silver table.
    """
    inputs = Inputs(spark, data_dir)
    folder = new_run_folder(spark, "silver_repair")
    stored = inputs.table("silver_lineage")
    own = in_own_topic()
    wrong = written(reconcile(expected_rows(inputs), stored.where(own)), f"{folder}/wrong")
    tables = spark.createDataFrame(list(APPENDED.items()), "silver_table string, topic string")
    records = (inputs.records(*APPENDED.values()).groupBy(*TPO).agg(F.max("timestamp").alias("kafka_timestamp"))
               .join(F.broadcast(tables), "topic")
               .select("silver_table", F.col("topic").alias("kafka_topic"), F.col("partition").alias("kafka_partition"),
                       F.col("offset").alias("kafka_offset"), "kafka_timestamp"))
    mended = repair(stored.where(own), wrong, records).unionByName(stored.where(~own))
    written(wrong.join(records.select(*RECORD), RECORD, "left_semi").groupBy("silver_table").agg(
        F.sum("silver_rows").alias("removed"), F.sum("expected_rows").alias("added")), f"{folder}/report")
    return written(mended, f"{folder}/silver_lineage")


# DuckDB statement of what silver_reconciliation returns, given one that has a row for each expected row.

SILVER_RECONCILIATION_SQL = """
WITH stored AS (SELECT * FROM silver_lineage WHERE (silver_table, kafka_topic) IN
       (('weather_v1', 'weather_prd_v1'), ('digits_v1', 'digits_prd_v1'), ('forecast_hourly_v1', 'forecast_prd_v1'))),
loaded AS (SELECT silver_table, kafka_partition, max(kafka_offset) AS last FROM stored GROUP BY ALL),
e AS (SELECT silver_table, kafka_partition, kafka_offset, count(*) AS expected_rows FROM ({expected}) GROUP BY ALL),
s AS (SELECT silver_table, kafka_partition, kafka_offset, count(*) AS silver_rows FROM stored GROUP BY ALL)
SELECT silver_table, kafka_partition, kafka_offset, coalesce(expected_rows, 0) AS expected_rows,
       coalesce(silver_rows, 0) AS silver_rows,
       CASE WHEN coalesce(silver_rows, 0) < coalesce(expected_rows, 0) THEN 'missing' ELSE 'surplus' END AS status
FROM e FULL JOIN s USING (silver_table, kafka_partition, kafka_offset) JOIN loaded USING (silver_table, kafka_partition)
WHERE kafka_offset <= last AND coalesce(expected_rows, 0) <> coalesce(silver_rows, 0)
"""
