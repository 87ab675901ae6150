"""Comparing what silver tables hold with what their bronze records should have given them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakehop.operators.joins import broadcast_if_small

#: What names a record within a silver table.
RECORD = ["silver_table", "kafka_partition", "kafka_offset"]


def compare_rows(expected: DataFrame, stored: DataFrame) -> DataFrame:
    """For each record of either side: how many silver rows it should have, and how many it has.

    Both frames have a row for each silver row, with the columns of RECORD.
    """
    should = expected.groupBy(*RECORD).agg(F.count(F.lit(1)).alias("expected_rows"))
    has = stored.groupBy(*RECORD).agg(F.count(F.lit(1)).alias("silver_rows"))
    return should.join(has, RECORD, "full_outer").fillna(0, ["expected_rows", "silver_rows"])


def loaded_part(rows: DataFrame, stored: DataFrame) -> DataFrame:
    """The rows up to the greatest offset that their silver table holds of their partition."""
    loaded = stored.groupBy("silver_table", "kafka_partition").agg(F.max("kafka_offset").alias("loaded"))
    return (rows.join(broadcast_if_small(loaded), ["silver_table", "kafka_partition"])
            .where(F.col("kafka_offset") <= F.col("loaded")).drop("loaded"))


def reconcile(expected: DataFrame, stored: DataFrame) -> DataFrame:
    """The records whose silver rows are missing or surplus, among those loaded so far."""
    differs = compare_rows(expected, stored).where(F.col("expected_rows") != F.col("silver_rows"))
    status = F.when(F.col("silver_rows") < F.col("expected_rows"), "missing").otherwise("surplus")
    return loaded_part(differs, stored).select(*RECORD, "expected_rows", "silver_rows", status.alias("status"))


def repair(stored: DataFrame, wrong: DataFrame, records: DataFrame) -> DataFrame:
    """The stored rows after those of wrong records were replaced by as many as they should be.

    stored and records also have kafka_topic and kafka_timestamp, and records one row for each record that can be
    rebuilt. Rows of other records stay as they are, with their load_time; rebuilt ones have the present time.
    """
    redo = wrong.join(records, RECORD)
    rebuilt = (redo.where("expected_rows > 0")
               .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("expected_rows").cast("int"))))
               .withColumn("load_time", F.current_timestamp()))
    return stored.join(redo.select(*RECORD), RECORD, "left_anti").select(*stored.columns).unionByName(rebuilt.select(*stored.columns))
