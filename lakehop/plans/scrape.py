"""Search pages carried through the lake: messages, bronze, silver, and each city's current weather."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakehop.operators.spec import TransformSpec
from lakehop.plans.inputs import BRONZE_CONTROL_FILE, Inputs
from lakehop.plans.pages import READING_IDS, page_fields, weather_messages
from lakehop.plans.streams import landing_pipelines
from lakehop.plans.weather import WEATHER_SILVER_TABLE, WEATHER_TOPIC, silver_settings
from lakehop.schemas import BRONZE, BRONZE_PARTITION, ENVELOPE, ENVELOPE_COLUMNS
from lakehop.session import new_run_folder
from lakehop.sources import TopicSource
from lakehop.streaming.bronze import BronzeIngest
from lakehop.streaming.runner import silver_stream
from lakehop.streaming.silver import UpsertWriter
from lakehop.tables import KeyBucketedTable, Lake, apply_new_files, create_database, make_dirs, register_table, written

CITY_TABLE = "weather_by_city"
REJECTED = "page_id long, status int, missing_fields array<string>"

#: The newest message of a city wins; of several at one time, that of the greatest page.
NEWEST = TransformSpec(merge_cols=("location",), sequence=(("sent", False),))
CITY_COLUMNS = ["location", "kafka_timestamp", *READING_IDS]


def send_pages(pages: DataFrame, lake: Lake) -> str:
    """Append the messages of pages that weren't handled before to the lake's message folder, which is returned.

    All messages are in partition 0, and a page's id is the offset of its message. Pages that give none are
    reported once, in the folder rejected_pages.
    """
    spark, folder, report = pages.sparkSession, f"{lake.root}/messages", f"{lake.root}/rejected_pages"
    for path in (folder, report):
        make_dirs(spark, path)
    handled = (spark.read.schema(ENVELOPE).parquet(folder).select(F.col("offset").alias("page_id"))
               .unionByName(spark.read.schema(REJECTED).parquet(report).select("page_id")))
    new = page_fields(pages.join(handled, "page_id", "left_anti")).dropDuplicates(["page_id"])
    messages, rejected = weather_messages(written(new, f"{lake.root}/page_fields/{uuid.uuid4().hex}"), carried=("fetched_at",))
    envelope = messages.select("key", "topic", F.lit(0).alias("partition"), F.col("page_id").alias("offset"),
                               F.col("fetched_at").alias("timestamp"), F.lit(0).alias("timestampType"), "value",
                               F.lit(None).cast(ENVELOPE["headers"].dataType).alias("headers"))
    envelope.select(*ENVELOPE_COLUMNS).write.mode("append").parquet(folder)
    rejected.write.mode("append").parquet(report)
    return folder


def carry_pages(inputs: Inputs, pages: DataFrame, lake: Lake) -> DataFrame:
    """Take pages through the lake and return each city's current weather.

    Another run over the same lake adds only what it hasn't seen. The order in which pages come doesn't
    matter, since a message only replaces an older one.
    """
    spark = inputs.spark
    source = TopicSource("files", location=send_pages(pages, lake))
    create_database(spark, "bronze", f"{lake.root}/bronze.db")
    landing = landing_pipelines(inputs, (WEATHER_TOPIC,))[0]
    ingest = BronzeIngest(spark, landing, source, lake, "availableNow")
    ingest.drain()
    register_table(spark, landing.database, landing.table, ingest.path, BRONZE, (BRONZE_PARTITION,))
    rows = [r.asDict() for r in inputs.templated("bronze", BRONZE_CONTROL_FILE).where(F.trim("kafka_topic") == WEATHER_TOPIC).collect()]
    silver = silver_stream(spark, lake, silver_settings(inputs, WEATHER_SILVER_TABLE), inputs.specs(), rows, trigger="availableNow")
    silver.drain()
    cities = KeyBucketedTable(spark, lake.table_path("silver", CITY_TABLE), NEWEST.merge_cols)
    writer = UpsertWriter(cities, NEWEST)

    def update(batch: DataFrame, batch_id: int) -> None:
        sent = F.struct("kafka_timestamp", "kafka_offset").alias("sent")
        writer(batch.where("location is not null").select(*CITY_COLUMNS, sent), batch_id)

    apply_new_files(spark, silver.target_path, spark.table(f"silver.{WEATHER_SILVER_TABLE}").schema, lake.checkpoint(CITY_TABLE), update)
    cities.register("silver", CITY_TABLE)
    return spark.table(f"silver.{CITY_TABLE}").select(*CITY_COLUMNS)


def scrape_to_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each city's current weather, from stored search pages by way of a new lake."""
    inputs = Inputs(spark, data_dir)
    return carry_pages(inputs, inputs.table("weather_pages"), Lake(new_run_folder(spark, "scrape_to_current")))
