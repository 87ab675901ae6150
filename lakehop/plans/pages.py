"""Weather readings scraped from stored search-result pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakehop.functions import title_case, with_element_texts
from lakehop.operators.merge import latest_per_key
from lakehop.plans.inputs import Inputs
from lakehop.plans.weather import WEATHER_TOPIC
from lakehop.session import new_run_folder

#: Element ids of the six readings on a result page, by payload field.
READING_IDS = {
    "time": "wob_dts",
    "info": "wob_dc",
    "temperature": "wob_tm",
    "precipitation": "wob_pp",
    "humidiy": "wob_hm",
    "wind": "wob_ws",
}


def page_fields(pages: DataFrame) -> DataFrame:
    """The six readings of each page by element id, with the title-cased city."""
    named = pages.select("page_id", "fetched_at", "status", title_case(F.col("city")).alias("location"), "html")
    return with_element_texts(named, "html", READING_IDS).drop("html")


def html_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings extracted from every stored page (copies of a page count once)."""
    return page_fields(Inputs(spark, data_dir).table("weather_pages")).dropDuplicates(["page_id"])


def latest_page_per_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most recent fetch of each search address."""
    pages = Inputs(spark, data_dir).table("weather_pages").select("url", "page_id", "fetched_at", "status")
    return latest_per_key(pages, ["url"], (("fetched_at", False), ("page_id", False)))


def weather_messages(fields: DataFrame, topic: str = WEATHER_TOPIC, carried: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """(messages, rejected): pages with status 200 and all six readings become weather
    messages {"data": {...}} for the topic; other pages are reported with what is missing.
    Messages also have the carried columns."""
    names = ["location", *READING_IDS]
    complete = F.lit(True)
    for name in READING_IDS:
        complete = complete & F.col(name).isNotNull()
    ok = (F.col("status") == 200) & complete
    value = F.to_json(F.struct(F.struct(*names).alias("data"))).cast("binary")
    messages = fields.where(ok).select("page_id", F.lit(topic).alias("topic"),
                                       F.lit(None).cast("binary").alias("key"), value.alias("value"), *carried)
    missing = F.filter(F.array(*[F.when(F.col(n).isNull(), F.lit(n)) for n in READING_IDS]),
                       lambda x: x.isNotNull())
    rejected = fields.where(~ok).select("page_id", "status", missing.alias("missing_fields"))
    return messages, rejected


def weather_scrape_messages(spark: SparkSession, data_dir: str, message_folder: str | None = None) -> DataFrame:
    """Weather messages from stored pages, written to a message folder for the topic;
    pages lacking an element are written to a report beside it instead."""
    folder = message_folder or new_run_folder(spark, "weather_scrape_messages")
    html_fields(spark, data_dir).write.mode("overwrite").parquet(f"{folder}/fields")
    messages, rejected = weather_messages(spark.read.parquet(f"{folder}/fields"))
    messages.write.mode("overwrite").parquet(f"{folder}/messages")
    rejected.write.mode("overwrite").parquet(f"{folder}/rejected")
    return spark.read.parquet(f"{folder}/messages")


# DuckDB statement of what latest_page_per_url returns, over the input tables as views.

LATEST_PAGE_PER_URL_SQL = """
SELECT url, page_id, fetched_at, status FROM (SELECT DISTINCT url, page_id, fetched_at, status FROM weather_pages)
QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) = 1
"""
