"""Streaming jobs leave exactly the rows their statements describe, and behave as
streams should: a drain stops by itself, a second drain adds nothing, compaction keeps
every row."""

import datetime as dt
import random
import time
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from lakehop.operators.offsets import end_offsets
from lakehop.plans import streams, weather
from lakehop.plans.inputs import Inputs
from lakehop.session import new_run_folder
from lakehop.tables import Lake, ServingCopy, list_children
from tests.compare import assert_same, duck, norm

CASES = [
    (streams.topic_to_bronze, streams.TOPIC_TO_BRONZE_SQL, ()),
    (streams.weather_silver_append, weather.WEATHER_SILVER_SQL, ("load_time",)),
    (streams.available_now_drain, weather.WEATHER_SILVER_SQL, ("load_time",)),
    (streams.digits_silver, streams.DIGITS_SILVER_SQL, ("load_time",)),
    (streams.forecast_silver_explode, streams.FORECAST_SILVER_EXPLODE_SQL, ("load_time",)),
    (streams.adhoc_weather_stream, streams.ADHOC_WEATHER_STREAM_SQL, ("load_time",)),
    (streams.bronze_compaction, streams.WEATHER_BRONZE_SQL, ()),
    (streams.interval_trigger, streams.WEATHER_BRONZE_SQL, ()),
    (streams.table_roundtrip, streams.TOPIC_TO_BRONZE_SQL, ()),
]


@pytest.mark.parametrize("job,sql,drop", CASES, ids=[c[0].__name__ for c in CASES])
def test_stream_matches_statement(spark, sf001, job, sql, drop):
    assert_same(job(spark, sf001), duck(sf001), sql, drop)


def test_stream_on_odd_rows(spark, odd):
    assert_same(streams.weather_silver_append(spark, odd), duck(odd), weather.WEATHER_SILVER_SQL, ("load_time",))
    assert_same(streams.forecast_silver_explode(spark, odd), duck(odd), streams.FORECAST_SILVER_EXPLODE_SQL,
                ("load_time",))


def test_table_detail_counts(spark, sf001):
    detail = streams.table_detail(spark, sf001)
    fixed = detail.select("table_name", "partition_columns", "num_rows", "num_partitions")
    assert_same(fixed, duck(sf001), streams.TABLE_DETAIL_SQL)
    assert detail.where("num_files < 1 or size_bytes < 1").count() == 0


def test_tables_by_name_follow_the_last_run(spark, sf0001, odd):
    for data_dir in (sf0001, odd):
        silver = streams.weather_silver_append(spark, data_dir)
        for table in ("bronze.weather_prd_v1", "silver.weather_v1"):
            assert spark.table(table).count() == silver.count()


def test_selected_streams_end_without_waiting_for_their_timers(spark, sf0001):
    begin = time.monotonic()
    report = streams.run_selected_streams(spark, sf0001).collect()
    assert time.monotonic() - begin < 100
    assert any("120" in r["trigger"] for r in report)


def test_second_drain_adds_nothing(spark, sf0001):
    inputs = Inputs(spark, sf0001)
    lake = Lake(new_run_folder(spark, "second_drain"))
    pipes = streams.landing_pipelines(inputs, (weather.WEATHER_TOPIC,))
    first = streams.landed(spark, streams.land(inputs, lake, pipes)).count()
    again = streams.landed(spark, streams.land(inputs, lake, pipes)).count()
    assert first == again == inputs.records(weather.WEATHER_TOPIC).count()


def test_compaction_keeps_rows_and_never_adds_files(spark, sf0001):
    inputs = Inputs(spark, sf0001)
    lake = Lake(new_run_folder(spark, "compaction"))
    pipes = streams.landing_pipelines(inputs, (weather.WEATHER_TOPIC,))
    ingest = streams.land(inputs, lake, pipes, max_files_per_trigger=None)[0]
    from lakehop.schemas import BRONZE, BRONZE_COLUMNS
    from lakehop.tables import compact_bronze

    compact_bronze(spark, ingest.path, ingest.serving)
    version = ingest.serving.versions.current()
    before = streams.landed(spark, [ingest])
    after = ingest.serving.read(BRONZE, BRONZE_COLUMNS)
    assert (Counter(norm(tuple(r)) for r in before.collect())
            == Counter(norm(tuple(r)) for r in after.select(*before.columns).collect()))

    def files_per_date(root):
        counts = {}
        for child, is_dir, _ in list_children(spark, root):
            if is_dir and "kafka_date=" in child:
                counts[child.rsplit("/", 1)[1]] = sum(
                    1 for p, d, _ in list_children(spark, child) if not d and p.endswith(".parquet"))
        return counts

    old, new = files_per_date(ingest.path), files_per_date(ingest.serving.versions.path(version))
    assert set(old) == set(new)
    assert all(new[d] <= old[d] for d in old)
    assert compact_bronze(spark, ingest.path, ingest.serving) is None


def test_run_selected_streams_reports_each_stream(spark, sf0001):
    report = streams.run_selected_streams(spark, sf0001)
    rows = {(r["layer"], r["query_name"], r["trigger"]) for r in report.collect()}
    assert ("bronze", "weather_prd_v1_emea_stream", "120 seconds") in rows
    assert ("silver", "weather_dedup_v1_stream", "availableNow") in rows
    assert all(not q.isActive for q in spark.streams.active if q.name and q.name.endswith("_stream"))


def test_create_layer_tables_is_idempotent(spark, sf0001):
    first = streams.create_layer_tables(spark, sf0001)
    second = streams.create_layer_tables(spark, sf0001)
    assert sorted(first.collect()) == sorted(second.collect())
    parts = first.where("is_partition").select("column_name").distinct().collect()
    assert [r[0] for r in parts] == ["kafka_date"]
    weather_cols = (first.where("table_name = 'weather_prd_v1'").orderBy("ordinal")
                    .select("column_name").collect())
    assert [r[0] for r in weather_cols] == ["key", "topic", "partition", "offset", "timestamp",
                                            "timestampType", "value", "headers", "kafka_date"]
    comment = spark.sql("DESCRIBE TABLE EXTENDED bronze.weather_prd_v1").where(F.col("col_name") == "Comment")
    assert "weather_prd_v1" in comment.collect()[0]["data_type"]


def test_compaction_waits_for_uncommitted_files(spark, tmp_path):
    """Files of a batch that isn't committed yet are left to the next compaction."""
    source, table = tmp_path / "source", tmp_path / "table"
    copy = ServingCopy(spark, str(tmp_path / "copy"))

    def append(first, last):
        spark.range(first, last).write.mode("append").parquet(str(source))
        (spark.readStream.schema("id bigint").parquet(str(source)).writeStream.option("path", str(table))
         .option("checkpointLocation", str(tmp_path / "checkpoint")).trigger(availableNow=True).start().awaitTermination())

    def ids():
        return sorted(r["id"] for r in copy.read("id bigint", ["id"]).collect())

    append(0, 10)
    append(10, 30)
    commit, held_back = table / "_spark_metadata" / "1", tmp_path / "held back"
    commit.rename(held_back)
    assert copy.compact(str(table), "id bigint") == 1 and ids() == list(range(10))
    held_back.rename(commit)
    assert copy.compact(str(table), "id bigint") == 2 and ids() == list(range(30))
    assert copy.compact(str(table), "id bigint") is None


def test_published_offsets_follow_new_files(spark, sf0001):
    inputs = Inputs(spark, sf0001)
    lake = Lake(new_run_folder(spark, "published_offsets"))
    ingest = streams.land(inputs, lake, streams.landing_pipelines(inputs, (weather.WEATHER_TOPIC,)))[0]
    expected = end_offsets(inputs.records(weather.WEATHER_TOPIC)).collect()
    assert sorted(spark.read.parquet(ingest.publish_offsets()).collect()) == sorted(expected)
