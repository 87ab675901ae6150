"""Jobs that keep, restore, correct and carry weather data, against statements and plain versions."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from lakehop.operators import correction, offsets, rollups
from lakehop.plans import forecasts, freshness, gold, pages, restore, retention, scrape, weather
from lakehop.plans.inputs import Inputs
from lakehop.session import new_run_folder
from lakehop.tables import Lake
from tests.compare import assert_same, duck, norm
from tests.test_lake import EXPECTED_SQL


@pytest.mark.parametrize("job,sql", [
    (gold.weather_gold_daily, gold.WEATHER_GOLD_DAILY_SQL),
    (restore.topic_restore, restore.TOPIC_RESTORE_SQL),
    (freshness.station_silences, freshness.STATION_SILENCES_SQL),
], ids=["weather_gold_daily", "topic_restore", "station_silences"])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_statement(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), duck(data_dir), sql)


def test_resume_positions(spark, odd):
    restore.topic_restore(spark, odd)
    assert_same(spark.table("bronze.resume_positions"), duck(odd), restore.RESUME_POSITIONS_SQL)


def test_renumbering_over_blocks_of_offsets(spark, monkeypatch):
    monkeypatch.setattr(offsets, "OFFSET_BLOCK", 10)
    kept = [0, 3, 9, 10, 35, 36, 99]
    records = spark.createDataFrame([("t", 0, o, dt.datetime(2024, 3, 1)) for o in kept + [9, 35]], "topic string, partition int, offset long, timestamp timestamp")
    assert sorted((r["offset"], r["new_offset"]) for r in offsets.renumbered(records).collect()) == [(o, n) for n, o in enumerate(kept)]


def test_silence_of_exactly_the_limit_is_none(spark):
    start = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    at = [("a", 0), ("a", 72), ("a", 145), ("b", 145), ("c", 72), ("d", 73)]
    records = spark.createDataFrame([(k, start + dt.timedelta(hours=h)) for k, h in at], "k string, t timestamp")
    assert sorted((r["k"], r["silent_until"] is None, r["hours"]) for r in rollups.silences(records, "k", "t", 72).collect()) == [
        ("a", False, 73.0), ("c", True, 73.0)]


def test_clean_places_and_numbers(spark):
    rows = spark.createDataFrame([(" ÖSTRAVIK ", "12.5", "8 km/h"), ("östravik", "-3", "7 mph"), ("  ", "N/A", "calm"), (None, None, None)],
                                 "location string, temperature string, wind string")
    got = rows.select(gold.clean_place("location"), gold.decimal_value("temperature"), gold.wind_mph("wind")).collect()
    assert [tuple(r) for r in got] == [("Östravik", 12.5, 8 / 1.609344), ("Östravik", -3.0, 7.0), (None, None, None), (None, None, None)]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_retention_drops_only_what_silver_has(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    actions = retention.bronze_retention(spark, data_dir)
    assert_same(actions, duck(data_dir), retention.BRONZE_RETENTION_SQL.format(expected=EXPECTED_SQL))
    assert {r[0] for r in actions.select("action").distinct().collect()} == {"keep", "hold", "drop"}
    left = actions.where("action != 'drop'").select("topic", "kafka_date")
    for topic in ("weather_prd_v1", "digits_prd_v1"):
        expected = Inputs(spark, data_dir).bronze(topic).join(left, ["topic", "kafka_date"], "left_semi")
        assert spark.table(f"bronze.{topic}").count() == expected.count()


def test_stream_goes_on_after_dates_were_dropped(spark, sf0001):
    retention.bronze_retention(spark, sf0001)
    table = spark.table("bronze.weather_prd_v1")
    about = {r["col_name"]: r["data_type"] for r in spark.sql("DESCRIBE TABLE EXTENDED bronze.weather_prd_v1").collect()}
    checkpoint, seen = new_run_folder(spark, "reader"), []
    for _ in range(2):
        query = (spark.readStream.schema(table.schema).parquet(about["Location"]).writeStream.trigger(availableNow=True)
                 .foreachBatch(lambda rows, _: seen.append(rows.count())).option("checkpointLocation", checkpoint).start())
        query.awaitTermination()
    assert sum(seen) == table.count()


def test_corrected_forecasts_are_nearer(spark, sf001):
    got = forecasts.forecast_correction(spark, sf001)
    assert got.where("corrected_high is null").count() == 0
    days = forecasts.forecast_days(Inputs(spark, sf001)).where("issued >= '2024-04-15'")
    assert got.count() == days.count()
    both = forecasts.with_observed(got, weather.weather_daily_rollup(spark, sf001)).where("observed is not null")
    raw, mended = both.agg(F.avg(F.abs(F.col("high") - F.col("observed"))), F.avg(F.abs(F.col("corrected_high") - F.col("observed")))).first()
    assert mended <= 0.6 * raw


def test_correction_without_any_past(spark):
    day = dt.date(2024, 3, 1)
    past = spark.createDataFrame([("a", day, 10, 15.0)] * 80 + [("b", day, 10, None)], "g string, d date, f int, o double")
    new = spark.createDataFrame([("a", day, 10), ("b", day, 20), (None, day, 30)], "g string, d date, f int")
    got = {r["g"]: r["c"] for r in correction.corrected(new, correction.fit(past, "g", "d", "f", "o"), "g", "d", "f", "c").collect()}
    assert got == {"a": 15.0, "b": 25.0, None: 35.0}
    got = correction.corrected(new, correction.fit(past.limit(0), "g", "d", "f", "o"), "g", "d", "f", "c")
    assert sorted(r["c"] for r in got.collect()) == [10.0, 20.0, 30.0]


def test_correction_follows_the_season(spark):
    """Made-up values that rise by 2 a day whatever the forecast says."""
    day = dt.date(2024, 3, 1)
    past = spark.createDataFrame([("a", day + dt.timedelta(days=i // 50), i * 7 % 11, 2.0 * (i // 50)) for i in range(2000)], "g string, d date, f int, o double")
    new = spark.createDataFrame([("a", day + dt.timedelta(days=50), 3)], "g string, d date, f int")
    got = correction.corrected(new, correction.fit(past, "g", "d", "f", "o"), "g", "d", "f", "c").first()["c"]
    assert abs(got - 100) < 2


def newest_by_city(spark, data_dir):
    sent = {r["page_id"]: json.loads(bytes(r["value"]))["data"] for r in pages.weather_scrape_messages(spark, data_dir).collect()}
    best = {}
    for page, fetched in sorted(duck(data_dir).sql("SELECT DISTINCT page_id, fetched_at FROM weather_pages").fetchall(), key=lambda r: (r[1], r[0])):
        if page in sent:
            best[sent[page]["location"]] = (norm(fetched), *(sent[page][name] for name in pages.READING_IDS))
    return best


def current(rows):
    return {r["location"]: (norm(r["kafka_timestamp"].astimezone(dt.timezone.utc)), *(r[name] for name in pages.READING_IDS)) for r in rows.collect()}


def test_pages_reach_the_current_table(spark, odd):
    expected = newest_by_city(spark, odd)
    assert current(scrape.scrape_to_current(spark, odd)) == expected
    inputs = Inputs(spark, odd)
    stored, lake = inputs.table("weather_pages"), Lake(new_run_folder(spark, "pages_in_parts"))
    newest_first = [stored.where("page_id % 2 = 1"), stored.where("page_id % 2 = 0"), stored]
    for part in newest_first:
        got = scrape.carry_pages(inputs, part, lake)
    assert current(got) == expected
    sent = stored.select("page_id").distinct().count()
    rejected = spark.read.parquet(f"{lake.root}/rejected_pages").count()
    assert rejected > 0
    for table in ("bronze.weather_prd_v1", "silver.weather_v1"):
        assert spark.table(table).count() == sent - rejected
