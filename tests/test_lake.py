"""Jobs over the whole lake against statements and plain versions; small rows are made up for the tests."""

import collections
import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from lakehop.operators import drift, reconcile
from lakehop.plans import bronze, rebuild, streams, weather
from lakehop.plans import reconcile as silver_checks
from tests.compare import assert_same, duck, norm

EXPECTED_SQL = f"""
SELECT 'weather_v1' AS silver_table, "partition" AS kafka_partition, "offset" AS kafka_offset FROM topic_messages WHERE topic = 'weather_prd_v1'
UNION ALL SELECT 'digits_v1', kafka_partition, kafka_offset FROM ({streams.DIGITS_SILVER_SQL})
UNION ALL SELECT 'forecast_hourly_v1', kafka_partition, kafka_offset FROM ({streams.FORECAST_SILVER_EXPLODE_SQL})
"""


def test_reconcile_planted_rows(spark):
    schema = "silver_table string, kafka_partition int, kafka_offset long"
    expected = spark.createDataFrame([("t", 0, o) for o in (1, 2, 2, 3, 9)] + [("t", 1, 1)], schema)
    stored = spark.createDataFrame([("t", 0, o) for o in (0, 1, 2, 3, 3, 5)], schema)
    assert sorted(map(tuple, reconcile.reconcile(expected, stored).collect())) == [
        ("t", 0, 0, 0, 1, "surplus"), ("t", 0, 2, 2, 1, "missing"), ("t", 0, 3, 1, 2, "surplus"), ("t", 0, 5, 0, 1, "surplus")]


def test_repair_leaves_nothing_to_mend(spark, odd):
    before = spark.read.parquet(f"{odd}/silver_lineage.parquet")
    after = silver_checks.silver_repair(spark, odd)
    inputs = silver_checks.Inputs(spark, odd)
    left = reconcile.reconcile(silver_checks.expected_rows(inputs), after.where(silver_checks.in_own_topic()))
    assert left.where("expected_rows > 0").count() == 0
    wrong = silver_checks.silver_reconciliation(spark, odd).select(*reconcile.RECORD)
    intact = [df.join(wrong, reconcile.RECORD, "left_anti").select(*before.columns).collect() for df in (before, after)]
    assert collections.Counter(intact[0]) == collections.Counter(intact[1])


def passes(source, target):
    return all(a is not None and b is not None and a >= b for a, b in zip(source, target))


def test_field_drift(spark):
    """Documents made up for the test: nested arrays, nulls, and names that differ in case."""
    texts = ['{"a": [[1, null], ["x", {"B": true}]], "A": 1.5}', '{"a": null}', '[]', '7', 'no json', '{"a": 1} {', '{"a": [[2]]}', None, ""]
    start = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    records = spark.createDataFrame([("t", start + dt.timedelta(hours=i), None if text is None else text.encode()) for i, text in enumerate(texts)],
                                    "topic string, timestamp timestamp, value binary")
    schema = spark.createDataFrame([], "a array<array<long>>").schema
    got = {(r["path"], r["json_type"]): (r["records"], r["declared"]) for r in drift.field_drift(records, {"t": schema}).collect()}
    assert got == {("$", "object"): (3, True), ("$", "array"): (1, False), ("$", "number"): (1, False), ("$.a", "array"): (2, True),
                   ("$.a", "null"): (1, True), ("$.a[]", "array"): (2, True), ("$.a[][]", "number"): (2, True),
                   ("$.a[][]", "null"): (1, True), ("$.a[][]", "string"): (1, False), ("$.a[][]", "object"): (1, False),
                   ("$.a[][].B", "boolean"): (1, False), ("$.A", "number"): (1, False)}


def test_payload_field_drift_counts_each_record_once(spark, odd):
    rows = duck(odd).sql("""SELECT topic, min("timestamp"), any_value("value") FROM topic_messages
                            WHERE topic IN ('weather_prd_v1', 'forecast_prd_v1') GROUP BY topic, "partition", "offset" """).fetchall()
    expected = collections.Counter()
    for topic, _, value in rows:
        try:
            document = json.loads(bytes(value or b"").decode())
        except ValueError:
            continue
        expected.update((topic, *found) for found in drift.json_paths(document))
    got = bronze.payload_field_drift(spark, odd)
    assert {(r["topic"], r["path"], r["json_type"]): r["records"] for r in got.collect()} == dict(expected)
    assert got.where("path = '$.data.temperature' and json_type = 'string' and declared").count() == 1
    assert got.where("path = '$.data.Temperature' and declared").count() == 0


def test_lake_rebuild(spark, sf0001, odd):
    for data_dir in (odd, sf0001, sf0001):
        report = {r["table_name"]: r for r in rebuild.lake_rebuild(spark, data_dir).collect()}
        con = duck(data_dir)
        topics = dict(con.sql("SELECT topic, count(*) FROM topic_messages GROUP BY topic").fetchall())
        for name, row in report.items():
            if row["layer"] == "bronze":
                assert row["rows"] == topics.get(name.removeprefix("bronze."), 0) == spark.table(name).count()
        assert_same(spark.table("silver.weather_v1").select(*weather.WEATHER_SILVER_COLUMNS), con, weather.WEATHER_SILVER_SQL, ("load_time",))
        once = con.sql("SELECT count(DISTINCT (\"partition\", \"offset\")) FROM topic_messages WHERE topic = 'weather_prd_v1'").fetchall()[0][0]
        assert report["silver.weather_dedup_v1"]["rows"] == once
        stations = con.sql("SELECT count(DISTINCT coalesce(\"key\", ''::BLOB)) FROM topic_messages "
                           "WHERE topic = 'weather_prd_v1' AND \"value\" IS NOT NULL").fetchall()[0][0]
        assert report["silver.weather_current_prd"]["rows"] == stations
        assert norm(report["silver.weather_v1"]["latest_timestamp"]) == norm(
            spark.table("bronze.weather_prd_v1").agg(F.max("timestamp")).first()[0])
        assert report["silver.pollen_v1"]["status"] == "failed" and report["silver.pollen_v1"]["rows"] is None
