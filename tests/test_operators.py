"""Operators on small hand-built rows, odd ones included."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakehop.functions import is_document, kafka_date, payload_problem, title_case, unit_int, with_element_texts
from lakehop.operators import control, offsets, rollups
from lakehop.operators.spec import SpecError, TransformSpec, parse_schema, spec_report
from lakehop.operators.transform import row_steps, silver_transform, with_payload
from lakehop.schemas import BRONZE_CONTROL_COLUMNS, SILVER_CONTROL_COLUMNS
from lakehop.streaming import settings as st

UTC = dt.timezone.utc


def test_payload_edge_cases(spark):
    schema = StructType.fromDDL("data struct<a: string, n: int>")
    values = [b'{"data":{"a":72,"z":1}}', b'{"data":{"a":"x","n":"q"}}', b'{"data":{"A":"x"}}',
              b"{bad", b'{"data":"7"}', None, b"", b"\xff\xfe{"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, value binary")
    got = {r.i: r.payload for r in with_payload(df, schema).collect()}
    assert got[0].data.a == "72" and got[0].data.n is None
    assert got[1].data.a == "x" and got[1].data.n is None
    assert got[2].data.a is None and got[2].data.n is None
    assert got[3] is not None and got[3].data is None
    assert got[4] is not None and got[4].data is None
    assert got[5] is None and got[6] is None
    assert got[7] is not None and got[7].data is None


def test_payload_problem_reasons(spark):
    values = [None, b"", b"\xc3\x28", b"{bad", b"[1,2]", b'{"data":"7"}', b'{"data":null}', b'{"x":{}}',
              b'{"data":{"t":"1"}}']
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, value binary")
    got = [r.reason for r in df.select("i", payload_problem("value").alias("reason")).orderBy("i").collect()]
    assert got == ["null_value", "empty_value", "invalid_utf8", "invalid_json", "no_data_object",
                   "no_data_object", "no_data_object", "no_data_object", None]


def test_explode_and_posexplode(spark):
    spec = TransformSpec.parse(json.dumps({
        "explode": {"arr": "x"}, "pos_explode": {"x.items": "p;v"}, "select": ["id", "p", "v"]}))
    rows = [(1, [{"items": ["a", "b"]}, {"items": ["c", "d", "e"]}]), (2, []), (3, None), (4, [None]),
            (5, [{"items": None}, {"items": []}, {"items": [None]}])]
    df = spark.createDataFrame(rows, "id int, arr array<struct<items: array<string>>>")
    got = sorted((r.id, r.p, r.v) for r in row_steps(df, spec).collect())
    assert got == [(1, 0, "a"), (1, 0, "c"), (1, 1, "b"), (1, 1, "d"), (1, 2, "e"), (5, 0, None)]


def test_sibling_arrays_multiply(spark):
    spec = TransformSpec.parse(json.dumps({"explode": {"a": "x", "b": "y"}, "select": ["x", "y"]}))
    df = spark.createDataFrame([([1, 2], [3, 4, 5])], "a array<int>, b array<int>")
    assert row_steps(df, spec).count() == 6


TRUTH = [  # key, target (a, b), batch rows [(a, b)], expected final rows [(a, b)]
    (1, (5, 5), [(6, 6), (4, 9)], [(6, 6)]),
    (2, (5, 5), [(4, 4)], [(5, 5)]),
    (3, (5, 5), [(5, 5)], [(5, 5)]),
    (4, (5, 5), [(6, 4)], [(5, 5)]),
    (5, (None, 5), [(9, 9)], [(None, 5)]),
    (6, (5, 5), [], [(5, 5)]),
    (7, None, [(1, 1)], [(1, 1)]),
    (None, (5, 5), [(9, 9)], [(5, 5), (9, 9)]),
]


def _truth_frames(spark):
    target = spark.createDataFrame(
        [(k, t[0], t[1], f"old{k}") for k, t, _, _ in TRUTH if t is not None], "k int, a int, b int, note string")
    batch = spark.createDataFrame(
        [(k, a, b, i) for k, _, rows, _ in TRUTH for i, (a, b) in enumerate(rows)], "k int, a int, b int, i int")
    return target, batch.drop("i")


def test_spec_parse_rules():
    with pytest.raises(SpecError):
        TransformSpec.parse('{"merge_cols": ["k"]}')
    with pytest.raises(SpecError):
        TransformSpec.parse('{"select": [')
    spec = TransformSpec.parse('{"stream_dedup": [], "watermark_col": "", "dedup_message_key": true}')
    assert not spec.dedup_enabled and spec.watermark_col == "timestamp"
    assert spec.ignored_keys == ("dedup_message_key",)


def test_spec_report(spark):
    files = spark.createDataFrame([
        ("a", "transformation", '{"merge_cols": ["k"], "sequence_dict": {}}'),
        ("b", "transformation", '{"stream_dedup": ["x"], "watermark_col": "ts", "zz": 1, "aa": 2}'),
        ("c", "transformation", '{"select": ['),
        ("d", "schema", "{}"),
    ], "path string, kind string, body string")
    got = {r.path: r for r in spec_report(files).collect()}
    assert set(got) == {"a", "b", "c"}
    assert got["a"].merge_without_sequence and not got["a"].dedup_enabled
    assert got["b"].dedup_enabled and got["b"].watermark_col == "ts" and got["b"].ignored_keys == ["aa", "zz"]
    assert got["c"].parses is False and got["c"].watermark_col is None


def test_schema_from_ddl_and_json(spark):
    assert parse_schema(spark, "data string").simpleString() == "struct<data:string>"
    js = '{"type": "struct", "fields": [{"name": "d", "type": "string", "nullable": true, "metadata": {}}]}'
    assert parse_schema(spark, js).simpleString() == "struct<d:string>"


def test_units_and_dates(spark):
    df = spark.createDataFrame([("40%",), (" 8 mph ",), ("8 km/h",), ("calm",), ("",), ("12.5",), ("-3%",), (None,)],
                               "v string")
    got = [r.n for r in df.select(unit_int(F.replace("v", F.lit(" mph"), F.lit("")), "%").alias("n")).collect()]
    assert got == [40, 8, None, None, None, None, -3, None]
    ts = spark.createDataFrame([(dt.datetime(2024, 3, 1, 23, 59, 59, tzinfo=UTC),)], "t timestamp")
    assert ts.select(kafka_date("t")).first()[0] == dt.date(2024, 3, 1)


def test_start_timestamps(spark):
    df = spark.createDataFrame([("2024-01-05 01:02:03",), ("2024-1-5",), ("2024-02-30",), (None,), (" 2024-3-20 ",),
                                ("24-1-5",), ("2024-01-05T01:02:03",)], "delta_starting_timestamp string")
    got = [(r.start_time, r.is_valid) for r in control.start_timestamp_check(df).collect()]
    assert got[0] == (dt.datetime(2024, 1, 5, 1, 2, 3), True)
    assert got[1] == (dt.datetime(2024, 1, 5), True)
    assert got[2] == (None, False) and got[3] == (None, True) and got[4][1] is True
    assert got[5] == (None, False) and got[6] == (None, False)
    assert st.parse_start_time("2024-3-20") == dt.datetime(2024, 3, 20, tzinfo=UTC)
    with pytest.raises(control.ControlValidationError):
        st.parse_start_time("2024-02-30")


def test_settings_parsing():
    assert st.parse_trigger("AvailableNow") == "availableNow" and st.parse_trigger(None) == "120 seconds"
    assert st.parse_bytes("1g") == 1024 ** 3 and st.parse_bytes("512m") == 512 * 1024 ** 2
    assert st.parse_bytes("abc") == 1024 ** 3
    row = {"kafka_topic": " t ", "region": "r", "bronze_table": "t", "maxOffsetsPerTrigger": "abc",
           "optimized_write": "FALSE", "optimize_batch_frequency": None, "pipeline_id": "1"}
    s = st.BronzeSettings.from_row(row)
    assert (s.topic, s.max_offsets_per_trigger, s.compaction_on, s.compaction_every) == ("t", 1000, False, 10)
    assert st.BronzeSettings.from_row({**row, "maxOffsetsPerTrigger": " "}).max_offsets_per_trigger is None
    with pytest.raises(control.ControlValidationError):
        st.BronzeSettings.from_row({**row, "optimize_batch_frequency": "0"})
    silver = st.SilverSettings.from_row({"silver_table": "s", "silver_checkpoint": "/c", "use_schema": "true",
                                         "partition_cols": "a; b", "silver_transformation_json_path": "/p"})
    assert silver.checkpoint == "/c_delta" and silver.use_schema and silver.partition_cols == ("a", "b")
    assert st.SilverSettings.from_row({"use_schema": "FALSE"}).use_schema is False


def _control_rows(spark, rows, columns):
    full = [tuple([f, i] + [r.get(c) for c in columns]) for f, i, r in rows]
    schema = "control_file string, line_no int, " + ", ".join(f"{c} string" for c in columns)
    return spark.createDataFrame(full, schema)


def test_refresh_rules_per_file(spark):
    # made-up control rows for the test
    rows = [
        ("ok.csv", 2, {"pipeline_id": "1", "kafka_topic": "w_{env}", "region": "emea", "bronze_table": "w_{env}",
                       "bronze_checkpoint": "/c/{env}/emea"}),
        ("ok.csv", 3, {"pipeline_id": "2", "kafka_topic": "w_{env}", "region": "amer", "bronze_table": "w_{env}",
                       "bronze_checkpoint": "/c/{env}/amer"}),
        ("clash.csv", 2, {"pipeline_id": "1", "kafka_topic": "w_{env}", "region": "emea", "bronze_table": "a",
                          "bronze_checkpoint": "/x"}),
        ("clash.csv", 3, {"pipeline_id": "2", "kafka_topic": "w_prd", "region": "emea", "bronze_table": "b",
                          "bronze_checkpoint": "/y"}),
        ("blank.csv", 2, {"pipeline_id": "1", "kafka_topic": "a", "region": "r", "bronze_table": "a"}),
        ("blank.csv", 3, {"pipeline_id": "2", "kafka_topic": "b", "region": "r", "bronze_table": "b"}),
        ("space.csv", 2, {"pipeline_id": "1", "kafka_topic": "a", "region": "r", "bronze_table": "a",
                          "bronze_checkpoint": "/a"}),
        ("space.csv", 3, {"pipeline_id": "1 ", "kafka_topic": "b", "region": "r", "bronze_table": "b",
                          "bronze_checkpoint": "/b"}),
    ]
    df = _control_rows(spark, rows, BRONZE_CONTROL_COLUMNS)
    passed = control.refreshed_rows(df, "bronze", "prd")
    assert sorted({r.control_file for r in passed.collect()}) == ["ok.csv", "space.csv"]
    assert {r.kafka_topic for r in passed.where("control_file = 'ok.csv'").collect()} == {"w_prd"}
    v = {(r.control_file, r.rule, r.key_value) for r in control.key_violations(
        control.fill_env(df, "prd", ["kafka_topic", "bronze_table", "bronze_checkpoint"]), control.BRONZE_RULES).collect()}
    assert ("clash.csv", "kafka_topic,region", "w_prd|emea") in v
    assert ("blank.csv", "bronze_checkpoint", "NULL") in v


def test_refresh_control_table_from_csv(spark, tmp_path):
    # made-up control files for the test
    header = ",".join(SILVER_CONTROL_COLUMNS)
    good = tmp_path / "silver_ok.csv"
    good.write_text(header + "\n" + "1,1,bronze,w_{env},silver,s1,/c/s1,/p/{env}.json,TRUE,,,,,2024-3-20,\n"
                    + "2,1,bronze,w_{env},silver,s2,/c/s2,/p/{env}.json,,,,,,,1g\n")
    bad = tmp_path / "silver_bad.csv"
    bad.write_text(header + "\n" + "1,1,bronze,w,silver,s1,/c/s1,/p.json,TRUE,,,,,2024-02-30,\n")
    table = str(tmp_path / "table")
    out = control.refresh_control_table(spark, "silver", "prd", str(good), table)
    rows = {r.pipeline_id: r for r in out.collect()}
    assert rows["1"].silver_transformation_json_path == "/p/prd.json" and rows["2"].use_schema is None
    with pytest.raises(control.ControlValidationError, match="delta_starting_timestamp"):
        control.refresh_control_table(spark, "silver", "prd", str(bad), table)
    assert spark.read.parquet(table).count() == 2


def test_normalize_rejects_frequency_below_one(spark):
    df = _control_rows(spark, [("f", 2, {"pipeline_id": "1", "optimize_batch_frequency": "0"})], BRONZE_CONTROL_COLUMNS)
    with pytest.raises(Exception, match="at least 1"):
        control.normalize_bronze(df).collect()


def test_offset_gaps_and_previous(spark):
    offs = [0, 1, 4, 5, 5, 9]  # offset 5 delivered twice
    df = spark.createDataFrame([("t", 0, o, b"k", b"v" if o != 9 else b"w") for o in offs] + [("t", 1, 3, None, b"v")],
                               "topic string, partition int, offset bigint, key binary, value binary")
    gaps = sorted((r.partition, r.gap_start, r.gap_end, r.missing) for r in offsets.offset_gaps(df).collect())
    assert gaps == [(0, 2, 3, 2), (0, 6, 8, 3), (1, 0, 2, 3)]
    retries = sorted((r.offset, r.previous_offset) for r in offsets.producer_retries(df).collect())
    assert retries == [(1, 0), (4, 1), (5, 4)]


def test_records_in_ranges(spark):
    recs = spark.createDataFrame([("t", 0, o) for o in range(0, 30)], "topic string, partition int, offset bigint")
    ranges = spark.createDataFrame([("t", 0, 0, 0, 10), ("t", 0, 1, 10, 25), ("t", 0, 2, 25, 25)],
                                   "topic string, partition int, batch_id bigint, start_offset bigint, end_offset bigint")
    for width in (1, 3, 7, 100):
        got = {r.offset: r.batch_id for r in offsets.records_in_ranges(recs, ranges, width).collect()}
        assert got == {o: (0 if o < 10 else 1) for o in range(25)}


def test_html_fields(spark):
    # made-up result pages for the test
    pages = [
        '<div id="wob_dts">Friday&nbsp;10:00</div><span id=\'wob_tm\'> <b>12</b> </span>'
        '<span id="wob_tm">99</span><span id="wob_tm_f">1</span><div data-id="wob_pp">5%</div>'
        '<span class="x" id="wob_pp">\n 78&#37; \n</span><div id="wob_dc">Rain &amp; wind</div>',
        None,
    ]
    df = spark.createDataFrame([(i, p) for i, p in enumerate(pages)], "i int, html string")
    got = with_element_texts(df, "html", {"dts": "wob_dts", "tm": "wob_tm", "pp": "wob_pp", "dc": "wob_dc", "ws": "wob_ws"}
                             ).orderBy("i").collect()
    assert got[0].dts == "Friday 10:00" and got[0].tm == "12" and got[0].pp == "78%"
    assert got[0].dc == "Rain & wind" and got[0].ws is None
    assert got[1].tm is None


def test_nested_elements_of_one_name(spark):
    # made-up pages for the test
    pages = {
        '<div id="wob_dc"><div>Rain</div> and <DIV>wind</DIV></div><div>x</div>': "Rain and wind",
        '<div id="wob_dc"><dl>Sun</dl></div></div>': "Sun",
        '<p></p><b id="wob_dc"></b>': "",
        '<div id="wob_dc"><div>never closed</div>': None,
        '<!-- <i id="wob_dc">old</i> --><i id="wob_dc">new</i>': "new",
    }
    df = spark.createDataFrame([(p,) for p in pages], "html string")
    assert {r.html: r.text for r in with_element_texts(df, "html", {"text": "wob_dc"}).collect()} == pages


def test_gaps_across_offset_blocks(spark, monkeypatch):
    monkeypatch.setattr(offsets, "OFFSET_BLOCK", 4)
    present = [2, 3, 4, 7, 8, 19, 20, 21]
    df = spark.createDataFrame([("t", 0, o, b"k", b"v") for o in present],
                               "topic string, partition int, offset bigint, key binary, value binary")
    gaps = sorted((r.gap_start, r.gap_end) for r in offsets.offset_gaps(df).collect())
    assert gaps == [(0, 1), (5, 6), (9, 18)]
    retries = sorted((r.offset, r.previous_offset) for r in offsets.producer_retries(df).collect())
    assert retries == list(zip(present[1:], present))


def test_title_case(spark):
    names = ["  orrin's ford ", "PORT ELSBETH", "saint-aubrac", "Co\u0308llnitz", "\u00f6stravik",
             "1st avenue", "el pozo  alto", "o'neil\u00a0", "\tx"]
    df = spark.createDataFrame([(n,) for n in names] + [(None,)], "c string")
    got = [r[0] for r in df.select(title_case("c")).collect()]
    assert got == [n.strip().title() for n in names] + [None]


def test_silver_transform_batch_and_stream_agree(spark, tmp_path):
    spec = TransformSpec.parse(json.dumps({"stream_filter": ["value is not null"],
                                           "select": ["offset", "payload.data.a as a"], "where": ["a is not null"]}))
    schema = StructType.fromDDL("data struct<a: string>")
    rows = [(o, json.dumps({"data": {"a": str(o)}}).encode() if o % 3 else None) for o in range(20)]
    df = spark.createDataFrame(rows, "offset bigint, value binary")
    path = str(tmp_path / "in")
    df.write.parquet(path)
    batch = sorted(tuple(r) for r in silver_transform(spark.read.parquet(path), spec, schema).collect())
    stream = silver_transform(spark.readStream.schema(df.schema).parquet(path), spec, schema)
    q = stream.writeStream.format("memory").queryName("agree").trigger(availableNow=True).start()
    q.awaitTermination()
    assert sorted(tuple(r) for r in spark.table("agree").collect()) == batch


def test_document_is_complete(spark):
    texts = ['{"data": 1}', '{"data": 1} junk', '{"a": 1}, "y": 2', '{"a": 1}, {"b": 2}', "[1]", "7", "{bad", "", " "]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(is_document(df.t)).collect()]
    assert got == [True, False, False, False, True, True, False, False, False]


def test_series_of_one_timestamp(spark):
    df = spark.createDataFrame([(1, "7"), (1, "9")], "kafka_timestamp int, temperature string")
    assert [tuple(r) for r in rollups.temperature_series(df).collect()] == [(1, "9")]
