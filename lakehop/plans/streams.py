"""Jobs that run the ingest streams end to end over a data folder.

The topic is the data folder's topic_messages dataset read as a message folder by the
file stream source; each job lands or refines into a fresh folder under the session's
checkpoint directory and returns what the streams wrote.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakehop.functions import is_document
from lakehop.plans.inputs import BRONZE_CONTROL_FILE, DEFAULT_ENV, SILVER_CONTROL_FILE, Inputs
from lakehop.plans.weather import WEATHER_SILVER_TABLE, WEATHER_TOPIC
from lakehop.schemas import BRONZE, BRONZE_COLUMNS, BRONZE_PARTITION, WEATHER_SILVER_COLUMNS
from lakehop.session import new_run_folder
from lakehop.sources import TopicSource, bronze_batch, table_path
from lakehop.streaming.bronze import BronzeIngest
from lakehop.streaming.runner import run_selected, silver_stream
from lakehop.streaming.settings import BronzeSettings, SilverSettings, parse_trigger, trigger_options
from lakehop.tables import Lake, bronze_ddl, compact_bronze, create_database, make_dirs, register_table
from lakehop.tables import table_detail as describe_table

LANDING_ENVS = ("prd", "stg")
FORECAST_TABLE = "forecast_hourly_v1"
DIGITS_TABLE = "digits_v1"
ADHOC_TABLE = "weather_test"
ADHOC_QUERY = "silver_weather_test"

#: Projection of the ad-hoc weather table: seven JSON paths (humidiy renamed) and lineage.
ADHOC_SELECT = [
    "get_json_object(payload, '$.data.location') AS location",
    "get_json_object(payload, '$.data.time') AS time",
    "get_json_object(payload, '$.data.info') AS info",
    "get_json_object(payload, '$.data.temperature') AS temperature",
    "get_json_object(payload, '$.data.precipitation') AS precipitation",
    "get_json_object(payload, '$.data.humidiy') AS humidity",
    "get_json_object(payload, '$.data.wind') AS wind",
    "topic AS kafka_topic", "partition AS kafka_partition", "offset AS kafka_offset",
    "timestamp AS kafka_timestamp", "kafka_date", "current_timestamp() AS load_time",
]
FORECAST_COLUMNS = ["message_key", "load_time", "kafka_topic", "kafka_partition", "kafka_offset",
                    "kafka_timestamp", "kafka_date", "location", "issued", "day_name", "high", "low",
                    "hour_pos", "hour_temp"]
DIGITS_COLUMNS = ["message_key", "load_time", "kafka_topic", "kafka_partition", "kafka_offset",
                  "kafka_timestamp", "kafka_date", "digit"]


def topic_source(inputs: Inputs) -> TopicSource:
    return TopicSource(kind="files", location=table_path(inputs.data_dir, "topic_messages"))


def landing_pipelines(inputs: Inputs, topics: tuple[str, ...] | None = None,
                      envs: tuple[str, ...] = LANDING_ENVS) -> list[BronzeSettings]:
    """One ingest pipeline per topic: the first bronze control row naming it, over the
    given environments (control rows are small; they are read on the driver)."""
    chosen: dict[str, BronzeSettings] = {}
    for env in envs:
        rows = (inputs.templated("bronze", BRONZE_CONTROL_FILE, env)
                .where(F.col("kafka_topic").isNotNull() & F.col("bronze_table").isNotNull()
                       & F.col("region").isNotNull())
                .orderBy("line_no").collect())
        for row in rows:
            s = BronzeSettings.from_row(row.asDict())
            if s.topic not in chosen and (topics is None or s.topic in topics):
                chosen[s.topic] = s
    return list(chosen.values())


def land(inputs: Inputs, lake: Lake, pipelines: list[BronzeSettings], trigger: str | None = "availableNow",
         max_files_per_trigger: int | None = None) -> list[BronzeIngest]:
    """Start one ingest stream per pipeline (all run at once), and wait until all of them have
    landed the backlog. By default each runs as a scheduled drain; ``trigger=None`` keeps the
    control row's trigger. Each bronze table can then be read by its name."""
    spark = inputs.spark
    create_database(spark, "bronze", f"{lake.root}/bronze.db")
    ingests = [BronzeIngest(spark, s, topic_source(inputs), lake, trigger, max_files_per_trigger)
               for s in pipelines]
    try:
        with ThreadPoolExecutor(max_workers=8) as pool:
            list(pool.map(lambda i: i.start(), ingests))
            list(pool.map(lambda i: i.drain(), ingests))
    except Exception:
        for ingest in ingests:
            ingest.stop()
        raise
    for ingest in ingests:
        make_dirs(spark, ingest.path)
        register_table(spark, ingest.settings.database, ingest.settings.table, ingest.path, BRONZE, (BRONZE_PARTITION,),
                       f"Bronze records of topic {ingest.settings.topic}")
    return ingests


def landed(spark: SparkSession, ingests: list[BronzeIngest]) -> DataFrame:
    out = None
    for ingest in ingests:
        make_dirs(spark, ingest.path)
        df = bronze_batch(spark, ingest.path)
        out = df if out is None else out.unionByName(df)
    return out.select(*BRONZE_COLUMNS)


def topic_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land every topic in its bronze table as checkpointed streams (one per topic),
    then return the union of the bronze tables."""
    inputs = Inputs(spark, data_dir)
    lake = Lake(new_run_folder(spark, "topic_to_bronze"))
    return landed(spark, land(inputs, lake, landing_pipelines(inputs)))


def land_for_silver(inputs: Inputs, lake: Lake, settings: SilverSettings, env: str = DEFAULT_ENV):
    """Land the topic of a silver pipeline's bronze table; returns its bronze rows."""
    rows = [r.asDict() for r in inputs.templated("bronze", BRONZE_CONTROL_FILE, env)
            .where(F.trim("bronze_table") == F.lit(settings.bronze_table)).orderBy("line_no").collect()]
    topics = tuple({(r.get("kafka_topic") or "").strip() for r in rows} - {""})
    pipelines = landing_pipelines(inputs, topics, (env,))
    land(inputs, lake, pipelines)
    return [{"kafka_topic": p.topic, "region": p.region, "bronze_table": p.table,
             "bronze_database": p.database} for p in pipelines]


def run_silver(spark: SparkSession, data_dir: str, silver_table: str, job: str, **overrides):
    """Land the source topic, then drain one silver pipeline; returns the stream."""
    inputs = Inputs(spark, data_dir)
    lake = Lake(new_run_folder(spark, job))
    settings = SilverSettings.from_row(inputs.silver_row(silver_table))
    bronze_rows = land_for_silver(inputs, lake, settings)
    stream = silver_stream(spark, lake, settings, inputs.specs(), bronze_rows, **overrides)
    stream.drain()
    return stream


def weather_silver_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather records streamed through the weather_v1 spec into the append-only
    silver table; returns the table."""
    stream = run_silver(spark, data_dir, WEATHER_SILVER_TABLE, "weather_silver_append")
    return stream.read().select(*WEATHER_SILVER_COLUMNS)


def available_now_drain(spark: SparkSession, data_dir: str, trigger: str = "AvailableNow") -> DataFrame:
    """The weather backlog drained into silver in bounded batches by a stream that
    stops by itself; returns the silver table afterwards."""
    stream = run_silver(spark, data_dir, WEATHER_SILVER_TABLE, "available_now_drain",
                        trigger=parse_trigger(trigger))
    return stream.read().select(*WEATHER_SILVER_COLUMNS)


def forecast_silver_explode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast records streamed into silver, one row per forecast day and hour."""
    stream = run_silver(spark, data_dir, FORECAST_TABLE, "forecast_silver_explode")
    return stream.read().select(*FORECAST_COLUMNS)


def digits_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digit messages streamed into silver without a schema, data pulled by JSON path."""
    stream = run_silver(spark, data_dir, DIGITS_TABLE, "digits_silver")
    return stream.read().select(*DIGITS_COLUMNS)


def adhoc_weather_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather records streamed straight into the fixed weather_test table by JSON
    paths, with no control row or schema."""
    inputs = Inputs(spark, data_dir)
    lake = Lake(new_run_folder(spark, "adhoc_weather_stream"))
    ingests = land(inputs, lake, landing_pipelines(inputs, (WEATHER_TOPIC,)))
    target = lake.table_path("silver", ADHOC_TABLE)
    create_database(spark, "silver", f"{lake.root}/silver.db")
    source = None
    for ingest in ingests:
        s = spark.readStream.schema(bronze_batch(spark, ingest.path).schema).parquet(ingest.path)
        source = s if source is None else source.unionByName(s)
    text = F.col("value").cast("string")
    rows = source.withColumn("payload", F.when(is_document(text), text)).selectExpr(*ADHOC_SELECT)
    query = (rows.writeStream.format("parquet").option("path", target)
             .option("checkpointLocation", lake.checkpoint(ADHOC_QUERY)).queryName(ADHOC_QUERY)
             .trigger(**trigger_options("availableNow")).start())
    query.awaitTermination()
    register_table(spark, "silver", ADHOC_TABLE, target, rows.schema)
    return spark.table(f"silver.{ADHOC_TABLE}").select(*[c.split(" AS ")[-1] for c in ADHOC_SELECT])


def bronze_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weather bronze table after compaction into its serving copy."""
    inputs = Inputs(spark, data_dir)
    lake = Lake(new_run_folder(spark, "bronze_compaction"))
    ingest = land(inputs, lake, landing_pipelines(inputs, (WEATHER_TOPIC,)))[0]
    compact_bronze(spark, ingest.path, ingest.serving)
    return ingest.serving.read(BRONZE, BRONZE_COLUMNS)


def table_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition columns, rows, partitions, files and bytes of each bronze table the
    topic ingest wrote rows to."""
    inputs = Inputs(spark, data_dir)
    lake = Lake(new_run_folder(spark, "table_detail"))
    out = None
    for ingest in land(inputs, lake, landing_pipelines(inputs)):
        if not ingest.has_rows():
            continue
        d = describe_table(bronze_batch(spark, ingest.path), ingest.settings.topic, ["kafka_date"])
        out = d if out is None else out.unionByName(d)
    return out


def table_roundtrip(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """Overwrite a catalog table with every bronze row in the given format (parquet, or
    delta where its connector is installed) and read it back by name."""
    inputs = Inputs(spark, data_dir)
    lake = Lake(new_run_folder(spark, "table_roundtrip"))
    create_database(spark, "bronze", f"{lake.root}/bronze.db")
    name = "bronze.topic_messages_roundtrip"
    (inputs.bronze().hint("rebalance", "kafka_date").write.format(fmt).mode("overwrite")
     .partitionBy("kafka_date").option("path", lake.table_path("bronze", "topic_messages_roundtrip"))
     .saveAsTable(name))
    return spark.table(name).select(*BRONZE_COLUMNS)


def interval_trigger(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weather ingest run as timed micro-batches (the control row's interval,
    120 seconds by default) until caught up, then stopped; returns what it landed."""
    inputs = Inputs(spark, data_dir)
    lake = Lake(new_run_folder(spark, "interval_trigger"))
    pipelines = landing_pipelines(inputs, (WEATHER_TOPIC,))
    return landed(spark, land(inputs, lake, pipelines, trigger=None))


def run_selected_streams(spark: SparkSession, data_dir: str, group_id: str = "1",
                         pipeline_id: str | None = None, env: str = DEFAULT_ENV) -> DataFrame:
    """Start one stream per control row of the group, bronze and silver, drain them,
    and report each started query."""
    inputs = Inputs(spark, data_dir)
    lake = Lake(new_run_folder(spark, "run_selected_streams"))
    run = run_selected(spark, lake, topic_source(inputs),
                       inputs.refreshed("bronze", BRONZE_CONTROL_FILE, env),
                       inputs.refreshed("silver", SILVER_CONTROL_FILE, env),
                       inputs.specs(), group_id, pipeline_id)
    try:
        run.drain()
    finally:
        run.stop()
    return run.report


def create_layer_tables(spark: SparkSession, data_dir: str, env: str = DEFAULT_ENV) -> DataFrame:
    """Create databases bronze and silver and one bronze table per control row's
    (database, table), idempotently; list the columns of the tables created, with
    their 1-based position."""
    inputs = Inputs(spark, data_dir)
    lake = Lake(new_run_folder(spark, "create_layer_tables"))
    for db in ("bronze", "silver"):
        create_database(spark, db, f"{lake.root}/{db}.db")
    rows = (inputs.refreshed("bronze", BRONZE_CONTROL_FILE, env)
            .select(F.trim("bronze_database").alias("db"), F.trim("bronze_table").alias("t"),
                    F.trim("kafka_topic").alias("topic"))
            .where(F.col("db").isNotNull() & F.col("t").isNotNull())
            .groupBy("db", "t").agg(F.min("topic").alias("topic")).collect())
    for _ in range(2):
        for r in rows:
            create_database(spark, r["db"], f"{lake.root}/{r['db']}.db")
            spark.sql(bronze_ddl(r["db"], r["t"], lake.table_path(r["db"], r["t"]), r["topic"]))
    listing = []
    for r in rows:
        # The catalog itself keeps no columns for a table over a stream's output folder; reading the table finds them.
        for i, f in enumerate(spark.table(f"`{r['db']}`.`{r['t']}`").schema, start=1):
            listing.append((r["db"], r["t"], i, f.name, f.dataType.simpleString(), f.name == BRONZE_PARTITION))
    schema = ("database_name string, table_name string, ordinal int, column_name string, "
              "data_type string, is_partition boolean")
    return spark.createDataFrame(listing, schema)


def catalog_listing(spark: SparkSession, data_dir: str, env: str = DEFAULT_ENV) -> DataFrame:
    """Catalog statements over the layer tables: show databases, show and describe,
    then drop a table; one row per statement result."""
    create_layer_tables(spark, data_dir, env)
    results = []
    for r in spark.sql("SHOW DATABASES").collect():
        results.append(("SHOW DATABASES", r[0], None))
    for db in ("bronze", "silver"):
        for r in spark.sql(f"SHOW TABLES IN `{db}`").collect():
            results.append((f"SHOW TABLES IN {db}", r["tableName"], None))
        for r in spark.sql(f"DESCRIBE DATABASE `{db}`").collect():
            results.append((f"DESCRIBE DATABASE {db}", r[0], r[1]))
    scratch = "bronze.lakehop_scratch"
    location = f"{new_run_folder(spark, 'catalog_listing')}/scratch"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {scratch} (id BIGINT) USING parquet LOCATION '{location}'")
    spark.sql(f"DROP TABLE IF EXISTS {scratch}")
    results.append((f"DROP TABLE {scratch}", scratch, str(spark.catalog.tableExists(scratch))))
    return spark.createDataFrame(results, "statement string, name string, detail string")


# DuckDB statements of what the streaming jobs leave in their tables, over the input
# tables as views. load_time, the write time, has no statement.

BRONZE_SQL = """SELECT *, CAST(timezone('UTC', "timestamp") AS DATE) AS kafka_date FROM topic_messages"""
TOPIC_TO_BRONZE_SQL = BRONZE_SQL
WEATHER_BRONZE_SQL = f"SELECT * FROM ({BRONZE_SQL}) WHERE topic = 'weather_prd_v1'"

_LINEAGE_SQL = """concat_ws('-', topic, "partition", "offset",
         rtrim(rtrim(strftime(timezone('UTC', "timestamp"), '%Y-%m-%d %H:%M:%S.%f'), '0'), '.')) AS message_key,
       current_timestamp AS load_time, topic AS kafka_topic, "partition" AS kafka_partition,
       "offset" AS kafka_offset, "timestamp" AS kafka_timestamp,
       CAST(timezone('UTC', "timestamp") AS DATE) AS kafka_date"""

DIGITS_SILVER_SQL = f"""
WITH raw AS (SELECT *, TRY(decode("value")) AS txt FROM topic_messages WHERE topic = 'digits_prd_v1'),
p AS (SELECT *, CASE WHEN json_valid(txt) THEN json_extract_string(CASE WHEN json_valid(txt) THEN txt END, '$.data') END AS digit
      FROM raw)
SELECT {_LINEAGE_SQL}, digit FROM p WHERE digit IS NOT NULL
"""

FORECAST_SILVER_EXPLODE_SQL = f"""
WITH raw AS (SELECT *, TRY(decode("value")) AS txt FROM topic_messages WHERE topic = 'forecast_prd_v1'),
p AS (SELECT *, CASE WHEN json_valid(txt) AND json_type(txt, '$.data') = 'OBJECT' THEN txt END AS doc FROM raw),
a AS (SELECT *, CASE WHEN json_type(doc, '$.data.days') = 'ARRAY' THEN doc END AS with_days FROM p),
d AS (SELECT a.*, UNNEST(json_extract(with_days, '$.data.days[*]')) AS day FROM a WHERE with_days IS NOT NULL),
h AS (SELECT d.*, CASE WHEN json_type(day, '$.hours') = 'ARRAY' THEN json_extract(day, '$.hours[*]') END AS hours FROM d),
e AS (SELECT h.*, UNNEST(range(len(hours))) AS hour_pos, UNNEST(hours) AS hour FROM h WHERE len(hours) > 0)
SELECT {_LINEAGE_SQL},
       json_extract_string(doc, '$.data.location') AS location, json_extract_string(doc, '$.data.issued') AS issued,
       json_extract_string(day, '$.day') AS day_name, json_extract_string(day, '$.high') AS high,
       json_extract_string(day, '$.low') AS low, CAST(hour_pos AS INTEGER) AS hour_pos,
       json_extract_string(hour, '$') AS hour_temp
FROM e WHERE json_extract_string(hour, '$') IS NOT NULL
"""

ADHOC_WEATHER_STREAM_SQL = """
WITH raw AS (SELECT *, TRY(decode("value")) AS txt FROM topic_messages WHERE topic = 'weather_prd_v1'),
p AS (SELECT *, CASE WHEN json_valid(txt) THEN txt END AS doc FROM raw)
SELECT json_extract_string(doc, '$.data.location') AS location, json_extract_string(doc, '$.data.time') AS time,
       json_extract_string(doc, '$.data.info') AS info, json_extract_string(doc, '$.data.temperature') AS temperature,
       json_extract_string(doc, '$.data.precipitation') AS precipitation,
       json_extract_string(doc, '$.data.humidiy') AS humidity, json_extract_string(doc, '$.data.wind') AS wind,
       topic AS kafka_topic, "partition" AS kafka_partition, "offset" AS kafka_offset, "timestamp" AS kafka_timestamp,
       CAST(timezone('UTC', "timestamp") AS DATE) AS kafka_date, current_timestamp AS load_time
FROM p
"""

TABLE_DETAIL_SQL = f"""
SELECT topic AS table_name, ['kafka_date'] AS partition_columns, count(*) AS num_rows,
       count(DISTINCT kafka_date) AS num_partitions
FROM ({BRONZE_SQL}) GROUP BY topic
"""
