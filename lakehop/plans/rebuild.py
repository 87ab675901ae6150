"""The whole lake rebuilt from its topics in one batch run, driven by the control tables."""

from __future__ import annotations

import json
import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakehop.operators.merge import latest_per_key
from lakehop.operators.spec import TransformSpec, parse_schema
from lakehop.operators.transform import silver_transform
from lakehop.plans.inputs import BRONZE_CONTROL_FILE, DEFAULT_ENV, SILVER_CONTROL_FILE, Inputs
from lakehop.schemas import BRONZE, BRONZE_PARTITION
from lakehop.session import new_run_folder
from lakehop.streaming.settings import BronzeSettings, SilverSettings
from lakehop.tables import Lake, create_database, make_dirs, register_table

log = logging.getLogger(__name__)

#: The folder of a lake that holds one folder of bronze files for each topic.
TOPIC_FOLDERS = "bronze_topics"


def settings_by_table(inputs: Inputs, layer: str, env: str) -> dict[tuple[str, str], BronzeSettings | SilverSettings]:
    """The settings of each table that a layer's control rows name; its first row counts."""
    kind, file = {"bronze": (BronzeSettings, BRONZE_CONTROL_FILE), "silver": (SilverSettings, SILVER_CONTROL_FILE)}[layer]
    rows = [kind.from_row(r.asDict()) for r in inputs.templated(layer, file, env).orderBy("line_no").collect()]
    tables: dict = {}
    for row in rows:
        if row.table:
            tables.setdefault((row.database, row.table), row)
    return tables


def build_bronze(inputs: Inputs, lake: Lake, tables: dict[tuple[str, str], BronzeSettings]) -> None:
    """Write all bronze tables in one pass over the records. Tables of one topic share its files."""
    spark, landed = inputs.spark, f"{lake.root}/{TOPIC_FOLDERS}"
    (inputs.bronze(*{s.topic for s in tables.values()}).withColumn("landed_topic", F.col("topic"))
     .hint("rebalance", "landed_topic", BRONZE_PARTITION)
     .write.partitionBy("landed_topic", BRONZE_PARTITION).parquet(landed))
    for (database, table), settings in tables.items():
        location = f"{landed}/landed_topic={settings.topic}"
        make_dirs(spark, location)
        register_table(spark, database, table, location, BRONZE, (BRONZE_PARTITION,), f"Bronze records of topic {settings.topic}")


def build_silver(inputs: Inputs, lake: Lake, settings: SilverSettings) -> None:
    """Write one silver table: what its spec makes of its whole bronze table.

    No row is late in a batch run. A merge keeps the best row of each key.
    """
    spark, specs = inputs.spark, inputs.specs()
    spec, schema = TransformSpec.parse(specs.require(settings.spec_path)), None
    if settings.use_schema:
        text = specs.require(settings.schema_path)
        json.loads(text)
        schema = parse_schema(spark, text)
    source = f"`{settings.bronze_database}`.`{settings.bronze_table}`"
    bronze = spark.table(source) if spark.catalog.tableExists(source) else spark.createDataFrame([], BRONZE)
    rows = silver_transform(bronze, spec, schema)
    if spec.is_upsert:
        rows = latest_per_key(rows, spec.merge_cols, spec.sequence)
    parts = tuple(c for c in settings.partition_cols if c in rows.columns)
    path = lake.table_path(settings.database, settings.table)
    rows.hint("rebalance", *parts).write.partitionBy(*parts).parquet(path)
    columns = [*(c for c in rows.columns if c not in parts), *parts]
    register_table(spark, settings.database, settings.table, path, rows.select(*columns).schema, parts)


def lake_rebuild(spark: SparkSession, data_dir: str, env: str = DEFAULT_ENV) -> DataFrame:
    """Build every bronze and silver table that the control rows name, and report on each.

    A silver table whose spec or schema is missing or broken is reported as failed and logged; the
    others are built all the same. All tables can then be read by name; another run replaces them.
    """
    inputs = Inputs(spark, data_dir)
    lake = Lake(new_run_folder(spark, "lake_rebuild"))
    bronze, silver = (settings_by_table(inputs, layer, env) for layer in ("bronze", "silver"))
    for database in {database for database, _ in [*bronze, *silver]}:
        create_database(spark, database, f"{lake.root}/{database}.db")
    build_bronze(inputs, lake, {name: s for name, s in bronze.items() if s.topic})

    def build(name: tuple[str, str]) -> str:
        try:
            build_silver(inputs, lake, silver[name])
            return "built"
        except Exception as err:
            log.warning("silver table %s.%s not built: %s", *name, err)
            return "failed"

    with ThreadPoolExecutor(max_workers=4) as pool:
        status = dict(zip(silver, pool.map(build, silver)))
    report = None
    for layer, tables, time in (("bronze", bronze, "timestamp"), ("silver", silver, "kafka_timestamp")):
        for name in tables:
            label = [F.lit(layer).alias("layer"), F.lit(".".join(name)).alias("table_name"), F.lit(status.get(name, "built")).alias("status")]
            if status.get(name) == "failed":
                row = spark.range(1).select(*label, F.lit(None).cast("long").alias("rows"), F.lit(None).cast("timestamp").alias("latest_timestamp"))
            else:
                counts = spark.table(".".join(f"`{part}`" for part in name)).agg(
                    F.count(F.lit(1)).alias("rows"), F.max(time).alias("latest_timestamp"))
                row = counts.select(*label, "rows", "latest_timestamp")
            report = row if report is None else report.unionByName(row)
    return report
