"""Control tables: templating, uniqueness rules, validation and typed settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakehop.functions import fill_placeholder
from lakehop.schemas import (
    BRONZE_CONTROL_COLUMNS, BRONZE_RULES, BRONZE_TEMPLATED, SILVER_CONTROL_COLUMNS,
    SILVER_RULES, SILVER_TEMPLATED,
)

DEFAULT_TRIGGER = "120 seconds"
AVAILABLE_NOW = "availableNow"
DEFAULT_MAX_OFFSETS_ON_BAD_VALUE = 1000
DEFAULT_COMPACTION_FREQUENCY = 10
START_TIMESTAMP_RULE = "delta_starting_timestamp"

LAYERS = {
    "bronze": (BRONZE_CONTROL_COLUMNS, BRONZE_TEMPLATED, BRONZE_RULES),
    "silver": (SILVER_CONTROL_COLUMNS, SILVER_TEMPLATED, SILVER_RULES),
}


class ControlValidationError(ValueError):
    """A control file broke a rule; nothing was written."""


def fill_env(df: DataFrame, env: str, columns: list[str]) -> DataFrame:
    """Replace every '{env}' in the templated columns; other text stays byte for byte."""
    return df.withColumns({c: fill_placeholder(c, env) for c in columns})


def key_violations(df: DataFrame, rules, by: tuple[str, ...] = ("control_file",)) -> DataFrame:
    """Every rule key value held by two or more rows, per group of ``by``.

    One pass: each row yields one (rule, values) item per rule and a single aggregation
    counts them. NULLs are equal to each other; white space and case count.
    Columns: *by, rule ('a,b'), key_value (values joined with '|', NULL as 'NULL'),
    occurrences.
    """
    items = F.array(*[
        F.struct(F.lit(",".join(rule)).alias("rule"),
                 F.array(*[F.col(c).cast("string") for c in rule]).alias("vals"))
        for rule in rules
    ])
    exploded = df.select(*by, F.explode(items).alias("item")).select(*by, "item.rule", "item.vals")
    counted = (exploded.groupBy(*by, "rule", "vals").agg(F.count(F.lit(1)).alias("occurrences"))
               .where(F.col("occurrences") >= 2))
    key_value = F.array_join(F.transform("vals", lambda v: F.coalesce(v, F.lit("NULL"))), "|")
    return counted.select(*by, "rule", key_value.alias("key_value"), "occurrences")


def start_timestamp(raw: Column | str) -> Column:
    """Start time of a stream from control text read as UTC: year-month-day with one- or
    two-digit month and day, optionally a space and hour:minute:second; NULL when the
    text is NULL or not a real calendar instant."""
    c = F.col(raw) if isinstance(raw, str) else raw
    t = F.trim(c)
    return (F.when(t.rlike(r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"),
                   F.try_to_timestamp(t, F.lit("yyyy-M-d")))
            .when(t.rlike(r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}$"),
                  F.try_to_timestamp(t, F.lit("yyyy-M-d H:m:s"))))


def start_timestamp_check(df: DataFrame, column: str = "delta_starting_timestamp") -> DataFrame:
    """Per row: raw text, parsed start_time and is_valid (NULL text is valid)."""
    parsed = start_timestamp(column)
    return df.select("*", parsed.alias("start_time"),
                     (F.col(column).isNull() | parsed.isNotNull()).alias("is_valid"))


def refresh_violations(rows: DataFrame, layer: str, by: tuple[str, ...] = ("control_file",)) -> DataFrame:
    """All rule violations of already templated control rows, start times included."""
    _, _, rules = LAYERS[layer]
    violations = key_violations(rows, rules, by)
    if layer == "silver":
        bad = (start_timestamp_check(rows).where(~F.col("is_valid"))
               .groupBy(*by, F.col("delta_starting_timestamp").alias("key_value"))
               .agg(F.count(F.lit(1)).alias("occurrences"))
               .select(*by, F.lit(START_TIMESTAMP_RULE).alias("rule"), "key_value", "occurrences"))
        violations = violations.unionByName(bad)
    return violations


def refreshed_rows(rows: DataFrame, layer: str, env: str,
                   by: tuple[str, ...] = ("control_file",)) -> DataFrame:
    """Templated rows of every control file that passes all rules; a failing file
    contributes none. Each file (group of ``by``) is judged on its own."""
    _, templated, _ = LAYERS[layer]
    filled = fill_env(rows, env, templated)
    failing = refresh_violations(filled, layer, by).select(*by).distinct()
    return filled.join(failing, list(by), "left_anti")


def _trimmed(c: str) -> Column:
    t = F.trim(F.col(c))
    return F.when(t != "", t)


def _int_or_null(c: str) -> Column:
    t = _trimmed(c)
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("bigint"))


def trigger_setting(c: str) -> Column:
    """'120 seconds' when blank, 'availableNow' in any letter case, else the text."""
    t = _trimmed(c)
    return (F.when(t.isNull(), F.lit(DEFAULT_TRIGGER))
            .when(F.lower(t) == AVAILABLE_NOW.lower(), F.lit(AVAILABLE_NOW))
            .otherwise(t))


def normalize_bronze(rows: DataFrame) -> DataFrame:
    """Typed stream settings from templated bronze control rows.

    Text is trimmed and blank becomes NULL. Integers that do not parse are NULL, except
    maxOffsetsPerTrigger (NULL when blank, meaning no cap, 1000 when unparseable) and
    optimize_batch_frequency (10 when blank or unparseable; below 1 is an error).
    Compaction is on unless optimized_write says 'false' in any case.
    """
    max_offsets = (F.when(_trimmed("maxOffsetsPerTrigger").isNull(), F.lit(None).cast("bigint"))
                   .otherwise(F.coalesce(_int_or_null("maxOffsetsPerTrigger"),
                                         F.lit(DEFAULT_MAX_OFFSETS_ON_BAD_VALUE).cast("bigint"))))
    freq = F.coalesce(_int_or_null("optimize_batch_frequency"),
                      F.lit(DEFAULT_COMPACTION_FREQUENCY).cast("bigint"))
    freq = F.when(freq < 1, F.raise_error(F.concat(
        F.lit("optimize_batch_frequency must be at least 1, got "), freq.cast("string")))
    ).otherwise(freq).cast("int")
    parts = F.filter(F.transform(F.split(_trimmed("partition_cols"), ";"), lambda x: F.trim(x)),
                     lambda x: x != "")
    return rows.select(
        _int_or_null("pipeline_id").try_cast("int").alias("pipeline_id"),
        _int_or_null("group_id").try_cast("int").alias("group_id"),
        _trimmed("kafka_topic").alias("kafka_topic"),
        _trimmed("region").alias("region"),
        _trimmed("bronze_database").alias("bronze_database"),
        _trimmed("bronze_table").alias("bronze_table"),
        _trimmed("bronze_checkpoint").alias("bronze_checkpoint"),
        trigger_setting("trigger_interval").alias("trigger_interval"),
        max_offsets.alias("max_offsets_per_trigger"),
        _int_or_null("minPartitions").try_cast("int").alias("min_partitions"),
        F.when(_trimmed("partition_cols").isNotNull(), parts).alias("partition_cols"),
        F.coalesce(F.lower(_trimmed("optimized_write")) != "false", F.lit(True)).alias("optimized_write"),
        freq.alias("optimize_batch_frequency"),
    )


def bronze_query_name(topic: Column, region: Column) -> Column:
    return F.concat(F.trim(topic), F.lit("_"), F.trim(region), F.lit("_stream"))


def silver_query_name(table: Column) -> Column:
    return F.concat(F.trim(table), F.lit("_stream"))


def lineage(silver_rows: DataFrame, bronze_rows: DataFrame) -> DataFrame:
    """Each silver pipeline beside every bronze pipeline landing its source table
    (equal trimmed bronze_database and bronze_table); unfed pipelines keep one row."""
    s = silver_rows.select(
        F.trim("pipeline_id").alias("silver_pipeline_id"), F.trim("silver_table").alias("silver_table"),
        F.trim("bronze_database").alias("s_db"), F.trim("bronze_table").alias("s_table"))
    b = bronze_rows.select(
        F.trim("bronze_database").alias("b_db"), F.trim("bronze_table").alias("bronze_table"),
        F.trim("pipeline_id").alias("bronze_pipeline_id"), F.trim("kafka_topic").alias("kafka_topic"),
        F.trim("region").alias("region"))
    joined = s.join(b, (s.s_db == b.b_db) & (s.s_table == b.bronze_table), "left")
    return joined.select("silver_pipeline_id", "silver_table", "bronze_table", "bronze_pipeline_id",
                         "kafka_topic", "region")


def selected_streams(bronze_rows: DataFrame, silver_rows: DataFrame,
                     group_id: str | None = None, pipeline_id: str | None = None) -> DataFrame:
    """The streams a run starts: control rows whose trimmed group_id and pipeline_id
    equal the given filters (ANDed; an unset filter matches all)."""
    def pick(df: DataFrame) -> DataFrame:
        if group_id is not None:
            df = df.where(F.trim("group_id") == F.lit(group_id.strip()))
        if pipeline_id is not None:
            df = df.where(F.trim("pipeline_id") == F.lit(pipeline_id.strip()))
        return df
    bronze = pick(bronze_rows).select(
        F.lit("bronze").alias("layer"), F.trim("pipeline_id").alias("pipeline_id"),
        bronze_query_name(F.col("kafka_topic"), F.col("region")).alias("query_name"),
        F.concat_ws(".", F.trim("bronze_database"), F.trim("bronze_table")).alias("target"),
        F.trim("bronze_checkpoint").alias("checkpoint"),
        trigger_setting("trigger_interval").alias("trigger"))
    silver = pick(silver_rows).select(
        F.lit("silver").alias("layer"), F.trim("pipeline_id").alias("pipeline_id"),
        silver_query_name(F.col("silver_table")).alias("query_name"),
        F.concat_ws(".", F.trim("silver_database"), F.trim("silver_table")).alias("target"),
        F.trim(F.concat(F.col("silver_checkpoint"), F.lit("_delta"))).alias("checkpoint"),
        trigger_setting("trigger_interval").alias("trigger"))
    return bronze.unionByName(silver)


def compaction_batches(commits: DataFrame, bronze_rows: DataFrame) -> DataFrame:
    """Micro-batches at which each ingest stream compacts its bronze table.

    A query matches the control row whose '<kafka_topic>_<region>_stream' equals its
    name. With compaction on, every batch_id divisible by the frequency N qualifies,
    batch 0 included; N is 10 when blank and must be at least 1.
    """
    ctl = bronze_rows.select(
        bronze_query_name(F.col("kafka_topic"), F.col("region")).alias("query_name"),
        F.coalesce(F.lower(_trimmed("optimized_write")) != "false", F.lit(True)).alias("on"),
        F.coalesce(_int_or_null("optimize_batch_frequency"),
                   F.lit(DEFAULT_COMPACTION_FREQUENCY).cast("bigint")).alias("n"))
    ctl = ctl.withColumn("n", F.when(F.col("n") < 1, F.raise_error(
        F.lit("optimize_batch_frequency must be at least 1"))).otherwise(F.col("n")))
    batches = commits.select("query_name", "batch_id").distinct()
    return (batches.join(ctl.where("on"), "query_name")
            .where(F.pmod(F.col("batch_id"), F.col("n")) == 0)
            .select("query_name", "batch_id").distinct())


def refresh_control_table(spark, layer: str, env: str, csv_path: str, table_path: str) -> DataFrame:
    """Refresh a control table from one control CSV.

    Reads the CSV (header row, every column a string, blank cells NULL), fills {env},
    runs every uniqueness rule (and, for silver, the start-time check) before writing,
    and only when all pass replaces the table and its schema at table_path. A failing
    file raises ControlValidationError naming each broken rule and leaves the previous
    table as it was. Returns the rows written.
    """
    from lakehop.sources import read_control_csv

    columns, templated, _ = LAYERS[layer]
    rows = fill_env(read_control_csv(spark, csv_path, columns), env, templated)
    by = ("_file",)
    found = refresh_violations(rows.withColumn("_file", F.lit(csv_path)), layer, by).collect()
    if found:
        broken = "; ".join(f"{r['rule']} = {r['key_value']!r} ({r['occurrences']} rows)" for r in found)
        raise ControlValidationError(f"{csv_path} breaks control rules: {broken}")
    rows.write.mode("overwrite").option("overwriteSchema", "true").parquet(table_path)
    return spark.read.parquet(table_path)


def uniqueness_summary(df: DataFrame, rules, by: tuple[str, ...] = ("control_file",)) -> DataFrame:
    """Per group of ``by`` and rule: rows, distinct key values (NULLs equal) and whether
    the rule holds; every rule is checked in one aggregation."""
    items = F.array(*[
        F.struct(F.lit(",".join(rule)).alias("rule"),
                 F.array(*[F.col(c).cast("string") for c in rule]).alias("vals"))
        for rule in rules
    ])
    exploded = df.select(*by, F.explode(items).alias("item")).select(*by, "item.rule", "item.vals")
    return (exploded.groupBy(*by, "rule")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("vals").alias("distinct_keys"))
            .withColumn("passes", F.col("rows") == F.col("distinct_keys")))
