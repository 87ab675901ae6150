"""Fixed schemas of the bronze layer and the column lists of the control tables."""

from pyspark.sql.types import (
    ArrayType, BinaryType, DateType, IntegerType, LongType, StringType, StructField,
    StructType, TimestampType,
)

#: The broker envelope exactly as the topic source delivers it.
HEADER = StructType([StructField("key", StringType()), StructField("value", BinaryType())])
ENVELOPE = StructType([
    StructField("key", BinaryType()),
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("timestamp", TimestampType()),
    StructField("timestampType", IntegerType()),
    StructField("value", BinaryType()),
    StructField("headers", ArrayType(HEADER)),
])
ENVELOPE_COLUMNS = [f.name for f in ENVELOPE.fields]

#: Bronze rows: the envelope unchanged plus the partition column kafka_date.
BRONZE = StructType(ENVELOPE.fields + [StructField("kafka_date", DateType())])
BRONZE_COLUMNS = [f.name for f in BRONZE.fields]
BRONZE_PARTITION = "kafka_date"

#: Columns of a bronze control row, in file order.
BRONZE_CONTROL_COLUMNS = [
    "pipeline_id", "group_id", "kafka_topic", "username_key", "password_key", "server",
    "region", "bronze_table", "bronze_database", "bronze_checkpoint", "trigger_interval",
    "maxOffsetsPerTrigger", "minPartitions", "partition_cols", "optimized_write",
    "optimize_batch_frequency",
]
#: Columns of a silver control row, in file order.
SILVER_CONTROL_COLUMNS = [
    "pipeline_id", "group_id", "bronze_database", "bronze_table", "silver_database",
    "silver_table", "silver_checkpoint", "silver_transformation_json_path", "use_schema",
    "schema_json_loc", "partition_cols", "silver_custom_merge_path", "trigger_interval",
    "delta_starting_timestamp", "maxBytesPerTrigger",
]
#: Bronze control columns whose {env} placeholder is filled at refresh.
BRONZE_TEMPLATED = ["kafka_topic", "bronze_table", "bronze_checkpoint"]
#: Silver control columns whose {env} placeholder is filled at refresh.
SILVER_TEMPLATED = [
    "bronze_table", "silver_table", "silver_checkpoint", "silver_transformation_json_path",
    "schema_json_loc", "silver_custom_merge_path",
]
#: Uniqueness rules of the control tables: each tuple may hold a value only once.
BRONZE_RULES = [("pipeline_id",), ("kafka_topic", "region"), ("bronze_table", "region"),
                ("bronze_checkpoint",)]
SILVER_RULES = [("pipeline_id",), ("silver_table",), ("silver_checkpoint",)]

#: Silver weather_v1 columns: lineage of the record, then the seven readings.
WEATHER_SILVER_COLUMNS = [
    "message_key", "load_time", "kafka_topic", "kafka_partition", "kafka_offset",
    "kafka_timestamp", "kafka_date", "location", "time", "info", "temperature",
    "precipitation", "humidiy", "wind",
]
