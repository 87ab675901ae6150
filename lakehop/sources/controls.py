"""Control CSV files: a header row, every column a string, blank cells NULL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType


def read_control_csv(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read control rows with the given columns, all as strings; blank cells are NULL."""
    schema = StructType([StructField(c, StringType()) for c in columns])
    return (spark.read.option("header", "true").option("enforceSchema", "false")
            .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
            .schema(schema).csv(path))
