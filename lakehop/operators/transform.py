"""The silver transformation: one code path for batch backfills and streams."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from lakehop.functions import is_document
from lakehop.operators.spec import TransformSpec

DEFAULT_WATERMARK_DELAY = "3 days"


def envelope_steps(df: DataFrame, spec: TransformSpec, *,
                   watermark_delay: str = DEFAULT_WATERMARK_DELAY,
                   dedup_within_watermark: bool = False) -> DataFrame:
    """Steps on the raw envelope, before parsing: stream_filter, then stream_dedup.

    Dedup keeps the first arrival per key. With an event-time watermark, records older
    than the watermark are dropped; by default the key state is kept for good (as
    dropDuplicates does when the event time is not a key), while
    ``dedup_within_watermark`` lets it expire once the watermark passes.
    """
    for predicate in spec.stream_filter:
        df = df.filter(predicate)
    if spec.stream_dedup:
        keys = list(spec.stream_dedup)
        df = df.withWatermark(spec.watermark_col, watermark_delay)
        df = df.dropDuplicatesWithinWatermark(keys) if dedup_within_watermark else df.dropDuplicates(keys)
    return df


def null_struct(schema: StructType):
    return F.struct(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])


def with_payload(df: DataFrame, schema: DataType | None) -> DataFrame:
    """Add ``payload``: the value parsed against schema, or the value as text.

    NULL and empty values give a NULL payload; values that are not valid UTF-8 or not
    parseable JSON keep their row with a payload whose fields are NULL.
    """
    text = F.col("value").cast("string")
    if schema is None:
        return df.withColumn("payload", text)
    parsed = F.from_json(text, schema)
    if isinstance(schema, StructType):
        parsed = F.when(text.isNull() | (F.trim(text) == "") | is_document(text), parsed).otherwise(null_struct(schema))
    return df.withColumn("payload", parsed)


def row_steps(df: DataFrame, spec: TransformSpec) -> DataFrame:
    """Steps after parsing: explode, pos_explode, select, where."""
    for array_expr, alias in spec.explode:
        df = df.withColumn(alias, F.explode(F.expr(array_expr)))
    for array_expr, pos, alias in spec.pos_explode:
        df = df.select("*", F.posexplode(F.expr(array_expr)).alias(pos, alias))
    if spec.select is not None:
        df = df.selectExpr(*spec.select)
    for predicate in spec.where:
        df = df.where(predicate)
    return df


def silver_transform(bronze: DataFrame, spec: TransformSpec, schema: DataType | None, *,
                     watermark_delay: str = DEFAULT_WATERMARK_DELAY,
                     dedup_within_watermark: bool = False) -> DataFrame:
    """Bronze rows to silver rows under a spec, for a batch or a streaming frame."""
    df = envelope_steps(bronze, spec, watermark_delay=watermark_delay,
                        dedup_within_watermark=dedup_within_watermark)
    return row_steps(with_payload(df, schema), spec)
