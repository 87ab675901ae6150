"""Which fields JSON messages really have, beside those that their schema declares."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DataType, NullType, NumericType, StructType

from lakehop.functions import is_document
from lakehop.session import ship_package

_FOUND = "topic string, path string, json_type string, records long, first_seen timestamp, last_seen timestamp"
_ARROW_FOUND = pa.schema([("topic", pa.string()), ("path", pa.string()), ("json_type", pa.string()), ("records", pa.int64()),
                          ("first_seen", pa.timestamp("us", "UTC")), ("last_seen", pa.timestamp("us", "UTC"))])
_TYPES = {dict: "object", list: "array", str: "string", bool: "boolean", int: "number", float: "number", type(None): "null"}


def json_paths(document) -> set[tuple[str, str]]:
    """Path and type of every value in a parsed JSON document: '$', then '.name' and '[]'."""
    found, waiting = set(), [("$", document)]
    while waiting:
        path, value = waiting.pop()
        found.add((path, _TYPES[type(value)]))
        if isinstance(value, dict):
            waiting.extend((f"{path}.{name}", inner) for name, inner in value.items())
        elif isinstance(value, list):
            waiting.extend((f"{path}[]", inner) for inner in value)
    return found


def schema_paths(schema: DataType, path: str = "$") -> set[tuple[str, str]]:
    """The paths and types of the values that a payload schema declares."""
    if isinstance(schema, StructType):
        return {(path, "object")}.union(*(schema_paths(f.dataType, f"{path}.{f.name}") for f in schema.fields))
    if isinstance(schema, ArrayType):
        return {(path, "array")} | schema_paths(schema.elementType, f"{path}[]")
    kinds = {NumericType: "number", BooleanType: "boolean", NullType: "null"}
    return {(path, next((name for kind, name in kinds.items() if isinstance(schema, kind)), "string"))}


def _paths_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each batch of records: how many have each path and type, and from when to when."""
    for batch in batches:
        found: dict[tuple, list] = {}
        for topic, text, time in zip(*(column.to_pylist() for column in batch.columns)):
            for path, kind in json_paths(json.loads(text, strict=False)):
                seen = found.setdefault((topic, path, kind), [0, time, time])
                seen[0] += 1
                seen[1], seen[2] = min(seen[1], time), max(seen[2], time)
        rows = [(topic, path.encode(errors="replace").decode(), kind, *seen) for (topic, path, kind), seen in found.items()]
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], f.type) for i, f in enumerate(_ARROW_FOUND)], schema=_ARROW_FOUND)


def field_drift(records: DataFrame, schemas: dict[str, DataType]) -> DataFrame:
    """The values that the topics' messages hold, by path and JSON type, and whether they are declared.

    records has topic, timestamp and value; values that aren't one JSON document are skipped. schemas
    has each topic's payload schema. A null is declared wherever its path is.
    """
    ship_package(records.sparkSession)
    text = F.col("value").cast("string")
    found = (records.where(is_document(text)).select("topic", text.alias("text"), "timestamp")
             .mapInArrow(_paths_of, _FOUND).groupBy("topic", "path", "json_type")
             .agg(F.sum("records").alias("records"), F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen")))
    known = {(topic, *value) for topic, schema in schemas.items() for value in schema_paths(schema)}
    known |= {(topic, path, "null") for topic, path, _ in known}
    declared = records.sparkSession.createDataFrame(sorted(known), "topic string, path string, json_type string")
    return (found.join(F.broadcast(declared.withColumn("declared", F.lit(True))), ["topic", "path", "json_type"], "left")
            .fillna(False, "declared"))
