"""Transformation specs: the JSON documents of Spark SQL fragments that define a silver
table, and the payload schemas they are read with."""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

#: The keys a transformation spec may hold, in the order their steps run.
SPEC_KEYS = (
    "stream_filter", "stream_dedup", "watermark_col", "explode", "pos_explode", "select",
    "where", "merge_cols", "sequence_dict", "sink_filter",
)
DEFAULT_WATERMARK_COL = "timestamp"


class SpecError(ValueError):
    """A spec that cannot run."""


def _str_list(obj: dict, key: str) -> tuple[str, ...]:
    value = obj.get(key)
    if value is None:
        return ()
    if not isinstance(value, list) or not all(isinstance(v, str) for v in value):
        raise SpecError(f"{key} must be a list of strings")
    return tuple(value)


def _str_map(obj: dict, key: str) -> dict:
    value = obj.get(key)
    if value is None:
        return {}
    if not isinstance(value, dict):
        raise SpecError(f"{key} must be an object")
    return value


@dataclass(frozen=True)
class TransformSpec:
    """A parsed transformation spec. Steps run in a fixed order whatever the key order:
    stream_filter, stream_dedup (with watermark_col), payload, explode, pos_explode,
    select, where; merge_cols, sequence_dict and sink_filter drive the upsert."""

    stream_filter: tuple[str, ...] = ()
    stream_dedup: tuple[str, ...] = ()
    watermark_col: str = DEFAULT_WATERMARK_COL
    explode: tuple[tuple[str, str], ...] = ()
    pos_explode: tuple[tuple[str, str, str], ...] = ()
    select: tuple[str, ...] | None = None
    where: tuple[str, ...] = ()
    merge_cols: tuple[str, ...] = ()
    sequence: tuple[tuple[str, bool], ...] = ()
    sink_filter: tuple[str, ...] = ()
    ignored_keys: tuple[str, ...] = ()

    @property
    def is_upsert(self) -> bool:
        return bool(self.merge_cols)

    @property
    def dedup_enabled(self) -> bool:
        return bool(self.stream_dedup)

    @classmethod
    def parse(cls, text: str) -> "TransformSpec":
        try:
            obj = json.loads(text)
        except json.JSONDecodeError as err:
            raise SpecError(f"spec is not valid JSON: {err}") from err
        if not isinstance(obj, dict):
            raise SpecError("spec must be a JSON object")
        watermark = obj.get("watermark_col")
        if not isinstance(watermark, str) or not watermark.strip():
            watermark = DEFAULT_WATERMARK_COL
        pos = []
        for array_expr, names in _str_map(obj, "pos_explode").items():
            parts = str(names).split(";")
            if len(parts) != 2:
                raise SpecError(f"pos_explode value must be 'pos;alias': {names!r}")
            pos.append((array_expr, parts[0].strip(), parts[1].strip()))
        select = obj.get("select")
        if select is not None:
            select = _str_list(obj, "select")
        sequence = tuple((c, bool(asc)) for c, asc in _str_map(obj, "sequence_dict").items())
        spec = cls(
            stream_filter=_str_list(obj, "stream_filter"),
            stream_dedup=_str_list(obj, "stream_dedup"),
            watermark_col=watermark,
            explode=tuple((k, str(v)) for k, v in _str_map(obj, "explode").items()),
            pos_explode=tuple(pos),
            select=select,
            where=_str_list(obj, "where"),
            merge_cols=_str_list(obj, "merge_cols"),
            sequence=sequence,
            sink_filter=_str_list(obj, "sink_filter"),
            ignored_keys=tuple(sorted(k for k in obj if k not in SPEC_KEYS)),
        )
        if spec.merge_cols and not spec.sequence:
            raise SpecError("merge_cols is set but sequence_dict is empty")
        return spec


def parse_schema(spark: SparkSession, text: str) -> DataType:
    """A payload schema from Spark's struct JSON or from DDL text ('data string')."""
    try:
        return StructType.fromJson(json.loads(text))
    except (json.JSONDecodeError, KeyError, TypeError, AttributeError):
        probe = spark.range(0).select(F.from_json(F.lit(None).cast("string"), text.strip()).alias("p"))
        return probe.schema["p"].dataType


def spec_report(spec_files: DataFrame) -> DataFrame:
    """Check transformation spec files before streams start, one row per spec file.

    parses: the body is a JSON object (other columns NULL otherwise);
    merge_without_sequence: merge_cols is a non-empty list while sequence_dict is
    missing or empty; dedup_enabled: stream_dedup is a non-empty list; watermark_col:
    the effective event-time column; ignored_keys: top-level keys no step reads.
    """
    body = F.col("body")
    doc = F.try_parse_json(body)
    parses = F.coalesce(F.schema_of_variant(doc).startswith("OBJECT"), F.lit(False))

    def member(name: str) -> Column:
        return F.try_variant_get(doc, f"$.{name}", "variant")

    def n_items(name: str) -> Column:
        m = member(name)
        return F.when(F.schema_of_variant(m).startswith("ARRAY"), F.json_array_length(F.to_json(m)))

    def n_keys(name: str) -> Column:
        m = member(name)
        return F.when(F.schema_of_variant(m).startswith("OBJECT"), F.size(F.json_object_keys(F.to_json(m))))

    wm = member("watermark_col")
    wm_text = F.when(F.schema_of_variant(wm) == "STRING", F.try_variant_get(doc, "$.watermark_col", "string"))
    known = F.array(*[F.lit(k) for k in SPEC_KEYS])
    keys = F.json_object_keys(body)
    return spec_files.where(F.col("kind") == "transformation").select(
        "path",
        parses.alias("parses"),
        F.when(parses, (F.coalesce(n_items("merge_cols"), F.lit(0)) > 0)
               & (F.coalesce(n_keys("sequence_dict"), F.lit(0)) == 0)).alias("merge_without_sequence"),
        F.when(parses, F.coalesce(n_items("stream_dedup"), F.lit(0)) > 0).alias("dedup_enabled"),
        F.when(parses, F.when(F.trim(wm_text) != "", wm_text).otherwise(F.lit(DEFAULT_WATERMARK_COL)))
        .alias("watermark_col"),
        F.when(parses, F.array_sort(F.filter(keys, lambda k: ~F.array_contains(known, k))))
        .alias("ignored_keys"),
    )
