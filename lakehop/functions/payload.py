"""Classifying raw message values before they are parsed."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def text_of(value: Column | str = "value") -> Column:
    """The value bytes as a string, without validating them."""
    c = F.col(value) if isinstance(value, str) else value
    return c.cast("string")


def is_utf8(text: Column) -> Column:
    """True when the string holds valid UTF-8."""
    return F.is_valid_utf8(text)


def _parsed_alone(text: Column) -> tuple[Column, Column]:
    """The text parsed as the first item of an array, and whether it is one complete JSON document.

    JSON parsers stop at the end of a document. Text after it shows when the text's own digest
    follows in the array: only after a single document is it the second item.
    """
    digest = F.md5(text)
    items = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), digest, F.lit('"]')))
    return items, F.coalesce(F.try_variant_get(items, "$[1]", "string") == digest, F.lit(False))


def is_document(text: Column) -> Column:
    """True when the string is valid UTF-8 and one complete JSON document."""
    return is_utf8(text) & _parsed_alone(text)[1]


def json_shape(text: Column) -> Column:
    """Schema text of a JSON document ('OBJECT<...>', 'ARRAY<...>', ...); NULL if invalid."""
    return F.schema_of_variant(F.try_parse_json(text))


def payload_problem(value: Column | str = "value", field: str = "data") -> Column:
    """Why a message value cannot become a payload, or NULL when it can.

    The first reason that applies: 'null_value', 'empty_value', 'invalid_utf8',
    'invalid_json' (not one JSON document) or 'no_data_object' (not an object, or its
    ``field`` member missing or not an object).
    """
    raw = F.col(value) if isinstance(value, str) else value
    text = raw.cast("string")
    items, alone = _parsed_alone(text)
    member = F.try_variant_get(items, f"$[0].{field}", "variant")
    return (
        F.when(raw.isNull(), F.lit("null_value"))
        .when(F.length(raw) == 0, F.lit("empty_value"))
        .when(~is_utf8(text), F.lit("invalid_utf8"))
        .when(~alone, F.lit("invalid_json"))
        .when(~F.coalesce(F.schema_of_variant(member).startswith("OBJECT"), F.lit(False)), F.lit("no_data_object"))
    )
