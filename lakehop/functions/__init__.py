"""Column functions shared by the jobs. All but title_case run inside the JVM."""

from lakehop.functions.columns import (
    decimal_int, fill_placeholder, is_whole_number, kafka_date, micros_between,
    unit_int,
)
from lakehop.functions.html import composed, title_case, with_element_texts
from lakehop.functions.payload import is_document, is_utf8, json_shape, payload_problem, text_of

__all__ = [
    "composed", "decimal_int", "fill_placeholder", "is_document", "is_utf8", "is_whole_number",
    "json_shape", "kafka_date", "micros_between", "payload_problem", "text_of",
    "title_case", "unit_int", "with_element_texts",
]
