"""Where records come from: topic streams, bronze tables, control CSVs and spec files."""

from lakehop.sources.bronze import (
    bronze_batch, bronze_date_range, bronze_stream, land_bronze_batch, to_bronze,
)
from lakehop.sources.controls import read_control_csv
from lakehop.sources.specs import SpecStore
from lakehop.sources.tables import read_table, table_path

__all__ = [
    "SpecStore", "bronze_batch", "bronze_date_range", "bronze_stream",
    "land_bronze_batch", "read_control_csv", "read_table",
    "table_path", "to_bronze",
]
