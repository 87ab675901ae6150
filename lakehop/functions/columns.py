"""Scalar column helpers: partition dates, unit stripping, number parsing, templating."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY_MICROS = 86_400_000_000

#: An optionally signed whole number, surrounding white space allowed.
WHOLE_NUMBER = r"^\s*[+-]?[0-9]+\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def kafka_date(ts: Column | str = "timestamp") -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    micros = F.unix_micros(_col(ts))
    days = (micros - F.pmod(micros, F.lit(_DAY_MICROS))) / F.lit(_DAY_MICROS)
    return F.date_from_unix_date(days.cast("int"))


def is_whole_number(c: Column | str, allow_spaces: bool = True) -> Column:
    """True when the text is an optionally signed whole number."""
    pattern = WHOLE_NUMBER if allow_spaces else r"^[+-]?[0-9]+$"
    return _col(c).rlike(pattern)


def unit_int(c: Column | str, unit: str = "") -> Column:
    """Integer of a reading once its unit text is removed ('40%' -> 40, '8 mph' -> 8).

    Anything that is not a whole number after removal ('8 km/h', 'calm', '', '12.5')
    is NULL, as is a number beyond the integer range.
    """
    text = _col(c)
    if unit:
        text = F.replace(text, F.lit(unit), F.lit(""))
    return F.when(is_whole_number(text), text.try_cast("int"))


def decimal_int(c: Column | str) -> Column:
    """A decimal reading truncated toward zero ('12.5' -> 12, '-3' -> -3); else NULL."""
    return _col(c).try_cast("decimal(38,9)").try_cast("int")


def fill_placeholder(c: Column | str, value: str, placeholder: str = "{env}") -> Column:
    """Replace every occurrence of a literal placeholder, leaving other text unchanged."""
    return F.replace(_col(c), F.lit(placeholder), F.lit(value))


def micros_between(later: Column, earlier: Column) -> Column:
    """Microseconds from earlier to later, exact."""
    return F.unix_micros(later) - F.unix_micros(earlier)
