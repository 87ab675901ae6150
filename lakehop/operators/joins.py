"""Join helpers that keep shuffles and broadcasts under control."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Largest side, in rows, that a join may broadcast after counting it.
BROADCAST_MAX_ROWS = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark df for broadcast when it has at most max_rows rows, else leave it to a
    shuffle join. Counting costs one job over df, which callers use only for sides that
    are aggregates or control data."""
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def free_name(columns: list[str], base: str) -> str:
    """A column name not among columns, derived from base."""
    name, n = base, 0
    taken = set(columns)
    while name in taken:
        n += 1
        name = f"{base}_{n}"
    return name
