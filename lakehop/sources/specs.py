"""Spec files: transformation specs, payload schemas and merge templates, by path."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class SpecStore:
    """Looks up the text of a spec file by path.

    Specs live either as files on a shared filesystem or as rows (path, kind, body) of a
    table. Each lookup fetches one small file to the driver, where streams are planned.
    """

    def __init__(self, spark: SparkSession, table: DataFrame | None = None):
        self._spark = spark
        self._table = table

    @classmethod
    def from_table(cls, spark: SparkSession, table: DataFrame) -> "SpecStore":
        return cls(spark, table)

    def read(self, path: str) -> str | None:
        """Body of the file at path, or None when there is no such file."""
        if self._table is not None:
            rows = self._table.where(F.col("path") == F.lit(path)).select("body").limit(1).collect()
            return rows[0]["body"] if rows else None
        try:
            rows = self._spark.read.option("wholetext", "true").text(path).collect()
        except Exception:
            return None
        return rows[0][0] if rows else None

    def read_many(self, paths) -> dict[str, str]:
        """Bodies of several spec files in one lookup; missing files are left out."""
        wanted = sorted({p for p in paths if p})
        if not wanted:
            return {}
        if self._table is not None:
            rows = self._table.where(F.col("path").isin(wanted)).select("path", "body").collect()
            return {r["path"]: r["body"] for r in rows}
        return {p: body for p in wanted if (body := self.read(p)) is not None}

    def require(self, path: str) -> str:
        body = self.read(path)
        if body is None:
            raise FileNotFoundError(f"spec file not found: {path}")
        return body
