"""Event-time watermarks replayed over recorded micro-batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakehop.operators.offsets import TPO, assign_batches


def batch_watermarks(assigned: DataFrame, delay: str) -> DataFrame:
    """Watermark of each batch: the greatest event time of all earlier batches minus the
    delay (NULL for the first). Works on the per-batch maxima, one row per batch, and
    batches are processed in order, so one ordered pass computes it."""
    per_batch = assigned.groupBy("batch_id").agg(F.max("timestamp").alias("batch_max"))
    earlier = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)
    return per_batch.select("batch_id", (F.max("batch_max").over(earlier)
                                         - F.expr(f"INTERVAL {delay}")).alias("watermark"))


def on_time(assigned: DataFrame, delay: str) -> DataFrame:
    """The rows that come after the watermark of their batch, with that watermark (NULL in
    the first batch, which has none)."""
    marks = batch_watermarks(assigned, delay)
    return (assigned.join(marks, "batch_id")
            .where(F.col("watermark").isNull() | (F.col("timestamp") > F.col("watermark"))))


def first_within_delay(rows: DataFrame, content: tuple[str, ...], delay: str) -> DataFrame:
    """Positions of the rows whose content is new, or was forgotten, when their batch came.

    Rows need batch_id and watermark (see on_time). The first row of a content in a batch, by
    partition and offset, counts for that batch. It is remembered until the watermark passes
    its timestamp by the delay; rows that find their content remembered are dropped. NULLs are
    equal. Digests stand for the content, and a content has at most one entry for each batch,
    however often it was sent.
    """
    digest = F.concat_ws("/", *[F.coalesce(F.sha2(c, 256), F.lit("-")) for c in content])
    position = F.struct("partition", "offset", "topic", "timestamp")
    entries = (rows.select(digest.alias("content"), "batch_id", "watermark", position.alias("row"))
               .groupBy("content", "batch_id", "watermark").agg(F.min("row").alias("row"))
               .groupBy("content").agg(F.sort_array(F.collect_list(F.struct("batch_id", "watermark", "row"))).alias("entries")))
    expiry = lambda row: row["timestamp"] + F.expr(f"INTERVAL {delay}")

    def step(state, entry):
        new = state["expires"].isNull() | F.coalesce(entry["watermark"] > state["expires"], F.lit(False))
        return F.when(new, F.struct(expiry(entry["row"]).alias("expires"),
                                    F.array_append(state["kept"], entry["row"]).alias("kept"))).otherwise(state)

    nothing = F.struct(F.lit(None).cast("timestamp").alias("expires"),
                       F.filter(F.transform("entries", lambda e: e["row"]), lambda _: F.lit(False)).alias("kept"))
    kept = F.aggregate("entries", nothing, step, lambda state: state["kept"])
    return entries.select(F.explode(kept).alias("row")).select("row.topic", "row.partition", "row.offset")


def late_records(records: DataFrame, commits: DataFrame, delay: str = "3 days") -> DataFrame:
    """Distinct records whose timestamp is not after the watermark of their batch."""
    assigned = assign_batches(records, commits)
    marks = batch_watermarks(assigned, delay)
    return (assigned.join(marks, "batch_id").where(F.col("timestamp") <= F.col("watermark"))
            .dropDuplicates(TPO)
            .select("topic", "partition", "offset", "timestamp", "batch_id", "watermark"))
