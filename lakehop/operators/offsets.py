"""Offset bookkeeping: published positions, consumer lag, commit-log checks, gaps, and
mapping records to the micro-batches that read them.

Kafka partitions can be badly skewed (one hot key fills one partition), so nothing here
windows or groups over whole topic partitions: work is keyed by (topic, partition,
offset) or by offset buckets, and only small boundary or aggregate sets are ranked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakehop.operators.joins import broadcast_if_small

TP = ["topic", "partition"]
TPO = ["topic", "partition", "offset"]
CONSUMER_GROUP_SUFFIX = "-lakehouse-ingestion-worker"

#: Offsets that one task orders at a time.
OFFSET_BLOCK = 100_000


def distinct_records(df: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset); rows at one position are copies."""
    return df.dropDuplicates(TPO)


def end_offsets(records: DataFrame) -> DataFrame:
    """Next offset to read per topic partition and the consumer group it belongs to."""
    return (records.groupBy(*TP).agg((F.max("offset") + 1).alias("next_offset"))
            .select(F.concat(F.col("topic"), F.lit(CONSUMER_GROUP_SUFFIX)).alias("consumer_group"),
                    "topic", "partition", "next_offset"))


def furthest_offsets(published: DataFrame, earlier: DataFrame | None) -> DataFrame:
    """Two sets of next offsets as one: the greater wins for each topic partition."""
    both = published if earlier is None else published.unionByName(earlier)
    return both.groupBy("consumer_group", *TP).agg(F.max("next_offset").alias("next_offset"))


def consumer_lag(records: DataFrame, commits: DataFrame) -> DataFrame:
    """Per committed query and partition: committed position, latest offset, lag and the
    distinct records at or above the committed position."""
    committed = commits.groupBy("query_name", *TP).agg(F.max("end_offset").alias("committed_offset"))
    latest = records.groupBy(*TP).agg((F.max("offset") + 1).alias("latest_offset"))
    pending = (records.select(*TPO).join(broadcast_if_small(committed), TP)
               .where(F.col("offset") >= F.col("committed_offset"))
               .select("query_name", *TPO).distinct()
               .groupBy("query_name", *TP).agg(F.count(F.lit(1)).alias("pending_records")))
    latest_offset = F.coalesce(F.col("latest_offset"), F.lit(0).cast("bigint"))
    return (committed.join(latest, TP, "left").join(pending, ["query_name", *TP], "left")
            .select("query_name", "topic", "partition", "committed_offset",
                    latest_offset.alias("latest_offset"),
                    (latest_offset - F.col("committed_offset")).alias("lag"),
                    F.coalesce("pending_records", F.lit(0).cast("bigint")).alias("pending_records")))


def commit_log_check(commits: DataFrame) -> DataFrame:
    """Continuity of committed offset ranges per query and partition: batches, breaks
    (a batch not starting where the previous batch ended), shrinking ranges and the last
    batch. The commit log holds a row per batch and partition, far fewer than records."""
    c = commits.dropDuplicates(["query_name", "partition", "batch_id"])
    w = Window.partitionBy("query_name", "partition").orderBy("batch_id")
    prev_end = F.lag("end_offset").over(w)
    flagged = c.select("query_name", "partition", "batch_id", "start_offset", "end_offset",
                       F.coalesce(prev_end != F.col("start_offset"), F.lit(False)).alias("brk"))
    return flagged.groupBy("query_name", "partition").agg(
        F.count(F.lit(1)).alias("batches"),
        F.sum(F.col("brk").cast("bigint")).alias("breaks"),
        F.sum((F.col("end_offset") < F.col("start_offset")).cast("bigint")).alias("shrinking"),
        F.max("batch_id").alias("last_batch_id"),
        F.max_by("end_offset", "batch_id").alias("last_end_offset"),
    )


def with_previous(records: DataFrame, *carried: str) -> DataFrame:
    """Each distinct record's position and carried columns, with ``previous``: a struct of
    the offset and the carried columns of the record before it in its partition (NULL for
    the first).

    Offsets are ordered within blocks, and the last record of a block comes before the first
    of the next one. So no task orders a whole partition, only the ends of its blocks.
    """
    rows = (records.select(*TPO, *carried).distinct()
            .withColumn("_block", F.floor(F.col("offset") / OFFSET_BLOCK)))
    record = F.struct("offset", *carried)
    ends = rows.groupBy(*TP, "_block").agg(F.max(record).alias("_last"))
    edges = ends.select(*TP, "_block", F.lag("_last").over(Window.partitionBy(*TP).orderBy("_block")).alias("_edge"))
    within = F.lag(record).over(Window.partitionBy(*TP, "_block").orderBy("offset"))
    return (rows.withColumn("_before", within).join(edges, [*TP, "_block"])
            .select(*TPO, *carried, F.coalesce("_before", "_edge").alias("previous")))


def offset_gaps(records: DataFrame) -> DataFrame:
    """Maximal runs of missing offsets between 0 and the greatest present offset."""
    expected = F.coalesce(F.col("previous.offset") + 1, F.lit(0).cast("bigint"))
    return (with_previous(records).withColumn("gap_start", expected)
            .where(F.col("offset") > F.col("gap_start"))
            .select(*TP, "gap_start", (F.col("offset") - 1).alias("gap_end"),
                    (F.col("offset") - F.col("gap_start")).alias("missing")))


def producer_retries(records: DataFrame) -> DataFrame:
    """Records whose key and value bytes equal those of the previous present record of
    their partition; both must be non-NULL. Digests stand for the bytes, so no payload is
    shuffled."""
    content = F.when(F.col("key").isNotNull() & F.col("value").isNotNull(),
                     F.concat(F.sha2("key", 256), F.sha2("value", 256)))
    return (with_previous(records.select(*TPO, content.alias("_content")), "_content")
            .where(F.col("_content") == F.col("previous._content"))
            .select(*TPO, F.col("previous.offset").alias("previous_offset")))


def range_bucket_width(ranges: DataFrame) -> int:
    """Offset bucket width for range joins: about the median committed range length,
    so a range spans few buckets and a bucket meets few ranges."""
    row = ranges.agg(F.percentile_approx(F.col("end_offset") - F.col("start_offset"), 0.5)).first()
    median = row[0] if row and row[0] is not None else 1
    return max(1, int(median))


def renumbered(records: DataFrame) -> DataFrame:
    """Each distinct record with new_offset, its number from 0 without gaps in its partition, by ascending offset.

    Records are counted within blocks of offsets and numbered from the sum of the blocks before, so no task
    orders a whole partition. Of the copies of a record the one with the least timestamp stays.
    """
    block = F.floor(F.col("offset") / OFFSET_BLOCK)
    sizes = records.select(*TPO).distinct().groupBy(*TP, block.alias("_block")).agg(F.count(F.lit(1)).alias("_size"))
    before = F.sum("_size").over(Window.partitionBy(*TP).orderBy("_block")) - F.col("_size")
    starts = sizes.select(*TP, "_block", before.alias("_start"))
    within = Window.partitionBy(*TP, "_block").orderBy("offset", "timestamp")
    firsts = (records.withColumn("_block", block)
              .withColumns({"_number": F.dense_rank().over(within), "_before": F.lag("offset").over(within)})
              .where("_before is null or _before != offset"))
    return (firsts.join(broadcast_if_small(starts), [*TP, "_block"])
            .withColumn("new_offset", F.col("_start") + F.col("_number") - 1)
            .drop("_block", "_start", "_number", "_before"))


def resume_positions(records: DataFrame, commits: DataFrame) -> DataFrame:
    """Per query and partition of the commit log: next_offset, the number of distinct records below its
    greatest committed offset. There a query resumes once the records were renumbered."""
    committed = commits.groupBy("query_name", *TP).agg(F.max("end_offset").alias("_end"))
    read = (records.select(*TPO).distinct().join(broadcast_if_small(committed), TP).where(F.col("offset") < F.col("_end"))
            .groupBy("query_name", *TP).agg(F.count(F.lit(1)).alias("next_offset")))
    return committed.drop("_end").join(read, ["query_name", *TP], "left").fillna(0, ["next_offset"])


def records_in_ranges(records: DataFrame, ranges: DataFrame, width: int | None = None) -> DataFrame:
    """Join each record to every committed range [start_offset, end_offset) of its topic
    partition that holds its offset.

    A range join as an equi-join on (topic, partition, offset bucket): each range is
    listed under the buckets it covers, so the records of a hot partition spread over
    many join keys and each compares with a handful of ranges.
    """
    w = width or range_bucket_width(ranges)
    listed = (ranges.where(F.col("end_offset") > F.col("start_offset"))
              .withColumn("_bucket", F.explode(F.sequence(
                  F.floor(F.col("start_offset") / w), F.floor((F.col("end_offset") - 1) / w)))))
    keyed = records.withColumn("_bucket", F.floor(F.col("offset") / w))
    return (keyed.join(broadcast_if_small(listed), [*TP, "_bucket"])
            .where((F.col("offset") >= F.col("start_offset")) & (F.col("offset") < F.col("end_offset")))
            .drop("_bucket"))


def commits_of(commits: DataFrame, query_name: str) -> DataFrame:
    """Distinct commit rows of one query."""
    return (commits.where(F.col("query_name") == F.lit(query_name))
            .dropDuplicates(["query_name", "partition", "batch_id"]))


def assign_batches(records: DataFrame, commits: DataFrame) -> DataFrame:
    """Add batch_id: the committed batch whose range holds the record's offset (the
    earliest if several), or one past the last batch for records no batch read."""
    ranges = commits.select("topic", "partition", "batch_id", "start_offset", "end_offset")
    matched = (records_in_ranges(records.select(*TPO).distinct(), ranges)
               .groupBy(*TPO).agg(F.min("batch_id").alias("batch_id")))
    final_batch = commits.agg(F.coalesce(F.max("batch_id") + 1, F.lit(0).cast("bigint"))).scalar()
    return (records.join(matched, TPO, "left")
            .withColumn("batch_id", F.coalesce(F.col("batch_id"), final_batch)))


def batch_sizes(records: DataFrame, commits: DataFrame) -> DataFrame:
    """Per committed micro-batch: commit time, offsets spanned and distinct records read."""
    c = commits.dropDuplicates(["query_name", "partition", "batch_id"])
    spans = c.groupBy("query_name", "batch_id").agg(
        F.min("committed_at").alias("committed_at"),
        F.sum(F.col("end_offset") - F.col("start_offset")).alias("offsets_read"))
    ranges = c.select("query_name", "topic", "partition", "batch_id", "start_offset", "end_offset")
    read = (records_in_ranges(records.select(*TPO).distinct(), ranges)
            .groupBy("query_name", "batch_id").agg(F.count(F.lit(1)).alias("records_read")))
    return (spans.join(read, ["query_name", "batch_id"], "left")
            .select("query_name", "batch_id", "committed_at", "offsets_read",
                    F.coalesce("records_read", F.lit(0).cast("bigint")).alias("records_read")))
