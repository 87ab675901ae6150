"""Typed pipeline settings built from one control row (a small dict on the driver)."""

from __future__ import annotations

import datetime as dt
import re
import time
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from lakehop.operators.control import (
    AVAILABLE_NOW, DEFAULT_COMPACTION_FREQUENCY, DEFAULT_MAX_OFFSETS_ON_BAD_VALUE, DEFAULT_TRIGGER,
    ControlValidationError,
)
from lakehop.tables import list_children

DEFAULT_MAX_BYTES = "1g"
SILVER_COMPACTION_FREQUENCY = 100
_BYTE_UNITS = {"": 1, "b": 1, "k": 1024, "m": 1024 ** 2, "g": 1024 ** 3, "t": 1024 ** 4}


def blank_to_none(value) -> str | None:
    if value is None:
        return None
    text = str(value).strip()
    return text or None


def parse_int(value) -> int | None:
    text = blank_to_none(value)
    return int(text) if text is not None and re.fullmatch(r"[+-]?\d+", text) else None


def parse_bool(value, default: bool) -> bool:
    """'true'/'false' in any letter case; blank or other text gives the default."""
    text = blank_to_none(value)
    if text is None:
        return default
    if text.lower() == "true":
        return True
    if text.lower() == "false":
        return False
    return default


def parse_trigger(value) -> str:
    """'120 seconds' when blank, 'availableNow' in any letter case, else the text."""
    text = blank_to_none(value)
    if text is None:
        return DEFAULT_TRIGGER
    return AVAILABLE_NOW if text.lower() == AVAILABLE_NOW.lower() else text


def trigger_options(trigger: str) -> dict:
    """Keyword arguments for DataStreamWriter.trigger."""
    if trigger.lower() == AVAILABLE_NOW.lower():
        return {"availableNow": True}
    return {"processingTime": trigger}


def is_available_now(trigger: str) -> bool:
    return "availableNow" in trigger_options(trigger)


def last_batch(spark: SparkSession, checkpoint: str) -> int:
    """The last micro-batch that a checkpoint committed; -1 before the first."""
    names = [path.rstrip("/").rsplit("/", 1)[1] for path, _, _ in list_children(spark, f"{checkpoint}/commits")]
    return max((int(name) for name in names if name.isdigit()), default=-1)


def compaction_due(before: int, last: int, every: int) -> bool:
    """Whether the number of a batch after before, up to last, is a multiple of every (0 is one)."""
    return last // every > before // every


def finish_batch(query: StreamingQuery) -> None:
    """Let a timed query end its first batch, and any that runs, then stop it."""
    while query.isActive and (query.lastProgress is None or query.status["isTriggerActive"]):
        time.sleep(0.05)
    if query.exception() is not None:
        raise query.exception()
    query.stop()


def parse_bytes(value, default: str = DEFAULT_MAX_BYTES) -> int:
    """A byte count from text like '1g' or '512m'; the default when blank or unreadable."""
    text = (blank_to_none(value) or default).lower()
    m = re.fullmatch(r"(\d+)\s*([kmgt]?)b?", text)
    if not m:
        m = re.fullmatch(r"(\d+)\s*([kmgt]?)b?", default.lower())
    return int(m.group(1)) * _BYTE_UNITS[m.group(2)]


def parse_start_time(value) -> dt.datetime | None:
    """A UTC start time from 'YYYY-M-D' or 'YYYY-M-D H:M:S'; None when blank.

    Anything else, such as '2024-02-30', raises ControlValidationError."""
    text = blank_to_none(value)
    if text is None:
        return None
    m = re.fullmatch(r"(\d{4})-(\d{1,2})-(\d{1,2})(?: (\d{1,2}):(\d{1,2}):(\d{1,2}))?", text)
    try:
        if not m:
            raise ValueError(text)
        parts = [int(p) if p is not None else 0 for p in m.groups()]
        return dt.datetime(*parts, tzinfo=dt.timezone.utc)
    except ValueError as err:
        raise ControlValidationError(f"invalid delta_starting_timestamp: {text!r}") from err


def split_list(value) -> tuple[str, ...]:
    text = blank_to_none(value)
    if text is None:
        return ()
    return tuple(p.strip() for p in text.split(";") if p.strip())


@dataclass(frozen=True)
class BronzeSettings:
    """One topic-to-bronze pipeline."""

    pipeline_id: str
    group_id: str | None
    topic: str
    region: str
    database: str
    table: str
    checkpoint: str | None
    trigger: str = DEFAULT_TRIGGER
    max_offsets_per_trigger: int | None = None
    min_partitions: int | None = None
    compaction_on: bool = True
    compaction_every: int = DEFAULT_COMPACTION_FREQUENCY
    server: str | None = None

    @property
    def query_name(self) -> str:
        return f"{self.topic}_{self.region}_stream"

    @property
    def consumer_group(self) -> str:
        return f"{self.topic}-lakehouse-ingestion-worker"

    @classmethod
    def from_row(cls, row: dict) -> "BronzeSettings":
        offsets_text = blank_to_none(row.get("maxOffsetsPerTrigger"))
        max_offsets = None
        if offsets_text is not None:
            max_offsets = parse_int(offsets_text)
            if max_offsets is None:
                max_offsets = DEFAULT_MAX_OFFSETS_ON_BAD_VALUE
        every = parse_int(row.get("optimize_batch_frequency"))
        every = DEFAULT_COMPACTION_FREQUENCY if every is None else every
        if every < 1:
            raise ControlValidationError("optimize_batch_frequency must be at least 1")
        return cls(
            pipeline_id=blank_to_none(row.get("pipeline_id")),
            group_id=blank_to_none(row.get("group_id")),
            topic=blank_to_none(row.get("kafka_topic")),
            region=blank_to_none(row.get("region")),
            database=blank_to_none(row.get("bronze_database")) or "bronze",
            table=blank_to_none(row.get("bronze_table")),
            checkpoint=blank_to_none(row.get("bronze_checkpoint")),
            trigger=parse_trigger(row.get("trigger_interval")),
            max_offsets_per_trigger=max_offsets,
            min_partitions=parse_int(row.get("minPartitions")),
            compaction_on=parse_bool(row.get("optimized_write"), True),
            compaction_every=every,
            server=blank_to_none(row.get("server")),
        )


@dataclass(frozen=True)
class SilverSettings:
    """One bronze-to-silver pipeline."""

    pipeline_id: str
    group_id: str | None
    bronze_database: str
    bronze_table: str
    database: str
    table: str
    checkpoint: str | None
    spec_path: str
    use_schema: bool
    schema_path: str | None
    partition_cols: tuple[str, ...] = ()
    merge_sql_path: str | None = None
    trigger: str = DEFAULT_TRIGGER
    starting_timestamp: dt.datetime | None = None
    max_bytes_per_trigger: int = parse_bytes(None)

    @property
    def query_name(self) -> str:
        return f"{self.table}_stream"

    @classmethod
    def from_row(cls, row: dict) -> "SilverSettings":
        ckpt = blank_to_none(row.get("silver_checkpoint"))
        return cls(
            pipeline_id=blank_to_none(row.get("pipeline_id")),
            group_id=blank_to_none(row.get("group_id")),
            bronze_database=blank_to_none(row.get("bronze_database")) or "bronze",
            bronze_table=blank_to_none(row.get("bronze_table")),
            database=blank_to_none(row.get("silver_database")) or "silver",
            table=blank_to_none(row.get("silver_table")),
            checkpoint=f"{ckpt}_delta" if ckpt else None,
            spec_path=blank_to_none(row.get("silver_transformation_json_path")),
            use_schema=parse_bool(row.get("use_schema"), False),
            schema_path=blank_to_none(row.get("schema_json_loc")),
            partition_cols=split_list(row.get("partition_cols")),
            merge_sql_path=blank_to_none(row.get("silver_custom_merge_path")),
            trigger=parse_trigger(row.get("trigger_interval")),
            starting_timestamp=parse_start_time(row.get("delta_starting_timestamp")),
            max_bytes_per_trigger=parse_bytes(row.get("maxBytesPerTrigger")),
        )
