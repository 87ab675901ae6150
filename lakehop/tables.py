"""Table layout and maintenance: where layers live, versioned rewrites, compaction,
table detail, DDL and catalog statements."""

from __future__ import annotations

import logging
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakehop.schemas import BRONZE, BRONZE_COLUMNS, BRONZE_PARTITION

log = logging.getLogger(__name__)

#: Bronze columns whose statistics serve data skipping: the first five; value and
#: headers are large and never filtered on.
STATS_COLUMNS = BRONZE_COLUMNS[:5]


class Lake:
    """Paths of one deployment under a root folder.

    Control rows name checkpoints as absolute paths; ``rebase`` places them under the
    root instead, for runs that must not touch the production lake.
    """

    def __init__(self, root: str, rebase: bool = True):
        self.root = root.rstrip("/")
        self.rebase = rebase

    def resolve(self, path: str) -> str:
        if self.rebase and path.startswith("/"):
            return f"{self.root}{path}"
        return path

    def table_path(self, database: str, table: str) -> str:
        return f"{self.root}/{database}.db/{table}"

    def bronze_path(self, database: str, table: str, region: str) -> str:
        """One folder per landing region: a file sink takes one writer per folder."""
        return f"{self.table_path(database, table)}/region={region}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/_checkpoints/{name}"

    def offsets_path(self, consumer_group: str) -> str:
        return f"{self.root}/_consumer_offsets/{consumer_group}"

    def serving_path(self, database: str, table: str) -> str:
        return f"{self.root}/{database}.db/_serving/{table}"


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system of a path, the path for it, and the JVM."""
    jvm = spark._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath, jvm


def list_children(spark: SparkSession, path: str) -> list[tuple[str, bool, int]]:
    """(path, is_dir, modification_ms) of a folder's entries; empty if it is missing."""
    fs, jpath, _ = file_system(spark, path)
    if not fs.exists(jpath):
        return []
    return [(s.getPath().toString(), s.isDirectory(), s.getModificationTime()) for s in fs.listStatus(jpath)]


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath, _ = file_system(spark, path)
    return bool(fs.exists(jpath))


class VersionedTable:
    """A table rewritten as whole versions, one folder per version id.

    A version becomes visible when Spark's committer writes its _SUCCESS marker, so
    readers always see a complete version and a retried write of a committed id is
    skipped. Used for upsert targets on formats without MERGE and for compacted serving
    copies of tables that streams still append to.
    """

    _NAME = re.compile(r"version=(-?\d+)$")

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, version: int) -> str:
        return f"{self.root}/version={version}"

    def versions(self) -> list[int]:
        found = []
        for child, is_dir, _ in list_children(self.spark, self.root):
            m = self._NAME.search(child.rstrip("/"))
            if is_dir and m and path_exists(self.spark, f"{child}/_SUCCESS"):
                found.append(int(m.group(1)))
        return sorted(found)

    def current(self) -> int | None:
        versions = self.versions()
        return versions[-1] if versions else None

    def has(self, version: int) -> bool:
        return path_exists(self.spark, f"{self.path(version)}/_SUCCESS")

    def read(self, version: int | None = None, session: SparkSession | None = None) -> DataFrame | None:
        """A committed version (the newest by default), read in the given session."""
        version = self.current() if version is None else version
        return None if version is None else (session or self.spark).read.parquet(self.path(version))

    def commit(self, df: DataFrame, version: int, partition_by: tuple[str, ...] = ()) -> bool:
        """Write df as a version; False (and nothing written) if it is already committed.

        Rows are rebalanced before the write, so each version is stored compactly."""
        if self.has(version):
            return False
        hinted = df.hint("rebalance", *partition_by) if partition_by else df.hint("rebalance")
        writer = hinted.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(version))
        return True


def written(df: DataFrame, path: str) -> DataFrame:
    """Write df as a new table at path and return the table's rows."""
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, jpath, _ = file_system(spark, path)
    out = fs.create(jpath, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def apply_new_files(spark: SparkSession, path: str, schema, checkpoint: str, apply) -> None:
    """Call ``apply(rows, batch_id)`` with the rows of every file that a stream committed to
    the table at path since the last call with this checkpoint.

    The table's own log names the committed files, so a file still being written waits for
    the next call, and a call costs what arrived since the last one, not what the table holds.
    """
    query = (spark.readStream.schema(schema).parquet(path).writeStream.foreachBatch(apply)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


class ServingCopy:
    """A compacted copy of an append-only table that a stream writes in many small files.

    Each compaction adds one folder ``version=N`` with the rows committed since the previous
    one, in few large files. Nothing is written twice, neither the table itself nor earlier
    versions, so the copy is as large as the table and readers never lose a file.
    """

    def __init__(self, spark: SparkSession, root: str, partition_cols: tuple[str, ...] = ()):
        self.spark = spark
        self.root = root.rstrip("/")
        self.partition_cols = tuple(partition_cols)
        self.versions = VersionedTable(spark, self.root)

    def read(self, schema, columns: list[str]) -> DataFrame | None:
        """The rows of all committed versions; None before the first."""
        paths = [self.versions.path(v) for v in self.versions.versions()]
        if not paths:
            return None
        return (self.spark.read.schema(schema).option("basePath", self.root).parquet(*paths)
                .select(*columns))

    def compact(self, source_path: str, schema) -> int | None:
        """Add the rows that source_path received since the last run; returns the new
        version id, or None when nothing arrived."""
        before = self.versions.current()
        apply_new_files(
            self.spark, source_path, schema, f"{self.root}/_compaction",
            lambda rows, batch_id: self.versions.commit(rows, batch_id + 1, self.partition_cols))
        after = self.versions.current()
        return None if after == before else after


def compact_bronze(spark: SparkSession, source_path: str, serving: ServingCopy) -> int | None:
    """Compact what a bronze table received since the last run."""
    return serving.compact(source_path, BRONZE)


def table_detail(df: DataFrame, name: str, partition_columns: list[str]) -> DataFrame:
    """Rows, partitions, files and bytes of a stored table, from its file metadata."""
    per_file = (df.select(*partition_columns, "_metadata.file_path", "_metadata.file_size")
                .groupBy("file_path").agg(F.count(F.lit(1)).alias("n"), F.max("file_size").alias("size")))
    parts = df.select(*partition_columns).distinct().agg(F.count(F.lit(1)).alias("num_partitions"))
    totals = per_file.agg(F.sum("n").alias("num_rows"), F.count(F.lit(1)).alias("num_files"),
                          F.sum("size").alias("size_bytes"))
    return totals.select(
        F.lit(name).alias("table_name"),
        F.array(*[F.lit(c) for c in partition_columns]).alias("partition_columns"),
        F.coalesce("num_rows", F.lit(0)).cast("bigint").alias("num_rows"),
        parts.scalar().cast("bigint").alias("num_partitions"),
        F.col("num_files").cast("bigint").alias("num_files"),
        F.coalesce("size_bytes", F.lit(0)).cast("bigint").alias("size_bytes"))


def bronze_ddl(database: str, table: str, location: str, topic: str, fmt: str = "parquet") -> str:
    """Idempotent DDL of a bronze table: the fixed envelope plus kafka_date, partitioned
    by date, commented with its topic, statistics limited to the first five columns."""
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString().upper()}" for f in BRONZE.fields)
    stats = ("'delta.dataSkippingNumIndexedCols' = '5'" if fmt == "delta"
             else f"'lakehop.statsColumns' = '{','.join(STATS_COLUMNS)}'")
    return (f"CREATE TABLE IF NOT EXISTS `{database}`.`{table}` ({columns}) USING {fmt} "
            f"PARTITIONED BY ({BRONZE_PARTITION}) LOCATION '{location}' "
            f"COMMENT 'Bronze records of topic {topic}' TBLPROPERTIES ({stats})")


def create_database(spark: SparkSession, database: str, location: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")


def register_table(spark: SparkSession, database: str, table: str, location: str, schema: StructType,
                   partition_by: tuple[str, ...] = (), comment: str = "", properties: str = "") -> None:
    """Let database.table read the Parquet files at location.

    An earlier entry for files elsewhere is replaced; its files stay. A table whose files the
    catalog itself owns is not touched, but an error.
    """
    name = f"`{database}`.`{table}`"
    if spark.catalog.tableExists(name):
        about = {r["col_name"]: r["data_type"] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()}
        if about.get("Type") != "EXTERNAL":
            raise ValueError(f"{name} is not an external table")
        spark.sql(f"DROP TABLE {name}")
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    parts = f"PARTITIONED BY ({', '.join(f'`{c}`' for c in partition_by)})" if partition_by else ""
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet {parts} LOCATION '{location}' "
              f"COMMENT '{comment}' {properties}")
    refresh_table(spark, database, table)


def refresh_table(spark: SparkSession, database: str, table: str) -> None:
    """Let readers by name see what was written to a table since it was registered."""
    name = f"`{database}`.`{table}`"
    if any(c.isPartition for c in spark.catalog.listColumns(name)):
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
    spark.catalog.refreshTable(name)


def make_dirs(spark: SparkSession, path: str) -> None:
    fs, jpath, _ = file_system(spark, path)
    fs.mkdirs(jpath)


class KeyBucketedTable:
    """A current-state table stored by hash bucket of its key, in versions.

    Version n (a micro-batch id) holds only the buckets that batch touched; a bucket is
    read from the newest committed version holding it, looking no further back than the
    newest full version. A version can also hold the batches before it that have none. Every ``full_every`` batches a full version rewrites all buckets,
    which bounds how many versions a reader lists and compacts the table. So a batch
    rewrites the buckets of the keys it carries, not the whole table, and a retried
    batch id that is already committed is skipped.
    """

    BUCKET = "_bucket"
    _FULL = "_FULL"
    _NAME = re.compile(r"version=(-?\d+)$")

    def __init__(self, spark: SparkSession, root: str, keys, buckets: int = 16):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys = list(keys)
        self.buckets = buckets
        self._known: dict[int, tuple[bool, dict[int, str]]] = {}

    def bucket_of(self) -> "F.Column":
        return F.pmod(F.xxhash64(*[F.col(f"`{k}`") for k in self.keys]), F.lit(self.buckets)).cast("int")

    def path(self, version: int) -> str:
        return f"{self.root}/version={version}"

    def has(self, version: int) -> bool:
        """Whether the version is committed, by itself or within a later one."""
        return version <= max(self._versions(), default=version - 1)

    def _versions(self) -> dict[int, tuple[bool, dict[int, str]]]:
        """Committed versions: version -> (is_full, bucket -> folder). A committed version
        never changes, so each is listed once and remembered."""
        for child, is_dir, _ in list_children(self.spark, self.root):
            m = self._NAME.search(child.rstrip("/"))
            if not (is_dir and m) or int(m.group(1)) in self._known:
                continue
            entries = list_children(self.spark, child)
            names = {e[0].rstrip("/").rsplit("/", 1)[1]: e for e in entries}
            if "_SUCCESS" not in names:
                continue
            buckets = {int(n.split("=", 1)[1]): e[0] for n, e in names.items()
                       if e[1] and n.startswith(f"{self.BUCKET}=")}
            version = int(m.group(1))
            self._known[version] = (path_exists(self.spark, self._full_marker(version)), buckets)
        return self._known

    def _full_marker(self, version: int) -> str:
        """Marks a full version; written before its data, so a version is full exactly
        when it is committed and its marker exists."""
        return f"{self.root}/{self._FULL}/{version}"

    def layout(self) -> dict[int, str]:
        """Bucket -> folder of its newest copy."""
        versions = self._versions()
        fulls = [v for v, (full, _) in versions.items() if full]
        start = max(fulls) if fulls else None
        newest: dict[int, str] = {}
        for version in sorted(versions):
            if start is None or version >= start:
                newest.update(versions[version][1])
        return newest

    def read(self, buckets=None, session: SparkSession | None = None) -> DataFrame | None:
        """The rows of some buckets (all by default) as they stand."""
        layout = self.layout()
        paths = sorted(p for b, p in layout.items() if buckets is None or b in buckets)
        if not paths:
            return None
        df = (session or self.spark).read.option("basePath", self.root).parquet(*paths)
        return df.drop("version", self.BUCKET)

    def register(self, database: str, table: str) -> None:
        """Let database.table read the rows as they stand. Each bucket is a partition of it, at the bucket's
        newest folder; later versions show after another call."""
        rows = self.read()
        if rows is None:
            return
        make_dirs(self.spark, f"{self.root}/_named")
        register_table(self.spark, database, table, f"{self.root}/_named", rows.schema.add(self.BUCKET, "integer"), (self.BUCKET,))
        folders = " ".join(f"PARTITION (`{self.BUCKET}` = {b}) LOCATION '{path}'" for b, path in sorted(self.layout().items()))
        self.spark.sql(f"ALTER TABLE `{database}`.`{table}` ADD {folders}")
        self.spark.catalog.refreshTable(f"`{database}`.`{table}`")

    def commit(self, df: DataFrame, version: int, full: bool = False) -> bool:
        """Write the rows of the buckets df covers as version; False if already there.

        A large bucket is split over several tasks and files."""
        if self.has(version):
            return False
        if full:
            write_text(self.spark, self._full_marker(version), "full")
        (df.withColumn(self.BUCKET, self.bucket_of()).hint("rebalance", self.BUCKET)
         .write.mode("overwrite").partitionBy(self.BUCKET).parquet(self.path(version)))
        self._known.pop(version, None)
        return True
