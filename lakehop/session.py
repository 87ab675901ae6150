"""Session settings the jobs rely on, and the shared folder they write into."""

from __future__ import annotations

import logging
import re
import shutil
import tempfile
import uuid
from pathlib import Path

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

#: Runtime settings every job assumes. Record times are UTC instants and the spec SQL
#: renders them as text (message keys, dates), so the session zone is pinned to UTC.
#: Adaptive execution re-plans joins and coalesces shuffles at run time and splits
#: skewed join partitions. Duplicate JSON keys are legal JSON, so the variant parser
#: accepts them. Streaming state lives off the JVM heap in RocksDB.
RUNTIME_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply RUNTIME_SETTINGS to a running session and return it."""
    for key, value in RUNTIME_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder for tables, stages and stream checkpoints.

    It is the session's checkpoint directory, which a cluster names with
    ``spark.checkpoint.dir`` on a filesystem every executor can reach. Only when the
    session has none (a local test session) is a fresh local folder created and set.
    """
    sc = getattr(spark, "sparkContext", None)
    if sc is not None:
        current = sc.getCheckpointDir()
        if current:
            return current.rstrip("/")
        configured = sc.getConf().get("spark.checkpoint.dir", None)
        if configured:
            sc.setCheckpointDir(configured)
            return sc.getCheckpointDir().rstrip("/")
        if not re.match(r"local(\[|$)", sc.master):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        local = tempfile.mkdtemp(prefix="lakehop-")
        log.warning("spark.checkpoint.dir is unset; using local folder %s", local)
        sc.setCheckpointDir(local)
        return sc.getCheckpointDir().rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return configured.rstrip("/")


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A folder under work_root that no earlier run used."""
    return f"{work_root(spark)}/{name}/{uuid.uuid4().hex[:16]}"


_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Send this package to the executors, whose Python workers import it; once per application."""
    context = spark.sparkContext
    if context.applicationId not in _shipped:
        package = Path(__file__).resolve().parent
        archive = shutil.make_archive(f"{tempfile.mkdtemp(prefix='lakehop-')}/{package.name}", "zip", package.parent, package.name)
        context.addPyFile(archive)
        _shipped.add(context.applicationId)
