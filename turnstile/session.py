"""Session settings and the shared work area for stored state."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job in this library assumes. UTC keeps timestamp arithmetic
# and file times stable; AQE re-plans joins and splits skewed partitions at
# run time (one event holds about a tenth of all sales).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.int96RebaseModeInWrite": "CORRECTED",
    "spark.sql.parquet.datetimeRebaseModeInWrite": "CORRECTED",
}


def build_session(master: str | None = None, app_name: str = "turnstile",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or fetch a session with the library's recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, "spark.ui.enabled": "false", **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


# Settings applied to a caller's running session: adaptive execution, tasks that each list
# many folders or files (by default a feed of a thousand files takes a thousand tasks to list), and
# tasks that write up to a hundred partitions side by side instead of sorting their rows first. The
# jobs do not depend on the session time zone (timestamps are time-zone free)
# and every partitioned write names its own overwrite mode, so neither is
# changed behind the caller's back.
RUNTIME_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
    "spark.sql.maxConcurrentOutputFileWriters": "100",
}


def apply_conf(spark: SparkSession) -> None:
    """Turn on adaptive execution (re-planned joins, split skewed partitions), listing in few tasks
    and partitioned writes without a sort."""
    for key, value in RUNTIME_CONF.items():
        spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for stored state, taken from ``spark.checkpoint.dir``.

    On a cluster this must be set to a shared file system and is used as is. Only a
    local session that leaves it unset gets a fresh local folder, which is then
    registered as the session's checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise RuntimeError("spark.checkpoint.dir must name a folder that all machines share")
    # spark.checkpoint.dir cannot change in a running session; the fallback
    # folder is registered with the SparkContext, which then reports it.
    root = tempfile.mkdtemp(prefix="turnstile-")
    spark.sparkContext.setCheckpointDir(root)
    return (spark.sparkContext.getCheckpointDir() or root).rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A folder of its own, under the checkpoint root, for one job run."""
    root = checkpoint_root(spark)
    return f"{root}/{purpose}-{uuid.uuid4().hex[:12]}"
