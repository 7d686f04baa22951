"""Versioned Parquet snapshots: replace a table without overwriting what is read.

A keyed table (profiles, members, the tag index, recommendations) lives in a
folder of versions.  Each write goes to a fresh version folder; Spark's commit
protocol drops a ``_SUCCESS`` marker only once every task has committed, so a
reader that takes the newest version holding the marker never sees a partial
write.  Nothing is deleted: a failed write leaves an unmarked folder that
readers skip, and old versions stay for rollback until an operator prunes them.
"""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists (any Hadoop file system)."""
    fs, jpath = _fs_and_path(spark, path)
    return bool(fs.exists(jpath))


def content_key(spark: SparkSession, path: str) -> str:
    """A name for what a file or folder holds now, from its files' names, sizes and times."""
    fs, jpath = _fs_and_path(spark, path)
    files, found = fs.listFiles(jpath, True), []
    while files.hasNext():
        f = files.next()
        found.append((f.getPath().toString(), f.getLen(), f.getModificationTime()))
    return hashlib.sha1(repr(sorted(found)).encode()).hexdigest()[:16]


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty if it does not exist)."""
    fs, jpath = _fs_and_path(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(
        st.getPath().getName() for st in fs.listStatus(jpath) if st.isDirectory()
    )


def new_version_name() -> str:
    """Sortable, unique version folder name: creation time, then a random tag
    (with an r, so that it never looks like a bucket count)."""
    return f"v{int(time.time() * 1000):015d}-r{uuid.uuid4().hex[:8]}"


def next_version_name(spark: SparkSession, base: str) -> str:
    """A version name that sorts after all versions at ``base``, even when the clock was set back."""
    name = new_version_name()
    newest = max((n for n in list_dirs(spark, base) if n.startswith("v")), default="")
    return name if name > newest else f"v{int(newest[1:16]) + 1:015d}{name[16:]}"


def complete_versions(spark: SparkSession, base: str) -> list[str]:
    """Committed versions under ``base``, oldest first."""
    out = []
    for name in list_dirs(spark, base):
        if name.startswith("v") and path_exists(spark, f"{base}/{name}/_SUCCESS"):
            out.append(name)
    return out


def latest_snapshot(spark: SparkSession, base: str) -> str | None:
    """Path of the newest committed version, or None when there is none
    (checks versions newest first and stops at the first committed one)."""
    for name in reversed(list_dirs(spark, base)):
        if name.startswith("v") and path_exists(spark, f"{base}/{name}/_SUCCESS"):
            return f"{base}/{name}"
    return None


def write_snapshot(
    df: DataFrame,
    base: str,
    partition_by: list[str] | None = None,
    sort_within: list[str] | None = None,
    version: str | None = None,
) -> str:
    """Write ``df`` as a new version of the table at ``base``; return its path.
    ``version`` names it, by default after the time.

    ``sort_within`` sorts each task's rows before writing (no extra shuffle), so
    a partitioned write keeps one open file per task instead of one per value.
    """
    path = f"{base}/{version or new_version_name()}"
    if sort_within:
        df = df.sortWithinPartitions(*sort_within)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_latest(spark: SparkSession, base: str) -> DataFrame | None:
    """The newest committed version of the table at ``base``, or None."""
    path = latest_snapshot(spark, base)
    return spark.read.parquet(path) if path else None
