"""Bucketed profile snapshots: merges that do not shuffle the stored profile.

Every model run merges its tags into the stored profile with a full outer
join on uid.  When ``tagspark.profile.buckets`` is set, published profile
snapshots are written bucketed and sorted by uid (``bucketBy``/``sortBy``), so
a later merge reads the profile already hash-partitioned by uid and only the
(smaller) assignments cross the shuffle.  The bucket count is part of the
version folder's name ("-b<N>"), and a snapshot is registered as an external
catalog table when it is read, so the bucketing survives a new session.
Without the setting, snapshots are plain Parquet.
"""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import DataFrame, SparkSession

from tagspark.sources.snapshots import new_version_name

BUCKETS_CONF = "tagspark.profile.buckets"
PROFILE_DDL = "uid BIGINT, tag_ids ARRAY<BIGINT>"


def configured_buckets(spark: SparkSession) -> int | None:
    """Bucket count for published profiles, or None when not configured."""
    value = spark.conf.get(BUCKETS_CONF, None)
    return int(value) if value else None


def _table_name(path: str) -> str:
    return "tagspark_profile_" + hashlib.sha1(path.encode()).hexdigest()[:16]


def write_bucketed(profile: DataFrame, base: str, buckets: int, version: str | None = None) -> str:
    """Write a profile version bucketed and sorted by uid; return its path."""
    path = f"{base}/{version or new_version_name()}-b{buckets}"
    (
        profile.select("uid", "tag_ids")
        .write.format("parquet")
        .bucketBy(buckets, "uid")
        .sortBy("uid")
        .option("path", path)
        .saveAsTable(_table_name(path))
    )
    return path


def bucket_count(path: str) -> int | None:
    """Bucket count of a version folder written by ``write_bucketed``."""
    m = re.search(r"-b(\d+)$", path.rstrip("/"))
    return int(m.group(1)) if m else None


def read_profile_version(spark: SparkSession, path: str) -> DataFrame:
    """A published profile version; bucketed versions are read through an
    external catalog table so Spark knows their partitioning."""
    buckets = bucket_count(path)
    if buckets is None:
        return spark.read.parquet(path).select("uid", "tag_ids")
    name = _table_name(path)
    if not spark.catalog.tableExists(name):
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({PROFILE_DDL}) USING parquet "
            f"CLUSTERED BY (uid) SORTED BY (uid) INTO {buckets} BUCKETS LOCATION '{path}'"
        )
    return spark.table(name).select("uid", "tag_ids")
