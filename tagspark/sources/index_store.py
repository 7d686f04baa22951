"""The published tag index: every tag's postings in a folder of their own.

A *manifest* names the folder of each tag.  An update writes new folders for the
tags whose users changed and a new manifest; all other tags keep the files they
had, however many updates pass.  The postings lie under
``<root>/postings/version=<v>/tag_id=<t>``, sorted by user.

The manifest has one row: a map from tag to version (as many entries as there are
tags in use), the folder of the change rows that led to it and the last number
given to a profile change.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagspark.session import checkpointed
from tagspark.sources.snapshots import latest_snapshot, list_dirs, new_version_name, write_snapshot

POSTINGS = "uid bigint, version string, tag_id bigint"


@dataclass
class Manifest:
    """Which version holds each tag's postings, the change rows' folder and their last number."""

    versions: dict[int, str] = field(default_factory=dict)
    changes: str | None = None
    last_seq: int = 0


def write_manifest(spark: SparkSession, base: str, manifest: Manifest) -> None:
    row = (manifest.versions, manifest.changes, manifest.last_seq)
    write_snapshot(spark.createDataFrame([row], "versions map<bigint,string>, changes string, last_seq bigint").coalesce(1), base)


def read_manifest(spark: SparkSession, base: str) -> Manifest | None:
    """The manifest written at ``base``, or None."""
    path = latest_snapshot(spark, base)
    return Manifest(*spark.read.parquet(path).first()) if path else None


def read_postings(spark: SparkSession, root: str, manifest: Manifest, tag_ids=None) -> DataFrame:
    """(tag_id, uid) of the given tags, or of all; no other tag's folder is opened."""
    wanted = manifest.versions if tag_ids is None else set(tag_ids) & set(manifest.versions)
    paths = [f"{root}/postings/version={manifest.versions[t]}/tag_id={t}" for t in sorted(wanted)]
    if not paths:
        return spark.createDataFrame([], "tag_id bigint, uid bigint")
    return spark.read.schema(POSTINGS).option("basePath", f"{root}/postings").parquet(*paths).select("tag_id", "uid")


def write_postings(spark: SparkSession, root: str, postings: DataFrame) -> dict[int, str]:
    """Write postings as a new version; return the version of each tag in them.

    They are range-partitioned by tag and user, so a tag that a third of the users
    hold is spread over many tasks, and a small one is one file."""
    version = new_version_name()
    folder = f"{root}/postings/version={version}"
    postings.select("tag_id", "uid").repartitionByRange("tag_id", "uid").sortWithinPartitions("tag_id", "uid").write.partitionBy(
        "tag_id"
    ).parquet(folder)
    return {int(name.split("=")[1]): version for name in list_dirs(spark, folder) if name.startswith("tag_id=")}


def move_postings(spark: SparkSession, root: str, manifest: Manifest, moves: DataFrame) -> dict[int, str]:
    """Apply (tag_id, uid, gained) moves; only the tags in them are read and written."""
    moves = checkpointed(spark, moves)
    touched = [r["tag_id"] for r in moves.select("tag_id").distinct().collect()]
    if not touched:
        return manifest.versions
    left = read_postings(spark, root, manifest, touched).join(moves.where(~F.col("gained")), ["tag_id", "uid"], "left_anti")
    written = write_postings(spark, root, left.unionByName(moves.where("gained").select("tag_id", "uid")))
    return {t: v for t, v in manifest.versions.items() if t not in touched} | written
