"""Streaming tag index: profile puts and deletes applied as they arrive.

Design
------
* Source: the profile change feed read with Structured Streaming (a file
  source here; any streaming source with the same columns works).
* State: an append-only *applied changes* table (uid, seq, op, tag_ids), one
  folder per micro-batch, plus a commit log naming the folders of committed
  batches.  A change is applied only when its seq is higher than the highest
  seq applied for that user, deletes included, so late, repeated or replayed
  changes never restore old tags.  No watermark is needed: the state is a
  table keyed by user, not in-memory streaming state.
* Exactly once: ``foreachBatch`` skips a batch id already in the commit log;
  a batch that failed before its commit wrote a folder nobody reads, and its
  replay writes a fresh one.  The query's checkpoint records source progress,
  so a restart resumes where it stopped.
* Index: the base index (built once from the stored profiles) minus every
  user with an applied change, plus the postings of each user's latest put.
* Compaction: ``compact`` folds the committed batches into the base index, writing
  only the tags they touch, and into a per-user seq table.  A long-running stream does
  so every ``COMPACT_EVERY`` batches, so the state a batch reads stays
  proportional to the users, not to the history of changes.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagspark.operators.profiles import build_index, change_moves, last_changes
from tagspark.sources.index_store import Manifest, move_postings, read_manifest, read_postings, write_manifest, write_postings
from tagspark.sources.snapshots import latest_snapshot, list_dirs, path_exists

COMPACT_EVERY = 100
CHANGE_SCHEMA = (
    "seq bigint, user_id bigint, op string, tag_ids string, change_time timestamp, arrived_at timestamp"
)


def _batch_id(name: str) -> int:
    return int(name.split("=", 1)[1].split("-", 1)[0])


def latest_compaction(spark: SparkSession, state_root: str) -> tuple[int, str] | None:
    """(last folded batch id, folder) of the newest complete compaction."""
    done = [
        n for n in list_dirs(spark, f"{state_root}/compactions")
        if path_exists(spark, f"{state_root}/compactions/{n}/done/_SUCCESS")
    ]
    if not done:
        return None
    name = max(done, key=_batch_id)
    return _batch_id(name), f"{state_root}/compactions/{name}"


def batch_committed(spark: SparkSession, state_root: str, batch_id: int) -> bool:
    """Whether a micro-batch was applied before, so that its replay does nothing."""
    return path_exists(spark, f"{state_root}/commits/batch={batch_id:012d}/_SUCCESS")


def new_batch_folder(state_root: str, batch_id: int) -> str:
    """A fresh folder for a micro-batch's tables; nobody reads it before its commit."""
    return f"{state_root}/applied/batch={batch_id:012d}-{uuid.uuid4().hex[:8]}"


def commit_batch(spark: SparkSession, state_root: str, batch_id: int, folder: str) -> None:
    """Make a micro-batch's folder count."""
    entry = spark.createDataFrame([(folder,)], "folder string").coalesce(1)
    entry.write.parquet(f"{state_root}/commits/batch={batch_id:012d}")


def committed_folders(spark: SparkSession, state_root: str, after: int = -1) -> list[str]:
    """Folders of the committed batches with an id above ``after``."""
    commits = [
        c for c in list_dirs(spark, f"{state_root}/commits")
        if _batch_id(c) > after and path_exists(spark, f"{state_root}/commits/{c}/_SUCCESS")
    ]
    if not commits:
        return []
    return [r["folder"] for r in spark.read.parquet(*[f"{state_root}/commits/{c}" for c in commits]).collect()]


def last_batch(spark: SparkSession, state_root: str) -> int:
    """The highest committed batch id, or -1."""
    return max((_batch_id(c) for c in list_dirs(spark, f"{state_root}/commits")), default=-1)


def _applied(spark: SparkSession, state_root: str, after: int = -1) -> DataFrame | None:
    """Applied changes of committed batches with an id above ``after``."""
    folders = committed_folders(spark, state_root, after)
    return spark.read.parquet(*folders) if folders else None


def _ensure_base(spark: SparkSession, profile: DataFrame, state_root: str) -> None:
    """Index the stored profiles before the first batch."""
    if latest_snapshot(spark, f"{state_root}/base") is None:
        write_manifest(spark, f"{state_root}/base", Manifest(write_postings(spark, state_root, build_index(profile))))


def _state(spark: SparkSession, state_root: str):
    """(base index, folded seq table or None, applied changes since the fold)."""
    comp = latest_compaction(spark, state_root)
    if comp is None:
        base = read_postings(spark, state_root, read_manifest(spark, f"{state_root}/base"))
        return base, None, _applied(spark, state_root)
    last, folder = comp
    base = read_postings(spark, state_root, read_manifest(spark, f"{folder}/index"))
    return base, spark.read.parquet(f"{folder}/seq"), _applied(spark, state_root, last)


def last_applied_seq(spark: SparkSession, state_root: str) -> DataFrame | None:
    """(uid, last_seq): the highest applied seq per user."""
    _, folded, applied = _state(spark, state_root)
    parts = [d.select("uid", F.col("seq").alias("last_seq")) for d in (applied,) if d is not None]
    if folded is not None:
        parts.append(folded.select("uid", "last_seq"))
    if not parts:
        return None
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.groupBy("uid").agg(F.max("last_seq").alias("last_seq"))


def apply_batch(spark: SparkSession, batch: DataFrame, batch_id: int, state_root: str) -> None:
    """Append the batch's effective changes to the applied table and commit."""
    if batch_committed(spark, state_root, batch_id):
        return
    last = last_changes(batch)
    prior = last_applied_seq(spark, state_root)
    if prior is not None:
        last = last.join(prior, "uid", "left").where(
            F.col("last_seq").isNull() | (F.col("seq") > F.col("last_seq"))
        ).drop("last_seq")
    folder = new_batch_folder(state_root, batch_id)
    last.select("uid", "seq", "op", "tag_ids").write.parquet(folder)
    commit_batch(spark, state_root, batch_id, folder)


def _latest(applied: DataFrame) -> DataFrame:
    """(uid, op, tag_ids): each user's last applied change."""
    return applied.groupBy("uid").agg(F.max(F.struct("seq", "op", "tag_ids")).alias("_c")).select("uid", "_c.op", "_c.tag_ids")


def current_index(spark: SparkSession, state_root: str) -> DataFrame:
    """The latest base index with every later applied change folded in."""
    base, _, applied = _state(spark, state_root)
    if applied is None:
        return base
    latest = _latest(applied)
    kept = base.join(latest.select("uid"), "uid", "left_anti").select("tag_id", "uid")
    puts = build_index(latest.where(F.col("op") == "put").select("uid", "tag_ids"))
    return kept.unionByName(puts.select("tag_id", "uid"))


def compact(spark: SparkSession, state_root: str) -> str | None:
    """Fold every committed batch into the base index and a new seq table, so later
    batches read only the changes applied after it.  Only tags whose users changed
    are written.  Readers use the newest compaction whose ``done`` marker exists;
    nothing is deleted."""
    commits = list_dirs(spark, f"{state_root}/commits")
    if not commits:
        return None
    last = max(_batch_id(c) for c in commits)
    comp = latest_compaction(spark, state_root)
    if comp is not None and comp[0] >= last:
        return comp[1]
    folder = f"{state_root}/compactions/batch={last:012d}-{uuid.uuid4().hex[:8]}"
    manifest = read_manifest(spark, f"{comp[1]}/index" if comp else f"{state_root}/base")
    base, _, applied = _state(spark, state_root)
    versions = move_postings(spark, state_root, manifest, change_moves(base, _latest(applied)))
    write_manifest(spark, f"{folder}/index", Manifest(versions))
    seq = last_applied_seq(spark, state_root)
    seq.write.parquet(f"{folder}/seq")
    spark.createDataFrame([(last,)], "batch bigint").write.parquet(f"{folder}/done")
    return folder


def changes_path(folder: str, glob: str | None) -> str:
    """Where the change files are; the pattern fits files and folders of part files alike."""
    return f"{folder.rstrip('/')}/{glob}" if glob else folder


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """(tag_id, uid) of a written index, which may be empty."""
    return spark.read.schema("tag_id bigint, uid bigint").parquet(path).select("tag_id", "uid")


def run_index_stream(
    spark: SparkSession,
    profile: DataFrame,
    changes_dir: str,
    state_root: str,
    changes_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Run the change stream until all available changes are applied, fold them
    into a new base and return the index, which ``current_index`` reads later.
    Calling it again resumes from the checkpoint."""
    _ensure_base(spark, profile, state_root)
    reader = spark.readStream.schema(CHANGE_SCHEMA).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.load(changes_path(changes_dir, changes_glob))
    query = (
        stream.writeStream.foreachBatch(lambda df, bid: apply_batch(spark, df, bid, state_root))
        .option("checkpointLocation", f"{state_root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    compact(spark, state_root)
    return current_index(spark, state_root)


def start_index_stream(
    spark: SparkSession,
    profile: DataFrame,
    changes_dir: str,
    state_root: str,
    every: str = "1 minute",
    changes_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    compact_every: int = COMPACT_EVERY,
):
    """Start the change stream as a long-running query (one micro-batch every
    ``every``) and return the StreamingQuery; ``current_index`` reads the
    index at any time.  The applied batches are folded every ``compact_every``."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        apply_batch(spark, batch, batch_id, state_root)
        if (batch_id + 1) % compact_every == 0:
            compact(spark, state_root)

    _ensure_base(spark, profile, state_root)
    reader = spark.readStream.schema(CHANGE_SCHEMA).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return (
        reader.load(changes_path(changes_dir, changes_glob))
        .writeStream.foreachBatch(apply)
        .option("checkpointLocation", f"{state_root}/checkpoint")
        .trigger(processingTime=every)
        .start()
    )
