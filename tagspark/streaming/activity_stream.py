"""Visitor activity kept current while raw click-log lines stream in.

Design
------
* Source: files of raw lines read with Structured Streaming, on top of the click
  logs stored before.
* Each log id counts once.  A stored row beats any line; among lines with the same
  id the greatest in binary order wins, whenever it arrives.  So a batch looks up
  its ids in the stored logs and in the lines loaded so far.  It reads only the
  files and row groups whose ids lie in its own range, which are few as ids grow
  with time.
* State: how many views each visitor has per day and per page.  A new line adds
  one, and a line that it replaces takes one off, so batches are plain additions
  and their order does not matter.  The last day, the views and the distinct pages
  of a visitor all follow from these counts.
* Exactly once: a batch writes its loaded rows, its rejected lines and its counts
  into a fresh folder, which one commit makes visible.  A replayed batch finds its
  commit and does nothing; a batch that failed before it is done again.
* Compaction: ``compact`` folds the committed batches into one set of tables.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagspark.functions.time import days_until, utc_date
from tagspark.operators.metrics import distinct_views
from tagspark.session import checkpointed
from tagspark.sources.snapshots import latest_snapshot, write_snapshot
from tagspark.sources.text import parse_views
from tagspark.streaming.index_stream import (
    COMPACT_EVERY,
    batch_committed,
    commit_batch,
    committed_folders,
    last_batch,
    latest_compaction,
    new_batch_folder,
)

LOADED = (
    "line string, id bigint, log_id string, remote_ip string, site_global_ticket string, site_global_session string, "
    "global_user_id bigint, cookie_text string, user_agent string, ref_url string, loc_url string, log_time timestamp"
)
COUNTS = "uid bigint, day date, url string, n bigint"
LINES = "line string"


def view_counts(views: DataFrame, sign: int = 1) -> DataFrame:
    """(uid, day, url, n) from rows of known visitors: ``sign`` for the day (no
    url) and, if there is one, for the page (no day)."""
    day = F.struct(utc_date(F.col("log_time")).alias("day"), F.lit(None).cast("string").alias("url"))
    page = F.struct(F.lit(None).cast("date").alias("day"), F.col("loc_url").alias("url"))
    each = F.when(F.col("loc_url").isNull(), F.array(day)).otherwise(F.array(day, page))
    rows = views.where("global_user_id is not null").select(F.col("global_user_id").alias("uid"), F.explode(each).alias("c"))
    return fold_counts(rows.select("uid", "c.day", "c.url", F.lit(sign).cast("bigint").alias("n")))


def fold_counts(counts: DataFrame) -> DataFrame:
    """Counts added up; those that come to nothing go."""
    return counts.groupBy("uid", "day", "url").agg(F.sum("n").alias("n")).where("n != 0")


def activity_of(counts: DataFrame, as_of) -> DataFrame:
    """uid, recency, frequency and engagements from folded counts."""
    per_user = counts.groupBy("uid").agg(
        F.max("day").alias("_last"),
        F.coalesce(F.sum(F.when(F.col("url").isNotNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("frequency"),
        F.count("url").alias("engagements"),
    )
    return per_user.select("uid", days_until(as_of, F.col("_last")).alias("recency"), "frequency", "engagements")


def _tables(spark: SparkSession, state_root: str, name: str, schema: str) -> DataFrame:
    """One of the tables that the last compaction and the batches after it hold."""
    comp = latest_compaction(spark, state_root)
    folders = committed_folders(spark, state_root, comp[0] if comp else -1) + ([comp[1]] if comp else [])
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{f}/{name}" for f in folders])


def loaded_rows(spark: SparkSession, state_root: str) -> DataFrame:
    """The log rows that the lines have added to the stored logs, one per log id."""
    rows = _tables(spark, state_root, "rows", LOADED)
    columns = [c for c in rows.columns if c not in ("id", "line")]
    best = rows.groupBy("id").agg(F.max_by(F.struct(*columns), "line").alias("r"))
    return best.select("id", *[f"r.{c}" for c in columns])


def rejected_lines(spark: SparkSession, state_root: str) -> DataFrame:
    """The text of every line that was no log row, as often as it came."""
    return _tables(spark, state_root, "rejects", LINES)


def current_activity(spark: SparkSession, state_root: str, as_of) -> DataFrame:
    """Every visitor's activity over the stored logs and all lines loaded so far."""
    counts = _tables(spark, state_root, "counts", COUNTS)
    if latest_compaction(spark, state_root) is None:  # a compaction holds the stored logs' counts too
        counts = counts.unionByName(spark.read.schema(COUNTS).parquet(latest_snapshot(spark, f"{state_root}/base")))
    return activity_of(fold_counts(counts), as_of)


def load_batch(spark: SparkSession, lines: DataFrame, batch_id: int, stored: DataFrame, state_root: str) -> None:
    """Load a micro-batch's lines: rows that win their log id, counts and rejects."""
    if batch_committed(spark, state_root, batch_id):
        return
    rows, rejects = parse_views(lines)
    best = parse_views(rows.groupBy("id").agg(F.max("line").alias("line")).select("line"))[0]
    best = checkpointed(spark, best)
    low, high = best.agg(F.min("id"), F.max("id")).first()
    near = F.lit(False) if low is None else F.col("id").between(low, high)
    earlier = _tables(spark, state_root, "rows", LOADED).where(near).select("id", "line", "global_user_id", "loc_url", "log_time")
    earlier = earlier.groupBy("id").agg(F.max(F.struct("line", "global_user_id", "loc_url", "log_time")).alias("old"))
    fresh = best.join(stored.where(near).select("id"), "id", "left_anti").join(earlier, "id", "left")
    fresh = checkpointed(spark, fresh.where("old is null or line > old.line"))
    folder = new_batch_folder(state_root, batch_id)
    fresh.drop("old").write.parquet(f"{folder}/rows")
    rejects.write.parquet(f"{folder}/rejects")
    replaced = view_counts(fresh.where("old is not null").select("old.*"), sign=-1)
    fold_counts(view_counts(fresh).unionByName(replaced)).write.parquet(f"{folder}/counts")
    commit_batch(spark, state_root, batch_id, folder)


def compact(spark: SparkSession, state_root: str) -> None:
    """Fold all committed batches into new tables, which later batches and readers
    take instead; nothing is deleted."""
    last, comp = last_batch(spark, state_root), latest_compaction(spark, state_root)
    if last < 0 or (comp and comp[0] >= last):
        return
    folder = f"{state_root}/compactions/batch={last:012d}-{uuid.uuid4().hex[:8]}"
    counts = _tables(spark, state_root, "counts", COUNTS)
    if comp is None:
        counts = counts.unionByName(spark.read.schema(COUNTS).parquet(latest_snapshot(spark, f"{state_root}/base")))
    fold_counts(counts).write.parquet(f"{folder}/counts")
    rows = _tables(spark, state_root, "rows", LOADED)
    columns = [c for c in rows.columns if c != "id"]
    best = rows.groupBy("id").agg(F.max(F.struct(*columns)).alias("r")).select("r.line", "id", *[f"r.{c}" for c in columns if c != "line"])
    best.repartitionByRange("id").sortWithinPartitions("id").write.parquet(f"{folder}/rows")
    rejected_lines(spark, state_root).write.parquet(f"{folder}/rejects")
    spark.createDataFrame([(last,)], "batch bigint").write.parquet(f"{folder}/done")


def start_activity_stream(
    spark: SparkSession,
    stored: DataFrame,
    lines_path: str,
    state_root: str,
    every: str | None = "1 minute",
    max_files_per_trigger: int | None = None,
    compact_every: int = COMPACT_EVERY,
):
    """Start loading the line files at ``lines_path`` and return the StreamingQuery.

    ``stored`` are the click logs loaded before the stream first starts.  With
    ``every`` None the query stops when all files present are loaded.  Starting
    again on the same ``state_root`` goes on where the last run stopped.
    """
    if latest_snapshot(spark, f"{state_root}/base") is None:
        write_snapshot(view_counts(distinct_views(stored)), f"{state_root}/base")

    def load(batch: DataFrame, batch_id: int) -> None:
        load_batch(spark, batch, batch_id, stored, state_root)
        if (batch_id + 1) % compact_every == 0:
            compact(spark, state_root)

    reader = spark.readStream.schema(LINES).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = reader.load(lines_path).writeStream.foreachBatch(load).option("checkpointLocation", f"{state_root}/checkpoint")
    return (writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)).start()
