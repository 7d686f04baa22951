"""The long-running index stream: start, feed files, read the index, stop."""

from __future__ import annotations

import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from tagspark.operators.profiles import apply_changes, build_index, last_changes
from tagspark.plans import jobs
from tagspark.sources.tables import read_table
from tagspark.streaming.index_stream import compact, current_index, latest_compaction, start_index_stream


def test_running_stream_follows_new_files(spark, sf001):
    changes = read_table(spark, sf001, "profile_changes")
    ordered = changes.withColumn("_part", F.ntile(3).over(Window.orderBy("arrived_at")))
    feed = tempfile.mkdtemp(prefix="feed-")
    state = tempfile.mkdtemp(prefix="state-") + "/s"
    profile = jobs.stored_profile(spark, sf001)
    ordered.where("_part = 1").drop("_part").write.parquet(f"{feed}/p1")
    query = start_index_stream(spark, profile, f"{feed}/*", state, every="1 second", compact_every=2)
    try:
        query.processAllAvailable()
        first = last_changes(ordered.where("_part = 1"))
        want = build_index(apply_changes(profile, first))
        got = current_index(spark, state)
        assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.select("tag_id", "uid").collect()))
        for part in (2, 3):
            ordered.where(f"_part = {part}").drop("_part").write.parquet(f"{feed}/p{part}")
        query.processAllAvailable()
        assert latest_compaction(spark, state) is not None
    finally:
        query.stop()
    compact(spark, state)
    expected = sorted(map(tuple, jobs.sync_tag_index(spark, sf001).collect()))
    assert sorted(map(tuple, current_index(spark, state).collect())) == expected


def test_a_fold_writes_only_the_tags_that_changed(spark, tmp_path):
    from tagspark.sources.index_store import read_manifest
    from tagspark.streaming.index_stream import CHANGE_SCHEMA, run_index_stream

    # profiles and changes made up for the test
    profile = spark.createDataFrame([(u, [1, 2 + u % 3]) for u in range(9)], "uid bigint, tag_ids array<bigint>")
    state = f"{tmp_path}/state"

    def run(seq, op, user, tags):
        spark.createDataFrame([(seq, user, op, tags, None, None)], CHANGE_SCHEMA).write.parquet(f"{tmp_path}/feed/{seq}")
        found = sorted(map(tuple, run_index_stream(spark, profile, f"{tmp_path}/feed/*", state).collect()))
        return found, read_manifest(spark, f"{latest_compaction(spark, state)[1]}/index").versions

    start = sorted(map(tuple, build_index(profile).select("tag_id", "uid").collect()))
    first, versions = run(10, "put", 4, "1,2,9")  # user 4 held 1 and 3
    assert first == sorted([*(p for p in start if p != (3, 4)), (2, 4), (9, 4)])
    second, after = run(9, "delete", 4, None)  # an older change
    assert second == first and after == versions
    third, last = run(11, "delete", 4, None)
    assert third == [p for p in start if p[1] != 4] and last[3] == versions[3] == after[3] and 9 not in last
