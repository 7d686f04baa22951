"""The nightly refresh publishes all or nothing, and its index writes only the tags that changed."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tagspark.operators.profiles import build_index, last_changes, sync_index
from tagspark.plans import jobs, refresh
from tagspark.sources import index_store
from tagspark.sources.tables import read_table


def pairs(index):
    return sorted(map(tuple, index.select("tag_id", "uid").collect()))


def rows(profile):
    return sorted((r.uid, tuple(r.tag_ids)) for r in profile.collect())


@pytest.fixture
def fresh(spark, tmp_path):
    """A workspace of its own for a test."""
    old = spark.conf.get("tagspark.workspace")
    spark.conf.set("tagspark.workspace", f"{tmp_path}/ws")
    yield
    spark.conf.set("tagspark.workspace", old)


def test_changes_lead_from_the_old_index_to_the_new(spark, sf0001, fresh):
    changes = refresh.refresh_index_changes(spark, sf0001)
    numbers = [r.seq for r in changes.collect()]
    highest = read_table(spark, sf0001, "profile_changes").agg(F.max("seq")).first()[0]
    assert sorted(numbers) == list(range(highest + 1, highest + 1 + len(numbers))) and numbers
    assert changes.where("(op = 'delete') <> (tag_ids is null)").count() == 0
    before = build_index(jobs.stored_profile(spark, sf0001))
    once = sync_index(before, last_changes(changes))
    new = jobs.stored_profile(spark, sf0001, published=True)
    assert pairs(once) == pairs(build_index(new)) == pairs(refresh.published_index(spark, sf0001)) == pairs(sync_index(once, last_changes(changes)))
    # from its own output, a second run changes no row, writes no postings and goes on counting
    root = jobs.output_root(spark, sf0001)
    _, manifest = refresh._published_index(spark, root)
    assert refresh.refresh_index_changes(spark, sf0001, from_published=True).count() == 0
    assert rows(jobs.stored_profile(spark, sf0001, published=True)) == rows(new)
    _, after = refresh._published_index(spark, root)
    assert after.versions == manifest.versions and after.last_seq == manifest.last_seq == max(numbers)


@pytest.mark.parametrize("step", ["latest_text", "merged_assignments", "change_rows", "write_postings", "write_manifest", "publish_profile"])
def test_a_failing_step_publishes_nothing(spark, sf0001, fresh, monkeypatch, step):
    start = jobs.stored_profile(spark, sf0001)
    refresh.publish(spark, sf0001, start, start.limit(5))
    was = rows(jobs.stored_profile(spark, sf0001, published=True)), pairs(refresh.published_index(spark, sf0001))

    def fail(*args, **kwargs):
        raise RuntimeError("step failed")

    monkeypatch.setattr(index_store if step == "write_postings" else refresh, step, fail)
    with pytest.raises(RuntimeError, match="step failed"):
        refresh.refresh(spark, sf0001)
    monkeypatch.undo()
    assert (rows(jobs.stored_profile(spark, sf0001, published=True)), pairs(refresh.published_index(spark, sf0001))) == was


def test_one_users_change_leaves_other_tags_alone(spark, tmp_path, fresh):
    # profiles made up for the test
    schema = "uid bigint, tag_ids array<bigint>"
    first = spark.createDataFrame([(u, [1, 2 + u % 3]) for u in range(9)] + [(99, []), (100, None)], schema)
    data = f"{tmp_path}/data"
    refresh.publish(spark, data, first.limit(0), first)
    _, manifest = refresh._published_index(spark, jobs.output_root(spark, data))
    second = first.where("uid not in (4, 99)").unionByName(spark.createDataFrame([(4, [1, 2, 9])], schema))
    refresh.publish(spark, data, first, second)
    _, after = refresh._published_index(spark, jobs.output_root(spark, data))
    assert {t for t in after.versions if after.versions[t] != manifest.versions.get(t)} == {2, 3, 9}
    assert pairs(refresh.published_index(spark, data)) == pairs(build_index(second))
    assert pairs(refresh.published_index(spark, data, [9, 77])) == [(9, 4)]
    feed = {r.user_id: (r.op, r.tag_ids) for r in spark.read.parquet(after.changes).collect()}
    assert feed == {4: ("put", "1,2,9"), 99: ("delete", None)}
    # a user's last posting of a tag takes the tag out of the index
    third = second.where("uid <> 4")
    refresh.publish(spark, data, second, third)
    assert 9 not in refresh._published_index(spark, jobs.output_root(spark, data))[1].versions
    assert pairs(refresh.published_index(spark, data)) == pairs(build_index(third))


def test_publications_follow_each_other_when_the_clock_was_set_back(spark, tmp_path, fresh, monkeypatch):
    schema, data = "uid bigint, tag_ids array<bigint>", f"{tmp_path}/data"
    states = [spark.createDataFrame([(1, [k])], schema) for k in range(3)]
    refresh.publish(spark, data, states[0], states[1])
    monkeypatch.setattr("tagspark.sources.snapshots.time.time", lambda: 1.0)
    refresh.publish(spark, data, states[1], states[2])
    assert rows(jobs.stored_profile(spark, data, published=True)) == [(1, (2,))]
    assert refresh._published_index(spark, jobs.output_root(spark, data))[1].last_seq == 2
