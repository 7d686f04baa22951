"""The visitor activity stream: any batching, order, repeat or restart gives the same rows.

All log lines here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import itertools
import random
import re

import pytest

from tagspark.operators.metrics import rfe_metrics
from tagspark.sources.text import parse_views
from tagspark.streaming import activity_stream as stream

LOGS = "id bigint, global_user_id bigint, loc_url string, log_time timestamp"
AS_OF = "2026-07-01"


def line(log_id, uid, url, time="2026-06-29 10:00:00", fields=11) -> str:
    return "\t".join([str(log_id), "l", "ip", "t", "s", str(uid), "c", "a", "", url, time, *["x"] * (fields - 11)][:fields])


def stored_logs(spark):
    at = [dt.datetime(2026, 6, d, 12, tzinfo=dt.timezone.utc) for d in (1, 5, 9)]
    rows = [(1, 7, "/a", at[0]), (2, 7, "/a", at[1]), (2, 7, "/a", at[1]), (3, 8, None, at[2]), (4, None, "/b", at[2])]
    return spark.createDataFrame(rows, LOGS)


LINES = [
    line(2, 7, "/stored row wins"), line(4, 9, "/stored anonymous row wins"),
    line(10, 7, "/b"), line(10, 7, "/z", "2026-06-30 23:59:59"), line(10, 7, "/c"), line("010", 7, "/first digit is lower"),
    line(11, 9, ""), line(12, 9, "/b", "2026-06-20 00:00:00\r"), line(12, "", "/b"), line(13, "", "/b"),
    line(14, 9, "/x", fields=10), line(14, 9, "/x", fields=12), line("+15", 9, "/x"), line(16, "9a", "/x"), line(9223372036854775808, 9, "/x"),
    line(17, 9, "/x", "2026-02-30 10:00:00"), line(17, 9, "/x", "2026-06-01 10:00"), line(17, 9, "/x", "2026-06-01 10:00:00\r\r"), "", " ",
]


def expected(stored, lines):
    """Activity by plain Python, and the rejected lines."""
    views, rejects, best = {}, [], {}
    for text in lines:
        f = text.split("\t")
        try:
            if len(f) != 11 or not re.fullmatch("[0-9]+", f[0]) or not re.fullmatch("[0-9]*", f[5]) or max(int(f[0]), int(f[5] or 0)) >= 1 << 63:
                raise ValueError
            dt.datetime.strptime(f[10].removesuffix("\r"), "%Y-%m-%d %H:%M:%S")
            best[int(f[0])] = max(best.get(int(f[0]), ""), text, key=str.encode)
        except ValueError:
            rejects.append(text)
    for key, text in best.items():
        f = text.split("\t")
        views[key] = (int(f[5]) if f[5] else None, f[9] or None, dt.date.fromisoformat(f[10][:10]))
    for r in stored.collect():
        views[r.id] = (r.global_user_id, r.loc_url, r.log_time.date())
    rows = []
    for uid in {u for u, _, _ in views.values() if u is not None}:
        own = [v for v in views.values() if v[0] == uid]
        urls = [u for _, u, _ in own if u is not None]
        rows.append((uid, (dt.date(2026, 7, 1) - max(d for _, _, d in own)).days, len(urls), len(set(urls))))
    return sorted(rows), sorted(rejects)


def run(spark, stored, feed, state, **options):
    stream.start_activity_stream(spark, stored, f"{feed}/*", state, None, **options).awaitTermination()
    return sorted(map(tuple, stream.current_activity(spark, state, AS_OF).collect()))


@pytest.mark.parametrize("seed", [1, 2])
def test_batches_order_and_restarts_change_nothing(spark, tmp_path, seed):
    stored, draw = stored_logs(spark), random.Random(seed)
    want, rejects = expected(stored, LINES)
    lines = LINES + [x for x in LINES if x not in rejects][:4]  # repeated lines count once
    draw.shuffle(lines)
    state, feed = f"{tmp_path}/state", tmp_path / "feed"
    for k, part in enumerate(itertools.batched(lines, 8)):
        spark.createDataFrame([(x,) for x in part], "line string").repartition(2).write.parquet(f"{feed}/{k}")
        found = run(spark, stored, feed, state, max_files_per_trigger=1, compact_every=3)  # a restart for every part
    assert found == want
    assert sorted(r.line for r in stream.rejected_lines(spark, state).collect()) == rejects
    loaded = stream.loaded_rows(spark, state)
    assert sorted(r.id for r in loaded.collect()) == [10, 11, 12, 13]
    both = stored.unionByName(loaded.select(*stored.columns))
    assert sorted(map(tuple, rfe_metrics(both, AS_OF).collect())) == want


def test_a_batch_that_failed_is_loaded_once(spark, tmp_path, monkeypatch):
    stored = stored_logs(spark)
    feed, state = tmp_path / "feed", f"{tmp_path}/state"
    spark.createDataFrame([(x,) for x in LINES], "line string").write.parquet(f"{feed}/1")
    commit = stream.commit_batch

    def fail(*args):
        raise RuntimeError("stopped before the commit")

    monkeypatch.setattr(stream, "commit_batch", fail)
    with pytest.raises(Exception, match="stopped before the commit"):
        run(spark, stored, feed, state)
    assert sorted(map(tuple, stream.current_activity(spark, state, AS_OF).collect())) == sorted(map(tuple, rfe_metrics(stored, AS_OF).collect()))
    monkeypatch.setattr(stream, "commit_batch", commit)
    want, rejects = expected(stored, LINES)
    assert run(spark, stored, feed, state) == want
    stream.load_batch(spark, spark.createDataFrame([(LINES[2],)], "line string"), 0, stored, state)  # a replay
    assert stream.rejected_lines(spark, state).count() == len(rejects)


def test_times_are_utc_in_any_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows, _ = parse_views(spark.createDataFrame([(line(1, 2, "/", "2026-03-08 02:30:00"),)], "line string"))
        assert rows.selectExpr("unix_seconds(log_time) t").first().t == 1772937000
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
