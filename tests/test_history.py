"""Laws of the reports over time, on the small data folder and on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from tagspark.plans import history, jobs, reports
from tagspark.sources.tables import read_table

UTC = dt.timezone.utc


def test_buyers_who_enter_a_band_leave_or_stay_in_the_next_month(spark, sf001):
    rows = history.buyer_band_migration(spark, sf001).collect()
    into, out = Counter(), Counter()
    for r in rows:
        into[r.month, r.to_tag] += r.buyers
        out[r.month, r.from_tag] += r.buyers
    months = history.month_starts("2024-08-01", "2026-07-01")
    assert len(months) == 24 and {r.month for r in rows} <= set(months)
    for month, after in zip(months, months[1:], strict=False):
        tags = {t for m, t in [*into, *out] if t}
        assert all(into[month, t] == out[after, t] for t in tags)


def test_a_finish_time_counts_from_the_next_midnight(spark):
    at = int(dt.datetime(2026, 2, 1, tzinfo=UTC).timestamp())
    orders = spark.createDataFrame([(1, at), (1, at), (2, at - 1), (None, at - 1), (3, None)], "memberid bigint, finishtime bigint")
    dates = history.month_starts("2026-01-01", "2026-03-01")
    found = sorted(map(tuple, history.band_moves(orders, [(10, 0, 20), (11, 21, 40)], dates).collect()))
    assert found == [(dates[1], 0, 10, 1), (dates[2], 0, 11, 1), (dates[2], 10, 11, 1)]


def test_a_user_who_leaves_and_returns_loses_and_regains_tags(spark):
    days = [dt.datetime(2026, 5, d, tzinfo=UTC) for d in (1, 8, 15)]
    rows = [(7, days[0], [5, 1]), (7, days[0], [1, None]), (7, days[2], [1, 5, 900]), (8, days[1], None), (8, days[0], []), (9, days[0], [1]), (9, days[1], [2]), (9, days[2], [2])]
    snapshots = spark.createDataFrame(rows, "user_id bigint, published_at timestamp, tag_ids array<bigint>")
    families = {1: 100, 2: 100, 5: 101}
    found = sorted(map(tuple, history.snapshot_changes(snapshots, families).select(F.unix_seconds("published_at"), "family_id", "uid", "added", "removed").collect()))
    second, third = (int(d.timestamp()) for d in days[1:])
    assert found == [
        (second, 100, 7, [], [1]), (second, 100, 9, [2], [1]), (second, 101, 7, [], [5]),
        (third, 100, 7, [1], []), (third, 101, 7, [5], []),
    ]
    assert history.snapshot_changes(snapshots.where("published_at = timestamp'2026-05-01 00:00:00Z'"), families).count() == 0
    assert history.snapshot_changes(snapshots.limit(0), {}).count() == 0


def test_test_views_influence_no_list(spark, monkeypatch):
    split = dt.datetime(2026, 6, 24, tzinfo=UTC)
    before, after = split - dt.timedelta(seconds=1), split
    train = [(u, u % 4 + k, before) for u in range(40) for k in range(6)]
    test = [(u, u % 4, after) for u in range(0, 40, 2)] + [(900, 1, after), (1, 77, after)]

    def run(views):
        lists = []
        made = history.recommend_for_users
        monkeypatch.setattr(history, "recommend_for_users", lambda *args: lists.append(made(*args)) or lists[-1])
        table = spark.createDataFrame([(k, *v) for k, v in enumerate(views)], "id bigint, uid bigint, item_id int, log_time timestamp")
        hits = history.ranking_hits(spark, table, split)
        monkeypatch.setattr(history, "recommend_for_users", made)
        return hits, sorted(map(tuple, lists[0].select("uid", "item_id").collect())) if lists else []

    (users, popular, model), lists = run(train + test)
    # products 3, 4 and 5 have most viewers, then 2 and 6 with as many each
    wanted = {u: {i for v, i, at in test if v == u} for u, _, _ in test if u < 40}
    assert users == len(wanted) == 21 and popular == sum(bool(w & {2, 3, 4, 5, 6}) for w in wanted.values())
    assert model == sum(any((u, i) in lists for i in w) for u, w in wanted.items()) and 0 < model <= users
    assert run(train + [(u, 3, after) for u, _, _ in test])[1] == lists
    assert run(train)[0] == run(test)[0] == (0, 0, 0)


def test_holdout_report_has_one_row(spark, sf001):
    r = history.recommender_holdout_hits(spark, sf001).collect()
    assert len(r) == 1 and 0 <= r[0].model_hits <= r[0].test_users and 0 < r[0].popular_hits <= r[0].test_users


def test_wide_table_has_one_row_per_user_and_all_revenue(spark, sf001):
    wide = reports.member_wide_table(spark, sf001).select("uid", "revenue").collect()
    assert len(wide) == len({r.uid for r in wide})
    assert sum(r.revenue for r in wide) == jobs.rfm_metrics(spark, sf001).agg(F.sum("monetary")).first()[0]
    plan = reports.wide_users(*(read_table(spark, sf001, t) for t in ("members", "shop_orders", "access_logs")), jobs.stored_profile(spark, sf001), "2026-07-01")
    assert "Join" not in plan._jdf.queryExecution().optimizedPlan().toString()
