"""The campaign reports on rows made up for the tests; their SQL is compared in test_reference_sql."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from tagspark.plans import marketing

UTC = dt.timezone.utc


def test_purchases_follow_views_as_in_all_pairs(spark):
    draw = random.Random(3)
    views = [(draw.randrange(6), draw.randrange(3), draw.randrange(-300, 300)) for _ in range(60)]
    bought = [(draw.randrange(6), draw.randrange(3), draw.randrange(-300, 400), k) for k in range(200)] + [(*v[:2], v[2] + d, 1000 + d) for v in views for d in (-1, 0, 50, 51)]
    found = marketing.purchases_after_view(
        spark.createDataFrame(views * 2, "uid bigint, item_id int, at bigint"), spark.createDataFrame(bought, "uid bigint, item_id bigint, at bigint, line int"), 50
    )
    expected = [b for b in bought if any(v[:2] == b[:2] and 0 <= b[2] - v[2] <= 50 for v in views)]
    assert sorted(map(tuple, found.collect())) == sorted(expected) and 0 < len(expected) < len(bought)


def test_orders_count_for_the_newest_snapshot_before_them(spark):
    first, second = (dt.datetime(2026, 5, d, tzinfo=UTC) for d in (1, 8))
    snapshots = [(1, first, [5, 5, None]), (1, first, [6]), (2, first, None), (3, first, [5]), (1, second, [7]), (4, second, [])]
    orders = [(10, 1, first, 2), (10, 1, first, 2), (11, 1, second - dt.timedelta(microseconds=1), 3), (12, 9, second, 4), (13, None, second, 4), (14, 3, first - dt.timedelta(1), 5)]
    made = spark.createDataFrame(snapshots, "user_id bigint, published_at timestamp, tag_ids array<bigint>")
    sold = spark.createDataFrame(orders, "id bigint, memberid bigint, addtime timestamp, orderamount int").selectExpr("id", "memberid", "addtime", "cast(orderamount as decimal(12,2)) orderamount")
    found = {(r.tag_id, r.users, r.buyers, r.orders, int(r.revenue), r.lift and round(r.lift, 9)) for r in marketing.purchase_lift(made, sold).collect()}
    assert found == {(5, 2, 1, 2, 5, 1.5), (6, 1, 1, 2, 5, 3.0), (7, 1, 0, 0, 0, None)}
    assert marketing.purchase_lift(made.limit(0), sold).count() == 0


def test_users_with_equal_tags_resemble_an_audience_alike(spark):
    rows = [(1, [1, 2]), (2, [1, 2, 3]), (3, [2, 3]), (4, [3, 2]), (5, [9]), (6, []), (7, [2, 8])]
    profile = spark.createDataFrame(rows, "uid bigint, tag_ids array<bigint>")
    found = {r.uid: r.score for r in marketing.resemblance(profile, all_of=[1], none_of=[8]).collect()}
    assert found.keys() == {3, 4, 5} and found[3] == found[4]
    assert found[3] == pytest.approx((3 / 4) / (6 / 9) * (2 / 4) / (4 / 9)) and found[5] == pytest.approx((1 / 4) / (2 / 9))
    assert marketing.resemblance(profile, all_of=[77]).count() == 0
