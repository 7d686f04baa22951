"""The return forecast on the small data folder and on orders made up for the tests."""

from __future__ import annotations

import datetime as dt
import itertools
import os

import pytest
from pyspark.sql import functions as F

from tagspark.plans import forecast
from tagspark.sources.tables import read_table

CUTOFF = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)


def ranking(rows, value) -> float:
    """Share of pairs of a buyer who returned and one who didn't in which the first has the higher value."""
    won = below = 0
    for _, tied in itertools.groupby(sorted(rows, key=value), value):
        tied = list(tied)
        back = sum(r.returned for r in tied)
        won += back * (below + (len(tied) - back) / 2)
        below += len(tied) - back
    return won / (below * (len(rows) - below))


def test_scores_are_calibrated_and_rank_as_well_as_order_counts(spark):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    orders = read_table(spark, data, "shop_orders").where(F.col("addtime") < F.lit(CUTOFF)).groupBy(F.col("memberid").alias("uid")).agg(F.countDistinct("id").alias("n"))
    rows = forecast.buyer_return_forecast(spark, data).join(orders, "uid").collect()
    assert len(rows) == orders.where("uid is not null").count() == len({r.uid for r in rows})
    share = sum(r.returned for r in rows) / len(rows)
    assert all(0 <= r.score <= 1 for r in rows)
    assert sum(r.score for r in rows) / len(rows) == pytest.approx(share, rel=0.25)
    assert ranking(rows, lambda r: r.score) >= ranking(rows, lambda r: r.n) - 0.02


def test_orders_from_the_cutoff_on_change_no_score(spark, sf001, tmp_path):
    orders = read_table(spark, sf001, "shop_orders")
    later = F.col("addtime") >= F.lit(CUTOFF)
    orders.where(~later).withColumn("finishtime", F.lit(None).cast(orders.schema["finishtime"].dataType)).write.parquet(str(tmp_path / "shop_orders.parquet"))
    full = {r.uid: r for r in forecast.buyer_return_forecast(spark, sf001).collect()}
    cut = {r.uid: r for r in forecast.buyer_return_forecast(spark, str(tmp_path)).collect()}
    assert full.keys() == cut.keys() and any(r.returned for r in full.values()) and not any(r.returned for r in cut.values())
    assert all(cut[uid].score == pytest.approx(r.score, abs=1e-9) for uid, r in full.items())


def test_states_stop_at_each_cutoff(spark):
    day = lambda n: CUTOFF + dt.timedelta(days=n)
    rows = [(1, day(-100)), (1, day(-10)), (1, day(0)), (2, day(-1)), (2, day(30)), (3, day(5)), (None, day(-5))]
    orders = spark.createDataFrame(rows, "memberid bigint, addtime timestamp")
    found = forecast.buyer_states(orders, [CUTOFF, day(-30)])
    found = {(r.uid, r.cutoff.astimezone(dt.timezone.utc), r.returned, round(r.n), round(r.age)) for r in found.selectExpr("*", "exp(orders) - 1 n", "exp(since_last) - 1 age").collect()}
    assert found == {(1, CUTOFF, True, 2, 10), (2, CUTOFF, False, 1, 1), (1, day(-30), True, 1, 70)}


def test_without_earlier_buyers_every_score_is_even(spark, tmp_path):
    made = spark.createDataFrame([(1, 7, CUTOFF - dt.timedelta(days=1))] * 2, "id bigint, memberid bigint, addtime timestamp")
    made.write.parquet(str(tmp_path / "shop_orders.parquet"))
    assert [tuple(r) for r in forecast.buyer_return_forecast(spark, str(tmp_path)).collect()] == [(7, False, 0.5)]
