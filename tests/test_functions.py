"""Small exact cases for the column functions, built from rows the tests write.

URLs, codes, amounts and dates below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tagspark.functions.bands import (
    RFE_ENGAGEMENT_CUTS,
    RFE_FREQUENCY_CUTS,
    RFE_RECENCY_CUTS,
    RFM_MONETARY_CUTS,
    RFM_RECENCY_CUTS,
    band_score,
)
from tagspark.functions.conditions import filter_conditions, parse_conditions
from tagspark.functions.tags import join_tag_list, parse_tag_list
from tagspark.functions.time import lookback_bounds, lookback_condition, parse_lookback, utc_date


def test_parse_tag_list(spark):
    cases = [
        (" 319, 322,319,", [319, 322]),
        (None, []),
        ("", []),
        ("320,9999,  ,abc,1.5,+7", [7, 320, 9999]),
        ("99999999999999999999999,5", [5]),
        ("324,341 ,351", [324, 341, 351]),
    ]
    df = spark.createDataFrame([(c,) for c, _ in cases], "t string")
    got = [r[0] for r in df.select(parse_tag_list(F.col("t"))).collect()]
    assert got == [e for _, e in cases]


def test_join_tag_list_round_trip(spark):
    df = spark.createDataFrame([([322, 319, 319],), ([],)], "ids array<bigint>")
    out = df.select(join_tag_list(F.col("ids")).alias("s"))
    assert [r.s for r in out.collect()] == ["319,322", ""]
    back = out.select(parse_tag_list(F.col("s"))).collect()
    assert [r[0] for r in back] == [[319, 322], []]


def test_band_scores(spark):
    df = spark.createDataFrame(
        [(29, 418, 270), (0, 0, 49), (-3, 99, 50), (None, 100, 250)], "r int, f int, e int"
    )
    out = df.select(
        band_score(F.col("r"), RFE_RECENCY_CUTS, descending=True),
        band_score(F.col("f"), RFE_FREQUENCY_CUTS),
        band_score(F.col("e"), RFE_ENGAGEMENT_CUTS),
    ).collect()
    assert [tuple(r) for r in out] == [(4, 5, 5), (5, 1, 1), (5, 1, 2), (None, 2, 5)]


def test_rfm_bands_edges(spark):
    df = spark.createDataFrame([(0, 9999.50), (16, 10000.0), (4, 200000.0)], "r int, m double")
    out = df.select(
        band_score(F.col("r"), RFM_RECENCY_CUTS, descending=True),
        band_score(F.col("m"), RFM_MONETARY_CUTS),
    ).collect()
    assert [tuple(r) for r in out] == [(5, 1), (1, 2), (4, 5)]


def test_lookback_window():
    assert parse_lookback("modified#month#6") == ("modified", "month", 6)
    lo, hi = lookback_bounds("day", 30, "2019-12-25")
    assert lo == dt.datetime(2019, 11, 25, tzinfo=dt.timezone.utc)
    assert hi == dt.datetime(2019, 12, 25, tzinfo=dt.timezone.utc)
    lo, hi = lookback_bounds("month", 6, "2026-07-01")
    assert lo.date() == dt.date(2026, 1, 2)
    with pytest.raises(ValueError):
        parse_lookback("modified#week#2")


def test_lookback_filter_half_open(spark):
    utc = dt.timezone.utc
    rows = [
        (1, dt.datetime(2026, 6, 1, 0, 0, 0, tzinfo=utc)),
        (2, dt.datetime(2026, 5, 31, 23, 59, 59, tzinfo=utc)),
        (3, dt.datetime(2026, 6, 30, 23, 59, 59, tzinfo=utc)),
        (4, dt.datetime(2026, 7, 1, 0, 0, 0, tzinfo=utc)),
        (5, None),
    ]
    df = spark.createDataFrame(rows, "id int, m timestamp")
    kept = df.where(lookback_condition(F.col("m"), "day", 30, "2026-07-01")).select("id").collect()
    assert sorted(r.id for r in kept) == [1, 3]


def test_utc_date_ignores_session_zone(spark):
    utc = dt.timezone.utc
    df = spark.createDataFrame([(dt.datetime(2026, 6, 30, 23, 30, tzinfo=utc),)], "t timestamp")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Shanghai")
        assert df.select(utc_date(F.col("t"))).collect()[0][0] == dt.date(2026, 6, 30)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_conditions_compare_in_column_type(spark):
    assert parse_conditions("a[eq]1,b[GE]2") == [("a", "eq", "1"), ("b", "ge", "2")]
    df = spark.createDataFrame(
        [
            (5, "1000.00", "card"),
            (5, "499.99", "bank"),
            (5, "500.00", " Card"),
            (9, "900.00", "bank"),
            (5, "800.00", None),
            (None, "800.00", "bank"),
        ],
        "orderstatus int, amount string, paymentcode string",
    ).withColumn("orderamount", F.col("amount").cast("decimal(12,2)"))
    kept = filter_conditions(df, "orderstatus[eq]5,orderamount[GE]500,paymentcode[ne]card").collect()
    assert sorted(r.amount for r in kept) == ["500.00"]
    with pytest.raises(ValueError):
        filter_conditions(df, "orderstatus[xx]5")
