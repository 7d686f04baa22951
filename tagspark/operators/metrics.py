"""Per-user metrics that feed the statistics and clustering tag models.

All are exact aggregations.  Orders and click logs may hold redelivered copies
of a row (same id, same values), so each metric first reduces to one row per
order or log id over the few columns it needs; the reduction shuffles by id,
which spreads even a buyer that owns a third of all rows, and the per-user
aggregation after it combines map-side before its own shuffle.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagspark.functions.time import days_until, utc_date, utc_date_of_epoch


def once_per_id(df: DataFrame, id_col: str, cols: list[str]) -> DataFrame:
    """One row per id over ``cols``.

    Rows that share an id are exact copies, so a plain ``distinct`` over the
    projected columns removes them: a hash aggregation keyed on all of them,
    combined map-side, with no sort.
    """
    keep = [id_col] + [c for c in cols if c != id_col]
    return df.select(*keep).distinct()


def days_since_last(orders: DataFrame, as_of) -> DataFrame:
    """uid, last_finish (UTC timestamp of the latest finishtime), days to as_of.

    finishtime is epoch seconds compared as numbers; a buyer without any
    finishtime gets NULL for both.
    """
    last = (
        orders.where(F.col("memberid").isNotNull())
        .groupBy(F.col("memberid").alias("uid"))
        .agg(F.max("finishtime").alias("_last"))
    )
    return last.select(
        "uid",
        F.timestamp_seconds("_last").alias("last_finish"),
        days_until(as_of, utc_date_of_epoch(F.col("_last"))).alias("days"),
    )


def rfm_metrics(orders: DataFrame, as_of) -> DataFrame:
    """uid, recency (days), frequency (distinct orders), monetary (sum, 2 dp)."""
    o = once_per_id(
        orders.where(F.col("memberid").isNotNull()),
        "id",
        ["memberid", "orderamount", "finishtime"],
    )
    agg = o.groupBy(F.col("memberid").alias("uid")).agg(
        F.max("finishtime").alias("_last"),
        F.count("*").alias("frequency"),
        F.sum("orderamount").alias("monetary"),
    )
    return agg.select(
        "uid",
        days_until(as_of, utc_date_of_epoch(F.col("_last"))).alias("recency"),
        "frequency",
        F.col("monetary").cast("decimal(22,2)").alias("monetary"),
    )


def distinct_views(logs: DataFrame) -> DataFrame:
    """Click-log rows of known visitors once per log id: id, global_user_id,
    loc_url, log_time.  The activity metrics and the product views both start
    here, so a batch can de-duplicate the logs once for both."""
    return once_per_id(
        logs.where(F.col("global_user_id").isNotNull()),
        "id",
        ["global_user_id", "loc_url", "log_time"],
    )


def rfe_metrics(logs: DataFrame, as_of) -> DataFrame:
    """uid, recency (days since the latest view), frequency (log ids with a
    URL), engagements (distinct URLs as exact text)."""
    return rfe_metrics_from_views(distinct_views(logs), as_of)


def rfe_metrics_from_views(views: DataFrame, as_of) -> DataFrame:
    """RFE metrics from ``distinct_views`` rows."""
    agg = views.groupBy(F.col("global_user_id").alias("uid")).agg(
        F.max("log_time").alias("_last"),
        F.count("loc_url").alias("frequency"),
        F.count_distinct("loc_url").alias("engagements"),
    )
    return agg.select(
        "uid",
        days_until(as_of, utc_date(F.col("_last"))).alias("recency"),
        "frequency",
        "engagements",
    )


def approx_engagements(logs: DataFrame) -> DataFrame:
    """uid, engagements_est: estimated distinct URLs of the visitor.

    Exact distinct counting sends every distinct (visitor, URL) pair across the
    shuffle.  Here each task keeps one HyperLogLog sketch per visitor and only
    those move: a visitor with few pages has a short list of hashes, one with
    very many at most 2^14 registers (relative error near 0.8 percent).  Copies
    of a log row carry the same URL, so they never change the estimate.
    """
    url = F.col("loc_url")
    fingerprint = F.when(url.isNotNull(), F.xxhash64(url))  # a sketch would pass over an empty text
    return (
        logs.where(F.col("global_user_id").isNotNull())
        .groupBy(F.col("global_user_id").alias("uid"))
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg(fingerprint, 14)).cast("double").alias("engagements_est"))
    )


def psm_metrics(orders: DataFrame) -> DataFrame:
    """Price sensitivity per buyer: uid, ton, tdon, tda, tra, psm.

    ton orders; tdon orders with a coupon; tda coupon total; tra total of
    amount + coupon.  psm = tdon/ton + tda/tra + (tda/tdon)/(tra/ton), or 1e-12
    when undefined.  A NULL coupon reads as 0.
    """
    o = once_per_id(
        orders.where(F.col("memberid").isNotNull()),
        "id",
        ["memberid", "orderamount", "couponcodevalue"],
    ).withColumn("_coupon", F.coalesce(F.col("couponcodevalue"), F.lit(0).cast("decimal(10,2)")))
    agg = o.groupBy(F.col("memberid").alias("uid")).agg(
        F.count("*").alias("ton"),
        F.count_if(F.col("_coupon") != 0).alias("tdon"),
        F.sum("_coupon").alias("tda"),
        F.sum(F.col("orderamount") + F.col("_coupon")).alias("tra"),
    )
    ton, tdon = F.col("ton").cast("double"), F.col("tdon").cast("double")
    tda, tra = F.col("tda").cast("double"), F.col("tra").cast("double")
    defined = (F.col("tdon") != 0) & (F.col("tra") != 0) & (F.col("ton") != 0)
    score = tdon / ton + tda / tra + (tda / tdon) / (tra / ton)
    return agg.select(
        "uid",
        "ton",
        "tdon",
        F.col("tda").cast("decimal(20,2)").alias("tda"),
        F.col("tra").cast("decimal(23,2)").alias("tra"),
        F.when(defined, score).otherwise(F.lit(1e-12)).alias("psm"),
    )


def buyer_order_metrics(orders: DataFrame, as_of) -> DataFrame:
    """Every per-buyer order metric in one pass: uid, days (also recency),
    last_finish, frequency (= ton), monetary, tdon, tda, tra, psm.

    The consume-cycle, customer-value and price-sensitivity models all
    aggregate the same distinct orders per buyer; a batch that runs them
    together reads and shuffles the orders once instead of three times.  Each
    column equals the one of ``days_since_last``, ``rfm_metrics`` and
    ``psm_metrics``.
    """
    per_buyer = buyer_orders(orders).groupBy("uid").agg(*order_sums())
    return order_metrics_of(per_buyer, as_of)


def buyer_orders(orders: DataFrame) -> DataFrame:
    """(uid, order_id, orderamount, coupon, finishtime): each buyer's orders, once
    per order id; a NULL coupon reads as 0."""
    o = once_per_id(
        orders.where(F.col("memberid").isNotNull()),
        "id",
        ["memberid", "orderamount", "couponcodevalue", "finishtime"],
    )
    return o.select(
        F.col("memberid").alias("uid"), F.col("id").alias("order_id"), "orderamount",
        F.coalesce(F.col("couponcodevalue"), F.lit(0).cast("decimal(10,2)")).alias("coupon"), "finishtime",
    )


def order_sums() -> list[Column]:
    """Aggregates of ``buyer_orders`` rows that ``order_metrics_of`` needs; rows of
    other tables (NULL in these columns) don't count."""
    return [
        F.max("finishtime").alias("_last"),
        F.count("order_id").alias("frequency"),
        F.sum("orderamount").alias("monetary"),
        F.count_if(F.col("coupon") != 0).alias("tdon"),
        F.sum("coupon").alias("tda"),
        F.sum(F.col("orderamount") + F.col("coupon")).alias("tra"),
    ]


def order_metrics_of(agg: DataFrame, as_of) -> DataFrame:
    """The metrics of ``buyer_order_metrics`` from ``order_sums``."""
    ton, tdon = F.col("frequency").cast("double"), F.col("tdon").cast("double")
    tda, tra = F.col("tda").cast("double"), F.col("tra").cast("double")
    defined = (F.col("tdon") != 0) & (F.col("tra") != 0) & (F.col("frequency") != 0)
    score = tdon / ton + tda / tra + (tda / tdon) / (tra / ton)
    days = days_until(as_of, utc_date_of_epoch(F.col("_last")))
    return agg.select(
        "uid",
        F.timestamp_seconds("_last").alias("last_finish"),
        days.alias("days"),
        days.alias("recency"),
        "frequency",
        F.col("monetary").cast("decimal(22,2)").alias("monetary"),
        F.col("frequency").alias("ton"),
        "tdon",
        F.col("tda").cast("decimal(20,2)").alias("tda"),
        F.col("tra").cast("decimal(23,2)").alias("tra"),
        F.when(defined, score).otherwise(F.lit(1e-12)).alias("psm"),
        *[c for c in agg.columns if c not in ("uid", "_last", "frequency", "monetary", "tdon", "tda", "tra")],
    )


def most_frequent(df: DataFrame, uid: str, field: str, distinct_key: str) -> DataFrame:
    """Each user's most frequent value of ``field`` with its count.

    Counts distinct ``distinct_key`` per value, NULL being a value of its own.
    Ties go to the smallest value in binary order, NULL last.  Picked with a
    min over a struct, so it is a plain aggregation (map-side combined), not a
    window sort.
    """
    counts = (
        df.where(F.col(uid).isNotNull())
        .select(F.col(uid).alias("uid"), F.col(field).alias("_v"), F.col(distinct_key).alias("_k"))
        .groupBy("uid", "_v")
        .agg(F.count_distinct("_k").alias("_n"))
    )
    best = counts.groupBy("uid").agg(
        F.min(F.struct((-F.col("_n")).alias("neg"), F.col("_v").isNull().alias("isnull"), F.col("_v").alias("v"))).alias("_b")
    )
    return best.select(
        "uid", F.col("_b.v").alias(field), (-F.col("_b.neg")).alias("orders")
    )


def share_vote(
    df: DataFrame, uid: str, label: str, threshold: float = 0.6
) -> DataFrame:
    """Vote per user: 0 if label 0 has at least ``threshold`` of the rows, else 1
    if label 1 has, else -1.  Shares compare exactly (integer arithmetic)."""
    frac = Fraction(threshold).limit_denominator(1_000_000)
    num, den = frac.numerator, frac.denominator
    agg = df.groupBy(F.col(uid).alias("uid")).agg(
        F.count("*").alias("lines"),
        F.count_if(F.col(label) == 0).alias("_n0"),
        F.count_if(F.col(label) == 1).alias("_n1"),
    )
    vote = (
        F.when(F.col("_n0") * den >= F.col("lines") * num, 0)
        .when(F.col("_n1") * den >= F.col("lines") * num, 1)
        .otherwise(-1)
    )
    return agg.select(
        "uid",
        "lines",
        (F.col("_n1") / F.col("lines")).cast("double").alias("share_female"),
        vote.cast("int").alias("vote"),
    )
