"""Reports for campaigns: pages that sell, tags whose holders buy, and users like an audience."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagspark.functions.tags import empty_ids
from tagspark.functions.urls import product_id
from tagspark.operators.goods import distinct_orders
from tagspark.operators.matching import bounded_broadcast
from tagspark.operators.profiles import audience_filter
from tagspark.plans.jobs import stored_profile
from tagspark.session import checkpointed
from tagspark.sources.tables import read_table

WEEK = 7 * 24 * 3600 * 1_000_000  # microseconds


def purchases_after_view(views: DataFrame, purchases: DataFrame, within: int = WEEK) -> DataFrame:
    """``purchases`` (uid, item_id, at, ...) at most ``within`` microseconds after a view (uid, item_id, at).

    Time is cut into periods of that length.  A purchase follows a view if the
    earliest view of its own period came before it, or the latest view of the
    period before is near enough.  So each user, product and period needs two
    times, combined in the tasks, however often a page was viewed, and a purchase
    meets one row at most.
    """
    period = F.floor(F.col("at") / F.lit(within)).cast("long")
    seen = F.array(
        F.struct(period.alias("period"), F.col("at").alias("earliest"), F.lit(None).cast("long").alias("latest")),
        F.struct((period + 1).alias("period"), F.lit(None).cast("long").alias("earliest"), F.col("at").alias("latest")),
    )
    times = views.select("uid", "item_id", F.inline(seen)).groupBy("uid", "item_id", "period").agg(F.min("earliest").alias("earliest"), F.max("latest").alias("latest"))
    follows = (F.col("earliest") <= F.col("at")) | (F.col("latest") >= F.col("at") - F.lit(within))
    return purchases.withColumn("period", period).join(times, ["uid", "item_id", "period"]).where(follows).select(*purchases.columns)


def product_view_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per viewed product: viewers, those who ordered it within a week of a view, and what they bought."""
    logs = read_table(spark, data_dir, "access_logs")
    views = logs.select(F.col("global_user_id").alias("uid"), product_id(F.col("loc_url")).alias("item_id"), F.unix_micros("log_time").alias("at"))
    views = views.where("uid is not null and item_id is not null")
    orders = distinct_orders(read_table(spark, data_dir, "shop_orders"), ["ordersn", "memberid", "addtime"]).where("memberid is not null and addtime is not null")
    lines = read_table(spark, data_dir, "order_goods").select(F.col("cordersn").alias("ordersn"), F.col("productid").alias("item_id"), "number", "price")
    bought = lines.join(orders, "ordersn").select(F.col("memberid").alias("uid"), "item_id", F.unix_micros("addtime").alias("at"), "number", "price")
    followed = purchases_after_view(views, bought).select(
        "uid", F.col("item_id").cast("int").alias("item_id"), F.lit(1).alias("bought"), F.col("number").cast("long").alias("units"), (F.col("price") * F.col("number")).alias("revenue")
    )
    users = views.select("uid", "item_id").unionByName(followed, allowMissingColumns=True).groupBy("item_id", "uid").agg(
        F.max("bought").alias("bought"), F.sum("units").alias("units"), F.sum("revenue").alias("revenue")
    )
    return users.groupBy("item_id").agg(
        F.count("*").alias("viewers"),
        F.count("bought").alias("buyers"),
        F.coalesce(F.sum("units"), F.lit(0)).cast("long").alias("units"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(33,2)").alias("revenue"),
    )


def purchase_lift(snapshots: DataFrame, orders: DataFrame) -> DataFrame:
    """(published_at, tag_id, users, buyers, orders, revenue, lift) for snapshots (user_id,
    published_at, tag_ids) and orders (id, memberid, addtime, orderamount).

    Orders are first summed per buyer and snapshot.  Each user's tags are then
    exploded with one extra row without a tag, so that one aggregation gives the
    figures of every tag and those of the whole snapshot.
    """
    times = snapshots.select("published_at").distinct()
    times = times.select(F.array_sort(F.collect_list("published_at")).alias("times"))
    known = times.first()["times"]  # one time per publication
    published: Column = F.array(*[F.lit(t) for t in known]).cast("array<timestamp>")
    newest = F.array_max(F.filter(published, lambda t: t <= F.col("addtime")))
    sums = (
        distinct_orders(orders, ["memberid", "addtime", "orderamount"])
        .where("memberid is not null")
        .select(F.col("memberid").alias("user_id"), newest.alias("published_at"), "orderamount")
        .where("published_at is not null")
        .groupBy("published_at", "user_id")
        .agg(F.count("*").alias("orders"), F.sum("orderamount").alias("revenue"))
    )
    tags = F.array_distinct(F.flatten(F.collect_set(F.filter(F.coalesce("tag_ids", empty_ids()), lambda t: t.isNotNull()))))
    users = snapshots.groupBy("published_at", "user_id").agg(tags.alias("tags")).join(sums, ["published_at", "user_id"], "left")
    each = users.select("published_at", "orders", "revenue", F.explode(F.array_append("tags", F.lit(None).cast("bigint"))).alias("tag_id"))
    found = each.groupBy("published_at", "tag_id").agg(
        F.count("*").alias("users"),
        F.count("orders").alias("buyers"),
        F.coalesce(F.sum("orders"), F.lit(0)).cast("long").alias("orders"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(22,2)").alias("revenue"),
    )
    share = F.col("buyers") / F.col("users")
    overall = F.max(F.when(F.col("tag_id").isNull() & (F.col("buyers") > 0), share)).over(Window.partitionBy("published_at"))
    return found.withColumn("lift", share / overall).where("tag_id is not null")


def tag_purchase_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per profile snapshot and tag: what its holders ordered until the next snapshot, against all users."""
    return purchase_lift(read_table(spark, data_dir, "profile_snapshots"), read_table(spark, data_dir, "shop_orders"))


def resemblance(profile: DataFrame, all_of=(), any_of=(), none_of=()) -> DataFrame:
    """(uid, score) of users outside an audience: above 1 their tags are more usual in it than among all users.

    A tag weighs as its share in the audience by its share among all, each with
    one holder and one other user added; a score is the product over a user's
    tags.  Logarithms are summed as decimals, so equal tag lists score the same
    in whatever order rows arrive.
    """
    users = profile.select("uid", "tag_ids", audience_filter(all_of, any_of, none_of).alias("seed"))
    n, seeds = users.agg(F.count("*"), F.count_if("seed")).first()
    tags = users.select("uid", "seed", F.explode("tag_ids").alias("tag_id"))
    rate = (F.count_if("seed") + 1) / F.lit(seeds + 2) / ((F.count("*") + 1) / F.lit(n + 2))
    weights = bounded_broadcast(checkpointed(profile.sparkSession, tags.groupBy("tag_id").agg(F.ln(rate).cast("decimal(28,16)").alias("weight"))))
    others = users.where(~F.col("seed") & audience_filter(none_of=none_of) & F.lit(seeds > 0))
    each = others.select("uid", F.explode("tag_ids").alias("tag_id")).join(weights, "tag_id")
    return each.groupBy("uid").agg(F.exp(F.sum("weight").cast("double")).alias("score"))


def lookalike_audience(spark: SparkSession, data_dir: str, all_of=(320,), any_of=(326, 327), none_of=(383,), published: bool = False) -> DataFrame:
    """Users to extend a campaign audience with, scored by how much their tags resemble its tags."""
    return resemblance(stored_profile(spark, data_dir, published), all_of, any_of, none_of)
