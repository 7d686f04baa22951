"""Tables that bring the shop's sources together for analysts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagspark.functions.tags import empty_ids
from tagspark.functions.time import days_until, utc_date
from tagspark.functions.urls import product_id
from tagspark.operators.metrics import buyer_orders, distinct_views, order_metrics_of, order_sums
from tagspark.plans.jobs import DEFAULT_AS_OF, stored_profile
from tagspark.sources.tables import read_table


def visits_by_item(logs: DataFrame) -> DataFrame:
    """(uid, item_id, last_view, page_views, pages): visits per user and product;
    NULL stands for all other pages.

    Pages are counted by (user, page) first, which spreads even a visitor who owns
    a third of the log."""
    item = product_id(F.col("loc_url"))
    per_page = distinct_views(logs).groupBy(F.col("global_user_id").alias("uid"), "loc_url").agg(
        F.max("log_time").alias("_last"), F.count("loc_url").alias("_views")
    )
    return per_page.groupBy("uid", item.alias("item_id")).agg(
        F.max("_last").alias("last_view"), F.sum("_views").alias("page_views"), F.count("loc_url").alias("pages")
    )


def wide_users(members: DataFrame, orders: DataFrame, logs: DataFrame, profiles: DataFrame, as_of) -> DataFrame:
    """One row per user id in any of the tables: tags, purchase, price and visit figures.

    The tables are not joined.  Their rows are stacked, each with its own columns,
    and one aggregation by user fills the wide row; so every table crosses that
    shuffle once, already combined in its tasks, and a user may be absent from any."""
    stacked = (
        members.select(F.col("id").alias("uid"), F.lit(True).alias("is_member"))
        .unionByName(buyer_orders(orders), allowMissingColumns=True)
        .unionByName(visits_by_item(logs), allowMissingColumns=True)
        .unionByName(profiles.select("uid", "tag_ids"), allowMissingColumns=True)
        .where("uid is not null")
    )
    favourite = F.min(F.when(F.col("item_id").isNotNull(), F.struct((-F.col("page_views")).alias("less"), "item_id")))
    per_user = stacked.groupBy("uid").agg(
        *order_sums(),
        F.coalesce(F.max("is_member"), F.lit(False)).alias("is_member"),
        F.coalesce(F.max("tag_ids"), empty_ids()).alias("tag_ids"),
        F.max("last_view").alias("last_view"),
        F.coalesce(F.sum("page_views"), F.lit(0)).alias("page_views"),
        F.coalesce(F.sum("pages"), F.lit(0)).alias("pages"),
        favourite["item_id"].alias("top_item"),
    )
    wide = order_metrics_of(per_user, as_of)
    return wide.select(
        "uid",
        "is_member",
        "tag_ids",
        F.col("recency").alias("order_recency"),
        F.col("frequency").alias("orders"),
        F.coalesce("monetary", F.lit(0)).cast("decimal(22,2)").alias("revenue"),
        F.when(F.col("frequency") > 0, F.col("psm")).alias("psm"),
        days_until(as_of, utc_date(F.col("last_view"))).alias("visit_recency"),
        "page_views",
        "pages",
        "top_item",
    )


def member_wide_table(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, published: bool = False) -> DataFrame:
    """One wide row per user: tags, purchase, price and visit figures."""
    tables = (read_table(spark, data_dir, name) for name in ("members", "shop_orders", "access_logs"))
    return wide_users(*tables, stored_profile(spark, data_dir, published), as_of)
