"""Reports that compare the shop's users at different times."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagspark.functions.tags import empty_ids
from tagspark.functions.time import as_date, days_until, utc_date_of_epoch, utc_midnight
from tagspark.functions.urls import product_id
from tagspark.operators.matching import bounded_broadcast
from tagspark.operators.recommend import fit_recommender, recommend_for_users
from tagspark.plans import models
from tagspark.plans.jobs import catalog
from tagspark.session import checkpointed
from tagspark.sources.catalog import TagCatalog, range_rules
from tagspark.sources.tables import read_table


def month_starts(first: str | dt.date, last: str | dt.date) -> list[dt.date]:
    """First days of the months from ``first`` to ``last``."""
    start, end = as_date(first), as_date(last)
    months = range(start.year * 12 + start.month - 1, end.year * 12 + end.month)
    return [dt.date(m // 12, m % 12 + 1, 1) for m in months]


def band_moves(orders: DataFrame, ranges: list[tuple[int, int, int]], dates: list[dt.date]) -> DataFrame:
    """(month, from_tag, to_tag, buyers) between each date and the one before it.

    A buyer's band on a date follows from the latest finish time before it.  One
    aggregation keeps that time for every date at once (each order is read once
    and combined map-side), and the bands of all dates follow from that one row.
    ``ranges`` are (tag, first day, last day); no band is 0."""
    latest = [F.max(F.when(F.col("finishtime") < int(utc_midnight(d).timestamp()), F.col("finishtime"))).alias(f"_{k}") for k, d in enumerate(dates)]
    buyers = orders.where("memberid is not null").groupBy("memberid").agg(*latest)

    def band(k: int, day: dt.date):
        days = days_until(day, utc_date_of_epoch(F.col(f"_{k}")))
        tags = [F.when(days.between(low, high), F.lit(tag).cast("bigint")) for tag, low, high in ranges]
        return F.coalesce(*tags, F.lit(0).cast("bigint"))

    bands = buyers.select(*[band(k, d).alias(f"_{k}") for k, d in enumerate(dates)])
    moves = F.array(*[
        F.struct(F.lit(day).alias("month"), F.col(f"_{k}").alias("from_tag"), F.col(f"_{k + 1}").alias("to_tag"))
        for k, day in enumerate(dates[1:])
    ])
    rows = bands.select(F.explode(moves).alias("m")).select("m.*").where("from_tag <> 0 or to_tag <> 0")
    return rows.groupBy("month", "from_tag", "to_tag").agg(F.count("*").alias("buyers"))


def buyer_band_migration(spark: SparkSession, data_dir: str, first: str = "2024-08-01", last: str = "2026-07-01") -> DataFrame:
    """Month by month, how many buyers moved from one purchase-recency band to another or stayed."""
    children = TagCatalog(spark, catalog(spark, data_dir)).children(models.CONSUME_CYCLE)
    ranges = [(r["tag_id"], r["lo"], r["hi"]) for r in range_rules(children).orderBy("tag_id").collect()]
    start = as_date(first)
    before = dt.date(start.year - (start.month == 1), (start.month - 2) % 12 + 1, 1)
    return band_moves(read_table(spark, data_dir, "shop_orders"), ranges, month_starts(before, last))


def snapshot_changes(snapshots: DataFrame, families: dict[int, int]) -> DataFrame:
    """(published_at, family_id, uid, added, removed) for each snapshot but the oldest.

    Every row counts for its own snapshot as new and for the next one as old, so
    one aggregation by user and snapshot sets both states side by side, whether or
    not the user occurs in both.  ``families`` maps each tag to its parent."""
    times = snapshots.select("published_at").distinct()
    times = times.withColumn("_next", F.lead("published_at").over(Window.orderBy("published_at")))
    times = times.withColumn("_first", F.row_number().over(Window.orderBy("published_at")) == 1)
    tags = F.filter(F.coalesce("tag_ids", empty_ids()), lambda t: t.isNotNull())
    states = F.array(
        F.struct(F.when(~F.col("_first"), F.col("published_at")).alias("at"), F.lit(True).alias("new")),
        F.struct(F.col("_next").alias("at"), F.lit(False).alias("new")),
    )
    rows = snapshots.join(bounded_broadcast(times), "published_at")
    rows = rows.select(F.col("user_id").alias("uid"), tags.alias("tags"), F.explode(states).alias("s")).where("s.at is not null")

    def state(new: bool):
        return F.array_distinct(F.flatten(F.collect_set(F.when(F.col("s.new") == new, F.col("tags")))))

    both = rows.groupBy("uid", F.col("s.at").alias("published_at")).agg(state(True).alias("new"), state(False).alias("old"))
    moved = both.select("published_at", "uid", F.array_except("new", "old").alias("more"), F.array_except("old", "new").alias("less"))
    items = [F.lit(v).cast("bigint") for pair in sorted(families.items()) for v in pair]
    parent = F.create_map(*items) if items else F.create_map().cast("map<bigint,bigint>")
    of = F.array_distinct(F.transform(F.concat("more", "less"), lambda t: F.try_element_at(parent, t)))
    each = moved.where("size(more) + size(less) > 0").withColumn("family_id", F.explode(of)).where("family_id is not null")

    def own(tags_of: str):
        return F.array_sort(F.filter(tags_of, lambda t: F.try_element_at(parent, t) == F.col("family_id")))

    return each.select("published_at", "family_id", "uid", own("more").alias("added"), own("less").alias("removed"))


def profile_snapshot_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users whose tags changed from one published snapshot to the next, per business-tag family."""
    families = {r["id"]: r["pid"] for r in TagCatalog(spark, catalog(spark, data_dir)).rows if r["pid"] is not None}
    return snapshot_changes(read_table(spark, data_dir, "profile_snapshots"), families)


def ranking_hits(spark: SparkSession, views: DataFrame, split, n: int = 5) -> tuple[int, int, int]:
    """(test users, hits of the popular list, hits of the recommender) for views
    (id, uid, item_id, log_time), one row per log id.

    Views before ``split`` train, the rest test.  Only the test users' lists are
    made, and all counting is by aggregation."""
    views = checkpointed(spark, views)
    train, test = views.where(F.col("log_time") < F.lit(split)), views.where(F.col("log_time") >= F.lit(split))
    ratings = checkpointed(spark, train.groupBy("uid", "item_id").agg(F.count("*").cast("double").alias("rating")))
    wanted = test.select("uid", "item_id").distinct().join(ratings.select("uid").distinct(), "uid", "left_semi")
    wanted = checkpointed(spark, wanted)
    users = wanted.select("uid").distinct()
    n_users = users.count()
    if not n_users:
        return 0, 0, 0
    items = ratings.groupBy("item_id").agg(F.count("*").alias("users"), F.sum("rating").alias("views"))
    popular = [r["item_id"] for r in items.orderBy(F.desc("users"), F.desc("views"), "item_id").limit(n).collect()]
    model, mapping = fit_recommender(spark, ratings)
    lists = recommend_for_users(model, mapping, n, users).select("uid", "item_id")
    by_model = wanted.join(lists, ["uid", "item_id"], "left_semi").select("uid").distinct().count()
    return n_users, wanted.where(F.col("item_id").isin(popular)).select("uid").distinct().count(), by_model


def recommender_holdout_hits(spark: SparkSession, data_dir: str, split: str = "2026-06-24") -> DataFrame:
    """How many users view one of their five recommended products after ``split``,
    next to the five most popular ones."""
    logs = read_table(spark, data_dir, "access_logs")
    views = logs.select("id", F.col("global_user_id").alias("uid"), product_id(F.col("loc_url")).alias("item_id"), "log_time")
    views = views.where("uid is not null and item_id is not null").distinct()
    return spark.createDataFrame([ranking_hits(spark, views, utc_midnight(as_date(split)))], "test_users bigint, popular_hits bigint, model_hits bigint")
