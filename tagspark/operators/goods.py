"""Order-line operators: buyer attribution, dimension ids and weak labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagspark.operators.matching import bounded_broadcast

# Colour and product-type names that mark an order line as bought for a woman
# (the shop's weak-label heuristic; compared as exact text).
FEMALE_COLOURS = ("cherry pink", "white", "champagne", "champagne gold")
FEMALE_TYPES = ("food processor", "garment steamer", "vacuum cleaner")


def distinct_orders(orders: DataFrame, cols: list[str]) -> DataFrame:
    """One row per order id over ``cols``: redelivered copies are identical
    rows, so a hash ``distinct`` over the projection collapses them."""
    keep = ["id"] + [c for c in cols if c != "id"]
    return orders.select(*keep).distinct()


def attribute_lines(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Order lines (all their columns) with their order's buyer ``memberid``:
    inner join on cordersn = ordersn.

    Lines matching no order are dropped; a line matching two orders gives two
    rows; a NULL buyer stays NULL.  Both sides are large, so this is a shuffle
    join on the order number (a few lines per order, no hot key).
    """
    o = distinct_orders(orders, ["ordersn", "memberid"]).select(
        F.col("ordersn").alias("_ordersn"), F.col("memberid").alias("_memberid")
    )
    joined = lines.join(o, F.col("cordersn") == F.col("_ordersn"), "inner")
    return joined.select(*[c for c in lines.columns if c != "memberid"], F.col("_memberid").alias("memberid"))


def orphan_lines(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Lines whose cordersn is NULL or equals no order number (anti join).

    Lines without a number pass around the join, which would send them all to
    one task."""
    lines = lines.select("id", "cordersn", "productid")
    numbers = orders.select(F.col("ordersn").alias("cordersn")).where(F.col("cordersn").isNotNull()).distinct()
    unmatched = lines.where(F.col("cordersn").isNotNull()).join(numbers, "cordersn", "left_anti")
    return unmatched.select(*lines.columns).unionByName(lines.where(F.col("cordersn").isNull()))


def encode_dimensions(df: DataFrame, colors: DataFrame, types: DataFrame) -> DataFrame:
    """Add color_id and type_id: the dimension id whose name equals ogcolor /
    producttype exactly, 0 when unknown or NULL.  Dimensions are broadcast
    after a size check."""
    c = bounded_broadcast(colors.select(F.col("id").alias("color_id"), F.col("color_name").alias("ogcolor")))
    t = bounded_broadcast(types.select(F.col("id").alias("type_id"), F.col("product_name").alias("producttype")))
    out = df.join(c, "ogcolor", "left").join(t, "producttype", "left")
    return out.withColumn("color_id", F.coalesce("color_id", F.lit(0)).cast("int")).withColumn(
        "type_id", F.coalesce("type_id", F.lit(0)).cast("int")
    )


def label_lines(df: DataFrame, colours=FEMALE_COLOURS, types=FEMALE_TYPES) -> DataFrame:
    """Add ``label``: 1 when ogcolor or producttype is in the lists, else 0."""
    hit = F.col("ogcolor").isin(*colours) | F.col("producttype").isin(*types)
    return df.withColumn("label", F.when(hit, 1).otherwise(0).cast("int"))
