"""The shop's raw tables, one Parquet dataset each, under a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SHOP_TABLES = (
    "members",
    "shop_orders",
    "order_goods",
    "goods_colors",
    "goods_types",
    "access_logs",
    "log_lines",
    "tag_catalog",
    "tag_profiles",
    "profile_changes",
    "member_updates",
    "profile_snapshots",
)


def table_path(data_dir: str, name: str) -> str:
    """Path of a raw table in a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table.  Column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(data_dir, name))
