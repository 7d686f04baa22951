"""Sources outside the data folder: relational databases, warehouse tables and
labelled feature files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str | None = None,
    query: str | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    **options,
) -> DataFrame:
    """Read a table or a query from a database over JDBC.

    Give ``table`` (optionally with a numeric ``partition_column`` and bounds,
    so the read is split into ``num_partitions`` parallel range queries) or a
    ``query`` (wrapped by Spark as a subquery).  Credentials and the driver
    class go in ``options`` (user, password, driver, fetchsize...).
    """
    if (table is None) == (query is None):
        raise ValueError("give exactly one of table or query")
    reader = spark.read.format("jdbc").option("url", url)
    for k, v in options.items():
        reader = reader.option(k, v)
    if query is not None:
        return reader.option("query", query).load()
    reader = reader.option("dbtable", table)
    if partition_column:
        if lower_bound is None or upper_bound is None:
            # the MIN/MAX aggregate is pushed down to the database
            whole = spark.read.format("jdbc").option("url", url).option("dbtable", table).option(
                "pushDownAggregate", "true"
            )
            for k, v in options.items():
                whole = whole.option(k, v)
            bounds = whole.load().agg(
                F.min(partition_column).alias("lo"), F.max(partition_column).alias("hi")
            ).collect()[0]
            lower_bound, upper_bound = bounds["lo"], bounds["hi"]
        if lower_bound is not None:
            reader = (
                reader.option("partitionColumn", partition_column)
                .option("lowerBound", int(lower_bound))
                .option("upperBound", int(upper_bound) + 1)
                .option("numPartitions", int(num_partitions or spark.sparkContext.defaultParallelism))
            )
    return reader.load()


def read_warehouse(spark: SparkSession, name: str, fields: list[str] | None = None) -> DataFrame:
    """Read a catalog (warehouse) table by name and project ``fields``."""
    df = spark.table(name)
    if fields:
        missing = [f for f in fields if f not in df.columns]
        if missing:
            raise ValueError(f"table {name} has no field(s) {missing}")
        df = df.select(*fields)
    return df


def read_features(spark: SparkSession, path: str, num_features: int | None = None) -> DataFrame:
    """Labelled sparse vectors in LIBSVM text format: (label, features)."""
    reader = spark.read.format("libsvm")
    if num_features:
        reader = reader.option("numFeatures", num_features)
    return reader.load(path)
