"""Forecast of the buyers who will order again soon, learnt from the months before."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagspark.functions.time import as_date, utc_midnight
from tagspark.operators import ml
from tagspark.operators.goods import distinct_orders
from tagspark.plans.jobs import output_root
from tagspark.session import checkpointed
from tagspark.sources.tables import read_table

WINDOW_DAYS = 30
TRAINING_WINDOWS = 3
DAY = 24 * 3600 * 1_000_000  # microseconds
FEATURES = ["orders", "last_window", "last_three", "since_last", "since_first"]


def buyer_states(orders: DataFrame, cutoffs: list[dt.datetime], days: int = WINDOW_DAYS) -> DataFrame:
    """(cutoff, uid, returned, features) for each cutoff and each buyer with an order before it.

    ``orders`` has memberid and addtime, one row per order.  Only ``returned``,
    an order in the ``days`` from the cutoff on, looks past the cutoff.  One
    aggregation gives a buyer's states at all cutoffs, so each order is read and
    shuffled once, combined in the tasks first.
    """
    at, span = F.unix_micros("addtime"), days * DAY
    figures, states = [], []
    for k, cutoff in enumerate(cutoffs):
        end = int(cutoff.timestamp()) * 1_000_000
        before = at < end
        own = {
            "orders": F.count_if(before),
            "last_window": F.count_if(before & (at >= end - span)),
            "last_three": F.count_if(before & (at >= end - 3 * span)),
            "last": F.max(F.when(before, at)),
            "first": F.min(F.when(before, at)),
            "returned": F.count_if((at >= end) & (at < end + span)),
        }
        figures += [value.alias(f"{name}_{k}") for name, value in own.items()]
        counts = [F.log1p(f"{name}_{k}").alias(name) for name in FEATURES[:3]]
        ages = [F.log1p((end - F.col(f"{name}_{k}")) / DAY).alias(f"since_{name}") for name in ("last", "first")]
        states.append(F.struct(F.lit(cutoff).alias("cutoff"), (F.col(f"returned_{k}") > 0).alias("returned"), *counts, *ages))
    buyers = orders.where("memberid is not null").groupBy(F.col("memberid").alias("uid")).agg(*figures)
    return buyers.select("uid", F.inline(F.array(*states))).where("orders > 0")


def fit_return_model(states: DataFrame) -> PipelineModel:
    """Logistic regression of ``returned`` on a buyer's state."""
    labelled = states.withColumn("label", F.col("returned").cast("double"))
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), LogisticRegression(maxIter=50)]).fit(labelled)


def buyer_return_forecast(spark: SparkSession, data_dir: str, cutoff: str | dt.date = "2026-06-01") -> DataFrame:
    """Per buyer, the probability of another order within 30 days of ``cutoff``, and whether one came.

    The model learns from the three windows of 30 days before the cutoff and is
    saved with each run.  Without any earlier buyer to learn from, every score
    is 0.5.
    """
    now = utc_midnight(as_date(cutoff))
    cutoffs = [now - dt.timedelta(days=WINDOW_DAYS * k) for k in range(TRAINING_WINDOWS + 1)]
    orders = distinct_orders(read_table(spark, data_dir, "shop_orders"), ["memberid", "addtime"])
    states = checkpointed(spark, buyer_states(orders, cutoffs))
    current, earlier = states.where(F.col("cutoff") == F.lit(now)), states.where(F.col("cutoff") < F.lit(now))
    if earlier.isEmpty():
        return current.select("uid", "returned", F.lit(0.5).alias("score"))
    model = fit_return_model(earlier)
    ml.save_model_version(spark, f"{output_root(spark, data_dir)}/models/buyer_return", model)
    return model.transform(current).select("uid", "returned", vector_to_array("probability")[1].alias("score"))
