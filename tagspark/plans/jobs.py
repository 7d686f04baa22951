"""End-to-end jobs over a data folder of the shop's raw tables.

Every job takes ``(spark, data_dir)`` plus keyword parameters, reads the raw
tables it needs from ``data_dir`` and returns a DataFrame.  Jobs that publish
something (profile snapshots, quarantined rows, fitted models, the tag index)
write it under the session's workspace (``tagspark.session.workspace``), in a
folder per data folder, and never overwrite what a reader may be reading.

The stored profile a job merges into is the data folder's ``tag_profiles``
table; each merge publishes a new profile snapshot.
"""

from __future__ import annotations

import hashlib
import logging
import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagspark.functions.conditions import filter_conditions
from tagspark.functions.time import lookback_condition, parse_lookback, utc_date
from tagspark.functions.urls import product_id
from tagspark.operators import ml
from tagspark.operators.goods import (
    attribute_lines,
    distinct_orders,
    encode_dimensions,
    label_lines,
    orphan_lines,
)
from tagspark.operators.metrics import (
    approx_engagements as approx_engagement_counts,
    days_since_last,
    most_frequent,
    psm_metrics,
    share_vote,
)
from tagspark.operators import metrics as metric_ops
from tagspark.functions.tags import ids_literal
from tagspark.operators.profiles import (
    approx_tag_coverage,
    audience,
    audience_filter,
    audience_from_index,
    build_index,
    change_diff,
    change_moves,
    change_rows,
    delete_users,
    export_profiles,
    last_changes,
    merge_append,
    merge_replace,
    parse_profiles,
    tag_coverage,
    tag_set_counts,
)
from tagspark.operators.recommend import (
    export_recommendations,
    fit_recommender,
    recommend_for_items,
    recommend_for_users,
    training_rmse,
)
from tagspark.operators.store import bulk_load, reject_null_keys, sync_cells, to_cells, upsert
from tagspark.plans import models
from tagspark.session import checkpointed, workspace
from tagspark.sources.catalog import (
    TagCatalog,
    catalog_rule_check as check_catalog,
    family_ids,
    parse_source_specs as parse_specs,
    source_spec,
    tag_family,
    value_tags,
)
from tagspark.operators.matching import bounded_broadcast, match_tags_many
from tagspark.sources.index_store import Manifest, move_postings, read_manifest, read_postings, write_manifest, write_postings
from tagspark.sources.loader import KEYED_ROW_KEY, load_source
from tagspark.sources.profile_store import configured_buckets, read_profile_version, write_bucketed
from tagspark.sources.snapshots import content_key, latest_snapshot, next_version_name, read_latest, write_snapshot
from tagspark.sources.tables import read_table, table_path
from tagspark.sources.text import ACCESS_LOG_FIELDS, ingest_tsv, read_lines
from tagspark.streaming.activity_stream import current_activity, start_activity_stream
from tagspark.streaming.index_stream import read_index, run_index_stream

log = logging.getLogger(__name__)

# Reporting date the jobs use unless told otherwise.
DEFAULT_AS_OF = "2026-07-01"


# ---------------------------------------------------------------- plumbing

def output_root(spark: SparkSession, data_dir: str) -> str:
    """Workspace folder for outputs derived from ``data_dir``."""
    name = re.sub(r"[^A-Za-z0-9_.-]", "_", data_dir.rstrip("/").split("/")[-1]) or "data"
    digest = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:8]
    return f"{workspace(spark)}/{name}-{digest}"


def _t(spark: SparkSession, data_dir: str, name) -> DataFrame:
    return read_table(spark, data_dir, name)


def stored_profile(spark: SparkSession, data_dir: str, published: bool = False) -> DataFrame:
    """The stored profiles, parsed to sorted tag lists: the data folder's
    tag_profiles table, or with ``published`` the newest profile snapshot a
    previous run published (falling back to the table when there is none)."""
    if published:
        latest = latest_snapshot(spark, f"{output_root(spark, data_dir)}/profiles")
        if latest is not None:
            return read_profile_version(spark, latest)
    return parse_profiles(_t(spark, data_dir, "tag_profiles"))


def publish_profile(spark: SparkSession, data_dir: str, profile: DataFrame, version: str | None = None) -> str:
    """Write a profile as a new snapshot; readers keep the previous one until
    the write commits.  ``version`` names it, by default after the time.  With ``tagspark.profile.buckets`` set the snapshot is
    bucketed by uid, so merges into it do not shuffle it."""
    base = f"{output_root(spark, data_dir)}/profiles"
    version = version or next_version_name(spark, base)
    buckets = configured_buckets(spark)
    if buckets:
        return write_bucketed(profile, base, buckets, version)
    return write_snapshot(profile, base, version=version)


def catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tag catalog table of the data folder."""
    return _t(spark, data_dir, "tag_catalog")


def model_assignments(spark: SparkSession, data_dir: str, tag_id: int, as_of=DEFAULT_AS_OF,
                      cat: DataFrame | TagCatalog | None = None,
                      buyers: DataFrame | None = None,
                      views: DataFrame | None = None,
                      tables: dict[str, DataFrame] | None = None) -> DataFrame:
    """Run one tag model from its catalog family and source spec: (uid, tag_id).

    ``tables`` stand in for tables of the data folder, by name.

    ``buyers`` (from ``shared_buyer_metrics``) lets the order-based models of a
    batch share one aggregation of the orders, and ``views`` (from
    ``shared_log_views``) lets the activity model and the recommender share
    one de-duplication of the click logs."""
    if not isinstance(cat, TagCatalog):
        cat = TagCatalog(spark, cat if cat is not None else catalog(spark, data_dir))
    children = cat.children(tag_id)
    root = output_root(spark, data_dir)
    if buyers is not None and tag_id in BUYER_METRIC_MODELS:
        if tag_id == models.CONSUME_CYCLE:
            return models.consume_cycle_from_days(buyers, children, checked=True)
        if tag_id == models.CUSTOMER_VALUE:
            return models.customer_value_from_scores(
                spark, models.rfm_scores_from_metrics(buyers), children, f"{root}/models/customer_value"
            )
        return models.price_sensitivity_from_psm(spark, buyers, children, f"{root}/models/price_sensitivity")
    if views is not None and tag_id == models.ACTIVITY:
        scores = models.rfe_scores_from_metrics(metric_ops.rfe_metrics_from_views(views, as_of))
        return models.activity_from_scores(spark, scores, children, f"{root}/models/activity")
    spec = cat.spec(tag_id)
    src = load_source(spark, data_dir, spec, as_of, with_key=True, tables=tables)
    if tag_id in models.RULE_FIELDS:
        return models.code_match(src, children, models.RULE_FIELDS[tag_id], checked=True)
    if tag_id == models.AGE_RANGE:
        return models.age_range(src, children, checked=True)
    if tag_id == models.CONSUME_CYCLE:
        return models.consume_cycle(src, children, as_of, checked=True)
    if tag_id == models.PAY_TYPE:
        return models.pay_type(src, children, checked=True)
    if tag_id == models.CUSTOMER_VALUE:
        return models.customer_value(spark, src, children, as_of, f"{root}/models/customer_value")
    if tag_id == models.ACTIVITY:
        return models.activity(spark, src, children, as_of, f"{root}/models/activity")
    if tag_id == models.PRICE_SENSITIVITY:
        return models.price_sensitivity(spark, src, children, f"{root}/models/price_sensitivity")
    if tag_id == models.SHOPPING_GENDER:
        return models.shopping_gender(
            spark, src, _t(spark, data_dir, "shop_orders"), _t(spark, data_dir, "goods_colors"),
            _t(spark, data_dir, "goods_types"), children, f"{root}/models/shopping_gender",
        )
    raise ValueError(f"no tag model for business tag {tag_id}")


# Order-based models whose per-buyer metrics come from one aggregation.
BUYER_METRIC_MODELS = (models.CONSUME_CYCLE, models.CUSTOMER_VALUE, models.PRICE_SENSITIVITY)


def _one_plain_table(cat: TagCatalog, tag_ids) -> str | None:
    """The keyed table all these business tags read, when they read one table
    with no lookback or conditions; else None."""
    specs = [cat.spec(t) for t in tag_ids]
    tables = {(s.get("inType", "").lower(), s.get("hbaseTable")) for s in specs}
    if len(tables) != 1 or any(s.get("whereFieldNames") or s.get("whereConditions") for s in specs):
        return None
    in_type, table = next(iter(tables))
    return table if in_type == "hbase" and table else None


def shared_buyer_metrics(spark: SparkSession, data_dir: str, tag_ids, as_of, cat: TagCatalog) -> DataFrame | None:
    """Per-buyer order metrics computed once for the order-based models of a
    batch, when at least two of them read the same unfiltered orders table;
    checkpointed, so every model reads the result instead of the orders."""
    wanted = [t for t in tag_ids if t in BUYER_METRIC_MODELS]
    table = _one_plain_table(cat, wanted) if len(wanted) >= 2 else None
    if table is None:
        return None
    return checkpointed(spark, metric_ops.buyer_order_metrics(_t(spark, data_dir, table), as_of))


def shared_log_views(spark: SparkSession, data_dir: str, tag_ids, cat: TagCatalog) -> DataFrame | None:
    """Click-log rows once per log id, computed once for the activity model
    and the product recommender when both read the same unfiltered log table;
    checkpointed.  The de-duplication is the costly shuffle over the largest
    table, so sharing it halves the logs' shuffle volume of a full batch."""
    wanted = [t for t in (models.ACTIVITY, models.PRODUCT_PREFERENCE) if t in tag_ids]
    table = _one_plain_table(cat, wanted) if len(wanted) == 2 else None
    if table is None:
        return None
    return checkpointed(spark, metric_ops.distinct_views(_t(spark, data_dir, table)))


def shared_code_assignments(spark: SparkSession, data_dir: str, tag_ids, as_of,
                            cat: TagCatalog, tables: dict[str, DataFrame] | None = None) -> tuple[DataFrame | None, tuple]:
    """Exact-code models of a batch whose specs read the same unfiltered keyed
    table, run as one scan and one broadcast join.  Returns (assignments with
    family, the business tags covered)."""
    wanted = [t for t in tag_ids if t in models.RULE_FIELDS]
    table = _one_plain_table(cat, wanted) if len(wanted) >= 2 else None
    if table is None:
        return None, ()
    fields = {t: models.RULE_FIELDS[t] for t in wanted}
    source = tables[table] if tables and table in tables else _t(spark, data_dir, table)
    return match_tags_many(source, KEYED_ROW_KEY, fields, cat.family_rules(wanted)), tuple(wanted)


def tag_and_merge(spark: SparkSession, data_dir: str, tag_id, as_of=DEFAULT_AS_OF,
                  from_published: bool = False) -> DataFrame:
    """Run one model, merge its tags into the stored profile replacing its
    family, publish the snapshot and return the assignments.  The stored
    profile is the tag_profiles table, or with ``from_published`` the newest
    published snapshot."""
    cat = TagCatalog(spark, catalog(spark, data_dir))
    cat.check()
    assigned = checkpointed(spark, model_assignments(spark, data_dir, tag_id, as_of, cat))
    stored = stored_profile(spark, data_dir, published=from_published)
    merged = merge_replace(stored, assigned, {tag_id: cat.family_ids(tag_id)})
    publish_profile(spark, data_dir, merged)
    return assigned


# ---------------------------------------------------------------- catalog

def tag_family_rules(spark: SparkSession, data_dir: str, tag_id: int = 338) -> DataFrame:
    """A business tag and its value tags with their rules, by level and id."""
    return tag_family(catalog(spark, data_dir), tag_id)


def parse_source_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each business tag's source rule as key/value settings."""
    return parse_specs(catalog(spark, data_dir))


def catalog_rule_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog problems: orphans, duplicate or overlapping rules, no source."""
    return check_catalog(catalog(spark, data_dir))


def load_tag_source(spark: SparkSession, data_dir: str, tag_id: int = 380, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The rows a business tag's rule names, lookback applied, fields in order."""
    return load_source(spark, data_dir, source_spec(catalog(spark, data_dir), tag_id), as_of)


# ---------------------------------------------------------------- orders

def filter_by_conditions(spark: SparkSession, data_dir: str,
                         conditions: str = "orderstatus[eq]5,orderamount[GE]500,paymentcode[ne]card") -> DataFrame:
    """Order rows passing 'field[op]value' terms compared in each column's type."""
    orders = _t(spark, data_dir, "shop_orders")
    return filter_conditions(orders, conditions).select("id", "ordersn", "memberid", "orderamount", "paymentcode")


def orders_in_lookback(spark: SparkSession, data_dir: str, rule: str = "modified#day#30", as_of=DEFAULT_AS_OF) -> DataFrame:
    """Order rows whose field lies in the lookback window before as_of."""
    field, unit, n = parse_lookback(rule)
    orders = _t(spark, data_dir, "shop_orders")
    return orders.where(lookback_condition(F.col(field), unit, n, as_of)).select("id", "ordersn", "modified")


def days_since_last_order(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per buyer: latest finish time and whole days from it to as_of."""
    return days_since_last(_t(spark, data_dir, "shop_orders"), as_of)


def rfm_metrics(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per buyer: recency, frequency and monetary totals."""
    return metric_ops.rfm_metrics(_t(spark, data_dir, "shop_orders"), as_of)


def rfm_scores(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per buyer: RFM scores 1-5 by the customer-value cut points."""
    return models.rfm_scores(_t(spark, data_dir, "shop_orders"), as_of)


def scale_rfm_features(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per buyer: RFM metrics min-max scaled to [0, 1]."""
    m = metric_ops.rfm_metrics(_t(spark, data_dir, "shop_orders"), as_of).where(F.col("recency").isNotNull())
    m = checkpointed(spark, m)  # read for the bounds and again for the scaling
    return ml.min_max_scale(m, ["recency", "frequency", "monetary"])


def price_sensitivity_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per buyer: discount counts and totals and the price-sensitivity score."""
    return psm_metrics(_t(spark, data_dir, "shop_orders"))


def most_frequent_pay_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per buyer: most used payment code and its order count."""
    return most_frequent(_t(spark, data_dir, "shop_orders"), "memberid", "paymentcode", "id")


# ---------------------------------------------------------------- click logs

def rfe_metrics(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per visitor: recency, frequency and engagements."""
    return metric_ops.rfe_metrics(_t(spark, data_dir, "access_logs"), as_of)


def rfe_scores(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per visitor: RFE scores 1-5 by the activity cut points."""
    return models.rfe_scores(_t(spark, data_dir, "access_logs"), as_of)


def stream_visitor_activity(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, batch_files: int | None = None) -> DataFrame:
    """Per visitor: recency, frequency and engagements over the stored click logs
    and the raw lines streamed in since; a rerun loads only files it has not seen."""
    state = f"{output_root(spark, data_dir)}/activity_stream"
    lines = f"{data_dir.rstrip('/')}/log_lines*.parquet"
    start_activity_stream(spark, _t(spark, data_dir, "access_logs"), lines, state, None, batch_files).awaitTermination()
    return current_activity(spark, state, as_of)


def approx_engagements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per visitor: estimated distinct pages (distinct 64-bit URL fingerprints)."""
    return approx_engagement_counts(_t(spark, data_dir, "access_logs"))


def product_views(logs: DataFrame) -> DataFrame:
    """(id, uid, item_id) once per log id for rows with a user and a valid
    product-page URL.  Filter and projection come before the de-duplication,
    so the shuffle carries three numbers per view."""
    views = logs.select(
        "id", F.col("global_user_id").alias("uid"), product_id(F.col("loc_url")).alias("item_id")
    ).where(F.col("uid").isNotNull() & F.col("item_id").isNotNull())
    # copies of a log row are identical, so distinct rows are distinct log ids
    return views.distinct()


def extract_product_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product id viewed by each click-log row, once per log id."""
    return product_views(_t(spark, data_dir, "access_logs"))


def views_to_products(views: DataFrame) -> DataFrame:
    """(id, uid, item_id) from ``distinct_views`` rows (already one per id)."""
    return views.select(
        "id", F.col("global_user_id").alias("uid"), product_id(F.col("loc_url")).alias("item_id")
    ).where(F.col("item_id").isNotNull())


def view_ratings(logs: DataFrame, views: DataFrame | None = None) -> DataFrame:
    """(uid, item_id, rating): distinct product views per user and product,
    from the logs or from shared ``distinct_views`` rows."""
    pv = views_to_products(views) if views is not None else product_views(logs)
    return pv.groupBy("uid", "item_id").agg(F.count("*").cast("double").alias("rating"))


def implicit_view_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Implicit rating per (user, product): number of distinct views."""
    return view_ratings(_t(spark, data_dir, "access_logs"))


def product_view_leaders(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Top-n products by distinct viewers (then views, then smaller id)."""
    views = product_views(_t(spark, data_dir, "access_logs"))
    per_item = views.groupBy("item_id").agg(
        F.count_distinct("uid").alias("viewers"), F.count("*").alias("views")
    )
    order = [F.desc("viewers"), F.desc("views"), F.asc("item_id")]
    # orderBy + limit plans a top-n per task and merges only those n rows per
    # task (TakeOrderedAndProject); the per-item counts never move whole
    top = per_item.orderBy(*order).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "item_id", "viewers", "views")


def access_log_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily data-quality counts of the click logs."""
    logs = _t(spark, data_dir, "access_logs")
    per_id = logs.select(
        utc_date(F.col("log_time")).alias("day"),
        "id",
        F.col("global_user_id").alias("uid"),
        F.col("loc_url").isNull().alias("_no_url"),
        (F.col("global_user_id").isNotNull() & product_id(F.col("loc_url")).isNotNull()).alias("_pv"),
    ).groupBy("day", "id").agg(
        F.count("*").alias("_copies"),
        F.first("uid", ignorenulls=True).alias("uid"),
        F.max("_no_url").alias("_no_url"),
        F.max("_pv").alias("_pv"),
    )
    return per_id.groupBy("day").agg(
        F.sum("_copies").cast("bigint").alias("stored_rows"),
        (F.sum("_copies") - F.count("*")).cast("bigint").alias("extra_copies"),
        F.count_if(F.col("uid").isNull()).alias("anonymous"),
        F.count_if(F.col("_no_url")).alias("no_url"),
        F.count_if(F.col("_pv")).alias("product_views"),
        F.count_distinct("uid").alias("users"),
    )


def ingest_lines(spark: SparkSession, lines: DataFrame, out_root: str) -> DataFrame:
    """Keyed eleven-field log table from raw lines (a ``line`` column):
    written under ``out_root`` partitioned by the day of log_time (the text's
    'yyyy-MM-dd' prefix; other text goes to the default partition), sorted by
    id within each file, so date-bounded readers prune whole days.  Lines with
    the wrong field count are quarantined with their count; both counts are
    logged.  Returns the keyed rows as text fields."""
    rows, rejects = ingest_tsv(lines)
    day = F.when(F.col("log_time").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"), F.substring("log_time", 1, 10))
    rows_path = write_snapshot(
        rows.withColumn("log_date", day).repartitionByRange("log_date", "id"), f"{out_root}/access_logs_keyed",
        partition_by=["log_date"], sort_within=["log_date", "id"],
    )
    rejects_path = write_snapshot(rejects, f"{out_root}/quarantine/log_lines")
    # partition values are read back as text, like the other fields
    keyed = spark.read.option("basePath", rows_path).schema(
        ", ".join(f"{f} string" for f in ACCESS_LOG_FIELDS) + ", log_date string"
    ).parquet(rows_path)
    n_rejects = spark.read.schema(rejects.schema).parquet(rejects_path).count()
    log.info("ingested %d keyed log rows, quarantined %d lines", keyed.count(), n_rejects)
    return keyed.select(*ACCESS_LOG_FIELDS)


def ingest_access_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw log lines of the data folder into the keyed eleven-field
    log table; quarantine lines with the wrong field count; report the counts."""
    return ingest_lines(spark, _t(spark, data_dir, "log_lines"), output_root(spark, data_dir))


def ingest_log_files(spark, text_path: str, out_root: str) -> DataFrame:
    """The same ingest from raw log text files (one line per view)."""
    return ingest_lines(spark, read_lines(spark, text_path), out_root)


# ---------------------------------------------------------------- order lines

def attribute_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order line with its order's buyer."""
    out = attribute_lines(_t(spark, data_dir, "order_goods"), _t(spark, data_dir, "shop_orders"))
    return out.select("id", "cordersn", "memberid", "ogcolor", "producttype", "modified")


def orphan_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines whose order number matches no order, written to quarantine."""
    out = orphan_lines(_t(spark, data_dir, "order_goods"), _t(spark, data_dir, "shop_orders"))
    path = write_snapshot(out, f"{output_root(spark, data_dir)}/quarantine/orphan_order_lines")
    return spark.read.parquet(path)


def encode_goods_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Colour and product-type dimension ids of each order line (0 unknown)."""
    enc = encode_dimensions(_t(spark, data_dir, "order_goods"), _t(spark, data_dir, "goods_colors"),
                            _t(spark, data_dir, "goods_types"))
    return enc.select("id", "color_id", "type_id")


def label_goods_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weak label of each order line: 1 for the listed colours or types."""
    return label_lines(_t(spark, data_dir, "order_goods")).select("id", "label")


def _encoded_labelled_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = _t(spark, data_dir, "order_goods")
    enc = encode_dimensions(lines, _t(spark, data_dir, "goods_colors"), _t(spark, data_dir, "goods_types"))
    return label_lines(enc).select("id", "color_id", "type_id", "label")


def index_goods_categories(spark: SparkSession, data_dir: str, max_categories: int = 30) -> DataFrame:
    """Dimension ids re-indexed as categories (0-based, ascending values)."""
    enc = _encoded_labelled_lines(spark, data_dir).select("id", "color_id", "type_id")
    return ml.index_categories(enc, ["color_id", "type_id"], max_categories, ["color_index", "type_index"])


def fit_goods_tree(spark: SparkSession, data_dir: str, impurity: str = "gini", seed: int = 42) -> DataFrame:
    """Fit the line classifier on ~80% of lines; predictions and test flags."""
    lines = checkpointed(spark, models.with_holdout(_encoded_labelled_lines(spark, data_dir), "id", seed=seed))
    model = ml.fit_tree(lines.where(~F.col("in_test")), models.GOODS_FEATURES, "label", impurity)
    ml.save_model_version(spark, f"{output_root(spark, data_dir)}/models/goods_tree", model)
    pred = ml.predict_tree(model, lines, models.GOODS_FEATURES)
    return pred.select("id", "label", "prediction", "in_test")


def tune_goods_tree(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Validation accuracy of gini and entropy trees; the better one chosen."""
    lines = checkpointed(spark, _encoded_labelled_lines(spark, data_dir))
    rows, _ = models.tune_tree(lines, seed=seed)
    return spark.createDataFrame(rows, "impurity string, accuracy double, chosen boolean")


def _window_lines(spark: SparkSession, data_dir: str, as_of) -> DataFrame:
    """Order lines of the shopping-gender model's lookback window (from its spec)."""
    spec = source_spec(catalog(spark, data_dir), models.SHOPPING_GENDER)
    lines = _t(spark, data_dir, "order_goods")
    for term in [t.strip() for t in spec.get("whereFieldNames", "").split(",") if t.strip()]:
        field, unit, n = parse_lookback(term)
        lines = lines.where(lookback_condition(F.col(field), unit, n, as_of))
    return lines


def shopping_gender_vote(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, threshold: float = 0.6) -> DataFrame:
    """Per buyer: weak-label vote of recent order lines and its tag."""
    lines = attribute_lines(_window_lines(spark, data_dir, as_of), _t(spark, data_dir, "shop_orders"))
    votes = share_vote(label_lines(lines).where(F.col("memberid").isNotNull()), "memberid", "label", threshold)
    children = value_tags(catalog(spark, data_dir), models.SHOPPING_GENDER)
    tags = children.select(F.col("tag_id").cast("bigint").alias("tag_id"), F.col("rule").alias("_rule"))
    return votes.join(F.broadcast(tags), F.col("vote").cast("string") == F.col("_rule"), "left").select(
        "uid", "lines", "share_female", "vote", "tag_id"
    )


# ---------------------------------------------------------------- tag models

def tag_gender(spark: SparkSession, data_dir: str, from_published: bool = False) -> DataFrame:
    """Gender tags by exact code; merged into a new profile snapshot."""
    return tag_and_merge(spark, data_dir, models.GENDER, DEFAULT_AS_OF, from_published)


def tag_job(spark: SparkSession, data_dir: str, from_published: bool = False) -> DataFrame:
    """Occupation tags by exact code; merged into a new profile snapshot."""
    return tag_and_merge(spark, data_dir, models.JOB, DEFAULT_AS_OF, from_published)


def tag_political_status(spark: SparkSession, data_dir: str, from_published: bool = False) -> DataFrame:
    """Political-status tags by exact code; merged into a new profile snapshot."""
    return tag_and_merge(spark, data_dir, models.POLITICAL_STATUS, DEFAULT_AS_OF, from_published)


def tag_nationality(spark: SparkSession, data_dir: str, from_published: bool = False) -> DataFrame:
    """Nationality tags by exact code; merged into a new profile snapshot."""
    return tag_and_merge(spark, data_dir, models.NATIONALITY, DEFAULT_AS_OF, from_published)


def tag_age_range(spark: SparkSession, data_dir: str, from_published: bool = False) -> DataFrame:
    """Birth-cohort tags by closed date range; merged into a new snapshot."""
    return tag_and_merge(spark, data_dir, models.AGE_RANGE, DEFAULT_AS_OF, from_published)


def tag_consume_cycle(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, from_published: bool = False) -> DataFrame:
    """Purchase-recency tags by day range; merged into a new snapshot."""
    return tag_and_merge(spark, data_dir, models.CONSUME_CYCLE, as_of, from_published)


def tag_pay_type(spark: SparkSession, data_dir: str, from_published: bool = False) -> DataFrame:
    """Most-used payment method tags; merged into a new snapshot."""
    return tag_and_merge(spark, data_dir, models.PAY_TYPE, DEFAULT_AS_OF, from_published)


def tag_customer_value(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, from_published: bool = False) -> DataFrame:
    """Seven ranked RFM value groups; model saved and reused; merged."""
    return tag_and_merge(spark, data_dir, models.CUSTOMER_VALUE, as_of, from_published)


def tag_activity(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, from_published: bool = False) -> DataFrame:
    """Four ranked RFE activity groups; model saved and reused; merged."""
    return tag_and_merge(spark, data_dir, models.ACTIVITY, as_of, from_published)


def tag_price_sensitivity(spark: SparkSession, data_dir: str, from_published: bool = False) -> DataFrame:
    """Five ranked price-sensitivity groups; model saved and reused; merged."""
    return tag_and_merge(spark, data_dir, models.PRICE_SENSITIVITY, DEFAULT_AS_OF, from_published)


def tag_shopping_gender(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, from_published: bool = False) -> DataFrame:
    """Tree-predicted shopping gender per buyer; model saved; merged."""
    return tag_and_merge(spark, data_dir, models.SHOPPING_GENDER, as_of, from_published)


def load_or_fit_activity_model(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Activity tags from the saved model when there is one, else fit and save."""
    cat = catalog(spark, data_dir)
    base = f"{output_root(spark, data_dir)}/models/activity_scoring"
    return models.activity(spark, _t(spark, data_dir, "access_logs"), value_tags(cat, models.ACTIVITY), as_of, base)


def purchase_recency_band_counts(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Buyers per purchase-recency band: orders -> tags -> profile -> counts.

    Tags buyers by days since their latest finished order, merges the tags
    into an empty profile and counts users per band (0 for empty bands)."""
    cat = TagCatalog(spark, catalog(spark, data_dir))
    assigned = model_assignments(spark, data_dir, models.CONSUME_CYCLE, as_of, cat)
    empty = spark.createDataFrame([], "uid bigint, tag_ids array<bigint>")
    profile = merge_replace(empty, assigned, {models.CONSUME_CYCLE: cat.family_ids(models.CONSUME_CYCLE)})
    # one posting per (tag, user): the merged profile has one row per user
    counts = build_index(profile).groupBy("tag_id").agg(F.count("*").alias("users"))
    bands = cat.children(models.CONSUME_CYCLE).select("tag_id", "name")
    return bands.join(counts, "tag_id", "left").select(
        F.col("tag_id").cast("bigint").alias("tag_id"), "name",
        F.coalesce("users", F.lit(0)).cast("bigint").alias("users"),
    )


def buyer_value_by_cycle(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Revenue and orders per purchase-recency band (0 for empty bands)."""
    cat = catalog(spark, data_dir)
    buyers = checkpointed(spark, metric_ops.buyer_order_metrics(_t(spark, data_dir, "shop_orders"), as_of))
    tags = models.consume_cycle_from_days(buyers, value_tags(cat, models.CONSUME_CYCLE))
    per_band = tags.join(buyers, "uid").groupBy("tag_id").agg(
        F.count("*").alias("buyers"), F.sum("frequency").alias("orders"), F.sum("monetary").alias("revenue")
    )
    bands = value_tags(cat, models.CONSUME_CYCLE).select(F.col("tag_id").cast("bigint").alias("tag_id"))
    return bands.join(per_band, "tag_id", "left").select(
        "tag_id",
        F.coalesce("buyers", F.lit(0)).cast("bigint").alias("buyers"),
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce("revenue", F.lit(0)).cast("decimal(22,2)").alias("revenue"),
    )


# ---------------------------------------------------------------- clustering and ML reports

def tune_kmeans_iterations(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, k: int = 7, seed: int = 31) -> DataFrame:
    """Customer-value clustering cost per max_iter and the chosen fit."""
    scores = models.rfm_scores(_t(spark, data_dir, "shop_orders"), as_of)
    _, rows = models.tune_kmeans(scores, models.RFM_COLS, k, seed=seed)
    return spark.createDataFrame(rows, "max_iter int, cost double, centres int, chosen boolean")


def kmeans_holdout_cost(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, k: int = 4, max_iter: int = 10,
                        seed: int = 31) -> DataFrame:
    """Activity clustering fit on ~80% of visitors, cost on the held-out 20%."""
    scores = checkpointed(spark, models.with_holdout(
        models.rfe_scores(_t(spark, data_dir, "access_logs"), as_of), "uid", "_test", seed=seed
    ))
    train = scores.where(~F.col("_test"))
    test = scores.where(F.col("_test"))
    model = ml.fit_kmeans(train, models.RFE_COLS, k, max_iter, seed)
    rows = [(
        k, max_iter,
        train.count(), test.count(),
        ml.kmeans_cost(model, train, models.RFE_COLS),
        ml.kmeans_cost(model, test, models.RFE_COLS),
    )]
    return spark.createDataFrame(
        rows, "k int, max_iter int, train_users bigint, test_users bigint, train_cost double, test_cost double"
    )


def _recommender(spark: SparkSession, data_dir: str, views: DataFrame | None = None):
    ratings = checkpointed(spark, view_ratings(_t(spark, data_dir, "access_logs"), views))
    model, mapping = fit_recommender(spark, ratings, f"{output_root(spark, data_dir)}/models/recommender")
    return ratings, model, mapping


def recommend_products(spark: SparkSession, data_dir: str, n: int = 5, views: DataFrame | None = None) -> DataFrame:
    """Top-n products per user from implicit ALS; upserted into the
    recommendation table and exported as comma-joined lists.  ``views``
    (shared de-duplicated logs of a batch) saves a pass over the logs."""
    _, model, mapping = _recommender(spark, data_dir, views)
    # every user is scored against every item here, once; all else reads the result
    recs = checkpointed(spark, recommend_for_users(model, mapping, n))
    root = output_root(spark, data_dir)
    previous = read_latest(spark, f"{root}/recommendations")
    table = recs
    if previous is not None:
        table = previous.join(recs.select("uid").distinct(), "uid", "left_anti").unionByName(recs)
    latest = spark.read.parquet(write_snapshot(table, f"{root}/recommendations"))
    write_snapshot(export_recommendations(latest), f"{root}/recommendation_export")
    return recs


def recommend_users_for_products(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Top-n users per viewed product from the same implicit ALS model."""
    _, model, mapping = _recommender(spark, data_dir)
    return recommend_for_items(model, mapping, n)


def als_training_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diagnostic RMSE of ALS preference against view counts (training rows)."""
    ratings, model, mapping = _recommender(spark, data_dir)
    rmse = training_rmse(model, mapping, ratings)
    n = ratings.count()
    return spark.createDataFrame([(n, rmse)], "ratings bigint, rmse double")


# ---------------------------------------------------------------- profiles and index

def parse_tag_profiles(spark: SparkSession, data_dir: str, published: bool = False) -> DataFrame:
    """Stored comma-joined tag strings as clean sorted lists."""
    return stored_profile(spark, data_dir, published)


def export_profile_strings(spark: SparkSession, data_dir: str, published: bool = False) -> DataFrame:
    """Profiles in the stored exchange form (comma-joined ids)."""
    return export_profiles(stored_profile(spark, data_dir, published))


def merge_profile_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gender tags appended to the stored profiles; published as a snapshot."""
    assigned = model_assignments(spark, data_dir, models.GENDER)
    merged = merge_append(stored_profile(spark, data_dir), assigned)
    return read_profile_version(spark, publish_profile(spark, data_dir, merged))


def merge_profile_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gender tags replacing the gender family in the stored profiles;
    published as a snapshot."""
    cat = TagCatalog(spark, catalog(spark, data_dir))
    assigned = model_assignments(spark, data_dir, models.GENDER, cat=cat)
    merged = merge_replace(stored_profile(spark, data_dir), assigned,
                           {models.GENDER: cat.family_ids(models.GENDER)})
    return read_profile_version(spark, publish_profile(spark, data_dir, merged))


def index_path(spark: SparkSession, data_dir: str) -> str:
    """Workspace folder of the published tag index versions."""
    return f"{output_root(spark, data_dir)}/tag_index"


def write_index(index: DataFrame, base: str) -> str:
    """Write the posting index partitioned by tag_id.

    Postings are range-partitioned on (tag_id, uid) first: each task then
    holds a contiguous slice of one or two tags, so the folder of a tag gets a
    few large files sorted by user instead of one small file per task, and a
    tag held by a third of the users is spread over many tasks by uid."""
    ranged = index.repartitionByRange("tag_id", "uid")
    return write_snapshot(ranged, base, partition_by=["tag_id"], sort_within=["tag_id", "uid"])


def build_tag_index(spark: SparkSession, data_dir: str, published: bool = False) -> DataFrame:
    """Tag-to-user posting index of the stored profiles, partitioned by tag."""
    path = write_index(build_index(stored_profile(spark, data_dir, published)), index_path(spark, data_dir))
    return read_index(spark, path)


def sync_tag_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the last profile change per user to the index of the stored
    profiles; keep each user's last applied seq.

    The index is built when the stored profiles are new; a sync then reads the
    changed users' postings and writes only the tags that gain or lose a user."""
    root = output_root(spark, data_dir)
    store = f"{root}/synced_index"
    base = f"{store}/base/{content_key(spark, table_path(data_dir, 'tag_profiles'))}"
    manifest = read_manifest(spark, base)
    if manifest is None:
        manifest = Manifest(write_postings(spark, store, build_index(stored_profile(spark, data_dir))))
        write_manifest(spark, base, manifest)
    changes = checkpointed(spark, last_changes(_t(spark, data_dir, "profile_changes")))
    write_snapshot(changes.select("uid", F.col("seq").alias("last_seq"), "op"), f"{root}/index_seq")
    synced = Manifest(move_postings(spark, store, manifest, change_moves(read_postings(spark, store, manifest), changes)))
    write_manifest(spark, f"{store}/synced", synced)
    return read_postings(spark, store, synced)


def stream_tag_index(spark: SparkSession, data_dir: str, batch_files: int | None = None) -> DataFrame:
    """Tag index kept current by streaming the profile_changes files of the
    data folder (``batch_files`` files per micro-batch); a rerun resumes from
    the checkpoint and applies only files it has not seen."""
    root = output_root(spark, data_dir)
    return run_index_stream(
        spark,
        profile=stored_profile(spark, data_dir),
        changes_dir=data_dir,
        changes_glob="profile_changes*.parquet",
        state_root=f"{root}/index_stream",
        max_files_per_trigger=batch_files,
    )


def audience_select(spark: SparkSession, data_dir: str, all_of=(320,), any_of=(326, 327), none_of=(383,),
                    published: bool = False) -> DataFrame:
    """Users matching an all-of / any-of / none-of tag query."""
    return audience(stored_profile(spark, data_dir, published), all_of, any_of, none_of)


def delete_blacklisted_profiles(spark: SparkSession, data_dir: str, published: bool = False) -> DataFrame:
    """Profiles minus blacklisted members; a delete change per removed user."""
    profile = stored_profile(spark, data_dir, published)
    black = _t(spark, data_dir, "members").where(F.col("is_blacklist") == 1).select(F.col("id").alias("uid"))
    deletes = profile.join(black, "uid", "left_semi").select("uid", F.col("tag_ids").alias("old"), F.lit(None).cast("array<bigint>").alias("new"))
    last = _t(spark, data_dir, "profile_changes").agg(F.max("seq")).first()[0] or 0
    write_snapshot(change_rows(checkpointed(spark, deletes), last), f"{output_root(spark, data_dir)}/index_deletes")
    return read_profile_version(spark, publish_profile(spark, data_dir, delete_users(profile, black)))


def tag_user_counts(spark: SparkSession, data_dir: str, published: bool = False) -> DataFrame:
    """Users per level-5 catalog tag, unused tags with 0."""
    return tag_coverage(stored_profile(spark, data_dir, published), catalog(spark, data_dir))


def approx_tag_user_counts(spark: SparkSession, data_dir: str, published: bool = False) -> DataFrame:
    """Estimated users per level-5 tag from the posting index."""
    index = build_index(stored_profile(spark, data_dir, published))
    return approx_tag_coverage(index, catalog(spark, data_dir))


def tag_cooccurrence(spark: SparkSession, data_dir: str, published: bool = False) -> DataFrame:
    """Users per pair of level-5 tags held together.

    Users are first counted per distinct tag list (bounded by the catalog's
    combinations); pairs are generated per distinct list and weighted."""
    cat = catalog(spark, data_dir)
    leaves = [r[0] for r in cat.where(F.col("level") == 5).select("id").collect()]
    sets = tag_set_counts(stored_profile(spark, data_dir, published), leaves)
    pairs = sets.select(
        F.explode(
            F.flatten(F.transform(
                "tags",
                lambda a, i: F.transform(F.slice("tags", i + 2, F.size("tags")), lambda b: F.struct(a.alias("a"), b.alias("b"))),
            ))
        ).alias("p"),
        "users",
    )
    return pairs.groupBy(F.col("p.a").alias("tag_a"), F.col("p.b").alias("tag_b")).agg(
        F.sum("users").cast("bigint").alias("users")
    )


def tag_family_crosstab(spark: SparkSession, data_dir: str, family_a: int = 318, family_b: int = 338,
                        published: bool = False) -> DataFrame:
    """Users per (tag of family a, tag of family b) held together."""
    cat = catalog(spark, data_dir)
    a_ids, b_ids = family_ids(cat, family_a), family_ids(cat, family_b)
    sets = tag_set_counts(stored_profile(spark, data_dir, published), a_ids + b_ids)
    pairs = sets.select(
        F.explode(F.flatten(F.transform(
            F.array_intersect("tags", ids_literal(a_ids)),
            lambda a: F.transform(F.array_intersect("tags", ids_literal(b_ids)),
                                  lambda b: F.struct(a.alias("a"), b.alias("b"))),
        ))).alias("p"),
        "users",
    )
    return pairs.groupBy(F.col("p.a").alias("tag_a"), F.col("p.b").alias("tag_b")).agg(
        F.sum("users").cast("bigint").alias("users")
    )


def audience_revenue(spark: SparkSession, data_dir: str, all_of=(320,), any_of=(326, 327), none_of=(383,),
                     published: bool = False) -> DataFrame:
    """Audience size, buyers, orders and revenue."""
    aud = audience(stored_profile(spark, data_dir, published), all_of, any_of, none_of)
    orders = distinct_orders(_t(spark, data_dir, "shop_orders").where(F.col("memberid").isNotNull()),
                             ["memberid", "orderamount"])
    per_buyer = orders.groupBy(F.col("memberid").alias("uid")).agg(
        F.count("*").alias("_orders"), F.sum("orderamount").alias("_revenue")
    )
    j = aud.join(per_buyer, "uid", "left")
    return j.agg(
        F.count("*").alias("users"),
        F.count("_orders").alias("buyers"),
        F.coalesce(F.sum("_orders"), F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce(F.sum("_revenue"), F.lit(0)).cast("decimal(22,2)").alias("revenue"),
    )


def audience_tag_breakdown(spark: SparkSession, data_dir: str, family: int = 338, all_of=(320,), any_of=(326, 327),
                           none_of=(383,), published: bool = False) -> DataFrame:
    """Audience users per tag of a family (birth cohorts by default)."""
    profile = stored_profile(spark, data_dir, published)
    aud = profile.where(audience_filter(all_of, any_of, none_of))
    # one posting per (tag, user): a profile has one row per user
    counts = build_index(aud).groupBy("tag_id").agg(F.count("*").alias("users"))
    tags = value_tags(catalog(spark, data_dir), family).select(F.col("tag_id").cast("bigint").alias("tag_id"))
    return tags.join(counts, "tag_id", "left").select(
        "tag_id", F.coalesce("users", F.lit(0)).cast("bigint").alias("users")
    )


def profile_change_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user touched by the profile changes: tags gained and lost."""
    changes = last_changes(_t(spark, data_dir, "profile_changes"))
    return change_diff(stored_profile(spark, data_dir), changes.select("uid", "tag_ids"))


# ---------------------------------------------------------------- members store

def member_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """The members table as key/qualifier/value cells (unsorted)."""
    return to_cells(_t(spark, data_dir, "members"), "id")


def bulk_load_member_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members as key/qualifier/value cells sorted for a keyed store."""
    path = bulk_load(_t(spark, data_dir, "members"), "id", f"{output_root(spark, data_dir)}/member_cells")
    return spark.read.parquet(path).orderBy("row_key", "qualifier")


def sync_member_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Member database changes applied to the member cells; NULL or blank
    values never erase stored cells."""
    cells = sync_cells(member_cells(spark, data_dir), _t(spark, data_dir, "member_updates"))
    path = write_snapshot(cells, f"{output_root(spark, data_dir)}/member_cells_synced",
                          sort_within=["row_key", "qualifier"])
    return spark.read.parquet(path)


def upsert_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed member changes upserted by id; NULL keeps the stored value."""
    accepted, rejected = reject_null_keys(_t(spark, data_dir, "member_updates"))
    root = output_root(spark, data_dir)
    write_snapshot(rejected, f"{root}/quarantine/member_updates")
    table = upsert(_t(spark, data_dir, "members"), accepted)
    return spark.read.parquet(write_snapshot(table, f"{root}/members"))


# ---------------------------------------------------------------- batches

def run_rule_tag_models(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, from_published: bool = False) -> DataFrame:
    """All rule and statistics models, merged once into one profile snapshot.
    ``from_published`` merges into the newest published snapshot instead of
    the tag_profiles table (for scheduled reruns)."""
    from tagspark.plans.batch import RULE_AND_STATISTICS, run_models

    return run_models(spark, data_dir, RULE_AND_STATISTICS, as_of, from_published=from_published)


def run_all_tag_models(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, from_published: bool = False) -> DataFrame:
    """All twelve models: the recommendation table and one profile snapshot.
    The profiles are published last, so a failed model leaves the old ones."""
    from tagspark.plans.batch import ALL_PROFILE_MODELS, run_models

    cat = TagCatalog(spark, catalog(spark, data_dir))
    cat.check()
    views = shared_log_views(spark, data_dir, ALL_PROFILE_MODELS + (models.PRODUCT_PREFERENCE,), cat)
    recommend_products(spark, data_dir, views=views)
    return run_models(spark, data_dir, ALL_PROFILE_MODELS, as_of, from_published=from_published, views=views)


# ---------------------------------------------------------------- data-quality reports

# Rule and statistics models whose rules can leave users untagged.
COVERAGE_MODELS = (
    models.GENDER, models.JOB, models.POLITICAL_STATUS, models.NATIONALITY,
    models.AGE_RANGE, models.CONSUME_CYCLE, models.PAY_TYPE,
)


def tag_rule_coverage(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per rule or statistics business tag: how many users its source offers,
    how many got a value tag and how many matched no rule (unknown codes,
    unparseable birthdays, payment codes without a tag), to catch catalog gaps
    before a run.  Members are the population of member models, buyers
    (non-NULL memberid) of order models.  The models run as in a batch
    (shared scans), and every count is an aggregation - no join."""
    from tagspark.plans.batch import merged_assignments

    cat = TagCatalog(spark, catalog(spark, data_dir))
    assigned = merged_assignments(spark, data_dir, COVERAGE_MODELS, as_of, cat)
    tagged = {
        r["family"]: r["tagged"]
        for r in assigned.groupBy("family").agg(F.count_distinct("uid").alias("tagged")).collect()
    }
    n_members = _t(spark, data_dir, "members").select("id").distinct().count()
    n_buyers = (
        _t(spark, data_dir, "shop_orders").where(F.col("memberid").isNotNull()).select("memberid").distinct().count()
    )
    names = {r["id"]: r["name"] for r in cat.df.select("id", "name").collect()}
    rows = []
    for tag_id in COVERAGE_MODELS:
        population = n_buyers if tag_id in (models.CONSUME_CYCLE, models.PAY_TYPE) else n_members
        hit = int(tagged.get(tag_id, 0))
        rows.append((tag_id, names.get(tag_id), population, hit, population - hit))
    return spark.createDataFrame(
        rows, "tag_id bigint, name string, population bigint, tagged bigint, untagged bigint"
    )


def profile_family_conflicts(spark: SparkSession, data_dir: str, published: bool = False) -> DataFrame:
    """Stored profiles holding two or more value tags of one business tag (a
    user cannot be both male and female): uid, family, the conflicting tags.
    These are what a replace-merge repairs when the family's model runs."""
    cat = catalog(spark, data_dir)
    leaves = cat.where(F.col("level") == 5).select(F.col("id").alias("tag_id"), F.col("pid").alias("family"))
    postings = build_index(stored_profile(spark, data_dir, published))
    held = postings.join(F.broadcast(leaves), "tag_id")
    per_family = held.groupBy("uid", "family").agg(F.array_sort(F.collect_set("tag_id")).alias("tag_ids"))
    return per_family.where(F.size("tag_ids") > 1)


def recommendation_export(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Per user the recommended product ids and their scores as two
    comma-joined lists in rank order, the exchange form other systems load."""
    _, model, mapping = _recommender(spark, data_dir)
    return export_recommendations(recommend_for_users(model, mapping, n))


def audience_select_by_index(spark: SparkSession, data_dir: str, all_of=(320,), any_of=(326, 327), none_of=(383,),
                             published: bool = False) -> DataFrame:
    """The audience query answered from postings, reading only the named tags'.

    With ``published`` they come from the newest published index, whose other
    tags' folders are never opened; otherwise, or before the first one, from the
    profiles themselves.  Nothing is written."""
    from tagspark.plans.refresh import published_index

    index = published_index(spark, data_dir, [*all_of, *any_of, *none_of]) if published else None
    if index is None:
        index = build_index(stored_profile(spark, data_dir, published))
    return audience_from_index(index, all_of, any_of, none_of)


def readable_profiles(spark: SparkSession, data_dir: str, published: bool = False) -> DataFrame:
    """Each stored profile with its tags' catalog names, in tag id order and
    joined by '; ' - the form campaign teams read.  Ids that are not catalog
    tags are left out of the names; users without a named tag get ''."""
    cat = catalog(spark, data_dir)
    names = bounded_broadcast(cat.select(F.col("id").alias("tag_id"), "name"))
    profile = stored_profile(spark, data_dir, published)
    named = build_index(profile).join(names, "tag_id").groupBy("uid").agg(
        F.array_sort(F.collect_list(F.struct("tag_id", "name"))).alias("_t")
    )
    return profile.select("uid").join(named, "uid", "left").select(
        "uid",
        F.coalesce(F.array_join(F.transform("_t", lambda t: t["name"]), "; "), F.lit("")).alias("tag_names"),
    )


def rule_batch_preview(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                       published: bool = False) -> DataFrame:
    """What a rule and statistics batch would change, per business tag, before
    it is published: users whose family tags stay the same (kept), change
    (changed), appear for the first time (added), or are not assigned and keep
    their old tags (untouched).  Aggregations and one join on (user, family);
    nothing is written."""
    from tagspark.plans.batch import RULE_AND_STATISTICS, merged_assignments

    cat = TagCatalog(spark, catalog(spark, data_dir))
    families = list(RULE_AND_STATISTICS)
    parents = F.broadcast(cat.family_rules(families).select("tag_id", "family"))
    old = (
        build_index(stored_profile(spark, data_dir, published)).join(parents, "tag_id")
        .groupBy("uid", "family").agg(F.array_sort(F.collect_set("tag_id")).alias("_old"))
    )
    new = (
        merged_assignments(spark, data_dir, RULE_AND_STATISTICS, as_of, cat)
        .groupBy("uid", "family").agg(F.array_sort(F.collect_set(F.col("tag_id").cast("bigint"))).alias("_new"))
    )
    status = (
        F.when(F.col("_new").isNull(), "untouched")
        .when(F.col("_old").isNull(), "added")
        .when(F.col("_old") == F.col("_new"), "kept")
        .otherwise("changed")
    )
    per = old.join(new, ["uid", "family"], "full_outer").groupBy("family").agg(
        *[F.count_if(status == s).alias(s) for s in ("kept", "changed", "added", "untouched")]
    )
    tags = spark.createDataFrame([(f,) for f in families], "tag_id bigint")
    return tags.join(per, tags["tag_id"] == per["family"], "left").select(
        "tag_id", *[F.coalesce(s, F.lit(0)).cast("bigint").alias(s) for s in ("kept", "changed", "added", "untouched")]
    )
