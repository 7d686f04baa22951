"""The twelve tag models.

Each model takes DataFrames (its source rows and its business tag's value tags
from the catalog) and returns assignments ``(uid, tag_id)``; the product
recommender returns ranked items instead.  Models never touch the profile:
``tagspark.plans.batch`` merges their assignments once per run.

Value tags are read from the catalog, never assumed: exact-code models match
rules as text, range models parse 'lo-hi' rules, and clustering models map the
0-based rank of a cluster to the tag whose rule is that rank.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagspark.functions.bands import (
    RFE_ENGAGEMENT_CUTS,
    RFE_FREQUENCY_CUTS,
    RFE_RECENCY_CUTS,
    RFM_FREQUENCY_CUTS,
    RFM_MONETARY_CUTS,
    RFM_RECENCY_CUTS,
    band_score,
)
from tagspark.operators import ml
from tagspark.operators.goods import attribute_lines, encode_dimensions, label_lines
from tagspark.operators.matching import match_tag, range_tag
from tagspark.operators.metrics import (
    days_since_last,
    most_frequent,
    psm_metrics,
    rfe_metrics,
    rfm_metrics,
    share_vote,
)
from tagspark.session import checkpointed

# Business tag ids of the models, as the catalog numbers them.
GENDER, JOB, POLITICAL_STATUS, NATIONALITY = 318, 321, 328, 332
AGE_RANGE, CONSUME_CYCLE, PAY_TYPE = 338, 347, 356
CUSTOMER_VALUE, ACTIVITY, PRICE_SENSITIVITY = 361, 369, 374
SHOPPING_GENDER, PRODUCT_PREFERENCE = 380, 384

# Member column matched by each exact-code model.
RULE_FIELDS = {GENDER: "gender", JOB: "job", POLITICAL_STATUS: "politicalface", NATIONALITY: "nationality"}

RFM_COLS = ["r_score", "f_score", "m_score"]
RFE_COLS = ["r_score", "f_score", "e_score"]
PSM_COLS = ["psm"]


# ---------------------------------------------------------------- rule models

def code_match(members: DataFrame, children: DataFrame, field: str, checked: bool = False) -> DataFrame:
    """Exact-code model (gender, job, political status, nationality)."""
    return match_tag(members, "id", field, children, checked=checked)


def birthday_value(birthday):
    """yyyyMMdd integer of a birthday: every '-' removed, exactly eight digits
    left, else NULL ('1987/05/12', NULL); '0000-00-00' gives 0."""
    digits = F.regexp_replace(birthday, "-", "")
    return F.when(digits.rlike(r"^[0-9]{8}\z"), digits.cast("bigint"))


def age_range(members: DataFrame, children: DataFrame, checked: bool = False) -> DataFrame:
    """Birth cohort: the closed yyyyMMdd range holding the birthday."""
    return range_tag(members, "id", birthday_value(F.col("birthday")), children, checked=checked)


# ---------------------------------------------------------------- statistics models

def consume_cycle(orders: DataFrame, children: DataFrame, as_of, checked: bool = False) -> DataFrame:
    """Days since the latest finished order against day ranges."""
    return consume_cycle_from_days(days_since_last(orders, as_of), children, checked)


def consume_cycle_from_days(days: DataFrame, children: DataFrame, checked: bool = False) -> DataFrame:
    """Consume-cycle tags from per-buyer (uid, days)."""
    known = days.select("uid", "days").where(F.col("days").isNotNull())
    return range_tag(known, "uid", "days", children, checked=checked)


def pay_type(orders: DataFrame, children: DataFrame, checked: bool = False) -> DataFrame:
    """The payment code used on most orders, matched to a rule as text."""
    best = most_frequent(orders, "memberid", "paymentcode", "id")
    return match_tag(best, "uid", "paymentcode", children, checked=checked)


# ---------------------------------------------------------------- score triples

def rfm_scores(orders: DataFrame, as_of) -> DataFrame:
    """Per-buyer RFM scores 1-5 from the orders (buyers with a recency)."""
    return rfm_scores_from_metrics(rfm_metrics(orders, as_of))


def rfm_scores_from_metrics(metrics: DataFrame) -> DataFrame:
    """RFM scores of buyers with a recency, from (uid, recency, frequency, monetary)."""
    m = metrics.where(F.col("recency").isNotNull())
    return m.select(
        "uid",
        band_score(F.col("recency"), RFM_RECENCY_CUTS, descending=True).alias("r_score"),
        band_score(F.col("frequency"), RFM_FREQUENCY_CUTS).alias("f_score"),
        band_score(F.col("monetary"), RFM_MONETARY_CUTS).alias("m_score"),
    )


def rfe_scores(logs: DataFrame, as_of) -> DataFrame:
    """Per-visitor RFE scores 1-5 from the click logs."""
    return rfe_scores_from_metrics(rfe_metrics(logs, as_of))


def rfe_scores_from_metrics(m: DataFrame) -> DataFrame:
    """RFE scores from (uid, recency, frequency, engagements)."""
    return m.select(
        "uid",
        band_score(F.col("recency"), RFE_RECENCY_CUTS, descending=True).alias("r_score"),
        band_score(F.col("frequency"), RFE_FREQUENCY_CUTS).alias("f_score"),
        band_score(F.col("engagements"), RFE_ENGAGEMENT_CUTS).alias("e_score"),
    )


# ---------------------------------------------------------------- clustering models

def tune_kmeans(df: DataFrame, cols: list[str], k: int, max_iters=(5, 10, 20), seed: int = 31):
    """Fit once per max_iter; return (chosen model, rows of (max_iter, cost,
    centres, chosen)).  Lowest cost wins, the smallest max_iter on a tie."""
    points = ml.cached_fit_input(ml.weighted_points(ml._as_double(df, cols), cols))
    try:
        fits = []
        for it in max_iters:
            model = ml.kmeans_estimator(cols, k, it, seed).fit(points)
            cost = ml.weighted_cost(model, points, cols)
            centres = {tuple(c) for c in ml.centres_of(model)}
            fits.append((it, cost, len(centres), model))
    finally:
        points.unpersist()
    best = min(fits, key=lambda f: (f[1], f[0]))
    rows = [(it, cost, n, it == best[0]) for it, cost, n, _ in fits]
    return best[3], rows


def cluster_tags(ranks: DataFrame, children: DataFrame) -> DataFrame:
    """(cluster, rank, tag_id): the value tag whose rule is the cluster's rank,
    NULL when the catalog has none."""
    return ranks.join(
        children.select(F.col("tag_id").cast("bigint").alias("tag_id"), F.trim("rule").alias("_rank")),
        F.col("rank").cast("string") == F.col("_rank"),
        "left",
    ).select("cluster", "rank", "tag_id")


def load_or_fit_clusters(
    spark: SparkSession,
    features: DataFrame,
    cols: list[str],
    children: DataFrame,
    model_base: str | None,
    fit,
):
    """Return (centres, tags): load the newest saved version under
    ``model_base``, or fit with ``fit(features)``, settle the centres, rank
    the groups and save.  ``tags`` names each cluster's rank and value tag;
    together with the centres it is all that scoring needs.  A saved cluster
    keeps its rank; its tag always comes from the catalog of the current run.

    The fit runs its given iteration limit; the centres are then settled with
    further Lloyd steps on the same weighted points, so each row is nearest the
    mean of its own group even when the limit stopped the fit early.
    """
    if model_base:
        saved = ml.latest_model_dir(spark, model_base, ("centres", "tags"))
        if saved:
            table = spark.read.parquet(f"{saved}/centres").orderBy("cluster").collect()
            centres = [list(r["centre"]) for r in table]
            return centres, cluster_tags(spark.read.parquet(f"{saved}/tags").select("cluster", "rank"), children)
    model = fit(features)
    points = ml.cached_fit_input(ml.weighted_points(ml._as_double(features, cols), cols))
    try:
        centres = ml.settle_centres(points, cols, ml.centres_of(model))
    finally:
        points.unpersist()
    assigned = ml._as_double(features.dropna(subset=cols), cols).withColumn(
        "cluster", ml.nearest_centre(cols, centres)
    )
    # one row per cluster
    tags = cluster_tags(ml.rank_clusters(assigned, cols), children).collect()
    tags = spark.createDataFrame(tags, "cluster int, rank int, tag_id bigint")
    if model_base:
        table = spark.createDataFrame(
            [(j, [float(v) for v in c]) for j, c in enumerate(centres)], "cluster int, centre array<double>"
        )
        ml.save_model_version(spark, model_base, tables={"centres": table, "tags": tags})
    return centres, tags


def clustered_tags(
    spark: SparkSession,
    features: DataFrame,
    cols: list[str],
    children: DataFrame,
    model_base: str | None,
    fit,
) -> DataFrame:
    """(uid, tag_id): each row's group, tagged by the group's rank."""
    features = checkpointed(spark, features)
    centres, tags = load_or_fit_clusters(spark, features, cols, children, model_base, fit)
    assigned = ml._as_double(features.dropna(subset=cols), cols).withColumn(
        "cluster", ml.nearest_centre(cols, centres)
    )
    return assigned.join(F.broadcast(tags.where("tag_id is not null")), "cluster").select("uid", "tag_id")


def customer_value(spark, orders, children, as_of, model_base=None, k=7, seed=31) -> DataFrame:
    """RFM score triples in k ranked clusters (best of max_iter 5, 10, 20)."""
    return customer_value_from_scores(spark, rfm_scores(orders, as_of), children, model_base, k, seed)


def customer_value_from_scores(spark, scores, children, model_base=None, k=7, seed=31) -> DataFrame:
    """Customer-value tags from per-buyer RFM scores."""
    return clustered_tags(
        spark, scores, RFM_COLS, children, model_base,
        lambda f: tune_kmeans(f, RFM_COLS, k, seed=seed)[0],
    )


def activity(spark, logs, children, as_of, model_base=None, k=4, max_iter=10, seed=31) -> DataFrame:
    """RFE score triples in k ranked clusters."""
    return activity_from_scores(spark, rfe_scores(logs, as_of), children, model_base, k, max_iter, seed)


def activity_from_scores(spark, scores, children, model_base=None, k=4, max_iter=10, seed=31) -> DataFrame:
    """Activity tags from per-visitor RFE scores."""
    return clustered_tags(
        spark, scores, RFE_COLS, children, model_base,
        lambda f: ml.fit_kmeans(f, RFE_COLS, k, max_iter, seed),
    )


def price_sensitivity(spark, orders, children, model_base=None, k=5, max_iter=10, seed=31) -> DataFrame:
    """Price-sensitivity score in k clusters, ranked from most sensitive."""
    return price_sensitivity_from_psm(spark, psm_metrics(orders), children, model_base, k, max_iter, seed)


def price_sensitivity_from_psm(spark, metrics, children, model_base=None, k=5, max_iter=10, seed=31) -> DataFrame:
    """Price-sensitivity tags from per-buyer (uid, psm)."""
    psm = metrics.select("uid", "psm")
    return clustered_tags(
        spark, psm, PSM_COLS, children, model_base,
        lambda f: ml.fit_kmeans(f, PSM_COLS, k, max_iter, seed),
    )


# ---------------------------------------------------------------- shopping gender

GOODS_FEATURES = ["color_id", "type_id"]


def buyer_lines(lines, orders, colors, types) -> DataFrame:
    """Order lines with a known buyer, dimension ids and weak label.  The
    caller restricts ``lines`` to the model's lookback window."""
    attributed = attribute_lines(lines, orders).where(F.col("memberid").isNotNull())
    encoded = encode_dimensions(attributed, colors, types)
    return label_lines(encoded).select(
        F.col("memberid").alias("uid"), "id", "color_id", "type_id", "label"
    )


def with_holdout(df: DataFrame, key: str, flag: str = "in_test", share: int = 5,
                 seed: int = 42) -> DataFrame:
    """Add a boolean ``flag`` that holds out one row in ``share``, by a seeded
    hash of the key alone: new rows never change the flag of old ones."""
    return df.withColumn(flag, F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(share)) == 0)


def tune_tree(lines: DataFrame, impurities=("gini", "entropy"), seed: int = 42):
    """Train each impurity on the same 80 percent, score on the same 20 percent.
    Returns (rows of (impurity, accuracy, chosen), chosen impurity); the higher
    accuracy wins, the first listed on a tie."""
    flagged = with_holdout(lines, "id", "_test", seed=seed)
    train = flagged.where(~F.col("_test"))
    test = flagged.where(F.col("_test"))
    results = []
    for imp in impurities:
        model = ml.fit_tree(train, GOODS_FEATURES, "label", imp)
        acc = (
            ml.predict_tree(model, test, GOODS_FEATURES)
            .select(F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("a"))
            .collect()[0]["a"]
        )
        results.append((imp, float(acc) if acc is not None else 0.0))
    best = max(results, key=lambda r: (r[1], -impurities.index(r[0])))
    return [(imp, acc, imp == best[0]) for imp, acc in results], best[0]


def shopping_gender(spark, lines, orders, colors, types, children,
                    model_base=None, threshold=0.6) -> DataFrame:
    """Tree-predicted line labels voted per buyer: 381 / 382 / 383 by rule.
    ``lines`` are the order lines of the lookback window."""
    recent = checkpointed(spark, buyer_lines(lines, orders, colors, types))
    model = None
    if model_base:
        saved = ml.latest_model_dir(spark, model_base)
        if saved:
            model = PipelineModel.load(f"{saved}/model")
    if model is None:
        _, impurity = tune_tree(recent)
        model = ml.fit_tree(recent, GOODS_FEATURES, "label", impurity)
        if model_base:
            ml.save_model_version(spark, model_base, model)
    predicted = ml.predict_tree(model, recent, GOODS_FEATURES)
    votes = share_vote(predicted, "uid", "prediction", threshold)
    return match_tag(votes, "uid", "vote", children)
