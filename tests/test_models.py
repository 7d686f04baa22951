"""Laws of the fitted models and the batch, stream and approximate jobs, on the
sf0.01 tables (their results are not fixed row by row)."""

from __future__ import annotations

import os
import tempfile

import pytest

from pyspark.sql import Window
from pyspark.sql import functions as F

from tagspark.operators import ml
from tagspark.operators.profiles import build_index
from tagspark.plans import jobs, models, refresh
from tagspark.sources.snapshots import complete_versions
from tagspark.sources.tables import read_table
from tagspark.streaming.index_stream import run_index_stream


def _groups_law(tags, features, cols, k, first_tag):
    """Nearest-own-centre share, group count and rank order of a clustering."""
    j = tags.join(features, "uid")
    centres = j.groupBy("tag_id").agg(*[F.avg(c).alias(c) for c in cols]).collect()
    assert 1 <= len(centres) <= k
    ordered = sorted(centres, key=lambda r: -sum(r[c] for c in cols))
    assert [r.tag_id for r in ordered] == list(range(first_tag, first_tag + len(centres)))
    pts = j.select("tag_id", *cols).collect()
    ok = 0
    for p in pts:
        d = {c.tag_id: sum((p[x] - c[x]) ** 2 for x in cols) for c in centres}
        ok += d[p.tag_id] <= min(d.values()) + 1e-9
    assert ok >= 0.99 * len(pts)
    # equal feature rows share a tag
    per_point = j.groupBy(*cols).agg(F.count_distinct("tag_id").alias("n")).where("n > 1").count()
    assert per_point == 0


def test_customer_value_laws(spark, sf001):
    tags = jobs.tag_customer_value(spark, sf001)
    scores = jobs.rfm_scores(spark, sf001)
    assert tags.count() == scores.count()
    _groups_law(tags, scores, models.RFM_COLS, 7, 362)


def test_activity_laws_and_reuse(spark, sf001):
    first = jobs.load_or_fit_activity_model(spark, sf001)
    rows1 = sorted(tuple(r) for r in first.collect())
    second = sorted(tuple(r) for r in jobs.load_or_fit_activity_model(spark, sf001).collect())
    assert rows1 == second
    _groups_law(first, jobs.rfe_scores(spark, sf001), models.RFE_COLS, 4, 370)


def test_price_sensitivity_intervals(spark, sf001):
    tags = jobs.tag_price_sensitivity(spark, sf001)
    psm = jobs.price_sensitivity_metrics(spark, sf001).select("uid", "psm")
    _groups_law(tags, psm, ["psm"], 5, 375)
    spans = sorted(
        (r.lo, r.hi) for r in tags.join(psm, "uid").groupBy("tag_id").agg(
            F.min("psm").alias("lo"), F.max("psm").alias("hi")).collect()
    )
    for (lo1, hi1), (lo2, hi2) in zip(spans, spans[1:]):
        assert hi1 < lo2


def test_tune_kmeans_rows(spark, sf001):
    rows = jobs.tune_kmeans_iterations(spark, sf001).collect()
    assert sorted(r.max_iter for r in rows) == [5, 10, 20]
    assert sum(r.chosen for r in rows) == 1
    best = min(rows, key=lambda r: (r.cost, r.max_iter))
    assert best.chosen and all(1 <= r.centres <= 7 for r in rows)


def test_goods_tree_laws(spark, sf001):
    out = jobs.fit_goods_tree(spark, sf001)
    n = out.count()
    test = out.where("in_test")
    share = test.count() / n
    assert 0.18 <= share <= 0.22
    right = test.where(F.col("prediction") == F.col("label")).count()
    assert right >= 0.999 * test.count()
    tuned = jobs.tune_goods_tree(spark, sf001).collect()
    assert sum(r.chosen for r in tuned) == 1 and all(r.accuracy >= 0.999 for r in tuned)


def test_shopping_gender_agrees_with_vote(spark, sf001):
    tags = {r.uid: r.tag_id for r in jobs.tag_shopping_gender(spark, sf001).collect()}
    votes = {r.uid: r.tag_id for r in jobs.shopping_gender_vote(spark, sf001).collect()}
    assert set(tags) == set(votes)
    same = sum(tags[u] == votes[u] for u in votes)
    assert same >= 0.99 * len(votes)


def test_index_categories_positions(spark, sf001):
    idx = jobs.index_goods_categories(spark, sf001)
    enc = jobs.encode_goods_dimensions(spark, sf001)
    pairs = idx.join(enc, "id").select("color_id", "color_index").distinct().collect()
    ids = sorted({r.color_id for r in pairs})
    assert {(r.color_id, r.color_index) for r in pairs} == {(c, i) for i, c in enumerate(ids)}


def test_recommendation_laws(spark, sf001):
    recs = jobs.recommend_products(spark, sf001)
    ratings = jobs.implicit_view_ratings(spark, sf001)
    users = {r.uid for r in ratings.select("uid").distinct().collect()}
    n_items = ratings.select("item_id").distinct().count()
    by_user = {}
    for r in recs.collect():
        by_user.setdefault(r.uid, []).append(r)
    assert set(by_user) == users
    for rs in by_user.values():
        rs.sort(key=lambda r: r.rank)
        assert [r.rank for r in rs] == list(range(1, min(5, n_items) + 1))
        assert len({r.item_id for r in rs}) == len(rs)
        assert all(a.score >= b.score for a, b in zip(rs, rs[1:]))
    items = jobs.recommend_users_for_products(spark, sf001)
    assert items.select("item_id").distinct().count() == n_items


def test_approximations_within_tolerance(spark, sf001):
    exact = {r.tag_id: r.users for r in jobs.tag_user_counts(spark, sf001).collect()}
    est = {r.tag_id: r.users_est for r in jobs.approx_tag_user_counts(spark, sf001).collect()}
    assert set(exact) == set(est)
    for t, n in exact.items():
        assert (est[t] == 0) if n == 0 else abs(est[t] - n) <= 0.02 * n
    e_exact = {r.uid: r.engagements for r in jobs.rfe_metrics(spark, sf001).collect()}
    e_est = {r.uid: r.engagements_est for r in jobs.approx_engagements(spark, sf001).collect()}
    assert set(e_exact) == set(e_est)
    for u, n in e_exact.items():
        assert (e_est[u] == 0) if n == 0 else abs(e_est[u] - n) <= 0.05 * n


def test_stream_index_any_batching_and_restart(spark, sf001):
    changes = read_table(spark, sf001, "profile_changes")
    expected = sorted(tuple(r) for r in jobs.sync_tag_index(spark, sf001).collect())
    src = tempfile.mkdtemp(prefix="changes-")
    # split the feed into arrival-ordered files, replaying a slice at the end
    ordered = changes.withColumn("_part", F.ntile(5).over(Window.orderBy("arrived_at")))
    for part in range(1, 6):
        ordered.where(F.col("_part") == part).drop("_part").coalesce(1).write.parquet(f"{src}/part{part}")
    ordered.where(F.col("_part") == 2).drop("_part").coalesce(1).write.parquet(f"{src}/part6_replay")
    state = tempfile.mkdtemp(prefix="state-") + "/s"
    profile = jobs.stored_profile(spark, sf001)
    first_dirs = [f"{src}/part{i}" for i in (1, 2, 3)]
    # a first run sees three files, then stops; the restart picks up the rest
    staging = tempfile.mkdtemp(prefix="feed-")
    for d in first_dirs:
        spark.read.parquet(d).write.parquet(f"{staging}/{os.path.basename(d)}")
    run_index_stream(spark, profile, f"{staging}/*", state, max_files_per_trigger=1)
    for d in [f"{src}/part4", f"{src}/part5", f"{src}/part6_replay"]:
        spark.read.parquet(d).write.parquet(f"{staging}/{os.path.basename(d)}")
    out = run_index_stream(spark, profile, f"{staging}/*", state, max_files_per_trigger=2)
    got = sorted(tuple(r) for r in out.collect())
    assert got == expected


def test_kmeans_holdout_split_and_cost(spark, sf001):
    row = jobs.kmeans_holdout_cost(spark, sf001).collect()[0]
    total = row.train_users + row.test_users
    assert total == jobs.rfe_scores(spark, sf001).count()
    assert 0.18 <= row.test_users / total <= 0.22
    assert row.train_cost >= 0 and row.test_cost >= 0
    scores = jobs.rfe_scores(spark, sf001)
    model = ml.fit_kmeans(scores, models.RFE_COLS, 4, 10, 31)
    centres = ml.centres_of(model)
    brute = sum(
        min(sum((r[c] - cc[i]) ** 2 for i, c in enumerate(models.RFE_COLS)) for cc in centres)
        for r in scores.collect()
    )
    assert ml.kmeans_cost(model, scores, models.RFE_COLS) == pytest.approx(brute, rel=1e-9)


def test_full_batch_replaces_each_assigned_family(spark, sf001):
    profile = {r.uid: set(r.tag_ids) for r in jobs.run_all_tag_models(spark, sf001).collect()}
    cat = read_table(spark, sf001, "tag_catalog")
    for family, job in ((models.CUSTOMER_VALUE, jobs.tag_customer_value), (models.GENDER, jobs.tag_gender)):
        members = {r.id for r in cat.where(F.col("pid") == family).select("id").collect()}
        for r in job(spark, sf001).collect():
            assert profile[r.uid] & members == {r.tag_id}


def test_cluster_settings_scale_with_input():
    from tagspark.session import cluster_settings

    small = cluster_settings(10 << 30, 64)
    big = cluster_settings(100 << 40, 8000)
    assert int(small["spark.sql.shuffle.partitions"]) == 128
    assert int(big["spark.sql.shuffle.partitions"]) == 409600
    assert big["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_rerun_from_published_snapshot_is_stable(spark, sf001):
    first = sorted(tuple(r) for r in jobs.run_rule_tag_models(spark, sf001).collect())
    again = sorted(tuple(r) for r in jobs.run_rule_tag_models(spark, sf001, from_published=True).collect())
    assert first == again


def test_single_model_merges_into_published_snapshot(spark, sf001):
    batch_profile = {r.uid: r.tag_ids for r in jobs.run_rule_tag_models(spark, sf001).collect()}
    jobs.tag_gender(spark, sf001, from_published=True)
    latest = {r.uid: r.tag_ids for r in jobs.stored_profile(spark, sf001, published=True).collect()}
    # gender was already merged by the batch, so merging it again changes nothing
    assert latest == batch_profile


def test_tag_estimate_is_close_for_small_and_large_tags(spark):
    from tagspark.operators.profiles import approx_tag_coverage

    import datetime as dt
    t = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    cat = spark.createDataFrame(
        [(1, "small", "1", 5, 9, t, t), (2, "large", "2", 5, 9, t, t), (3, "unused", "3", 5, 9, t, t)],
        "id bigint, name string, rule string, level int, pid bigint, ctime timestamp, utime timestamp",
    )
    # made-up postings for the test: 48 users of tag 1 (each twice), 30,000 of tag 2
    small = spark.range(48).selectExpr("1L AS tag_id", "id AS uid")
    large = spark.range(30000).selectExpr("2L AS tag_id", "id * 7919 AS uid")
    index = small.unionByName(small).unionByName(large)
    est = {r.tag_id: r.users_est for r in approx_tag_coverage(index, cat).collect()}
    assert abs(est[1] - 48) <= 0.02 * 48 and est[3] == 0.0
    assert abs(est[2] - 30000) <= 0.02 * 30000


def test_published_profiles_reach_audience_searches(spark, sf001):
    def postings(index):
        return sorted(map(tuple, index.select("tag_id", "uid").collect()))

    def published():
        return postings(build_index(jobs.stored_profile(spark, sf001, published=True)))

    jobs.publish_profile(spark, sf001, jobs.stored_profile(spark, sf001))
    before = postings(refresh.sync_published_index(spark, sf001))
    assert before == published()
    jobs.run_rule_tag_models(spark, sf001)
    after = postings(refresh.sync_published_index(spark, sf001))
    assert after == published() and set(after) - set(before)
    found = {r.uid for r in jobs.audience_select_by_index(spark, sf001, published=True).collect()}
    assert found == {r.uid for r in jobs.audience_select(spark, sf001, published=True).collect()}
    black = {r.id for r in read_table(spark, sf001, "members").where("is_blacklist = 1").select("id").collect()}
    assert black & {uid for _, uid in after}
    jobs.delete_blacklisted_profiles(spark, sf001, published=True)
    left = postings(refresh.sync_published_index(spark, sf001))
    assert left == published() and not black & {uid for _, uid in left}


def test_failed_recommender_publishes_no_profiles(spark, sf001, monkeypatch):
    def fail(*args, **kwargs):
        raise RuntimeError("no recommendations")

    base = f"{jobs.output_root(spark, sf001)}/profiles"
    before = complete_versions(spark, base)
    monkeypatch.setattr(jobs, "recommend_products", fail)
    with pytest.raises(RuntimeError, match="no recommendations"):
        jobs.run_all_tag_models(spark, sf001)
    assert complete_versions(spark, base) == before


def test_saved_clusters_name_their_tags(spark, sf001):
    jobs.load_or_fit_activity_model(spark, sf001)
    saved = ml.latest_model_dir(spark, f"{jobs.output_root(spark, sf001)}/models/activity_scoring", ("centres", "tags"))
    tags = sorted(map(tuple, spark.read.parquet(f"{saved}/tags").select("rank", "tag_id").collect()))
    assert tags == [(k, 370 + k) for k in range(len(tags))] and tags


def test_reused_clusters_take_their_tags_from_the_current_catalog(spark):
    import tempfile as tf

    # made-up scores for the test: two clear groups, and a catalog whose tags are renumbered
    scores = spark.createDataFrame([(u, 1 + 4 * (u % 2), 1 + 4 * (u % 2), 1 + 4 * (u % 2)) for u in range(20)], "uid bigint, r_score int, f_score int, e_score int")
    base = tf.mkdtemp(prefix="clusters-") + "/m"

    def tags(ids):
        children = spark.createDataFrame([(t, "group", str(k)) for k, t in enumerate(ids)], "tag_id bigint, name string, rule string")
        return {r.uid: r.tag_id for r in models.activity_from_scores(spark, scores, children, base, k=2).collect()}

    first, again = tags([370, 371]), tags([990, 991])
    assert set(first.values()) == {370, 371}
    assert again == {u: t + 620 for u, t in first.items()}
    assert set(tags([990]).values()) == {990}  # a rank without a tag gives none
