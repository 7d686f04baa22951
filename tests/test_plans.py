"""Physical plans: filters reach the scan, scans read only needed columns,
rule tables are broadcast, and no Python UDF runs in any job."""

from __future__ import annotations

import contextlib
import io

import pytest

from tagspark.plans import jobs
from tagspark.sources.catalog import TagCatalog


def plan(df) -> str:
    spark = df.sparkSession
    old = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        out = io.StringIO()
        with contextlib.redirect_stdout(out):
            df.explain("extended")
        return out.getvalue()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", old)


def test_lookback_and_conditions_are_pushed(spark, sf001):
    p = plan(jobs.orders_in_lookback(spark, sf001))
    assert "PushedFilters: [IsNotNull(modified), GreaterThanOrEqual(modified" in p
    p = plan(jobs.filter_by_conditions(spark, sf001))
    assert "EqualTo(orderstatus,5)" in p and "GreaterThanOrEqual(orderamount,500.00)" in p


def test_scans_read_only_needed_columns(spark, sf001):
    p = plan(jobs.rfm_metrics(spark, sf001))
    assert "ReadSchema: struct<id:bigint,memberid:bigint,orderamount:decimal(12,2),finishtime:bigint>" in p
    p = plan(jobs.load_tag_source(spark, sf001))
    assert "ReadSchema: struct<cordersn:string,producttype:string,ogcolor:string,modified:timestamp>" in p


def test_rule_tables_are_broadcast(spark, sf001):
    cat = TagCatalog(spark, jobs.catalog(spark, sf001))
    for tag in (318, 338, 356):
        p = plan(jobs.model_assignments(spark, sf001, tag, cat=cat))
        assert "BroadcastExchange" in p
        assert "SortMergeJoin" not in p.split("== Physical Plan ==")[1]


@pytest.mark.parametrize("name", [
    "rfm_metrics", "rfe_metrics", "price_sensitivity_metrics", "most_frequent_pay_code",
    "extract_product_views", "implicit_view_ratings", "access_log_quality", "attribute_order_lines",
    "parse_tag_profiles", "tag_cooccurrence", "sync_member_updates", "profile_change_diff",
    "purchase_recency_band_counts", "approx_engagements",
])
def test_no_python_udf(spark, sf001, name):
    p = plan(getattr(jobs, name)(spark, sf001))
    for marker in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert marker not in p


def test_command_line_lists_and_runs_jobs(sf001, capsys, spark):
    from tagspark.__main__ import job_names, main

    names = job_names()
    assert "run_all_tag_models" in names and "stored_profile" not in names
    main(["tag_family_rules", sf001])
    assert capsys.readouterr().out.strip().splitlines()[-1] == "9"


def test_bucketed_profiles_merge_without_shuffling_the_profile(spark, sf001):
    from tagspark.operators.profiles import merge_replace

    plain = sorted(tuple(r) for r in jobs.run_rule_tag_models(spark, sf001).collect())
    spark.conf.set("tagspark.profile.buckets", "8")
    try:
        first = sorted(tuple(r) for r in jobs.run_rule_tag_models(spark, sf001).collect())
        again = sorted(tuple(r) for r in jobs.run_rule_tag_models(spark, sf001, from_published=True).collect())
        profile = jobs.stored_profile(spark, sf001, published=True)
        cat = TagCatalog(spark, jobs.catalog(spark, sf001))
        merged = merge_replace(profile, jobs.model_assignments(spark, sf001, 318, cat=cat), {318: cat.family_ids(318)})
        p = plan(merged).split("== Physical Plan ==")[1]
    finally:
        spark.conf.unset("tagspark.profile.buckets")
    assert first == plain and again == plain
    assert "Bucketed: true" in p
    # only the assignments are exchanged; the profile scan feeds the join directly
    assert p.count("Exchange hashpartitioning") == 1
