"""Small exact cases for the operators, on rows built by the tests.

Member, order and profile rows below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tagspark.operators.matching import match_tag, range_tag
from tagspark.operators.metrics import days_since_last, most_frequent, psm_metrics, share_vote
from tagspark.operators.ml import nearest_centre
from tagspark.operators.profiles import (
    apply_changes,
    audience,
    audience_from_index,
    build_index,
    change_diff,
    last_changes,
    merge_append,
    merge_replace,
    sync_index,
)
from tagspark.operators.store import sync_cells, to_cells, upsert
from tagspark.sources.catalog import catalog_rule_check, parse_source_specs
from tagspark.sources.text import ingest_tsv

UTC = dt.timezone.utc


def rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_match_tag_exact_text(spark):
    members = spark.createDataFrame(
        [(1, "3"), (10, "5"), (11, " 5"), (12, None), (13, "7")], "id bigint, job string"
    )
    rules = spark.createDataFrame([(322 + i, str(i + 1)) for i in range(6)], "tag_id bigint, rule string")
    assert rows(match_tag(members, "id", "job", rules), "uid", "tag_id") == [(1, 324), (10, 326)]
    with pytest.raises(ValueError):
        match_tag(members, "id", "job", rules, on_unmatched="error")


def test_range_tag_and_overlap(spark):
    days = spark.createDataFrame([(1, 0), (2, 7), (3, 8), (4, -1), (5, 400), (6, None)], "uid bigint, d int")
    rules = spark.createDataFrame([(348, "0-7"), (349, "8-14"), (355, "366-36500")], "tag_id bigint, rule string")
    assert rows(range_tag(days, "uid", "d", rules), "uid", "tag_id") == [(1, 348), (2, 348), (3, 349), (5, 355)]
    overlapping = spark.createDataFrame([(1, "0-7"), (2, "7-9")], "tag_id bigint, rule string")
    with pytest.raises(ValueError):
        range_tag(days, "uid", "d", overlapping)


def test_days_since_last_epoch_compared_as_numbers(spark):
    orders = spark.createDataFrame(
        [(1, 999999999), (1, 1782863000), (2, None), (None, 5), (3, 1782950400)],
        "memberid bigint, finishtime bigint",
    )
    out = {r.uid: r for r in days_since_last(orders, "2026-07-01").collect()}
    assert out[1].days == 1  # 1782863000 is 2026-06-30 UTC
    assert out[2].days is None and out[2].last_finish is None
    assert out[3].days == -1  # finished after as_of
    assert None not in out


def test_psm_examples(spark):
    orders = spark.createDataFrame(
        [(1, 1, "90.00", "10.00"), (2, 1, "100.00", "0.00"), (3, 2, "80.00", "20.00"),
         (4, 3, "50.00", None), (4, 3, "50.00", None)],
        "id bigint, memberid bigint, a string, c string",
    ).select("id", "memberid", F.col("a").cast("decimal(12,2)").alias("orderamount"),
             F.col("c").cast("decimal(10,2)").alias("couponcodevalue"))
    out = {r.uid: r for r in psm_metrics(orders).collect()}
    assert out[1].psm == pytest.approx(0.65)
    assert out[2].psm == pytest.approx(1.4)
    assert out[3].psm == 1e-12 and out[3].ton == 1


def test_most_frequent_ties_and_nulls(spark):
    orders = spark.createDataFrame(
        [(1, 1, "card"), (2, 1, "bank"), (3, 1, None), (4, 1, None), (4, 1, None),
         (5, 2, "wallet"), (6, 2, "card"), (7, 3, None)],
        "id bigint, memberid bigint, paymentcode string",
    )
    got = rows(most_frequent(orders, "memberid", "paymentcode", "id"), "uid", "paymentcode", "orders")
    assert got == sorted([(1, None, 2), (2, "card", 1), (3, None, 1)], key=repr)


def test_share_vote_threshold(spark):
    lines = [(1, 1)] * 3 + [(1, 0)] * 2 + [(2, 1), (2, 0)] + [(3, 0)] * 87 + [(3, 1)] * 27
    df = spark.createDataFrame(lines, "uid bigint, label int")
    got = {r.uid: r.vote for r in share_vote(df, "uid", "label").collect()}
    assert got == {1: 1, 2: -1, 3: 0}


def test_merge_replace_and_append(spark):
    profile = spark.createDataFrame([(1, [320, 322]), (2, [320, 319]), (3, [])], "uid bigint, tag_ids array<bigint>")
    assigned = spark.createDataFrame([(1, 319), (4, 320)], "uid bigint, tag_id bigint")
    fam = {318: [319, 320]}
    once = merge_replace(profile, assigned, fam)
    assert rows(once, "uid", "tag_ids") == [(1, [319, 322]), (2, [320, 319]), (3, []), (4, [320])]
    twice = merge_replace(once, assigned, fam)
    assert rows(twice, "uid", "tag_ids") == rows(once, "uid", "tag_ids")
    p2 = spark.createDataFrame([(1, [320])], "uid bigint, tag_ids array<bigint>")
    a2 = spark.createDataFrame([(1, 324), (1, 324)], "uid bigint, tag_id bigint")
    appended = merge_append(merge_append(p2, a2), a2)
    assert rows(appended, "uid", "tag_ids") == [(1, [320, 324])]


def test_audience_profile_and_index_agree(spark):
    profile = spark.createDataFrame(
        [(100, [366, 370, 376]), (101, [363, 373, 377]), (102, [365, 370, 377]), (103, [])],
        "uid bigint, tag_ids array<bigint>",
    )
    assert rows(audience(profile, all_of=[370, 377]), "uid") == [(102,)]
    assert rows(audience(profile, any_of=[370], none_of=[377]), "uid") == [(100,)]
    assert rows(audience(profile, none_of=[377]), "uid") == [(100,), (103,)]
    index = build_index(profile)
    for q in ({"all_of": [370, 377]}, {"any_of": [370], "none_of": [377]}, {"any_of": [363, 366]}):
        assert rows(audience_from_index(index, **q), "uid") == rows(audience(profile, **q), "uid")


def test_changes_apply_and_sync(spark):
    profile = spark.createDataFrame([(1, [320]), (2, [319]), (3, [330])], "uid bigint, tag_ids array<bigint>")
    t = dt.datetime(2026, 6, 1, tzinfo=UTC)
    changes = spark.createDataFrame(
        [
            (5, 1, "put", "321, 320", t), (4, 1, "delete", None, t),   # late delete loses
            (7, 2, " Delete", None, t), (7, 2, " Delete", None, t),    # repeated change
            (8, 4, "PUT", "340", t), (9, 3, "merge", "1", t),          # unknown op ignored
        ],
        "seq bigint, user_id bigint, op string, tag_ids string, change_time timestamp",
    )
    last = last_changes(changes)
    after = apply_changes(profile, last)
    assert rows(after, "uid", "tag_ids") == [(1, [320, 321]), (3, [330]), (4, [340])]
    synced = sync_index(build_index(profile), last)
    assert rows(synced, "tag_id", "uid") == rows(build_index(after), "tag_id", "uid")
    diff = change_diff(profile, last.select("uid", "tag_ids"))
    assert rows(diff, "uid", "added", "removed") == [(1, [321], []), (2, [], [319]), (4, [340], [])]


def test_ingest_tsv_field_counts(spark):
    ok = "\t".join(["7", "L", "ip", "t", "s", "10", "c", "ua", "r", "", ""])
    lines = spark.createDataFrame(
        [
            ("\t".join(["1"] * 10),),               # 10 fields
            (ok,),                                  # 11, last field empty
            (ok,),                                  # repeated line
            ("\t".join(["7"] + ["x"] * 11),),       # 12 fields with a valid id
            ("",),
            ("7\tL\tip\tt\ts\t10\tc\tua\tr\tu\t2026-06-30 00:00:00\r",),
        ],
        "line string",
    )
    kept, rejects = ingest_tsv(lines)
    out = kept.collect()
    assert len(out) == 1 and out[0].id == "7"
    assert out[0].loc_url == "u" and out[0].log_time.endswith("\r")
    assert sorted(r.n_fields for r in rejects.collect()) == [1, 10, 12]


def test_catalog_checks(spark):
    t = dt.datetime(2026, 1, 1, tzinfo=UTC)
    cat = spark.createDataFrame(
        [
            (1, "biz", "inType=hbase\r\nhbaseTable=x\r\nselectFieldNames=id,a=b", 4, 0, t, t),
            (2, "a", "0-7", 5, 1, t, t),
            (3, "b", "7-9", 5, 1, t, t),
            (4, "c", "x", 5, 1, t, t),
            (5, "d", "x", 5, 1, t, t),
            (6, "e", "1", 5, 99, t, t),
            (7, "biz2", "hbaseTable=y", 4, 0, t, t),
        ],
        "id bigint, name string, rule string, level int, pid bigint, ctime timestamp, utime timestamp",
    )
    got = rows(catalog_rule_check(cat), "tag_id", "problem")
    assert got == [(2, "overlap"), (3, "overlap"), (4, "duplicate_rule"), (5, "duplicate_rule"),
                   (6, "orphan"), (7, "no_source")]
    specs = {(r.tag_id, r.spec_key): (r.spec_value, r.in_type) for r in parse_source_specs(cat).collect()}
    assert specs[(1, "selectFieldNames")] == ("id,a=b", "hbase")
    assert specs[(7, "hbaseTable")] == ("y", None)


def test_cells_sync_and_upsert(spark):
    t1 = dt.datetime(2026, 1, 1, tzinfo=UTC)
    t2 = dt.datetime(2026, 2, 1, tzinfo=UTC)
    members = spark.createDataFrame(
        [(1, "ann", " 2", "0.00", t1), (2, "bob", None, "57.36", t1)],
        "id bigint, username string, gender string, m string, modified timestamp",
    ).withColumn("money", F.col("m").cast("decimal(12,2)")).drop("m")
    cells = {(r.row_key, r.qualifier): r.value for r in to_cells(members, "id").collect()}
    assert cells[("1", "money")] == "0.00" and cells[("1", "gender")] == " 2"
    assert cells[("1", "modified")] == "2026-01-01 00:00:00" and ("2", "gender") not in cells
    updates = spark.createDataFrame(
        [(1, "  ", "1", t2), (1, "zed", "2", t2), (3, "new", None, t1), (None, "x", "1", t2)],
        "id bigint, username string, gender string, modified timestamp",
    )
    synced = {(r.row_key, r.qualifier): r.value for r in sync_cells(to_cells(members, "id"), updates).collect()}
    assert synced[("1", "username")] == "zed" and synced[("1", "gender")] == "2"
    assert synced[("3", "username")] == "new" and ("3", "gender") not in synced
    assert synced[("2", "username")] == "bob"
    accepted = updates.where(F.col("id").isNotNull())
    up = {r.id: r for r in upsert(members, accepted).collect()}
    assert up[1].username == "zed" and up[1].gender == "2" and up[1].money is not None
    assert up[3].username == "new" and up[3].money is None
    again = {r.id: r for r in upsert(upsert(members, accepted), accepted).collect()}
    assert again == up


def test_cluster_crosstab_and_coverage(spark):
    from tagspark.operators.ml import cluster_crosstab
    from tagspark.operators.profiles import delete_users, tag_coverage

    df = spark.createDataFrame([(1.0, 0), (1.0, 0), (2.0, 1), (2.0, 0)], "label double, cluster int")
    assert rows(cluster_crosstab(df), "label", "cluster", "rows") == [(1.0, 0, 2), (2.0, 0, 1), (2.0, 1, 1)]
    t = dt.datetime(2026, 1, 1, tzinfo=UTC)
    cat = spark.createDataFrame(
        [(318, "gender", None, 4, 312, t, t), (319, "male", "1", 5, 318, t, t), (320, "female", "2", 5, 318, t, t),
         (322, "student", "1", 5, 321, t, t)],
        "id bigint, name string, rule string, level int, pid bigint, ctime timestamp, utime timestamp",
    )
    profile = spark.createDataFrame([(1, [319, 322]), (2, [319]), (3, [])], "uid bigint, tag_ids array<bigint>")
    assert rows(tag_coverage(profile, cat, pid=318), "tag_id", "users") == [(319, 2), (320, 0)]
    assert rows(delete_users(profile, any_of=[322]), "uid") == [(2,), (3,)]


def test_loader_errors_and_fields(spark, sf001):
    from tagspark.sources.loader import load_source

    with pytest.raises(ValueError):
        load_source(spark, sf001, {"inType": "ftp", "selectFieldNames": "id"}, "2026-07-01")
    with pytest.raises(FileNotFoundError):
        load_source(spark, sf001, {"inType": "HBase", "hbaseTable": "no_such_table"}, "2026-07-01")
    spec = {"inType": "hbase", "hbaseTable": "shop_orders", "selectFieldNames": "memberid,paymentcode",
            "whereFieldNames": "modified#day#30", "whereConditions": "orderstatus[eq]5"}
    df = load_source(spark, sf001, spec, "2026-07-01", with_key=True)
    assert df.columns == ["id", "memberid", "paymentcode"]
    assert df.count() <= load_source(spark, sf001, {**spec, "whereConditions": ""}, "2026-07-01").count()


def test_buyer_order_metrics_equal_separate_metrics(spark, sf001):
    from tagspark.operators.metrics import buyer_order_metrics, rfm_metrics

    orders = spark.read.parquet(f"{sf001}/shop_orders.parquet")
    fused = buyer_order_metrics(orders, "2026-07-01")
    cols = {
        ("uid", "last_finish", "days"): days_since_last(orders, "2026-07-01"),
        ("uid", "recency", "frequency", "monetary"): rfm_metrics(orders, "2026-07-01"),
        ("uid", "ton", "tdon", "tda", "tra", "psm"): psm_metrics(orders),
    }
    for names, separate in cols.items():
        assert rows(fused, *names) == rows(separate, *names)


def test_match_tags_many_equals_single_matches(spark):
    from tagspark.operators.matching import match_tags_many

    members = spark.createDataFrame(
        [(1, "1", "3"), (2, " 2", "5"), (3, None, "7"), (4, "2", None)], "id bigint, gender string, job string"
    )
    rules = spark.createDataFrame(
        [(318, 319, "1"), (318, 320, "2")] + [(321, 322 + i, str(i + 1)) for i in range(6)],
        "family bigint, tag_id bigint, rule string",
    )
    many = rows(match_tags_many(members, "id", {318: "gender", 321: "job"}, rules), "uid", "tag_id", "family")
    single = []
    for fam, field in ((318, "gender"), (321, "job")):
        fam_rules = rules.where(F.col("family") == fam)
        single += [(u, t, fam) for u, t in rows(match_tag(members, "id", field, fam_rules), "uid", "tag_id")]
    assert many == sorted(single) == [(1, 319, 318), (1, 324, 321), (2, 326, 321), (4, 320, 318)]


def test_sync_cells_twice_is_stable(spark, sf001):
    members = spark.read.parquet(f"{sf001}/members.parquet")
    updates = spark.read.parquet(f"{sf001}/member_updates.parquet")
    once = sync_cells(to_cells(members, "id"), updates)
    twice = sync_cells(once, updates)
    assert rows(once, "row_key", "qualifier", "value") == rows(twice, "row_key", "qualifier", "value")


def test_ingest_from_text_files(spark, sf001, tmp_path):
    from tagspark.plans.jobs import ingest_access_logs, ingest_log_files

    lines = spark.read.parquet(f"{sf001}/log_lines.parquet")
    text_dir = str(tmp_path / "logs")
    lines.write.text(text_dir)
    from_text = ingest_log_files(spark, text_dir, str(tmp_path / "out"))
    from_table = ingest_access_logs(spark, sf001)
    assert rows(from_text, "id", "log_time") == rows(from_table, "id", "log_time")


def test_shared_views_give_the_same_metrics_and_ratings(spark, sf001):
    from tagspark.operators.metrics import distinct_views, rfe_metrics, rfe_metrics_from_views
    from tagspark.plans.jobs import view_ratings

    logs = spark.read.parquet(f"{sf001}/access_logs.parquet")
    views = distinct_views(logs)
    assert rows(rfe_metrics_from_views(views, "2026-07-01"), "uid", "recency", "frequency", "engagements") == \
        rows(rfe_metrics(logs, "2026-07-01"), "uid", "recency", "frequency", "engagements")
    assert rows(view_ratings(logs, views), "uid", "item_id", "rating") == rows(view_ratings(logs), "uid", "item_id", "rating")


def test_snapshots_take_the_newest_committed_version(spark, tmp_path):
    from tagspark.sources.snapshots import complete_versions, latest_snapshot, read_latest, write_snapshot

    base = str(tmp_path / "table")
    assert latest_snapshot(spark, base) is None and read_latest(spark, base) is None
    first = write_snapshot(spark.createDataFrame([(1,)], "x int"), base)
    second = write_snapshot(spark.createDataFrame([(2,)], "x int"), base)
    # a version folder without the commit marker, as a failed write leaves it
    (tmp_path / "table" / "v999999999999999-broken").mkdir()
    assert latest_snapshot(spark, base) == second
    assert [r.x for r in read_latest(spark, base).collect()] == [2]
    assert len(complete_versions(spark, base)) == 2 and first < second


def test_loader_reads_every_source_kind(spark, tmp_path):
    import uuid

    from tagspark.sources.loader import load_source
    from tagspark.sources.text import write_delimited

    t1 = dt.datetime(2026, 6, 20, tzinfo=UTC)
    t0 = dt.datetime(2025, 1, 1, tzinfo=UTC)
    # made-up member rows for the test
    df = spark.createDataFrame([(1, "2", t1), (2, " 1", t0)], "id bigint, gender string, modified timestamp")
    lookback = {"selectFieldNames": "id,gender", "whereFieldNames": "modified#day#30"}

    name = f"members_{uuid.uuid4().hex[:8]}"
    df.write.option("path", str(tmp_path / "wh")).saveAsTable(name)
    hive = load_source(spark, "unused", {"inType": "hive", "hiveTable": name, **lookback}, "2026-07-01")
    assert rows(hive, "id", "gender") == [(1, "2")]

    text = write_delimited(df, str(tmp_path / "tsv"), "\t")
    hdfs = load_source(spark, "unused", {"inType": "hdfs", "inPath": text, "sperator": "\t",
                                         "selectFieldNames": "id,gender"}, "2026-07-01")
    assert rows(hdfs, "id", "gender") == [("1", "2"), ("2", " 1")]

    url = f"jdbc:derby:memory:t{uuid.uuid4().hex[:8]};create=true"
    driver = "org.apache.derby.iapi.jdbc.AutoloadedDriver"
    df.write.format("jdbc").option("url", url).option("dbtable", "M").option("driver", driver).save()
    mysql = load_source(spark, "unused", {"inType": "MySQL", "url": url, "driver": driver,
                                          "sql": 'SELECT "id", "gender" FROM M WHERE "id" = 2',
                                          "selectFieldNames": "id,gender"}, "2026-07-01")
    assert rows(mysql, "id", "gender") == [(2, " 1")]


def test_ingest_with_rejects_only(spark, tmp_path):
    from tagspark.plans.jobs import ingest_lines

    lines = spark.createDataFrame([("too few fields",), ("",)], "line string")
    assert ingest_lines(spark, lines, str(tmp_path)).count() == 0


def test_index_without_postings(spark, tmp_path):
    from tagspark.plans.jobs import write_index
    from tagspark.streaming.index_stream import read_index

    path = write_index(spark.createDataFrame([], "tag_id bigint, uid bigint"), str(tmp_path / "index"))
    assert read_index(spark, path).count() == 0


def test_held_out_rows_depend_on_their_id_alone(spark):
    from tagspark.plans.models import with_holdout

    few, many = (
        {r.id for r in with_holdout(spark.range(n), "id").where("in_test").collect()} for n in (500, 5000)
    )
    assert few == {i for i in many if i < 500} and 0.17 < len(many) / 5000 < 0.23


def test_change_stream_reads_a_folder_of_files(spark, sf0001, tmp_path):
    from tagspark.streaming.index_stream import run_index_stream

    profile = spark.createDataFrame([(1, [319])], "uid bigint, tag_ids array<bigint>")
    changes = spark.read.parquet(f"{sf0001}/profile_changes.parquet")
    changes.repartition(3).write.parquet(str(tmp_path / "in" / "profile_changes.parquet"))
    changes.write.parquet(str(tmp_path / "one"))
    found = [
        run_index_stream(spark, profile, str(tmp_path / folder), str(tmp_path / f"state-{folder}"), glob).collect()
        for folder, glob in (("in", "profile_changes*.parquet"), ("one", None))
    ]
    assert sorted(found[0]) == sorted(found[1]) and len(found[0]) > 1


def test_database_spec_with_partition_column_is_read_in_ranges(spark, monkeypatch):
    from tagspark.sources import loader

    asked = []
    monkeypatch.setattr(loader, "read_jdbc", lambda spark, url, **how: asked.append(how))
    # made-up database settings for the test
    spec = {"inType": "mysql", "url": "jdbc:x", "sql": "select id from members", "user": "reader"}
    loader.read_source(spark, "", spec)
    loader.read_source(spark, "", spec | {"partitionColumn": "id", "numPartitions": "8"})
    assert asked == [
        {"query": "select id from members", "user": "reader"},
        {"table": "(select id from members) source", "partition_column": "id", "num_partitions": 8, "user": "reader"},
    ]


def test_nearest_centre_names_each_distance_once(spark):
    centres = [[float(j), float(j % 3)] for j in range(8)]
    # a squared difference names the centre's value twice
    text = str(nearest_centre(["a", "b"], [[c[0] + 0.125, c[1]] for c in centres]))
    assert text.count("7.125") == 2
    points = [(5.2, 1.9), (0.0, 0.0), (0.5, 0.5), (None, 1.0), (2.0, None), (7.0, 9.0)]
    got = spark.createDataFrame(points, "a double, b double").select(nearest_centre(["a", "b"], centres)).collect()
    # (0.5, 0.5) is as near to the first centre as to the second
    assert [r[0] for r in got] == [5, 0, 0, None, None, 5]
