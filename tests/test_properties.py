"""Properties checked against brute-force Python versions on generated rows."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tagspark.functions.tags import parse_tag_list
from tagspark.operators.profiles import build_index, last_changes, merge_replace, sync_index
from tagspark.sources.catalog import catalog_rule_check

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 1, 1, tzinfo=UTC)

ranges = st.lists(
    st.tuples(st.integers(-20, 40), st.integers(0, 15), st.integers(1, 3)), min_size=1, max_size=8
)


@settings(max_examples=20, deadline=None)
@given(ranges)
def test_overlap_matches_all_pairs(spark, items):
    rows = [(1, "biz", "inType=hbase", 4, 0, T0, T0), (2, "biz2", "inType=hbase", 4, 0, T0, T0),
            (3, "biz3", "inType=hbase", 4, 0, T0, T0)]
    spans = []
    for i, (lo, width, parent) in enumerate(items):
        tag = 100 + i
        rows.append((tag, f"t{i}", f"{lo}-{lo + width}", 5, parent, T0, T0))
        spans.append((tag, lo, lo + width, parent))
    cat = spark.createDataFrame(
        rows, "id bigint, name string, rule string, level int, pid bigint, ctime timestamp, utime timestamp"
    )
    got = {r.tag_id for r in catalog_rule_check(cat).where("problem = 'overlap'").collect()}
    want = {
        a for a, lo1, hi1, p1 in spans
        for b, lo2, hi2, p2 in spans
        if a != b and p1 == p2 and lo1 <= hi2 and lo2 <= hi1
    }
    assert got == want


tokens = st.lists(
    st.one_of(
        st.integers(-5, 400).map(str),
        st.sampled_from(["", " ", "abc", "1.5", " 7 ", "+3", "99999999999999999999", "0x1"]),
    ),
    max_size=8,
)


def _brute_parse(text):
    if text is None:
        return []
    out = set()
    for t in text.split(","):
        t = t.strip(" ")
        body = t[1:] if t[:1] in "+-" else t
        if body.isdigit() and body.isascii():
            v = int(t)
            if -(2**63) <= v < 2**63:
                out.add(v)
    return sorted(out)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.one_of(st.none(), tokens.map(",".join)), min_size=1, max_size=6))
def test_parse_tag_list_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_tag_list(F.col("t"))).collect()]
    assert got == [_brute_parse(t) for t in texts]


profiles = st.dictionaries(st.integers(1, 12), st.sets(st.integers(318, 325), max_size=4), max_size=8)
assigns = st.lists(st.tuples(st.integers(1, 14), st.sampled_from([319, 320])), max_size=10)


@settings(max_examples=15, deadline=None)
@given(profiles, assigns)
def test_merge_replace_matches_python_and_is_idempotent(spark, prof, assigned):
    family = {318: [319, 320]}
    p = spark.createDataFrame([(u, sorted(t)) for u, t in prof.items()], "uid bigint, tag_ids array<bigint>")
    a = spark.createDataFrame(assigned, "uid bigint, tag_id bigint")
    once = merge_replace(p, a, family)
    got = {r.uid: r.tag_ids for r in once.collect()}
    want = {u: sorted(t) for u, t in prof.items()}
    new = {}
    for u, t in assigned:
        new.setdefault(u, set()).add(t)
    for u, ts in new.items():
        want[u] = sorted((set(prof.get(u, set())) - {319, 320}) | ts)
    assert got == want
    twice = {r.uid: r.tag_ids for r in merge_replace(once, a, family).collect()}
    assert twice == got


changes = st.lists(
    st.tuples(st.integers(1, 40), st.integers(1, 6), st.sampled_from(["put", "delete", "PUT", " Delete", "noop"]),
              st.sets(st.integers(300, 305), max_size=3)),
    max_size=12,
)


@settings(max_examples=15, deadline=None)
@given(profiles, changes)
def test_sync_index_equals_rebuild(spark, prof, feed):
    p = spark.createDataFrame([(u, sorted(t)) for u, t in prof.items()], "uid bigint, tag_ids array<bigint>")
    rows = [(seq, uid, op, ",".join(map(str, sorted(t))) if "put" in op.lower() else None, T0)
            for seq, uid, op, t in feed]
    ch = spark.createDataFrame(rows, "seq bigint, user_id bigint, op string, tag_ids string, change_time timestamp")
    got = sorted(tuple(r) for r in sync_index(build_index(p), last_changes(ch)).collect())
    after = {u: set(t) for u, t in prof.items()}
    best = {}
    for seq, uid, op, t in feed:
        o = op.strip().lower()
        if o in ("put", "delete") and (uid not in best or seq >= best[uid][0]):
            if uid in best and seq == best[uid][0]:
                best[uid] = max(best[uid], (seq, o, tuple(sorted(t))))
            else:
                best[uid] = (seq, o, tuple(sorted(t)))
    for uid, (_, o, t) in best.items():
        if o == "put":
            after[uid] = set(t)
        else:
            after.pop(uid, None)
    want = sorted((tag, u) for u, ts in after.items() for tag in ts)
    assert got == want


url_parts = st.lists(
    st.sampled_from(["/product/", ".html", "/Product/", "7", "007", "+4", "-2", "x", " ", "?q=", "2147483648",
                     "99", "/", "a.htm", "http://shop.example"]),
    max_size=7,
)


def _brute_product_id(url):
    if url is None:
        return None
    p, h = url.find("/product/"), url.find(".html")
    if p < 0 or h < p + len("/product/"):
        return None
    cand = url[p + len("/product/"):h]
    body = cand[1:] if cand[:1] in "+-" else cand
    if not (body.isdigit() and body.isascii()):
        return None
    v = int(cand)
    return v if -(2**31) <= v < 2**31 else None


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 5), st.integers(0, 1)), min_size=1, max_size=40))
def test_share_vote_matches_python(spark, lines):
    from tagspark.operators.metrics import share_vote

    df = spark.createDataFrame(lines, "uid bigint, label int")
    got = {r.uid: (r.lines, r.vote) for r in share_vote(df, "uid", "label").collect()}
    want = {}
    for uid in {u for u, _ in lines}:
        labels = [lab for u, lab in lines if u == uid]
        n0, n1 = labels.count(0), labels.count(1)
        vote = 0 if 5 * n0 >= 3 * len(labels) else 1 if 5 * n1 >= 3 * len(labels) else -1
        want[uid] = (len(labels), vote)
    assert got == want


@settings(max_examples=10, deadline=None)
@given(st.lists(st.one_of(st.none(), st.integers(-10, 500)), min_size=1, max_size=20))
def test_band_score_matches_python(spark, values):
    from tagspark.functions.bands import RFE_FREQUENCY_CUTS, RFE_RECENCY_CUTS, band_score

    df = spark.createDataFrame([(v,) for v in values], "v int")
    got = [tuple(r) for r in df.select(
        band_score(F.col("v"), RFE_FREQUENCY_CUTS), band_score(F.col("v"), RFE_RECENCY_CUTS, descending=True)
    ).collect()]

    def score(v, cuts, desc):
        if v is None:
            return None
        n = sum(v >= c for c in cuts)
        return 5 - n if desc else 1 + n

    assert got == [(score(v, RFE_FREQUENCY_CUTS, False), score(v, RFE_RECENCY_CUTS, True)) for v in values]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 30), st.integers(1, 4),
                          st.sampled_from(["card", "bank", " Card", "cod", None])), min_size=1, max_size=40))
def test_most_frequent_matches_python(spark, orders):
    from tagspark.operators.metrics import most_frequent

    # an order id keeps one buyer and code, as redelivered copies do
    first = {}
    for oid, uid, code in orders:
        first.setdefault(oid, (uid, code))
    rows_ = [(oid, *first[oid]) for oid, _, _ in orders]
    df = spark.createDataFrame(rows_, "id bigint, memberid bigint, paymentcode string")
    got = {r.uid: (r.paymentcode, r.orders) for r in most_frequent(df, "memberid", "paymentcode", "id").collect()}
    want = {}
    for uid in {u for u, _ in first.values()}:
        counts = {}
        for oid, (u, code) in first.items():
            if u == uid:
                counts[code] = counts.get(code, 0) + 1
        best = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0] is None, (kv[0] or "").encode()))[0]
        want[uid] = best
    assert got == want
