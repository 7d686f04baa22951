"""Tag joins: exact-rule match, range match and cluster-rank match.

The rule side is always a family of catalog value tags, which is bounded by
the catalog (tens of rows), so it is broadcast after a row-count check and the
big side never shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagspark.sources.catalog import range_rules

# Largest rule table that is broadcast; above it Spark's own join choice rules.
MAX_BROADCAST_ROWS = 100_000


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Broadcast ``df`` only after checking it has at most ``max_rows`` rows."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def match_tag(
    df: DataFrame,
    uid: str,
    value: str | Column,
    children: DataFrame,
    on_unmatched: str = "drop",
    checked: bool = False,
) -> DataFrame:
    """(uid, tag_id) for each row whose value equals a value tag's rule as text.

    ``children`` has tag_id and rule.  ``on_unmatched``: 'drop' (no row),
    'null' (a NULL tag) or 'error' (raise if any row is unmatched).
    ``checked`` says the caller already bounded (and hinted) the rule table.
    """
    value_col = F.col(value) if isinstance(value, str) else value
    rows = df.select(F.col(uid).alias("uid"), value_col.cast("string").alias("_value"))
    rules = children.select(F.col("tag_id").cast("bigint").alias("tag_id"), F.col("rule").alias("_value"))
    rules = F.broadcast(rules) if checked else bounded_broadcast(rules)
    how = "inner" if on_unmatched == "drop" else "left"
    out = rows.join(rules, "_value", how)
    if on_unmatched == "error":
        bad = out.where(F.col("tag_id").isNull()).limit(1).collect()
        if bad:
            raise ValueError(f"value {bad[0]['_value']!r} matches no rule")
    return out.select("uid", "tag_id")


def match_tags_many(df: DataFrame, uid: str, fields: dict[int, str], rules: DataFrame) -> DataFrame:
    """Several exact-code models over one table in one pass.

    ``fields`` maps a business tag to the column its rules match; ``rules``
    holds (family, tag_id, rule) for all of them (bounded by the catalog).
    The row is unpivoted to (uid, family, value) and joined once against the
    broadcast rules on (family, value), so the table is scanned once however
    many families are tagged.  Returns (uid, tag_id, family).
    """
    ids = sorted(fields)
    stacked = df.select(
        F.col(uid).alias("uid"),
        F.explode(F.array(*[
            F.struct(F.lit(f).cast("bigint").alias("family"), F.col(fields[f]).cast("string").alias("_value"))
            for f in ids
        ])).alias("_c"),
    ).select("uid", "_c.family", "_c._value").where(F.col("_value").isNotNull())
    r = F.broadcast(rules.select(
        F.col("family").cast("bigint").alias("family"), F.col("tag_id").cast("bigint").alias("tag_id"),
        F.col("rule").alias("_value"),
    ))
    return stacked.join(r, ["family", "_value"]).select("uid", "tag_id", "family")


def check_no_overlap(ranges: DataFrame) -> None:
    """Raise when two closed ranges of one family meet (a few rows collected)."""
    rows = sorted((r["lo"], r["hi"], r["tag_id"]) for r in ranges.collect())
    for (lo1, hi1, t1), (lo2, hi2, t2) in zip(rows, rows[1:]):
        if lo2 <= hi1:
            raise ValueError(f"rules of tags {t1} and {t2} overlap")


def range_tag(
    df: DataFrame,
    uid: str,
    value: str | Column,
    children: DataFrame,
    reject_overlap: bool = True,
    checked: bool = False,
) -> DataFrame:
    """(uid, tag_id) for each row and range rule with lo <= value <= hi.

    Rows in no range give nothing; overlapping rules (when allowed) give a row
    per range.  The ranges are broadcast, so the join is a broadcast
    nested-loop join that streams the big side once.
    """
    ranges = range_rules(children)
    if reject_overlap:
        check_no_overlap(ranges)
    value_col = F.col(value) if isinstance(value, str) else value
    rows = df.select(F.col(uid).alias("uid"), value_col.alias("_value")).where(
        F.col("_value").isNotNull()
    )
    rules = F.broadcast(ranges) if checked else bounded_broadcast(ranges)
    return rows.join(
        rules, (F.col("_value") >= F.col("lo")) & (F.col("_value") <= F.col("hi"))
    ).select("uid", F.col("tag_id").cast("bigint").alias("tag_id"))
