"""The tag catalog: a five-level tree whose rules drive every tag model.

Levels 1-3 are categories, level 4 a *business tag* whose rule is a source
spec (one ``key=value`` per line), level 5 its *value tags* whose rule is an
exact code, a closed ``lo-hi`` range, or a cluster rank / vote outcome.

The catalog has tens to a few thousand rows of rules, so ``TagCatalog``
collects it once per run and serves specs, family ids and value-tag tables
from driver memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RANGE_RULE = r"^([+-]?[0-9]+)-([+-]?[0-9]+)$"


def tag_family(catalog: DataFrame, tag_id: int) -> DataFrame:
    """A business tag and its value tags: id, name, rule, level by level, id."""
    return (
        catalog.where((F.col("id") == tag_id) | (F.col("pid") == tag_id))
        .select("id", "name", "rule", "level")
        .orderBy("level", "id")
    )


def value_tags(catalog: DataFrame, tag_id: int) -> DataFrame:
    """Value tags (children) of a business tag: tag_id, name, rule."""
    return catalog.where(F.col("pid") == tag_id).select(
        F.col("id").alias("tag_id"), "name", "rule"
    )


def family_ids(catalog: DataFrame, tag_id: int) -> list[int]:
    """Ids of a business tag's value tags (a handful of catalog rows)."""
    return sorted(r[0] for r in value_tags(catalog, tag_id).select("tag_id").collect())


def range_rules(children: DataFrame) -> DataFrame:
    """Children whose rule is 'lo-hi' with lo and hi as bigint: tag_id, lo, hi."""
    rule = F.trim(F.col("rule"))
    return children.where(rule.rlike(RANGE_RULE)).select(
        "tag_id",
        F.regexp_extract(rule, RANGE_RULE, 1).cast("bigint").alias("lo"),
        F.regexp_extract(rule, RANGE_RULE, 2).cast("bigint").alias("hi"),
    )


def parse_source_specs(catalog: DataFrame) -> DataFrame:
    """Business-tag rules as (tag_id, spec_key, spec_value, in_type).

    Lines split at line feeds, a trailing carriage return dropped, blank lines
    skipped; a line splits at its first '='; a repeated key keeps its last
    line.  ``in_type`` is the lower-cased inType value, NULL when absent.
    """
    lines = catalog.where((F.col("level") == 4) & F.col("rule").isNotNull()).select(
        F.col("id").alias("tag_id"),
        F.posexplode(F.split(F.col("rule"), "\n")).alias("pos", "line"),
    )
    lines = lines.select(
        "tag_id", "pos", F.regexp_replace("line", "\r$", "").alias("line")
    ).where((F.trim("line") != "") & F.col("line").contains("="))
    parts = F.split(F.col("line"), "=", 2)
    kv = lines.select(
        "tag_id",
        "pos",
        F.trim(parts.getItem(0)).alias("spec_key"),
        F.trim(parts.getItem(1)).alias("spec_value"),
    )
    last = kv.groupBy("tag_id", "spec_key").agg(
        F.max_by("spec_value", "pos").alias("spec_value")
    )
    in_type = F.max(
        F.when(F.col("spec_key") == "inType", F.lower("spec_value"))
    ).over(Window.partitionBy("tag_id"))
    return last.select("tag_id", "spec_key", "spec_value", in_type.alias("in_type"))


def source_spec(catalog: DataFrame, tag_id: int) -> dict[str, str]:
    """One business tag's spec as a dict (a few rows collected)."""
    rows = (
        parse_source_specs(catalog.where(F.col("id") == tag_id))
        .select("spec_key", "spec_value")
        .collect()
    )
    if not rows:
        raise ValueError(f"business tag {tag_id} has no source spec in the catalog")
    return {r["spec_key"]: r["spec_value"] for r in rows}


def catalog_rule_check(catalog: DataFrame) -> DataFrame:
    """Catalog problems as (tag_id, problem).

    * ``orphan``: a level-5 tag whose pid is not a level-4 tag.
    * ``duplicate_rule``: a level-5 tag sharing its exact rule with a sibling.
    * ``overlap``: a level-5 'lo-hi' range that meets a sibling's range.
    * ``no_source``: a level-4 tag whose rule has no inType key.
    """
    leaves = catalog.where(F.col("level") == 5).select(
        F.col("id").alias("tag_id"), "pid", "rule"
    )
    business = catalog.where(F.col("level") == 4).select(F.col("id").alias("pid"))
    orphan = leaves.join(F.broadcast(business), "pid", "left_anti").select(
        "tag_id", F.lit("orphan").alias("problem")
    )
    # a rule text shared by two children of one parent
    same_rule = Window.partitionBy("pid", "rule")
    duplicate = (
        leaves.where(F.col("rule").isNotNull())
        .withColumn("_n", F.count("*").over(same_rule))
        .where(F.col("_n") > 1)
        .select("tag_id", F.lit("duplicate_rule").alias("problem"))
    )
    # sorted by lo within a parent, a range meets another one exactly when it
    # starts at or before the largest hi seen so far, or the next range starts
    # at or before its own hi - no pairs of siblings are formed
    ranges = range_rules(leaves).join(leaves.select("tag_id", "pid"), "tag_id")
    by_lo = Window.partitionBy("pid").orderBy("lo", "hi", "tag_id")
    before = by_lo.rowsBetween(Window.unboundedPreceding, -1)
    overlap = (
        ranges.withColumn("_max_hi_before", F.max("hi").over(before))
        .withColumn("_next_lo", F.lead("lo").over(by_lo))
        .where((F.col("lo") <= F.col("_max_hi_before")) | (F.col("_next_lo") <= F.col("hi")))
        .select("tag_id", F.lit("overlap").alias("problem"))
    )
    specs = parse_source_specs(catalog).where(F.col("spec_key") == "inType")
    no_source = (
        catalog.where(F.col("level") == 4)
        .select(F.col("id").alias("tag_id"))
        .join(specs.select("tag_id"), "tag_id", "left_anti")
        .select("tag_id", F.lit("no_source").alias("problem"))
    )
    return orphan.unionByName(duplicate).unionByName(overlap).unionByName(no_source)


def assert_catalog_usable(catalog: DataFrame) -> None:
    """Raise when the catalog has problems other than orphaned value tags."""
    bad = catalog_rule_check(catalog).where(F.col("problem") != "orphan").collect()
    if bad:
        listed = ", ".join(f"{r['tag_id']}:{r['problem']}" for r in bad)
        raise ValueError(f"tag catalog has problems: {listed}")


class TagCatalog:
    """The catalog's rules, read once for a whole run.

    These are rules, not data, so value-tag tables are small local relations
    whose size is known and are broadcast without a counting job.  ``df`` holds
    the same rows in one partition, where checks and look-ups need no shuffle.
    """

    def __init__(self, spark, catalog: DataFrame):
        self.spark = spark
        columns = catalog.select("id", "name", "rule", "level", "pid")
        self.rows = columns.collect()
        self.df = spark.createDataFrame(self.rows, columns.schema).coalesce(1)
        self.specs: dict[int, dict[str, str]] = {}
        for r in parse_source_specs(self.df).collect():
            self.specs.setdefault(r["tag_id"], {})[r["spec_key"]] = r["spec_value"]

    def check(self) -> None:
        """Raise when the catalog has problems other than orphaned value tags."""
        assert_catalog_usable(self.df)

    def families(self, tag_ids) -> list:
        """Rows (id, name, rule, level, pid) of the value tags of some business tags."""
        return [r for t in tag_ids for r in self.rows if r["pid"] == t]

    def spec(self, tag_id: int) -> dict[str, str]:
        """A business tag's source spec as a dict."""
        if tag_id not in self.specs:
            raise ValueError(f"business tag {tag_id} has no source spec in the catalog")
        return self.specs[tag_id]

    def family_ids(self, tag_id: int) -> list[int]:
        return sorted(r["id"] for r in self.families([tag_id]))

    def family_rules(self, tag_ids) -> DataFrame:
        """(family, tag_id, rule) of several business tags (a local relation)."""
        rows = [(r["pid"], r["id"], r["rule"]) for r in self.families(sorted(set(tag_ids)))]
        return self.spark.createDataFrame(rows, "family bigint, tag_id bigint, rule string")

    def children(self, tag_id: int) -> DataFrame:
        """Value tags of a business tag (tag_id, name, rule), broadcast-hinted:
        their row count is known on the driver."""
        rows = [(r["id"], r["name"], r["rule"]) for r in self.families([tag_id])]
        local = self.spark.createDataFrame(rows, "tag_id bigint, name string, rule string")
        return F.broadcast(local)
