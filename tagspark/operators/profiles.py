"""Profiles (one sorted tag list per user) and the tag-to-user posting index.

A profile row is (uid, tag_ids array<bigint>), distinct and ascending.  The
index is (tag_id, uid), one row per posting; it is written partitioned by
tag_id so an audience query reads only the tags it names.

Merges join per-user tables on uid, which is unique on both sides after the
per-user aggregation, so no key can be hot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagspark.functions.tags import empty_ids, ids_literal, join_tag_list, parse_tag_list

VALID_OPS = ("put", "delete")


def parse_profiles(raw: DataFrame, uid: str = "user_id", tags: str = "tag_ids") -> DataFrame:
    """Stored comma-joined profiles -> (uid, tag_ids array<bigint>)."""
    return raw.select(F.col(uid).alias("uid"), parse_tag_list(F.col(tags)).alias("tag_ids"))


def export_profiles(profile: DataFrame) -> DataFrame:
    """(user_id, tag_ids string) in the stored exchange form: '319,322', or ''."""
    return profile.select(
        F.col("uid").alias("user_id"),
        join_tag_list(F.coalesce(F.col("tag_ids"), empty_ids())).alias("tag_ids"),
    )


def _assigned_per_user(assigned: DataFrame) -> DataFrame:
    cols = ["uid", "tag_id"] + (["family"] if "family" in assigned.columns else [])
    a = assigned.select(*cols).where(F.col("tag_id").isNotNull())
    aggs = [F.collect_set(F.col("tag_id").cast("bigint")).alias("_new")]
    if "family" in cols:
        aggs.append(F.collect_set(F.col("family").cast("bigint")).alias("_fams"))
    return a.groupBy("uid").agg(*aggs)


def merge_append(profile: DataFrame, assigned: DataFrame) -> DataFrame:
    """Add assigned tags to the profile; nothing is removed.

    One row per user in either input; new users get their assigned tags.
    Idempotent: merging the same assignments again changes nothing.
    """
    new = _assigned_per_user(assigned)
    joined = profile.select("uid", F.col("tag_ids").alias("_old")).join(new, "uid", "full_outer")
    merged = F.array_sort(
        F.array_distinct(F.array_union(F.coalesce("_old", empty_ids()), F.coalesce("_new", empty_ids())))
    )
    return joined.select(
        "uid",
        F.when(F.col("_new").isNull(), F.col("_old")).otherwise(merged).alias("tag_ids"),
    )


def _families_map(families: dict[int, list[int]]) -> Column:
    items = []
    for fam, ids in sorted(families.items()):
        items += [F.lit(int(fam)).cast("bigint"), ids_literal(ids)]
    return F.create_map(*items)


def merge_replace(
    profile: DataFrame,
    assigned: DataFrame,
    families: dict[int, list[int]],
) -> DataFrame:
    """For each assigned user, drop every old tag of the families that assigned
    them, then add the assigned tags; unassigned users keep their list as is.

    ``assigned`` has uid, tag_id and family (the business tag id); when it has
    no family column there must be exactly one family in ``families``.
    ``families`` maps a business tag to its value-tag ids (from the catalog).
    """
    if "family" not in assigned.columns:
        if len(families) != 1:
            raise ValueError("assignments without a family column need exactly one family")
        assigned = assigned.withColumn("family", F.lit(next(iter(families))).cast("bigint"))
    new = _assigned_per_user(assigned)
    fam_map = _families_map(families)
    removed = F.flatten(
        F.transform(F.col("_fams"), lambda f: F.coalesce(F.element_at(fam_map, f), empty_ids()))
    )
    joined = profile.select("uid", F.col("tag_ids").alias("_old")).join(new, "uid", "full_outer")
    kept = F.array_except(F.coalesce(F.col("_old"), empty_ids()), removed)
    merged = F.array_sort(F.array_distinct(F.array_union(kept, F.col("_new"))))
    return joined.select(
        "uid",
        F.when(F.col("_new").isNull(), F.col("_old")).otherwise(merged).alias("tag_ids"),
    )


def build_index(profile: DataFrame) -> DataFrame:
    """Posting index (tag_id, uid): one row per distinct tag in a user's list."""
    return profile.select(
        F.explode(F.array_distinct("tag_ids")).alias("tag_id"), "uid"
    ).where(F.col("tag_id").isNotNull())


def last_changes(changes: DataFrame) -> DataFrame:
    """The change that counts per user: highest seq among put/delete rows.

    op compares case-insensitively after trimming; other ops are ignored.
    Returns uid, seq, op ('put'/'delete') and tag_ids (parsed; [] for deletes).
    A max over a struct keeps this a map-side-combined aggregation even for a
    user that changes very often.
    """
    op = F.lower(F.trim(F.col("op")))
    valid = changes.select(
        F.col("user_id").alias("uid"), "seq", op.alias("op"), F.col("tag_ids").alias("_raw")
    ).where(F.col("op").isin(*VALID_OPS))
    last = valid.groupBy("uid").agg(
        F.max(F.struct("seq", "op", "_raw")).alias("_c")
    )
    return last.select(
        "uid",
        F.col("_c.seq").alias("seq"),
        F.col("_c.op").alias("op"),
        F.when(F.col("_c.op") == "put", parse_tag_list(F.col("_c._raw")))
        .otherwise(empty_ids())
        .alias("tag_ids"),
    )


def apply_changes(profile: DataFrame, changes_last: DataFrame) -> DataFrame:
    """Profiles after the last change per user: a put replaces the list, a
    delete removes the user."""
    untouched = profile.join(changes_last.select("uid"), "uid", "left_anti")
    puts = changes_last.where(F.col("op") == "put").select("uid", "tag_ids")
    return untouched.select("uid", "tag_ids").unionByName(puts)


def sync_index(index: DataFrame, changes_last: DataFrame) -> DataFrame:
    """Index after the changes: the changed users' postings are replaced by
    their put's tags (none for a delete); everyone else keeps theirs."""
    kept = index.join(changes_last.select("uid"), "uid", "left_anti").select("tag_id", "uid")
    puts = build_index(changes_last.where(F.col("op") == "put").select("uid", "tag_ids"))
    return kept.unionByName(puts.select("tag_id", "uid"))


def change_moves(index: DataFrame, changes_last: DataFrame) -> DataFrame:
    """(tag_id, uid, gained): the postings that the changes add to the index or
    take from it.  A posting that a user keeps is no move."""
    held = index.join(changes_last.select("uid"), "uid", "left_semi").select("tag_id", "uid", F.lit(-1).alias("_by"))
    puts = build_index(changes_last.where(F.col("op") == "put").select("uid", "tag_ids"))
    both = held.unionByName(puts.withColumn("_by", F.lit(1))).groupBy("tag_id", "uid").agg(F.sum("_by").alias("_by"))
    return both.where("_by <> 0").select("tag_id", "uid", (F.col("_by") > 0).alias("gained"))


def audience_filter(all_of=(), any_of=(), none_of=()) -> Column:
    """Predicate over a profile's tag_ids for an all-of / any-of / none-of query."""
    tags = F.coalesce(F.col("tag_ids"), empty_ids())
    pred = F.lit(True)
    if all_of:
        pred = pred & (F.size(F.array_except(ids_literal(all_of), tags)) == 0)
    if any_of:
        pred = pred & (F.size(F.array_intersect(tags, ids_literal(any_of))) > 0)
    if none_of:
        pred = pred & (F.size(F.array_intersect(tags, ids_literal(none_of))) == 0)
    return pred


def audience(profile: DataFrame, all_of=(), any_of=(), none_of=()) -> DataFrame:
    """Users whose tags satisfy the query (read from the profile)."""
    return profile.where(audience_filter(all_of, any_of, none_of)).select("uid")


def audience_from_index(index: DataFrame, all_of=(), any_of=(), none_of=()) -> DataFrame:
    """The same query on the posting index; reads only the named tags' postings.

    Needs a non-empty all_of or any_of: users without postings are not in the
    index, so a purely negative query must run on the profile.
    """
    all_of, any_of, none_of = set(all_of), set(any_of), set(none_of)
    if not all_of and not any_of:
        raise ValueError("an index query needs all_of or any_of; use the profile")
    wanted = sorted(all_of | any_of | none_of)
    hits = index.where(F.col("tag_id").isin(wanted)).groupBy("uid").agg(
        F.count_distinct(F.when(F.col("tag_id").isin(sorted(all_of) or [-1]), F.col("tag_id"))).alias("_all"),
        F.max(F.col("tag_id").isin(sorted(any_of) or [-1])).alias("_any"),
        F.max(F.col("tag_id").isin(sorted(none_of) or [-1])).alias("_none"),
    )
    pred = (F.col("_all") == len(all_of)) & ~F.col("_none")
    if any_of:
        pred = pred & F.col("_any")
    return hits.where(pred).select("uid")


def tag_coverage(profile: DataFrame, catalog: DataFrame, pid: int | None = None,
                 level: int | None = 5) -> DataFrame:
    """Users per catalog tag (0 when unused): tag_id, name, pid, users.

    Lists the tags under parent ``pid`` and/or at ``level`` (level-5 value
    tags by default).

    A profile has one row per user and build_index one posting per (tag,
    user), so a plain count (a few partial rows per task) is the user count;
    no (tag, user) pairs cross the shuffle."""
    counts = build_index(profile).groupBy("tag_id").agg(F.count("*").alias("users"))
    tags = catalog
    if level is not None:
        tags = tags.where(F.col("level") == level)
    if pid is not None:
        tags = tags.where(F.col("pid") == pid)
    tags = tags.select(F.col("id").alias("tag_id"), "name", "pid")
    return tags.join(counts, "tag_id", "left").select(
        "tag_id", "name", "pid", F.coalesce("users", F.lit(0)).cast("bigint").alias("users")
    )


def approx_tag_coverage(index: DataFrame, catalog: DataFrame, log_registers: int = 16) -> DataFrame:
    """Estimated users per level-5 tag from the index.

    One pass keeps a HyperLogLog sketch of each tag's users, combined inside
    each task, so no postings are shuffled.  2^16 registers hold the relative
    error near 0.4 percent at any size.  Duplicate postings do not count."""
    per_tag = index.groupBy("tag_id").agg(F.hll_sketch_estimate(F.hll_sketch_agg("uid", log_registers)).alias("_est"))
    tags = catalog.where(F.col("level") == 5).select(F.col("id").alias("tag_id"))
    return tags.join(per_tag, "tag_id", "left").select("tag_id", F.coalesce("_est", F.lit(0)).cast("double").alias("users_est"))


def delete_users(profile: DataFrame, users: DataFrame | None = None, all_of=(), any_of=(),
                 none_of=()) -> DataFrame:
    """Profiles minus the given users (a uid column), or minus the users an
    audience query selects when no users are given."""
    if users is not None:
        return profile.join(users.select("uid"), "uid", "left_anti")
    if not (all_of or any_of or none_of):
        raise ValueError("give users or an audience query")
    return profile.where(~audience_filter(all_of, any_of, none_of))


def change_diff(before: DataFrame, after_changed: DataFrame) -> DataFrame:
    """Per changed user: tags gained and lost.  ``after_changed`` has one row per
    changed user (uid, tag_ids), [] for a delete."""
    b = before.select("uid", F.col("tag_ids").alias("_b"))
    a = after_changed.select("uid", F.col("tag_ids").alias("_a"))
    j = a.join(b, "uid", "left")
    bb = F.coalesce(F.col("_b"), empty_ids())
    aa = F.coalesce(F.col("_a"), empty_ids())
    out = j.select(
        "uid",
        F.array_sort(F.array_except(aa, bb)).alias("added"),
        F.array_sort(F.array_except(bb, aa)).alias("removed"),
    )
    return out.where((F.size("added") > 0) | (F.size("removed") > 0))


def changed_profiles(before: DataFrame, after: DataFrame) -> DataFrame:
    """(uid, old, new): users whose list differs between two states of the
    profiles.  ``old`` is NULL without a profile before, ``new`` without one after."""
    old = before.where("uid is not null").select("uid", F.coalesce("tag_ids", empty_ids()).alias("old"))
    new = after.where("uid is not null").select("uid", F.coalesce("tag_ids", empty_ids()).alias("new"))
    return old.join(new, "uid", "full_outer").where(~F.col("old").eqNullSafe(F.col("new")))


def change_rows(changed: DataFrame, after_seq: int) -> DataFrame:
    """Change-feed rows of ``changed_profiles``: a put with the whole new list, or
    a delete.

    ``seq`` counts up from ``after_seq`` + 1 without gaps.  Every partition numbers
    its own rows, from where the partitions before it end; so ``changed`` must be
    checkpointed or read from files, to have the same partitions each time."""
    now = F.current_timestamp()
    placed = changed.select(
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)).alias("_row"),
        F.col("uid").alias("user_id"),
        F.when(F.col("new").isNull(), "delete").otherwise("put").alias("op"),
        join_tag_list(F.col("new")).alias("tag_ids"),
    )
    sizes = placed.groupBy("_part").count().orderBy("_part").collect()
    starts, total = [], after_seq + 1
    for r in sizes:
        starts.append((r["_part"], total))
        total += r["count"]
    # one row for each partition
    first = F.broadcast(changed.sparkSession.createDataFrame(starts, "_part int, _first bigint"))
    return placed.join(first, "_part").select(
        (F.col("_first") + F.col("_row")).alias("seq"), "user_id", "op", "tag_ids", now.alias("change_time"), now.alias("arrived_at")
    )


def posting_moves(changed: DataFrame) -> DataFrame:
    """(tag_id, uid, gained): the postings that ``changed_profiles`` add or remove."""
    old, new = F.coalesce("old", empty_ids()), F.coalesce("new", empty_ids())
    moves = F.concat(
        F.transform(F.array_except(new, old), lambda t: F.struct(t.alias("tag_id"), F.lit(True).alias("gained"))),
        F.transform(F.array_except(old, new), lambda t: F.struct(t.alias("tag_id"), F.lit(False).alias("gained"))),
    )
    return changed.select("uid", F.explode(moves).alias("m")).select("m.tag_id", "uid", "m.gained")


def tag_set_counts(profile: DataFrame, keep_ids=None) -> DataFrame:
    """Users per distinct tag list: (tags, users).

    Pair statistics work on distinct tag lists instead of users: the number of
    distinct lists is bounded by the catalog's combinations, not by users, and
    the count is a map-side-combined aggregation.  ``keep_ids`` (catalog ids,
    a bounded list) limits the lists to those ids.
    """
    tags = F.col("tag_ids")
    if keep_ids is not None:
        tags = F.array_intersect(tags, ids_literal(keep_ids))
    return profile.select(F.array_sort(F.array_distinct(tags)).alias("tags")).groupBy("tags").agg(
        F.count("*").alias("users")
    )
