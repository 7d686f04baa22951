"""The nightly refresh: members, tags, profiles, change rows and tag index in one publication.

A publication has a version name.  Its change rows and its tag index are written
first, and a manifest under that name says where they are; the profile snapshot of
that name is written last.  Readers start from the newest committed profile
snapshot, so its commit makes all of them visible together, and a refresh that
fails at any step leaves the last publication as it was.  What it wrote until then
stays behind, and nobody reads it.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagspark.functions.tags import empty_ids
from tagspark.operators.profiles import audience, audience_from_index, build_index, change_rows, changed_profiles, merge_replace, posting_moves
from tagspark.operators.store import NON_BLANK, latest_text
from tagspark.plans.batch import RULE_AND_STATISTICS, merged_assignments
from tagspark.plans.jobs import DEFAULT_AS_OF, catalog, output_root, publish_profile, stored_profile
from tagspark.session import checkpointed
from tagspark.sources.catalog import TagCatalog
from tagspark.sources.index_store import (
    Manifest,
    move_postings,
    read_manifest,
    read_postings,
    write_manifest,
    write_postings,
)
from tagspark.sources.profile_store import read_profile_version
from tagspark.sources.snapshots import latest_snapshot, list_dirs, next_version_name, path_exists, write_snapshot
from tagspark.sources.tables import read_table, table_path


def _plain(version: str) -> str:
    """A snapshot's version name without its bucket count."""
    return re.sub(r"-b\d+$", "", version.split("/")[-1])


def _published_index(spark: SparkSession, root: str) -> tuple[str | None, Manifest]:
    """The newest profile snapshot that has an index, and the index's manifest."""
    for version in reversed(list_dirs(spark, f"{root}/profiles")):
        if path_exists(spark, f"{root}/profiles/{version}/_SUCCESS"):
            manifest = read_manifest(spark, f"{root}/index/manifests/{_plain(version)}")
            if manifest is not None:
                return f"{root}/profiles/{version}", manifest
    return None, Manifest()


def _last_seq(spark: SparkSession, data_dir: str, manifest: Manifest) -> int:
    """The highest number of any change so far, in the change table or a publication."""
    highest = manifest.last_seq
    if path_exists(spark, table_path(data_dir, "profile_changes")):
        highest = max(highest, read_table(spark, data_dir, "profile_changes").agg(F.max("seq")).first()[0] or 0)
    return highest


def _write_companions(spark: SparkSession, data_dir: str, version: str, changed: DataFrame, after: DataFrame) -> None:
    """Change rows and index manifest of the publication ``version``, whose profiles are ``after``."""
    root = output_root(spark, data_dir)
    indexed, manifest = _published_index(spark, root)
    last = _last_seq(spark, data_dir, manifest)
    feed = write_snapshot(change_rows(changed, last), f"{root}/profile_feed")
    if indexed is None:
        versions = write_postings(spark, f"{root}/index", build_index(after))
    else:
        moves = posting_moves(changed_profiles(read_profile_version(spark, indexed), after))
        versions = move_postings(spark, f"{root}/index", manifest, moves)
    write_manifest(spark, f"{root}/index/manifests/{version}", Manifest(versions, feed, last + changed.count()))


def publish(spark: SparkSession, data_dir: str, before: DataFrame, after: DataFrame, version: str | None = None) -> str:
    """Publish the profiles ``after``, the changes that lead to them from
    ``before``, and their tag index, all at once; return the version name."""
    version = version or next_version_name(spark, f"{output_root(spark, data_dir)}/profiles")
    after = checkpointed(spark, after)
    _write_companions(spark, data_dir, version, checkpointed(spark, changed_profiles(before, after)), after)
    publish_profile(spark, data_dir, after, version)
    return version


def refresh(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, from_published: bool = False) -> str:
    """Run the nightly refresh and return the name of its publication.

    Members are updated, everyone is tagged by the rule and statistics models, the
    profiles of blacklisted members go, and the result is published."""
    root = output_root(spark, data_dir)
    cat = TagCatalog(spark, catalog(spark, data_dir))
    cat.check()
    version = next_version_name(spark, f"{root}/profiles")
    table = latest_text(read_table(spark, data_dir, "members"), read_table(spark, data_dir, "member_updates"))
    members = spark.read.parquet(write_snapshot(table, f"{root}/refreshed_members", version=version))
    assigned = merged_assignments(spark, data_dir, RULE_AND_STATISTICS, as_of, cat, tables={"members": members})
    before = stored_profile(spark, data_dir, published=from_published)
    merged = merge_replace(before, assigned, {t: cat.family_ids(t) for t in RULE_AND_STATISTICS})
    black = members.where("is_blacklist = '1'").select(F.col("id").alias("uid"))
    left = merged.join(black, "uid", "left_anti").select("uid", F.coalesce("tag_ids", empty_ids()).alias("tag_ids"))
    return publish(spark, data_dir, before, left, version)


def nightly_profile_refresh(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, from_published: bool = False) -> DataFrame:
    """The profiles that the nightly refresh publishes."""
    refresh(spark, data_dir, as_of, from_published)
    return stored_profile(spark, data_dir, published=True)


def refresh_index_changes(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, from_published: bool = False) -> DataFrame:
    """The puts and deletes that the nightly refresh publishes with its profiles."""
    refresh(spark, data_dir, as_of, from_published)
    _, manifest = _published_index(spark, output_root(spark, data_dir))
    return spark.read.parquet(manifest.changes).select("seq", "user_id", "op", "tag_ids")


def published_index(spark: SparkSession, data_dir: str, tag_ids=None) -> DataFrame | None:
    """(tag_id, uid) of the newest published index, for the given tags or all; None before the first."""
    root = output_root(spark, data_dir)
    indexed, manifest = _published_index(spark, root)
    return None if indexed is None else read_postings(spark, f"{root}/index", manifest, tag_ids)


def sync_published_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring the tag index in line with the newest published profiles and return it.

    A refresh publishes its own index; this is for profiles that single models, a
    batch or a deletion published.  Only tags whose users changed are written."""
    root = output_root(spark, data_dir)
    newest = latest_snapshot(spark, f"{root}/profiles")
    if newest is None:
        raise ValueError("no profiles are published yet")
    indexed, _ = _published_index(spark, root)
    if indexed != newest:
        profile = read_profile_version(spark, newest)
        before = profile if indexed is None else read_profile_version(spark, indexed)
        _write_companions(spark, data_dir, _plain(newest), checkpointed(spark, changed_profiles(before, profile)), profile)
    return published_index(spark, data_dir)


def campaign_contact_list(spark: SparkSession, data_dir: str, all_of=(320,), any_of=(326, 327), none_of=(383,),
                          as_of=DEFAULT_AS_OF) -> DataFrame:
    """Name and address of the audience's members, from what the night's refresh
    published: the tag index (the profiles, if only absent tags are asked for) and
    the updated members.  Members without an address are left out."""
    version = refresh(spark, data_dir, as_of)
    if all_of or any_of:
        users = audience_from_index(published_index(spark, data_dir, [*all_of, *any_of, *none_of]), all_of, any_of, none_of)
    else:
        users = audience(stored_profile(spark, data_dir, published=True), none_of=none_of)
    members = spark.read.parquet(f"{output_root(spark, data_dir)}/refreshed_members/{version}")
    reached = members.where(F.col("email").rlike(NON_BLANK)).select(F.col("id").alias("uid"), "username", "email")
    return reached.join(users, "uid", "left_semi")
