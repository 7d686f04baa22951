"""Keyed-table operators: cells for a key-value store, cell sync and upserts.

A keyed table is stored as cells (row_key, qualifier, value), all text, sorted
by key then qualifier - the layout a key-value store bulk-loads.  Cells are
built with ``unpivot`` and sorted with a range partitioning, so the sort is
distributed and the output files are in key order end to end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagspark.functions.time import utc_text
from tagspark.operators.matching import bounded_broadcast
from tagspark.session import checkpointed

# Whitespace-only values never overwrite stored cells.
NON_BLANK = r"\S"
# Names of up to this many updated cells (some 30 bytes each) are broadcast.
BROADCAST_CELLS = 1_000_000


def as_text(field: T.StructField) -> Column:
    """A column's value as cell text: integers as digits, decimals with their
    scale (57.36, 0.00), timestamps as UTC 'yyyy-MM-dd HH:mm:ss', text as is."""
    c = F.col(field.name)
    if isinstance(field.dataType, (T.TimestampType, T.TimestampNTZType)):
        return utc_text(c)
    if isinstance(field.dataType, T.DateType):
        return F.date_format(c, "yyyy-MM-dd")
    return c.cast("string")


def to_cells(df: DataFrame, key: str, skip_blank: bool = False) -> DataFrame:
    """One cell per row and non-NULL column: row_key, qualifier (lower-cased
    column name), value (text).  ``skip_blank`` also drops empty or
    whitespace-only values."""
    text = df.select(
        as_text(df.schema[key]).alias("_row_key"),
        *[as_text(f).alias(f.name.lower()) for f in df.schema.fields],
    )
    names = [f.name.lower() for f in df.schema.fields]
    cells = text.unpivot("_row_key", names, "qualifier", "value").where(F.col("value").isNotNull())
    if skip_blank:
        cells = cells.where(F.col("value").rlike(NON_BLANK))
    return cells.select(F.col("_row_key").alias("row_key"), "qualifier", "value")


def sort_cells(cells: DataFrame) -> DataFrame:
    """Order cells by row_key then qualifier (binary order).  A global sort is a
    range partitioning plus per-task sorts, so it runs on every executor and
    files come out in key order."""
    return cells.orderBy("row_key", "qualifier")


def sync_cells(stored: DataFrame, updates: DataFrame, key: str = "id",
               order: str = "modified") -> DataFrame:
    """Apply change rows to stored cells.

    Update rows with a NULL key are skipped; NULL or blank update values are
    skipped, so they never erase stored cells.  Per cell the update with the
    latest ``order`` wins (the greatest value on a tie) and any update beats
    the stored value.  Idempotent.  Only the updates are aggregated; the stored
    cells they replace are dropped by an anti join, which moves no stored cell
    while the updated cells are few enough to broadcast.  ``stored`` has each
    cell once.
    """
    upd = updates.where(F.col(key).isNotNull())
    rows = upd.select(
        as_text(upd.schema[key]).alias("row_key"),
        F.col(order).alias("_ord"),
        *[as_text(f).alias(f.name.lower()) for f in upd.schema.fields],
    )
    names = [f.name.lower() for f in upd.schema.fields]
    upd_cells = rows.unpivot(["row_key", "_ord"], names, "qualifier", "value").where(
        F.col("value").isNotNull() & F.col("value").rlike(NON_BLANK)
    )
    latest = upd_cells.groupBy("row_key", "qualifier").agg(F.max(F.struct("_ord", "value"))["value"].alias("value"))
    latest = checkpointed(stored.sparkSession, latest)
    replaced = bounded_broadcast(latest.select("row_key", "qualifier"), BROADCAST_CELLS)
    kept = stored.select("row_key", "qualifier", "value").join(replaced, ["row_key", "qualifier"], "left_anti")
    return kept.unionByName(latest)


def latest_text(stored: DataFrame, updates: DataFrame, key: str = "id", order: str = "modified") -> DataFrame:
    """The final cells of ``sync_cells`` as one row per key: ``key``, and each
    other column as text, NULL without a cell.

    The updates are reduced to one row per key before they meet the stored rows,
    so both sides of the join have each key once."""
    upd = updates.where(F.col(key).isNotNull())
    text = {f.name: as_text(f) for f in upd.schema.fields if f.name != key}
    latest = [
        F.max(F.when(t.rlike(NON_BLANK), F.struct(F.col(order).alias("o"), t.alias("v"))))["v"].alias(name) for name, t in text.items()
    ]
    new = upd.groupBy(key).agg(*latest).alias("new")
    old = stored.select(key, *[as_text(f).alias(f.name) for f in stored.schema.fields if f.name != key]).alias("old")
    columns = [c for c in stored.columns if c != key]
    return old.join(new, key, "full_outer").select(
        key, *[F.coalesce(f"new.{c}", f"old.{c}").alias(c) if c in text else F.col(f"old.{c}") for c in columns]
    )


def upsert(target: DataFrame, updates: DataFrame, key: str = "id", order: str = "modified") -> DataFrame:
    """Upsert typed rows by key.

    For each key and each column the updates carry, the value is the non-NULL
    value of the latest update by ``order`` (the greatest value on a tie), else
    the stored value; ``order`` itself becomes the latest update's.  Columns
    the updates lack keep stored values (NULL for new keys).  Every update is
    newer than the stored row.  Update rows with a NULL key must be removed
    by the caller (see ``reject_null_keys``).  Idempotent.
    """
    upd_cols = [c for c in updates.columns if c != key]
    aggs = []
    for c in upd_cols:
        if c == order:
            aggs.append(F.max(order).alias(c))
        else:
            latest = F.max(F.when(F.col(c).isNotNull(), F.struct(F.col(order).alias("o"), F.col(c).alias("v"))))
            aggs.append(latest["v"].alias(c))
    per_key = updates.groupBy(key).agg(*aggs)
    t = target.alias("t")
    u = per_key.alias("u")
    joined = t.join(u, F.col(f"t.{key}") == F.col(f"u.{key}"), "full_outer")
    out = [F.coalesce(F.col(f"t.{key}"), F.col(f"u.{key}")).alias(key)]
    for f in target.schema.fields:
        if f.name == key:
            continue
        if f.name in upd_cols:
            out.append(F.coalesce(F.col(f"u.{f.name}").cast(f.dataType), F.col(f"t.{f.name}")).alias(f.name))
        else:
            out.append(F.col(f"t.{f.name}").alias(f.name))
    return joined.select(*out)


def reject_null_keys(updates: DataFrame, key: str = "id") -> tuple[DataFrame, DataFrame]:
    """Split updates into (accepted, rejected-with-NULL-key)."""
    return updates.where(F.col(key).isNotNull()), updates.where(F.col(key).isNull())


def bulk_load(df: DataFrame, key: str, base: str) -> str:
    """Write ``df`` as sorted cells (row_key, qualifier, value) in a new
    version of the keyed table at ``base``; return the version's path.  The
    global sort range-partitions the cells, so each output file holds one
    contiguous, sorted key range - the layout a key-value store ingests."""
    from tagspark.sources.snapshots import write_snapshot

    return write_snapshot(sort_cells(to_cells(df, key)), base)
