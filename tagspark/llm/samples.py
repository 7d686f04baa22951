"""Which rows a model may learn from, and bounded samples of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: str | Column, folds: int) -> Column:
    """The fold of a row: crc32 of its id as text, modulo ``folds``; null without an id."""
    column = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.crc32(column.cast("string")) % folds


def held_out(doc_id: str | Column, folds: int, out: int) -> Column:
    """Whether the row is kept from learning; false for a row without an id, which is not learned from either."""
    return F.coalesce(fold(doc_id, folds) == out, F.lit(False))


def sample_by_class(rows: DataFrame, label: str, key: str, most: int) -> DataFrame:
    """About ``most`` rows of each class, chosen by a hash of ``key``; all rows of smaller classes.

    One counting job over (label) decides the share of each class, so no class
    is ever sorted or gathered.
    """
    sizes = {r[0]: r[1] for r in rows.groupBy(label).count().collect() if r[0] is not None}
    draw = F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(1 << 30))
    chosen = F.lit(False)
    for value, count in sorted(sizes.items()):
        chosen = F.when(F.col(label) == F.lit(value), draw < int(min(1, most / count) * (1 << 30))).otherwise(chosen)
    return rows.where(chosen)
