"""Tag-list expressions: stored comma-joined strings to sorted arrays and back."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TOKEN = r"^[+-]?[0-9]+\z"


def parse_tag_list(text: Column) -> Column:
    """'319, 322,319,' -> [319, 322]: split at commas, trim spaces, keep base-10
    integer tokens that fit a bigint, distinct and ascending; NULL or '' -> []."""
    tokens = F.transform(F.split(F.coalesce(text, F.lit("")), ","), lambda t: F.trim(t))
    ints = F.filter(tokens, lambda t: t.rlike(INTEGER_TOKEN))
    ids = F.filter(F.transform(ints, lambda t: t.try_cast("bigint")), lambda x: x.isNotNull())
    return F.array_sort(F.array_distinct(ids))


def join_tag_list(ids: Column) -> Column:
    """[319, 322] -> '319,322'; [] -> ''."""
    return F.array_join(F.array_sort(F.array_distinct(ids)), ",")


def empty_ids() -> Column:
    """An empty array<bigint> literal."""
    return F.array().cast("array<bigint>")


def ids_literal(ids) -> Column:
    """A literal array<bigint> column."""
    ids = sorted({int(i) for i in ids})
    if not ids:
        return empty_ids()
    return F.array(*[F.lit(i).cast("bigint") for i in ids])
