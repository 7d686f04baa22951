"""Row conditions of business-tag rules: 'field[op]value,field[op]value'.

Terms are ANDed; ``op`` is eq, ne, gt, lt, ge or le in any case.  The value is
cast to the column's type, so numbers compare as numbers and text as exact
text, and a NULL field fails every term.  The predicates are plain column
comparisons with literals, so Catalyst pushes them into the Parquet scan.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_TERM = re.compile(r"^\s*([^\[\]]+?)\s*\[\s*([A-Za-z]{2})\s*\](.*)$", re.S)

_OPS = {
    "eq": lambda c, v: c == v,
    "ne": lambda c, v: c != v,
    "gt": lambda c, v: c > v,
    "lt": lambda c, v: c < v,
    "ge": lambda c, v: c >= v,
    "le": lambda c, v: c <= v,
}


def parse_conditions(text: str) -> list[tuple[str, str, str]]:
    """'a[eq]1,b[GE]2' -> [('a', 'eq', '1'), ('b', 'ge', '2')]."""
    terms = []
    for raw in text.split(","):
        if not raw.strip():
            continue
        m = _TERM.match(raw)
        if not m:
            raise ValueError(f"condition {raw!r} is not field[op]value")
        field, op, value = m.group(1), m.group(2).lower(), m.group(3)
        if op not in _OPS:
            raise ValueError(f"unknown operator {op!r} in {raw!r}")
        terms.append((field, op, value))
    return terms


def condition_column(df: DataFrame, text: str) -> Column:
    """The AND of all terms as one predicate over ``df``'s columns."""
    pred = F.lit(True)
    types = {f.name: f.dataType for f in df.schema.fields}
    for field, op, value in parse_conditions(text):
        if field not in types:
            raise ValueError(f"unknown field {field!r} in conditions")
        literal = F.lit(value).cast(types[field])
        pred = pred & _OPS[op](F.col(field), literal)
    return pred


def filter_conditions(df: DataFrame, text: str) -> DataFrame:
    """Keep the rows of ``df`` that pass every condition term."""
    return df.where(condition_column(df, text))
