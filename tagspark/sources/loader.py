"""Load the source rows a business tag's rule names.

A source spec (see ``tagspark.sources.catalog.parse_source_specs``) says where
the rows are and which fields a model reads:

* ``inType=hbase``: a keyed table; here a Parquet table named by
  ``hbaseTable`` in the data folder.  Its row key (``id``) is always readable,
  like a key-value store's row key, so models can count distinct rows.
* ``inType=hive``: a catalog table named by ``hiveTable``.
* ``inType=mysql``: a JDBC query (``url``, ``sql``, ``driver``, ``user``,
  ``password``).  With ``partitionColumn``, a numeric column of the query, many
  tasks read a range of it each; ``lowerBound``, ``upperBound`` and
  ``numPartitions`` are optional.
* ``inType=hdfs``: delimited text with a header (``inPath``, ``sperator``).

``selectFieldNames`` lists the fields; ``whereFieldNames`` holds lookback
windows 'field#unit#n' (comma-separated), applied before projection so the
field need not be selected; ``whereConditions`` holds 'field[op]value' terms.
Filters are plain comparisons, so they reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagspark.functions.conditions import filter_conditions
from tagspark.functions.time import lookback_condition, parse_lookback
from tagspark.sources.external import read_jdbc, read_warehouse
from tagspark.sources.snapshots import path_exists
from tagspark.sources.tables import table_path
from tagspark.sources.text import read_delimited

KEYED_ROW_KEY = "id"


def _fields(spec: dict[str, str]) -> list[str]:
    return [f.strip() for f in spec.get("selectFieldNames", "").split(",") if f.strip()]


def read_source(spark: SparkSession, data_dir: str, spec: dict[str, str],
                tables: dict[str, DataFrame] | None = None) -> DataFrame:
    """The unfiltered source DataFrame a spec names (raises on unknown inType
    or a missing table).  ``tables`` stand in for keyed tables, by name."""
    in_type = spec.get("inType", "").strip().lower()
    if in_type == "hbase":
        table = spec.get("hbaseTable")
        if not table:
            raise ValueError("hbase source spec needs hbaseTable")
        if tables and table in tables:
            return tables[table]
        path = table_path(data_dir, table)
        if not path_exists(spark, path):
            raise FileNotFoundError(f"source table {table!r} not found under {data_dir}")
        return spark.read.parquet(path)
    if in_type == "hive":
        return read_warehouse(spark, spec["hiveTable"])
    if in_type == "mysql":
        opts = {k: spec[k] for k in ("driver", "user", "password") if k in spec}
        if not spec.get("partitionColumn"):
            return read_jdbc(spark, spec["url"], query=spec["sql"], **opts)
        bounds = {
            name: int(spec[key])
            for name, key in (("lower_bound", "lowerBound"), ("upper_bound", "upperBound"), ("num_partitions", "numPartitions"))
            if spec.get(key)
        }
        return read_jdbc(
            spark, spec["url"], table=f"({spec['sql']}) source", partition_column=spec["partitionColumn"], **bounds, **opts
        )
    if in_type == "hdfs":
        return read_delimited(spark, spec["inPath"], spec.get("sperator", spec.get("separator", "\t")))
    raise ValueError(f"unknown source inType {spec.get('inType')!r}")


def apply_spec_filters(df: DataFrame, spec: dict[str, str], as_of) -> DataFrame:
    """The spec's lookback windows and row conditions applied to ``df``."""
    for term in [t.strip() for t in spec.get("whereFieldNames", "").split(",") if t.strip()]:
        field, unit, n = parse_lookback(term)
        df = df.where(lookback_condition(F.col(field), unit, n, as_of))
    if spec.get("whereConditions"):
        df = filter_conditions(df, spec["whereConditions"])
    return df


def load_source(spark: SparkSession, data_dir: str, spec: dict[str, str], as_of,
                with_key: bool = False, tables: dict[str, DataFrame] | None = None) -> DataFrame:
    """Rows of the spec's source, filters applied, selected fields in spec
    order; ``with_key`` also keeps a keyed table's row key."""
    df = apply_spec_filters(read_source(spark, data_dir, spec, tables), spec, as_of)
    fields = _fields(spec)
    if not fields:
        return df
    missing = [f for f in fields if f not in df.columns]
    if missing:
        raise ValueError(f"source has no field(s) {missing}")
    if with_key and KEYED_ROW_KEY in df.columns and KEYED_ROW_KEY not in fields:
        fields = [KEYED_ROW_KEY] + fields
    return df.select(*fields)
