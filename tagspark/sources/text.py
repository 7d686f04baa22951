"""Text sources: raw tab-separated log lines and delimited exports with a header."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagspark.operators.store import as_text

# Field order of a raw click-log line.
ACCESS_LOG_FIELDS = (
    "id", "log_id", "remote_ip", "site_global_ticket", "site_global_session",
    "global_user_id", "cookie_text", "user_agent", "ref_url", "loc_url", "log_time",
)


def split_lines(lines: DataFrame, fields=ACCESS_LOG_FIELDS, col: str = "line"):
    """Split each line at every tab, keeping empty and trailing fields (no
    quoting).  Returns (valid, rejects): valid lines have exactly
    ``len(fields)`` fields and become one string column per field, kept as
    exact text; rejects keep the line and its field count.
    """
    parts = lines.select(F.col(col).alias("line"), F.split(F.col(col), "\t", -1).alias("_p"))
    parts = parts.withColumn("n_fields", F.size("_p"))
    valid = parts.where(F.col("n_fields") == len(fields))
    rejects = parts.where(F.col("n_fields") != len(fields)).select("line", "n_fields")
    cols = [F.col("_p")[i].alias(name) for i, name in enumerate(fields)]
    return valid.select("line", *cols), rejects


def ingest_tsv(lines: DataFrame, fields=ACCESS_LOG_FIELDS, key: str = "id"):
    """Keyed rows from raw lines: (rows, rejects).

    One row per distinct key among valid lines; when valid lines share a key
    but differ, the greatest line in binary order wins.  Invalid lines never
    contribute, even when their first field equals a valid key.  The max is a
    map-side-combined aggregation on the key.
    """
    valid, rejects = split_lines(lines, fields)
    best = valid.groupBy(key).agg(F.max("line").alias("line"))
    rows, _ = split_lines(best.select("line"), fields)
    return rows.select(*fields), rejects


def parse_views(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed click-log rows from raw lines, each with its ``line``: (rows, rejects).

    A line is a row if it has eleven fields, ``id`` and (unless empty)
    ``global_user_id`` are 64-bit numbers written in digits, and ``log_time``,
    less one carriage return at its end, is a valid UTC time.  Empty fields are
    NULL.  All other lines are rejects, kept as text.
    """
    parts = F.split("line", "\t", -1)
    field = {name: F.nullif(F.get(parts, F.lit(k)), F.lit("")) for k, name in enumerate(ACCESS_LOG_FIELDS)}

    def number(text: Column) -> Column:
        return F.when(text.rlike(r"^[0-9]+\z"), text.try_cast("bigint"))

    time_text = F.regexp_replace(field["log_time"], r"\r\z", "")
    time = F.when(time_text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"), F.concat(time_text, F.lit("Z")).try_cast("timestamp"))
    typed = field | {"id": number(field["id"]), "global_user_id": number(field["global_user_id"]), "log_time": time}
    loaded = (
        (F.size(parts) == len(ACCESS_LOG_FIELDS)) & typed["id"].isNotNull() & typed["log_time"].isNotNull()
        & (field["global_user_id"].isNull() | typed["global_user_id"].isNotNull())
    )
    loaded = F.coalesce(loaded, F.lit(False))
    rows = lines.where(loaded).select("line", *[c.alias(name) for name, c in typed.items()])
    return rows, lines.where(~loaded).select("line")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw text lines (one 'line' column), split at line feeds only, so a
    carriage return ending a line stays part of it, as in the source."""
    return spark.read.option("lineSep", "\n").text(path).withColumnRenamed("value", "line")


def write_delimited(df: DataFrame, path: str, sep: str = "\t") -> str:
    """Write ``df`` as delimited text with a header line; values as cell text
    (see ``tagspark.operators.store.as_text``), NULL as an empty field."""
    text = df.select(*[as_text(f).alias(f.name) for f in df.schema.fields])
    (
        text.write.mode("errorifexists")
        .option("header", True)
        .option("sep", sep)
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return path


def read_delimited(spark: SparkSession, path: str, sep: str = "\t",
                   fields: list[str] | None = None) -> DataFrame:
    """Read delimited text with a header line, every field as a string (no type
    inference, no trimming); an empty field reads as NULL.  Projects
    ``fields`` in the given order when given."""
    df = (
        spark.read.option("header", True)
        .option("sep", sep)
        .option("inferSchema", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    if fields:
        missing = [f for f in fields if f not in df.columns]
        if missing:
            raise ValueError(f"{path} has no field(s) {missing}")
        df = df.select(*fields)
    return df
