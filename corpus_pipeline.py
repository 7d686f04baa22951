"""Clean a document table for language-model training, stage by stage.

``run`` applies ``STAGES`` in order.  Each stage takes all that the one before
kept and is written as Parquet before the next reads it, so a lost executor or
a failed stage repeats one stage only.

Documents need doc_id and text.  All other columns come back as they were, whatever
their names; only ``n_chars`` follows a changed text.  A null or empty text has too
few words and goes in the first stage, and an empty table stays empty.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagspark.llm import decontaminate, lines, mixing, neardup, quality
from tagspark.session import workspace


def _apart(docs: DataFrame, *used: str) -> DataFrame:
    """``docs`` with doc_id, text and ``used``, and all other columns inside one, out of the way of a stage's own."""
    shown = ["doc_id", "text", *(c for c in used if c in docs.columns)]
    return docs.select(*shown, F.struct(F.lit(0).alias("-"), *[F.col(f"`{c}`") for c in docs.columns if c not in shown]).alias("_others"))


def _together(found: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs``, from what a stage made of ``_apart``."""
    inside = set(found.schema["_others"].dataType.names)
    return found.select(*[F.col("_others")[c].alias(c) if c in inside else F.col(f"`{c}`") for c in docs.columns])


def _with_size(docs: DataFrame) -> DataFrame:
    """``n_chars`` follows a changed text."""
    return docs.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the strict quality policy."""
    return _together(quality.ledger(quality.measure(_apart(docs))).where(quality.passes("strict")), docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the multi-line passages that occur earlier; those left without words go."""
    cut = lines.remove_repeats(_apart(docs)).where("n_removed = 0 or text rlike '[^ \\\\t\\\\n\\\\x0B\\\\f\\\\r]'")
    return _with_size(_together(cut, docs))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each class of near-duplicates."""
    return neardup.keep_first(docs)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the words they share with benchmark items."""
    benchmark = spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet")
    return _with_size(_together(decontaminate.remove_leaks(_apart(docs), benchmark), docs))


def draw_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents drawn for a mix with flattened source, language and topic shares."""
    return _together(mixing.sample_mix(mixing.describe(_apart(docs, *mixing.MARGINS))).where("kept"), docs)


STAGES = [
    ("quality rules", drop_low_quality),
    ("line dedup", cut_repeated_passages),
    ("near duplicates", keep_one_of_similar),
    ("benchmark decontamination", cut_benchmark_passages),
    ("mixing", draw_mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents of ``data_dir`` after all stages; each stage's output stays under the workspace."""
    folder = f"{workspace(spark)}/corpus/{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
