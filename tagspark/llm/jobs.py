"""Training-data jobs over a data folder.

Each job takes ``(spark, data_dir)``, reads the whole table it is about and
returns one row per input row, led by the document's or page's id.
"""

from __future__ import annotations

import os
from functools import reduce
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagspark.llm import decontaminate, languages, likelihood, lines, mixing, neardup, quality, quality_scores, substrings, toxicity, urls, whitening
from tagspark.llm.samples import fold, held_out, sample_by_class
from tagspark.operators.matching import bounded_broadcast
from tagspark.session import checkpointed

#: Documents scored at least this high count as toxic.
TOXIC_FROM = 0.7
#: Documents scored at least this high count as good.
GOOD_FROM = 0.7


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents repeat passages of the benchmark, and which items."""
    return decontaminate.leak_report(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text", "lang")
    model = languages.fit(docs.where(fold("doc_id", 3) != 1))
    found = languages.predict(docs, model, keep=["doc_id"])
    return found.select("doc_id", held_out("doc_id", 3, 1).alias("held_out"), "lang_pred", "score")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from two thirds of the labels."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    labels = read(spark, data_dir, "labels").where(fold("doc_id", 3) != 1).select("doc_id", "toxic")
    sample = bounded_broadcast(sample_by_class(labels.where("toxic in (0, 1)"), "toxic", "doc_id", toxicity.FIT_TEXTS))
    model = toxicity.fit(checkpointed(spark, docs.join(sample, "doc_id")))
    found = toxicity.score(docs, model, keep=["doc_id"])
    return found.select(
        "doc_id", held_out("doc_id", 3, 1).alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted")
    )


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learned from three quarters of the labels."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    labels = read(spark, data_dir, "labels").where(fold("doc_id", 4) != 2).select("doc_id", "quality")
    sample = bounded_broadcast(sample_by_class(labels.where("quality in (0, 1)"), "quality", "doc_id", quality_scores.FIT_TEXTS))
    model = quality_scores.fit(docs.join(sample, "doc_id"))
    found = quality_scores.score(docs, model, keep=["doc_id"])
    return found.select(
        "doc_id", held_out("doc_id", 4, 2).alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted")
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality ledger of every document and the verdict of the strict policy."""
    entries = quality.ledger(quality.measure(read(spark, data_dir, "documents").select("doc_id", "text")))
    return entries.select(
        "doc_id",
        *quality.MEASURES,
        (~quality.passes("base")).alias("base_failed"),
        quality.passes("strict").alias("kept"),
        "fail_bits",
    )


def quality_rule_ablation(spark: SparkSession, data_dir: str, ledger_path: str | None = None) -> DataFrame:
    """What each quality rule costs under each policy: texts that fail it, and texts that only it rejects.

    ``ledger_path`` is a folder that ``quality.store_ledger`` wrote; the texts are
    then not read again.  Without it the ledger of all documents is made first.
    """
    if ledger_path:
        entries = quality.read_ledger(spark, ledger_path)
    else:
        entries = checkpointed(spark, quality.ledger(quality.measure(read(spark, data_dir, "documents").select("doc_id", "text"))).drop("text"))
    return reduce(DataFrame.unionByName, [quality.ablation(entries, p).select(F.lit(p).alias("policy"), "*") for p in quality.POLICIES])


def document_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without the multi-line passages that occur earlier in the corpus."""
    return lines.remove_repeats(read(spark, data_dir, "documents").select("doc_id", "text"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the URL rules allow or block every page, and the host rule that decided."""
    return urls.judge(read(spark, data_dir, "pages").select("page_id", "url")).select("page_id", "host", "path", "rule", "verdict")


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's probability in a mix with flattened source, language and topic shares, and whether it is drawn."""
    docs = mixing.describe(read(spark, data_dir, "documents")).select("doc_id", "source", "lang", "topic", "tokens", "draw_key")
    return mixing.sample_mix(checkpointed(spark, docs)).drop("draw_key")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near-duplicates that every document belongs to, and its number of links."""
    return neardup.classes(read(spark, data_dir, "documents")).select("doc_id", "class_id", "n_links")


def document_likelihood(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Every document's probability over all subword segmentations, learned from six sevenths of them.

    ``vocabulary`` is the path of a SentencePiece model on the driver; the
    default is ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = read(spark, data_dir, "documents").select(
        "doc_id", held_out("doc_id", 7, 2).alias("held_out"), F.coalesce(fold("doc_id", 7) != 2, F.lit(False)).alias("learn"), "text"
    )
    return likelihood.score(docs, Path(path).read_bytes())


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document loses when byte strings that occur again anywhere are removed."""
    return substrings.removal_report(read(spark, data_dir, "documents"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding's eight strongest whitened components, one row each, with the fit's own figures."""
    vectors = read(spark, data_dir, "embeddings")
    model = whitening.fit(vectors)
    found = whitening.whiten(vectors, model, "vec_id")
    shares = F.lit(model.explained.tolist()).cast("array<double>")
    rows = found.select("vec_id", "deviation", F.posexplode(F.arrays_zip("whitened", shares.alias("explained"))).alias("at", "found"))
    return rows.select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        "deviation",
        "found.whitened",
        "found.explained",
        F.lit(model.identity_error).alias("identity_error"),
    )
