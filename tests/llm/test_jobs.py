"""The training-data jobs and the corpus pipeline over a small folder of tables made up for the tests."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from zlib import crc32

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tagspark.llm import jobs, quality
from tests.llm.test_training_data import SPACED, odd_rows, words

#: Names that the stages use for columns of their own.
CLASHING = ("n_words", "repeats", "text_hash", "n_removed", "hit_words", "fail_bits", "key", "count", "topic", "tokens", "draw_key", "kept", "a.b")


def rows() -> list[tuple]:
    made = [(100 + k, words(80, 100 + k, ("abcdefg", "ghijklm")[k % 2]) + (" nastyword" * 3 if k % 4 == 0 else ""), ("one", "two")[k % 2]) for k in range(160)]
    return [(r[0], r[1], None) for r in odd_rows()] + made


def benchmark() -> list[tuple]:
    return [("a", " ".join(rows()[20][1].split()[5:25])), ("b", "ab cd"), ("c", None)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("tables"))
    docs = spark.createDataFrame(rows(), "doc_id long, text string, lang string").withColumn("source", F.lit("s"))
    docs.write.parquet(f"{path}/documents.parquet")
    labels = [(r[0], int("nastyword" in (r[1] or ""))) for r in rows() if r[0]]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame(benchmark(), "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def out(doc_id: int | None, folds: int, fold: int) -> bool:
    return doc_id is not None and crc32(str(doc_id).encode()) % folds == fold


def test_quality_job_and_its_ablation(spark, folder, tmp_path):
    found = jobs.document_quality(spark, folder).collect()
    assert len(found) == len(rows())
    for r in found:
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
        assert r.kept == (r.fail_bits == 0) and not (r.kept and r.base_failed)
    report = jobs.quality_rule_ablation(spark, folder).orderBy("policy", "rule").collect()
    few = next(r for r in report if (r.policy, r.rule) == ("strict", "few_words"))
    assert few.failed == sum(r.n_words < 50 for r in found)
    assert few.failed_alone == sum(r.fail_bits == 1 for r in found)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    quality.store_ledger(quality.ledger(quality.measure(docs)), f"{tmp_path}/ledger")
    assert "text" not in quality.read_ledger(spark, f"{tmp_path}/ledger").columns
    assert jobs.quality_rule_ablation(spark, "no such folder", f"{tmp_path}/ledger").orderBy("policy", "rule").collect() == report


def test_language_and_toxicity_jobs_keep_a_third_from_learning(spark, folder):
    known = {r[0]: r for r in rows() if r[0] and r[0] >= 100}
    found = jobs.document_languages(spark, folder).collect()
    assert len(found) == len(rows()) and all(r.held_out == out(r.doc_id, 3, 1) for r in found)
    assert all(r.lang_pred == known[r.doc_id][2] for r in found if r.doc_id in known)
    scores = jobs.document_toxicity(spark, folder).collect()
    assert len(scores) == len(rows()) and all(r.held_out == out(r.doc_id, 3, 1) for r in scores)
    assert all(r.predicted == int(r.score >= 0.7) and 0 <= r.score <= 1 for r in scores)
    assert all(r.predicted == int("nastyword" in known[r.doc_id][1]) for r in scores if r.doc_id in known)


def test_likelihood_job_learns_from_six_sevenths(spark, folder):
    tokens = [SPACED.findall(re.sub("[A-Z]", lambda m: m[0].lower(), r[1] or "")) + [None] for r in rows()]
    learned = Counter(t for r, own in zip(rows(), tokens, strict=True) if r[0] is not None and not out(r[0], 7, 2) for t in own)
    total = sum(learned.values())
    expected = [
        (r[0], out(r[0], 7, 2), len(own), sum(learned[t] > 0 for t in own), total, round(sum(math.log10((learned[t] + 1) / (total + len(learned) + 1)) for t in own), 3))
        for r, own in zip(rows(), tokens, strict=True)
    ]
    found = jobs.document_likelihood(spark, folder).collect()
    assert sorted(map(repr, expected)) == sorted(repr((r.doc_id, r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 3))) for r in found)


def test_leak_job_names_the_items(spark, folder):
    found = {(r.doc_id, r.n_hit, r.items_sha256) for r in jobs.benchmark_leaks(spark, folder).where("contaminated").collect()}
    digest = {name: hashlib.sha256(name.encode()).hexdigest() for name in "ab"}
    assert found == {(rows()[20][0], 20, digest["a"]), (7, 2, digest["b"])}


def test_pipeline_returns_other_columns_as_they_were(spark, folder, tmp_path):
    docs = spark.read.parquet(f"{folder}/documents.parquet").drop("source")
    docs = docs.withColumns({c: F.concat(F.lit(c), F.coalesce("doc_id", F.lit(0))) for c in CLASHING}).withColumn("topic", F.lit("sports"))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(benchmark(), "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    left = docs
    for name, stage in corpus_pipeline.STAGES:
        left = stage(spark, left, str(tmp_path))
        assert left.columns == docs.columns, name
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted(map(repr, found)) == sorted(map(repr, left.collect()))
    texts = {r[0]: r[1] for r in rows() if r[0] not in (None, 7)}
    leaked = rows()[20][0]
    assert 40 < len(found) < len(texts)
    for r in found:
        assert len(SPACED.findall(r.text)) >= 50 and (r.text == texts[r.doc_id] or r.doc_id == leaked)
        assert r.topic == "sports" and all(r[c] == f"{c}{r.doc_id}" for c in CLASHING if c != "topic")
    docs.limit(0).write.parquet(f"{tmp_path}/none/documents.parquet")
    spark.createDataFrame(benchmark(), "item_id string, text string").write.parquet(f"{tmp_path}/none/benchmark.parquet")
    assert corpus_pipeline.run(spark, f"{tmp_path}/none").count() == 0
