"""Text statistics against plain Python, and quality scores on texts that the fit never saw; all rows made up for the tests."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tagspark.llm import jobs, quality_scores
from tagspark.llm.batches import text_bytes
from tagspark.llm.samples import fold
from tagspark.llm.statistics import NAMES, measure

ODD = [None, "", " \n\t ", "a", "A!!\nA!!\n\nA!!", "Äö ÜÜ | x1 http://a.b/c\r\nLOUD Words here, here. here here", "z" * 3000, "one two one two one two\n" * 400]


def sentence(draw: random.Random, n: int) -> str:
    return " ".join("".join(draw.choices("abcdefghijkl", k=draw.randint(2, 9))) for _ in range(n)).capitalize() + "."


def test_statistics_match_plain_python():
    found = dict(zip(NAMES, measure(*text_bytes(pa.array(ODD, pa.string()))).T, strict=True))
    for k, text in enumerate(ODD):
        text = text or ""
        raw, own = text.encode(), [w.encode() for w in re.findall(r"[^\x20\x09-\x0D]+", text)]
        lines = [line for line in text.split("\n") if line]
        low = [w.lower() for w in own]
        triples = [tuple(low[i : i + 3]) for i in range(max(1, len(low) - 2))] if low else []
        length = np.array([len(w) for w in own] or [0])
        expected = {
            "bytes": np.log1p(len(raw)),
            "words": np.log1p(len(own)),
            "lines": np.log1p(len(lines)),
            "upper": sum(65 <= b <= 90 for b in raw) / max(1, len(raw)),
            "loud": sum(b in b"!?" for b in raw) / max(1, len(raw)),
            "beyond_ascii": sum(b > 127 for b in raw) / max(1, len(raw)),
            "word_bytes": length.mean(),
            "word_spread": length.std(),
            "longest_word": np.log1p(length.max()),
            "upper_words": sum(len(re.findall(rb"[A-Z]", w)) > 1 and not re.search(rb"[a-z]", w) for w in own) / max(1, len(own)),
            "distinct_words": len(set(low)) / max(1, len(own)),
            "same_as_last": sum(a == b for a, b in zip(low[1:], low, strict=False)) / max(1, len(own)),
            "same_as_last_but_one": sum(a == b for a, b in zip(low[2:], low, strict=False)) / max(1, len(own)),
            "distinct_triples": len(set(triples)) / max(1, len(triples)),
            "distinct_lines": len(set(lines)) / max(1, len(lines)),
        }
        for name, value in expected.items():
            assert found[name][k] == pytest.approx(value), (name, text[:30])


def test_the_job_learns_from_three_folds_only(spark, tmp_path):
    draw = random.Random(4)
    rows = []
    for k in range(1200):
        good = k % 4 > 0
        text = sentence(draw, 60) if good else (" ".join([sentence(draw, 1)] * 60) if k % 8 else sentence(draw, 60).replace(" ", "!! ").upper())
        rows.append((k, text, int(good)))
    docs = spark.createDataFrame([r[:2] for r in rows] + [(5000 + k, t) for k, t in enumerate(ODD)], "doc_id long, text string").withColumn("score", F.lit("old"))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    # labels outside the folds to learn from are turned round: a fit that read them would fail
    labels = spark.createDataFrame([r[::2] for r in rows], "doc_id long, quality int")
    labels.withColumn("quality", F.when(fold("doc_id", 4) == 2, 1 - F.col("quality")).otherwise(F.col("quality"))).write.parquet(f"{tmp_path}/labels.parquet")
    found = {r.doc_id: r for r in jobs.document_quality_scores(spark, str(tmp_path)).collect()}
    held = {r.doc_id for r in docs.where(fold("doc_id", 4) == 2).collect()}
    assert len(found) == docs.count() and {k for k, r in found.items() if r.held_out} == held
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in found.values())
    unseen = [(found[k].predicted, good) for k, _, good in rows if k in held]
    assert sum(p == good for p, good in unseen) >= 0.97 * len(unseen)
    assert found[5000].score == found[5001].score  # null and empty


@pytest.mark.parametrize(("labels", "expected"), [([], 0.0), ([1, 1], 1.0), ([0], 0.0)])
def test_without_both_classes_the_score_is_their_share(spark, labels, expected):
    table = spark.createDataFrame([(k, "some text", q) for k, q in enumerate(labels)], "doc_id long, text string, quality int")
    docs = spark.createDataFrame([(1, None), (1, "x"), (None, "x")], "doc_id long, text string")
    model = quality_scores.fit(table)
    assert [r.score for r in quality_scores.score(docs, model).collect()] == [expected] * 3
    assert quality_scores.score(docs.limit(0), model).count() == 0
