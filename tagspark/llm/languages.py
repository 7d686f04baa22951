"""Language identification with a blended-spectrum string kernel.

The kernel of two texts is the number of byte n-grams (one to three bytes, all
sizes blended) that both contain, divided by the geometric mean of the numbers
that each contains.  A few landmark texts of each language span the Nyström
feature space, and one ridge regression per language (one against the rest) is
fitted there.  The kernel is an inner product of presence vectors, so the
landmarks and the fitted weights fold into one matrix, and scoring a batch of
whole texts is one matrix product.

The fit uses a bounded sample: about ``FIT_TEXTS`` labelled texts and
``LANDMARKS`` landmarks per language.  Scoring covers every text.

Odd rows: a null text, or one without any letter, is ``und`` with score 0, and
so is every text when nothing is labelled.  Ties go to the first language in
alphabetical order.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType, StringType, StructField

from tagspark.llm.batches import text_bytes, with_results
from tagspark.llm.grams import gram_sets
from tagspark.llm.samples import sample_by_class

SIZES = range(1, 4)
BITS = 15
FIT_TEXTS = 400
LANDMARKS = 32
RIDGE = 1e-3
UNDETERMINED = "und"


def _presence(part: pa.RecordBatch, rows: np.ndarray) -> np.ndarray:
    """A row per text, written to ``rows``: which n-gram buckets it has, scaled to length one."""
    data, offsets = text_bytes(part.column("text"))
    rows = rows[: len(part)]
    rows.fill(0)
    for row, found in zip(rows, gram_sets(data, offsets, SIZES, BITS), strict=True):
        row[found] = 1 / np.sqrt(max(1, len(found)))
    return rows


def _packed(part: pa.RecordBatch) -> list[pa.Array]:
    rows = _presence(part, np.empty((len(part), 1 << BITS), np.float32))
    return [pa.array([np.packbits(row > 0).tobytes() for row in rows], pa.binary())]


class LanguageModel:
    """Language names and the matrix that turns presence vectors into one score each."""

    def __init__(self, languages: list[str], weights: np.ndarray, bias: np.ndarray) -> None:
        self.languages, self.weights, self.bias = languages, weights, bias

    def __call__(self, part: pa.RecordBatch) -> list[pa.Array]:
        if not self.languages:
            return [pa.array([UNDETERMINED] * len(part), pa.string()), pa.array([0.0] * len(part), pa.float64())]
        best, score, rows = [], [], np.empty((64, 1 << BITS), np.float32)
        for first in range(0, len(part), len(rows)):
            values = _presence(part.slice(first, len(rows)), rows) @ self.weights + self.bias
            top = values.argmax(axis=1)
            best += [self.languages[k] for k in top]
            score += np.clip((values[np.arange(len(top)), top] + 1) / 2, 0, 1).tolist()
        return [pa.array(best, pa.string()), pa.array(score, pa.float64())]


def fit(labelled: DataFrame, fit_texts: int = FIT_TEXTS, landmarks: int = LANDMARKS) -> LanguageModel:
    """Fit on rows of (doc_id, text, lang); only presence bits of the sample reach the driver."""
    chosen = sample_by_class(labelled.where("lang is not null and text is not null"), "lang", "doc_id", fit_texts)
    rows = sorted(with_results(chosen, _packed, [StructField("grams", BinaryType())], keep=["lang"]).collect())
    languages = sorted({r.lang for r in rows})
    if not rows:
        return LanguageModel([], np.zeros((1 << BITS, 0)), np.zeros(0))
    grams = np.unpackbits(np.frombuffer(b"".join(r.grams for r in rows), np.uint8).reshape(len(rows), -1), axis=1).astype(np.float32)
    grams /= np.sqrt(np.maximum(1, grams.sum(axis=1, keepdims=True)))
    label = np.array([languages.index(r.lang) for r in rows])
    marks = grams[np.concatenate([np.flatnonzero(label == k)[:landmarks] for k in range(len(languages))])]
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(np.float64))
    real = values > 1e-6 * values[-1]
    to_features = vectors[:, real] / np.sqrt(values[real])
    features = (grams @ marks.T) @ to_features
    target = np.where(label[:, None] == np.arange(len(languages)), 1.0, -1.0)
    weight = 1 / np.bincount(label)[label][:, None]  # each language counts alike
    weight /= weight.sum()
    mean_x, mean_y = (weight * features).sum(axis=0), (weight * target).sum(axis=0)
    x, y = features - mean_x, target - mean_y
    ridge = np.linalg.solve(x.T @ (weight * x) + RIDGE * np.eye(x.shape[1]), x.T @ (weight * y))
    return LanguageModel(languages, (marks.T @ (to_features @ ridge)).astype(np.float32), mean_y - mean_x @ ridge)


def predict(docs: DataFrame, model: LanguageModel, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with lang_pred and score; ``keep`` names the input columns to return (default: all)."""
    kept = [c for c in (docs.columns if keep is None else keep) if c not in ("lang_pred", "score")]
    fields = [StructField("lang_pred", StringType()), StructField("score", DoubleType())]
    lettered = docs.withColumn("_letters", F.coalesce(F.col("text").rlike("\\p{L}"), F.lit(False)))
    scored = with_results(lettered, model, fields, keep=[*kept, "_letters"])
    return scored.select(
        *kept,
        F.when(F.col("_letters"), F.col("lang_pred")).otherwise(UNDETERMINED).alias("lang_pred"),
        F.when(F.col("_letters"), F.col("score")).otherwise(0.0).alias("score"),
    )
