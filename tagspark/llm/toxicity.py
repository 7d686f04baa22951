"""Toxicity scores from a linear classifier over byte n-grams.

Each text is the set of its n-grams of four, six and eight bytes.  Every n-gram's
feature is its naive Bayes log-count ratio (how much likelier it is in toxic
texts), and a logistic regression is fitted on these scaled features.  The
ratios times the fitted weights give one number per n-gram; a text's score is
the logistic function of their sum.

The fit uses a bounded sample: about ``FIT_TEXTS`` labelled texts of each class
and the ``FEATURES`` n-grams that tell the classes apart best.  Scoring covers
every text whole.

Odd rows: a null text scores like an empty one.  Without labels of both classes
every score is the share of toxic labels (0 without any).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, DoubleType, LongType, StructField, StructType

from tagspark.llm.batches import blocks, text_bytes, with_results
from tagspark.llm.grams import gram_sets, sum_over_grams
from tagspark.llm.samples import sample_by_class

SIZES = (4, 6, 8)
BITS = 20
FIT_TEXTS = 4000
FEATURES = 1024
PENALTY = 1e-4
FIT_TASKS = 8


def _class_counts(batches):
    """One row per class and task: texts, and for each n-gram the number of texts that have it."""
    texts, have = np.zeros(2, np.int64), np.zeros((2, 1 << BITS), np.int32)
    for batch in batches:
        for part in blocks(batch, "text"):
            toxic = part.column("toxic").to_numpy(zero_copy_only=False)
            for y, found in zip(toxic.tolist(), gram_sets(*text_bytes(part.column("text")), SIZES, BITS), strict=True):
                texts[y] += 1
                have[y, found] += 1
    yield pa.RecordBatch.from_arrays(
        [pa.array([0, 1], pa.int64()), pa.array(texts), pa.array([h.tobytes() for h in have], pa.binary())], ["toxic", "texts", "have"]
    )


class ToxicityModel:
    """One weight per n-gram bucket, and a bias."""

    def __init__(self, weights: np.ndarray, bias: float) -> None:
        self.weights, self.bias = weights, bias

    def __call__(self, part: pa.RecordBatch) -> list[pa.Array]:
        total = sum_over_grams(*text_bytes(part.column("text")), SIZES, BITS, self.weights) + self.bias
        return [pa.array(1 / (1 + np.exp(-np.clip(total, -30, 30))), pa.float64())]


def fit(labelled: DataFrame, fit_texts: int = FIT_TEXTS, features: int = FEATURES) -> ToxicityModel:
    """Fit on rows of (text, toxic 0/1)."""
    rows = labelled.where("text is not null and toxic in (0, 1)").select("text", labelled.toxic.cast("long").alias("toxic"))
    chosen = sample_by_class(rows, "toxic", "text", fit_texts).repartition(FIT_TASKS, "text")
    schema = StructType([StructField("toxic", LongType()), StructField("texts", LongType()), StructField("have", BinaryType())])
    texts, have = np.zeros(2), np.zeros((2, 1 << BITS))
    for r in chosen.mapInArrow(_class_counts, schema).toLocalIterator():
        texts[r.toxic] += r.texts
        have[r.toxic] += np.frombuffer(r.have, np.int32)
    if not texts.all():
        share = min(max(texts[1] / max(1, texts.sum()), 1e-12), 1 - 1e-12)
        return ToxicityModel(np.zeros(1 << BITS, np.float32), float(np.log(share / (1 - share))))
    rate = (have + 0.5) / (texts[:, None] + 1)
    ratio = np.log(rate[1] / rate[0])
    spread = np.abs(ratio) * np.sqrt(have.sum(axis=0)) * np.abs(rate[1] - rate[0])
    best = np.sort(np.argsort(-spread, kind="stable")[:features])

    def selected(part: pa.RecordBatch) -> list[pa.Array]:
        sets = gram_sets(*text_bytes(part.column("text")), SIZES, BITS)
        return [pa.array([np.packbits(np.isin(best, found, assume_unique=True)).tobytes() for found in sets], pa.binary())]

    sample = sorted(with_results(chosen, selected, [StructField("grams", BinaryType())], keep=["toxic"]).collect())
    x = np.unpackbits(np.frombuffer(b"".join(r.grams for r in sample), np.uint8).reshape(len(sample), -1), axis=1)[:, : len(best)]
    weights, bias = _logistic(x * ratio[best].astype(np.float32), np.array([r.toxic for r in sample], np.float32))
    table = np.zeros(1 << BITS, np.float32)
    table[best] = weights * ratio[best]
    return ToxicityModel(table, bias)


def _logistic(x: np.ndarray, y: np.ndarray, steps: int = 300) -> tuple[np.ndarray, float]:
    """Ridge-penalised logistic regression by accelerated gradient steps; both classes count alike."""
    x = np.column_stack([x, np.ones(len(x), np.float32)])
    share = np.where(y > 0, 0.5 / max(1, y.sum()), 0.5 / max(1, (1 - y).sum())).astype(np.float32)
    v = np.ones(x.shape[1], np.float32)
    for _ in range(20):  # largest curvature, by power iteration
        v = x.T @ (share * (x @ v))
        size = np.linalg.norm(v)
        v /= size
    step = 1 / (size / 4 * 1.1 + PENALTY)
    w = ahead = np.zeros(x.shape[1], np.float32)
    for k in range(steps):
        slope = x.T @ (share * (1 / (1 + np.exp(-(x @ ahead))) - y)) + PENALTY * ahead
        after = ahead - step * slope
        ahead = after + k / (k + 3) * (after - w)
        w = after
    return w[:-1], float(w[-1])


def score(docs: DataFrame, model: ToxicityModel, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with a toxicity score from 0 to 1; ``keep`` names the input columns to return (default: all)."""
    return with_results(docs, model, [StructField("score", DoubleType())], keep=keep)
