"""Quality scores from a kernel classifier over statistics of the texts.

Each text becomes the numbers of ``statistics.measure``, put on one scale.  A
Gaussian kernel over them is approximated by random Fourier features: cosines of
random projections, whose products have the kernel as their mean.  A ridge
regression on these features needs only sums over the labelled texts, which Spark
adds up by partition.  Its raw scores become probabilities by isotonic
regression: the monotone step function that fits the labels best.  The steps are
fitted on texts that the scoring regression did not see, by halves.

The fit uses a bounded sample: about ``FIT_TEXTS`` labelled texts of each class,
drawn by id.  Scoring covers every text whole, in any length.

Odd rows: a null text scores like an empty one, and repeated rows score alike.
Without labels of both classes every score is the share of good labels (0
without any).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField

from tagspark.llm.batches import lists, text_bytes, with_results
from tagspark.llm.statistics import NAMES, measure
from tagspark.llm.sums import outer_sum
from tagspark.session import checkpointed

FIT_TEXTS = 8000
FEATURES = 512
FIT_TASKS = 8
PENALTY = 1e-4
SEED = 11


def _statistics(part: pa.RecordBatch) -> list[pa.Array]:
    x = measure(*text_bytes(part.column("text")))
    return [lists(pa.array(x.ravel()), np.full(len(x), x.shape[1]))]


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


@dataclass
class Features:
    """Random Fourier features of scaled statistics, and a constant."""

    mean: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray

    def __call__(self, x: np.ndarray) -> np.ndarray:
        z = np.clip((x - self.mean) / self.scale, -8, 8) @ self.directions + self.phases
        return np.column_stack([np.cos(z) * np.sqrt(2 / len(self.phases)), np.ones(len(x))])


@dataclass
class QualityModel:
    """A ridge regression on the features and the steps from its scores to probabilities."""

    features: Features | None
    weights: np.ndarray
    steps: tuple[np.ndarray, np.ndarray]

    def __call__(self, part: pa.RecordBatch) -> list[pa.Array]:
        if self.features is None:
            return [pa.array(np.full(len(part), self.steps[1][0]))]
        raw = self.features(measure(*text_bytes(part.column("text")))) @ self.weights
        return [pa.array(np.clip(np.interp(raw, *self.steps), 0, 1))]


def draw_features(mean: np.ndarray, spread: np.ndarray, features: int) -> Features:
    """Features of a Gaussian kernel whose width is the typical distance of two scaled texts."""
    draw = np.random.default_rng(SEED)
    width = np.sqrt(2 * len(mean))
    return Features(mean, np.where(spread > 1e-9, spread, 1.0), draw.standard_normal((len(mean), features)) / width, draw.uniform(0, 2 * np.pi, features))


def solve(products: np.ndarray) -> np.ndarray:
    """Ridge weights from the summed products of (features, label), each class weighted alike by the caller."""
    a, b = products[:-1, :-1], products[:-1, -1]
    return np.linalg.solve(a + PENALTY * np.trace(a) / len(a) * np.eye(len(a)), b)


def fit(labelled: DataFrame, features: int = FEATURES) -> QualityModel:
    """Fit on rows of (doc_id, text, quality 0/1); the caller bounds their number."""
    rows = labelled.where("quality in (0, 1)").select(
        "text", F.col("quality").cast("double").alias("label"), F.pmod(F.xxhash64(F.lit("half"), "doc_id"), F.lit(2)).cast("int").alias("half")
    )
    numbers = [StructField("numbers", ArrayType(DoubleType()))]
    # few tasks, as each sends a whole matrix of sums
    rows = checkpointed(labelled.sparkSession, with_results(rows, _statistics, numbers, keep=["label", "half"]).repartition(FIT_TASKS))
    sizes = {r.label: r.n for r in rows.groupBy("label").agg(F.count("*").alias("n")).collect()}
    if len(sizes) < 2:
        return QualityModel(None, np.zeros(0), (np.zeros(1), np.array([float(1.0 in sizes)])))

    def with_one(batch: pa.RecordBatch) -> np.ndarray:
        x = _matrix(batch.column(0))
        return np.column_stack([x, np.ones(len(x))])

    moments = outer_sum(rows.select("numbers"), with_one, len(NAMES) + 1) / sum(sizes.values())
    mean = moments[-1, :-1]
    made = draw_features(mean, np.sqrt(np.maximum(np.diag(moments)[:-1] - mean**2, 0)), features)
    weight = {label: 0.5 / n for label, n in sizes.items()}

    def products(batch: pa.RecordBatch) -> np.ndarray:
        label = batch.column(1).to_numpy()
        own = np.sqrt(np.where(label > 0, weight[1.0], weight[0.0]))
        return np.column_stack([made(_matrix(batch.column(0))), label]) * own[:, None]

    by_half = [outer_sum(rows.where(F.col("half") == k).select("numbers", "label"), products, features + 2) for k in (0, 1)]
    other = np.stack([solve(by_half[1]), solve(by_half[0])])  # each half is scored by the other half's weights

    def unseen(part: pa.RecordBatch) -> list[pa.Array]:
        half = part.column("half").to_numpy()
        return [pa.array((made(_matrix(part.column("numbers"))) * other[half]).sum(axis=1))]

    def run(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("label"), *unseen(batch)], ["label", "raw"])

    scored = rows.mapInArrow(run, "label double, raw double")
    steps = IsotonicRegression(featuresCol="raw", labelCol="label").fit(scored)
    return QualityModel(made, solve(sum(by_half)), (steps.boundaries.toArray(), steps.predictions.toArray()))


def score(docs: DataFrame, model: QualityModel, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with a quality score from 0 to 1; ``keep`` names the input columns to return (default: all)."""
    return with_results(docs, model, [StructField("score", DoubleType())], keep=keep)
