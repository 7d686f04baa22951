"""Sums of outer products over all rows of a table, as covariances and normal equations need them."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame

#: Rows of numbers multiplied at once, so that a task's working arrays stay small.
SLICE_ROWS = 4096


def outer_sum(rows: DataFrame, numbers: Callable[[pa.RecordBatch], np.ndarray], width: int) -> np.ndarray:
    """The sum over all rows of x times x transposed (``width`` by ``width``).

    ``numbers`` turns a batch into a matrix with one x in each of its rows.  Every
    task adds up its own matrix; the matrices are then summed row by row in Spark,
    so the caller receives ``width`` rows whatever the number of tasks.
    """

    def partial(batches):
        total = np.zeros((width, width))
        for batch in batches:
            x = numbers(batch)
            for first in range(0, len(x), SLICE_ROWS):
                part = x[first : first + SLICE_ROWS]
                total += part.T @ part
        values = pa.ListArray.from_arrays(pa.array(np.arange(width + 1) * width, pa.int32()), pa.array(total.ravel()))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width), pa.int32()), values], ["line", "entries"])

    parts = rows.mapInArrow(partial, "line int, entries array<double>")
    lines = parts.groupBy("line").agg(Summarizer.sum(array_to_vector("entries")).alias("entries"))
    total = np.zeros((width, width))
    for r in lines.collect():
        total[r.line] = r.entries.toArray()
    return total
