"""Whole texts as byte arrays inside Arrow tasks.

The operators that need more than Spark's built-in functions read each Arrow
batch as one UTF-8 byte array and work on all its texts at once.  A batch is
cut into blocks of bounded size first, so the working arrays of a task stay
small whatever the number of rows; one text is never cut.

A null text counts as an empty one everywhere.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

BLOCK_BYTES = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes on end, and the n + 1 offsets of its texts."""
    if column.null_count:
        column = pc.fill_null(column, "" if pa.types.is_string(column.type) or pa.types.is_large_string(column.type) else b"")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[ends[0] : ends[-1]], ends - ends[0]


def blocks(batch: pa.RecordBatch, text: str, most: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows whose texts have about ``most`` bytes; at least one row each."""
    ends = text_bytes(batch.column(text))[1]
    first = 0
    while first < len(batch):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + most, "right")) - 1)
        yield batch.slice(first, last - first)
        first = last


def with_results(
    docs: DataFrame,
    compute: Callable[[pa.RecordBatch], list[pa.Array]],
    fields: list[StructField],
    text: str = "text",
    keep: list[str] | None = None,
) -> DataFrame:
    """``docs`` with one result column per field, computed from blocks of rows.

    ``keep`` names the input columns to return (default: all); a result column
    replaces an input column of the same name.
    """
    new = {f.name for f in fields}
    kept = [c for c in (docs.columns if keep is None else keep) if c not in new]
    schema = StructType([docs.schema[c] for c in kept] + fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch, text):
                results = compute(part)
                yield pa.RecordBatch.from_arrays(
                    [part.column(c) for c in kept] + results, kept + [f.name for f in fields]
                )

    return docs.mapInArrow(run, schema)


def lower_table() -> np.ndarray:
    """Byte to byte: A-Z in lower case, all else as it is."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table


def members(*ranges: tuple[int, int]) -> np.ndarray:
    """Byte to boolean: whether it lies in one of the closed ranges."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


#: Bytes of words that end at ASCII white space.
SPACED = ~members((0x20, 0x20), (0x09, 0x0D))
#: Bytes of words made of digits, letters a-z and everything beyond ASCII.
ALPHANUMERIC = members((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF))


def find_words(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text number of every maximal run of ``inside`` bytes; no word spans two texts."""
    if not len(data):
        return (np.zeros(0, np.int64),) * 3
    word = inside[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.concatenate(([False], word[:-1]))
    after = np.concatenate((word[1:], [False]))
    starts = np.flatnonzero(word & (~before | edge[:-1]))
    ends = np.flatnonzero(word & (~after | edge[1:])) + 1
    return starts, ends, np.searchsorted(offsets, starts, "right") - 1


class SpanHasher:
    """64-bit hashes of any spans of a byte array, in a fixed number of array operations.

    Equal bytes hash alike in every task: the values of the bytes times falling
    powers of an odd number, summed modulo 2^64, then mixed.
    """

    def __init__(self) -> None:
        self.value = np.random.default_rng(20240701).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
        self.power = self.inverse = np.ones(1, np.uint64)

    def __reduce__(self) -> tuple:
        return SpanHasher, ()  # each process makes its own tables

    def __call__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        if len(self.power) <= len(data):
            n = max(len(data) + 1, BLOCK_BYTES * 2)
            self.power, self.inverse = (np.cumprod(np.concatenate((np.ones(1, np.uint64), np.full(n - 1, b)))) for b in (_BASE, _BASE_INVERSE))
        total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.value[data] * self.power[: len(data)], out=total[1:])
        return mix((total[ends] - total[starts]) * self.inverse[starts] + (ends - starts).astype(np.uint64))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits; one to one."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def windows(word_hashes: np.ndarray, text_of: np.ndarray, n_texts: int, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first word and text of each run of ``size`` words within a text.

    A text with fewer words, but not none, is one window of them all.
    """
    count = np.bincount(text_of, minlength=n_texts)
    first = np.concatenate(([0], np.cumsum(count)[:-1])).astype(np.int64)
    h = np.zeros(len(word_hashes), np.uint64)
    factor = np.uint64(0xC2B2AE3D27D4EB4F)
    left = (first + count)[text_of] - np.arange(len(word_hashes))
    for k in range(size):
        step = np.zeros(len(h), np.uint64)
        step[: len(h) - k] = word_hashes[k:]
        h = np.where(left > k, h * factor + step, h)
    whole = (left >= size) | ((left == count[text_of]) & (count[text_of] < size))
    at = np.flatnonzero(whole)
    return mix(h[at]), at, text_of[at]


def signed(h: np.ndarray) -> pa.Array:
    """Unsigned hashes as Spark's bigint."""
    return pa.array(h.view(np.int64), pa.int64())


def lists(values: pa.Array, counts: np.ndarray) -> pa.ListArray:
    """A list column: the next ``counts[i]`` values for row i."""
    return pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(counts))), pa.int32()), values)
