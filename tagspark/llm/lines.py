"""Remove passages of several lines that occur earlier in a corpus.

A passage has at least two lines and ``MIN_WORDS`` words.  A line goes when any
passage over it also stands earlier (by lowest id, then position) without
overlapping; the first occurrence of every line stays.

Passages of every length and place are found from their shortest windows: for
each line, the shortest passage that starts with it and the shortest that ends
with it.  The windows of a passage cover all of it and depend on its own lines
only, so they are the same wherever it stands.  Window hashes alone are shuffled
to find the repeated ones; the bytes of those are then compared.

Odd rows: null texts stay null; rows that repeat both id and text count as one
document and keep the same lines; a text can be left empty.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StructField

from tagspark.llm.batches import SPACED, SpanHasher, find_words, lists, signed, text_bytes, with_results
from tagspark.operators.matching import bounded_broadcast
from tagspark.session import checkpointed

MIN_WORDS = 10
#: Hash tables up to this many rows (some 40 bytes each) are broadcast; larger ones are joined by shuffle.
BROADCAST_ROWS = 1_000_000
#: The same for tables with a list of windows in each row.
BROADCAST_TEXTS = 100_000


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` names it."""
    return F.transform(F.array(value), body)[0]


def find_lines(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every line, and the n + 1 numbers of the texts' first lines; an empty text has one line."""
    breaks = np.flatnonzero(data == 10)
    count = 1 + np.bincount(np.searchsorted(offsets, breaks, "right") - 1, minlength=len(offsets) - 1)
    first = np.concatenate(([0], np.cumsum(count))).astype(np.int64)
    starts, ends = np.empty(first[-1], np.int64), np.empty(first[-1], np.int64)
    opens, closes = np.zeros(first[-1], bool), np.zeros(first[-1], bool)
    opens[first[:-1]] = closes[first[1:] - 1] = True
    starts[opens], starts[~opens] = offsets[:-1], breaks + 1
    ends[closes], ends[~closes] = offsets[1:], breaks
    return starts, ends, first


def shortest_passages(data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First line and line after the last of the shortest passages from each line on and up to each line."""
    word_line = np.searchsorted(starts, find_words(data, offsets, SPACED)[0], "right") - 1
    total = np.concatenate(([0], np.cumsum(np.bincount(word_line, minlength=len(starts)))))
    line, text = np.arange(len(starts)), np.repeat(np.arange(len(first) - 1), np.diff(first))
    after = np.maximum(line + 2, np.searchsorted(total, total[:-1] + MIN_WORDS, "left"))
    before = np.minimum(line - 1, np.searchsorted(total, total[1:] - MIN_WORDS, "right") - 1)
    onward, back = after <= first[text + 1], before >= first[text]
    width = len(starts) + 1
    both = np.unique(np.concatenate((line[onward] * width + after[onward], before[back] * width + line[back] + 1)))
    return both // width, both % width


def _windows():
    hasher = SpanHasher()

    def compute(part: pa.RecordBatch) -> list[pa.Array]:
        data, offsets = text_bytes(part.column("text"))
        starts, ends, first = find_lines(data, offsets)
        low, high = shortest_passages(data, offsets, starts, first)
        text = np.searchsorted(first, low, "right") - 1
        count = np.bincount(text, minlength=len(part))
        return [
            lists(pa.array(low - first[text], pa.int32()), count),
            lists(pa.array(high - low, pa.int32()), count),
            lists(signed(hasher(data, starts[low], ends[high - 1])), count),
        ]

    return compute


def _extract(part: pa.RecordBatch) -> list[pa.Array]:
    """The bytes of the wanted windows of each text."""
    data, offsets = text_bytes(part.column("text"))
    starts, ends, first = find_lines(data, offsets)
    wanted = part.column("wanted").to_pylist()
    return [pa.array([[data[starts[k + w["at"]] : ends[k + w["at"] + w["n"] - 1]].tobytes() for w in ws] for k, ws in zip(first[:-1].tolist(), wanted, strict=True)], pa.list_(pa.binary()))]


def _cut(part: pa.RecordBatch) -> list[pa.Array]:
    """Each text without its repeated lines; the runs of kept and removed lines, and those removed."""
    texts, n_chunks, n_removed = part.column("text").to_pylist(), [], []
    for k, windows in enumerate(part.column("_repeats").to_pylist()):
        if not windows:
            n_chunks.append(int(texts[k] is not None))
            n_removed.append(0)
            continue
        own = texts[k].split("\n")
        change = np.zeros(len(own) + 1, np.int64)
        np.add.at(change, [w["at"] for w in windows], 1)
        np.add.at(change, [w["at"] + w["n"] for w in windows], -1)
        gone = np.cumsum(change[:-1]) > 0
        texts[k] = "\n".join(own[i] for i in np.flatnonzero(~gone))
        n_chunks.append(1 + int((gone[1:] != gone[:-1]).sum()))
        n_removed.append(int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum()))
    return [pa.array(texts, pa.string()), pa.array(n_chunks, pa.int64()), pa.array(n_removed, pa.int64())]


def _with_lists(docs: DataFrame, found: DataFrame) -> DataFrame:
    """``docs`` and the list that ``found`` has for the same id and text, if any."""
    found = bounded_broadcast(found.withColumnsRenamed({"doc_id": "_id", "text_hash": "_hash"}), BROADCAST_TEXTS)
    return docs.join(found, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_hash")), "left").drop("_id", "_hash")


def repeated_windows(docs: DataFrame) -> DataFrame:
    """(doc_id, text_hash, repeats): the windows to remove from each text that has any, as first line and number of lines."""
    spark = docs.sparkSession
    keyed = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    fields = [StructField(n, ArrayType(t)) for n, t in (("at", IntegerType()), ("n", IntegerType()), ("hash", LongType()))]
    found = checkpointed(spark, with_results(keyed, _windows(), fields, keep=["doc_id", "text_hash"]))
    each = found.select("doc_id", "text_hash", F.inline(F.arrays_zip("at", "n", "hash")))
    place = F.xxhash64("doc_id", "text_hash", "at")
    often = each.groupBy("hash").agg(F.min(place).alias("one"), F.max(place).alias("other")).where("one <> other").select("hash")
    copies = each.join(bounded_broadcast(checkpointed(spark, often), BROADCAST_ROWS), "hash")
    wanted = checkpointed(spark, copies.groupBy("doc_id", "text_hash").agg(F.collect_set(F.struct("at", "n", "hash")).alias("wanted")))
    texts = _with_lists(keyed, wanted).where("wanted is not null")
    pieces = with_results(texts, _extract, [StructField("pieces", ArrayType(BinaryType()))], keep=["doc_id", "text_hash", "wanted"])
    pieces = pieces.select("doc_id", "text_hash", F.inline(F.arrays_zip("wanted", "pieces"))).select("doc_id", "text_hash", "wanted.*", F.col("pieces").alias("bytes"))
    pieces = checkpointed(spark, pieces)
    firsts = pieces.groupBy("hash", "bytes").agg(F.min(F.struct("doc_id", "text_hash", "at")).alias("first"))
    firsts = checkpointed(spark, firsts)  # so that the join can split a passage that very many texts share
    overlaps = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("text_hash") == F.col("first.text_hash")) & (F.col("at") < F.col("first.at") + F.col("n"))
    later = pieces.join(firsts, ["hash", "bytes"]).where(~overlaps)
    return later.groupBy("doc_id", "text_hash").agg(F.collect_set(F.struct("at", "n")).alias("repeats"))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages cut from ``text``; n_chunks counts the runs of kept or removed lines, n_removed the latter."""
    kept = docs.drop("n_chunks", "n_removed")
    repeats = checkpointed(docs.sparkSession, repeated_windows(docs))
    joined = _with_lists(kept, repeats.withColumnRenamed("repeats", "_repeats"))
    fields = [docs.schema["text"], StructField("n_chunks", LongType()), StructField("n_removed", LongType())]
    return with_results(joined, _cut, fields, keep=kept.columns).select(*kept.columns, "n_chunks", "n_removed")
