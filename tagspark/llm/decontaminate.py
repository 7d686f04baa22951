"""Benchmark decontamination: find and cut training words that repeat test items.

Texts are normalised (A-Z in lower case; words are runs of digits, letters and
characters beyond ASCII).  Every ten consecutive words of a test item form a
window; an item of one to nine words is a single window.  The windows' hashes
are broadcast, each document's word windows are looked up among them, and every
hit is verified on the words themselves.

The broadcast holds at most ``WINDOWS_PER_PASS`` windows.  A larger benchmark
is split by hash and the documents pass one slice after the other, so memory
stays bounded and results do not depend on the benchmark's size.

Odd rows: a null or wordless text has no hits, as has every text when the
benchmark is empty.  Repeated documents each get their own result.  An item
without an id still marks words but is not counted among the items.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField

from tagspark.llm.batches import ALPHANUMERIC, SpanHasher, find_words, lists, lower_table, mix, text_bytes, with_results

WINDOW_WORDS = 10
WINDOWS_PER_PASS = 200_000
_FILTER_BITS = np.uint64(42)  # 64 - 42 = 22 bits: 4 MB
_LOWER = lower_table()


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` words from each word on, texts not regarded."""
    h = np.zeros(max(0, len(words) - length + 1), np.uint64)
    for k in range(length):
        h = h * np.uint64(0xC2B2AE3D27D4EB4F) + words[k : k + len(h)]
    return mix(h + np.uint64(length))


def benchmark_windows(benchmark: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """Distinct (words, item_id) of all item windows; ``words`` are joined by blanks."""
    word = "[^\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+"
    return (
        benchmark.select(
            F.col("item_id").cast("string").alias("item_id"),
            F.regexp_extract_all(F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(word), F.lit(0)).alias("w"),
        )
        .where(F.size("w") > 0)
        .select(
            "item_id",
            F.explode(
                F.transform(F.sequence(F.lit(1), F.greatest(F.size("w") - size + 1, F.lit(1))), lambda i: F.array_join(F.slice("w", i, size), " "))
            ).alias("words"),
        )
        .distinct()
    )


class WindowSet:
    """The windows of one pass: a bit filter over their hashes and the exact words behind it."""

    def __init__(self, rows: list) -> None:
        self.items: dict[bytes, set[str]] = defaultdict(set)
        for r in rows:
            self.items[r.words.encode()].update([] if r.item_id is None else [r.item_id])
        self.hash = SpanHasher()
        self.lengths = sorted({w.count(b" ") + 1 for w in self.items})
        self.filter = np.zeros(1 << 22, bool)
        joined = np.frombuffer(b"".join(self.items), np.uint8)
        starts, ends, of = find_words(joined, np.concatenate(([0], np.cumsum([len(w) for w in self.items]))).astype(np.int64), ALPHANUMERIC)
        hashes = self.hash(joined, starts, ends)
        for length in self.lengths:
            runs = run_hashes(hashes, length)
            self.filter[runs[of[: len(runs)] == of[length - 1 :]] >> _FILTER_BITS] = True

    def hits(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, of: np.ndarray):
        """(first word, length, items) of each verified occurrence in the texts."""
        words = self.hash(data, starts, ends)
        for length in self.lengths:
            runs = run_hashes(words, length)
            found = np.flatnonzero(self.filter[runs >> _FILTER_BITS])
            for i in found[of[found] == of[found + length - 1]].tolist():
                text = b" ".join(data[starts[j] : ends[j]].tobytes() for j in range(i, i + length))
                if text in self.items:
                    yield i, length, self.items[text]


def _without(data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray, hit: np.ndarray) -> pa.Array:
    """The texts without the hit words and what stands between two of them."""
    change = np.zeros(len(data) + 1, np.int64)
    np.add.at(change, starts[hit], 1)
    np.add.at(change, ends[hit], -1)
    both = np.flatnonzero(hit[:-1] & hit[1:] & (np.searchsorted(offsets, starts[:-1], "right") == np.searchsorted(offsets, starts[1:], "right")))
    np.add.at(change, ends[both], 1)
    np.add.at(change, starts[both + 1], -1)
    stay = np.cumsum(change[:-1]) == 0
    left = np.concatenate(([0], np.cumsum(stay)))[offsets]
    return pa.StringArray.from_buffers(len(offsets) - 1, pa.py_buffer(left.astype(np.int32)), pa.py_buffer(data[stay].tobytes()))


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    keep: list[str] | None = None,
    cut: bool = False,
    windows_per_pass: int = WINDOWS_PER_PASS,
) -> DataFrame:
    """``docs`` with n_words, hit_words (positions of hit words) and hit_items (item ids).

    With ``cut`` the text is returned without the hit words.  ``keep`` names
    the input columns to return besides these (default: all).
    """
    windows = benchmark_windows(benchmark)
    passes = max(1, -(-windows.count() // windows_per_pass))
    fields = [StructField("n_words", LongType()), StructField("hit_words", ArrayType(LongType())), StructField("hit_items", ArrayType(StringType()))]
    kept = [c for c in (docs.columns if keep is None else keep) if c not in {f.name for f in fields}]
    docs = docs.drop(*[f.name for f in fields])
    for k in range(passes):
        known = WindowSet(windows.where(F.pmod(F.xxhash64("words"), F.lit(passes)) == k).collect())
        docs = with_results(docs, _search(known, merge=k > 0), fields, keep=[*dict.fromkeys([*kept, "text"])] if cut or k + 1 < passes else kept)
    if cut:
        docs = with_results(docs, _cut, [docs.schema["text"]], keep=[*kept, *(f.name for f in fields)]).select(*kept, *(f.name for f in fields))
    return docs


def _search(known: WindowSet, merge: bool):
    def search(part: pa.RecordBatch) -> list[pa.Array]:
        data, offsets = text_bytes(part.column("text"))
        data = _LOWER[data]
        starts, ends, of = find_words(data, offsets, ALPHANUMERIC)
        count = np.bincount(of, minlength=len(part))
        first = np.concatenate(([0], np.cumsum(count)))
        hit, items = np.zeros(len(starts), bool), defaultdict(set)
        if merge:
            before = part.column("hit_words")
            at = np.repeat(first[:-1], np.diff(before.offsets.to_numpy()))
            hit[before.flatten().to_numpy() + at] = True
            items.update({i: set(x) for i, x in enumerate(part.column("hit_items").to_pylist()) if x})
        for i, length, ids in known.hits(data, starts, ends, of):
            hit[i : i + length] = True
            items[int(of[i])] |= ids
        at = np.flatnonzero(hit)
        names = [sorted(items[i]) if i in items else [] for i in range(len(part))]
        return [
            pa.array(count, pa.int64()),
            lists(pa.array(at - first[of[at]], pa.int64()), np.bincount(of[at], minlength=len(part))),
            pa.array(names, pa.list_(pa.string())),
        ]

    return search


def _cut(part: pa.RecordBatch) -> list[pa.Array]:
    data, offsets = text_bytes(part.column("text"))
    starts, ends, of = find_words(_LOWER[data], offsets, ALPHANUMERIC)
    first = np.concatenate(([0], np.cumsum(np.bincount(of, minlength=len(part)))))
    words = part.column("hit_words")
    hit = np.zeros(len(starts), bool)
    hit[words.flatten().to_numpy() + np.repeat(first[:-1], np.diff(words.offsets.to_numpy()))] = True
    return [_without(data, offsets, starts, ends, hit)]


def leak_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: words, hit words, items found and a digest of their ids."""
    found = find_leaks(docs.select("doc_id", "text"), benchmark, keep=["doc_id"])
    return found.select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", F.array_sort("hit_items")), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def remove_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` with hit words cut from their texts; a document left without words goes."""
    found = find_leaks(docs, benchmark, cut=True)
    stays = (F.size("hit_words") == 0) | (F.size("hit_words") < F.col("n_words"))
    return found.where(stays).select(*docs.columns)
