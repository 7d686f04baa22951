"""Remove byte strings that occur more than once anywhere in a corpus.

A byte goes when any ``LENGTH``-byte string over it also starts elsewhere, in
another text or the same one.  Repeated strings are found as intervals of
merged Burrows-Wheeler transforms:

1. Each text is cut into overlapping stretches by content: neighbouring
   ``LENGTH``-byte strings whose lowest 32-byte hash is the same one share a
   stretch.  Equal strings always have the same lowest hash, so only stretches
   with a repeated one can hold repeats.  Stretches with the same lowest hash and
   the same 64-bit hash of all their bytes count as one.
2. Those stretches are gathered by that hash and cut into shards.  The
   Burrows-Wheeler transform of each shard is built, and all are merged by
   refining their interleave, without sorting the suffixes again.  Places of the
   merged order whose suffixes have ``LENGTH`` bytes in common form the repeated
   intervals.  Where more than ``UNIT_STRETCHES`` different stretches share a
   lowest hash (a header in very many texts, say), their strings meet by a hash of
   all ``LENGTH`` bytes instead, which spreads them over all tasks, and are then
   compared by their bytes.
3. The intervals are laid back over the texts.

Texts are judged as they are, so the result does not depend on any order.  Odd
rows: a null text is empty; texts shorter than ``LENGTH`` lose nothing; repeated
rows are copies of each other and lose everything.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StringType, StructField

from tagspark.llm.batches import SpanHasher, lists, signed, text_bytes, with_results
from tagspark.operators.matching import bounded_broadcast
from tagspark.session import checkpointed

LENGTH = 200
GRAM = 32
SHARD_BYTES = 1 << 16
UNIT_STRETCHES = 2000
BROADCAST_ROWS = 1_000_000
_PLACE = np.uint64(20)  # low bits that hold a place, so that of equal hashes the first counts


def text_keys() -> list[Column]:
    """Two hashes that together name a text."""
    whole = F.coalesce("text", F.lit(""))
    return [F.xxhash64(whole).alias("k1"), F.xxhash64(F.lit(1), whole).alias("k2")]


def _stretches():
    hasher = SpanHasher()

    def compute(part: pa.RecordBatch) -> list[pa.Array]:
        data, offsets = text_bytes(part.column("text"))
        at = np.arange(max(0, len(data) - LENGTH + 1))
        text = np.repeat(np.arange(len(part)), np.diff(offsets))[: len(at)]
        gram = np.arange(max(0, len(data) - GRAM + 1))
        key, order = hasher(data, gram, gram + GRAM) >> _PLACE, None
        if len(gram) <= 1 << 20:
            low = (key << _PLACE) | gram.astype(np.uint64)
        else:  # a longer text: places need more bits than are free, so ranks stand for hash and place
            order, low = np.argsort(key, kind="stable"), np.empty(len(gram), np.uint64)
            low[order] = gram.astype(np.uint64)
        span, reach = LENGTH - GRAM + 1, 1
        while 2 * reach <= span:
            low = np.minimum(low[:-reach], low[reach:])
            reach *= 2
        low = np.minimum(low[: len(at)], low[span - reach :][: len(at)])
        inside = at + LENGTH <= offsets[text + 1]
        new = np.flatnonzero(inside & np.concatenate(([True], (low[1:] != low[:-1]) | (text[1:] != text[:-1])))[: len(at)])
        last = np.flatnonzero(inside & np.concatenate(((low[1:] != low[:-1]) | ~inside[1:] | (text[1:] != text[:-1]), [True]))[-len(at) :]) if len(at) else new
        lowest = low[new] >> _PLACE if order is None else key[order[low[new].astype(np.int64)]]
        count = np.bincount(text[new], minlength=len(part))
        column = lambda values: lists(values, count)
        return [
            column(pa.array(new - offsets[text[new]], pa.int32())),
            column(pa.array(last - new + 1, pa.int32())),
            column(signed(lowest)),
            column(signed(hasher(data, new, last + LENGTH))),
        ]

    return compute


def _wanted_places(part: pa.RecordBatch, offsets: np.ndarray, more: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of each text's wanted stretches: the place of each string and ``more`` bytes on; stretches a text; places a stretch."""
    wanted = part.column("wanted")
    flat, count = wanted.flatten(), np.diff(wanted.offsets.to_numpy())
    size = flat.field("strings").to_numpy().astype(np.int64) + more
    first = np.repeat(offsets[:-1], count) + flat.field("start").to_numpy()
    return np.arange(size.sum()) + np.repeat(first - np.cumsum(size) + size, size), count, size


def _extract(part: pa.RecordBatch) -> list[pa.Array]:
    """The bytes of the wanted stretches of each text."""
    data, offsets = text_bytes(part.column("text"))
    at, count, size = _wanted_places(part, offsets, LENGTH - 1)
    edges = np.concatenate(([0], np.cumsum(size))).astype(np.int32)
    pieces = pa.Array.from_buffers(pa.binary(), len(size), [None, pa.py_buffer(edges), pa.py_buffer(data[at])])
    return [lists(pieces, count)]


def _string_hashes():
    hasher = SpanHasher()

    def compute(part: pa.RecordBatch) -> list[pa.Array]:
        """A hash of each ``LENGTH``-byte string of the wanted stretches."""
        data, offsets = text_bytes(part.column("text"))
        at, count, size = _wanted_places(part, offsets, 0)
        return [lists(lists(signed(hasher(data, at, at + LENGTH)), size), count)]

    return compute


def transform(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A shard's sorted suffixes, read around its end, and its Burrows-Wheeler transform: the two bytes before each."""
    n, known = len(text), 7
    around = np.resize(text, n + known).astype(np.int64)
    keys = np.zeros(n, np.int64)
    for k in range(known):
        keys = keys * 256 + around[k : k + n]
    while True:
        order = np.argsort(keys, kind="stable")
        rank = np.empty(n, np.int64)
        rank[order] = np.concatenate(([0], np.cumsum(np.diff(keys[order]) != 0)))
        if rank[order[-1]] == n - 1 or known >= n:
            return order, text[(order - 2) % n].astype(np.uint16) * np.uint16(256) + text[order - 1]
        keys = rank * n + np.roll(rank, -known)
        known *= 2


def merge_transforms(transforms: list[np.ndarray], ends: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """Whether each entry of the transforms on end lies in a repeated interval of their merged order.

    The suffixes of such an interval have ``length`` bytes (an even number) in
    common.  ``ends`` tells the entries with so many bytes of their own string before
    them; only those are followed.  ``at`` is the interleave: the transform entry in
    each merged place.  If it is right for the first h bytes, dealing it out by
    the two bytes before each suffix makes it right for h + 2.  A place starts an
    interval once its common prefix with the place before has ended.  An interval
    of one suffix is finished and takes no part in later rounds.
    """
    before, first, back = np.concatenate(transforms), 0, []
    for own in transforms:  # from each suffix to the one two bytes longer
        longer = np.empty(len(own), np.int32)
        longer[np.argsort(own, kind="stable")] = np.arange(first, first + len(own), dtype=np.int32)
        back.append(longer)
        first += len(own)
    back, at = np.concatenate(back), np.flatnonzero(ends).astype(np.int32)
    interval = np.zeros(len(at), np.int32)
    for _ in range(length // 2):
        pair = before[at]
        dealt = np.argsort(pair, kind="stable")
        at, interval, pair = at[dealt], interval[dealt], pair[dealt]
        starts = np.ones(len(at) + 1, bool)
        starts[1:-1] = (interval[1:] != interval[:-1]) | (pair[1:] != pair[:-1])
        shared = ~(starts[:-1] & starts[1:])
        at, interval = back[at[shared]], np.cumsum(starts[:-1], dtype=np.int32)[shared]
    repeated = np.zeros(len(before), bool)
    repeated[at] = True
    return repeated


def repeated_strings(data: np.ndarray, offsets: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """For each byte of UTF-8 strings on end: whether the ``length`` bytes from it lie in its string and occur again in any."""
    if not len(data):
        return np.zeros(0, bool)
    place = np.arange(len(data)) + np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    text = np.zeros(len(data) + len(offsets) - 1, np.uint8)  # a zero ends each string; UTF-8 has no byte 255
    text[place] = data + np.uint8(1)
    ends = offsets[1:] + np.arange(1, len(offsets))
    cuts = [0]
    while cuts[-1] < len(text):  # whole strings, about SHARD_BYTES together
        cuts.append(int(ends[min(len(ends) - 1, np.searchsorted(ends, cuts[-1] + SHARD_BYTES))]))
    orders, transforms = zip(*[transform(text[low:high]) for low, high in zip(cuts[:-1], cuts[1:], strict=True)], strict=True)
    entry = np.concatenate([low + order for low, order in zip(cuts[:-1], orders, strict=True)])
    size = np.diff(offsets) + 1
    before = np.arange(len(text)) - np.repeat(ends - size, size)
    repeated = np.empty(len(text), bool)
    repeated[entry] = merge_transforms(list(transforms), before[entry] >= length, length)
    return repeated[place]


def _partial_repeats(unit: pa.Table) -> pa.Table:
    """(k1, k2, first, last): runs of repeated strings in stretches that occur once."""
    data, offsets = text_bytes(unit.column("bytes").combine_chunks())
    again = repeated_strings(data, offsets)
    stretch = np.repeat(np.arange(len(unit)), np.diff(offsets))
    again &= unit.column("n").to_numpy()[stretch] == 1
    edge = np.diff(np.concatenate(([0], again.view(np.int8), [0])))
    first, last = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1) - 1
    of = stretch[first]
    start = unit.column("start").to_numpy()[of] - offsets[of]
    return pa.table(
        {"k1": unit.column("k1").to_numpy()[of], "k2": unit.column("k2").to_numpy()[of], "first": (start + first).astype(np.int32), "last": (start + last).astype(np.int32)}
    )


def _common_repeats(keyed: DataFrame, common: DataFrame) -> DataFrame:
    """(k1, k2, first, last): the same as ``_partial_repeats``, for stretches too many to gather by their lowest hash.

    Strings meet by the hash of all their bytes.  The bytes of two of each are
    then compared, so that equal bytes decide here too.
    """
    spark = keyed.sparkSession
    wanted = checkpointed(spark, common.groupBy("k1", "k2").agg(F.collect_list(F.struct("low", "n", "start", "strings")).alias("wanted")))
    texts = keyed.join(bounded_broadcast(wanted, BROADCAST_ROWS), ["k1", "k2"])
    hashed = with_results(texts, _string_hashes(), [StructField("hashes", ArrayType(ArrayType(LongType())))], keep=["k1", "k2", "wanted"])
    hashed = checkpointed(spark, hashed).select("k1", "k2", F.inline(F.arrays_zip("wanted", "hashes")))
    strings = hashed.select("k1", "k2", "wanted.*", F.posexplode("hashes").alias("at", "hash")).withColumn("at", F.col("start") + F.col("at"))
    place = F.xxhash64("k1", "k2", "at")  # copies of a text are one place
    often = strings.groupBy("low", "hash").agg(F.min(place).alias("one"), F.max(place).alias("other")).where("one <> other")
    chosen = checkpointed(spark, often.select("low", "hash", F.explode(F.array("one", "other")).alias("place")))
    two = strings.withColumn("place", place).join(bounded_broadcast(chosen, BROADCAST_ROWS), ["low", "hash", "place"], "left_semi")
    two = two.select("k1", "k2", F.struct("low", "hash", F.col("at").alias("start"), F.lit(1).alias("strings")).alias("string"))
    two = checkpointed(spark, two.groupBy("k1", "k2").agg(F.collect_set("string").alias("wanted")))
    pieces = with_results(keyed.join(bounded_broadcast(two, BROADCAST_ROWS), ["k1", "k2"]), _extract, [StructField("pieces", ArrayType(BinaryType()))], keep=["wanted"])
    pieces = pieces.select(F.inline(F.arrays_zip("wanted", "pieces"))).groupBy("wanted.low", "wanted.hash")
    equal = checkpointed(spark, pieces.agg((F.min("pieces") == F.max("pieces")).alias("equal")).where("equal").select("low", "hash"))
    again = strings.where("n = 1").join(bounded_broadcast(equal, BROADCAST_ROWS), ["low", "hash"], "left_semi")
    return again.select("k1", "k2", F.col("at").alias("first"), F.col("at").alias("last"))


def repeated_runs(docs: DataFrame) -> DataFrame:
    """(k1, k2, runs) of texts with repeats; each run has the first and last start of repeated strings."""
    spark = docs.sparkSession
    keyed = docs.select(*text_keys(), "text")
    fields = [StructField(n, ArrayType(t)) for n, t in (("starts", IntegerType()), ("strings", IntegerType()), ("lows", LongType()), ("hashes", LongType()))]
    cut = checkpointed(spark, with_results(keyed.where(F.octet_length("text") >= LENGTH), _stretches(), fields, keep=["k1", "k2"]))
    each = cut.select("k1", "k2", F.inline(F.arrays_zip("starts", "strings", "lows", "hashes"))).toDF("k1", "k2", "start", "strings", "low", "hash")
    kinds = each.groupBy("low", "hash").agg(F.count("*").alias("n"), *[F.first(c).alias(c) for c in ("k1", "k2", "start", "strings")])
    kinds = checkpointed(spark, kinds)
    groups = kinds.groupBy("low").agg(F.sum("n").alias("all"), F.sum((F.col("n") == 1).cast("int")).alias("single"), F.count("*").alias("kinds")).where("all > 1")
    kinds = checkpointed(spark, kinds.join(groups, "low"))
    mixed = kinds.where("single > 0").where(F.col("kinds") <= UNIT_STRETCHES)
    common = kinds.where("single > 0").where(F.col("kinds") > UNIT_STRETCHES)
    units = max(1, mixed.count() // UNIT_STRETCHES)
    wanted = mixed.groupBy("k1", "k2").agg(F.collect_list(F.struct("low", "n", "start", "strings")).alias("wanted"))
    texts = keyed.join(bounded_broadcast(checkpointed(spark, wanted), BROADCAST_ROWS), ["k1", "k2"])
    pieces = with_results(texts, _extract, [StructField("pieces", ArrayType(BinaryType()))], keep=["k1", "k2", "wanted"])
    shards = (
        pieces.select("k1", "k2", F.inline(F.arrays_zip("wanted", "pieces")))
        .select("k1", "k2", F.pmod(F.xxhash64("wanted.low"), F.lit(units)).alias("unit"), "wanted.n", "wanted.start", F.col("pieces").alias("bytes"), "wanted.low")
        .dropDuplicates(["low", "k1", "k2", "start"])
    )
    partial = shards.groupBy("unit").applyInArrow(_partial_repeats, "k1 long, k2 long, first int, last int")
    whole = bounded_broadcast(kinds.where("n > 1").select("low", "hash"), BROADCAST_ROWS)
    full = each.join(whole, ["low", "hash"], "left_semi").select("k1", "k2", F.col("start").alias("first"), (F.col("start") + F.col("strings") - 1).alias("last"))
    if not common.isEmpty():
        partial = partial.union(_common_repeats(keyed, common))
    return full.union(partial).groupBy("k1", "k2").agg(F.collect_set(F.struct("first", "last")).alias("runs"))


def _remove(part: pa.RecordBatch) -> list[pa.Array]:
    data, offsets = text_bytes(part.column("text"))
    change = np.zeros(len(data) + 1, np.int64)
    runs = part.column("runs")
    count = np.diff(runs.offsets.to_numpy()) if len(runs) else np.zeros(0, np.int64)
    at = np.repeat(offsets[:-1], count)
    flat = runs.flatten()
    np.add.at(change, at + flat.field("first").to_numpy(), 1)
    np.add.at(change, at + flat.field("last").to_numpy() + LENGTH, -1)
    gone = np.cumsum(change[:-1]) > 0
    out = []
    for low, high in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
        own = gone[low:high]
        spans = int(own[:1].sum() + (own[1:] & ~own[:-1]).sum())
        out.append((high - low, int(own.sum()), spans, hashlib.sha256(data[low:high][~own].tobytes()).hexdigest()))
    return [pa.array([o[k] for o in out], t) for k, t in enumerate((pa.int64(), pa.int64(), pa.int64(), pa.string()))]


def removal_report(docs: DataFrame) -> DataFrame:
    """Per row: bytes, removed bytes and maximal removed spans, and the SHA-256 of what is left."""
    runs = bounded_broadcast(checkpointed(docs.sparkSession, repeated_runs(docs)), BROADCAST_ROWS)
    joined = docs.select("doc_id", "text", *text_keys()).join(runs, ["k1", "k2"], "left")
    joined = joined.withColumn("runs", F.coalesce("runs", F.array().cast("array<struct<first:int,last:int>>")))
    fields = [StructField(n, LongType()) for n in ("n_bytes", "n_removed", "n_spans")] + [StructField("kept_sha256", StringType())]
    return with_results(joined, _remove, fields, keep=["doc_id"])
