"""Spelling variants: rare words that are one edit away from a much commoner word.

All words of the texts are counted first.  Two words are *near* if one inserted,
deleted or replaced letter turns one into the other.  With the longer length m,
that holds exactly when the common prefix and the common suffix have m - 1 letters
or more together.

Pairs are found by dense tiles.  One edit falls into one piece of a word when the
m - 1 other letters are cut into pieces of two, so near words agree on all pieces
but one.  Words are laid out by these shared parts; as only two letters are open
in a part, no more than a few thousand different words can share one, however
large the vocabulary.  Each task then reads its words in that order, writes them
into padded letter matrices, aligned left and right, and compares blocks of rows
with the blocks that follow: prefix and suffix lengths grow column by column for
all pairs of a tile at once.  A pair counts only in the first part that it shares.

A word's *form* is its commonest near word, if that is ``RATIO`` times as common
or more.  Following forms leads to the word's *root*; counts grow at every step,
so chains are short and cannot run in circles.

Odd rows: null and empty texts have no words, repeated rows count as often as they
occur, and texts and words may have any length.  An empty table gives no rows.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagspark.llm.batches import SpanHasher, mix
from tagspark.session import checkpointed

LEAST_LETTERS = 7
LEAST_COUNT = 2
RATIO = 10
#: Words are cut into pieces of two letters, longer ones into this many pieces.
MOST_PIECES = 32
#: A task's word counts are passed on when this many words are held.
HELD_WORDS = 300_000
TILE = 32
_SPANS = SpanHasher()


def count_words(docs: DataFrame, text: str = "text", least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT) -> DataFrame:
    """(word, n): runs of Latin letters, A-Z in lower case, with their number in all texts."""
    run = re.compile("[a-zÀ-ÿ]{%d,}" % least_letters)

    def passed_on(held: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(held.keys(), pa.string()), pa.array(held.values(), pa.int64())], ["word", "n"])

    def counted(batches):
        held: Counter = Counter()
        for batch in batches:
            for value in batch.column(0):
                if value.is_valid:
                    # bytes are put in lower case for A-Z only
                    held.update(run.findall(value.as_py().encode().lower().decode()))
                if len(held) >= HELD_WORDS:
                    yield passed_on(held)
                    held = Counter()
        yield passed_on(held)

    counts = docs.select(text).mapInArrow(counted, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return counts.where(F.col("n") >= least_count)


def pieces(longer: int) -> np.ndarray:
    """Where the ``longer - 1`` letters that two near words share are cut: positions 0 to longer - 1."""
    n = max(1, min(MOST_PIECES, longer // 2))
    return np.arange(n + 1) * (longer - 1) // n


def _parts(batches):
    """For each word and each part that a near word would share: the part's hash, number and longer length."""
    for batch in batches:
        words = [w.encode("latin-1") for w in batch.column(0).to_pylist()]
        length = np.array([len(w) for w in words], np.int64)
        starts = np.concatenate(([0], np.cumsum(length)))[:-1]
        data = np.frombuffer(b"".join(words), np.uint8)
        for size in np.unique(length).tolist():
            rows = np.flatnonzero(length == size)
            first, last = starts[rows], starts[rows] + size
            for longer in (size, size + 1):
                cuts = pieces(longer)
                for k in range(len(cuts) - 1):
                    before = _SPANS(data, first, first + cuts[k])
                    after = _SPANS(data, last - (longer - 1 - cuts[k + 1]), last)
                    part = mix(before + mix(after + np.uint64(longer * MOST_PIECES + k)))
                    n = len(rows)
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(np.full(n, longer), pa.int32()), pa.array(part.view(np.int64)), pa.array(np.full(n, k), pa.int8()),
                            batch.column(0).take(pa.array(rows)), batch.column(1).take(pa.array(rows)),
                        ],
                        ["longer", "part", "piece", "word", "n"],
                    )


def _matrices(words: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """The words' letters padded with zeros to ``width`` columns, on the right and on the left."""
    left = np.frombuffer(b"".join(w.ljust(width, b"\0") for w in words), np.uint8).reshape(len(words), width)
    right = np.frombuffer(b"".join(w.rjust(width, b"\0") for w in words), np.uint8).reshape(len(words), width)
    return left, right


def _agreement(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each pair of rows of matching tiles (tile, row, column of letters): how many first columns are equal."""
    length = np.zeros((len(a), a.shape[1], b.shape[1]), np.int32)
    same = np.ones(length.shape, bool)
    for k in range(a.shape[2]):
        same &= a[:, :, None, k] == b[:, None, :, k]
        if not same.any():
            break
        length += same
    return length


def near_pairs(words: list[bytes], part: np.ndarray, piece: np.ndarray, longer: int) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers (i < j) of the near words among rows sorted by part; each pair only in its first shared part."""
    n = len(words)
    tiles = -(-n // TILE)
    fill = tiles * TILE - n
    left, right = (np.pad(m, ((0, fill), (0, 0))).reshape(tiles, TILE, longer) for m in _matrices(words, longer))
    length = np.pad(np.array([len(w) for w in words]), (0, fill)).reshape(tiles, TILE)
    group = np.pad(np.cumsum(np.concatenate(([0], part[1:] != part[:-1]))), (0, fill), constant_values=-1).reshape(tiles, TILE)
    number = np.pad(piece, (0, fill)).reshape(tiles, TILE)
    cuts = pieces(longer)
    most = max(1, (1 << 22) // (TILE * TILE))  # tiles compared at once
    firsts, seconds = [], []
    for step in range(tiles):
        # blocks whose last part goes on into the block ``step`` further
        at = np.flatnonzero(group[: tiles - step, -1] >= group[step:, 0]) if step else np.arange(tiles)
        at = at[group[at + step, 0] >= 0]
        if not len(at):
            break
        for begin in range(0, len(at), most):
            a = at[begin : begin + most]
            b = a + step
            prefix = _agreement(left[a], left[b])
            suffix = _agreement(right[a][:, :, ::-1], right[b][:, :, ::-1])
            near = (prefix + suffix >= longer - 1) & (prefix < longer) & (group[a][:, :, None] == group[b][:, None, :])
            near &= np.maximum(length[a][:, :, None], length[b][:, None, :]) == longer
            if not step:
                near &= np.triu(np.ones((TILE, TILE), bool), 1)
            tile, i, j = np.nonzero(near)
            p, s = prefix[tile, i, j], suffix[tile, i, j]
            # the first piece that leaves all letters outside it equal
            first = np.argmax((cuts[:-1] <= p[:, None]) & (longer - 1 - cuts[1:] <= s[:, None]), axis=1)
            own = first == number[a[tile], i]
            firsts.append(a[tile[own]] * TILE + i[own])
            seconds.append(b[tile[own]] * TILE + j[own])
    return np.concatenate(firsts), np.concatenate(seconds)


def _near_words(table: pa.Table) -> pa.RecordBatch:
    """For each word of whole parts that has near words there: their number and the commonest of them."""
    word, n = table.column("word").to_pylist(), table.column("n").to_numpy()
    coded = [w.encode("latin-1") for w in word]
    longer, part, piece = (table.column(c).to_numpy() for c in ("longer", "part", "piece"))
    found = []
    edges = np.flatnonzero(np.concatenate(([True], longer[1:] != longer[:-1], [True])))
    for first, last in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
        i, j = near_pairs(coded[first:last], part[first:last], piece[first:last], int(longer[first]))
        found += [np.stack((i, j)) + first, np.stack((j, i)) + first]
    own, other = np.concatenate(found, axis=1)
    rank = np.empty(len(word), np.int64)  # by falling count, then in letter order
    rank[sorted(range(len(word)), key=lambda k: (-n[k], coded[k]))] = np.arange(len(word))
    order = np.lexsort((rank[other], own))
    own, other = own[order], other[order]
    first = np.flatnonzero(np.concatenate(([True], own[1:] != own[:-1]))) if len(own) else np.zeros(0, np.int64)
    count = np.diff(np.concatenate((first, [len(own)])))
    names = pa.array(word, pa.string())
    return pa.RecordBatch.from_arrays(
        [names.take(pa.array(own[first])), pa.array(count, pa.int64()), names.take(pa.array(other[first])), pa.array(n[other[first]], pa.int64())],
        ["word", "n_near", "form", "form_n"],
    )


def _compare(batches):
    """Near words among rows sorted by (longer, part); a part that spans two batches is compared whole."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        part = batch.column("part").to_numpy()
        changes = np.flatnonzero(part[1:] != part[:-1])
        if held and len(part) and held[-1].column("part")[-1].as_py() != part[0]:
            changes = np.concatenate(([-1], changes))
        if not len(changes):
            held.append(batch)
            continue
        cut = int(changes[-1]) + 1
        yield _near_words(pa.Table.from_batches([*held, batch.slice(0, cut)]))
        held = [batch.slice(cut)]
    if held and sum(map(len, held)):
        yield _near_words(pa.Table.from_batches(held))


def near_words(counts: DataFrame) -> DataFrame:
    """(word, n, n_near, form, form_n) for each of the counted words; ``form`` is the commonest near word."""
    parts = counts.select("word", "n").mapInArrow(_parts, "longer int, part long, piece byte, word string, n long")
    ordered = parts.repartition("longer", "part").sortWithinPartitions("longer", "part")
    found = ordered.mapInArrow(_compare, "word string, n_near long, form string, form_n long")
    none = counts.select("word", F.lit(0).cast("long").alias("n_near"), F.lit(None).cast("string").alias("form"), F.lit(None).cast("long").alias("form_n"), "n")
    best = F.min(F.when(F.col("form").isNotNull(), F.struct((-F.col("form_n")).alias("less"), "form")))
    both = none.unionByName(found, allowMissingColumns=True).groupBy("word").agg(F.max("n").alias("n"), F.sum("n_near").alias("n_near"), best.alias("best"))
    return both.select("word", "n", "n_near", F.col("best.form").alias("form"), (-F.col("best.less")).alias("form_n"))


def with_roots(words: DataFrame) -> DataFrame:
    """(word, form, ...) with the ``root`` that following forms leads to; the word itself without a form.

    Every round joins each word's goal with that goal's own, so goals lie twice as far each time.
    """
    spark = words.sparkSession
    goals = checkpointed(spark, words.where("form is not null").select("word", F.col("form").alias("root")))
    while True:
        further = goals.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = checkpointed(spark, goals.join(further, "root", "left").select("word", "root", "next"))
        if joined.where("next is not null").isEmpty():
            break
        goals = joined.select("word", F.coalesce("next", "root").alias("root"))
    return words.join(goals, "word", "left").withColumn("root", F.coalesce("root", "word"))


def variants(docs: DataFrame, text: str = "text", ratio: int = RATIO) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for each word of the texts."""
    counts = checkpointed(docs.sparkSession, count_words(docs, text))
    found = near_words(counts)
    common = F.col("form_n") >= ratio * F.col("n")
    found = checkpointed(docs.sparkSession, found.withColumn("form", F.when(common, F.col("form"))).withColumn("form_n", F.when(common, F.col("form_n"))))
    return with_roots(found).select("word", "form", "root", "n", "n_near", "form_n")
