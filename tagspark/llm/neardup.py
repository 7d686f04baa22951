"""Near-duplicate documents: an n-gram Jaccard join with MinHash banding.

Two texts are linked when the sets of their five-word runs have a Jaccard
similarity of at least ``SIMILARITY``.  Candidates come from MinHash bands:
texts that agree on a whole band meet in a bucket.  ``plan_bands`` picks the
numbers of bands and rows that reach the target recall at the threshold.  Every
candidate pair is then verified on its full n-gram sets.

Work is bounded on skewed corpora: equal texts are one text with a count;
buckets with the same members are verified once; a large bucket is cut into
blocks that are compared two at a time, each task holding two blocks.  Tasks
return link counts and a spanning forest, never all pairs.  Linked texts form
classes through rounds of star contraction on the forest.

Odd rows: a text of one to four words is a single run; a null or wordless text
has no links and is its own class.  Repeated rows count as copies.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField

from tagspark.llm.batches import SPACED, SpanHasher, find_words, lists, mix, signed, text_bytes, windows, with_results
from tagspark.operators.matching import bounded_broadcast
from tagspark.session import checkpointed

SIMILARITY = 0.8
RUN_WORDS = 5
RECALL = 0.999
MOST_HASHES = 64
#: Texts of a bucket that one side of a comparison task holds.
BLOCK_TEXTS = 512
#: Key tables up to this many rows (some 25 bytes each) are broadcast; larger ones are joined by shuffle.
BROADCAST_ROWS = 1_000_000


def plan_bands(similarity: float = SIMILARITY, recall: float = RECALL, most: int = MOST_HASHES) -> tuple[int, int]:
    """(bands, rows) that find a pair at the threshold with probability ``recall``.

    More rows mean fewer false candidates but more bands; the most rows that
    ``most`` hashes allow are taken.
    """
    best = None
    for rows in range(1, most + 1):
        bands = int(np.ceil(np.log(1 - recall) / np.log1p(-(similarity**rows))))
        if bands * rows <= most:
            best = (bands, rows)
    if best is None:
        raise ValueError("no band plan reaches the recall with so few hashes")
    return best


class Runs:
    """The five-word runs of texts, as 64-bit hashes."""

    def __init__(self) -> None:
        self.hash = SpanHasher()

    def __call__(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Hash and text of every run, in order."""
        data, offsets = text_bytes(column)
        starts, ends, of = find_words(data, offsets, SPACED)
        runs, _, text = windows(self.hash(data, starts, ends), of, len(column), RUN_WORDS)
        return runs, text


def _band_hashes(bands: int, rows: int):
    runs_of = Runs()
    factors, shifts = np.random.default_rng(5).integers(1, 1 << 63, (2, bands, rows), np.uint64)
    factors |= np.uint64(1)

    def compute(part: pa.RecordBatch) -> list[pa.Array]:
        runs, text = runs_of(part.column("text"))
        count = np.bincount(text, minlength=len(part))
        some = np.flatnonzero(count)
        first = (np.cumsum(count) - count)[some]
        out = np.empty((len(some), bands), np.uint64)
        for b in range(bands if len(some) else 0):
            value = np.full(len(some), b, np.uint64)
            for factor, shift in zip(factors[b], shifts[b], strict=True):
                value = mix(value + np.minimum.reduceat(runs * factor + shift, first))
            out[:, b] = value
        return [lists(signed(out.ravel()), (count > 0) * bands)]

    return compute


def _linked(group: pa.Table, runs_of: Runs, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Which texts of a comparison task are linked here, and each one's lowest linked neighbour transitively."""
    n = len(group)
    runs, text = runs_of(group.column("text").combine_chunks())
    pairs = np.unique(np.stack([runs, text.astype(np.uint64)]), axis=1) if n != 2 else None
    if pairs is None:
        a, b = np.unique(runs[text == 0]), np.unique(runs[text == 1])
        size, shared = np.array([len(a), len(b)]), np.zeros((2, 2))
        shared[0, 1] = shared[1, 0] = len(np.intersect1d(a, b, assume_unique=True))
    else:
        text = pairs[1].astype(np.int64)
        size, shared = np.bincount(text, minlength=n), np.zeros((n, n))
        _, run, holders = np.unique(pairs[0], return_inverse=True, return_counts=True)
        common = holders[run] > 1
        column = (np.cumsum(holders > 1) - 1)[run[common]]
        text = text[common]
        for low in range(0, int(column.max(initial=-1)) + 1, 4096):
            inside = (column >= low) & (column < low + 4096)
            have = np.zeros((n, 4096), np.float32)
            have[text[inside], column[inside] - low] = 1
            shared += have @ have.T
    link = shared >= similarity * (size[:, None] + size - shared) - 1e-9
    np.fill_diagonal(link, False)
    if group.column("low")[0] != group.column("high")[0]:  # pairs within a block have a task of their own
        block = group.column("block").to_numpy()
        link &= block[:, None] != block
    here = group.column("bucket")[0].as_py()
    earlier = [{g for g in x if g < here} for x in group.column("buckets").to_pylist()]
    names = {g: k for k, g in enumerate(sorted(set().union(*earlier)))}
    if names:  # a pair that also meets in an earlier bucket is counted there
        inside = np.zeros((n, len(names)), np.float32)
        for i, x in enumerate(earlier):
            inside[i, [names[g] for g in x]] = 1
        link &= inside @ inside.T == 0
    root = np.arange(n)
    while True:
        lower = np.minimum(root, np.where(link, root, n).min(axis=1))
        lower = lower[lower]
        if (lower == root).all():
            return link, root
        root = lower


def _verify(similarity: float):
    runs_of = Runs()

    def compare(group: pa.Table) -> pa.Table:
        link, root = _linked(group, runs_of, similarity)
        links = link @ group.column("copies").to_numpy()
        some = np.flatnonzero(links)
        key = group.column("key").combine_chunks()
        return pa.table({"key": key.take(pa.array(some)), "links": pa.array(links[some], pa.int64()), "to": key.take(pa.array(root[some]))})

    return compare


def components(edges: DataFrame) -> DataFrame:
    """(a, b): every node ``a`` with edges, but for the lowest of its component, which is ``b``.

    Each round links a node's neighbours to the lowest of them, first the
    higher, then the lower ones; paths shrink by a constant factor a round.
    """
    spark = edges.sparkSession
    edges = checkpointed(spark, edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        higher = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        lowest = higher.groupBy("a").agg(F.min("b").alias("m"))
        lower = higher.join(lowest, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = checkpointed(spark, lower.union(lowest.select("a", F.col("m").alias("b"))).distinct())
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state:
            return edges
        state = now


def text_key() -> Column:
    """A text's digest; a null text has that of an empty one."""
    return F.unhex(F.md5(F.coalesce("text", F.lit(""))))


def classes(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """(doc_id, key, class_key, class_id, n_links) for each row of ``docs``.

    ``class_id`` is the lowest doc_id of the class, ``n_links`` the number of
    other rows whose texts are similar enough, ``key`` the text's digest and
    ``class_key`` the class's own.
    """
    spark = docs.sparkSession
    keyed = docs.select("doc_id", text_key().alias("key"), "text")
    banded = with_results(keyed, _band_hashes(*plan_bands(similarity)), [StructField("bands", ArrayType(LongType()))], keep=["doc_id", "key"])
    rows = checkpointed(spark, banded)
    texts = rows.where(F.size("bands") > 0).groupBy("key").agg(F.count("*").alias("copies"), F.first("bands").alias("bands"))
    places = texts.select("key", "copies", F.explode("bands").alias("band"))
    shared = places.groupBy("band").agg(F.count("*").alias("size"), F.bit_xor(F.xxhash64("key")).alias("all")).where("size > 1")
    meetings = places.join(shared, "band").select("key", "copies", "size", F.xxhash64("size", "all").alias("bucket")).distinct()
    members = checkpointed(
        spark, meetings.groupBy("key", "copies").agg(F.collect_list(F.struct("bucket", "size")).alias("meets"), F.collect_list("bucket").alias("buckets"))
    )
    wanted = bounded_broadcast(members.select("key"), BROADCAST_ROWS)
    candidates = keyed.select("key", "text").join(wanted, "key", "left_semi").dropDuplicates(["key"])
    blocks = F.ceil(F.col("meet.size") / BLOCK_TEXTS).cast("int")
    tasks = (
        candidates.join(members, "key")
        .select("key", "copies", "buckets", "text", F.explode("meets").alias("meet"))
        .select("*", F.pmod(F.xxhash64("key"), blocks).cast("int").alias("block"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
        .select("key", "copies", "buckets", "text", "block", F.col("meet.bucket").alias("bucket"), F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    )
    found = checkpointed(spark, tasks.groupBy("bucket", "low", "high").applyInArrow(_verify(similarity), "key binary, links long, to binary"))
    links = found.groupBy("key").agg(F.sum("links").alias("links"))
    forest = components(found.select(F.col("key").alias("a"), F.col("to").alias("b")))
    named = (
        rows.select("doc_id", "key", (F.size("bands") > 0).alias("worded"))
        .join(texts.select("key", "copies"), "key", "left")
        .join(links, "key", "left")
        .join(forest.select(F.col("a").alias("key"), F.col("b").alias("root")), "key", "left")
        .withColumn("root", F.coalesce("root", "key"))
    )
    lowest = named.where("worded").groupBy("root").agg(F.min("doc_id").alias("class_id"))
    return named.join(lowest, "root", "left").select(
        "doc_id",
        "key",
        F.when(F.col("worded"), F.col("root")).otherwise(F.unhex(F.md5(F.concat_ws(" ", F.hex("key"), "doc_id")))).alias("class_key"),
        F.when(F.col("worded"), F.col("class_id")).otherwise(F.col("doc_id")).alias("class_id"),
        F.when(F.col("worded"), F.coalesce("links", F.lit(0)) + F.col("copies") - 1).otherwise(0).cast("long").alias("n_links"),
    )


def keep_first(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One row of each class: the one with the lowest doc_id, all columns as they are."""
    spark = docs.sparkSession
    rows = classes(docs, similarity).groupBy("class_key", "doc_id", "key").count()
    rows = checkpointed(spark, rows)
    first = rows.groupBy("class_key").agg(F.min(F.struct("doc_id", "key")).alias("first"))
    rows = checkpointed(spark, rows.join(first, "class_key").select(
        F.col("doc_id").alias("_id"), F.col("key").alias("_key"), "count", (F.struct("doc_id", "key") == F.col("first")).alias("stays")
    ))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (text_key() == F.col("_key"))
    left = docs.join(bounded_broadcast(rows.where("not stays"), BROADCAST_ROWS), same, "left_anti")
    repeated = bounded_broadcast(rows.where("stays and count > 1"), BROADCAST_ROWS)
    once = left.join(repeated, same, "left_semi").withColumn("_text", text_key()).dropDuplicates(["doc_id", "_text"]).drop("_text")
    return left.join(repeated, same, "left_anti").unionByName(once)
