"""Text likelihood over all subword segmentations.

The pieces come from an existing subword vocabulary; their probabilities are
estimated from the training texts.  A word's probability is the sum over every
way to build it from pieces, found by a forward recursion in log space along
its bytes (single bytes are pieces too, so every word has one).  Pieces never
span words, so a text's probability is the product of its words' and the end's,
and each distinct word of the corpus is worked out once.

A table of all distinct words holds their training counts and probabilities.
The most frequent ``HEAD_WORDS`` of them go to every task and settle most
tokens; the rest, none of which is frequent, are joined by shuffle.

Words are runs of characters other than ASCII white space, A-Z in lower case.
Odd rows: a null text is an empty one, just its end; repeated rows are each
scored, and each counts in training; without training texts every count is 0.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField

from tagspark.llm.batches import SPACED, SpanHasher, blocks, find_words, lists, lower_table, mix, signed, text_bytes, with_results
from tagspark.session import checkpointed

HEAD_WORDS = 200_000
_LOWER = lower_table()
_SPACE = "▁".encode()  # begins a word in the vocabulary's pieces


def _spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The bytes of spans as a string column."""
    size = ends - starts
    to = np.cumsum(size) - size
    at = np.arange(int(size.sum())) + np.repeat(starts - to, size)
    return pa.StringArray.from_buffers(len(size), pa.py_buffer(np.append(to, size.sum()).astype(np.int32)), pa.py_buffer(data[at]))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(hash, word, seen, learned): each batch's distinct words with their counts in all and in training texts."""
    hasher = SpanHasher()
    for batch in batches:
        found = []
        for part in blocks(batch, "text"):
            data, offsets = text_bytes(part.column("text"))
            data = _LOWER[data]
            starts, ends, of = find_words(data, offsets, SPACED)
            if len(starts):
                learn = part.column("learn").to_numpy(zero_copy_only=False).astype(bool)[of]
                hashes, first, word = np.unique(hasher(data, starts, ends), return_index=True, return_inverse=True)
                found.append((hashes, np.bincount(word), np.bincount(word, learn), _spans(data, starts[first], ends[first])))
        if found:
            hashes, first, word = np.unique(np.concatenate([f[0] for f in found]), return_index=True, return_inverse=True)
            seen, learned = (np.bincount(word, np.concatenate([f[k] for f in found])).astype(np.int64) for k in (1, 2))
            words = pa.concat_arrays([f[3] for f in found]).take(pa.array(first))
            yield pa.RecordBatch.from_arrays([signed(hashes), words, pa.array(seen), pa.array(learned)], ["hash", "word", "seen", "learned"])


class Pieces:
    """A subword vocabulary, read from the bytes of its model file."""

    def __init__(self, model: bytes) -> None:
        self.model = model

    def __reduce__(self) -> tuple:
        return Pieces, (self.model,)

    @property
    def processor(self) -> sentencepiece.SentencePieceProcessor:
        if "_processor" not in self.__dict__:
            self._processor = sentencepiece.SentencePieceProcessor(model_proto=self.model)
        return self._processor

    def texts(self) -> list[bytes | None]:
        """The bytes each piece stands for; None for control pieces."""
        p = self.processor
        return [
            bytes([int(p.id_to_piece(k)[3:5], 16)]) if p.is_byte(k) else None if p.is_control(k) or p.is_unknown(k) else p.id_to_piece(k).encode()
            for k in range(p.get_piece_size())
        ]

    def count(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """(piece, n): pieces in the vocabulary's own segmentation of the training words."""
        total = np.zeros(self.processor.get_piece_size())
        for batch in batches:
            cut = self.processor.encode(batch.column("word").to_pylist(), num_threads=1)
            pieces = np.fromiter((p for c in cut for p in c), np.int64)
            total += np.bincount(pieces, np.repeat(batch.column("learned").to_numpy(), [len(c) for c in cut]), len(total))
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["piece", "n"])


class Lattice:
    """Log probabilities (base e) of words over all their segmentations."""

    def __init__(self, pieces: dict[bytes, float]) -> None:
        by_hash = {self._code(piece): log for piece, log in pieces.items()}
        self.longest = max(map(len, pieces))
        self.codes = np.array(sorted(by_hash), np.uint64)
        self.logs = np.array([by_hash[int(c)] for c in self.codes])
        self.filter = np.zeros(1 << 20, bool)
        self.filter[self.codes >> np.uint64(44)] = True

    @staticmethod
    def _code(piece: bytes) -> int:
        code = np.zeros(1, np.uint64)
        for byte in piece:
            code = code * np.uint64(0x9E3779B97F4A7C15) + np.uint64(byte + 1)
        return int(mix(code)[0])

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """One log probability for each of the words that lie on end in ``data``; minus infinity if no pieces build it."""
        end = np.repeat(offsets[1:], np.diff(offsets))
        code = np.zeros(len(data), np.uint64)
        froms, tos, logs = [], [], []
        for size in range(1, self.longest + 1):
            code = code[: max(0, len(data) - size + 1)] * np.uint64(0x9E3779B97F4A7C15) + (data[size - 1 :].astype(np.uint64) + np.uint64(1))
            mixed = mix(code)
            at = np.flatnonzero(self.filter[mixed >> np.uint64(44)])
            at = at[at + size <= end[at]]
            place = np.minimum(np.searchsorted(self.codes, mixed[at]), len(self.codes) - 1)
            real = self.codes[place] == mixed[at]
            froms.append(at[real])
            tos.append(at[real] + size)
            logs.append(self.logs[place[real]])
        start, to, log = map(np.concatenate, (froms, tos, logs))
        step = to - offsets[np.searchsorted(offsets, start, "right") - 1]  # bytes of the word up to the piece's end
        order = np.lexsort((to, step))
        start, to, log, step = start[order], to[order], log[order], step[order]
        # A word's first byte and the end of the word before share a place, so sums up to
        # a place are kept at its last byte, and the pieces that begin a word start from 0.
        total = np.full(len(data), -np.inf)
        begins = np.zeros(len(data) + 1, bool)
        begins[offsets] = True
        cuts = np.concatenate(([0], np.flatnonzero(np.diff(step)) + 1, [len(step)]))
        for low, high in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
            value = log[low:high] + np.where(begins[start[low:high]], 0.0, total[start[low:high] - 1])
            first = np.flatnonzero(np.diff(to[low:high], prepend=-1))
            most = np.maximum.reduceat(value, first)
            most[np.isinf(most)] = 0.0  # only places that no pieces reach lead here
            each = np.diff(np.append(first, high - low))
            with np.errstate(divide="ignore"):
                total[to[low:high][first] - 1] = most + np.log(np.add.reduceat(np.exp(value - np.repeat(most, each)), first))
        return total[offsets[1:] - 1]


def piece_logs(counts: dict[int, float], texts: list[bytes | None], ends: float) -> tuple[dict[bytes, float], float]:
    """Add-one log probabilities of the pieces, and of the end of a text."""
    usable = [k for k, t in enumerate(texts) if t]
    total = math.log(sum(counts.get(k, 0) for k in usable) + len(usable) + ends + 1)
    logs: dict[bytes, float] = {}
    for k in usable:
        log = math.log(counts.get(k, 0) + 1) - total
        logs[texts[k]] = float(np.logaddexp(logs[texts[k]], log)) if texts[k] in logs else log
    return logs, math.log(ends + 1) - total


def word_table(docs: DataFrame, vocabulary: bytes) -> tuple[DataFrame, float, int]:
    """(hash, word, seen, learned, log10p) of every distinct word, log10p of the end, and the number of training texts.

    ``docs`` needs text and learn (whether to train on the row).
    """
    spark = docs.sparkSession
    parts = docs.select("text", "learn").mapInArrow(_count_words, "hash long, word string, seen long, learned long")
    words = checkpointed(spark, parts.groupBy("hash", "word").agg(F.sum("seen").alias("seen"), F.sum("learned").alias("learned")))
    texts = docs.where("learn").count()
    pieces = Pieces(vocabulary)
    counted = words.where("learned > 0").select("word", "learned").mapInArrow(pieces.count, "piece long, n double")
    counts = {r.piece: r.n for r in counted.groupBy("piece").agg(F.sum("n").alias("n")).collect()}  # at most one row a piece
    logs, end = piece_logs(counts, pieces.texts(), texts)
    lattice = Lattice(logs)

    def weigh(part: pa.RecordBatch) -> list[pa.Array]:
        data, offsets = text_bytes(part.column("word"))
        size = np.diff(offsets)
        to = offsets + len(_SPACE) * np.arange(len(offsets))
        spaced = np.empty(len(data) + len(_SPACE) * len(part), np.uint8)
        spaced[(to[:-1, None] + np.arange(len(_SPACE))).ravel()] = np.tile(np.frombuffer(_SPACE, np.uint8), len(part))
        spaced[np.arange(len(data)) + np.repeat(len(_SPACE) * np.arange(1, len(part) + 1), size)] = data
        return [pa.array(lattice(spaced, to) / math.log(10))]

    weighed = with_results(words, weigh, [StructField("log10p", DoubleType())], text="word", keep=["hash", "seen", "learned"])
    return checkpointed(spark, weighed), end / math.log(10), texts


def score(docs: DataFrame, vocabulary: bytes, head_words: int = HEAD_WORDS) -> DataFrame:
    """``docs`` (without text) with n_tokens, n_known, train_tokens, base_score and score, both in log10.

    ``base_score`` is that of an add-one unigram model over the same words.
    """
    spark = docs.sparkSession
    words, end, texts = word_table(docs, vocabulary)
    train, distinct = words.agg(F.coalesce(F.sum("learned"), F.lit(0)), F.count(F.when(F.col("learned") > 0, 1))).first()
    train, distinct = train + texts, distinct + (texts > 0)
    least = _head_floor(words, head_words)
    head = words.where(F.col("seen") >= least).toPandas().sort_values("hash")
    hashes = head["hash"].to_numpy(np.int64)
    values = np.column_stack([np.log10(head["learned"] + 1.0), head["log10p"], head["learned"] > 0]).astype(np.float64).reshape(-1, 3)
    hasher = SpanHasher()

    def settle(part: pa.RecordBatch) -> list[pa.Array]:
        data, offsets = text_bytes(part.column("text"))
        data = _LOWER[data]
        starts, ends, of = find_words(data, offsets, SPACED)
        own, token = np.unique(hasher(data, starts, ends).view(np.int64), return_inverse=True)
        place = np.minimum(np.searchsorted(hashes, own), max(0, len(hashes) - 1))
        known = hashes[place] == own if len(hashes) else np.zeros(len(own), bool)
        place, known = place[token], known[token]
        sums = [np.bincount(of[known], values[place[known], k], len(part)).astype(float) for k in range(3)]
        return [
            pa.array(np.bincount(of, minlength=len(part)) + 1, pa.int64()),
            *(pa.array(s, pa.float64()) for s in sums),
            lists(pa.array(own[token[~known]]), np.bincount(of[~known], minlength=len(part))),
        ]

    fields = [StructField("n_tokens", LongType()), *(StructField(c, DoubleType()) for c in ("_counts", "_log10p", "_known")), StructField("_rest", ArrayType(LongType()))]
    kept = [c for c in docs.columns if c not in ("text", "learn", "n_known", "train_tokens", "base_score", "score")]
    rows = checkpointed(spark, with_results(docs, settle, fields, keep=kept)).withColumn("_row", F.monotonically_increasing_id())
    rest = (
        rows.select("_row", F.explode("_rest").alias("hash"))
        .join(words.where(F.col("seen") < least), "hash")
        .groupBy("_row")
        .agg(F.sum(F.log10(F.col("learned") + 1.0)).alias("counts"), F.sum("log10p").alias("log10p"), F.count(F.when(F.col("learned") > 0, 1)).alias("known"))
    )
    both = lambda a, b: F.col(a) + F.coalesce(b, F.lit(0))
    return rows.join(rest, "_row", "left").select(
        *[c for c in kept if c != "n_tokens"],
        "n_tokens",
        (both("_known", "known") + int(texts > 0)).cast("long").alias("n_known"),
        F.lit(train).cast("long").alias("train_tokens"),
        (both("_counts", "counts") + math.log10(texts + 1) - F.col("n_tokens") * math.log10(train + distinct + 1)).alias("base_score"),
        (both("_log10p", "log10p") + end).alias("score"),
    )


def _head_floor(words: DataFrame, most: int) -> int:
    """The lowest count for which at most ``most`` words have it or a higher one."""
    steps = words.groupBy(F.floor(F.log2("seen") * 8).alias("step")).agg(F.count("*").alias("n"), F.min("seen").alias("least"))
    total, floor = 0, 1 << 62
    for r in steps.orderBy(F.desc("step")).collect():  # at most 512 steps
        total += r.n
        if total > most:
            break
        floor = r.least
    return floor
