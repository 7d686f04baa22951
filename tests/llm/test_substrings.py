"""Helpers of the removal of repeated substrings; texts made up for the tests."""

from __future__ import annotations

import time

import numpy as np
import pyarrow as pa

from tagspark.llm import substrings
from tagspark.llm.batches import SpanHasher

WANTED = pa.list_(pa.struct([("start", pa.int32()), ("strings", pa.int32())]))


def batch(texts, wanted):
    return pa.RecordBatch.from_arrays([pa.array(texts), pa.array([[{"start": s, "strings": n} for s, n in w] for w in wanted], WANTED)], ["text", "wanted"])


def test_stretches_and_their_strings_are_those_asked_for():
    texts = ["skipped" * 50, "añb漢" * 100, "xyz" * 200]
    wanted = [[(0, 1)], [(0, 3), (101, 7)], [(5, 2)]]
    part = batch(texts, wanted).slice(1)
    pieces = [[t.encode()[s : s + n + substrings.LENGTH - 1] for s, n in w] for t, w in zip(texts[1:], wanted[1:], strict=True)]
    assert substrings._extract(part)[0].to_pylist() == pieces
    hashes = substrings._string_hashes()(part)[0].to_pylist()
    assert [[len(h) for h in row] for row in hashes] == [[n for _, n in w] for w in wanted[1:]]
    kinds = {}  # equal strings hash alike, others apart
    for row, own in zip(hashes, pieces, strict=True):
        for values, piece in zip(row, own, strict=True):
            for at, value in enumerate(values):
                kinds.setdefault(piece[at : at + substrings.LENGTH], set()).add(value)
    assert all(len(v) == 1 for v in kinds.values()) and len({min(v) for v in kinds.values()}) == len(kinds)


def test_many_short_stretches_are_hashed_in_one_go():
    text = "".join(np.random.default_rng(1).choice(list("abcdefgh "), 200_000))
    compute, hasher, part = substrings._string_hashes(), SpanHasher(), batch([text], [[(k, 90) for k in range(0, 190_000, 100)]])
    data, at = np.frombuffer(text.encode(), np.uint8), np.arange(len(text) - 199)

    def least(work):
        took = []
        for _ in range(4):
            began = time.process_time()
            work()
            took.append(time.process_time() - began)
        return min(took)

    assert least(lambda: compute(part)) < 8 * least(lambda: hasher(data, at, at + substrings.LENGTH))
