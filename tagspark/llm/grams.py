"""Which byte n-grams a text contains, as hashed buckets."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

from tagspark.llm.batches import lower_table

_LOWER = lower_table()


def gram_buckets(data: np.ndarray, sizes: Sequence[int], bits: int) -> Iterator[np.ndarray]:
    """For each size, ascending, the bucket (0 to 2^bits - 1) of the n-gram from each byte on; A-Z count as lower case."""
    low = _LOWER[data].astype(np.uint64)
    code = np.zeros(len(low), np.uint64)
    for size in range(1, max(sizes) + 1):
        code = code[: max(0, len(low) - size + 1)] * np.uint64(257) + low[size - 1 :]
        if size in sizes:
            yield (((code + np.uint64(size << 40)) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - bits)).astype(np.int32)


def gram_sets(data: np.ndarray, offsets: np.ndarray, sizes: Sequence[int], bits: int) -> Iterator[np.ndarray]:
    """For each text its buckets of all ``sizes``, ascending, each once; no n-gram spans two texts."""
    buckets = list(zip(sizes, gram_buckets(data, sizes, bits), strict=True))
    present = np.zeros(1 << bits, bool)
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
        for size, bucket in buckets:
            present[bucket[start : max(start, end - size + 1)]] = True
        found = np.flatnonzero(present)
        present[found] = False
        yield found


def sum_over_grams(data: np.ndarray, offsets: np.ndarray, sizes: Sequence[int], bits: int, weights: np.ndarray) -> np.ndarray:
    """For each text the sum of ``weights`` over its distinct buckets; quick where most weights are zero."""
    keys = []
    for size, bucket in zip(sizes, gram_buckets(data, sizes, bits), strict=True):
        at = np.flatnonzero(weights[bucket])
        text = np.searchsorted(offsets, at, "right") - 1
        inside = at + size <= offsets[text + 1]
        keys.append((text[inside] << bits) | bucket[at[inside]])
    keys = np.unique(np.concatenate(keys))
    return np.bincount(keys >> bits, weights[keys & ((1 << bits) - 1)], minlength=len(offsets) - 1)
