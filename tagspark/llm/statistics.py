"""Statistics of whole texts: how long, varied, loud and repetitive they are."""

from __future__ import annotations

import numpy as np

from tagspark.llm.batches import SPACED, SpanHasher, find_words, lower_table, members, windows

_SPANS = SpanHasher()
_LOWER = lower_table()
_CLASSES = {
    "upper": members((0x41, 0x5A)),
    "lower": members((0x61, 0x7A)),
    "digits": members((0x30, 0x39)),
    "beyond_ascii": members((0x80, 0xFF)),
    "stops": members((0x2C, 0x2C), (0x2E, 0x2E), (0x3B, 0x3B)),
    "loud": members((0x21, 0x21), (0x3F, 0x3F)),
    "symbols": members((0x23, 0x26), (0x2A, 0x2B), (0x3C, 0x3E), (0x40, 0x40), (0x5B, 0x60), (0x7B, 0x7E)),
    "slashes": members((0x2F, 0x2F), (0x3A, 0x3A)),
    "line_ends": members((0x0A, 0x0A)),
}
NAMES = (
    "bytes", "words", "lines", *_CLASSES, "word_bytes", "word_spread", "longest_word", "one_letter_words", "capitalised_words",
    "upper_words", "symbol_words", "distinct_words", "same_as_last", "same_as_last_but_one", "distinct_triples", "distinct_lines",
)


def _distinct(text_of: np.ndarray, h: np.ndarray, n: int) -> np.ndarray:
    """The number of different hashes in each text."""
    order = np.lexsort((h, text_of))
    t, v = text_of[order], h[order]
    new = np.ones(len(t), bool)
    new[1:] = (t[1:] != t[:-1]) | (v[1:] != v[:-1])
    return np.bincount(t[new], minlength=n)


def measure(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of numbers for each text, in the order of ``NAMES``: logarithms of sizes, else shares or means.

    A share of nothing is 0, so an empty text is a row of zeros.
    """
    n = len(offsets) - 1
    size = np.diff(offsets)
    text = np.repeat(np.arange(n), size)
    starts, ends, of = find_words(data, offsets, SPACED)
    count = np.bincount(of, minlength=n)
    line_starts, line_ends, line_of = find_words(data, offsets, ~_CLASSES["line_ends"])
    lines = np.bincount(line_of, minlength=n)

    def share(numbers: np.ndarray, total: np.ndarray) -> np.ndarray:
        return numbers / np.maximum(total, 1)

    def of_words(marked: np.ndarray) -> np.ndarray:
        return share(np.bincount(of, marked, minlength=n), count)

    columns = [np.log1p(size), np.log1p(count), np.log1p(lines)]
    columns += [share(np.bincount(text, inside[data], minlength=n), size) for inside in _CLASSES.values()]
    length = ends - starts
    mean = of_words(length)
    longest = np.zeros(n)
    np.maximum.at(longest, of, length)
    columns += [mean, np.sqrt(of_words((length - mean[of]) ** 2)), np.log1p(longest), of_words(length == 1)]
    if len(data):
        counted = [np.concatenate(([0], np.cumsum(_CLASSES[c][data]))) for c in ("upper", "lower", "symbols")]
        upper, lower, symbols = (c[ends] - c[starts] for c in counted)
        first = _CLASSES["upper"][data[starts]]
    else:
        upper = lower = symbols = first = np.zeros(0)
    columns += [of_words(first * (lower > 0)), of_words((upper > 1) * (lower == 0)), of_words(symbols > 0)]
    h = _SPANS(_LOWER[data], starts, ends)
    columns.append(share(_distinct(of, h, n), count))
    for back in (1, 2):
        same = np.zeros(len(h), bool)
        same[back:] = (h[back:] == h[:-back]) & (of[back:] == of[:-back])
        columns.append(of_words(same))
    triple, _, triple_of = windows(h, of, n, 3)
    columns.append(share(_distinct(triple_of, triple, n), np.bincount(triple_of, minlength=n)))
    columns.append(share(_distinct(line_of, _SPANS(data, line_starts, line_ends), n), lines))
    return np.column_stack(columns)
