"""Spelling variants against a brute-force comparison of all words; texts made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from tagspark.llm import spellings


def near(a: str, b: str) -> bool:
    """One inserted, deleted or replaced letter, by trying every place."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def expected(texts: list[str | None]) -> list[tuple]:
    runs = [re.sub("[A-Z]", lambda m: m.group().lower(), r) for t in texts for r in re.findall("[A-Za-zÀ-ÿ]+", t or "")]
    n = {w: c for w, c in Counter(runs).items() if len(w) >= 7 and c >= 2}
    close = {w: sorted((v for v in n if near(w, v)), key=lambda v: (-n[v], v)) for w in n}
    form = {w: c[0] if c and n[c[0]] >= 10 * n[w] else None for w, c in close.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return [(w, form[w], root(w), n[w], len(close[w]), n[form[w]] if form[w] else None) for w in n]


def test_variants_match_brute_force(spark, monkeypatch):
    draw = random.Random(8)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 50)  # parts span batches
    letters = "abé×"
    words = ["".join(draw.choices(letters, k=draw.randint(6, 9))) for _ in range(300)]
    words += ["a" * k for k in range(6, 40)] + ["ab" * 40, "ab" * 40 + "a", "a" * 5000, "a" * 2500 + "b" + "a" * 2499]
    # a chain of forms, each ten times as common as the last
    chain = ["misspelt", "misspelts", "misspeltsy"]
    texts = [None, "", " 12 ,", "ÉtÉÉÉÉÉÉ " * 2]
    texts += [" ".join(draw.choices(words, k=20)).title() for _ in range(300)]
    texts += [f"{w}; " * n for w, n in zip(chain, (2, 20, 200), strict=True)]
    try:
        found = spellings.variants(spark.createDataFrame([(t, "x") for t in texts], "text string, word string")).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    want = expected(texts)
    assert len(want) > 200 and any(w[2] == chain[2] and w[0] == chain[0] for w in want)
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, want))


def test_an_empty_table_has_no_words(spark):
    assert spellings.variants(spark.createDataFrame([], "text string")).count() == 0
    assert spellings.variants(spark.createDataFrame([(None,), ("short words",)], "text string")).count() == 0


@pytest.mark.parametrize("longer", [7, 8, 12, 65, 200])
def test_near_words_share_a_part_and_a_part_leaves_two_letters_open(longer):
    cuts = spellings.pieces(longer)
    assert cuts[0] == 0 and cuts[-1] == longer - 1 and (np.diff(cuts) > 0).all()
    assert longer > 65 or np.diff(cuts).max() <= 2
    for prefix in range(longer):
        suffix = longer - 1 - prefix
        assert any(a <= prefix and longer - 1 - b <= suffix for a, b in zip(cuts, cuts[1:], strict=False))
