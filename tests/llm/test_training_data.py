"""The training-data operators against brute-force versions on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tagspark.llm import decontaminate, languages, likelihood, lines, mixing, neardup, quality, substrings, toxicity, urls

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, score string"


def words(n: int, seed: int, letters: str = "abcdefghij") -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(letters, k=draw.randint(2, 7))) for _ in range(n))


def odd_rows() -> list[tuple]:
    """Nulls, empty and blank texts, repeated rows, a repeated id, a long text; ``score`` clashes with result names."""
    base = words(120, 1)
    near = base.split()
    near[60] = "changed"
    return [
        (1, base, "x", "s", "old"),
        (2, " ".join(near), "x", "s", None),
        (3, base, None, "s", None),
        (4, None, "x", None, None),
        (5, "", "x", "s", None),
        (6, " \n\t ", "x", "s", None),
        (7, "ab cd", "x", "s", None),
        (7, "ab cd", "x", "s", None),
        (7, words(40, 2), "y", "s", None),
        (None, words(40, 3), "y", "s", None),
        (None, None, None, None, None),
        (8, "Àé# ñ " * 300 + words(5000, 4), "y", "s", None),
        (9, "one two\nthree four\none two\n\none two", "y", "s", None),
    ]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(odd_rows(), SCHEMA)


def same(found, expected) -> None:
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, expected))


def test_quality_measures(spark, docs):
    def expected(text):
        text = text or ""
        own = SPACED.findall(text)
        triples = [tuple(own[i : i + 3]) for i in range(len(own) - 2)]
        often = Counter(triples)
        repeated = {i + k for i, t in enumerate(triples) if often[t] > 1 for k in range(3)}
        worded = [line for line in text.split("\n") if SPACED.search(line)]
        return len(own), sum(map(len, own)), len(re.findall(r"[#*$%&|<>]", text)), len(worded) - len(set(worded)), len(repeated)

    found = quality.measure(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").collect()
    same(found, [(r[0], *expected(r[1])) for r in odd_rows()])
    entries = quality.ledger(quality.measure(docs))
    rejected = entries.where(~quality.passes("strict")).count()
    ablation = {r.rule: r for r in quality.ablation(entries, "strict").collect()}
    assert ablation["few_words"].failed == entries.where("n_words < 50").count() <= rejected
    assert all(r.failed_alone <= r.failed for r in ablation.values())
    assert quality.measure(docs.limit(0)).count() == 0


def without_repeats(rows: list[tuple]) -> list[str | None]:
    """The texts without the lines of any passage that occurs earlier, by comparing all passages."""
    seen, left = {}, []
    for k, (_, text) in enumerate(rows):
        own = (text or "").split("\n")
        gone = set()
        for i in range(len(own)):
            for j in range(i + 2, len(own) + 1):
                if len(SPACED.findall(" ".join(own[i:j]))) >= 10:
                    of, end = seen.setdefault(tuple(own[i:j]), (k, j))
                    if of != k or end <= i:
                        gone |= set(range(i, j))
        left.append(text and "\n".join(line for i, line in enumerate(own) if i not in gone))
    return left


def test_passages_of_any_length_and_place_go_where_they_occur_again(spark):
    draw = random.Random(5)
    pool = [words(draw.choice((1, 2, 4, 12)), k) for k in range(60)] + ["", "same line " * 6]
    rows = [(0, None), (1, ""), (2, "\n".join([pool[-1]] * 5))]
    for k in range(3, 60):
        own = [words(draw.randint(1, 12), 1000 * k + i) for i in range(draw.randint(0, 6))]
        for _ in range(draw.randint(0, 2)):
            i, at = draw.randrange(len(pool)), draw.randint(0, len(own))
            own[at:at] = pool[i : i + draw.randint(1, 8)]
        rows.append((k, "\n".join(own)))
    found = lines.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.text for r in found] == without_repeats(rows)
    assert all((r.n_removed > 0) == (r.text != text) for r, (_, text) in zip(found, rows, strict=True))


def test_short_passages_go_whole_and_odd_rows_stay(spark, docs):
    for n in (2, 4, 8, 40):
        passage = "\n".join(words(12, k) for k in range(100, 100 + n))
        rows = [(k, words(9, k) + "\n" + passage + "\n" + words(9, -k), "x", "s", None) for k in range(1, 4)]
        found = {r.doc_id: r for r in lines.remove_repeats(spark.createDataFrame(rows, SCHEMA)).collect()}
        assert found[1].text == rows[0][1] and found[1].n_removed == 0
        assert all(found[k].text == words(9, k) + "\n" + words(9, -k) and found[k].n_removed == 1 for k in (2, 3))
    assert lines.remove_repeats(docs).count() == len(odd_rows())
    assert lines.remove_repeats(docs.limit(0)).count() == 0


def test_whole_copies_leave_nothing_behind(spark):
    texts = ["\n".join(words(3 + (k * i) % 17, 100 * k + i) for i in range(2 + k % 7)) for k in range(4, 40)]
    rows = [(100 * copy + k, text) for copy in range(3) for k, text in enumerate(texts)]
    left = corpus_pipeline.cut_repeated_passages(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    whole = [len(SPACED.findall(text)) >= 10 for text in texts]
    assert sum(whole) > 30
    same(left.collect(), [row for row in rows if row[0] < 100 or not whole[row[0] % 100]])


def brute_links(texts: list[str | None]) -> list[int]:
    sets = []
    for text in texts:
        own = SPACED.findall(text or "")
        sets.append({tuple(own[i : i + 5]) for i in range(max(1, len(own) - 4))} if own else set())
    return [sum(bool(a) and i != j and len(a & b) >= 0.8 * len(a | b) for j, b in enumerate(sets)) for i, a in enumerate(sets)]


def test_near_duplicates_match_all_pairs(spark, docs, monkeypatch):
    monkeypatch.setattr(neardup, "BLOCK_TEXTS", 4)  # buckets below take several blocks
    chain = [words(200, 50)]
    for k in range(30):
        own = chain[-1].split()
        own[6 * k] = f"new{k}"
        chain.append(" ".join(own))
    rows = odd_rows() + [(100 + k, text, "x", "s", None) for k, text in enumerate(chain)]
    found = neardup.classes(spark.createDataFrame(rows, SCHEMA)).select("doc_id", "class_id", "n_links").collect()
    same([(r.doc_id, r.n_links) for r in found], list(zip([r[0] for r in rows], brute_links([r[1] for r in rows]), strict=True)))
    assert {r.class_id for r in found if (r.doc_id or 0) >= 100} == {100}
    kept = neardup.keep_first(docs).collect()
    assert sorted(r.doc_id for r in kept if r.text and r.text.startswith(odd_rows()[0][1][:20])) == [1]
    assert sum(r.text == "ab cd" for r in kept) == 1
    assert neardup.classes(docs.limit(0)).count() == 0
    bands, rows_a_band = neardup.plan_bands(0.8, 0.999)
    assert 1 - (1 - 0.8**rows_a_band) ** bands >= 0.999


@pytest.fixture(scope="module")
def vocabulary():
    import os

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


@pytest.mark.parametrize("head", [0, 50, 10**6])
def test_likelihood_counts_do_not_depend_on_the_head(spark, docs, vocabulary, head):
    found = likelihood.score(docs.withColumn("learn", F.col("doc_id") < 8), vocabulary, head).collect()
    tokens = [SPACED.findall((r[1] or "").lower()) + [None] for r in odd_rows()]
    counts = Counter(t for r, own in zip(odd_rows(), tokens, strict=True) if r[0] is not None and r[0] < 8 for t in own)
    total = sum(counts.values())
    base = [sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in own) for own in tokens]
    same(
        [(r.doc_id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 3)) for r in found],
        [(r[0], len(own), sum(counts[t] > 0 for t in own), total, round(b, 3)) for r, own, b in zip(odd_rows(), tokens, base, strict=True)],
    )
    assert all(r.score < 0 for r in found)


def test_lattice_sums_over_all_segmentations():
    pieces = {b"a": 0.1, b"b": 0.2, b"ab": 0.15, b"aba": 0.05, b"ba": 0.1, b"c": 0.01}

    def brute(word: bytes) -> float:
        return sum(p * brute(word[len(k) :]) for k, p in pieces.items() if word.startswith(k)) if word else 1.0

    own = [words(1, k, letters).encode() for k in range(200) for letters in ("abc", "abcd")]  # no piece holds a d
    offsets = np.concatenate(([0], np.cumsum([len(w) for w in own])))
    found = likelihood.Lattice({k: math.log(v) for k, v in pieces.items()})(np.frombuffer(b"".join(own), np.uint8), offsets)
    assert np.allclose(np.exp(found), [brute(w) for w in own])
    none = likelihood.Lattice({b"a": -1.0})(np.frombuffer(b"xyz", np.uint8), np.array([0, 1, 3]))
    assert np.isneginf(none).all()


@pytest.mark.parametrize("unit_stretches", [2000, 10])
def test_repeated_substrings_match_brute_force(spark, monkeypatch, unit_stretches):
    gather = substrings._partial_repeats

    def bounded(unit):
        assert len(unit) < 100 or unit_stretches > 10, "a common passage was gathered in one task"
        return gather(unit)

    monkeypatch.setattr(substrings, "UNIT_STRETCHES", unit_stretches)
    monkeypatch.setattr(substrings, "_partial_repeats", bounded)
    shared = words(80, 7)
    texts = [r[1] for r in odd_rows()] + [words(30, 8) + shared + words(30, 9), shared[5:] + "é" + words(50, 10), "tick " * 200, shared[:199], shared[:200]]
    header = words(25, 11)
    texts += [words(40, 5000 + k) + header + words(40, 6000 + k // (1 + k % 2)) for k in range(150)]
    raw = [(t or "").encode() for t in texts]
    counts = Counter(b[i : i + 200] for b in raw for i in range(len(b) - 199))
    expected = []
    for k, b in enumerate(raw):
        gone = np.zeros(len(b) + 1, bool)
        for i in range(len(b) - 199):
            if counts[b[i : i + 200]] > 1:
                gone[i : i + 200] = True
        left = bytes(x for x, g in zip(b, gone, strict=False) if not g)
        expected.append((k, len(b), int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) == 1).sum()), hashlib.sha256(left).hexdigest()))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    same(substrings.removal_report(docs).collect(), expected)
    assert substrings.removal_report(docs.limit(0)).count() == 0


@pytest.mark.parametrize("shard_bytes", [5, 20, 1000])
def test_merged_transforms_find_the_repeats_of_all_shards(monkeypatch, shard_bytes):
    monkeypatch.setattr(substrings, "SHARD_BYTES", shard_bytes)
    draw = random.Random(shard_bytes)
    for trial in range(60):
        length = draw.choice([2, 4, 10])
        strings = [bytes(draw.choices((b"a", b"ab", b"ab\x00")[trial % 3], k=draw.randrange(25))) for _ in range(draw.randrange(1, 12))]
        strings *= 1 + trial % 2
        counts = Counter(s[i : i + length] for s in strings for i in range(len(s) - length + 1))
        expected = [i + length <= len(s) and counts[s[i : i + length]] > 1 for s in strings for i in range(len(s))]
        offsets = np.concatenate(([0], np.cumsum([len(s) for s in strings])))
        assert substrings.repeated_strings(np.frombuffer(b"".join(strings), np.uint8), offsets, length).tolist() == expected


def test_a_periodic_run_far_into_a_long_text_goes(spark):
    before, after = words(250_000, 12)[: (1 << 20) - 150], words(100, 13)
    docs = spark.createDataFrame([(1, before + "-" * 250 + after)], "doc_id long, text string")
    found = substrings.removal_report(docs).first()
    assert (found.n_removed, found.n_spans) == (250, 1)
    assert found.kept_sha256 == hashlib.sha256((before + after).encode()).hexdigest()


@pytest.mark.parametrize("windows_per_pass", [5, 10**6])
def test_benchmark_leaks_match_brute_force(spark, windows_per_pass):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    items = [("a", words(25, 20)), ("b", "Short Item"), ("c", None), ("a", words(12, 21)), ("d", "...")]
    texts = [words(30, 22) + " " + items[0][1].upper() + " " + words(5, 23), "a short, item!", None, "", words(50, 24), items[3][1][3:], "short item"]
    windows = {}
    for name, text in items:
        own = word.findall((text or "").lower())
        for i in range(max(1, len(own) - 9) if own else 0):
            windows.setdefault(tuple(own[i : i + 10]), set()).add(name)
    expected = []
    for k, text in enumerate(texts):
        own, hit, names = word.findall((text or "").lower()), set(), set()
        for window, of in windows.items():
            for i in range(len(own) - len(window) + 1):
                if tuple(own[i : i + len(window)]) == window:
                    hit |= set(range(i, i + len(window)))
                    names |= of
        expected.append((k, len(own), sorted(hit), sorted(names)))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    same(decontaminate.find_leaks(docs, benchmark, keep=["doc_id"], windows_per_pass=windows_per_pass).collect(), expected)
    left = {r.doc_id: r.text for r in decontaminate.remove_leaks(docs, benchmark).collect()}
    assert left[0] == f"{words(30, 22)}  {words(5, 23)}" and left[1] == "a !" and left[4] == texts[4] and 6 not in left
    assert decontaminate.leak_report(docs, benchmark.limit(0)).where("contaminated").count() == 0


def test_languages_and_toxicity_on_unseen_texts(spark, docs):
    rows = [(k, words(60, k, ("abcdefg", "ghijklm")[k % 2]), ("one", "two")[k % 2]) for k in range(80)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = languages.predict(table, languages.fit(table.where("doc_id < 40"))).where("doc_id >= 40").collect()
    assert all(r.lang_pred == r.lang and 0 <= r.score <= 1 for r in found)
    odd = languages.predict(docs, languages.fit(table)).collect()
    assert {r.lang_pred for r in odd if not re.search(r"\w", r.text or "")} == {"und"}
    assert {r.lang_pred for r in languages.predict(docs, languages.fit(table.limit(0))).collect()} == {"und"}
    marked = [(k, words(60, k) + (" nastyword " if k % 4 == 0 else " ") + words(60, -k), int(k % 4 == 0)) for k in range(200)]
    labelled = spark.createDataFrame(marked, "doc_id long, text string, toxic int")
    model = toxicity.fit(labelled.where("doc_id < 100"))
    assert all((r.score >= 0.7) == (r.toxic == 1) for r in toxicity.score(labelled, model).where("doc_id >= 100").collect())
    assert all(0 <= r.score <= 1 for r in toxicity.score(docs, model).collect())
    assert {r.score < 0.01 for r in toxicity.score(docs, toxicity.fit(labelled.limit(0))).collect()} == {True}


def test_a_language_of_one_copied_text_is_learned_from_a_bounded_sample(spark, monkeypatch):
    sizes, sample = [], languages.sample_by_class

    def counted(*args):
        chosen = sample(*args)
        sizes.append(chosen.groupBy("lang").count().collect())
        return chosen

    monkeypatch.setattr(languages, "sample_by_class", counted)
    rows = [(k, words(60, k % 2, ("abcdefg", "ghijklm")[k % 2]), ("one", "two")[k % 2]) for k in range(800)]
    model = languages.fit(spark.createDataFrame(rows, "doc_id long, text string, lang string"), fit_texts=100)
    assert model.languages == ["one", "two"]
    assert all(60 < r["count"] < 140 for r in sizes[0])


def test_url_rules(spark):
    pages = [
        ("http://Sub.Example.net/en/1?x=/de/", "sub.example.net", "/en/1", "example.net/en/", "allow"),
        ("http://example.net/de", "example.net", "/de", "net/", "block"),
        ("http://example.net", "example.net", "", None, "allow"),
        ("https://notexample.com/de/", "notexample.com", "/de/", None, "allow"),
        ("https://example.com/de/#a", "example.com", "/de/", "example.com/de/", "block"),
        ("https://best-casino.example.org/fr/", "best-casino.example.org", "/fr/", "org/fr/", "allow"),
        ("https://best-casino.example.org/", "best-casino.example.org", "/", None, "block"),
        ("no scheme", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    table = spark.createDataFrame([(p[0], "old") for p in pages + pages[:2]], "url string, verdict string")
    same(urls.judge(table).select("url", "host", "path", "rule", "verdict").collect(), pages + pages[:2])
    assert urls.judge(table.limit(0)).count() == 0


def test_url_rules_are_found_by_any_token_or_none(spark):
    hosts = ("a.example.com", "b.example.org", "10.0.0.7", "login.example.org", "EXAMPLE.com")
    tails = ("", "/", "/a/a/a/", "/a/b?x=/secret/", "/Secret/1", "/secret/1#top", "/secretly", "/x.JPG?v=1", "/cart", "/search?q=1", "/wp-admin/")
    table = spark.createDataFrame([(f"http://{h}{t}",) for h in hosts for t in tails], "url string")
    own = [
        ("hidden", "block", "/secret/", ["secret"], 9),
        ("numbers", "block", "^[0-9.]+(/|$)", [], 5),
        ("com", "allow", "^[^/?]*[.]com(/|$)", ["com"], 7),
        ("never", "block", "^[^/?]*[.]com/", ["com", "absent"], 99),
    ]
    for rules in (spark.createDataFrame(own, urls.RULE_FIELDS), urls.default_rules(spark)):
        listed, expected = rules.collect(), []
        for (url,) in table.collect():
            host, rest = re.match("http://([^/?#]*)([^#]*)", url).groups()
            fits = [(r["rank"], r.rule or "", r.verdict) for r in listed if r.rule != "never" and re.search(r.pattern, host.lower() + rest)]
            rule, verdict = max(fits)[1:] if fits else ("", "allow")
            expected.append((url, rule or None, verdict))
        same(urls.judge(table, rules).select("url", "rule", "verdict").collect(), expected)


def test_mix_meets_its_targets(spark, docs):
    rows = [(k, f"s{k % 3}" if k % 2 else "s0", ("x", "y")[k % 5 == 0], ("p", "q")[k % 7 == 0], 10, k) for k in range(20000)]
    table = spark.createDataFrame(rows, "doc_id long, source string, lang string, topic string, tokens long, draw_key long")
    targets = {
        "source": spark.createDataFrame([("s0", 0.5), ("s1", 0.25), ("s2", 0.25)], "source string, share double"),
        "lang": spark.createDataFrame([("x", 0.7), ("y", 0.3)], "lang string, share double"),
        "topic": spark.createDataFrame([("p", 0.8), ("q", 0.2)], "topic string, share double"),
    }
    kept = mixing.sample_mix(table, targets, budget=0.3).where("kept")
    total = kept.agg(F.sum("tokens")).first()[0]
    assert abs(total / 200000 - 0.3) < 0.02
    for margin, shares in targets.items():
        found = {r[0]: r[1] / total for r in kept.groupBy(margin).agg(F.sum("tokens")).collect()}
        assert all(abs(found[r[0]] - r[1]) < 0.03 for r in shares.collect())
    odd = mixing.sample_mix(mixing.describe(docs)).collect()
    assert len(odd) == len(odd_rows()) and not any(r.kept for r in odd if not (r.text or "").strip())
    assert mixing.sample_mix(mixing.describe(docs.limit(0))).count() == 0
