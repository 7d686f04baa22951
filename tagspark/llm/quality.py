"""Quality rules kept as a ledger of failure bits.

``measure`` reads every text once, and ``ledger`` turns the measurements into
one failure bit per rule.  Policies are masks over those bits: deciding under
another policy version, or asking what each rule costs, needs no text.  A stored
ledger keeps the measurements, so that rules changed later need no text either.

Words are runs of characters other than ASCII white space; lines end at ``\\n``.
Odd rows: a null text is measured like an empty one (no words, so it fails the
length rule); repeated documents are each judged alone.  All steps are built-in
Spark functions on one row at a time, so nothing is shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagspark.llm.lines import let

SYMBOLS = "#*$%&|<>"

#: Rule name to the condition under which a text fails it.  A rule's bit is its
#: place here, so new rules go to the end.
RULES = {
    "few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "exclamations": "5 * n_exclamations > n_words",
    "word_length": "word_chars < 2 * n_words or word_chars > 20 * n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
}

#: Policy version to the rules it applies.
POLICIES = {
    "base": ("few_words", "repeated_words"),
    "strict": tuple(RULES),
}

MEASURES = ("n_words", "word_chars", "n_symbols", "n_exclamations", "n_lines", "n_dup_lines", "n_repeat_words")


def _repeat_words(words: Column) -> Column:
    """Words inside three-word windows that occur twice or more.

    Sorting (window hash, position) puts equal windows side by side.  The
    positions of those with an equal neighbour, in order, add three words each,
    or fewer where the window before already covers some.
    """

    windows = F.slice(
        F.transform(words, lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2))),
        F.lit(1),
        F.greatest(F.size(words) - 2, F.lit(0)),
    )

    def covered(ordered: Column) -> Column:
        twins = F.zip_with(ordered, F.slice(ordered, F.lit(2), F.size(ordered) + 1), lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])))
        return F.aggregate(
            F.array_sort(F.array_distinct(F.flatten(F.filter(twins, lambda t: t.isNotNull())))),
            F.struct(F.lit(-3).alias("last"), F.lit(0).cast("long").alias("total")),
            lambda s, i: F.struct(i.alias("last"), (s["total"] + F.least(F.lit(3), i - s["last"])).alias("total")),
            lambda s: s["total"],
        )

    def repeats(found: Column) -> Column:
        ordered = F.array_sort(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(found)) == F.size(found), F.lit(0)).otherwise(let(ordered, covered))

    return let(windows, repeats)


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the ``MEASURES`` of each text; they replace columns of the same names.

    Words and lines are split once each: ``let`` hands them to all that reads them.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    by_word = let(
        F.array_remove(F.split(whole, "[ \\t\\n\\x0B\\f\\r]+"), ""),
        lambda words: F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.char_length(F.array_join(words, "")).cast("long").alias("word_chars"),
            _repeat_words(words).cast("long").alias("n_repeat_words"),
        ),
    )
    by_line = let(
        F.filter(F.split(whole, "\n"), lambda line: line.rlike("[^ \\t\\n\\x0B\\f\\r]")),
        lambda lines: F.struct(F.size(lines).cast("long").alias("n_lines"), (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines")),
    )
    measured = docs.withColumns({"_words": by_word, "_lines": by_line, "n_symbols": F.regexp_count(whole, F.lit(f"[{SYMBOLS}]")).cast("long"), "n_exclamations": F.regexp_count(whole, F.lit("!")).cast("long")})
    own = {m: F.col(f"{'_lines' if 'line' in m else '_words'}.{m}") for m in MEASURES if m not in ("n_symbols", "n_exclamations")}
    return measured.withColumns(own).drop("_words", "_lines")


def ledger(measured: DataFrame) -> DataFrame:
    """``measured`` with fail_bits: bit k is set where the k-th rule of ``RULES`` fails."""
    bits = [F.when(F.expr(failed), F.lit(1 << k)).otherwise(0) for k, failed in enumerate(RULES.values())]
    return measured.withColumn("fail_bits", reduce(lambda a, b: a.bitwiseOR(b), bits).cast("long"))


def store_ledger(entries: DataFrame, path: str, text: str = "text") -> None:
    """Write ``entries`` without their texts to a new folder."""
    entries.drop(text).write.parquet(path)


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """A stored ledger, its failure bits set anew from the measurements by today's ``RULES``."""
    return ledger(spark.read.parquet(path))


def mask(policy: str) -> int:
    """The bits of the rules that a policy version applies."""
    return sum(1 << k for k, rule in enumerate(RULES) if rule in POLICIES[policy])


def passes(policy: str) -> Column:
    """Whether a ledger row fails none of the policy's rules."""
    return F.col("fail_bits").bitwiseAND(F.lit(mask(policy))) == 0


def ablation(entries: DataFrame, policy: str) -> DataFrame:
    """Per rule of the policy: texts that fail it, and texts that would pass without it.

    Ledger rows are first counted by failure bits, at most one row for each
    combination of rules; the rules are then read off those few rows.
    """
    failed = entries.groupBy(F.col("fail_bits").bitwiseAND(F.lit(mask(policy))).alias("bits")).count()
    rules = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(1 << k).cast("long").alias("bit")) for k, r in enumerate(RULES) if r in POLICIES[policy]]))
    return (
        failed.select("*", rules.alias("r"))
        .groupBy(F.col("r.rule").alias("rule"))
        .agg(
            F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("count")).otherwise(0)).alias("failed"),
            F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("count")).otherwise(0)).alias("failed_alone"),
        )
    )
