"""Mix a corpus to target shares by iterative proportional fitting.

Token counts are summed per cell (source, language and topic together).  Raking
scales the cells in turn until the source, language and topic totals have their
target shares, and never asks a cell for more than it holds.  It goes on until the
cells settle.  Targets that the corpus cannot fill are missed by what it lacks;
``reached_shares`` tells by how much.  Every document is then kept with the
probability that brings its cell to its raked size.  The
draw is a hash of id and text, so a rerun keeps the same documents.

Odd rows: null attributes are cells of their own; a text without words weighs
nothing and is never kept; repeated documents share one draw.  An empty table
gives an empty result.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tagspark.operators.matching import bounded_broadcast
from tagspark.session import checkpointed

MARGINS = ("source", "lang", "topic")
#: Target shares are the corpus's own to this power, scaled to one: below 1 it
#: lifts small sources, languages and topics against large ones.
FLATTEN = 0.7
#: Share of the corpus's tokens to keep.
BUDGET = 0.5
#: Raking stops when this many sweeps move less than this share of the mix.
SWEEPS_PER_CHECKPOINT = 5
SETTLED = 1e-3


def topic(text: str = "text") -> Column:
    """A coarse topic told by the text's vocabulary: contact, legal or prose."""
    return (
        F.when(F.contains(F.col(text), F.lit("@")), "contact")
        .when(F.col(text).rlike("[Ll]icen[cs]e|[Cc]opyright|[Ww]arranty"), "legal")
        .otherwise("prose")
    )


def token_count(text: str = "text") -> Column:
    """Words of a text: runs of characters other than ASCII white space."""
    whole = F.coalesce(F.col(text), F.lit(""))
    return F.size(F.array_remove(F.split(whole, "[ \\t\\n\\x0B\\f\\r]+"), "")).cast("long")


def flattened_targets(cells: DataFrame, margin: str, power: float = FLATTEN) -> DataFrame:
    """Target shares (margin, share) that flatten the cells' own."""
    sums = cells.groupBy(margin).agg(F.pow(F.sum("tokens").cast("double"), F.lit(power)).alias("weight"))
    return sums.select(margin, (F.col("weight") / F.sum("weight").over(Window.partitionBy(F.lit(0)))).alias("share"))


def rake(cells: DataFrame, targets: dict[str, DataFrame], budget: float = BUDGET) -> DataFrame:
    """Distinct ``cells`` (margins, tokens) with ``fitted``, their tokens in the mix.

    ``targets`` has the target shares (margin, share) of each margin.
    """
    for margin, shares in targets.items():
        shares = shares.select(F.col(margin).alias("_key"), F.col("share").alias(f"_{margin}"))
        cells = cells.join(shares, F.col(margin).eqNullSafe(F.col("_key"))).drop("_key")
    size = F.sum("tokens").over(Window.partitionBy(F.lit(0)))
    cells = cells.withColumn("_total", budget * size).withColumn("fitted", budget * F.col("tokens"))
    while True:
        cells = cells.withColumn("_before", F.col("fitted"))
        for _ in range(SWEEPS_PER_CHECKPOINT):
            for margin in targets:
                factor = F.col(f"_{margin}") * F.col("_total") / F.sum("fitted").over(Window.partitionBy(margin))
                cells = cells.withColumn("fitted", F.least(F.col("tokens").cast("double"), F.col("fitted") * factor))
        cells = checkpointed(cells.sparkSession, cells)
        moved, total = cells.agg(F.sum(F.abs(F.col("fitted") - F.col("_before"))), F.max("_total")).first()
        cells = cells.drop("_before")
        if total is None or moved <= SETTLED * total:
            break
    return cells.drop("_total", *[f"_{m}" for m in targets])


def reached_shares(fitted: DataFrame, targets: dict[str, DataFrame], budget: float = BUDGET) -> DataFrame:
    """(margin, value, target, reached): shares of the mix's token budget, for the
    cells that ``rake`` returns.  A reached share below its target lacks tokens."""
    total = F.lit(budget) * F.lit(fitted.agg(F.sum("tokens")).first()[0] or 0)
    parts = []
    for margin, shares in targets.items():
        own = fitted.groupBy(F.col(margin).alias("_key")).agg((F.sum("fitted") / total).alias("reached"))
        met = shares.join(own, F.col(margin).eqNullSafe(F.col("_key")), "left")
        parts.append(met.select(F.lit(margin).alias("margin"), F.col(margin).cast("string").alias("value"), F.col("share").alias("target"), F.coalesce("reached", F.lit(0.0)).alias("reached")))
    return reduce(DataFrame.unionByName, parts)


def sample_mix(
    docs: DataFrame, targets: dict[str, DataFrame] | None = None, budget: float = BUDGET, seed: int = 0
) -> DataFrame:
    """``docs`` with ``probability`` and ``kept``.

    ``docs`` needs the columns of ``MARGINS``, ``tokens`` and ``draw_key``; the
    default targets flatten the corpus's own shares.
    """
    cells = docs.groupBy(*MARGINS).agg(F.sum("tokens").alias("tokens")).where("tokens > 0")
    cells = checkpointed(docs.sparkSession, cells)
    fitted = rake(cells, targets or {m: flattened_targets(cells, m) for m in MARGINS}, budget).select(
        *[F.col(m).alias(f"_{m}") for m in MARGINS], (F.col("fitted") / F.col("tokens")).alias("probability")
    )
    same = reduce(lambda a, b: a & b, [F.col(m).eqNullSafe(F.col(f"_{m}")) for m in MARGINS])
    draw = F.pmod(F.xxhash64(F.lit(seed), "draw_key"), F.lit(1 << 40)) / F.lit(float(1 << 40))
    return (
        docs.drop("probability", "kept")
        .join(bounded_broadcast(fitted), same, "left")
        .drop(*[f"_{m}" for m in MARGINS])
        .withColumn("probability", F.when(F.col("tokens") > 0, F.col("probability")).otherwise(0.0))
        .withColumn("kept", F.coalesce(draw < F.col("probability"), F.lit(False)))
    )


def describe(docs: DataFrame) -> DataFrame:
    """``docs`` with the columns that ``sample_mix`` needs.

    A topic column of their own counts; without one the texts tell a coarse topic.
    A missing source or language is null.
    """
    missing = {m: topic() if m == "topic" else F.lit(None).cast("string") for m in MARGINS if m not in docs.columns}
    return docs.withColumns({**missing, "tokens": token_count(), "draw_key": F.xxhash64("doc_id", "text")})
