"""Mixing document sources to target weights by temperature.

A source's weight is its share of all tokens raised to an exponent between 1
(as found) and 0 (all alike), normalised.  The exponent is found by bisection:
the largest that reaches a target entropy, but never so small that a source
repeats more often than allowed.  Each source then has a token budget.  It is
spent in passes over the source, each in its own random order; the last pass
stops where the budget ends.

Everything is DataFrame expressions.  Sources may be many and of any size:
weights are sums over a table of sources, and the end of a last pass is found
by counting tokens in ever finer blocks of the random order.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.llm.common import stored

# Exponents tried in one pass over the sources: five halvings at once.
TRIED = 31
HALVINGS = 6
# A random order has 2**36 places, found in three steps of 4,096 blocks.
BLOCK_BITS, STEPS = 12, 3


def n_tokens(text: Column) -> Column:
    """White-space separated words of a text; none for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("bigint")


def place(seed: int, turn: Column) -> Column:
    """A row's place in the random order of pass ``turn``."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), turn, "row.doc_id", "row.text"),
                                64 - BLOCK_BITS * STEPS)


def _measures(shares: DataFrame, exponents: list[float]) -> list[tuple[float, float]]:
    """For each exponent the entropy of the weights, and the log of the largest repeats.

    Repeats count passes over the smallest source during one over the largest.
    """
    sums = []
    for a in exponents:
        power = F.exp(a * F.log("share"))
        sums += [F.sum(power), F.sum(power * F.log("share"))]
    spread, *found = shares.agg(F.log(F.max("share") / F.min("share")), *sums).first()
    return [(math.log(total) - a * weighted / total, (1 - a) * spread)
            for a, total, weighted in zip(exponents, found[::2], found[1::2])]


def find_exponent(shares: DataFrame, target_entropy: float | None,
                  max_repeats: float | None) -> float:
    """The exponent for ``shares``, a table with the column share.

    Without a target the weights become as even as ``max_repeats`` allows.
    """
    if shares.isEmpty():
        return 1.0

    def smallest(holds) -> float:
        """The least exponent from which ``holds`` is true, up to 1."""
        low, high = 0.0, 1.0
        if holds(*_measures(shares, [low])[0]):
            return low
        for _ in range(HALVINGS):
            step = (high - low) / (TRIED + 1)
            tried = [low + step * k for k in range(1, TRIED + 1)]
            good = [a for a, m in zip(tried, _measures(shares, tried)) if holds(*m)]
            high = min(good, default=high)
            low = high - step
        return high

    least = 0.0
    if max_repeats is not None:
        least = smallest(lambda entropy, repeats: repeats <= math.log(max_repeats))
    if target_entropy is None:
        return least
    return max(least, smallest(lambda entropy, repeats: entropy <= target_entropy))


def spending(rows: DataFrame, target_entropy: float | None = None,
             max_repeats: float | None = None, budget_tokens: int | None = None) -> DataFrame:
    """(source, passes, until) of every source with tokens.

    ``rows`` has the columns source, tokens and place.  A source is read
    ``passes`` times in full and once more up to place ``until``.  Without
    ``budget_tokens`` the budget is the least that reads every source in full.
    """
    sources = rows.groupBy("source").agg(F.sum("tokens").alias("tokens")).where("tokens > 0")
    sources = stored(sources, "sources")
    total = sources.agg(F.sum("tokens")).first()[0]
    shares = sources.withColumn("share", F.col("tokens") / F.lit(total))
    exponent = find_exponent(shares, target_entropy, max_repeats)
    weighted = shares.withColumn("power", F.exp(exponent * F.log("share")))
    powers, scale = weighted.agg(F.sum("power"), F.max(F.col("tokens") / F.col("power"))).first()
    if budget_tokens is not None and powers:
        scale = budget_tokens / powers
    plan = (weighted.withColumn("ratio", F.col("power") * F.lit(scale) / F.col("tokens"))
            .withColumn("passes", F.floor(F.col("ratio") + 1e-9))
            .select("source", "passes", F.greatest(F.lit(0), (F.col("ratio") - F.col("passes"))
                                                   * F.col("tokens")).alias("left"),
                    F.lit(0).cast("bigint").alias("until")))
    for step in range(1, STEPS + 1):
        plan = stored(_refined(rows, plan, BLOCK_BITS * (STEPS - step)), "plan")
    return plan.select("source", "passes", "until")


def _refined(rows: DataFrame, plan: DataFrame, shift: int) -> DataFrame:
    """Move ``until`` on by whole blocks of ``2**shift`` places while tokens are left."""
    width = 1 << (shift + BLOCK_BITS)
    cut = plan.withColumnRenamed("source", "of")
    inside = rows.join(cut, F.col("source").eqNullSafe(F.col("of"))
                       & (F.col("place") >= F.col("until"))
                       & (F.col("place") < F.col("until") + width))
    blocks = inside.groupBy("source", F.shiftright("place", shift).alias("block")).agg(
        F.sum("tokens").alias("tokens"), F.first("left").alias("left"))
    running = F.sum("tokens").over(Window.partitionBy("source").orderBy("block"))
    spent = (blocks.withColumn("running", running).groupBy("source")
             .agg(F.min(F.when(F.col("running") > F.col("left"), F.col("block"))).alias("block"),
                  F.coalesce(F.max(F.when(F.col("running") <= F.col("left"), F.col("running"))),
                             F.lit(0)).alias("spent")))
    found = spent.withColumnRenamed("source", "of")
    return (plan.join(found, F.col("source").eqNullSafe(F.col("of")), "left")
            .select("source", "passes", (F.col("left") - F.coalesce("spent", F.lit(0))).alias("left"),
                    F.coalesce(F.shiftleft("block", shift), F.col("until")).alias("until")))


def mixed(docs: DataFrame, seed: int = 1, target_entropy: float | None = None,
          max_repeats: float | None = None, budget_tokens: int | None = None) -> DataFrame:
    """(row, tokens, pass, place): one row for every time a document is read.

    ``row`` holds all columns of the document.  Reading in the order of pass
    and place gives each source's passes one after the other.  Null sources
    are one source; a source without any word is read once.  Rows with the
    same id and text share their place.
    """
    rows = docs.select(F.struct("*").alias("row"), n_tokens(F.col("text")).alias("tokens"))
    slim = stored(rows.select("row.source", "tokens",
                              place(seed, F.lit(0)).alias("place")), "places")
    plan = spending(slim, target_entropy, max_repeats, budget_tokens)
    last = place(seed, F.lit(0)) < F.col("until")
    times = F.coalesce(F.col("passes") + last.cast("int"), F.lit(1))
    read = (rows.join(plan, F.col("row.source").eqNullSafe(F.col("source")), "left")
            .where(times > 0)
            .select("row", "tokens", F.explode(F.sequence(F.lit(1), times.cast("int"))).alias("turn"),
                    F.coalesce("passes", F.lit(1)).alias("passes")))
    # The partial pass keeps the order in which its end was found.
    order = F.when(F.col("turn") > F.col("passes"), F.lit(0)).otherwise(F.col("turn"))
    return read.select("row", "tokens", F.col("turn").alias("pass"), place(seed, order).alias("place"))
