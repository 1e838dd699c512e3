"""Mixing sources by temperature.

A source that holds the share ``s`` of all tokens gets the weight ``s ** exponent``,
normalised. At exponent 1 sources keep their natural shares; at 0 they are equal.
The exponent is found by bisection, either for a wanted entropy of the weights or
as the flattest mix in which no source is repeated more than a limit allows.

Weights are realised in blocks: a source's documents are dealt into blocks, every
pass over the source takes the blocks in a new random order, and the last pass
stops where the source's token budget is used up.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hostlens.llm.rows import stored
from hostlens.workspace import new_run

BLOCKS = 1024
SEARCH_WIDTH, SEARCH_ROUNDS = 64, 6
BROADCAST_ROWS = 500_000


@dataclass(frozen=True)
class Mix:
    """Weights of sources. The mix holds ``size`` tokens; the sources hold ``total``."""

    exponent: float
    norm: float
    size: float
    total: float

    def weight(self, tokens: float | Column) -> float | Column:
        """The share of the mix that a source with so many tokens (not 0) gets."""
        return (tokens / self.total) ** self.exponent / self.norm

    def passes(self, tokens: float | Column) -> float | Column:
        """How often that source is read; 1.5 is one whole pass and half of another."""
        return self.weight(tokens) * self.size / tokens


#: For each exponent, the sums of ``s ** exponent`` and of ``s ** exponent * log(s)`` over the shares of all sources.
PowerSums = Callable[[list[float]], list[tuple[float, float]]]


def find_mix(
    power_sums: PowerSums,
    total: float,
    smallest: float,
    largest: float,
    max_passes: float | None = None,
    entropy: float | None = None,
    budget: float | None = None,
) -> Mix:
    """The flattest mix that meets the limit, from figures that any number of sources can be summed up in.

    ``smallest`` and ``largest`` are the tokens of those sources that have any. Give either ``max_passes`` or the
    ``entropy`` (in nats) of the weights. An entropy below that of the natural shares gives the natural shares.
    ``budget`` is the number of tokens in the mix; without it, the mix is just large enough to hold every document
    at least once.
    """
    if (max_passes is None) == (entropy is None):
        raise ValueError("give either max_passes or entropy")
    if not total:
        return Mix(1.0, 1.0, 0.0, 1.0)

    def fits(mix: Mix, logs: float) -> bool:
        if entropy is not None:
            return math.log(mix.norm) - mix.exponent * logs / mix.norm <= entropy
        return mix.passes(smallest) <= max_passes  # no source is read more often than the smallest

    # Bisection, several steps at a time: each look at the sources tries a whole row of exponents.
    low, high = 0.0, 1.0
    for _ in range(SEARCH_ROUNDS):
        tried = [low + (high - low) * i / SEARCH_WIDTH for i in range(SEARCH_WIDTH + 1)]
        for exponent, (norm, logs) in zip(tried, power_sums(tried)):
            mix = Mix(exponent, norm, budget or total * norm * (largest / total) ** (1 - exponent), total)
            if fits(mix, logs):
                break
            low = exponent
        if mix.exponent in (0.0, low):
            break
        high = mix.exponent
    return mix


def word_count(text: str = "text") -> Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0))


def mix_sources(
    docs: DataFrame,
    max_passes: float | None = None,
    entropy: float | None = None,
    budget: float | None = None,
    tokens: Column | None = None,
    blocks: int = BLOCKS,
    seed: int = 0,
) -> DataFrame:
    """One row per use of a document: ``row`` (its columns), source_weight, pass, position.

    Sorting by ``position`` (0 to 1) gives a stream in which every stretch has the wanted
    weights. Sources end within half a block of their budget. ``tokens`` measures a
    document; by default its words. A null source is a source like any other.
    Documents without tokens are used once. Repeated rows count each time.
    """
    spark = docs.sparkSession
    run = new_run(spark, "mixing")
    measured = docs.select(
        F.struct("*").alias("row"),
        "source",
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("draw"),
        (word_count() if tokens is None else tokens).cast("double").alias("tokens"),
    ).withColumn("block", F.pmod("draw", F.lit(blocks)))
    sizes = stored(measured.groupBy("source", "block").agg(F.sum("tokens").alias("tokens")), run.path("blocks"))
    totals = stored(sizes.groupBy("source").agg(F.sum("tokens").alias("total")), run.path("sources"))
    filled = totals.where("total > 0")
    total, smallest, largest = filled.agg(F.sum("total"), F.min("total"), F.max("total")).first()

    def power_sums(exponents: list[float]) -> list[tuple[float, float]]:
        share = F.col("total") / F.lit(total)
        tried = filled.select(share.alias("share"), F.posexplode(F.lit(exponents)).alias("at", "exponent"))
        power = F.pow("share", "exponent")
        sums = tried.groupBy("at").agg(F.sum(power).alias("norm"), F.sum(power * F.log("share")).alias("logs"))
        return [(r.norm, r.logs) for r in sums.orderBy("at").collect()]

    mix = find_mix(power_sums, total or 0.0, smallest or 0.0, largest or 0.0, max_passes, entropy, budget)
    size = F.col("total")
    weighted = totals.select(
        F.col("source").alias("of"),
        "total",
        F.when(size > 0, mix.weight(size)).otherwise(0.0).alias("weight"),
        F.when(size > 0, mix.passes(size)).otherwise(1.0).alias("passes"),
    )

    # A block's place in a pass: how much of the source's tokens comes before it.
    order = Window.partitionBy("source", "pass").orderBy(F.xxhash64(F.lit(seed), "source", "pass", "block"), "block")
    share = F.when(F.col("total") > 0, F.col("tokens") / F.col("total")).otherwise(0.0)
    plan = (
        sizes.join(weighted, F.col("source").eqNullSafe(F.col("of")))
        .withColumn("pass", F.explode(F.sequence(F.lit(0), F.greatest(F.lit(0), F.ceil("passes").cast("int") - 1))))
        .withColumn("share", share)
        .withColumn("before", F.sum("share").over(order) - F.col("share"))
        # Blocks without tokens take no room, so they stay even where the budget is used up before them.
        .where((F.col("pass") + F.col("before") + F.col("share") / 2 < F.col("passes")) | ((F.col("pass") == 0) & (F.col("share") == 0)))
        .groupBy("source", "block", "weight")
        .agg(F.collect_list(F.struct("pass", "before", "share", "passes")).alias("uses"))
        .select(F.col("source").alias("of"), F.col("block").alias("of_block"), "weight", "uses")
    )
    plan = stored(plan, run.path("plan"))
    if plan.count() <= BROADCAST_ROWS:
        plan = F.broadcast(plan)
    uses = measured.join(plan, F.col("source").eqNullSafe(F.col("of")) & (F.col("block") == F.col("of_block")))
    within = F.pmod(F.xxhash64("draw", "use.pass"), F.lit(1 << 20)) / (1 << 20)
    place = (F.col("use.pass") + F.col("use.before") + F.col("use.share") * within) / F.col("use.passes")
    return uses.withColumn("use", F.explode("uses")).select(
        "row", F.col("weight").alias("source_weight"), F.col("use.pass").alias("pass"), F.least(place, F.lit(1.0)).alias("position")
    )


def mixed_documents(docs: DataFrame, max_passes: float, tokens: Column | None = None) -> DataFrame:
    """The mix with the columns of ``docs``: each document once or more, small sources more often.

    The rows are in no order. That suits a reader that draws them at random, as packing does; one that
    reads them in turn should sort the rows of ``mix_sources`` by position.
    """
    return mix_sources(docs, max_passes=max_passes, tokens=tokens).select("row.*")
