"""Mix sources by temperature: small sources are repeated, within a limit, and nothing is dropped.

A source with share p of all tokens gets a weight in proportion to p ** exponent. At
exponent 1 the mix is the corpus itself; towards 0 all sources weigh the same. The
exponent is found by bisection: the most even mix that repeats no source more often than
``max_repeats`` times, or the one that has a given entropy. The largest source is passed
once, the others as often as their weights ask. A fractional pass takes a source's blocks
of rows in random order, each if it fits in what is left of its budget of tokens.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotlens.functions.plan import write_stage
from lotlens.llm.rows import SPACES, held

BLOCKS = 256
#: A plan of fewer rows, about 100 bytes each, is sent to all executors; a larger one is joined by a shuffle.
SMALL_PLAN = 100_000
#: Part of a source by which a pass may exceed its budget, so that rounding never costs it its last block.
ROUNDING = 1e-9


def n_tokens(text: Column) -> Column:
    """Words of a text plus one for its end; a null text has none."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(f"[^{SPACES}]+")).cast("long") + 1


def exponent_for_repeats(largest: float, smallest: float, max_repeats: float) -> float:
    """The smallest exponent at which the smallest source is passed ``max_repeats`` times at most."""
    low, high = 0.0, 1.0
    for _ in range(60):
        middle = (low + high) / 2
        if (largest / smallest) ** (1 - middle) <= max_repeats:
            high = middle
        else:
            low = middle
    return high


def exponent_for_entropy(shares: DataFrame, entropy: float) -> float:
    """The exponent between 0 and 1 at which the weights' entropy, in nats, comes closest to ``entropy``.

    Each pass over ``shares`` tries 15 exponents and keeps the interval in which the entropy lies.
    """
    low, high = 0.0, 1.0
    for _ in range(8):
        tried = [low + (high - low) * i / 16 for i in range(1, 16)]
        sums = shares.agg(*(
            c for a in tried
            for c in (F.sum(F.pow("share", F.lit(a))), F.sum(F.pow("share", F.lit(a)) * F.log("share")))
        )).first()
        over = [a for a, z, s in zip(tried, sums[::2], sums[1::2]) if math.log(z) - a * s / z >= entropy]
        low, high = max([low, *over]), min([high, *(a for a in tried if a not in over)])
    return (low + high) / 2


def fitting(blocks: Column, budget: Column) -> Column:
    """Of an array of blocks (place, block, tokens), those that fit in the budget when each is tried in turn."""
    none = F.array().cast("array<struct<place: long, block: int, tokens: long>>")
    return F.aggregate(
        blocks, F.struct(F.lit(0).cast("long").alias("spent"), none.alias("taken")),
        lambda so_far, b: F.when(
            so_far["spent"] + b["tokens"] <= budget,
            F.struct((so_far["spent"] + b["tokens"]).alias("spent"), F.concat(so_far["taken"], F.array(b)).alias("taken")),
        ).otherwise(so_far),
        lambda so_far: so_far["taken"],
    )


def mix(
    docs: DataFrame, source: str = "source", text: str = "text", *,
    max_repeats: float = 4.0, entropy: float | None = None, blocks: int = BLOCKS, seed: int = 0,
) -> DataFrame:
    """The rows of the mix: ``row`` (all columns of a document), source, weight, pass and place.

    A document appears once for each pass that takes it, the first pass always does.
    ``weight`` is its source's share of the mix; reading by ``pass`` and ``place`` gives the
    blocks in random order. With ``entropy``, the mix has this entropy unless that would
    need more than ``max_repeats`` passes. Rows without a source are a source of their own,
    empty texts count one token, repeated rows count each. An empty table gives an empty mix.
    """
    rows = held(docs, source=F.col(source), tokens=n_tokens(F.col(text))).withColumn(
        "block", F.pmod(F.xxhash64("_row"), F.lit(blocks)).cast("int")
    )
    by_block, _ = write_stage(rows.groupBy("source", "block").agg(F.sum("tokens").alias("tokens")), "mix-blocks")
    by_source = by_block.groupBy("source").agg(F.sum("tokens").alias("source_tokens"))
    total = by_source.agg(F.sum("source_tokens"), F.max("source_tokens"), F.min("source_tokens")).first()
    every, largest, smallest = (x or 1 for x in total)
    shares = by_source.withColumn("share", F.col("source_tokens") / every)
    exponent = exponent_for_repeats(largest, smallest, max_repeats)
    if entropy is not None and total[0]:
        exponent = max(exponent, exponent_for_entropy(shares, entropy))
    weights = shares.withColumn("raw", F.pow("share", F.lit(exponent))).withColumn(
        "passes", F.greatest(F.lit(1.0), F.pow(largest / F.col("source_tokens"), F.lit(1 - exponent)))
    )
    norm = (weights.agg(F.sum("raw")).first()[0] or 1.0)

    order = F.xxhash64(F.lit(seed), "pass", "source", "block")
    budget = (F.col("passes") - F.col("pass") + 1 + ROUNDING) * F.col("source_tokens")
    plan = (
        by_block.join(weights.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
        .withColumn("pass", F.explode(F.sequence(F.lit(1), F.ceil("passes").cast("int"))))
        .withColumns({"place": order, "budget": budget})
        .groupBy("source", "pass", "raw", "budget")
        .agg(F.array_sort(F.collect_list(F.struct("place", "block", "tokens"))).alias("blocks"))
        .select("source", "pass", "raw", F.inline(fitting(F.col("blocks"), F.col("budget"))))
        .groupBy("source", "block")
        .agg((F.first("raw") / norm).alias("weight"), F.collect_list(F.struct("pass", "place")).alias("taken"))
    )
    plan, _ = write_stage(plan.withColumnsRenamed({"source": "of", "block": "of_block"}), "mix-plan")
    if plan.count() <= SMALL_PLAN:
        plan = F.broadcast(plan)
    taken = rows.join(plan, F.col("source").eqNullSafe(F.col("of")) & (F.col("block") == F.col("of_block")))
    return taken.select("row", "source", "weight", F.inline("taken"))
