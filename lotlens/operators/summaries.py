"""Monthly summaries that answer questions about any range of months without reading lots or bids again.

A month's prices are a KLL sketch and its bidders Theta sketches. Sketches of several
months merge into one of the same size, so a range costs a few small merges however many rows its months have.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotlens.config import RunConfig
from lotlens.functions.columns import channel_of
from lotlens.operators.tiers import lot_prices

#: Size of a price sketch; ranks are then off by far less than half a percent.
PRICE_SIZE = 4096
#: Binary logarithm of the users that a bidder sketch holds one by one; beyond them, counts are off by about 1 %.
USERS_LOG = 14


def price_summaries(attributed: DataFrame) -> DataFrame:
    """Per month a sketch of its lots' prices, and their number."""
    prices = lot_prices(attributed, ["month"]).where(F.col("lot_price").isNotNull())
    return prices.groupBy("month").agg(F.count("*").alias("lots"), F.kll_sketch_agg_bigint("lot_price", F.lit(PRICE_SIZE)).alias("prices"))


def month_ranges(summaries: DataFrame) -> DataFrame:
    """Every range of the months present, as ``from_month`` and ``to_month``; both belong to it."""
    months = summaries.select("month").distinct()
    return months.withColumnRenamed("month", "from_month").join(months.withColumnRenamed("month", "to_month"), F.col("from_month") <= F.col("to_month"))


def _of_ranges(summaries: DataFrame) -> DataFrame:
    return month_ranges(summaries).join(summaries, F.col("month").between(F.col("from_month"), F.col("to_month")))


def price_thresholds(summaries: DataFrame, cfg: RunConfig) -> DataFrame:
    """Per range of months: lots, and the prices that cut them into tiers; each is the price of a lot."""
    merged = _of_ranges(summaries).groupBy("from_month", "to_month").agg(F.sum("lots").alias("lots"), F.kll_merge_agg_bigint("prices").alias("prices"))
    low, high = (F.kll_sketch_get_quantile_bigint("prices", F.lit(cut)) for cut in cfg.tier_cuts)
    return merged.select("from_month", "to_month", "lots", low.alias("p50"), high.alias("p80"))


def reach_summaries(attributed: DataFrame, settled: DataFrame, cfg: RunConfig) -> DataFrame:
    """Per month and channel a sketch of its bidders; the month's winners have a NULL channel."""
    users = lambda: F.theta_sketch_agg("user_id", F.lit(USERS_LOG)).alias("users")
    bidders = attributed.where(F.col("user_id").isNotNull()).groupBy("month", channel_of("attribution", cfg.uncertain_label).alias("channel")).agg(users())
    winners = settled.where((F.col("winning_sign") == "win") & F.col("user_id").isNotNull()).groupBy("month").agg(users())
    return bidders.unionByName(winners.withColumn("channel", F.lit(None).cast("string")))


def channel_reach(summaries: DataFrame) -> DataFrame:
    """Per range of months and channel: its bidders, those that other channels had too, and those who won nothing."""
    merged = _of_ranges(summaries.where(F.col("channel").isNotNull())).groupBy("from_month", "to_month", "channel").agg(F.theta_union_agg("users").alias("users"))
    span = ["from_month", "to_month"]
    others = merged.alias("a").join(merged.alias("b"), [F.col(f"a.{c}") == F.col(f"b.{c}") for c in span] + [F.col("a.channel") != F.col("b.channel")])
    others = others.groupBy(*(F.col(f"a.{c}") for c in [*span, "channel"])).agg(F.theta_union_agg("b.users").alias("others"))
    won = month_ranges(summaries.where(F.col("channel").isNotNull())).join(
        summaries.where(F.col("channel").isNull()), F.col("month").between(F.col("from_month"), F.col("to_month")))
    won = won.groupBy(*span).agg(F.theta_union_agg("users").alias("won"))
    size = lambda sketch: F.theta_sketch_estimate(sketch)
    none = F.lit(0).cast("bigint")

    def known(other: str, count: Column, otherwise: Column) -> Column:
        return F.when(F.col(other).isNull(), otherwise).otherwise(count)

    return merged.join(others, [*span, "channel"], "left").join(won, span, "left").select(
        *span, "channel", size("users").alias("bidders"),
        known("others", size(F.theta_intersection("users", "others")), none).alias("shared_bidders"),
        known("won", size(F.theta_difference("users", "won")), size("users")).alias("underbidders"))
