"""Price tiers: Low, Mid and High lots cut at global percentiles of lot prices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotlens.config import RunConfig
from lotlens.functions.plan import one_row
from lotlens.functions.quantiles import approx_percentiles, exact_percentiles

# Tier labels in tier order, with the share of lots each covers.
TIER_LABELS = ("Low", "Mid", "High")
PERCENTILE_LABELS = ("Bottom 50%", "50% – 80%", "Top 20%")


def lot_prices(attributed: DataFrame, scope: list[str] | None = None) -> DataFrame:
    """Hammer if the lot sold, else its highest bid value; over all months.

    The hammer wins even when a bid is higher.
    """
    return attributed.groupBy(*(scope or []), "lot_id").agg(
        F.coalesce(F.max("hammer"), F.max("value")).alias("lot_price")
    )


def tier_thresholds(prices: DataFrame, cfg: RunConfig, exact: bool = True) -> DataFrame:
    """One row: p50, p80 (actual lot prices, never interpolated), min and max price."""
    low, high = cfg.tier_cuts
    scope = cfg.scope
    pick = exact_percentiles if exact else approx_percentiles
    pct = pick(prices, "lot_price", [low, high], ["p50", "p80"], group=scope)
    extremes = prices.groupBy(*scope).agg(F.min("lot_price").alias("min_price"), F.max("lot_price").alias("max_price"))
    joined = extremes.join(pct, scope, "left") if scope else pct.crossJoin(extremes)
    return joined.select(
        *scope,
        F.col("p50").cast("bigint").alias("p50"),
        F.col("p80").cast("bigint").alias("p80"),
        F.col("min_price").cast("bigint").alias("min_price"),
        F.col("max_price").cast("bigint").alias("max_price"),
    )


def assign_tiers(prices: DataFrame, thresholds: DataFrame, scope: list[str] | None = None) -> DataFrame:
    """Tier, order, range text and percentile label for each lot (NULL price is High)."""
    price = F.col("lot_price")
    low = price < F.col("p50")
    mid = price < F.col("p80")
    tier = F.when(low, TIER_LABELS[0]).when(mid, TIER_LABELS[1]).otherwise(TIER_LABELS[2])
    order = F.when(low, 1).when(mid, 2).otherwise(3)
    span = lambda a, b: F.concat(F.col(a).cast("string"), F.lit(" - "), F.col(b).cast("string"))
    rng = F.when(low, span("min_price", "p50")).when(mid, span("p50", "p80")).otherwise(span("p80", "max_price"))
    label = (
        F.when(low, PERCENTILE_LABELS[0]).when(mid, PERCENTILE_LABELS[1]).otherwise(PERCENTILE_LABELS[2])
    )
    scope = list(scope or [])
    # One threshold row overall, or one per house: bounded by the number of houses.
    joined = prices.join(F.broadcast(thresholds), scope, "left") if scope else prices.crossJoin(one_row(thresholds))
    return joined.select(
        *scope,
        "lot_id",
        "lot_price",
        tier.alias("price_tier"),
        order.cast("int").alias("tier_order"),
        rng.alias("tier_range"),
        label.alias("percentile_range"),
        "p50",
        "p80",
    )


def lot_price_tiers(attributed: DataFrame, cfg: RunConfig, exact: bool = True) -> DataFrame:
    prices = lot_prices(attributed, cfg.scope)
    return assign_tiers(prices, tier_thresholds(prices, cfg, exact), cfg.scope)


TIERED_BID_COLUMNS = [
    "lot_id", "user_id", "attribution", "hammer", "end_date", "month", "category_name",
    "session_id", "source", "currency",
]
TIER_COLUMNS = ["price_tier", "tier_order", "tier_range", "lot_price", "p50", "p80"]


def tiered_bids(attributed: DataFrame, tiers: DataFrame) -> DataFrame:
    """Every attributed row with its lot's tier; the bid's own value is not carried."""
    return attributed.select(*TIERED_BID_COLUMNS).join(
        tiers.select("lot_id", *TIER_COLUMNS), "lot_id", "left"
    ).select(*TIERED_BID_COLUMNS, *TIER_COLUMNS)


TIERED_SETTLED_COLUMNS = [
    "lot_id", "user_id", "attribution", "hammer", "end_date", "month", "category_name", "session_id",
    "source", "winning_sign", "value", "opening_price",
]


def tiered_settled_bids(settled: DataFrame, tiers: DataFrame) -> DataFrame:
    """Every settled row, losing bids included, with its lot's tier (NULL if none)."""
    return settled.select(*TIERED_SETTLED_COLUMNS).join(
        tiers.select("lot_id", *TIER_COLUMNS), "lot_id", "left"
    ).select(*TIERED_SETTLED_COLUMNS, *TIER_COLUMNS)
