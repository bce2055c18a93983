"""Uplift: the price rise on each sold lot that the focal channel can be credited with.

uplift = final focal bid - price before the focal channel's entry, where

* the price before entry is the opening price if the lot's first row is focal,
  otherwise the highest bid strictly earlier and strictly lower than the first
  focal bid, falling back to the opening price;
* the final focal bid is the highest focal value not above the hammer.

The input is the settled table, whose winning rows are already valued at the
hammer. Everything is two per-lot aggregates and one join on the lot: the first
aggregate finds the first focal bid, the second does the rest in one pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotlens.config import RunConfig

# Order of rows in time: earliest event first (NULL times first), then value, then ledger id.
ROW_ORDER = ("event_ts", "value", "ledger_id")

# Labels explaining how each lot's uplift was obtained, checked in this order.
METHOD_NO_FOCAL = "no focal participation"
METHOD_NONE_VALID = "focal bids but none valid"
METHOD_FIRST_FOCAL = "first bid focal"
METHOD_LOWER_EARLIER = "lower earlier bid found"
METHOD_OPENING = "opening price used"


def first_focal_bids(settled: DataFrame, cfg: RunConfig) -> DataFrame:
    """Per lot with focal rows: time of the first focal bid and the value of the first focal row."""
    focal = settled.where(F.col("attribution") == cfg.focal_source)
    return focal.groupBy("lot_id").agg(
        F.min("event_ts").alias("first_focal_ts"),
        F.min_by("value", F.struct(*ROW_ORDER)).alias("first_focal_value"),
    )


def lot_summary(settled: DataFrame, cfg: RunConfig) -> DataFrame:
    """One row per lot of the settled table with every per-lot fact the uplift needs."""
    is_focal = F.col("attribution") == cfg.focal_source
    is_win = F.col("winning_sign") == "win"
    earlier_lower = (F.col("event_ts") < F.col("first_focal_ts")) & (F.col("value") < F.col("first_focal_value"))
    rows = settled.join(first_focal_bids(settled, cfg), "lot_id", "left")
    return rows.groupBy(*cfg.scope, "lot_id").agg(
        F.max("month").alias("month"),
        F.max("end_date").alias("end_date"),
        F.max("hammer").alias("hammer"),
        F.max("opening_price").alias("opening_price"),
        F.coalesce(F.bool_or(is_focal), F.lit(False)).alias("has_focal"),
        F.min_by("attribution", F.struct(*ROW_ORDER)).alias("first_bid_source"),
        F.max("first_focal_ts").alias("first_focal_ts"),
        F.max("first_focal_value").alias("first_focal_value"),
        F.max(F.when(earlier_lower, F.col("value"))).alias("max_value_before"),
        F.max(F.when(is_focal & (F.col("value") <= F.col("hammer")), F.col("value"))).alias("final_focal_bid"),
        F.max_by("attribution", F.when(is_win, F.struct(F.col("event_ts"), F.col("value"), F.col("ledger_id")))).alias(
            "winner_source"
        ),
        F.count_if(is_win).alias("win_rows"),
    )


def with_entry_price(summary: DataFrame, cfg: RunConfig) -> DataFrame:
    before = F.when(F.col("first_bid_source") == cfg.focal_source, F.col("opening_price")).otherwise(
        F.coalesce(F.col("max_value_before"), F.col("opening_price"))
    )
    return summary.withColumn("price_before_entry", before)


def price_before_entry(settled: DataFrame, cfg: RunConfig) -> DataFrame:
    return with_entry_price(lot_summary(settled, cfg), cfg).select(
        "lot_id", "month", "opening_price", "first_bid_source", "first_focal_ts", "first_focal_value",
        "max_value_before", "price_before_entry",
    )


def final_focal_bids(settled: DataFrame, cfg: RunConfig) -> DataFrame:
    return lot_summary(settled, cfg).select("lot_id", "has_focal", "final_focal_bid")


def winner_sources(settled: DataFrame, cfg: RunConfig) -> DataFrame:
    return lot_summary(settled, cfg).where(F.col("win_rows") > 0).select("lot_id", "winner_source", "win_rows")


UPLIFT_COLUMNS = [
    "lot_id", "month", "hammer", "opening_price", "has_focal", "price_before_entry", "final_focal_bid",
    "uplift", "is_focal_win", "winner_source", "price_tier", "tier_order", "tier_range",
    "first_bid_source", "method",
]


def lot_uplift(settled: DataFrame, tiers: DataFrame, cfg: RunConfig) -> DataFrame:
    """Per sold lot with a month: uplift, method label, winner channel and price tier.

    The uplift is NULL when either term is NULL and is not clamped at zero.
    """
    s = with_entry_price(lot_summary(settled, cfg), cfg).where(F.col("month").isNotNull())
    method = (
        F.when(~F.col("has_focal"), METHOD_NO_FOCAL)
        .when(F.col("final_focal_bid").isNull(), METHOD_NONE_VALID)
        .when(F.col("first_bid_source") == cfg.focal_source, METHOD_FIRST_FOCAL)
        .when(F.col("max_value_before").isNotNull(), METHOD_LOWER_EARLIER)
        .otherwise(METHOD_OPENING)
    )
    return (
        s.withColumns(
            {
                "uplift": F.col("final_focal_bid") - F.col("price_before_entry"),
                "is_focal_win": F.coalesce(F.col("winner_source") == cfg.focal_source, F.lit(False)),
                "method": method,
            }
        )
        .join(tiers.select("lot_id", "price_tier", "tier_order", "tier_range"), "lot_id", "left")
        .select(*cfg.scope, *UPLIFT_COLUMNS)
    )
