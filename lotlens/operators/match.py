"""Matching tracked bids to ledger bids.

A tracked bid carries a channel and a session but no user; a ledger bid carries a
user but no channel. They are paired on (lot, amount) and time:

* **strict**: second-truncated times at most ``tolerance_s`` apart; among several,
  the lowest ledger id *as text* wins (nearness does not matter);
* **relaxed**: no strict candidate, so the nearest ledger bid in time, any distance;
  ties again to the lowest ledger id as text;
* **unmatched**: the ledger has no bid of that lot and amount at all.

All three come out of one inner equi-join on (lot, amount) followed by one
aggregate per tracked bid that ranks candidates by ``(0 if strict else |gap|,
ledger id text)``. The inner join lets adaptive execution split a hot (lot,
amount) on either side, and the aggregate combines map-side. Clean bids hold one
row per (lot, amount), so the join output never exceeds the ledger's size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotlens.config import RunConfig
from lotlens.functions.columns import whole_seconds

BID_KEY = ["lot_id", "value"]


def tracked_rows(lot_bids: DataFrame) -> DataFrame:
    """Lot rows that came from the tracker (they have a URL)."""
    return lot_bids.where(F.col("url").isNotNull())


def best_candidates(bids: DataFrame, ledger: DataFrame, cfg: RunConfig) -> DataFrame:
    """For each tracked (lot, amount) with any same-lot same-amount ledger bid, the chosen one.

    Columns: lot_id, value, ledger_id, user_id, bid_type, gap_seconds, is_strict.
    """
    left = bids.where(F.col("value").isNotNull()).select(*BID_KEY, "event_ts")
    # Tracked rows are unique per (lot, amount) (clean bids keep one per pair and
    # lot results one row per lot), so the pair alone identifies the bid; grouping
    # on it keeps the join back on the same partitioning as the candidate join.
    right = ledger.select(
        "lot_id", F.col("bid_amount").alias("value"), "ledger_id", "user_id", "bid_type", "bid_time"
    )
    gap = whole_seconds("event_ts") - whole_seconds("bid_time")
    pairs = left.join(right, BID_KEY, "inner").withColumn("gap_seconds", gap)
    rank = F.when(F.abs(F.col("gap_seconds")) <= cfg.tolerance_s, F.lit(0).cast("bigint")).otherwise(
        F.abs(F.col("gap_seconds"))
    )
    chosen = F.min_by(
        F.struct("ledger_id", "user_id", "bid_type", "gap_seconds", rank.alias("rank")),
        F.struct(rank, F.col("ledger_id").cast("string")),
    )
    return (
        pairs.groupBy(*BID_KEY)
        .agg(chosen.alias("_c"))
        .select(
            *BID_KEY,
            F.col("_c.ledger_id").alias("ledger_id"),
            F.col("_c.user_id").alias("user_id"),
            F.col("_c.bid_type").alias("bid_type"),
            F.col("_c.gap_seconds").alias("gap_seconds"),
            (F.col("_c.rank") == 0).alias("is_strict"),
        )
    )


def match_tracked(lot_bids: DataFrame, ledger: DataFrame, cfg: RunConfig) -> DataFrame:
    """Tracked lot rows with their chosen ledger bid (NULL if none) and match type."""
    bids = tracked_rows(lot_bids)
    picks = best_candidates(bids, ledger, cfg)
    matched = bids.join(picks, BID_KEY, "left")
    match_type = (
        F.when(F.col("is_strict").isNull(), "unmatched")
        .when(F.col("is_strict"), "strict")
        .otherwise("relaxed")
    )
    return matched.withColumn("match_type", match_type).withColumn(
        "is_matched", F.col("match_type") != "unmatched"
    ).drop("is_strict")


MATCH_COLUMNS = ["lot_id", "value", "event_ts", "session_id", "source", "ledger_id", "user_id", "bid_type", "gap_seconds"]


def strict_matches(lot_bids: DataFrame, ledger: DataFrame, cfg: RunConfig) -> DataFrame:
    return match_tracked(lot_bids, ledger, cfg).where(F.col("match_type") == "strict").select(*MATCH_COLUMNS)


def nearest_matches(lot_bids: DataFrame, ledger: DataFrame, cfg: RunConfig) -> DataFrame:
    return (
        match_tracked(lot_bids, ledger, cfg)
        .where(F.col("match_type") == "relaxed")
        .select(*MATCH_COLUMNS, "match_type")
    )


def unmatched_bids(lot_bids: DataFrame, ledger: DataFrame, cfg: RunConfig) -> DataFrame:
    return (
        match_tracked(lot_bids, ledger, cfg)
        .where(F.col("match_type") == "unmatched")
        .select("lot_id", "value", "event_ts", "session_id", "source", "url", "hammer")
    )


def fill_untracked_sales(lot_bids: DataFrame, cfg: RunConfig) -> DataFrame:
    """Lot rows without a tracked URL become one ``winning`` row each, from the sale record.

    This covers sold lots the tracker never saw and tracked bids whose URL was
    missing (their lot id came from the label).
    """
    null_str, null_long = F.lit(None).cast("string"), F.lit(None).cast("bigint")
    return lot_bids.where(F.col("url").isNull()).withColumns(
        {
            "value": F.col("hammer"),
            "ledger_id": F.col("winning_bid_id"),
            "user_id": F.col("winner_id"),
            "house_id": (F.col("scope_house") if cfg.houses else F.lit(cfg.house_id)).cast("bigint"),
            "is_client": F.lit(True),
            "currency": F.lit(cfg.default_currency),
            "source": null_str,
            "session_id": null_long,
            "event_ts": F.lit(None).cast("timestamp"),
            "bid_type": null_str,
            "gap_seconds": null_long,
            "is_matched": F.lit(False),
            "match_type": F.lit("winning"),
        }
    )


UNTRACKED_COLUMNS = [
    "lot_id", "month", "hammer", "value", "ledger_id", "user_id", "house_id", "is_client", "currency",
    "category_name", "source", "session_id", "event_ts", "bid_type", "is_matched", "match_type",
]


def untracked_sales(lot_bids: DataFrame, cfg: RunConfig) -> DataFrame:
    return fill_untracked_sales(lot_bids, cfg).select(*UNTRACKED_COLUMNS)


def reconcile_bids(lot_bids: DataFrame, ledger: DataFrame, cfg: RunConfig) -> DataFrame:
    """Every lot row after matching: strict, relaxed, unmatched and untracked-sale rows.

    Keeps all lot_bids columns and adds ledger_id, user_id, bid_type, gap_seconds,
    is_matched and match_type. Row count equals the lot_bids row count.
    """
    tracked = match_tracked(lot_bids, ledger, cfg)
    untracked = fill_untracked_sales(lot_bids, cfg)
    return tracked.unionByName(untracked.select(*tracked.columns))


RECONCILED_COLUMNS = [
    "lot_id", "month", "hammer", "value", "source", "session_id", "event_ts",
    "ledger_id", "user_id", "bid_type", "is_matched", "match_type",
]
