"""Map the tracked bids of all client houses to their lots, each house with its own URL format."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotlens.config import UrlFormats
from lotlens.functions.columns import col_of

#: Why a bid has no lot of its own house.
NO_ID, FOREIGN, UNKNOWN = "no_id", "foreign_lot", "unknown_lot"


def house_lot_id(program_id: str | Column, url: str | Column, formats: UrlFormats) -> Column:
    """The lot id in a URL by the programme's own format; NULL without digits, or with more than a bigint holds.

    Programmes with the same pattern share one branch, so the work per row depends on
    how many different formats there are, not on the number of houses.
    """
    programmes: dict[str, list[str]] = {}
    for programme, pattern in formats.own:
        programmes.setdefault(pattern, []).append(programme)
    digits = F.regexp_extract(col_of(url), formats.default, 1)
    for pattern, held in programmes.items():
        digits = F.when(col_of(program_id).isin(held), F.regexp_extract(col_of(url), pattern, 1)).otherwise(digits)
    return F.when(digits != "", digits.try_cast("bigint"))


def placed_bids(events: DataFrame) -> DataFrame:
    return events.where((F.col("category") == "bid") & (F.col("action") == "placed"))


def client_houses(houses: DataFrame) -> DataFrame:
    return houses.where(F.col("is_client") & F.col("house_id").isNotNull()).select("program_id", "house_id")


def bids_without_own_lot(
    events: DataFrame, houses: DataFrame, auctions: DataFrame, lots: DataFrame, formats: UrlFormats
) -> DataFrame:
    """Client houses' placed bids whose URL leads to no lot of that house: all their columns, ``lot_id``, ``lot_house_id`` and ``reason``.

    Bids without an id stay out of the join with the lots, so they don't meet in one task.
    """
    bids = placed_bids(events).join(client_houses(houses), "program_id").withColumn("lot_id", house_lot_id("program_id", "url", formats))
    known = lots.select("lot_id", "auction_id").join(auctions.select("auction_id", F.col("house_id").alias("lot_house_id")), "auction_id")
    looked_up = bids.where(F.col("lot_id").isNotNull()).join(known.drop("auction_id"), "lot_id", "left")
    missed = looked_up.where(F.col("lot_house_id").isNull() | (F.col("lot_house_id") != F.col("house_id")))
    missed = missed.withColumn("reason", F.when(F.col("lot_house_id").isNull(), UNKNOWN).otherwise(FOREIGN))
    none = bids.where(F.col("lot_id").isNull()).withColumns({"lot_house_id": F.lit(None).cast("bigint"), "reason": F.lit(NO_ID)})
    return missed.unionByName(none)


def mapping_report(events: DataFrame, houses: DataFrame, missed: DataFrame) -> DataFrame:
    """One row per client house: its placed bids, and how many of them lead to no lot, a lot of its own, another house's or an unknown one."""
    bids = placed_bids(events).groupBy("program_id").agg(F.count("*").alias("bids"))
    reasons = missed.groupBy("program_id").agg(*(F.count_if(F.col("reason") == r).alias(r) for r in (NO_ID, FOREIGN, UNKNOWN)))
    found = client_houses(houses).join(bids, "program_id", "left").join(reasons, "program_id", "left").fillna(0, ["bids", NO_ID, FOREIGN, UNKNOWN])
    return found.select(
        "program_id", "house_id", "bids", NO_ID, (F.col("bids") - F.col(NO_ID) - F.col(FOREIGN) - F.col(UNKNOWN)).alias("own_lots"),
        F.col(FOREIGN).alias("foreign_lots"), F.col(UNKNOWN).alias("unknown_lots"),
    )
