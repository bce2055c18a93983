"""Cleaning: merge the catalogue, enrich and deduplicate tracked bids, attach bids to lots.

Top-1-per-group picks are aggregates (``max_by``/``min_by`` over a struct that
spells out the full tie-break order), not windows: aggregates combine map-side, so
a group that holds a large share of all rows is reduced before the shuffle instead
of landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotlens.config import RunConfig
from lotlens.functions.columns import whole_amount
from lotlens.operators.extract import catalog_store

CATALOG_COLUMNS = [
    "listing_id", "store", "title", "lot_key", "url", "house_id",
    "category_id", "category_name", "created", "updated",
]


def top_per_group(df: DataFrame, keys: list[str], order: list, *, largest: bool, columns: list[str] | None = None) -> DataFrame:
    """Keep one row per ``keys``: the row with the smallest (or largest) ``order`` tuple.

    ``order`` entries are columns; inside the struct NULL sorts before any value.
    """
    columns = columns or [c for c in df.columns if c not in keys]
    payload = F.struct(*[F.col(c) for c in columns])
    ordering = F.struct(*[F.col(c) if isinstance(c, str) else c for c in order])
    pick = F.max_by(payload, ordering) if largest else F.min_by(payload, ordering)
    return df.groupBy(*keys).agg(pick.alias("_top")).select(*keys, *[F.col(f"_top.{c}").alias(c) for c in columns])


def merge_latest(archive: DataFrame, live: DataFrame, scope: list[str] | None = None) -> DataFrame:
    """Pool both stores and keep the latest listing per lot key (per ``scope``, if given).

    Order: latest ``created``; then latest ``updated`` (NULL last); then larger
    ``listing_id``; then the live store before the archive.
    """
    scope = list(scope or [])
    cols = [*scope, *CATALOG_COLUMNS]
    pooled = archive.select(*cols).unionByName(live.select(*cols))
    pooled = pooled.withColumn("_store_rank", F.when(F.col("store") == "live", 1).otherwise(0))
    payload = [c for c in CATALOG_COLUMNS if c != "lot_key"]
    merged = top_per_group(
        pooled, [*scope, "lot_key"], ["created", "updated", "listing_id", "_store_rank"], largest=True, columns=payload
    )
    return merged.select(*cols)


def catalog_lots(archive: DataFrame, live: DataFrame, categories: DataFrame, cfg: RunConfig) -> DataFrame:
    return merge_latest(
        catalog_store(archive, categories, cfg, "archive"),
        catalog_store(live, categories, cfg, "live"),
        cfg.scope,
    )


CLEAN_COLUMNS = [
    "program_id", "house_id", "house_name", "is_client", "lot_id", "url", "category_name",
    "value", "currency", "source", "session_id", "event_ts",
]


def dedup_earliest(bids: DataFrame, scope: list[str] | None = None) -> DataFrame:
    """Earliest event per (lot, amount), whoever placed it.

    NULL lot ids and NULL amounts each form one group. Ties go to the smaller
    session, then source, then URL, NULLs first.
    """
    return top_per_group(
        bids, [*(scope or []), "lot_id", "value"], ["event_ts", "session_id", "source", "url"], largest=False
    )


def enrich_bids(bids: DataFrame, catalog: DataFrame, houses: DataFrame, scope: list[str] | None = None) -> DataFrame:
    """Add house id and category by lot, house name and client flag by programme.

    The catalogue is keyed by text, so the lot id is compared as decimal text. The
    house list is a small dimension; Spark broadcasts it while its size allows.
    """
    scope = list(scope or [])
    lots = catalog.select(*[F.col(c).alias(f"_cat_{c}") for c in scope], "lot_key", "house_id", "category_name")
    dim = houses.where(F.col("house_id").isNotNull()).select(
        F.col("house_id").alias("_house_key"), "house_name", "is_client"
    )
    on = bids["lot_id"].cast("string") == lots["lot_key"]
    for c in scope:
        on = on & (bids[c] == lots[f"_cat_{c}"])
    return (
        bids.join(lots, on, "left")
        .drop("lot_key", *[f"_cat_{c}" for c in scope])
        .join(dim, F.col("program_id").try_cast("bigint") == F.col("_house_key"), "left")
        .drop("_house_key")
    )


def clean_bids(tracked: DataFrame, catalog: DataFrame, houses: DataFrame, scope: list[str] | None = None) -> DataFrame:
    """Parse amounts, keep the earliest event per (lot, amount), then enrich.

    Enrichment is a row-local lookup on unique keys, so deduplicating first gives
    the same rows while joining far fewer of them.
    """
    scope = list(scope or [])
    parsed = tracked.withColumn("value", whole_amount("value")).select(
        *scope, "program_id", "lot_id", "url", "value", "currency", "source", "session_id", "event_ts"
    )
    return enrich_bids(dedup_earliest(parsed, scope), catalog, houses, scope).select(*scope, *CLEAN_COLUMNS)


LOT_RESULT_COLUMNS = [
    "auction_id", "start_date", "end_date", "month", "lot_id", "house_category", "lot_end_date",
    "hammer", "opening_price", "winning_bid_id", "winner_id", "premium", "commission",
]
BID_COLUMNS = ["house_id", "is_client", "url", "category_name", "value", "currency", "source", "session_id", "event_ts"]


def attach_bids(lot_results: DataFrame, clean: DataFrame, scope: list[str] | None = None) -> DataFrame:
    """One row per clean bid per known lot, plus sold lots without tracked bids.

    A row stays if it has a session or its lot has a hammer; bids on unknown lots
    drop. With a scope, a bid attaches only to lots of its own house.
    """
    scope = list(scope or [])
    bids = clean.where(F.col("lot_id").isNotNull()).select(*scope, "lot_id", *BID_COLUMNS)
    return (
        lot_results.select(*scope, *LOT_RESULT_COLUMNS)
        .join(bids, [*scope, "lot_id"], "left")
        .where(F.col("session_id").isNotNull() | F.col("hammer").isNotNull())
        .select(*scope, *LOT_RESULT_COLUMNS, *BID_COLUMNS)
    )
