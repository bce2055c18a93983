"""All that the sources know about each lot, as one table of events."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotlens.functions.columns import strip_space, url_digits_id
from lotlens.sources.tables import RawTables

COLUMNS = {
    "lot_id": "bigint", "happened_at": "timestamp", "kind": "string", "amount": "decimal(18,2)", "user_id": "bigint",
    "session_id": "bigint", "source": "string",
}
#: Tracked category and action, and what the timeline calls them.
TRACKED_KINDS = {("lot", "view"): "viewed", ("watchlist", "added"): "watched", ("bid", "placed"): "tracked_bid"}


def _events(rows: DataFrame, lot_id: Column, happened_at: str, kind: Column | str, **known: Column) -> DataFrame:
    columns = {"lot_id": lot_id, "happened_at": F.col(happened_at), "kind": F.lit(kind) if isinstance(kind, str) else kind, **known}
    found = rows.select(*(columns.get(c, F.lit(None)).cast(t).alias(c) for c, t in COLUMNS.items()))
    return found.where(F.col("lot_id").isNotNull() & F.col("kind").isNotNull())


def lot_timeline(raw: RawTables) -> DataFrame:
    """One row per source row that names a lot: listings, clicks, views, tracked and ledger bids, high bids and the end.

    Repeated rows stay. Rows with a URL but no lot id in it are left out; a missing time keeps its row.
    """
    text = strip_space("value")
    tracked_amount = F.when(text.rlike(r"^[0-9]+(\.0+)?\z"), text.try_cast("decimal(18,2)"))
    kind = F.lit(None).cast("string")
    for (category, action), name in TRACKED_KINDS.items():
        kind = F.when((F.col("category") == category) & (F.col("action") == action), name).otherwise(kind)
    awards = raw.lot_awards.select("lot_id", "amount", "winner_user_id")
    parts = [
        *(_events(store, url_digits_id("url"), "created", "listed") for store in (raw.catalog_archive, raw.catalog_live)),
        _events(raw.tracking_clicks, url_digits_id("url"), "click_ts", "clicked"),
        _events(raw.tracking_events, url_digits_id("url"), "event_ts", kind, session_id=F.col("session_id"), source=F.col("source"),
                amount=F.when(kind == "tracked_bid", tracked_amount)),
        _events(raw.bid_audit_log, F.col("lot_id"), "logged_at", "high_bid", amount=F.col("current_high_bid")),
        _events(raw.entered_bids, F.col("lot_id"), "bid_time", "ledger_bid", amount=F.col("amount"), user_id=F.col("web_user_id")),
        _events(raw.inventory_lots.join(awards, "lot_id", "left"), F.col("lot_id"), "end_date", "ended", amount=F.col("amount"), user_id=F.col("winner_user_id")),
    ]
    return reduce(DataFrame.unionByName, parts)
