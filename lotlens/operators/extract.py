"""Extraction: pick one house's rows out of the raw source tables.

Filters are written on raw columns with literal bounds so Catalyst pushes them
into the Parquet scan; only the columns each output needs are selected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotlens.config import RunConfig
from lotlens.functions.columns import in_period, is_blank, month_of, url_digits_id, url_last_segment


def of_programme(df: DataFrame, cfg: RunConfig) -> DataFrame:
    """Rows of the analysed programme, or of every configured programme with its house as scope."""
    if not cfg.houses:
        return df.where(F.col("program_id") == cfg.program_id)
    programmes = df.sparkSession.createDataFrame(list(cfg.houses), "program_id string, scope_house bigint")
    return df.join(F.broadcast(programmes), "program_id", "inner")


def of_house(df: DataFrame, cfg: RunConfig, column: str = "house_id") -> DataFrame:
    """Rows of the analysed house, or of every configured house with its id as scope."""
    if not cfg.houses:
        return df.where(F.col(column) == cfg.house_id)
    ids = [h for _, h in cfg.houses]
    return df.where(F.col(column).isin(ids)).withColumn("scope_house", F.col(column))


def extract_clicks(clicks: DataFrame, cfg: RunConfig) -> DataFrame:
    """The house's clicks in the report period; repeated rows are kept."""
    p = cfg.report_period
    return of_programme(clicks.where(in_period("click_ts", p.start, p.end)), cfg).select(
        *cfg.scope, "program_id", "url", "client_ip", "dimension1", "click_ts"
    )


def extract_registrations(events: DataFrame, cfg: RunConfig) -> DataFrame:
    """Completed registrations of the house in the report period (late arrivals count)."""
    p = cfg.report_period
    rows = events.where(
        (F.col("category") == "registration") & (F.col("action") == "completed") & in_period("event_ts", p.start, p.end)
    )
    return of_programme(rows, cfg).select(*cfg.scope, "program_id", "category", "action", "source", "session_id", "event_ts")


def bid_events(events: DataFrame) -> DataFrame:
    """Placed bid events with a non-blank amount, any programme and time."""
    return events.where(
        (F.col("category") == "bid") & (F.col("action") == "placed") & ~is_blank("value")
    )


def backfill_key(df: DataFrame, key: str, by: str, salt_buckets: int = 64) -> DataFrame:
    """Fill a NULL ``key`` with the smallest non-NULL ``key`` among rows sharing ``by``.

    All rows with a NULL ``by`` form one group. The per-group minimum is a partial
    aggregate, so a hot group is reduced map-side. It is joined back on (``by``,
    salt): rows that need it carry salt 0; all others get a spread salt and never
    match, so one busy label does not pile into one join task. The NULL group's
    minimum is a single row, attached by broadcast. The input is read twice: once
    for the minima and once for the join.
    """
    groups = df.where(F.col(key).isNotNull()).groupBy(by).agg(F.min(key).alias("_fill"))
    keyed = groups.where(F.col(by).isNotNull()).select(by, F.lit(0).cast("bigint").alias("_salt"), "_fill")
    null_fill = F.broadcast(groups.where(F.col(by).isNull()).select(F.col("_fill").alias("_null_fill")))
    needs = F.col(key).isNull() & F.col(by).isNotNull()
    spread = 1 + F.pmod(F.xxhash64(*df.columns), F.lit(salt_buckets))
    salted = df.withColumn("_salt", F.when(needs, F.lit(0).cast("bigint")).otherwise(spread))
    joined = salted.join(keyed, [by, "_salt"], "left").join(null_fill, how="left")
    filled = F.coalesce(F.col(key), F.when(F.col(by).isNull(), F.col("_null_fill")).otherwise(F.col("_fill")))
    return joined.withColumn(key, filled).select(*df.columns)


def extract_tracked_bids(events: DataFrame, cfg: RunConfig) -> DataFrame:
    """The house's tracked bids with a lot id recovered from the URL or the label."""
    p = cfg.bid_period
    bids = of_programme(bid_events(events.where(in_period("event_ts", p.start, p.end))), cfg).select(
        *cfg.scope, "program_id", url_digits_id("url").alias("lot_id"), "url", "category", "action", "label", "value",
        "currency", "source", "session_id", "event_ts",
    )
    if not cfg.houses:
        return backfill_key(bids, "lot_id", "label")
    # Labels group within a house; each house's NULL labels form that house's own group.
    group = F.concat_ws("|", F.col("scope_house").cast("string"), F.coalesce(F.concat(F.lit("="), "label"), F.lit("")))
    return backfill_key(bids.withColumn("_label_group", group), "lot_id", "_label_group").drop("_label_group")


def url_lot_ids(urls: DataFrame) -> DataFrame:
    """Both lot-id parsings for each distinct non-NULL URL."""
    return (
        urls.where(F.col("url").isNotNull())
        .select("url")
        .distinct()
        .select("url", url_digits_id("url").alias("digits_id"), url_last_segment("url").alias("last_segment"))
    )


def catalog_store(lots: DataFrame, categories: DataFrame, cfg: RunConfig, store: str) -> DataFrame:
    """One catalogue store's listings of the house in the store's own period."""
    p = cfg.archive_period if store == "archive" else cfg.live_period
    names = categories.select("category_id", F.col("name").alias("category_name"))
    return (
        of_house(lots.where(in_period("created", p.start, p.end)), cfg)
        .withColumn("store", F.lit(store))
        .withColumn("lot_key", url_last_segment("url"))
        .join(names, "category_id", "left")
    )


def opening_prices(audit_log: DataFrame) -> DataFrame:
    """Lowest logged high bid per lot, with the number of logged values."""
    return (
        audit_log.where(F.col("current_high_bid").isNotNull())
        .groupBy("lot_id")
        .agg(F.min("current_high_bid").alias("opening_price"), F.count("*").alias("log_rows"))
    )


def house_auctions(auctions: DataFrame, cfg: RunConfig) -> DataFrame:
    """Auctions of the house ending in the report period."""
    p = cfg.report_period
    return of_house(auctions.where(in_period("end_date", p.start, p.end)), cfg)


def extract_lot_results(
    auctions: DataFrame,
    inventory: DataFrame,
    categories: DataFrame,
    awards: DataFrame,
    audit_log: DataFrame,
    cfg: RunConfig,
) -> DataFrame:
    """Every lot of the house's auctions in the period with its sale outcome.

    The audit log is cut down to these lots, then to one row per lot, before it is joined.
    """
    sessions = house_auctions(auctions, cfg).select(*cfg.scope, "auction_id", "start_date", "end_date")
    lots = inventory.select("lot_id", "auction_id", "category_id", F.col("end_date").alias("lot_end_date"))
    names = categories.select("category_id", F.col("name").alias("house_category"))
    wanted = inventory.join(sessions, "auction_id", "left_semi").select("lot_id")
    logged = audit_log.join(wanted, "lot_id", "left_semi")
    opening = opening_prices(logged).select("lot_id", F.col("opening_price").alias("_logged_open"))
    sale = awards.select(
        "lot_id", "winning_bid_id", "winner_user_id", "amount", "buyers_premium_pct", "current_commission"
    )
    joined = (
        lots.join(sessions, "auction_id", "inner")
        .join(names, "category_id", "left")
        .join(sale, "lot_id", "left")
        .join(opening, "lot_id", "left")
    )
    opening_price = F.when(
        F.col("amount").isNotNull(),
        F.round(F.coalesce(F.col("_logged_open"), F.col("amount")), 0).cast("bigint"),
    )
    return joined.select(
        *cfg.scope,
        "auction_id",
        "start_date",
        "end_date",
        month_of("end_date").alias("month"),
        "lot_id",
        "house_category",
        "lot_end_date",
        F.col("amount").cast("bigint").alias("hammer"),
        opening_price.alias("opening_price"),
        "winning_bid_id",
        F.col("winner_user_id").alias("winner_id"),
        (F.col("amount") * F.col("buyers_premium_pct") / 100).cast("double").alias("premium"),
        F.col("current_commission").cast("double").alias("commission"),
    )


def extract_ledger_bids(auctions: DataFrame, inventory: DataFrame, entered: DataFrame, cfg: RunConfig) -> DataFrame:
    """Back-office bids with a bid time on lots of the house's auctions in the period."""
    sessions = house_auctions(auctions, cfg).select(*cfg.scope, "auction_id", "end_date")
    lots = inventory.select("lot_id", "auction_id").join(sessions, "auction_id", "inner")
    bids = entered.where(F.col("bid_time").isNotNull())
    return bids.join(lots, "lot_id", "inner").select(
        *cfg.scope,
        "auction_id",
        "end_date",
        "lot_id",
        F.col("entered_bid_id").alias("ledger_id"),
        F.col("web_user_id").alias("user_id"),
        F.col("amount").cast("bigint").alias("bid_amount"),
        "bid_time",
        "bid_type",
    )


def load_houses(house_list: DataFrame) -> DataFrame:
    """The house dimension exactly as delivered, without the free-text note."""
    return house_list.select("program_id", "house_id", "house_name", "is_client")
