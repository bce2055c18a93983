"""Monitoring and breakdown reports over the pipeline's tables.

All are aggregates: distinct counts go through Spark's distinct-aggregate
rewrite (pre-grouped by the distinct key, so no single set is held per group),
and the one top-k report relies on Spark's group limit, which keeps only each
map partition's top rows before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotlens.config import RunConfig
from lotlens.functions.columns import channel_of, month_of, strip_space, url_digits_id
from lotlens.operators.funnel import in_report


def _full_join_on(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Full outer join on ``keys`` where NULL keys match each other (a NULL month is a group)."""
    r = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = [left[k].eqNullSafe(r[f"_r_{k}"]) for k in keys]
    joined = left.join(r, cond, "full")
    merged = [F.coalesce(left[k], r[f"_r_{k}"]).alias(k) for k in keys]
    rest = [c for c in joined.columns if c not in keys and not c.startswith("_r_")]
    return joined.select(*merged, *rest)


def _channel(df: DataFrame, cfg: RunConfig, column: str = "attribution") -> DataFrame:
    return df.withColumn("channel", channel_of(column, cfg.uncertain_label))


def channel_switching_users(attributed: DataFrame) -> DataFrame:
    """Identified bidders whose rows carry two or more distinct attributions (all months)."""
    rows = attributed.where(F.col("user_id").isNotNull())
    per_user = rows.groupBy("user_id").agg(
        F.count_distinct("attribution").alias("n_channels"),
        F.array_sort(F.collect_set("attribution")).alias("_channels"),
        F.count_distinct("lot_id").alias("lots"),
        F.count("*").alias("rows"),
    )
    return per_user.where(F.col("n_channels") >= 2).select(
        "user_id", "n_channels", F.array_join("_channels", ",").alias("channels"), "lots", "rows"
    )


def catalog_relists(archive: DataFrame, live: DataFrame) -> DataFrame:
    """(house, url lot id) pairs listed at least twice across both stores, every house and time."""
    cols = ["house_id", "url", "category_id", "created"]
    pooled = archive.select(*cols, F.lit("archive").alias("store")).unionByName(
        live.select(*cols, F.lit("live").alias("store"))
    )
    keyed = pooled.withColumn("url_id", url_digits_id("url")).where(F.col("url_id").isNotNull())
    agg = keyed.groupBy("house_id", "url_id").agg(
        F.count("*").alias("_rows"),
        F.count_if(F.col("store") == "archive").alias("archive_rows"),
        F.count_if(F.col("store") == "live").alias("live_rows"),
        F.count_distinct("category_id").alias("categories"),
        F.min("created").alias("first_created"),
        F.max("created").alias("last_created"),
    )
    return agg.where(F.col("_rows") >= 2).drop("_rows")


def year_boundary_bids(ledger: DataFrame) -> DataFrame:
    """Ledger bids placed in another calendar month than their auction's end month."""
    rows = ledger.select(
        month_of("bid_time").alias("bid_month"), month_of("end_date").alias("end_month"), "user_id", "bid_amount"
    ).where(F.col("bid_month") != F.col("end_month"))
    return rows.groupBy("bid_month", "end_month").agg(
        F.count("*").alias("bids"),
        F.count_distinct("user_id").alias("users"),
        F.sum("bid_amount").cast("bigint").alias("amount"),
    )


def enrichment_gaps(clean: DataFrame) -> DataFrame:
    """One row: clean bids missing a lot id, a catalogue entry, a house or a parsed amount."""
    return clean.agg(
        F.count("*").alias("rows"),
        F.count_if(F.col("lot_id").isNull()).alias("null_lot"),
        F.count_if(F.col("lot_id").isNotNull() & F.col("house_id").isNull()).alias("no_catalog"),
        F.count_if(F.col("house_name").isNull()).alias("no_house"),
        F.count_if(F.col("value").isNull()).alias("unparsed_value"),
    )


def top_winners_by_channel(settled: DataFrame, cfg: RunConfig, k: int = 10) -> DataFrame:
    """The ``k`` identified winners with the largest winning value per channel (report months)."""
    wins = _channel(in_report(settled, F.col("month"), cfg), cfg).where(
        (F.col("winning_sign") == "win") & F.col("user_id").isNotNull()
    )
    per_user = wins.groupBy("channel", "user_id").agg(
        F.sum("hammer").cast("bigint").alias("winning_value"), F.count_distinct("lot_id").alias("lots")
    )
    order = Window.partitionBy("channel").orderBy(F.col("winning_value").desc(), F.col("user_id").asc())
    ranked = per_user.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("channel", F.col("rank").cast("int").alias("rank"), "user_id", "winning_value", "lots")


def tracking_coverage_by_house(entered: DataFrame, inventory: DataFrame, auctions: DataFrame, events: DataFrame) -> DataFrame:
    """Per client house: share of its web ledger bids that the tracker also recorded.

    A ledger bid counts as tracked when a placed-bid event names its lot (by URL)
    and its amount. Tracked (lot, amount) pairs are deduplicated before the join,
    so a bid resent many times does not multiply rows.
    """
    web = entered.where(F.col("bid_type").isin("web", "auto") & F.col("bid_time").isNotNull())
    house_of_lot = inventory.select("lot_id", "auction_id").join(auctions.select("auction_id", "house_id"), "auction_id")
    bids = web.select("entered_bid_id", "lot_id", F.col("amount").cast("bigint").cast("string").alias("_amount")).join(
        house_of_lot.select("lot_id", "house_id"), "lot_id"
    )
    seen = (
        events.where((F.col("category") == "bid") & (F.col("action") == "placed"))
        .select(url_digits_id("url").alias("lot_id"), strip_space("value").alias("_amount"))
        .where(F.col("lot_id").isNotNull() & F.col("_amount").isNotNull())
        .distinct()
        .withColumn("_seen", F.lit(True))
    )
    flagged = bids.join(seen, ["lot_id", "_amount"], "left")
    agg = flagged.groupBy("house_id").agg(
        F.count("*").alias("web_bids"), F.count_if(F.col("_seen")).alias("tracked_bids")
    )
    return agg.withColumn("coverage", (F.col("tracked_bids") / F.col("web_bids")).cast("double"))


def late_event_report(events: DataFrame) -> DataFrame:
    """Per programme and event day: rows, rows over 1 h and 24 h late, and the largest lag."""
    lag_us = F.unix_micros("ingest_ts") - F.unix_micros("event_ts")
    rows = events.select("program_id", F.to_date("event_ts").alias("day"), lag_us.alias("_lag"))
    return rows.groupBy("program_id", "day").agg(
        F.count("*").alias("events"),
        F.count_if(F.col("_lag") > 3_600_000_000).alias("late_1h"),
        F.count_if(F.col("_lag") > 86_400_000_000).alias("late_1d"),
        F.floor(F.max("_lag") / 1_000_000).cast("bigint").alias("max_lag_s"),
    )


def coverage_gaps(lot_results: DataFrame, lot_bids: DataFrame, settled: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per auction month: sold lots, those never tracked, those needing a synthetic win,
    and those whose winning bid is missing from the ledger."""
    sold = lot_results.where(F.col("hammer").isNotNull()).select("lot_id", "month", "winning_bid_id")
    tracked = lot_bids.where(F.col("url").isNotNull()).select("lot_id").distinct().withColumn("_tracked", F.lit(True))
    synthetic = (
        settled.where(F.col("match_type") == "synthetic").select("lot_id").distinct().withColumn("_synthetic", F.lit(True))
    )
    known = ledger.select(F.col("ledger_id").alias("winning_bid_id")).distinct().withColumn("_known", F.lit(True))
    rows = (
        sold.join(tracked, "lot_id", "left")
        .join(synthetic, "lot_id", "left")
        .join(known, "winning_bid_id", "left")
    )
    return rows.groupBy("month").agg(
        F.count_distinct("lot_id").alias("sold_lots"),
        F.count_distinct(F.when(F.col("_tracked").isNull(), F.col("lot_id"))).alias("untracked_sold_lots"),
        F.count_distinct(F.when(F.col("_synthetic"), F.col("lot_id"))).alias("synthetic_lots"),
        F.count_distinct(F.when(F.col("_known").isNull(), F.col("lot_id"))).alias("no_ledger_winner_lots"),
    )


def match_quality_by_month(attributed: DataFrame) -> DataFrame:
    return attributed.groupBy("month", "match_type").agg(
        F.count("*").alias("rows"),
        F.count_distinct("user_id").alias("users"),
        F.count_distinct("session_id").alias("sessions"),
    )


def tracking_delay_quantiles(matched: DataFrame, ledger: DataFrame) -> DataFrame:
    """Approximate p50/p90/p99 of tracked-minus-ledger time (ms) per match type; exact counts."""
    pairs = matched.where(F.col("match_type").isin("strict", "relaxed")).select("match_type", "ledger_id", "event_ts").join(
        ledger.select("ledger_id", "bid_time"), "ledger_id"
    )
    delay = F.call_function("div", F.unix_micros("event_ts") - F.unix_micros("bid_time"), F.lit(1000))
    rows = pairs.select("match_type", delay.alias("delay_ms"))
    return rows.groupBy("match_type").agg(
        F.count("*").alias("n"),
        F.percentile_approx("delay_ms", [0.5, 0.9, 0.99], 10_000).alias("_p"),
    ).select(
        "match_type", "n",
        F.col("_p")[0].alias("p50_ms"), F.col("_p")[1].alias("p90_ms"), F.col("_p")[2].alias("p99_ms"),
    )


def approx_bidders_by_channel(attributed: DataFrame, cfg: RunConfig) -> DataFrame:
    """Per month and channel: exact bid rows and a HyperLogLog++ estimate of distinct bidders."""
    rows = _channel(attributed, cfg)
    return rows.groupBy("month", "channel").agg(
        F.count("*").alias("bids"),
        F.approx_count_distinct("user_id", 0.01).alias("approx_bidders"),
    )


def channel_category_mix(attributed: DataFrame, settled: DataFrame, cfg: RunConfig) -> DataFrame:
    """Per catalogue category and channel: bids, bidders and winning value (report months)."""
    bids = _channel(in_report(attributed, F.col("month"), cfg), cfg).groupBy("category_name", "channel").agg(
        F.count("*").alias("bids"), F.count_distinct("user_id").alias("bidders")
    )
    wins = (
        _channel(in_report(settled, F.col("month"), cfg), cfg)
        .where(F.col("winning_sign") == "win")
        .groupBy("category_name", "channel")
        .agg(F.sum("hammer").alias("winning_value"))
    )
    joined = _full_join_on(bids, wins, ["category_name", "channel"])
    return joined.select(
        "category_name",
        "channel",
        F.coalesce("bids", F.lit(0)).cast("bigint").alias("bids"),
        F.coalesce("bidders", F.lit(0)).cast("bigint").alias("bidders"),
        F.coalesce("winning_value", F.lit(0)).cast("bigint").alias("winning_value"),
    )


def channel_tier_mix(tiered_settled: DataFrame, cfg: RunConfig) -> DataFrame:
    rows = _channel(tiered_settled, cfg)
    win = F.col("winning_sign") == "win"
    return rows.groupBy("price_tier", "channel").agg(
        F.count("*").alias("rows"),
        F.count_if(win).alias("win_rows"),
        F.count_distinct(F.when(win, F.col("user_id"))).alias("winners"),
        F.coalesce(F.sum(F.when(win, F.col("value"))), F.lit(0)).cast("bigint").alias("winning_value"),
    )


def monthly_channel_trend(attributed: DataFrame, settled: DataFrame, cfg: RunConfig) -> DataFrame:
    bids = _channel(attributed, cfg).groupBy("month", "channel").agg(
        F.count("*").alias("bids"), F.count_distinct("user_id").alias("bidders")
    )
    wins = (
        _channel(settled, cfg)
        .where(F.col("winning_sign") == "win")
        .groupBy("month", "channel")
        .agg(F.count_distinct("user_id").alias("winners"), F.sum("hammer").alias("winning_value"))
    )
    joined = _full_join_on(bids, wins, ["month", "channel"])
    return joined.select(
        "month",
        "channel",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("bids", "bidders", "winners", "winning_value")],
    )
