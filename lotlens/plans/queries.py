"""Named queries: each takes a Spark session and the folder holding the raw tables.

These are the entry points a scheduler or notebook calls. Each builds only the
stages it needs (see ``Stages``) and returns a DataFrame without collecting it.
Queries named for a table of the pipeline also write it, as ``Stages.table`` says.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotlens.config import DEFAULT, RunConfig
from lotlens.operators import (
    cohorts, comparison, delivery_checks, extract, lot_mapping, match, placements, reports, source_reliability, summaries,
    tiers, timeline, uplift,
)
from lotlens.operators.attribution import majority_source
from lotlens.operators.match import MATCH_COLUMNS, RECONCILED_COLUMNS
from lotlens.plans.stages import Stages
from lotlens.session import configure
from lotlens.sources.catalog import publish
from lotlens.sources.tables import RawTables
from lotlens.streaming.queries import stream_bid_dedup, stream_bid_matching, stream_clicks_by_day, stream_registrations_by_month


def stages(spark: SparkSession, raw_dir: str, cfg: RunConfig = DEFAULT) -> Stages:
    """The lazily built stage graph for one run over the raw tables in ``raw_dir``."""
    return Stages(configure(spark), raw_dir, cfg)


# Extraction ---------------------------------------------------------------------
def raw_clicks(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The house's clicks in the report year, repeats kept."""
    return stages(spark, raw_dir).table("raw_clicks")


def raw_registrations(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Completed registrations of the house in the report year, late arrivals included."""
    return stages(spark, raw_dir).table("raw_registrations")


def raw_tracked_bids(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The house's placed-bid events with a lot id from the URL, or from rows with the same label."""
    return stages(spark, raw_dir).table("raw_tracked_bids")


def url_lot_ids(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Both lot-id parsings (trailing digits, last path segment) of every distinct URL in the tracking and catalogue tables."""
    raw = RawTables(configure(spark), raw_dir)
    urls = (
        raw.tracking_events.select("url")
        .unionByName(raw.tracking_clicks.select("url"))
        .unionByName(raw.catalog_archive.select("url"))
        .unionByName(raw.catalog_live.select("url"))
    )
    return extract.url_lot_ids(urls)


def catalog_lots(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The house's listings from both catalogue stores, the latest per lot key, with category names."""
    return stages(spark, raw_dir).table("catalog_lots")


def house_dimension(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The house list as delivered, without the free-text note."""
    return stages(spark, raw_dir).table("house_dimension")


def opening_prices(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Lowest logged high bid per lot and how many values were logged."""
    return extract.opening_prices(RawTables(configure(spark), raw_dir).bid_audit_log)


def raw_lot_results(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every lot of the house's auctions ending in the report year with hammer, opening price, winner and fees."""
    return stages(spark, raw_dir).table("raw_lot_results")


def raw_ledger_bids(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Back-office bids with a bid time on lots of the house's auctions in the report year."""
    return stages(spark, raw_dir).table("raw_ledger_bids")


# Cleaning and matching ----------------------------------------------------------
def clean_bids(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Tracked bids with parsed amounts, house and category, earliest event per (lot, amount)."""
    return stages(spark, raw_dir).table("clean_bids")


def lot_bids(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each lot with its clean tracked bids, plus sold lots the tracker never saw."""
    return stages(spark, raw_dir).table("lot_bids")


def strict_matches(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Tracked bids matched to a ledger bid of the same lot and amount within one second."""
    st = stages(spark, raw_dir)
    return st.matched.where(F.col("match_type") == "strict").select(*MATCH_COLUMNS)


def nearest_matches(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Tracked bids without a strict match, paired with the nearest same-lot, same-amount ledger bid."""
    st = stages(spark, raw_dir)
    return st.matched.where(F.col("match_type") == "relaxed").select(*MATCH_COLUMNS, "match_type")


def unmatched_tracked_bids(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Tracked bids whose lot and amount the ledger does not have."""
    st = stages(spark, raw_dir)
    return st.matched.where(F.col("match_type") == "unmatched").select(
        "lot_id", "value", "event_ts", "session_id", "source", "url", "hammer"
    )


def untracked_sales(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Lot rows without a tracked URL turned into one winning row each from the sale record."""
    st = stages(spark, raw_dir)
    return match.untracked_sales(st.lot_bids, st.cfg)


def reconciled_bids(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every lot row after matching, with match type and match flag."""
    return stages(spark, raw_dir).reconciled.select(*RECONCILED_COLUMNS)


def user_majority_source(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each identified bidder's usual channel over all lots."""
    st = stages(spark, raw_dir)
    return majority_source(st.matched.where(F.col("is_matched")), st.cfg)


def source_inference_reliability(spark: SparkSession, raw_dir: str) -> DataFrame:
    """How often a bidder's usual channel, taken from their other bids, is the known source of a bid."""
    st = stages(spark, raw_dir)
    return source_reliability.source_reliability(st.matched.where(F.col("is_matched")), st.cfg)


def attributed_bids(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Matched lot rows with imputed sources and per-lot first-touch attribution."""
    return stages(spark, raw_dir).table("attributed_bids")


def settled_bids(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Winning rows of sold lots, impossible bids removed, synthetic wins and fees added."""
    return stages(spark, raw_dir).table("settled_bids")


# Tiers and uplift ---------------------------------------------------------------
def lot_prices(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Price of each lot for tiering: hammer if sold, else its highest bid."""
    return tiers.lot_prices(stages(spark, raw_dir).attributed_bids)


def tier_thresholds(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Exact 50th and 80th percentile lot prices with the minimum and maximum."""
    st = stages(spark, raw_dir)
    return tiers.tier_thresholds(tiers.lot_prices(st.attributed_bids), st.cfg)


def lot_price_tiers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Low, Mid or High tier of each lot with range text and percentile label."""
    return stages(spark, raw_dir).table("lot_price_tiers")


def approx_price_tiers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Price tiers cut at sketch-based percentiles, for very large lot counts."""
    st = stages(spark, raw_dir)
    return tiers.lot_price_tiers(st.attributed_bids, st.cfg, exact=False).select(
        "lot_id", "lot_price", "price_tier", "tier_order", "p50", "p80"
    )


def tiered_bids(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every attributed row with its lot's tier and thresholds."""
    return stages(spark, raw_dir).table("tiered_bids")


def tiered_settled_bids(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every settled row, losing bids included, with its lot's tier."""
    return stages(spark, raw_dir).table("tiered_settled_bids")


def final_focal_bids(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per sold lot, whether the focal channel took part and its highest bid not above the hammer."""
    st = stages(spark, raw_dir)
    return uplift.final_focal_bids(st.settled_bids, st.cfg)


def winner_sources(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per sold lot with a win, the attribution of its latest winning row."""
    st = stages(spark, raw_dir)
    return uplift.winner_sources(st.settled_bids, st.cfg)


def price_before_entry(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per sold lot, the price before the focal channel's first bid and the facts that decided it."""
    st = stages(spark, raw_dir)
    return uplift.price_before_entry(st.settled_bids, st.cfg)


def lot_uplift(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per sold lot, the price rise credited to the focal channel, how it was derived, the winner channel and tier."""
    return stages(spark, raw_dir).table("lot_uplift")


def channel_funnel(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The 16-metric click-to-win funnel per channel plus Total, long format with the focal channel's shares."""
    return stages(spark, raw_dir).table("channel_funnel")


# Monitoring and breakdowns --------------------------------------------------------
def channel_switching_users(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Identified bidders whose rows carry two or more attributions."""
    return reports.channel_switching_users(stages(spark, raw_dir).attributed_bids)


def catalog_relists(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Lots listed at least twice across both catalogue stores, with category changes."""
    raw = RawTables(configure(spark), raw_dir)
    return reports.catalog_relists(raw.catalog_archive, raw.catalog_live)


def year_boundary_bids(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Ledger bids placed in another month than their auction's end month."""
    return reports.year_boundary_bids(stages(spark, raw_dir).raw_ledger_bids)


def enrichment_gaps(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Clean bids missing a lot id, a catalogue entry, a house or a parsed amount."""
    return reports.enrichment_gaps(stages(spark, raw_dir).clean_bids)


def top_winners_by_channel(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The ten identified winners with the largest winning value per channel."""
    st = stages(spark, raw_dir)
    return reports.top_winners_by_channel(st.settled_bids, st.cfg)


def tracking_coverage_by_house(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per client house, the share of its web ledger bids the tracker also recorded."""
    raw = RawTables(configure(spark), raw_dir)
    return reports.tracking_coverage_by_house(raw.entered_bids, raw.inventory_lots, raw.auction_sessions, raw.tracking_events)


def late_event_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per programme and event day, how many events arrived more than an hour or a day late."""
    return reports.late_event_report(RawTables(configure(spark), raw_dir).tracking_events)


def coverage_gaps(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per auction month: sold lots, untracked ones, synthetic wins and winners missing from the ledger."""
    st = stages(spark, raw_dir)
    return reports.coverage_gaps(st.raw_lot_results, st.lot_bids, st.settled_bids, st.raw_ledger_bids)


def match_quality_by_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Attributed rows, users and sessions per auction month and match type."""
    return reports.match_quality_by_month(stages(spark, raw_dir).attributed_bids)


def tracking_delay_quantiles(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Approximate 50/90/99th percentile of tracked-minus-ledger time per match type."""
    st = stages(spark, raw_dir)
    return reports.tracking_delay_quantiles(st.matched, st.raw_ledger_bids)


def approx_bidders_by_channel(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Bid rows and an approximate distinct-bidder count per month and channel."""
    st = stages(spark, raw_dir)
    return reports.approx_bidders_by_channel(st.attributed_bids, st.cfg)


def channel_category_mix(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Bids, bidders and winning value per catalogue category and channel."""
    st = stages(spark, raw_dir)
    return reports.channel_category_mix(st.attributed_bids, st.settled_bids, st.cfg)


def channel_tier_mix(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Winning rows, winners and winning value per price tier and channel."""
    st = stages(spark, raw_dir)
    return reports.channel_tier_mix(st.tiered_settled_bids, st.cfg)


def monthly_channel_trend(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Month-by-month bids, bidders, winners and winning value per channel."""
    st = stages(spark, raw_dir)
    return reports.monthly_channel_trend(st.attributed_bids, st.settled_bids, st.cfg)


def attribution_comparison(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The wins of the report months credited to channels by four attribution rules."""
    st = stages(spark, raw_dir)
    return comparison.attribution_comparison(st.attributed_bids, st.settled_bids, st.cfg)


def bidder_cohorts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Active users, winners and winning value per month since a bidder's first, by first month and channel."""
    st = stages(spark, raw_dir)
    return cohorts.bidder_cohorts(st.attributed_bids, st.settled_bids, st.cfg)


def placement_value(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Clicks, and the focal bids and wins that followed them, per placement on the focal site."""
    st = stages(spark, raw_dir)
    return placements.placement_value(st.raw_clicks, st.attributed_bids, st.settled_bids, st.cfg)


def price_thresholds_by_period(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Price-tier cut points of every range of auction months, from the stored table ``price_summaries``."""
    st = stages(spark, raw_dir)
    stored = publish(summaries.price_summaries(st.attributed_bids), "price_summaries", "Per auction month, a KLL sketch of lot prices")
    return summaries.price_thresholds(stored, st.cfg)


def channel_reach_by_period(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Bidders, shared bidders and underbidders per channel for every range of months, from the stored table ``reach_summaries``."""
    st = stages(spark, raw_dir)
    found = summaries.reach_summaries(st.attributed_bids, st.settled_bids, st.cfg)
    return summaries.channel_reach(publish(found, "reach_summaries", "Per auction month and channel, a Theta sketch of bidders; winners have no channel"))


# All houses ---------------------------------------------------------------------
def lot_mapping_by_house(spark: SparkSession, raw_dir: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """How many tracked bids of each client house lead to its lots, by the house's own URL format.

    The others are kept in the table ``unmapped_bids`` with the reason.
    """
    raw = RawTables(configure(spark), raw_dir)
    missed = lot_mapping.bids_without_own_lot(raw.tracking_events, raw.house_list, raw.auction_sessions, raw.inventory_lots, cfg.url_formats)
    missed = publish(missed, "unmapped_bids", "Tracked bids whose URL leads to no lot of their own house, with the reason")
    return lot_mapping.mapping_report(raw.tracking_events, raw.house_list, missed)


def input_quality_checks(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rows covered and failed by each check of the source tables; failing rows are kept in the table ``failed_input_rows``."""
    raw = RawTables(configure(spark), raw_dir)
    read = lambda name: getattr(raw, name)
    failing = publish(
        delivery_checks.failing_rows(read), "failed_input_rows", "Source rows that fail a check of the delivery, as JSON, with table and check", ["table_name", "check_name"])
    return delivery_checks.check_report(read, failing)


def lot_timeline(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Everything known about each lot in order of time, written as the table ``lot_timeline`` with each lot's rows together."""
    return publish(
        timeline.lot_timeline(RawTables(configure(spark), raw_dir)), "lot_timeline",
        "One row per event of a lot: listings, clicks, views, tracked and ledger bids, high bids and the end of the sale", ["lot_id"])


# Whole runs ----------------------------------------------------------------------
def attribution_full_run(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run every stage into ``out_dir`` (a fresh folder under the checkpoint root if not given)."""
    from lotlens.functions.plan import scratch_path
    from lotlens.plans.full_run import run_attribution
    from lotlens.sources.store import new_version_name

    target = out_dir or scratch_path(spark, "runs", new_version_name())
    return run_attribution(configure(spark), raw_dir, target)


def session_user_linking(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Identity clusters of browser sessions and users linked by matched bids."""
    from lotlens.operators.identity import session_clusters

    return session_clusters(stages(spark, raw_dir).matched)


def learned_source_imputation(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Predicted channel for tracked bids that arrived without a source."""
    from lotlens.operators.imputation import impute_sources

    st = stages(spark, raw_dir)
    return impute_sources(st.reconciled.where(F.col("url").isNotNull()), st.cfg)


def monthly_incremental_refresh(spark: SparkSession, raw_dir: str, table_dir: str | None = None) -> DataFrame:
    """Rebuild the newest auction month in the month-partitioned attributed and settled tables.

    Without ``table_dir``, every raw folder has its own tables under the checkpoint folder, and each run updates them.
    """
    from lotlens.functions.plan import scratch_path
    from lotlens.plans.refresh import refresh_newest_month

    target = table_dir or scratch_path(spark, "refresh", hashlib.sha256(raw_dir.encode()).hexdigest()[:16])
    return refresh_newest_month(configure(spark), raw_dir, target)


def funnel_by_house(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The channel funnel of every client house with auctions, in one job."""
    from lotlens.plans.by_house import funnel_by_house as run

    return run(spark, raw_dir)
