"""Matching, attribution, settlement and tier rules on small made-up rows."""

from datetime import datetime

import pytest

from lotlens.config import DEFAULT
from lotlens.operators import attribution, match, settle, tiers

LOT_BID_SCHEMA = (
    "lot_id bigint, month string, hammer bigint, winning_bid_id bigint, winner_id bigint, url string, value bigint, "
    "source string, session_id bigint, event_ts timestamp"
)
LEDGER_SCHEMA = "lot_id bigint, ledger_id bigint, user_id bigint, bid_amount bigint, bid_time timestamp, bid_type string"


def ts(s, us=0):
    return datetime(2025, 3, 1, 10, 0, s, us)


def test_truncated_times_decide_strict(spark):
    bids = spark.createDataFrame([
        (1, "2025-03", 100, None, None, "u", 10, "other", 1, ts(1, 999_000)),  # 1.999 vs 0.000: strict
        (2, "2025-03", 100, None, None, "u", 10, "other", 2, ts(2, 0)),        # 2.000 vs 0.999: relaxed
    ], LOT_BID_SCHEMA)
    ledger = spark.createDataFrame([(1, 5, 1, 10, ts(0), "web"), (2, 6, 1, 10, ts(0, 999_000), "web")], LEDGER_SCHEMA)
    got = {r["lot_id"]: r["match_type"] for r in match.match_tracked(bids, ledger, DEFAULT).collect()}
    assert got == {1: "strict", 2: "relaxed"}


def test_lowest_ledger_id_as_text_wins(spark):
    bids = spark.createDataFrame([(1, "2025-03", 100, None, None, "u", 10, "other", 1, ts(0))], LOT_BID_SCHEMA)
    ledger = spark.createDataFrame([(1, 9, 1, 10, ts(0), "web"), (1, 10, 2, 10, ts(1), "web")], LEDGER_SCHEMA)
    row = match.match_tracked(bids, ledger, DEFAULT).first()
    assert row["ledger_id"] == 10 and row["match_type"] == "strict"


def test_unmatched_and_null_value(spark):
    bids = spark.createDataFrame([
        (1, "2025-03", 100, None, None, "u", 10, "other", 1, ts(0)),
        (1, "2025-03", 100, None, None, "u", None, "other", 2, ts(0)),
    ], LOT_BID_SCHEMA)
    ledger = spark.createDataFrame([(1, 9, 1, 11, ts(0), "web")], LEDGER_SCHEMA)
    rows = match.match_tracked(bids, ledger, DEFAULT).collect()
    assert sorted(r["match_type"] for r in rows) == ["unmatched", "unmatched"]


def _matched(spark, rows):
    schema = "user_id bigint, source string, event_ts timestamp, lot_id bigint, value bigint, is_matched boolean"
    return spark.createDataFrame(rows, schema)


def test_majority_tie_takes_earliest_known_source(spark):
    df = _matched(spark, [
        (1, "other", ts(5), 1, 10, True),
        (1, "aggregator", ts(9), 2, 10, True),
        (1, None, ts(1), 3, 10, True),
        (2, "Aggregator", ts(1), 1, 10, True),
    ])
    got = {r["user_id"]: (r["n_focal"], r["n_other"], r["inferred_source"]) for r in attribution.majority_source(df, DEFAULT).collect()}
    assert got == {1: (1, 1, "other"), 2: (0, 0, "Aggregator")}


def test_first_touch_is_one_way(spark):
    schema = "lot_id bigint, user_id bigint, source string, event_ts timestamp, value bigint, ledger_id bigint"
    df = spark.createDataFrame([
        (1, 1, "other", ts(1), 10, 1), (1, 1, "aggregator", ts(2), 20, 2),   # first other: each keeps its own
        (2, 1, "aggregator", ts(1), 10, 3), (2, 1, "other", ts(2), 20, 4),   # first focal: both focal
        (2, None, "other", ts(0), 5, None),                                   # anonymous keeps its own
    ], schema)
    got = sorted((r["lot_id"], r["value"], r["attribution"]) for r in attribution.first_touch(df, DEFAULT).collect())
    assert got == [(1, 10, "other"), (1, 20, "aggregator"), (2, 5, "other"), (2, 10, "aggregator"), (2, 20, "aggregator")]


def _attributed(spark, rows):
    cols = attribution.ATTRIBUTED_COLUMNS
    base = {c: None for c in cols}
    out = []
    for r in rows:
        d = dict(base, **r)
        out.append(tuple(d[c] for c in cols))
    schema = (
        "auction_id bigint, start_date timestamp, end_date timestamp, month string, lot_id bigint, house_category string, "
        "winning_bid_id bigint, winner_id bigint, hammer bigint, opening_price bigint, premium double, commission double, "
        "house_id bigint, is_client boolean, url string, category_name string, value bigint, currency string, source string, "
        "session_id bigint, event_ts timestamp, ledger_id bigint, user_id bigint, bid_type string, is_matched boolean, "
        "match_type string, attribution string"
    )
    return spark.createDataFrame(out, schema)


def test_one_win_per_user_keeps_the_lowest(spark):
    lot = dict(lot_id=1, month="2025-03", hammer=100, winning_bid_id=999, winner_id=7, premium=25.0, commission=10.0)
    df = _attributed(spark, [
        dict(lot, value=120, user_id=7, event_ts=ts(1), ledger_id=1, match_type="strict"),
        dict(lot, value=110, user_id=7, event_ts=ts(2), ledger_id=2, match_type="strict"),
        dict(lot, value=130, user_id=None, event_ts=ts(3), ledger_id=None, match_type="unmatched"),
    ])
    rows = settle.settle(df, DEFAULT).collect()
    wins = [(r["user_id"], r["ledger_id"], r["value"]) for r in rows if r["winning_sign"] == "win"]
    assert sorted(wins, key=str) == sorted([(7, 2, 100), (None, None, 100)], key=str)
    assert all(r["ah_commission"] == 1.5 for r in rows if r["winning_sign"] == "win")


def test_anonymous_loser_with_null_value_is_dropped(spark):
    lot = dict(lot_id=1, month="2025-03", hammer=100, winning_bid_id=1, winner_id=7)
    df = _attributed(spark, [
        dict(lot, value=100, user_id=7, ledger_id=1, match_type="strict", event_ts=ts(1)),
        dict(lot, value=None, user_id=None, ledger_id=None, match_type="unmatched", event_ts=ts(2)),
        dict(lot, value=90, user_id=None, ledger_id=None, match_type="unmatched", event_ts=ts(3)),
    ])
    rows = settle.settle(df, DEFAULT).collect()
    assert sorted((r["value"], r["winning_sign"]) for r in rows) == [(90, "not_win"), (100, "win")]


@pytest.mark.parametrize("price,tier", [(200, "Mid"), (500, "High"), (None, "High"), (199, "Low")])
def test_tier_boundaries(spark, price, tier):
    thresholds = spark.createDataFrame([(200, 500, 50, 900)], "p50 bigint, p80 bigint, min_price bigint, max_price bigint")
    prices = spark.createDataFrame([(1, price)], "lot_id bigint, lot_price bigint")
    assert tiers.assign_tiers(prices, thresholds).first()["price_tier"] == tier
