"""A seven-lot auction month small enough to work out by hand.

Users u1..u6 are 1..6. Lots 1-5 sold, 6 and 7 did not. Lot 4's winning bid id (49)
is not in the ledger. Every row is made up for the test.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lotlens.operators.clean import LOT_RESULT_COLUMNS

FOCAL, OTHER = "aggregator", "other"


def t(hms: str, micros: int = 0) -> datetime:
    h, m, s = (int(x) for x in hms.split(":"))
    return datetime(2025, 3, 10, h, m, s, micros)


LOTS = [
    # lot, hammer, opening, winning bid id, winner
    (1, 300, 100, 13, 2),
    (2, 500, 400, 21, 1),
    (3, 900, 100, 32, 4),
    (4, 200, 150, 49, 5),
    (5, 100, 100, 51, 1),
    (6, None, None, None, None),
    (7, None, None, None, None),
]

LEDGER = [
    # ledger id, user, lot, amount, time
    (11, 1, 1, 100, t("10:00:00")),
    (12, 2, 1, 200, t("10:01:00")),
    (13, 2, 1, 300, t("10:02:00")),
    (21, 1, 2, 500, t("10:30:00")),
    (31, 3, 3, 700, t("11:00:00")),
    (32, 4, 3, 900, t("11:01:00")),
    (41, 5, 4, 250, t("12:00:00")),
    (42, 6, 4, 220, t("12:01:00")),
    (51, 1, 5, 100, t("13:00:00")),
    (61, 3, 6, 50, t("14:00:00")),
]

TRACKED = [
    # lot, amount, source, time, session
    (1, 100, OTHER, t("10:00:00", 400_000), 101),
    (1, 200, FOCAL, t("10:01:30"), 102),
    (1, 300, OTHER, t("10:02:01", 900_000), 103),
    (3, 700, FOCAL, t("11:00:00"), 104),
    (4, 250, FOCAL, t("12:00:00"), 105),
    (4, 220, OTHER, t("12:01:00"), 106),
    (5, 100, None, t("13:00:00"), 107),
    (5, 150, FOCAL, t("13:05:00"), 108),
    (6, 50, FOCAL, t("14:00:00"), 109),
]
# The tracker resent lot 1's first bid five seconds later; cleaning keeps the earlier one.
RESENT = (1, 100, OTHER, t("10:00:05"), 110)


def lot_results(spark: SparkSession) -> DataFrame:
    rows = [
        (900, t("09:00:00"), datetime(2025, 3, 20), "2025-03", lot, "Art", datetime(2025, 3, 20),
         hammer, opening, win_id, winner,
         None if hammer is None else hammer * 0.25, None if hammer is None else hammer * 0.1)
        for lot, hammer, opening, win_id, winner in LOTS
    ]
    schema = (
        "auction_id bigint, start_date timestamp, end_date timestamp, month string, lot_id bigint, "
        "house_category string, lot_end_date timestamp, hammer bigint, opening_price bigint, "
        "winning_bid_id bigint, winner_id bigint, premium double, commission double"
    )
    return spark.createDataFrame(rows, schema).select(*LOT_RESULT_COLUMNS)


def ledger(spark: SparkSession) -> DataFrame:
    rows = [(900, datetime(2025, 3, 20), lot, lid, user, amount, ts, "web") for lid, user, lot, amount, ts in LEDGER]
    schema = (
        "auction_id bigint, end_date timestamp, lot_id bigint, ledger_id bigint, user_id bigint, "
        "bid_amount bigint, bid_time timestamp, bid_type string"
    )
    return spark.createDataFrame(rows, schema)


def clean_bids(spark: SparkSession) -> DataFrame:
    rows = [
        ("4410", 4410, "House", True, lot, f"https://h.example/lot/{lot}", "Art", amount, "SEK", source, session, ts)
        for lot, amount, source, ts, session in TRACKED
    ]
    schema = (
        "program_id string, house_id bigint, house_name string, is_client boolean, lot_id bigint, url string, "
        "category_name string, value bigint, currency string, source string, session_id bigint, event_ts timestamp"
    )
    return spark.createDataFrame(rows, schema)

