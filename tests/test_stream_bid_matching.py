"""Matching tracked bids to ledger bids while both arrive."""

import os
import tempfile
from datetime import datetime
from decimal import Decimal

from lotlens.sources.tables import SCHEMAS
from lotlens.streaming.queries import stream_bid_matching


def _at(second, micro=0):
    return datetime(2025, 3, 1, 10, 0, second, micro)


def _tracked(lot, value, at, session, source="other", action="placed"):
    return ("4410", f"https://h.example/lot/{lot}?x=1", "bid", action, None, value, "SEK", source, session, at, at)


def _ledger(bid, lot, amount, at):
    return (bid, 900 + bid, lot, Decimal(amount), at, "web")


def test_either_side_may_come_first_and_restarts_repeat_nothing(spark):
    # Made-up bids, delivered in three parts; the job ends after each one and starts again.
    work = tempfile.mkdtemp(prefix="lotlens-test-", dir="/tmp")

    def arrive_and_run(tracked, ledger):
        for table, rows in (("tracking_events", tracked), ("entered_bids", ledger)):
            spark.createDataFrame(rows, SCHEMAS[table]).coalesce(1).write.mode("append").parquet(os.path.join(work, table))
        found = stream_bid_matching(spark, work, os.path.join(work, "job"), files_per_batch=1).collect()
        assert len({r["entered_bid_id"] for r in found}) == len(found)
        return {r["entered_bid_id"]: (r["session_id"], r["source"]) for r in found}

    first = arrive_and_run(
        [_tracked(5, " 100.00 ", _at(11, 999_999), 21), _tracked(5, "+100", _at(10), 1), _tracked(5, "100 SEK", _at(10), 1)],
        [_ledger(1, 5, "100.00", _at(10)), _ledger(2, 5, "100.50", _at(10)), _ledger(3, 6, "70.00", _at(30)), _ledger(4, 5, "100.00", None)],
    )
    assert first == {1: (21, "other")}
    # The tracked bid of ledger bid 3 comes later than it; one tracked bid matches two ledger bids.
    second = arrive_and_run([_tracked(6, "70", _at(29), 22, None)], [_ledger(5, 5, "100.00", _at(12)), _ledger(6, 5, "100.00", _at(13))])
    assert second == {1: (21, "other"), 3: (22, None), 5: (21, "other")}
    # Earlier tracked bids take over, and of equal times the one without a session; repeated events change nothing.
    again = [_tracked(5, "100", _at(9), 23), _tracked(5, "100", _at(9), None, "aggregator"), _tracked(6, "70", _at(29), 22, None)]
    assert arrive_and_run(again, []) == {1: (None, "aggregator"), 3: (22, None), 5: (21, "other")}


def test_bids_within_the_lateness_match_as_without_it(spark):
    work = tempfile.mkdtemp(prefix="lotlens-test-", dir="/tmp")
    spark.createDataFrame([_tracked(n, "10", _at(n), n) for n in range(20)], SCHEMAS["tracking_events"]).write.parquet(os.path.join(work, "tracking_events"))
    spark.createDataFrame([_ledger(n, n, "10.00", _at(n + n % 3)) for n in range(20)], SCHEMAS["entered_bids"]).write.parquet(os.path.join(work, "entered_bids"))
    for lateness in (None, "1 minute"):
        found = stream_bid_matching(spark, work, lateness=lateness, files_per_batch=2).collect()
        assert {r["entered_bid_id"] for r in found} == {n for n in range(20) if n % 3 < 2}
