"""The usual-channel rule tested on rows whose source is known."""

from datetime import datetime

from lotlens.config import DEFAULT
from lotlens.operators.source_reliability import source_reliability


def test_each_row_is_guessed_from_the_users_other_rows(spark):
    rows = [
        # User 1: without its own row, each focal row faces a tie, which goes to the earliest of the others.
        (1, "aggregator", 1, 10), (1, "other", 2, 10), (1, "aggregator", 3, 10),
        # User 2: one row. User 3: another spelling comes first. Rows without a user or source don't count.
        (2, "other", 1, 10), (3, "Other", 1, 10), (3, "Other", 2, 10), (None, "other", 4, 10), (1, None, 5, 10),
    ]
    matched = spark.createDataFrame(
        [(u, s, datetime(2025, 1, lot), lot, value) for u, s, lot, value in rows],
        "user_id long, source string, event_ts timestamp, lot_id long, value long",
    )
    found = {(r["source"], r["other_bids"]): (r["bids"], r["right_guesses"]) for r in source_reliability(matched, DEFAULT).collect()}
    assert found == {("aggregator", 2): (2, 1), ("other", 2): (1, 0), ("other", 0): (1, 0), ("Other", 1): (2, 2)}
    assert source_reliability(matched.limit(0), DEFAULT).count() == 0
