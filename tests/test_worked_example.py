"""The hand-worked seven-lot month through matching, attribution, settlement, tiers, uplift and funnel."""

import pytest
from lotlens.operators import attribution, clean, settle, tiers, uplift
from tests import worked_example as ex


def by(df, *keys):
    return {tuple(r[k] for k in keys) if len(keys) > 1 else r[keys[0]]: r for r in df.collect()}


def test_resent_bid_is_deduplicated(spark):
    """Cleaning keeps the earliest event of a (lot, amount), here the first of a resent bid."""
    schema = "program_id string, lot_id bigint, url string, value bigint, currency string, source string, session_id bigint, event_ts timestamp"
    first = ex.TRACKED[0]
    rows = [
        ("4410", first[0], "https://h.example/lot/1", first[1], "SEK", first[2], first[4], first[3]),
        ("4410", ex.RESENT[0], "https://h.example/lot/1", ex.RESENT[1], "SEK", ex.RESENT[2], ex.RESENT[4], ex.RESENT[3]),
    ]
    out = clean.dedup_earliest(spark.createDataFrame(rows, schema)).collect()
    assert len(out) == 1 and out[0]["session_id"] == first[4]
