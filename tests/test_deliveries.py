"""Lot mapping, checks of a delivery, the lot timeline and tables in the catalogue, on rows made up for the tests."""

import json
import os
from collections import Counter
from dataclasses import replace
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lotlens.config import AFTER_LOT, DEFAULT, TRAILING_DIGITS, UrlFormats
from lotlens.operators import cohorts, delivery_checks, lot_mapping
from lotlens.plans import queries
from lotlens.sources import catalog
from lotlens.sources.tables import SCHEMAS

T = datetime(2025, 3, 1)
LATER = datetime(2025, 3, 9)


def events(*bids):
    return [(p, url, "bid", "placed", None, value, "SEK", None, 1, T, T) for p, url, value in bids]


@pytest.fixture
def delivery(spark, tmp_path):
    """Writes a raw folder with the given rows; tables that aren't given are empty."""

    def write(**tables) -> str:
        for name, schema in SCHEMAS.items():
            rows = [[Decimal(v) if f.dataType.typeName() == "decimal" and v is not None else v for f, v in zip(schema, r)] for r in tables.get(name, [])]
            spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(str(tmp_path / f"{name}.parquet"))
        return str(tmp_path)

    return write


HOUSES = [("a", 1, "A", True, None), ("b", 2, "B", True, None), ("c", 3, "C", True, None), ("d", None, "D", True, None), ("e", 5, "E", False, None)]
AUCTIONS = [(10, 1, T, LATER), (20, 2, T, LATER)]
LOTS = [(100, 10, None, T), (200, 20, None, T), (300, 99, None, T)]


@pytest.mark.parametrize("pattern, url, lot", [
    (TRAILING_DIGITS, "/lot/12?x=3", "12"), (TRAILING_DIGITS, "/lot/x?x=3", ""), (TRAILING_DIGITS, "/a1/b23", "23"), (TRAILING_DIGITS, "/lot/12/", ""),
    (TRAILING_DIGITS, "/lot/12\n", ""), (AFTER_LOT, "/lot/7/lot/12#top", "12"), (AFTER_LOT, "/lot/7/lot/x", ""), (AFTER_LOT, "/lot/\n/lot/9a", "9"), (AFTER_LOT, "/12", ""),
])
def test_url_patterns(spark, pattern, url, lot):
    assert spark.createDataFrame([(url,)], "url string").select(F.regexp_extract("url", pattern, 1)).first()[0] == lot


def test_a_house_gets_its_own_url_format_by_configuration(spark, delivery):
    bids = events(("a", "/lot/100/", "1"), ("a", "/lot/100/", "1"), ("a", "/lot/200", "1"), ("a", None, "1"), ("a", "/lot/300", "1"), ("a", f"/lot/{'9' * 30}", "1"),
                  ("b", "/objekt-200-vas", "1"), ("e", "/lot/1", "1"), ("d", "/lot/1", "1"))
    folder = delivery(tracking_events=bids, house_list=HOUSES, auction_sessions=AUCTIONS, inventory_lots=LOTS)
    found = {r["program_id"]: tuple(r)[2:] for r in queries.lot_mapping_by_house(spark, folder).collect()}
    assert found == {"a": (6, 2, 2, 1, 1), "b": (1, 1, 0, 0, 0), "c": (0, 0, 0, 0, 0)}
    reasons = spark.table("unmapped_bids").groupBy("program_id", "reason").count().collect()
    assert {tuple(r) for r in reasons} == {("a", lot_mapping.NO_ID, 2), ("a", lot_mapping.FOREIGN, 1), ("a", lot_mapping.UNKNOWN, 1), ("b", lot_mapping.NO_ID, 1)}

    own = replace(DEFAULT, url_formats=UrlFormats(AFTER_LOT, (("b", r"/objekt-([0-9]+)"),)))
    found = {r["program_id"]: r["own_lots"] for r in queries.lot_mapping_by_house(spark, folder, own).collect()}
    assert found == {"a": 2, "b": 1, "c": 0}


def test_every_check_has_a_row_that_fails_and_one_that_passes(spark, delivery):
    tables = dict(
        house_list=HOUSES, catalog_categories=[(1, "x")], unified_categories=[(1, "x")],
        tracking_events=events(("a", None, " 12.00\n"), ("zz", None, "12 SEK"), ("a", None, None)) + [("a", None, "lot", "view", None, None, None, None, 1, T, T)],
        tracking_clicks=[("a", "/", "", None, T), ("A", "/", "", None, T)],
        catalog_archive=[(1, "", "/", 1, 1, T, T), (2, "", "/", 9, 9, T, T)], catalog_live=[(1, "", "/", 1, None, T, T), (2, "", "/", 9, 9, T, T)],
        auction_sessions=[(10, 1, T, LATER), (20, 9, LATER, T), (30, 1, T, None)], inventory_lots=[(100, 10, 1, T), (200, 99, 9, T)],
        bid_audit_log=[(100, None, T), (1, None, T)], entered_bids=[(1, 1, 100, 1, T, "web"), (2, 1, 1, 1, None, "web")],
        lot_awards=[(100, 1, None, 1, None, None), (200, 1, None, 1, None, None), (1, None, None, 1, None, None)],
    )
    folder = delivery(**tables)
    found = {(r["table_name"], r["check_name"]): (r["rows"], r["failed"]) for r in queries.input_quality_checks(spark, folder).collect()}
    assert found.keys() == {(c.table, c.name) for c in delivery_checks.CHECKS}
    expected = {
        ("tracking_events", "bid_value"): (3, 2), ("tracking_events", "programme"): (4, 1), ("auction_sessions", "house"): (3, 1),
        ("auction_sessions", "end_date"): (3, 2), ("lot_awards", "lot"): (3, 1), ("lot_awards", "winning_bid"): (3, 1),
    }
    assert found == {k: expected.get(k, (2, 1)) for k in found}
    kept = spark.table("failed_input_rows").collect()
    assert Counter((r["table_name"], r["check_name"]) for r in kept) == {k: v[1] for k, v in found.items()}
    assert {json.loads(r["row"])["value"] for r in kept if r["check_name"] == "bid_value"} == {"12 SEK", None}
    assert all(r["failed"] == r["rows"] == 0 for r in queries.input_quality_checks(spark, delivery()).collect())


def test_the_timeline_is_described_and_keeps_lots_together(spark, delivery):
    rows = events(("a", "/lot/7", "5"), ("a", "/lot/7", "5"), ("a", "/lot/7", "5 SEK"), ("a", "/lot/", "5"))
    folder = delivery(tracking_events=rows, inventory_lots=[(7, 1, None, None), (8, 1, None, T)], lot_awards=[(7, None, 4, 9, None, None)])
    for _ in range(2):
        found = queries.lot_timeline(spark, folder)
        assert sorted((r["lot_id"], r["kind"], r["amount"], r["user_id"]) for r in found.collect() if r["amount"]) == [
            (7, "ended", 9, 4), (7, "tracked_bid", 5, None), (7, "tracked_bid", 5, None)]
        assert found.count() == spark.table("lot_timeline").count() == 5
        assert "per event of a lot" in catalog.description(spark, "lot_timeline")
    many = spark.range(300_000).select((F.col("id") % 1000).alias("lot_id"), F.hash("id").alias("x"))
    stored = catalog.publish(many.repartition(20), "many_lots", "It's made up", ["lot_id"])
    assert stored.select("lot_id", F.input_file_name().alias("file")).distinct().count() == 1000
    assert catalog.description(spark, "many_lots") == "It's made up"


def test_months_between(spark):
    row = spark.sql("select '2024-11' a, '2025-02' b").select(cohorts.months_between("a", "b"), cohorts.months_between("b", "b")).first()
    assert tuple(row) == (3, 0)


def test_uplift_and_funnel_are_written(spark, sf001):
    from lotlens.functions.plan import scratch_path
    from lotlens.sources.store import read_latest

    for query in ("lot_uplift", "channel_funnel"):
        found = getattr(queries, query)(spark, sf001).collect()
        assert found == read_latest(spark, scratch_path(spark, "tables", query)).collect() and found
    assert [r["metric_order"] for r in found] == sorted(r["metric_order"] for r in found)


def test_no_houses_and_no_bids(spark, delivery):
    folder = delivery()
    assert queries.funnel_by_house(spark, folder).columns[:2] == ["house_id", "program_id"]
    assert queries.funnel_by_house(spark, folder).count() == 0
    assert queries.learned_source_imputation(spark, folder).count() == 0
    assert os.path.isdir(folder)
