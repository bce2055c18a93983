"""Shards stay put when one is added; a mix drops nothing and obeys its limits."""

import math
import zlib

import pytest
from pyspark.sql import functions as F

from lotlens.llm import mixing, sharding

SCHEMA = "doc_id long, text string, source string, shard string, pass int"


def _docs(spark, rows):
    return spark.createDataFrame([(i, t, s, "extra", 0) for i, t, s in rows], SCHEMA)


def test_shards_follow_the_key_and_grow_by_moving_into_the_new_one(spark):
    rows = [(i, f"text é {i}", "a") for i in range(4000)] + [(7, None, "a"), (7, "text é 7", "a"), (None, "", None)]
    docs = _docs(spark, rows)
    found = sharding.shard_rows(docs, 16).collect()
    assert len(found) == len(rows)
    grown = {r["doc_id"]: r["shard"] for r in sharding.shard_rows(docs, 17).collect()}
    by_shard = {}
    for r in found:
        by_shard.setdefault(r["shard"], []).append(r["slot"])
        assert r["grown_shard"] == grown[r["doc_id"]]
        assert r["grown_shard"] in (r["shard"], 16)
    assert sorted(by_shard) == list(range(16))
    assert all(sorted(slots) == list(range(len(slots))) for slots in by_shard.values())
    assert all(150 < len(slots) < 350 for slots in by_shard.values())
    assert 150 < sum(r["grown_shard"] == 16 for r in found) < 330
    assert len({r["shard"] for r in found if r["doc_id"] == 7}) == 1
    expected = sorted((len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for _, t, _ in rows)
    assert sorted((r["size"], r["text_crc32"]) for r in found) == expected


def test_slots_run_on_over_blocks(spark, monkeypatch):
    monkeypatch.setattr(sharding, "BLOCK_ROWS", 50)
    found = sharding.shard_rows(_docs(spark, [(i, "x", "a") for i in range(1000)]), 3).groupBy("shard").agg(
        F.count("*").alias("n"), F.count_distinct("slot").alias("slots"), F.max("slot").alias("last"))
    assert all(r["n"] == r["slots"] == r["last"] + 1 for r in found.collect())


def test_empty_tables(spark):
    docs = _docs(spark, [])
    assert sharding.shard_rows(docs, 16).count() == 0
    assert mixing.mix(docs).count() == 0


#: Four sources of 2000, 500, 100 and 100 rows of nine words; the last has no name.
SIZES = {"big": 2000, "middle": 500, "small": 100, None: 100}


@pytest.fixture(scope="module")
def corpus(spark):
    ids = iter(range(10_000))
    return _docs(spark, [(next(ids), "a b c d e f g h i", s) for s, n in SIZES.items() for _ in range(n)])


def test_mix_keeps_every_row_and_repeats_small_sources_within_the_limit(corpus):
    mixed = mixing.mix(corpus, max_repeats=4.0)
    assert mixed.select("row.*").columns == corpus.columns
    assert mixed.where("pass = 1").count() == corpus.count()
    rows = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert rows["big"] == 2000
    # (2000 / 100) ** (1 - exponent) = 4, and 4 ** the same is 1.9 for the middle source of a quarter of the rows.
    middle = 4 ** (math.log(4) / math.log(20))
    assert rows["small"] == rows[None] == 400
    assert 500 * middle * 0.97 < rows["middle"] <= 500 * middle
    weights = {r["source"]: r["weight"] for r in mixed.select("source", "weight").distinct().collect()}
    assert sum(weights.values()) == pytest.approx(1)
    assert weights["small"] == pytest.approx(400 / (2000 + 500 * middle + 800))


def test_a_long_document_does_not_end_a_pass(spark):
    # 1.5 passes over the small source: its long document doesn't fit in the half pass, all others do.
    rows = [(i, "a b c d e f g h i", "small" if i < 200 else "big") for i in range(2200)] + [(9999, "a " * 2999, "small")]
    for seed in range(3):
        again = mixing.mix(_docs(spark, rows), max_repeats=1.5, seed=seed).where("source = 'small' and pass = 2")
        assert 190 <= again.count() <= 200


def test_exponent_meets_an_entropy(spark):
    shares = spark.createDataFrame([(0.7,), (0.2,), (0.1,)], "share double")
    exponent = mixing.exponent_for_entropy(shares, 1.0)
    raw = [p**exponent for p in (0.7, 0.2, 0.1)]
    assert -sum(p / sum(raw) * math.log(p / sum(raw)) for p in raw) == pytest.approx(1.0, abs=1e-6)
    assert mixing.exponent_for_entropy(shares, 9.0) == pytest.approx(0, abs=1e-6)


def test_tokens_of_odd_texts(spark):
    rows = spark.createDataFrame([(None,), ("",), (" \n ",), ("one two\tthree",)], "text string")
    assert [r[0] for r in rows.select(mixing.n_tokens(F.col("text"))).collect()] == [1, 1, 1, 4]
