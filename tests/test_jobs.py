"""Streaming, identity clustering, learned imputation, full run and refresh."""

import os
import tempfile
from datetime import datetime

from pyspark.sql import functions as F

from lotlens.config import DEFAULT
from lotlens.functions.columns import url_digits_id
from lotlens.functions.plan import scratch_path
from lotlens.operators import identity, imputation
from lotlens.plans import queries, refresh
from lotlens.plans.full_run import run_attribution
from lotlens.plans.stages import Stages
from lotlens.sources import store
from lotlens.sources.tables import SCHEMAS
from lotlens.streaming import jobs


def _scratch():
    return tempfile.mkdtemp(prefix="lotlens-test-", dir="/tmp")


def test_streams_read_a_folder_that_spark_wrote(spark, sf0001):
    for name in ("tracking_clicks.parquet", "tracking_clicks"):
        work = _scratch()
        spark.read.parquet(os.path.join(sf0001, "tracking_clicks.parquet")).repartition(3).write.parquet(os.path.join(work, name))
        got, expect = queries.stream_clicks_by_day(spark, work), queries.stream_clicks_by_day(spark, sf0001)
        assert got.count() > 0
        assert got.exceptAll(expect).count() == 0 and expect.exceptAll(got).count() == 0


def test_url_digits_stop_at_the_very_end(spark):
    urls = ["https://h.example/lot/12", "https://h.example/lot/12\n", "https://h.example/lot/12?x=3", None]
    rows = spark.createDataFrame([(u,) for u in urls], "url string")
    assert [r[0] for r in rows.select(url_digits_id("url")).collect()] == [12, None, 12, None]
    assert rows.select(url_digits_id("url", r"/lot/([0-9])")).first()[0] == 1


def test_stream_bid_dedup_survives_restart(spark):
    # Made-up bid events: the job ends after the first file; two more arrive before it starts again.
    work = _scratch()
    src = os.path.join(work, "tracking_events")
    t = lambda s: datetime(2025, 3, 1, 10, 0, s)
    rows = [
        ("4410", None, "bid", "placed", None, "7", "SEK", None, 13, t(2), t(2)),
        ("4410", "https://h.example/lot/5", "bid", "placed", None, " 100 ", "SEK", "other", 11, t(3), t(4)),
        ("4410", "https://h.example/lot/5", "bid", "placed", None, "100", "SEK", "other", 12, t(1), t(9)),
        ("4410", "https://h.example/lot/5", "bid", "placed", None, "100", "SEK", "other", None, t(1), t(9)),
        ("4410", "https://h.example/lot/5", "lot", "view", None, None, None, None, 14, t(2), t(2)),
    ]
    table, ckpt = os.path.join(work, "table"), os.path.join(work, "ckpt")

    def arrive_and_run(*parts):
        for part in parts:
            spark.createDataFrame(part, SCHEMAS["tracking_events"]).coalesce(1).write.mode("append").parquet(src)
        state = jobs.bid_dedup_state(jobs.read_stream(spark, work, "tracking_events", files_per_batch=1))
        jobs.start_running_table(state, table, ckpt).awaitTermination()
        found = jobs.read_running_table(state, table, jobs.BID_KEYS).collect()
        return {(r["url_id"], r["value"]): (r["events"], r["first_session_id"]) for r in found}

    assert arrive_and_run(rows[:2]) == {(5, "100"): (1, 11), (None, "7"): (1, 13)}
    assert arrive_and_run(rows[2:3], rows[3:]) == {(5, "100"): (3, None), (None, "7"): (1, 13)}
    changes = store.read_partitions_latest(spark, table, "batch")
    assert changes.where("value = '7'").count() == 1  # later batches leave the other group alone


def test_streaming_queries_match_batch(spark, sf0001):
    got = queries.stream_clicks_by_day(spark, sf0001)
    clicks = spark.read.parquet(os.path.join(sf0001, "tracking_clicks.parquet"))
    expect = clicks.groupBy("program_id", F.to_date("click_ts").alias("day")).agg(
        F.count("*").alias("clicks"), F.count_distinct("dimension1").alias("placements")
    )
    assert got.exceptAll(expect).count() == 0 and expect.exceptAll(got).count() == 0


def _components_brute_force(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for s, u in edges:
        a, b = find(("s", s)), find(("u", u))
        if a != b:
            parent[a] = b
    groups = {}
    for s, u in edges:
        groups.setdefault(find(("s", s)), set()).add(u)
    return {s: min(groups[find(("s", s))]) for s, _ in edges}


def test_connected_components_match_union_find(spark):
    # Made-up graph: a chain that needs several rounds, a shared session and an isolated pair.
    edges = [(1, 50), (2, 50), (2, 40), (3, 40), (3, 30), (4, 30), (4, 20), (5, 20), (6, 10), (7, 60)]
    df = spark.createDataFrame(edges, "session_id long, user_id long")
    got = {r["session_id"]: r["cluster_id"] for r in identity.connected_components(df).collect()}
    assert got == _components_brute_force(edges)


def test_long_chains_of_sessions_are_one_cluster(spark):
    # Made-up graph: session i is shared by users i and i + 1.
    chain = spark.range(200).select(F.col("id").alias("session_id"), F.explode(F.array("id", F.col("id") + 1)).alias("user_id"))
    rows = chain.withColumn("is_matched", F.lit(True))
    got = identity.session_clusters(rows).distinct()
    assert {tuple(r)[1:] for r in got.collect()} == {(0, 201, 200)} and got.count() == 200


def test_held_out_sources_enter_no_feature(spark):
    schema = "lot_id long, value long, event_ts timestamp, session_id long, url string, user_id long, source string"
    rows = [(i % 7, i, None, i % 5 or None, "u", i % 3 or None, ("focal", "other")[i % 2]) for i in range(60)]
    rows = [(*r[:-1], DEFAULT.focal_source if r[-1] == "focal" else DEFAULT.other_source) for r in rows]
    rows += [(1, 100, None, None, "u", None, None)]

    def features(rows):
        found = imputation.feature_rows(spark.createDataFrame(rows, schema), DEFAULT)
        return {r["value"]: (r["_held"], r["features"]) for r in found.collect()}

    before = features(rows)
    held = {value for value, (is_held, _) in before.items() if is_held}
    swap = {DEFAULT.focal_source: DEFAULT.other_source, DEFAULT.other_source: DEFAULT.focal_source}
    after = features([(*r[:-1], swap[r[-1]]) if r[1] in held else r for r in rows])
    assert 0 < len(held) < 30 and len(before) == 61
    assert before == after


def test_predictions_use_all_known_sources(spark):
    # Made-up bids: one or two of each user on one channel, and one without a source.
    schema = "lot_id long, value long, event_ts timestamp, session_id long, url string, user_id long, source string"
    channel = (DEFAULT.focal_source, DEFAULT.other_source)
    rows = [(None, 3 * u + k, None, None, "u", u, channel[u % 2] if k else None) for u in range(200) for k in range(2 + u // 100)]
    got = imputation.impute_sources(spark.createDataFrame(rows, schema), DEFAULT).collect()
    assert {r["user_id"]: r["predicted_source"] for r in got} == {u: channel[u % 2] for u in range(200)}


def test_imputation_gives_every_row_without_a_source_one(spark, sf001):
    st = Stages(spark, sf001)
    tracked = st.reconciled.where(F.col("url").isNotNull())
    got = imputation.impute_sources(tracked, st.cfg)
    assert got.count() == tracked.where(F.col("source").isNull()).count() > 0
    assert got.where(~F.col("focal_probability").between(0, 1) | F.col("predicted_source").isNull()).count() == 0


def test_learned_imputation_beats_majority(spark, sf001):
    st = Stages(spark, sf001)
    features = imputation.feature_rows(st.reconciled.where(F.col("url").isNotNull()), st.cfg)
    training, held_out = imputation.split(features)
    result = imputation.accuracy(imputation.train(training), held_out).first()
    assert result["rows"] > 50
    assert result["accuracy"] > result["majority_accuracy"]


def test_full_run_resumes_and_is_stable(spark, sf001):
    out = _scratch()
    first = {r["table_name"]: r["row_count"] for r in run_attribution(spark, sf001, out, stop_after="clean_bids").collect()}
    assert list(first)[-1] == "clean_bids" and first["clean_bids"] > 0
    full = {r["table_name"]: r["row_count"] for r in run_attribution(spark, sf001, out).collect()}
    assert len(full) == 16 and full["clean_bids"] == first["clean_bids"]
    assert all(len(os.listdir(os.path.join(out, name))) == 1 for name in full)  # no stage was done twice
    st = Stages(spark, sf001)
    assert full["attributed_bids"] == st.attributed_bids.count() > 0
    assert full["channel_funnel"] % 16 == 0


def test_month_by_month_equals_full_run(spark, sf001):
    out = _scratch()
    st = Stages(spark, sf001)
    months = [r[0] for r in st.raw_lot_results.select("month").distinct().collect()]
    assert months
    refresh.refresh_months(spark, sf001, out, months)
    built = refresh.read_table(spark, out, "settled_bids")
    full = st.settled_bids
    built = built.select(*full.columns)
    assert built.exceptAll(full).count() == 0 and full.exceptAll(built).count() == 0


def test_refresh_of_the_newest_month_equals_the_full_tables(spark, sf001):
    out = _scratch()
    written = queries.monthly_incremental_refresh(spark, sf001, out).collect()
    assert {r["table_name"] for r in written} == {"attributed_bids", "settled_bids"}
    st = Stages(spark, sf001)
    for r in written:
        full = getattr(st, r["table_name"]).where(F.col("month") == r["month"])
        built = refresh.read_table(spark, out, r["table_name"]).select(*full.columns)
        assert built.count() == r["row_count"] > 0
        assert built.exceptAll(full).count() == 0 and full.exceptAll(built).count() == 0


def test_stage_queries_write_their_tables(spark, sf001):
    queries.lot_price_tiers(spark, sf001)
    got = queries.lot_price_tiers(spark, sf001)
    table = store.read_latest(spark, scratch_path(spark, "tables", "lot_price_tiers"))
    assert table.inputFiles() == got.inputFiles() and got.count() > 0
    assert got.exceptAll(Stages(spark, sf001).lot_price_tiers).count() == 0


def test_tables_are_laid_out_by_key(spark):
    rows = spark.range(3000).select(F.when(F.col("id") < 1000, 7).otherwise(F.col("id") % 100).alias("lot_id"), "id")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    path = store.write_version(rows, _scratch(), ["lot_id"])
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    files = spark.read.parquet(path).groupBy(F.input_file_name().alias("file"))
    ranges = sorted((r["a"], r["b"]) for r in files.agg(F.min("lot_id").alias("a"), F.max("lot_id").alias("b")).collect())
    assert all(b <= a for (_, b), (a, _) in zip(ranges, ranges[1:]))
    assert sum(a <= 7 <= b for a, b in ranges) > 1  # the busy key is in several files


def test_funnel_by_house_matches_single_house_run(spark, sf0001):
    by_house = queries.funnel_by_house(spark, sf0001)
    counts = {r["house_id"]: r["count"] for r in by_house.groupBy("house_id").count().collect()}
    assert counts and all(n % 16 == 0 for n in counts.values())
    if 4410 in counts:
        mine = by_house.where(F.col("house_id") == 4410).drop("house_id", "program_id")
        single = queries.channel_funnel(spark, sf0001)
        assert mine.exceptAll(single).count() == 0 and single.exceptAll(mine).count() == 0


def test_house_scope_equals_separate_run(spark, sf0001):
    """Attribution and settlement with a house scope match a separate run of one house."""
    from dataclasses import replace

    from lotlens.plans.by_house import client_houses

    houses = tuple(client_houses(spark, sf0001))
    target = next((p, h) for p, h in houses if h == 2510)
    scoped = Stages(spark, sf0001, replace(DEFAULT, houses=houses))
    single = Stages(spark, sf0001, DEFAULT.for_house(*target))
    for name in ("attributed_bids", "settled_bids", "lot_uplift"):
        mine = getattr(scoped, name).where(F.col("scope_house") == target[1]).drop("scope_house")
        theirs = getattr(single, name)
        assert theirs.count() > 0, name
        assert mine.exceptAll(theirs).count() == 0 and theirs.exceptAll(mine).count() == 0, name
