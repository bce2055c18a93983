"""Physical plan checks: no Python in the core pipeline, filters reach the scan, no unbounded products."""

import pytest
from pyspark.sql import functions as F

from lotlens.plans.stages import Stages
from lotlens.sources.catalog import bucketed


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["clean_bids", "attributed_bids", "settled_bids", "lot_uplift", "channel_funnel"])
def test_core_plans_stay_in_the_jvm(spark, sf0001, name):
    text = plan_text(getattr(Stages(spark, sf0001), name))
    assert "EvalPython" not in text and "PythonUDF" not in text
    assert "CartesianProduct" not in text


def test_extraction_filters_are_pushed_to_the_scan(spark, sf0001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    text = plan_text(Stages(spark, sf0001).raw_tracked_bids)
    pushed = text.split("PushedFilters: [")[1].split("]")[0]
    for f in ("EqualTo(program_id,4410)", "EqualTo(category,bid)", "EqualTo(action,placed)", "GreaterThanOrEqual(event_ts"):
        assert f in pushed, f
    assert "ingest_ts" not in text.split("ReadSchema")[1].split("\n")[0]


def test_audit_log_is_cut_down_before_it_is_aggregated(spark, sf0001):
    plan = Stages(spark, sf0001, writing="raw_lot_results").raw_lot_results._jdf.queryExecution().optimizedPlan().toString()
    below = plan[plan.index("min(current_high_bid") :]
    assert "LeftSemi" in below.split("Relation")[0]


@pytest.fixture
def shuffled_joins(spark):
    """Sides small enough to be sent to all executors would hide what a join shuffles."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_tiers_join_bids_by_lot_without_a_shuffle(spark, sf0001, shuffled_joins):
    st = Stages(spark, sf0001)
    for joined in (st.tiered_bids, st.tiered_settled_bids):
        text = plan_text(joined)
        assert "SortMergeJoin" in text and "Bucketed: true" in text
        assert "hashpartitioning(lot_id" not in text


def test_buckets_hold_the_same_rows_and_a_busy_key_is_read_in_parts(spark, shuffled_joins):
    # Made-up rows: lot 0 has half of them, some have no lot, and all are there twice.
    lot = F.when(F.col("id") % 2 == 0, 0).when(F.col("id") % 7 != 0, F.col("id"))
    rows = spark.range(1000).union(spark.range(1000)).select(lot.cast("string").alias("lot_id"), "id")
    by_lot, in_parts = bucketed(rows, "lot_id"), bucketed(rows, "lot_id", busy=10)
    for found in (by_lot, in_parts):
        assert found.exceptAll(rows).isEmpty() and found.count() == 2000
    counted = [plan_text(x.groupBy("lot_id").count()) for x in (by_lot, in_parts)]
    assert "Exchange" not in counted[0] and "Exchange" in counted[1]
    assert bucketed(rows.limit(0), "lot_id").count() == 0
