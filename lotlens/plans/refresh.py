"""Incremental refresh by auction month.

Lots settle within their auction's month, so matching, first touch and
settlement of one month need only that month's lots. The one cross-month input
is each user's usual channel; it is kept as mergeable per-(user, month) state
(counts of focal and other rows and the user's earliest known source), so a
refresh recomputes its month's state, merges it with the stored months, and
imputes from the merged result.

Tables are stored per month, one folder per month with versioned contents: a
refresh adds a new version for its month and leaves the other months alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotlens.config import DEFAULT, RunConfig
from lotlens.operators import attribution, match, settle
from lotlens.operators.clean import attach_bids
from lotlens.plans.stages import Stages
from lotlens.session import configure
from lotlens.sources import store

STATE = "user_month_state"


def user_month_state(matched: DataFrame, cfg: RunConfig) -> DataFrame:
    """Per (user, month): focal and other row counts and the earliest known source."""
    rows = matched.where(F.col("is_matched") & F.col("user_id").isNotNull() & F.col("source").isNotNull())
    return rows.groupBy("user_id", "month").agg(
        F.count_if(F.col("source") == cfg.focal_source).alias("n_focal"),
        F.count_if(F.col("source") == cfg.other_source).alias("n_other"),
        F.min(F.struct("event_ts", "lot_id", "value", "source")).alias("earliest"),
    )


def merged_majority(state: DataFrame, cfg: RunConfig) -> DataFrame:
    """The usual channel per user from all stored months (same rule as a full run)."""
    agg = state.groupBy("user_id").agg(
        F.sum("n_focal").alias("n_focal"), F.sum("n_other").alias("n_other"), F.min("earliest").alias("earliest")
    )
    inferred = (
        F.when(F.col("n_focal") > F.col("n_other"), F.lit(cfg.focal_source))
        .when(F.col("n_other") > F.col("n_focal"), F.lit(cfg.other_source))
        .otherwise(F.col("earliest.source"))
    )
    return agg.select("user_id", "n_focal", "n_other", inferred.alias("inferred_source"))


def _month_reconciled(st: Stages, month: str) -> DataFrame:
    lots = st.raw_lot_results.where(F.col("month") == month)
    lot_bids = attach_bids(lots, st.clean_bids)
    return st._cut(match.reconcile_bids(lot_bids, st.raw_ledger_bids, st.cfg))


def refresh_months(spark: SparkSession, raw_dir: str, table_dir: str, months: list[str],
                   cfg: RunConfig = DEFAULT) -> DataFrame:
    """Rebuild the given auction months into the month-partitioned tables under ``table_dir``.

    Phase one writes every month's matching state; phase two imputes from the
    merged state of all stored months and writes attributed and settled rows.
    Returns (table_name, month, row_count) for what was written.
    """
    configure(spark)
    schema = "table_name string, month string, row_count bigint"
    if not months:
        return spark.createDataFrame([], schema)
    st = Stages(spark, raw_dir, cfg)
    base = table_dir.rstrip("/")
    if store.read_partitions_latest(spark, f"{base}/{STATE}", "month") is None:
        # A user's usual channel rests on all months, so a first refresh records them all.
        history = st._cut(user_month_state(st.reconciled, cfg))
        for row in history.select("month").distinct().collect():
            store.write_partition_version(history.where(F.col("month") == row[0]), f"{base}/{STATE}", "month", row[0])
    reconciled = {}
    for month in months:
        reconciled[month] = _month_reconciled(st, month)
        store.write_partition_version(user_month_state(reconciled[month], cfg), f"{base}/{STATE}", "month", month)
    majority = st._cut(merged_majority(store.read_partitions_latest(spark, f"{base}/{STATE}", "month"), cfg))
    summary = []
    for month in months:
        attributed = st._cut(
            attribution.first_touch(attribution.impute_source(reconciled[month], majority), cfg).select(
                *attribution.ATTRIBUTED_COLUMNS
            )
        )
        settled = settle.settle(attributed, cfg)
        for name, df in (("attributed_bids", attributed), ("settled_bids", settled)):
            path = store.write_partition_version(df, f"{base}/{name}", "month", month)
            summary.append((name, month, spark.read.parquet(path).count()))
    return spark.createDataFrame(summary, schema)


def newest_month(spark: SparkSession, raw_dir: str, cfg: RunConfig = DEFAULT) -> str | None:
    return Stages(configure(spark), raw_dir, cfg).raw_lot_results.agg(F.max("month")).first()[0]


def refresh_newest_month(spark: SparkSession, raw_dir: str, table_dir: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Scheduled refresh: rebuild only the newest auction month and add it to the tables."""
    month = newest_month(spark, raw_dir, cfg)
    return refresh_months(spark, raw_dir, table_dir, [month] if month else [], cfg)


def read_table(spark: SparkSession, table_dir: str, name: str) -> DataFrame | None:
    """The current month-partitioned table: the newest version of every month."""
    return store.read_partitions_latest(spark, f"{table_dir.rstrip('/')}/{name}", "month")
