"""Streaming queries run to completion over what has arrived, then read back.

Each call streams the table folder with an ``availableNow`` trigger, so the job
processes every file present and stops; run again (same checkpoint) it picks up
only new files. The returned DataFrame is the result table as of the last batch.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from lotlens.functions.plan import checkpoint_root
from lotlens.session import configure
from lotlens.streaming import jobs


def _folder(spark: SparkSession, name: str, work_dir: str | None) -> str:
    return work_dir or os.path.join(checkpoint_root(spark), "streams", f"{name}-{uuid.uuid4().hex}")


def _run(spark: SparkSession, state: DataFrame, keys: tuple[str, ...], name: str, work_dir: str | None) -> DataFrame:
    base = _folder(spark, name, work_dir)
    table = os.path.join(base, "table")
    jobs.start_running_table(state, table, os.path.join(base, "checkpoint")).awaitTermination()
    return jobs.read_running_table(state, table, keys)


def stream_bid_dedup(spark: SparkSession, raw_dir: str, work_dir: str | None = None) -> DataFrame:
    configure(spark)
    state = jobs.bid_dedup_state(jobs.read_stream(spark, raw_dir, "tracking_events"))
    return _run(spark, state, jobs.BID_KEYS, "bid_dedup", work_dir)


def stream_clicks_by_day(spark: SparkSession, raw_dir: str, work_dir: str | None = None) -> DataFrame:
    configure(spark)
    state = jobs.clicks_by_day_state(jobs.read_stream(spark, raw_dir, "tracking_clicks"))
    return jobs.clicks_by_day_result(_run(spark, state, jobs.CLICK_KEYS, "clicks_by_day", work_dir))


def stream_registrations_by_month(spark: SparkSession, raw_dir: str, work_dir: str | None = None) -> DataFrame:
    configure(spark)
    state = jobs.registrations_by_month_state(jobs.read_stream(spark, raw_dir, "tracking_events"))
    return jobs.registrations_by_month_result(_run(spark, state, jobs.REGISTRATION_KEYS, "registrations_by_month", work_dir))


def stream_bid_matching(
    spark: SparkSession, raw_dir: str, work_dir: str | None = None, lateness: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Every ledger bid that the tracker recorded, with the time, session and source of its first tracked bid."""
    configure(spark)
    events, ledger = (jobs.read_stream(spark, raw_dir, t, files_per_batch) for t in ("tracking_events", "entered_bids"))
    pairs = jobs.tracked_ledger_pairs(events, ledger, lateness=lateness)
    base = _folder(spark, "bid_matching", work_dir)
    table = os.path.join(base, "table")
    jobs.start_match_table(pairs, table, os.path.join(base, "checkpoint")).awaitTermination()
    found = jobs.read_match_table(spark, table)
    return spark.createDataFrame([], pairs.schema) if found is None else found
