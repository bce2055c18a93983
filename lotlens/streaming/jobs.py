"""Structured Streaming jobs over the tracking tables.

Each job reads its table as a file stream, keeps running aggregates in the state
store, and after every micro-batch adds the groups that changed to its result
table; readers take the newest row of each group. The checkpoint folder records which input files each batch took,
so a restarted job resumes after the last committed batch: no row is lost and
none is counted twice. No watermark is set, so events of any lateness still
update their group (state grows with the number of groups, not with rows).

Where an exact distinct count is needed, the stream keeps one state row per
(group, distinct value) and the batch read of the result table counts them;
Spark streaming does not keep exact distinct sets itself.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lotlens.functions.columns import is_blank, month_of, strip_space, url_digits_id, whole_amount, whole_seconds
from lotlens.sources import store
from lotlens.sources.tables import SCHEMAS, table_path

#: What the running aggregates are grouped by.
BID_KEYS = ("program_id", "url_id", "value")
CLICK_KEYS = ("program_id", "day", "dimension1")
REGISTRATION_KEYS = ("program_id", "month", "channel", "session_id")
#: What a match holds of the ledger bid and of the tracked bid.
LEDGER_COLUMNS = ("entered_bid_id", "web_user_id", "lot_id", "amount", "bid_time", "bid_type")
TRACKED_COLUMNS = ("event_ts", "session_id", "source")


def read_stream(spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream the Parquet files of one table, found as a batch read finds it.

    A table may be one file next to other tables or a folder of part files.
    """
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = table_path(spark, folder, table)
    if store.is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", path.rpartition("/")[2]).parquet(folder)


def bid_dedup_state(events: DataFrame) -> DataFrame:
    """Running first bid event per (programme, lot id from URL, trimmed amount)."""
    bids = events.where(
        (F.col("category") == "bid") & (F.col("action") == "placed") & ~is_blank("value")
    ).select(
        "program_id",
        url_digits_id("url").alias("url_id"),
        strip_space("value").alias("value"),
        "event_ts",
        "session_id",
    )
    return bids.groupBy("program_id", "url_id", "value").agg(
        F.min("event_ts").alias("first_event_ts"),
        F.count("*").alias("events"),
        F.min_by("session_id", F.struct("event_ts", "session_id")).alias("first_session_id"),
    )


def clicks_by_day_state(clicks: DataFrame) -> DataFrame:
    """Running clicks per (programme, day, placement); placements are counted on read."""
    return clicks.groupBy("program_id", F.to_date("click_ts").alias("day"), "dimension1").agg(
        F.count("*").alias("clicks")
    )


def clicks_by_day_result(state: DataFrame) -> DataFrame:
    return state.groupBy("program_id", "day").agg(
        F.sum("clicks").cast("bigint").alias("clicks"),
        F.count_distinct("dimension1").alias("placements"),
    )


def registrations_by_month_state(events: DataFrame, uncertain_label: str = "uncertain") -> DataFrame:
    """Running completed registrations per (programme, month, channel, session)."""
    regs = events.where((F.col("category") == "registration") & (F.col("action") == "completed"))
    return regs.groupBy(
        "program_id",
        month_of("event_ts").alias("month"),
        F.coalesce(F.col("source"), F.lit(uncertain_label)).alias("channel"),
        "session_id",
    ).agg(F.count("*").alias("rows"))


def registrations_by_month_result(state: DataFrame) -> DataFrame:
    return state.groupBy("program_id", "month", "channel").agg(
        F.coalesce(F.sum(F.when(F.col("session_id").isNotNull(), F.col("rows"))), F.lit(0)).cast("bigint").alias("registered"),
        F.count("session_id").alias("sessions"),
    )


def tracked_ledger_pairs(events: DataFrame, ledger: DataFrame, tolerance_s: int = 1, lateness: str | None = None) -> DataFrame:
    """Each ledger bid with each tracked bid of the same lot and amount at most ``tolerance_s`` whole seconds away.

    Either side may arrive first. A tracked bid is looked up under every second that it may match, so both
    sides meet by equal keys and a busy lot is spread over its seconds. With ``lateness`` (such as ``"2 hours"``)
    bids that arrive later than that may go unmatched and older ones leave the state; without it every bid
    counts and both sides are kept for good.
    """
    second = F.explode(F.sequence(F.lit(-tolerance_s), F.lit(tolerance_s)))
    amount = F.when(strip_space("value").rlike("^[0-9]"), whole_amount("value")).cast("decimal(18,2)")
    bids = events.where((F.col("category") == "bid") & (F.col("action") == "placed")).select(
        url_digits_id("url").alias("lot_id"), amount.alias("amount"), "event_ts", "session_id", "source", second.alias("_apart")
    ).where(F.col("lot_id").isNotNull() & F.col("amount").isNotNull())
    bids = bids.withColumn("_second", F.timestamp_seconds(whole_seconds("event_ts") + F.col("_apart"))).drop("_apart")
    ledger = ledger.where(F.col("bid_time").isNotNull()).withColumn("_second", F.timestamp_seconds(whole_seconds("bid_time")))
    if lateness:
        bids, ledger = bids.withWatermark("_second", lateness), ledger.withWatermark("_second", lateness)
    return ledger.join(bids, ["lot_id", "amount", "_second"]).select(*LEDGER_COLUMNS, *TRACKED_COLUMNS)


def first_matches(pairs: DataFrame) -> DataFrame:
    """Each ledger bid with its earliest tracked bid; of equal times the smaller session, then source, nulls first."""
    return pairs.groupBy("entered_bid_id").agg(
        F.first(F.struct(*LEDGER_COLUMNS[1:])).alias("bid"), F.min(F.struct(*TRACKED_COLUMNS)).alias("tracked")
    ).select("entered_bid_id", "bid.*", "tracked.*")


def start_match_table(pairs: DataFrame, table_path: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Run ``tracked_ledger_pairs``, adding each batch's first matches to the table at ``table_path``."""
    return start_running_table(pairs, table_path, checkpoint, output_mode="append", reduced=first_matches, **trigger)


def read_match_table(spark: SparkSession, table_path: str) -> DataFrame | None:
    """The first match of every ledger bid matched so far; None before the first batch."""
    found = store.read_partitions_latest(spark, table_path, "batch")
    return None if found is None else first_matches(found)


def start_running_table(state: DataFrame, table_path: str, checkpoint: str, *, available_now: bool = True,
                        processing_time: str | None = None, output_mode: str = "update",
                        reduced: Callable[[DataFrame], DataFrame] = lambda batch: batch) -> StreamingQuery:
    """Run ``state``, adding the groups that each batch changed to the table at ``table_path``.

    A batch that is replayed after a restart takes the place of its first attempt. ``reduced`` is
    applied to each batch before it is written.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        store.write_partition_version(reduced(batch).withColumn("_batch", F.lit(batch_id).cast("bigint")), table_path, "batch", str(batch_id))

    writer = state.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_running_table(state: DataFrame, table_path: str, keys: tuple[str, ...]) -> DataFrame:
    """Every group as of its last change, with the columns of ``state``; no rows before the first batch."""
    spark = state.sparkSession
    changes = store.read_partitions_latest(spark, table_path, "batch")
    if changes is None:
        return spark.createDataFrame([], state.schema)
    values = [c for c in state.columns if c not in keys]
    newest = changes.groupBy(*keys).agg(F.max_by(F.struct(*values), "_batch").alias("newest"))
    return newest.select(*keys, "newest.*").select(*state.columns)
