"""Helpers shared by the corpus operators."""

from __future__ import annotations

import gc
import threading

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotlens.functions.plan import drop_stage, write_stage

#: Characters that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = "\\x20\\x09-\\x0D"
#: Rows of a few numbers each that may be sent to all executors.
SMALL = 2_000_000
_held = threading.local()


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def numbered(rows: DataFrame, **columns: Column) -> DataFrame:
    """The given columns with a number for each row in ``_row``.

    Ids may be null or repeated, so rows that have to be found again later go by this
    number. It follows the partitions, and Spark cuts the same files into others when the
    number of cores changes. So numbers from one read fit no other read: rows that are
    looked up by number later come from ``held``.
    """
    return rows.select(F.monotonically_increasing_id().alias("_row"), *(c.alias(k) for k, c in columns.items()))


def held(rows: DataFrame, **columns: Column) -> DataFrame:
    """``_row``, all columns as the struct ``row``, and the given columns, written once so that each row keeps its number."""
    found, path = write_stage(numbered(rows, row=F.struct("*"), **columns), "numbered-rows")
    _held.__dict__.setdefault("paths", []).append(path)
    return found


def drop_held(spark: SparkSession) -> None:
    """Delete the tables that this thread has from ``held``. Results that come from them must be written by now."""
    while _held.__dict__.get("paths"):
        drop_stage(spark, _held.paths.pop())


def without(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    """The rows of a table from ``held``, less those whose number is in ``dropped``; all their own columns stay.

    Up to ``SMALL`` numbers, 8 bytes each, go to all executors and the rows stay where they are;
    more are joined by a shuffle.
    """
    dropped, _ = write_stage(dropped.select("_row"), "dropped-rows")
    if dropped.count() <= SMALL:
        dropped = F.broadcast(dropped)
    return rows.join(dropped, "_row", "left_anti").select("row.*")


def free_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the files of finished shuffles now: it does so once the driver has collected the plans behind them."""
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a quarter of the ids, by checksum. Null ids are kept from it too."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(True))
