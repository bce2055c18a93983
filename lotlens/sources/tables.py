"""Explicit schemas and readers for the raw input tables.

Every input is read with a declared schema, never inferred, so a drifting upstream
type fails loudly at the scan instead of silently changing a join key. Parquet
scans keep predicate pushdown and column pruning: operators select only the
columns they need and Catalyst pushes filters into the reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from lotlens.sources import store

_S, _L, _TS, _B = T.StringType(), T.LongType(), T.TimestampType(), T.BooleanType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "tracking_events": _schema(
        ("program_id", _S), ("url", _S), ("category", _S), ("action", _S), ("label", _S),
        ("value", _S), ("currency", _S), ("source", _S), ("session_id", _L),
        ("event_ts", _TS), ("ingest_ts", _TS),
    ),
    "tracking_clicks": _schema(
        ("program_id", _S), ("url", _S), ("client_ip", _S), ("dimension1", _S), ("click_ts", _TS),
    ),
    "catalog_archive": _schema(
        ("listing_id", _L), ("title", _S), ("url", _S), ("house_id", _L), ("category_id", _L),
        ("created", _TS), ("updated", _TS),
    ),
    "catalog_live": _schema(
        ("listing_id", _L), ("title", _S), ("url", _S), ("house_id", _L), ("category_id", _L),
        ("created", _TS), ("updated", _TS),
    ),
    "catalog_categories": _schema(("category_id", _L), ("name", _S)),
    "house_list": _schema(
        ("program_id", _S), ("house_id", _L), ("house_name", _S), ("is_client", _B), ("note", _S),
    ),
    "auction_sessions": _schema(
        ("auction_id", _L), ("house_id", _L), ("start_date", _TS), ("end_date", _TS),
    ),
    "inventory_lots": _schema(
        ("lot_id", _L), ("auction_id", _L), ("category_id", _L), ("end_date", _TS),
    ),
    "unified_categories": _schema(("category_id", _L), ("name", _S)),
    "lot_awards": _schema(
        ("lot_id", _L), ("winning_bid_id", _L), ("winner_user_id", _L),
        ("amount", T.DecimalType(18, 2)), ("buyers_premium_pct", T.DecimalType(18, 3)),
        ("current_commission", T.DecimalType(18, 2)),
    ),
    "bid_audit_log": _schema(
        ("lot_id", _L), ("current_high_bid", T.DecimalType(18, 2)), ("logged_at", _TS),
    ),
    "entered_bids": _schema(
        ("entered_bid_id", _L), ("web_user_id", _L), ("lot_id", _L),
        ("amount", T.DecimalType(18, 2)), ("bid_time", _TS), ("bid_type", _S),
    ),
}


def table_path(spark: SparkSession, base_dir: str, name: str) -> str:
    """A table is either ``<base>/<name>.parquet`` (file or folder) or the folder ``<base>/<name>``, in any file system."""
    candidate = f"{base_dir.rstrip('/')}/{name}.parquet"
    return candidate if store.exists(spark, candidate) else f"{base_dir.rstrip('/')}/{name}"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(spark, base_dir, name))


class RawTables:
    """Lazy accessor for the raw tables under one folder.

    Attribute access returns a fresh scan each time; Spark reuses identical scans
    within a plan, and nothing is read until an action runs.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.base_dir, name)
        raise AttributeError(name)
