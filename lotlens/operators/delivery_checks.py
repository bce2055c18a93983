"""Check a fresh delivery of source tables: unusable values and broken references, with the failing rows set aside."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotlens.functions.columns import strip_space


@dataclass(frozen=True)
class Check:
    """A rule for the rows of a table, or for those that ``covers`` picks.

    Either ``fails`` tells which rows break it, or the row's ``columns`` must be found together in
    ``target``, a table and its columns. A reference with a NULL in it says nothing and passes.
    """

    table: str
    name: str
    fails: Callable[[], Column] | None = None
    columns: tuple[str, ...] = ()
    target: tuple[str, ...] = ()
    covers: Callable[[], Column] = lambda: F.lit(True)


def _refers(table: str, name: str, columns: str, target: str) -> Check:
    return Check(table, name, columns=tuple(columns.split()), target=tuple(target.split()))


def _unreadable_amount() -> Column:
    """Anything but digits, with a fraction of zeros at most."""
    return ~F.coalesce(strip_space("value").rlike(r"^[0-9]+(\.0+)?\z"), F.lit(False))


CHECKS = (
    Check("tracking_events", "bid_value", _unreadable_amount, covers=lambda: (F.col("category") == "bid") & (F.col("action") == "placed")),
    _refers("tracking_events", "programme", "program_id", "house_list program_id"),
    _refers("tracking_clicks", "programme", "program_id", "house_list program_id"),
    _refers("catalog_archive", "house", "house_id", "house_list house_id"),
    _refers("catalog_archive", "category", "category_id", "catalog_categories category_id"),
    _refers("catalog_live", "house", "house_id", "house_list house_id"),
    _refers("catalog_live", "category", "category_id", "catalog_categories category_id"),
    _refers("auction_sessions", "house", "house_id", "house_list house_id"),
    Check("auction_sessions", "end_date", lambda: F.col("end_date").isNull() | (F.col("end_date") < F.col("start_date"))),
    _refers("inventory_lots", "auction", "auction_id", "auction_sessions auction_id"),
    _refers("inventory_lots", "category", "category_id", "unified_categories category_id"),
    _refers("bid_audit_log", "lot", "lot_id", "inventory_lots lot_id"),
    _refers("entered_bids", "lot", "lot_id", "inventory_lots lot_id"),
    Check("entered_bids", "bid_time", lambda: F.col("bid_time").isNull()),
    _refers("lot_awards", "lot", "lot_id", "inventory_lots lot_id"),
    _refers("lot_awards", "winning_bid", "winning_bid_id lot_id", "entered_bids entered_bid_id lot_id"),
)


def _by_table(checks: Iterable[Check]) -> dict[str, list[Check]]:
    found: dict[str, list[Check]] = {}
    for check in checks:
        found.setdefault(check.table, []).append(check)
    return found


def failing_rows(read: Callable[[str], DataFrame], checks: Iterable[Check] = CHECKS) -> DataFrame:
    """``table_name``, ``check_name`` and ``row``, the whole row as JSON, once for each check that a row fails.

    ``read`` gives a table by its name. A table is read once for all its checks. Each reference looks
    for the row's key among the different keys of its target; only keys and a mark are joined, so a repeated
    target key never repeats a row.
    """
    out = []
    for name, own in _by_table(checks).items():
        rows, failed = read(name).select(F.struct("*").alias("row"), "*"), []
        for i, check in enumerate(own):
            if check.fails:
                fails = check.fails()
            else:
                table, *keys = check.target
                known = read(table).select(*(F.col(k).alias(f"_{i}_{n}") for n, k in enumerate(keys))).dropna().distinct().withColumn(f"_known_{i}", F.lit(True))
                same = [F.col(c) == F.col(f"_{i}_{n}") for n, c in enumerate(check.columns)]
                rows = rows.join(known, reduce(Column.__and__, same), "left")
                fails = F.col(f"_known_{i}").isNull() & reduce(Column.__and__, (F.col(c).isNotNull() for c in check.columns))
            failed.append(F.when(check.covers() & fails, F.lit(check.name)))
        each = rows.select("row", F.explode(F.array_compact(F.array(*failed))).alias("check_name"))
        out.append(each.select(F.lit(name).alias("table_name"), "check_name", F.to_json("row", {"ignoreNullFields": "false"}).alias("row")))
    return reduce(DataFrame.unionByName, out)


def check_report(read: Callable[[str], DataFrame], failing: DataFrame, checks: Iterable[Check] = CHECKS) -> DataFrame:
    """One row per check, also where nothing fails: the rows it covers and how many of them fail."""
    covered = []
    for name, own in _by_table(checks).items():
        counts = read(name).agg(*(F.count_if(c.covers()).alias(c.name) for c in own))
        each = F.array(*(F.struct(F.lit(c.name).alias("check_name"), F.col(c.name).alias("rows")) for c in own))
        covered.append(counts.select(F.lit(name).alias("table_name"), F.inline(each)))
    failed = failing.groupBy("table_name", "check_name").agg(F.count("*").alias("failed"))
    report = reduce(DataFrame.unionByName, covered).join(failed, ["table_name", "check_name"], "left")
    return report.select("table_name", "check_name", "rows", F.coalesce("failed", F.lit(0)).cast("bigint").alias("failed"))
