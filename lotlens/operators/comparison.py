"""The same wins credited to channels by different attribution rules."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotlens.config import RunConfig
from lotlens.functions.columns import channel_of, report_month_filter

RULES = ("first_touch", "own_source", "last_touch", "first_ever")


def user_touches(attributed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The source of each user's latest row per lot, and of their earliest row on any lot.

    Both picks are aggregates of the same groups, and the earliest of all comes from the earliest per lot.
    Rows without a time count only where there are no others.
    """
    order = ("event_ts", "lot_id", "value", "ledger_id")
    per_lot = attributed.where(F.col("user_id").isNotNull()).groupBy("user_id", "lot_id").agg(
        F.max_by(F.struct("source"), F.struct(*order)).alias("latest"),
        F.min(F.struct(F.isnull("event_ts").alias("untimed"), *order, "source")).alias("earliest"),
    )
    last = per_lot.select("user_id", "lot_id", F.col("latest.source").alias("last_touch"))
    first = per_lot.groupBy("user_id").agg(F.min("earliest").alias("earliest")).select("user_id", F.col("earliest.source").alias("first_ever"))
    return last, first


def attribution_comparison(attributed: DataFrame, settled: DataFrame, cfg: RunConfig) -> DataFrame:
    """Per rule and channel: winning lots, their value, and its share of all value, in the report months.

    ``first_touch`` is the reported attribution, ``own_source`` the winning row's source, ``last_touch`` the source of the
    user's latest row on the lot and ``first_ever`` that of their earliest row anywhere. Wins without a user
    keep their own source under the last three.
    """
    wins = settled.where((F.col("winning_sign") == "win") & report_month_filter("month", cfg.first_report_month, cfg.last_report_month, cfg.excluded_months))
    wins = wins.select("lot_id", "user_id", "hammer", F.col("attribution").alias("first_touch"), F.col("source").alias("own_source"))
    last, first = user_touches(attributed)
    named = wins.where(F.col("user_id").isNotNull()).join(last, ["user_id", "lot_id"], "left").join(first, "user_id", "left")
    nameless = wins.where(F.col("user_id").isNull()).withColumns({"last_touch": F.col("own_source"), "first_ever": F.col("own_source")})
    credits = F.array(*(F.struct(F.lit(r).alias("rule"), channel_of(r, cfg.uncertain_label).alias("channel")) for r in RULES))
    # Lots first: this keeps the distinct count a plain count, and few rows are left for the last step.
    per_lot = named.unionByName(nameless).select("lot_id", "hammer", F.inline(credits)).groupBy("rule", "channel", "lot_id").agg(F.sum("hammer").alias("value"))
    found = per_lot.groupBy("rule", "channel").agg(
        F.count("lot_id").alias("winning_lots"), F.coalesce(F.sum("value"), F.lit(0)).cast("bigint").alias("winning_value"))
    totals = found.groupBy("rule").agg(F.sum("winning_value").alias("total"))
    share = F.col("winning_value") / F.nullif("total", F.lit(0))
    return found.join(totals, "rule").select("rule", "channel", "winning_lots", "winning_value", share.cast("double").alias("share"))
