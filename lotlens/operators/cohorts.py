"""How long bidders stay active and what they buy, by the month and channel that first brought them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotlens.config import RunConfig
from lotlens.functions.columns import channel_of


def months_between(first: str | Column, month: str | Column) -> Column:
    """Calendar months from one ``yyyy-MM`` to another."""
    number = lambda m: F.split_part(m, F.lit("-"), F.lit(1)).cast("int") * 12 + F.split_part(m, F.lit("-"), F.lit(2)).cast("int")
    return number(month) - number(first)


def user_months(attributed: DataFrame, settled: DataFrame) -> DataFrame:
    """Per user and month in which they bid or won: their first row, whether they won, and the value of it.

    Bids come from the attributed table; settled rows add the wins, and the activity of winners whose bid nobody recorded.
    """
    row = F.struct(F.isnull("event_ts").alias("untimed"), "event_ts", "lot_id", "value", "ledger_id", "attribution")
    none = F.lit(None)
    bids = attributed.select("user_id", "month", row.alias("row"), none.cast("bigint").alias("won"))
    won = settled.where((F.col("winning_sign") == "win") | (F.col("match_type") == "synthetic"))
    won = won.select(
        "user_id", "month", F.when(F.col("match_type") == "synthetic", row).alias("row"),
        F.when(F.col("winning_sign") == "win", F.coalesce("hammer", F.lit(0))).cast("bigint").alias("won"))
    return bids.unionByName(won).where(F.col("user_id").isNotNull()).groupBy("user_id", "month").agg(
        F.min("row").alias("first"), F.count("won").alias("wins"), F.coalesce(F.sum("won"), F.lit(0)).alias("winning_value"))


def bidder_cohorts(attributed: DataFrame, settled: DataFrame, cfg: RunConfig) -> DataFrame:
    """Per cohort and months since its start: active users, winners and winning value, beside the cohort's size.

    A cohort is the users whose first month and first channel in it are the same. Months in which
    nobody of a cohort was active have no row.
    """
    months = user_months(attributed, settled)
    joined = months.groupBy("user_id").agg(F.min(F.struct("month", "first")).alias("joined")).select(
        "user_id", F.col("joined.month").alias("cohort_month"), channel_of("joined.first.attribution", cfg.uncertain_label).alias("channel"))
    found = months.join(joined, "user_id").groupBy("cohort_month", "channel", months_between("cohort_month", "month").alias("months_since")).agg(
        F.count("*").alias("active_users"), F.count_if(F.col("wins") > 0).alias("winners"), F.sum("winning_value").alias("winning_value"))
    sizes = found.where("months_since = 0").select("cohort_month", "channel", F.col("active_users").alias("cohort_size"))
    return found.join(sizes, ["cohort_month", "channel"]).select(
        "cohort_month", "channel", "months_since", "cohort_size", "active_users", "winners", "winning_value")
