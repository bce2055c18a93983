"""What each placement on the focal site is worth: bids and wins credited to the latest click on the lot before them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotlens.config import RunConfig
from lotlens.functions.columns import month_of, report_month_filter, url_digits_id

NO_CLICK = "no click"


def placement_value(clicks: DataFrame, attributed: DataFrame, settled: DataFrame, cfg: RunConfig) -> DataFrame:
    """Per placement: clicks, and the focal channel's bids, bidders, winning lots and their value, in the report months.

    Clicks and bids of a lot are read once in order of time, so a lot with many of both costs no pairs.
    Of clicks at the same moment the first placement in the alphabet counts.
    """
    clicks = clicks.select(F.coalesce("dimension1", F.lit(cfg.uncertain_label)).alias("placement"), url_digits_id("url").alias("lot_id"), F.col("click_ts").alias("at"))
    held = ("lot_id", "month", "user_id", "hammer")
    focal = lambda rows, kind: rows.where(F.col("attribution") == cfg.focal_source).select(F.lit(kind).alias("kind"), *held, F.col("event_ts").alias("at"))
    bids = focal(attributed, "bid").unionByName(focal(settled.where(F.col("winning_sign") == "win"), "win"))
    moments = clicks.where(F.col("lot_id").isNotNull()).groupBy("lot_id", "at").agg(F.min("placement").alias("placement"))
    # At the same moment clicks, which have no kind, come before bids.
    so_far = Window.partitionBy("lot_id").orderBy("at", "kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    timed = bids.where(F.col("at").isNotNull()).unionByName(moments, allowMissingColumns=True)
    timed = timed.withColumn("placement", F.last("placement", ignorenulls=True).over(so_far)).where(F.col("kind").isNotNull())
    credited = timed.unionByName(bids.where(F.col("at").isNull()), allowMissingColumns=True).withColumn("placement", F.coalesce("placement", F.lit(NO_CLICK)))
    rows = credited.unionByName(clicks.select("placement", F.lit("click").alias("kind"), month_of("at").alias("month")), allowMissingColumns=True)
    rows = rows.where(report_month_filter("month", cfg.first_report_month, cfg.last_report_month, cfg.excluded_months))
    is_a = lambda kind, column: F.when(F.col("kind") == kind, F.col(column))
    return rows.groupBy("placement").agg(
        F.count(is_a("click", "kind")).alias("clicks"), F.count(is_a("bid", "kind")).alias("bids"), F.count_distinct(is_a("bid", "user_id")).alias("bidders"),
        F.count_distinct(is_a("win", "lot_id")).alias("winning_lots"), F.coalesce(F.sum(is_a("win", "hammer")), F.lit(0)).cast("bigint").alias("winning_value"))
