"""The funnel for every client house, in one job.

Lot ids are unique across houses, but users, labels, catalogue keys, price
tiers and every funnel figure are per house. The run therefore carries a
``scope_house`` column from extraction on and adds it to every grouping and join
that crosses lots; per-lot steps need no change. The result equals one separate
run per house, computed by a single pipeline whose size does not grow with the
number of houses.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotlens.config import DEFAULT, RunConfig
from lotlens.plans.stages import Stages
from lotlens.session import configure
from lotlens.sources.tables import RawTables


#: Stands for a programme that no event belongs to.
NO_PROGRAMME = ""


def client_houses(spark: SparkSession, raw_dir: str) -> list[tuple[str, int]]:
    """(programme, house id) of every client house that has auctions; a bounded dimension."""
    raw = RawTables(spark, raw_dir)
    houses = raw.house_list.where(F.col("is_client") & F.col("house_id").isNotNull()).select("program_id", "house_id")
    with_auctions = houses.join(raw.auction_sessions.select("house_id").distinct(), "house_id", "left_semi")
    return [(r["program_id"], r["house_id"]) for r in with_auctions.orderBy("house_id").collect()]


def funnel_by_house(spark: SparkSession, raw_dir: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    configure(spark)
    houses = tuple(client_houses(spark, raw_dir))
    # Without any client house the run keeps its columns and has no rows.
    scoped = replace(cfg, houses=houses or ((NO_PROGRAMME, -1),))
    programmes = spark.createDataFrame(list(houses), "program_id string, house_id bigint")
    funnel = Stages(spark, raw_dir, scoped).channel_funnel.withColumnRenamed("scope_house", "house_id")
    return funnel.join(F.broadcast(programmes), "house_id", "left").select("house_id", "program_id", *[
        c for c in funnel.columns if c != "house_id"
    ])
