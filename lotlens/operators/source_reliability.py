"""How far a bidder's usual channel can be trusted as a guess for bids without one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotlens.config import RunConfig
from lotlens.operators.attribution import usual_source


def source_reliability(matched: DataFrame, cfg: RunConfig) -> DataFrame:
    """Per known source and number of the user's other bids: bids, and those whose source the rule guesses right.

    ``matched`` holds the matched rows, at most one per (lot, amount), and should be a written table, as it is
    read more than once. Each row with a user and a source is guessed from the user's other such rows
    alone, by the rule that fills missing sources. A user's only row has no guess.
    """
    order = F.struct("event_ts", "lot_id", "value")
    rows = matched.where(F.col("user_id").isNotNull() & F.col("source").isNotNull()).select("user_id", "source", order.alias("at"))
    users = rows.groupBy("user_id").agg(
        F.count("*").alias("n"),
        F.count_if(F.col("source") == cfg.focal_source).alias("n_focal"),
        F.count_if(F.col("source") == cfg.other_source).alias("n_other"),
        F.min(F.struct("at", "source")).alias("first"),
    )
    # Only the user's first row needs the second one, and only users with two rows or more have it.
    later = rows.join(users.where("n > 1").select("user_id", F.col("first.at").alias("first_at")), "user_id").where("at > first_at")
    second = later.groupBy("user_id").agg(F.min_by("source", "at").alias("second_source"))
    known = users.join(second, "user_id", "left")

    less_own = lambda count, source: F.col(count) - (F.col("source") == source).cast("int")
    earliest = F.when(F.col("at") == F.col("first.at"), F.col("second_source")).otherwise(F.col("first.source"))
    guess = usual_source(less_own("n_focal", cfg.focal_source), less_own("n_other", cfg.other_source), earliest, cfg)
    return rows.join(known, "user_id").groupBy("source", (F.col("n") - 1).alias("other_bids")).agg(
        F.count("*").alias("bids"), F.count_if(guess == F.col("source")).alias("right_guesses")
    )
