"""Attribution: impute missing channels and apply the per-lot first-touch rule.

Both steps are aggregates joined back, never windows over a user or a lot: a busy
user (a dealer account) or a hot lot is then combined map-side, and the join back
is split by adaptive execution if one key still dominates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotlens.config import RunConfig


def usual_source(n_focal: Column, n_other: Column, earliest: Column, cfg: RunConfig) -> Column:
    """The more frequent of the focal and the other source, or ``earliest`` if both are equally frequent."""
    return F.when(n_focal > n_other, F.lit(cfg.focal_source)).when(n_other > n_focal, F.lit(cfg.other_source)).otherwise(earliest)


def majority_source(matched: DataFrame, cfg: RunConfig) -> DataFrame:
    """Each identified bidder's usual channel across all lots.

    Input: matched rows (strict or relaxed). Only rows with a user and a source
    count. Focal wins if it has more rows than ``other`` and vice versa; a tie goes
    to the source of the user's earliest such row (ties: smaller lot, then value),
    whatever its spelling.
    """
    rows = matched.where(F.col("user_id").isNotNull() & F.col("source").isNotNull())
    earliest = F.min_by(F.col("source"), F.struct("event_ts", "lot_id", "value"))
    agg = rows.groupBy(*cfg.scope, "user_id").agg(
        F.count_if(F.col("source") == cfg.focal_source).alias("n_focal"),
        F.count_if(F.col("source") == cfg.other_source).alias("n_other"),
        earliest.alias("_earliest"),
    )
    inferred = usual_source(F.col("n_focal"), F.col("n_other"), F.col("_earliest"), cfg)
    return agg.select(*cfg.scope, "user_id", "n_focal", "n_other", inferred.alias("inferred_source"))


def impute_source(df: DataFrame, majority: DataFrame, scope: list[str] | None = None) -> DataFrame:
    """Fill NULL sources from the user's usual channel; unknown users stay NULL.

    Only rows that lack a source and have a user are joined to the users' channels; all
    others, anonymous rows included, stay where they are. ``df`` is read twice, so it
    should be a written table.
    """
    needs = F.col("source").isNull() & F.col("user_id").isNotNull()
    keys = [*(scope or []), "user_id"]
    found = df.where(needs).join(majority.select(*keys, "inferred_source"), keys, "left")
    return df.where(~needs).unionByName(found.withColumn("source", F.col("inferred_source")).select(*df.columns))


def first_touch(df: DataFrame, cfg: RunConfig) -> DataFrame:
    """Once a user's first bid on a lot is focal, all their bids on that lot are focal.

    The first row is the earliest by event time (NULL times first; ties by smaller
    value, then ledger id). Otherwise, and for anonymous rows, the attribution is
    the row's own (imputed) source. The join key includes the lot, so anonymous
    rows spread over partitions by lot.
    """
    firsts = (
        df.where(F.col("user_id").isNotNull())
        .groupBy("lot_id", "user_id")
        .agg(F.min_by(F.col("source"), F.struct("event_ts", "value", "ledger_id")).alias("_first_source"))
        .where(F.col("_first_source") == cfg.focal_source)
        .select("lot_id", "user_id", F.lit(True).alias("_focal_first"))
    )
    joined = df.join(firsts, ["lot_id", "user_id"], "left")
    attribution = F.when(F.col("_focal_first"), F.lit(cfg.focal_source)).otherwise(F.col("source"))
    return joined.withColumn("attribution", attribution).select(*df.columns, "attribution")


ATTRIBUTED_COLUMNS = [
    "auction_id", "start_date", "end_date", "month", "lot_id", "house_category", "winning_bid_id",
    "winner_id", "hammer", "opening_price", "premium", "commission", "house_id", "is_client", "url",
    "category_name", "value", "currency", "source", "session_id", "event_ts", "ledger_id", "user_id",
    "bid_type", "is_matched", "match_type", "attribution",
]


def attribute(reconciled: DataFrame, cfg: RunConfig) -> DataFrame:
    """Impute then apply first touch, keeping one row per reconciled row."""
    majority = majority_source(reconciled.where(F.col("is_matched")), cfg)
    imputed = impute_source(reconciled, majority, scope=cfg.scope)
    return first_touch(imputed, cfg).select(*cfg.scope, *ATTRIBUTED_COLUMNS)
