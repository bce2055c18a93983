"""Settlement: decide the winning rows of each sold lot and add fees.

Rules, per sold lot:

1. if some row's ledger id is the lot's winning bid id, exactly those rows win;
2. otherwise every row whose value reaches the hammer wins;
3. a lot left without a win whose top value is below the hammer gains one
   ``synthetic`` win for the recorded winner.

Within a lot each user keeps only their lowest winning row (anonymous rows form
one user). Anonymous losing rows above the hammer are impossible and dropped.
Winning rows are valued at the hammer and carry the fees.

Per-lot facts come from aggregates (map-side combined) joined back on the lot,
and the one-win-per-user and synthetic-row steps are aggregates that return
whole rows, so no step needs a window over a lot or a user.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotlens.config import RunConfig
from lotlens.operators.clean import top_per_group

SETTLED_COLUMNS = [
    "lot_id", "month", "end_date", "winning_bid_id", "winner_id", "hammer", "opening_price", "premium",
    "commission", "total_commission", "ah_commission", "url", "category_name", "value", "currency",
    "source", "attribution", "session_id", "event_ts", "ledger_id", "user_id", "bid_type", "is_matched",
    "match_type", "winning_sign",
]

# Columns that describe the lot rather than the bid; copied onto synthetic wins.
LOT_COLUMNS = [
    "auction_id", "start_date", "end_date", "month", "house_category", "winning_bid_id", "winner_id",
    "hammer", "opening_price", "premium", "commission", "house_id", "is_client", "category_name", "currency",
]


def lot_outcomes(sold: DataFrame, scope: list[str] | None = None) -> DataFrame:
    """Per sold lot: whether rule 1 applies, and the synthetic win it needs, if any.

    A lot needs a synthetic win when rule 1 does not apply and every value is below
    the hammer (so rule 2 finds no win either). Later steps only remove losing
    anonymous rows above the hammer, which such a lot does not have, so this can be
    decided before them, in the same aggregate that finds rule-1 lots.
    """
    top = F.max_by(
        F.struct(*[F.col(c) for c in [*(scope or []), *LOT_COLUMNS]]),
        F.struct(F.col("value"), _earlier_first("event_ts", F.unix_micros), _earlier_first("ledger_id", lambda c: c)),
    )
    agg = sold.groupBy("lot_id").agg(
        F.coalesce(F.bool_or(F.col("ledger_id") == F.col("winning_bid_id")), F.lit(False)).alias("_rule_one"),
        F.max("value").alias("_max_value"),
        F.max("hammer").alias("_hammer"),
        top.alias("_top"),
    )
    return agg.withColumn("_needs_synthetic", ~F.col("_rule_one") & (F.col("_max_value") < F.col("_hammer")))


def flag_winners(sold: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Sold-lot rows with ``winning_sign`` set by rules 1 and 2."""
    flagged = sold.join(outcomes.select("lot_id", "_rule_one"), "lot_id", "left")
    sign = (
        F.when(
            F.col("_rule_one"),
            F.when(F.col("ledger_id") == F.col("winning_bid_id"), "win").otherwise("not_win"),
        )
        .when(F.col("value") >= F.col("hammer"), "win")
        .otherwise("not_win")
    )
    return flagged.withColumn("winning_sign", sign).drop("_rule_one")


def one_win_per_user(df: DataFrame) -> DataFrame:
    """Keep each (lot, user)'s lowest winning row and delete that user's other wins.

    Ties go to the earlier event (NULL first), then the lower ledger id.
    """
    wins = df.where(F.col("winning_sign") == "win")
    best = top_per_group(
        wins, ["lot_id", "user_id"], ["value", "event_ts", "ledger_id"], largest=False,
        columns=[c for c in df.columns if c not in ("lot_id", "user_id")],
    ).select(*df.columns)
    return df.where(F.col("winning_sign") != "win").unionByName(best)


def drop_impossible_bids(df: DataFrame) -> DataFrame:
    """Drop anonymous losing rows above the hammer, and such rows with no value.

    Three-valued logic on purpose: a NULL value makes the test NULL, so the row goes.
    """
    impossible = (
        F.col("user_id").isNull() & (F.col("winning_sign") == "not_win") & (F.col("value") > F.col("hammer"))
    )
    return df.where(~impossible)


def settle_values(df: DataFrame) -> DataFrame:
    """Winning rows are valued at the hammer."""
    return df.withColumn("value", F.when(F.col("winning_sign") == "win", F.col("hammer")).otherwise(F.col("value")))


def _earlier_first(name: str, as_long) -> Column:
    """Key under which a larger value means earlier, with NULL the earliest of all."""
    return F.when(F.col(name).isNull(), F.lit(2**63 - 1)).otherwise(F.negative(as_long(F.col(name))))


def synthetic_wins(outcomes: DataFrame, columns: list[str], scope: list[str] | None = None) -> DataFrame:
    """Rule 3 rows: lot columns from the lot's top-value row (ties: earlier event, then
    lower ledger id); bid columns NULL; the winner and bid id from the sale record."""
    null_str, null_long = F.lit(None).cast("string"), F.lit(None).cast("bigint")
    lot_cols = [*(scope or []), *LOT_COLUMNS]
    rows = outcomes.where(F.col("_needs_synthetic")).select("lot_id", *[F.col(f"_top.{c}").alias(c) for c in lot_cols])
    return rows.withColumns(
        {
            "url": null_str,
            "source": null_str,
            "session_id": null_long,
            "event_ts": F.lit(None).cast("timestamp"),
            "ledger_id": F.col("winning_bid_id"),
            "user_id": F.col("winner_id"),
            "bid_type": null_str,
            "is_matched": F.lit(False),
            "match_type": F.lit("synthetic"),
            "attribution": null_str,
            "winning_sign": F.lit("win"),
            "value": F.col("hammer"),
        }
    ).select(*columns)


def commissions(df: DataFrame, fee_rate: str) -> DataFrame:
    """Fees on winning rows: premium + commission, and the house's share of the hammer.

    The house share is computed in decimal and rounded half up to two places.
    """
    win = F.col("winning_sign") == "win"
    share = F.round(F.col("hammer").cast("decimal(20,0)") * F.lit(fee_rate).cast("decimal(10,6)"), 2)
    return df.withColumns(
        {
            "total_commission": F.when(win, F.col("premium") + F.col("commission")),
            "ah_commission": F.when(win, share.cast("double")),
        }
    )


def settle(attributed: DataFrame, cfg: RunConfig) -> DataFrame:
    sold = attributed.where(F.col("hammer").isNotNull())
    outcomes = lot_outcomes(sold, cfg.scope)
    kept = settle_values(drop_impossible_bids(one_win_per_user(flag_winners(sold, outcomes))))
    settled = kept.unionByName(synthetic_wins(outcomes, kept.columns, cfg.scope))
    return commissions(settled, cfg.fee_rate).select(*cfg.scope, *SETTLED_COLUMNS)
