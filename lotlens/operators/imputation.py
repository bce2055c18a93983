"""Learned channel imputation for tracked bids that arrived without a source.

Features describe how often the row's user, session and lot were seen on the
focal channel among rows whose source is known: smoothed shares plus log counts.
To measure accuracy, a part of the known rows is held out before anything is counted,
so no feature holds a label that accuracy is measured on. Predictions count and learn
from all known rows. For training rows the row's own label
is left out of its counts, so the model cannot read its answer from its features.
Counts are three grouped aggregates joined back by key; training and scoring are
Spark ML (logistic regression), so every step runs distributed.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotlens.config import RunConfig
from lotlens.functions.plan import cut_lineage

KEYS = {"user": "user_id", "session": "session_id", "lot": "lot_id"}
FEATURES = [f"{k}_{f}" for k in KEYS for f in ("share", "log_known", "seen")]


#: One in so many rows with a known source is held out.
HOLDOUT_SHARE = 5


def _labelled(rows: DataFrame, cfg: RunConfig, hold_out: bool) -> DataFrame:
    """Marks rows with a known source, those held out of them, and those whose labels are counted."""
    row_hash = F.xxhash64("lot_id", "value", "event_ts", "session_id", "url")
    known = F.coalesce(F.col("source").isin(cfg.focal_source, cfg.other_source), F.lit(False))
    held = known & (F.pmod(row_hash, F.lit(HOLDOUT_SHARE)) == 0) & F.lit(hold_out)
    return rows.withColumns(
        {
            "_salt": 1 + F.pmod(row_hash, F.lit(64)),
            "_held": held,
            "_known": known,
            "_counted": (known & ~held).cast("int"),
            "_focal": F.coalesce(F.col("source") == cfg.focal_source, F.lit(False)).cast("int"),
        }
    )


def feature_rows(tracked: DataFrame, cfg: RunConfig, hold_out: bool = True) -> DataFrame:
    """Tracked rows with channel features of their user, session and lot, written once for training and scoring.

    Without ``hold_out``, no row is held out and all known rows are counted.
    Rows without a key have no counts to look up: a salt spreads them over the join's tasks.
    """
    rows = _labelled(tracked, cfg, hold_out)
    labelled = rows.where(F.col("_counted") == 1)
    for name, key in KEYS.items():
        counts = labelled.where(F.col(key).isNotNull()).groupBy(key).agg(
            F.count("*").alias("_n"), F.sum("_focal").alias("_n_focal")
        ).withColumn("_at", F.lit(0).cast("long"))
        at = F.when(F.col(key).isNull(), F.col("_salt")).otherwise(F.lit(0)).cast("long")
        rows = rows.withColumn("_at", at).join(counts, [key, "_at"], "left")
        own = F.when(F.col(key).isNotNull(), F.col("_counted")).otherwise(F.lit(0))
        known = F.coalesce("_n", F.lit(0)) - own
        focal = F.coalesce("_n_focal", F.lit(0)) - F.col("_focal") * own
        rows = rows.withColumns(
            {
                f"{name}_share": ((focal + 1) / (known + 2)).cast("double"),
                f"{name}_log_known": F.log1p(known.cast("double")),
                f"{name}_seen": (known > 0).cast("double"),
            }
        ).drop("_n", "_n_focal", "_at")
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    return assembler.transform(cut_lineage(rows.drop("_salt"), "imputation-features"))


def split(features: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Known rows to train on, and those held out."""
    known = features.where("_known").withColumn("label", F.col("_focal").cast("double"))
    return known.where("not _held"), known.where("_held")


def train(training: DataFrame) -> LogisticRegressionModel:
    return LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01).fit(training)


def accuracy(model: LogisticRegressionModel, rows: DataFrame) -> DataFrame:
    """One row: held-out rows, correct predictions, accuracy, and the majority-class accuracy."""
    scored = model.transform(rows)
    return scored.agg(
        F.count("*").alias("rows"),
        F.count_if(F.col("prediction") == F.col("label")).alias("correct"),
        (F.count_if(F.col("prediction") == F.col("label")) / F.count("*")).alias("accuracy"),
        F.greatest(F.avg("label"), 1 - F.avg("label")).alias("majority_accuracy"),
    )


def impute_sources(tracked: DataFrame, cfg: RunConfig) -> DataFrame:
    """Predicted channel for every tracked row whose source is missing, with its probability.

    If no row has a known source there is nothing to learn from, and both are NULL.
    """
    features = feature_rows(tracked, cfg, hold_out=False)
    training, _ = split(features)
    targets = features.where(F.col("source").isNull())
    row = ("lot_id", "value", "event_ts", "session_id", "user_id")
    if training.isEmpty():
        return targets.select(*row, F.lit(None).cast("string").alias("predicted_source"), F.lit(None).cast("double").alias("focal_probability"))
    scored = train(training).transform(targets)
    p_focal = vector_to_array(F.col("probability"))[1]
    return scored.select(
        *row,
        F.when(F.col("prediction") == 1.0, F.lit(cfg.focal_source)).otherwise(F.lit(cfg.other_source)).alias("predicted_source"),
        p_focal.alias("focal_probability"),
    )
