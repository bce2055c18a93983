"""Statistics of reviewed and of unlabelled documents to train on."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotlens.llm.rows import held_out
from lotlens.llm.statistics import shares, text_statistics

#: Most reviewed, and most unlabelled, documents that a model is fitted on.
SAMPLE_ROWS = 20_000


def training_rows(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> tuple[dict[str, np.ndarray], dict[str, np.ndarray]]:
    """Statistics by name for reviewed documents, with their ``quality``, and for unlabelled ones.

    Both are drawn by a hash of the id, at most ``rows`` each, and never from the held-out
    quarter. A document reviewed more than once counts as bad if one review says so.
    """
    ids = docs.select("doc_id").where(~held_out(F.col("doc_id"))).distinct()
    reviews = labels.where(F.col("quality").isNotNull()).groupBy("doc_id").agg(F.min("quality").alias("quality"))
    reviewed = ids.join(reviews, "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    unlabelled = ids.orderBy(F.xxhash64(F.lit(1), "doc_id"), "doc_id").limit(rows).withColumn("quality", F.lit(-1))
    drawn = F.broadcast(reviewed.unionByName(unlabelled).withColumnsRenamed({"doc_id": "id"}))
    text = docs.select("doc_id", "text").join(drawn, F.col("doc_id") == F.col("id"))
    found = text_statistics(text, doc_id=F.col("doc_id"), quality=F.col("quality")).withColumns(shares())
    found = found.select("doc_id", "quality", *shares()).dropDuplicates(["doc_id", "quality"]).toPandas()
    found = found.sort_values("doc_id", key=lambda ids: (ids.astype("uint64") * np.uint64(0x9E3779B97F4A7C15)))
    parts = (found[found["quality"] >= 0], found[found["quality"] < 0])
    return tuple({k: part[k].to_numpy() for k in ("quality", *shares())} for part in parts)
