"""From raw documents to training tokens: drop poor texts and copies, mix the sources, encode.

Each stage takes all rows that the one before it kept. ``run`` writes a stage's rows as
Parquet under the shared checkpoint folder before the next one reads them, so lost
executors never send the work back to the start. Stages that are called one by one need the
same: write a stage's result before calling the next, which deletes the earlier one's own tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotlens.functions.plan import drop_stage, write_stage
from lotlens.llm import exact_dedup, mixing, ngram_join, pieces, quality_classifier
from lotlens.llm.queries import GOOD_SCORE, piece_model
from lotlens.llm.rows import drop_held, table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a quality score of at least ``GOOD_SCORE``, by a model learned from the folder's labels."""
    model = quality_classifier.learn_quality(docs, table(spark, sf_dir, "labels"))
    scored = quality_classifier.score_documents(docs, model, within="row", row=F.struct("*"))
    return scored.where(F.col("score") >= GOOD_SCORE).select("row.*")


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with the same text apart from white space."""
    drop_held(spark)
    return exact_dedup.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose 5-word runs are at least 80 % alike."""
    drop_held(spark)
    return ngram_join.keep_one(docs, n=5, num=80, den=100)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document once, and those of small sources again, up to four times."""
    drop_held(spark)
    return mixing.mix(docs, max_repeats=4.0).select("row.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The tokens of every document in the mix."""
    drop_held(spark)
    return pieces.tokenised(docs, piece_model(), doc_id=F.col("doc_id"), source=F.col("source"))


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", drop_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("mixing sources to target weights", mix_sources),
    ("SentencePiece encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The tokens of all documents that the stages keep."""
    docs, path = table(spark, sf_dir, "documents"), None
    for _, stage in STAGES[:-1]:
        docs, written = write_stage(stage(spark, docs, sf_dir), "corpus")
        if path:
            drop_stage(spark, path)
        path = written
    return STAGES[-1][1](spark, docs, sf_dir)
