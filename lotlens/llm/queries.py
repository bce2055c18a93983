"""The corpus operators applied to the tables of a folder; each function takes a session and the folder."""

from __future__ import annotations

import os
from collections.abc import Iterable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotlens.llm import (
    exact_dedup, language, lexical_search, license_scan, mixing, ngram_join, pieces, quality_classifier, quality_rules, secret_scan,
    sharding, url_filter,
)
from lotlens.llm.rows import held_out, table

#: A document is taken as good from this score on.
GOOD_SCORE = 0.7
#: Verdict, host and start of the path.
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)

#: Domains of advertising, gambling and adult sites, under every ending they use.
BLOCKED_HOSTS = [
    f"{name}.example.{ending}"
    for name in ("ads-track", "adult-x", "casino-win", "cheap-pills", "free-bets", "spam-farm")
    for ending in ("com", "net", "org")
]


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's credentials. A document stands for a repository, its source for the owner."""
    found = secret_scan.scan(
        table(spark, folder, "documents"), "text", repository=F.col("doc_id"), owner=F.col("source"), doc_id=F.col("doc_id")
    )
    certain = F.filter("spans", lambda s: s["rank"] < len(secret_scan.PATTERNS))
    of_kind = lambda rank: F.size(F.filter("spans", lambda s: s["rank"] == rank)).cast("long")
    counts = (of_kind(rank).alias(f"n_{kind}") for rank, (kind, *_) in enumerate(secret_scan.PATTERNS))
    return found.select(
        "doc_id", *counts, F.sha2(secret_scan.listed(certain), 256).alias("base_sha256"), secret_scan.listed(F.col("spans")).alias("spans")
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score, from a model fitted outside the held-out quarter."""
    docs = table(spark, folder, "documents")
    model = quality_classifier.learn_quality(docs, table(spark, folder, "labels"))
    return quality_classifier.score_documents(docs, model, doc_id=F.col("doc_id")).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted")
    )


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy that stays of its group of equal texts."""
    return exact_dedup.duplicate_groups(table(spark, folder, "documents")).drop("_row")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The training mix of all documents: which document is read in which pass, and at what place."""
    return mixing.mix(table(spark, folder, "documents")).select("row.doc_id", "source", "weight", "pass", "place")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in 16 shards, and its shard if there were 17."""
    return sharding.shard_rows(table(spark, folder, "documents"), 16).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard"
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's counts and whether fixed limits and the learned rules keep it."""
    docs = table(spark, folder, "documents")
    rules = quality_rules.learn_rules(docs, table(spark, folder, "labels"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return quality_rules.apply_rules(docs, rules, doc_id=F.col("doc_id")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
        (~failed & F.isnull("rejected_by")).alias("kept"), "rejected_by",
    )


def url_verdicts(spark: SparkSession, folder: str, blocked_hosts: Iterable[str] = BLOCKED_HOSTS) -> DataFrame:
    """Every page's URL judged by ``URL_RULES``, and by the blocked hosts where no rule covers it.

    A list of millions of hosts can be passed as an open text file with ``map(str.strip, file)``.
    """
    return url_filter.judge(
        spark, table(spark, folder, "pages"), URL_RULES, blocked_hosts=blocked_hosts, page_id=F.col("page_id")
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language, from profiles learned outside the held-out quarter."""
    docs = table(spark, folder, "documents")
    profiles = language.learn_profiles(docs.where(~held_out(F.col("doc_id"))))
    return language.identify(docs, profiles, doc_id=F.col("doc_id")).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score"
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of near copies: sets of 4-word runs that are 85 % alike."""
    return ngram_join.similar_groups(table(spark, folder, "documents"), 4, 85, 100).drop("_row", "kept")


def piece_model() -> bytes:
    """The SentencePiece model in the folder that the environment variable TOKENIZER_DIR names."""
    return Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SentencePiece tokens, and whether they decode to its text."""
    return pieces.tokenised(table(spark, folder, "documents"), piece_model(), doc_id=F.col("doc_id"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's licences: by name, and by version or wording too."""
    templates = [*license_scan.NAMES, *license_scan.DETAILS]
    found = license_scan.find_notices(table(spark, folder, "documents"), templates, doc_id=F.col("doc_id"))
    named = F.filter("notices", lambda n: n["template"] < len(license_scan.NAMES))
    return found.withColumn("named", named).select(
        "doc_id", "n_words", F.size("named").cast("long").alias("n_base"),
        F.array_min("named.at").cast("long").alias("first_word"), F.array_max("named.at").cast("long").alias("last_word"),
        license_scan.labels(F.col("named"), templates).alias("base_labels"), license_scan.labels(F.col("notices"), templates).alias("labels"),
        license_scan.confidence(F.col("notices")).alias("score"),
    )


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return lexical_search.top_documents(table(spark, folder, "documents"), table(spark, folder, "benchmark"), 20)
