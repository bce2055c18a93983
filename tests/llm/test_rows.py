"""Rows found again by their number stay the same when the files are cut into other partitions."""

import pytest
from pyspark.sql import functions as F

from lotlens.llm import exact_dedup, mixing, ngram_join

CUT = "spark.sql.files.openCostInBytes"


@pytest.fixture
def docs(spark, tmp_path):
    # Made-up texts: 40 different ones, and a copy of each under an id from 40 on.
    text = F.concat_ws(" ", *(F.concat(F.lit(c), (F.col("id") % 40).cast("string")) for c in "abcdefgh"))
    rows = spark.range(80).select(F.col("id").alias("doc_id"), text.alias("text"), F.lit("a").alias("source"))
    rows.repartition(16, "doc_id").write.parquet(str(tmp_path / "docs"))
    yield spark.read.parquet(str(tmp_path / "docs"))
    spark.conf.unset(CUT)


@pytest.mark.parametrize("drop", [exact_dedup.drop_duplicates, ngram_join.keep_one])
def test_only_copies_are_dropped(spark, docs, drop):
    kept, before = drop(docs), docs.rdd.getNumPartitions()
    spark.conf.set(CUT, "1")
    assert spark.read.parquet(*docs.inputFiles()).rdd.getNumPartitions() != before
    assert sorted(r["doc_id"] for r in kept.collect()) == list(range(40))


def test_the_mix_has_every_row(spark, docs):
    mixed = mixing.mix(docs)
    spark.conf.set(CUT, "1")
    assert sorted(r[0] for r in mixed.where("pass = 1").select("row.doc_id").collect()) == list(range(80))
