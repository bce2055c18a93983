"""Exact duplicates against a plain grouping of the same rows."""

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from lotlens.llm import exact_dedup

# Made-up texts: white space variants, a null, empties, repeated rows and null ids.
ROWS = [
    (5, "one two"), (3, "one  two\n"), (9, "onetwo"), (7, "One two"), (1, None), (2, ""), (4, " \t"), (8, "x" * 50_000),
    (8, "x" * 50_000), (None, "solo"), (6, "solo"), (None, "no id"), (10, "one two"),
]
SCHEMA = "doc_id long, text string, key string, _row int"


def _docs(spark, rows=ROWS):
    return spark.createDataFrame([(i, t, "extra", n) for n, (i, t) in enumerate(rows)], SCHEMA)


@pytest.mark.parametrize("bucket_bytes", [exact_dedup.BUCKET_BYTES, 5])
def test_groups_match_plain_grouping(spark, bucket_bytes):
    groups = {}
    for n, (doc_id, text) in enumerate(ROWS):
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), doc_id is None, doc_id or 0, n))
    expected = sorted(
        (str(ROWS[n][0]), str(ROWS[min(held)[3]][0]), len(held), n == min(held)[3], hashlib.sha256(body.encode()).hexdigest())
        for body, held in groups.items() for *_, n in held
    )
    found = exact_dedup.duplicate_groups(_docs(spark), bucket_bytes=bucket_bytes).drop("_row").collect()
    assert sorted((str(r[0]), str(r[1]), *r[2:]) for r in found) == expected


def test_one_row_of_each_group_stays_with_all_columns(spark):
    kept = exact_dedup.drop_duplicates(_docs(spark))
    assert kept.columns == ["doc_id", "text", "key", "_row"]
    assert sorted(r["_row"] for r in kept.collect()) == [1, 3, 4 + 2, 7, 10, 11, 12]


def test_empty_table(spark):
    assert exact_dedup.duplicate_groups(_docs(spark, [])).count() == 0
    assert exact_dedup.drop_duplicates(_docs(spark, [])).count() == 0


def test_directory_splits_full_buckets_only(spark):
    # 40 entries in one slot and one in each of 8 others, far apart.
    slots = [5] * 40 + [i * 8192 + 4096 for i in range(8)]
    found = exact_dedup.directory(spark.createDataFrame([(s, 1) for s in slots], "slot int, size long"), capacity=4).collect()
    # A bucket's number is a one and then its first bits.
    depth = {r["slot"]: r["bucket"].bit_length() - 1 for r in found}
    assert depth[5] == exact_dedup.DIRECTORY_BITS
    assert depth[7 * 8192 + 4096] == 1
    held = {}
    for s in slots:
        held.setdefault(next(r["bucket"] for r in found if r["slot"] == s), set()).add(s)
    assert all(len(s) <= 4 for s in held.values())


def test_group_with_a_third_of_all_rows(spark):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, "same").otherwise(F.col("id").cast("string")).alias("text"))
    found = exact_dedup.duplicate_groups(docs).where("group_size > 1")
    assert found.count() == 1000 and found.where("kept").first()["doc_id"] == 0
