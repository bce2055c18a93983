"""Exact duplicates by an extendible-hash index of normalised texts, kept on shared files.

Texts are found by a 64-bit key. A directory maps the first bits of the key to buckets:
where a bucket would hold too many bytes of text, one more bit is used, so each bucket is
a range of keys of bounded size. One task owns a bucket: it gathers the texts of each key,
compares their bytes and keeps one entry for each different text; texts that share a key are
a chain of entries. A key with a large part of all rows is dealt to several tasks first,
and their entries, short by then, are merged in its bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotlens.functions.plan import write_stage
from lotlens.llm.rows import SPACES, held, numbered, without

#: The directory never has more than 2 ** DIRECTORY_BITS slots.
DIRECTORY_BITS = 16
#: Bytes of different texts that a bucket holds before it is split.
BUCKET_BYTES = 16_000_000
#: A key with more than one in so many rows is dealt to several tasks; there are fewer such keys than this.
BUSY_KEYS = 1000


def normalised(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), f"[{SPACES}]+", "")


def directory(sizes: DataFrame, capacity: int = BUCKET_BYTES) -> DataFrame:
    """(slot, bucket): the bucket of each slot in use, for rows of slot and size.

    A bucket is named by its depth and its first ``depth`` bits. A slot's depth is the smallest at
    which its bucket holds at most ``capacity``; a slot that is too full by itself keeps the greatest depth.
    """
    slots = sizes.groupBy("slot").agg(F.sum("size").alias("size"))
    at = slots.select("slot", "size", F.explode(F.sequence(F.lit(0), F.lit(DIRECTORY_BITS))).alias("depth")).withColumn(
        "prefix", F.expr(f"shiftright(slot, {DIRECTORY_BITS} - depth)")
    )
    full = at.groupBy("depth", "prefix").agg(F.sum("size").alias("held"))
    fits = at.join(full, ["depth", "prefix"]).where((F.col("held") <= capacity) | (F.col("depth") == DIRECTORY_BITS))
    return fits.groupBy("slot").agg(F.min("depth").alias("depth")).select(
        "slot", F.expr(f"shiftleft(1, depth) + shiftright(slot, {DIRECTORY_BITS} - depth)").alias("bucket")
    )


def duplicate_groups(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Per row: _row, doc_id, keep_id, group_size, kept and text_sha256.

    Texts are equal when they are identical without their white space (space, tab and line
    ends); a null text counts as empty. Of equal texts, the row with the most characters
    stays, then the smallest id, then the first of repeated rows; null ids come last. So
    each group keeps exactly one row. ``_row`` is the row's number as ``numbered`` gives it.
    An empty table gives an empty one. Other columns play no part.
    """
    return _groups(numbered(docs, doc_id=F.col(doc_id), text=F.col(text)), bucket_bytes)


def _groups(texts: DataFrame, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """``duplicate_groups`` of rows with the columns _row, doc_id and text."""
    rows = texts.select(
        "_row", "doc_id", F.length(F.coalesce("text", F.lit(""))).alias("n_chars"), normalised(F.col("text")).alias("body")
    ).withColumns({"key": F.xxhash64("body"), "check": F.xxhash64(F.lit(1), "body")})
    narrow, _ = write_stage(rows.withColumn("size", F.octet_length("body").cast("long")).drop("body"), "text-keys")

    # Row numbers hold for one read, so the row that stays is picked from the written numbers.
    stays = F.struct(-F.col("n_chars"), F.isnull("doc_id"), "doc_id", "_row")
    keys, _ = write_stage(
        narrow.groupBy("key", "check").agg(F.count("*").alias("rows"), F.max("size").alias("size"), F.min(stays).alias("stays")), "text-key-sizes"
    )
    slot = F.shiftrightunsigned("key", 64 - DIRECTORY_BITS).cast("int")
    # At most 2 ** DIRECTORY_BITS rows and fewer than BUSY_KEYS rows, of a few bytes each.
    buckets = F.broadcast(directory(keys.select(slot.alias("slot"), "size"), bucket_bytes))
    share = F.ceil(F.col("rows") * BUSY_KEYS / (keys.agg(F.sum("rows")).first()[0] or 1))
    busy = F.broadcast(keys.select("key", "check", share.alias("parts")).where("parts > 1"))

    part = F.pmod(F.xxhash64("_row"), F.coalesce("parts", F.lit(1)))
    owned = rows.withColumn("slot", slot).join(buckets, "slot").join(busy, ["key", "check"], "left").withColumn("part", part).repartition("bucket", "part")
    # Texts are where their bucket is, so this grouping compares bytes in place. The second hash tells
    # the rows of a table which entry of a chain is theirs.
    entries = owned.groupBy("bucket", "part", "key", "check", "body").agg(F.count("*").alias("copies"))
    merged = entries.select("bucket", "key", "check", F.sha2("body", 256).alias("text_sha256"), "copies").repartition("bucket")
    index, _ = write_stage(
        merged.groupBy("bucket", "key", "check", "text_sha256").agg(F.sum("copies").alias("group_size")).sortWithinPartitions("bucket", "key"),
        "text-index",
    )
    kept = index.join(keys.select("key", "check", "stays"), ["key", "check"])
    return narrow.join(kept, ["key", "check"]).select(
        "_row", "doc_id", F.col("stays.doc_id").alias("keep_id"), "group_size", (F.col("_row") == F.col("stays._row")).alias("kept"),
        "text_sha256",
    )


def drop_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns."""
    rows = held(docs)
    texts = rows.select("_row", F.col("row")[doc_id].alias("doc_id"), F.col("row")[text].alias("text"))
    return without(rows, _groups(texts).where(~F.col("kept")))
