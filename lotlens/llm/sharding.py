"""Stable assignment of rows to shards by jump consistent hashing.

A row's key starts at shard 0 and jumps forward by pseudo-random steps; the last shard
it touches below the shard count is its own. With one more shard the path is the same,
so a row either stays or moves into the new shard, and about 1 in n + 1 moves.
No table of shards is kept or sent anywhere.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotlens.functions.plan import write_stage
from lotlens.llm.rows import numbered

#: A path over a million shards has 14 jumps on average; more than 64 practically never occur, and would end there.
JUMPS = 64
#: Rows that one task numbers.
BLOCK_ROWS = 1_000_000


def jump_path(key: Column, shards: int) -> Column:
    """Struct of the last shard below ``shards`` on the key's path and of the next place it would jump to."""
    def jump(at: Column, i: Column) -> Column:
        draw = (F.shiftrightunsigned(F.xxhash64(key, i), 11) + F.lit(1)) / F.lit(2.0**53)
        further = F.struct(at["next"].alias("shard"), F.floor((at["next"] + 1) / draw).alias("next"))
        return F.when(at["next"] < shards, further).otherwise(at)

    start = F.struct(F.lit(0).cast("long").alias("shard"), F.lit(0).cast("long").alias("next"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(JUMPS)), start, jump)


def shard_rows(docs: DataFrame, shards: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: doc_id, size, text_crc32, shard, slot and grown_shard.

    ``size`` is the text's UTF-8 bytes plus one and ``text_crc32`` its checksum; a null
    text counts as empty. ``slot`` numbers the rows of a shard from 0 without gaps, and
    ``grown_shard`` is the row's shard if there were one more. Rows with the same key,
    repeated rows too, share a shard and have slots of their own; a null key is a key.
    An empty table gives an empty one. Other columns play no part.
    """
    body = F.encode(F.coalesce(F.col(text), F.lit("")), "UTF-8")
    # Slots need the rows twice. Written once, without their texts, they keep their numbers if executors come or go.
    rows, _ = write_stage(numbered(docs, doc_id=F.col(key), size=F.octet_length(body).cast("long") + 1, text_crc32=F.crc32(body)), "shard-rows")
    blocks = rows.count() // BLOCK_ROWS + 1
    rows = rows.withColumn("path", jump_path(F.col("doc_id"), shards)).select(
        "*", F.col("path.shard").cast("int").alias("shard"), F.pmod(F.xxhash64("_row"), F.lit(blocks)).alias("block"),
        F.when(F.col("path.next") == shards, F.lit(shards)).otherwise(F.col("path.shard")).cast("int").alias("grown_shard"),
    )
    earlier = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = rows.groupBy("shard", "block").count().select(
        "shard", "block", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before")
    )
    place = F.row_number().over(Window.partitionBy("shard", "block").orderBy("_row")) - 1
    return rows.withColumn("place", place).join(before, ["shard", "block"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("place")).alias("slot"), "grown_shard"
    )
