"""Tables in Spark's catalogue: replaced as a whole, described, and with the rows of a key kept together."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotlens.functions.plan import scratch_path
from lotlens.sources.store import new_version_name

#: Rows of one key that a task may read by itself, however small its share of the table is.
BUSY_KEY_ROWS = 1_000_000


def publish(df: DataFrame, name: str, description: str, together: list[str] | None = None) -> DataFrame:
    """Write ``df`` as the catalogue table ``name``, replacing any earlier one, and return it as stored.

    Each call writes a fresh folder, so whoever reads the replaced table can go on. With
    ``together``, rows with the same values in these columns lie side by side in one file; Spark
    splits a key with very many rows over several files and packs small ones into one.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "tables", name, new_version_name())
    if together:
        df = df.hint("rebalance", *together).sortWithinPartitions(*together)
    df.write.mode("overwrite").option("path", path).saveAsTable(name)
    text = description.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"COMMENT ON TABLE {name} IS '{text}'")
    return spark.read.schema(df.schema).parquet(path)


def description(spark: SparkSession, name: str) -> str | None:
    """What the catalogue says about a table."""
    return spark.catalog.getTable(name).description


def bucketed(df: DataFrame, key: str, busy: int = BUSY_KEY_ROWS) -> DataFrame:
    """``df`` written in buckets of ``key``, so that later joins and groupings by it need no shuffle.

    There are as many buckets as shuffle partitions, and one task reads a bucket. If a single key
    has more than ``busy`` rows and more than an average bucket, the files are read as a plain table
    instead: its rows then spread over tasks, and adaptive execution can split the joins.
    """
    spark = df.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    name = f"by_{key}_{uuid.uuid4().hex}"
    path = scratch_path(spark, "stages", name)
    # Spark splits the rows of a busy key over several tasks, each with its own file of the bucket.
    df.hint("rebalance", key).write.bucketBy(buckets, key).sortBy(key).option("path", path).saveAsTable(name)
    stored = spark.table(name)
    # The catalogue forgets the name; the files stay for those who read them.
    spark.sql(f"DROP TABLE {name}")
    plain = spark.read.schema(df.schema).parquet(path)
    rows, largest = plain.groupBy(key).count().agg(F.sum("count"), F.max("count")).first()
    return plain if (largest or 0) > max(busy, (rows or 0) // buckets) else stored
