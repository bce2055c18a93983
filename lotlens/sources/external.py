"""Readers and writers for sources outside the Parquet folder.

* The house list as delivered by the back office: a CSV file with a header,
  CRLF line ends, text programme ids, blank house ids and an unnamed note column.
* Operational databases (listing site, back office) read over JDBC, split into
  parallel range reads on a numeric key so no single connection carries a table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

HOUSE_CSV_SCHEMA = T.StructType([
    T.StructField("program_id", T.StringType(), True),
    T.StructField("house_id", T.LongType(), True),
    T.StructField("house_name", T.StringType(), True),
    T.StructField("is_client", T.BooleanType(), True),
    T.StructField("note", T.StringType(), True),
])


def read_house_csv(spark: SparkSession, path: str) -> DataFrame:
    """The house list CSV with a declared schema; blank ids read as NULL, no row rejected.

    Columns are taken by position, so the unnamed fifth header cell does not matter.
    """
    return (
        spark.read.schema(HOUSE_CSV_SCHEMA)
        .option("header", True)
        .option("mode", "PERMISSIVE")
        .option("encoding", "UTF-8")
        .option("ignoreTrailingWhiteSpace", False)
        .option("ignoreLeadingWhiteSpace", False)
        .csv(path)
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Export a table as CSV with a header (for hand-offs to tools outside Spark)."""
    df.write.mode("errorifexists").option("header", True).csv(path)


def read_jdbc_table(spark: SparkSession, url: str, table: str, key: str, lower: int, upper: int,
                    partitions: int, properties: dict[str, str] | None = None) -> DataFrame:
    """Read a database table as ``partitions`` parallel range scans on numeric ``key``.

    Filters and projections applied afterwards are pushed to the database where
    the driver supports it.
    """
    return spark.read.jdbc(
        url, table, column=key, lowerBound=lower, upperBound=upper, numPartitions=partitions,
        properties=dict(properties or {}),
    )
