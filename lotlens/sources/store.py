"""Versioned table store: tables are replaced by writing a new version, never by deleting.

A table lives in a folder; each write adds ``<table>/<version>/`` and readers take
the newest complete version (one with Spark's ``_SUCCESS`` marker). Nothing is
removed, so a reader never sees a half-written table, a failed write leaves the
previous version in place, and old versions can be pruned by the storage's own
retention policy.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def files(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """Path, size and time of change of a file or of all files in a folder."""
    fs, hpath = _fs(spark, path)
    found, listed = [], fs.listFiles(hpath, True)
    while listed.hasNext():
        status = listed.next()
        found.append((status.getPath().toString(), status.getLen(), status.getModificationTime()))
    return sorted(found)


def new_version_name() -> str:
    """Sortable by time, unique across concurrent writers."""
    return f"v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def write_version(df: DataFrame, table_dir: str, cluster_by: list[str] | None = None) -> str:
    """Write ``df`` as a new version of the table and return the version's path.

    With ``cluster_by``, each file holds one range of these columns, in order, so a lookup
    opens few files. Rows of one busy key are spread over neighbouring files by a hash.
    """
    path = f"{table_dir.rstrip('/')}/{new_version_name()}"
    if cluster_by:
        df = df.repartitionByRange(*cluster_by, F.xxhash64(*df.columns)).sortWithinPartitions(*cluster_by)
    df.write.mode("errorifexists").parquet(path)
    return path


def latest_version(spark: SparkSession, table_dir: str) -> str | None:
    fs, hpath = _fs(spark, table_dir)
    if not fs.exists(hpath):
        return None
    jvm = spark.sparkContext._jvm
    names = sorted(
        (st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory()),
        reverse=True,
    )
    for name in names:
        if name.startswith("v") and fs.exists(jvm.org.apache.hadoop.fs.Path(f"{table_dir.rstrip('/')}/{name}/_SUCCESS")):
            return f"{table_dir.rstrip('/')}/{name}"
    return None


def read_latest(spark: SparkSession, table_dir: str) -> DataFrame:
    path = latest_version(spark, table_dir)
    if path is None:
        raise FileNotFoundError(f"no complete version under {table_dir}")
    return spark.read.parquet(path)


def write_partition_version(df: DataFrame, table_dir: str, partition: str, value: str) -> str:
    """Write ``df`` as a new version of one partition (``<table>/<partition>=<value>/<version>``)."""
    return write_version(df, f"{table_dir.rstrip('/')}/{partition}={value}")


def read_partitions_latest(spark: SparkSession, table_dir: str, partition: str) -> DataFrame | None:
    """The latest complete version of every partition of a table, as one DataFrame."""
    fs, hpath = _fs(spark, table_dir)
    if not fs.exists(hpath):
        return None
    prefix = f"{partition}="
    paths = []
    for st in fs.listStatus(hpath):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith(prefix):
            latest = latest_version(spark, f"{table_dir.rstrip('/')}/{name}")
            if latest:
                paths.append(latest)
    if not paths:
        return None
    return spark.read.parquet(*paths)
