"""Helpers that shape physical plans: one-row broadcasts and lineage cuts.

Dimension tables are not hinted: Spark broadcasts a side only when its measured
size is under ``spark.sql.autoBroadcastJoinThreshold`` (and adaptive execution
re-checks that at run time), so a dimension that grows falls back to a shuffle
join on its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def one_row(df: DataFrame) -> DataFrame:
    """Mark a global aggregate (always exactly one row) for broadcast."""
    return F.broadcast(df)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    A session on one machine (``local[...]``) that names none gets a private folder.
    On a cluster a folder of one machine would be invisible to the others, so an
    unset folder is an error there.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    sc = spark.sparkContext
    existing = sc.getCheckpointDir()
    if existing:
        return existing
    if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="lotlens-ckpt-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared checkpoint folder for intermediate tables."""
    return "/".join([checkpoint_root(spark).rstrip("/"), *parts])


def write_stage(df: DataFrame, name: str = "stage") -> tuple[DataFrame, str]:
    """``df`` written as Parquet to a fresh folder under the checkpoint folder, and that folder."""
    path = scratch_path(df.sparkSession, "stages", f"{name}-{uuid.uuid4().hex}")
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path), path


def drop_stage(spark: SparkSession, path: str) -> None:
    """Delete a folder that ``write_stage`` made in this run and that no plan needs any more."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def cut_lineage(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    Later plans start from the written files: lost executors recompute from them
    instead of from the whole upstream chain, and reads get column pruning and
    filter pushdown. Each call writes a fresh folder, so concurrent runs never
    overwrite each other.
    """
    return write_stage(df, name)[0]
