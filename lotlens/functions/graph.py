"""Connected components of a graph given as a table of edges.

Two steps alternate until nothing changes: every node tells its larger neighbours
the smallest node it knows, then its smaller ones. Distances to the smallest node
of a component halve about each round, so long chains need few rounds. Both steps
are ``min`` aggregates combined before the shuffle and equi-joins that adaptive
execution can split, so a node with a third of all edges is no hot spot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotlens.functions.plan import drop_stage, write_stage


def _tell_larger(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("lo").alias("hi"), F.col("hi").alias("lo")))
    least = both.groupBy("hi").agg(F.min("lo").alias("least")).withColumn("least", F.least("hi", "least"))
    return both.join(least, "hi").where("lo > hi").select(F.col("lo").alias("hi"), F.col("least").alias("lo")).distinct()


def _tell_smaller(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("hi").agg(F.min("lo").alias("least"))
    others = edges.join(least, "hi").where("lo != least").select(F.col("lo").alias("hi"), F.col("least").alias("lo"))
    return others.unionByName(least.withColumnRenamed("least", "lo")).distinct()


def components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """(node, root) for every node with an edge to another one; root is the component's smallest node.

    ``a`` and ``b`` name the columns with the ends of an edge; edges with a null end
    or from a node to itself say nothing and are ignored.
    """
    spark = edges.sparkSession
    current, path = write_stage(
        edges.select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).where(F.col(a) != F.col(b)).distinct(),
        "edges",
    )
    mark = None
    while True:
        new_mark = current.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(20,0)"))).first()
        if new_mark == mark or new_mark[0] == 0:
            return current.select(F.col("hi").alias("node"), F.col("lo").alias("root")).unionByName(
                current.select(F.col("lo").alias("node"), F.col("lo").alias("root")).distinct()
            )
        mark = new_mark
        following, new_path = write_stage(_tell_smaller(_tell_larger(current)), "edges")
        drop_stage(spark, path)
        current, path = following, new_path
