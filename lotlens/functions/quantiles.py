"""Distributed percentiles that never gather a whole column into one task.

``exact_percentiles`` returns the smallest value ``p`` with at least a share ``q``
of the values ``<= p`` (a discrete percentile, never interpolated). Spark's own
``percentile_disc`` buffers every value of the group in one task; at billions of
lots that does not fit. Instead:

1. a Greenwald-Khanna sketch (``percentile_approx``, rank error at most
   ``n / accuracy``) brackets each answer between two candidate values;
2. one aggregate counts the values below each bracket exactly;
3. only the distinct values inside a bracket (at most about ``4 n / accuracy`` of
   them) are counted and scanned in order for the exact crossing rank.

Every intermediate is a one-row aggregate or a bracket bounded by the sketch's
accuracy, so nothing grows with the data beyond that bound.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_ACCURACY = 10_000


def _needed_rank(q: float) -> tuple[int, int]:
    """``q`` as an exact fraction ``num / den`` so ``ceil(q * n)`` is computed in integers."""
    frac = Fraction(str(q))
    return frac.numerator, frac.denominator


def exact_percentiles(values: DataFrame, column: str, fractions: list[float], names: list[str],
                      accuracy: int = DEFAULT_ACCURACY, group: list[str] | None = None) -> DataFrame:
    """``names[i]`` = exact discrete percentile ``fractions[i]`` of ``column``.

    One row overall, or one row per ``group`` (for example per house). NULL values
    are ignored; without a group, all results are NULL when no value is present.
    The values are read twice: once for the sketch, once for the exact counts.
    """
    group = list(group or [])
    vals = values.select(*group, F.col(column).alias("v")).where(F.col("v").isNotNull())
    margin = 3.0 / accuracy
    probes = []
    for q in fractions:
        probes += [max(0.0, q - margin), min(1.0, q + margin)]
    sketch = vals.groupBy(*group).agg(F.count("*").alias("n"), F.percentile_approx("v", probes, accuracy).alias("b"))
    ranks = []
    for q in fractions:
        num, den = _needed_rank(q)
        # Smallest rank k with k >= q * n, in integer arithmetic.
        ranks.append(F.call_function("div", F.col("n") * num + (den - 1), F.lit(den)))
    bounds = sketch.select(
        *group,
        F.array(*[
            F.struct(F.lit(i).alias("i"), F.col("b")[2 * i].alias("lo"), F.col("b")[2 * i + 1].alias("hi"), k.alias("k"))
            for i, k in enumerate(ranks)
        ]).alias("probes"),
    )
    # One row overall, or one per group: the group count bounds its size.
    joined = vals.join(F.broadcast(bounds), group) if group else vals.crossJoin(F.broadcast(bounds))
    # Per probe: every value below the bracket folds into one "below" row; values
    # inside the bracket keep their own rows; values above it are dropped.
    per_probe = joined.select(*group, "v", F.explode("probes").alias("p"))
    per_probe = per_probe.where(F.col("v") <= F.col("p.hi")).select(
        *group,
        F.col("p.i").alias("i"),
        F.col("p.k").alias("k"),
        (F.col("v") < F.col("p.lo")).alias("below"),
        F.when(F.col("v") >= F.col("p.lo"), F.col("v")).alias("v"),
    )
    counts = per_probe.groupBy(*group, "i", "k", "below", "v").agg(F.count("*").alias("c"))
    order = Window.partitionBy(*group, "i").orderBy(F.col("below").desc(), F.col("v").asc()).rowsBetween(
        Window.unboundedPreceding, 0
    )
    crossing = (
        counts.withColumn("cum", F.sum("c").over(order))
        .where(~F.col("below") & (F.col("cum") >= F.col("k")))
        .groupBy(*group, "i")
        .agg(F.min("v").alias("v"))
    )
    entries = F.map_from_entries(F.collect_list(F.struct("i", "v"))).alias("m")
    row = crossing.groupBy(*group).agg(entries) if group else crossing.agg(entries)
    return row.select(*group, *[F.try_element_at("m", F.lit(i)).alias(name) for i, name in enumerate(names)])


def approx_percentiles(values: DataFrame, column: str, fractions: list[float], names: list[str],
                       accuracy: int = DEFAULT_ACCURACY, group: list[str] | None = None) -> DataFrame:
    """Sketch-based percentiles (overall or per group); each is an observed value within ``n / accuracy`` ranks."""
    group = list(group or [])
    agg = values.groupBy(*group).agg(F.percentile_approx(column, list(fractions), accuracy).alias("_p"))
    return agg.select(*group, *[F.col("_p")[i].alias(n) for i, n in enumerate(names)])
