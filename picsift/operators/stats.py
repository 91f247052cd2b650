"""Exact order statistics and grand totals without funnelling data into one task.

``percentile`` collects every value of a group into one buffer, which fails
when a group holds a large share of a big table.  :func:`exact_percentiles`
instead counts values per group (a map-side combined aggregate), locates the
bucket of a fine log-scale histogram that holds each wanted rank, and sorts
only the values of that bucket.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Histogram resolution: buckets per doubling of the value.
BUCKETS_PER_OCTAVE = 256


def log_bucket(value: Column) -> Column:
    """Monotone bucket id of an integer value: about 0.3% wide, negatives below zero."""
    v = value.cast("double")
    pos = F.floor(F.log2(v + 1) * BUCKETS_PER_OCTAVE)
    neg = -F.floor(F.log2(-v + 1) * BUCKETS_PER_OCTAVE) - 1
    return F.when(v >= 0, pos).otherwise(neg).cast("long")


def exact_percentiles(
    df: DataFrame, groups: Sequence[str], value: str, quantiles: Mapping[str, str | float]
) -> DataFrame:
    """Nearest-rank percentiles per group: the least v with at least q*n values <= v.

    Returns ``groups``, ``n`` and one column per entry of ``quantiles``
    (name -> q).  q is read as an exact decimal fraction, so q*n has no
    rounding error.  Rows with a null value are ignored.
    """
    g = list(groups)
    vals = df.where(F.col(value).isNotNull()).select(*g, F.col(value).alias("v"))
    per_value = vals.groupBy(*g, "v").agg(F.count("*").alias("c")).withColumn("b", log_bucket(F.col("v")))
    per_bucket = per_value.groupBy(*g, "b").agg(F.sum("c").alias("c"))
    running = Window.partitionBy(*g).orderBy("b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    per_bucket = per_bucket.withColumn("cum", F.sum("c").over(running)).withColumn(
        "n", F.sum("c").over(Window.partitionBy(*g))
    )
    wanted = F.array(*[
        F.struct(F.lit(name).alias("q"), F.lit(Fraction(str(q)).numerator).cast("long").alias("num"),
                 F.lit(Fraction(str(q)).denominator).cast("long").alias("den"))
        for name, q in quantiles.items()
    ])
    ranks = per_bucket.withColumn("want", F.explode(wanted)).select(
        *g, "b", "n", F.col("want.q").alias("q"), (F.col("cum") - F.col("c")).alias("before"), "cum",
        # the rank ceil(q*n), in exact integer arithmetic
        F.expr("(n * want.num + want.den - 1) div want.den").alias("r"),
    )
    targets = ranks.where((F.col("before") < F.col("r")) & (F.col("r") <= F.col("cum"))).drop("cum")
    inside = per_value.join(targets, g + ["b"])
    within = Window.partitionBy(*g, "q").orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    inside = inside.withColumn("cum", F.col("before") + F.sum("c").over(within)).where(F.col("cum") >= F.col("r"))
    picked = inside.groupBy(*g, "q").agg(F.min("v").alias("v"), F.first("n").alias("n"))
    return picked.groupBy(*g).agg(
        F.first("n").alias("n"),
        *[F.max(F.when(F.col("q") == name, F.col("v"))).alias(name) for name in quantiles],
    )


def with_grand_total(df: DataFrame, column: str, name: str) -> DataFrame:
    """Add the sum of ``column`` over all rows as ``name``.

    The total is a one-row aggregate joined on a constant key, so Spark
    broadcasts exactly one row and ``df`` is never gathered in one task.
    """
    total = df.agg(F.sum(column).alias(name)).withColumn("_k", F.lit(1))
    return df.withColumn("_k", F.lit(1)).join(F.broadcast(total), "_k").drop("_k")
