"""Exact rank counts and quintile scores without sorting all rows in one task.

A plain ``rank() OVER (ORDER BY v)`` moves every row into one task.  Here
rows are first collapsed to a histogram of distinct values, so a value shared
by a third of all rows is one row.  Spark deals the histogram out by value
ranges, each range gets a running count of its own, and the totals of the
ranges, one row each, supply the offsets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.session import ensure_checkpoint_dir


def rank_counts(df: DataFrame, value: str) -> DataFrame:
    """``value, below, above, total`` for every distinct non-NULL value of ``df[value]``.

    ``below`` (``above``) counts the rows of ``df`` whose value is strictly
    smaller (larger); ``total`` counts all rows with a non-NULL value.
    """
    ensure_checkpoint_dir(df.sparkSession)
    # the ranges are sampled, so they are written down before two steps rely on them
    histogram = (df.where(F.col(value).isNotNull()).groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
                 .repartitionByRange(value).withColumn("_range", F.spark_partition_id()).checkpoint())
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (histogram.groupBy("_range").agg(F.sum("_n").alias("_size"))
               .select("_range", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"),
                       F.sum("_size").over(Window.partitionBy()).alias("total")))
    inside = Window.partitionBy("_range").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    below = F.col("_offset") + F.coalesce("_smaller", F.lit(0))
    return (histogram.withColumn("_smaller", F.sum("_n").over(inside)).join(offsets, "_range")
            .select(value, below.alias("below"), (F.col("total") - below - F.col("_n")).alias("above"), "total"))


def quintile_score(df: DataFrame, value: str, worse_is_larger: bool = False) -> Column:
    """Score of ``df[value]`` from 1 (worst) to 5: ``1 + floor(5 * worse / total)``.

    ``worse`` counts the rows with a strictly worse value, so equal values
    share a score.  Scores rise with the value (or fall, if larger is worse),
    so the value where each score begins decides it: five values at most
    reach the driver, and no row is joined to its rank.
    """
    worse = F.col("above" if worse_is_larger else "below")
    score = (1 + F.floor(5 * worse / F.col("total"))).cast("int")
    first = F.max(value) if worse_is_larger else F.min(value)
    starts = rank_counts(df, value).groupBy(score.alias("score")).agg(first.alias("start")).collect()
    result = F.lit(None).cast("int")
    for row in sorted(starts, key=lambda row: row["score"]):
        reached = F.col(value) <= F.lit(row["start"]) if worse_is_larger else F.col(value) >= F.lit(row["start"])
        result = F.when(reached, F.lit(row["score"])).otherwise(result)
    return result
