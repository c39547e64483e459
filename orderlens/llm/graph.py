"""Connected components of a graph given as pairs of nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.store import saved

# A hub's links are spread over this many join keys.
SALTS = 16


def _with_lowest(links: DataFrame) -> DataFrame:
    """Links ``(u, v)`` with the smallest ``v`` of each ``u`` as ``low``."""
    links = links.withColumn("salt", F.pmod(F.hash("v"), F.lit(SALTS)))
    lowest = links.groupBy("u", "salt").agg(F.min("v").alias("low"))
    return links.join(lowest.withColumn("low", F.min("low").over(Window.partitionBy("u"))), ["u", "salt"])


def components(pairs: DataFrame) -> DataFrame:
    """The component of every node in ``pairs`` (columns ``a`` and ``b``, of one integer type).

    Returns ``node`` and ``component``, the component's smallest node; nodes
    without a link to another node are left out.  Each step links every
    node's larger neighbours to the smallest one and then every node to its
    smallest neighbour, until the links are stars and no longer change; the
    number of steps grows with the logarithm of the number of nodes.
    """
    links = pairs.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    links, before = saved(links.distinct(), "components"), None
    while True:
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == before or not state[0]:
            return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                links.select("v", "v").distinct())
        before = state
        both = links.union(links.select("v", "u"))
        large = (_with_lowest(both).where("v > u")
                 .select(F.col("v").alias("u"), F.least("u", "low").alias("v")).distinct())
        small = _with_lowest(large)
        links = saved(small.select("u", F.col("low").alias("v")).union(
            small.where("v > low").select("v", "low")).distinct(), "components")
