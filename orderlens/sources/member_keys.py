"""Lasting number keys for members of a dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.sources.keyed_table import read_latest, replace_latest

KEY_SCHEMA = T.StructType([T.StructField("member", T.StringType()), T.StructField("key", T.LongType())])
# New members are numbered within this many groups at once.
GROUPS = 1024


def number_members(spark: SparkSession, members: DataFrame, path: str) -> DataFrame:
    """``member`` and ``key`` of every id ever passed for the table at ``path``.

    ``members`` has one column of ids; NULLs get no key.  Known ids keep their
    keys and new ones follow the highest key in use, without gaps.  A run that
    stops changes nothing.  Ids are spread over groups by hash and numbered
    there in order; the groups' sizes then give where each one's keys begin,
    so no task sorts all ids.
    """
    known = read_latest(spark, path, KEY_SCHEMA)
    new = members.toDF("member").where("member is not null").distinct().join(known, "member", "left_anti")
    placed = new.withColumn("group", F.pmod(F.xxhash64("member"), F.lit(GROUPS))).withColumn(
        "place", F.row_number().over(Window.partitionBy("group").orderBy("member")))
    sizes = {row["group"]: row["count"] for row in placed.groupBy("group").count().collect()}
    if not sizes:
        return known
    highest = known.agg(F.max("key")).first()[0] or 0
    begins = []
    for group, size in sorted(sizes.items()):
        begins.append((group, highest))
        highest += size
    begin = spark.createDataFrame(begins, "group long, begin long")
    numbered = placed.join(F.broadcast(begin), "group").select("member", (F.col("begin") + F.col("place")).alias("key"))
    replace_latest(known.union(numbered), path)
    return read_latest(spark, path, KEY_SCHEMA)
