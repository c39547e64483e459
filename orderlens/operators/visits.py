"""Visits: a user's activity events grouped by the time between them."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.functions import day

GAP = _dt.timedelta(minutes=30)

EVENT_SCHEMA = T.StructType([T.StructField("event_id", T.LongType()), T.StructField("ts", T.TimestampNTZType()),
                             T.StructField("user_id", T.LongType()), T.StructField("event_type", T.StringType())])

SESSION_SCHEMA = T.StructType([T.StructField("user_id", T.LongType()), T.StructField("session_start", T.TimestampNTZType()),
                               T.StructField("session_end", T.TimestampNTZType()), T.StructField("event_count", T.LongType()),
                               T.StructField("purchase_count", T.LongType())])


def activity_sessions(events: DataFrame, gap: _dt.timedelta = GAP) -> DataFrame:
    """One row per visit: a user's events of which each follows the one before by at most ``gap``.

    ``event_count`` and ``purchase_count`` count distinct event ids, so
    repeated rows change nothing.  Rows without a user or a time are ignored.

    Moments are compared within their day, and only a day's first moment
    looks back to the last one before, so a user with very many events is
    spread over days.
    """
    known = events.where("user_id is not null and ts is not null")
    moments = known.select("user_id", "ts").distinct().withColumn("day", day("ts"))
    in_day = Window.partitionBy("user_id", "day").orderBy("ts")
    by_day = Window.partitionBy("user_id").orderBy("day")
    days = moments.groupBy("user_id", "day").agg(F.max("ts").alias("last"))
    moments = (moments.withColumn("before", F.lag("ts").over(in_day))
               .join(days.withColumn("carried", F.lag("last").over(by_day)), ["user_id", "day"])
               .withColumn("before", F.coalesce("before", "carried"))
               .withColumn("start", F.when(F.col("before").isNull() | (F.col("ts") - F.col("before") > F.lit(gap)), F.col("ts"))))
    # a visit may begin on an earlier day than its event
    begun = moments.groupBy("user_id", "day").agg(F.max("start").alias("start")).withColumn(
        "earlier", F.max("start").over(by_day.rowsBetween(Window.unboundedPreceding, -1)))
    starts = (moments.withColumn("own", F.max("start").over(in_day)).join(begun.drop("start"), ["user_id", "day"])
              .select("user_id", "ts", F.coalesce("own", "earlier").alias("session_start")))
    one_each = known.join(starts, ["user_id", "ts"]).groupBy("user_id", "session_start", "event_id").agg(
        F.max("ts").alias("ts"), F.max(F.coalesce(F.col("event_type") == "purchase", F.lit(False)).cast("int")).alias("purchase"))
    return one_each.groupBy("user_id", "session_start").agg(
        F.max("ts").alias("session_end"), F.count("event_id").alias("event_count"), F.sum("purchase").alias("purchase_count"))
