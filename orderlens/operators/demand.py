"""Weekly demand per product category, and its forecast."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.operators.delivery import distinct_orders
from orderlens.operators.sellers import distinct_lines

# Numbers of past weeks whose mean may serve as forecast.
LOOKBACKS = (1, 2, 4, 8, 13, 26, 52, 104)


def monday(day: _dt.date) -> _dt.date:
    return day - _dt.timedelta(days=day.weekday())


def weekly_lines(items: DataFrame, orders: DataFrame, products: DataFrame, until: _dt.date) -> DataFrame:
    """Distinct order lines per category and week before ``until``; unknown categories form one NULL group.

    Lines are counted per product first, so a popular one takes part in the
    join as one row a week.
    """
    week = F.to_date(F.trunc("order_purchase_timestamp", "week"))
    sold = (distinct_lines(items, "product_id").join(distinct_orders(orders, "order_purchase_timestamp"), "order_id")
            .withColumn("week_start", week).where(F.col("week_start") < F.lit(until))
            .groupBy("product_id", "week_start").agg(F.count(F.lit(1)).alias("line_count")))
    return (sold.join(products.select("product_id", "product_category_name").dropDuplicates(["product_id"]), "product_id", "left")
            .groupBy("product_category_name", "week_start").agg(F.sum("line_count").alias("line_count")))


def forecast_demand(counts: DataFrame, until: _dt.date, weeks: int = 8) -> DataFrame:
    """Forecast the ``weeks`` weeks from ``until`` on, and as a test the ``weeks`` weeks before it.

    ``counts`` holds ``line_count`` per category and ``week_start``.  The
    forecast is a category's mean over its last weeks.  How many weeks that is
    (one of :data:`LOOKBACKS`) is learnt: the number that would have
    forecast earlier stretches of ``weeks`` weeks best, over all categories.
    Either forecast uses only weeks before its first one.
    """
    span, week = _dt.timedelta(weeks=weeks), _dt.timedelta(weeks=1)
    starts = {"test": until - span, "future": until}
    first = counts.agg(F.min("week_start")).first()[0] or until
    every = F.explode(F.sequence(F.lit(min(first, starts["test"])), F.lit(until + span - week), F.expr("interval 7 days")))
    empty = counts.select("product_category_name").distinct().select("product_category_name", every.alias("week_start"), F.lit(0).alias("line_count"))
    # weeks before the first sale of all say nothing, and those from ``until`` on are not over
    known = F.col("week_start").between(F.lit(first), F.lit(until - week))
    dense = (counts.select(*empty.columns).union(empty).groupBy("product_category_name", "week_start")
             .agg(F.sum("line_count").alias("line_count")).withColumn("line_count", F.when(known, F.col("line_count"))))

    category = Window.partitionBy("product_category_name")
    weekly = category.orderBy("week_start")
    ahead = weekly.rowsBetween(0, weeks - 1)
    means = dense.select("*", F.sum("line_count").over(ahead).alias("next"), F.sum(F.col("line_count") ** 2).over(ahead).alias("next_squares"),
                         *[F.avg("line_count").over(weekly.rowsBetween(-n, -1)).alias(f"mean_{n}") for n in LOOKBACKS]).checkpoint()

    def error(lookback: int, start: _dt.date) -> Column:
        """Summed squared error over all stretches that end before ``start``."""
        mean = F.col(f"mean_{lookback}")
        return F.sum(F.when(F.col("week_start") <= F.lit(start - span),
                            F.col("next_squares") - 2 * mean * F.col("next") + weeks * mean * mean))

    errors = means.agg(*[error(n, start).alias(f"{split}_{n}") for split, start in starts.items() for n in LOOKBACKS]).first()

    def level(split: str) -> Column:
        """The category's mean before the split's first week, over the best number of weeks."""
        best = min(LOOKBACKS, key=lambda n: (errors[f"{split}_{n}"] or 0.0, -n))
        return F.max(F.when(F.col("week_start") == F.lit(starts[split]), F.col(f"mean_{best}"))).over(category)

    test = F.col("week_start") < F.lit(until)
    return (means.withColumn("forecast", F.coalesce(F.when(test, level("test")).otherwise(level("future")), F.lit(0.0)))
            .where(F.col("week_start") >= F.lit(starts["test"]))
            .select("product_category_name", "week_start", F.when(test, "test").otherwise("future").alias("split"),
                    F.when(test, F.coalesce("line_count", F.lit(0))).cast("long").alias("line_count"), "forecast"))
