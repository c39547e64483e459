"""Sellers that go on selling while earlier customers wait for overdue orders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions import day
from orderlens.operators.delivery import distinct_orders

SELLER_DAY = ["seller_id", "sale_day"]


def seller_late_orders_at_sale(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Per order and seller: the seller's earlier orders that were overdue at its purchase, and the longest delay.

    An order is overdue from the day after its estimated day until it is
    delivered; canceled and unavailable orders never are, nor are delivered
    ones without a date.

    An overdue order counts for all sales of the days it is overdue
    throughout, and on its last day for those before the delivery.  So sales
    meet sums per seller and day, never other orders one by one, and a large
    seller is spread over its days.
    """
    bought, delivered = F.col("order_purchase_timestamp"), F.col("order_delivered_customer_date")
    estimated = day("order_estimated_delivery_date")
    sales = items.select("order_id", "seller_id").distinct().join(distinct_orders(
        orders, "order_status", "order_purchase_timestamp", "order_delivered_customer_date",
        "order_estimated_delivery_date"), "order_id").withColumn("sale_day", day(bought))
    closed = F.col("order_status").isin("canceled", "unavailable") | (
        (F.col("order_status") == "delivered") & delivered.isNull())
    late = (sales.where(~F.coalesce(closed, F.lit(False)))
            .select("seller_id", bought.alias("bought"), delivered.alias("delivered"), estimated.alias("estimated"),
                    F.greatest(F.date_add(estimated, 1), F.date_add(day(bought), 1)).alias("from_day"),
                    day(delivered).alias("last_day"))
            .where("estimated is not null"))

    # overdue all day long: on each day before that of the delivery, or on all days to come
    whole = late.where("last_day > from_day").select(
        "seller_id", F.explode(F.sequence("from_day", F.date_sub("last_day", 1))).alias("sale_day"),
        F.lit(1).alias("some"), F.col("estimated").alias("first"), F.lit(0).alias("open"), F.lit(None).cast("date").alias("open_first"))
    for_good = late.where("delivered is null").select(
        "seller_id", F.col("from_day").alias("sale_day"), F.lit(0), F.lit(None).cast("date"), F.lit(1), "estimated")
    asked = sales.select(*SELLER_DAY, F.lit(0), F.lit(None).cast("date"), F.lit(0), F.lit(None).cast("date")).distinct()
    so_far = Window.partitionBy("seller_id").orderBy("sale_day").rowsBetween(Window.unboundedPreceding, 0)
    days = (whole.union(for_good).union(asked).groupBy(*SELLER_DAY)
            .agg(F.sum("some").alias("some"), F.min("first").alias("first"), F.sum("open").alias("open"),
                 F.min("open_first").alias("open_first"))
            .select(*SELLER_DAY, (F.col("some") + F.sum("open").over(so_far)).alias("day_orders"),
                    F.least("first", F.min("open_first").over(so_far)).alias("day_first")))

    # overdue on the day of the delivery, for sales before it; at one moment the delivery comes first
    nothing = F.lit(None)
    ends = late.where("last_day >= from_day").select(
        nothing.cast("string").alias("order_id"), "seller_id", F.col("last_day").alias("sale_day"),
        F.col("delivered").alias("order_purchase_timestamp"), "estimated", F.lit(0).alias("is_sale"))
    later = Window.partitionBy(*SELLER_DAY).orderBy("order_purchase_timestamp", "is_sale").rowsBetween(1, Window.unboundedFollowing)
    on_last_day = (ends.union(sales.select("order_id", *SELLER_DAY, bought, nothing.cast("date"), F.lit(1)))
                   .withColumn("end_orders", F.count("estimated").over(later))
                   .withColumn("end_first", F.min("estimated").over(later)).where("is_sale = 1"))

    # bought after the estimated day already: overdue within the day of the purchase
    at_once = late.where("to_date(bought) > estimated").select(
        "seller_id", day("bought").alias("sale_day"), "bought", "delivered", "estimated")
    first_day = (sales.select("order_id", *SELLER_DAY, bought).join(at_once, SELLER_DAY)
                 .where((F.col("bought") < bought) & (F.col("delivered").isNull() | (F.col("delivered") > bought)))
                 .groupBy("order_id", "seller_id").agg(F.count(F.lit(1)).alias("new_orders"), F.min("estimated").alias("new_first")))

    def or_none(name: str) -> Column:
        return F.coalesce(F.col(name), F.lit(0))

    first = F.least("day_first", "end_first", "new_first")
    return on_last_day.join(days, SELLER_DAY).join(first_day, ["order_id", "seller_id"], "left").select(
        "order_id", "seller_id", "order_purchase_timestamp",
        (F.col("day_orders") + F.col("end_orders") + or_none("new_orders")).cast("long").alias("late_orders"),
        F.datediff("sale_day", first).alias("longest_days_late"))
