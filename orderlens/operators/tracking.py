"""Where every order stands: the tracking dataset, the overdue worklist and the backlog's history.

All three work on distinct orders and lines, so re-sent copies count once.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions import as_of_date, count_where, day, days_between, midnight
from orderlens.operators.delivery import distinct_orders
from orderlens.operators.enrich import late_to_carrier
from orderlens.operators.sellers import distinct_lines

CLOSED = ("delivered", "canceled", "unavailable")


def _value() -> Column:
    return F.sum(F.col("price") + F.col("freight_value"))


def order_tracking(orders: DataFrame, items: DataFrame, customers: DataFrame, reviews: DataFrame) -> DataFrame:
    """One row per order with its person, value, missed deadlines and mean review score.

    Lines and reviews are aggregated per order before they join it, all on
    ``order_id``.  Orders without lines have value 0; unknown accounts,
    missing deliveries and missing reviews give NULL.
    """
    one = distinct_orders(orders, "customer_id", "order_status", "order_delivered_carrier_date",
                          "order_delivered_customer_date", "order_estimated_delivery_date")
    lines = (distinct_lines(items, "price", "freight_value", "shipping_limit_date")
             .join(one.select("order_id", "order_delivered_carrier_date"), "order_id")
             .groupBy("order_id")
             .agg(F.count(F.lit(1)).alias("lines"), _value().alias("value"),
                  count_where(late_to_carrier()).alias("late")))
    scores = reviews.groupBy("order_id").agg(F.avg("review_score").alias("avg_review_score"))
    accounts = customers.select("customer_id", "customer_unique_id", "customer_state")
    return (one.join(lines, "order_id", "left").join(scores, "order_id", "left")
            .join(accounts, "customer_id", "left")
            .select("order_id", "order_status", "customer_unique_id", "customer_state",
                    F.coalesce("lines", F.lit(0)).alias("line_count"),
                    F.coalesce(F.col("value").cast("double"), F.lit(0.0)).alias("order_value"),
                    F.coalesce("late", F.lit(0)).alias("late_lines"),
                    days_between("order_delivered_customer_date", "order_estimated_delivery_date").alias("days_late"),
                    "avg_review_score"))


def overdue_open_orders(orders: DataFrame, items: DataFrame, as_of: _dt.date | str | None = None) -> DataFrame:
    """Orders under way after their estimated delivery day, with days overdue, stage and value.

    ``as_of`` defaults to the day of the latest purchase.  An order is under
    way while it has no delivery date and its status is none of :data:`CLOSED`.
    """
    today = (as_of_date(as_of) if as_of is not None
             else orders.agg(day(F.max("order_purchase_timestamp")).alias("day")).scalar())
    overdue = F.datediff(today, day("order_estimated_delivery_date"))
    under_way = orders.where(F.col("order_delivered_customer_date").isNull() & ~F.col("order_status").isin(*CLOSED))
    late = distinct_orders(under_way.withColumn("days_overdue", overdue).where("days_overdue > 0"),
                           "customer_id", "order_status", "order_approved_at", "order_delivered_carrier_date",
                           "days_overdue")
    value = distinct_lines(items, "price", "freight_value").groupBy("order_id").agg(_value().alias("value"))
    stage = (F.when(F.col("order_delivered_carrier_date").isNotNull(), "with_carrier")
             .when(F.col("order_approved_at").isNotNull(), "approved").otherwise("purchased"))
    return late.join(value, "order_id", "left").select(
        "order_id", "customer_id", "order_status", stage.alias("stage"), "days_overdue",
        F.coalesce(F.col("value").cast("double"), F.lit(0.0)).alias("order_value"))


def open_orders_by_day(orders: DataFrame) -> DataFrame:
    """For each day from the first to the last purchase, orders under way and those of them overdue.

    An order is open from its purchase day until the day before its delivery,
    and overdue from the day after the estimated one.  Closed orders without
    a delivery date are left out, as nobody knows when they ended.  Each
    order adds 1 on the day a state begins and takes 1 away when it ends, so
    only daily sums, one row per calendar day, reach the running total.
    """
    one = distinct_orders(orders, "order_status", "order_purchase_timestamp", "order_delivered_customer_date",
                          "order_estimated_delivery_date")
    known = one.where(F.col("order_delivered_customer_date").isNotNull() | ~F.col("order_status").isin(*CLOSED)).select(
        day("order_purchase_timestamp").alias("bought"), day("order_delivered_customer_date").alias("ended"),
        F.date_add(day("order_estimated_delivery_date"), 1).alias("due"))
    overdue = F.when(F.col("due").isNotNull(), F.greatest("bought", "due"))

    def change(at: Column, opened: int, late: int) -> Column:
        return F.struct(at.alias("day"), F.lit(opened).alias("opened"), F.lit(late).alias("late"))

    lasting = F.col("ended").isNull() | (F.col("ended") > F.col("bought"))
    late = overdue.isNotNull() & (F.col("ended").isNull() | (F.col("ended") > overdue))
    changes = (known.where(lasting).select(F.explode(F.array(
        change(F.col("bought"), 1, 0), change(F.col("ended"), -1, 0),
        change(F.when(late, overdue), 0, 1), change(F.when(late, F.col("ended")), 0, -1))).alias("change"))
        .select("change.*").where("day is not null")
        .groupBy("day").agg(F.sum("opened").alias("opened"), F.sum("late").alias("late")))
    span = orders.agg(day(F.min("order_purchase_timestamp")).alias("first"),
                      day(F.max("order_purchase_timestamp")).alias("last"))
    days = span.select(F.explode(F.sequence("first", "last")).alias("day"))
    until = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.join(changes, "day", "left").select(
        "day", F.coalesce(F.sum("opened").over(until), F.lit(0)).alias("open_orders"),
        F.coalesce(F.sum("late").over(until), F.lit(0)).alias("overdue_orders"))


def missed_deliveries(orders: DataFrame) -> DataFrame:
    """Orders not delivered by the end of their estimated day, with the day after it and the stage reached by then.

    Canceled and unavailable orders are left out, and so are delivered ones
    without a delivery date.
    """
    due = day("order_estimated_delivery_date")
    over = midnight(F.date_add(due, 1))
    out = F.col("order_status").isin("canceled", "unavailable") | (
        (F.col("order_status") == "delivered") & F.col("order_delivered_customer_date").isNull())
    missed = F.coalesce(F.col("order_delivered_customer_date") >= over, F.lit(True))
    stage = (F.when(F.col("order_delivered_carrier_date") < over, "with_carrier")
             .when(F.col("order_approved_at") < over, "approved").otherwise("purchased"))
    return orders.where(due.isNotNull() & missed & ~F.coalesce(out, F.lit(False))).select(
        "order_id", "customer_id", F.date_add(due, 1).alias("alert_date"), stage.alias("stage"))
