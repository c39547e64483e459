"""Delivery and shipping KPIs.

Durations are whole calendar days between the dates of two timestamps
(:func:`orderlens.functions.days_between`), negative when the events are
out of order, NULL when a date is missing.  Means ignore NULL durations.
Unless a report says it works on distinct orders, every re-sent copy of a
row counts, as an SQL join over the raw tables would count it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions import count_where, day, days_between, percent
from orderlens.operators.enrich import late_to_carrier

DELIVERED = "delivered"

DELAYED_LINE_COLUMNS = [
    "order_id", "seller_id", "shipping_limit_date", "price", "freight_value", "product_id",
    "product_category_name", "customer_id", "order_status", "order_purchase_timestamp",
    "order_delivered_carrier_date", "order_delivered_customer_date",
    "order_estimated_delivery_date",
]


def is_delivered() -> F.Column:
    return F.col("order_status") == F.lit(DELIVERED)


def distinct_orders(orders: DataFrame, *columns: str) -> DataFrame:
    """One row per ``order_id`` (re-sent copies are equal), keeping ``columns``."""
    cols = ["order_id", *[c for c in columns if c != "order_id"]]
    return orders.select(*cols).dropDuplicates(["order_id"])


def delayed_order_lines(items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Order lines handed to the carrier strictly after their shipping deadline.

    "Delayed" means late to the carrier, not to the customer: per line, at
    full timestamp precision, for any order status.  Ties and NULL dates
    are not late, and lines of unknown orders or products drop out.  No
    deduplication: copies multiply rows, and identical rows stay because
    the line number is not projected.

    The lateness test compares a line column with an order column, so
    Catalyst folds it into the lines-to-orders join and pushes
    ``order_delivered_carrier_date IS NOT NULL`` into the orders scan.
    """
    lines = items.select("order_id", "seller_id", "shipping_limit_date", "price",
                         "freight_value", "product_id")
    handed = orders.select("order_id", "customer_id", "order_status",
                           "order_purchase_timestamp", "order_delivered_carrier_date",
                           "order_delivered_customer_date", "order_estimated_delivery_date")
    late = lines.join(handed, "order_id").where(late_to_carrier())
    late = late.join(products.select("product_id", "product_category_name"), "product_id")
    return late.select(*DELAYED_LINE_COLUMNS)


def delayed_lines_by_category(delayed: DataFrame) -> DataFrame:
    """Per product category (NULL is a group): late lines and the distinct orders they belong to."""
    return (delayed.groupBy("product_category_name")
            .agg(F.count(F.lit(1)).alias("late_lines"),
                 F.countDistinct("order_id").alias("late_orders")))


def order_completion_rate(orders: DataFrame) -> DataFrame:
    """Rows, rows with status exactly ``delivered``, and their percentage; one row.

    A single conditional aggregate over one scan.  On empty input both
    counts are 0 and the rate is NULL.
    """
    return (orders.agg(F.count(F.lit(1)).alias("total_count"),
                       count_where(is_delivered()).alias("completed_count"))
            .select("total_count", "completed_count",
                    percent(F.col("completed_count"), F.col("total_count"))
                    .alias("order_completion_rate")))


def avg_shipping_time(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Mean purchase-to-delivery days over the lines of delivered orders; one row.

    Lines weigh in: an order with three lines counts three times, and so
    does each re-sent copy.  Lines are first counted per order (a map-side
    partial aggregate), so the join moves one row per order instead of one
    per line, and the mean is rebuilt exactly from integer sums.
    """
    lines_per_order = items.groupBy("order_id").agg(F.count(F.lit(1)).alias("n"))
    timed = (orders.where(is_delivered())
             .select("order_id", days_between("order_delivered_customer_date",
                                              "order_purchase_timestamp").alias("days")))
    joined = timed.join(lines_per_order, "order_id")
    return joined.agg(
        F.try_divide(F.sum(F.col("days") * F.col("n")).cast("double"),
                     F.sum(F.when(F.col("days").isNotNull(), F.col("n"))).cast("double"))
        .alias("avg_shipping_time"))


def order_fulfillment_time(orders: DataFrame) -> DataFrame:
    """Purchase-to-delivery days for every delivered order row; NULL durations stay."""
    return (orders.where(is_delivered())
            .select("order_id", days_between("order_delivered_customer_date",
                                             "order_purchase_timestamp")
                    .alias("fulfillment_time")))


def avg_fulfillment_time(fulfillment: DataFrame) -> DataFrame:
    """Mean of the non-NULL fulfillment times; one row, NULL when there are none."""
    return fulfillment.agg(F.avg("fulfillment_time").cast("double").alias("avg_fulfillment_time"))


def return_processing_time(reviews: DataFrame, orders: DataFrame, below_score: int = 3) -> DataFrame:
    """Delivery-to-review days for each review scoring below ``below_score``.

    A "return" is a low review, which may precede the delivery, so
    negative values are kept; a NULL delivery gives a NULL duration and
    the row stays.  A review matching two copies of its order gives two rows.
    """
    low = reviews.where(F.col("review_score") < F.lit(below_score)).select(
        "review_id", "order_id", "review_creation_date")
    return (low.join(orders.select("order_id", "order_delivered_customer_date"), "order_id")
            .select("review_id", days_between("review_creation_date",
                                              "order_delivered_customer_date")
                    .alias("return_processing_time")))


def avg_return_processing_time(returns: DataFrame) -> DataFrame:
    """Mean of the non-NULL return processing times; one row."""
    return returns.agg(F.avg("return_processing_time").cast("double")
                       .alias("avg_return_processing_time"))


def supplier_lead_time(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Per seller, mean days from the line's shipping deadline to customer delivery.

    Over the lines of delivered orders, every matching pair counting.  The
    mean is a plain ``avg`` after the join: the partial aggregate runs
    before the shuffle on ``seller_id``, so a seller holding a tenth of all
    lines sends one partial row per task, not its lines.
    """
    delivered = orders.where(is_delivered()).select("order_id", "order_delivered_customer_date")
    pairs = items.select("order_id", "seller_id", "shipping_limit_date").join(delivered, "order_id")
    return (pairs.groupBy("seller_id")
            .agg(F.avg(days_between("order_delivered_customer_date", "shipping_limit_date"))
                 .cast("double").alias("avg_lead_time")))


def orders_late_to_customer(orders: DataFrame) -> DataFrame:
    """Distinct orders delivered on a later calendar day than the estimated one, with days late."""
    late_days = days_between("order_delivered_customer_date", "order_estimated_delivery_date")
    late = orders.where(day("order_delivered_customer_date") > day("order_estimated_delivery_date"))
    return (distinct_orders(late, "customer_id", "order_status", "order_estimated_delivery_date",
                            "order_delivered_customer_date")
            .select("order_id", "customer_id", "order_status", "order_estimated_delivery_date",
                    "order_delivered_customer_date", late_days.alias("days_late")))


def late_to_customer_rate_by_month(orders: DataFrame) -> DataFrame:
    """Per purchase month: delivered orders, those late to the customer, and the late percentage."""
    delivered = orders.where(is_delivered() & F.col("order_delivered_customer_date").isNotNull())
    uniq = distinct_orders(delivered, "order_purchase_timestamp",
                           "order_delivered_customer_date", "order_estimated_delivery_date")
    late = day("order_delivered_customer_date") > day("order_estimated_delivery_date")
    return (uniq.groupBy(F.trunc("order_purchase_timestamp", "month").alias("purchase_month"))
            .agg(F.count(F.lit(1)).alias("delivered_orders"),
                 count_where(late).alias("late_orders"))
            .withColumn("late_rate", percent(F.col("late_orders"), F.col("delivered_orders"))))


def monthly_order_kpis(orders: DataFrame) -> DataFrame:
    """Per purchase month: distinct orders, delivered ones, completion rate, mean delivery days."""
    uniq = distinct_orders(orders, "order_status", "order_purchase_timestamp",
                           "order_delivered_customer_date")
    delivered_days = F.when(is_delivered(), days_between("order_delivered_customer_date",
                                                         "order_purchase_timestamp"))
    return (uniq.groupBy(F.trunc("order_purchase_timestamp", "month").alias("purchase_month"))
            .agg(F.count(F.lit(1)).alias("order_count"),
                 count_where(is_delivered()).alias("delivered_count"),
                 F.avg(delivered_days).cast("double").alias("avg_delivery_days"))
            .select("purchase_month", "order_count", "delivered_count",
                    percent(F.col("delivered_count"), F.col("order_count")).alias("completion_rate"),
                    "avg_delivery_days"))


def review_score_by_delivery_delay(reviews: DataFrame, orders: DataFrame) -> DataFrame:
    """Review count and mean score for orders not delivered, delivered late and on time."""
    uniq = distinct_orders(orders, "order_delivered_customer_date", "order_estimated_delivery_date")
    bucket = (F.when(F.col("order_delivered_customer_date").isNull(), F.lit("not_delivered"))
              .when(day("order_delivered_customer_date") > day("order_estimated_delivery_date"),
                    F.lit("late"))
              .otherwise(F.lit("on_time")))
    scored = reviews.select("order_id", "review_score").join(uniq, "order_id")
    return (scored.groupBy(bucket.alias("delivery_bucket"))
            .agg(F.count(F.lit(1)).alias("review_count"),
                 F.avg("review_score").cast("double").alias("avg_review_score")))


def delivery_estimate_error_by_state(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per customer state: how far deliveries land from the promised day.

    Over distinct delivered orders with a delivery date, grouped by the
    account's own state: order count, mean calendar days from the estimated
    to the actual delivery day (negative when early), orders delivered after
    the estimated day and their percentage.
    """
    delivered = orders.where(is_delivered() & F.col("order_delivered_customer_date").isNotNull())
    uniq = distinct_orders(delivered, "customer_id", "order_delivered_customer_date",
                           "order_estimated_delivery_date")
    timed = uniq.select("customer_id", days_between("order_delivered_customer_date",
                                                    "order_estimated_delivery_date").alias("d"))
    return (timed.join(customers.select("customer_id", "customer_state"), "customer_id")
            .groupBy("customer_state")
            .agg(F.count(F.lit(1)).alias("order_count"),
                 F.avg("d").cast("double").alias("avg_days_after_estimate"),
                 count_where(F.col("d") > 0).alias("late_orders"))
            .withColumn("late_rate", percent(F.col("late_orders"), F.col("order_count"))))
