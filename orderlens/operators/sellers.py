"""Seller KPIs: late shipments, revenue, heavy sellers and lead-time leaders.

One seller may hold a tenth of all lines.  Every per-seller measure here
is an aggregate with a map-side partial step, so the hot seller reaches
the shuffle as one partial row per task.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions import count_where, percent
from orderlens.operators.delivery import distinct_orders
from orderlens.operators.enrich import late_to_carrier


def distinct_lines(items: DataFrame, *columns: str) -> DataFrame:
    """One row per ``(order_id, order_item_id)`` (re-sent copies are equal), keeping ``columns``."""
    keys = ["order_id", "order_item_id"]
    return items.select(*keys, *[c for c in columns if c not in keys]).dropDuplicates(keys)


def seller_late_shipment_rate(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Per seller: distinct lines handed to the carrier, those late, and the late percentage."""
    lines = distinct_lines(items, "seller_id", "shipping_limit_date")
    handed = distinct_orders(orders.where(F.col("order_delivered_carrier_date").isNotNull()),
                             "order_delivered_carrier_date")
    return (lines.join(handed, "order_id")
            .groupBy("seller_id")
            .agg(F.count(F.lit(1)).alias("shipped_lines"),
                 count_where(late_to_carrier()).alias("late_lines"))
            .withColumn("late_rate", percent(F.col("late_lines"), F.col("shipped_lines"))))


def seller_revenue(items: DataFrame) -> DataFrame:
    """Per seller over distinct lines: line count, distinct orders, exact revenue and freight."""
    lines = distinct_lines(items, "seller_id", "price", "freight_value")
    return (lines.groupBy("seller_id")
            .agg(F.count(F.lit(1)).alias("line_count"),
                 F.countDistinct("order_id").alias("order_count"),
                 F.sum("price").cast("double").alias("revenue"),
                 F.sum("freight_value").cast("double").alias("freight")))


def heavy_sellers(items: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Sellers holding at least ``min_share`` of all line rows, with their line counts and share.

    The per-seller counts are exact: a grouped count with map-side partial
    aggregation is as cheap as a frequency sketch here, its output is
    bounded by the number of sellers, and it never misses or invents a
    heavy seller.  The total is a scalar subquery over the same scan.
    """
    total = items.agg(F.count(F.lit(1))).scalar()
    counts = items.groupBy("seller_id").agg(F.count(F.lit(1)).alias("lines"))
    # exact decimal threshold: no rounding at the boundary
    return (counts.where(F.col("lines") >= total * F.lit(Decimal(str(min_share))))
            .select("seller_id", F.col("lines").cast("double").alias("approx_lines"),
                    (F.col("lines").cast("double") / total.cast("double")).alias("share")))


def top_sellers_by_lead_time(lead_times: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` sellers with the longest mean lead time, ranked 1..k (NULL means dropped)."""
    order = [F.desc("avg_lead_time"), F.asc("seller_id")]
    top = lead_times.where(F.col("avg_lead_time").isNotNull()).orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "seller_id", "avg_lead_time")


def seller_state_lead_time(items: DataFrame, orders: DataFrame, sellers_table: DataFrame) -> DataFrame:
    """Supplier lead time rolled up to the seller's own state.

    Same pairs as the per-seller lead time (every line of a delivered order,
    copies included), joined to the seller directory; per seller state the
    number of pairs and the mean of the non-NULL deadline-to-delivery days.
    Lines of sellers missing from the directory drop out.  Pairs are summed
    per seller before the directory join, so the hot seller meets the join
    as one row.
    """
    delivered = orders.where(F.col("order_status") == F.lit("delivered")).select(
        "order_id", "order_delivered_customer_date")
    pairs = items.select("order_id", "seller_id", "shipping_limit_date").join(delivered, "order_id")
    days = F.datediff(F.to_date("order_delivered_customer_date"), F.to_date("shipping_limit_date"))
    per_seller = pairs.groupBy("seller_id").agg(F.count(F.lit(1)).alias("n"),
                                                F.sum(days).alias("s"), F.count(days).alias("c"))
    return (per_seller.join(sellers_table.select("seller_id", "seller_state"), "seller_id")
            .groupBy("seller_state")
            .agg(F.sum("n").alias("line_count"),
                 F.try_divide(F.sum("s").cast("double"), F.sum("c").cast("double"))
                 .alias("avg_lead_time")))
