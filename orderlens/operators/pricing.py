"""Prices over time, and revenue with all its subtotals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions import day, percent
from orderlens.operators.delivery import distinct_orders
from orderlens.operators.sellers import distinct_lines


def price_before_sale(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Every order line with the price of the latest earlier sale of its product, and the change in percent.

    Sales at one moment are no earlier sales of each other; of several at the
    latest earlier moment the lowest price counts.  Lines of unknown orders
    have no sale time, so they have no earlier price and are none.

    Each moment looks back within its day; only the first one of a day takes
    the price carried over from the product's last day with a sale.  So a
    very popular product is spread over its days, and no pairs are formed.
    """
    sold = F.col("order_purchase_timestamp")
    lines = distinct_lines(items, "product_id", "price").join(distinct_orders(orders, "order_purchase_timestamp"), "order_id", "left")
    moments = (lines.where(sold.isNotNull()).groupBy("product_id", "order_purchase_timestamp")
               .agg(F.min("price").alias("lowest")).withColumn("sale_day", day("order_purchase_timestamp")))
    carried = (moments.groupBy("product_id", "sale_day").agg(F.max_by("lowest", "order_purchase_timestamp").alias("last"))
               .withColumn("carried", F.lag("last").over(Window.partitionBy("product_id").orderBy("sale_day"))))
    within = Window.partitionBy("product_id", "sale_day").orderBy("order_purchase_timestamp")
    earlier = (moments.withColumn("before", F.lag("lowest").over(within)).join(carried, ["product_id", "sale_day"])
               .select("product_id", "order_purchase_timestamp", F.coalesce("before", "carried").alias("previous_price")))
    change = percent(F.col("price") - F.col("previous_price"), F.col("previous_price"))
    return lines.join(earlier, ["product_id", "order_purchase_timestamp"], "left").select(
        "order_id", "order_item_id", "product_id", "price", "previous_price", change.alias("change_pct"))


def revenue_subtotals(items: DataFrame, orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Lines, orders and revenue by purchase month, customer state and product category, with every subtotal.

    ``all_months``, ``all_states`` and ``all_categories`` are 1 where a row
    sums over that column, which tells totals from groups of unknown values.

    An order lies in one month and state, so orders are counted once per
    category and once in all; every subtotal then adds up a table of groups,
    and no order is counted apart for each of the eight groupings.
    """
    lines = (distinct_lines(items, "product_id", "price")
             .join(distinct_orders(orders, "customer_id", "order_purchase_timestamp"), "order_id", "left")
             .join(customers.select("customer_id", "customer_state"), "customer_id", "left")
             .join(products.select("product_id", "product_category_name"), "product_id", "left")
             .withColumn("purchase_month", F.to_date(F.trunc("order_purchase_timestamp", "month"))))
    place = ["purchase_month", "customer_state"]
    sums = [F.sum("line_count").alias("line_count"), F.sum("revenue").alias("revenue")]
    baskets = lines.groupBy("order_id", *place, "product_category_name").agg(
        F.count(F.lit(1)).alias("line_count"), F.sum("price").alias("revenue"))
    one = F.count(F.lit(1)).alias("order_count")
    by_category = baskets.groupBy(*place, "product_category_name").agg(one, *sums)
    in_all = baskets.groupBy("order_id", *place).agg(*sums).groupBy(*place).agg(one, *sums)

    def with_totals(groups: DataFrame, *inner: str) -> DataFrame:
        month, state = map(F.col, place)
        within = [F.col(name) for name in inner]
        sets = [[month, state, *within], [month, *within], [state, *within], within]
        return groups.groupingSets(sets, month, state, *within).agg(
            F.grouping("purchase_month").cast("int").alias("all_months"),
            F.grouping("customer_state").cast("int").alias("all_states"),
            F.sum("line_count").alias("line_count"), F.sum("order_count").alias("order_count"),
            F.sum("revenue").cast("double").alias("revenue"))

    totals = with_totals(by_category, "product_category_name").withColumn("all_categories", F.lit(0)).unionByName(
        with_totals(in_all).withColumn("all_categories", F.lit(1)).withColumn("product_category_name", F.lit(None).cast("string")))
    return totals.where("line_count > 0").select(
        *place, "product_category_name", "all_months", "all_states", "all_categories", "line_count", "order_count", "revenue")
