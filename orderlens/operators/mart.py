"""A sales mart: order lines as facts with number keys into their dimensions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions import day
from orderlens.operators.delivery import distinct_orders
from orderlens.operators.sellers import distinct_lines


def persons(customers: DataFrame) -> DataFrame:
    """One row per person: number of accounts, and the place of the account with the highest id."""
    return customers.where("customer_unique_id is not null").groupBy("customer_unique_id").agg(
        F.count(F.lit(1)).alias("account_count"),
        *[F.max_by(name, "customer_id").alias(name) for name in ("customer_state", "customer_city")])


def sales(items: DataFrame, orders: DataFrame, customers: DataFrame,
          person: DataFrame, product: DataFrame, seller: DataFrame) -> DataFrame:
    """Every order line once, with its purchase date, its buyer and its keys in the three dimensions.

    A key is 0 where the dimension lacks the member or the member is unknown.
    """
    def key(name: str) -> Column:
        return F.coalesce(name, F.lit(0).cast("long")).alias(name)

    accounts = customers.select("customer_id", "customer_unique_id").join(
        person.select("customer_unique_id", "person_key"), "customer_unique_id")
    bought = distinct_orders(orders, "customer_id", "order_purchase_timestamp").join(accounts, "customer_id", "left")
    return (distinct_lines(items, "product_id", "seller_id", "price", "freight_value")
            .join(bought, "order_id", "left")
            .join(product.select("product_id", "product_key"), "product_id", "left")
            .join(seller.select("seller_id", "seller_key"), "seller_id", "left")
            .select("order_id", "order_item_id", day("order_purchase_timestamp").alias("purchase_date"), "customer_unique_id",
                    "product_id", "seller_id", key("person_key"), key("product_key"), key("seller_key"), "price", "freight_value"))
