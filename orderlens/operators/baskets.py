"""Products that customers buy in the same order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def products_bought_together(items: DataFrame) -> DataFrame:
    """Every pair of products that share an order, and how much more often than by chance.

    An order's basket is its set of products.  ``lift`` divides the pair's
    baskets by the number expected if both products were bought
    independently.  Pairs are formed within an order, whose size does not
    grow with the data, so a popular product costs one row per partner.
    """
    baskets = items.select("order_id", "product_id").distinct()
    total = items.agg(F.countDistinct("order_id").alias("n")).scalar()
    orders = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    one, two = (baskets.withColumnRenamed("product_id", f"product_{end}") for end in "ab")
    pairs = (one.join(two, "order_id").where("product_a < product_b")
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("pair_orders")))
    for end in "ab":
        pairs = pairs.join(orders.select(F.col("product_id").alias(f"product_{end}"),
                                         F.col("orders").alias(f"orders_{end}")), f"product_{end}")
    lift = (F.col("pair_orders") * total).cast("double") / (F.col("orders_a") * F.col("orders_b"))
    return pairs.select("product_a", "product_b", "pair_orders", "orders_a", "orders_b", lift.alias("lift"))
