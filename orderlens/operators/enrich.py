"""Wide order lines and their completeness.

The wide line is the base row of most delivery reports: every order line
with its order's columns and its product's category.  All joins are inner
equi-joins, so re-sent copies of a line or an order multiply rows exactly
as they would in SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ITEM_COLUMNS = ["order_id", "order_item_id", "product_id", "seller_id",
                "shipping_limit_date", "price", "freight_value"]
ORDER_COLUMNS = ["customer_id", "order_status", "order_purchase_timestamp",
                 "order_approved_at", "order_delivered_carrier_date",
                 "order_delivered_customer_date", "order_estimated_delivery_date"]
ENRICHED_COLUMNS = ITEM_COLUMNS + ORDER_COLUMNS + ["product_category_name"]


def late_to_carrier(limit: str = "shipping_limit_date",
                    carrier: str = "order_delivered_carrier_date"):
    """A line reached the carrier strictly after its deadline (ties and NULLs are not late)."""
    return F.col(limit) < F.col(carrier)


def enriched_order_lines(items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """One wide row per matching (line, order, product) combination.

    Lines whose order or product is unknown drop out.  The large
    lines-to-orders join shuffles both sides on ``order_id``; the product
    side is joined last so adaptive execution can broadcast it when its
    runtime size allows.
    """
    lines = items.select(*ITEM_COLUMNS)
    wide = lines.join(orders.select("order_id", *ORDER_COLUMNS), "order_id")
    wide = wide.join(products.select("product_id", "product_category_name"), "product_id")
    return wide.select(*ENRICHED_COLUMNS)


def late_enriched_lines(enriched: DataFrame) -> DataFrame:
    """Wide lines handed to the carrier strictly after their shipping deadline."""
    return enriched.where(late_to_carrier())


def status_non_null_counts(enriched: DataFrame) -> DataFrame:
    """Per order status, the number of non-NULL values of every other wide column.

    Rows with a NULL status are left out.  One aggregation pass with
    map-side partial counts, so a dominant status costs no more than a
    rare one.
    """
    others = [c for c in enriched.columns if c != "order_status"]
    return (enriched.where(F.col("order_status").isNotNull())
            .groupBy("order_status")
            .agg(*[F.count(c).alias(c) for c in others]))


def translate_categories(df: DataFrame, translation: DataFrame) -> DataFrame:
    """Add ``product_category_name_english`` by exact match on the category name.

    The translation table is a fixed list of a few dozen categories, so it
    is broadcast; no row is added or dropped because its keys are unique.
    """
    names = translation.select("product_category_name", "product_category_name_english")
    return df.join(F.broadcast(names), "product_category_name", "left").select(
        *df.columns, "product_category_name_english")


def revenue_by_english_category(lines_en: DataFrame) -> DataFrame:
    """Line count and exact revenue (price only) per English category; NULL is a group."""
    return (lines_en.groupBy("product_category_name_english")
            .agg(F.count(F.lit(1)).alias("line_count"),
                 F.sum("price").cast("double").alias("total_revenue")))
