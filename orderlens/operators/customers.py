"""Revenue, lifetime value and per-customer feature tables.

Two identities exist: the *account* (``customer_id``, what orders carry)
and the *person* (``customer_unique_id``, who may own several accounts).
Money is summed exactly as decimal and returned as double.  Wherever a
measure is additive, lines or payments are pre-aggregated per order
before they are joined to orders, and per account before they meet the
customers table, so each join moves one row per order or per account and
orders are shuffled once; re-sent order copies still multiply the totals
exactly as a join of raw rows would.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions import as_of_date, day, midnight


def _lines_per_order(items: DataFrame) -> DataFrame:
    """Per order: line rows, exact price total, exact total of price times line number."""
    return items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("price").alias("price_sum"),
        F.sum(F.col("price") * F.col("order_item_id")).alias("weighted_sum"))


def revenue_by_customer_category(items: DataFrame, orders: DataFrame, products: DataFrame,
                                 customers: DataFrame) -> DataFrame:
    """Exact sum of line prices per person and product category, any order status.

    A NULL category is its own group; freight is excluded; unknown products
    and accounts drop out.  Sorted by revenue descending, then by keys.
    """
    lines = (items.select("order_id", "product_id", "price")
             .join(products.select("product_id", "product_category_name"), "product_id")
             .groupBy("order_id", "product_category_name")
             .agg(F.sum("price").alias("price_sum")))
    per_account = (lines.join(orders.select("order_id", "customer_id"), "order_id")
                   .groupBy("customer_id", "product_category_name")
                   .agg(F.sum("price_sum").alias("price_sum")))
    return (per_account.join(customers.select("customer_id", "customer_unique_id"), "customer_id")
            .groupBy("customer_unique_id", "product_category_name")
            .agg(F.sum("price_sum").cast("double").alias("total_revenue"))
            .orderBy(F.desc("total_revenue"), "customer_unique_id",
                     F.asc_nulls_first("product_category_name")))


def customer_lifetime_value(orders: DataFrame, payments: DataFrame, customers: DataFrame) -> DataFrame:
    """Exact sum of payments per person across accounts and orders, value descending.

    Any order status; persons without payments are absent.  Payments are
    summed per order first (map-side), which leaves the shuffle on
    ``order_id`` already in place for the join to orders.
    """
    paid = payments.groupBy("order_id").agg(F.sum("payment_value").alias("paid"))
    per_account = (paid.join(orders.select("order_id", "customer_id"), "order_id")
                   .groupBy("customer_id").agg(F.sum("paid").alias("paid")))
    return (per_account.join(customers.select("customer_id", "customer_unique_id"), "customer_id")
            .groupBy("customer_unique_id")
            .agg(F.sum("paid").cast("double").alias("lifetime_value"))
            .orderBy(F.desc("lifetime_value"), "customer_unique_id"))


def top_customers_by_lifetime_value(ltv: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` persons with the highest lifetime value, ranked 1..k.

    ``limit`` after the sort plans as a distributed top-k (each task keeps
    its best ``k``); the rank window then sees at most ``k`` rows.
    """
    top = ltv.orderBy(F.desc("lifetime_value"), F.asc("customer_unique_id")).limit(k)
    w = Window.orderBy(F.desc("lifetime_value"), F.asc("customer_unique_id"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"),
                      "customer_unique_id", "lifetime_value")


def customer_purchase_behavior(customers: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per person: order lines (named ``total_orders``), their exact price total and mean.

    ``total_orders`` counts lines, not orders, and ``avg_order_value`` is
    the mean line price; any status, freight excluded.  Sorted by
    ``total_orders`` descending, then person.
    """
    per_account = (_lines_per_order(items).join(orders.select("order_id", "customer_id"), "order_id")
                   .groupBy("customer_id")
                   .agg(F.sum("n_lines").alias("n_lines"), F.sum("price_sum").alias("price_sum")))
    agg = (per_account.join(customers.select("customer_id", "customer_unique_id"), "customer_id")
           .groupBy("customer_unique_id")
           .agg(F.sum("n_lines").alias("total_orders"),
                F.sum("price_sum").alias("spent")))
    return (agg.select("customer_unique_id", F.col("total_orders").cast("bigint").alias("total_orders"),
                       F.col("spent").cast("double").alias("total_spent"),
                       (F.col("spent").cast("double") / F.col("total_orders")).alias("avg_order_value"))
            .orderBy(F.desc("total_orders"), "customer_unique_id"))


def customer_order_count(orders: DataFrame) -> DataFrame:
    """Order rows per account (re-sent copies count each time)."""
    return orders.groupBy("customer_id").agg(F.count("order_id").alias("total_orders"))


def customer_weighted_spend(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per account, exact sum of price times line number over its (order, line) pairs.

    The line number is treated as a quantity, as the feature table this
    reproduces defines spend.
    """
    return (_lines_per_order(items).join(orders.select("order_id", "customer_id"), "order_id")
            .groupBy("customer_id")
            .agg(F.sum("weighted_sum").cast("double").alias("total_spent")))


def customer_weighted_avg_value(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per account, mean of price times line number over its (order, line) pairs."""
    return (_lines_per_order(items).join(orders.select("order_id", "customer_id"), "order_id")
            .groupBy("customer_id")
            .agg((F.sum("weighted_sum").cast("double") / F.sum("n_lines")).alias("avg_order_value")))


def customer_recency(orders: DataFrame, as_of: _dt.date | str | None = None) -> DataFrame:
    """Per account, days from its last purchase date to ``as_of`` (today when ``None``)."""
    return (orders.groupBy("customer_id")
            .agg(F.max("order_purchase_timestamp").alias("last"))
            .select("customer_id", F.datediff(as_of_date(as_of), day("last")).alias("recency")))


def trailing_cutoff(as_of: _dt.date | str | None, days: int) -> F.Column:
    """Midnight of ``as_of - days``: the start of a trailing period."""
    return midnight(F.date_sub(as_of_date(as_of), days))


def purchase_frequency(orders: DataFrame, as_of: _dt.date | str | None = None,
                       days: int = 180) -> DataFrame:
    """Per account, order rows purchased at or after midnight of ``as_of - days``.

    There is no upper bound, so purchases after ``as_of`` count too;
    accounts without such rows are absent.
    """
    return (orders.where(F.col("order_purchase_timestamp") >= trailing_cutoff(as_of, days))
            .groupBy("customer_id").agg(F.count(F.lit(1)).alias("frequency")))


def customer_features(customers: DataFrame, orders: DataFrame, items: DataFrame,
                      as_of: _dt.date | str | None = None, days: int = 180) -> DataFrame:
    """Order count, weighted spend, recency and frequency on every account row.

    One output row per ``customers`` row, so a person with several accounts
    repeats.  The five per-account measures come from one aggregate over
    orders and one over lines, joined left so that a missing value stays
    NULL (``frequency`` is a sum of ones over recent rows, NULL without
    any).  Sorted by ``total_orders`` descending with NULLs last.
    """
    cutoff = trailing_cutoff(as_of, days)
    per_account = orders.groupBy("customer_id").agg(
        F.count("order_id").alias("total_orders"),
        F.max("order_purchase_timestamp").alias("last"),
        F.sum(F.when(F.col("order_purchase_timestamp") >= cutoff, F.lit(1))).cast("bigint")
        .alias("frequency"))
    spend = (_lines_per_order(items).join(orders.select("order_id", "customer_id"), "order_id")
             .groupBy("customer_id")
             .agg(F.sum("weighted_sum").alias("w"), F.sum("n_lines").alias("n")))
    return (customers.select("customer_id", "customer_unique_id")
            .join(per_account, "customer_id", "left")
            .join(spend, "customer_id", "left")
            .select("customer_unique_id",
                    "total_orders",
                    F.col("w").cast("double").alias("total_spent"),
                    (F.col("w").cast("double") / F.col("n")).alias("avg_order_value"),
                    F.datediff(as_of_date(as_of), day("last")).alias("recency"),
                    "frequency")
            .orderBy(F.desc_nulls_last("total_orders"), "customer_unique_id"))


def payment_type_mix(payments: DataFrame) -> DataFrame:
    """Per payment type over distinct payments: count, orders, exact value, value share, installments.

    Payments are distinct by ``(order_id, payment_sequential)``; the share
    is the type's exact value over the exact value of all payments, times 100.
    """
    pays = (payments.select("order_id", "payment_sequential", "payment_type",
                            "payment_installments", "payment_value")
            .dropDuplicates(["order_id", "payment_sequential"]))
    total = pays.agg(F.sum("payment_value")).scalar()
    return (pays.groupBy("payment_type")
            .agg(F.count(F.lit(1)).alias("payment_count"),
                 F.countDistinct("order_id").alias("order_count"),
                 F.sum("payment_value").alias("_v"),
                 F.avg("payment_installments").cast("double").alias("avg_installments"))
            .select("payment_type", "payment_count", "order_count",
                    F.col("_v").cast("double").alias("total_value"),
                    (F.try_divide(F.col("_v").cast("double"), total.cast("double")) * F.lit(100.0))
                    .alias("value_share"),
                    "avg_installments"))
