"""Churn: cutoff, account lifetimes, churn rates and the churn analysis table.

Churn is measured from the data's own latest purchase, not from today:
an account (or person) is churned when its last purchase is strictly
before midnight of ``latest purchase date - days``, so a purchase on the
cutoff date itself is not churned.  The cutoff is one scalar computed by
an uncorrelated scalar subquery, so the per-account side never joins
against it and the operator stays lazy.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions import as_of_date, count_where, day, days_between, midnight, percent


def churn_cutoff(orders: DataFrame, days: int = 180) -> DataFrame:
    """Latest purchase timestamp over all order rows and its date minus ``days``; one row."""
    return (orders.agg(F.max("order_purchase_timestamp").alias("last_purchase_date"))
            .select("last_purchase_date",
                    F.date_sub(day("last_purchase_date"), days).alias("churn_threshold_date")))


def cutoff_midnight(orders: DataFrame, days: int = 180) -> Column:
    """The churn cutoff as a timestamp_ntz scalar column (midnight of the threshold date)."""
    return midnight(churn_cutoff(orders, days).select("churn_threshold_date").scalar())


def customer_lifetime_span(orders: DataFrame) -> DataFrame:
    """First and last purchase per non-NULL account, and the calendar days between.

    First and last come from one grouping rather than two joined ones.
    """
    return (orders.where(F.col("customer_id").isNotNull())
            .groupBy("customer_id")
            .agg(F.min("order_purchase_timestamp").alias("first_order_date"),
                 F.max("order_purchase_timestamp").alias("last_order_date"))
            .withColumn("customer_lifetime_days",
                        days_between("last_order_date", "first_order_date")))


def churn_rate(orders: DataFrame, days: int = 180) -> DataFrame:
    """Ordering accounts and the percentage whose last purchase is before the cutoff; one row."""
    spans = customer_lifetime_span(orders)
    churned = F.col("last_order_date") < cutoff_midnight(orders, days)
    return (spans.agg(F.count(F.lit(1)).alias("num_customers"),
                      count_where(churned).alias("churned"))
            .select("num_customers", percent(F.col("churned"), F.col("num_customers"))
                    .alias("churn_rate")))


def person_churn_rate(orders: DataFrame, customers: DataFrame, days: int = 180) -> DataFrame:
    """Churn per person over all their accounts, against the global cutoff; one row."""
    last = (orders.select("customer_id", "order_purchase_timestamp")
            .join(customers.select("customer_id", "customer_unique_id"), "customer_id")
            .groupBy("customer_unique_id")
            .agg(F.max("order_purchase_timestamp").alias("last")))
    churned = F.col("last") < cutoff_midnight(orders, days)
    return (last.agg(F.count(F.lit(1)).alias("num_persons"),
                     count_where(churned).alias("churned_persons"))
            .select("num_persons", "churned_persons",
                    percent(F.col("churned_persons"), F.col("num_persons")).alias("churn_rate")))


def order_age(customers: DataFrame, orders: DataFrame,
              as_of: _dt.date | str | None = None) -> DataFrame:
    """Per distinct (person, order, purchase time): days from the purchase date to ``as_of``."""
    rows = (customers.select("customer_id", "customer_unique_id")
            .join(orders.select("customer_id", "order_id", "order_purchase_timestamp"), "customer_id")
            .select("customer_unique_id", "order_id", "order_purchase_timestamp")
            .distinct())
    return rows.withColumn("days_since_last_purchase",
                           F.datediff(as_of_date(as_of), day("order_purchase_timestamp")))


def customer_review_score(order_ages: DataFrame, reviews: DataFrame) -> DataFrame:
    """Mean review score per person over every review of their distinct orders.

    Reviews are summed per order first, so the join carries one row per
    order and the mean is rebuilt from exact integer sums.
    """
    per_order = reviews.groupBy("order_id").agg(F.sum("review_score").alias("s"),
                                                F.count("review_score").alias("c"))
    return (order_ages.select("customer_unique_id", "order_id").join(per_order, "order_id")
            .groupBy("customer_unique_id")
            .agg(F.try_divide(F.sum("s").cast("double"), F.sum("c").cast("double"))
                 .alias("avg_review_score")))


def churn_features(behavior: DataFrame, review_scores: DataFrame, order_ages: DataFrame,
                   days: int = 180) -> DataFrame:
    """The churn analysis table: one row per person and distinct order age.

    Joins the per-person purchase measures, mean review score and order
    ages on the person (inner), so persons without lines or reviews drop
    out.  ``churned`` is 1 when the order age exceeds ``days``.  A person
    with orders of different ages appears once per age and can be in both
    classes.
    """
    ages = order_ages.select("customer_unique_id", "days_since_last_purchase").distinct()
    measures = behavior.select("customer_unique_id", "total_spent", "avg_order_value",
                               "total_orders")
    return (measures.join(review_scores, "customer_unique_id")
            .join(ages, "customer_unique_id")
            .select("customer_unique_id", "total_spent", "avg_order_value", "total_orders",
                    "avg_review_score", "days_since_last_purchase",
                    F.when(F.col("days_since_last_purchase") > F.lit(days), F.lit(1))
                    .otherwise(F.lit(0)).alias("churned")))


def churn_cohort_profile(features: DataFrame) -> DataFrame:
    """Per churn label: plain means of the four measures over its rows, and its row count."""
    return (features.groupBy("churned")
            .agg(F.avg("total_spent").alias("avg_total_spent"),
                 F.avg("avg_order_value").alias("avg_order_value"),
                 F.avg("total_orders").cast("double").alias("avg_total_orders"),
                 F.avg("avg_review_score").alias("avg_review_score"),
                 F.count(F.lit(1)).alias("num_customers")))


def repeat_purchase_by_cohort(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Per month of a person's first purchase: persons, those who ordered again, repeat percentage.

    Persons are reached through their accounts' orders; orders are
    distinct order ids, so re-sent copies do not make a repeat buyer.
    Two grouped aggregates with map-side partial steps: per person, then
    per cohort month.
    """
    per_person = (customers.select("customer_id", "customer_unique_id")
                  .join(orders.select("customer_id", "order_id", "order_purchase_timestamp"),
                        "customer_id")
                  .groupBy("customer_unique_id")
                  .agg(F.min("order_purchase_timestamp").alias("first"),
                       F.countDistinct("order_id").alias("orders")))
    return (per_person.groupBy(F.trunc("first", "month").alias("cohort_month"))
            .agg(F.count(F.lit(1)).alias("persons"),
                 count_where(F.col("orders") >= 2).alias("repeat_persons"))
            .withColumn("repeat_rate", percent(F.col("repeat_persons"), F.col("persons"))))
