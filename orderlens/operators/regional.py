"""State-level KPIs over the zip-prefix directory.

The directory (``geolocation``) holds many rows per zip prefix, and the
state KPIs count an account once per directory row of its prefix: a
prefix listed under two states counts in both, an unknown prefix drops
out.  Joining raw directory rows would multiply every order about 150-fold
and pile a third of the rows onto one state.  Instead the directory is
first collapsed to ``(zip, state, w)`` with ``w`` its row count, the
measures are pre-aggregated per zip, and the weighted sums
``sum(x * w) / sum(w where x is not NULL)`` reproduce the fanned-out means
and counts exactly.  The collapsed directory has one row per (prefix,
state), a set that grows with geography, not with orders; adaptive
execution broadcasts it when its measured size allows and falls back to a
shuffle join otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions import days_between, percent
from orderlens.operators.churn import customer_lifetime_span, cutoff_midnight
from orderlens.operators.delivery import distinct_orders, is_delivered


def zip_weights(geolocation: DataFrame) -> DataFrame:
    """Directory rows per (zip prefix, state): ``zip, state, w``."""
    return (geolocation.groupBy(F.col("geolocation_zip_code_prefix").alias("zip"),
                                F.col("geolocation_state").alias("state"))
            .agg(F.count(F.lit(1)).alias("w")))


def _per_zip(per_account: DataFrame, customers: DataFrame, sums: list[str]) -> DataFrame:
    """Roll per-account sums up to the account's zip prefix."""
    return (per_account.join(customers.select("customer_id",
                                              F.col("customer_zip_code_prefix").alias("zip")),
                             "customer_id")
            .groupBy("zip").agg(*[F.sum(c).alias(c) for c in sums]))


def _fan_out(per_zip: DataFrame, geolocation: DataFrame) -> DataFrame:
    return per_zip.join(zip_weights(geolocation), "zip")


def satisfaction_by_state(orders: DataFrame, customers: DataFrame, geolocation: DataFrame,
                          reviews: DataFrame) -> DataFrame:
    """Mean review score per directory state, fanned out by directory rows; score descending.

    Each (order copy, directory row, review) combination contributes its
    score, exactly as the raw four-way join would.
    """
    per_order = reviews.groupBy("order_id").agg(F.sum("review_score").alias("s"),
                                                F.count("review_score").alias("c"))
    per_account = (orders.select("order_id", "customer_id").join(per_order, "order_id")
                   .groupBy("customer_id").agg(F.sum("s").alias("s"), F.sum("c").alias("c")))
    fanned = _fan_out(_per_zip(per_account, customers, ["s", "c"]), geolocation)
    return (fanned.groupBy("state")
            .agg(F.try_divide(F.sum(F.col("s") * F.col("w")).cast("double"),
                              F.sum(F.col("c") * F.col("w")).cast("double"))
                 .alias("avg_review_score"))
            .orderBy(F.desc_nulls_last("avg_review_score"), "state"))


def delivery_time_by_state(orders: DataFrame, customers: DataFrame,
                           geolocation: DataFrame) -> DataFrame:
    """Mean approval-to-delivery days per directory state, fanned out; ascending, NULL first.

    Any status.  A state whose durations are all NULL stays with a NULL mean.
    """
    days = days_between("order_delivered_customer_date", "order_approved_at")
    per_account = (orders.select("customer_id", days.alias("d"))
                   .groupBy("customer_id")
                   .agg(F.sum("d").alias("s"), F.count("d").alias("c")))
    fanned = _fan_out(_per_zip(per_account, customers, ["s", "c"]), geolocation)
    return (fanned.groupBy("state")
            .agg(F.try_divide(F.sum(F.col("s") * F.col("w")).cast("double"),
                              F.sum(F.col("c") * F.col("w")).cast("double"))
                 .alias("avg_delivery_time"))
            .orderBy(F.asc_nulls_first("avg_delivery_time"), "state"))


def churn_rate_by_state(orders: DataFrame, customers: DataFrame, geolocation: DataFrame,
                        days: int = 180) -> DataFrame:
    """Per directory state: fanned-out account count and churn percentage; rate descending.

    One global cutoff from all orders; an account counts once per
    directory row of its zip prefix.
    """
    churned = F.col("last_order_date") < cutoff_midnight(orders, days)
    per_account = (customer_lifetime_span(orders)
                   .select("customer_id", F.lit(1).cast("bigint").alias("n"),
                           F.when(churned, 1).otherwise(0).cast("bigint").alias("k")))
    fanned = _fan_out(_per_zip(per_account, customers, ["n", "k"]), geolocation)
    return (fanned.groupBy("state")
            .agg(F.sum(F.col("n") * F.col("w")).alias("num_customers"),
                 F.sum(F.col("k") * F.col("w")).alias("churned"))
            .select("state", "num_customers",
                    percent(F.col("churned"), F.col("num_customers")).alias("churn_rate"))
            .orderBy(F.desc_nulls_last("churn_rate"), "state"))


def state_kpi_scorecard(satisfaction: DataFrame, delivery: DataFrame, churn: DataFrame) -> DataFrame:
    """Satisfaction, delivery time and churn side by side, one row per state in any of them."""
    return (satisfaction.select("state", "avg_review_score")
            .join(delivery.select("state", "avg_delivery_time"), "state", "full")
            .join(churn.select("state", "num_customers", "churn_rate"), "state", "full")
            .select("state", "avg_review_score", "avg_delivery_time", "num_customers",
                    "churn_rate"))


def delivery_time_quantiles_by_state(orders: DataFrame, customers: DataFrame,
                                     accuracy: int = 1000) -> DataFrame:
    """Per customer state: delivered orders, approximate median and 90th percentile of days.

    Distinct delivered orders with a delivery date, grouped by the
    account's own state (not the directory).  ``percentile_approx`` keeps a
    bounded sketch per state and task, so a state holding a third of all
    orders costs the same memory as a small one; its rank error is at most
    ``order_count / accuracy`` (0.1 % by default, ten times inside a 1 %
    tolerance, with a sketch a tenth the size of the 0.01 % setting).
    """
    delivered = orders.where(is_delivered() & F.col("order_delivered_customer_date").isNotNull())
    uniq = distinct_orders(delivered, "customer_id", "order_purchase_timestamp",
                           "order_delivered_customer_date")
    timed = uniq.select("customer_id", days_between("order_delivered_customer_date",
                                                    "order_purchase_timestamp").alias("d"))
    return (timed.join(customers.select("customer_id", "customer_state"), "customer_id")
            .groupBy("customer_state")
            .agg(F.count(F.lit(1)).alias("order_count"),
                 F.percentile_approx("d", 0.5, accuracy).cast("int").alias("median_days"),
                 F.percentile_approx("d", 0.9, accuracy).cast("int").alias("p90_days")))


def approx_persons_by_state(customers: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct persons per customer state (HyperLogLog++, relative error ``rsd``).

    Each task keeps one fixed-size sketch per state, so the cost does not
    grow with the number of persons in a state.
    """
    return (customers.groupBy("customer_state")
            .agg(F.approx_count_distinct("customer_unique_id", rsd).cast("double")
                 .alias("approx_persons")))

