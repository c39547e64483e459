"""Batch KPI jobs: load the raw tables under a root, compute, publish.

Every job takes ``(spark, root)`` where ``root`` holds the raw tables
(see :mod:`orderlens.sources.tables`), and returns the KPI as a lazy
DataFrame.  Jobs whose KPI is a published report also write it as a
headed CSV folder named after the KPI under ``kpi_root`` (default: the
session's output root, see :mod:`orderlens.session`), replacing the
previous run's output.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators import (baskets, churn, customers, delivery, enrich, overdue, places, pricing, regional,
                                 reviews, sellers, tracking)
from orderlens.session import ensure_checkpoint_dir, output_root
from orderlens.sources.export import export_csv
from orderlens.sources.tables import load_tables


def kpi_folder(spark: SparkSession, name: str, kpi_root: str | None = None) -> str:
    return f"{(kpi_root or output_root(spark) + '/kpi').rstrip('/')}/{name}"


def publish(spark: SparkSession, df: DataFrame, name: str, kpi_root: str | None = None) -> DataFrame:
    """Write ``df`` as the KPI ``name`` and hand the KPI back for further use.

    The KPI is computed once, into a checkpoint that both the file and the
    returned DataFrame read.
    """
    ensure_checkpoint_dir(spark)
    df = df.checkpoint()
    export_csv(df, kpi_folder(spark, name, kpi_root))
    return df


def tables_of(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    """The named raw tables under ``root``, in the order asked for."""
    tables = load_tables(spark, root, tables=names)
    return [tables[n] for n in names]


# --- wide lines -------------------------------------------------------------

def enriched_order_lines(spark: SparkSession, root: str) -> DataFrame:
    items, orders, products = tables_of(spark, root, "order_items", "shop_orders", "products")
    return enrich.enriched_order_lines(items, orders, products)


def late_enriched_lines(spark: SparkSession, root: str) -> DataFrame:
    return enrich.late_enriched_lines(enriched_order_lines(spark, root))


def status_non_null_counts(spark: SparkSession, root: str) -> DataFrame:
    return enrich.status_non_null_counts(enriched_order_lines(spark, root))


def lines_with_english_category(spark: SparkSession, root: str) -> DataFrame:
    (translation,) = tables_of(spark, root, "category_translation")
    return enrich.translate_categories(enriched_order_lines(spark, root), translation)


def revenue_by_english_category(spark: SparkSession, root: str) -> DataFrame:
    return enrich.revenue_by_english_category(lines_with_english_category(spark, root))


# --- delivery ---------------------------------------------------------------

def delayed_order_lines(spark: SparkSession, root: str, kpi_root: str | None = None) -> DataFrame:
    """The flagship daily report: order lines handed to the carrier after their deadline."""
    items, orders, products = tables_of(spark, root, "order_items", "shop_orders", "products")
    df = delivery.delayed_order_lines(items, orders, products)
    return publish(spark, df, "delayed_order_lines", kpi_root)


def delayed_lines_by_category(spark: SparkSession, root: str) -> DataFrame:
    items, orders, products = tables_of(spark, root, "order_items", "shop_orders", "products")
    return delivery.delayed_lines_by_category(delivery.delayed_order_lines(items, orders, products))


def order_completion_rate(spark: SparkSession, root: str, kpi_root: str | None = None) -> DataFrame:
    (orders,) = tables_of(spark, root, "shop_orders")
    return publish(spark, delivery.order_completion_rate(orders), "order_completion_rate", kpi_root)


def avg_shipping_time(spark: SparkSession, root: str, kpi_root: str | None = None) -> DataFrame:
    items, orders = tables_of(spark, root, "order_items", "shop_orders")
    return publish(spark, delivery.avg_shipping_time(items, orders), "avg_shipping_time", kpi_root)


def order_fulfillment_time(spark: SparkSession, root: str) -> DataFrame:
    (orders,) = tables_of(spark, root, "shop_orders")
    return delivery.order_fulfillment_time(orders)


def avg_fulfillment_time(spark: SparkSession, root: str, kpi_root: str | None = None) -> DataFrame:
    df = delivery.avg_fulfillment_time(order_fulfillment_time(spark, root))
    return publish(spark, df, "avg_fulfillment_time", kpi_root)


def return_processing_time(spark: SparkSession, root: str, below_score: int = 3) -> DataFrame:
    reviews, orders = tables_of(spark, root, "order_reviews", "shop_orders")
    return delivery.return_processing_time(reviews, orders, below_score)


def avg_return_processing_time(spark: SparkSession, root: str, below_score: int = 3,
                               kpi_root: str | None = None) -> DataFrame:
    df = delivery.avg_return_processing_time(return_processing_time(spark, root, below_score))
    return publish(spark, df, "avg_return_processing_time", kpi_root)


def supplier_lead_time(spark: SparkSession, root: str, kpi_root: str | None = None) -> DataFrame:
    items, orders = tables_of(spark, root, "order_items", "shop_orders")
    return publish(spark, delivery.supplier_lead_time(items, orders), "supplier_lead_time", kpi_root)


def top_sellers_by_lead_time(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    items, orders = tables_of(spark, root, "order_items", "shop_orders")
    return sellers.top_sellers_by_lead_time(delivery.supplier_lead_time(items, orders), k)


def orders_late_to_customer(spark: SparkSession, root: str) -> DataFrame:
    (orders,) = tables_of(spark, root, "shop_orders")
    return delivery.orders_late_to_customer(orders)


def late_to_customer_rate_by_month(spark: SparkSession, root: str) -> DataFrame:
    (orders,) = tables_of(spark, root, "shop_orders")
    return delivery.late_to_customer_rate_by_month(orders)


def monthly_order_kpis(spark: SparkSession, root: str) -> DataFrame:
    (orders,) = tables_of(spark, root, "shop_orders")
    return delivery.monthly_order_kpis(orders)


def review_score_by_delivery_delay(spark: SparkSession, root: str) -> DataFrame:
    reviews, orders = tables_of(spark, root, "order_reviews", "shop_orders")
    return delivery.review_score_by_delivery_delay(reviews, orders)


# --- sellers ----------------------------------------------------------------

def seller_late_shipment_rate(spark: SparkSession, root: str) -> DataFrame:
    items, orders = tables_of(spark, root, "order_items", "shop_orders")
    return sellers.seller_late_shipment_rate(items, orders)


def seller_revenue(spark: SparkSession, root: str) -> DataFrame:
    (items,) = tables_of(spark, root, "order_items")
    return sellers.seller_revenue(items)


def heavy_sellers_approx(spark: SparkSession, root: str, min_share: float = 0.01) -> DataFrame:
    (items,) = tables_of(spark, root, "order_items")
    return sellers.heavy_sellers(items, min_share)


# --- customers --------------------------------------------------------------

def revenue_by_customer_category(spark: SparkSession, root: str,
                                 kpi_root: str | None = None) -> DataFrame:
    items, orders, products, custs = tables_of(spark, root, "order_items", "shop_orders", "products",
                                        "shop_customers")
    df = customers.revenue_by_customer_category(items, orders, products, custs)
    return publish(spark, df, "revenue_by_customer_category", kpi_root)


def customer_lifetime_value(spark: SparkSession, root: str, kpi_root: str | None = None) -> DataFrame:
    orders, payments, custs = tables_of(spark, root, "shop_orders", "order_payments", "shop_customers")
    df = customers.customer_lifetime_value(orders, payments, custs)
    return publish(spark, df, "customer_lifetime_value", kpi_root)


def top_customers_by_lifetime_value(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    orders, payments, custs = tables_of(spark, root, "shop_orders", "order_payments", "shop_customers")
    return customers.top_customers_by_lifetime_value(
        customers.customer_lifetime_value(orders, payments, custs), k)


def customer_purchase_behavior(spark: SparkSession, root: str,
                               kpi_root: str | None = None) -> DataFrame:
    custs, orders, items = tables_of(spark, root, "shop_customers", "shop_orders", "order_items")
    df = customers.customer_purchase_behavior(custs, orders, items)
    return publish(spark, df, "customer_purchase_behavior", kpi_root)


def customer_order_count(spark: SparkSession, root: str) -> DataFrame:
    (orders,) = tables_of(spark, root, "shop_orders")
    return customers.customer_order_count(orders)


def customer_weighted_spend(spark: SparkSession, root: str) -> DataFrame:
    orders, items = tables_of(spark, root, "shop_orders", "order_items")
    return customers.customer_weighted_spend(orders, items)


def customer_weighted_avg_value(spark: SparkSession, root: str) -> DataFrame:
    orders, items = tables_of(spark, root, "shop_orders", "order_items")
    return customers.customer_weighted_avg_value(orders, items)


def customer_recency(spark: SparkSession, root: str,
                     as_of: _dt.date | str | None = None) -> DataFrame:
    (orders,) = tables_of(spark, root, "shop_orders")
    return customers.customer_recency(orders, as_of)


def purchase_frequency(spark: SparkSession, root: str, as_of: _dt.date | str | None = None,
                       days: int = 180) -> DataFrame:
    (orders,) = tables_of(spark, root, "shop_orders")
    return customers.purchase_frequency(orders, as_of, days)


def customer_features(spark: SparkSession, root: str, as_of: _dt.date | str | None = None,
                      days: int = 180, kpi_root: str | None = None) -> DataFrame:
    custs, orders, items = tables_of(spark, root, "shop_customers", "shop_orders", "order_items")
    df = customers.customer_features(custs, orders, items, as_of, days)
    return publish(spark, df, "customer_features", kpi_root)


# --- churn ------------------------------------------------------------------

def churn_cutoff(spark: SparkSession, root: str, days: int = 180) -> DataFrame:
    (orders,) = tables_of(spark, root, "shop_orders")
    return churn.churn_cutoff(orders, days)


def customer_lifetime_span(spark: SparkSession, root: str) -> DataFrame:
    (orders,) = tables_of(spark, root, "shop_orders")
    return churn.customer_lifetime_span(orders)


def churn_rate(spark: SparkSession, root: str, days: int = 180,
               kpi_root: str | None = None) -> DataFrame:
    (orders,) = tables_of(spark, root, "shop_orders")
    return publish(spark, churn.churn_rate(orders, days), "churn_rate", kpi_root)


def person_churn_rate(spark: SparkSession, root: str, days: int = 180) -> DataFrame:
    orders, custs = tables_of(spark, root, "shop_orders", "shop_customers")
    return churn.person_churn_rate(orders, custs, days)


def order_age(spark: SparkSession, root: str, as_of: _dt.date | str | None = None) -> DataFrame:
    custs, orders = tables_of(spark, root, "shop_customers", "shop_orders")
    return churn.order_age(custs, orders, as_of)


def customer_review_score(spark: SparkSession, root: str,
                          as_of: _dt.date | str | None = None) -> DataFrame:
    custs, orders, reviews = tables_of(spark, root, "shop_customers", "shop_orders", "order_reviews")
    return churn.customer_review_score(churn.order_age(custs, orders, as_of), reviews)


def churn_features_table(custs: DataFrame, orders: DataFrame, items: DataFrame,
                         reviews: DataFrame, as_of: _dt.date | str | None = None,
                         days: int = 180) -> DataFrame:
    """The churn analysis table from the four raw tables it reads."""
    ages = churn.order_age(custs, orders, as_of)
    behavior = customers.customer_purchase_behavior(custs, orders, items)
    return churn.churn_features(behavior, churn.customer_review_score(ages, reviews), ages, days)


def churn_features(spark: SparkSession, root: str, as_of: _dt.date | str | None = None,
                   days: int = 180) -> DataFrame:
    custs, orders, items, reviews = tables_of(spark, root, "shop_customers", "shop_orders",
                                       "order_items", "order_reviews")
    return churn_features_table(custs, orders, items, reviews, as_of, days)


def churn_cohort_profile(spark: SparkSession, root: str, as_of: _dt.date | str | None = None,
                         days: int = 180) -> DataFrame:
    return churn.churn_cohort_profile(churn_features(spark, root, as_of, days))


# --- regional ---------------------------------------------------------------

def satisfaction_by_state(spark: SparkSession, root: str, kpi_root: str | None = None) -> DataFrame:
    orders, custs, geo, reviews = tables_of(spark, root, "shop_orders", "shop_customers", "geolocation",
                                     "order_reviews")
    df = regional.satisfaction_by_state(orders, custs, geo, reviews)
    return publish(spark, df, "satisfaction_by_state", kpi_root)


def delivery_time_by_state(spark: SparkSession, root: str, kpi_root: str | None = None) -> DataFrame:
    orders, custs, geo = tables_of(spark, root, "shop_orders", "shop_customers", "geolocation")
    df = regional.delivery_time_by_state(orders, custs, geo)
    return publish(spark, df, "delivery_time_by_state", kpi_root)


def churn_rate_by_state(spark: SparkSession, root: str, days: int = 180,
                        kpi_root: str | None = None) -> DataFrame:
    orders, custs, geo = tables_of(spark, root, "shop_orders", "shop_customers", "geolocation")
    df = regional.churn_rate_by_state(orders, custs, geo, days)
    return publish(spark, df, "churn_rate_by_state", kpi_root)


def state_kpi_scorecard(spark: SparkSession, root: str, days: int = 180) -> DataFrame:
    orders, custs, geo, reviews = tables_of(spark, root, "shop_orders", "shop_customers", "geolocation",
                                     "order_reviews")
    return regional.state_kpi_scorecard(
        regional.satisfaction_by_state(orders, custs, geo, reviews),
        regional.delivery_time_by_state(orders, custs, geo),
        regional.churn_rate_by_state(orders, custs, geo, days))


def delivery_time_quantiles_by_state(spark: SparkSession, root: str) -> DataFrame:
    orders, custs = tables_of(spark, root, "shop_orders", "shop_customers")
    return regional.delivery_time_quantiles_by_state(orders, custs)


def approx_persons_by_state(spark: SparkSession, root: str) -> DataFrame:
    (custs,) = tables_of(spark, root, "shop_customers")
    return regional.approx_persons_by_state(custs)


# --- additional delivery and payment reports ----------------------------------

def delivery_estimate_error_by_state(spark: SparkSession, root: str) -> DataFrame:
    orders, custs = tables_of(spark, root, "shop_orders", "shop_customers")
    return delivery.delivery_estimate_error_by_state(orders, custs)


def seller_state_lead_time(spark: SparkSession, root: str) -> DataFrame:
    items, orders, sellers_table = tables_of(spark, root, "order_items", "shop_orders", "sellers")
    return sellers.seller_state_lead_time(items, orders, sellers_table)


def payment_type_mix(spark: SparkSession, root: str) -> DataFrame:
    (payments,) = tables_of(spark, root, "order_payments")
    return customers.payment_type_mix(payments)


def repeat_purchase_by_cohort(spark: SparkSession, root: str) -> DataFrame:
    custs, orders = tables_of(spark, root, "shop_customers", "shop_orders")
    return churn.repeat_purchase_by_cohort(custs, orders)


# --- orders under way and baskets -----------------------------------------------

def overdue_open_orders(spark: SparkSession, root: str, as_of: _dt.date | str | None = None,
                        kpi_root: str | None = None) -> DataFrame:
    """The daily worklist of orders still under way after their estimated delivery day."""
    orders, items = tables_of(spark, root, "shop_orders", "order_items")
    return publish(spark, tracking.overdue_open_orders(orders, items, as_of), "overdue_open_orders", kpi_root)


def open_orders_by_day(spark: SparkSession, root: str) -> DataFrame:
    (orders,) = tables_of(spark, root, "shop_orders")
    return tracking.open_orders_by_day(orders)


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    (items,) = tables_of(spark, root, "order_items")
    return baskets.products_bought_together(items)


# --- places, prices and comments --------------------------------------------

def clean_zip_directory(spark: SparkSession, root: str) -> DataFrame:
    """One clean row per zip prefix from the raw list of observed coordinates."""
    return places.clean_zip_directory(*tables_of(spark, root, "geolocation"))


def shipping_by_distance(spark: SparkSession, root: str, band_km: int = 250) -> DataFrame:
    """How freight, delivery time and lateness change with the distance between seller and customer."""
    tables = tables_of(spark, root, "order_items", "shop_orders", "shop_customers", "sellers")
    return places.shipping_by_distance(*tables, clean_zip_directory(spark, root), band_km)


def review_complaint_words(spark: SparkSession, root: str, below_score: int = 3) -> DataFrame:
    """The words of customers' comments, with how many low-scored and other reviews use them."""
    return reviews.review_complaint_words(*tables_of(spark, root, "order_reviews"), below_score)


def price_before_sale(spark: SparkSession, root: str) -> DataFrame:
    """Every order line with the price its product last sold for before."""
    return pricing.price_before_sale(*tables_of(spark, root, "order_items", "shop_orders"))


def revenue_subtotals(spark: SparkSession, root: str) -> DataFrame:
    """Revenue by month, state and category with all subtotals and the grand total."""
    return pricing.revenue_subtotals(*tables_of(spark, root, "order_items", "shop_orders", "shop_customers", "products"))


def seller_late_orders_at_sale(spark: SparkSession, root: str) -> DataFrame:
    """For every sale, how many of the seller's earlier orders were overdue at that moment."""
    return overdue.seller_late_orders_at_sale(*tables_of(spark, root, "order_items", "shop_orders"))
