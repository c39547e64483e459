"""Segmentation and churn-model jobs.

Fitted models are kept under ``<output root>/models/<job>/<run>`` so that a
later run can score new persons without refitting.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions import day
from orderlens.operators import demand, lateness, propensity, segments
from orderlens.plans.kpis import churn_features_table, tables_of
from orderlens.session import ensure_checkpoint_dir, scratch_folder


def rfm_scores(spark: SparkSession, root: str, as_of: _dt.date | str | None = None) -> DataFrame:
    """Recency, frequency and monetary scores (1-5) for every person."""
    custs, orders, items = tables_of(spark, root, "shop_customers", "shop_orders", "order_items")
    ensure_checkpoint_dir(spark)
    # one row per person, read by three rank passes and the scoring: materialize once
    features = segments.rfm_features(custs, orders, items, as_of).checkpoint()
    return segments.rfm_scores(features)


def customer_segments_kmeans(spark: SparkSession, root: str, as_of: _dt.date | str | None = None,
                             k: int = 4, model_dir: str | None = None) -> DataFrame:
    """k-means segments on standardized RFM features; the centroids are kept for reuse."""
    custs, orders, items = tables_of(spark, root, "shop_customers", "shop_orders", "order_items")
    features = segments.rfm_features(custs, orders, items, as_of)
    ensure_checkpoint_dir(spark)
    # cut the feature lineage once: the clustering rounds rescan it many times
    features = features.checkpoint()
    seg, centroids = segments.kmeans_segments(spark, features, k)
    target = model_dir or scratch_folder(spark, "models/customer_segments_kmeans")
    centroids.write.mode("errorifexists").parquet(f"{target}/centroids")
    return seg


def churn_propensity_model(spark: SparkSession, root: str, as_of: _dt.date | str | None = None,
                           days: int = 180, model_dir: str | None = None) -> DataFrame:
    """Fit the churn model on the churn table, keep it, and score every row of the table.

    ``as_of`` defaults to the date of the latest purchase: seen from today,
    every person in older data has churned, and there is nothing to learn.
    """
    custs, orders, items, reviews = tables_of(spark, root, "shop_customers", "shop_orders",
                                       "order_items", "order_reviews")
    ensure_checkpoint_dir(spark)
    as_of = as_of or orders.agg(F.max(day("order_purchase_timestamp"))).first()[0]
    table = churn_features_table(custs, orders, items, reviews, as_of, days).checkpoint()
    if table.isEmpty():
        # nothing to learn from: no rows to score either
        return spark.createDataFrame([], propensity.SCORE_SCHEMA)
    model = propensity.fit_churn_model(table)
    target = model_dir or scratch_folder(spark, "models/churn_propensity_model")
    model.write().save(f"{target}/model")
    # score with the kept model: the in-memory one also carries its training summary
    return propensity.score_churn(propensity.load_churn_model(f"{target}/model"), table)


def late_delivery_risk(spark: SparkSession, root: str, days: int = 90, model_dir: str | None = None) -> DataFrame:
    """Learn from past deliveries which orders arrive late, keep the model, and score every order handed over."""
    from pyspark.ml.classification import LogisticRegressionModel

    (orders,) = tables_of(spark, root, "shop_orders")
    ensure_checkpoint_dir(spark)
    rows = lateness.handed_over_orders(orders, days).checkpoint()
    if rows.where("split = 'train' and late is not null").isEmpty():
        # no past to learn from: late or not is equally likely
        return rows.select("order_id", "split", "late", F.lit(0.5).alias("late_probability"))
    target = model_dir or scratch_folder(spark, "models/late_delivery_risk")
    lateness.fit_lateness_model(rows).write().save(f"{target}/model")
    return lateness.score_lateness(LogisticRegressionModel.load(f"{target}/model"), rows)


def weekly_demand_forecast(spark: SparkSession, root: str, weeks: int = 8) -> DataFrame:
    """Order lines per category and week: the last finished weeks with their forecast, and the weeks to come."""
    items, orders, products = tables_of(spark, root, "order_items", "shop_orders", "products")
    ensure_checkpoint_dir(spark)
    latest = orders.agg(F.max(day("order_purchase_timestamp"))).first()[0]
    # without any order nothing is counted, whatever the week
    until = demand.monday(latest or _dt.date.today())
    counts = demand.weekly_lines(items, orders, products, until).checkpoint()
    return demand.forecast_demand(counts, until, weeks)
