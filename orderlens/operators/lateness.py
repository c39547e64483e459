"""The risk that an order on its way arrives after its estimated day, learnt from past deliveries.

Only what is known when the carrier takes an order enters the model: the
days left until the estimated day, and how long approval and handling took.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions import day, midnight
from orderlens.operators.delivery import distinct_orders

FEATURES = ("days_left", "log_days_left", "overdue", "days_handled", "days_promised")


def _days(start: str, end: str | Column) -> Column:
    """Days and fractions of a day from ``start`` to ``end``."""
    seconds = F.unix_timestamp(F.to_timestamp(end)) - F.unix_timestamp(F.to_timestamp(F.col(start)))
    return seconds / 86400.0


def handed_over_orders(orders: DataFrame, days: int = 90) -> DataFrame:
    """Every order that the carrier has or had, with its label, its split and :data:`FEATURES`.

    Deliveries bought in the last ``days`` days before the latest purchase
    are ``test``, earlier ones ``train``, and orders on their way ``open``.
    """
    bought, delivered = F.col("order_purchase_timestamp"), F.col("order_delivered_customer_date")
    estimated = day("order_estimated_delivery_date")
    since = midnight(orders.agg(F.date_sub(F.max(day(bought)), days).alias("since")).scalar())
    rows = distinct_orders(orders.where(F.col("order_delivered_carrier_date").isNotNull()), "order_status",
                           "order_purchase_timestamp", "order_delivered_carrier_date",
                           "order_delivered_customer_date", "order_estimated_delivery_date")
    left = _days("order_delivered_carrier_date", midnight(F.date_add(estimated, 1)))
    return (rows.where(delivered.isNotNull() | (F.col("order_status") == "shipped"))
            .select("order_id", F.when(delivered.isNull(), "open").when(bought >= since, "test").otherwise("train").alias("split"),
                    (day(delivered) > estimated).cast("int").alias("late"), left.alias("days_left"),
                    _days("order_purchase_timestamp", F.col("order_delivered_carrier_date")).alias("days_handled"),
                    _days("order_purchase_timestamp", midnight(estimated)).alias("days_promised"))
            .withColumn("log_days_left", F.log1p(F.greatest("days_left", F.lit(0.0))))
            .withColumn("overdue", F.greatest(-F.col("days_left"), F.lit(0.0))))


def _assembled(rows: DataFrame) -> DataFrame:
    from pyspark.ml.feature import VectorAssembler

    return VectorAssembler(inputCols=list(FEATURES), outputCol="features", handleInvalid="keep").transform(rows.fillna(0.0, list(FEATURES)))


def fit_lateness_model(rows: DataFrame):
    """A logistic model of ``late``, fitted to the ``train`` rows; a light penalty keeps small samples steady."""
    from pyspark.ml.classification import LogisticRegression

    train = _assembled(rows.where("split = 'train' and late is not null"))
    return LogisticRegression(labelCol="late", regParam=1e-4, maxIter=200).fit(train)


def score_lateness(model, rows: DataFrame) -> DataFrame:
    """``order_id``, ``split``, ``late`` and ``late_probability`` of every row."""
    from pyspark.ml.functions import vector_to_array

    return model.transform(_assembled(rows)).select(
        "order_id", "split", "late", vector_to_array("probability")[1].alias("late_probability"))
