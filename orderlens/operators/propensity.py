"""Churn propensity: a logistic model of the churn label on purchase measures.

The training and scoring set is the churn analysis table.  Features are
total_spent, avg_order_value, total_orders and avg_review_score; the order
age that defines the label is deliberately left out.  Fitting is Spark
ML's distributed logistic regression (L-BFGS over the partitions) with an
intercept and no penalty, so the fitted log loss is never above that of
predicting the overall churn share for every row; scoring is a pure
function of the features, so equal features get equal probabilities.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

FEATURES = ("total_spent", "avg_order_value", "total_orders", "avg_review_score")

SCORE_SCHEMA = T.StructType([T.StructField("customer_unique_id", T.StringType()),
                             T.StructField("days_since_last_purchase", T.IntegerType()),
                             T.StructField("churned", T.IntegerType()),
                             T.StructField("churn_probability", T.DoubleType())])


def _assembled(features: DataFrame) -> DataFrame:
    from pyspark.ml.feature import VectorAssembler

    cast = features.select(*features.columns,
                           *[F.col(c).cast("double").alias(f"_f_{c}") for c in FEATURES])
    return VectorAssembler(inputCols=[f"_f_{c}" for c in FEATURES], outputCol="_features",
                           handleInvalid="keep").transform(cast)


def fit_churn_model(features: DataFrame, max_iter: int = 200):
    """Fit the logistic model on the churn table's rows (label ``churned``)."""
    from pyspark.ml.classification import LogisticRegression

    train = _assembled(features).withColumn("_label", F.col("churned").cast("double"))
    lr = LogisticRegression(featuresCol="_features", labelCol="_label", regParam=0.0,
                            elasticNetParam=0.0, standardization=True, fitIntercept=True,
                            maxIter=max_iter, tol=1e-10)
    return lr.fit(train)


def load_churn_model(path: str):
    """A churn model kept by :func:`fit_churn_model`'s caller."""
    from pyspark.ml.classification import LogisticRegressionModel

    return LogisticRegressionModel.load(path)


def score_churn(model, features: DataFrame) -> DataFrame:
    """Key columns, the label and ``churn_probability`` for every row of the churn table."""
    from pyspark.ml.functions import vector_to_array

    scored = model.transform(_assembled(features))
    return scored.select("customer_unique_id", "days_since_last_purchase", "churned",
                         vector_to_array("probability")[1].alias("churn_probability"))


def log_loss(scored: DataFrame, eps: float = 1e-15) -> DataFrame:
    """Mean log loss of ``churn_probability`` against ``churned``, and that of the constant share."""
    p = F.least(F.greatest(F.col("churn_probability"), F.lit(eps)), F.lit(1 - eps))
    y = F.col("churned").cast("double")
    row_loss = -(y * F.log(p) + (1 - y) * F.log(1 - p))
    stats = scored.agg(F.avg(row_loss).alias("model_loss"), F.avg(y).alias("share"))
    s = F.least(F.greatest(F.col("share"), F.lit(eps)), F.lit(1 - eps))
    return stats.select("model_loss",
                        (-(F.col("share") * F.log(s) + (1 - F.col("share")) * F.log(1 - s)))
                        .alias("baseline_loss"))
