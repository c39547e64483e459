"""Customer segmentation: RFM scores and k-means segments.

Both start from one row per person: recency (days since the latest
purchase), frequency (distinct orders) and monetary value (exact sum of
price over the person's distinct order lines).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.functions import as_of_date, day
from orderlens.operators.ranking import quintile_score
from orderlens.operators.sellers import distinct_lines

FEATURES = ("recency_days", "frequency", "monetary")


def rfm_features(customers: DataFrame, orders: DataFrame, items: DataFrame,
                 as_of: _dt.date | str | None = None) -> DataFrame:
    """Per person reached through their accounts' orders: recency_days, frequency, monetary."""
    person_orders = (customers.select("customer_id", "customer_unique_id")
                     .join(orders.select("customer_id", "order_id", "order_purchase_timestamp"),
                           "customer_id")
                     .groupBy("customer_unique_id", "order_id")
                     .agg(F.max("order_purchase_timestamp").alias("ts")))
    order_money = (distinct_lines(items, "price").groupBy("order_id")
                   .agg(F.sum("price").alias("m")))
    return (person_orders.join(order_money, "order_id", "left")
            .groupBy("customer_unique_id")
            .agg(F.datediff(as_of_date(as_of), day(F.max("ts"))).alias("recency_days"),
                 F.count(F.lit(1)).alias("frequency"),
                 F.coalesce(F.sum("m"), F.lit(0)).cast("double").alias("monetary")))


def rfm_scores(features: DataFrame) -> DataFrame:
    """Scores 1-5 per feature: ``1 + floor(5 * c / n)``, ``c`` persons with a strictly worse value.

    Worse means more days since the last purchase, fewer orders, less
    money; equal values share a score.  Runs one job per feature for the
    values where scores begin; scoring itself is a plain projection.
    """
    return features.select(
        "customer_unique_id", *FEATURES,
        quintile_score(features, "recency_days", worse_is_larger=True).alias("r_score"),
        quintile_score(features, "frequency").alias("f_score"),
        quintile_score(features, "monetary").alias("m_score"))


# --- k-means ------------------------------------------------------------------

def _standardize(features: DataFrame) -> tuple[DataFrame, list[tuple[float, float]]]:
    """Z-scores with the population deviation (0 when a feature is constant)."""
    aggs = []
    for c in FEATURES:
        aggs += [F.avg(F.col(c).cast("double")).alias(f"{c}_mean"),
                 F.stddev_pop(F.col(c).cast("double")).alias(f"{c}_std")]
    stats_row = features.agg(*aggs).first()  # one row of six numbers
    stats = [(stats_row[f"{c}_mean"] or 0.0, stats_row[f"{c}_std"] or 0.0) for c in FEATURES]
    cols = [F.col("customer_unique_id"), *[F.col(c) for c in FEATURES]]
    for c, (mean, std) in zip(FEATURES, stats):
        z = (F.col(c).cast("double") - F.lit(mean)) / F.lit(std) if std > 0 else F.lit(0.0)
        cols.append(z.alias(f"z_{c}"))
    return features.select(*cols), stats


def _distances(centroids: list[list[float]]) -> list[F.Column]:
    zs = [F.col(f"z_{c}") for c in FEATURES]
    return [sum(((z - F.lit(float(v))) ** 2 for z, v in zip(zs, cen)), F.lit(0.0))
            for cen in centroids]


def _distance_to_nearest(centroids: list[list[float]]) -> F.Column:
    return F.least(*_distances(centroids)) if len(centroids) > 1 else _distances(centroids)[0]


def _nearest(centroids: list[list[float]]) -> F.Column:
    """Index of the nearest centroid (lowest index on ties), as a built-in expression."""
    dists = _distances(centroids)
    best_d, best_i = dists[0], F.lit(0)
    for i, d in enumerate(dists[1:], start=1):
        best_i = F.when(d < best_d, F.lit(i)).otherwise(best_i)
        best_d = F.least(best_d, d)
    return best_i


def _means(assigned: DataFrame) -> dict[int, list[float]]:
    # equal members have exactly their own value as mean, free of rounding
    means = [F.when(F.min(f"z_{c}") == F.max(f"z_{c}"), F.min(f"z_{c}")).otherwise(F.avg(f"z_{c}"))
             .alias(c) for c in FEATURES]
    rows = assigned.groupBy("segment").agg(*means).collect()  # at most k rows
    return {r["segment"]: [r[c] for c in FEATURES] for r in rows}


def kmeans_segments(spark: SparkSession, features: DataFrame, k: int = 4, seed: int = 7) -> tuple[DataFrame, DataFrame]:
    """Cluster persons into ``k`` segments on standardized RFM features.

    Seeds come from Spark ML's k-means (k-means|| initialisation, Lloyd
    iterations, distributed over the persons); further Lloyd rounds in plain
    DataFrame code run until nobody is nearer to another centroid.  Where a
    centroid is missing or loses its members, the person farthest from all
    centroids becomes one, so ``k`` segments are used if there are as many
    different persons.  Segments are numbered by ascending centroid
    monetary value.  Returns ``(segments, centroids)``; the centroid table
    (k rows, with the standardization constants) assigns new persons.
    Only the k centroids and six standardization numbers reach the driver.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    z, stats = _standardize(features)
    ensure = z.cache()
    distinct_points = ensure.select(*[f"z_{c}" for c in FEATURES]).distinct().limit(k).count()
    k_eff = max(1, min(k, distinct_points))
    if distinct_points <= 1:
        # no persons, or all alike: one segment at the (standardized) mean
        centroids = [[0.0, 0.0, 0.0]]
    else:
        vec = VectorAssembler(inputCols=[f"z_{c}" for c in FEATURES],
                              outputCol="_v").transform(ensure)
        model = KMeans(k=k_eff, seed=seed, maxIter=100, tol=0.0, featuresCol="_v").fit(vec)
        centroids = [list(map(float, c)) for c in model.clusterCenters()]

    def fill(centroids: list[list[float]]) -> list[list[float]]:
        while len(centroids) < k_eff:
            far = (ensure.orderBy(_distance_to_nearest(centroids).desc())
                   .select(*[f"z_{c}" for c in FEATURES]).first())
            centroids = [*centroids, list(map(float, far))]
        return centroids

    centroids, seen = fill(centroids), set()
    while True:
        assigned = ensure.withColumn("segment", _nearest(centroids))
        means = _means(assigned)
        state = str(sorted(means.items()))
        if state in seen:  # only rounding still swaps members
            break
        seen.add(state)
        renewed = fill(list(means.values())) if means else centroids
        if means and len(means) == k_eff:
            renewed = [means[i] for i in range(k_eff)]
            # rounding of the means may swap equally near centroids; that is no move
            own = F.element_at(F.array(*_distances(renewed)), F.col("segment") + 1)
            if assigned.where(own - _distance_to_nearest(renewed) > 1e-9).isEmpty():
                centroids = renewed
                break
        elif not means:
            break
        centroids = renewed

    # number segments by ascending centroid monetary (z-scores keep the order)
    order = sorted(range(k_eff), key=lambda i: (centroids[i][2], i))
    relabel = {old: new for new, old in enumerate(order)}
    mapping = F.create_map(*[x for old, new in relabel.items() for x in (F.lit(old), F.lit(new))])
    segments = assigned.select("customer_unique_id", mapping[F.col("segment")].cast("int")
                               .alias("segment"), "recency_days", "frequency", "monetary")
    schema = T.StructType([T.StructField("segment", T.IntegerType())]
                          + [T.StructField(f"z_{c}", T.DoubleType()) for c in FEATURES]
                          + [T.StructField(f"{c}_{s}", T.DoubleType()) for c in FEATURES
                             for s in ("mean", "std")])
    rows = [tuple([relabel[i]] + centroids[i] + [v for pair in stats for v in pair])
            for i in range(k_eff)]
    return segments, spark.createDataFrame(rows, schema)


def assign_segments(features: DataFrame, centroids: DataFrame) -> DataFrame:
    """Assign persons (with recency_days, frequency, monetary) to the nearest kept centroid."""
    rows = sorted(centroids.collect(), key=lambda r: r["segment"])  # k rows
    first = rows[0]
    cols = [F.col("customer_unique_id"), *[F.col(c) for c in FEATURES]]
    for c in FEATURES:
        mean, std = first[f"{c}_mean"], first[f"{c}_std"]
        z = (F.col(c).cast("double") - F.lit(mean)) / F.lit(std) if std > 0 else F.lit(0.0)
        cols.append(z.alias(f"z_{c}"))
    cen = [[r[f"z_{c}"] for c in FEATURES] for r in rows]
    return (features.select(*cols)
            .withColumn("segment", _nearest(cen).cast("int"))
            .select("customer_unique_id", "segment", *FEATURES))
