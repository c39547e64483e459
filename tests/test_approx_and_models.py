"""Approximate reports stay inside their error bounds; models obey their laws."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from conftest import data_dir
from orderlens.operators import propensity
from orderlens.plans import kpis, models
from orderlens.sources.tables import load_tables


def test_approx_persons_within_five_percent(spark):
    root = data_dir("sf0.01")
    got = {r[0]: r[1] for r in kpis.approx_persons_by_state(spark, root).collect()}
    custs = load_tables(spark, root, tables=["shop_customers"])["shop_customers"]
    exact = {r[0]: r[1] for r in custs.groupBy("customer_state")
             .agg(F.countDistinct("customer_unique_id")).collect()}
    assert set(got) == set(exact)
    for state, n in exact.items():
        assert abs(got[state] - n) <= 0.05 * n


def test_quantile_ranks_within_one_percent(spark):
    root = data_dir("sf0.01")
    got = {r["customer_state"]: r for r in kpis.delivery_time_quantiles_by_state(spark, root).collect()}
    t = load_tables(spark, root, tables=["shop_orders", "shop_customers"])
    orders = (t["shop_orders"].where("order_status = 'delivered' AND "
                                     "order_delivered_customer_date IS NOT NULL")
              .dropDuplicates(["order_id"]))
    days = (orders.join(t["shop_customers"], "customer_id")
            .select("customer_state", F.datediff(F.to_date("order_delivered_customer_date"),
                                                 F.to_date("order_purchase_timestamp")).alias("d")))
    by_state: dict[str, list[int]] = {}
    for s, d in days.collect():
        by_state.setdefault(s, []).append(d)
    assert set(got) == set(by_state)
    for state, values in by_state.items():
        values.sort()
        n = len(values)
        assert got[state]["order_count"] == n
        slack = max(1, 0.01 * n)
        for q, col in ((0.5, "median_days"), (0.9, "p90_days")):
            want = math.ceil(q * n)
            v = got[state][col]
            lo = values.index(v) + 1
            hi = n - values[::-1].index(v)
            assert lo - slack <= want <= hi + slack


def test_heavy_sellers_thresholds(spark):
    root = data_dir("odd")
    got = {r[0]: (r[1], r[2]) for r in kpis.heavy_sellers_approx(spark, root).collect()}
    items = load_tables(spark, root, tables=["order_items"])["order_items"]
    n = items.count()
    counts = {r[0]: r[1] for r in items.groupBy("seller_id").count().collect()}
    for seller, c in counts.items():
        if c >= 0.01 * n:
            assert seller in got
        if c < 0.009 * n:
            assert seller not in got
    for seller, (approx, share) in got.items():
        assert abs(approx - counts[seller]) <= 0.001 * n
        assert share == approx / n


def test_rfm_scores_follow_the_rank_rule(spark):
    out = models.rfm_scores(spark, data_dir("odd"), as_of="2023-09-01").toPandas()
    n = len(out)
    for col, score, worse_is_larger in (("recency_days", "r_score", True),
                                        ("frequency", "f_score", False),
                                        ("monetary", "m_score", False)):
        v = out[col].to_numpy()
        s = np.sort(v)
        worse = (n - np.searchsorted(s, v, side="right")) if worse_is_larger \
            else np.searchsorted(s, v, side="left")
        assert (out[score].to_numpy() == 1 + (5 * worse) // n).all()


def test_kmeans_segments_obey_the_laws(spark, scratch):
    seg = models.customer_segments_kmeans(spark, data_dir("odd"), as_of="2023-09-01",
                                          k=4, model_dir=scratch).toPandas()
    x = seg[["recency_days", "frequency", "monetary"]].astype(float).to_numpy()
    mean, std = x.mean(axis=0), x.std(axis=0)
    z = np.where(std > 0, (x - mean) / np.where(std > 0, std, 1), 0.0)
    labels = seg["segment"].to_numpy()
    used = sorted(set(labels))
    distinct = len({tuple(r) for r in z.round(12)})
    assert len(used) >= min(4, distinct)
    cents = {s: z[labels == s].mean(axis=0) for s in used}
    d = np.stack([((z - cents[s]) ** 2).sum(axis=1) for s in used], axis=1)
    mine = d[np.arange(len(z)), [used.index(s) for s in labels]]
    assert (mine <= d.min(axis=1) + 1e-9).all()
    monetary = [cents[s][2] for s in used]
    assert monetary == sorted(monetary)
    kept = spark.read.parquet(f"{scratch}/centroids")
    assert kept.count() == len(used)


def test_churn_model_beats_the_constant_share(spark, scratch):
    scored = models.churn_propensity_model(spark, data_dir("odd"), as_of="2023-09-01",
                                           model_dir=scratch)
    (loss, base), = propensity.log_loss(scored).collect()
    assert loss <= base + 0.001
    pdf = scored.toPandas()
    assert pdf["churn_probability"].between(0, 1).all()
    from pyspark.ml.classification import LogisticRegressionModel
    assert LogisticRegressionModel.load(f"{scratch}/model") is not None


def test_rank_counts_are_exact_across_ranges_with_a_hot_value(spark):
    from orderlens.operators.ranking import quintile_score, rank_counts

    # made-up values: a third of the rows share one value, the rest spread out
    df = spark.range(30000).select(
        F.when(F.col("id") % 3 == 0, F.lit(7.0))
        .otherwise((F.col("id") * 7919) % 10007 / 10.0).alias("v"))
    values = np.sort(np.array([r[0] for r in df.collect()]))
    adaptive = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # keep all ranges
    try:
        got = {r["v"]: (r["below"], r["above"], r["total"]) for r in rank_counts(df, "v").collect()}
        scores = [df.select("v", quintile_score(df, "v", worse).alias("s")).distinct().collect()
                  for worse in (False, True)]
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", adaptive)
    assert len(got) == len(set(values))
    for v, (below, above, total) in got.items():
        assert below == np.searchsorted(values, v, "left")
        assert above == len(values) - np.searchsorted(values, v, "right")
        assert total == len(values)
    for rows, place in zip(scores, (0, 1)):
        assert all(s == 1 + 5 * got[v][place] // len(values) for v, s in rows)


def test_kept_centroids_assign_the_same_segments(spark, scratch):
    from orderlens.operators import segments
    from orderlens.sources.tables import load_tables as load

    seg = models.customer_segments_kmeans(spark, data_dir("odd"), as_of="2023-09-01",
                                          k=3, model_dir=scratch)
    t = load(spark, data_dir("odd"))
    features = segments.rfm_features(t["shop_customers"], t["shop_orders"], t["order_items"],
                                     "2023-09-01")
    again = segments.assign_segments(features, spark.read.parquet(f"{scratch}/centroids"))
    a = {r["customer_unique_id"]: r["segment"] for r in seg.collect()}
    b = {r["customer_unique_id"]: r["segment"] for r in again.collect()}
    assert a.keys() == b.keys()
    differing = [p for p in a if a[p] != b[p]]
    assert len(differing) <= 0.001 * len(a)


def test_kmeans_handles_identical_and_missing_persons(spark):
    from orderlens.operators import segments

    # made-up persons with identical features, then none at all
    same = spark.createDataFrame([("p1", 10, 2, 50.0), ("p2", 10, 2, 50.0)],
                                 "customer_unique_id string, recency_days int, "
                                 "frequency bigint, monetary double")
    seg, cen = segments.kmeans_segments(spark, same, k=4)
    assert {r["segment"] for r in seg.collect()} == {0}
    assert cen.count() == 1
    seg, cen = segments.kmeans_segments(spark, same.limit(0), k=4)
    assert seg.count() == 0


def test_kmeans_uses_every_segment_on_widely_spread_persons(spark):
    from orderlens.operators import segments

    # made-up persons: most spent nothing, a few thirty times more than the one before
    rows = [(f"p{i}", 10, 1, float(30 ** (i - 290)) if i > 290 else 0.0) for i in range(300)]
    persons = spark.createDataFrame(rows, "customer_unique_id string, recency_days int, frequency long, monetary double")
    for k in (4, 8):
        seg, _ = segments.kmeans_segments(spark, persons, k=k)
        assert seg.select("segment").distinct().count() == k
