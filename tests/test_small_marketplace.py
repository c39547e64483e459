"""A hand-sized marketplace with known answers for every KPI definition.

The rows are made up for the test: five accounts of four persons, two
zip prefixes (one listed twice under one state, one under two states),
four orders of different statuses, lines with a tie and an unknown
product, split payments, and reviews before and after delivery.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import types as T

from orderlens.operators import churn, customers, delivery, enrich, regional

AS_OF = "2020-12-31"


def ts(s):
    return dt.datetime.fromisoformat(s) if s else None


def money(x):
    return Decimal(x)


@pytest.fixture(scope="module")
def t(spark):
    S, I, TS, M = T.StringType(), T.IntegerType(), T.TimestampNTZType(), T.DecimalType(12, 2)

    def df(rows, fields):
        return spark.createDataFrame(rows, T.StructType([T.StructField(n, ty) for n, ty in fields]))

    cust = df([("c1", "u1", 100), ("c2", "u1", 100), ("c3", "u2", 200), ("c4", "u3", 300),
               ("c5", "u4", 200)],
              [("customer_id", S), ("customer_unique_id", S), ("customer_zip_code_prefix", I)])
    geo = df([(100, "AA"), (100, "AA"), (200, "AA"), (200, "BB")],
             [("geolocation_zip_code_prefix", I), ("geolocation_state", S)])
    orders = df([
        ("o1", "c1", "delivered", ts("2020-01-01 23:59:00"), ts("2020-01-02 00:10:00"),
         ts("2020-01-04 12:00:00"), ts("2020-01-06 00:01:00"), ts("2020-01-15 00:00:00")),
        ("o2", "c2", "delivered", ts("2020-12-31 17:30:00"), ts("2020-12-31 18:00:00"),
         ts("2021-01-02 09:00:00"), ts("2021-01-10 08:00:00"), ts("2021-01-08 00:00:00")),
        ("o3", "c3", "shipped", ts("2020-07-04 00:00:00"), ts("2020-07-04 01:00:00"),
         ts("2020-07-06 10:00:00"), ts("2020-07-07 10:00:00"), ts("2020-07-18 00:00:00")),
        ("o4", "c4", "canceled", ts("2020-07-03 23:59:00"), None, None, None,
         ts("2020-07-18 00:00:00"))],
        [("order_id", S), ("customer_id", S), ("order_status", S),
         ("order_purchase_timestamp", TS), ("order_approved_at", TS),
         ("order_delivered_carrier_date", TS), ("order_delivered_customer_date", TS),
         ("order_estimated_delivery_date", TS)])
    items = df([
        ("o1", 1, "p1", "s1", ts("2020-01-04 11:59:00"), money("10.00"), money("1.00")),
        ("o1", 2, "p2", "s1", ts("2020-01-04 12:00:00"), money("20.00"), money("1.00")),
        ("o2", 1, "p1", "s2", ts("2021-01-12 00:00:00"), money("30.00"), money("1.00")),
        ("o3", 1, "p9", "s2", ts("2020-07-05 00:00:00"), money("40.00"), money("1.00")),
        ("o4", 1, "p1", "s1", ts("2020-07-05 00:00:00"), money("50.00"), money("1.00"))],
        [("order_id", S), ("order_item_id", I), ("product_id", S), ("seller_id", S),
         ("shipping_limit_date", TS), ("price", M), ("freight_value", M)])
    products = df([("p1", "toys"), ("p2", None)],
                  [("product_id", S), ("product_category_name", S)])
    payments = df([("o1", money("25.00")), ("o1", money("7.00")), ("o2", money("31.00")),
                   ("o4", money("51.00"))], [("order_id", S), ("payment_value", M)])
    reviews = df([("r1", "o1", 1, ts("2020-01-04 00:00:00")), ("r2", "o2", 4, ts("2021-01-11 00:00:00")),
                  ("r3", "o3", 3, ts("2020-07-08 00:00:00")), ("r4", "o4", 2, ts("2020-07-20 00:00:00"))],
                 [("review_id", S), ("order_id", S), ("review_score", I),
                  ("review_creation_date", TS)])
    return dict(customers=cust, geo=geo, orders=orders, items=items, products=products,
                payments=payments, reviews=reviews)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_delayed_lines_exclude_ties_unknown_products_and_missing_dates(t):
    out = rows(delivery.delayed_order_lines(t["items"], t["orders"], t["products"]))
    assert [(r[0], r[5]) for r in out] == [("o1", "p1")]
    wide = enrich.late_enriched_lines(enrich.enriched_order_lines(t["items"], t["orders"],
                                                                  t["products"]))
    assert wide.count() == len(out)


def test_completion_rate_is_a_percentage(t):
    assert rows(delivery.order_completion_rate(t["orders"])) == [(4, 2, 50.0)]


def test_shipping_time_weighs_lines(t):
    (value,), = rows(delivery.avg_shipping_time(t["items"], t["orders"]))
    assert value == pytest.approx(20 / 3)


def test_fulfillment_is_per_order(t):
    assert sorted(rows(delivery.order_fulfillment_time(t["orders"]))) == [("o1", 5), ("o2", 10)]
    assert rows(delivery.avg_fulfillment_time(delivery.order_fulfillment_time(t["orders"]))) == [(7.5,)]


def test_revenue_keeps_canceled_orders_and_null_category(t):
    out = rows(customers.revenue_by_customer_category(t["items"], t["orders"], t["products"],
                                                      t["customers"]))
    assert out == [("u3", "toys", 50.0), ("u1", "toys", 40.0), ("u1", None, 20.0)]


def test_lifetime_value_adds_split_payments_over_accounts(t):
    out = rows(customers.customer_lifetime_value(t["orders"], t["payments"], t["customers"]))
    assert out == [("u1", 63.0), ("u3", 51.0)]
    top = rows(customers.top_customers_by_lifetime_value(
        customers.customer_lifetime_value(t["orders"], t["payments"], t["customers"]), 1))
    assert top == [(1, "u1", 63.0)]


def test_purchase_behavior_counts_lines(t):
    out = rows(customers.customer_purchase_behavior(t["customers"], t["orders"], t["items"]))
    assert out == [("u1", 3, 60.0, 20.0), ("u2", 1, 40.0, 40.0), ("u3", 1, 50.0, 50.0)]


def test_churn_cutoff_boundaries(t):
    assert rows(churn.churn_cutoff(t["orders"])) == [(ts("2020-12-31 17:30:00"), dt.date(2020, 7, 4))]
    assert rows(churn.churn_rate(t["orders"])) == [(4, 50.0)]


def test_state_kpis_are_fanned_out(t):
    sat = rows(regional.satisfaction_by_state(t["orders"], t["customers"], t["geo"], t["reviews"]))
    assert [(s, round(v, 9)) for s, v in sat] == [("BB", 3.0), ("AA", 2.6)]
    dl = rows(regional.delivery_time_by_state(t["orders"], t["customers"], t["geo"]))
    assert [(s, round(v, 9)) for s, v in dl] == [("BB", 3.0), ("AA", 6.2)]
    ch = rows(regional.churn_rate_by_state(t["orders"], t["customers"], t["geo"]))
    assert ch == [("AA", 5, 40.0), ("BB", 1, 0.0)]


def test_lead_time_can_be_negative(t):
    out = sorted(rows(delivery.supplier_lead_time(t["items"], t["orders"])))
    assert out == [("s1", 2.0), ("s2", -2.0)]


def test_return_processing_keeps_undelivered_rows(t):
    rp = delivery.return_processing_time(t["reviews"], t["orders"])
    assert sorted(rows(rp), key=str) == [("r1", -2), ("r4", None)]
    assert rows(delivery.avg_return_processing_time(rp)) == [(-2.0,)]


def test_purchase_frequency_has_an_inclusive_lower_bound(t):
    assert sorted(rows(customers.purchase_frequency(t["orders"], AS_OF))) == [("c2", 1), ("c3", 1)]


def test_customer_features_keep_account_grain_and_nulls(t):
    out = rows(customers.customer_features(t["customers"], t["orders"], t["items"], AS_OF))
    assert sorted(out, key=str) == sorted([
        ("u1", 1, 50.0, 25.0, 365, None), ("u1", 1, 30.0, 30.0, 0, 1),
        ("u2", 1, 40.0, 40.0, 180, 1), ("u3", 1, 50.0, 50.0, 181, None),
        ("u4", None, None, None, None, None)], key=str)
    assert out[-1][1] is None


def churn_table(t):
    ages = churn.order_age(t["customers"], t["orders"], AS_OF)
    behavior = customers.customer_purchase_behavior(t["customers"], t["orders"], t["items"])
    return churn.churn_features(behavior, churn.customer_review_score(ages, t["reviews"]), ages)


def test_churn_features_put_a_person_in_both_classes(t):
    assert sorted(rows(churn_table(t))) == [
        ("u1", 60.0, 20.0, 3, 2.5, 0, 0), ("u1", 60.0, 20.0, 3, 2.5, 365, 1),
        ("u2", 40.0, 40.0, 1, 3.0, 180, 0), ("u3", 50.0, 50.0, 1, 2.0, 181, 1)]


def test_cohort_profile_averages_rows(t):
    out = sorted(rows(churn.churn_cohort_profile(churn_table(t))))
    assert out == [(0, 50.0, 30.0, 2.0, 2.75, 2), (1, 55.0, 35.0, 2.0, 2.25, 2)]


def test_empty_orders_give_zero_counts_and_null_rates(t):
    empty = t["orders"].limit(0)
    assert rows(delivery.order_completion_rate(empty)) == [(0, 0, None)]
    assert rows(churn.churn_rate(empty)) == [(0, None)]
    assert rows(churn.churn_cutoff(empty)) == [(None, None)]


def test_status_counts_leave_out_null_status(t):
    from pyspark.sql import functions as F

    unlabeled = t["orders"].where("order_id = 'o1'").withColumn(
        "order_status", F.lit(None).cast("string"))
    wide = enrich.enriched_order_lines(t["items"], t["orders"].unionByName(unlabeled),
                                       t["products"])
    counts = {r["order_status"]: r for r in enrich.status_non_null_counts(wide).collect()}
    assert set(counts) == {"delivered", "canceled"}
    assert counts["delivered"]["order_id"] == 3
    assert counts["delivered"]["product_category_name"] == 2
    assert counts["canceled"]["order_approved_at"] == 0
