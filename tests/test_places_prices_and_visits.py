"""Places, prices, comments, overdue orders and visits: small made-up rows and the laws of models and streams."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from oracle import duck, rows_of_duck, rows_of_spark, same_rows
from orderlens.operators import overdue, places, pricing, reference_sql, reviews
from orderlens.plans import models, pipelines
from orderlens.sources.tables import read_table
from orderlens.streaming import jobs as S
from test_streams import two_waves


def at(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def test_zip_rows_take_the_most_frequent_names_and_exact_medians(spark):
    rows = [(1, 1.0, 9.0, " São  Paulo", "SP"), (1, 1.0, 9.0, " São  Paulo", "SP"), (1, 2.0, 7.0, "sao paulo", "RJ"),
            (1, 4.0, 1.0, "SÃO PAULO ", "SP"), (1, 90.0, 5.0, "Osasco", "RJ"), (2, 3.0, 3.0, "b", "B"), (2, 5.0, 4.0, "a", "A")]
    table = spark.createDataFrame(rows, """geolocation_zip_code_prefix int, geolocation_lat double, geolocation_lng double,
                                           geolocation_city string, geolocation_state string""")
    assert sorted(map(tuple, places.clean_zip_directory(table).collect())) == [
        (1, "RJ", "sao paulo", 3.0, 6.0, 4), (2, "A", "a", 4.0, 3.5, 2)]


@pytest.mark.parametrize("ends, km", [
    ((0.0, 0.0, 0.0, 0.0), 0.0), ((0.0, 0.0, 0.0, 180.0), math.pi * 6371), ((90.0, 5.0, -90.0, 70.0), math.pi * 6371),
    ((0.0, 10.0, 0.0, 11.0), math.pi * 6371 / 180), ((-23.5505, -46.6333, -22.9068, -43.1729), 361)])
def test_known_distances(spark, ends, km):
    (found,), = spark.range(1).select(places.great_circle_km(*map(F.lit, ends))).collect()
    assert found == pytest.approx(km, abs=1)


def test_words_count_once_per_review_without_case_accents_and_emoji(spark):
    # made-up comments
    rows = [(1, "Péssimo!", "pessimo, PESSIMO\r\n2x😡ruim"), (2, None, "ruim"), (5, "bom", None), (5, None, "😀 !"), (4, None, None)]
    table = spark.createDataFrame(rows, "review_score int, review_comment_title string, review_comment_message string")
    assert {tuple(row) for row in reviews.review_complaint_words(table).collect()} == {
        ("pessimo", 1, 0, 50.0, 0.0), ("2x", 1, 0, 50.0, 0.0), ("ruim", 2, 0, 100.0, 0.0), ("bom", 0, 1, 0.0, 100.0)}


def orders_and_lines(spark, rows):
    """Orders (id, bought, estimated, delivered, status) with one line each of product p and seller s."""
    orders = spark.createDataFrame([(o, at(b), at(e), at(d) if d else None, s) for o, b, e, d, s, _ in rows],
                                   """order_id string, order_purchase_timestamp timestamp_ntz, order_estimated_delivery_date timestamp_ntz,
                                      order_delivered_customer_date timestamp_ntz, order_status string""")
    lines = spark.createDataFrame([(row[0], 1, "p", "s", Decimal(row[5])) for row in rows],
                                  "order_id string, order_item_id int, product_id string, seller_id string, price decimal(12,2)")
    return lines, orders


def test_earlier_price_skips_the_same_moment_and_takes_the_lowest(spark):
    day, none = "2022-01-05", None
    lines, orders = orders_and_lines(spark, [
        ("a", "2022-01-01 10:00", day, none, "shipped", 5), ("b", "2022-01-01 10:00", day, none, "shipped", 4),
        ("c", "2022-01-03 09:00", day, none, "shipped", 8), ("d", "2022-01-03 09:01", day, none, "shipped", 0),
        ("e", "2022-01-04 00:00", day, none, "shipped", 1)])
    stray = spark.createDataFrame([("x", 1, "p", "s", Decimal(9))], lines.schema)
    found = {row["order_id"]: (row["previous_price"], row["change_pct"]) for row in pricing.price_before_sale(
        lines.union(stray).union(lines), orders).collect()}
    assert found == {"a": (None, None), "b": (None, None), "c": (4, 100.0), "d": (8, -100.0), "e": (0, None), "x": (None, None)}


def test_overdue_orders_at_each_sale(spark):
    rows = [("a", "2022-01-01 10:00", "2022-01-03", "2022-01-06 12:00", "delivered", 1),
            ("b", "2022-01-04 10:00", "2022-01-02", None, "shipped", 1),  # bought after its own estimated day
            ("c", "2022-01-04 12:00", "2022-01-09", None, "shipped", 1),
            ("d", "2022-01-06 12:00", "2022-01-30", None, "canceled", 1),
            ("e", "2022-01-06 11:59", "2022-01-04", "2022-01-06 13:00", "delivered", 1),
            ("f", "2022-01-06 12:30", "2022-01-30", None, "shipped", 1),
            ("g", "2022-02-20 00:00", "2022-02-28", None, "unavailable", 1)]
    lines, orders = orders_and_lines(spark, rows)
    found = {row["order_id"]: (row["late_orders"], row["longest_days_late"])
             for row in overdue.seller_late_orders_at_sale(lines.union(lines), orders.union(orders)).collect()}
    assert found == {"a": (0, None), "b": (1, 1), "c": (2, 2), "d": (2, 4), "e": (2, 4), "f": (2, 4), "g": (3, 49)}


def test_subtotals_add_up_and_keep_unknown_groups_apart(spark):
    rows = models.tables_of(spark, data_dir("odd"), "order_items", "shop_orders", "shop_customers", "products")
    table = pricing.revenue_subtotals(*rows).toPandas()
    flags = ["all_months", "all_states", "all_categories"]
    total = table[table[flags].sum(axis=1) == 3].iloc[0]
    for _, part in table.groupby(flags):
        assert part["line_count"].sum() == total["line_count"]
        assert part["revenue"].sum() == pytest.approx(total["revenue"])
    assert table[(table["all_categories"] == 0) & table["product_category_name"].isna()].shape[0] > 1


def test_late_delivery_risk_beats_the_past_share(spark, scratch):
    scored = models.late_delivery_risk(spark, data_dir("sf0.1"), model_dir=scratch).toPandas()
    assert scored["late_probability"].between(0, 1).all() and scored["order_id"].is_unique
    assert scored.loc[scored["split"] == "open", "late"].isna().all()
    test, share = scored[scored["split"] == "test"], scored.loc[scored["split"] == "train", "late"].mean()
    assert test["late"].sum() >= 10

    def loss(p):
        return -(test["late"] * p.map(math.log) + (1 - test["late"]) * (1 - p).map(math.log)).mean()

    assert loss(test["late_probability"].clip(1e-15, 1 - 1e-15)) <= 0.9 * loss(test["late_probability"] * 0 + share)
    assert os.path.exists(f"{scratch}/model")


def test_churn_is_measured_from_the_latest_purchase(spark):
    scored = models.churn_propensity_model(spark, data_dir("odd"))
    assert {row["churned"] for row in scored.select("churned").distinct().collect()} == {0, 1}


def test_visits_in_two_waves_equal_those_of_the_whole_table(spark, scratch):
    found = two_waves(spark, scratch, ["events"], [], S.run_activity_sessions_stream)
    ok, message = same_rows(rows_of_spark(found), rows_of_duck(duck(data_dir("odd")), reference_sql("activity_sessions_stream")))
    assert ok, message


def test_late_events_join_visits(spark, scratch):
    def wave(*rows):
        events = [(i, at(f"2024-01-0{day} {time}"), 1, kind) for i, day, time, kind in rows]
        frame = spark.createDataFrame(events, "event_id long, ts timestamp_ntz, user_id long, event_type string")
        S._merge_sessions(spark, frame, scratch, dt.timedelta(minutes=30))
        return sorted(tuple(row)[1:] for row in S.read_latest(spark, f"{scratch}/sessions", S.SESSION_SCHEMA).collect())

    first = (1, 1, "23:40", "view"), (2, 2, "00:35", "purchase"), (3, 3, "09:00", "view")
    assert len(wave(*first)) == 3
    joined = [(at("2024-01-01 23:40"), at("2024-01-02 00:35"), 3, 1), (at("2024-01-03 09:00"), at("2024-01-03 09:00"), 1, 0)]
    assert wave((4, 2, "00:10", "click")) == joined and wave(*first) == joined


def test_missing_deliveries_alert_once_and_by_date_alone(spark, scratch):
    found = two_waves(spark, scratch, ["shop_orders"], [], S.run_missing_delivery_alerts_stream)
    ok, message = same_rows(rows_of_spark(found), rows_of_duck(duck(data_dir("odd")), reference_sql("missing_delivery_alerts_stream")))
    assert ok, message
    before = found.count()
    folders = S.StreamFolders(f"{scratch}/ck", f"{scratch}/out")
    later = S.run_missing_delivery_alerts_stream(spark, f"{scratch}/arrivals", today=dt.date(2030, 1, 1), folders=folders)
    assert later.count() > before and later.count() == later.select("order_id").distinct().count()
    assert read_table(spark, data_dir("odd"), "shop_orders").join(later, "order_id", "left_semi").count() >= later.count()


def test_publishing_reads_each_table_once(spark, scratch):
    reads = spark.sparkContext.accumulator(0)

    def noted(value):
        reads.add(1)
        return value

    # a column that every KPI's lines need notes how often its rows are read
    orders = read_table(spark, data_dir("odd"), "shop_orders")
    tables = pipelines.load_tables(spark, data_dir("odd"), tables=pipelines.DAILY_TABLES)
    tables["shop_orders"] = orders.withColumn("order_id", F.udf(noted, "string").asNondeterministic()("order_id"))
    found = pipelines.publish_kpis(spark, tables, scratch)
    assert found.count() == len(pipelines.DAILY_KPIS) and reads.value == orders.count()
