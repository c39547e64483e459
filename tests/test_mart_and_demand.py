"""The sales mart's lasting keys, and the demand forecast against simple ones."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from oracle import duck, rows_of_duck, rows_of_spark, same_rows
from orderlens.operators import demand
from orderlens.plans import models, pipelines
from orderlens.sources.landing import latest_landing
from orderlens.sources.member_keys import number_members
from orderlens.sources.tables import load_tables, table_path

FACTS = """
    WITH i AS (SELECT DISTINCT ON (order_id, order_item_id) * FROM order_items),
         o AS (SELECT DISTINCT ON (order_id) * FROM shop_orders)
    SELECT i.order_id, i.order_item_id, CAST(o.order_purchase_timestamp AS DATE) AS purchase_date, c.customer_unique_id,
           i.product_id, i.seller_id, c.customer_unique_id IS NOT NULL AS person, p.product_id IS NOT NULL AS product,
           s.seller_id IS NOT NULL AS seller, i.price, i.freight_value
    FROM i LEFT JOIN o ON i.order_id = o.order_id LEFT JOIN shop_customers c ON o.customer_id = c.customer_id
    LEFT JOIN products p ON i.product_id = p.product_id LEFT JOIN sellers s ON i.seller_id = s.seller_id
"""

LINES_PER_WEEK = """
    WITH i AS (SELECT DISTINCT ON (order_id, order_item_id) order_id, product_id FROM order_items),
         o AS (SELECT DISTINCT ON (order_id) order_id, date_trunc('week', order_purchase_timestamp) AS week FROM shop_orders)
    SELECT p.product_category_name, CAST(o.week AS DATE) AS week_start, count(*) AS line_count
    FROM i JOIN o ON i.order_id = o.order_id LEFT JOIN products p ON i.product_id = p.product_id
    WHERE o.week < (SELECT max(week) FROM o) GROUP BY 1, 2
"""


def test_keys_last_and_new_members_get_unused_ones(spark, scratch):
    def number(ids):
        found = number_members(spark, spark.createDataFrame([(i,) for i in ids], "id string"), scratch).collect()
        assert len({row["key"] for row in found}) == len(found) and all(row["key"] > 0 for row in found)
        return {row["member"]: row["key"] for row in found}

    assert number([]) == {}
    first = number(["b", "a", None, "a", "A", "a "])
    assert sorted(first) == ["A", "a", "a ", "b"] and sorted(first.values()) == [1, 2, 3, 4]
    later = number(["z", "b", *map(str, range(3000))])
    assert len(later) == 3005 and max(later.values()) == 3005
    assert {member: later[member] for member in first} == first
    assert number(["z"]) == later


@pytest.mark.parametrize("tables", ["odd", "sf0.01"])
def test_facts_hold_every_line_and_a_rerun_keeps_their_keys(spark, scratch, tables):
    root = data_dir(tables)
    facts = pipelines.sales_star_schema(spark, root, scratch)
    seen = facts.withColumns({name: F.col(f"{name}_key") > 0 for name in ("person", "product", "seller")})
    con = duck(root)
    ok, msg = same_rows(rows_of_spark(seen.select(*[d[0] for d in con.execute(FACTS).description])), rows_of_duck(con, FACTS))
    assert ok, msg
    landed = latest_landing(spark, scratch)
    for name, member, source in (("person", "customer_unique_id", "shop_customers"), ("product", "product_id", "products"),
                                 ("seller", "seller_id", "sellers")):
        dimension = spark.read.parquet(table_path(landed, name))
        listed = load_tables(spark, root, tables=[source])[source].select(member).distinct()
        assert dimension.count() == dimension.select(f"{name}_key").distinct().count() == listed.count()
        pointed = facts.where(f"{name}_key > 0").select(member, f"{name}_key").distinct()
        assert pointed.exceptAll(dimension.select(*pointed.columns)).isEmpty()
    again = pipelines.sales_star_schema(spark, root, scratch)
    assert latest_landing(spark, scratch) != landed
    assert facts.exceptAll(again).isEmpty() and again.exceptAll(facts).isEmpty()


@pytest.mark.parametrize("tables", ["odd", "sf0.001", "sf0.01", "sf0.1"])
def test_forecast_is_no_worse_than_the_mean_or_the_last_week(spark, tables):
    con, weeks = duck(data_dir(tables)), 8
    counts = defaultdict(dict)
    for category, week, lines in con.execute(LINES_PER_WEEK).fetchall():
        counts[category][week] = lines
    (latest,), = con.execute("SELECT CAST(date_trunc('week', max(order_purchase_timestamp)) AS DATE) FROM shop_orders").fetchall()
    rows = models.weekly_demand_forecast(spark, data_dir(tables), weeks).collect()
    wanted = [latest + dt.timedelta(weeks=n) for n in range(-weeks, weeks)]
    assert sorted((str(r[0]), r[1]) for r in rows) == sorted((str(c), w) for c in counts for w in wanted)
    assert all(r["forecast"] >= 0 and (r["split"] == "test") == (r["week_start"] < latest) for r in rows)
    assert all(r["line_count"] == (counts[r[0]].get(r[1], 0) if r["split"] == "test" else None) for r in rows)

    first = min(week for found in counts.values() for week in found)
    training = (wanted[0] - first).days // 7
    past = {c: {w: n for w, n in found.items() if w < wanted[0]} for c, found in counts.items()}
    if sum(map(len, past.values())) and sum(sum(p.values()) for p in past.values()) >= 1000:
        def error(forecast):
            return sum((r["line_count"] - forecast(r)) ** 2 for r in rows if r["split"] == "test")

        assert error(lambda r: r["forecast"]) <= error(lambda r: sum(past[r[0]].values()) / training)
        assert error(lambda r: r["forecast"]) <= error(lambda r: sum(past[r[0]].values()) / max(len(past[r[0]]), 1))
        assert error(lambda r: r["forecast"]) <= error(lambda r: past[r[0]].get(wanted[0] - dt.timedelta(weeks=1), 0))


def test_forecast_learns_only_from_weeks_before_it(spark):
    until, week = dt.date(2024, 7, 1), dt.timedelta(weeks=1)
    # a made-up category that sells n lines n weeks after its start
    rows = [("toys", until - week * (40 - n), n) for n in range(40)]
    schema = "product_category_name string, week_start date, line_count long"

    def test_part(changed):
        found = demand.forecast_demand(spark.createDataFrame(changed, schema), until, 4).where("split = 'test'")
        return {r["week_start"]: r["forecast"] for r in found.collect()}

    steady = test_part(rows)
    assert set(steady.values()) == {35.0} and len(steady) == 4
    assert test_part(rows[:36] + [("toys", day, 900) for _, day, _ in rows[36:]]) == steady


def test_no_lines_give_no_forecast(spark, tmp_path):
    for name, table in load_tables(spark, data_dir("odd"), tables=["order_items", "shop_orders", "products", "shop_customers", "sellers"]).items():
        table.limit(0).write.parquet(os.path.join(tmp_path, f"{name}.parquet"))
    assert models.weekly_demand_forecast(spark, str(tmp_path)).count() == 0
    assert pipelines.sales_star_schema(spark, str(tmp_path), str(tmp_path / "mart")).count() == 0
