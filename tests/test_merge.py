"""Keyed upserts: idempotent, order-independent, and safe to rerun."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from oracle import rows_of_spark
from orderlens.plans import pipelines
from orderlens.sources.keyed_table import merge_into, read_latest
from orderlens.sources.schema import struct_type
from orderlens.sources.tables import load_tables


def test_batches_in_any_order_and_repeated_give_one_row_per_key(spark, scratch):
    orders = load_tables(spark, data_dir("odd"), tables=["shop_orders"])["shop_orders"]
    early = orders.where(F.col("order_purchase_timestamp") < "2022-06-01")
    late = orders.where(F.col("order_purchase_timestamp") >= "2022-06-01")
    schema = struct_type("shop_orders")
    a = pipelines.merge_batches(spark, [early, late, early], os.path.join(scratch, "a"),
                                ["order_id"], schema)
    b = pipelines.merge_batches(spark, [late, early], os.path.join(scratch, "b"),
                                ["order_id"], schema)
    expected = orders.dropDuplicates(["order_id"])
    assert Counter(rows_of_spark(a)) == Counter(rows_of_spark(b)) == Counter(rows_of_spark(expected))
    assert a.count() == orders.select("order_id").distinct().count()


def test_updates_replace_existing_rows(spark, scratch):
    target = os.path.join(scratch, "t")
    df = spark.createDataFrame([("k1", 1), ("k2", 2), (None, 3)], "k string, v int")
    merge_into(spark, df, target, ["k"])
    merge_into(spark, spark.createDataFrame([("k2", 20), (None, 30), ("k3", 4)], "k string, v int"),
               target, ["k"])
    got = sorted(rows_of_spark(read_latest(spark, target, df.schema)), key=str)
    assert got == sorted([("k1", 1), ("k2", 20), (None, 30), ("k3", 4)], key=str)


def test_line_merge_keys_on_order_and_line_number(spark, scratch):
    items = load_tables(spark, data_dir("odd"), tables=["order_items"])["order_items"]
    out = pipelines.clean_order_lines_merge(spark, data_dir("odd"), os.path.join(scratch, "l"))
    assert out.count() == items.select("order_id", "order_item_id").distinct().count()
    assert out.columns == [f.name for f in struct_type("order_items")]


def test_stopped_merges_change_nothing_and_can_be_rerun(spark, scratch):
    target = os.path.join(scratch, "t")
    rows = spark.createDataFrame([(i, i) for i in range(40)], "k long, v long").repartition(4)
    # made-up failure: one task stops while others have written their rows
    broken = rows.withColumn("v", F.when(F.col("k") == 39, F.raise_error("stopped").cast("long")).otherwise(-1))
    current = lambda: Counter(rows_of_spark(read_latest(spark, target, rows.schema)))
    with pytest.raises(Exception, match="stopped"):
        merge_into(spark, broken, target, ["k"])
    assert not current()
    merge_into(spark, rows, target, ["k"])
    with pytest.raises(Exception, match="stopped"):
        merge_into(spark, broken, target, ["k"])
    assert current() == Counter((i, i) for i in range(40))
    merge_into(spark, rows.where("k < 20").withColumn("v", F.lit(7).cast("long")), target, ["k"])
    assert current() == Counter((i, 7 if i < 20 else i) for i in range(40))
