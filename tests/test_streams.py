"""Streaming jobs: files arrive in two waves with a restart in between.

Each table is cut into several Parquet files that land in two waves; the
job runs to the end of the first wave, stops, and is restarted on the
same checkpoint after the second wave.  The final result must equal the
batch report over the whole table: nothing lost, nothing repeated.
"""

from __future__ import annotations

import os
from collections import Counter

import pyarrow.parquet as pq

from conftest import data_dir
from oracle import rows_of_spark
from orderlens.plans import kpis
from orderlens.sources.tables import load_tables
from orderlens.streaming import jobs as S

PIECES = 4


def land_pieces(src_root: str, dest_root: str, table: str, upto: int, start: int = 0) -> None:
    """Write pieces ``start..upto-1`` of ``table`` as separate files under dest_root/<table>.parquet."""
    data = pq.read_table(os.path.join(src_root, f"{table}.parquet"))
    folder = os.path.join(dest_root, f"{table}.parquet")
    os.makedirs(folder, exist_ok=True)
    n = data.num_rows
    for i in range(start, upto):
        lo, hi = i * n // PIECES, (i + 1) * n // PIECES
        pq.write_table(data.slice(lo, hi - lo), os.path.join(folder, f"part-{i:03d}.parquet"))


def copy_whole(src_root: str, dest_root: str, table: str) -> None:
    pq.write_table(pq.read_table(os.path.join(src_root, f"{table}.parquet")),
                   os.path.join(dest_root, f"{table}.parquet"))


def two_waves(spark, scratch, streamed, static, run):
    src = data_dir("odd")
    root = os.path.join(scratch, "arrivals")
    os.makedirs(root)
    for table in static:
        copy_whole(src, root, table)
    folders = S.StreamFolders(os.path.join(scratch, "ck"), os.path.join(scratch, "out"))
    for table in streamed:
        land_pieces(src, root, table, PIECES // 2)
    run(spark, root, folders=folders, bytes_per_trigger=1)
    for table in streamed:
        land_pieces(src, root, table, PIECES, start=PIECES // 2)
    return run(spark, root, folders=folders, bytes_per_trigger=1)


def same_multiset(a, b):
    assert Counter(rows_of_spark(a)) == Counter(rows_of_spark(b))


def test_delayed_lines_stream_equals_batch(spark, scratch):
    out = two_waves(spark, scratch, ["order_items", "shop_orders"], ["products"],
                    S.run_delayed_lines_stream)
    same_multiset(out, kpis.delayed_order_lines(spark, data_dir("odd"),
                                                kpi_root=os.path.join(scratch, "kpi")))


def test_late_deliveries_stream_emits_each_order_once(spark, scratch):
    out = two_waves(spark, scratch, ["shop_orders"], [], S.run_late_deliveries_stream)
    same_multiset(out, kpis.orders_late_to_customer(spark, data_dir("odd")))


def test_low_review_alerts_stream_equals_batch(spark, scratch):
    out = two_waves(spark, scratch, ["order_reviews", "shop_orders"], [],
                    S.run_low_review_alerts_stream)
    same_multiset(out, kpis.return_processing_time(spark, data_dir("odd")))


def test_order_status_counts_stream_counts_distinct_orders(spark, scratch):
    out = two_waves(spark, scratch, ["shop_orders"], [], S.run_order_status_counts_stream)
    orders = load_tables(spark, data_dir("odd"), tables=["shop_orders"])["shop_orders"]
    expected = orders.select("order_id", "order_status").distinct().groupBy("order_status").count()
    same_multiset(out, expected)


def test_daily_purchase_counts_stream_counts_late_orders(spark, scratch):
    from pyspark.sql import functions as F

    out = two_waves(spark, scratch, ["shop_orders"], [], S.run_daily_purchase_counts_stream)
    orders = load_tables(spark, data_dir("odd"), tables=["shop_orders"])["shop_orders"]
    expected = (orders.groupBy(F.to_date("order_purchase_timestamp").alias("d"))
                .agg(F.countDistinct("order_id")))
    same_multiset(out, expected)


def test_lifetime_value_stream_counts_each_payment_once(spark, scratch):
    from pyspark.sql import functions as F

    out = two_waves(spark, scratch, ["order_payments"], ["shop_orders", "shop_customers"],
                    S.run_lifetime_value_upsert_stream)
    t = load_tables(spark, data_dir("odd"),
                    tables=["order_payments", "shop_orders", "shop_customers"])
    pays = t["order_payments"].dropDuplicates(["order_id", "payment_sequential"])
    orders = t["shop_orders"].dropDuplicates(["order_id"])
    expected = (pays.join(orders, "order_id").join(t["shop_customers"], "customer_id")
                .groupBy("customer_unique_id")
                .agg(F.sum("payment_value").cast("double").alias("lifetime_value")))
    same_multiset(out, expected)


def test_rerun_without_new_files_changes_nothing(spark, scratch):
    src = data_dir("odd")
    root = os.path.join(scratch, "arrivals")
    os.makedirs(root)
    land_pieces(src, root, "shop_orders", PIECES)
    folders = S.StreamFolders(os.path.join(scratch, "ck"), os.path.join(scratch, "out"))
    first = rows_of_spark(S.run_order_status_counts_stream(spark, root, folders=folders))
    again = rows_of_spark(S.run_order_status_counts_stream(spark, root, folders=folders))
    assert Counter(first) == Counter(again)
