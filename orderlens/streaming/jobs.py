"""Structured Streaming jobs over arriving order, line, payment and review files.

Each table arrives as Parquet files in a folder (or is one Parquet file);
files are taken in arrival order, about ``bytes_per_trigger`` per micro-batch
(one file at least).
Every job keeps its progress in a checkpoint folder and its output in a
table folder, both in shared storage; a restart with the same two folders
resumes after the last committed batch, neither losing nor repeating rows:

* append-only results go to Spark's file sink, which commits each batch's
  files through its own log, so a replayed batch is not written twice;
* updatable results are upserted from ``foreachBatch`` into a keyed table
  (:mod:`orderlens.sources.keyed_table`); the upsert of a batch is
  idempotent, so replaying it after a failure changes nothing.

Rows may arrive arbitrarily late, so by default joins and de-duplication
keep their keys in the state store without a watermark; the state grows
with the number of distinct orders, which is why the jobs ask for the
RocksDB state store (with changelog checkpoints) when the session still
uses the in-memory default.

``run_*`` functions start a query, wait until the available input is
processed and return the result table; by default they use fresh folders
under the session's output root.
"""

from __future__ import annotations

import datetime as _dt
import posixpath
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.functions import day, days_between
from orderlens.operators.delivery import DELAYED_LINE_COLUMNS
from orderlens.operators.enrich import late_to_carrier
from orderlens.operators.tracking import missed_deliveries
from orderlens.operators.visits import EVENT_SCHEMA, GAP, SESSION_SCHEMA, activity_sessions
from orderlens.session import ensure_checkpoint_dir, file_system, scratch_folder
from orderlens.sources.keyed_table import merge_into, read_latest, replace_latest
from orderlens.sources.schema import struct_type
from orderlens.sources.tables import read_table, table_path

STATE_PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = ("org.apache.spark.sql.execution.streaming.state."
                    "RocksDBStateStoreProvider")
MEMORY_PROVIDER = ("org.apache.spark.sql.execution.streaming.state."
                   "HDFSBackedStateStoreProvider")

BATCH_BYTES = 16 * 1024 ** 3


@dataclass(frozen=True)
class StreamFolders:
    """Where one streaming job keeps its progress and its result."""

    checkpoint: str
    output: str

    @staticmethod
    def fresh(spark: SparkSession, job: str) -> StreamFolders:
        base = scratch_folder(spark, f"streams/{job}")
        return StreamFolders(f"{base}/checkpoint", f"{base}/output")


CHANGELOG_CONF = "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"


def _prefer_rocksdb(spark: SparkSession) -> None:
    """Keep large state on executor disk, checkpointing only each batch's changes."""
    current = spark.conf.get(STATE_PROVIDER_CONF, MEMORY_PROVIDER)
    if current == MEMORY_PROVIDER:
        spark.conf.set(STATE_PROVIDER_CONF, ROCKSDB_PROVIDER)
        spark.conf.set(CHANGELOG_CONF, "true")


def table_stream(spark: SparkSession, location: str, table: str,
                 bytes_per_trigger: int = BATCH_BYTES, schema: T.StructType | None = None) -> DataFrame:
    """A stream of ``table``'s rows from a folder of arriving Parquet files, or one file.

    ``location`` is either that folder or the root holding ``<table>.parquet``.
    ``schema`` is only needed for tables without a declared one.
    """
    path = table_path(location, table) if not location.rstrip("/").endswith(".parquet") else location
    reader = (spark.readStream.schema(schema or struct_type(table))
              .option("maxBytesPerTrigger", bytes_per_trigger))
    fs, location_path = file_system(spark, path)
    if fs.getFileStatus(location_path).isFile():
        return (reader.option("pathGlobFilter", posixpath.basename(path))
                .parquet(posixpath.dirname(path.rstrip("/"))))
    return reader.parquet(path)


def _await(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _append(stream: DataFrame, folders: StreamFolders, trigger_once: bool = True):
    writer = (stream.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", folders.checkpoint).option("path", folders.output))
    writer = writer.trigger(availableNow=True) if trigger_once else writer
    return writer.start()


def _each_batch(stream: DataFrame, folders: StreamFolders, act: Callable[[DataFrame], None],
                trigger_once: bool = True):
    writer = (stream.writeStream.outputMode("update").foreachBatch(lambda batch, _epoch: act(batch))
              .option("checkpointLocation", folders.checkpoint))
    writer = writer.trigger(availableNow=True) if trigger_once else writer
    return writer.start()


def _upsert(stream: DataFrame, folders: StreamFolders, keys: list[str], trigger_once: bool = True):
    return _each_batch(stream, folders, lambda batch: merge_into(stream.sparkSession, batch, folders.output, keys),
                       trigger_once)


# --- stream definitions ---------------------------------------------------------

def delayed_lines(items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Late-to-carrier lines from a line stream, an order stream and the product table.

    A stream-stream inner join on ``order_id`` emits every (line, order)
    pair once, whichever arrives first; the lateness test is part of the
    join condition and the product lookup is a stream-static join.
    """
    lines = items.select("order_id", "seller_id", "shipping_limit_date", "price",
                         "freight_value", "product_id")
    handed = orders.select("order_id", "customer_id", "order_status", "order_purchase_timestamp",
                           "order_delivered_carrier_date", "order_delivered_customer_date",
                           "order_estimated_delivery_date")
    late = lines.join(handed, "order_id").where(late_to_carrier())
    return (late.join(products.select("product_id", "product_category_name"), "product_id")
            .select(*DELAYED_LINE_COLUMNS))


def distinct_order_stream(orders: DataFrame, columns: list[str]) -> DataFrame:
    """Each order id once, keeping ``columns``.

    Every order id ever seen stays in the state store, so a copy arriving
    any time later is still recognised.
    """
    cols = ["order_id", *[c for c in columns if c != "order_id"]]
    return orders.select(*cols).dropDuplicates(["order_id"])


def order_status_counts(orders: DataFrame) -> DataFrame:
    """Distinct orders per status; copies of an order count once however late they come."""
    return (distinct_order_stream(orders, ["order_status"])
            .groupBy("order_status").agg(F.count(F.lit(1)).alias("order_count")))


def daily_purchase_counts(orders: DataFrame) -> DataFrame:
    """Distinct orders per purchase date, late orders updating their day's row."""
    return (distinct_order_stream(orders, ["order_purchase_timestamp"])
            .groupBy(day("order_purchase_timestamp").alias("purchase_date"))
            .agg(F.count(F.lit(1)).alias("order_count")))


def late_deliveries(orders: DataFrame) -> DataFrame:
    """Each order once, when seen delivered on a later day than estimated."""
    late = orders.where(day("order_delivered_customer_date") > day("order_estimated_delivery_date"))
    cols = ["customer_id", "order_status", "order_estimated_delivery_date",
            "order_delivered_customer_date"]
    return (distinct_order_stream(late, cols)
            .withColumn("days_late", days_between("order_delivered_customer_date",
                                                  "order_estimated_delivery_date")))


def low_review_alerts(reviews: DataFrame, orders: DataFrame, below_score: int = 3) -> DataFrame:
    """Low reviews paired with every row of their order, in either arrival order."""
    low = reviews.where(F.col("review_score") < F.lit(below_score)).select(
        "review_id", "order_id", "review_creation_date")
    return (low.join(orders.select("order_id", "order_delivered_customer_date"), "order_id")
            .select("review_id", days_between("review_creation_date",
                                              "order_delivered_customer_date")
                    .alias("return_processing_time")))


def lifetime_values(payments: DataFrame, orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Exact sum of each person's payments, from a payment stream and the order and customer tables.

    Payments already seen and each person's sum are kept as state, so a
    batch adds its new payments to the persons it touches and reads no
    earlier payment again.
    """
    once = (payments.select("order_id", "payment_sequential", "payment_value")
            .dropDuplicates(["order_id", "payment_sequential"]))
    owners = (orders.select("order_id", "customer_id").join(customers, "customer_id")
              .select("order_id", "customer_unique_id").distinct())
    return (once.join(owners, "order_id").groupBy("customer_unique_id")
            .agg(F.sum("payment_value").cast("double").alias("lifetime_value")))


# --- runnable jobs -----------------------------------------------------------------

def run_delayed_lines_stream(spark: SparkSession, root: str,
                             folders: StreamFolders | None = None,
                             bytes_per_trigger: int = BATCH_BYTES) -> DataFrame:
    _prefer_rocksdb(spark)
    folders = folders or StreamFolders.fresh(spark, "delayed_lines")
    stream = delayed_lines(table_stream(spark, root, "order_items", bytes_per_trigger),
                           table_stream(spark, root, "shop_orders", bytes_per_trigger),
                           read_table(spark, root, "products"))
    _await(_append(stream, folders))
    return spark.read.parquet(folders.output).select(*DELAYED_LINE_COLUMNS)


def run_order_status_counts_stream(spark: SparkSession, root: str,
                                   folders: StreamFolders | None = None,
                                   bytes_per_trigger: int = BATCH_BYTES) -> DataFrame:
    _prefer_rocksdb(spark)
    folders = folders or StreamFolders.fresh(spark, "order_status_counts")
    orders = table_stream(spark, root, "shop_orders", bytes_per_trigger)
    _await(_upsert(order_status_counts(orders), folders, ["order_status"]))
    schema = T.StructType([T.StructField("order_status", T.StringType()),
                           T.StructField("order_count", T.LongType())])
    return read_latest(spark, folders.output, schema)


def run_daily_purchase_counts_stream(spark: SparkSession, root: str,
                                     folders: StreamFolders | None = None,
                                     bytes_per_trigger: int = BATCH_BYTES) -> DataFrame:
    _prefer_rocksdb(spark)
    folders = folders or StreamFolders.fresh(spark, "daily_purchase_counts")
    orders = table_stream(spark, root, "shop_orders", bytes_per_trigger)
    _await(_upsert(daily_purchase_counts(orders), folders, ["purchase_date"]))
    schema = T.StructType([T.StructField("purchase_date", T.DateType()),
                           T.StructField("order_count", T.LongType())])
    return read_latest(spark, folders.output, schema)


def run_late_deliveries_stream(spark: SparkSession, root: str,
                               folders: StreamFolders | None = None,
                               bytes_per_trigger: int = BATCH_BYTES) -> DataFrame:
    _prefer_rocksdb(spark)
    folders = folders or StreamFolders.fresh(spark, "late_deliveries")
    orders = table_stream(spark, root, "shop_orders", bytes_per_trigger)
    _await(_append(late_deliveries(orders), folders))
    return spark.read.parquet(folders.output).select(
        "order_id", "customer_id", "order_status", "order_estimated_delivery_date",
        "order_delivered_customer_date", "days_late")


def run_low_review_alerts_stream(spark: SparkSession, root: str, below_score: int = 3,
                                 folders: StreamFolders | None = None,
                                 bytes_per_trigger: int = BATCH_BYTES) -> DataFrame:
    _prefer_rocksdb(spark)
    folders = folders or StreamFolders.fresh(spark, "low_review_alerts")
    stream = low_review_alerts(table_stream(spark, root, "order_reviews", bytes_per_trigger),
                               table_stream(spark, root, "shop_orders", bytes_per_trigger),
                               below_score)
    _await(_append(stream, folders))
    return spark.read.parquet(folders.output).select("review_id", "return_processing_time")


def run_lifetime_value_upsert_stream(spark: SparkSession, root: str,
                                     folders: StreamFolders | None = None,
                                     bytes_per_trigger: int = BATCH_BYTES) -> DataFrame:
    """Keep per-person lifetime value current as payment files arrive."""
    _prefer_rocksdb(spark)
    folders = folders or StreamFolders.fresh(spark, "lifetime_value")
    values = lifetime_values(table_stream(spark, root, "order_payments", bytes_per_trigger),
                             read_table(spark, root, "shop_orders"), read_table(spark, root, "shop_customers"))
    _await(_upsert(values, folders, ["customer_unique_id"]))
    schema = T.StructType([T.StructField("customer_unique_id", T.StringType()),
                           T.StructField("lifetime_value", T.DoubleType())])
    return read_latest(spark, folders.output, schema)


def _merge_sessions(spark: SparkSession, batch: DataFrame, output: str, gap: _dt.timedelta) -> None:
    """Bring the session table at ``output`` up to date with a batch of events.

    Per user, only the stretch from the first to the last session that the
    batch touches is worked out again, from the events kept for it.
    """
    history = f"{output}/events"
    new = batch.where("user_id is not null and ts is not null")
    # first kept, then counted: an event that a replayed batch keeps twice still counts once
    new.withColumn("day", day("ts")).write.mode("append").partitionBy("day").parquet(history)
    old = read_latest(spark, f"{output}/sessions", SESSION_SCHEMA)
    bounds = new.groupBy("user_id").agg(F.min("ts").alias("first"), F.max("ts").alias("last"))
    touched = (old.join(bounds, "user_id")
               .where((F.col("session_end") >= F.col("first") - F.lit(gap)) & (F.col("session_start") <= F.col("last") + F.lit(gap)))
               .groupBy("user_id").agg(F.min("session_start").alias("first"), F.max("session_end").alias("last")))
    stretch = bounds.union(touched).groupBy("user_id").agg(F.min("first").alias("first"), F.max("last").alias("last")).checkpoint()
    days = stretch.agg(F.min(day("first")), F.max(day("last"))).first()
    events = (spark.read.schema(T.StructType([*EVENT_SCHEMA.fields, T.StructField("day", T.DateType())])).parquet(history)
              .where(F.col("day").between(*days)).join(stretch, "user_id").where("ts between first and last"))
    kept = old.join(stretch, (old["user_id"] == stretch["user_id"]) & old["session_start"].between(
        stretch["first"], stretch["last"]), "left_anti")
    replace_latest(kept.union(activity_sessions(events, gap)), f"{output}/sessions")


def run_activity_sessions_stream(spark: SparkSession, root: str, gap: _dt.timedelta = GAP,
                                 folders: StreamFolders | None = None,
                                 bytes_per_trigger: int = BATCH_BYTES) -> DataFrame:
    """Keep a table of users' visits current as activity events arrive, however late."""
    ensure_checkpoint_dir(spark)
    folders = folders or StreamFolders.fresh(spark, "activity_sessions")
    events = table_stream(spark, root, "events", bytes_per_trigger, EVENT_SCHEMA)

    def merge(batch: DataFrame) -> None:
        if not batch.where("user_id is not null and ts is not null").isEmpty():
            _merge_sessions(spark, batch, folders.output, gap)

    _await(_each_batch(events, folders, merge))
    return read_latest(spark, f"{folders.output}/sessions", SESSION_SCHEMA)


ALERT_SCHEMA = T.StructType([T.StructField("order_id", T.StringType()), T.StructField("customer_id", T.StringType()),
                             T.StructField("alert_date", T.DateType()), T.StructField("stage", T.StringType())])


def raise_alerts(spark: SparkSession, missed: DataFrame, output: str, today: _dt.date) -> None:
    """Append an alert for every order that is overdue ``today``, and remember the others.

    ``missed`` holds newly seen orders; those remembered from earlier calls
    fall due by the date alone.  An order with an alert never gets another,
    so a call that stopped halfway can be repeated.
    """
    alerts = spark.read.schema(ALERT_SCHEMA).parquet(f"{output}/alerts") if _exists(spark, f"{output}/alerts") else \
        spark.createDataFrame([], ALERT_SCHEMA)
    waiting = (read_latest(spark, f"{output}/waiting", ALERT_SCHEMA).union(missed).dropDuplicates(["order_id"])
               .join(alerts.select("order_id"), "order_id", "left_anti").select(*ALERT_SCHEMA.names).checkpoint())
    due = F.col("alert_date") <= F.lit(today)
    waiting.where(due).write.mode("append").parquet(f"{output}/alerts")
    replace_latest(waiting.where(~due), f"{output}/waiting")


def _exists(spark: SparkSession, path: str) -> bool:
    fs, location = file_system(spark, path)
    return fs.exists(location)


def run_missing_delivery_alerts_stream(spark: SparkSession, root: str, today: _dt.date | None = None,
                                       folders: StreamFolders | None = None,
                                       bytes_per_trigger: int = BATCH_BYTES) -> DataFrame:
    """One alert for each order that is not delivered by the end of its estimated day.

    The date moves on with the latest purchase seen, so any order's arrival
    can make others fall due.  A daily run that passes ``today`` raises the
    alerts of that date even if nothing arrived.
    """
    ensure_checkpoint_dir(spark)
    folders = folders or StreamFolders.fresh(spark, "missing_deliveries")
    clock = T.StructType([T.StructField("latest", T.DateType())])

    def handle(batch: DataFrame) -> None:
        seen = batch.select(day("order_purchase_timestamp").alias("latest")).union(
            read_latest(spark, f"{folders.output}/clock", clock)).agg(F.max("latest").alias("latest"))
        latest = seen.first()["latest"]
        if latest is None:
            return
        raise_alerts(spark, missed_deliveries(batch), folders.output, latest)
        replace_latest(spark.createDataFrame([(latest,)], clock), f"{folders.output}/clock")

    _await(_each_batch(table_stream(spark, root, "shop_orders", bytes_per_trigger), folders, handle))
    if today is not None:
        raise_alerts(spark, spark.createDataFrame([], ALERT_SCHEMA), folders.output, today)
    if not _exists(spark, f"{folders.output}/alerts"):
        return spark.createDataFrame([], ALERT_SCHEMA)
    return spark.read.schema(ALERT_SCHEMA).parquet(f"{folders.output}/alerts")
