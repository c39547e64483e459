"""Table-level jobs: landing, profiling, validation, merges and KPI publishing.

Like the KPI jobs, each takes ``(spark, root)`` with ``root`` holding the
raw tables.  Output folders default to the session's output root
(:mod:`orderlens.session`) and can be passed explicitly.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.operators import churn, customers, delivery, mart, quality, regional, tracking
from orderlens.plans.kpis import kpi_folder
from orderlens.session import ensure_checkpoint_dir, file_system, output_root, scratch_folder
from orderlens.sources.export import NULL_TOKEN, export_csv, read_csv
from orderlens.sources.keyed_table import merge_into, read_latest
from orderlens.sources.landing import land_tables, latest_landing
from orderlens.sources.member_keys import number_members
from orderlens.sources.schema import TABLE_NAMES, struct_type
from orderlens.sources.tables import bind, flag_unfit, load_tables, register_views, scan_csv, table_path

KPI_COUNT_SCHEMA = T.StructType([T.StructField("kpi", T.StringType()),
                                 T.StructField("row_count", T.LongType())])


# --- landing and profiling ----------------------------------------------------------

def raw_table_landing(spark: SparkSession, root: str, landing_root: str | None = None,
                      fmt: str = "parquet") -> DataFrame:
    """Read the nine raw tables by declared names and types and land them as typed Parquet."""
    tables = load_tables(spark, root, fmt)
    target = landing_root or f"{output_root(spark)}/landing"
    return land_tables(spark, tables, target)


def raw_table_profile(spark: SparkSession, root: str) -> DataFrame:
    return quality.raw_table_profile(load_tables(spark, root))


def inferred_csv_load(spark: SparkSession, files: Mapping[str, str]) -> DataFrame:
    """What Spark infers and reads from headed CSV files of unknown types, one row per column.

    ``files`` maps table names to files written by
    :func:`orderlens.sources.export.export_csv`.  Types come from the
    inferring read; values are counted as text, exactly as written.
    """
    reports = []
    for name, path in files.items():
        inferred = scan_csv(spark, path, multiline=True, null_value=NULL_TOKEN)
        text = scan_csv(spark, path, infer_schema=False, multiline=True, null_value=NULL_TOKEN)
        reports.append(quality.inferred_columns(name, inferred.schema, text))
    return reduce(DataFrame.union, reports)


def csv_load_quarantine(spark: SparkSession, path: str, table: str = "order_items",
                        target: str | None = None) -> DataFrame:
    """Load a headed CSV of ``table`` with its declared types and set aside rows that do not fit them.

    In the latest landing under ``target``, ``<table>`` holds the typed rows and ``<table>_quarantine``
    the others whole, as received; a rerun replaces both.  Returns one row per
    unfit value: the row's first two columns, ``column_name`` and ``bad_value``.
    """
    text = flag_unfit(scan_csv(spark, path, infer_schema=False, multiline=True, null_value=NULL_TOKEN), table)
    fits = F.size("unfit") == 0
    where = target or f"{output_root(spark)}/loads"
    land_tables(spark, {table: bind(text.where(fits).drop("unfit"), table),
                        f"{table}_quarantine": text.where(~fits)}, where)
    keys = [F.col(field.name).try_cast(field.dataType).alias(field.name) for field in struct_type(table)[:2]]
    return (spark.read.parquet(table_path(latest_landing(spark, where), f"{table}_quarantine"))
            .select(*keys, F.inline("unfit")))


def repeated_rows_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.repeated_rows_report(load_tables(spark, root))


def referential_integrity_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.referential_integrity_report(load_tables(spark, root))


def payment_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root, tables=["shop_orders", "order_items", "order_payments"])
    return quality.payment_reconciliation(t["shop_orders"], t["order_items"], t["order_payments"])


def orders_validation_quarantine(spark: SparkSession, root: str,
                                 out_root: str | None = None) -> DataFrame:
    """Validate orders: publish the clean table and the quarantine, return the reason report."""
    t = load_tables(spark, root, tables=["shop_orders", "shop_customers"])
    ensure_checkpoint_dir(spark)
    # the flagged rows feed three outputs: join orders to customers once
    flagged = quality.flag_orders(t["shop_orders"], t["shop_customers"]).checkpoint()
    clean, quarantine = quality.clean_and_quarantine(flagged)
    target = out_root or f"{output_root(spark)}/validated"
    clean.write.mode("overwrite").parquet(f"{target}/clean_orders")
    quarantine.write.mode("overwrite").parquet(f"{target}/quarantined_orders")
    return quality.validation_report(flagged)


def order_tracking_table(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Publish one row per order for reports, replacing the previous dataset once the new one is complete."""
    t = load_tables(spark, root, tables=["shop_orders", "order_items", "shop_customers", "order_reviews"])
    rows = tracking.order_tracking(t["shop_orders"], t["order_items"], t["shop_customers"], t["order_reviews"])
    where = target or f"{output_root(spark)}/tracking"
    land_tables(spark, {"order_tracking": rows}, where)
    return spark.read.parquet(table_path(latest_landing(spark, where), "order_tracking"))


def sales_star_schema(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Publish the sales mart: order lines as facts, and the persons, products and sellers they point to.

    Facts and dimensions become visible together.  The numbers of all members
    ever seen are kept under ``target``, so every later run gives them again.
    """
    t = load_tables(spark, root, tables=["order_items", "shop_orders", "shop_customers", "products", "sellers"])
    where = target or f"{output_root(spark)}/sales_mart"
    dimensions = {}
    for name, member, rows in (("person", "customer_unique_id", mart.persons(t["shop_customers"])),
                               ("product", "product_id", t["products"].dropDuplicates(["product_id"])),
                               ("seller", "seller_id", t["sellers"].dropDuplicates(["seller_id"]))):
        numbers = number_members(spark, rows.select(member), f"{where}/{name}_keys")
        dimensions[name] = rows.join(numbers.toDF(member, f"{name}_key"), member)
    facts = mart.sales(t["order_items"], t["shop_orders"], t["shop_customers"], *dimensions.values())
    land_tables(spark, {"sales": facts, **dimensions}, where)
    return spark.read.parquet(table_path(latest_landing(spark, where), "sales"))


# --- questions in SQL ---------------------------------------------------------------

WAITING_BY_SCORE = """
    SELECT review_score, count(*) AS pair_count, avg(fulfillment_time) AS avg_fulfillment_time
    FROM order_reviews JOIN order_fulfillment_time USING (order_id)
    GROUP BY review_score
"""


def sql_over_views(spark: SparkSession, root: str, statement: str = WAITING_BY_SCORE) -> DataFrame:
    """Answer an SQL ``statement`` over the raw tables and three derived relations, all by name.

    Every raw table found under ``root`` becomes a temporary view, and so do
    ``order_fulfillment_time``, ``return_processing_time`` and ``frequency``
    where their tables are there.  By default: how long customers had waited
    at each review score.
    """
    def there(name: str) -> bool:
        fs, path = file_system(spark, table_path(root, name))
        return fs.exists(path)

    views = load_tables(spark, root, tables=[name for name in TABLE_NAMES if there(name)])
    orders, reviews = views.get("shop_orders"), views.get("order_reviews")
    if orders is not None:
        views["order_fulfillment_time"] = delivery.order_fulfillment_time(orders)
        views["frequency"] = customers.purchase_frequency(orders)
        if reviews is not None:
            views["return_processing_time"] = delivery.return_processing_time(reviews, orders)
    register_views(views)
    return spark.sql(statement)


# --- merges -------------------------------------------------------------------------

def merge_batches(spark: SparkSession, batches: Sequence[DataFrame], target: str,
                  keys: list[str], schema: T.StructType) -> DataFrame:
    """Upsert each batch in turn into the keyed table at ``target``; returns the final table."""
    for batch in batches:
        merge_into(spark, batch.select(*schema.names), target, keys)
    return read_latest(spark, target, schema)


def clean_orders_merge(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Upsert the raw orders into a clean orders table keyed by ``order_id``."""
    (orders,) = load_tables(spark, root, tables=["shop_orders"]).values()
    where = target or scratch_folder(spark, "clean_orders")
    return merge_batches(spark, [orders], where, ["order_id"], struct_type("shop_orders"))


def clean_order_lines_merge(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Upsert the raw order lines into a clean lines table keyed by ``(order_id, order_item_id)``."""
    (items,) = load_tables(spark, root, tables=["order_items"]).values()
    where = target or scratch_folder(spark, "clean_order_lines")
    return merge_batches(spark, [items], where, ["order_id", "order_item_id"], struct_type("order_items"))


# --- publishing ---------------------------------------------------------------------

def _delayed(t):
    return delivery.delayed_order_lines(t["order_items"], t["shop_orders"], t["products"])


KpiBuilder = Callable[[Mapping[str, DataFrame], int, int], DataFrame]

# KPI name -> builder over the loaded tables, with (days, below_score)
KPI_BUILDERS: dict[str, KpiBuilder] = {
    "delayed_order_lines": lambda t, d, b: _delayed(t),
    "delivery_time_by_state": lambda t, d, b: regional.delivery_time_by_state(
        t["shop_orders"], t["shop_customers"], t["geolocation"]),
    "order_completion_rate": lambda t, d, b: delivery.order_completion_rate(t["shop_orders"]),
    "avg_shipping_time": lambda t, d, b: delivery.avg_shipping_time(t["order_items"],
                                                                    t["shop_orders"]),
    "supplier_lead_time": lambda t, d, b: delivery.supplier_lead_time(t["order_items"],
                                                                      t["shop_orders"]),
    "churn_rate_by_state": lambda t, d, b: regional.churn_rate_by_state(
        t["shop_orders"], t["shop_customers"], t["geolocation"], d),
    "customer_lifetime_value": lambda t, d, b: customers.customer_lifetime_value(
        t["shop_orders"], t["order_payments"], t["shop_customers"]),
    "revenue_by_customer_category": lambda t, d, b: customers.revenue_by_customer_category(
        t["order_items"], t["shop_orders"], t["products"], t["shop_customers"]),
    "customer_purchase_behavior": lambda t, d, b: customers.customer_purchase_behavior(
        t["shop_customers"], t["shop_orders"], t["order_items"]),
    "churn_rate": lambda t, d, b: churn.churn_rate(t["shop_orders"], d),
    "satisfaction_by_state": lambda t, d, b: regional.satisfaction_by_state(
        t["shop_orders"], t["shop_customers"], t["geolocation"], t["order_reviews"]),
    "avg_fulfillment_time": lambda t, d, b: delivery.avg_fulfillment_time(
        delivery.order_fulfillment_time(t["shop_orders"])),
    "avg_return_processing_time": lambda t, d, b: delivery.avg_return_processing_time(
        delivery.return_processing_time(t["order_reviews"], t["shop_orders"], b)),
}

# the daily scheduled set, in the order the daily chain ran them
DAILY_KPIS = ("delayed_order_lines", "delivery_time_by_state", "order_completion_rate",
              "avg_shipping_time", "supplier_lead_time", "churn_rate_by_state",
              "customer_lifetime_value")

# the full analysis run's twelve exported KPIs
NOTEBOOK_KPIS = ("delayed_order_lines", "avg_shipping_time", "revenue_by_customer_category",
                 "customer_lifetime_value", "customer_purchase_behavior", "churn_rate",
                 "satisfaction_by_state", "avg_fulfillment_time", "supplier_lead_time",
                 "avg_return_processing_time", "delivery_time_by_state", "churn_rate_by_state")


# what the KPIs read of tables that hold much more
KPI_COLUMNS = {"products": ("product_id", "product_category_name"),
               "shop_customers": ("customer_id", "customer_unique_id", "customer_zip_code_prefix"),
               "geolocation": ("geolocation_zip_code_prefix", "geolocation_state"),
               "order_reviews": ("review_id", "order_id", "review_score", "review_creation_date")}

DAILY_TABLES = ("shop_orders", "order_items", "products", "shop_customers", "geolocation",
                "order_payments")


def publish_kpis(spark: SparkSession, tables: Mapping[str, DataFrame], out_root: str,
                 names: Sequence[str] = DAILY_KPIS, days: int = 180,
                 below_score: int = 3, concurrent: int = 4) -> DataFrame:
    """Compute each named KPI from the loaded tables and write it as CSV under ``out_root``.

    Each table is read once: the first KPI that needs a part of it leaves its
    columns on the executors, in memory or on disk, for the others.  Each KPI
    is evaluated once, by its write, which also counts its rows.
    The KPIs are independent, so up to ``concurrent`` writes are submitted
    at once and their stages share the executors.  Returns ``(kpi, row_count)``.
    """
    from concurrent.futures import ThreadPoolExecutor

    shared = {name: df.select(*KPI_COLUMNS.get(name, df.columns)).persist(StorageLevel.MEMORY_AND_DISK)
              for name, df in tables.items()}

    def write(name: str) -> tuple[str, int]:
        df = KPI_BUILDERS[name](shared, days, below_score)
        return name, export_csv(df, f"{out_root.rstrip('/')}/{name}")

    try:
        with ThreadPoolExecutor(max_workers=max(1, concurrent)) as pool:
            counts = list(pool.map(write, names))
    finally:
        for df in shared.values():
            df.unpersist()
    return spark.createDataFrame(counts, KPI_COUNT_SCHEMA)


def daily_kpi_publish(spark: SparkSession, root: str, out_root: str | None = None,
                      days: int = 180) -> DataFrame:
    """The daily job: the standard KPI set from the raw tables, one CSV folder per KPI."""
    tables = load_tables(spark, root, tables=DAILY_TABLES)
    target = out_root or f"{output_root(spark)}/daily"
    return publish_kpis(spark, tables, target, DAILY_KPIS, days)


def notebook_kpi_export(spark: SparkSession, root: str, out_root: str | None = None,
                        days: int = 180, below_score: int = 3) -> DataFrame:
    """The full analysis run: the twelve exported KPIs, one CSV folder per KPI."""
    tables = load_tables(spark, root, tables=(*DAILY_TABLES, "order_reviews"))
    target = out_root or f"{output_root(spark)}/analysis"
    return publish_kpis(spark, tables, target, NOTEBOOK_KPIS, days, below_score)


STATE_DELIVERY_SCHEMA = T.StructType([T.StructField("state", T.StringType()),
                                      T.StructField("avg_delivery_time", T.DoubleType())])


def kpi_csv_export(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Export the sorted delivery-time-by-state report as one headed CSV file and read it back."""
    t = load_tables(spark, root, tables=["shop_orders", "shop_customers", "geolocation"])
    report = regional.delivery_time_by_state(t["shop_orders"], t["shop_customers"],
                                             t["geolocation"])
    where = target or kpi_folder(spark, "delivery_time_by_state_file")
    export_csv(report, where, single_file=True)
    return read_csv(spark, where, STATE_DELIVERY_SCHEMA)

