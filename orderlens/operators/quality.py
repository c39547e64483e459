"""Data-quality reports over the raw tables.

The extracts are re-sent, partly orphaned and sometimes inconsistent.
These reports measure that without changing the data, plus one
validation step that splits orders into a clean table and a quarantine.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.functions import count_where

# child table, child column, parent table, parent column
RELATIONS: tuple[tuple[str, str, str, str], ...] = (
    ("shop_orders", "customer_id", "shop_customers", "customer_id"),
    ("order_items", "order_id", "shop_orders", "order_id"),
    ("order_payments", "order_id", "shop_orders", "order_id"),
    ("order_reviews", "order_id", "shop_orders", "order_id"),
    ("order_items", "product_id", "products", "product_id"),
    ("order_items", "seller_id", "sellers", "seller_id"),
    ("shop_customers", "customer_zip_code_prefix", "geolocation", "geolocation_zip_code_prefix"),
    ("sellers", "seller_zip_code_prefix", "geolocation", "geolocation_zip_code_prefix"),
    ("products", "product_category_name", "category_translation", "product_category_name"),
)


def table_profile(name: str, df: DataFrame) -> DataFrame:
    """One row per column: position, short type name, non-NULL count and table row count.

    All counts come from a single aggregate over one scan; the wide row is
    then unpivoted into one row per column.
    """
    cols = df.columns
    counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.count(F.col(f"`{c}`")).alias(f"_c{i}") for i, c in enumerate(cols)])
    entries = [F.struct(F.lit(i + 1).alias("ordinal"), F.lit(c).alias("column_name"),
                        F.lit(t).alias("data_type"), F.col(f"_c{i}").alias("non_null_count"))
               for i, (c, t) in enumerate(df.dtypes)]
    return (counts.select(F.explode(F.array(*entries)).alias("e"), "_rows")
            .select(F.lit(name).alias("table_name"), "e.ordinal", "e.column_name", "e.data_type",
                    "e.non_null_count", F.col("_rows").alias("row_count")))


def raw_table_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """:func:`table_profile` of every table, stacked."""
    parts = [table_profile(name, df) for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _hashable(df: DataFrame) -> list[F.Column]:
    """Columns for a row hash in which values that group as equal hash as equal.

    Grouping treats 0.0 and -0.0, and every NaN, as one value; the hash
    would not, so floating columns are normalised first.
    """
    out = []
    for name, dtype in df.dtypes:
        c = F.col(f"`{name}`")
        if dtype in ("double", "float"):
            c = (F.when(F.isnan(c), F.lit(float("nan"))).when(c == 0, F.lit(0.0)).otherwise(c))
        out.append(c)
    return out


def repeated_rows(name: str, df: DataFrame) -> DataFrame:
    """Rows, distinct rows (NULLs equal) and distinct non-NULL first-column values of a table.

    Distinct rows are counted exactly in two steps so that whole rows (with
    long free text) are not shuffled: rows are first counted per 64-bit
    row hash, a shuffle of eight bytes per row; a hash seen once is one
    distinct row; only rows whose hash repeats (re-sent copies, or the rare
    collision) are compared in full.  The two extra counts are scalar
    subqueries.
    """
    first = F.col(f"`{df.columns[0]}`")
    hashed = df.withColumn("_h", F.xxhash64(*_hashable(df)))
    per_hash = hashed.groupBy("_h").agg(F.count(F.lit(1)).alias("_n"))
    shared = per_hash.where(F.col("_n") > 1).select("_h")
    repeated_distinct = (hashed.join(shared, "_h", "left_semi").drop("_h").distinct()
                         .agg(F.count(F.lit(1))).scalar())
    first_distinct = df.agg(F.countDistinct(first)).scalar()
    return per_hash.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("row_count"),
        F.count_if(F.col("_n") == 1).alias("_single")).select(
        F.lit(name).alias("table_name"), "row_count",
        (F.col("_single") + repeated_distinct).alias("distinct_row_count"),
        first_distinct.alias("first_column_distinct"))


def repeated_rows_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    parts = [repeated_rows(name, df) for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def orphans(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """Child rows and distinct values whose non-NULL reference has no equal parent value.

    Child values are counted first (map-side), so a value held by a third
    of the rows reaches the anti-join as one row; the anti-join then sees
    only distinct values on both sides.
    """
    values = (child.where(F.col(child_col).isNotNull())
              .groupBy(F.col(child_col).alias("_v")).agg(F.count(F.lit(1)).alias("_n")))
    keys = parent.select(F.col(parent_col).alias("_v")).where(F.col("_v").isNotNull()).distinct()
    missing = values.join(keys, "_v", "left_anti")
    return missing.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("orphan_rows"),
                       F.count(F.lit(1)).alias("orphan_keys"))


def referential_integrity_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per declared relation: orphan rows and orphan keys, zeros included."""
    parts = []
    for child, ccol, parent, pcol in RELATIONS:
        parts.append(orphans(tables[child], ccol, tables[parent], pcol).select(
            F.lit(child).alias("child_table"), F.lit(ccol).alias("child_column"),
            F.lit(parent).alias("parent_table"), "orphan_rows", "orphan_keys"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --- order validation ---------------------------------------------------------

REASONS = ("repeated_row", "unknown_account", "delivered_without_date", "date_order")


def _before(a: str, b: str) -> F.Column:
    """``a`` is a non-NULL timestamp earlier than the non-NULL ``b``."""
    return F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) < F.col(b))


def flag_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Every order row with one boolean column per row-level rule it breaks."""
    known = customers.select("customer_id").distinct().withColumn("_known", F.lit(True))
    purchase = "order_purchase_timestamp"
    date_order = (_before("order_approved_at", purchase)
                  | _before("order_delivered_carrier_date", purchase)
                  | _before("order_delivered_customer_date", purchase)
                  | _before("order_delivered_customer_date", "order_delivered_carrier_date"))
    return (orders.join(known, "customer_id", "left")
            .select(*orders.columns,
                    F.col("_known").isNull().alias("unknown_account"),
                    ((F.col("order_status") == F.lit("delivered"))
                     & F.col("order_delivered_customer_date").isNull())
                    .alias("delivered_without_date"),
                    date_order.alias("date_order")))


def validation_report(flagged: DataFrame) -> DataFrame:
    """``(order_id, reason, row_count)`` for every reason an order's rows meet.

    One grouping by ``order_id`` counts all rules at once; ``repeated_row``
    counts all rows of an order that occurs more than once.
    """
    per_order = flagged.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("rows"),
        count_where(F.col("unknown_account")).alias("unknown_account"),
        count_where(F.col("delivered_without_date")).alias("delivered_without_date"),
        count_where(F.col("date_order")).alias("date_order"))
    entries = F.array(
        F.struct(F.lit("repeated_row").alias("reason"),
                 F.when(F.col("rows") > 1, F.col("rows")).otherwise(0).alias("row_count")),
        *[F.struct(F.lit(r).alias("reason"), F.col(r).alias("row_count")) for r in REASONS[1:]])
    return (per_order.select("order_id", F.explode(entries).alias("e"))
            .where(F.col("e.row_count") > 0)
            .select("order_id", "e.reason", F.col("e.row_count").cast("bigint").alias("row_count")))


def clean_and_quarantine(flagged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Clean orders (one row per order breaking no row rule) and the failing rows with reasons.

    Repetition alone does not fail an order: its copies collapse to one
    clean row.  An order whose any row breaks a rule is quarantined whole.
    """
    rules = ["unknown_account", "delivered_without_date", "date_order"]
    reasons = F.filter(F.array(*[F.when(F.col(r), F.lit(r)) for r in rules]),
                       lambda x: x.isNotNull())
    with_reasons = flagged.withColumn("reasons", reasons)
    failing_ids = (with_reasons.where(F.size("reasons") > 0).select("order_id").distinct())
    base_cols = [c for c in flagged.columns if c not in rules]
    clean = (with_reasons.join(failing_ids, "order_id", "left_anti")
             .select(*base_cols).dropDuplicates(["order_id"]))
    quarantine = with_reasons.where(F.size("reasons") > 0).select(*base_cols, "reasons")
    return clean, quarantine


def payment_reconciliation(orders: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    """Per distinct order: distinct lines and their price plus freight, distinct payments, difference.

    Lines and payments are reduced to one row per order before the two
    left joins, all on ``order_id``; amounts are exact decimals until the
    final conversion to double.
    """
    lines = (items.select("order_id", "order_item_id", "price", "freight_value")
             .dropDuplicates(["order_id", "order_item_id"])
             .groupBy("order_id")
             .agg(F.count(F.lit(1)).alias("line_count"),
                  F.sum(F.col("price") + F.col("freight_value")).alias("_items")))
    paid = (payments.select("order_id", "payment_sequential", "payment_value")
            .dropDuplicates(["order_id", "payment_sequential"])
            .groupBy("order_id")
            .agg(F.count(F.lit(1)).alias("payment_count"),
                 F.sum("payment_value").alias("_paid")))
    ids = orders.select("order_id").distinct()
    zero = F.lit(0).cast("decimal(12,2)")
    joined = ids.join(lines, "order_id", "left").join(paid, "order_id", "left")
    items_total = F.coalesce(F.col("_items"), zero)
    paid_total = F.coalesce(F.col("_paid"), zero)
    return joined.select(
        "order_id",
        F.coalesce(F.col("line_count"), F.lit(0)).cast("bigint").alias("line_count"),
        items_total.cast("double").alias("items_total"),
        F.coalesce(F.col("payment_count"), F.lit(0)).cast("bigint").alias("payment_count"),
        paid_total.cast("double").alias("payments_total"),
        (paid_total - items_total).cast("double").alias("difference"))


def _kind(dtype: T.DataType) -> str:
    """Plain name of an inferred type: integer, number, timestamp or string."""
    if isinstance(dtype, T.IntegralType) or isinstance(dtype, T.DecimalType) and dtype.scale == 0:
        return "integer"
    if isinstance(dtype, T.NumericType):
        return "number"
    return "timestamp" if isinstance(dtype, (T.DateType, T.TimestampType, T.TimestampNTZType)) else "string"


def inferred_columns(table: str, inferred: T.StructType, text: DataFrame) -> DataFrame:
    """Per column of ``table``: its inferred type, and rows, non-NULL and distinct values of ``text``.

    ``text`` holds the same columns unparsed.  Each value is counted under its
    column first, so a value that fills a column is one row from then on.
    """
    cells = text.select(F.posexplode(F.array(*[text[f"`{name}`"] for name in text.columns])).alias("at", "value"))
    counts = (cells.groupBy("at", "value").agg(F.count(F.lit(1)).alias("n")).groupBy("at")
              .agg(F.sum("n").alias("rows"), F.sum(F.when(F.col("value").isNotNull(), F.col("n"))).alias("filled"),
                   F.count("value").alias("distinct")))
    columns = text.sparkSession.createDataFrame(
        [(table, at + 1, field.name, _kind(field.dataType)) for at, field in enumerate(inferred)],
        "table_name string, ordinal int, column_name string, inferred_type string")
    return columns.join(counts, F.col("ordinal") == F.col("at") + 1, "left").select(
        "table_name", "ordinal", "column_name", "inferred_type",
        *[F.coalesce(source, F.lit(0)).alias(name) for source, name in (
            ("rows", "row_count"), ("filled", "non_null_count"), ("distinct", "distinct_count"))])
