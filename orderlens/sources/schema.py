"""Declared column schema of the nine raw marketplace tables.

Each table lists the columns the library relies on, in the order the
extracts deliver them, with the Spark type they are bound to.  Files may
carry more columns; those pass through untouched.  Binding is by column
name, never by position.
"""

from __future__ import annotations

from pyspark.sql import types as T

TS = T.TimestampNTZType()
MONEY = T.DecimalType(12, 2)
STR = T.StringType()
INT = T.IntegerType()
DBL = T.DoubleType()

# table name -> ordered (column, type) pairs
TABLES: dict[str, list[tuple[str, T.DataType]]] = {
    "shop_orders": [
        ("order_id", STR),
        ("customer_id", STR),
        ("order_status", STR),
        ("order_purchase_timestamp", TS),
        ("order_approved_at", TS),
        ("order_delivered_carrier_date", TS),
        ("order_delivered_customer_date", TS),
        ("order_estimated_delivery_date", TS),
    ],
    "order_items": [
        ("order_id", STR),
        ("order_item_id", INT),
        ("product_id", STR),
        ("seller_id", STR),
        ("shipping_limit_date", TS),
        ("price", MONEY),
        ("freight_value", MONEY),
    ],
    "order_payments": [
        ("order_id", STR),
        ("payment_sequential", INT),
        ("payment_type", STR),
        ("payment_installments", INT),
        ("payment_value", MONEY),
    ],
    "order_reviews": [
        ("review_id", STR),
        ("order_id", STR),
        ("review_score", INT),
        ("review_comment_title", STR),
        ("review_comment_message", STR),
        ("review_creation_date", TS),
        ("review_answer_timestamp", TS),
    ],
    "shop_customers": [
        ("customer_id", STR),
        ("customer_unique_id", STR),
        ("customer_zip_code_prefix", INT),
        ("customer_city", STR),
        ("customer_state", STR),
    ],
    "geolocation": [
        ("geolocation_zip_code_prefix", INT),
        ("geolocation_lat", DBL),
        ("geolocation_lng", DBL),
        ("geolocation_city", STR),
        ("geolocation_state", STR),
    ],
    "products": [
        ("product_id", STR),
        ("product_category_name", STR),
        ("product_name_lenght", INT),
        ("product_description_lenght", INT),
        ("product_photos_qty", INT),
        ("product_weight_g", INT),
        ("product_length_cm", INT),
        ("product_height_cm", INT),
        ("product_width_cm", INT),
    ],
    "sellers": [
        ("seller_id", STR),
        ("seller_zip_code_prefix", INT),
        ("seller_city", STR),
        ("seller_state", STR),
    ],
    "category_translation": [
        ("product_category_name", STR),
        ("product_category_name_english", STR),
    ],
}

# Every declared column is required: a load fails when one is missing.
REQUIRED: dict[str, list[str]] = {name: [c for c, _ in cols] for name, cols in TABLES.items()}

TABLE_NAMES: tuple[str, ...] = tuple(TABLES)


def struct_type(table: str) -> T.StructType:
    """The declared schema of ``table`` as a StructType (all fields nullable)."""
    return T.StructType([T.StructField(c, t, True) for c, t in TABLES[table]])


def ddl(table: str) -> str:
    """The declared schema of ``table`` as a Spark DDL string."""
    return ", ".join(f"{c} {t.simpleString()}" for c, t in TABLES[table])
