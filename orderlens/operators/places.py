"""Where customers and sellers are, and what distance does to a delivery."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions import count_where, day, days_between, money, percent, ratio
from orderlens.functions.text import folded
from orderlens.operators.delivery import distinct_orders
from orderlens.operators.sellers import distinct_lines

EARTH_RADIUS_KM = 6371.0


def clean_zip_directory(geolocation: DataFrame) -> DataFrame:
    """One row per zip prefix with its most frequent state and city and its median location.

    Repeated rows count once.  City names are compared without case, accents
    and stray blanks.  Medians are exact and taken per coordinate, so a few
    wild coordinates hardly move a prefix.  Ties go to the first text.
    """
    rows = geolocation.select("geolocation_zip_code_prefix", "geolocation_state", "geolocation_city",
                              "geolocation_lat", "geolocation_lng").distinct()
    city = F.trim(F.regexp_replace(folded(F.col("geolocation_city")), r"(?U)\s+", " "))
    return (rows.withColumn("city", city)
            .groupBy(F.col("geolocation_zip_code_prefix").alias("zip_code_prefix"))
            .agg(F.mode("geolocation_state", deterministic=True).alias("state"),
                 F.mode("city", deterministic=True).alias("city"),
                 F.median("geolocation_lat").alias("lat"), F.median("geolocation_lng").alias("lng"),
                 F.count(F.lit(1)).alias("observations")))


def great_circle_km(lat_a: Column, lng_a: Column, lat_b: Column, lng_b: Column) -> Column:
    """Distance in km along the Earth's surface between two points given in degrees (haversine formula)."""
    lat_a, lng_a, lat_b, lng_b = map(F.radians, (lat_a, lng_a, lat_b, lng_b))
    chord = (F.pow(F.sin((lat_b - lat_a) / 2), 2)
             + F.cos(lat_a) * F.cos(lat_b) * F.pow(F.sin((lng_b - lng_a) / 2), 2))
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(chord, F.lit(1.0))))


def shipping_by_distance(items: DataFrame, orders: DataFrame, customers: DataFrame, sellers: DataFrame,
                         directory: DataFrame, band_km: int = 250) -> DataFrame:
    """Per distance band: delivered lines, mean freight, mean delivery days and the share delivered late.

    ``directory`` is the result of :func:`clean_zip_directory`.  Lines whose
    account, seller or zip prefix is unknown have no distance and drop out.
    """
    delivered = distinct_orders(
        orders.where((F.col("order_status") == "delivered") & F.col("order_delivered_customer_date").isNotNull()),
        "customer_id", "order_purchase_timestamp", "order_delivered_customer_date", "order_estimated_delivery_date")

    def located(people: DataFrame, key: str, zip_code: str, end: str) -> DataFrame:
        places = directory.select(F.col("zip_code_prefix").alias(zip_code), F.col("lat").alias(f"lat_{end}"),
                                  F.col("lng").alias(f"lng_{end}"))
        return people.select(key, zip_code).join(places, zip_code).drop(zip_code)

    lines = (distinct_lines(items, "seller_id", "freight_value").join(delivered, "order_id")
             .join(located(customers, "customer_id", "customer_zip_code_prefix", "a"), "customer_id")
             .join(located(sellers, "seller_id", "seller_zip_code_prefix", "b"), "seller_id"))
    distance = great_circle_km(*map(F.col, ("lat_a", "lng_a", "lat_b", "lng_b")))
    late = day("order_delivered_customer_date") > day("order_estimated_delivery_date")
    rows = F.count(F.lit(1))
    return (lines.groupBy((F.floor(distance / band_km) * band_km).cast("int").alias("band_start_km"))
            .agg(rows.alias("line_count"), ratio(money("freight_value"), rows).alias("avg_freight"),
                 F.avg(days_between("order_delivered_customer_date", "order_purchase_timestamp")).alias("avg_delivery_days"),
                 percent(count_where(late), rows).alias("late_rate")))
