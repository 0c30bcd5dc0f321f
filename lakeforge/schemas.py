"""Declared schemas of the raw (bronze), silver and gold tables.

Schemas are declared rather than inferred: inference costs an extra scan and lets types drift
with the data. Silver tables keep the raw column names and order.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


CUSTOMERS = _struct(
    ("customer_id", LongType()),
    ("customer_name", StringType()),
    ("email", StringType()),
    ("country", StringType()),
    ("created_date", TimestampNTZType()),
)

PRODUCTS = _struct(
    ("product_id", LongType()),
    ("sku", StringType()),
    ("product_name", StringType()),
    ("category", StringType()),
    ("unit_price", DoubleType()),
)

ORDER_HEADERS = _struct(
    ("order_id", LongType()),
    ("order_date", TimestampNTZType()),
    ("customer_id", LongType()),
    ("status", StringType()),
)

ORDER_LINES = _struct(
    ("order_line_id", LongType()),
    ("order_id", LongType()),
    ("product_id", LongType()),
    ("quantity", LongType()),
)

INVENTORY_MOVEMENTS = _struct(
    ("movement_id", LongType()),
    ("product_id", LongType()),
    ("movement_date", TimestampNTZType()),
    ("movement_type", StringType()),
    ("quantity", LongType()),
)

SENSOR_READINGS = _struct(
    ("reading_id", LongType()),
    ("timestamp", TimestampNTZType()),
    ("machine_id", StringType()),
    ("temp_c", DoubleType()),
    ("vibration_g", DoubleType()),
    ("units_per_hour", LongType()),
)

DOWNTIME_EVENTS = _struct(
    ("event_id", LongType()),
    ("machine_id", StringType()),
    ("start_ts", TimestampNTZType()),
    ("end_ts", TimestampNTZType()),
    ("duration_mins", LongType()),
    ("reason", StringType()),
)

CALENDAR = _struct(
    ("date", TimestampNTZType()),
    ("year", LongType()),
    ("month", LongType()),
    ("day", LongType()),
    ("dow", StringType()),
    ("is_weekend", BooleanType()),
)

FACT_ORDERS = _struct(
    ("order_line_id", LongType()),
    ("order_id", LongType()),
    ("product_id", LongType()),
    ("quantity", LongType()),
    ("date", TimestampNTZType()),
    ("customer_id", LongType()),
    ("status", StringType()),
    ("unit_price", DoubleType()),
    ("category", StringType()),
    ("extended_amount", DoubleType()),
)

AGG_INVENTORY = _struct(
    ("date", DateType()),
    ("product_id", LongType()),
    ("movement_type", StringType()),
    ("quantity", LongType()),
)

# Raw table name -> declared schema, in the order parents come before children.
RAW_TABLES: dict[str, StructType] = {
    "customers": CUSTOMERS,
    "products": PRODUCTS,
    "order_headers": ORDER_HEADERS,
    "order_lines": ORDER_LINES,
    "inventory_movements": INVENTORY_MOVEMENTS,
    "machine_sensor_readings": SENSOR_READINGS,
    "downtime_events": DOWNTIME_EVENTS,
}

# Raw table name -> silver table name.
SILVER_NAMES: dict[str, str] = {
    "customers": "dim_customers",
    "products": "dim_products",
    "order_headers": "orders_head",
    "order_lines": "orders_lines",
    "inventory_movements": "inventory_movements",
    "machine_sensor_readings": "machine_sensor_readings",
    "downtime_events": "downtime_events",
}

GOLD_TABLES = (
    "fact_orders",
    "dim_customers",
    "dim_products",
    "dim_calendar",
    "agg_inventory_movements",
    "kpi_machine_hourly",
    "agg_downtime_daily",
)
