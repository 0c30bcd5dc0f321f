"""A small dirty raw data set built in the tests (made up for the tests): nulls, null tokens,
orphans, repeated keys, NaN, non-positive quantities and intervals across midnight."""

from __future__ import annotations

import datetime as dt
import math

from lakeforge import schemas

D = dt.datetime


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


CUSTOMERS = [
    (1, "Ann Lee", " Ann.Lee@Example.COM ", "UK", ts("2022-01-01")),
    (2, "Ann Lee", "ann.lee@example.org", " guinea-bissau ", ts("2022-06-01")),
    (3, "Bo O'Neil", "", "NA", ts("2023-01-01")),
    (4, "Cy Park", "cy@example.net", "USA", ts("2024-01-01")),
]

PRODUCTS = [
    (1, "SKU-00001", "Sensors 1", "Sensors", 10.50),
    (2, "SKU-00002", 'Cable 6", braided', "Cables", 2.25),
    (3, "SKU-00003", "Spare 3", None, 4.00),
]

ORDERS = [
    (1, ts("2024-02-03"), 1, "DELIVERED"),
    (2, ts("2024-02-04"), 1, "CANCELLED"),
    (3, ts("2025-06-01"), 2, "SHIPPED"),
    (4, ts("2024-03-01"), None, "PENDING"),
    (5, ts("2024-03-02"), 99, "SHIPPED"),
    (6, ts("2024-03-03"), 3, "SHIPPED"),
]

ORDER_LINES = [
    (1, 1, 1, 2),
    (2, 2, 1, 1),
    (3, 2, 1, 3),
    (4, 3, 2, 4),
    (5, 4, 2, 2),
    (6, 5, 3, 1),
    (7, 6, 77, 5),
    (8, 1, 2, 0),
    (9, 1, 2, -1),
    (10, None, 1, 1),
    (11, 1, None, 1),
    (12, 1, 1, None),
]

MOVEMENTS = [
    (1, 1, ts("2024-01-01"), "INBOUND", 5),
    (2, 1, ts("2024-01-01"), "INBOUND", 7),
    (3, 2, ts("2024-01-02"), "OUTBOUND", 3),
    (4, 3, ts("2024-01-03"), "RETURN", 0),
    (5, None, ts("2024-01-04"), "INBOUND", 9),
]

READINGS = [
    (1, ts("2024-01-01 00:00:00"), "M1", 20.0, 0.5, 40),
    (2, ts("2024-01-01 00:59:59"), "M1", 22.0, 0.75, 50),
    (3, ts("2024-01-01 01:00:00"), "M1", 30.0, 0.25, 0),
    (4, ts("2024-01-01 00:30:00"), "M1", math.nan, 0.5, 99),
    (5, ts("2024-01-01 00:30:00"), None, 25.0, 0.5, 10),
    (6, None, "M2", 25.0, 0.5, 10),
]

DOWNTIME = [
    (1, "M1", ts("2024-01-01 23:00:00"), ts("2024-01-02 01:00:00"), 120, "Jam"),
    (2, "M1", ts("2024-01-01 23:00:00"), ts("2024-01-01 23:30:00"), 30, "Power"),
    (None, "M1", ts("2024-01-01 05:00:00"), ts("2024-01-01 05:10:00"), 10, "Jam"),
    (4, "M2", ts("2024-01-02 08:00:00"), ts("2024-01-02 08:00:00"), 0, "Unknown"),
    (5, None, ts("2024-01-02 09:00:00"), ts("2024-01-02 09:05:00"), 5, "Quality"),
]

RAW = {
    "customers": (CUSTOMERS, schemas.CUSTOMERS),
    "products": (PRODUCTS, schemas.PRODUCTS),
    "order_headers": (ORDERS, schemas.ORDER_HEADERS),
    "order_lines": (ORDER_LINES, schemas.ORDER_LINES),
    "inventory_movements": (MOVEMENTS, schemas.INVENTORY_MOVEMENTS),
    "machine_sensor_readings": (READINGS, schemas.SENSOR_READINGS),
    "downtime_events": (DOWNTIME, schemas.DOWNTIME_EVENTS),
}


def write_raw(spark, folder: str, overrides: dict | None = None) -> str:
    """Write the raw tables as ``<folder>/<table>.parquet``; ``overrides`` replaces rows."""
    for name, (rows, schema) in RAW.items():
        rows = (overrides or {}).get(name, rows)
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder
