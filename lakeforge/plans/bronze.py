"""Populate a bronze folder with seeded synthetic raw tables, parents before children."""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge import schemas
from lakeforge.operators import generate
from lakeforge.sources.csv import read_csv, write_csv


@dataclass(frozen=True)
class BronzeSizes:
    n_customers: int = 1000
    n_products: int = 200
    n_orders: int = 5000
    max_lines: int = 5
    n_movements: int = 10000
    n_readings: int = 20000
    n_downtime: int = 800
    machines: int = 6
    calendar_start: str = "2023-01-01"
    calendar_end: str = "2025-12-31"


BRONZE_SCHEMAS = {
    "customers": schemas.CUSTOMERS,
    "products": schemas.PRODUCTS,
    "orders": schemas.ORDER_HEADERS,
    "order_lines": schemas.ORDER_LINES,
    "inventory_movements": schemas.INVENTORY_MOVEMENTS,
    "machine_sensor_readings": schemas.SENSOR_READINGS,
    "downtime_events": schemas.DOWNTIME_EVENTS,
    "calendar": schemas.CALENDAR,
}


def populate_bronze(spark: SparkSession, folder: str, sizes: BronzeSizes = BronzeSizes(), seed: int = 42) -> DataFrame:
    """Write the eight headed CSV tables (each replacing its old folder) and return
    (table, rows) counted from the written files."""
    tables = {
        "customers": generate.gen_customers(spark, sizes.n_customers, seed),
        "products": generate.gen_products(spark, sizes.n_products, seed),
        "orders": generate.gen_orders(spark, sizes.n_orders, sizes.n_customers, seed),
        "order_lines": generate.gen_order_lines(spark, sizes.n_orders, sizes.n_products, sizes.max_lines, seed),
        "inventory_movements": generate.gen_inventory(spark, sizes.n_movements, sizes.n_products, seed),
        "machine_sensor_readings": generate.gen_sensor_readings(spark, sizes.n_readings, sizes.machines, seed),
        "downtime_events": generate.gen_downtime(spark, sizes.n_downtime, sizes.machines, seed),
        "calendar": generate.dim_calendar(spark, sizes.calendar_start, sizes.calendar_end),
    }
    parts = []
    for name, df in tables.items():
        path = os.path.join(folder, f"{name}.csv")
        write_csv(df, path)
        back = read_csv(spark, path, BRONZE_SCHEMAS[name])
        parts.append(back.groupBy().agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table"), "rows"))
    return reduce(DataFrame.unionByName, parts)
