"""Layer jobs: raw → silver, silver → gold, both in one run, and the quarantine variant.

Every job writes whole tables (replacing earlier versions) and reports rows written per table
by counting the files it wrote, which Parquet answers from footers without a data scan.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge import schemas
from lakeforge.operators import cleaning, quality, rollups, star
from lakeforge.functions.text import normalise_missing
from lakeforge.operators.generate import dim_calendar
from lakeforge.sources.csv import read_csv
from lakeforge.sources.parquet import read_table, write_table
from lakeforge.sources.raw import read_raw
from lakeforge.sources.versions import commit_tables, stage_table

# Table writes of one layer that run at the same time.
WRITE_THREADS = 4

SILVER_SCHEMAS = {schemas.SILVER_NAMES[t]: s for t, s in schemas.RAW_TABLES.items()}


def _counts(spark: SparkSession, folder: str, tables: list[str], extra: dict[str, str] | None = None) -> DataFrame:
    parts = []
    for t in tables:
        df = read_table(spark, folder, t)
        cols = [F.lit(v).alias(k) for k, v in (extra or {}).items()]
        parts.append(
            df.groupBy().agg(F.count(F.lit(1)).alias("rows")).select(*cols, F.lit(t).alias("table"), "rows")
        )
    return reduce(DataFrame.unionByName, parts)


def store_tables(spark: SparkSession, tables: dict[str, DataFrame], folder: str, clustering: dict[str, list[str]] | None = None) -> str:
    """Write tables as the new version of a layer; they become current together, after the last one is complete.

    The writes run as concurrent Spark jobs (the scheduler shares the cluster between them), so small tables do not
    wait behind large ones. Any failure is raised, and leaves the layer as it was. Returns the name of the commit.
    """
    with ThreadPoolExecutor(max_workers=WRITE_THREADS) as pool:
        stage = {name: pool.submit(stage_table, df, folder, name, (clustering or {}).get(name)) for name, df in tables.items()}
        return commit_tables(spark, folder, {name: done.result() for name, done in stage.items()})


def write_silver(spark: SparkSession, raw_dir: str, silver_dir: str, given: dict[str, DataFrame] | None = None) -> list[str]:
    """Clean each raw table and write it as its silver table; returns the silver names. Raw tables in ``given`` aren't read."""
    raw = {name: (given or {}).get(name) or read_raw(spark, raw_dir, name) for name in cleaning.CLEANERS}
    tables = {schemas.SILVER_NAMES[name]: cleaning.CLEANERS[name](table) for name, table in raw.items()}
    store_tables(spark, tables, silver_dir)
    return list(tables)


# Bronze CSV table name -> (raw table it delivers, declared schema, silver name).
CSV_BRONZE = {
    "customers": ("customers", schemas.CUSTOMERS, "dim_customers"),
    "products": ("products", schemas.PRODUCTS, "dim_products"),
    "orders": ("order_headers", schemas.ORDER_HEADERS, "orders_head"),
    "order_lines": ("order_lines", schemas.ORDER_LINES, "orders_lines"),
    "inventory_movements": ("inventory_movements", schemas.INVENTORY_MOVEMENTS, "inventory_movements"),
    "machine_sensor_readings": ("machine_sensor_readings", schemas.SENSOR_READINGS, "machine_sensor_readings"),
    "downtime_events": ("downtime_events", schemas.DOWNTIME_EVENTS, "downtime_events"),
    "calendar": (None, schemas.CALENDAR, "dim_calendar"),
}


def write_silver_from_csv(spark: SparkSession, bronze_dir: str, silver_dir: str) -> list[str]:
    """Clean a bronze folder of headed CSV tables (``<name>.csv``, as written by the bronze
    generator) into silver, calendar included; returns the silver names written."""
    tables = {}
    for name, (raw_name, schema, silver_name) in CSV_BRONZE.items():
        df = read_csv(spark, os.path.join(bronze_dir, f"{name}.csv"), schema)
        tables[silver_name] = cleaning.clean_calendar(df) if raw_name is None else cleaning.CLEANERS[raw_name](df)
    store_tables(spark, tables, silver_dir)
    return list(tables)


def silver_refresh(spark: SparkSession, raw_dir: str, silver_dir: str) -> DataFrame:
    """Write the seven silver tables and return (table, rows) for each."""
    return _counts(spark, silver_dir, write_silver(spark, raw_dir, silver_dir))


def read_silver(spark: SparkSession, silver_dir: str, name: str) -> DataFrame:
    return read_table(spark, silver_dir, name, SILVER_SCHEMAS[name])


def _calendar(spark: SparkSession, silver_dir: str) -> DataFrame:
    """The silver calendar when the silver folder has one (CSV bronze), else the default."""
    from lakeforge.sources.catalog import list_layer_tables

    if "dim_calendar" in dict(list_layer_tables(spark, silver_dir)):
        return read_table(spark, silver_dir, "dim_calendar", schemas.CALENDAR)
    return dim_calendar(spark)


def gold_tables(spark: SparkSession, silver_dir: str) -> dict[str, DataFrame]:
    """Lazy plans of the seven gold tables over the silver folder."""
    def s(name: str) -> DataFrame:
        return read_silver(spark, silver_dir, name)

    return {
        "fact_orders": star.fact_orders(s("orders_lines"), s("orders_head"), s("dim_products")),
        "dim_customers": s("dim_customers"),
        "dim_products": s("dim_products"),
        "dim_calendar": _calendar(spark, silver_dir),
        "agg_inventory_movements": rollups.agg_inventory_movements(s("inventory_movements")),
        "kpi_machine_hourly": rollups.kpi_machine_hourly(s("machine_sensor_readings")),
        "agg_downtime_daily": rollups.agg_downtime_daily(s("downtime_events")),
    }


# Columns the gold tables are clustered on inside each file, for range filters in reports.
GOLD_CLUSTERING = {
    "fact_orders": ["date"],
    "agg_inventory_movements": ["date", "product_id"],
    "kpi_machine_hourly": ["hour"],
    "agg_downtime_daily": ["date"],
}


def write_gold(spark: SparkSession, silver_dir: str, gold_dir: str) -> list[str]:
    """Build the seven gold tables from silver and make them current together; returns their names."""
    store_tables(spark, gold_tables(spark, silver_dir), gold_dir, GOLD_CLUSTERING)
    return list(schemas.GOLD_TABLES)


def gold_refresh(spark: SparkSession, silver_dir: str, gold_dir: str) -> DataFrame:
    """Write the seven gold tables from silver and return (table, rows) for each."""
    return _counts(spark, gold_dir, write_gold(spark, silver_dir, gold_dir))


def quality_report(spark: SparkSession, silver_dir: str, gold_dir: str) -> DataFrame:
    """The ten-check report over the written silver and gold tables."""
    return quality.suite_report({
        "dim_customers": read_silver(spark, silver_dir, "dim_customers"),
        "dim_products": read_silver(spark, silver_dir, "dim_products"),
        "orders_head": read_silver(spark, silver_dir, "orders_head"),
        "orders_lines": read_silver(spark, silver_dir, "orders_lines"),
        "fact_orders": read_table(spark, gold_dir, "fact_orders"),
    })


def layer_refresh(spark: SparkSession, raw_dir: str, root: str) -> tuple[DataFrame, str | None]:
    """Silver then gold under ``root``, then the quality gate.

    Returns (layer, table, rows) for the fourteen written tables and the gate's failure
    message (None when every check passed). The gate's full report is written to
    ``<root>/quality/dq_suite.parquet``.
    """
    silver_dir = os.path.join(root, "silver")
    gold_dir = os.path.join(root, "gold")
    silver = write_silver(spark, raw_dir, silver_dir)
    gold = write_gold(spark, silver_dir, gold_dir)
    report_path = write_table(quality_report(spark, silver_dir, gold_dir), os.path.join(root, "quality"), "dq_suite")
    try:
        quality.quality_gate(spark.read.parquet(report_path))
        failure = None
    except quality.QualityGateError as err:
        failure = str(err)
    counts = _counts(spark, silver_dir, silver, {"layer": "silver"}).unionByName(
        _counts(spark, gold_dir, gold, {"layer": "gold"})
    )
    return counts.select("layer", "table", "rows"), failure


def silver_quarantine(spark: SparkSession, raw_dir: str, silver_dir: str, quarantine_dir: str) -> DataFrame:
    """Silver refresh that also keeps every dropped raw row, one quarantine table per raw table
    holding the raw columns plus ``dropped_from`` (the table) and ``drop_reason`` (the first
    failing rule); returns (table, reason, rows) per table and reason."""
    write_silver(spark, raw_dir, silver_dir)
    parts = []
    for raw_name in schemas.RAW_TABLES:
        # The rules look at normalised values; what is kept of a row is what was delivered.
        normalised = normalise_missing(read_raw(spark, raw_dir, raw_name).select("*", F.struct("*").alias("delivered")))
        dropped = normalised.select(
            "delivered.*",
            F.lit(raw_name).alias("dropped_from"),
            cleaning.drop_reason(raw_name).alias("drop_reason"),
        ).where(F.col("drop_reason").isNotNull())
        write_table(dropped, quarantine_dir, raw_name)
        parts.append(
            read_table(spark, quarantine_dir, raw_name)
            .groupBy(F.col("dropped_from").alias("table"), F.col("drop_reason").alias("reason"))
            .agg(F.count(F.lit(1)).alias("rows"))
        )
    return reduce(DataFrame.unionByName, parts)
