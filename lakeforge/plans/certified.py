"""Sales tables that pass the quality gate whatever the deliveries hold: rows that break a check are set apart."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeforge.operators import quality, star
from lakeforge.plans.layers import store_tables
from lakeforge.sources.parquet import read_table
from lakeforge.sources.versions import commit_tables, stage_table, staged_path

WITHHELD = "broken_check"


def _unique(table: DataFrame, name: str) -> DataFrame:
    """Equal rows once; of those, all that share a key are marked."""
    (key,) = [c for t, rule, c in quality.SUITE_CHECKS if t == name and rule == "unique"]
    copies = F.count(F.lit(1)).over(Window.partitionBy(key))
    return table.distinct().withColumn(WITHHELD, F.when(copies > 1, f"unique {key}"))


def _complete(table: DataFrame, name: str) -> DataFrame:
    """Rows that miss a value of a checked column are marked with the first such column."""
    checks: list[Column] = [F.when(F.col(c).isNull(), f"non_null {c}") for t, rule, c in quality.SUITE_CHECKS if t == name and rule == "non_null"]
    return table.withColumn(WITHHELD, F.coalesce(*checks))


def certified_gold(spark: SparkSession, silver: dict[str, DataFrame], folder: str, withheld_folder: str) -> DataFrame:
    """Publish customers, products, order headers, lines and the order fact in ``folder``, and store the rows held back, with
    the check that each breaks, in ``withheld_folder``.

    All ten checks run on the stored tables before they become current. If one fails, it is raised and the tables
    published earlier stay. Returns ``(table, rows_in, repeats, withheld, published)``.
    """
    marked = {name: (_unique if name.startswith("dim_") else _complete)(table, name) for name, table in silver.items()}
    work = os.path.join(withheld_folder, "marked")
    store_tables(spark, marked, work)
    marked = {name: read_table(spark, work, name) for name in silver}
    good = {name: table.where(F.col(WITHHELD).isNull()).drop(WITHHELD) for name, table in marked.items()}
    fact = star.fact_orders(good["orders_lines"], good["orders_head"], good["dim_products"])
    marked["fact_orders"] = fact.withColumn(WITHHELD, F.when(F.col("extended_amount") < 0, "non_negative extended_amount"))
    good["fact_orders"] = marked["fact_orders"].where(F.col(WITHHELD).isNull()).drop(WITHHELD)

    staged = {name: stage_table(table, folder, name) for name, table in good.items()}
    stored = {name: spark.read.schema(good[name].schema).parquet(staged_path(folder, name, version)) for name, version in staged.items()}
    quality.quality_gate(quality.suite_report(stored))
    store_tables(spark, {name: table.where(F.col(WITHHELD).isNotNull()) for name, table in marked.items()}, withheld_folder)
    commit_tables(spark, folder, staged)

    parts = {
        "rows_in": {name: silver.get(name, marked[name]) for name in marked},
        "withheld": {name: read_table(spark, withheld_folder, name) for name in marked},
        "published": stored,
    }
    counts = reduce(DataFrame.unionByName, [
        table.groupBy().agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("table"), F.lit(part).alias("part"), "n")
        for part, tables in parts.items() for name, table in tables.items()
    ]).groupBy("table").pivot("part", list(parts)).agg(F.first("n"))
    repeats = F.col("rows_in") - F.col("withheld") - F.col("published")
    return counts.select("table", "rows_in", repeats.alias("repeats"), "withheld", "published")
