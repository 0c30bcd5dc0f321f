"""The three business reports over stored gold, and views over it that later sessions can open."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeforge.operators import reports
from lakeforge.sources import catalog
from lakeforge.sources.parquet import read_table, write_table
from lakeforge.sources.versions import commits

REPORT_COLUMNS = {
    "customer_id": "long", "customer_name": "string", "category": "string",
    "date": "timestamp_ntz", "orders": "long", "revenue": "double",
}


def _numbered(name: str, report: DataFrame, *order: Column) -> DataFrame:
    """A finished report, of a few rows, with its name and positions."""
    position = F.row_number().over(Window.orderBy(*order)).cast("long")
    columns = [(F.col(c) if c in report.columns else F.lit(None)).cast(kind).alias(c) for c, kind in REPORT_COLUMNS.items()]
    return report.select(F.lit(name).alias("report"), position.alias("position"), *columns)


def gold_reports(spark: SparkSession, gold_dir: str, as_of: str, commit: str | None = None) -> DataFrame:
    """Top customers, category performance and the daily revenue series, read from stored gold alone.

    All tables are read as of one commit, by default the last one, so a refresh that ends meanwhile changes nothing.
    """
    commit = commit or commits(spark, gold_dir)[-1]
    fact, customers, products = (read_table(spark, gold_dir, t, commit=commit) for t in ("fact_orders", "dim_customers", "dim_products"))
    best, by_name = F.desc_nulls_last("revenue"), lambda c: F.asc_nulls_last(c)
    return reduce(DataFrame.unionByName, [
        _numbered("top_customers", reports.top_customers(fact, customers, as_of), best, by_name("customer_id"), by_name("customer_name")),
        _numbered("category_performance", reports.category_performance(fact, products), best, by_name("category")),
        _numbered("daily_revenue_series", reports.daily_revenue_series(fact), by_name("date")),
    ])


def define_gold_views(spark: SparkSession, root: str) -> list[str]:
    """Store the definitions of a view for each gold table and of the two report views under ``root``, replacing earlier ones."""
    queries = catalog.table_queries(spark, os.path.join(root, "gold")) | catalog.REPORT_VIEWS
    rows = [(place, name, query) for place, (name, query) in enumerate(queries.items())]
    write_table(spark.createDataFrame(rows, "position int, name string, query string").coalesce(1), os.path.join(root, "views"), "definitions")
    return list(queries)


def open_gold_views(spark: SparkSession, root: str) -> list[str]:
    """Open the views stored under ``root`` in this session; they always show the gold that is current when they are asked."""
    rows = read_table(spark, os.path.join(root, "views"), "definitions").orderBy("position").collect()
    for row in rows:
        spark.sql(f"CREATE OR REPLACE TEMP VIEW {catalog.quote_ident(row.name)} AS {row.query}")
    return [row.name for row in rows]
