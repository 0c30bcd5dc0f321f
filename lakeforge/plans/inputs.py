"""Lazy silver and gold inputs built straight from a folder of raw tables.

Nothing here is materialised: each job composes these plans and Catalyst prunes the columns
and pushes the filters it needs down to the Parquet scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeforge.operators import cleaning, star
from lakeforge.sources.raw import read_raw


def raw(spark: SparkSession, raw_dir: str, table: str) -> DataFrame:
    return read_raw(spark, raw_dir, table)


def silver(spark: SparkSession, raw_dir: str, table: str) -> DataFrame:
    """The silver version of raw table ``table`` (its cleaner applied to the raw read)."""
    return cleaning.CLEANERS[table](read_raw(spark, raw_dir, table))


def fact(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The gold order fact over the silver lines, headers and products."""
    return star.fact_orders(
        silver(spark, raw_dir, "order_lines"),
        silver(spark, raw_dir, "order_headers"),
        silver(spark, raw_dir, "products"),
    )
