"""Raw (bronze) tables as delivered: one Parquet table per name in a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from lakeforge import schemas


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_raw(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read raw table ``name`` from ``folder`` with its declared schema (no inference).

    Columns are matched by name; a stored type that differs from the declared one fails the read.
    """
    return spark.read.schema(schemas.RAW_TABLES[name]).parquet(table_path(folder, name))
