"""Write-then-read jobs that prove a table survives a storage format unchanged."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge import schemas
from lakeforge.sources.csv import read_csv, write_csv
from lakeforge.sources.parquet import read_table, write_table
from lakeforge.sources.raw import read_raw


def csv_roundtrip(spark: SparkSession, raw_dir: str, folder: str) -> DataFrame:
    """Write the raw product catalogue as a headed CSV folder (replacing any older copy) and
    read it back with the declared schema and the null tokens."""
    path = os.path.join(folder, "products.csv")
    write_csv(read_raw(spark, raw_dir, "products"), path)
    return read_csv(spark, path, schemas.PRODUCTS)


def multiset_comparison(table: str, before: DataFrame, after: DataFrame) -> DataFrame:
    """(table, rows_in, rows_out, same): ``same`` when both hold the same rows with the same
    multiplicities (null equals null, NaN equals NaN), computed by one aggregation."""
    cols = before.columns
    tagged = before.select(*cols, F.lit(1).alias("__in"), F.lit(0).alias("__out")).unionByName(
        after.select(*cols, F.lit(0).alias("__in"), F.lit(1).alias("__out"))
    )
    per_row = tagged.groupBy(*cols).agg(F.sum("__in").alias("n_in"), F.sum("__out").alias("n_out"))
    return per_row.agg(
        F.coalesce(F.sum("n_in"), F.lit(0)).cast("long").alias("rows_in"),
        F.coalesce(F.sum("n_out"), F.lit(0)).cast("long").alias("rows_out"),
        (F.count_if(F.col("n_in") != F.col("n_out")) == 0).alias("same"),
    ).select(F.lit(table).alias("table"), "rows_in", "rows_out", "same")


def parquet_roundtrip(spark: SparkSession, raw_dir: str, folder: str) -> DataFrame:
    """Write each raw table as Parquet (replacing any older copy), read it back and compare."""
    parts = []
    for name, schema in schemas.RAW_TABLES.items():
        original = read_raw(spark, raw_dir, name)
        write_table(original, folder, name)
        parts.append(multiset_comparison(name, original, read_table(spark, folder, name, schema)))
    return reduce(DataFrame.unionByName, parts)
