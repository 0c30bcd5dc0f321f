"""Parquet layer tables, each replaced whole: see ``versions``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeforge.sources.versions import commit_tables, layer_path, stage_table, version_path


def write_table(df: DataFrame, folder: str, table: str, cluster_by: list[str] | None = None) -> str:
    """Write ``df`` as table ``table`` of a layer, replacing any earlier version whole; returns the path of the new one.

    The table that is there already stays current, and readable, until the new version is complete.
    """
    commit = commit_tables(df.sparkSession, folder, {table: stage_table(df, folder, table, cluster_by)})
    return version_path(df.sparkSession, folder, table, commit)


def read_table(spark: SparkSession, folder: str, table: str, schema=None, commit: str | None = None) -> DataFrame:
    """A table of a layer as of a commit, by default the last one. Tables that other programs put there are read as they are."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(version_path(spark, folder, table, commit) or layer_path(folder, table))
