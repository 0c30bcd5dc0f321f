"""Shared pieces of the streaming jobs: file sources, runs, partial-aggregate tables."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from lakeforge.sources.versions import file_system


def file_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    name_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A stream of the Parquet files in ``folder`` (optionally only names matching
    ``name_glob``), read with a declared schema."""
    reader = spark.readStream.schema(schema)
    if name_glob:
        reader = reader.option("pathGlobFilter", name_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(folder)


def run_available(writer: DataStreamWriter, name: str | None = None) -> None:
    """Process everything available now in as many micro-batches as the source allows, then
    stop. Progress is in the writer's checkpoint, so a later call resumes where this ended."""
    if name:
        writer = writer.queryName(name)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()


def batch_folder(root: str, batch_id: int) -> str:
    return os.path.join(root, f"batch_id={int(batch_id)}")


def read_kept(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """A table that a stream keeps. The schema is declared, because a stream without usable rows writes no file, and one without
    any rows not even the folder."""
    files, place = file_system(spark, path)
    return spark.read.schema(schema).parquet(path) if files.exists(place) else spark.createDataFrame([], schema)


def among(column: str, parts: DataFrame) -> Column:
    """A filter on the values of partition column ``column`` that occur in ``parts``, as constants, so
    that only their folders are read. One value per touched folder reaches the caller."""
    values = [r[0] for r in parts.select(column).distinct().collect()]
    known = F.col(column).isin([v for v in values if v is not None])
    return known | F.col(column).isNull() if None in values else known


def gathered(df: DataFrame, column: str, files: int = 4) -> DataFrame:
    """``df`` dealt out so that each value of partition column ``column`` gets ``files`` files at most, not one from every task."""
    return df.repartition(column, F.pmod(F.xxhash64(*df.columns), F.lit(files)))


def replace_touched_partitions(
    spark: SparkSession,
    batch_part: DataFrame,
    batch_id: int,
    partial_dir: str,
    table_dir: str,
    partition_col: str,
    combine: Callable[[DataFrame], DataFrame],
) -> None:
    """Store one micro-batch's partial rows, then rebuild the table partitions it touched.

    ``batch_part`` holds partial aggregates (or landed rows) with ``partition_col``. It is
    written under ``partial_dir/batch_id=<id>`` (replacing a half-done earlier attempt of the
    same batch). Then every stored partial of the touched partitions is read back, ``combine``
    turns them into final rows, and only those partitions of ``table_dir`` are replaced.
    """
    schema = batch_part.schema  # declared, because a batch without usable rows writes no file
    gathered(batch_part, partition_col).write.mode("overwrite").partitionBy(partition_col).parquet(batch_folder(partial_dir, batch_id))
    written = spark.read.schema(schema).parquet(batch_folder(partial_dir, batch_id))
    stored = spark.read.schema(schema).parquet(partial_dir).where(among(partition_col, written))
    (
        gathered(combine(stored), partition_col)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(table_dir)
    )
