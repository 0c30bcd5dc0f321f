"""Versions of the tables in a layer folder.

A table is a folder ``<table>.parquet`` with one sub-folder for each version written. Which version is current stands in the
log of the layer: one small file for each commit, naming the tables it replaces. A commit becomes visible by one rename, with all its
tables together. So readers find a refresh whole or not at all, a refresh that fails leaves everything as it was, and earlier versions stay
readable. Nothing is deleted here; whoever owns the folder removes versions that nobody needs.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

LOG = "layer.log"
PART = "_version"


def layer_path(folder: str, table: str) -> str:
    return os.path.join(folder, f"{table}.parquet")


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system of a path, and the path as it takes it."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), place


def staged_path(folder: str, table: str, version: str) -> str:
    return os.path.join(layer_path(folder, table), f"{PART}={version}")


def stage_table(df: DataFrame, folder: str, table: str, cluster_by: list[str] | None = None) -> str:
    """Write a new version of a table, which readers don't see before it is committed; returns its name.

    ``cluster_by`` sorts rows within each output file, so Parquet row-group statistics let
    later range filters on those columns (dates, hours) skip most of the file without a
    global sort or a change of schema.
    """
    version = f"v{uuid.uuid4().hex}"
    rows = df.sortWithinPartitions(*cluster_by) if cluster_by else df
    rows.write.parquet(staged_path(folder, table, version))
    return version


def commits(spark: SparkSession, folder: str) -> list[str]:
    """The names of all commits of a layer, in order."""
    files, place = file_system(spark, os.path.join(folder, LOG))
    if not files.exists(place):
        return []
    return sorted(name for s in files.listStatus(place) if not (name := s.getPath().getName()).startswith("."))


def commit_tables(spark: SparkSession, folder: str, versions: dict[str, str]) -> str:
    """Make staged versions, given by table, current together; returns the name of the commit."""
    past = commits(spark, folder)
    number = int(past[-1].partition("-")[0]) + 1 if past else 1
    name = f"{number:012d}-{uuid.uuid4().hex[:12]}"
    log = os.path.join(folder, LOG)
    files, hidden = file_system(spark, os.path.join(log, f".{name}"))
    out = files.create(hidden, False)
    out.write("".join(f"{name}\t{table}\t{version}\n" for table, version in versions.items()).encode())
    out.close()
    if not files.rename(hidden, file_system(spark, os.path.join(log, name))[1]):
        raise OSError(f"the commit {name} of {folder} couldn't be stored")
    return name


def version_path(spark: SparkSession, folder: str, table: str, commit: str | None = None) -> str | None:
    """Where a table of a layer lies as of a commit, by default the last one; None if no commit holds it."""
    for name in reversed(commits(spark, folder)):
        if commit is None or name <= commit:
            files, place = file_system(spark, os.path.join(folder, LOG, name))
            entry = files.open(place)
            text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(entry, "UTF-8")
            entry.close()
            for _, held, version in (line.split("\t") for line in text.splitlines()):
                if held == table:
                    return staged_path(folder, table, version)
    return None


def current_version_sql(folder: str, table: str) -> str:
    """A query for the rows of a table as they are when it runs.

    The log is listed before the table, so each version it names is there.
    """
    quoted = [path.replace("`", "``") for path in (os.path.join(folder, LOG), layer_path(folder, table))]
    name = table.replace("\\", "\\\\").replace("'", "\\'")
    return (
        f"WITH entries AS (SELECT split(value, '\\t') AS entry FROM text.`{quoted[0]}`) "
        f"SELECT * EXCEPT ({PART}) FROM parquet.`{quoted[1]}` "
        f"WHERE {PART} = (SELECT max_by(entry[2], entry[0]) FROM entries WHERE entry[1] = '{name}')"
    )
