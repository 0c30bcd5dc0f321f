"""Headed CSV tables, written and read the way the raw feeds are delivered.

Fields are quoted with doubled inner quotes, outer spaces are kept on write and read, and the
reader turns a whole field equal to a null token into null. Text is read as strings and cast to
the declared types by name, so a column order change in the file cannot shift types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructType, TimestampNTZType

from lakeforge.functions.text import NULL_TOKENS, null_if_token

_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "\u0000null\u0000",
    "emptyValue": "",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as a headed CSV folder at ``path``, replacing any earlier copy whole.

    Nulls are written as empty fields, which the reader maps back to null.
    """
    # Zone-less times are written by a plain cast ('YYYY-MM-DD HH:MM:SS[.ffffff]'), which
    # needs no session time zone and keeps microseconds.
    cols = [
        F.col(f.name).cast("string").alias(f.name)
        if isinstance(f.dataType, TimestampNTZType)
        else F.col(f.name)
        for f in df.schema.fields
    ]
    (
        df.select(*cols)
        .write.mode("overwrite")
        .options(**_CSV_OPTIONS)
        .option("nullValue", "")
        .option("emptyValue", '""')
        .csv(path)
    )


def _typed(c, dtype):
    if isinstance(dtype, (LongType, IntegerType)):
        # Integer text such as '3.0' is accepted; anything else that is not an integer fails.
        return F.regexp_replace(c, r"^([+-]?[0-9]+)\.0*$", "$1").cast(dtype)
    return c.cast(dtype)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    tokens: tuple[str, ...] = NULL_TOKENS,
    multi_line: bool = True,
) -> DataFrame:
    """Read a headed CSV folder or file with a declared schema.

    Every column is first read as text and found by its header name; text equal to a null
    token becomes null and the rest is cast to the declared type (ANSI casts, so a bad value
    fails the read). ``multi_line`` allows quoted line breaks; each file is then read by one task, so
    large tables should come in many files.
    """
    # No schema is given to the reader: every column comes back as text named by the header
    # (no inference pass), so declared columns are found by name in any order.
    raw = (
        spark.read.options(**_CSV_OPTIONS)
        .option("inferSchema", "false")
        .option("multiLine", "true" if multi_line else "false")
        .csv(path)
    )
    missing = [f.name for f in schema.fields if f.name not in raw.columns]
    if missing:
        raise ValueError(f"CSV at {path} lacks declared columns {missing}")
    cols = []
    for f in schema.fields:
        c = null_if_token(F.col(f.name), tokens)
        cols.append(_typed(c, f.dataType).alias(f.name))
    return raw.select(*cols)
