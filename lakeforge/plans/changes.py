"""What changed between two versions of a table, and bringing a copy up to date with it.

Rows are the same if they are equal in every column, null equal to null. A table may hold copies of a row, so a change is a number of copies.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _summed(parts: list[DataFrame], columns: list[str]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts).groupBy(*columns).agg(F.sum("change").alias("change")).where(F.col("change") != 0)


def row_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """The distinct rows that both hold in different numbers, with ``change``: copies in ``new`` less copies in ``old``."""
    tagged = [table.withColumn("change", F.lit(sign).cast("long")) for table, sign in ((old, -1), (new, 1))]
    return _summed(tagged, old.columns)


def apply_changes(table: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """``table`` with ``changes`` applied. Only rows whose ``key`` occurs in the changes are counted anew."""
    touched = changes.select(F.col(key).alias("touched")).distinct()
    same = table[key].eqNullSafe(F.col("touched"))
    counted = _summed([table.join(touched, same, "left_semi").withColumn("change", F.lit(1).cast("long")), changes], table.columns)
    if not counted.where(F.col("change") < 0).isEmpty():
        raise ValueError("the changes take away rows that the table doesn't hold")
    again = counted.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "change"))).select(*table.columns)
    return table.join(touched, same, "left_anti").unionByName(again)
