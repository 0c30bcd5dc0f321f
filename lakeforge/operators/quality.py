"""Data-quality checks that return a report instead of stopping at the first problem.

Each check is one aggregation per table running on the executors; only the counts are small
enough to reach the driver, and only the quality gate collects them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def _missing(df: DataFrame, column: str) -> Column:
    c = F.col(column)
    dtype = df.schema[column].dataType
    if isinstance(dtype, (DoubleType, FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def non_null_counts(df: DataFrame, table: str, columns: list[str] | None = None) -> DataFrame:
    """(table, column, rows, violations, passed): null (or NaN) values per column, one scan."""
    columns = columns or df.columns
    aggs = [F.count(F.lit(1)).alias("__rows")] + [
        F.count_if(_missing(df, c)).alias(f"__v{i}") for i, c in enumerate(columns)
    ]
    wide = df.agg(*aggs)
    stacked = wide.select(
        F.col("__rows").alias("rows"),
        F.explode(
            F.array(*[
                F.struct(F.lit(c).alias("column"), F.col(f"__v{i}").alias("violations"))
                for i, c in enumerate(columns)
            ])
        ).alias("v"),
    )
    return stacked.select(
        F.lit(table).alias("table"),
        F.col("v.column").alias("column"),
        "rows",
        F.col("v.violations").alias("violations"),
        (F.col("v.violations") == 0).alias("passed"),
    )


def unique_counts(df: DataFrame, table: str, key: str) -> DataFrame:
    """(table, column, rows, distinct_keys, violations, passed) for a one-column key.

    All nulls count as one key value. Rows are pre-counted per key, so a hot key is merged on
    the map side before the shuffle.
    """
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    totals = per_key.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("rows"),
        F.count(F.lit(1)).alias("distinct_keys"),
    )
    return totals.select(
        F.lit(table).alias("table"),
        F.lit(key).alias("column"),
        "rows",
        "distinct_keys",
        (F.col("rows") - F.col("distinct_keys")).alias("violations"),
        (F.col("rows") == F.col("distinct_keys")).alias("passed"),
    )


def negative_counts(df: DataFrame, table: str, column: str) -> DataFrame:
    """(table, column, violations, passed): values below zero; zero, null and NaN pass."""
    return df.agg(F.count_if(F.col(column) < 0).alias("violations")).select(
        F.lit(table).alias("table"),
        F.lit(column).alias("column"),
        "violations",
        (F.col("violations") == 0).alias("passed"),
    )


def orphan_counts(child: DataFrame, child_name: str, child_key: str,
                  parent: DataFrame, parent_name: str, parent_key: str) -> DataFrame:
    """(child, parent, orphan_rows, orphan_keys): non-null child keys with no parent row.

    Child rows are first counted per key (map-side combine), so the anti-join sees each key
    once however many rows carry it.
    """
    per_key = (
        child.where(F.col(child_key).isNotNull())
        .groupBy(F.col(child_key).alias("k"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    parents = parent.select(F.col(parent_key).alias("k")).where(F.col("k").isNotNull()).distinct()
    orphans = per_key.join(parents, "k", "left_anti")
    return orphans.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("orphan_rows"),
        F.count(F.lit(1)).alias("orphan_keys"),
    ).select(
        F.lit(f"{child_name}.{child_key}").alias("child"),
        F.lit(f"{parent_name}.{parent_key}").alias("parent"),
        "orphan_rows",
        "orphan_keys",
    )


def duplicate_profile(df: DataFrame, table: str) -> DataFrame:
    """(table, rows, distinct_rows, repeated_rows, conflicting_keys) for one table.

    Rows are compared on all columns (null equals null, NaN equals NaN). A conflicting key is a
    non-null value of the first column carried by two or more distinct rows.
    """
    key = df.columns[0]
    variants = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
    per_key = variants.groupBy(key).agg(
        F.count(F.lit(1)).alias("variants"), F.sum("n").alias("n")
    )
    totals = per_key.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("rows"),
        F.coalesce(F.sum("variants"), F.lit(0)).cast("long").alias("distinct_rows"),
        F.count_if(F.col(key).isNotNull() & (F.col("variants") > 1)).alias("conflicting_keys"),
    )
    return totals.select(
        F.lit(table).alias("table"),
        "rows",
        "distinct_rows",
        (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"),
        "conflicting_keys",
    )


# The quality gate's ten checks in position order: (table, rule, column).
SUITE_CHECKS = [
    ("dim_customers", "unique", "customer_id"),
    ("dim_products", "unique", "product_id"),
    ("orders_head", "non_null", "order_id"),
    ("orders_head", "non_null", "customer_id"),
    ("orders_head", "non_null", "order_date"),
    ("orders_lines", "non_null", "order_line_id"),
    ("orders_lines", "non_null", "order_id"),
    ("orders_lines", "non_null", "product_id"),
    ("orders_lines", "non_null", "quantity"),
    ("fact_orders", "non_negative", "extended_amount"),
]


def suite_report(tables: dict[str, DataFrame]) -> DataFrame:
    """(position, table, rule, columns, violations, passed) for the ten gate checks.

    ``tables`` maps dim_customers, dim_products, orders_head, orders_lines and fact_orders to
    their DataFrames. The non-null checks of one table share a single scan.
    """
    parts = []
    nn_cache: dict[str, DataFrame] = {}
    for pos, (table, rule, column) in enumerate(SUITE_CHECKS, start=1):
        df = tables[table]
        if rule == "unique":
            part = unique_counts(df, table, column).select("violations")
        elif rule == "non_null":
            if table not in nn_cache:
                cols = [c for t, r, c in SUITE_CHECKS if t == table and r == "non_null"]
                nn_cache[table] = non_null_counts(df, table, cols)
            part = nn_cache[table].where(F.col("column") == column).select("violations")
        else:
            part = negative_counts(df, table, column).select("violations")
        parts.append(
            part.select(
                F.lit(pos).cast("long").alias("position"),
                F.lit(table).alias("table"),
                F.lit(rule).alias("rule"),
                F.lit(column).alias("columns"),
                F.col("violations").cast("long").alias("violations"),
                (F.col("violations") == 0).alias("passed"),
            )
        )
    return _union(parts)


class QualityGateError(AssertionError):
    """Raised by the quality gate with the message of the first failing check."""


def failure_message(table: str, rule: str, column: str) -> str:
    if rule == "unique":
        return f"{table}: duplicates on ['{column}']"
    if rule == "non_null":
        return f"{table}: column '{column}' contains nulls"
    return f"{table}: negative {column}"


def quality_gate(report: DataFrame) -> list[dict]:
    """Collect the ten-row report, then raise QualityGateError for the first failing check.

    Every check has been computed before anything is decided. Returns the rows when all pass.
    """
    rows = [r.asDict() for r in report.orderBy("position").collect()]
    for r in rows:
        if not r["passed"]:
            raise QualityGateError(failure_message(r["table"], r["rule"], r["columns"]))
    return rows
