"""The order star schema: the gold order fact and the look-back filter on it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeforge.operators.joins import broadcast_if_small

FACT_COLUMNS = (
    "order_line_id",
    "order_id",
    "product_id",
    "quantity",
    "date",
    "customer_id",
    "status",
    "unit_price",
    "category",
    "extended_amount",
)


def fact_orders(lines: DataFrame, headers: DataFrame, products: DataFrame) -> DataFrame:
    """Each silver order line with its header's date, customer and status and its product's
    price and category, plus ``extended_amount = quantity × unit_price``.

    Both joins are left outer equi-joins: a line without a header or product keeps one row with
    nulls on that side, and repeated headers or products multiply lines (nothing is
    de-duplicated). Lines and headers meet in a shuffle join on ``order_id``; the catalogue is
    broadcast when its estimated size is small, otherwise it is shuffle-joined too.
    """
    head = headers.select(
        "order_id", F.col("order_date").alias("date"), "customer_id", "status"
    )
    prod = broadcast_if_small(products.select("product_id", "unit_price", "category"))
    fact = lines.join(head, "order_id", "left").join(prod, "product_id", "left")
    return fact.withColumn(
        "extended_amount", F.col("quantity").cast("double") * F.col("unit_price")
    ).select(*FACT_COLUMNS)


def lookback_start(as_of: dt.date | str, days: int) -> dt.datetime:
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    start = as_of - dt.timedelta(days=days)
    return dt.datetime(start.year, start.month, start.day)


def recent_orders(fact: DataFrame, as_of: dt.date | str = "2025-02-03", days: int = 365) -> DataFrame:
    """Fact rows dated on or after midnight of ``as_of - days``; no upper bound, null dates out.

    The bound is a constant, so it is pushed into the scan of the header table.
    """
    start = lookback_start(as_of, days).isoformat(sep=" ")
    return fact.where(F.col("date") >= F.expr(f"TIMESTAMP_NTZ'{start}'"))
