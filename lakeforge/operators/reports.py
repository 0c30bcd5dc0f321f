"""Sales reports over the gold order fact.

Revenue is summed exactly (see ``functions.numeric``). Reports that join the fact to customers
first reduce the fact to one row per customer (or finer grain where distinct orders are
counted), so a customer with a large share of all orders does not skew the join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeforge.functions.numeric import micros_sum, micros_to_double
from lakeforge.functions.times import month_start
from lakeforge.operators.joins import broadcast_if_small
from lakeforge.operators.star import recent_orders

def _dec_sum(c: str) -> F.Column:
    return micros_sum(c)


def _to_double(c: F.Column) -> F.Column:
    return micros_to_double(c)


def daily_revenue(fact: DataFrame) -> DataFrame:
    """Revenue per order date; days without orders are absent, null date is its own row."""
    return fact.groupBy("date").agg(_to_double(_dec_sum("extended_amount")).alias("revenue"))


def daily_revenue_series(fact: DataFrame) -> DataFrame:
    """Daily revenue in ascending date order with the null-date row last."""
    return daily_revenue(fact).orderBy(F.asc_nulls_last("date"))


def _customer_sums(fact: DataFrame) -> DataFrame:
    return (
        fact.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(_dec_sum("extended_amount").alias("amount"))
    )


def _with_customers(per_customer: DataFrame, customers: DataFrame) -> DataFrame:
    names = broadcast_if_small(customers.select("customer_id", "customer_name"))
    return per_customer.join(names, "customer_id", "inner")


def customer_lifetime_value(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """All-time revenue per (customer_id, customer_name) of customers with fact lines.

    A customer id matching several customer rows counts each line once per match.
    """
    joined = _with_customers(_customer_sums(fact), customers)
    return joined.groupBy("customer_id", "customer_name").agg(
        _to_double(F.sum("amount")).alias("lifetime_value")
    )


def top_customers(
    fact: DataFrame,
    customers: DataFrame,
    as_of: dt.date | str = "2025-02-03",
    days: int = 365,
    k: int = 10,
) -> DataFrame:
    """The ``k`` customers with the most revenue dated on or after ``as_of - days``.

    Ordered by revenue descending (null last), then customer_id and customer_name ascending;
    the sort and limit run as one distributed top-k.
    """
    recent = recent_orders(fact, as_of, days)
    joined = _with_customers(_customer_sums(recent), customers)
    ranked = joined.groupBy("customer_id", "customer_name").agg(
        _to_double(F.sum("amount")).alias("revenue")
    )
    return ranked.orderBy(
        F.desc_nulls_last("revenue"), F.asc_nulls_last("customer_id"), F.asc_nulls_last("customer_name")
    ).limit(k)


def category_performance(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct orders and revenue per catalogue category, highest revenue first.

    The fact is joined again to the catalogue (inner), so category is the product row's and
    repeated product rows multiply fact rows once more.
    """
    prod = broadcast_if_small(products.select("product_id", "category"))
    joined = fact.select("order_id", "product_id", "extended_amount").join(prod, "product_id", "inner")
    per_order = joined.groupBy("category", "order_id").agg(_dec_sum("extended_amount").alias("amount"))
    return (
        per_order.groupBy("category")
        .agg(F.count("order_id").alias("orders"), _to_double(F.sum("amount")).alias("revenue"))
        .orderBy(F.desc_nulls_last("revenue"), F.asc_nulls_last("category"))
    )


def revenue_by_status(fact: DataFrame) -> DataFrame:
    """Lines, distinct orders and revenue per recorded status (exact text, null kept)."""
    per_order = fact.groupBy("status", "order_id").agg(
        F.count(F.lit(1)).alias("lines"), _dec_sum("extended_amount").alias("amount")
    )
    return per_order.groupBy("status").agg(
        F.sum("lines").alias("lines"),
        F.count("order_id").alias("orders"),
        _to_double(F.sum("amount")).alias("revenue"),
    )


def category_month_rollup(fact: DataFrame) -> DataFrame:
    """Revenue and lines per (category, month), per category, and in total, in one result.

    One ROLLUP aggregation; ``grouping_id`` tells subtotal rows from null data values.
    """
    rolled = (
        fact.select("category", month_start(F.col("date")).alias("month"), "extended_amount")
        .rollup("category", "month")
        .agg(
            F.grouping_id().alias("gid"),
            F.count(F.lit(1)).alias("lines"),
            _to_double(_dec_sum("extended_amount")).alias("revenue"),
        )
    )
    level = (
        F.when(F.col("gid") == 0, "category_month")
        .when(F.col("gid") == 1, "category")
        .otherwise("total")
    )
    return rolled.select(level.alias("level"), "category", "month", "lines", "revenue")


def top_products_per_category(fact: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` highest-revenue products of each fact category (null category is a group).

    Revenue is aggregated per (category, product) first, so the ranking window sees at most one
    row per catalogue product.
    """
    from pyspark.sql import Window

    per_product = (
        fact.where(F.col("product_id").isNotNull())
        .groupBy("category", "product_id")
        .agg(_to_double(_dec_sum("extended_amount")).alias("revenue"))
    )
    w = Window.partitionBy("category").orderBy(F.desc_nulls_last("revenue"), F.asc("product_id"))
    return (
        per_product.withColumn("rank", F.row_number().over(w).cast("long"))
        .where(F.col("rank") <= k)
        .select("category", "rank", "product_id", "revenue")
    )


def daily_revenue_7d_avg(fact: DataFrame) -> DataFrame:
    """Trailing seven-calendar-day average of daily revenue for each order date.

    Each day's revenue is spread to the seven days whose window contains it and summed per
    target day, so the window is a distributed aggregation rather than one ordered partition.
    Days without orders count as zero; the average is null when no day in the window has a
    non-null revenue.
    """
    daily = fact.where(F.col("date").isNotNull()).groupBy("date").agg(
        _dec_sum("extended_amount").alias("revenue_dec")
    )
    spread = daily.select(
        F.explode(F.sequence(F.lit(0), F.lit(6))).alias("offset"),
        F.to_date("date").alias("day"),
        "revenue_dec",
    ).select(F.date_add("day", F.col("offset")).alias("day"), "revenue_dec")
    window_sums = spread.groupBy("day").agg(F.sum("revenue_dec").alias("window_dec"))
    return (
        daily.withColumn("day", F.to_date("date"))
        .join(window_sums, "day", "left")
        .select(
            "date",
            _to_double(F.col("revenue_dec")).alias("revenue"),
            (_to_double(F.col("window_dec")) / 7.0).alias("revenue_7d"),
        )
    )


def order_value_histogram(fact: DataFrame, width: float = 100.0) -> DataFrame:
    """Orders and revenue per bucket of order total (``floor(total / width) * width``)."""
    totals = fact.groupBy("order_id").agg(_dec_sum("extended_amount").alias("total"))
    bucket = (F.floor(micros_to_double(F.col("total")) / width) * width).cast("double")
    return totals.groupBy(bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("orders"), _to_double(F.sum("total")).alias("revenue")
    )


def weekend_revenue_split(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Lines and revenue on weekend days versus weekdays (inner match to the calendar)."""
    cal = broadcast_if_small(calendar.select("date", "is_weekend"))
    per_day = fact.where(F.col("date").isNotNull()).groupBy("date").agg(
        F.count(F.lit(1)).alias("lines"), _dec_sum("extended_amount").alias("amount")
    )
    return per_day.join(cal, "date", "inner").groupBy("is_weekend").agg(
        F.sum("lines").alias("lines"), _to_double(F.sum("amount")).alias("revenue")
    )


def monthly_revenue_by_country(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Distinct orders and revenue per (month, cleaned country); nulls kept as groups.

    The fact is reduced to one row per (customer, month, order) before the customer join.
    """
    per_order = (
        fact.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", month_start(F.col("date")).alias("month"), "order_id")
        .agg(_dec_sum("extended_amount").alias("amount"))
    )
    countries = broadcast_if_small(customers.select("customer_id", "country"))
    joined = per_order.join(countries, "customer_id", "inner")
    per_country_order = joined.groupBy("month", "country", "order_id").agg(
        F.sum("amount").alias("amount")
    )
    return per_country_order.groupBy("month", "country").agg(
        F.count("order_id").alias("orders"), _to_double(F.sum("amount")).alias("revenue")
    )
