"""Approximate aggregates that stay cheap at any scale.

Sketches are built per group on the map side and merged in the shuffle, so each group's
state is a fixed few kilobytes however many rows it covers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeforge.functions.numeric import exact_sum
from lakeforge.functions.times import floor_hour


def approx_distinct_customers_daily(fact: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct customers per order date from an HLL sketch (2^lg_k buckets).

    With lg_k = 14 the relative standard error is about 0.8%; small sets are held as exact
    coupon lists inside the sketch, so counts below a few hundred come out exact.
    """
    rows = fact.where(F.col("date").isNotNull() & F.col("customer_id").isNotNull())
    return rows.groupBy("date").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_k)).cast("double").alias("customers_est")
    )


def approx_order_value_quantiles(fact: DataFrame, qs: tuple[float, ...] = (0.5, 0.9, 0.99),
                                 accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of order totals; rank error at most 1/accuracy of the orders."""
    totals = fact.groupBy("order_id").agg(
        exact_sum("extended_amount").alias("total")
    ).where(F.col("total").isNotNull())
    values = totals.agg(F.percentile_approx("total", list(qs), accuracy).alias("v"))
    return values.select(
        F.explode(F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("v").alias("value"))).alias("z")
    ).select(F.col("z.q").alias("q"), F.col("z.value").alias("value"))


def approx_sensor_quantiles_hourly(readings: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Approximate median and 95th percentile temperature per (clock hour, machine)."""
    keyed = readings.where(F.col("timestamp").isNotNull() & F.col("machine_id").isNotNull())
    per = keyed.groupBy(floor_hour(F.col("timestamp")).alias("hour"), "machine_id").agg(
        F.percentile_approx("temp_c", [0.5, 0.95], accuracy).alias("p")
    )
    return per.select("hour", "machine_id", F.col("p")[0].alias("p50"), F.col("p")[1].alias("p95"))


def approx_heavy_hitter_products(lines: DataFrame, threshold: float = 0.01) -> DataFrame:
    """Products with at least ``threshold`` of all order lines, with their share.

    The catalogue is bounded, so per-product line counts are one partial aggregation (merged
    map-side) over the lines; the grand total is a scalar subquery over the same scan. The
    shares are exact, which is within any error bound.
    """
    counts = lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    total = lines.agg(F.count(F.lit(1))).scalar()
    share = F.col("n").cast("double") / total
    return counts.select("product_id", share.alias("share_est")).where(F.col("share_est") >= threshold)
