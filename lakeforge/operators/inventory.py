"""Stock analytics over silver movements and the order fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeforge.operators.joins import broadcast_if_small


def inventory_stock_on_hand(movements: DataFrame) -> DataFrame:
    """Running stock per product: cumulative INBOUND minus OUTBOUND units through each day.

    Movements are netted per (product, day) first, so the running-sum window sees one row per
    product-day however many movements a best seller has.
    """
    signed = movements.where(
        F.col("product_id").isNotNull() & F.col("movement_type").isin("INBOUND", "OUTBOUND")
    ).select(
        "product_id",
        F.to_date("movement_date").alias("date"),
        F.when(F.col("movement_type") == "INBOUND", F.col("quantity")).otherwise(-F.col("quantity")).alias("q"),
    )
    daily = signed.groupBy("product_id", "date").agg(F.sum("q").alias("net_change"))
    w = Window.partitionBy("product_id").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select("product_id", "date", "net_change", F.sum("net_change").over(w).alias("stock_on_hand"))


def ordered_vs_outbound_daily(fact: DataFrame, movements: DataFrame) -> DataFrame:
    """Units ordered (fact) against units shipped out of stock (OUTBOUND) per (day, product)."""
    ordered = fact.where(F.col("date").isNotNull()).groupBy(
        F.to_date("date").alias("date"), "product_id"
    ).agg(F.sum("quantity").alias("ordered"))
    outbound = movements.where(
        (F.col("movement_type") == "OUTBOUND") & F.col("product_id").isNotNull()
    ).groupBy(F.to_date("movement_date").alias("date"), "product_id").agg(F.sum("quantity").alias("outbound"))
    both = ordered.join(outbound, ["date", "product_id"], "full_outer")
    o = F.coalesce(F.col("ordered"), F.lit(0).cast("long"))
    s = F.coalesce(F.col("outbound"), F.lit(0).cast("long"))
    return both.select("date", "product_id", o.alias("ordered"), s.alias("outbound"), (o - s).alias("gap"))


def _running(rows: DataFrame, day: str, order: list[str], amount: str, name: str) -> DataFrame:
    """``rows`` with ``name``: the sum of ``amount`` over a product's rows up to each one, in the order of ``day`` and ``order``.

    Rows are summed within a product's day; one row for each product and day carries the days before. So a best seller is spread over tasks.
    """
    earlier = Window.partitionBy("product_id").orderBy(day).rowsBetween(Window.unboundedPreceding, -1)
    days = rows.groupBy("product_id", day).agg(F.sum(amount).alias("sum"))
    days = days.select("product_id", day, F.coalesce(F.sum("sum").over(earlier), F.lit(0)).alias("carried"))
    here = Window.partitionBy("product_id", day).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    summed = rows.withColumn("here", F.sum(amount).over(here)).join(days, ["product_id", day])
    return summed.withColumn(name, F.col("here") + F.col("carried")).drop("here", "carried")


def stock_age_lots(movements: DataFrame) -> DataFrame:
    """``(movement_id, product_id, movement_date, units_received, units_left)``: the receipts that units still in stock came from.

    A product's outbound units, whatever their date, use up its receipts from the oldest on (by movement_date, then movement_id). Receipts without
    units left have no row.
    """
    counted = movements.where(F.col("product_id").isNotNull() & F.col("movement_type").isin("INBOUND", "OUTBOUND"))
    out = counted.where(F.col("movement_type") == "OUTBOUND").groupBy("product_id").agg(F.sum("quantity").alias("out"))
    received = counted.where(F.col("movement_type") == "INBOUND").withColumn("day", F.to_date("movement_date"))
    received = _running(received, "day", ["movement_date", "movement_id"], "quantity", "so_far")
    left = F.least("quantity", F.col("so_far") - F.coalesce("out", F.lit(0)))
    lots = received.join(broadcast_if_small(out), "product_id", "left").select(
        "movement_id", "product_id", "movement_date", F.col("quantity").alias("units_received"), left.alias("units_left")
    )
    return lots.where(F.col("units_left") > 0)


def order_fill_dates(lines: DataFrame, headers: DataFrame, movements: DataFrame, block: int = 1_000_000) -> DataFrame:
    """``(order_line_id, product_id, order_date, quantity, filled_on, wait_days)``: when receipts cover each order line.

    A product's receipts serve its lines by order date (the earliest of the order's headers), then line id, each one fully before the next. A line is
    filled on the first day, its own at the earliest, by whose end the receipts so far cover all units ordered up to it; null if none does.
    Repeated lines count once; lines without a dated header are left out.

    Units received and ordered so far are laid on one scale and cut into blocks of ``block`` units, which bounds the rows of a task, since
    each row takes a unit at least. Windows run from the last unit back, so that each row adds to what the rows after it found.
    """
    dates = headers.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(F.to_date(F.min("order_date")).alias("order_date")).where("order_date is not null")
    demand = lines.select("order_line_id", "order_id", "product_id", "quantity").distinct().join(dates, "order_id").drop("order_id")
    demand = _running(demand, "order_date", ["order_line_id"], "quantity", "units")
    received = movements.where(F.col("product_id").isNotNull() & (F.col("movement_type") == "INBOUND"))
    received = received.groupBy("product_id", F.to_date("movement_date").alias("day")).agg(F.sum("quantity").alias("q"))
    up_to = Window.partitionBy("product_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    received = received.select("product_id", "day", F.sum("q").over(up_to).alias("units"))

    both = demand.unionByName(received, allowMissingColumns=True).withColumn("block", F.floor(F.col("units") / block))
    firsts = both.groupBy("product_id", "block").agg(F.min("day").alias("day"))
    after = Window.partitionBy("product_id").orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    firsts = firsts.select("product_id", "block", F.min("day").over(after).alias("next"))
    ahead = Window.partitionBy("product_id", "block").orderBy(F.desc("units")).rangeBetween(Window.unboundedPreceding, 0)
    met = both.withColumn("here", F.min("day").over(ahead)).where("order_line_id is not null").join(firsts, ["product_id", "block"])
    covered = F.coalesce("here", "next")
    filled = F.when(covered.isNotNull(), F.greatest("order_date", covered))
    return met.select(
        "order_line_id", "product_id", "order_date", "quantity", filled.alias("filled_on"), F.date_diff(filled, "order_date").cast("long").alias("wait_days")
    )
