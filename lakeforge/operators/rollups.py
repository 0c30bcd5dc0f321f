"""Gold operational rollups: stock movements, machine KPIs per hour, downtime per day."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeforge.functions.numeric import exact_mean
from lakeforge.functions.times import floor_hour
from lakeforge.sources.workspace import shared_root

# Grid rows generated per task.
GRID_ROWS_PER_TASK = 2_000_000


def inventory_daily_observed(movements: DataFrame) -> DataFrame:
    """Units moved per (day, product, type) that occurs; rows with a null key are left out."""
    keyed = movements.where(
        F.col("movement_date").isNotNull()
        & F.col("product_id").isNotNull()
        & F.col("movement_type").isNotNull()
    )
    return keyed.groupBy(
        F.to_date("movement_date").alias("date"), "product_id", "movement_type"
    ).agg(F.sum("quantity").alias("quantity"))


def agg_inventory_movements(movements: DataFrame) -> DataFrame:
    """Dense inventory rollup: every (date, product, type) of the observed axes, zero-filled.

    Each axis is the distinct non-null values of its column, taken before rows with another
    null key are dropped. The movements are read once, into sums per day, product and type with null keys kept; the axes
    and the quantities come from those. The result is every combination of the three axes, so its rows are made last, where
    each product's sums already lie: only the sums are shuffled, never the combinations. The days and the types
    are few and sent to all tasks.
    """
    shared_root(movements.sparkSession)
    keys = ["date", "product_id", "movement_type"]
    sums = movements.groupBy(F.to_date("movement_date").alias("date"), *keys[1:]).agg(F.sum("quantity").alias("quantity")).checkpoint()
    types = sums.select("movement_type").where(F.col("movement_type").isNotNull()).distinct()
    days = sums.agg(F.collect_set("date").alias("days"))
    sizes = sums.agg(*(F.count_distinct(key) for key in keys)).first()
    tasks = max(movements.sparkSession.sparkContext.defaultParallelism, -(-math.prod(sizes) // GRID_ROWS_PER_TASK))

    cell = F.struct("movement_type", "date", F.coalesce("quantity", F.lit(0).cast("long")).alias("quantity"))
    moved = F.collect_list(F.when(F.col("date").isNotNull() & F.col("movement_type").isNotNull(), cell))
    products = sums.where(F.col("product_id").isNotNull()).repartition(tasks, "product_id").groupBy("product_id").agg(moved.alias("moved"))
    grid = products.crossJoin(F.broadcast(types)).crossJoin(F.broadcast(days))
    grid = grid.withColumn("moved", F.filter("moved", lambda x: x["movement_type"] == F.col("movement_type")))
    idle = F.array_except("days", F.col("moved.date"))
    cells = F.concat(
        F.transform("moved", lambda x: F.struct(x["date"].alias("date"), x["quantity"].alias("quantity"))),
        F.transform(idle, lambda day: F.struct(day.alias("date"), F.lit(0).cast("long").alias("quantity"))),
    )
    return grid.select("product_id", "movement_type", F.inline(cells)).select(*keys, "quantity")


def kpi_machine_hourly(readings: DataFrame) -> DataFrame:
    """Mean temperature, mean vibration and summed throughput rate per clock hour and machine.

    Rows with a null time or machine are left out; hours without readings have no row. The
    unit sum adds up per-hour rates and is kept as such.
    """
    keyed = readings.where(F.col("timestamp").isNotNull() & F.col("machine_id").isNotNull())
    return keyed.groupBy(floor_hour(F.col("timestamp")).alias("hour"), "machine_id").agg(
        exact_mean("temp_c").alias("avg_temp"),
        exact_mean("vibration_g").alias("avg_vibration"),
        F.sum("units_per_hour").alias("total_units"),
    )


def agg_downtime_daily(events: DataFrame) -> DataFrame:
    """Stoppage events (non-null ids) and minutes down per start day and machine.

    All minutes go to the start day, overlapping events both count and end_ts is not used.
    """
    keyed = events.where(F.col("start_ts").isNotNull() & F.col("machine_id").isNotNull())
    return keyed.groupBy(F.to_date("start_ts").alias("date"), "machine_id").agg(
        F.count("event_id").alias("events"),
        F.sum("duration_mins").alias("minutes_down"),
    )
