"""Time lines of telemetry: how late readings arrive, machine states, and hourly series without gaps.

Running values over a whole table or a whole machine are cut into parts of bounded size. Each part is summed up by itself, and a small
table carries what the parts before it add, so no task holds all of one machine or of the table.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeforge.functions.times import MICROS_PER_DAY, MICROS_PER_HOUR, from_micros, ntz_micros
from lakeforge.operators.joins import broadcast_if_small
from lakeforge.sources.workspace import shared_root

# Readings in a part of the arrival order, and whole hours of delay in a part of the profile.
PART_ROWS, PART_HOURS = 1_000_000, 1024


def _carried(parts: DataFrame, combine: Callable[[int, int], int], ascending: bool = True) -> DataFrame:
    """``(part, carried)``: the values of all parts before each one, combined; ``parts`` has one row (part, value) a part."""
    rows = sorted(((r.part, r.value) for r in parts.collect()), reverse=not ascending)
    before = [None, *itertools.accumulate((value for _, value in rows), combine)]
    return F.broadcast(parts.sparkSession.createDataFrame([(part, b) for (part, _), b in zip(rows, before)], "part long, carried long"))


def sensor_delay_profile(readings: DataFrame) -> DataFrame:
    """``(delay_hours, readings, share_later)``: how many readings arrive how late, in whole hours, and the share of all that come later still.

    Readings arrive in the order of their ids. One is late by the time between its own timestamp and the latest that arrived before it, from
    any machine. Copies of a reading count once, and readings without a timestamp don't count.
    """
    spark = readings.sparkSession
    shared_root(spark)
    one = readings.where(F.col("timestamp").isNotNull()).select("reading_id", ntz_micros(F.col("timestamp")).alias("t")).distinct()
    parts = max(spark.sparkContext.defaultParallelism, -(-one.count() // PART_ROWS))
    ordered = one.repartitionByRange(parts, "reading_id").withColumn("part", F.spark_partition_id().cast("long")).checkpoint()
    latest = _carried(ordered.groupBy("part").agg(F.max("t").alias("value")), max)
    earlier = Window.partitionBy("part").orderBy("reading_id").rowsBetween(Window.unboundedPreceding, -1)
    arrived = ordered.select("part", "t", F.max("t").over(earlier).alias("here")).join(latest, "part")
    delay = F.greatest(F.lit(0), F.coalesce(F.greatest("here", "carried") - F.col("t"), F.lit(0)))
    profile = arrived.groupBy(F.floor(delay / MICROS_PER_HOUR).alias("delay_hours")).agg(F.count(F.lit(1)).alias("readings")).checkpoint()

    cut = profile.withColumn("part", F.floor(F.col("delay_hours") / PART_HOURS))
    later_parts = _carried(cut.groupBy("part").agg(F.sum("readings").alias("value")), int.__add__, ascending=False)
    total = F.broadcast(profile.agg(F.sum("readings").alias("total")))
    after = Window.partitionBy("part").orderBy(F.desc("delay_hours")).rowsBetween(Window.unboundedPreceding, -1)
    later = F.coalesce(F.sum("readings").over(after), F.lit(0))
    summed = cut.select("part", "delay_hours", "readings", later.alias("later")).join(later_parts, "part").join(total)
    share = (F.col("later") + F.coalesce("carried", F.lit(0))).cast("double") / F.col("total")
    return summed.select("delay_hours", "readings", share.alias("share_later"))


def machine_state_timeline(readings: DataFrame, stoppages: DataFrame, gaps: DataFrame) -> DataFrame:
    """``(machine_id, state, start_ts, end_ts)``: each machine from its first to its last reading as DOWN, SILENT or RUNNING.

    DOWN is inside a stoppage, SILENT inside one of ``gaps`` (machine_id, gap_start, gap_end) but not DOWN, RUNNING all other time. Rows follow
    each other without holes, and neighbours differ in state.

    All intervals are cut at midnight. Within a machine's day their starts and ends are swept in order, which leaves one row for each change of
    state; days are then joined through a table of one row for each machine and day.
    """
    keyed = readings.where(F.col("timestamp").isNotNull() & F.col("machine_id").isNotNull())
    spans = keyed.groupBy("machine_id").agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("last"))
    spans = spans.select("machine_id", ntz_micros(F.col("first")).alias("first"), ntz_micros(F.col("last")).alias("last"))
    down = stoppages.where("machine_id is not null and start_ts is not null and end_ts > start_ts").select(
        "machine_id", ntz_micros(F.col("start_ts")).alias("s"), ntz_micros(F.col("end_ts")).alias("e"), F.lit(1).alias("down"), F.lit(0).alias("silent")
    ).distinct()
    silent = gaps.select("machine_id", ntz_micros(F.col("gap_start")).alias("s"), ntz_micros(F.col("gap_end")).alias("e"), F.lit(0).alias("down"), F.lit(1).alias("silent"))
    inside = down.unionByName(silent).join(broadcast_if_small(spans), "machine_id").select(
        "machine_id", F.greatest("s", "first").alias("s"), F.least("e", "last").alias("e"), "down", "silent"
    )
    whole = spans.select("machine_id", F.col("first").alias("s"), F.col("last").alias("e"), F.lit(0).alias("down"), F.lit(0).alias("silent"))
    day = lambda c: F.floor(c / MICROS_PER_DAY)
    pieces = inside.unionByName(whole).where(F.col("s") < F.col("e")).select(
        "*", F.explode(F.sequence(day(F.col("s")), day(F.col("e") - 1))).alias("day")
    ).select("machine_id", "day", F.greatest("s", F.col("day") * MICROS_PER_DAY).alias("s"), F.least("e", (F.col("day") + 1) * MICROS_PER_DAY).alias("e"), "down", "silent")
    ends = F.array(F.struct(F.col("s").alias("t"), "down", "silent"), F.struct(F.col("e").alias("t"), (-F.col("down")).alias("down"), (-F.col("silent")).alias("silent")))
    changes = pieces.select("machine_id", "day", F.explode(ends).alias("at")).groupBy("machine_id", "day", "at.t").agg(
        F.sum("at.down").alias("down"), F.sum("at.silent").alias("silent")
    )

    in_day = Window.partitionBy("machine_id", "day").orderBy("t")
    so_far = in_day.rowsBetween(Window.unboundedPreceding, 0)
    state = F.when(F.sum("down").over(so_far) > 0, "DOWN").when(F.sum("silent").over(so_far) > 0, "SILENT").otherwise("RUNNING")
    # The last change of a day only ends what lies before it.
    swept = changes.select("machine_id", "day", "t", state.alias("state"), F.lead("t").over(in_day).alias("next")).where("next is not null")
    starts = swept.select("*", F.lag("state").over(in_day).alias("before")).where("before is null or before != state")

    days = starts.groupBy("machine_id", "day").agg(F.max_by("state", "t").alias("final"))
    by_day = Window.partitionBy("machine_id").orderBy("day")
    yesterday = days.select("machine_id", "day", F.lag("final").over(by_day).alias("yesterday"))
    starts = starts.join(yesterday, ["machine_id", "day"]).where("before is not null or yesterday is null or yesterday != state")
    following = starts.groupBy("machine_id", "day").agg(F.min("t").alias("t"))
    following = following.select("machine_id", "day", F.lead("t").over(by_day).alias("later"))
    ended = starts.select("*", F.lead("t").over(in_day).alias("end")).join(following, ["machine_id", "day"]).join(broadcast_if_small(spans), "machine_id")
    return ended.select("machine_id", "state", from_micros(F.col("t")).alias("start_ts"), from_micros(F.coalesce("end", "later", "last")).alias("end_ts"))


def machine_hourly_series(hourly: DataFrame) -> DataFrame:
    """``(hour, machine_id, avg_temp, avg_vibration, filled)``: the hourly means of each machine with no hour missing between its first and last.

    The means of a missing hour lie on the straight line between the nearest hours before and after it. ``hourly`` has one row for each
    machine and hour with readings.
    """
    by_hour = Window.partitionBy("machine_id").orderBy("h")
    means = ["avg_temp", "avg_vibration"]
    rows = hourly.select("machine_id", F.floor(ntz_micros(F.col("hour")) / MICROS_PER_HOUR).alias("h"), *means)
    ahead = rows.select("*", *(F.lead(c).over(by_hour).alias(f"{c}_next") for c in ("h", *means)))
    steps = F.sequence(F.lit(0).cast("long"), F.coalesce(F.col("h_next") - F.col("h") - 1, F.lit(0).cast("long")))
    placed = ahead.select("*", F.explode(steps).alias("step"))
    share = F.col("step") / (F.col("h_next") - F.col("h"))
    values = [F.when(F.col("step") == 0, F.col(c)).otherwise(F.col(c) + (F.col(f"{c}_next") - F.col(c)) * share).alias(c) for c in means]
    return placed.select(from_micros((F.col("h") + F.col("step")) * MICROS_PER_HOUR).alias("hour"), "machine_id", *values, (F.col("step") > 0).alias("filled"))
