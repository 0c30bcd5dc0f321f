"""Machine telemetry and downtime analytics.

Telemetry is keyed by machine and one machine may send a large share of all readings, so no
operator here puts a whole machine's history in one task. Sequence work (gaps, sessions,
smoothing, look-back windows) is partitioned by machine *and* hour (interval merging by
machine and day), with a small per-(machine, slot) summary table carrying state across the
cuts.
"""

from __future__ import annotations

import functools
import itertools
import math
import operator

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeforge.functions.numeric import SCALE, exact_mean, micros, micros_to_double
from lakeforge.functions.times import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    from_micros,
    micros_between,
    ntz_micros,
)

# Width of the time slots that cut a machine's readings into independent tasks: a task never
# holds more than one machine-hour, and a small per-(machine, slot) table carries state across.
SLOT_MICROS = MICROS_PER_HOUR

def _keyed_readings(readings: DataFrame) -> DataFrame:
    return readings.where(F.col("timestamp").isNotNull() & F.col("machine_id").isNotNull())


# Downtime -----------------------------------------------------------------------------------

def machine_daily_availability(downtime_daily: DataFrame, readings: DataFrame) -> DataFrame:
    """Per (date, machine): minutes down, readings received and the share of the day not down.

    Both sides are aggregated to (date, machine) before the full outer join.
    """
    per_day = _keyed_readings(readings).groupBy(
        F.to_date("timestamp").alias("date"), "machine_id"
    ).agg(F.count(F.lit(1)).alias("readings"))
    down = downtime_daily.select("date", "machine_id", "minutes_down")
    joined = down.join(per_day, ["date", "machine_id"], "full_outer")
    minutes = F.coalesce(F.col("minutes_down"), F.lit(0).cast("long"))
    return joined.select(
        "date",
        "machine_id",
        minutes.alias("minutes_down"),
        F.coalesce(F.col("readings"), F.lit(0).cast("long")).alias("readings"),
        (F.lit(1.0) - F.least(minutes, F.lit(1440)).cast("double") / 1440.0).alias("availability"),
    )


def downtime_reason_pareto(events: DataFrame) -> DataFrame:
    """Events and minutes per reason (exact text, null kept) with share and running share.

    Ranked by minutes descending, then reason ascending with null last. The ranking window runs
    over the per-reason table, one row per distinct reason.
    """
    per_reason = events.groupBy("reason").agg(
        F.count(F.lit(1)).alias("events"), F.sum("duration_mins").alias("minutes")
    )
    order = Window.orderBy(F.desc_nulls_last("minutes"), F.asc_nulls_last("reason"))
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    everything = Window.partitionBy()
    total = F.sum("minutes").over(everything).cast("double")
    return per_reason.select(
        F.row_number().over(order).cast("long").alias("rank"),
        "reason",
        "events",
        "minutes",
        (F.col("minutes").cast("double") / total).alias("share"),
        (F.sum("minutes").over(running).cast("double") / total).alias("cumulative_share"),
    )


def downtime_merged_daily(events: DataFrame) -> DataFrame:
    """True minutes down per (date, machine): overlapping or touching stoppages merged, time
    split at midnight by the real start and end.

    Each interval is first cut into its per-day pieces. Merging the pieces of one day gives the
    same coverage and the same number of merged intervals touching that day as merging whole
    intervals and then cutting, so the merge runs per (machine, day) and never sees more than
    one machine-day.
    """
    valid = events.where(
        F.col("machine_id").isNotNull()
        & F.col("start_ts").isNotNull()
        & F.col("end_ts").isNotNull()
        & (F.col("end_ts") > F.col("start_ts"))
    )
    start_us = ntz_micros(F.col("start_ts"))
    end_us = ntz_micros(F.col("end_ts"))
    pieces = valid.select(
        "machine_id",
        start_us.alias("s"),
        end_us.alias("e"),
        F.explode(
            F.sequence(F.floor(start_us / MICROS_PER_DAY), F.floor((end_us - 1) / MICROS_PER_DAY))
        ).alias("day_no"),
    ).select(
        "machine_id",
        "day_no",
        F.greatest(F.col("s"), F.col("day_no") * MICROS_PER_DAY).alias("s"),
        F.least(F.col("e"), (F.col("day_no") + 1) * MICROS_PER_DAY).alias("e"),
    ).distinct()  # repeated stoppages add nothing to a union; they collapse map-side
    w = Window.partitionBy("machine_id", "day_no").orderBy("s", "e")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    flagged = pieces.withColumn(
        "new_run",
        F.when(F.max("e").over(before).isNull() | (F.col("s") > F.max("e").over(before)), 1).otherwise(0),
    ).withColumn("run", F.sum("new_run").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    runs = flagged.groupBy("machine_id", "day_no", "run").agg(
        (F.max("e") - F.min("s")).alias("covered")
    )
    per_day = runs.groupBy("machine_id", "day_no").agg(
        F.sum("covered").alias("covered"), F.count(F.lit(1)).alias("intervals")
    )
    return per_day.select(
        F.date_add(F.lit("1970-01-01").cast("date"), F.col("day_no").cast("int")).alias("date"),
        "machine_id",
        (F.col("covered").cast("double") / MICROS_PER_MINUTE).alias("minutes_down"),
        "intervals",
    )


def mtbf_mttr_per_machine(events: DataFrame) -> DataFrame:
    """Mean time between failures (hours) and mean time to repair (minutes) per machine,
    counting rows that are equal in all columns once."""
    distinct = events.where(F.col("machine_id").isNotNull()).distinct()
    per_machine = distinct.groupBy("machine_id").agg(
        F.count(F.lit(1)).alias("events"),
        (F.sum("duration_mins").cast("double") / F.count("duration_mins")).alias("mttr_mins"),
        F.min("start_ts").alias("first_start"),
        F.max("start_ts").alias("last_start"),
    )
    span_hours = micros_between(F.col("first_start"), F.col("last_start")).cast("double") / MICROS_PER_HOUR
    return per_machine.select(
        "machine_id",
        "events",
        "mttr_mins",
        "first_start",
        "last_start",
        F.when(F.col("events") > 1, span_hours / (F.col("events") - 1)).alias("mtbf_hours"),
    )


def downtime_precursor_features(events: DataFrame, readings: DataFrame, minutes: int = 60) -> DataFrame:
    """For each stoppage, the same machine's readings in [start_ts - minutes, start_ts):
    count, mean and peak temperature, mean vibration.

    A range join done as an equi-join on (machine, hour bucket): each distinct (machine, start)
    is expanded to the hour buckets its window covers, readings are keyed by their own bucket,
    and the exact time bounds are applied after the join. Features depend only on (machine,
    start), so they are computed once per distinct pair and joined back to every event row.
    """
    span = minutes * MICROS_PER_MINUTE
    starts = events.where(F.col("machine_id").isNotNull() & F.col("start_ts").isNotNull()).select(
        "machine_id", "start_ts"
    ).distinct()
    s_us = ntz_micros(F.col("start_ts"))
    probes = starts.select(
        "machine_id",
        "start_ts",
        s_us.alias("s"),
        F.explode(F.sequence(F.floor((s_us - span) / MICROS_PER_HOUR), F.floor((s_us - 1) / MICROS_PER_HOUR))).alias("bucket"),
    )
    t_us = ntz_micros(F.col("timestamp"))
    keyed = _keyed_readings(readings).select(
        "machine_id",
        t_us.alias("t"),
        F.floor(t_us / MICROS_PER_HOUR).alias("bucket"),
        "temp_c",
        "vibration_g",
    )
    matched = probes.join(keyed, ["machine_id", "bucket"]).where(
        (F.col("t") >= F.col("s") - span) & (F.col("t") < F.col("s"))
    )
    feats = matched.groupBy("machine_id", "start_ts").agg(
        F.count(F.lit(1)).alias("readings"),
        exact_mean("temp_c").alias("avg_temp"),
        F.max("temp_c").alias("max_temp"),
        exact_mean("vibration_g").alias("avg_vibration"),
    )
    base = events.where(F.col("machine_id").isNotNull()).select("event_id", "machine_id", "start_ts")
    return base.join(feats, ["machine_id", "start_ts"], "left").select(
        "event_id",
        "machine_id",
        "start_ts",
        F.coalesce(F.col("readings"), F.lit(0).cast("long")).alias("readings"),
        "avg_temp",
        "max_temp",
        "avg_vibration",
    )


# Telemetry sequences --------------------------------------------------------------------------

def sensor_rolling_anomalies(readings: DataFrame, minutes: int = 60, sigmas: float = 3.0, min_window: int = 10) -> DataFrame:
    """Readings whose temperature is more than ``sigmas`` population standard deviations from
    the mean of the same machine's other readings in the previous ``minutes``.

    Each reading adds to its machine's running count, sum and sum of squares at its own time and
    takes that back ``minutes`` later, so the work grows with the readings, however many share an
    hour. The running totals start anew in each clock minute; a small table per (machine, minute)
    adds those of the minutes before, day by day. Temperatures count in whole millionths, so that the
    sums are exact and constant readings never look unusual.
    """
    span = minutes * MICROS_PER_MINUTE
    # Copies of a reading are identical rows; a distinct over the used columns collapses them
    # in the map-side partial aggregation (a hash aggregate with no buffer), so even a reading
    # re-sent many times costs one row in the shuffle.
    one = _keyed_readings(readings).select("reading_id", "machine_id", "timestamp", "temp_c").distinct()
    x, sign = micros("temp_c"), F.col("sign")
    changes = one.select("*", F.explode(F.array(F.lit(1), F.lit(-1))).alias("sign")).select(
        "*",
        (ntz_micros(F.col("timestamp")) + F.when(sign < 0, span).otherwise(0)).alias("t"),
        F.when(x.isNotNull(), sign).alias("n"),
        (sign * x).cast("decimal(38,0)").alias("s"),
        (sign * x * x).cast("decimal(38,0)").alias("q"),
    ).withColumn("slot", F.floor(F.col("t") / MICROS_PER_MINUTE))
    totals = changes.where(sign > 0).groupBy("machine_id", "slot").agg(*[F.sum(c).alias(c) for c in "nsq"])
    # Before a minute starts, the window holds the ``minutes`` minutes before it; those that a later day still needs are copied to it.
    day = lambda slot: F.floor(slot / 1440)
    copied = totals.select("*", F.explode(F.sequence(day(F.col("slot")), day(F.col("slot") + minutes))).alias("day"))
    earlier = Window.partitionBy("machine_id", "day").orderBy("slot").rangeBetween(-minutes, -1)
    carried = copied.select("machine_id", "slot", "day", *[F.sum(c).over(earlier).alias(f"{c}_carried") for c in "nsq"])
    carried = carried.where(F.col("day") == day(F.col("slot"))).drop("day")
    w = Window.partitionBy("machine_id", "slot").orderBy("t").rangeBetween(Window.unboundedPreceding, -1)
    running = changes.select("*", *[F.sum(c).over(w).alias(f"{c}_here") for c in "nsq"]).where(sign > 0)
    zero = F.lit(0)
    scored = running.join(carried, ["machine_id", "slot"]).select(
        "reading_id", "machine_id", "timestamp", "temp_c", x.alias("x"),
        *[(F.coalesce(f"{c}_here", zero) + F.coalesce(f"{c}_carried", zero)).cast(kind).alias(c)
          for c, kind in (("n", "long"), ("s", "decimal(38,0)"), ("q", "decimal(38,0)"))],
    ).where(F.col("n") >= min_window)
    n, s, q = F.col("n"), F.col("s"), F.col("q")
    # Both sides of the comparison times n, from exact whole numbers.
    off, spread = F.abs(n * F.col("x") - s).cast("double"), F.sqrt((n * q - s * s).cast("double"))
    return scored.where(off > sigmas * spread).select(
        "reading_id", "machine_id", "timestamp", "temp_c", n.alias("window_n"),
        (micros_to_double("s") / n).alias("window_mean"), (spread / n / SCALE).alias("window_std"),
    )


def _gaps(points: DataFrame, min_gap_us: int) -> DataFrame:
    """(machine_id, prev_t, t) for consecutive distinct times of a machine more than
    ``min_gap_us`` apart; ``points`` holds distinct (machine_id, t, slot).

    Gaps inside a slot (an hour) come from a window per (machine, slot); gaps across slots
    from a window over the small per-(machine, slot) table of first and last times.
    """
    w = Window.partitionBy("machine_id", "slot").orderBy("t")
    inside = points.select("machine_id", F.lag("t").over(w).alias("prev_t"), "t").where(
        F.col("prev_t").isNotNull()
    )
    slots = points.groupBy("machine_id", "slot").agg(F.min("t").alias("first_t"), F.max("t").alias("last_t"))
    dw = Window.partitionBy("machine_id").orderBy("slot")
    across = slots.select(
        "machine_id", F.lag("last_t").over(dw).alias("prev_t"), F.col("first_t").alias("t")
    ).where(F.col("prev_t").isNotNull())
    both = inside.unionByName(across)
    return both.where(F.col("t") - F.col("prev_t") > min_gap_us)


def _distinct_points(readings: DataFrame) -> DataFrame:
    """(machine_id, t, n, slot): distinct reading times with their row counts. Repeats of
    a time collapse in the map-side partial aggregation before any shuffle."""
    t_us = ntz_micros(F.col("timestamp"))
    keyed = _keyed_readings(readings).select(
        "machine_id", t_us.alias("t"), F.floor(t_us / SLOT_MICROS).alias("slot")
    )
    return keyed.groupBy("machine_id", "slot", "t").agg(F.count(F.lit(1)).alias("n"))


def machine_silence_gaps(readings: DataFrame, minutes: int = 30) -> DataFrame:
    """Periods longer than ``minutes`` in which a machine sent no reading, by timestamp order."""
    gaps = _gaps(_distinct_points(readings), minutes * MICROS_PER_MINUTE)
    return gaps.select(
        "machine_id",
        from_micros(F.col("prev_t")).alias("gap_start"),
        from_micros(F.col("t")).alias("gap_end"),
        ((F.col("t") - F.col("prev_t")).cast("double") / MICROS_PER_MINUTE).alias("gap_minutes"),
    )


def machine_sessions(readings: DataFrame, minutes: int = 10) -> DataFrame:
    """Runs of a machine's readings with no silence longer than ``minutes``: session start,
    end and the number of readings (repeats counted)."""
    return sessions_from_points(_distinct_points(readings), minutes)


def sessions_from_points(points: DataFrame, minutes: int = 10) -> DataFrame:
    """Sessions from distinct (machine_id, t, n, slot) points, t in microseconds.

    A session starts at a machine's first time and at every time more than ``minutes`` after
    the previous one. Starts inside a slot come from one window per (machine, slot); whether a
    slot's first time starts a session, and the latest start of earlier slots that carries into
    a slot without one, come from a window over the small per-(machine, slot) table. Each time
    then belongs to the latest start at or before it.
    """
    gap = minutes * MICROS_PER_MINUTE
    w = Window.partitionBy("machine_id", "slot").orderBy("t")
    stepped = points.withColumn("prev_t", F.lag("t").over(w)).withColumn(
        "inner_start", F.when(F.col("t") - F.col("prev_t") > gap, F.col("t"))
    ).withColumn(
        "inner_latest", F.max("inner_start").over(w.rowsBetween(Window.unboundedPreceding, 0))
    )
    slots = stepped.groupBy("machine_id", "slot").agg(
        F.min("t").alias("first_t"), F.max("t").alias("last_t"), F.max("inner_start").alias("inner_last")
    )
    by_machine = Window.partitionBy("machine_id").orderBy("slot")
    prev_last = F.lag("last_t").over(by_machine)
    slot_state = slots.withColumn(
        "first_start",
        F.when(prev_last.isNull() | (F.col("first_t") - prev_last > gap), F.col("first_t")),
    ).withColumn(
        "slot_last_start", F.coalesce(F.col("inner_last"), F.col("first_start"))
    ).withColumn(
        "carry", F.max("slot_last_start").over(by_machine.rowsBetween(Window.unboundedPreceding, -1))
    ).select("machine_id", "slot", "first_start", "carry")
    assigned = stepped.join(slot_state, ["machine_id", "slot"]).select(
        "machine_id",
        "t",
        "n",
        F.coalesce(F.greatest("inner_latest", "first_start"), F.col("carry")).alias("start_t"),
    )
    sessions = assigned.groupBy("machine_id", "start_t").agg(
        F.max("t").alias("end_t"), F.sum("n").alias("readings")
    )
    return sessions.select(
        "machine_id",
        from_micros(F.col("start_t")).alias("session_start"),
        from_micros(F.col("end_t")).alias("session_end"),
        F.col("readings").cast("long").alias("readings"),
    )


def ewma_temperature(readings: DataFrame, alpha: float = 0.1, block_bits: int = 500) -> DataFrame:
    """Exponentially smoothed temperature per machine in (timestamp, reading_id) order:
    the first reading's value is its temperature, then ``alpha * x + (1 - alpha) * previous``.

    The recurrence unrolls to weights ``alpha * (1 - alpha)^k`` on the reading k places back.
    Readings are numbered per machine without a machine-wide sort (per-hour counts plus a small
    prefix sum) and cut into blocks, over which the weight falls by 2^-block_bits. Each block is
    summed by itself; what all earlier blocks add comes from their last values, one row a block.
    A block whose weight is zero as a double adds nothing, so a few blocks back are all of them.
    """
    if not 0.0 < alpha < 1.0:
        raise ValueError("alpha must be in (0, 1)")
    decay = 1.0 - alpha
    block = max(1, math.ceil(block_bits * math.log(2.0) / -math.log(decay)))
    # Copies of a reading are identical rows and collapse map-side in a plain distinct.
    one = _keyed_readings(readings).select("reading_id", "machine_id", "timestamp", "temp_c").distinct()
    keyed = one.withColumn("slot", F.floor(ntz_micros(F.col("timestamp")) / SLOT_MICROS))
    dw = Window.partitionBy("machine_id", "slot").orderBy("timestamp", "reading_id")
    local = keyed.select("*", (F.row_number().over(dw) - 1).alias("p"))
    per_slot = keyed.groupBy("machine_id", "slot").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("machine_id").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_slot.select("machine_id", "slot", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    g = F.col("offset") + F.col("p")
    numbered = local.join(offsets, ["machine_id", "slot"]).select(
        "reading_id", "machine_id", "timestamp", "temp_c",
        F.floor(g / block).alias("blk"), (g % block).cast("double").alias("place"),
    )
    place = F.col("place")
    weight = F.when((F.col("blk") == 0) & (place == 0), 1.0).otherwise(alpha)
    term = weight * F.pow(F.lit(decay), -place) * F.col("temp_c")
    bw = Window.partitionBy("machine_id", "blk").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    own = numbered.select("*", (F.pow(F.lit(decay), place) * F.sum(term).over(bw)).alias("own"))

    by_block = Window.partitionBy("machine_id").orderBy("blk")
    fading = itertools.takewhile(lambda w: w > 0, (decay ** (block * k) for k in itertools.count()))
    before = [F.coalesce(F.lag("own", k).over(by_block), F.lit(0.0)) * w for k, w in enumerate(fading)]
    carried = own.where(place == block - 1).select(
        "machine_id", (F.col("blk") + 1).alias("blk"), functools.reduce(operator.add, before).alias("before")
    )
    older = F.pow(F.lit(decay), place + 1) * F.col("before")
    return own.join(carried, ["machine_id", "blk"], "left").select(
        "reading_id", "machine_id", "timestamp", "temp_c",
        F.coalesce(F.col("own") + older, "own", older).alias("ewma"),
    )
