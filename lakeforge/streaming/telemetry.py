"""Streaming jobs over machine telemetry and downtime events."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge import schemas
from lakeforge.functions.numeric import micros_sum, micros_to_double
from lakeforge.functions.times import floor_hour, ntz_micros
from lakeforge.operators.cleaning import clean_downtime, clean_sensor_readings
from lakeforge.operators.machines import SLOT_MICROS, sessions_from_points
from lakeforge.streaming.common import file_stream, read_kept, replace_touched_partitions, run_available



def stream_sensor_ingest(spark: SparkSession, source: str, silver_path: str, checkpoint: str,
                         name_glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Clean arriving readings and append them to the silver table through the exactly-once
    file sink; returns the silver table as stored."""
    stream = file_stream(spark, source, schemas.SENSOR_READINGS, name_glob, max_files_per_trigger)
    writer = (
        clean_sensor_readings(stream)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .option("path", silver_path)
    )
    run_available(writer)
    return spark.read.schema(schemas.SENSOR_READINGS).parquet(silver_path)


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def stream_sensor_dedup(spark: SparkSession, source: str, out_path: str, checkpoint: str,
                        name_glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Store each reading id once: seen ids live in the query's state store, which is
    checkpointed with the offsets, so a restart cannot let a re-sent reading through twice.

    The set of seen ids grows with the data, so unless the session already names a state store
    provider the query keeps its state in RocksDB (on local disk, spilling beyond memory).
    """
    stream = file_stream(spark, source, schemas.SENSOR_READINGS, name_glob, max_files_per_trigger)
    writer = (
        stream.dropDuplicates(["reading_id"])
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .option("path", out_path)
    )
    key = "spark.sql.streaming.stateStore.providerClass"
    chosen = spark.conf.get(key, None)
    if chosen is None or chosen.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB_PROVIDER)
        try:
            run_available(writer)
        finally:
            if chosen is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, chosen)
    else:
        run_available(writer)
    return spark.read.schema(schemas.SENSOR_READINGS).parquet(out_path)


def _hourly_partials(batch: DataFrame) -> DataFrame:
    keyed = clean_sensor_readings(batch).where(F.col("timestamp").isNotNull() & F.col("machine_id").isNotNull())
    return keyed.groupBy(floor_hour(F.col("timestamp")).alias("hour"), "machine_id").agg(
        micros_sum("temp_c").alias("temp_sum"),
        F.count("temp_c").alias("temp_n"),
        micros_sum("vibration_g").alias("vib_sum"),
        F.count("vibration_g").alias("vib_n"),
        F.sum("units_per_hour").alias("units"),
    ).withColumn("day", F.to_date("hour"))


def _hourly_combine(parts: DataFrame) -> DataFrame:
    summed = parts.groupBy("day", "hour", "machine_id").agg(
        F.sum("temp_sum").alias("temp_sum"),
        F.sum("temp_n").alias("temp_n"),
        F.sum("vib_sum").alias("vib_sum"),
        F.sum("vib_n").alias("vib_n"),
        F.sum("units").alias("units"),
    )
    return summed.select(
        "day",
        "hour",
        "machine_id",
        (micros_to_double(F.col("temp_sum")) / F.col("temp_n")).alias("avg_temp"),
        (micros_to_double(F.col("vib_sum")) / F.col("vib_n")).alias("avg_vibration"),
        F.col("units").cast("long").alias("total_units"),
    )


# Schemas of the stored tables.
HOURLY = "hour timestamp_ntz, machine_id string, avg_temp double, avg_vibration double, total_units long, day date"
DAILY = "machine_id string, events long, minutes_down long, date date"


def stream_sensor_hourly_kpis(spark: SparkSession, source: str, root: str,
                              name_glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Hourly machine KPIs kept current from the reading stream, late readings included.

    Each micro-batch adds exact partial sums per (hour, machine) and rewrites only the days it
    touched, so a reading two days late still lands in its own hour.
    """
    partial_dir = os.path.join(root, "partials")
    table_dir = os.path.join(root, "kpi_machine_hourly")

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        replace_touched_partitions(
            spark, _hourly_partials(batch), batch_id, partial_dir, table_dir, "day", _hourly_combine
        )

    stream = file_stream(spark, source, schemas.SENSOR_READINGS, name_glob, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(each_batch).option("checkpointLocation", os.path.join(root, "_checkpoint"))
    run_available(writer)
    return read_kept(spark, table_dir, HOURLY).select("hour", "machine_id", "avg_temp", "avg_vibration", "total_units")


def stream_downtime_daily(spark: SparkSession, source: str, root: str,
                          name_glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Daily downtime per machine kept current from the stoppage stream, in any arrival order."""
    partial_dir = os.path.join(root, "partials")
    table_dir = os.path.join(root, "agg_downtime_daily")

    def partials(batch: DataFrame) -> DataFrame:
        keyed = clean_downtime(batch).where(F.col("start_ts").isNotNull() & F.col("machine_id").isNotNull())
        return keyed.groupBy(F.to_date("start_ts").alias("date"), "machine_id").agg(
            F.count("event_id").alias("events"), F.sum("duration_mins").alias("minutes_down")
        )

    def combine(parts: DataFrame) -> DataFrame:
        return parts.groupBy("date", "machine_id").agg(
            F.sum("events").cast("long").alias("events"), F.sum("minutes_down").cast("long").alias("minutes_down")
        )

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        replace_touched_partitions(spark, partials(batch), batch_id, partial_dir, table_dir, "date", combine)

    stream = file_stream(spark, source, schemas.DOWNTIME_EVENTS, name_glob, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(each_batch).option("checkpointLocation", os.path.join(root, "_checkpoint"))
    run_available(writer)
    return read_kept(spark, table_dir, DAILY).select("date", "machine_id", "events", "minutes_down")


def stream_machine_sessions(spark: SparkSession, source: str, root: str,
                            name_glob: str | None = None, max_files_per_trigger: int | None = None,
                            minutes: int = 10) -> DataFrame:
    """Activity sessions per machine from the reading stream.

    Each micro-batch lands its distinct (machine, time, count) points under its batch id; the
    sessions are derived from all landed points, so late readings join or split sessions by
    their timestamps.
    """
    points_dir = os.path.join(root, "points")

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        rows = batch.where(F.col("timestamp").isNotNull() & F.col("machine_id").isNotNull())
        t_us = ntz_micros(F.col("timestamp"))
        pts = rows.groupBy("machine_id", t_us.alias("t")).agg(F.count(F.lit(1)).alias("n"))
        pts.withColumn("slot", F.floor(F.col("t") / SLOT_MICROS)).write.mode("overwrite").parquet(
            os.path.join(points_dir, f"batch_id={int(batch_id)}")
        )

    stream = file_stream(spark, source, schemas.SENSOR_READINGS, name_glob, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(each_batch).option("checkpointLocation", os.path.join(root, "_checkpoint"))
    run_available(writer)
    landed = read_kept(spark, points_dir, "machine_id string, t long, n long, slot long").groupBy("machine_id", "t", "slot").agg(F.sum("n").alias("n"))
    return sessions_from_points(landed, minutes)
