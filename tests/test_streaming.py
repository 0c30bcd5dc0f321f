"""Streaming jobs over raw files arriving in several micro-batches, with a restart in between,
compared with the batch queries over the whole tables."""

import os

from pyspark.sql import functions as F

from lakeforge.operators import machines
from lakeforge.plans.inputs import fact, silver
from lakeforge.plans import jobs
from lakeforge.streaming import orders, telemetry
from tests.compare import assert_same_rows
from tests.fixture_tables import ts, write_raw


def _split(spark, src, table, folder, parts):
    """Write ``table`` as ``parts`` Parquet files with names sorting in arrival order."""
    df = spark.read.parquet(os.path.join(src, f"{table}.parquet"))
    os.makedirs(folder, exist_ok=True)
    chunks = df.withColumn("__p", F.pmod(F.xxhash64(*df.columns), F.lit(parts)))
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}")
        chunks.where(F.col("__p") == i).drop("__p").coalesce(1).write.mode("overwrite").parquet(path)
        paths.append(path)
    return paths


def _arrive(paths, dest):
    os.makedirs(dest, exist_ok=True)
    for p in paths:
        for f in sorted(os.listdir(p)):
            if f.endswith(".parquet"):
                os.link(os.path.join(p, f), os.path.join(dest, f"{os.path.basename(p)}-{f}"))


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_sensor_streams_with_restart(spark, sf_small, tmp_path):
    parts = _split(spark, sf_small, "machine_sensor_readings", str(tmp_path / "parts"), 4)
    source = str(tmp_path / "incoming")
    root = str(tmp_path / "out")
    _arrive(parts[:2], source)
    run = dict(max_files_per_trigger=1)
    telemetry.stream_sensor_ingest(spark, source, f"{root}/silver", f"{root}/ck1", **run)
    telemetry.stream_sensor_dedup(spark, source, f"{root}/dedup", f"{root}/ck2", **run)
    telemetry.stream_sensor_hourly_kpis(spark, source, f"{root}/kpi", **run)
    telemetry.stream_machine_sessions(spark, source, f"{root}/sessions", **run)
    _arrive(parts[2:], source)
    ingest = telemetry.stream_sensor_ingest(spark, source, f"{root}/silver", f"{root}/ck1", **run)
    dedup = telemetry.stream_sensor_dedup(spark, source, f"{root}/dedup", f"{root}/ck2", **run)
    kpi = telemetry.stream_sensor_hourly_kpis(spark, source, f"{root}/kpi", **run)
    sessions = telemetry.stream_machine_sessions(spark, source, f"{root}/sessions", **run)

    assert_same_rows(rows(ingest), rows(jobs.clean_sensor_readings(spark, sf_small)))
    raw = spark.read.parquet(os.path.join(sf_small, "machine_sensor_readings.parquet"))
    assert_same_rows(rows(dedup), rows(raw.dropDuplicates(["reading_id"])))
    assert_same_rows(rows(kpi), rows(jobs.kpi_machine_hourly(spark, sf_small)))
    from lakeforge.functions.text import normalise_missing

    assert_same_rows(rows(sessions), rows(machines.machine_sessions(normalise_missing(raw))))


def test_downtime_stream(spark, sf_small, tmp_path):
    parts = _split(spark, sf_small, "downtime_events", str(tmp_path / "parts"), 3)
    source = str(tmp_path / "incoming")
    _arrive(parts, source)
    got = telemetry.stream_downtime_daily(spark, source, str(tmp_path / "out"), max_files_per_trigger=1)
    assert_same_rows(rows(got), rows(jobs.agg_downtime_daily(spark, sf_small)))


def test_order_streams_complete_late_headers(spark, sf_small, tmp_path):
    lines = _split(spark, sf_small, "order_lines", str(tmp_path / "lp"), 3)
    heads = _split(spark, sf_small, "order_headers", str(tmp_path / "hp"), 3)
    lsrc, hsrc = str(tmp_path / "lines"), str(tmp_path / "heads")
    products = silver(spark, sf_small, "products")
    root = str(tmp_path / "out")
    _arrive(lines, lsrc)
    _arrive(heads[:1], hsrc)
    orders.stream_fact_orders(spark, lsrc, hsrc, products, root, max_files_per_trigger=1, bucket_width=500)
    _arrive(heads[1:], hsrc)
    got = orders.stream_order_lines_enriched(spark, lsrc, hsrc, products, root, max_files_per_trigger=1, bucket_width=500)
    assert_same_rows(rows(got), rows(fact(spark, sf_small)))
    revenue = orders.stream_daily_revenue(spark, lsrc, hsrc, products, root, max_files_per_trigger=1, bucket_width=500)
    assert_same_rows(rows(revenue), rows(jobs.daily_revenue(spark, sf_small)))


def test_incremental_fact(spark, sf_small, tmp_path):
    from lakeforge.plans.incremental import IncrementalFact
    from lakeforge.sources.raw import read_raw

    def split(df, i, n=3):
        return df.where(F.pmod(F.xxhash64(*df.columns), F.lit(n)) == i)

    lines = read_raw(spark, sf_small, "order_lines")
    heads = read_raw(spark, sf_small, "order_headers")
    prods = read_raw(spark, sf_small, "products")
    store = IncrementalFact(spark, str(tmp_path / "inc"), bucket_width=100)
    store.apply(0, split(lines, 0), split(heads, 2), split(prods, 1))
    # A restart: a fresh store object over the same folder skips the committed batch.
    store = IncrementalFact(spark, str(tmp_path / "inc"), bucket_width=100)
    for i in range(3):
        store.apply(i, split(lines, i), split(heads, (i + 2) % 3), split(prods, (i + 1) % 3))
    assert_same_rows(rows(store.read()), rows(fact(spark, sf_small)))


def test_streams_without_usable_rows_end_with_empty_tables(spark, scratch):
    raw = write_raw(spark, f"{scratch}/raw", {
        "machine_sensor_readings": [(1, None, "M1", 20.0, 0.5, 40), (2, ts("2024-01-01"), "M1", None, 0.5, 40)],
        "downtime_events": [(1, "M1", ts("2024-01-01"), ts("2024-01-01"), 0, "Jam")],
        "order_lines": [(1, None, 1, 1)], "order_headers": [(1, None, None, "SHIPPED")],
    })
    products = silver(spark, raw, "products")
    for source in (lambda table: f"{raw}/{table}.parquet", lambda table: f"{scratch}"):  # rows of no use, and no rows at all
        folder = lambda name: f"{scratch}/out/{len(source(''))}-{name}"
        glob = None if source("") != scratch else "nothing"
        sales = {"lines_glob": glob, "headers_glob": glob}
        found = {
            "kpi_machine_hourly": telemetry.stream_sensor_hourly_kpis(spark, source("machine_sensor_readings"), folder("kpi"), glob),
            "agg_downtime_daily": telemetry.stream_downtime_daily(spark, source("downtime_events"), folder("down"), glob),
            "machine_sessions": telemetry.stream_machine_sessions(spark, source("downtime_events"), folder("sessions"), "nothing"),
            "fact_orders": orders.stream_order_lines_enriched(spark, source("order_lines"), source("order_headers"), products, folder("fact"), **sales),
            "daily_revenue": orders.stream_daily_revenue(spark, source("order_lines"), source("order_headers"), products, folder("revenue"), **sales),
        }
        for name, table in found.items():
            assert table.isEmpty() and table.columns == getattr(jobs, name)(spark, raw).columns, name
