"""Layer refreshes, quarantine, views that survive a rewrite, and storage round trips."""

import os

import pytest

from lakeforge.plans import layers, roundtrips
from lakeforge.sources import catalog
from lakeforge.sources.parquet import read_table, write_table
from tests.fixture_tables import write_raw


def test_refresh_twice_and_views_follow(spark, tmp_path):
    raw = write_raw(spark, str(tmp_path / "raw"))
    root = str(tmp_path / "lake with 'quote' and space")
    counts, failure = layers.layer_refresh(spark, raw, root)
    first = sorted(tuple(r) for r in counts.collect())
    assert failure is None
    assert len(first) == 14
    gold = os.path.join(root, "gold")
    views = catalog.register_parquet_views(spark, gold)
    assert sorted(views) == sorted(
        ["fact_orders", "dim_customers", "dim_products", "dim_calendar", "agg_inventory_movements",
         "kpi_machine_hourly", "agg_downtime_daily"]
    )
    catalog.define_report_views(spark)
    assert spark.table("v_daily_revenue").count() == 6
    # Rewrite gold from changed input: the same views show the new rows without re-registering.
    raw2 = write_raw(spark, str(tmp_path / "raw2"), {"order_lines": [(1, 1, 1, 2)]})
    counts2, _ = layers.layer_refresh(spark, raw2, root)
    assert dict(((r[0], r[1]), r[2]) for r in counts2.collect())[("gold", "fact_orders")] == 1
    assert spark.table("fact_orders").count() == 1
    assert spark.table("v_daily_revenue").count() == 1
    counts3, _ = layers.layer_refresh(spark, raw, root)
    assert sorted(tuple(r) for r in counts3.collect()) == first


def test_quarantine_law(spark, tmp_path):
    raw = write_raw(spark, str(tmp_path / "raw"))
    report = {(r[0], r[1]): r[2] for r in layers.silver_quarantine(
        spark, raw, str(tmp_path / "silver"), str(tmp_path / "q")).collect()}
    assert report == {
        ("order_headers", "customer_id null"): 1,
        ("order_lines", "order_id null"): 1,
        ("order_lines", "product_id null"): 1,
        ("order_lines", "quantity null"): 1,
        ("order_lines", "quantity not positive"): 2,
        ("inventory_movements", "quantity not positive"): 1,
        ("machine_sensor_readings", "temp_c null"): 1,
        ("downtime_events", "duration_mins not positive"): 1,
    }


def test_quarantined_rows_are_kept_as_delivered(spark, tmp_path):
    raw = write_raw(spark, str(tmp_path / "raw"), {"order_headers": [(1, None, None, "N/A")]})
    layers.silver_quarantine(spark, raw, str(tmp_path / "silver"), str(tmp_path / "q"))
    (reading,) = read_table(spark, str(tmp_path / "q"), "machine_sensor_readings").collect()
    (header,) = read_table(spark, str(tmp_path / "q"), "order_headers").collect()
    assert reading.temp_c != reading.temp_c and header.status == "N/A"


def test_round_trips(spark, tmp_path, sf_mid):
    back = roundtrips.csv_roundtrip(spark, sf_mid, str(tmp_path / "csv"))
    src = spark.read.parquet(os.path.join(sf_mid, "products.parquet"))
    from lakeforge.functions.text import normalise_missing

    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, normalise_missing(src).collect()), key=str)
    pq = {r[0]: (r[1], r[2], r[3]) for r in roundtrips.parquet_roundtrip(spark, sf_mid, str(tmp_path / "pq")).collect()}
    assert all(v[0] == v[1] and v[2] for v in pq.values()) and len(pq) == 7


def test_a_failed_rewrite_keeps_the_old_table(spark, tmp_path):
    folder = str(tmp_path)
    write_table(spark.range(5), folder, "t")
    with pytest.raises(Exception):
        write_table(spark.range(3).selectExpr("raise_error('made up for the test') AS id"), folder, "t")
    assert read_table(spark, folder, "t").count() == 5
    write_table(spark.range(2), folder, "t")
    assert read_table(spark, folder, "t").count() == 2
