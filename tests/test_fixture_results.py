"""Hand-derived results on the small dirty data set."""

import datetime as dt

import pytest

from lakeforge.operators import quality
from lakeforge.plans import jobs
from tests.fixture_tables import write_raw


@pytest.fixture(scope="module")
def raw_dir(spark, tmp_path_factory):
    return write_raw(spark, str(tmp_path_factory.mktemp("raw")))


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_clean_customers(spark, raw_dir):
    got = sorted(rows(jobs.clean_customers(spark, raw_dir)))
    assert [r[3] for r in got] == ["Uk", "Guinea-Bissau", None, "Usa"]
    assert got[0][2] == "ann.lee@example.com"
    assert got[2][2] is None


def test_cleaner_row_counts(spark, raw_dir):
    counts = {
        "clean_customers": 4, "clean_products": 3, "clean_orders": 5, "clean_order_lines": 7,
        "clean_inventory": 4, "clean_sensor_readings": 5, "clean_downtime": 4,
    }
    for name, n in counts.items():
        assert getattr(jobs, name)(spark, raw_dir).count() == n, name


def test_fact_orders(spark, raw_dir):
    fact = {r["order_line_id"]: r for r in jobs.fact_orders(spark, raw_dir).collect()}
    assert len(fact) == 7
    amounts = [fact[i]["extended_amount"] for i in (1, 2, 3, 4, 5, 6, 7)]
    assert amounts == [21.0, 10.5, 31.5, 9.0, 4.5, 4.0, None]
    assert fact[5]["date"] is None and fact[5]["customer_id"] is None and fact[5]["status"] is None


def test_inventory_rollups(spark, raw_dir):
    observed = sorted(rows(jobs.inventory_daily_observed(spark, raw_dir)))
    assert observed == [(dt.date(2024, 1, 1), 1, "INBOUND", 12), (dt.date(2024, 1, 2), 2, "OUTBOUND", 3)]
    dense = rows(jobs.agg_inventory_movements(spark, raw_dir))
    assert len(dense) == 12
    assert sum(r[3] for r in dense) == 15
    assert {r[0] for r in dense} == {dt.date(2024, 1, 1), dt.date(2024, 1, 2), dt.date(2024, 1, 4)}


def test_machine_rollups(spark, raw_dir):
    kpi = sorted(rows(jobs.kpi_machine_hourly(spark, raw_dir)))
    assert kpi == [
        (dt.datetime(2024, 1, 1, 0, 0), "M1", 21.0, 0.625, 90),
        (dt.datetime(2024, 1, 1, 1, 0), "M1", 30.0, 0.25, 0),
    ]
    assert rows(jobs.agg_downtime_daily(spark, raw_dir)) == [(dt.date(2024, 1, 1), "M1", 2, 160)]


def test_revenue_reports(spark, raw_dir):
    series = rows(jobs.daily_revenue_series(spark, raw_dir))
    assert series == [
        (dt.datetime(2024, 2, 3), 21.0), (dt.datetime(2024, 2, 4), 42.0), (dt.datetime(2024, 3, 2), 4.0),
        (dt.datetime(2024, 3, 3), None), (dt.datetime(2025, 6, 1), 9.0), (None, 4.5),
    ]
    assert sorted(rows(jobs.customer_lifetime_value(spark, raw_dir))) == [
        (1, "Ann Lee", 63.0), (2, "Ann Lee", 9.0), (3, "Bo O'Neil", None)
    ]
    assert rows(jobs.top_customers(spark, raw_dir)) == [
        (1, "Ann Lee", 42.0), (2, "Ann Lee", 9.0), (3, "Bo O'Neil", None)
    ]
    assert rows(jobs.category_performance(spark, raw_dir)) == [
        ("Sensors", 2, 63.0), ("Cables", 2, 13.5), (None, 1, 4.0)
    ]


def test_quality_suite_passes_despite_orphans(spark, raw_dir):
    report = jobs.dq_suite(spark, raw_dir)
    assert len(quality.quality_gate(report)) == 10


@pytest.mark.parametrize(
    "table, change, message",
    [
        ("customers", lambda r: r + [r[0]], "dim_customers: duplicates on ['customer_id']"),
        ("customers", lambda r: [(None,) + r[0][1:], (None,) + r[1][1:]] + r[2:],
         "dim_customers: duplicates on ['customer_id']"),
        ("products", lambda r: r + [r[0]], "dim_products: duplicates on ['product_id']"),
        ("order_headers", lambda r: [(1, None, 1, "DELIVERED")] + r[1:], "orders_head: column 'order_date' contains nulls"),
        ("order_lines", lambda r: [(None, 1, 1, 2)] + r[1:], "orders_lines: column 'order_line_id' contains nulls"),
        ("products", lambda r: [(1, "SKU-00001", "Sensors 1", "Sensors", -1.0)] + r[1:],
         "fact_orders: negative extended_amount"),
    ],
)
def test_quality_gate_first_failure(spark, tmp_path, table, change, message):
    from tests.fixture_tables import RAW

    raw_dir = write_raw(spark, str(tmp_path), {table: change(list(RAW[table][0]))})
    report = jobs.dq_suite(spark, raw_dir)
    assert report.count() == 10
    with pytest.raises(quality.QualityGateError) as err:
        quality.quality_gate(report)
    assert str(err.value) == message


def test_one_blank_customer_id_passes(spark, tmp_path):
    from tests.fixture_tables import RAW

    custs = list(RAW["customers"][0])
    raw_dir = write_raw(spark, str(tmp_path), {"customers": [(None,) + custs[0][1:]] + custs[1:]})
    assert len(quality.quality_gate(jobs.dq_suite(spark, raw_dir))) == 10
