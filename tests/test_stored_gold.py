"""Versions of stored layers, reports and views over them, certified tables and changes between versions."""

import pytest
from pyspark.sql import functions as F

from lakeforge.__main__ import main
from lakeforge.operators import quality
from lakeforge.plans import certified, changes, gold_reports, jobs, layers
from lakeforge.plans.inputs import silver
from lakeforge.sources.parquet import read_table
from lakeforge.sources.versions import commits, stage_table
from tests.compare import assert_same_rows
from tests.fixture_tables import CUSTOMERS, ORDER_LINES, ORDERS, PRODUCTS, ts, write_raw


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def _refresh(spark, raw, root):
    layers.write_silver(spark, raw, f"{root}/silver")
    layers.write_gold(spark, f"{root}/silver", f"{root}/gold")


@pytest.mark.parametrize("failing", range(7))
def test_a_refresh_that_fails_anywhere_changes_nothing(spark, scratch, failing):
    folder = f"{scratch}/it's a layer"
    tables = {f"t{k}": spark.range(k + 1) for k in range(7)}
    first = layers.store_tables(spark, tables, folder)
    new = {name: spark.range(50) for name in tables} | {f"t{failing}": spark.range(9).selectExpr("raise_error('made up for the test') AS id")}
    with pytest.raises(Exception, match="made up"):
        layers.store_tables(spark, new, folder)
    assert commits(spark, folder) == [first]
    assert [read_table(spark, folder, name).count() for name in tables] == list(range(1, 8))


def test_earlier_versions_stay_readable(spark, scratch):
    first = layers.store_tables(spark, {"a": spark.range(1), "b": spark.range(2)}, scratch)
    second = layers.store_tables(spark, {"a": spark.range(3)}, scratch)
    stage_table(spark.range(99), scratch, "a")
    sizes = lambda commit: [read_table(spark, scratch, t, commit=commit).count() for t in "ab"]
    assert sizes(first) == [1, 2] and sizes(second) == sizes(None) == [3, 2]


def test_reports_come_from_stored_gold(spark, scratch, capsys):
    raw, root = write_raw(spark, f"{scratch}/raw"), f"{scratch}/lake"
    _refresh(spark, raw, root)
    asked = lambda: _rows(gold_reports.gold_reports(spark, f"{root}/gold", "2025-02-03"))
    old = asked()
    for name in ("top_customers", "category_performance", "daily_revenue_series"):
        own = [r.asDict() for r in getattr(jobs, name)(spark, raw).collect()]
        told = [r.asDict() for r in gold_reports.gold_reports(spark, f"{root}/gold", "2025-02-03").where(F.col("report") == name).orderBy("position").collect()]
        assert [{c: r[c] for c in own[0]} for r in told] == own and [r["position"] for r in told] == list(range(1, len(own) + 1))
    assert main(["report", f"{root}/gold"]) == 0 and "category_performance" in capsys.readouterr().out
    write_raw(spark, raw, {"order_lines": ORDER_LINES[:2]})
    assert asked() == old
    _refresh(spark, raw, root)
    assert asked() != old


def test_views_outlive_the_session_and_follow_gold(spark, scratch):
    root = f"{scratch}/lake"
    _refresh(spark, write_raw(spark, f"{scratch}/raw"), root)
    names = gold_reports.define_gold_views(spark, root)
    assert len(names) == 9 and gold_reports.define_gold_views(spark, root) == names
    later = spark.newSession()
    assert not later.catalog.tableExists("v_daily_revenue")
    assert gold_reports.open_gold_views(later, root) == names
    assert later.table("fact_orders").count() == 7 and later.table("v_daily_revenue").count() == 6
    _refresh(spark, write_raw(spark, f"{scratch}/raw2", {"order_lines": ORDER_LINES[:2]}), root)
    assert later.table("fact_orders").count() == 2 and later.table("v_daily_revenue").count() == 2


def test_certified_tables_pass_every_check(spark, scratch):
    raw = write_raw(spark, f"{scratch}/raw", {
        "customers": CUSTOMERS + [CUSTOMERS[0], (2, "Other", None, "UK", None)],
        "products": PRODUCTS[:2] + [(3, "SKU-00003", "Spare 3", None, -4.0)] * 3,
        "order_headers": ORDERS + [(7, None, 1, "SHIPPED")],
    })
    names = {"dim_customers": "customers", "dim_products": "products", "orders_head": "order_headers", "orders_lines": "order_lines"}
    tables = {name: silver(spark, raw, table) for name, table in names.items()}
    report = certified.certified_gold(spark, tables, f"{scratch}/gold", f"{scratch}/withheld")
    assert _rows(report) == [
        ("dim_customers", 6, 1, 2, 3), ("dim_products", 5, 2, 0, 3), ("fact_orders", 7, 0, 1, 6), ("orders_head", 6, 0, 1, 5), ("orders_lines", 7, 0, 0, 7),
    ]
    published = {t: read_table(spark, f"{scratch}/gold", t) for t in [*names, "fact_orders"]}
    assert all(r["passed"] for r in quality.quality_gate(quality.suite_report(published)))
    assert {r.broken_check for r in read_table(spark, f"{scratch}/withheld", "fact_orders").collect()} == {"non_negative extended_amount"}


def test_changes_bring_a_copy_up_to_date(spark):
    kind = "key long, value double, day timestamp_ntz"
    day = ts("2024-01-01")
    old = [(1, 1.0, day), (1, 1.0, day), (2, None, None), (None, 3.0, None), (4, 4.0, day), (4, 4.5, day)]
    new = [(1, 1.0, day), (2, None, None), (2, None, None), (None, 3.5, None), (4, 4.0, day), (5, 5.0, day)]
    before, after = spark.createDataFrame(old, kind), spark.createDataFrame(new, kind)
    found = changes.row_changes(before, after)
    want = [(1, 1.0, day, -1), (2, None, None, 1), (None, 3.0, None, -1), (None, 3.5, None, 1), (4, 4.5, day, -1), (5, 5.0, day, 1)]
    assert _rows(found) == sorted(want, key=str)
    assert_same_rows([tuple(r) for r in changes.apply_changes(before, found, "key").collect()], new)
    assert changes.row_changes(before, before).isEmpty()
    with pytest.raises(ValueError):
        changes.apply_changes(after, found, "key")
