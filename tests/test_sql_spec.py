"""Each query with SQL stating its result gives the same rows as that SQL run by DuckDB over
the same raw tables, on the scale-0.01 tables and on the small table set with nulls and repeats."""

import os

import duckdb
import pytest

from lakeforge.operators.sql_spec import spec_names, spec_sql
from lakeforge.plans import jobs
from tests.compare import assert_same_rows

RAW = ["customers", "products", "order_headers", "order_lines", "inventory_movements",
       "machine_sensor_readings", "downtime_events"]
ORDERED = {"daily_revenue_series", "top_customers", "category_performance"}


def _duckdb(folder, sql):
    con = duckdb.connect()
    for t in RAW:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).fetchall()


def _folders(root):
    out = [os.path.join(root, "sf0.01")]
    odd = os.path.join(root, "odd")
    if os.path.isdir(odd):
        out.append(odd)
    return out


@pytest.mark.parametrize("name", spec_names())
def test_query_matches_its_sql(spark, data_root, name):
    for folder in _folders(data_root):
        expected = _duckdb(folder, spec_sql(name))
        got = [tuple(r) for r in getattr(jobs, name)(spark, folder).collect()]
        assert_same_rows(got, expected, ordered=name in ORDERED)
