"""Physical plans: no Python evaluation, filters and column pruning at the scans, and no
whole-table single-partition window in the telemetry operators."""

import pytest

from lakeforge.plans import jobs


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


QUERIES = [
    "fact_orders", "daily_revenue", "customer_lifetime_value", "top_customers", "category_performance",
    "agg_inventory_movements", "kpi_machine_hourly", "agg_downtime_daily", "ewma_temperature",
    "sensor_rolling_anomalies", "machine_silence_gaps", "downtime_merged_daily", "downtime_precursor_features",
    "inventory_stock_on_hand", "daily_revenue_7d_avg", "customer_cohort_retention", "dq_suite",
]


@pytest.mark.parametrize("name", QUERIES)
def test_no_python_evaluation(spark, sf_small, name):
    text = plan(getattr(jobs, name)(spark, sf_small))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in text


def test_top_customers_prunes_and_pushes_the_date(spark, sf_small):
    df = jobs.top_customers(spark, sf_small)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in text
    assert "GreaterThanOrEqual(order_date" in text
    assert "ReadSchema: struct<order_line_id" not in text  # line ids are pruned away


@pytest.mark.parametrize("name", ["ewma_temperature", "sensor_rolling_anomalies", "machine_silence_gaps",
                                  "downtime_merged_daily", "daily_revenue_7d_avg", "machine_daily_availability"])
def test_no_window_without_partition_keys(spark, sf_small, name):
    df = getattr(jobs, name)(spark, sf_small)
    text = df._jdf.queryExecution().optimizedPlan().toString()
    windows = [line for line in text.splitlines() if "Window [" in line]
    for line in windows:
        assert "], [], [" not in line, line


PAIRING_FREE = QUERIES + [
    "revenue_by_status", "category_month_rollup", "top_products_per_category", "order_value_histogram",
    "weekend_revenue_split", "monthly_revenue_by_country", "ordered_vs_outbound_daily", "customer_rfm",
    "customer_duplicate_emails", "machine_daily_availability", "downtime_reason_pareto",
    "mtbf_mttr_per_machine", "machine_sessions", "approx_distinct_customers_daily",
    "approx_order_value_quantiles", "approx_sensor_quantiles_hourly", "approx_heavy_hitter_products",
    "dq_non_null", "dq_unique", "dq_non_negative", "dq_referential_integrity", "dq_duplicate_rows",
    "sensor_anomaly_model", "demand_forecast_daily",
]


# The dense inventory rollup is every combination by definition.
@pytest.mark.parametrize("name", [q for q in PAIRING_FREE if q != "agg_inventory_movements"])
def test_no_cross_products_or_sort_aggregates(spark, sf_small, name):
    text = plan(getattr(jobs, name)(spark, sf_small))
    for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "SortAggregate"):
        assert node not in text, node


def test_dense_inventory_rows_are_not_shuffled(spark, sf_small):
    """Joining them with the sums would shuffle and sort every combination of day, product and type."""
    text = jobs.agg_inventory_movements(spark, sf_small)._jdf.queryExecution().optimizedPlan().toString()
    assert "Join LeftOuter" not in text and "Join Inner, (" not in text
    assert text.index("Generate inline") < text.index("RepartitionByExpression")
