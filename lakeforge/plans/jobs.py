"""One function per query: ``(spark, raw_dir) -> DataFrame``.

``raw_dir`` is a folder holding the raw tables as ``<table>.parquet``. Jobs that write tables
put them in a new folder under the shared checkpoint folder of the session.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from lakeforge.operators import (
    baskets,
    customers,
    generate,
    inventory,
    machines,
    models,
    quality,
    reports,
    rollups,
    sketches,
    star,
    timeline,
)
from lakeforge import schemas
from lakeforge.plans import bronze, certified, gold_reports, layers, roundtrips
from lakeforge.sources import catalog
from lakeforge.streaming import orders, telemetry
from lakeforge.sources.workspace import new_run_folder
from lakeforge.operators.generate import dim_calendar as _calendar
from lakeforge.plans.inputs import fact, raw, silver

# Anchor of the look-back reports: the day after the last order date these feeds carry.
DEFAULT_AS_OF = "2025-02-03"


# Silver cleaners ---------------------------------------------------------------------------

def clean_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    return silver(spark, raw_dir, "customers")


def clean_products(spark: SparkSession, raw_dir: str) -> DataFrame:
    return silver(spark, raw_dir, "products")


def clean_orders(spark: SparkSession, raw_dir: str) -> DataFrame:
    return silver(spark, raw_dir, "order_headers")


def clean_order_lines(spark: SparkSession, raw_dir: str) -> DataFrame:
    return silver(spark, raw_dir, "order_lines")


def clean_inventory(spark: SparkSession, raw_dir: str) -> DataFrame:
    return silver(spark, raw_dir, "inventory_movements")


def clean_sensor_readings(spark: SparkSession, raw_dir: str) -> DataFrame:
    return silver(spark, raw_dir, "machine_sensor_readings")


def clean_downtime(spark: SparkSession, raw_dir: str) -> DataFrame:
    return silver(spark, raw_dir, "downtime_events")


# Gold --------------------------------------------------------------------------------------

def fact_orders(spark: SparkSession, raw_dir: str) -> DataFrame:
    return fact(spark, raw_dir)


def recent_orders(spark: SparkSession, raw_dir: str) -> DataFrame:
    return star.recent_orders(fact(spark, raw_dir), DEFAULT_AS_OF, 365)


def inventory_daily_observed(spark: SparkSession, raw_dir: str) -> DataFrame:
    return rollups.inventory_daily_observed(silver(spark, raw_dir, "inventory_movements"))


def agg_inventory_movements(spark: SparkSession, raw_dir: str) -> DataFrame:
    return rollups.agg_inventory_movements(silver(spark, raw_dir, "inventory_movements"))


def kpi_machine_hourly(spark: SparkSession, raw_dir: str) -> DataFrame:
    return rollups.kpi_machine_hourly(silver(spark, raw_dir, "machine_sensor_readings"))


def agg_downtime_daily(spark: SparkSession, raw_dir: str) -> DataFrame:
    return rollups.agg_downtime_daily(silver(spark, raw_dir, "downtime_events"))


def dim_calendar(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The default calendar, 2023-01-01..2025-12-31, that gold publishes beside the orders."""
    return _calendar(spark)


# Sales reports -----------------------------------------------------------------------------

def daily_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.daily_revenue(fact(spark, raw_dir))


def daily_revenue_series(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.daily_revenue_series(fact(spark, raw_dir))


def customer_lifetime_value(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.customer_lifetime_value(fact(spark, raw_dir), silver(spark, raw_dir, "customers"))


def top_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.top_customers(
        fact(spark, raw_dir), silver(spark, raw_dir, "customers"), DEFAULT_AS_OF, 365, 10
    )


def category_performance(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.category_performance(fact(spark, raw_dir), silver(spark, raw_dir, "products"))


def revenue_by_status(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.revenue_by_status(fact(spark, raw_dir))


def category_month_rollup(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.category_month_rollup(fact(spark, raw_dir))


def top_products_per_category(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.top_products_per_category(fact(spark, raw_dir), 3)


def daily_revenue_7d_avg(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.daily_revenue_7d_avg(fact(spark, raw_dir))


def order_value_histogram(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.order_value_histogram(fact(spark, raw_dir))


def weekend_revenue_split(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.weekend_revenue_split(fact(spark, raw_dir), _calendar(spark))


def monthly_revenue_by_country(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.monthly_revenue_by_country(fact(spark, raw_dir), silver(spark, raw_dir, "customers"))


# Quality checks ----------------------------------------------------------------------------

_RAW = (
    "customers", "products", "order_headers", "order_lines",
    "inventory_movements", "machine_sensor_readings", "downtime_events",
)


def dq_non_null(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality._union([quality.non_null_counts(raw(spark, raw_dir, t), t) for t in _RAW])


def dq_unique(spark: SparkSession, raw_dir: str) -> DataFrame:
    parts = []
    for t in _RAW:
        df = raw(spark, raw_dir, t)
        parts.append(quality.unique_counts(df, t, df.columns[0]))
    return quality._union(parts)


def dq_non_negative(spark: SparkSession, raw_dir: str) -> DataFrame:
    checks = [
        ("products", "unit_price"),
        ("order_lines", "quantity"),
        ("inventory_movements", "quantity"),
        ("machine_sensor_readings", "units_per_hour"),
        ("downtime_events", "duration_mins"),
    ]
    parts = [quality.negative_counts(raw(spark, raw_dir, t), t, c) for t, c in checks]
    parts.append(quality.negative_counts(fact(spark, raw_dir), "fact_orders", "extended_amount"))
    return quality._union(parts)


def dq_referential_integrity(spark: SparkSession, raw_dir: str) -> DataFrame:
    relations = [
        ("order_lines", "order_id", "order_headers", "order_id"),
        ("order_lines", "product_id", "products", "product_id"),
        ("order_headers", "customer_id", "customers", "customer_id"),
        ("inventory_movements", "product_id", "products", "product_id"),
    ]
    return quality._union([
        quality.orphan_counts(raw(spark, raw_dir, c), c, ck, raw(spark, raw_dir, p), p, pk)
        for c, ck, p, pk in relations
    ])


def dq_duplicate_rows(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality._union([quality.duplicate_profile(raw(spark, raw_dir, t), t) for t in _RAW])


def dq_suite(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The ten-check gate report over silver and gold built from ``raw_dir``."""
    return quality.suite_report({
        "dim_customers": silver(spark, raw_dir, "customers"),
        "dim_products": silver(spark, raw_dir, "products"),
        "orders_head": silver(spark, raw_dir, "order_headers"),
        "orders_lines": silver(spark, raw_dir, "order_lines"),
        "fact_orders": fact(spark, raw_dir),
    })


# Layer jobs, views and storage round trips ---------------------------------------------------

def silver_refresh(spark: SparkSession, raw_dir: str) -> DataFrame:
    return layers.silver_refresh(spark, raw_dir, os.path.join(new_run_folder(spark, "silver"), "silver"))


def gold_refresh(spark: SparkSession, raw_dir: str) -> DataFrame:
    root = new_run_folder(spark, "gold")
    silver_dir = os.path.join(root, "silver")
    layers.write_silver(spark, raw_dir, silver_dir)
    return layers.gold_refresh(spark, silver_dir, os.path.join(root, "gold"))


def layer_row_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    counts, _ = layers.layer_refresh(spark, raw_dir, new_run_folder(spark, "layers"))
    return counts


def silver_quarantine(spark: SparkSession, raw_dir: str) -> DataFrame:
    root = new_run_folder(spark, "quarantine")
    return layers.silver_quarantine(
        spark, raw_dir, os.path.join(root, "silver"), os.path.join(root, "quarantine")
    )


def register_layer_views(spark: SparkSession, raw_dir: str) -> DataFrame:
    root = new_run_folder(spark, "views")
    layers.layer_refresh(spark, raw_dir, root)
    views = catalog.register_parquet_views(spark, os.path.join(root, "gold"))
    return catalog.view_row_counts(spark, views)


def report_views(spark: SparkSession, raw_dir: str) -> DataFrame:
    root = new_run_folder(spark, "reports")
    layers.layer_refresh(spark, raw_dir, root)
    catalog.register_parquet_views(spark, os.path.join(root, "gold"))
    return catalog.view_row_counts(spark, catalog.define_report_views(spark))


def gold_insights(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Build and store gold once, then answer the three business reports from it."""
    root = new_run_folder(spark, "insights")
    layers.write_silver(spark, raw_dir, os.path.join(root, "silver"))
    layers.write_gold(spark, os.path.join(root, "silver"), os.path.join(root, "gold"))
    return gold_reports.gold_reports(spark, os.path.join(root, "gold"), DEFAULT_AS_OF)


def lasting_gold_views(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Store gold and its views, open them by name in another session, and count their rows there."""
    root = new_run_folder(spark, "lasting-views")
    layers.write_silver(spark, raw_dir, os.path.join(root, "silver"))
    layers.write_gold(spark, os.path.join(root, "silver"), os.path.join(root, "gold"))
    gold_reports.define_gold_views(spark, root)
    later = spark.newSession()
    return catalog.view_row_counts(later, gold_reports.open_gold_views(later, root))


def certified_gold(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Sales tables that pass all ten checks, and how many rows were held back."""
    root = new_run_folder(spark, "certified")
    tables = {schemas.SILVER_NAMES[t]: silver(spark, raw_dir, t) for t in ("customers", "products", "order_headers", "order_lines")}
    return certified.certified_gold(spark, tables, os.path.join(root, "gold"), os.path.join(root, "withheld"))


def csv_roundtrip(spark: SparkSession, raw_dir: str) -> DataFrame:
    return roundtrips.csv_roundtrip(spark, raw_dir, new_run_folder(spark, "csv"))


def parquet_roundtrip(spark: SparkSession, raw_dir: str) -> DataFrame:
    return roundtrips.parquet_roundtrip(spark, raw_dir, new_run_folder(spark, "parquet"))


# Stock, customers and machines ------------------------------------------------------------

def inventory_stock_on_hand(spark: SparkSession, raw_dir: str) -> DataFrame:
    return inventory.inventory_stock_on_hand(silver(spark, raw_dir, "inventory_movements"))


def ordered_vs_outbound_daily(spark: SparkSession, raw_dir: str) -> DataFrame:
    return inventory.ordered_vs_outbound_daily(fact(spark, raw_dir), silver(spark, raw_dir, "inventory_movements"))


def stock_age_lots(spark: SparkSession, raw_dir: str) -> DataFrame:
    return inventory.stock_age_lots(silver(spark, raw_dir, "inventory_movements"))


def order_fill_dates(spark: SparkSession, raw_dir: str) -> DataFrame:
    return inventory.order_fill_dates(
        silver(spark, raw_dir, "order_lines"), silver(spark, raw_dir, "order_headers"), silver(spark, raw_dir, "inventory_movements")
    )


def product_recommendations(spark: SparkSession, raw_dir: str) -> DataFrame:
    return baskets.product_recommendations(silver(spark, raw_dir, "order_lines"), silver(spark, raw_dir, "order_headers"))


def product_pair_co_purchase(spark: SparkSession, raw_dir: str) -> DataFrame:
    return baskets.product_pair_co_purchase(silver(spark, raw_dir, "order_lines"))


def customer_rfm(spark: SparkSession, raw_dir: str) -> DataFrame:
    return customers.customer_rfm(fact(spark, raw_dir), "2025-01-01")


def customer_cohort_retention(spark: SparkSession, raw_dir: str) -> DataFrame:
    return customers.customer_cohort_retention(fact(spark, raw_dir))


def customer_duplicate_emails(spark: SparkSession, raw_dir: str) -> DataFrame:
    return customers.customer_duplicate_emails(silver(spark, raw_dir, "customers"))


def customer_identity_clusters(spark: SparkSession, raw_dir: str) -> DataFrame:
    return customers.customer_identity_clusters(silver(spark, raw_dir, "customers"))


def machine_daily_availability(spark: SparkSession, raw_dir: str) -> DataFrame:
    return machines.machine_daily_availability(
        rollups.agg_downtime_daily(silver(spark, raw_dir, "downtime_events")),
        silver(spark, raw_dir, "machine_sensor_readings"),
    )


def downtime_reason_pareto(spark: SparkSession, raw_dir: str) -> DataFrame:
    return machines.downtime_reason_pareto(silver(spark, raw_dir, "downtime_events"))


def downtime_merged_daily(spark: SparkSession, raw_dir: str) -> DataFrame:
    return machines.downtime_merged_daily(silver(spark, raw_dir, "downtime_events"))


def mtbf_mttr_per_machine(spark: SparkSession, raw_dir: str) -> DataFrame:
    return machines.mtbf_mttr_per_machine(silver(spark, raw_dir, "downtime_events"))


def downtime_precursor_features(spark: SparkSession, raw_dir: str) -> DataFrame:
    return machines.downtime_precursor_features(
        silver(spark, raw_dir, "downtime_events"), silver(spark, raw_dir, "machine_sensor_readings")
    )


def sensor_rolling_anomalies(spark: SparkSession, raw_dir: str) -> DataFrame:
    return machines.sensor_rolling_anomalies(silver(spark, raw_dir, "machine_sensor_readings"))


def machine_silence_gaps(spark: SparkSession, raw_dir: str) -> DataFrame:
    return machines.machine_silence_gaps(raw(spark, raw_dir, "machine_sensor_readings"))


def sensor_delay_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    return timeline.sensor_delay_profile(raw(spark, raw_dir, "machine_sensor_readings"))


def machine_state_timeline(spark: SparkSession, raw_dir: str) -> DataFrame:
    readings = raw(spark, raw_dir, "machine_sensor_readings")
    return timeline.machine_state_timeline(readings, silver(spark, raw_dir, "downtime_events"), machines.machine_silence_gaps(readings))


def machine_hourly_series(spark: SparkSession, raw_dir: str) -> DataFrame:
    return timeline.machine_hourly_series(kpi_machine_hourly(spark, raw_dir))


def machine_sessions(spark: SparkSession, raw_dir: str) -> DataFrame:
    return machines.machine_sessions(raw(spark, raw_dir, "machine_sensor_readings"), 10)


def ewma_temperature(spark: SparkSession, raw_dir: str) -> DataFrame:
    return machines.ewma_temperature(silver(spark, raw_dir, "machine_sensor_readings"), 0.1)


# Approximate aggregates ---------------------------------------------------------------------

def approx_distinct_customers_daily(spark: SparkSession, raw_dir: str) -> DataFrame:
    return sketches.approx_distinct_customers_daily(fact(spark, raw_dir))


def approx_order_value_quantiles(spark: SparkSession, raw_dir: str) -> DataFrame:
    return sketches.approx_order_value_quantiles(fact(spark, raw_dir))


def approx_sensor_quantiles_hourly(spark: SparkSession, raw_dir: str) -> DataFrame:
    return sketches.approx_sensor_quantiles_hourly(silver(spark, raw_dir, "machine_sensor_readings"))


def approx_heavy_hitter_products(spark: SparkSession, raw_dir: str) -> DataFrame:
    return sketches.approx_heavy_hitter_products(silver(spark, raw_dir, "order_lines"))


# Generators, sized by the raw tables they stand in for --------------------------------------

def _rows(spark: SparkSession, raw_dir: str, table: str) -> int:
    return raw(spark, raw_dir, table).count()


def gen_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    return generate.gen_customers(spark, _rows(spark, raw_dir, "customers"), seed=42)


def gen_products(spark: SparkSession, raw_dir: str) -> DataFrame:
    return generate.gen_products(spark, _rows(spark, raw_dir, "products"), seed=42)


def gen_orders(spark: SparkSession, raw_dir: str) -> DataFrame:
    return generate.gen_orders(
        spark, _rows(spark, raw_dir, "order_headers"), _rows(spark, raw_dir, "customers"), seed=42
    )


def gen_order_lines(spark: SparkSession, raw_dir: str) -> DataFrame:
    return generate.gen_order_lines(
        spark, _rows(spark, raw_dir, "order_headers"), _rows(spark, raw_dir, "products"), 5, seed=42
    )


def gen_inventory(spark: SparkSession, raw_dir: str) -> DataFrame:
    return generate.gen_inventory(
        spark, _rows(spark, raw_dir, "inventory_movements"), _rows(spark, raw_dir, "products"), seed=42
    )


def gen_sensor_readings(spark: SparkSession, raw_dir: str) -> DataFrame:
    return generate.gen_sensor_readings(spark, _rows(spark, raw_dir, "machine_sensor_readings"), 6, seed=42)


def gen_downtime(spark: SparkSession, raw_dir: str) -> DataFrame:
    return generate.gen_downtime(spark, _rows(spark, raw_dir, "downtime_events"), 6, seed=42)


def bronze_row_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    sizes = bronze.BronzeSizes(
        n_customers=_rows(spark, raw_dir, "customers"),
        n_products=_rows(spark, raw_dir, "products"),
        n_orders=_rows(spark, raw_dir, "order_headers"),
        n_movements=_rows(spark, raw_dir, "inventory_movements"),
        n_readings=_rows(spark, raw_dir, "machine_sensor_readings"),
        n_downtime=_rows(spark, raw_dir, "downtime_events"),
    )
    return bronze.populate_bronze(spark, new_run_folder(spark, "bronze"), sizes, seed=42)


# Streams over the raw folder ------------------------------------------------------------------

def _glob(table: str) -> str:
    return f"{table}.parquet"


def stream_sensor_ingest(spark: SparkSession, raw_dir: str) -> DataFrame:
    root = new_run_folder(spark, "stream-ingest")
    return telemetry.stream_sensor_ingest(
        spark, raw_dir, os.path.join(root, "machine_sensor_readings"), os.path.join(root, "_checkpoint"),
        name_glob=_glob("machine_sensor_readings"),
    )


def stream_sensor_dedup(spark: SparkSession, raw_dir: str) -> DataFrame:
    root = new_run_folder(spark, "stream-dedup")
    return telemetry.stream_sensor_dedup(
        spark, raw_dir, os.path.join(root, "readings"), os.path.join(root, "_checkpoint"),
        name_glob=_glob("machine_sensor_readings"),
    )


def stream_sensor_hourly_kpis(spark: SparkSession, raw_dir: str) -> DataFrame:
    return telemetry.stream_sensor_hourly_kpis(
        spark, raw_dir, new_run_folder(spark, "stream-kpis"), name_glob=_glob("machine_sensor_readings")
    )


def stream_downtime_daily(spark: SparkSession, raw_dir: str) -> DataFrame:
    return telemetry.stream_downtime_daily(
        spark, raw_dir, new_run_folder(spark, "stream-downtime"), name_glob=_glob("downtime_events")
    )


def stream_machine_sessions(spark: SparkSession, raw_dir: str) -> DataFrame:
    return telemetry.stream_machine_sessions(
        spark, raw_dir, new_run_folder(spark, "stream-sessions"), name_glob=_glob("machine_sensor_readings")
    )


def stream_order_lines_enriched(spark: SparkSession, raw_dir: str) -> DataFrame:
    return orders.stream_order_lines_enriched(
        spark, raw_dir, raw_dir, silver(spark, raw_dir, "products"), new_run_folder(spark, "stream-fact"),
        lines_glob=_glob("order_lines"), headers_glob=_glob("order_headers"),
    )


def stream_daily_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    return orders.stream_daily_revenue(
        spark, raw_dir, raw_dir, silver(spark, raw_dir, "products"), new_run_folder(spark, "stream-revenue"),
        lines_glob=_glob("order_lines"), headers_glob=_glob("order_headers"),
    )


# Learned models -------------------------------------------------------------------------------

def customer_kmeans_segments(spark: SparkSession, raw_dir: str) -> DataFrame:
    return models.customer_kmeans_segments(fact(spark, raw_dir))


def downtime_risk_model(spark: SparkSession, raw_dir: str) -> DataFrame:
    return models.downtime_risk_model(
        silver(spark, raw_dir, "machine_sensor_readings"), silver(spark, raw_dir, "downtime_events")
    )


def demand_forecast_daily(spark: SparkSession, raw_dir: str) -> DataFrame:
    return models.demand_forecast_daily(fact(spark, raw_dir), silver(spark, raw_dir, "inventory_movements"))


def sensor_anomaly_model(spark: SparkSession, raw_dir: str) -> DataFrame:
    return models.sensor_anomaly_model(silver(spark, raw_dir, "machine_sensor_readings"))
