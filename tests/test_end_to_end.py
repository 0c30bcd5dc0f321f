"""Generated bronze CSV → silver → gold → quality gate → views and reports, built twice."""

import os

from lakeforge.operators import quality
from lakeforge.plans import bronze, layers
from lakeforge.sources import catalog


def test_bronze_to_reports_twice(spark, tmp_path):
    sizes = bronze.BronzeSizes(n_customers=50, n_products=20, n_orders=200, n_movements=300,
                               n_readings=500, n_downtime=40)
    for run in range(2):
        root = str(tmp_path / "lake")
        counts = {r[0]: r[1] for r in bronze.populate_bronze(spark, os.path.join(root, "bronze"), sizes, seed=5).collect()}
        assert counts["customers"] == 50 and counts["calendar"] == 1096
        assert 200 <= counts["order_lines"] <= 1000
        silver = os.path.join(root, "silver")
        gold = os.path.join(root, "gold")
        layers.write_silver_from_csv(spark, os.path.join(root, "bronze"), silver)
        gold_counts = {r[0]: r[1] for r in layers.gold_refresh(spark, silver, gold).collect()}
        assert gold_counts["fact_orders"] == counts["order_lines"]
        assert gold_counts["dim_calendar"] == 1096
        # Generated data has unique keys and no gaps, so the gate passes.
        assert len(quality.quality_gate(layers.quality_report(spark, silver, gold))) == 10
        catalog.register_parquet_views(spark, gold)
        catalog.define_report_views(spark)
        top = spark.sql(
            "SELECT c.customer_id, SUM(f.extended_amount) AS revenue FROM fact_orders f "
            "JOIN dim_customers c USING (customer_id) GROUP BY 1 ORDER BY revenue DESC LIMIT 10"
        ).collect()
        assert len(top) == 10
        assert spark.table("v_customer_lifetime_value").count() <= 50


def test_command_line_query(spark, sf_small, capsys):
    from lakeforge.__main__ import main

    assert main(["query", "daily_revenue_series", sf_small, "--rows", "3"]) == 0
    assert "revenue" in capsys.readouterr().out
