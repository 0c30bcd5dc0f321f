"""Approximate aggregates against exact answers on the same rows."""

from pyspark.sql import functions as F

from lakeforge.operators import sketches
from lakeforge.plans.inputs import fact, silver


def test_distinct_customers_error(spark, sf_mid):
    f = fact(spark, sf_mid)
    est = sketches.approx_distinct_customers_daily(f)
    exact = f.where(F.col("date").isNotNull() & F.col("customer_id").isNotNull()).groupBy("date").agg(
        F.count_distinct("customer_id").alias("n")
    )
    rows = est.join(exact, "date", "full_outer").collect()
    assert rows
    for r in rows:
        if r["n"] < 100:
            assert r["customers_est"] == r["n"]
        else:
            assert abs(r["customers_est"] - r["n"]) <= 0.05 * r["n"]


def test_order_value_quantiles_rank_error(spark, sf_mid):
    f = fact(spark, sf_mid)
    got = {r[0]: r[1] for r in sketches.approx_order_value_quantiles(f).collect()}
    totals = sorted(
        r[0] for r in f.groupBy("order_id").agg(F.sum("extended_amount").alias("t")).where("t IS NOT NULL").select("t").collect()
    )
    n = len(totals)
    for q, v in got.items():
        lo = totals[max(0, int((q - 0.01) * n) - 1)]
        hi = totals[min(n - 1, int((q + 0.01) * n) + 1)]
        assert lo - 1e-6 <= v <= hi + 1e-6


def test_sensor_quantiles_single_reading_groups(spark, sf_mid):
    r = silver(spark, sf_mid, "machine_sensor_readings")
    got = sketches.approx_sensor_quantiles_hourly(r)
    from lakeforge.operators.rollups import kpi_machine_hourly

    singles = kpi_machine_hourly(r).join(
        r.where(F.col("timestamp").isNotNull() & F.col("machine_id").isNotNull())
        .groupBy(F.date_trunc("hour", "timestamp").cast("timestamp_ntz").alias("hour"), "machine_id")
        .agg(F.count(F.lit(1)).alias("n")), ["hour", "machine_id"]
    ).where("n = 1").select("hour", "machine_id", "avg_temp")
    checked = got.join(singles, ["hour", "machine_id"]).where(
        (F.col("p50") != F.col("avg_temp")) | (F.col("p95") != F.col("avg_temp"))
    )
    assert singles.count() > 0 and checked.count() == 0
    assert got.count() == kpi_machine_hourly(r).count()
