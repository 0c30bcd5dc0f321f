"""Zone-less time helpers give the same answer in any session time zone, across DST gaps."""

import datetime as dt

from pyspark.sql import functions as F

from lakeforge.functions.times import day_start, floor_hour, from_micros, month_start, ntz_micros


def test_hour_floor_ignores_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/New_York", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            df = spark.sql(
                "SELECT TIMESTAMP_NTZ'2024-03-10 02:30:00' AS t UNION ALL "
                "SELECT TIMESTAMP_NTZ'2024-11-03 01:59:59.999' UNION ALL SELECT CAST(NULL AS TIMESTAMP_NTZ)"
            )
            got = df.select(
                floor_hour(F.col("t")).alias("h"),
                day_start(F.col("t")).alias("d"),
                month_start(F.col("t")).alias("m"),
                from_micros(ntz_micros(F.col("t"))).alias("back"),
                F.col("t"),
            ).collect()
            assert [r["h"] for r in got] == [dt.datetime(2024, 3, 10, 2), dt.datetime(2024, 11, 3, 1), None]
            assert [r["d"] for r in got] == [dt.datetime(2024, 3, 10), dt.datetime(2024, 11, 3), None]
            assert [r["m"] for r in got] == [dt.date(2024, 3, 1), dt.date(2024, 11, 1), None]
            assert all(r["back"] == r["t"] for r in got)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
