"""Telemetry and downtime sequence operators against direct Python computations."""

import datetime as dt
import random

from lakeforge import schemas
from lakeforge.operators import machines
from tests.compare import assert_same_rows

T0 = dt.datetime(2024, 1, 1)


def _readings(spark, n=1500, seed=3):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        machine = "M1" if rnd.random() < 0.5 else f"M{rnd.randint(2, 4)}"
        t = T0 + dt.timedelta(minutes=rnd.randint(0, 60 * 24 * 4), milliseconds=rnd.randint(0, 999))
        rows.append((i + 1, t, machine, round(rnd.gauss(20, 3), 2), 0.5, 40))
    rows.append((10_000, T0 + dt.timedelta(hours=5), "M1", -999.0, 0.5, 40))
    rows += rows[:20]  # re-sent copies
    return spark.createDataFrame(rows, schemas.SENSOR_READINGS), rows


def test_ewma_matches_sequential_recurrence(spark):
    df, rows = _readings(spark)
    got = {r["reading_id"]: r["ewma"] for r in machines.ewma_temperature(df, alpha=0.1).collect()}
    by_machine = {}
    for r in {r[0]: r for r in rows}.values():
        by_machine.setdefault(r[2], []).append(r)
    for seq in by_machine.values():
        seq.sort(key=lambda r: (r[1], r[0]))
        e = None
        for r in seq:
            e = r[3] if e is None else 0.1 * r[3] + 0.9 * e
            assert abs(got[r[0]] - e) < 1e-9 * max(1.0, abs(e))


def test_ewma_small_alpha_crosses_days(spark):
    df, rows = _readings(spark, n=400, seed=5)
    got = {r["reading_id"]: r["ewma"] for r in machines.ewma_temperature(df, alpha=0.01).collect()}
    seq = sorted({r[0]: r for r in rows if r[2] == "M1"}.values(), key=lambda r: (r[1], r[0]))
    e = None
    for r in seq:
        e = r[3] if e is None else 0.01 * r[3] + 0.99 * e
        assert abs(got[r[0]] - e) < 1e-9 * max(1.0, abs(e))


def _gaps_py(rows, minutes):
    out = []
    by = {}
    for r in rows:
        if r[1] is not None and r[2] is not None:
            by.setdefault(r[2], set()).add(r[1])
    for m, ts in by.items():
        ts = sorted(ts)
        for a, b in zip(ts, ts[1:]):
            if (b - a) > dt.timedelta(minutes=minutes):
                out.append((m, a, b, (b - a).total_seconds() / 60))
    return out


def test_silence_gaps_and_sessions(spark):
    df, rows = _readings(spark)
    got = [tuple(r) for r in machines.machine_silence_gaps(df, 30).collect()]
    assert_same_rows(got, _gaps_py(rows, 30))
    sessions = [tuple(r) for r in machines.machine_sessions(df, 10).collect()]
    expected = []
    by = {}
    for r in rows:
        by.setdefault(r[2], []).append(r[1])
    for m, ts in by.items():
        distinct = sorted(set(ts))
        start = prev = distinct[0]
        for t in distinct[1:] + [None]:
            if t is None or t - prev > dt.timedelta(minutes=10):
                expected.append((m, start, prev, sum(1 for x in ts if start <= x <= prev)))
                start = t
            prev = t if t is not None else prev
    assert_same_rows(sessions, expected)


def test_rolling_anomalies_brute_force(spark):
    df, rows = _readings(spark, n=3000, seed=11)
    got = [tuple(r) for r in machines.sensor_rolling_anomalies(df).collect()]
    one = list({r[0]: r for r in rows}.values())
    expected = []
    for r in one:
        w = [o[3] for o in one if o[2] == r[2] and r[1] - dt.timedelta(minutes=60) <= o[1] < r[1]]
        if len(w) >= 10:
            mean = sum(w) / len(w)
            std = (sum((x - mean) ** 2 for x in w) / len(w)) ** 0.5
            if abs(r[3] - mean) > 3 * std:
                expected.append((r[0], r[2], r[1], r[3], len(w), mean, std))
    assert expected, "the sentinel reading should be flagged"
    assert_same_rows(got, expected)


def test_constant_readings_are_no_anomaly(spark):
    rows = [(i, T0 + dt.timedelta(minutes=i), "M1", 20.1, 0.5, 40) for i in range(200)]
    rows.append((200, T0 + dt.timedelta(minutes=200), "M1", 20.2, 0.5, 40))
    found = machines.sensor_rolling_anomalies(spark.createDataFrame(rows, schemas.SENSOR_READINGS)).collect()
    assert [(r["reading_id"], r["window_n"], r["window_std"]) for r in found] == [(200, 60, 0.0)]


def test_ewma_carries_over_many_blocks(spark):
    df, rows = _readings(spark, n=900, seed=9)
    got = {r["reading_id"]: r["ewma"] for r in machines.ewma_temperature(df, alpha=0.1, block_bits=20).collect()}
    e = None
    for r in sorted({r[0]: r for r in rows if r[2] == "M1"}.values(), key=lambda r: (r[1], r[0])):
        e = r[3] if e is None else 0.1 * r[3] + 0.9 * e
        assert abs(got[r[0]] - e) < 1e-9 * max(1.0, abs(e))


def test_downtime_merged_daily(spark):
    rows = [
        (1, "M1", dt.datetime(2024, 1, 1, 22), dt.datetime(2024, 1, 2, 1), 180, "Jam"),
        (2, "M1", dt.datetime(2024, 1, 1, 23), dt.datetime(2024, 1, 1, 23, 30), 30, "Jam"),
        (2, "M1", dt.datetime(2024, 1, 1, 23), dt.datetime(2024, 1, 1, 23, 30), 30, "Jam"),
        (3, "M1", dt.datetime(2024, 1, 2, 1), dt.datetime(2024, 1, 2, 2), 60, "Jam"),
        (4, "M1", dt.datetime(2024, 1, 2, 5), dt.datetime(2024, 1, 2, 5, 0, 30), 1, "Jam"),
        (5, "M2", dt.datetime(2024, 1, 3, 0), dt.datetime(2024, 1, 5, 0), 2880, "Power"),
        (6, "M2", dt.datetime(2024, 1, 6, 0), dt.datetime(2024, 1, 6, 0), 5, "Power"),
        (7, None, dt.datetime(2024, 1, 6, 0), dt.datetime(2024, 1, 6, 1), 5, "Power"),
    ]
    df = spark.createDataFrame(rows, schemas.DOWNTIME_EVENTS)
    got = [tuple(r) for r in machines.downtime_merged_daily(df).collect()]
    expected = [
        (dt.date(2024, 1, 1), "M1", 120.0, 1),
        (dt.date(2024, 1, 2), "M1", 120.5, 2),
        (dt.date(2024, 1, 3), "M2", 1440.0, 1),
        (dt.date(2024, 1, 4), "M2", 1440.0, 1),
    ]
    assert_same_rows(got, expected)


def test_heavy_hitters_exact(spark):
    rows = [(i, i, 1 if i % 3 == 0 else i % 97 + 2, 1) for i in range(3000)]
    df = spark.createDataFrame(rows, schemas.ORDER_LINES)
    from lakeforge.operators.sketches import approx_heavy_hitter_products

    got = {r[0]: r[1] for r in approx_heavy_hitter_products(df).collect()}
    assert 1 in got and abs(got[1] - 1 / 3) < 1e-9
    assert all(v >= 0.01 for v in got.values())
