"""Delays, machine states and hourly series against plain loops over rows made up for the tests."""

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest

from lakeforge import schemas
from lakeforge.operators import machines, rollups, timeline
from tests.compare import assert_same_rows

T0 = dt.datetime(2024, 3, 9, 21)
HOUR = dt.timedelta(hours=1)


def _readings(n=900, seed=4):
    draw = random.Random(seed)
    rows, at = [], T0
    for i in range(n):
        at += dt.timedelta(minutes=draw.choice([1, 1, 2, 5, 40, 200]))
        late = dt.timedelta(minutes=draw.choice([0, 0, 0, 70, 3000]))
        rows.append((7 * i, at - late, draw.choice(["M1", "M1", "M2", "m2"]), round(draw.gauss(20, 2), 2), 0.5, 40))
    return rows + rows[5:40] + [(8, None, "M1", 20.0, 0.5, 1), (9, T0 + HOUR, None, 20.0, 0.5, 1), (10, T0 + 2 * HOUR, "M9", 20.0, 0.5, 1)]


def test_delays_match_a_loop(spark, monkeypatch):
    monkeypatch.setattr(timeline, "PART_ROWS", 100)
    monkeypatch.setattr(timeline, "PART_HOURS", 3)
    rows = _readings()
    latest, found = None, Counter()
    for _, at, *_ in sorted({r for r in rows if r[1]}):
        found[max(0, (latest - at) // HOUR) if latest else 0] += 1
        latest = max(latest or at, at)
    total = sum(found.values())
    want = [(h, n, sum(m for k, m in found.items() if k > h) / total) for h, n in found.items()]
    df = spark.createDataFrame(rows, schemas.SENSOR_READINGS)
    assert_same_rows([tuple(r) for r in timeline.sensor_delay_profile(df).collect()], want)
    assert timeline.sensor_delay_profile(df.limit(0)).isEmpty()


def test_states_match_a_minute_by_minute_loop(spark):
    draw = random.Random(9)
    rows = _readings()
    stops = [(k, draw.choice(["M1", "M2", "M3"]), s := T0 + dt.timedelta(minutes=draw.randint(-300, 40_000)), s + dt.timedelta(minutes=draw.choice([5, 90, 3000])), 5, "Jam") for k in range(60)]
    stops += stops[:5] + [(99, "M1", T0, None, 5, ""), (99, None, T0, T0 + HOUR, 5, ""), (99, "M1", T0 + HOUR, T0, 5, "")]
    readings, events = spark.createDataFrame(rows, schemas.SENSOR_READINGS), spark.createDataFrame(stops, schemas.DOWNTIME_EVENTS)
    got = defaultdict(list)
    for r in timeline.machine_state_timeline(readings, events, machines.machine_silence_gaps(readings)).orderBy("start_ts").collect():
        got[r.machine_id].append((r.state, r.start_ts, r.end_ts))
    want = {}
    for machine in ("M1", "M2", "m2"):
        times = sorted({r[1] for r in rows if r[1] and r[2] == machine})
        minute, at, found, after = dt.timedelta(minutes=1), times[0], [], 0
        while at < times[-1]:
            while times[after + 1] <= at:
                after += 1
            silent = times[after + 1] - times[after] > dt.timedelta(minutes=30)
            down = any(m == machine and e and s <= at < e for _, m, s, e, *_ in stops)
            state = "DOWN" if down else "SILENT" if silent else "RUNNING"
            if found and found[-1][0] == state:
                found[-1] = (state, found[-1][1], at + minute)
            else:
                found.append((state, at, at + minute))
            at += minute
        want[machine] = found
    assert got == want


def test_hourly_series_has_no_gaps(spark):
    df = spark.createDataFrame(_readings(200), schemas.SENSOR_READINGS)
    hourly = rollups.kpi_machine_hourly(df)
    known = {(r.machine_id, r.hour): r.avg_temp for r in hourly.collect()}
    found = {(r.machine_id, r.hour): r for r in timeline.machine_hourly_series(hourly).collect()}
    assert {k for k, r in found.items() if not r.filled} == set(known)
    for machine in {m for m, _ in known}:
        hours = sorted(h for m, h in known if m == machine)
        assert sorted(h for m, h in found if m == machine) == [hours[0] + k * HOUR for k in range((hours[-1] - hours[0]) // HOUR + 1)]
        for a, b in zip(hours, hours[1:]):
            for k in range((b - a) // HOUR):
                want = known[machine, a] + (known[machine, b] - known[machine, a]) * k / ((b - a) // HOUR)
                assert found[machine, a + k * HOUR].avg_temp == pytest.approx(want)
