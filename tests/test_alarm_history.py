"""Overlapping watchdog passes against a walk through them in time order."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from skyglow.operators import alarms as A
from skyglow.operators.alarm_history import alarms_over_time, notices

START = dt.datetime(2026, 9, 1)
SCHEMA = "detected_at timestamp, notified_at timestamp"


def minute(m: int) -> dt.datetime:
    return START + dt.timedelta(minutes=m)


def walk(stored: list[int], ledger: dict, grid: A.CheckGrid, outages: list[tuple[int, int]]) -> tuple[dict, list]:
    """Ledger and retries, event after event; all times in minutes."""
    wait, last = grid.wait_minutes - 1, int((grid.end - grid.start).total_seconds() // 60)
    events = []
    for t in range(0, last, grid.period_minutes):
        events.append((t, 0, None))
        hour = t // 60 * 60
        if t != hour and not any(hour <= r < t for r in stored):
            events.append((t, 1, t))
        elif not any(t <= r < t + wait for r in stored):
            events.append((t + wait, 1, t + wait))
    ledger, retries = dict(ledger), []
    for at, _, found in sorted(events, key=lambda e: e[:2]):
        pending = [a for a, sent in ledger.items() if sent is None]
        if found is None and not pending or found in ledger:
            continue
        if found is None:
            retries.append((at, len(pending)))
        else:
            ledger[found] = None
        if not any(low <= at < high for low, high in outages):
            ledger.update({a: at for a, sent in ledger.items() if sent is None})
    return ledger, retries


@pytest.mark.parametrize("wait", [20, 45, 90])
def test_history_equals_a_walk_through_the_passes(spark, wait):
    rng = random.Random(wait)
    stored = sorted(m for m in rng.sample(range(0, 1440), 60) if not 300 < m < 520)
    outages = [(0, 50), (330, 470), (1400, 1600)]
    before = {-500: -480, -300: None, 10_000: None}
    grid = A.CheckGrid(start=START, end=minute(1440), wait_minutes=wait)
    rows = spark.createDataFrame([(minute(m),) for m in stored], "received_at timestamp")
    ledger = spark.createDataFrame([(minute(a), None if s is None else minute(s)) for a, s in before.items()], SCHEMA)
    down = tuple((minute(low), minute(high)) for low, high in outages)
    found = alarms_over_time(A.candidate_detections(spark, rows, grid), ledger, grid, down).cache()
    want, retries = walk(stored, before, grid, outages)
    assert {r.detected_at: r.notified_at for r in found.collect()} == {
        minute(a): None if s is None else minute(s) for a, s in want.items()
    }
    sent = notices(found, ledger, grid, down).collect()
    assert sorted((r.attempted_at, r.body.count("\n")) for r in sent if r.retry) == [(minute(t), n) for t, n in retries]
    assert sorted(r.attempted_at for r in sent if not r.retry) == sorted(minute(a) for a in want if a not in before)
    assert all(r.delivered != any(low <= r.attempted_at < high for low, high in down) for r in sent)
    again = found.select("detected_at", "notified_at")
    assert alarms_over_time(A.candidate_detections(spark, rows, grid), again, grid).count() == len(want)
