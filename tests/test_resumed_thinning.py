"""Thinning from run to run, with operator commands, against brute force."""

from __future__ import annotations

import random

import pytest

from skyglow.operators import resumed as RS

READINGS = "msg_id long, name string, mag1 double, sequence_number long"
SETTINGS = "name string, divisor int, buffered boolean"
CONTROLS = "name string, msg_id long, divisor int, buffered boolean, flush boolean"


def brute_keep(readings, settings, controls, h=3):
    """msg_ids that stay, one device and one reading at a time."""
    kept = set()
    for name in {row[1] for row in readings}:
        divisor, buffered = settings.get(name, (None, None))
        divisor, buffered, flushing, pauses, decimated = divisor or 1, buffered is not False, False, 0, []
        events = [(c[1], c) for c in controls if c[0] == name] + [(r[0], None, r) for r in readings if r[1] == name]
        position = 0
        for event in sorted(events, key=lambda e: e[0]):
            if event[1]:
                _, _, new_divisor, new_buffered, flush = event[1]
                divisor = new_divisor or divisor
                buffered = buffered if new_buffered is None else new_buffered
                flushing |= flush
                pauses += not buffered
            else:
                position += 1
                if (position - 1) % divisor == 0:
                    decimated.append((*event[2], buffered and not flushing, pauses))
        for i, row in enumerate(decimated):
            window = decimated[i - h : i + h + 1] if i >= h else []
            dull = len(window) == 2 * h + 1 and all(r[2] == 0 and r[4] for r in window) and window[0][5] == window[-1][5]
            if not (dull and all(b[3] > a[3] for a, b in zip(window, window[1:]))):
                kept.add(row[0])
    return kept


@pytest.fixture(scope="module")
def history():
    """Made-up readings of a busy device and some quiet ones, with commands."""
    rnd, readings, controls, at = random.Random(11), [], [], 0
    for _ in range(1200):
        at += rnd.randint(1, 4)
        name = rnd.choice(["hot"] * 9 + [f"d{i}" for i in range(6)])
        if rnd.random() < 0.03:
            controls.append((name, at, rnd.choice([None, None, 1, 2]), rnd.choice([None, True, True, False]), rnd.random() < 0.02))
        else:
            night = (at // 150) % 3 == 0
            readings.append((at, name, 19.0 if night or rnd.random() < 0.02 else 0.0, rnd.randint(0, 5) if rnd.random() < 0.02 else at))
    controls.append(("unknown", 5, 3, None, True))
    return readings, {"hot": (None, None), "d1": (3, True), "d2": (2, False), "silent": (5, True)}, controls


def frames(spark, settings, controls):
    table = spark.createDataFrame([(name, *values) for name, values in settings.items()], SETTINGS)
    return table, spark.createDataFrame(controls, CONTROLS)


@pytest.mark.parametrize("chunk_rows", [1_000_000, 40, 3])
@pytest.mark.parametrize("commanded", [True, False])
def test_whole_history_equals_brute_force(spark, history, chunk_rows, commanded):
    readings, settings, controls = history
    controls = controls if commanded else []
    steps = RS.settings_steps(*frames(spark, settings, controls))
    kept = RS.thin(spark.createDataFrame(readings, READINGS), steps, chunk_rows=chunk_rows).collect()
    assert sorted(row.msg_id for row in kept) == sorted(brute_keep(readings, settings, controls))
    assert len(kept) < len(readings)


def test_any_cut_of_the_history_gives_the_same_rows(spark, history):
    readings, settings, controls = history
    steps = RS.settings_steps(*frames(spark, settings, controls))
    cuts = [0, 2, 9, 700, 701, 1400, 1401, 10_000]
    found, waiting = [], None
    for low, high in zip(cuts, cuts[1:]):
        part = spark.createDataFrame([row for row in readings if low <= row[0] < high], READINGS)
        thinned, counts = RS.thin_run(part, steps, waiting, last=high == cuts[-1], chunk_rows=50)
        thinned, counts = thinned.checkpoint(), counts.checkpoint()
        found += [row.msg_id for row in thinned.where("released").collect()]
        waiting = RS.Waiting(counts, thinned.where("waiting"))
        assert waiting.readings.groupBy("name").count().where("count > 6").count() == 0
    assert sorted(found) == sorted(brute_keep(readings, settings, controls))


def test_a_divisor_below_one_fails(spark):
    steps = RS.settings_steps(*frames(spark, {"d": (0, None)}, []))
    with pytest.raises(Exception, match="divisor below 1"):
        RS.thin(spark.createDataFrame([(1, "d", 0.0, 1)], READINGS), steps).collect()
