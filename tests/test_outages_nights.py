"""Outage and night reports, recovered and recalibrated readings, against plain Python."""

from __future__ import annotations

import datetime as dt
import math
import random
import statistics
from itertools import groupby

from pyspark.sql.types import LongType, StructField, StructType

from skyglow.operators import devices as D
from skyglow.operators import outages as O
from skyglow.operators import reports as R
from skyglow.plans import devices, reports, runs
from skyglow.sinks import read_facts

START = dt.datetime(2026, 9, 1, 21)
HOUR = dt.timedelta(hours=1)
ID = StructType([StructField("msg_id", LongType())])


def test_outages_equal_a_check_of_every_moment(spark):
    rng, times = random.Random(8), {}
    common = (START + 30 * HOUR, START + 34 * HOUR)
    for name in ["a", "A", "", *map(str, range(9))]:
        at, own = START + rng.randint(0, 20) * HOUR, []
        while at < START + rng.choice([50, 60, 70]) * HOUR:
            if not common[0] < at < common[1]:
                own.append(at)
            at += rng.choice([5, 10, 20, 20, 60] if rng.random() < 0.97 else [300, 600]) * HOUR / 60
        times[name] = own
    times["once"], times["twice"] = [START], [START, START + 9 * HOUR]
    times["same"] = [START, START]
    outages, spans = [], {}
    for name, own in times.items():
        if len(own) < 2:
            continue
        spans[name] = (own[0], own[-1])
        average = (own[-1] - own[0]) / (len(own) - 1)
        outages += [(name, a, b) for a, b in zip(own, own[1:]) if b - a >= HOUR and b - a > 3 * average]
    moments = sorted({t for _, a, b in outages for t in (a, b)} | {t for span in spans.values() for t in span})
    down = {}
    for t in moments:
        operating = sum(a <= t < b for a, b in spans.values())
        down[t] = operating > 0 and 2 * sum(a <= t < b for _, a, b in outages) >= operating
    want = {(name, a, b, any(down[t] for t in moments if a <= t < b)) for name, a, b in outages}
    assert {w[3] for w in want} == {True, False}
    runs_of = [[t for t, _ in own] for on, own in groupby(((t, down[t]) for t in moments), key=lambda m: m[1]) if on]
    network = {(own[0], min(t for t in moments if t > own[-1])) for own in runs_of}

    rows = [(name, t) for name, own in times.items() for t in own]
    rng.shuffle(rows)
    hours = O.operation(spark.createDataFrame(rows, "name string, received_at timestamp").repartition(5))
    names = O.in_operation(hours)
    found = O.device_outages(hours, names)
    timeline = O.network_timeline(found, names)
    assert sorted(map(tuple, O.with_network(found, timeline).collect())) == sorted(want)
    assert {tuple(r) for r in O.network_outages(timeline).collect()} == network


def test_nights_equal_a_walk_through_each_device(spark):
    rng, rows = random.Random(5), []
    for name in ("a", "A", ""):
        at = START
        for _ in range(500):
            at += rng.choice([0, 1, 20, 70]) * HOUR / 60 if rng.random() < 0.97 else rng.choice([6 * HOUR, 6 * HOUR + HOUR / 3600])
            rows.append((name, at, rng.choice([0.0, -1.0]) if rng.random() < 0.06 else rng.randint(1700, 2200) / 100))
    want = []
    for name, own in groupby(sorted(rows, key=lambda r: (r[0], r[1], r[2] > 0)), key=lambda r: r[0]):
        night = []
        for _, at, mag in [*own, (name, at + 99 * HOUR, 0.0)]:
            if night and (mag <= 0 or at - night[-1][0] > 6 * HOUR):
                mags = [m for _, m in night]
                want.append((name, night[0][0], night[-1][0], len(night), max(mags), round(statistics.median(mags), 9)))
                night = []
            if mag > 0:
                night.append((at, mag))
    rng.shuffle(rows)
    found = R.nights(spark.createDataFrame(rows, "name string, tstamp timestamp, mag1 double").repartition(5)).collect()
    assert sorted((*r[:5], round(r.median_mag, 9)) for r in found) == sorted(want)


def test_an_early_reading_gets_the_first_version_after_it(spark):
    versions = [("a", 1, 10), ("a", 2, 20), ("a", 3, 20), ("b", 1, 5)]
    table = spark.createDataFrame(versions, "name string, version long, valid_from long")
    early = spark.createDataFrame([(1, "a"), (10, "a"), (20, "a"), (4, "b"), (1, "c")], "msg_id long, name string")
    found, left = D.split_known(D.with_next_version(early, table))
    assert {(r.msg_id, r.name, r.version) for r in found.collect()} == {(1, "a", 1), (10, "a", 3), (4, "b", 1)}
    assert {tuple(r) for r in left.select("msg_id", "name").collect()} == {(20, "a"), (1, "c")}


def test_recovered_readings_move_from_the_rejects_to_the_readings(spark, small_dir, tmp_path):
    rejects, readings = f"{tmp_path}/rejects", f"{tmp_path}/readings"
    resolved = {r.msg_id for r in devices.resolve_as_of(spark, small_dir, rejects).collect()}
    ids = lambda root: sorted(r.msg_id for r in read_facts(spark, root, schema=ID).select("msg_id").collect())
    before = ids(rejects)
    first = sorted(runs.recover_unregistered(spark, small_dir, readings, rejects).collect())
    recovered = [r.msg_id for r in first]
    assert recovered and not resolved & set(recovered)
    assert ids(readings) == recovered and sorted(ids(rejects) + recovered) == before
    assert sorted(runs.recover_unregistered(spark, small_dir, readings, rejects).collect()) == first
    assert ids(readings) == recovered and sorted(ids(rejects) + recovered) == before


def test_recalibration_leaves_no_other_zero_point(spark):
    channels = ", ".join(f"mag{i} double, freq{i} double" for i in range(1, 5))
    rows = [
        ("a", 1, "1C", 18.0, 10.0, 18.0, 10.0, None, None, None, None),
        ("a", 1, "1C", 0.0, 100.0, None, None, None, None, None, None),
        ("b", 2, "4C", 18.0, 0.0, 18.0, 7.0, 18.0, 10.0, 0.0, 0.0),
    ]
    resolved = spark.createDataFrame(rows, f"name string, version int, model string, {channels}")
    table = spark.createDataFrame(
        [("a", 1, 20.5, 20.5, None, None), ("b", 2, 20.0, 18.5, None, 20.0)], "name string, version int, zp1 double, zp2 double, zp3 double, zp4 double"
    )
    corrected = R.recalibrated(resolved, table)
    mags = {tuple(r) for r in corrected.select("name", "mag1", "mag2", "mag3", "mag4").collect()}
    assert mags == {("a", 18.0, 18.0, None, None), ("a", 0.0, None, None, None), ("b", 18.0, 18.5 - 2.5 * math.log10(7), 18.0, 0.0)}
    for r in R.calibration_check(corrected, table).where("zp_registered is not null").collect():
        assert math.isclose(r.zp_used, r.zp_registered)


def test_reports_read_the_odd_tables(spark, odd_dir, tmp_path):
    nights = reports.night_report(spark, odd_dir)
    assert nights.count() == nights.select("name", "night_start").distinct().count() > 0
    outages = reports.outage_report(spark, odd_dir, f"{tmp_path}/outages")
    assert outages.count() == outages.select("name", "silent_from").distinct().count()
    assert spark.read.parquet(f"{tmp_path}/outages/network_outages").columns == ["silent_from", "silent_until"]
