"""Quality reports against plain Python over the same rows."""

from __future__ import annotations

import datetime as dt
import random
import statistics
from itertools import groupby

import pytest

from skyglow.operators import reports as R
from skyglow.sources import landed

START = dt.datetime(2026, 9, 1, 21)


def test_losses_equal_a_walk_through_each_device(spark):
    rng, rows = random.Random(3), []
    for name in ("a", "b", "B", ""):
        at, number = START, 0
        for _ in range(300):
            at += dt.timedelta(seconds=rng.choice([0, 20, 60, 4000]))
            number = rng.choice([number + 1, number + 1, number + 4, number, 1])
            received = at + dt.timedelta(milliseconds=rng.randint(-5000, 90_000))
            rows.append((name, rng.randrange(10**6) * 1000 + len(rows), at, received, number))
    rows.append(("single", 1, START, START - dt.timedelta(milliseconds=500), 7))
    rng.shuffle(rows)
    want = {}
    for name, own in groupby(sorted(rows, key=lambda r: (r[0], r[2], r[1])), key=lambda r: r[0]):
        before = None
        for _, _, at, received, number in own:
            day = want.setdefault((name, at.date()), [0, 0, 0, -(10**9)])
            day[0] += 1
            if before is not None:
                day[1] += max(0, number - before - 1)
                day[2] += number < before
            day[3] = max(day[3], (received - at) // dt.timedelta(seconds=1))
            before = number
    schema = "name string, msg_id long, tstamp timestamp, received_at timestamp, sequence_number long"
    found = R.transmission_losses(spark.createDataFrame(rows, schema).repartition(5))
    assert {(r.name, r.day): [r.received, r.missing, r.reboots, r.max_delay_s] for r in found.collect()} == want


def test_night_quality_counts_by_hour_of_observation(spark):
    at = lambda h, m: dt.datetime(2026, 9, 1, h, m)
    rows = [("a", at(21, 0), 20.0), ("a", at(21, 59), 21.0), ("a", at(22, 0), 19.5), ("a", at(22, 1), 0.0), ("b", at(3, 0), 0.0)]
    found = R.night_quality(spark.createDataFrame(rows, "name string, tstamp timestamp, mag1 double")).collect()
    assert {(r.hour_start, r.night_readings, r.mean_mag, r.sd_mag) for r in found} == {
        (at(21, 0), 2, 20.5, statistics.stdev([20.0, 21.0])),
        (at(22, 0), 1, 19.5, None),
    }


def test_calibration_reads_the_channels_of_the_readings_model(spark):
    channels = ", ".join(f"mag{i} double, freq{i} double" for i in range(1, 5))
    rows = [
        ("a", 1, "1C", 18.0, 10.0, 18.0, 10.0, None, None, None, None),
        ("a", 1, "1C", 17.0, 100.0, None, None, None, None, None, None),
        ("a", 1, "1C", 0.0, 100.0, None, None, None, None, None, None),
        ("b", 2, "4C", 18.0, 0.0, 18.0, 1.0, 18.0, 10.0, 0.0, 0.0),
    ]
    resolved = spark.createDataFrame(rows, f"name string, version int, model string, {channels}")
    devices = spark.createDataFrame(
        [("a", 1, 20.5, None, None, None), ("b", 2, 20.0, 18.5, None, 20.0)], "name string, version int, zp1 double, zp2 double, zp3 double, zp4 double"
    )
    found = {(r.name, r.version, r.channel): (r.readings, r.zp_used, r.zp_registered) for r in R.calibration_check(resolved, devices).collect()}
    assert found == {("a", 1, 1): (2, 21.25, 20.5), ("b", 2, 2): (1, 18.0, 18.5), ("b", 2, 3): (1, 20.5, None)}


@pytest.mark.parametrize("fault", ["drop", "text", "none"])
def test_a_landed_file_that_does_not_fit_fails_the_job(spark, tmp_path, fault):
    rows = [(i, START, "NSKY/x/reading", False, b"") for i in range(3)]
    good = spark.createDataFrame(rows, "msg_id long, received_at timestamp, topic string, retain boolean, payload binary")
    bad = {"drop": good.drop("retain"), "text": good.withColumn("received_at", good.received_at.cast("string")), "none": good}[fault]
    for part in (good, bad):
        part.write.mode("append").parquet(f"{tmp_path}/messages.parquet")
    read = lambda: landed.read_tables(spark, str(tmp_path), "messages")[0].count()
    if fault == "none":
        assert read() == 6
    else:
        with pytest.raises(Exception, match="retain" if fault == "drop" else "(?i)merge"):
            read()
